"""Test that jobs with exact results match their reference SQL and that all jobs handle empty tables."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from bookchit import workspace
from bookchit.catalog import get_expected_sql, get_jobs
from bookchit.operators import joins
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    get_sample_data_dir,
    write_tables,
)

JOBS = get_jobs()
JOBS_WITH_SQL = [name for name in JOBS if get_expected_sql(name)]
# Physical operators that indicate a cross join or a row-at-a-time Python UDF.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    return df


@pytest.fixture(scope="module", autouse=True)
def every_stage_is_inspected():
    """Check the physical plan at every checkpoint and write, since a job's final plan is often just a scan."""
    checkpoint = DataFrame.checkpoint
    write = DataFrame.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "checkpoint", lambda df: checkpoint(assert_scalable(df))
        )
        patch.setattr(
            DataFrame, "write", property(lambda df: write(assert_scalable(df)))
        )
        yield


def run_and_compare_job(spark, folder, name):
    result = assert_scalable(JOBS[name](spark, folder))
    return (
        assert_matches_sql(result, folder, get_expected_sql(name))
        if name in JOBS_WITH_SQL
        else len(result.collect())
    )


def test_detects_cross_join_before_checkpoint_or_materialization(spark):
    pairs = spark.range(2).crossJoin(spark.range(2).toDF("other"))
    for materialize in (
        workspace.checkpoint,
        lambda df: workspace.materialize(df, "pairs"),
    ):
        with pytest.raises(AssertionError):
            materialize(pairs)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, side_by_side, name):
    assert (
        side_by_side(
            lambda name: run_and_compare_job(spark, get_sample_data_dir("sf0.01"), name)
        )
        > 0
    )


@pytest.fixture(scope="class")
def nothing_is_small():
    """Make every size check fail so jobs use the code path for inputs above the broadcast thresholds."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "SMALL_TABLE_BYTES", -1)
        patch.setattr(joins, "FEW_ROWS", -1)
        yield


@pytest.mark.usefixtures("nothing_is_small")
class TestAsIfLarge:
    @pytest.mark.parametrize("name", JOBS)
    def test_handles_edge_cases_across_many_partitions(
        self, cluster_like, awkward_dir, side_by_side, name
    ):
        assert (
            side_by_side(
                lambda name: run_and_compare_job(cluster_like, awkward_dir, name)
            )
            > 0
        )


@pytest.fixture(scope="module")
def with_stored_ledger(spark, awkward_rows, tmp_path_factory):
    """Write the edge-case tables, merging the transactions into a stored ledger."""
    export_dir = write_tables(
        tmp_path_factory.mktemp("export"), ledger_txns=awkward_rows["ledger_txns"]
    )
    folder = str(tmp_path_factory.mktemp("stored"))
    JOBS["ledger_page_merge"](spark, export_dir, folder)
    for name in awkward_rows.keys() - {"ledger_txns"}:
        add_parquet_file(folder, name, awkward_rows[name])
    return folder


@pytest.fixture(scope="module")
def without_copies(awkward_rows, tmp_path_factory):
    """Write the edge-case tables with transactions deduplicated by ID, as in a stored ledger."""
    txns_by_id = {row[0]: row for row in awkward_rows["ledger_txns"]}
    return write_tables(
        tmp_path_factory.mktemp("once"),
        **awkward_rows | {"ledger_txns": txns_by_id.values()}
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in JOBS_WITH_SQL
        if JOBS[name].__module__.startswith("bookchit.plans")
    ],
)
def test_matches_sql_on_stored_ledger(
    spark, with_stored_ledger, without_copies, side_by_side, name
):
    def check(name):
        assert_matches_sql(
            JOBS[name](spark, with_stored_ledger),
            without_copies,
            get_expected_sql(name),
        )

    side_by_side(check)


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, empty_dir, side_by_side, name):
    expected_counts = {"report_control_totals": 8, "funding_requirement": 1}
    assert side_by_side(
        lambda name: run_and_compare_job(spark, empty_dir, name)
    ) == expected_counts.get(name, 0)
