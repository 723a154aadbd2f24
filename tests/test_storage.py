"""Tests that stored tables recover from interrupted writes and scratch data stays in the shared directory."""

import random
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, desc

from bookchit import workspace
from bookchit.sources.daily import DailyTable
from bookchit.sources.store import BatchLog, KeyedTable
from bookchit.sources.writers import write_csv, write_table
from tests.support import assert_rows_equal, make_df, new_session_with_settings


def get_checkpoint_dir(spark):
    workspace.get_shared_root(spark)
    return Path(urlparse(spark.sparkContext.getCheckpointDir()).path)


def test_writers_overwrite_only_their_own_output(spark, tmp_path):
    first_df, second_df = (make_df(spark, "value int", [(value,)]) for value in (1, 2))
    write_table(first_df, str(tmp_path), "own")
    assert_rows_equal(write_table(second_df, str(tmp_path), "own"), [(2,)])
    first_df.write.parquet(str(tmp_path / "theirs.parquet"))
    (tmp_path / "theirs.csv").write_text("kept")
    for write in (write_table, write_csv, write_table):
        with pytest.raises(FileExistsError, match="theirs"):
            write(second_df, str(tmp_path), "theirs")
    assert_rows_equal(spark.read.parquet(str(tmp_path / "theirs.parquet")), [(1,)])
    assert (tmp_path / "theirs.csv").read_text() == "kept"


def test_uncommitted_batch_is_ignored_and_overwritten(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "value int")
    assert_rows_equal(log.read(), [])
    log.append(make_df(spark, "value int", [(1,)]))
    log.append(make_df(spark, "value int", [(2,)]))
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert_rows_equal(log.read(), [(1,)])
    log.append(make_df(spark, "value int", [(3,)]))
    log.append(make_df(spark, "value int", [(4,)]), batch=0)
    assert_rows_equal(log.read(), [(1,), (3,)])


def test_upserts_match_reference_dict_across_snapshots(spark, tmp_path):
    schema = "key int, value int"
    rng = random.Random(4)
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], snapshot_every=3)
    expected_states = [{}]
    for batch_id in range(10):
        updates = dict.fromkeys(rng.sample(range(8), 3), batch_id)
        table.upsert(make_df(spark, schema, updates.items()))
        expected_states.append(expected_states[-1] | updates)
    assert sorted(path.name for path in tmp_path.glob("snapshot_*/batch=*")) == [
        "batch=5",
        "batch=8",
    ]
    for batch_id, expected in enumerate(expected_states[1:]):
        assert_rows_equal(table.read(as_of=batch_id), expected.items())


def test_upsert_precedence_overrides_write_order(spark, tmp_path):
    schema = "key int, version int"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], [desc("version")], snapshot_every=2
    )
    for rows in ([(1, 5), (2, None)], [(1, 4), (3, 1)], [(1, 3), (2, 1)]):
        table.upsert(make_df(spark, schema, rows))
    assert_rows_equal(table.read(), [(1, 5), (2, 1), (3, 1)])


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key bigint", ["key"], snapshot_every=2)
    for row_count in (50_000, 1, 1, 1):
        table.upsert(spark.range(row_count, numPartitions=1).toDF("key"))
    assert [path.name for path in tmp_path.glob("snapshot_*/batch=*")] == ["batch=1"]
    assert table.read().count() == 50_000


def test_daily_table_matches_reference_dict_across_compactions(spark, tmp_path):
    schema, rng, expected = "key bigint, value int", random.Random(4), {}
    # Each row covers the last second of one day and the first of the next.
    midnight = col("key") * 86_400
    table = DailyTable(
        spark,
        str(tmp_path),
        schema,
        midnight - 1,
        midnight,
        keys=["key"],
        compact_every=2,
    )
    for batch_id in range(6):
        updates, replaced = dict.fromkeys(
            rng.sample(range(4), 2), batch_id
        ), dict.fromkeys(rng.sample(range(4), 2))
        table.write(
            make_df(spark, schema, updates.items()),
            batch_id,
            replaces=make_df(spark, schema, replaced.items()),
        )
        expected = {
            key: value for key, value in expected.items() if key not in replaced
        } | updates
        assert_rows_equal(table.read(), expected.items())
    table.write(make_df(spark, schema, [(9, 9)]), batch_id)
    assert_rows_equal(table.read(), expected.items())
    assert any(
        int(part.name.removeprefix("part=")) % 2
        for part in tmp_path.glob("rows/*/part=*")
    )


def test_scratch_scope_deletes_only_tables_created_inside_it(spark, tmp_path):
    session = new_session_with_settings(
        spark,
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        },
    )

    def create_scratch_table():
        return Path(
            urlparse(
                workspace.materialize(session.range(1), "rows").inputFiles()[0]
            ).path
        )

    unscoped_file = create_scratch_table()
    with workspace.scratch_scope():
        scoped_file = create_scratch_table()
        assert scoped_file.exists() and scoped_file.is_relative_to(tmp_path)
    assert unscoped_file.exists() and not scoped_file.exists()


def test_scratch_scope_deletes_its_checkpoints(spark):
    checkpoint_dir = get_checkpoint_dir(spark)
    existing_paths = set(checkpoint_dir.iterdir())
    with workspace.scratch_scope():
        checkpointed_df = workspace.checkpoint(spark.range(1))
        assert (
            len(set(checkpoint_dir.iterdir()) - existing_paths)
            == checkpointed_df.count()
            == 1
        )
    assert not set(checkpoint_dir.iterdir()) - existing_paths


def test_iterative_job_retains_only_final_checkpoint(spark):
    @workspace.keeps_only_result
    def increment_ids(df):
        for _ in range(3):
            df = workspace.checkpoint(df.selectExpr("id + 1 AS id"))
        return df

    checkpoint_dir = get_checkpoint_dir(spark)
    existing_paths = set(checkpoint_dir.iterdir())
    result = increment_ids(spark.range(1))
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert_rows_equal(result, [(3,)])


def test_uses_checkpoint_dir_configured_after_session_start():
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert workspace.get_shared_root(session) == "hdfs:///shared"
    context.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
