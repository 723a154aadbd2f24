"""The skew-aware window and join operators return correct results and distribute hot keys across tasks."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from bookchit.operators import joins
from bookchit.operators.ordered import (
    LastValue,
    PreviousValue,
    RunningSum,
    with_row_number,
    with_rank,
    with_running_values,
)
from bookchit.sources.tables import load_table
from tests.support import (
    assert_rows_equal,
    make_df,
    get_sample_data_dir,
    new_session_with_settings,
)


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_numbers_are_consecutive_and_follow_sort_order(cluster_like):
    rng = random.Random(1)
    values = [
        rng.choice([None, 5, 5, rng.randrange(-(2**62), 2**62)]) for _ in range(500)
    ]
    result_df = with_row_number(
        make_df(cluster_like, "value bigint", [(value,) for value in values]),
        ["value"],
        "number",
    )
    sorted_values = sorted(values, key=lambda value: (value is not None, value or 0))
    assert_rows_equal(
        result_df,
        [(value, row_number) for row_number, value in enumerate(sorted_values, 1)],
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_values_match_reference(cluster_like, keys):
    rng = random.Random(2)
    # Non-null marks are sparse, so some slices have none and must forward-fill from an earlier slice.
    rows = [
        (
            rng.choice(["hot"] * 8 + [None] * 4 + ["a", "z"]),
            position,
            rng.choice([None, -3, 8]),
            f"m{position}" if position % 211 < 3 else None,
        )
        for position in range(400)
    ]
    expected, state = [], {}
    for key, position, value, mark in rows:
        total, previous_mark, sum_of_totals = state.get(
            key if keys else "all", (0, None, 0)
        )
        total += value or 0
        state[key if keys else "all"] = (
            total,
            mark or previous_mark,
            sum_of_totals + total,
        )
        expected.append(
            (
                key,
                position,
                value,
                mark,
                total,
                mark or previous_mark,
                previous_mark,
                sum_of_totals + total,
            )
        )
    rng.shuffle(rows)
    result_df = with_running_values(
        make_df(cluster_like, "key string, at int, value bigint, mark string", rows),
        keys,
        ["at"],
        {
            "total": RunningSum(col("value")),
            "latest": LastValue(col("mark")),
            "previous": PreviousValue(col("mark")),
        },
        {"total_of_totals": RunningSum(col("total"))},
    )
    assert_rows_equal(result_df, expected)


def test_hot_key_is_split_across_tasks(cluster_like):
    df = cluster_like.range(20_000).withColumn(
        "key", when(col("id") % 10 > 0, "hot").otherwise(col("id").cast("string"))
    )
    result_df = with_running_values(
        df, ["key"], ["id"], {"place": RunningSum(lit(1))}
    ).withColumn("task", spark_partition_id())
    task_stats = (
        result_df.groupBy("task")
        .agg(count("*").alias("rows"), F.max("place").alias("place"))
        .collect()
    )
    assert max(task["place"] for task in task_stats) == 18_000
    assert max(task["rows"] for task in task_stats) < 6_000


def test_small_groups_are_shuffled_once(cluster_like):
    df = cluster_like.range(2_000).withColumn("key", col("id") % 500)
    plan = get_executed_plan(
        with_running_values(
            df,
            ["key"],
            ["id"],
            {"place": RunningSum(lit(1))},
            {"sum": RunningSum(col("place"))},
        )
    )
    assert plan.split("Initial Plan")[0].count("Exchange") == 1 and "_slice" not in plan


def test_running_values_are_correct_after_shuffle_file_loss(cluster_like):
    result_df = with_running_values(
        cluster_like.range(5_000), [], ["id"], {"place": RunningSum(lit(1))}
    )
    for _ in range(2):
        assert_rows_equal(result_df, [(i, i + 1) for i in range(5_000)])
        spark_env = cluster_like._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_ties_share_a_rank_across_slices(cluster_like):
    scores = [0.5] * 60 + [1.0] * 3 + [0.0] * 10
    result_df = with_rank(
        make_df(cluster_like, "id int, score double", list(enumerate(scores))),
        col("score"),
        "id",
        "rank",
    )
    assert_rows_equal(
        result_df,
        [
            (i, score, 1 + sum(other > score for other in scores))
            for i, score in enumerate(scores)
        ],
    )


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("left", [("a", 1), ("b", None), ("", None), (None, None)]),
        ("inner", [("a", 1)]),
        ("left_semi", [("a",)]),
        ("left_anti", [("b",), ("",), (None,)]),
    ],
)
def test_null_join_keys_never_match(cluster_like, how, expected):
    df = make_df(cluster_like, "key string", [("a",), ("b",), ("",), (None,)])
    assert_rows_equal(
        joins.lookup(
            df,
            make_df(cluster_like, "key string, value int", [("a", 1), (None, 2)]),
            "key",
            how,
        ),
        expected,
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    session = new_session_with_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        },
    )
    df = session.range(0, 50_000, 1, 8).withColumn(
        "key", when(col("id") % 10 > 0, -1).otherwise(col("id"))
    )
    counts_df = df.groupBy("key").count()

    def uses_skew_join(joined_df):
        return "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(F.sum(col("id") * col("count")))
        )

    assert uses_skew_join(joins.lookup(df, counts_df, "key"))
    assert not uses_skew_join(df.join(counts_df, "key", "left"))


def test_lookup_table_is_broadcast_only_when_small(cluster_like, monkeypatch):
    shops_df = load_table(cluster_like, get_sample_data_dir("sf0.001"), "shops")
    df = make_df(cluster_like, "addr string", [("x",)])
    assert "BroadcastHashJoin" in get_executed_plan(
        joins.lookup(df, joins.broadcast_if_small(shops_df), "addr")
    )
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 100)
    assert "Broadcast" not in get_executed_plan(
        joins.lookup(df, joins.broadcast_if_small(shops_df), "addr")
    )


def test_large_table_is_prefiltered_by_small_batch_keys(cluster_like, monkeypatch):
    shops_df = load_table(cluster_like, get_sample_data_dir("sf0.001"), "shops")
    expected_shop = shops_df.first()
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 1000)
    batch_df = make_df(
        cluster_like,
        "shop string",
        [(expected_shop.addr,), (expected_shop.addr,), (None,)],
    )
    assert_rows_equal(
        joins.prefilter_by_keys(shops_df, "addr", batch_df, "shop"), [expected_shop]
    )
