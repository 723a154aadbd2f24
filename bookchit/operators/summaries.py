"""Approximate aggregations with bounded memory, and deterministic sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    row_number,
    sha2,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    xxhash64,
)

from bookchit.functions.numbers import floor_div
from bookchit.functions.times import utc_day, utc_month
from bookchit.operators import ledger
from bookchit.operators.joins import lookup
from bookchit.operators.rows import explode_structs, make_struct
from bookchit.workspace import checkpoint, materialize

# 4096 hashes (32 KB) per sketch: exact up to 4096 distinct payers, with a 1.6% standard error above that.
_THETA_LG_NOM_ENTRIES = 12
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Enough counters to keep the frequent-items count error below 0.2% of the total row count.
_MAX_TRACKED_ACCOUNTS = 1_500
_HEAVY_HITTER_THRESHOLD = 0.0075


def build_daily_payer_sketches(txns: DataFrame, shops: DataFrame) -> DataFrame:
    """Count ``payments`` received and build a theta ``sketch`` of their senders per shop and day.

    A theta sketch depends only on the set of senders, so row order and duplicates do not affect the estimate.
    """
    shop_payments = ledger.filter_complete_payments(txns).withColumnRenamed(
        "receiver", "shop"
    )
    shop_payments = ledger.filter_to_shops(shop_payments, shops).withColumn(
        "day", utc_day(col("round_time"))
    )
    return (
        ledger.each_once(
            shop_payments, "shop", "day", xxhash64("sender").alias("payer")
        )
        .groupBy("shop", "day")
        .agg(
            count("*").alias("payments"),
            theta_sketch_agg("payer", _THETA_LG_NOM_ENTRIES).alias("sketch"),
        )
    )


def estimate_distinct_payers(sketches: DataFrame) -> DataFrame:
    """Merge the daily sketches to estimate each shop's distinct ``payers`` per day, per month and overall."""
    periods = explode_structs(
        make_struct(grain=lit("day"), period_start="day"),
        make_struct(grain=lit("month"), period_start=trunc("day", "month")),
        make_struct(grain=lit("all"), period_start=None),
    )
    payers = theta_sketch_estimate(theta_union_agg("sketch", _THETA_LG_NOM_ENTRIES))
    return (
        sketches.select("*", periods)
        .groupBy("shop", "grain", "period_start")
        .agg(F.sum("payments").alias("payments"), payers.alias("payers"))
    )


def compute_amount_quantiles(
    txns: DataFrame, shops: DataFrame, vouchers: DataFrame
) -> DataFrame:
    """Compute count, min, max and approximate quantiles of purchase amounts per shop and overall (null shop)."""
    quantiles = percentile_approx(
        "amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        ledger.purchases(txns, shops, vouchers)
        .rollup("shop")
        .agg(
            count("*").alias("purchases"),
            F.min("amount").alias("min_amount"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("amount").alias("max_amount"),
        )
        .filter("purchases > 0")
    )


def find_heavy_hitter_accounts(txns: DataFrame) -> DataFrame:
    """Find the most frequent senders and receivers of each month.

    Returns every account with at least 1% of the month's payments, and none with less than 0.5%.
    Uses a frequent-items sketch because an exact count per account would shuffle all accounts.
    """
    sides = explode_structs(
        *(make_struct(side=lit(side), addr=side) for side in ("sender", "receiver"))
    )
    top_k = call_function(
        "approx_top_k",
        col("addr"),
        lit(int(2 / _HEAVY_HITTER_THRESHOLD)),
        lit(_MAX_TRACKED_ACCOUNTS),
    )
    return (
        ledger.payments(
            txns,
            "sender",
            "receiver",
            utc_month(col("round_time")).alias("month_start"),
        )
        .select("month_start", sides)
        .groupBy("month_start", "side")
        .agg(top_k.alias("top"), count("*").alias("month_payments"))
        .select(
            "month_start",
            "side",
            inline("top").alias("addr", "estimate"),
            "month_payments",
        )
        .filter(col("estimate") >= _HEAVY_HITTER_THRESHOLD * col("month_payments"))
    )


def sample_purchases(
    txns: DataFrame,
    shops: DataFrame,
    vouchers: DataFrame,
    one_in_n: int = 50,
    min_size: int = 3,
    seed: str = "audit:",
) -> DataFrame:
    """Return a deterministic sample of purchases, stratified by shop.

    Selects the purchases with the lowest SHA-256 hash of ``seed`` and id. The hashes are uniform, so their prefixes
    split each shop into 4096 evenly sized bins. Cumulative bin counts identify the bins that contribute to the
    sample, and only those are ranked, each in its own window partition.
    """
    sample_hash = sha2(concat(lit(seed), "id"), 256)
    binned = checkpoint(
        ledger.purchases(txns, shops, vouchers).withColumn(
            "bin", substring(sample_hash, 1, 3)
        )
    )
    shop_window = Window.partitionBy("shop")
    population = col("population")
    sample_size = least(
        greatest(floor_div(population + one_in_n - 1, one_in_n), lit(min_size)),
        population,
    )
    bins = (
        binned.groupBy("shop", "bin")
        .count()
        .withColumn("population", F.sum("count").over(shop_window))
        .withColumn(
            "before", F.sum("count").over(shop_window.orderBy("bin")) - col("count")
        )
        .withColumn("sample_size", sample_size)
        .filter("before < sample_size")
    )
    rank = col("before") + row_number().over(
        Window.partitionBy("shop", "bin").orderBy(sample_hash, "id")
    )
    weight = (population / col("sample_size")).alias("weight")
    return (
        lookup(binned, materialize(bins, "sample-bins"), ["shop", "bin"], "inner")
        .withColumn("place", rank)
        .filter("place <= sample_size")
        .select("id", "shop", "sender", "amount", "population", "sample_size", weight)
    )
