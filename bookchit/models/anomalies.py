"""Unsupervised anomaly scoring of purchases, based on their rarity for the shop and hour.

The model fits histograms of the hour per shop, and of the amount, fraction of the voucher cap spent and fee per
shop and hour. Sparse histograms are smoothed towards their parent group, so low-volume shops fall back on the
programme-wide distribution. A feature's rarity is the log ratio of the programme-wide mode's probability to the
observed value's smoothed probability. The score is the sum over all features (after Goldstein and Dengel, 2012).
"""

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    nullif,
)

from bookchit.functions.cases import first_matching_case
from bookchit.functions.times import utc_hour
from bookchit.operators import ledger
from bookchit.operators.joins import lookup
from bookchit.workspace import checkpoint

# Grouping keys for each feature's histograms, from coarsest to finest.
_FEATURE_CONTEXTS = {
    "hour": [["shop"]],
    "amount_band": [["shop"], ["shop", "hour"]],
    "cap_band": [["shop"], ["shop", "hour"]],
    "fee_band": [["shop"], ["shop", "hour"]],
}
_CELL_KEYS = ["shop", *_FEATURE_CONTEXTS]
# Prior strength: at this many purchases, a group's histogram and its parent's have equal weight.
_PRIOR_PURCHASES = 50


def build_purchase_features(
    txns_df: DataFrame, shops_df: DataFrame, vouchers_df: DataFrame
) -> DataFrame:
    """Return purchases with their hour, log2 bins for amount and fee, and the fraction of the cap in 25% bins."""
    receipts_df = ledger.each_once(
        ledger.shop_receipts(txns_df, shops_df),
        "sender",
        "shop",
        "amount",
        "fee",
        "round_time",
    )
    purchases_df = lookup(
        receipts_df,
        vouchers_df.select(col("addr").alias("sender"), "max_amount"),
        "sender",
        "inner",
    )
    cap_band = ceil(least(4 * (col("amount") / greatest("max_amount", lit(1))), lit(5)))
    features = {
        "hour": utc_hour(col("round_time")),
        "amount_band": floor(log2("amount")),
        "cap_band": cap_band,
        "fee_band": floor(log2(greatest("fee", lit(1)))),
    }
    return purchases_df.withColumns(features).drop("fee", "max_amount")


def fit_rarity_scores(features_df: DataFrame) -> DataFrame:
    """Compute per-feature rarity scores for each observed combination of shop and feature values.

    Shops, hours and bins have low cardinality, so the result and its window partitions do not grow with the ledger.
    """
    cell_counts_df = checkpoint(features_df.groupBy(*_CELL_KEYS).count())
    histograms = {feature: Counter() for feature in _FEATURE_CONTEXTS}
    unpivoted_df = cell_counts_df.unpivot(
        "count", list(_FEATURE_CONTEXTS), "trait", "value"
    )
    for feature, value, purchase_count in (
        unpivoted_df.groupBy("trait", "value").sum("count").collect()
    ):
        histograms[feature][value] = purchase_count
    rarity_cols = (
        _rarity_score(feature, histogram).alias(f"{feature}_rarity")
        for feature, histogram in histograms.items()
    )
    return cell_counts_df.repartition("shop").select(*_CELL_KEYS, *rarity_cols)


def _rarity_score(feature: str, global_histogram: Counter) -> Column:
    """Return a cell's rarity score for ``feature``, using the programme-wide ``global_histogram`` as the prior."""
    priors = [
        global_histogram[value] / max(global_histogram.total(), 1)
        for value in range(max(global_histogram, default=0) + 1)
    ]
    probability = lit(priors)[col(feature)]
    for group_keys in _FEATURE_CONTEXTS[feature]:
        bin_count, group_count = (
            F.sum("count").over(Window.partitionBy(*keys))
            for keys in ([*group_keys, feature], group_keys)
        )
        probability = (bin_count + _PRIOR_PURCHASES * probability) / (
            group_count + _PRIOR_PURCHASES
        )
    return greatest(log(max(priors) / probability), lit(0.0))


def score_purchases(features_df: DataFrame, rarities_df: DataFrame) -> DataFrame:
    """Return purchases with a non-negative ``score`` and the top contributing feature, if any, as ``main_reason``."""
    contributions = {
        feature.removesuffix("_band"): col(f"{feature}_rarity")
        for feature in _FEATURE_CONTEXTS
    }
    max_contribution = nullif(greatest(*contributions.values()), lit(0.0))
    main_reason = first_matching_case(
        {
            name: contribution == max_contribution
            for name, contribution in contributions.items()
        }
    )
    scored_df = lookup(features_df, rarities_df, _CELL_KEYS, "inner").withColumns(
        {"score": sum(contributions.values()), "main_reason": main_reason}
    )
    return scored_df.select(
        "id", "sender", "shop", "round_time", "hour", "amount", "score", "main_reason"
    )
