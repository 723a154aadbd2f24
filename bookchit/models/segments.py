"""Segment used vouchers by spending behaviour, using k-means on four standardised features.

K-means is sensitive to initialisation, and random initialisation over all rows depends on partitioning. Instead, a
fixed number of candidate centres is sampled by hash, with each round favouring vouchers far from earlier candidates
(Bahmani et al., 2012). Vouchers are aggregated by nearest candidate, k-means is restarted many times on that summary,
and the best result is refined on all vouchers until convergence. All sums are over integers, so the result is
deterministic.
"""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count_distinct,
    from_json,
    lit,
    log,
    pmod,
    struct,
    transform,
    xxhash64,
)

from bookchit.functions.numbers import floor_div
from bookchit.operators import ledger
from bookchit.programme import DAY
from bookchit.workspace import checkpoint, scratch_scope

FEATURE_COLUMNS = ("purchases", "spent", "n_shops", "span_days")
_DRAWS, _CANDIDATES_PER_DRAW = 3, 64
_KMEANS_RESTARTS = 24


def spending_measures(
    txns: DataFrame, shops: DataFrame, vouchers: DataFrame
) -> DataFrame:
    """Return each used voucher's purchase count, total spend, shop count and whole days from first to last purchase."""
    return (
        ledger.distinct_receipts(txns, shops, "shop", "round_time")
        .groupBy("addr")
        .agg(
            F.count("*").alias("purchases"),
            F.sum("amount").alias("spent"),
            count_distinct("shop").alias("n_shops"),
            floor_div(F.max("round_time") - F.min("round_time"), DAY)
            .cast("int")
            .alias("span_days"),
        )
        .join(vouchers, "addr", "left_semi")
    )


def with_segments(features: DataFrame, segments: int = 5) -> DataFrame:
    """Add a zero-based ``segment``. ``features`` is read several times, so pass a checkpoint or a stored table."""
    sums_of_squares = array(
        *(F.sum(_as_decimal(name) * _as_decimal(name)) for name in FEATURE_COLUMNS)
    ).alias("squares")
    global_stats = (
        features.withColumn("count", lit(1))
        .agg(*_group_aggregates(), sums_of_squares)
        .first()
    )
    if not global_stats["rows"]:
        return features.withColumn("segment", lit(0))
    mean = _group_mean(global_stats)
    scale = _inverse_stddev(global_stats)
    point = array(
        *(
            (col(name) - float(mean[axis])) * float(scale[axis])
            for axis, name in enumerate(FEATURE_COLUMNS)
        )
    )

    with scratch_scope():
        weighted_points = checkpoint(
            features.groupBy(*FEATURE_COLUMNS).count().withColumn("point", point)
        )

        def update_centres(centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Return the mean and count of the vouchers nearest to each centre. Empty clusters keep their centre."""
            means = centres.copy()
            sizes = np.zeros(len(centres))
            by_centre = weighted_points.groupBy(
                _nearest_centre(col("point"), centres).alias("centre")
            )
            for group in by_centre.agg(*_group_aggregates()).collect():
                means[group["centre"]], sizes[group["centre"]] = (
                    _group_mean(group) - mean
                ) * scale, group["rows"]
            return means, sizes

        centres = _iterate_to_convergence(
            fit_weighted_kmeans(
                *update_centres(_sample_candidate_centres(weighted_points)), segments
            ),
            lambda current: update_centres(current)[0],
        )
    return features.withColumn("segment", _nearest_centre(point, centres))


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return the voucher count and feature means for each segment."""
    means = (avg(name).alias(f"mean_{name}") for name in FEATURE_COLUMNS)
    return segmented.groupBy("segment").agg(F.count("*").alias("vouchers"), *means)


def _as_decimal(name: str) -> Column:
    return col(name).cast("decimal(19,0)")


def _group_aggregates() -> list[Column]:
    sums = array(*(F.sum(_as_decimal(name) * col("count")) for name in FEATURE_COLUMNS))
    return [F.sum("count").alias("rows"), sums.alias("sums")]


def _group_mean(group: Row) -> np.ndarray:
    return np.array([int(total) / group["rows"] for total in group["sums"]])


def _inverse_stddev(group: Row) -> np.ndarray:
    """Return each feature's inverse standard deviation. Constant features get 0, which excludes them."""
    moments = zip(map(int, group["sums"]), map(int, group["squares"]), strict=True)
    stddev = np.sqrt(
        [
            (sum_sq * group["rows"] - total**2) / group["rows"] ** 2
            for total, sum_sq in moments
        ]
    )
    return np.divide(1, stddev, out=np.zeros_like(stddev), where=stddev > 0)


def _sample_candidate_centres(weighted_points: DataFrame) -> np.ndarray:
    """Sample points weighted by voucher count and squared distance to the nearest candidate from earlier rounds."""
    candidates, weight = [], col("count")
    for draw in range(_DRAWS):
        uniform = (pmod(xxhash64(lit(draw), *FEATURE_COLUMNS), 2**52) + 0.5) / 2**52
        ranked = (
            weighted_points.withColumn("pull", weight)
            .filter("pull > 0")
            .orderBy(-log(uniform) / col("pull"), *FEATURE_COLUMNS)
        )
        candidates += [row["point"] for row in ranked.take(_CANDIDATES_PER_DRAW)]
        weight = col("count") * array_min(
            _squared_distances(col("point"), np.array(candidates))
        )
    return np.array(candidates)


def _squared_distances(point: Column, centres: np.ndarray) -> Column:
    literal = from_json(lit(json.dumps(centres.tolist())), "array<array<double>>")
    return transform(
        literal,
        lambda centre: sum(
            (point[axis] - centre[axis]) ** 2 for axis in range(len(FEATURE_COLUMNS))
        ),
    )


def _nearest_centre(point: Column, centres: np.ndarray) -> Column:
    indexed = transform(
        _squared_distances(point, centres),
        lambda distance, index: struct(distance, index.alias("index")),
    )
    return array_min(indexed)["index"]


def _iterate_to_convergence(
    centres: np.ndarray, step: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply a k-means step until the centres repeat. This terminates because there are finitely many assignments."""
    seen = set()
    while centres.tobytes() not in seen:
        seen.add(centres.tobytes())
        centres = step(centres)
    return centres


def fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Return up to ``count`` sorted centres for a small weighted dataset, from the best of several k-means++ runs."""
    rng = np.random.default_rng(0)

    def sq_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centres) ** 2).sum(axis=2)

    def update_centres(centres: np.ndarray) -> np.ndarray:
        means = centres.copy()
        labels = sq_distances(centres).argmin(axis=1)
        for index in np.unique(labels[weights > 0]):
            means[index] = np.average(
                points[labels == index], axis=0, weights=weights[labels == index]
            )
        return means

    def fit_once() -> np.ndarray:
        centre_indices, sampling_weights = [], weights
        while len(centre_indices) < count and sampling_weights.any():
            centre_indices.append(
                rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * sq_distances(points[centre_indices]).min(
                axis=1
            )
        return _iterate_to_convergence(points[centre_indices], update_centres)

    best = min(
        (fit_once() for _ in range(_KMEANS_RESTARTS)),
        key=lambda centres: weights @ sq_distances(centres).min(axis=1),
    )
    return np.array(sorted(best.tolist()))
