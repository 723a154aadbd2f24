"""Hard negative mining for contrastive training, using a secondary sort.

Each (anchor, candidate) pair is encoded as a binary sort key: anchor, descending score, kind and id. A single shuffle
partitions by anchor and sorts by the full key, so each anchor's pairs arrive in descending score order. An iterator
then opens a score window for each positive and emits the negatives within it. Only the open windows stay in memory.

Scores are computed in *tiles*: a block of anchors against a block of candidates, both of bounded size. Nothing is
broadcast. The first pass over the tiles determines each anchor's windows, so the second emits only each tile's top-k
positives and top-k negatives per window. This limits the shuffle to a few keys per anchor and tile.
"""

import math
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from bookchit.llm.batches import mapped_groups
from bookchit.llm.vectors import (
    SCALE,
    as_matrix,
    select_exact_dtype,
    is_valid_vector,
    quantise,
)
from bookchit.operators.joins import filter_not_null
from bookchit.operators.rows import make_struct, union_by_name
from bookchit.workspace import keeps_only_result, materialize, materialize_and_measure

BLOCK_ENTRIES = 1 << 21
_SCORES_PER_MATMUL = 1 << 20
_TRIPLET_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_SORT_KEY = struct.Struct(">QQ?Q")
_INT64_BIAS = 1 << 63


class Pair(NamedTuple):
    """An (anchor, candidate) pair. Keys sort bytewise by anchor, descending score, positives first, then id."""

    anchor_id: int
    score: int
    is_negative: bool
    row_id: int

    def packed(self) -> bytes:
        """Encode the pair as a binary sort key."""
        return _SORT_KEY.pack(
            self.anchor_id + _INT64_BIAS,
            _INT64_BIAS - 1 - self.score,
            self.is_negative,
            self.row_id + _INT64_BIAS,
        )

    @classmethod
    def unpacked(cls, key: bytes) -> "Pair":
        """Decode a sort key produced by :meth:`packed`."""
        biased_anchor_id, inverted_score, is_negative, biased_row_id = _SORT_KEY.unpack(
            key
        )
        return cls(
            biased_anchor_id - _INT64_BIAS,
            _INT64_BIAS - 1 - inverted_score,
            is_negative,
            biased_row_id - _INT64_BIAS,
        )


class MiningConfig(NamedTuple):
    """Limits on ``positives`` per anchor, ``negatives`` per positive, and the negative-to-positive score ratio."""

    positives: int
    negatives: int
    lowest: Fraction
    highest: Fraction

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive (min, max) score range for negatives. It is empty if ``positive_score`` is below 0."""
        return math.ceil(self.lowest * positive_score), math.floor(
            self.highest * positive_score
        )


@keeps_only_result
def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[float, float] = (0.3, 0.9),
    scale: int = SCALE,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Mine triplets for the rows (``vec_id``, ``embedding``, ``label``) matching ``is_anchor``, searching all rows.

    A score is the inner product of two embeddings, each multiplied by ``scale`` and rounded down. Candidates are ranked
    by descending score, then ascending id. An anchor's positives are the top ``positives`` other rows with its label.
    Each is paired with the top ``negatives`` rows with other labels whose scores, as a fraction of the positive's, fall
    within ``band`` (inclusive); rows scoring higher are too likely to be mislabelled. The output columns are
    ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or embedding, or with a null or non-finite element, are dropped. Rows are deduplicated by
    id, keeping the smallest (label, vector). Short and empty vectors are zero-padded. Other columns are ignored
    regardless of name, and empty input yields no triplets. A score that overflows 64 bits fails the job.
    ``block_entries`` limits the number of vector elements on each side of a tile and does not affect the result.
    """
    if positives < 1 or negatives < 1 or not 0 <= band[0] < band[1] <= 1:
        raise ValueError(
            "positives and negatives must be positive, and the band must rise within 0 and 1"
        )
    spark = embeddings.sparkSession
    quota = MiningConfig(
        positives, negatives, *(Fraction(str(ratio)) for ratio in band)
    )
    vectors_df, stats = materialize_and_measure(
        _prepare_embeddings(embeddings, is_anchor, scale),
        "vectors",
        rows=count("*"),
        anchors=count_if("is_anchor"),
        width=F.max(size("vector")),
    )
    grid = _Grid.covering(stats, block_entries, spark.sparkContext.defaultParallelism)
    anchors_df = materialize(_with_positive_scores(vectors_df, grid, quota), "anchors")
    keys = grid.sweep(
        anchors_df, vectors_df, partial(_select_candidate_pairs, quota), "keys binary"
    ).rdd.flatMap(_iter_sort_keys)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_keys = keys.repartitionAndSortWithinPartitions(
        min(num_partitions, grid.tiles), _hash_anchor
    ).keys()
    return spark.createDataFrame(
        sorted_keys.mapPartitions(partial(stream_triplets, quota)),
        _TRIPLET_SCHEMA,
        verifySchema=False,
    )


@dataclass
class _WindowState:
    positive: Pair
    lowest: int
    highest: int
    emitted: int = 0


def stream_triplets(quota: MiningConfig, keys: Iterable[bytes]) -> Iterator[tuple]:
    """Yield triplets from sorted keys. A window never exceeds its positive's score, so it opens before its negatives."""
    for anchor_id, pairs in groupby(map(Pair.unpacked, keys), attrgetter("anchor_id")):
        windows: list[_WindowState] = []
        for pair in pairs:
            if not pair.is_negative:
                if len(windows) < quota.positives:
                    windows.append(_WindowState(pair, *quota.window(pair.score)))
                continue
            for window in windows:
                if (
                    window.emitted < quota.negatives
                    and window.lowest <= pair.score <= window.highest
                ):
                    window.emitted += 1
                    positive = window.positive
                    yield anchor_id, positive.row_id, window.emitted, pair.row_id, positive.score, pair.score


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    vector = col("embedding")
    valid_df = filter_not_null(embeddings, "vec_id", "label").filter(
        is_valid_vector(vector)
    )
    row_struct = make_struct(
        label="label",
        vector=quantise(vector, scale),
        is_anchor=coalesce(is_anchor, lit(False)),
    )
    valid_df = valid_df.select(
        col("vec_id").cast("bigint").alias("id"), row_struct.alias("row")
    )
    return valid_df.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


class _AnchorScores(NamedTuple):
    """One anchor's scores against a tile's candidates, ordered by candidate id."""

    anchor: dict
    ids: np.ndarray
    scores: np.ndarray
    is_positive: np.ndarray
    is_negative: np.ndarray

    def best(self, mask: np.ndarray, k: int) -> np.ndarray:
        indices = np.flatnonzero(mask)
        if len(indices) > k:
            scores = self.scores[indices]
            indices = indices[scores >= np.partition(scores, -k)[-k]]
        return indices[np.argsort(~self.scores[indices], kind="stable")[:k]]


class _Grid(NamedTuple):
    """A tiling of the score matrix that covers each (anchor, candidate) pair exactly once."""

    anchor_blocks: int
    row_blocks: int
    width: int

    @classmethod
    def covering(cls, stats: dict, block_entries: int, parallelism: int) -> "_Grid":
        width = stats["width"] or 1
        anchor_blocks = stats["anchors"] * width // block_entries + 1
        return cls(
            anchor_blocks,
            max(
                stats["rows"] * width // block_entries + 1, parallelism // anchor_blocks
            ),
            width,
        )

    @property
    def tiles(self) -> int:
        return self.anchor_blocks * self.row_blocks

    def sweep(
        self,
        anchors_df: DataFrame,
        vectors_df: DataFrame,
        build_row: Callable[[_AnchorScores], dict],
        schema: str,
    ) -> DataFrame:
        """Return one ``schema`` row per anchor and tile. Partitioning by id avoids skew from hot labels or vectors."""
        first_tile = pmod(F.hash("id"), self.anchor_blocks) * self.row_blocks
        anchor_tiles = sequence(first_tile, first_tile + self.row_blocks - 1)
        candidate_tiles = sequence(
            pmod(F.hash("id"), self.row_blocks),
            lit(self.tiles - 1),
            lit(self.row_blocks),
        )
        tiled_df = union_by_name(
            anchors_df.withColumn("tile", explode(anchor_tiles)),
            vectors_df.withColumn("is_anchor", lit(False)).withColumn(
                "tile", explode(candidate_tiles)
            ),
        )
        # Tiles are compute-heavy for their size, so run each in its own task.
        tiled_df = tiled_df.repartitionById(self.tiles, "tile")
        return mapped_groups(
            tiled_df,
            ["tile"],
            lambda tile: list(map(build_row, _score_tile(tile, self.width))),
            schema,
        )


def _score_tile(tile: pa.Table, width: int) -> Iterator[_AnchorScores]:
    tile = tile.append_column(
        "class", pc.index_in(tile["label"], tile["label"].unique())
    )
    anchors = tile.filter(tile["is_anchor"])
    candidates = tile.filter(pc.invert(tile["is_anchor"])).sort_by("id")
    queries = as_matrix(anchors["vector"], width)
    vectors = as_matrix(candidates["vector"], width)
    dtype = select_exact_dtype(queries, vectors)
    queries = queries.astype(dtype)
    vectors = vectors.astype(dtype)
    ids = candidates["id"].to_numpy()
    classes = candidates["class"].to_numpy()
    batch_size = _SCORES_PER_MATMUL // (len(ids) + 1) + 1
    for start in range(0, len(queries), batch_size):
        score_matrix = (queries[start : start + batch_size] @ vectors.T).astype(
            np.int64
        )
        for anchor, scores in zip(
            anchors.drop_columns("vector").slice(start, batch_size).to_pylist(),
            score_matrix,
            strict=True,
        ):
            same_label = classes == anchor["class"]
            yield _AnchorScores(
                anchor, ids, scores, same_label & (ids != anchor["id"]), ~same_label
            )


def _with_positive_scores(
    vectors_df: DataFrame, grid: _Grid, quota: MiningConfig
) -> DataFrame:
    """Return anchors that have at least one positive, adding the ``positive_scores`` that define their windows."""

    def get_top_positive_scores(scored: _AnchorScores) -> dict:
        return {
            "id": scored.anchor["id"],
            "scores": scored.scores[scored.best(scored.is_positive, quota.positives)],
        }

    anchors_df = vectors_df.filter("is_anchor")
    top_scores_df = (
        grid.sweep(
            anchors_df,
            vectors_df,
            get_top_positive_scores,
            "id bigint, scores array<bigint>",
        )
        .select("id", explode("scores").alias("score"))
        .withColumn(
            "place", row_number().over(Window.partitionBy("id").orderBy(desc("score")))
        )
        .filter(col("place") <= quota.positives)
    )
    return anchors_df.join(
        top_scores_df.groupBy("id").agg(collect_set("score").alias("positive_scores")),
        "id",
    )


def _select_candidate_pairs(quota: MiningConfig, scored: _AnchorScores) -> dict:
    """Return the concatenated sort keys of the tile's top positives and its top negatives in each window."""
    positive_mask = scored.is_positive & (
        scored.scores >= min(scored.anchor["positive_scores"])
    )
    top_indices = [scored.best(positive_mask, quota.positives)]
    for min_score, max_score in map(quota.window, scored.anchor["positive_scores"]):
        negative_mask = (
            scored.is_negative
            & (scored.scores >= min_score)
            & (scored.scores <= max_score)
        )
        top_indices.append(scored.best(negative_mask, quota.negatives))
    unique_indices = np.unique(np.concatenate(top_indices))
    columns = (
        values[unique_indices].tolist()
        for values in (scored.scores, scored.is_negative, scored.ids)
    )
    return {
        "keys": b"".join(
            Pair(scored.anchor["id"], *fields).packed()
            for fields in zip(*columns, strict=True)
        )
    }


def _iter_sort_keys(row: tuple[bytes]) -> Iterator[tuple[bytes, None]]:
    keys = bytes(row[0])
    return (
        (keys[start : start + _SORT_KEY.size], None)
        for start in range(0, len(keys), _SORT_KEY.size)
    )


def _hash_anchor(key: bytes) -> int:
    return zlib.crc32(key[:8])
