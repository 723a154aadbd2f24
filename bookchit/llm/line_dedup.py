"""Corpus-wide line deduplication by exact match or bounded edit distance.

1. Deduplicate identical lines, keeping the earliest occurrence.
2. A line can have a near-duplicate only if it shares one of ``max_edits + 1`` segments with a different line. The few
   that do emit all their deletion variants as hashed join keys, in tasks sized by the estimated variant count.
3. Join on variant, pairing each line with only the earliest compatible line per key to avoid an all-pairs join.
4. Verify the edit distance of each candidate pair on the actual text.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from bookchit.llm.batches import apply_arrow_udf, map_arrow_partitions, iter_rows
from bookchit.llm.columns import (
    WORD_PATTERN,
    fingerprint,
    index_range,
    let,
    left_join_lookup,
)
from bookchit.llm.edits import deletion_variants, is_within_edit_distance
from bookchit.llm.scratch import frees_shuffles
from bookchit.operators.joins import broadcast_if_few_rows, lookup
from bookchit.operators.ordered import RunningSum, with_row_number, with_running_values
from bookchit.operators.rows import make_struct
from bookchit.workspace import (
    checkpoint,
    keeps_only_result,
    materialize,
    materialize_and_measure,
)

VARIANTS_PER_TASK = 750_000
_VARIANTS_PER_BATCH = 500_000
_MAX_TASKS = 1 << 18


def deduplicate_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove from ``text`` every line within ``max_edits`` character edits of any earlier line, even a removed one.

    Lines are delimited by ``\\n`` and may be of any length. They are ordered by ``doc_id`` (numeric or string, nulls
    last), then by position; different texts that share an id are ordered by hash. Blank lines are always kept, and null
    and empty texts are unchanged. Rows with the same id and text are treated as one document and get the same result.
    Adds ``removed_lines``, the zero-based numbers of the removed lines. All other columns are preserved, and empty
    input returns no rows.

    The edit limit is independent of line length. With one edit, ``Chapter 2`` is a duplicate of ``Chapter 1``, and all
    single-character lines are duplicates of each other. Pass ``max_edits=0`` if such short lines matter.

    A line of ``n`` characters that passes the segment filter has about ``(2n) ** max_edits / max_edits!`` variants.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")

    def join_remaining_lines(lines: Column) -> Column:
        indices = array_except(index_range(size(lines)), "removed_lines")
        return array_join(transform(indices, lambda i: lines[i]), "\n")

    is_unchanged = isnull("removed_lines")
    return left_join_lookup(
        docs, _document_key(), _find_lines_to_remove(docs, max_edits)
    ).withColumns(
        {
            "text": when(is_unchanged, col("text")).otherwise(
                let(split("text", "\n"), join_remaining_lines)
            ),
            "removed_lines": when(is_unchanged, array()).otherwise(
                col("removed_lines")
            ),
        }
    )


def drop_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Apply :func:`deduplicate_lines`, keeping the input columns and dropping documents that lose all their words."""
    row_without_text = struct("*").withField("text", lit(""))
    cleaned = deduplicate_lines(
        docs.select("doc_id", "text", row_without_text.alias("row")), max_edits
    )
    remaining = cleaned.filter(
        (size("removed_lines") == 0) | col("text").rlike(WORD_PATTERN)
    )
    return remaining.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def repartition_by_variants(
    lines: DataFrame, max_edits: int, variants_per_task: int = VARIANTS_PER_TASK
) -> DataFrame:
    """Repartition ``rank`` and ``text`` so that each partition emits about ``variants_per_task`` variants.

    A single long line can exceed that target. Each line is only a few bytes of input but expands to hundreds of rows in
    the next step, so partitions sized by input bytes would spill.
    """
    variant_counts = [lit(1.0)]
    for edits in range(max_edits):
        variant_counts.append(
            variant_counts[-1]
            * 2
            * greatest(F.length("text") - edits, lit(0))
            / (edits + 1)
        )
    estimated_count = least(sum(variant_counts), lit(variants_per_task)).cast("bigint")
    n_partitions = math.ceil(
        (lines.agg(F.sum(estimated_count)).first()[0] or 1) / variants_per_task
    )
    cumulative = with_running_values(
        lines.select("rank", "text"),
        [],
        ["rank"],
        {"so_far": RunningSum(estimated_count)},
    )
    partition_id = floor((col("so_far") - 1) / variants_per_task) % _MAX_TASKS
    return cumulative.repartitionById(
        min(n_partitions, _MAX_TASKS), partition_id.cast("int")
    ).drop("so_far")


def _document_key() -> Column:
    """Return a key that identifies a document and defines its sort order."""
    return make_struct(
        no_id=isnull("doc_id"), doc_id="doc_id", version=xxhash64("text")
    )


@frees_shuffles
@keeps_only_result
def _find_lines_to_remove(docs: DataFrame, max_edits: int) -> DataFrame:
    """Return ``key`` and ``removed_lines`` for each document that has lines to remove."""
    lines = (
        docs.select(_document_key().alias("key"), "text")
        .select("key", posexplode(split("text", "\n")).alias("number", "text"))
        .filter(col("text").rlike(WORD_PATTERN))
        .select(
            fingerprint("text").alias("line"),
            struct("key", "number").alias("place"),
            "text",
        )
    )
    with_length = lines.withColumn("length", F.length("text"))
    occurrences = materialize(
        with_length.select("line", "place", _segment_keys(max_edits).alias("segments")),
        "lines",
    )
    candidates = with_row_number(
        _find_candidate_lines(lines, occurrences), ["first"], "rank"
    )
    line_stats = occurrences.groupBy("line").agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )
    near_duplicates = _find_near_duplicates(candidates, max_edits).withColumn(
        "near", lit(True)
    )
    duplicates = line_stats.filter("copies > 1").join(near_duplicates, "line", "full")
    return (
        lookup(occurrences, duplicates, "line", "inner")
        .filter("near OR place != first")
        .groupBy("place.key")
        .agg(sort_array(collect_set("place.number")).alias("removed_lines"))
    )


def _segment_keys(max_edits: int) -> Column:
    """Build blocking keys such that any two lines within ``max_edits`` share one (Li, Deng, Wang and Feng, 2011).

    If the longer line is split into ``max_edits + 1`` segments, at least one is unedited and has no more edits than
    segments on either side of it. Each line therefore emits keys for every possible length of the longer line and
    every shift allowed by that constraint.
    """
    n_segments, keys = max_edits + 1, []
    for length_diff in range(n_segments):
        length = col("length") + length_diff
        for segment in range(n_segments):
            start, end = (
                floor(length / n_segments * i + 0.5).cast("int")
                for i in (segment, segment + 1)
            )
            n_after = max_edits - segment
            for shift in range(
                max(-segment, -length_diff - n_after),
                min(segment, n_after - length_diff) + 1,
            ):
                keys.append(
                    xxhash64(
                        length,
                        lit(segment),
                        substring("text", start + shift + 1, end - start),
                    )
                )
    return array(*keys)


def _find_candidate_lines(lines: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return ``line``, ``text`` and ``first`` position of each distinct line that shares a segment key with another."""
    keyed = occurrences.select("line", explode("segments").alias("segment"))
    shared = (
        keyed.groupBy("segment")
        .agg((F.min("line.high") < F.max("line.high")).alias("shared"))
        .filter("shared")
    )
    candidates = (
        lookup(keyed, _broadcast_if_small(shared), "segment", "left_semi")
        .select("line")
        .distinct()
    )
    matched = lookup(lines, _broadcast_if_small(candidates), "line", "left_semi")
    return materialize(
        matched.groupBy("line", "text").agg(F.min("place").alias("first")), "suspects"
    )


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return each ``line`` that is within ``max_edits`` of a line with a lower ``rank``."""
    schema = "rank bigint, closed int, spare int, variants array<bigint>"
    variants = checkpoint(
        map_arrow_partitions(
            repartition_by_variants(candidates, max_edits),
            partial(_generate_variants, max_edits),
            schema,
        )
    )
    variants = variants.select(
        "rank", "closed", "spare", explode("variants").alias("variant")
    )
    min_ranks = [
        F.min(when(col("closed") <= edit_budget, col("rank")))
        for edit_budget in range(max_edits + 1)
    ]
    variant_stats = variants.groupBy("variant").agg(
        array(*min_ranks).alias("earliest_by_spare"),
        (F.min("rank") < F.max("rank")).alias("shared"),
    )
    rank_pairs = (
        lookup(
            variants,
            _broadcast_if_small(variant_stats.filter("shared")),
            "variant",
            "inner",
        )
        .select("rank", col("earliest_by_spare")[col("spare")].alias("earlier"))
        .filter("earlier < rank")
        .distinct()
    )
    earlier_lines = candidates.select(
        col("rank").alias("earlier"), col("text").alias("earlier_text")
    )
    pairs = lookup(
        lookup(rank_pairs, candidates, "rank", "inner"),
        earlier_lines,
        "earlier",
        "inner",
    )
    is_match = apply_arrow_udf(
        pairs.sparkSession,
        partial(_verify_pairs, max_edits),
        array("text", "earlier_text"),
        "boolean",
    )
    return pairs.filter(is_match).select("line").distinct()


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    df, metrics = materialize_and_measure(df, "lookup", rows=count("*"))
    return broadcast_if_few_rows(df, metrics["rows"])


def _generate_variants(
    max_edits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[dict]]:
    rows, n_variants = [], 0
    for line in iter_rows(batches):
        for hashes, n_closed, n_open in deletion_variants(line["text"], max_edits):
            # Drop consecutive duplicates: deleting any character in a run of identical ones gives the same variant.
            hashes = hashes[np.diff(hashes, prepend=hashes[:1] + 1) != 0]
            edit_budget = max_edits - n_closed - n_open
            rows.append(
                {
                    "rank": line["rank"],
                    "closed": n_closed,
                    "spare": edit_budget,
                    "variants": hashes,
                }
            )
            if (n_variants := n_variants + len(hashes)) >= _VARIANTS_PER_BATCH:
                yield rows
                rows, n_variants = [], 0
    yield rows


def _verify_pairs(max_edits: int, pairs: pa.ListArray) -> list[bool]:
    return [
        is_within_edit_distance(left, right, max_edits)
        for left, right in pairs.to_pylist()
    ]
