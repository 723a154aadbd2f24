"""Detect and remove benchmark contamination in training documents.

Documents and benchmark items are normalised the same way: A-Z is lower-cased, and non-alphanumeric ASCII characters
separate words. Each document's words are streamed through a generalised suffix automaton of the items, which gives the
longest match ending at each word. The automata are built in Spark tasks as flat arrays of bounded size, then broadcast.
A benchmark too large for one automaton needs one corpus scan per automaton. Only the hits from those scans are
materialised; the corpus itself is never written.
"""

import math
import pickle
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from bookchit.llm.batches import apply_arrow_udf, mapped_groups
from bookchit.llm.columns import (
    fingerprint,
    index_range,
    let,
    unique_column_name,
    with_struct_fields,
    left_join_lookup,
)
from bookchit.llm.suffix_automaton import ROOT, SuffixAutomaton
from bookchit.llm.words import SPACE_AND_PUNCTUATION, splitmix64_mix, split_words
from bookchit.operators.rows import make_struct, union_by_name
from bookchit.workspace import checkpoint_and_measure, materialize

BenchmarkItems = tuple[tuple[str | None, str], ...]
CHARS_PER_AUTOMATON = 24_000_000
_CHUNK_BYTES = 4 << 20
_BITS_PER_BIGRAM = 32
_UINT32_MASK = (1 << 32) - 1
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_MATCH_SCHEMA = "struct<n_words: bigint, longest_match: bigint, hit_words: array<int>, item_ids: array<string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    chars_per_automaton: int = CHARS_PER_AUTOMATON,
) -> DataFrame:
    """Annotate each document with its overlap with the items (``item_id``, ``text``) in ``benchmark``.

    A match qualifies if it spans at least ``min_words`` words, or ``min_coverage`` of its item's words. Added columns:

    - ``n_words`` and ``n_hit``: the total word count and the number of words in qualifying matches;
    - ``hit_words``: the zero-based positions of the matched words, in ascending order;
    - ``longest_match``: the length in words of the longest qualifying match, or 0. A match that qualifies only by
      coverage is reported as the number of words needed to reach that coverage;
    - ``item_ids``: the distinct ids of the matched items, as sorted strings. Items with null ids match but are omitted.

    Texts are searched in full regardless of length. Null and empty texts have no words, in either input. Duplicate
    items count once, while duplicate documents each keep their row. Existing columns are preserved unless they have
    one of the five output names. Empty input gives empty output, and an empty benchmark matches nothing.

    Each automaton indexes about ``chars_per_automaton`` characters at roughly ten bytes per character, which bounds
    broadcast size and task memory. A larger benchmark takes multiple passes and gives the same result.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1"
        )
    spark = docs.sparkSession

    def find_matches(matcher: Broadcast) -> Column:
        return apply_arrow_udf(
            spark, lambda texts: matcher.value.search(texts), col("text"), _MATCH_SCHEMA
        )

    matchers = map(
        spark.sparkContext.broadcast,
        _iter_matchers(benchmark, min_words, min_coverage, chars_per_automaton),
    )
    matcher, previous_hits = next(matchers), []
    for next_matcher in matchers:
        hits_df = docs.select(
            fingerprint("text").alias("key"), find_matches(matcher).alias("found")
        ).select("key", "found.*")
        previous_hits.append(
            materialize(hits_df.filter("longest_match > 0").distinct(), "hits")
        )
        matcher.destroy()
        matcher = next_matcher
    annotated_df = _merge_match_results(docs, find_matches(matcher), previous_hits)
    return annotated_df.withColumn("n_hit", size("hit_words").cast("bigint"))


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, max_hit_share: float = 0.5, **match_options
) -> DataFrame:
    """Remove the passages that :func:`find_contamination` finds with ``match_options``, keeping the same columns.

    Each passage, from its first word to its last, is replaced with an ellipsis, which also prevents the surrounding
    words from forming a new match. A document is dropped if more than ``max_hit_share`` of its words are matched.
    Texts without matches, including nulls, are unchanged.
    """
    annotated_df = find_contamination(
        docs.select(struct("*").alias("row"), "text"), benchmark, **match_options
    )
    annotated_df = annotated_df.filter(col("n_hit") <= max_hit_share * col("n_words"))
    pieces = regexp_extract_all(
        "row.text", lit(f"[{_SEPARATORS}]*+[^{_SEPARATORS}]*+"), 0
    )
    cleaned_text = when(
        col("n_hit") > 0, let(pieces, _remove_matched_passages)
    ).otherwise(col("row.text"))
    return annotated_df.select(
        col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _remove_matched_passages(pieces: Column) -> Column:
    """Rebuild a text from ``pieces`` (words with leading separators), with an ellipsis for each matched passage."""

    def replace_with_ellipsis(pos: Column) -> Column:
        return make_struct(
            place=pos, text=regexp_replace(pieces[pos], f"[^{_SEPARATORS}]+", "…")
        )

    unmatched_positions = array_except(index_range(size(pieces)), "hit_words")
    passage_starts = array_except(
        "hit_words", transform("hit_words", lambda pos: pos + 1)
    )
    parts = transform(
        unmatched_positions, lambda pos: make_struct(place=pos, text=pieces[pos])
    ), transform(passage_starts, replace_with_ellipsis)
    return array_join(sort_array(concat(*parts))["text"], "")


def _iter_matchers(
    benchmark: DataFrame, min_words: int, min_coverage: float, chars_per_automaton: int
) -> Iterator["ItemMatcher"]:
    """Yield a matcher per block of distinct items, at least one. They are built in parallel and collected lazily."""
    items_df = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter("text != ''")
        .distinct()
    )
    n_blocks = math.ceil(
        (items_df.agg(F.sum(F.length("text"))).first()[0] or 1) / chars_per_automaton
    )
    partitioned_df = items_df.withColumn(
        "block", pmod(F.hash("item_id", "text"), n_blocks)
    ).repartitionById(n_blocks, "block")
    build_matcher = partial(_build_serialized_matcher, min_words, min_coverage)
    chunks_df = mapped_groups(
        partitioned_df, ["block"], build_matcher, "block int, at bigint, data binary"
    )
    chunks_df, metrics = checkpoint_and_measure(chunks_df, blocks=collect_set("block"))
    for block in metrics["blocks"]:
        yield pickle.loads(
            b"".join(
                chunk.data
                for chunk in sorted(chunks_df.filter(col("block") == block).collect())
            )
        )
    if not metrics["blocks"]:
        yield ItemMatcher((), min_words, min_coverage)


def _build_serialized_matcher(
    min_words: int, min_coverage: float, block: pa.Table
) -> dict:
    items = tuple(
        zip(block["item_id"].to_pylist(), block["text"].to_pylist(), strict=True)
    )
    serialized = memoryview(pickle.dumps(ItemMatcher(items, min_words, min_coverage)))
    starts = range(0, len(serialized), _CHUNK_BYTES)
    chunks = [serialized[start : start + _CHUNK_BYTES] for start in starts]
    return {
        "block": pa.repeat(block["block"][0], len(chunks)),
        "at": starts,
        "data": chunks,
    }


def _merge_match_results(
    docs: DataFrame, latest: Column, previous_hits: list[DataFrame]
) -> DataFrame:
    """Add the fields of ``latest``, merged with results from previous passes. Each pass has at most one row per text."""
    if not previous_hits:
        return with_struct_fields(docs, latest)
    latest_name = unique_column_name(docs, "findings")
    previous_name = unique_column_name(docs, "found")
    previous_results = collect_list(
        struct("n_words", "longest_match", "hit_words", "item_ids")
    ).alias(previous_name)
    hits_by_text_df = materialize(
        union_by_name(*previous_hits).groupBy("key").agg(previous_results),
        "hits-by-text",
    )
    docs = left_join_lookup(
        docs.withColumn(latest_name, latest), fingerprint("text"), hits_by_text_df
    )
    all_results = array_append(coalesce(previous_name, F.array()), col(latest_name))
    merged = make_struct(
        n_words=col(latest_name)["n_words"],
        longest_match=array_max(all_results["longest_match"]),
        **{
            name: sort_array(array_distinct(flatten(all_results[name])))
            for name in ("hit_words", "item_ids")
        },
    )
    return with_struct_fields(docs, merged).drop(latest_name, previous_name)


class ItemMatcher:
    """A suffix automaton of benchmark items, marked with their *windows*: the shortest qualifying word n-grams."""

    def __init__(self, items: BenchmarkItems, min_words: int, min_coverage: float):
        words = split_words(
            pa.array([text for _, text in items], pa.string()), SPACE_AND_PUNCTUATION
        )
        sequences = [
            memoryview(words.codes[start:end]) for start, end in pairwise(words.bounds)
        ]
        self._vocabulary = words.vocabulary
        self._automaton = SuffixAutomaton(sequences)
        self._min_words = min_words
        self._item_ids = [item_id for item_id, _ in items]
        # Each window is packed as state << 32 | width, and appears in the sorted array once per item that has it.
        windows, item_indices = array("q"), array("i")
        for item_index, sequence in enumerate(sequences):
            width = min(
                min_words, math.ceil(Fraction(str(min_coverage)) * len(sequence))
            )
            item_windows = {
                state << 32 | width
                for state, length in self._automaton.matches(sequence, width)
                if length == width
            }
            windows.extend(item_windows)
            item_indices.extend([item_index] * len(item_windows))
        order = np.argsort(windows)
        self._windows = np.asarray(windows)[order]
        self._owners = np.asarray(item_indices)[order]
        self._narrowest = (self._windows & _UINT32_MASK).min(initial=min_words)
        self._nearest_marked = self._automaton.nearest_among(self._windows >> 32)
        self._bigrams = np.zeros(
            1 << (len(words.codes) * _BITS_PER_BIGRAM // 16).bit_length(), np.uint8
        )
        np.bitwise_or.at(
            self._bigrams, *self._bits_of_bigrams(words.codes.astype(np.int64))
        )

    def search(self, texts: pa.Array) -> list[tuple]:
        """Return the word count, longest match length, matched word positions and item ids for each text."""
        words = split_words(texts, SPACE_AND_PUNCTUATION)
        tokens = words.places_in(self._vocabulary).astype(np.int64)[words.codes]
        starts, ends = self._stretches(tokens, words.bounds)
        span_offsets = np.searchsorted(starts, words.bounds).tolist()
        return [
            self._findings(
                tokens[begin:end], starts[first:last] - begin, ends[first:last] - begin
            )
            for (begin, end), (first, last) in zip(
                pairwise(words.bounds.tolist()), pairwise(span_offsets), strict=True
            )
        ]

    def _stretches(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate spans to scan. No match crosses a bigram absent from all items, so most text is skipped."""
        is_break = np.ones(len(tokens) + 1, bool)
        byte_indices, bit_masks = self._bits_of_bigrams(tokens)
        # Isolate out-of-vocabulary words even on a bigram hash collision, since a span starting with one is skipped.
        is_break[1:-1] = (
            (self._bigrams[byte_indices] & bit_masks == 0)
            | (tokens[:-1] < 0)
            | (tokens[1:] < 0)
        )
        is_break[bounds] = True
        breaks = np.flatnonzero(is_break)
        is_candidate = (np.diff(breaks) >= self._narrowest) & (tokens[breaks[:-1]] >= 0)
        return breaks[:-1][is_candidate], breaks[1:][is_candidate]

    def _bits_of_bigrams(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash each bigram to a byte index and bit mask. Collisions only make candidate spans longer than necessary."""
        hashes = splitmix64_mix((tokens[:-1] << 32 | tokens[1:]).view(np.uint64)).view(
            np.int64
        )
        return hashes >> 3 & len(self._bigrams) - 1, np.uint8(1) << (hashes & 7).astype(
            np.uint8
        )

    def _findings(
        self, tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple:
        hit_words = set()
        windows = set()
        longest_match = 0
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            for match_end, (state, length) in enumerate(
                self._automaton.matches(tokens[start:end].tolist()), start + 1
            ):
                for window in self._windows_ending(state, length):
                    windows.add(window)
                    width = window & _UINT32_MASK
                    hit_words.update(range(match_end - width, match_end))
                    # A match shorter than min_words may come from another item, for which it does not qualify.
                    longest_match = max(
                        longest_match, length if length >= self._min_words else width
                    )
        items_per_window = (
            self._owners[slice(*np.searchsorted(self._windows, [window, window + 1]))]
            for window in windows
        )
        item_ids = {
            self._item_ids[index]
            for item_indices in items_per_window
            for index in item_indices.tolist()
        }
        return len(tokens), longest_match, sorted(hit_words), sorted(item_ids - {None})

    def _windows_ending(self, state: int, length: int) -> Iterator[int]:
        """Yield the windows that are suffixes of the current match."""
        windows = memoryview(self._windows)
        while (state := self._nearest_marked.item(state)) != ROOT:
            pos = bisect_left(windows, state << 32)
            while pos < len(windows) and windows[pos] <= state << 32 | length:
                yield windows[pos]
                pos = bisect_right(windows, windows[pos], pos)
            state = self._automaton.link.item(state)
