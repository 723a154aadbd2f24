"""Filter documents by quality using interpretable rules learned from labelled examples.

Statistics and rules are row-level built-in Spark expressions, so the corpus is evaluated in one scan with no shuffle
or Python UDF. Words are delimited by ASCII whitespace; null text is treated as empty.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    every,
    explode,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log1p,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    some,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from bookchit.llm.columns import WORD_PATTERN, let, text_or_empty, with_struct_fields
from bookchit.llm.decision_list import Rule, first_matching_rule, learn_rules
from bookchit.operators.joins import broadcast_if_few_rows, filter_not_null
from bookchit.operators.rows import make_struct

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
_OUTPUT_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_precision: float = 0.7,
) -> tuple[Rule, ...]:
    """Fit an ordered list of rules that reject documents resembling those with ``quality`` 0 in ``labels``.

    Trains on at most ``max_examples`` labelled documents, sampled by a hash of ``doc_id``. Null ids, null labels and
    ids with conflicting labels are dropped, and rows are deduplicated. Documents that fail the base checks are already
    rejected, so they are excluded. Unless both classes are present, the list is empty and rejects nothing.
    """
    sample_order = xxhash64("doc_id"), "doc_id"
    has_bad_label = col("quality").cast("int") == 0
    sampled_labels = (
        filter_not_null(labels, "doc_id", "quality")
        .groupBy("doc_id")
        .agg(every(has_bad_label).alias("bad"), some(has_bad_label).alias("ever_bad"))
        .filter("bad = ever_bad")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(
        broadcast_if_few_rows(sampled_labels, max_examples), "doc_id"
    )
    features = labelled.select(
        "doc_id", "bad", inline(array(_quality_struct(())))
    ).filter("NOT base_failed")
    examples = sorted(
        features.groupBy("doc_id", "bad")
        .agg(F.min("statistics").alias("statistics"))
        .collect()
    )
    feature_names = features.schema["statistics"].dataType.names
    feature_matrix = np.array([row.statistics for row in examples], float).reshape(
        -1, len(feature_names)
    )
    is_bad = np.array([row.bad for row in examples], bool)
    return learn_rules(
        dict(zip(feature_names, feature_matrix.T, strict=True)), is_bad, min_precision
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add counts, statistics and the quality filter result, computed over each document's full text.

    - ``n_words``: word count; ``word_chars``: code points in words; ``n_symbols``: count of ``#*$%&|<>`` characters;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a 5-gram that occurs at least twice;
    - ``statistics``: the features used by the rules; a ratio is 0 if its denominator is 0;
    - ``base_failed``: fewer than 10 words (including null and empty texts), or over 20 percent repeated words;
    - ``rejected_by``: ``base``, the first matching rule in ``rules``, or null; ``kept``: whether ``rejected_by`` is null.

    A statistic equal to a threshold does not exceed it. Returns one row per input row, including duplicates; empty
    input gives empty output. Existing columns with these names are overwritten, and all others are preserved.
    """
    # The generator blocks predicate pushdown, which would make Spark compute the statistics twice.
    return with_struct_fields(docs, explode(array(_quality_struct(rules)))).withColumn(
        "kept", isnull("rejected_by")
    )


def keep_good_documents(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Filter ``docs`` to the rows that pass :func:`evaluate_quality`, without adding columns."""
    return docs.filter(_quality_struct(rules)["rejected_by"].isNull())


def _quality_struct(rules: Sequence[Rule]) -> Column:
    def build_result(counts: Column, statistics: Column) -> Column:
        n_words = counts["n_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        return make_struct(
            **{name: counts[name] for name in _OUTPUT_COUNT_COLUMNS},
            statistics=statistics,
            base_failed=base_failed,
            rejected_by=when(base_failed, "base").otherwise(
                first_matching_rule(rules, statistics)
            ),
        )

    text = text_or_empty()
    pieces = make_struct(
        words=regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        # Strip lowercase letters and spaces once so the character class counts scan a much shorter string.
        marks=regexp_replace(text, "[a-z ]+", ""),
    )
    return let(
        let(pieces, _text_counts),
        lambda counts: let(_text_statistics(counts), partial(build_result, counts)),
    )


def _text_counts(pieces: Column) -> Column:
    words = pieces["words"]
    lines = pieces["lines"]
    marks = pieces["marks"]
    counts = {
        "n_words": size(words),
        "n_distinct_words": size(array_distinct(words)),
        "word_chars": F.length(concat_ws("", words)),
        "n_symbols": regexp_count(marks, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(marks, lit(r"\p{Lu}")),
        "n_digits": regexp_count(marks, lit("[0-9]")),
        "n_stops": regexp_count(marks, lit("[.!?]")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    return make_struct(**{name: count.cast("bigint") for name, count in counts.items()})


def _text_statistics(counts: Column) -> Column:
    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return make_struct(
        symbols_per_word=ratio("n_symbols", "n_words"),
        capital_share=ratio("n_capitals", "word_chars"),
        digit_share=ratio("n_digits", "word_chars"),
        stops_per_word=ratio("n_stops", "n_words"),
        repeated_line_share=ratio("n_dup_lines", "n_lines"),
        repeated_word_share=ratio("n_repeat_words", "n_words"),
        # Herdan's C (log type-token ratio). The plain type-token ratio falls with length and would penalise long texts.
        word_variety=log1p(counts["n_distinct_words"])
        / log1p(greatest(counts["n_words"], lit(1))),
        mean_word_length=ratio("word_chars", "n_words"),
        words_per_line=ratio("n_words", "n_lines"),
        words=counts["n_words"].cast("double"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams: sort to make duplicates adjacent, then compute coverage from their sorted offsets."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def matches_neighbour(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, index - 1)["window"],
                get(sorted_ngrams, index + 1)["window"],
            )

        return sort_array(F.filter(sorted_ngrams, matches_neighbour)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, index: least(
                get(starts, index + 1) - start, lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    def count_from_ngrams(ngrams: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(
                ngrams, lambda ngram, start: make_struct(window=ngram, start=start)
            )
        )
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(
            let(let(sorted_ngrams, find_duplicate_starts), count_covered_words)
        )

    ngram_pattern = f" (?=({' '.join(['[^ ]++'] * REPEAT_WINDOW)}))"
    return let(
        regexp_extract_all(concat_ws(" ", lit(""), words), lit(ngram_pattern), 1),
        count_from_ngrams,
    )
