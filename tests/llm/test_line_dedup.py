"""Test that line deduplication matches a brute-force comparison of each line with all earlier lines."""

import math
from collections import Counter
from itertools import product
from random import Random

import pytest

from bookchit.llm.edits import deletion_variants, is_within_edit_distance
from bookchit.llm.line_dedup import (
    deduplicate_lines,
    drop_repeated_lines,
    repartition_by_variants,
)
from bookchit.operators import joins
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_rows_equal, make_df


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_deletion_variants_match_iff_within_edit_distance(max_edits):
    lines = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product("a😀", repeat=length)
    ]
    variants_by_line = {line: {} for line in lines}
    for line in lines:
        for hashes, n_deletions, n_wildcards in deletion_variants(line, max_edits):
            variants_by_line[line] |= dict.fromkeys(
                hashes.tolist(), (n_deletions, n_wildcards)
            )
    for left, right in product(lines, repeat=2):
        shared_variants = variants_by_line[left].keys() & variants_by_line[right].keys()
        is_match = any(
            sum(variants_by_line[left][variant]) + variants_by_line[right][variant][0]
            <= max_edits
            for variant in shared_variants
        )
        assert (
            is_match
            == is_within_edit_distance(left, right, max_edits)
            == (edit_distance(left, right) <= max_edits)
        )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_deduplicate_lines_matches_brute_force(cluster_like, side_by_side, max_edits):
    def check(max_edits):
        rng = Random(max_edits)

        def random_line():
            chars = list(generate_text(rng.randrange(12), rng.choice([1, 3]), 100))
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                position = rng.randrange(len(chars) + 1)
                chars[position : position + rng.randrange(2)] = rng.choice(
                    ["", "x", "é", " "]
                )
            return rng.choice(["".join(chars)] * 9 + ["", " "])

        rows = [
            (doc_id, "\n".join(random_line() for _ in range(rng.randrange(1, 8))))
            for doc_id in range(-5, 45)
        ]
        seen, expected = [], []
        for doc_id, text in rows:
            retained_lines, removed_line_numbers = [], []
            for line_number, line in enumerate(text.split("\n")):
                is_duplicate = words_of(line) and any(
                    edit_distance(line, seen_line) <= max_edits for seen_line in seen
                )
                (
                    removed_line_numbers.append(line_number)
                    if is_duplicate
                    else retained_lines.append(line)
                )
                seen += [line] if words_of(line) else []
            expected.append((doc_id, "\n".join(retained_lines), removed_line_numbers))
        assert_rows_equal(
            deduplicate_lines(documents(cluster_like, rows), max_edits), expected
        )

    side_by_side(check)


def test_edge_case_rows_and_very_long_lines_without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(joins, "FEW_ROWS", -1)
    long_line = generate_text("long", 20_000)
    separator = "-" * 50_000
    cases = [
        (None, "first line\nonly here", "only here"),
        (1, "first line\n\n \nfirst line\n", "first line\n\n \n"),
        (1, "first line\n\n \nfirst line\n", "first line\n\n \n"),
        (2, f"{long_line}\n{separator}", f"{long_line}\n{separator}"),
        (3, f"{long_line[:999]}?{long_line[1000:]}\n{separator}-\nkept", "kept"),
        (4, f"?{long_line}?", f"?{long_line}?"),
        (5, None, None),
        (6, "", ""),
    ]
    docs = documents(spark, [case[:2] for case in cases] + [(7, "first lime\n")])
    result = drop_repeated_lines(with_clashing_columns(docs, "removed_lines")).collect()
    assert_rows_equal([row[:2] for row in result], [case[::2] for case in cases])
    assert_clashing_columns_preserved(result)


def test_supports_string_ids_and_clashing_column_names(spark):
    docs = make_df(
        spark,
        "doc_id string, text string",
        [("b", "shared\nsecond"), ("a", "shared"), (None, "second")],
    )
    result = deduplicate_lines(docs.selectExpr("*", "1 AS _their_key")).drop(
        "removed_lines"
    )
    assert_rows_equal(result, [("a", "shared", 1), ("b", "second", 1), (None, "", 1)])


@pytest.mark.parametrize(("max_edits", "per_task"), [(1, 2000), (2, 80_000)])
def test_partitions_are_sized_by_variant_count(cluster_like, max_edits, per_task):
    lines = make_df(
        cluster_like,
        "rank bigint, text string",
        [(n, "x" * (100 if n < 60 else 5)) for n in range(600)],
    )
    repartitioned_df = repartition_by_variants(lines, max_edits, per_task)
    variant_counts = Counter()
    for partition_id, text in repartitioned_df.selectExpr(
        "spark_partition_id()", "text"
    ).collect():
        variant_counts[partition_id] += sum(
            len(hashes) for hashes, _, _ in deletion_variants(text, max_edits)
        )
    assert (
        len(variant_counts) == math.ceil(variant_counts.total() / per_task)
        and max(variant_counts.values()) <= 1.3 * per_task
    )


def test_empty_input_returns_empty_result(spark):
    assert deduplicate_lines(documents(spark, [])).isEmpty()
