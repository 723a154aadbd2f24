"""Test that mined triplets match a brute-force all-pairs reference, regardless of how the pairs are tiled."""

import math
from fractions import Fraction
from itertools import count, islice
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from bookchit.llm.hard_negatives import (
    Pair,
    MiningConfig,
    mine_hard_negatives,
    stream_triplets,
)
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_rows_equal, make_df

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label string"
LONGS = st.integers(-(2**63), 2**63 - 1)
EDGE_CASE_VECTORS = [
    (1000, None, "a"),
    (1010, [1.0, None, 0.0], "a"),
    (1020, [math.nan, 0.0, 0.0], "a"),
    (1030, [0.0, -math.inf, 0.0], "b"),
    (1040, [0.01, 0.01, 0.01], None),
    (None, [0.01, 0.01, 0.01], "a"),
    (1050, [], "a"),
    (1060, [0.02], "b"),
    (-70, [0.0, 0.0, 0.0], "b"),
    (1080, [0.02, 0.01, 0.0], "a"),
    (1080, [0.02, 0.01, 0.0], "a"),
    (1090, [0.02, 0.02, 0.0], "b"),
    (1090, [0.0, 0.02, 0.01], "a"),
    (1100, [0.01, 0.01, 0.01], "alone"),
]


def random_rows(seed, n_rows, spread=0.02):
    rng = Random(seed)
    return [
        (n, [rng.uniform(-spread, spread) for _ in range(3)], rng.choice("aaabc"))
        for n in range(n_rows)
    ]


def reference_triplets(rows, positives=5, negatives=10, band=(30, 90)):
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            row = label, [math.floor(256 * x) for x in vector]
            valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    for anchor_id, (label, vector) in valid_rows.items():
        scores = {
            i: sum(x * y for x, y in zip(vector, other, strict=False))
            for i, (_, other) in valid_rows.items()
        }
        ranked_ids = (
            sorted(valid_rows.keys() - {anchor_id}, key=lambda i: (-scores[i], i))
            if anchor_id % 10 == 0
            else []
        )
        for positive_id in [i for i in ranked_ids if valid_rows[i][0] == label][
            :positives
        ]:
            lower_bound, upper_bound = (
                percent * scores[positive_id] for percent in band
            )
            candidate_ids = [
                i
                for i in ranked_ids
                if valid_rows[i][0] != label
                and lower_bound <= 100 * scores[i] <= upper_bound
            ]
            for rank, negative_id in enumerate(candidate_ids[:negatives], 1):
                yield anchor_id, positive_id, rank, negative_id, scores[
                    positive_id
                ], scores[negative_id]


def run_mining(spark, rows, **options):
    df = with_clashing_columns(
        make_df(spark, EMBEDDING_SCHEMA, rows).repartition(3),
        "id",
        "vector",
        "tile",
        "is_anchor",
    )
    return mine_hard_negatives(df, col("vec_id") % 10 == 0, **options)


@given(
    st.lists(
        st.builds(Pair, LONGS | st.just(0), LONGS | st.just(0), st.booleans(), LONGS)
    )
)
def test_packed_keys_sort_by_anchor_descending_score_kind_and_id(pairs):
    expected = sorted(
        pairs,
        key=lambda pair: (pair.anchor_id, -pair.score, pair.is_negative, pair.row_id),
    )
    assert [
        Pair.unpacked(key) for key in sorted(pair.packed() for pair in pairs)
    ] == expected


def test_stream_triplets_yields_before_consuming_all_anchor_pairs():
    infinite_keys = (Pair(7, 100 - n, n > 0, n).packed() for n in count())
    triplets = stream_triplets(
        MiningConfig(1, 2, Fraction(3, 10), Fraction(9, 10)), infinite_keys
    )
    assert list(islice(triplets, 2)) == [(7, 0, 1, 10, 100, 90), (7, 0, 2, 11, 100, 89)]


@pytest.mark.parametrize(
    "block_entries", [100, 1 << 21], ids=["many tiles", "one block of anchors"]
)
def test_ties_and_edge_case_rows_match_reference(cluster_like, block_entries):
    rows = random_rows(1, 400) + EDGE_CASE_VECTORS
    expected = list(reference_triplets(rows))
    assert any(score == 0 for *_, score, _ in expected)
    assert_rows_equal(
        run_mining(cluster_like, rows, block_entries=block_entries), expected
    )


def test_handles_many_duplicate_vectors_and_positive_negative_ties(spark):
    rows = [
        (n, [0.015, 0.01, 0.0] if n % 3 == 0 else vector, label)
        for n, vector, label in random_rows(2, 300)
    ]
    expected = reference_triplets(rows, positives=2, negatives=4, band=(0, 100))
    assert_rows_equal(
        run_mining(spark, rows, positives=2, negatives=4, band=(0, 1)), expected
    )


def test_scores_are_exact_beyond_double_precision(spark):
    rows = random_rows(3, 60, spread=5e6)
    expected = list(reference_triplets(rows))
    assert max(score for *_, score in expected) > 2**58
    assert_rows_equal(run_mining(spark, rows), expected)


@pytest.mark.parametrize(
    "rows",
    [[], EDGE_CASE_VECTORS[:6], random_rows(4, 10)[1:]],
    ids=["empty", "unusable", "no anchor"],
)
def test_returns_empty_when_no_triplets_exist(spark, rows):
    assert run_mining(spark, rows).isEmpty()


def test_rejects_band_above_positive_score(spark):
    with pytest.raises(ValueError, match="band"):
        run_mining(spark, [], band=(0.5, 1.1))
