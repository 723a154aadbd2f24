"""Bit-sliced moments are exact, and whitening matches a single-machine reference centred with exact fractions."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from bookchit.llm.bit_planes import moments
from bookchit.llm.whitening import fit_whitening, whiten
from tests.llm.corpus import assert_clashing_columns_preserved, with_clashing_columns
from tests.support import make_df

INVALID_ROWS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan, 1.0]),
    (903, [1.0, math.inf]),
]
SHAPES = st.tuples(st.integers(1, 140), st.integers(1, 4))


def embeddings(spark, rows, num_partitions=3):
    return make_df(spark, "vec_id bigint, embedding array<double>", rows).repartition(
        num_partitions
    )


def correlated_rows(num_rows, offset=0.0):
    rng = np.random.default_rng(5)
    return list(
        enumerate(
            (rng.normal(size=(num_rows, 6)) @ rng.normal(size=(6, 6)) + offset).tolist()
        )
    )


def reference_whitening(rows, components):
    """Return a mapping of ID to (deviation, whitened vector) and the explained variance ratios."""
    dim = max(len(vector) for _, vector in rows)
    vectors = {
        i: (*(math.floor(256 * x) for x in vector), *[0] * (dim - len(vector)))
        for i, vector in rows
    }
    distinct = np.array(list(set(vectors.values())), object)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred_by_id = {
        i: (np.array(vector, object) - sums / Fraction(n)).astype(float)
        for i, vector in vectors.items()
    }
    centred_matrix = (distinct - sums / Fraction(n)).astype(float)
    _, singular_values, axes = np.linalg.svd(
        centred_matrix / math.sqrt(n), full_matrices=False
    )
    axes = (
        np.array([axis * np.sign(max(axis, key=abs)) for axis in axes])
        / singular_values[:, None]
    )[:components]
    results_by_id = {
        i: (sum((n * np.array(x, object) - sums) ** 2), axes @ centred_by_id[i])
        for i, x in vectors.items()
    }
    return results_by_id, (singular_values**2 / sum(singular_values**2))[:components]


@settings(deadline=None)
@given(
    st.sampled_from([np.int8, np.int64]).flatmap(lambda dtype: arrays(dtype, SHAPES))
)
def test_moments_match_exact_integer_products(vectors):
    with_ones = np.insert(vectors.astype(object), 0, 1, axis=1)
    assert (moments(vectors.astype(np.int64)) == with_ones.T @ with_ones).all()


@pytest.mark.parametrize(
    "offset", [0.0, 1e12], ids=["around the origin", "far from it"]
)
def test_whitening_matches_reference(spark, offset):
    rows = correlated_rows(200, offset)
    rows += [(None, rows[0][1]), rows[1], *((300 + n, rows[2][1]) for n in range(100))]
    rows += [] if offset else [(500, []), (501, [0.5, -0.25])]
    df = with_clashing_columns(
        embeddings(spark, rows + INVALID_ROWS), "whitened", "vector"
    )
    model = fit_whitening(df, components=4)
    result, (expected, explained) = whiten(df, model).collect(), reference_whitening(
        rows, 4
    )
    assert len(result) == len(rows) and model.n == (200 if offset else 202)
    assert (
        model.explained == pytest.approx(explained, rel=1e-9)
        and model.identity_error < 1e-9
    )
    for row in result:
        assert row.deviation == expected[row.vec_id][0]
        assert row.whitened == pytest.approx(expected[row.vec_id][1], abs=1e-8)
    assert_clashing_columns_preserved(result)


def test_deviations_stay_exact_beyond_64_bits(spark):
    rows = [(i, [x * 1e9 for x in vector]) for i, vector in correlated_rows(20)]
    df, (expected, _) = embeddings(spark, rows), reference_whitening(rows, 1)
    deviations = dict(
        whiten(df, fit_whitening(df)).select("vec_id", "deviation").collect()
    )
    assert (
        deviations == {i: deviation for i, (deviation, _) in expected.items()}
        and max(deviations.values()) > 2**64
    )


def test_axes_are_bitwise_identical_regardless_of_partitioning(spark, cluster_like):
    rows = correlated_rows(300)
    model_a = fit_whitening(embeddings(spark, rows, 1))
    model_b = fit_whitening(embeddings(cluster_like, rows[::-1], 7))
    assert np.array_equal(model_a.axes, model_b.axes) and np.array_equal(
        model_a.variances, model_b.variances
    )


@pytest.mark.parametrize(
    ("vectors", "axes"),
    [
        ([], 0),
        ([[1.0, 2.0]] * 3, 0),
        ([[n, 2.0 * n, 7.0] for n in map(float, range(9))], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
    ids=["no vector", "one vector", "a line", "tied eigenvalues"],
)
def test_drops_zero_variance_axes(spark, vectors, axes):
    df = embeddings(spark, [*enumerate(vectors), *INVALID_ROWS])
    model = fit_whitening(df, components=4)
    assert [len(row.whitened) for row in whiten(df, model).collect()] == [axes] * len(
        vectors
    )
    assert model.identity_error < 1e-12
