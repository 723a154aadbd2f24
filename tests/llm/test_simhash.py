"""Test SimHash fingerprints, BK-tree search and connected components against brute-force references."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from bookchit.llm.bk_trees import Forest
from bookchit.llm.simhash import (
    drop_simhash_duplicates,
    compute_fingerprints,
    hamming_components,
    simhash_components,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_rows_equal, make_df

NEAR_DUPLICATES = [
    (n, f"{generate_text(n % 4, 300)} {generate_text(n, n % 9)}") for n in range(120)
]


def reference_fingerprint(text, width=3):
    words = words_of(text)
    shingles = [
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints, radius=3):
    """Map each fingerprint to its connected component, linking pairs within Hamming distance ``radius``."""
    groups = {value: frozenset([value]) for value in fingerprints}
    for left, right in combinations(list(groups), 2):
        if (left ^ right).bit_count() <= radius and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_components(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups(value for _, value in doc_fingerprints)
    return [
        (
            doc_id,
            value,
            min(
                (
                    i
                    for i, other in doc_fingerprints
                    if other in groups[value] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in doc_fingerprints
    ]


def signed(value):
    return value - (value >> 63 << 64)


def generate_clustered_fingerprints(seed, count):
    """Generate the uint64 bounds, then a random walk that flips a few bits per step and occasionally restarts."""
    rng, values = Random(seed), [0, 2**64 - 1]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        values.append(
            rng.getrandbits(64)
            if rng.random() < 0.05
            else rng.choice(values[-4:]) ^ flip_mask
        )
    return values


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference(width):
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        "a b",
        "A  b\tc",
        "four words tie bits",
        None,
    ]
    actual = compute_fingerprints(pa.array(texts), width).tolist()
    assert actual == [signed(reference_fingerprint(text, width)) for text in texts]
    assert compute_fingerprints(pa.array([None, " "], pa.string()), width).tolist() == [
        0,
        0,
    ]


@pytest.mark.parametrize("radius", [0, 3, 9, 64])
def test_search_returns_each_neighbour_in_same_cell_once(radius):
    values = generate_clustered_fingerprints(1, 600)
    fingerprints = np.array(values, np.uint64)
    cells = np.arange(600, dtype=np.uint64) // 250
    forest = Forest.build(cells[:500], fingerprints[:500])
    actual = [
        pair
        for query_indices, nodes in forest.search(cells, fingerprints, radius)
        for pair in zip(
            query_indices.tolist(), forest.fingerprints[nodes].tolist(), strict=True
        )
    ]
    neighbour_pairs = (
        (i, j)
        for i in range(500)
        for j in range(500)
        if (values[i] ^ values[j]).bit_count() <= radius
    )
    assert sorted(actual) == sorted(
        {(i, values[j]) for i, j in neighbour_pairs if cells[i] == cells[j]}
    )


@pytest.mark.parametrize(("radius", "tree_nodes"), [(3, 4096), (3, 40), (1, 8)])
def test_splitting_oversized_cells_preserves_components(
    cluster_like, side_by_side, radius, tree_nodes
):
    def check(radius, tree_nodes):
        skewed_fingerprints = [
            0xABC << 40 | Random(n).getrandbits(11) << 7 for n in range(300)
        ]
        groups = reference_groups(
            generate_clustered_fingerprints(2, 600) + skewed_fingerprints, radius
        )
        fingerprints_df = make_df(
            cluster_like, "fingerprint bigint", [(signed(value),) for value in groups]
        )
        actual = (
            hamming_components(fingerprints_df, radius, tree_nodes)
            .toPandas()
            .groupby("component")["fingerprint"]
        )
        expected = {
            frozenset(map(signed, group)) for group in groups.values() if len(group) > 1
        }
        assert {frozenset(members) for _, members in actual} == expected

    side_by_side(check)


def test_components_match_reference_for_near_duplicates_and_edge_cases(cluster_like):
    rows = (
        NEAR_DUPLICATES
        + [(200 + n, generate_text("hot", 50)) for n in range(70)]
        + EDGE_CASE_ROWS
    )
    expected = [
        (doc_id, signed(value), component_id)
        for doc_id, value, component_id in reference_components(rows)
    ]
    assert len({value for _, value, component_id in expected if component_id == 0}) > 3
    docs = with_clashing_columns(
        documents(cluster_like, rows), "fingerprint", "cell", "component_id"
    )
    assert_rows_equal(simhash_components(docs, tree_nodes=16), expected)


def test_deduplication_keeps_first_document_per_component_and_preserves_columns(spark):
    rows = NEAR_DUPLICATES + EDGE_CASE_ROWS
    docs = with_clashing_columns(documents(spark, rows), "fingerprint")
    deduplicated = drop_simhash_duplicates(docs).collect()
    expected = [
        row
        for row, (*_, component_id) in zip(
            rows, reference_components(rows), strict=True
        )
        if row[0] == component_id
    ]
    assert_rows_equal([(row.doc_id, row.text) for row in deduplicated], expected)
    assert_clashing_columns_preserved(deduplicated)
    assert (
        list(deduplicated[0].asDict()) == docs.columns
        and deduplicated[0].fingerprint == "mine"
    )


def test_empty_table(spark):
    assert simhash_components(documents(spark, [])).isEmpty()
