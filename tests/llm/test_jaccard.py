"""Test that the grouped prefix join finds exactly the same similar pairs as a brute-force comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from bookchit.llm import jaccard
from bookchit.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_join
from bookchit.llm.prefix_join import Threshold, join_tile
from bookchit.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_rows_equal


def shingles(text, width):
    words = words_of(text)
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def find_similar_pairs(sets, threshold):
    pairs = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    scored_pairs = (
        (a, b, Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap))
        for a, b, overlap in pairs
        if overlap
    )
    return [pair for pair in scored_pairs if pair[2] >= Fraction(str(threshold))]


def reference_components(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for a, b, *_ in edges:
        if components[a] is not components[b]:
            for node in (merged := components[a] | components[b]):
                components[node] = merged
    return components


def min_doc_id(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    base_words = generate_text("base", 90).split()
    boilerplate = generate_text("boilerplate", 40)

    def replace_random_words(words, n_changes):
        positions = rng.sample(range(len(words)), n_changes)
        return [
            f"new{rng.randrange(50)}" if i in positions else word
            for i, word in enumerate(words)
        ]

    texts = [
        " ".join(
            replace_random_words(base_words, rng.randrange(4))[
                : rng.choice([90, 90, 84])
            ]
        )
        for _ in range(70)
    ]
    texts += [
        " ".join(generate_text("chain", 200).split()[step * 4 :][:80])
        for step in range(25)
    ]
    texts += [f"{boilerplate} {generate_text(n, n)}" for n in range(25)] + [
        generate_text("copy", 50).upper()
    ] * 20
    # Pairs sharing 17 and 16 of 20 four-word shingles: exactly at the 0.85 threshold and just below it.
    texts += [
        " ".join(generate_text(seed, 23).split()[:length])
        for seed, prefix_length in (("at", 20), ("under", 19))
        for length in (23, prefix_length)
    ]
    return (
        list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
        + EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    ("width", "threshold", "cell_shingles"), [(4, 0.85, 30_000), (2, 0.5, 2_000_000)]
)
def test_components_match_brute_force(
    cluster_like, rows, side_by_side, width, threshold, cell_shingles
):
    def check(width, threshold, cell_shingles):
        sets = [shingles(text, width) for _, text in rows]
        components = reference_components(
            len(rows), find_similar_pairs(sets, threshold)
        )
        expected = [
            (
                doc_id,
                len(doc_shingles),
                min_doc_id(rows[member][0] for member in members),
            )
            for (doc_id, _), doc_shingles, members in zip(
                rows, sets, components, strict=True
            )
        ]
        docs = with_clashing_columns(documents(cluster_like, rows))
        assert_rows_equal(
            jaccard_components(docs, width, threshold, cell_shingles), expected
        )

    side_by_side(check)


def test_join_returns_each_similar_pair_once_without_broadcasts(
    cluster_like, rows, monkeypatch
):
    monkeypatch.setattr(joins, "FEW_ROWS", -1)
    min_id_by_text = {
        text: min_doc_id(doc_id for doc_id, other_text in rows if other_text == text)
        for _, text in rows
    }
    ids = list(min_id_by_text.values())
    sets = [shingles(text, 4) for text in min_id_by_text]
    members, edges = jaccard_join(
        documents(cluster_like, rows), 4, 0.85, cell_shingles=30_000
    )
    assert_rows_equal(
        edges,
        [
            (*sorted([ids[a], ids[b]]), float(similarity))
            for a, b, similarity in find_similar_pairs(sets, 0.85)
        ],
    )
    assert_rows_equal(
        members,
        [
            (i, len(shingles(text, 4)), min_id_by_text[text] if words_of(text) else i)
            for i, text in rows
        ],
    )


def test_templated_texts_use_bounded_tiles_without_missing_pairs(
    cluster_like, monkeypatch
):
    rng = Random(3)
    tile_sizes = []
    original_mapped_groups = jaccard.mapped_groups
    texts = [
        " ".join(f"{i}-{rng.randrange(8) * (i % 20 == 10)}" for i in range(100))
        for _ in range(240)
    ]
    texts, sets_per_cell = sorted(set(texts)), 120

    def spy_mapped_groups(tiles, *args):
        tile_sizes.extend(count for _, count in tiles.groupBy("tile").count().collect())
        return original_mapped_groups(tiles, *args)

    monkeypatch.setattr(jaccard, "mapped_groups", spy_mapped_groups)
    edges = jaccard_join(
        documents(cluster_like, list(enumerate(texts))), 4, 0.85, 4_000 * sets_per_cell
    ).links
    expected = find_similar_pairs([shingles(text, 4) for text in texts], 0.85)
    assert_rows_equal(
        edges, [(a, b, float(similarity)) for a, b, similarity in expected]
    )
    assert (
        expected
        and max(tile_sizes) <= 2 * sets_per_cell
        and sum(tile_sizes) <= 8 * len(texts)
    )


def test_keeps_one_document_per_component(spark):
    text = generate_text("group", 100)
    other_text = generate_text("other", 100)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (None, text),
        (5, other_text),
        (5, other_text),
        (8, None),
        (9, ""),
        (10, ""),
    ]
    result = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert sorted(row.doc_id for row in result) == [3, 5, 8, 9, 10]
    assert_clashing_columns_preserved(result)


def test_empty_input_has_no_components(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.85, 1.0])
@pytest.mark.parametrize("two_sided", [False, True])
def test_join_tile_returns_all_edges_or_spanning_forest(threshold, two_sided):
    rng = Random(threshold)
    sets = [set(rng.sample(range(10), rng.randrange(1, 10))) for _ in range(150)]
    sides = [node % 2 * two_sided for node in range(len(sets))]
    target_sides = [1 - side if two_sided else side for side in sides]
    columns = {
        "node": range(len(sets)),
        "size": map(len, sets),
        "shared": map(sorted, sets),
    }
    tile = pa.table(
        {name: list(values) for name, values in columns.items()}
        | {"side": sides, "facing": target_sides}
    )
    expected = [
        (a, b)
        for a, b, _ in find_similar_pairs(sets, threshold)
        if sides[a] == target_sides[b]
    ]
    all_edges, forest = (
        join_tile(tile, Threshold.of(threshold), spanning) for spanning in (False, True)
    )
    assert (
        sorted(
            tuple(sorted(edge))
            for edge in zip(all_edges["a"], all_edges["b"], strict=True)
        )
        == expected
    )
    assert reference_components(
        len(sets), zip(forest["a"], forest["b"], strict=True)
    ) == reference_components(len(sets), expected)
    assert len(forest["a"]) < len(sets)


def test_drops_near_duplicate_fragments_when_originals_are_provided(spark):
    body = generate_text("body", 600)
    extra_text = generate_text("remark", 40)
    # Each case is (doc_id, original text, remaining text, whether the document should be kept).
    cases = [
        (1, body, body, True),
        (2, f"{body}\nown line", "own line", False),
        (3, f"{body}\nanother", "an unrelated text under the same id", True),
        (4, f"{body}\n{extra_text}", extra_text, True),
        (5, f"{extra_text} again", f"{extra_text} again", False),
        (6, body, None, True),
        (None, f"{body}\nno id", "no id", True),
    ]
    originals = documents(spark, [(0, body), *(case[:2] for case in cases)])
    deduplicated_df = drop_near_duplicates(
        documents(spark, [case[:3:2] for case in cases]), originals=originals
    )
    assert_rows_equal(deduplicated_df, [case[:3:2] for case in cases if case[3]])
