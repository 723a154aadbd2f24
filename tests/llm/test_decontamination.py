"""Test that the suffix automaton finds exactly the same n-gram matches as a brute-force search."""

import math
import pickle
import re
from random import Random

import pyarrow as pa
import pytest

from bookchit.llm import decontamination
from bookchit.llm.decontamination import (
    ItemMatcher,
    find_contamination,
    remove_contamination,
)
from bookchit.llm.suffix_automaton import SuffixAutomaton
from bookchit.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df

ITEM_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_search(text, items, min_words=10, min_coverage=1.0):
    words = split_words(text)
    hits = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text))
        for item_id, item_text in items
        if split_words(item_text)
    ):
        width = min(min_words, math.ceil(min_coverage * len(item_words)))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + width]) in ngrams
        ):
            hits.update(range(start, start + width))
            matched_ids.add(item_id)
    return len(words), sorted(hits), sorted(map(str, matched_ids - {None}))


def test_match_lengths_equal_brute_force():
    rng = Random(5)
    for _ in range(200):
        *items, text = (
            bytes(rng.choices(b"abc", k=rng.randrange(25))) for _ in range(4)
        )
        expected = [
            max(
                length
                for length in range(end + 1)
                if any(text[end - length : end] in item for item in items)
            )
            for end in range(1, len(text) + 1)
        ]
        assert [
            length for _, length in SuffixAutomaton(items).matches(text)
        ] == expected


@pytest.mark.parametrize(
    ("min_words", "min_coverage"), [(1, 1.0), (4, 1.0), (10, 1.0), (6, 0.5)]
)
def test_hits_and_item_ids_match_reference(min_words, min_coverage):
    rng = Random(min_words)

    def random_text(word_limit):
        return "".join(
            rng.choices(["a ", "A,", "b\n", "é ", "b-"], k=rng.randrange(word_limit))
        )

    for _ in range(40):
        items, texts = tuple((str(item_id), random_text(16)) for item_id in range(4)), [
            random_text(40) for _ in range(8)
        ]
        actual = ItemMatcher(items, min_words, min_coverage).search(pa.array(texts))
        expected = [
            reference_search(text, items, min_words, min_coverage) for text in texts
        ]
        assert [
            (n_words, hits, item_ids) for n_words, _, hits, item_ids in actual
        ] == expected


@pytest.mark.parametrize("n_words", [1, 3, 10, 25])
def test_finds_passage_between_out_of_vocabulary_words(n_words):
    items = tuple(
        (str(item_id), " ".join(f"w{item_id}x{i}" for i in range(n_words)))
        for item_id in range(400)
    )
    texts = [f"unknown {text} unheard" for _, text in items]
    expected = [
        (n_words + 2, n_words, list(range(1, n_words + 1)), [item_id])
        for item_id, _ in items
    ]
    assert ItemMatcher(items, 10, 1.0).search(pa.array(texts)) == expected


def test_pickled_matcher_is_under_ten_bytes_per_char_and_round_trips():
    items = tuple((str(item_id), generate_text(item_id, 100)) for item_id in range(500))
    serialized = pickle.dumps(ItemMatcher(items, 10, 1.0))
    assert len(serialized) < 10 * sum(len(text) for _, text in items)
    assert pickle.loads(serialized).search(pa.array([items[7][1]])) == [
        (100, 100, list(range(100)), ["7"])
    ]


@pytest.mark.parametrize("chars_per_automaton", [2_000_000, 250])
def test_edge_case_rows_with_single_or_multiple_automata(spark, chars_per_automaton):
    passage = generate_text("item", 30)
    items = [
        (2, passage),
        (10, passage),
        (10, passage),
        (3, "ONE"),
        (4, None),
        (5, "?!"),
        (None, "echo " * 12),
    ]
    rows = [
        (n, f"before {' '.join(passage.split()[:n])}, after") for n in (9, 10, 30)
    ] + EDGE_CASE_ROWS
    docs = with_clashing_columns(documents(spark, rows), "n_hit")
    result = find_contamination(
        docs,
        make_df(spark, ITEM_SCHEMA, items),
        chars_per_automaton=chars_per_automaton,
    ).collect()
    expected = [(doc_id, *reference_search(text, items)) for doc_id, text in rows]
    assert_rows_equal(
        [(row.doc_id, row.n_words, row.hit_words, row.item_ids) for row in result],
        expected,
    )
    assert {
        row.doc_id: row.longest_match for row in result if row.doc_id in (9, 10, 30)
    } == {9: 0, 10: 10, 30: 30}
    assert_clashing_columns_preserved(result)


def test_multi_pass_materializes_only_hits_and_matches_single_pass(
    cluster_like, monkeypatch
):
    first = generate_text("first", 12)
    second = generate_text("second", 12)
    prefix = " ".join(first.split()[:7])
    infix = " ".join(first.split()[5:7])
    benchmark = make_df(
        cluster_like, ITEM_SCHEMA, [(1, first), (2, second), (3, infix)]
    )
    rows = [
        (1, f"{first} and {second}"),
        *[(2, prefix)] * 30,
        *((n, generate_text(n, 40)) for n in range(3, 60)),
    ]
    docs = documents(cluster_like, rows)
    materialized_dfs = []

    def spy_materialize(df, purpose):
        materialized_dfs.append(materialize(df, purpose))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize", spy_materialize)
    single_pass_rows = find_contamination(docs, benchmark).collect()
    assert not materialized_dfs
    hits_by_doc = {
        row.doc_id: (row.n_hit, row.longest_match, row.item_ids)
        for row in single_pass_rows
        if row.n_hit
    }
    assert hits_by_doc == {1: (24, 12, ["1", "2", "3"]), 2: (2, 2, ["3"])}
    assert_rows_equal(
        find_contamination(docs, benchmark, chars_per_automaton=1), single_pass_rows
    )
    assert materialized_dfs and all(
        df.count() <= 2 and "text" not in df.columns for df in materialized_dfs
    )


def test_removes_contaminated_passages_and_preserves_clean_documents(spark):
    passage = generate_text("item", 12)
    clean_text = generate_text("own", 30)
    rows = [
        (1, f'{clean_text}: "{passage.title()}"! {clean_text}\n{passage}'),
        (2, f"mostly {passage}"),
        *EDGE_CASE_ROWS,
    ]
    docs = with_clashing_columns(documents(spark, rows), "n_hit")
    benchmark = make_df(spark, ITEM_SCHEMA, [(1, passage)])
    cleaned_df = remove_contamination(docs, benchmark)
    assert cleaned_df.columns == docs.columns
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"),
        [(1, f'{clean_text}: "…"! {clean_text}\n…'), *EDGE_CASE_ROWS],
    )


def test_empty_tables(spark):
    assert_rows_equal(
        remove_contamination(
            documents(spark, EDGE_CASE_ROWS), make_df(spark, ITEM_SCHEMA, [])
        ),
        EDGE_CASE_ROWS,
    )
    assert find_contamination(
        documents(spark, []), make_df(spark, ITEM_SCHEMA, [(1, "item")])
    ).isEmpty()
