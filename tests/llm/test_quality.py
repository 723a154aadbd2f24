"""Test that quality statistics match a Python reference, and that learned rules recover known patterns and generalise."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from bookchit.llm import decision_list
from bookchit.llm.decision_list import Condition, Rule, learn_rules
from bookchit.llm.quality import (
    evaluate_quality,
    keep_good_documents,
    fit_quality_rules,
)
from bookchit.llm.queries import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df, get_sample_data_dir

LABEL_SCHEMA = "doc_id bigint, quality int"


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return *counts, len(words) < 10 or 100 * n_repeat_words > 20 * len(words)


def test_counts_match_reference_without_python_udfs(spark):
    rng, phrase = Random(2), "one two three four five"
    texts = [
        "".join(
            rng.choices(["a ", "A ", "b\n", "\n", "#é\t", " "], k=rng.randrange(90))
        )
        for _ in range(150)
    ]
    texts += [
        f"{phrase} {generate_text(filler, filler)} {phrase}" for filler in (39, 40)
    ] + [generate_text(9, 9), generate_text(10, 10)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    evaluated_df = evaluate_quality(
        with_clashing_columns(documents(spark, rows), "n_words", "kept"), []
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    result = evaluated_df.collect()
    assert_rows_equal(
        [map(row.__getitem__, columns) for row in result],
        [(i, *reference_counts(t or "")) for i, t in rows],
    )
    assert all(row.kept != row.base_failed for row in result)
    assert_clashing_columns_preserved(result)
    assert not re.search(
        "Python|Pandas|MapInArrow",
        evaluated_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_rejected_by_reports_first_matching_rule(spark):
    uppercase_rule = Rule((Condition("capital_share", True, 0.5),))
    length_rule = Rule((Condition("words", True, 20.0),))
    docs = documents(
        spark,
        [
            (1, generate_text(1, 30).upper()),
            (2, generate_text(2, 21)),
            (3, generate_text(3, 20)),
            (4, "LOUD"),
        ],
    )
    assert_rows_equal(
        evaluate_quality(docs, [uppercase_rule, length_rule]).select(
            "doc_id", "rejected_by"
        ),
        [(1, "capital_share > 0.5"), (2, "words > 20.0"), (3, None), (4, "base")],
    )
    assert_rows_equal(
        keep_good_documents(docs, [uppercase_rule, length_rule]),
        [(3, generate_text(3, 20))],
    )


def test_recovers_known_conjunctions_despite_label_noise():
    rng = np.random.default_rng(3)

    def generate_examples():
        features = dict(zip("abcd", rng.random((4, 4000)), strict=True))
        return features, (features["a"] > 0.7) & (features["b"] <= 0.4) | (
            features["c"] > 0.9
        )

    features, labels = generate_examples()
    rules = learn_rules(
        features, labels ^ (rng.random(len(labels)) < 0.03), min_precision=0.7
    )
    held_out, labels = generate_examples()
    assert (
        np.any([rule.holds(held_out) for rule in rules], axis=0) == labels
    ).mean() > 0.98
    assert len(rules) <= 6


@pytest.mark.parametrize("seed", range(8))
def test_growing_and_pruning_match_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    values = rng.random((2, 3, 80)).round(1 + seed % 2)
    labels = (values[:, 0] > 0.4) & (values[:, 1] < 0.7) ^ (rng.random((2, 80)) < 0.15)
    grow_set, prune_set = (dict(zip("abc", split, strict=True)) for split in values)
    grown_rule, rows = decision_list._grow_rule(grow_set, labels[0]), range(80)

    def get_covered_rows(conditions, features, rows):
        examples = (
            (row, {name: column[row] for name, column in features.items()})
            for row in rows
        )
        return [
            row
            for row, example in examples
            if all(condition.holds(example) for condition in conditions)
        ]

    def foil_gain(condition):
        hits = labels[0][get_covered_rows([condition], grow_set, rows)]
        return (
            hits.sum() * math.log2(hits.mean() / labels[0][rows].mean())
            if hits.any()
            else 0
        )

    candidates = [
        Condition(name, above, threshold)
        for name in "abc"
        for threshold in set(grow_set[name])
        for above in (False, True)
    ]
    for condition in grown_rule:
        assert (
            0 < foil_gain(condition) == pytest.approx(max(map(foil_gain, candidates)))
        )
        rows = get_covered_rows([condition], grow_set, rows)
    assert max(map(foil_gain, candidates)) == pytest.approx(0)
    prefix_hits = [
        labels[1][get_covered_rows(grown_rule[:length], prune_set, range(80))]
        for length in range(1, len(grown_rule) + 1)
    ]
    best_index = np.argmax([(hits.sum() + 1) / (len(hits) + 2) for hits in prefix_hits])
    assert (
        decision_list._prune_rule(grown_rule, prune_set, labels[1])
        == grown_rule[: best_index + 1]
    )


def test_single_class_or_uncorrelated_labels_yield_no_rules():
    features = {"a": np.arange(600.0) % 3}
    for labels in (np.zeros(600, bool), np.ones(600, bool), np.arange(600) % 10 == 0):
        assert learn_rules(features, labels, min_precision=0.7) == ()


def test_rules_generalise_to_held_out_documents(spark):
    docs, labels = (
        read_corpus_table(spark, get_sample_data_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    rules = fit_quality_rules(docs, labels.where("doc_id % 2 = 0"))
    held_out = evaluate_quality(
        docs.join(labels.where("doc_id % 2 = 1"), "doc_id"), rules
    )
    held_out = held_out.where("NOT base_failed").collect()
    is_good = np.array([row.quality == 1 for row in held_out])
    assert np.mean(is_good == [row.kept for row in held_out]) >= max(
        0.97, is_good.mean() + 0.02
    )


def test_rule_learned_from_short_repetitive_texts_keeps_long_documents(spark):
    repetitive_rows = [
        (n, " ".join(word for word in generate_text(n, 8).split() for _ in "123"))
        for n in range(20)
    ]
    docs = documents(
        spark, repetitive_rows + [(n, generate_text(n, 24)) for n in range(20, 80)]
    )
    rules = fit_quality_rules(
        docs, make_df(spark, LABEL_SCHEMA, [(n, int(n >= 20)) for n in range(80)])
    )
    eval_docs = documents(spark, [repetitive_rows[0], (99, generate_text(99, 6000))])
    assert_rows_equal(keep_good_documents(eval_docs, rules).drop("text"), [(99,)])


def test_edge_case_labels_and_empty_tables(spark):
    rows = [
        (n, generate_text(n, 30).replace(" ", " # " if n < 20 else " "))
        for n in range(60)
    ]
    labels = [(n, int(n >= 20)) for n in range(60)] * 2 + [
        (None, 0),
        (9001, 0),
        (9008, None),
        (30, 0),
        (777, 0),
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    (rule,) = fit_quality_rules(docs, make_df(spark, LABEL_SCHEMA, labels))
    assert (rule.positives, rule.negatives) == (20, 0)
    assert (
        fit_quality_rules(docs, make_df(spark, LABEL_SCHEMA, labels), max_examples=30)[
            0
        ].positives
        < 20
    )
    assert fit_quality_rules(docs, make_df(spark, LABEL_SCHEMA, [])) == ()
    assert evaluate_quality(documents(spark, []), [rule]).isEmpty()
