"""Test language model normalisation, gradients, and improvement over a unigram baseline on unseen text."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from bookchit.llm import lm_scoring
from bookchit.llm.lm_scoring import fit_language_model, score_documents
from bookchit.llm.log_bilinear import NOISE_SAMPLES, NodeStatistics, LogBilinear
from bookchit.llm.word_tree import LEVELS, Tokens, WordTree
from bookchit.llm.words import split_words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    documents,
    spelled,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_rows_equal


def chained_text(seed):
    """Generate text from a nearly deterministic second-order Markov chain."""
    rng = Random(seed)
    word_ids = [rng.randrange(20), rng.randrange(20)]
    while len(word_ids) < 60:
        word_ids.append(
            (word_ids[-2] + 1) % 20 if rng.random() < 0.9 else rng.randrange(500)
        )
    return " ".join(map(spelled, word_ids))


TRAINING_ROWS = [(n, chained_text(n)) for n in range(400)] + [
    row for row in EDGE_CASE_ROWS if row[0] != 9007
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, TRAINING_ROWS))


def reference_log10_prob(model, counts, history, word):
    """Compute a token's log10 probability from the hierarchical softmax and its share of the leaf."""
    network = model.network
    fan_out = model.tree.fan_out
    leaves, inputs = model.tree.locate(
        pa.array([*[""] * network.context, *history, word][-network.context - 1 :])
    )
    predicted = network.inputs[inputs[:-1]].ravel().astype(float) @ network.mixing
    prob = (counts[word] + 1) / model.leaf_totals[leaves[-1]]
    level_offset = 0
    for level in range(1, LEVELS + 1):
        totals = model.leaf_totals.reshape(fan_out**level, -1).sum(axis=1)
        node = leaves[-1] // fan_out ** (LEVELS - level)
        siblings = np.arange(fan_out) + node - node % fan_out
        weights = totals[siblings] * np.exp(
            network.targets[level_offset + siblings] @ predicted
        )
        prob = prob * weights[node % fan_out] / weights.sum()
        level_offset = level_offset + fan_out**level
    return math.log10(prob)


def count_tokens(rows):
    return Counter(token for _, text in rows for token in [*words_of(text), ""])


def test_contrastive_likelihood_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    tree = WordTree(pa.array(["a", "b", "c"]))
    node_stats = NodeStatistics(rng.integers(1, 9, tree.n_leaves), tree.fan_out)
    tokens = tree.tokens(
        split_words(pa.array(["a b rare a c", None, "c c"])), context=3
    )
    contrasts = node_stats.contrasts(tokens.leaves, rng)
    initial_network = LogBilinear.initial(tree.n_inputs, 14, 3, 2)

    def log_likelihood(delta):
        network = initial_network.moved_by(delta)
        windows = network.inputs[
            tokens.inputs[tokens.places[:, None] + np.arange(-3, 0)]
        ].reshape(-1, 6)
        logits = (network.targets[contrasts] * (windows @ network.mixing)).sum(
            axis=2
        ) + node_stats.odds[contrasts]
        return (
            -np.logaddexp(0, -logits[:LEVELS]).sum()
            - np.logaddexp(0, logits[LEVELS:]).sum()
        )

    delta = rng.normal(size=np.vstack(initial_network).shape)
    steps = np.eye(delta.size).reshape(-1, *delta.shape) * 1e-6
    expected = [
        (log_likelihood(delta + step) - log_likelihood(delta - step)) / 2e-6
        for step in steps
    ]
    actual = [np.zeros(weights.shape) for weights in initial_network]
    for table, (rows, gradients) in zip(
        actual,
        initial_network.moved_by(delta).slopes(tokens, contrasts, node_stats),
        strict=True,
    ):
        table[rows] = gradients
    assert np.vstack(actual).ravel() == pytest.approx(expected, abs=1e-5)


def test_noise_is_sampled_from_siblings_at_expected_frequencies():
    node_stats = NodeStatistics(np.arange(1, 28) ** 2, fan_out=3)
    n_draws = 40_000
    contrasts = node_stats.contrasts(np.full(n_draws, 4), np.random.default_rng(2))
    nodes, counts = np.unique(contrasts[LEVELS:], return_counts=True)
    assert contrasts[:LEVELS, 0].tolist() == [0, 4, 16] and nodes.tolist() == [
        0,
        1,
        2,
        3,
        4,
        5,
        15,
        16,
        17,
    ]
    assert counts / n_draws == pytest.approx(
        (node_stats.shares / np.exp(node_stats.odds))[nodes], abs=0.01 * NOISE_SAMPLES
    )


@pytest.mark.parametrize(
    "spread", [0.5, 8], ids=["usual weights", "weights whose exponentials overflow"]
)
def test_probabilities_are_normalised_across_multiple_batches(spread):
    rng = np.random.default_rng(2)
    leaves = np.random.default_rng(3).permutation(15**3)
    node_stats = NodeStatistics(rng.integers(1, 99, len(leaves)), fan_out=15)
    network = LogBilinear(
        *(
            rng.normal(0, spread, (n_rows, 4)).astype("f4")
            for n_rows in (1, 8, len(node_stats.shares))
        )
    )
    tokens = Tokens(np.zeros(len(leaves) + 2, int), np.arange(len(leaves)) + 2, leaves)
    assert (
        10 ** network.log10_probabilities(tokens, node_stats)
    ).sum() == pytest.approx(1, abs=2e-5 * spread**2)


def test_next_token_probabilities_sum_to_one(model):
    counts = count_tokens(TRAINING_ROWS)
    tree = model.tree
    oov_words = [f"{word}\x01" for word in tree.words[:: tree.fan_out - 1].to_pylist()]
    words = [*counts.keys() - {""}, *oov_words, ""]
    tokens = tree.tokens(
        split_words(pa.array([f"ka lo {word}" for word in words])),
        model.network.context,
    )
    leaf_probs = (
        10
        ** model.network.log10_probabilities(
            tokens, NodeStatistics(model.leaf_totals, tree.fan_out)
        )[2::4]
    )
    within_leaf_probs = (
        np.array([counts[word] for word in words]) + 1
    ) / model.leaf_totals[tokens.leaves[2::4]]
    assert leaf_probs @ within_leaf_probs == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("own_words", [0, 25, 100_000])
def test_score_columns_match_per_token_reference(spark, side_by_side, own_words):
    def check(own_words):
        model = fit_language_model(documents(spark, TRAINING_ROWS), own_words=own_words)
        counts = count_tokens(TRAINING_ROWS)
        rows = [
            *TRAINING_ROWS[:20],
            *TRAINING_ROWS[400:],
            (500, " ".join(map(chained_text, range(80)))),
        ]
        expected = []
        for doc_id, text in rows:
            tokens = [*words_of(text), ""]
            base_score = sum(
                math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
                for token in tokens
            )
            score = sum(
                reference_log10_prob(model, counts, tokens[max(i - 9, 0) : i], token)
                for i, token in enumerate(tokens)
            )
            expected.append(
                (
                    doc_id,
                    len(tokens),
                    sum(token in counts for token in tokens),
                    base_score,
                    score,
                )
            )
        scored = score_documents(
            with_clashing_columns(documents(spark, rows), "score"), model
        ).collect()
        assert_rows_equal(
            [(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in scored],
            [row[:4] for row in expected],
        )
        assert sorted(row.score for row in scored) == pytest.approx(
            sorted(row[4] for row in expected), rel=1e-4
        )
        vocabulary = set(model.tree.words.to_pylist())
        assert len(vocabulary) <= own_words + 1 and model.n_tokens == counts.total()
        assert model.rare_share == pytest.approx(
            sum(counts[word] for word in counts.keys() - vocabulary) / counts.total()
        )
        assert_clashing_columns_preserved(scored)

    side_by_side(check)


def test_long_text_and_long_word_are_scored_without_truncation(spark, model):
    rows = score_documents(
        documents(spark, [EDGE_CASE_ROWS[6], (1, "x" * 300_000)]), model
    ).collect()
    assert sorted(row.n_tokens for row in rows) == [2, 40_001] and all(
        -math.inf < row.score < 0 for row in rows
    )


def assert_word_order_is_learned(spark, model):
    text = " ".join(chained_text(f"unseen {n}") for n in range(10))
    docs = documents(
        spark, [(1, text), (2, " ".join(Random(0).sample(text.split(), 600)))]
    )
    original, shuffled = sorted(score_documents(docs, model).collect())
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < original.base_score < original.score * 1.5


def test_unseen_text_outscores_unigram_baseline_and_shuffled_text(spark, model):
    assert_word_order_is_learned(spark, model)


def test_learns_word_order_with_multi_stage_shard_aggregation(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_SHARDS_PER_SUM", 2)
    assert_word_order_is_learned(
        spark,
        fit_language_model(documents(spark, TRAINING_ROWS), tokens_per_shard=1300),
    )


@pytest.mark.parametrize("min_count", [3, 100], ids=["own vectors", "shared vectors"])
def test_rare_words_differing_in_last_letter_predict_different_next_tokens(
    spark, side_by_side, min_count
):
    def check(min_count):
        bigrams = ["kalominea ka", "kalomineb lo", "kalominea lo", "kalomineb ka"]
        rows = TRAINING_ROWS + [
            (1000 + n, f"{chained_text(n)} {bigrams[n % 2]}") for n in range(80)
        ]
        model = fit_language_model(
            documents(spark, rows), min_count=min_count, epochs=2
        )
        assert ("kalominea" in model.tree.words.to_pylist()) == (min_count == 3)
        seen_a, seen_b, swapped_a, swapped_b = (
            reference_log10_prob(
                model, count_tokens(rows), ["mi", bigram.split()[0]], bigram.split()[1]
            )
            for bigram in bigrams
        )
        assert seen_a > swapped_b + 0.5 and seen_b > swapped_a + 0.5

    side_by_side(check)


def test_fit_is_independent_of_partitioning(cluster_like, model):
    refitted = fit_language_model(documents(cluster_like, TRAINING_ROWS[::-1], 7))
    assert np.vstack(refitted.network) == pytest.approx(
        np.vstack(model.network), abs=1e-5
    )


def test_empty_tables(spark, model):
    untrained = fit_language_model(documents(spark, []))
    (row,) = score_documents(documents(spark, [(1, "two words")]), untrained).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0
    assert score_documents(documents(spark, []), model).isEmpty()


def test_fit_on_single_document_handles_empty_training_rounds(spark):
    docs = documents(spark, [(None, "one two " * 50)])
    (row,) = score_documents(docs, fit_language_model(docs)).collect()
    assert row.score > row.base_score
