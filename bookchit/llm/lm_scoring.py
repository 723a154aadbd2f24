"""Score documents with a word-level neural language model trained on the corpus.

Text is tokenized on ASCII whitespace, with A-Z lowercased and one end token appended per document. The network in
:mod:`bookchit.llm.log_bilinear` predicts the probability of a word's leaf in the :mod:`bookchit.llm.word_tree` tree.
For a word with a dedicated leaf, this is the word probability. A rare word gets an add-one smoothed fraction of its
shared leaf, with mass reserved for one unknown word, so probabilities sum to one for any vocabulary size.

Training uses the same algorithm at every scale. Documents are hash-partitioned into rounds, and each round into at
least two shards. Each shard trains in its own task from the same weights, and the weight deltas are merged row by row.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from bookchit.llm.batches import (
    apply_arrow_udf,
    to_list_array,
    map_arrow_partitions,
    mapped_groups,
    iter_slices,
    to_struct_array,
)
from bookchit.llm.columns import unique_column_name, with_struct_fields
from bookchit.llm.log_bilinear import NodeStatistics, LogBilinear, Trainer
from bookchit.llm.scratch import frees_shuffles
from bookchit.llm.word_tree import END, END_WORD, MAX_VOCAB_WORD_BYTES, WordTree
from bookchit.llm.words import Words, split_words
from bookchit.operators.joins import lookup
from bookchit.operators.rows import make_struct
from bookchit.workspace import materialize, materialize_and_measure

MAX_VOCAB_WORDS = 120_000
TOKENS_PER_SHARD = 4_000_000
_ROUNDS_PER_EPOCH = 4
_MIN_SHARDS = 2
_STEPS_PER_SHARD, _BATCH_RANGE = 256, (32, 2048)
# Approximate number of uses within a shard after which a weight row is halfway to convergence.
_HALF_SATURATION_COUNT = 50
_WEIGHTS_PER_BLOCK = 1 << 16
_SHARDS_PER_SUM = 64


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model. ``vocabulary`` stays distributed and holds the ``count`` of every training ``word``.

    ``leaf_totals`` holds each leaf's smoothed token count: one is added per word, and one for the unknown word in a
    shared leaf. ``rare_share`` is the fraction of training tokens whose words have no dedicated embeddings.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_types: int
    rare_share: float
    tree: WordTree
    leaf_totals: np.ndarray
    network: LogBilinear


class _Layout(NamedTuple):
    """Tree structure and statistics that tasks need in addition to the model weights."""

    tree: WordTree
    leaf_totals: np.ndarray
    branches: NodeStatistics

    @classmethod
    def of(cls, tree: WordTree, leaf_totals: np.ndarray) -> "_Layout":
        return cls(tree, leaf_totals, NodeStatistics(leaf_totals, tree.fan_out))


@frees_shuffles
def fit_language_model(
    docs: DataFrame,
    context: int = 6,
    features: int = 16,
    min_count: int = 3,
    own_words: int = MAX_VOCAB_WORDS,
    epochs: int = 1,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> LanguageModel:
    """Fit a model on all tokens in ``docs``, with embedding size ``features`` and ``context`` preceding tokens.

    Words occurring at least ``min_count`` times get dedicated embeddings. The threshold is raised, dropping tied words
    together, until at most ``own_words`` qualify. This bounds the weights held by each task (19 MB by default).

    Null text is treated as empty, and duplicate rows are all counted. Only ``text`` and the optional, nullable
    ``doc_id`` are read. Empty input yields an untrained network. The result is independent of input partitioning.
    """
    if min(context, epochs) < 1 or features < 2 or features % 2:
        raise ValueError(
            "context and epochs must be positive, and features positive and even"
        )
    grouped_counts = map_arrow_partitions(
        docs.select("text"), _count_words, "word string, count bigint"
    ).groupBy("word")
    vocabulary, metrics = materialize_and_measure(
        grouped_counts.agg(F.sum("count").alias("count")),
        "vocabulary",
        tokens=F.sum("count"),
        types=F.count("*"),
    )
    n_tokens = metrics["tokens"] or 0
    tree = WordTree(_select_frequent_words(vocabulary, min_count, own_words))
    leaf_totals, input_counts = _count_leaves_and_contexts(vocabulary, tree)
    n_shards = max(
        math.ceil(n_tokens / _ROUNDS_PER_EPOCH / tokens_per_shard), _MIN_SHARDS
    )
    network = _train(
        docs,
        _Layout.of(tree, leaf_totals),
        input_counts,
        context,
        features,
        epochs,
        n_shards,
    )
    rare_share = input_counts[tree.n_leaves :].sum() / max(n_tokens, 1)
    return LanguageModel(
        vocabulary,
        n_tokens,
        metrics["types"],
        float(rare_share),
        tree,
        leaf_totals,
        network,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities.

    ``score`` comes from the model and ``base_score`` from an add-one smoothed unigram baseline. Text is never
    truncated; null or empty text is scored as a single end token. Each input row, including duplicates, yields one
    output row. Other columns are preserved unless they share a name with one of the four output columns. Rare word
    counts are looked up by joining against the vocabulary.
    """
    spark = docs.sparkSession
    row_id_col = unique_column_name(docs, "row")
    rare_stats_col = unique_column_name(docs, "found")
    broadcast_model = spark.sparkContext.broadcast(
        (_Layout.of(model.tree, model.leaf_totals), model.network)
    )
    return_type = "struct<n_tokens: bigint, n_known: bigint, log_counts: double, log_leaves: double, rare: array<string>>"
    scores = apply_arrow_udf(
        spark, partial(_compute_local_scores, broadcast_model), col("text"), return_type
    )
    scored_df = materialize(
        docs.withColumns({"text": scores, row_id_col: monotonically_increasing_id()}),
        "scores",
    )
    rare_df = lookup(
        scored_df.select(row_id_col, explode("text.rare").alias("word")),
        model.vocabulary,
        "word",
        "inner",
    )
    rare_df = rare_df.groupBy(row_id_col).agg(
        make_struct(known=F.count("*"), logs=F.sum(log10(col("count") + 1))).alias(
            rare_stats_col
        )
    )
    log_counts = col("text.log_counts") + coalesce(f"{rare_stats_col}.logs", lit(0.0))
    fields = make_struct(
        n_tokens="text.n_tokens",
        n_known=col("text.n_known") + coalesce(f"{rare_stats_col}.known", lit(0)),
        base_score=log_counts
        - col("text.n_tokens") * math.log10(model.n_tokens + model.n_types + 1),
        score=log_counts + col("text.log_leaves"),
    )
    return with_struct_fields(scored_df.join(rare_df, row_id_col, "left"), fields).drop(
        "text", row_id_col, rare_stats_col
    )


def _tokenize_slices(batch: pa.RecordBatch) -> Iterator[Words]:
    return (
        split_words(batch["text"][row_slice])
        for row_slice in iter_slices(batch["text"])
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for words in (words for batch in batches for words in _tokenize_slices(batch)):
        yield {
            "word": words.vocabulary.cast(pa.string()),
            "count": np.bincount(words.codes),
        }
        yield {"word": [END_WORD], "count": [len(words.bounds) - 1]}


def _select_frequent_words(
    vocabulary: DataFrame, min_count: int, max_words: int
) -> pa.Array:
    """Return up to ``max_words`` most frequent words within the length limit, keeping or dropping ties together."""
    eligible_df = vocabulary.filter(
        octet_length("word").between(1, MAX_VOCAB_WORD_BYTES)
        & (col("count") >= min_count)
    )
    histogram = (
        eligible_df.groupBy("count")
        .agg(F.count("*"))
        .orderBy(desc("count"))
        .limit(max_words)
        .collect()
    )
    cumulative_words = accumulate(n_words for _, n_words in histogram)
    thresholds = [
        count
        for (count, _), n_words in zip(histogram, cumulative_words, strict=True)
        if n_words <= max_words
    ]
    selected_df = eligible_df.filter(
        col("count") >= thresholds[-1] if thresholds else lit(False)
    )
    return selected_df.select("word").toArrow()["word"].combine_chunks()


def _count_leaves_and_contexts(
    vocabulary: DataFrame, tree: WordTree
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smoothed token count per leaf and the training token count per context embedding."""
    broadcast_tree = vocabulary.sparkSession.sparkContext.broadcast(tree)

    def locate_words(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            leaves, inputs = broadcast_tree.value.locate(batch["word"])
            yield {"leaf": leaves, "input": inputs, "count": batch["count"]}

    grouped_counts = map_arrow_partitions(
        vocabulary, locate_words, "leaf int, input int, count bigint"
    ).groupBy("leaf", "input")
    leaves, inputs, token_counts, type_counts = map(
        np.asarray, grouped_counts.agg(F.sum("count"), F.count("*")).toArrow().columns
    )
    broadcast_tree.destroy()
    totals = np.bincount(leaves, token_counts + type_counts, tree.n_leaves)
    totals[tree.shared_leaves()] += 1
    totals[END] = max(totals[END], 1)
    return totals, np.bincount(inputs, token_counts, tree.n_inputs)


def _train(
    docs: DataFrame,
    layout: _Layout,
    input_counts: np.ndarray,
    context: int,
    features: int,
    epochs: int,
    n_shards: int,
) -> LogBilinear:
    network = LogBilinear.initial(
        layout.tree.n_inputs, len(layout.branches.shares), context, features
    )
    if not (n_tokens := input_counts.sum()):
        return network
    broadcast = docs.sparkSession.sparkContext.broadcast
    n_rounds = epochs * _ROUNDS_PER_EPOCH
    shard_tokens = n_tokens / _ROUNDS_PER_EPOCH / n_shards
    batch_size = int(np.clip(shard_tokens / _STEPS_PER_SHARD, *_BATCH_RANGE))
    # Average the deltas of rows that converge in every shard, and sum the deltas of rarely updated rows.
    expected_uses = (
        np.concatenate(
            [
                input_counts / n_tokens,
                np.ones(len(network.mixing)),
                layout.branches.uses,
            ]
        )
        * shard_tokens
    )
    merge_scale = (
        1
        / (
            1
            + (n_shards - 1) * expected_uses / (expected_uses + _HALF_SATURATION_COUNT)
        )
    ).astype(np.float32)[:, None]
    broadcast_layout = broadcast(layout)
    for turn in range(n_rounds):
        broadcast_network = broadcast(network)
        train_fn = partial(
            _train_shard,
            broadcast_layout,
            broadcast_network,
            turn,
            1 - turn / (n_rounds + 2),
            batch_size,
        )
        deltas_df = map_arrow_partitions(
            _shard_for_round(docs, turn, n_shards),
            train_fn,
            "block int, shard bigint, change binary",
        )
        network = network.moved_by(
            _tree_reduce_deltas(
                deltas_df, n_shards, len(expected_uses) * features
            ).reshape(-1, features)
            * merge_scale
        )
        broadcast_network.destroy()
    broadcast_layout.destroy()
    return network


def _shard_for_round(docs: DataFrame, turn: int, n_shards: int) -> DataFrame:
    """Return the documents for round ``turn``, one partition per shard, in a deterministic pseudorandom order.

    When present, ``doc_id`` is included in the hash to spread duplicate texts across rounds and shards.
    """
    epoch, round_in_epoch = divmod(turn, _ROUNDS_PER_EPOCH)
    hashed_df = docs.select(
        "text",
        xxhash64(lit(epoch), *{"doc_id"} & set(docs.columns), "text").alias("draw"),
    )
    sharded_df = hashed_df.filter(
        pmod("draw", _ROUNDS_PER_EPOCH) == round_in_epoch
    ).withColumn("shard", pmod(F.hash("draw"), n_shards))
    return sharded_df.repartitionById(n_shards, "shard").sortWithinPartitions("draw")


def _train_shard(
    layout: Broadcast,
    start: Broadcast,
    turn: int,
    pace: float,
    batch_size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    """Train for one pass over a partition and yield the weight deltas as float16 blocks."""
    trainer = None
    for batch in batches:
        shard = batch["shard"][0].as_py()
        trainer = trainer or Trainer(start.value, layout.value.branches, (turn, shard))
        for words in _tokenize_slices(batch):
            trainer.learn(
                layout.value.tree.tokens(words, start.value.context), pace, batch_size
            )
    if trainer:
        delta = trainer.change()
        for block, offset in enumerate(range(0, len(delta), _WEIGHTS_PER_BLOCK)):
            yield [
                {
                    "block": block,
                    "shard": shard,
                    "change": delta[offset : offset + _WEIGHTS_PER_BLOCK].tobytes(),
                }
            ]


def _tree_reduce_deltas(deltas_df: DataFrame, n_shards: int, size: int) -> np.ndarray:
    """Sum the shard deltas with a tree reduction, bounding how many deltas a task holds for any one block."""
    precision = np.float16
    while n_shards > 1:
        bucketed_df = deltas_df.withColumn(
            "bundle", floor(col("shard") / _SHARDS_PER_SUM)
        )
        deltas_df = mapped_groups(
            bucketed_df,
            ["block", "bundle"],
            partial(_sum_block_deltas, precision),
            deltas_df.schema.toDDL(),
        )
        n_shards = math.ceil(n_shards / _SHARDS_PER_SUM)
        precision = np.float32
    total_bytes = b"".join(deltas_df.toArrow().sort_by("block")["change"].to_pylist())
    return (
        np.frombuffer(total_bytes, precision)
        if total_bytes
        else np.zeros(size, precision)
    )


def _sum_block_deltas(precision: type, bundle: pa.Table) -> list[dict]:
    deltas = (
        np.frombuffer(serialized.as_buffer(), precision)
        for serialized in bundle.sort_by("shard")["change"]
    )
    total = sum(delta.astype(np.float32) for delta in deltas)
    return [
        {
            "block": bundle["block"][0].as_py(),
            "shard": bundle["bundle"][0].as_py(),
            "change": total.tobytes(),
        }
    ]


def _compute_local_scores(shared: Broadcast, texts: pa.Array) -> pa.Array:
    """Compute partial scores from the broadcast model and list the ``rare`` words whose counts require a join."""
    (tree, leaf_totals, node_stats), network = shared.value
    words = split_words(texts)
    tokens = tree.tokens(words, network.context)
    log_totals = np.log10(leaf_totals[tokens.leaves])
    has_dedicated_leaf = tokens.leaves % tree.fan_out > 0
    doc_offsets = words.bounds[:-1] + np.arange(len(texts))
    rare_indices = np.flatnonzero(~has_dedicated_leaf[tokens.leaves != END])
    return to_struct_array(
        n_tokens=np.diff(words.bounds) + 1,
        n_known=np.add.reduceat(
            has_dedicated_leaf & (log_totals > 0), doc_offsets, dtype=np.int64
        ),
        log_counts=np.add.reduceat(has_dedicated_leaf * log_totals, doc_offsets),
        log_leaves=np.add.reduceat(
            network.log10_probabilities(tokens, node_stats) - log_totals, doc_offsets
        ),
        rare=to_list_array(
            words.vocabulary.take(words.codes[rare_indices]),
            np.searchsorted(rare_indices, words.bounds),
        ),
    )
