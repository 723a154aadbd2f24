"""Near-duplicate detection with SimHash (Charikar, 2002) and exact Hamming-distance search using BK-trees.

1. Compute a 64-bit fingerprint for each text. Identical fingerprints are combined before any shuffle.
2. Start with all distinct fingerprints in one *bucket* (the ``cell`` column). While a bucket is too large for one
   tree, split its varying bits into ``radius + 1`` blocks and assign each member to one sub-bucket per block, keyed by
   its bits in that block. Two fingerprints within the radius match on at least one block, so they always share a bucket.
3. Group the buckets into *shards* and build one BK-tree per bucket.
4. Join each shard's trees to its probes, using a broadcast join if their measured size allows it and a shuffle join
   otherwise. Each task emits at most one edge per node, regardless of how many matches it finds.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    transform,
    xxhash64,
)

from bookchit.llm.batches import (
    apply_arrow_udf,
    map_arrow_partitions,
    mapped_groups,
    lengths_to_offsets,
    iter_slices,
)
from bookchit.llm.bk_trees import Forest
from bookchit.llm.columns import unique_column_name
from bookchit.llm.words import split_words
from bookchit.operators.graph import connected_components
from bookchit.operators.joins import broadcast_if_few_rows, broadcast_if_small, lookup
from bookchit.operators.rows import union_by_name
from bookchit.workspace import keeps_only_result, materialize, materialize_and_measure

SHINGLE_WORDS = 3
RADIUS = 3
MAX_TREE_NODES = 4096
_SEED = 42
_TREES_PER_SHARD = 16
_LANES_PER_SHARD = 4
_BYTES_PER_BATCH = 1 << 20
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a bigint ``fingerprint`` column: the bitwise majority of the XXH64 hashes of the text's shingles.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` words joined by spaces and
    is weighted by its frequency; tied bits are 0. A shorter text forms a single shingle. Null texts and texts without
    words get fingerprint 0. All rows and columns are preserved, except that an existing ``fingerprint`` is replaced.
    """
    return docs.withColumn("fingerprint", _simhash_column(docs, shingle_words))


@keeps_only_result
def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tree_nodes: int = MAX_TREE_NODES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Texts of any length are hashed in full and are connected if their fingerprints differ in at most ``radius`` bits.
    Null and empty texts are included with fingerprint 0, and null or duplicate ids get no special treatment. Other
    columns are ignored regardless of name, and empty input returns no rows. ``tree_nodes`` does not affect the result.
    """
    fingerprints = materialize(
        with_simhash(docs, shingle_words).select("doc_id", "fingerprint"),
        "fingerprints",
    )
    return lookup(
        fingerprints,
        _min_component_ids(fingerprints, radius, tree_nodes),
        "fingerprint",
    )


def drop_simhash_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Drop near-duplicates from ``docs``, keeping the document with the minimum id in each component.

    Null ids sort last. Rows tied for a component's minimum id are all kept. All columns are preserved.
    """
    representatives = simhash_components(docs, shingle_words, radius).filter(
        "doc_id <=> component_id"
    )
    key_name = unique_column_name(docs, "identity")
    representatives = representatives.select(
        struct("doc_id", "fingerprint").alias(key_name)
    ).distinct()
    join_key = struct(
        "doc_id", _simhash_column(docs, shingle_words).alias("fingerprint")
    )
    return lookup(
        docs.withColumn(key_name, join_key), representatives, key_name, "left_semi"
    ).drop(key_name)


def hamming_components(
    fingerprints: DataFrame, radius: int = RADIUS, tree_nodes: int = MAX_TREE_NODES
) -> DataFrame:
    """Return the ``component`` of each distinct ``fingerprint`` with a neighbour within Hamming distance ``radius``."""
    if not 0 <= radius < 64 or tree_nodes < 2**radius:
        raise ValueError(
            "the radius must be from 0 to 63, and a tree must hold at least 2 ** radius nodes"
        )
    members, num_rows = _assign_buckets(fingerprints, radius, tree_nodes)
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(num_rows // (tree_nodes * _TREES_PER_SHARD) + 1, num_partitions)
    members = members.withColumn("shard", pmod("cell", num_shards))
    forest_schema = ", ".join(f"{name} binary" for name in Forest._fields)
    trees = materialize(
        mapped_groups(
            members, ["shard"], _build_shard_forest, f"shard bigint, {forest_schema}"
        ),
        "bk-trees",
    )
    salt = pmod(F.hash("fingerprint"), _LANES_PER_SHARD)
    probes = (
        members.withColumn("lane", salt)
        .repartition(num_shards, "shard", "lane")
        .groupBy("shard", "lane")
    )
    probes = probes.agg(collect_list(struct("cell", "fingerprint")).alias("probes"))
    edges = map_arrow_partitions(
        probes.join(broadcast_if_small(trees), "shard"),
        partial(_find_edges, radius),
        "a bigint, b bigint",
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the SimHash fingerprint of each text as a signed 64-bit integer."""
    hashes, counts = _shingle_hashes(texts, shingle_words)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        for byte in hash_bytes.T
    )
    bit_counts = np.hstack([histogram @ _BYTE_TO_BITS for histogram in histograms])
    return np.packbits(2 * bit_counts > counts[:, None], axis=1).view(np.int64).ravel()


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes in text order, and the number of shingles per text."""
    words = split_words(texts)
    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = np.arange(counts.sum()) + np.repeat(
        words.bounds[:-1] - lengths_to_offsets(counts)[:-1], counts
    )
    text_ends = np.repeat(words.bounds[1:], counts)
    vocabulary = words.vocabulary.cast(pa.large_binary())
    positions = (starts + offset for offset in range(width))
    codes = (
        pa.array(words.codes.take(position, mode="clip"), mask=position >= text_ends)
        for position in positions
    )
    space = pa.scalar(b" ", pa.large_binary())
    shingles = pc.binary_join_element_wise(
        *map(vocabulary.take, codes), space, null_handling="skip"
    )
    hashes = map(
        xxhash.xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(_SEED)
    )
    return np.fromiter(hashes, np.uint64, len(shingles)), counts


def _simhash_column(docs: DataFrame, shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        parts = [
            compute_fingerprints(texts[part], shingle_words)
            for part in iter_slices(texts, _BYTES_PER_BATCH)
        ]
        return pa.array(np.concatenate(parts))

    return apply_arrow_udf(docs.sparkSession, fingerprint_batch, col("text"), "bigint")


def _min_component_ids(
    fingerprints: DataFrame, radius: int, tree_nodes: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its ``component_id``, the minimum ``doc_id`` in its component."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct",
    )
    components = distinct.join(
        hamming_components(distinct, radius, tree_nodes), "fingerprint"
    )
    min_ids = components.groupBy("component").agg(F.min("first_id").alias("first_id"))
    labelled = lookup(components.drop("first_id"), min_ids, "component").drop(
        "component"
    )
    return (
        union_by_name(distinct, labelled)
        .groupBy("fingerprint")
        .agg(F.min("first_id").alias("component_id"))
    )


def _assign_buckets(
    fingerprints: DataFrame, radius: int, tree_nodes: int
) -> tuple[DataFrame, int]:
    """Return the (``fingerprint``, ``cell``) assignments and their count, with at most ``tree_nodes`` per bucket."""
    members = fingerprints.select("fingerprint", lit(0).cast("bigint").alias("cell"))
    members, metrics = materialize_and_measure(members, "cell-members", rows=count("*"))
    completed, num_rows = [], metrics["rows"]
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        buckets = members.groupBy("cell").agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = buckets.filter(col("size") > tree_nodes).withColumn(
            "blocks", _block_masks(col("varying"), radius + 1)
        )
        oversized, metrics = materialize_and_measure(
            oversized, "crowded-cells", cells=count("*"), members=F.sum("size")
        )
        if not metrics["cells"]:
            return union_by_name(*completed, members), num_rows
        oversized = broadcast_if_few_rows(
            oversized.select("cell", "blocks"), metrics["cells"]
        )
        completed.append(lookup(members, oversized, "cell", "left_anti"))
        exploded = lookup(members, oversized, "cell", "inner").withColumn(
            "block", explode("blocks")
        )
        sub_bucket = xxhash64(
            "cell", "block", col("fingerprint").bitwiseAND(col("block"))
        )
        members = materialize(
            exploded.select("fingerprint", sub_bucket.alias("cell")), "cell-members"
        )
        num_rows += radius * metrics["members"]


def _block_masks(varying_bits: Column, num_blocks: int) -> Column:
    """Distribute the set bits of ``varying_bits`` round-robin across ``num_blocks`` bitmasks."""
    single_bits = F.array(
        *(shiftleft(lit(1).cast("bigint"), position) for position in range(64))
    )
    set_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(varying_bits) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, index: index % num_blocks == block)
        return aggregate(
            block_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(num_blocks - 1)), build_mask)


def _build_shard_forest(shard: pa.Table) -> list[dict]:
    """Build a shard's BK-trees and serialize them into one row. Singleton buckets need no tree and are skipped."""
    buckets, fingerprints = (
        shard[name].to_numpy().view(np.uint64) for name in ("cell", "fingerprint")
    )
    _, bucket_indices, sizes = np.unique(
        buckets, return_inverse=True, return_counts=True
    )
    if not (has_candidates := sizes[bucket_indices] > 1).any():
        return []
    forest = Forest.build(buckets[has_candidates], fingerprints[has_candidates])
    return [
        {"shard": shard["shard"][0].as_py()}
        | {name: array.tobytes() for name, array in forest._asdict().items()}
    ]


def _find_edges(radius: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(batch.num_rows):
            forest = Forest(
                *(
                    np.frombuffer(batch[name][row].as_py(), np.uint64)
                    for name in Forest._fields
                )
            )
            buckets, probes = (
                field.to_numpy().view(np.uint64)
                for field in batch["probes"][row].values.flatten()
            )
            yield _spanning_edges(forest, buckets, probes, radius)


def _spanning_edges(
    forest: Forest, buckets: np.ndarray, probes: np.ndarray, radius: int
) -> dict:
    """Merge each probe (itself a node of ``forest``) with its matches using union-find, and return node-to-root edges."""
    distinct, node_indices = np.unique(forest.fingerprints, return_inverse=True)
    parents = np.arange(len(distinct))
    probe_indices = np.searchsorted(distinct, probes)
    for matched_probes, matched_nodes in forest.search(buckets, probes, radius):
        roots = parents[
            np.stack([probe_indices[matched_probes], node_indices[matched_nodes]])
        ]
        while (roots := roots[:, roots[0] != roots[1]]).size:
            np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
            while not np.array_equal(parents, grandparents := parents[parents]):
                parents = grandparents
            roots = parents[roots]
    non_roots = np.flatnonzero(parents != np.arange(len(distinct)))
    return {
        "a": distinct[non_roots].view(np.int64),
        "b": distinct[parents[non_roots]].view(np.int64),
    }
