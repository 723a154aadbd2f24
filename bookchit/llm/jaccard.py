"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

Each document is represented by its set of shingles: n-grams of ``shingle_words`` words, split on ASCII whitespace,
with A-Z lowercased. A shorter text yields one shingle. A text that is null or has no words yields the empty set and
never matches.

1. Deduplicate identical texts, and prune texts with too many corpus-unique shingles to reach the threshold.
2. Sort each remaining set by ascending shingle frequency. Sets with the same size and prefix form a *group*.
3. Co-locate groups with overlapping prefixes in *tiles* of bounded size.
4. Within each tile, filter the group pairs, expand the remaining pairs to their members and verify them.

Candidate pairs are never shuffled. For step 3, each set is assigned to the *family* of an anchor: the most
representative set in the longest posting list that contains it. Near-duplicates therefore share a family, and only
families are paired. Small families are packed into *bundles* that fill a cell (one side of a tile), so a set is
replicated once per target bundle rather than once per family. When only connected components are needed, members that
match their anchor need not be compared with each other, so a large near-duplicate cluster costs one comparison per
member.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    every,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    some,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from bookchit.llm.batches import (
    apply_arrow_udf,
    flatten_list_array,
    to_list_array,
    mapped_groups,
    to_struct_array,
)
from bookchit.llm.columns import fingerprint, index_range, text_or_empty
from bookchit.llm.prefix_join import Threshold, join_tile
from bookchit.llm.scratch import frees_shuffles
from bookchit.llm.shingles import shingle_sets
from bookchit.operators.graph import connected_components
from bookchit.operators.joins import broadcast_if_few_rows, lookup
from bookchit.operators.ordered import RunningSum, with_running_values
from bookchit.operators.rows import make_struct, union_by_name
from bookchit.workspace import keeps_only_result, materialize, materialize_and_measure

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
SHINGLES_PER_CELL = 2_000_000
_MIN_SET_WEIGHT = 4_000
_LIGHT_FAMILIES_PER_CELL = 4
_SHINGLES_PER_WITNESS = 4


class JaccardJoin(NamedTuple):
    """All matching pairs in a corpus, with exact duplicates represented by their first document.

    ``members`` has ``doc_id``, ``n_shingles`` and ``representative`` for each input row. The representative is the
    smallest id with the same text, or the row's own id if it has no shingles. ``links`` has ``left_id``, ``right_id``
    and ``similarity`` for each matching pair of distinct texts, using representative ids with the smaller on the left.
    """

    members: DataFrame
    links: DataFrame


class _Corpus(NamedTuple):
    members: DataFrame
    texts: DataFrame
    nodes: DataFrame


@frees_shuffles
def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    cell_shingles: int = SHINGLES_PER_CELL,
) -> JaccardJoin:
    """Find all text pairs with similarity of at least ``threshold``. A tile holds about twice ``cell_shingles``."""
    bound = Threshold.of(threshold)
    corpus = _prepare_corpus(docs, shingle_words, bound)
    edges = _find_edges(corpus.nodes, bound, cell_shingles, spanning=False)
    for side in ("a", "b"):
        node_attrs = corpus.nodes.select(
            col("node").alias(side), struct("first_id", "size").alias(f"of_{side}")
        )
        edges = lookup(edges, node_attrs, side, "inner")
    ids = array_sort(array("of_a.first_id", "of_b.first_id"))
    similarity = col("overlap") / (col("of_a.size") + col("of_b.size") - col("overlap"))
    return JaccardJoin(
        _label_members(corpus.members, corpus.texts, "representative").drop("key"),
        edges.select(
            ids[0].alias("left_id"),
            ids[1].alias("right_id"),
            similarity.alias("similarity"),
        ),
    )


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    cell_shingles: int = SHINGLES_PER_CELL,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Matching uses only the text, so rows with null or duplicate ids are treated like any other. ``threshold`` is
    inclusive. Null and empty texts form singleton components, and long texts are not truncated. Other columns are
    ignored regardless of name, and empty input returns no rows.
    """
    return _compute_components(
        docs, shingle_words, Threshold.of(threshold), cell_shingles
    ).drop("key")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Drop documents that match a document with a smaller id, directly or transitively.

    Rows with the same id and text are deduplicated; different texts that share an id never cause each other to be
    dropped. Null ids sort last. Null and empty texts are kept, as are all columns regardless of name. Empty input
    returns no rows.

    Line deduplication reduces a near-duplicate to the lines that differed, leaving a fragment that no longer matches.
    Pass the table from before that step as ``originals`` to also use matches between the original texts. This applies
    to each document that has an id and contains only lines from its original. A document that represents others in
    ``docs`` is still kept.
    """
    bound = Threshold.of(threshold)
    components = _compute_components(docs, shingle_words, bound, SHINGLES_PER_CELL)
    should_keep = col("doc_id").eqNullSafe(col("component_id"))
    if originals is not None:
        fragment_ids = _find_original_duplicates(docs, originals, shingle_words, bound)
        fragment_ids = fragment_ids.subtract(
            components.filter(~should_keep).select("component_id").distinct()
        )
        components = lookup(
            components, fragment_ids.withColumn("scrap", lit(True)), "doc_id"
        )
        should_keep &= isnull("scrap")
    decisions = components.groupBy(struct("doc_id", "key").alias("identity")).agg(
        every(should_keep).alias("stays"), count("*").alias("copies")
    )
    decisions, metrics = materialize_and_measure(
        decisions.filter("NOT stays OR copies > 1"), "fates", rows=count("*")
    )
    rows = docs.select(
        struct("*").alias("row"),
        make_struct(doc_id="doc_id", key=_text_key()).alias("identity"),
    )
    unique = lookup(
        rows, broadcast_if_few_rows(decisions, metrics["rows"]), "identity", "left_anti"
    )
    duplicates = lookup(
        rows,
        broadcast_if_few_rows(decisions.filter("stays"), metrics["rows"]),
        "identity",
        "left_semi",
    )
    return union_by_name(unique, duplicates.dropDuplicates(["identity"])).select(
        "row.*"
    )


@frees_shuffles
@keeps_only_result
def _find_original_duplicates(
    docs: DataFrame, originals: DataFrame, shingle_words: int, bound: Threshold
) -> DataFrame:
    """Return each ``doc_id`` whose original text is in the same component as that of a document with a smaller id."""
    line_hashes = transform(split("text", "\n"), lambda line: xxhash64(line))
    original_lines = originals.select("doc_id", line_hashes.alias("before")).distinct()
    versions = lookup(
        docs.select("doc_id", line_hashes.alias("now")),
        original_lines,
        "doc_id",
        "inner",
    )
    subset_ids = (
        versions.filter(size(array_except("now", "before")) == 0)
        .select("doc_id")
        .distinct()
    )
    members = lookup(
        _compute_components(originals, shingle_words, bound, SHINGLES_PER_CELL),
        subset_ids,
        "doc_id",
        "left_semi",
    )
    members = materialize(
        members.select("doc_id", "component_id").distinct(), "former-components"
    )
    min_ids = members.groupBy("component_id").agg(F.min("doc_id").alias("doc_id"))
    return members.select("doc_id").subtract(min_ids.select("doc_id"))


@frees_shuffles
@keeps_only_result
def _compute_components(
    docs: DataFrame, shingle_words: int, bound: Threshold, cell_shingles: int
) -> DataFrame:
    corpus = _prepare_corpus(docs, shingle_words, bound)
    components = connected_components(
        _find_edges(corpus.nodes, bound, cell_shingles, spanning=True)
    )
    matched = corpus.nodes.select("node", "key", "first_id").join(components, "node")
    min_ids = matched.groupBy("component").agg(F.min("first_id").alias("first_linked"))
    texts = corpus.texts.join(
        lookup(matched.drop("first_id"), min_ids, "component"), "key", "left"
    )
    return _label_members(
        corpus.members,
        texts.withColumn("first_id", least("first_id", "first_linked")),
        "component_id",
    )


def _label_members(members: DataFrame, texts: DataFrame, name: str) -> DataFrame:
    label = when(col("size") > 0, col("first_id")).otherwise(col("doc_id"))
    labelled = lookup(members, texts.select("key", "first_id"), "key")
    return labelled.select(
        "doc_id", "key", col("size").alias("n_shingles"), label.alias(name)
    )


def _text_key() -> Column:
    return fingerprint(text_or_empty())


def _prepare_corpus(docs: DataFrame, shingle_words: int, bound: Threshold) -> _Corpus:
    """Return the input rows, their distinct texts, and the shingle sets (``nodes``) of texts that may have a match.

    A set cannot match if its number of corpus-unique shingles is at least its prefix length. Most texts can be pruned
    by counting corpus-wide frequencies for only a sample (``witnesses``): the shingles in a fixed quarter of the hash
    space. Texts that are not pruned keep their full sets, so the sample affects performance but never the result.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    spark = docs.sparkSession
    keyed = docs.select("doc_id", _text_key().alias("key"), "text")
    summary = apply_arrow_udf(
        spark,
        partial(_summarize_shingles, shingle_words),
        col("text"),
        "struct<size: bigint, witnesses: array<bigint>>",
    )
    members = materialize(
        keyed.withColumn("set", summary).select("doc_id", "key", "set.*"), "members"
    )
    unique_counts = (
        members.select("key.*", explode("witnesses").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("high").alias("high"),
            F.max("high").alias("highest"),
            F.min("low").alias("low"),
        )
        .filter("high = highest")
        .groupBy("high", "low")
        .agg(count("*").alias("private"))
        .select(struct("high", "low").alias("key"), "private")
    )
    may_match = coalesce(F.max("private"), lit(0)) < bound.probing_prefix(F.max("size"))
    texts = union_by_name(members.drop("witnesses"), unique_counts).groupBy("key")
    texts = texts.agg(
        F.min("doc_id").alias("first_id"),
        (may_match & (F.max("size") > 0)).alias("may_link"),
    )
    texts, metrics = materialize_and_measure(
        texts, "texts", suspects=count_if("may_link")
    )
    candidates = lookup(
        keyed,
        broadcast_if_few_rows(texts.filter("may_link"), metrics["suspects"]),
        "key",
        "inner",
    )
    shingles = apply_arrow_udf(
        spark, partial(shingle_sets, width=shingle_words), col("text"), "array<bigint>"
    )
    nodes = candidates.dropDuplicates(["key"]).select(
        "key", "first_id", shingles.alias("shingles")
    )
    nodes = nodes.withColumns(
        {"node": monotonically_increasing_id(), "size": size("shingles").cast("bigint")}
    )
    return _Corpus(members, texts, materialize(nodes, "nodes"))


def _summarize_shingles(shingle_words: int, texts: pa.Array) -> pa.StructArray:
    shingles, offsets = flatten_list_array(shingle_sets(texts, shingle_words))
    sample_idx = np.flatnonzero(shingles % _SHINGLES_PER_WITNESS == 0)
    return to_struct_array(
        size=np.diff(offsets),
        witnesses=to_list_array(
            shingles[sample_idx], np.searchsorted(sample_idx, offsets)
        ),
    )


def _find_edges(
    nodes: DataFrame, bound: Threshold, cell_shingles: int, spanning: bool
) -> DataFrame:
    """Return all edges (``a``, ``b``) between matching nodes, or if ``spanning``, a subset with the same components."""
    sets = materialize(_rank_shingles(nodes, bound), "sets")
    postings = materialize(_build_postings(sets, bound), "postings")
    anchors = postings.groupBy("group").agg(
        F.max(struct("sets", "leader"))["leader"].alias("anchor")
    )
    sets = lookup(sets, anchors, "group", "inner")
    sets = (
        _verify_against_anchors(sets, nodes, bound)
        if spanning
        else sets.withColumn("settled", lit(False))
    )
    sets = sets.select(
        "node", "group", "size", "shared", struct("anchor", "settled").alias("family")
    )
    sets = materialize(sets, "families")
    routes = _route_nodes(sets, _find_candidate_families(sets, postings, bound))
    tiles = _assign_tiles(
        sets, _bundle_small_families(routes, cell_shingles), cell_shingles
    )
    verify = partial(join_tile, threshold=bound, spanning=spanning)
    edges = mapped_groups(tiles, ["tile"], verify, "a bigint, b bigint, overlap bigint")
    return union_by_name(
        edges,
        sets.filter("family.settled").selectExpr("node AS a", "family.anchor AS b"),
    )


def _rank_shingles(nodes: DataFrame, bound: Threshold) -> DataFrame:
    """Sort each set's ``shared`` shingles by ascending frequency, and derive its ``prefix`` and ``group`` key."""
    occurrences = nodes.select("node", "size", explode("shingles").alias("shingle"))
    frequencies = occurrences.groupBy("shingle").count().filter("count > 1")
    shared = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    shared_prefix_length = bound.probing_prefix(col("size")) - (
        col("size") - size("shared")
    )
    return (
        lookup(occurrences, frequencies, "shingle", "inner")
        .groupBy("node", "size")
        .agg(shared.alias("shared"))
        .filter(shared_prefix_length > 0)
        .withColumn("prefix", F.slice("shared", 1, shared_prefix_length.cast("int")))
        .withColumn("group", xxhash64("size", "prefix"))
    )


def _build_postings(sets: DataFrame, bound: Threshold) -> DataFrame:
    """Build an inverted index with one row per group and prefix shingle, omitting lists that cannot yield a match.

    ``sets`` is the number of sets in the shingle's posting list. ``leader`` is the set in which the shingle appears
    earliest, and thus the one with the fewest rarer shingles. ``left`` counts the shingles from this position onwards,
    which is an upper bound on the overlap if this is the first shingle in common.
    """
    groups = sets.groupBy("group", "size", "prefix").agg(
        F.min("node").alias("node"), count("*").alias("members")
    )
    position = bound.probing_prefix(col("size")) - col("in_prefix") + col("index")
    entries = (
        groups.select("*", size("prefix").alias("in_prefix"))
        .select(
            "group",
            "size",
            "node",
            "members",
            "in_prefix",
            posexplode("prefix").alias("index", "shingle"),
        )
        .withColumns(
            {
                "position": position,
                "indexed": position < bound.indexing_prefix(col("size")),
            }
        )
    )
    shingle_stats = entries.groupBy("shingle").agg(
        F.sum("members").alias("sets"),
        F.min(struct("position", "node"))["node"].alias("leader"),
        some("indexed").alias("probed"),
    )
    postings = lookup(
        entries, shingle_stats.filter("sets > 1 AND probed"), "shingle", "inner"
    )
    return postings.selectExpr(
        "group", "size", "shingle", "size - position AS left", "sets", "leader"
    )


def _verify_against_anchors(
    sets: DataFrame, nodes: DataFrame, bound: Threshold
) -> DataFrame:
    """Add a ``settled`` flag that is true if the set is its own anchor or matches its anchor."""
    anchors = nodes.select(col("node").alias("anchor"), "shingles")
    overlap = size(array_intersect("shared", "shingles")).cast("bigint")
    is_match = bound.reached(overlap, col("size"), size("shingles"))
    return lookup(sets, anchors, "anchor", "inner").withColumn(
        "settled", (col("node") == col("anchor")) | is_match
    )


def _find_candidate_families(
    sets: DataFrame, postings: DataFrame, bound: Threshold
) -> DataFrame:
    """For each (``group``, ``family``), find the target families (``host``) in which its members may have a match."""
    postings = lookup(
        postings, sets.select("group", "family").distinct(), "group", "inner"
    )
    targets = postings.groupBy("shingle", col("family").alias("host")).agg(
        F.max("left").alias("host_left"), F.min("size").alias("smallest")
    )
    max_overlap = least("left", "host_left")
    return (
        lookup(postings, targets, "shingle", "inner")
        .filter("NOT (family = host AND family.settled)")
        .filter(
            bound.reached(max_overlap, col("size"), greatest("smallest", max_overlap))
        )
        .select("group", "family", "host")
        .distinct()
    )


def _route_nodes(sets: DataFrame, candidate_families: DataFrame) -> DataFrame:
    """Return ``node``, ``weight`` and ``family`` once per target (``host``), keeping only reciprocal family pairs."""
    weighted = sets.select(
        "node",
        "group",
        "family",
        greatest("size", lit(_MIN_SET_WEIGHT)).alias("weight"),
    )
    routes = materialize(
        lookup(weighted, candidate_families, ["group", "family"], "inner").drop(
            "group"
        ),
        "invited",
    )
    reversed_pairs = routes.selectExpr("host AS family", "family AS host").distinct()
    return lookup(routes, reversed_pairs, ["family", "host"], "left_semi")


def _bundle_small_families(routes: DataFrame, cell_shingles: int) -> DataFrame:
    """Replace each small ``family`` and ``host`` in ``routes`` with its bundle, whose weight always fits in one cell.

    Families are sorted by their lowest target anchor, so those compared with each other are adjacent, then bucketed by
    cumulative weight. Bundles use a negative id in place of an anchor.
    """
    members = routes.groupBy("node", "family", "weight").agg(
        F.min("host.anchor").alias("hub")
    )
    min_anchor = least(F.min("hub"), col("family.anchor"))
    families = members.groupBy("family").agg(
        F.sum("weight").alias("weight"), min_anchor.alias("hub")
    )
    max_weight = cell_shingles // _LIGHT_FAMILIES_PER_CELL
    cumulative = with_running_values(
        families.filter(col("weight") <= max_weight),
        [],
        ["hub", "family"],
        {"filled": RunningSum(col("weight"))},
    )
    bundle = make_struct(
        anchor=expr(f"-1 - filled div {cell_shingles - max_weight}"), settled=False
    )
    bundles = materialize(
        cumulative.select("family", bundle.alias("bundle")), "bundles"
    )
    for side in ("family", "host"):
        routes = lookup(routes, bundles.toDF(side, "bundle"), side)
        routes = routes.withColumn(side, coalesce("bundle", side)).drop("bundle")
    return materialize(routes.distinct(), "guests")


def _assign_tiles(sets: DataFrame, routes: DataFrame, cell_shingles: int) -> DataFrame:
    """Hash-partition both sides of each family pair into cells of bounded weight; each cell pair forms a ``tile``."""
    cell_counts = routes.groupBy("family", "host").agg(
        ceil(F.sum("weight") / cell_shingles).cast("int").alias("cells")
    )
    family_pairs = cell_counts.join(
        cell_counts.toDF("host", "family", "host_cells"), ["family", "host"]
    )
    source_cell = make_struct(family="family", cell=pmod(F.hash("node"), "cells"))
    target_cell = make_struct(family="host", cell="host_cell")
    assignments = (
        lookup(routes, family_pairs, ["family", "host"], "inner")
        .withColumn("host_cell", explode(index_range(col("host_cells"))))
        .select(
            "node",
            to_json(sort_array(array(source_cell, target_cell))).alias("tile"),
            (source_cell < target_cell).cast("int").alias("side"),
            (source_cell > target_cell).cast("int").alias("facing"),
        )
    )
    return lookup(assignments, sets.select("node", "size", "shared"), "node", "inner")
