"""Iterative graph algorithms built on joins and aggregations. Intermediate results are written to shared storage."""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from bookchit.functions.numbers import zero_if_null
from bookchit.operators.joins import broadcast_if_few_rows, kept_partitioned, lookup
from bookchit.operators.rows import explode_structs, make_struct, union_by_name
from bookchit.workspace import (
    checkpoint,
    checkpoint_and_measure,
    keeps_only_result,
    materialize,
    materialize_and_measure,
)

_BATCHES_PER_CHUNK = 32
_MIN_TIMESTAMP = -(2**63)
_EDGES_PER_BUCKET, _MAX_BUCKETS = 1_000_000, 4096
_MAX_LOGS = 8
_RESTART_NODE = -1
_STEPS_PER_CHECKPOINT = 5


@keeps_only_result
def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``, ``b`` with its ``component``, identified by a member node.

    Self-loops are ignored. Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into
    the nearby node with the lowest hash, and the next iteration runs on the contracted graph. The graph shrinks by
    a constant factor each time, so even a long chain needs only a logarithmic number of iterations.
    """
    contractions = []
    edges, edge_count = _simple_edges(links)
    while edge_count or not contractions:
        representatives = materialize(
            _choose_representatives(edges, seed=len(contractions)), "leaders"
        )
        contractions.append(representatives)
        for endpoint in ("a", "b"):
            edges = lookup(
                edges,
                representatives.withColumnRenamed("node", endpoint),
                endpoint,
                "inner",
            )
            edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges, edge_count = _simple_edges(edges)
    labels = contractions.pop()
    for contraction in reversed(contractions):
        final_labels = labels.select(
            col("node").alias("leader"), col("leader").alias("final")
        )
        labels = lookup(contraction, final_labels, "leader").select(
            "node", coalesce("final", "leader").alias("leader")
        )
    return labels.withColumnRenamed("leader", "component")


def _simple_edges(links: DataFrame) -> tuple[DataFrame, int]:
    edges = (
        links.where("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
    edges, metrics = materialize_and_measure(edges, "edges", rows=F.count("*"))
    return edges, metrics["rows"]


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node connected to it within any single chunk of edges.

    The candidates include all direct neighbours, as contraction requires, and often many more, which saves iterations.
    A chunk is a fixed number of Arrow batches, so task memory does not depend on the size of the graph.
    """

    # Nested so that Spark serialises it by value and the executors do not need this package installed.
    def find_chunk_representatives(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        while chunk_batches := list(islice(batches, _BATCHES_PER_CHUNK)):
            chunk = pd.concat(chunk_batches)
            endpoints = pd.DataFrame(
                {
                    "node": np.append(chunk.a, chunk.b),
                    "draw": np.append(chunk.draw_a, chunk.draw_b),
                }
            )
            nodes = endpoints.drop_duplicates("node").sort_values(
                "draw", ignore_index=True
            )
            edge_index = pd.Index(nodes.node).get_indexer(endpoints.node).reshape(2, -1)
            # Vectorised union-find: attach the higher root of each edge to the lower, compress paths, and repeat.
            parents = np.arange(len(nodes))
            while (edge_index[0] != edge_index[1]).any():
                np.minimum.at(parents, edge_index.max(axis=0), edge_index.min(axis=0))
                while (parents != parents[parents]).any():
                    parents = parents[parents]
                edge_index = parents[edge_index]
            yield nodes.assign(
                draw=nodes.draw.to_numpy()[parents],
                leader=nodes.node.to_numpy()[parents],
            )

    node_type = dict(edges.dtypes)["a"]
    return (
        edges.withColumns(
            {
                f"draw_{endpoint}": xxhash64(lit(seed), endpoint)
                for endpoint in ("a", "b")
            }
        )
        .mapInPandas(
            find_chunk_representatives,
            f"node {node_type}, draw bigint, leader {node_type}",
        )
        .groupBy("node")
        .agg(F.min(struct("draw", "leader"))["leader"].alias("leader"))
    )


@keeps_only_result
def earliest_arrivals(
    edges: DataFrame, sources: DataFrame, edges_per_bucket: int = _EDGES_PER_BUCKET
) -> DataFrame:
    """Find the nodes reachable from any ``node`` in ``sources`` along edges with strictly increasing timestamps.

    ``edges`` has ``source``, ``target`` and ``at``. Returns each reachable ``node`` outside ``sources``, with its
    minimum ``hops`` and earliest ``reached_at``. A longer path can arrive earlier and make more edges traversable,
    so each iteration expands the nodes whose arrival time just improved, until none improves.

    Edges are partitioned into buckets by source once, and each iteration reads only the buckets of its frontier.
    It follows only edges that were too early for the node's previous arrival time, so each edge is traversed once,
    and it writes only its own arrivals.
    """
    edges, edge_metrics = checkpoint_and_measure(edges, rows=F.count("*"))
    num_buckets = min(edge_metrics["rows"] // edges_per_bucket + 1, _MAX_BUCKETS)
    edges = materialize(
        edges.withColumn("bucket", pmod(F.hash("source"), num_buckets)),
        "edges",
        "bucket",
    )
    arrivals = sources.select(
        "node", lit(0).alias("hops"), lit(_MIN_TIMESTAMP).alias("reached_at")
    ).distinct()
    logs = [(0, arrivals.limit(0))]
    for hop in count(1):
        arrivals, metrics = checkpoint_and_measure(
            arrivals,
            rows=F.count("*"),
            buckets=collect_set(pmod(F.hash("node"), num_buckets)),
        )
        if not metrics["rows"]:
            break
        frontier = broadcast_if_few_rows(arrivals.select("node"), metrics["rows"])
        previous_arrivals = union_by_name(*(log for _, log in logs)).join(
            frontier, "node", "left_semi"
        )
        improved = (
            union_by_name(
                arrivals, previous_arrivals.selectExpr("node", "reached_at AS before")
            )
            .groupBy(col("node").alias("source"))
            .agg(
                F.min("reached_at").alias("reached_at"), F.min("before").alias("before")
            )
            .where("before IS NULL OR reached_at < before")
        )
        candidate_edges = edges.where(col("bucket").isin(list(metrics["buckets"])))
        traversed_edges = lookup(
            candidate_edges,
            broadcast_if_few_rows(improved, metrics["rows"]),
            "source",
            "inner",
        )
        traversed_edges = traversed_edges.where(
            "at > reached_at AND (before IS NULL OR at <= before)"
        )
        logs = _compact_logs([*logs, (metrics["rows"], arrivals)])
        arrivals = _earliest_arrivals(
            traversed_edges.selectExpr(
                "target AS node", f"{hop} AS hops", "at AS reached_at"
            )
        )
    return _earliest_arrivals(*(log for _, log in logs)).where("hops > 0")


def _earliest_arrivals(*logs: DataFrame) -> DataFrame:
    return (
        union_by_name(*logs)
        .groupBy("node")
        .agg(F.min("hops").alias("hops"), F.min("reached_at").alias("reached_at"))
    )


def _compact_logs(logs: list[tuple[int, DataFrame]]) -> list[tuple[int, DataFrame]]:
    """Merge the smaller logs to keep query plans short on long paths. Each entry is a ``(row_count, log)`` pair."""
    if len(logs) <= _MAX_LOGS:
        return logs
    *small_logs, second_largest, largest = sorted(logs, key=lambda entry: entry[0])
    return [
        largest,
        second_largest,
        (
            sum(rows for rows, _ in small_logs),
            checkpoint(_earliest_arrivals(*(log for _, log in small_logs))),
        ),
    ]


@keeps_only_result
def personalised_rank(
    flows: DataFrame,
    starts: DataFrame,
    steps: int = 20,
    damping: float = 0.85,
    edges_per_lane: int = 100_000,
) -> DataFrame:
    """Run personalised PageRank from ``starts`` and return ``node`` and ``score`` after exactly ``steps`` iterations.

    ``flows`` has one row per ``source`` and ``target``, with a positive ``weight``. In each iteration, a node
    distributes the fraction ``damping`` of its score in proportion to edge weight. The remainder, and the whole
    score of a dangling node, is split evenly among the start nodes, which also hold all the initial score. The
    result is empty if the graph contains no start node.

    A virtual restart node collects the restart score and distributes it like the average start node. Each iteration
    is then one join and one aggregation, with no global total to collect in between. Edges are partitioned once for
    all iterations, and those of high-degree nodes are salted (the ``lane`` column) to avoid skew.
    """
    flows, edge_metrics = checkpoint_and_measure(flows, edges=F.count("*"))
    nodes = _build_pagerank_nodes(flows, starts, edges_per_lane)
    nodes, node_metrics = materialize_and_measure(
        nodes, "nodes", nodes=F.count("*"), starts=F.count("is_start")
    )
    if not node_metrics["starts"]:
        return nodes.where("is_start").select("node", lit(0.0).alias("score"))
    restart_node = make_struct(
        id=lit(_RESTART_NODE).cast("bigint"),
        lanes=_salt_bucket_count(lit(node_metrics["nodes"]), edges_per_lane),
    )
    transitions = _build_pagerank_edges(
        flows, nodes, restart_node, node_metrics["starts"], damping
    )
    scores = flows.sparkSession.range(1, numPartitions=1).select(
        explode_structs(restart_node), lit(1.0).alias("score")
    )
    with kept_partitioned(transitions, ["id", "lane"], edge_metrics["edges"]) as edges:
        for step in range(1, steps + 1):
            scores = (
                scores.selectExpr(
                    "id", "score", "explode(sequence(0, lanes - 1)) AS lane"
                )
                .join(edges, ["id", "lane"])
                .groupBy(
                    col("target_id").alias("id"), col("target_lanes").alias("lanes")
                )
                .agg(expr("sum(score * share) AS score"))
            )
            if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
                scores = checkpoint(scores)
    restart_score = (
        scores.where(col("id") == _RESTART_NODE).agg(F.sum("score")).scalar()
        / node_metrics["starts"]
    )
    score = zero_if_null("score") + zero_if_null(when(col("is_start"), restart_score))
    return nodes.join(scores, "id", "left").select("node", score.alias("score"))


def _salt_bucket_count(edges: Column, edges_per_lane: int) -> Column:
    return floor(edges / edges_per_lane) + 1


def _build_pagerank_nodes(
    flows: DataFrame, starts: DataFrame, edges_per_lane: int
) -> DataFrame:
    """Return each node with its total outgoing weight and a numeric ``id`` that is cheaper to shuffle than its name."""
    return (
        flows.select(
            explode_structs(
                make_struct(node="source", weight="weight"),
                make_struct(node="target", weight=0),
            )
        )
        .groupBy("node")
        .agg(
            F.sum("weight").alias("total"),
            _salt_bucket_count(count_if(col("weight") > 0), edges_per_lane).alias(
                "lanes"
            ),
        )
        .join(starts.select("node", lit(True).alias("is_start")), "node", "left")
        .withColumn("id", monotonically_increasing_id())
    )


def _build_pagerank_edges(
    flows: DataFrame,
    nodes: DataFrame,
    restart_node: Column,
    starts: int,
    damping: float,
) -> DataFrame:
    """Return the transition probability (``share``) of each edge, including edges to and from the restart node."""
    node_key = struct("id", "lanes")
    sources = nodes.select(
        col("node").alias("source"), node_key.alias("payer"), "total", "is_start"
    )
    targets = nodes.select(col("node").alias("target"), node_key.alias("payee"))
    flow_edges = lookup(
        lookup(flows, sources, "source", "inner"), targets, "target", "inner"
    ).select(
        "payer",
        "is_start",
        "payee",
        (damping * col("weight") / col("total")).alias("share"),
    )
    restart_prob = when(col("total") > 0, 1 - damping).otherwise(1.0)
    edges = union_by_name(
        flow_edges,
        sources.select(
            "payer",
            "is_start",
            restart_node.alias("payee"),
            restart_prob.alias("share"),
        ),
    )
    avg_start_edges = (
        edges.where("is_start")
        .groupBy("payee")
        .agg((F.sum("share") / starts).alias("share"))
    )
    return union_by_name(
        edges, avg_start_edges.withColumn("payer", restart_node)
    ).select(
        "payer.id",
        pmod(xxhash64("payee.id"), col("payer.lanes")).alias("lane"),
        col("payee.id").alias("target_id"),
        col("payee.lanes").alias("target_lanes"),
        "share",
    )
