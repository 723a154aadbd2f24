"""Distributed solver for large sparse linear systems that model proportional flows between nodes.

Each node's value is a sum of terms: constants, and weighted values of other nodes. A node's outgoing weights sum to
at most 1. The solver uses parallel Gaussian elimination:

1. Hash-partition the nodes into blocks. When a term links two blocks, the higher-degree node becomes a boundary node
   (``held``) and the term goes to the other node's block. Each task then has all terms of its free nodes and can
   eliminate them locally, while the terms of a high-degree node stay distributed over its neighbours' blocks.
2. Aggregate and repartition the remaining terms. Chains shrink by a constant factor per round, but densely connected
   subgraphs do not, so the rounds stop when the reduction becomes too small.
3. Solve the remaining system exactly if it fits in one block. Otherwise bisect it by *stage*, such as the day, and
   use the values of the earlier half as constants in the later half. Only an oversized system within a single stage
   is split into blocks and solved iteratively until convergence.
4. Back-substitute the eliminated nodes in reverse round order, each within its own block.
"""

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    percentile_approx,
    pmod,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bookchit.operators.graph import connected_components
from bookchit.operators.joins import lookup
from bookchit.operators.rows import explode_structs, make_struct, union_by_name
from bookchit.shipping import ship_package
from bookchit.workspace import checkpoint, materialize, materialize_and_measure

TERMS_PER_BLOCK = 200_000
# Absolute and relative convergence tolerances. The relative tolerance allows for floating-point rounding error.
_SETTLED, _ROUNDING = 1e-3, 1e-12
# Ascending fill-in limits (terms created per elimination), for a single round and for a full block solve.
_ROUND_FILLS = (0, 4, 32)
_BLOCK_FILLS = (0, 4, 256)
_NODES_PER_RUN = 64
# A round is worthwhile if at most this fraction of the terms remains.
_SHRINK_THRESHOLD = 0.8
# Chains next to a dense subgraph are still contracting while eliminations are at most this fraction of the last round's.
_EXHAUSTION_THRESHOLD = 0.9

Equation = tuple[int, dict[int | None, float]]


def solve_shares(
    terms: DataFrame,
    terms_per_block: int = TERMS_PER_BLOCK,
    stages: DataFrame | None = None,
) -> DataFrame:
    """Solve for the ``value`` of each ``node``. Nodes whose value is zero may be omitted.

    A term has a ``node``, a ``weight``, and a ``source`` node, which is null for a constant. Ranges of consecutive node
    IDs share a block, so give nearby IDs to nodes that depend on each other. ``stages`` maps every ``node`` to an
    integer ``stage`` no smaller than those of its sources. It reduces the number of passes without changing the result.
    """
    ship_package(terms.sparkSession)
    terms, term_count = _combine_like_terms(terms)
    rounds, previous_substituted = [], math.inf
    for seed in count():
        blocks = max(
            math.ceil(term_count / terms_per_block),
            terms.sparkSession.sparkContext.defaultParallelism,
        )
        reduced = eliminate_in_blocks(terms, blocks, seed)
        reduced, metrics = materialize_and_measure(
            reduced, "substitutions", substituted=F.count("turn")
        )
        if not metrics["substituted"]:
            break
        rounds.append(reduced.where("turn IS NOT NULL"))
        previous_term_count = term_count
        terms, term_count = _combine_like_terms(reduced.where("turn IS NULL"))
        # Without stages, each remaining edge of a chain can cost a full pass over the remaining system.
        has_chains = (
            stages is None
            and metrics["substituted"] <= _EXHAUSTION_THRESHOLD * previous_substituted
        )
        if term_count <= terms_per_block or (
            term_count > _SHRINK_THRESHOLD * previous_term_count and not has_chains
        ):
            break
        previous_substituted = metrics["substituted"]
    if stages is not None and term_count > terms_per_block:
        values = [_solve_by_stage(_with_stages(terms, stages), terms_per_block)]
    else:
        values = [
            _solve_iteratively(
                terms, math.ceil(term_count / terms_per_block), terms_per_block
            )
        ]
    for substitutions in reversed(rounds):
        joined = lookup(
            substitutions,
            union_by_name(*values).selectExpr("node AS source", "value"),
            "source",
        )
        values.append(
            materialize(
                _apply_per_block(
                    joined, _back_substitute_block, "node bigint, value double"
                ),
                "values",
            )
        )
    return union_by_name(*values).select("node", "value")


def eliminate_in_blocks(terms: DataFrame, blocks: int, seed: int) -> DataFrame:
    """Run one elimination round.

    Terms of eliminated nodes carry their ``block`` and elimination order (``turn``). Remaining terms have a null turn.
    """

    def get_block_id(node: Column) -> Column:
        return pmod(F.hash(floor(node / _NODES_PER_RUN), lit(seed)), blocks)

    coupled = terms.where("source != node")
    degrees = (
        coupled.select(explode(array("node", "source")).alias("end"))
        .groupBy("end")
        .count()
    )
    for endpoint in ("node", "source"):
        coupled = lookup(
            coupled, degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint, "inner"
        )
    endpoints = (
        make_struct(degree=f"{name}_degree", draw=xxhash64(name, lit(seed)), id=name)
        for name in ("node", "source")
    )
    coupled = coupled.withColumn("ends", sort_array(array(*endpoints))["id"])
    low_degree_node = col("ends")[0]
    high_degree_node = col("ends")[1]
    boundary_node = when(
        get_block_id(low_degree_node) != get_block_id(high_degree_node),
        high_degree_node,
    )
    term = make_struct(
        block=get_block_id(low_degree_node),
        node="node",
        source="source",
        weight="weight",
        held=boundary_node,
    )
    marker = make_struct(
        block=get_block_id(high_degree_node),
        node=boundary_node,
        source=None,
        weight=None,
        held=boundary_node,
    )
    # Markers flag a boundary node in its own block. High-degree nodes produce many, so deduplicate before the shuffle.
    assigned = (
        coupled.select(explode_structs(term, marker))
        .where("node IS NOT NULL")
        .distinct()
    )
    assigned = union_by_name(
        assigned,
        terms.where("source IS NULL OR source = node").withColumn(
            "block", get_block_id(col("node"))
        ),
    )
    schema = "block int, turn int, node bigint, source bigint, weight double"
    return _apply_per_block(
        assigned.repartitionById(blocks, "block"), _eliminate_free_nodes, schema
    )


def _combine_like_terms(terms: DataFrame) -> tuple[DataFrame, int]:
    terms = terms.groupBy("node", "source").agg(F.sum("weight").alias("weight"))
    terms, metrics = materialize_and_measure(terms, "terms", rows=F.count("*"))
    return terms, metrics["rows"]


def _apply_per_block(rows: DataFrame, func, ddl: str) -> DataFrame:
    """Apply ``func`` to each ``block``, passed as a dict of column lists, and return the rows it yields."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_block(block: pa.Table) -> pa.Table:
        results = list(
            func(
                block.sort_by(
                    [("node", "ascending"), ("source", "ascending")]
                ).to_pydict()
            )
        )
        return pa.Table.from_struct_array(pa.array(results, pa.struct(schema)))

    return rows.groupBy("block").applyInArrow(process_block, ddl)


def _build_linear_system(block: dict[str, list]) -> "LinearSystem":
    system = LinearSystem()
    for node, source, weight in zip(
        block["node"], block["source"], block["weight"], strict=True
    ):
        if weight is not None:
            system.add(node, source, weight)
    return system


def _eliminate_free_nodes(block: dict[str, list]) -> Iterable[tuple]:
    system = _build_linear_system(block)
    block_id = block["block"][0]
    substituted = system.substitute(system.nodes() - set(block["held"]), _ROUND_FILLS)
    for step, (node, terms) in [
        *enumerate(substituted),
        *((None, equation) for equation in system.equations()),
    ]:
        yield from (
            (block_id, step, node, *term) for term in (terms or {None: 0.0}).items()
        )


def _back_substitute_block(block: dict[str, list]) -> Iterable[tuple]:
    equations = defaultdict(dict)
    for step, node, source, weight in zip(
        *(block[name] for name in ("turn", "node", "source", "weight")), strict=True
    ):
        equations[step, node][source] = weight
    known = {
        source: value or 0.0
        for source, value in zip(block["source"], block["value"], strict=True)
    }
    values = _back_substitute(
        [(node, equations[step, node]) for step, node in sorted(equations)], known
    )
    return ((node, values[node]) for _, node in equations)


def _back_substitute(
    substituted: Sequence[Equation], known: dict
) -> dict[int | None, float]:
    values = known | {None: 1.0}
    for node, terms in reversed(substituted):
        values[node] = math.fsum(
            weight * values[source] for source, weight in terms.items()
        )
    return values


def _substitute_known_values(terms: DataFrame, values: DataFrame) -> DataFrame:
    known = lookup(
        terms, values.selectExpr("node AS source", "value"), "source", "inner"
    )
    return known.withColumn("weight", col("weight") * col("value")).drop(
        "source", "value"
    )


def _with_stages(terms: DataFrame, stages: DataFrame) -> DataFrame:
    """Add the ``stage`` of the node and the ``source_stage``, which is null for a constant."""
    terms = lookup(terms, stages.select("node", "stage"), "node")
    return lookup(
        terms, stages.selectExpr("node AS source", "stage AS source_stage"), "source"
    )


def _solve_by_stage(terms: DataFrame, terms_per_block: int) -> DataFrame:
    """Recursively split the terms at the median stage, solving the earlier half first. Each node is in only one half."""
    terms = terms.groupBy("node", "source", "stage", "source_stage").agg(
        F.sum("weight").alias("weight")
    )
    stage_aggs = {
        "first": F.min("stage"),
        "median": percentile_approx("stage", 0.5),
        "last": F.max("stage"),
    }
    terms, metrics = materialize_and_measure(
        terms, "terms", rows=F.count("*"), **stage_aggs
    )
    if metrics["rows"] <= terms_per_block:
        return _solve_iteratively(
            terms.select("node", "source", "weight"), 1, terms_per_block
        )
    if metrics["first"] == metrics["last"]:
        return solve_shares(terms, terms_per_block)
    split_stage = min(metrics["median"], metrics["last"] - 1)
    earlier_values = _solve_by_stage(
        terms.where(col("stage") <= split_stage), terms_per_block
    )
    later_terms = terms.where(col("stage") > split_stage)
    resolved = _substitute_known_values(
        later_terms.where(col("source_stage") <= split_stage), earlier_values
    ).drop("source_stage")
    remaining = later_terms.where(
        isnull("source") | (col("source_stage") > split_stage)
    )
    return union_by_name(
        earlier_values,
        _solve_by_stage(union_by_name(remaining, resolved), terms_per_block),
    )


def _solve_iteratively(
    terms: DataFrame, blocks: int, terms_per_block: int
) -> DataFrame:
    if blocks > 1:
        terms = checkpoint(_assign_blocks(terms, blocks, terms_per_block))
    else:
        terms = terms.withColumns({"block": lit(0), "source_block": lit(0)})
    constants = terms.where("source IS NULL")
    coupled = terms.where("source IS NOT NULL")
    local_terms = coupled.where("block = source_block").drop("source_block")
    known = constants.withColumn("value", lit(0.0))
    while True:
        inputs = known.groupBy("block", "node").agg(
            F.sum("weight").alias("weight"), F.max("value").alias("value")
        )
        values = _apply_per_block(
            union_by_name(inputs, local_terms),
            _solve_block,
            "block int, node bigint, value double, moved boolean",
        )
        values, metrics = materialize_and_measure(
            values, "values", moved=count_if("moved")
        )
        if blocks <= 1 or not metrics["moved"]:
            return values
        known = union_by_name(
            constants,
            _substitute_known_values(coupled.where("block != source_block"), values),
            values,
        )


def _assign_blocks(terms: DataFrame, blocks: int, terms_per_block: int) -> DataFrame:
    """Add ``block`` and ``source_block``, co-locating connected intermediate nodes if they fit in one block."""
    edges = terms.where("source IS NOT NULL").selectExpr("source AS a", "node AS b")
    internal_edges = lookup(
        edges, edges.selectExpr("b AS a").distinct(), "a", "left_semi"
    )
    internal_edges = checkpoint(
        lookup(internal_edges, edges.selectExpr("a AS b").distinct(), "b", "left_semi")
    )
    components = connected_components(internal_edges)
    component_sizes = (
        lookup(internal_edges.selectExpr("a AS node"), components, "node")
        .groupBy("component")
        .count()
    )
    components = lookup(
        components,
        component_sizes.where(col("count") <= terms_per_block),
        "component",
        "left_semi",
    )
    for node_col, block_col in (("node", "block"), ("source", "source_block")):
        terms = lookup(terms, components.withColumnRenamed("node", node_col), node_col)
        terms = terms.withColumn(
            block_col, pmod(F.hash(coalesce("component", node_col)), blocks)
        ).drop("component")
    return terms


def _solve_block(block: dict[str, list]) -> Iterable[tuple]:
    values = _build_linear_system(block).solve()
    previous_values = {}
    for node, value in zip(block["node"], block["value"], strict=True):
        previous_values[node] = value or previous_values.get(node, 0.0)
    for node, value in previous_values.items():
        new_value = values.get(node, 0.0)
        yield block["block"][0], node, new_value, abs(
            new_value - value
        ) > _SETTLED + _ROUNDING * new_value


class LinearSystem:
    """The equations of one block, which may be partial. Constants use the source ``None``, whose value is 1."""

    def __init__(self):
        self._terms = defaultdict(dict)
        self._users = defaultdict(set)

    def add(self, node: int, source: int | None, weight: float) -> None:
        """Add a term to the equation of ``node``."""
        self._terms[node][source] = self._terms[node].get(source, 0.0) + weight
        if source not in (None, node):
            self._users[source].add(node)

    def nodes(self) -> set[int]:
        """Return the nodes that have an equation or appear in one."""
        return {*self._terms, *self._users} - {None}

    def equations(self) -> list[Equation]:
        """Return each non-empty equation as a node and its weights keyed by source."""
        return [(node, terms) for node, terms in self._terms.items() if terms]

    def substitute(
        self, free_nodes: set[int], fill_limits: Sequence[int]
    ) -> list[Equation]:
        """Eliminate ``free_nodes`` within the fill-in limits and return their equations in elimination order."""
        remaining, substituted = set(free_nodes), []
        for limit in fill_limits:
            queue = deque(remaining)
            while queue:
                if (node := queue.popleft()) in remaining and self._fill(node) <= limit:
                    remaining.remove(node)
                    queue.extend([*self._users[node], *self._terms[node]])
                    substituted.append((node, self._substitute(node)))
        return substituted

    def solve(self) -> dict[int | None, float]:
        """Eliminate nodes with low fill-in, solve the dense remainder iteratively, then back-substitute."""
        substituted = self.substitute(self.nodes(), _BLOCK_FILLS)
        return _back_substitute(substituted, self._iterate(list(self.nodes())))

    def _fill(self, node: int) -> int:
        return (len(self._terms[node]) - (None in self._terms[node])) * len(
            self._users[node]
        )

    def _substitute(self, node: int) -> dict[int | None, float]:
        """Substitute the equation of ``node`` into all other equations and return its terms."""
        terms = self._terms.pop(node)
        pivot = 1 - terms.pop(node, 0.0)
        # A cycle with no outflow cannot have had any inflow, so its value is zero.
        terms = {
            source: weight / pivot if pivot > 0 else 0.0
            for source, weight in terms.items()
        }
        for source in terms:
            self._users[source].discard(node)
        for dependent in self._users.pop(node):
            coefficient = self._terms[dependent].pop(node)
            for source, weight in terms.items():
                self.add(dependent, source, coefficient * weight)
        return terms

    def _iterate(self, nodes: list[int]) -> dict[int, float]:
        if not nodes:
            return {}
        node_index = {node: index for index, node in enumerate([*nodes, None])}
        terms = [
            (node_index[node], node_index[source], weight)
            for node in nodes
            for source, weight in self._terms[node].items()
        ]
        targets, sources, weights = map(np.array, zip(*terms, strict=True))
        values = np.zeros(len(nodes))
        while True:
            previous_values = values
            values = np.bincount(
                targets, weights * np.append(values, 1.0)[sources], len(nodes)
            )
            if np.array_equal(previous_values, values):
                return dict(zip(nodes, values.tolist(), strict=True))
