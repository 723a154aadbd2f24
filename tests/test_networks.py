"""Tests that compare the graph jobs with plain Python reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from bookchit.operators import attribution, equations, graph
from bookchit.plans.audits import money_flow_rank
from bookchit.sources.tables import load_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    make_df,
    make_payment,
    new_session_with_settings,
    voucher,
)

TERM_SCHEMA = "node bigint, source bigint, weight double"
STAGE_SCHEMA = "node bigint, stage bigint"
OFFICIAL_ACCOUNTS = {"MASTER", "COUNCIL"}
DAY = 86_400


def extract_unique_payments(tables):
    """Sender, receiver, amount, fee and day of each complete payment, once."""
    txns_by_id = {
        row[0]: row
        for row in tables["ledger_txns"]
        if row[2] == "pay" and row[6] and None not in row[6].values()
    }
    return [
        (row[1], row[6]["receiver"], row[6]["amount"], row[5], row[3] // DAY)
        for row in txns_by_id.values()
    ]


def reference_pagerank(weights, seed_nodes, iterations):
    nodes = {node for edge in weights for node in edge}
    seed_nodes = nodes & set(seed_nodes)
    scores = {node: (node in seed_nodes) / len(seed_nodes) for node in nodes}
    for _ in range(iterations):
        contribs = Counter()
        for (source, target), weight in weights.items():
            contribs[target] += (
                0.85
                * scores[source]
                * weight
                / sum(w for edge, w in weights.items() if edge[0] == source)
            )
        scores = {
            node: contribs[node]
            + (node in seed_nodes) * (1 - contribs.total()) / len(seed_nodes)
            for node in nodes
        }
    return scores


def test_connected_components_finds_chains_and_star_across_partitions(spark):
    rng = random.Random(5)
    node_ids = rng.sample(range(-(2**61), 2**61), 500)
    groups = [node_ids[:300], node_ids[300:498], node_ids[498:]]
    edges = [
        *zip(groups[0], groups[0][1:], strict=False),
        *((groups[1][0], leaf) for leaf in groups[1]),
        tuple(groups[2]),
        (7, 7),
    ]
    multi_partition_session = new_session_with_settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.files.minPartitionNum": "8"}
    )
    components = defaultdict(set)
    for node, component in graph.connected_components(
        make_df(multi_partition_session, "a bigint, b bigint", edges)
    ).collect():
        components[component].add(node)
    assert sorted(components.values(), key=len, reverse=True) == [
        set(group) for group in groups
    ]


def test_earliest_arrivals_follows_longer_path_that_arrives_earlier(spark):
    edges = [
        ("s", "a", 9),
        ("s", "b", 1),
        ("b", "a", 2),
        ("a", "c", 3),
        ("a", "tie", 2),
        ("c", "s", 4),
        ("x", "s", 0),
    ]
    arrivals = graph.earliest_arrivals(
        make_df(spark, "source string, target string, at bigint", edges),
        make_df(spark, "node string", [("s",)]),
    )
    assert_rows_equal(arrivals, [("a", 1, 2), ("b", 1, 1), ("c", 3, 3)])


def test_earliest_arrivals_follows_long_path_across_buckets(spark):
    edges = make_df(
        spark,
        "source int, target int, at bigint",
        [(n, (n + 1) % 11, n) for n in range(11)],
    )
    arrivals = graph.earliest_arrivals(
        edges, make_df(spark, "node int", [(0,)]), edges_per_bucket=2
    )
    assert_rows_equal(arrivals, [(n, n, n - 1) for n in range(1, 11)])


def test_money_flow_rank_matches_reference_pagerank(spark, awkward_dir, awkward_rows):
    weights = Counter()
    for sender, receiver, amount, _, _ in extract_unique_payments(awkward_rows):
        if (
            amount > 0
            and sender != receiver
            and not OFFICIAL_ACCOUNTS & {sender, receiver}
        ):
            weights[sender, receiver] += amount
    expected = reference_pagerank(
        weights, [row[0] for row in awkward_rows["issued_vouchers"]], 20
    )
    assert_rows_equal(money_flow_rank(spark, awkward_dir), expected.items())


def test_personalised_rank_is_unchanged_when_hub_is_salted(cluster_like):
    weights = {("hub", f"leaf{n}"): n + 1 for n in range(30)} | {
        ("start", "hub"): 2,
        ("leaf3", "hub"): 1,
        ("aside", "leaf1"): 5,
    }
    seed_nodes = ["start", "leaf7", "absent"]
    edges = make_df(
        cluster_like,
        "source string, target string, weight bigint",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    ranks = graph.personalised_rank(
        edges,
        make_df(cluster_like, "node string", [(node,) for node in seed_nodes]),
        steps=3,
        edges_per_lane=4,
    )
    assert_rows_equal(ranks, reference_pagerank(weights, seed_nodes, 3).items())


def test_attribution_processes_days_chronologically(spark):
    txns = [
        make_payment("funding", "MASTER", "V", 100, 0 * DAY, fee=0),
        make_payment("purchase before the top-up", "V", "SHOP", 40, 1 * DAY, fee=0),
        make_payment("top-up", "PARENT", "V", 60, 2 * DAY, fee=0),
        make_payment("cash customer", "PARENT", "SHOP", 120, 2 * DAY, fee=0),
        make_payment("refund", "SHOP", "V", 80, 3 * DAY, fee=0),
        make_payment("cash-out", "SHOP", "MASTER", 32, 4 * DAY, fee=8),
    ]
    inputs = make_df(spark, "ledger_txns", txns * 2), make_df(
        spark, "issued_vouchers", [voucher("V")]
    )
    assert_rows_equal(
        attribution.attribute_council_money(*inputs),
        [
            ("V", True, 200, 200, 80, 0.4, 120),
            ("SHOP", False, 40, 40, 10, 0.25, 40),
            ("PARENT", False, -180, 0, 0, 0.0, 0),
        ],
    )


@pytest.mark.parametrize("terms_per_block", [100_000, 300])
def test_attribution_handles_long_chains_and_cycles_alongside_large_funding(
    spark, side_by_side, terms_per_block
):
    def check_attribution(terms_per_block):
        transfers = [("MASTER", f"other{n}", 10**15, 0) for n in range(400)]
        transfers += [
            ("MASTER", "fast0", 20, 0),
            *((f"fast{n}", f"fast{n + 1}", 20, 0) for n in range(150)),
        ]
        transfers += [
            ("MASTER", "slow0", 20, 0),
            *((f"slow{n}", f"slow{n + 1}", 20, n) for n in range(150)),
        ]
        # A and B cycle ten million times A's council funding, and B receives private funding equal to the council's.
        transfers += [
            ("MASTER", "A", 100, 0),
            ("X", "B", 100, 0),
            ("A", "B", 10**9, 0),
            ("B", "A", 10**9, 0),
        ]
        transfers += [("C", "D", 7, 0), ("D", "C", 7, 0)]
        txns = [
            make_payment(str(n), *transfer[:3], transfer[3] * DAY, fee=0)
            for n, transfer in enumerate(transfers)
        ]
        inputs = make_df(spark, "ledger_txns", txns), make_df(
            spark, "issued_vouchers", []
        )
        result = attribution.attribute_council_money(
            *inputs, terms_per_block=terms_per_block
        )
        holders = result.filter("held > 0 AND addr NOT LIKE 'other%'").select(
            "addr", "held", "council_money"
        )
        assert_rows_equal(
            holders,
            [("fast150", 20, 20), ("slow150", 20, 20), ("A", 100, 50), ("B", 100, 50)],
        )

    side_by_side(check_attribution)


def limit_solver_steps(monkeypatch, **limits):
    """Fail as soon as the solver materializes more tables for a given purpose than ``limits`` allows."""
    call_counts = Counter()
    original_materialize = equations.materialize_and_measure

    def materialize_with_limit(df, purpose, /, **aggregates):
        call_counts[purpose] += 1
        assert purpose not in limits or call_counts[purpose] <= limits[purpose]
        return original_materialize(df, purpose, **aggregates)

    monkeypatch.setattr(equations, "materialize_and_measure", materialize_with_limit)


def test_attribution_solves_fully_connected_shops_in_one_pass_over_days(
    spark, monkeypatch
):
    rng = random.Random(3)
    shops = [f"shop{n}" for n in range(8)]
    transfers = [
        (payer, shop, day)
        for day in range(12)
        for shop in shops
        for payer in ("MASTER", "PARENT", *shops)
    ]
    txns = [
        make_payment(str(n), *transfer[:2], rng.randrange(1, 10**7), transfer[2] * DAY)
        for n, transfer in enumerate(transfers)
    ]
    inputs = make_df(spark, "ledger_txns", txns), make_df(spark, "issued_vouchers", [])
    single_block_result = attribution.attribute_council_money(*inputs).collect()
    limit_solver_steps(monkeypatch, substitutions=2, values=4)
    assert_rows_equal(
        attribution.attribute_council_money(*inputs, terms_per_block=300),
        single_block_result,
    )


def test_solver_handles_intermediate_stage_exceeding_block_size(cluster_like):
    dense_nodes = range(100, 900, 100)
    zero_node = 7
    sink_node = 1000
    terms = [(node, None, 0.42) for node in dense_nodes] + [
        (node, source, 0.01) for node in dense_nodes for source in dense_nodes
    ]
    terms += [
        (0, None, 5.0),
        *((node, 0, 0.1) for node in dense_nodes),
        *((sink_node, node, 0.5) for node in dense_nodes),
    ]
    terms += [(100, zero_node, 0.5), (sink_node, zero_node, 0.5)]
    stages = [
        (0, -1),
        (zero_node, -1),
        *((node, 0) for node in dense_nodes),
        (sink_node, 4),
    ]
    staged_terms = equations._with_stages(
        make_df(cluster_like, TERM_SCHEMA, terms),
        make_df(cluster_like, STAGE_SCHEMA, stages),
    )
    nodes, values = zip(
        *sorted(
            equations._solve_by_stage(staged_terms, 50)
            .select("node", "value")
            .collect()
        ),
        strict=True,
    )
    assert nodes == (0, *dense_nodes, sink_node) and values == pytest.approx(
        (5, *[1] * 8, 4), abs=1e-3
    )


def test_solver_stops_elimination_when_progress_stalls(spark, monkeypatch):
    rng = np.random.default_rng(4)
    shares = 0.001 * (rng.random((400, 400)) < 0.0175)
    constants = rng.random(400)
    terms = [
        (node * 100, source * 100, shares[node, source])
        for node, source in np.argwhere(shares).tolist()
    ]
    terms = make_df(
        spark,
        TERM_SCHEMA,
        terms + [(node * 100, None, constants[node]) for node in range(400)],
    )
    limit_solver_steps(monkeypatch, substitutions=1)
    stages = make_df(
        spark, STAGE_SCHEMA, [(node * 50, node % 2) for node in range(800)]
    )
    two_stage_terms = terms.unionByName(
        terms.selectExpr("node + 50 AS node", "source + 50 AS source", "weight")
    )
    values = sorted(equations.solve_shares(two_stage_terms, 5000, stages).collect())
    expected = np.linalg.solve(np.eye(400) - shares, constants)
    assert [row.value for row in values] == pytest.approx(
        np.repeat(expected, 2), rel=1e-9
    )


def run_solver(spark, terms, terms_per_block):
    return dict(
        equations.solve_shares(
            make_df(spark, TERM_SCHEMA, terms), terms_per_block
        ).collect()
    )


def test_solver_handles_cycle_spanning_blocks(spark):
    cycle_terms = [(node * 1000, (node - 1) % 3 * 1000, 0.1) for node in range(3)]
    values = run_solver(
        spark, [(0, None, 0.999), *cycle_terms, (3000, 2000, 0.5)], terms_per_block=1
    )
    assert values == pytest.approx({0: 1, 1000: 0.1, 2000: 0.01, 3000: 0.005})


def test_solver_converges_on_dense_system_exceeding_block_size(spark):
    nodes = range(0, 12_000, 1000)
    terms = [(node, source, 0.01) for node in nodes for source in nodes] + [
        (node, None, 0.88) for node in nodes
    ]
    assert run_solver(spark, terms, terms_per_block=50) == pytest.approx(
        dict.fromkeys(nodes, 1), abs=1e-3
    )


def test_elimination_of_hub_neighbours_is_balanced_across_tasks(spark):
    hub, accounts = -1, range(0, 6000, 2)
    terms = [(node, None, 100.0) for node in accounts] + [
        (hub, node, 0.5) for node in accounts
    ]
    terms += [(node + 1, node, 0.5) for node in accounts] + [
        (node + 1, hub, 1e-4) for node in accounts
    ]
    reduced = equations.eliminate_in_blocks(
        make_df(spark, TERM_SCHEMA, terms), blocks=8, seed=0
    )
    reduced = reduced.selectExpr("spark_partition_id() AS task", "*").collect()
    rows_per_task = Counter(row.task for row in reduced if row.turn is not None)
    assert (
        len(rows_per_task) == 8
        and max(rows_per_task.values()) < rows_per_task.total() / 4
    )
    assert {(row.node, row.source) for row in reduced if row.turn is None} == {
        (hub, None)
    }
    expected = (
        {hub: 150_000}
        | {node: 100 for node in accounts}
        | {node + 1: 65 for node in accounts}
    )
    assert run_solver(spark, terms, equations.TERMS_PER_BLOCK) == pytest.approx(
        expected
    )


def test_multi_round_solution_matches_numpy(cluster_like):
    rng = np.random.default_rng(2)
    shares = rng.random((300, 300)) * (rng.random((300, 300)) < 0.006)
    shares, constants = shares / (shares.sum(axis=0) + 0.01), rng.random(300)
    terms = [
        (node * 50, source * 50, shares[node, source])
        for node, source in np.argwhere(shares).tolist()
    ]
    values = run_solver(
        cluster_like,
        terms + [(node * 50, None, constants[node]) for node in range(300)],
        250,
    )
    expected = np.linalg.solve(np.eye(300) - shares, constants)
    assert [values[node * 50] for node in range(300)] == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize("density", [0.02, 0.1, 0.9])
def test_single_block_solution_matches_numpy(density):
    rng = np.random.default_rng(1)
    shares = rng.random((40, 40)) * (rng.random((40, 40)) < density)
    shares = shares / (shares.sum(axis=0) + 0.1)
    constants = rng.random(40)
    system = equations.LinearSystem()
    for node, constant in enumerate(constants):
        system.add(node, None, constant)
    for node, source in np.argwhere(shares).tolist():
        system.add(node, source, shares[node, source])
    values = system.solve()
    assert [values[node] for node in range(40)] == pytest.approx(
        np.linalg.solve(np.eye(40) - shares, constants)
    )


def test_attribution_matches_daily_pro_rata_reference(spark, awkward_dir, awkward_rows):
    balances, council_balances = Counter(), Counter()
    payments = extract_unique_payments(awkward_rows)
    for current_day in sorted({payment[4] for payment in payments}):
        transfers, credits, debits = [], Counter(), Counter()
        for sender, receiver, amount, fee, day in payments:
            if day == current_day:
                transferred = amount * (sender != receiver)
                transfers.append((sender, receiver, transferred))
                credits[receiver] += transferred
                debits[sender] += transferred + fee
        available = {
            addr: max(balances[addr] + credits[addr], debits[addr])
            for addr in {*credits, *debits} - OFFICIAL_ACCOUNTS
        }
        shares = dict.fromkeys(available, 0.0)
        for _ in range(500):
            inflow = Counter()
            for sender, receiver, transferred in transfers:
                inflow[receiver] += transferred * shares.get(sender, 1.0)
            shares = {
                addr: (council_balances[addr] + inflow[addr]) / total if total else 0.0
                for addr, total in available.items()
            }
        for addr, total in available.items():
            balances[addr] = total - debits[addr]
            council_balances[addr] = shares[addr] * balances[addr]

    txns, vouchers = load_tables(spark, awkward_dir, "ledger_txns", "issued_vouchers")
    result = attribution.attribute_council_money(txns, vouchers).collect()
    assert {row.addr: row.held for row in result} == dict(balances)
    assert all(
        abs(council_balances[row.addr] - row.council_money) <= 1 for row in result
    )
