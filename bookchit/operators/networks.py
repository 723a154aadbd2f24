"""Graph analysis: account and student clustering, and fund flow tracing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from bookchit.functions.numbers import sums
from bookchit.operators import graph, ledger
from bookchit.operators.joins import lookup, filter_not_null
from bookchit.operators.rows import union_by_name
from bookchit.programme import COUNCIL, MASTER
from bookchit.workspace import checkpoint, materialize


def _third_party_payments(txns: DataFrame, master: str, council: str) -> DataFrame:
    """Return positive-amount payments between two different accounts, excluding the master and council accounts."""
    involves_official_account = col("sender").isin(master, council) | col(
        "receiver"
    ).isin(master, council)
    return (
        ledger.filter_complete_payments(txns)
        .filter("amount > 0 AND sender != receiver")
        .filter(~involves_official_account)
    )


def filter_private_payments(
    txns: DataFrame, shops: DataFrame, master: str = MASTER, council: str = COUNCIL
) -> DataFrame:
    """Return payments that do not involve the master account, the council or a shop, including duplicates."""
    payments = _third_party_payments(txns, master, council)
    for party_col in ("receiver", "sender"):
        payments = ledger.exclude_shops(payments, shops, party_col)
    return payments


def trace_fraud_funds(payments: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Find the accounts that funds from vouchers labelled as fraud could have reached through ``payments``."""
    edges = (
        payments.select("sender", "receiver", "round_time")
        .toDF("source", "target", "at")
        .distinct()
    )
    sources = vouchers.filter("fraud_label = 1").select(col("addr").alias("node"))
    return graph.earliest_arrivals(edges, sources).withColumnRenamed("node", "addr")


def _with_cluster_totals(
    members: DataFrame, member_col: str, *aggregates: Column
) -> DataFrame:
    """Return each member with its component's minimum ``member_col`` as ``cluster_id`` and its ``aggregates``."""
    members = checkpoint(members)
    clusters = materialize(
        members.groupBy("component").agg(
            F.min(member_col).alias("cluster_id"), *aggregates
        ),
        "clusters",
    )
    return lookup(
        members.select(member_col, "component"), clusters, "component", "inner"
    ).drop("component")


def cluster_accounts(payments: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Return each account in ``payments`` with its cluster's minimum address, size, and voucher and known fraud counts."""
    edges = payments.select("sender", "receiver").toDF("a", "b")
    accounts = graph.connected_components(edges).withColumnRenamed("node", "addr")
    labels = vouchers.select("addr", col("fraud_label").eqNullSafe(1).alias("is_fraud"))
    return _with_cluster_totals(
        accounts.join(labels, "addr", "left"),
        "addr",
        count("*").alias("cluster_size"),
        count("is_fraud").alias("vouchers"),
        count_if("is_fraud").alias("known_frauds"),
    )


def cluster_identities(registry: DataFrame) -> DataFrame:
    """Assign each student to a cluster of students connected by shared or reassigned addresses.

    The holders of an address are linked only to the holder with the lowest id, which gives the same components as
    linking all pairs. The address is also attributed to that holder, so it is counted once in the cluster's total.
    """
    registrations = filter_not_null(registry, "stud_id").select("stud_id", "addr")
    holders = (
        filter_not_null(registrations, "addr")
        .groupBy("addr")
        .agg(F.min("stud_id").alias("low"), F.max("stud_id").alias("high"))
    )
    edges = (
        lookup(registrations, holders.filter("low != high"), "addr", "inner")
        .select("low", "stud_id")
        .toDF("a", "b")
    )
    components = graph.connected_components(edges).withColumnRenamed("node", "stud_id")
    attributed_addresses = holders.select(col("low").alias("stud_id"), "addr")
    students = (
        union_by_name(registrations.select("stud_id"), attributed_addresses)
        .groupBy("stud_id")
        .agg(count("addr").alias("addresses"))
    )
    members = students.join(components, "stud_id", "left").withColumn(
        "component", coalesce("component", "stud_id")
    )
    return _with_cluster_totals(
        members, "stud_id", count("*").alias("students"), *sums("addresses")
    )


def compute_flow_pagerank(
    txns: DataFrame, vouchers: DataFrame, master: str = MASTER, council: str = COUNCIL
) -> DataFrame:
    """Compute each account's personalised PageRank ``score``, seeded from voucher accounts and weighted by amount."""
    flows = (
        ledger.each_once(
            _third_party_payments(txns, master, council), "sender", "receiver", "amount"
        )
        .groupBy(col("sender").alias("source"), col("receiver").alias("target"))
        .agg(F.sum("amount").alias("weight"))
    )
    seed_nodes = vouchers.select(col("addr").alias("node"))
    return graph.personalised_rank(flows, seed_nodes).withColumnRenamed("node", "addr")
