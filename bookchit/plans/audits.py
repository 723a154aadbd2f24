"""Audit and fraud investigation jobs for incorrect policies, voucher misuse and related accounts."""

from pyspark.sql import DataFrame, SparkSession

from bookchit.operators import abuse, kickbacks, networks, policy, summaries, vouchers
from bookchit.programme import COUNCIL, MASTER
from bookchit.sources.tables import PURCHASE_TABLES, load_tables


def policy_cap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students who have no voucher or whose voucher cap does not match their grade's tariff."""
    return policy.find_cap_mismatches(
        *load_tables(
            spark, data_dir, "roster", "tariffs", "student_accounts", "issued_vouchers"
        )
    )


def ledger_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find confirmed transactions from voucher accounts that the voucher's policy could not have authorised."""
    return policy.find_unauthorised_transactions(
        *load_tables(spark, data_dir, "ledger_txns", "issued_vouchers")
    )


def cumulative_cap_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vouchers whose cumulative purchases exceed the cap, which the ledger enforces only per payment."""
    return abuse.find_cap_breaches(*load_tables(spark, data_dir, *PURCHASE_TABLES))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate charges: same voucher, shop and amount within two minutes."""
    return abuse.find_repeated_charges(*load_tables(spark, data_dir, *PURCHASE_TABLES))


def copied_voucher_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vouchers that were likely photocopied: scanned at two different shops within ten minutes."""
    return abuse.find_cloned_vouchers(
        *load_tables(spark, data_dir, "voucher_scans", "issued_vouchers")
    )


def forged_voucher_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the addresses of vouchers presented at tills that were never issued or have been altered."""
    return vouchers.find_forged_vouchers(
        *load_tables(spark, data_dir, "till_entries", "issued_vouchers")
    )


def kickback_loops(
    spark: SparkSession, data_dir: str, master: str = MASTER, council: str = COUNCIL
) -> DataFrame:
    """Find purchases after which the shop paid an intermediary who then paid the buyer, all within a week."""
    return kickbacks.find_kickbacks(
        *load_tables(spark, data_dir, *PURCHASE_TABLES), master, council
    )


def refund_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each payment from a shop to a voucher account against the account's prior purchases at that shop."""
    return abuse.check_refunds(*load_tables(spark, data_dir, *PURCHASE_TABLES))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of each shop's purchases to check against paper receipts."""
    return summaries.sample_purchases(*load_tables(spark, data_dir, *PURCHASE_TABLES))


def fraud_funds_trace(
    spark: SparkSession, data_dir: str, master: str = MASTER, council: str = COUNCIL
) -> DataFrame:
    """Trace funds forward in time from fraudulent vouchers to every reachable private account."""
    txns, shops, issued = load_tables(spark, data_dir, *PURCHASE_TABLES)
    return networks.trace_fraud_funds(
        networks.filter_private_payments(txns, shops, master, council), issued
    )


def linked_account_clusters(
    spark: SparkSession, data_dir: str, master: str = MASTER, council: str = COUNCIL
) -> DataFrame:
    """Cluster accounts connected by private (non-shop) payments to identify linked vouchers."""
    txns, shops, issued = load_tables(spark, data_dir, *PURCHASE_TABLES)
    return networks.cluster_accounts(
        networks.filter_private_payments(txns, shops, master, council), issued
    )


def money_flow_rank(
    spark: SparkSession, data_dir: str, master: str = MASTER, council: str = COUNCIL
) -> DataFrame:
    """Rank accounts by PageRank over the flow of programme funds."""
    return networks.compute_flow_pagerank(
        *load_tables(spark, data_dir, "ledger_txns", "issued_vouchers"), master, council
    )
