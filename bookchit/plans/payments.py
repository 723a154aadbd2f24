"""Jobs that validate and screen payment requests from tills and mobile wallets, and explain rejections.

Verdicts are for auditing only. These jobs do not verify signatures or authorise payments.
"""

from pyspark.sql import DataFrame, SparkSession

from bookchit.operators import balances, confirmations, policy, till
from bookchit.sources import readers, writers
from bookchit.sources.tables import read_table, load_table, table_path, load_tables
from bookchit.workspace import new_folder_path


def run_purchase_screening(
    spark: SparkSession, entries: str, vouchers: str, ledger: str, output: str
) -> DataFrame:
    """Screen the till entries at the ``entries`` path; write planned payments and rejected entries to ``output``."""
    screened = till.screen_entries(
        read_table(spark, "till_entries", entries),
        read_table(spark, "issued_vouchers", vouchers),
        readers.scan_transactions(spark, ledger),
    )
    rejected = screened.filter("verdict != 'approved'").withColumnRenamed(
        "verdict", "reason"
    )
    writers.write_table(
        till.select_approved_payments(screened), output, "planned_payments"
    )
    writers.write_table(rejected, output, "refused_entries")
    return screened.select(
        "request_id", "sender", "receiver", "amount", "fee", "balance", "verdict"
    )


def screen_purchases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the till pipeline: decode the voucher, validate the entry, apply the policy and check the funds."""
    output = output or new_folder_path(spark, "screening")
    paths = (
        table_path(data_dir, name)
        for name in ("till_entries", "issued_vouchers", "ledger_txns")
    )
    return run_purchase_screening(spark, *paths, output)


def till_entry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert entered amounts to micro-units and reject entries without a valid amount or class name."""
    validated = till.validate_till_entries(load_table(spark, data_dir, "till_entries"))
    return validated.select("request_id", "amount", "verdict").distinct()


def purchase_payment_plan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a planned payment for each valid till entry, with its note and a link to the account history."""
    output = output or new_folder_path(spark, "purchase-plan")
    plan = till.plan_purchases(load_table(spark, data_dir, "till_entries"))
    return writers.write_table(plan, output, "planned_payments")


def payment_policy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the seven spending rules for each payment request and report the first failing rule."""
    checked = policy.check_policy(
        *load_tables(spark, data_dir, "payment_requests", "issued_vouchers")
    )
    rule_columns = (f"ok_{rule}" for rule in policy.RULE_NAMES)
    return checked.select(
        "request_id", *rule_columns, "approved", "first_failure"
    ).distinct()


def request_funds_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the sender's current balance to each payment request and flag insufficient funds."""
    return balances.check_funds(
        *load_tables(spark, data_dir, "payment_requests", "ledger_txns")
    )


def rejection_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify ledger error messages as policy failures, overspends or other errors, with advice for the cashier."""
    return policy.classify_rejections(load_table(spark, data_dir, "payment_requests"))


def overspend_rejection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each overspend rejection against the account balance at the time of the request."""
    return policy.audit_overspend_refusals(
        *load_tables(spark, data_dir, "payment_requests", "ledger_txns")
    )


def till_refusal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute till entry rejection rates by shop and reason to identify tills that need support."""
    return till.compute_rejection_rates(
        *load_tables(spark, data_dir, "till_entries", "issued_vouchers")
    )


def till_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile till entries with confirmed payments and flag unmatched or ambiguous entries."""
    return confirmations.reconcile_till_entries(
        *load_tables(spark, data_dir, "till_entries", "ledger_txns")
    )
