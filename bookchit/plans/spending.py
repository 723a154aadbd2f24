"""Voucher spending analytics. A purchase is a payment above the probe amount from a voucher account to a listed shop."""

from pyspark.sql import DataFrame, SparkSession

from bookchit.operators import spending, summaries, uploads
from bookchit.programme import MASTER
from bookchit.sources import writers
from bookchit.sources.tables import PURCHASE_TABLES, load_table, load_tables
from bookchit.workspace import new_folder_path

_STUDENT_TABLES = (
    "roster",
    "student_accounts",
    "issued_vouchers",
    "shops",
    "ledger_txns",
)


def student_voucher_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return voucher value, spend and remaining value per enrolled student, including those with no purchases."""
    return spending.student_statements(*load_tables(spark, data_dir, *_STUDENT_TABLES))


def purchase_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to the student's school and grade as of the purchase time."""
    purchases = spending.purchases_by_student(
        *load_tables(spark, data_dir, *_STUDENT_TABLES)
    )
    return uploads.join_enrolment_as_of(
        purchases,
        uploads.parse_upload_lines(load_table(spark, data_dir, "roster_files")),
    )


def school_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each school's voucher uptake rate and typical spend per buyer."""
    return spending.uptake_by_school(student_voucher_statement(spark, data_dir))


def top_shops_per_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's top three shops by voucher spend, with their share of the total."""
    return spending.top_shops(*load_tables(spark, data_dir, *_STUDENT_TABLES))


def daily_shop_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily revenue series per shop, with rolling seven-day and season-to-date totals."""
    return spending.daily_revenue(*load_tables(spark, data_dir, *PURCHASE_TABLES))


def first_purchase_cohorts(
    spark: SparkSession, data_dir: str, master: str = MASTER
) -> DataFrame:
    """Measure the time from funding to first purchase for each weekly funding cohort."""
    return spending.funding_cohorts(
        *load_tables(spark, data_dir, *PURCHASE_TABLES), master
    )


def class_note_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each shop's revenue by cashier-entered class name, normalising spelling variants."""
    return spending.revenue_by_class(*load_tables(spark, data_dir, *PURCHASE_TABLES))


def approx_shop_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily payer sketches for each shop and use them to estimate daily, monthly and overall distinct payers."""
    output = output or new_folder_path(spark, "reach")
    sketches = summaries.build_daily_payer_sketches(
        *load_tables(spark, data_dir, "ledger_txns", "shops")
    )
    return summaries.estimate_distinct_payers(
        writers.write_table(sketches, output, "payer_sketches")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate purchase amount quantiles for each shop and for the whole programme."""
    return summaries.compute_amount_quantiles(
        *load_tables(spark, data_dir, *PURCHASE_TABLES)
    )


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters among each month's payment senders and receivers."""
    return summaries.find_heavy_hitter_accounts(
        load_table(spark, data_dir, "ledger_txns")
    )
