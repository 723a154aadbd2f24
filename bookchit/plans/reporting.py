"""Jobs that build and audit the shop extracts and the two council forms from the exported ledger."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bookchit.operators import pages, reports, uploads
from bookchit.operators.corrections import posting_corrections
from bookchit.programme import AUTUMN_TERM, COUNCIL, Period
from bookchit.sources import quarantine, readers, writers
from bookchit.sources.tables import read_table, table_path, load_tables
from bookchit.workspace import checkpoint, keeps_only_result, new_folder_path

_REPORT_TABLES = ("ledger_txns", "shops", "student_accounts", "roster")


@dataclass(frozen=True)
class ReportInputs:
    """Input paths for a reporting run. See :mod:`bookchit.sources.readers` for the formats."""

    ledger: str
    shops: str
    registry: str
    roster: str

    @classmethod
    def in_folder(cls, data_dir: str) -> ReportInputs:
        """Resolve the input table paths under ``data_dir``."""
        return cls(*(table_path(data_dir, name) for name in _REPORT_TABLES))


@dataclass(frozen=True)
class CouncilForms:
    """The two forms written by a reporting run. Each payment appears the same number of times in both."""

    voucher_list: DataFrame
    accounting_summary: DataFrame


def run_redemption_reports(
    spark: SparkSession,
    inputs: ReportInputs,
    period: Period,
    output: str,
    council: str = COUNCIL,
    time_zone: str = "UTC",
    extracts: bool = True,
    set_aside: bool = False,
) -> CouncilForms:
    """Write a period's voucher list, accounting summary and shop extracts to ``output``, scanning the ledger once.

    The period uses UTC days; ``time_zone`` controls timestamp formatting. All input is read before any result is
    overwritten, so a bad input file leaves existing reports intact. With ``set_aside``, corrupt ledger pages and
    incomplete transactions are quarantined in ``output`` instead of failing the run.
    """
    txns = readers.scan_transactions(
        spark, inputs.ledger, output if set_aside else None
    )
    shops = readers.scan_shops(spark, inputs.shops)
    registry = readers.scan_student_accounts(spark, inputs.registry)
    roster = readers.scan_roster(spark, inputs.roster)
    payments = reports.shop_payments(txns, shops, period, council, by_shop=extracts)
    redemptions = reports.attach_students(
        payments, reports.roster_by_account(registry, roster)
    )
    # Sorting samples its input first, so checkpoint to avoid running the join twice.
    redemptions = reports.with_accounting_row_number(
        checkpoint(redemptions.drop("shop", "sender"))
    )
    forms = CouncilForms(
        reports.voucher_list(redemptions, time_zone),
        reports.accounting_summary(redemptions),
    )
    writers.write_voucher_list(forms.voucher_list, output)
    writers.write_accounting_summary(forms.accounting_summary, output)
    if extracts:
        writers.write_shop_extracts(
            reports.format_shop_extracts(payments, time_zone), output, by_shop=True
        )
    return forms


def run_accounting_summary(
    spark: SparkSession,
    inputs: ReportInputs,
    start: str,
    end: str,
    output: str,
    council: str = COUNCIL,
) -> CouncilForms:
    """Write the two council forms for ``start`` (inclusive) to ``end`` (exclusive), both given as M/D/YY.

    An invalid date raises ``ValueError`` before any input is read.
    """
    return run_redemption_reports(
        spark, inputs, Period.from_calendar(start, end), output, council, extracts=False
    )


@keeps_only_result
def run_report_corrections(
    spark: SparkSession,
    inputs: ReportInputs,
    fetched_pages: str,
    roster_files: str,
    period: Period,
    output: str,
    council: str = COUNCIL,
) -> DataFrame:
    """Write corrections to the report built from ``inputs`` after applying fetched pages and roster uploads.

    Invalid pages, transactions and roster lines are quarantined alongside the corrections.
    """
    txns = readers.scan_transactions(spark, inputs.ledger)
    shops = readers.scan_shops(spark, inputs.shops)
    registry = readers.scan_student_accounts(spark, inputs.registry)
    roster = readers.scan_roster(spark, inputs.roster)
    parsed = checkpoint(
        pages.parse_pages(read_table(spark, "ledger_pages", fetched_pages))
    )
    lines = checkpoint(
        uploads.parse_upload_lines(read_table(spark, "roster_files", roster_files))
    )
    new_txns = pages.filter_new_transactions(
        pages.deduplicate_transactions(pages.explode_pages(parsed).drop("note")), txns
    )
    reported_payments, late_payments = (
        reports.shop_payments(ledger, shops, period, council)
        for ledger in (txns, new_txns)
    )
    corrections = checkpoint(
        posting_corrections(reported_payments, late_payments, registry, roster, lines)
    )
    quarantine.overwrite_page_quarantine(parsed, output)
    writers.write_table(uploads.rejected_lines(lines), output, "rejected_lines")
    writers.write_csv(corrections, output, "corrections")
    return corrections


def redemption_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = AUTUMN_TERM,
    council: str = COUNCIL,
) -> DataFrame:
    """Run the reporting pipeline and return the voucher list."""
    output = output or new_folder_path(spark, "reports")
    return run_redemption_reports(
        spark, ReportInputs.in_folder(data_dir), period, output, council
    ).voucher_list


def accounting_summary_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: str = "9/9/24",
    end: str = "10/8/24",
    council: str = COUNCIL,
) -> DataFrame:
    """Write the two council forms for a date range and return the accounting summary."""
    output = output or new_folder_path(spark, "accounting")
    return run_accounting_summary(
        spark, ReportInputs.in_folder(data_dir), start, end, output, council
    ).accounting_summary


def shop_payment_extracts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = AUTUMN_TERM,
    council: str = COUNCIL,
) -> DataFrame:
    """Write one payment extract per shop for a period, without joining to students."""
    output = output or new_folder_path(spark, "extracts")
    payments = checkpoint(
        reports.shop_payments(
            *load_tables(spark, data_dir, "ledger_txns", "shops"), period, council
        )
    )
    extracts = reports.format_shop_extracts(payments)
    writers.write_shop_extracts(extracts, output)
    return extracts


def redemption_rollup(
    spark: SparkSession,
    data_dir: str,
    period: Period = AUTUMN_TERM,
    council: str = COUNCIL,
) -> DataFrame:
    """Roll up the amounts the council owes for a period by shop, school and grade, with subtotals and a grand total."""
    return reports.amounts_owed(
        *load_tables(spark, data_dir, *_REPORT_TABLES), period, council
    )


def report_control_totals(
    spark: SparkSession,
    data_dir: str,
    period: Period = AUTUMN_TERM,
    council: str = COUNCIL,
) -> DataFrame:
    """Compute control totals for the exported ledger: the row count and amount dropped at each reporting step."""
    return reports.control_totals(
        *load_tables(spark, data_dir, *_REPORT_TABLES), period, council
    )


def unreported_shop_payments(
    spark: SparkSession,
    data_dir: str,
    period: Period = AUTUMN_TERM,
    council: str = COUNCIL,
) -> DataFrame:
    """Return shop payments excluded from the reports because the sender is not an enrolled student's account."""
    return reports.find_unreported_payments(
        *load_tables(spark, data_dir, *_REPORT_TABLES, "issued_vouchers"),
        period,
        council,
    )


def requested_period_totals(
    spark: SparkSession, data_dir: str, council: str = COUNCIL
) -> DataFrame:
    """Compute extract totals for every requested shop and date range in a single batch."""
    return reports.totals_for_requests(
        *load_tables(spark, data_dir, "ledger_pages", "ledger_txns"), council
    )


def report_corrections(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = AUTUMN_TERM,
    council: str = COUNCIL,
) -> DataFrame:
    """Write the reversals and new postings that correct a delivered report for late transactions and roster uploads."""
    output = output or new_folder_path(spark, "corrections")
    update_paths = (
        table_path(data_dir, name) for name in ("ledger_pages", "roster_files")
    )
    return run_report_corrections(
        spark, ReportInputs.in_folder(data_dir), *update_paths, period, output, council
    )
