"""Ingestion jobs for raw files: saved ledger pages, till logs, delivered reports and policy texts.

Each job reads a directory recursively, writes valid records to a table, and reports rejected input with the reason.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from bookchit.filesystem import is_under_directory
from bookchit.functions.labels import DEFAULT_POLICY_TEMPLATE
from bookchit.functions.numbers import zero_if_null
from bookchit.functions.times import utc_day
from bookchit.operators import delivered, issuance, ledger, pages, vouchers
from bookchit.operators.joins import lookup
from bookchit.operators.rows import union_by_name
from bookchit.schemas import ACCOUNTING_SUMMARY_COLUMNS, VOUCHER_LIST_COLUMNS
from bookchit.sources import folders, readers, writers
from bookchit.sources.csv_records import parse_csv_records
from bookchit.sources.tables import get_or_create_stored_ledger, table_path
from bookchit.workspace import checkpoint, materialize, scratch_scope


@scratch_scope()
def run_page_intake(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Merge the ledger pages under ``folder`` into the stored ledger in ``output`` and report each file's status.

    Transactions are deduplicated, keeping the lowest source ``path`` at first ingestion. The ledger is append-only,
    so the job is safe to interrupt or rerun, even after pages are added or removed. The ``unreadable_pages`` and
    ``rejected_elements`` tables and the returned ``files`` table reflect the folder's current contents.
    """
    _require_output_outside_input(spark, output, folder)
    files = folders.list_files(spark, folder)
    parsed = checkpoint(pages.parse_pages(readers.read_ledger_pages(files)))
    elements = pages.explode_pages(parsed)
    renames = {"page_id": "path"}
    store = get_or_create_stored_ledger(spark, table_path(output, "ledger_txns"))
    writers.write_table(
        pages.unreadable_pages(parsed).withColumnsRenamed(renames),
        output,
        "unreadable_pages",
    )
    writers.write_table(
        elements.filter(~pages.has_required_fields()).withColumnsRenamed(renames),
        output,
        "rejected_elements",
    )
    new_txns = pages.filter_new_transactions(
        pages.deduplicate_transactions(elements), store.read()
    ).withColumnsRenamed(renames)
    store.append(
        ledger.nest_payment(new_txns).withColumn("day", utc_day(col("round_time")))
    )
    return writers.write_table(
        pages.audit_page_files(files, parsed, store.read()), output, "files"
    )


@scratch_scope()
def run_till_intake(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load the scan logs under ``folder`` (one code per line) into the ``codes`` table and report each file's status.

    Files that are not text or cannot be decompressed are listed in ``skipped_files`` with a ``reason``. A rerun
    overwrites the tables.
    """
    _require_output_outside_input(spark, output, folder)
    logs = folders.read_text_files(folders.list_files(spark, folder))
    skipped = logs.files.filter("problem IS NOT NULL").selectExpr(
        "path", "problem AS reason"
    )
    skipped = writers.write_table(skipped, output, "skipped_files")
    lines = lookup(logs.lines.filter("raw != ''"), skipped, "path", "left_anti")
    decoded = vouchers.decode_vouchers(
        lines.selectExpr("path", "line_no", "raw AS code", "raw AS payload")
    )
    codes = writers.write_table(
        decoded.select("path", "line_no", "code", "well_formed", "addr"),
        output,
        "codes",
    )
    bad_line_no = when(~col("well_formed"), col("line_no"))
    counts = codes.groupBy("path").agg(
        count("*").alias("codes"),
        count(bad_line_no).alias("malformed"),
        F.max(bad_line_no).alias("last_malformed"),
    )
    count_columns = (
        when(isnull("problem"), zero_if_null(name)).alias(name)
        for name in ("lines", "codes", "malformed")
    )
    report = logs.files.join(counts, "path", "left")
    report = report.select(
        "path", isnotnull("problem").alias("skipped"), *count_columns, "last_malformed"
    )
    return writers.write_table(report, output, "files")


@scratch_scope()
def run_report_import(
    spark: SparkSession,
    voucher_list: str,
    summary: str,
    output: str,
    time_zone: str = "UTC",
) -> DataFrame:
    """Rebuild the ``payments`` table from a previous run's two CSV reports, parsing dates in ``time_zone``.

    Each report may be a file or a directory. Unparseable lines are written to ``unreadable_lines`` with their raw
    text. Files that cannot be fully decompressed are also listed there. A rerun overwrites both tables.
    """

    def read_report(name: str, path: str, columns: tuple[str, ...]) -> DataFrame:
        _require_output_outside_input(spark, output, path)
        files, lines = folders.read_text_files(folders.list_data_files(spark, path))
        report = delivered.parse_form(
            parse_csv_records(lines, len(columns)), columns, time_zone
        )
        corrupt_files = files.filter(
            col("problem") == folders.DAMAGED_COMPRESSION
        ).select("path", "problem")
        return materialize(
            union_by_name(report, corrupt_files).withColumn("report", lit(name)), name
        )

    reports = (
        read_report("voucher_list", voucher_list, VOUCHER_LIST_COLUMNS),
        read_report("accounting_summary", summary, ACCOUNTING_SUMMARY_COLUMNS),
    )
    unreadable = (
        union_by_name(*reports)
        .filter("problem IS NOT NULL")
        .select("report", "path", "line_no", "problem", "raw")
    )
    writers.write_table(unreadable, output, "unreadable_lines")
    payments = delivered.reconcile_forms(
        *(report.filter("problem IS NULL") for report in reports)
    )
    return writers.write_table(payments, output, "payments")


@scratch_scope()
def run_terms_recovery(
    spark: SparkSession,
    texts: str,
    output: str,
    template: str = DEFAULT_POLICY_TEMPLATE,
) -> DataFrame:
    """Parse owner, shops and cap from ``texts``, a directory of policy files or a table path ending in ``.parquet``.

    Terms of policies that match both ``template`` and their file name are written to ``recovered_policies``. Other
    policies go to ``rejected_policies`` with their status, and files without a policy file name to ``skipped_files``.
    Returns the status and terms of every policy text.
    """
    recovered = issuance.recover_terms(
        readers.scan_policy_texts(spark, texts, output), template
    )
    is_valid = col("status") == "fits"
    recovered = materialize(
        recovered.withColumn("policy_text", when(~is_valid, col("policy_text"))),
        "policy-terms",
    )
    terms = recovered.filter(is_valid).selectExpr(
        "addr", "array(receiver1, receiver2) AS receivers", "cap AS max_amount"
    )
    writers.write_table(terms.distinct(), output, "recovered_policies")
    rejected = recovered.filter(~is_valid).select(
        "path", "file_name", "status", "policy_text"
    )
    writers.write_table(rejected, output, "rejected_policies")
    return writers.write_table(
        recovered.select("addr", "status", "owner", "receiver1", "receiver2", "cap"),
        output,
        "policy_terms",
    )


def _require_output_outside_input(
    spark: SparkSession, output: str, folder: str
) -> None:
    if is_under_directory(spark, output, folder):
        raise ValueError(
            f"{output} lies in {folder}, so a rerun would take the results for input"
        )
