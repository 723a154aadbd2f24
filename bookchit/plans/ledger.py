"""Jobs that ingest fetched pages into a local ledger and maintain the derived daily totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from bookchit.functions.numbers import sums
from bookchit.functions.times import utc_day
from bookchit.operators import ledger, pages, reports
from bookchit.operators.rows import union_by_name
from bookchit.programme import AUTUMN_TERM, COUNCIL, Period
from bookchit.schemas import FLAT_TRANSACTION_SCHEMA
from bookchit.sources import quarantine, writers
from bookchit.sources.store import BatchLog
from bookchit.sources.tables import (
    get_or_create_stored_ledger,
    load_table,
    table_path,
    load_tables,
)
from bookchit.workspace import checkpoint, new_folder_path, scratch_scope

_DAILY_TOTALS_SCHEMA = "shop string, payments bigint, late_payments bigint, received bigint, sent bigint, day date"
_DAILY_MEASURES = ("payments", "late_payments", "received", "sent")


@scratch_scope()
def ledger_page_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw JSON pages into a typed transactions table and quarantine unreadable pages."""
    output = output or new_folder_path(spark, "page-ingest")
    parsed = checkpoint(pages.parse_pages(load_table(spark, data_dir, "ledger_pages")))
    writers.write_table(pages.unreadable_pages(parsed), output, "unreadable_pages")
    return writers.write_table(pages.explode_pages(parsed), output, "transactions")


@scratch_scope()
def ledger_page_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge fetched pages into the stored ledger so that it contains each transaction exactly once.

    The first run initialises the store from the exported ledger. Stored rows are immutable and each merge is
    atomic, so the job is safe to interrupt and retry. The store is the ``ledger_txns`` table in ``output``;
    placing the other tables alongside it gives the batch jobs the fastest data folder to read.
    """
    output = output or new_folder_path(spark, "ledger-merge")
    exported_txns, fetched_pages = load_tables(
        spark, data_dir, "ledger_txns", "ledger_pages"
    )
    store = get_or_create_stored_ledger(spark, table_path(output, "ledger_txns"))
    day = utc_day(col("round_time"))
    if not store.has(0):
        store.append(
            ledger.nest_payment(
                ledger.flatten_payment(exported_txns).distinct()
            ).withColumn("day", day)
        )
    parsed = checkpoint(pages.parse_pages(fetched_pages))
    quarantine.quarantine_pages(parsed, output)
    new_txns = pages.filter_new_transactions(
        pages.deduplicate_transactions(pages.explode_pages(parsed)), store.read()
    )
    store.append(ledger.nest_payment(new_txns).withColumn("day", day))
    return ledger.flatten_payment(store.read()).select(
        *pages.TRANSACTION_COLUMNS, "page_id"
    )


@scratch_scope()
def daily_report_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    council: str = COUNCIL,
) -> DataFrame:
    """Incrementally refresh each shop's daily totals with late-arriving transactions missing from the export.

    The export is the initial load and must not change; a new export requires a new ``output``. Only day partitions
    with late transactions are overwritten, using the stored initial totals to avoid re-aggregating the export.
    Each load is logged only after it is published, so an interrupted load is republished on retry.
    """
    output = output or new_folder_path(spark, "daily-totals")
    exported_txns, fetched_pages, shops = load_tables(
        spark, data_dir, "ledger_txns", "ledger_pages", "shops"
    )
    initial_totals_log = BatchLog(
        spark, f"{output}/first_load_totals", _DAILY_TOTALS_SCHEMA
    )
    if not initial_totals_log.has(0):
        totals = reports.daily_shop_totals(exported_txns, shops, council).withColumn(
            "late_payments", expr("0L")
        )
        totals = checkpoint(totals.select(*initial_totals_log.columns))
        writers.overwrite_partitions(totals, output, "daily_totals", "day")
        initial_totals_log.append(totals)

    late_txn_log = BatchLog(
        spark, f"{output}/late_transactions", FLAT_TRANSACTION_SCHEMA
    )
    fetched_txns = pages.deduplicate_transactions(
        pages.explode_pages(pages.parse_pages(fetched_pages)).drop("note")
    )
    new_txns = checkpoint(
        pages.filter_new_transactions(
            fetched_txns, union_by_name(exported_txns, late_txn_log.read())
        )
    )
    if not new_txns.isEmpty():
        affected_days = reports.daily_shop_totals(new_txns, shops, council).select(
            "day"
        )
        late_totals = reports.daily_shop_totals(
            union_by_name(late_txn_log.read(), new_txns), shops, council
        )
        refreshed = (
            union_by_name(
                initial_totals_log.read(),
                late_totals.withColumn("late_payments", col("payments")),
            )
            .join(affected_days, "day", "left_semi")
            .groupBy("shop", "day")
            .agg(*sums(*_DAILY_MEASURES))
        )
        writers.overwrite_partitions(refreshed, output, "daily_totals", "day")
        late_txn_log.append(new_txns)
    published = spark.read.schema(_DAILY_TOTALS_SCHEMA).parquet(
        f"{output}/daily_totals.parquet"
    )
    return published.select("shop", "day", *_DAILY_MEASURES)


def fetched_period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetched date ranges for each shop and the gaps to backfill before reporting."""
    return pages.find_fetched_intervals(load_table(spark, data_dir, "ledger_pages"))


def missing_fetch_periods(
    spark: SparkSession, data_dir: str, period: Period = AUTUMN_TERM
) -> DataFrame:
    """Return the fetch requests still needed to cover a reporting period, including for shops never fetched."""
    return pages.find_coverage_gaps(
        *load_tables(spark, data_dir, "ledger_pages", "shops"), period
    )
