"""Streaming jobs over the ledger: transactions, the voucher list, hourly takings and voucher balances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct

from bookchit.functions.numbers import floor_div
from bookchit.functions.times import second_floor, utc_timestamp
from bookchit.operators import ledger, pages, reports
from bookchit.operators.balances import payment_legs
from bookchit.operators.joins import prefilter_by_keys
from bookchit.operators.rows import explode_structs, make_struct
from bookchit.programme import COUNCIL, HOUR
from bookchit.schemas import FLAT_TRANSACTION_SCHEMA
from bookchit.sources import quarantine, writers
from bookchit.sources.daily import DailyTable
from bookchit.sources.store import BatchLog, KeyedTable
from bookchit.sources.tables import load_table, load_tables
from bookchit.streaming.job import (
    StreamJob,
    read_table_stream,
    deduplicate_stream,
    merge_totals,
)
from bookchit.workspace import new_folder_path

_VOUCHER_LIST_SCHEMA = """
    shop string, roster_line bigint, anno_scolastico string, id_minore bigint, classe int, codice_scuola bigint,
    numero_transazione string, data_transazione string, importo_transazione bigint"""
_HOURLY_TAKINGS_SCHEMA = """
    shop string, hour_start timestamp_ntz, purchases bigint, buyers bigint, amount bigint, largest bigint"""
_BALANCES_SCHEMA = "addr string, balance bigint, payments bigint, last struct<round_time bigint, seq bigint, id string>"


def build_transactions_job(raw_pages: DataFrame, folder: str) -> StreamJob:
    """Build a job that deduplicates transactions, keeping the row from the lowest page, and quarantines invalid input."""
    schema = f"{FLAT_TRANSACTION_SCHEMA}, page_id bigint, element_no int"
    transactions = KeyedTable(
        raw_pages.sparkSession,
        f"{folder}/transactions",
        schema,
        ["id"],
        pages.POSITION_COLUMNS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.quarantine_pages(batch_df, folder, batch_id)
        transactions.upsert(
            pages.deduplicate_transactions(pages.explode_pages(batch_df).drop("note")),
            batch_id,
        )

    return StreamJob(
        pages.parse_pages(raw_pages),
        folder,
        process_batch,
        lambda: transactions.read().drop(*pages.POSITION_COLUMNS),
    )


def build_voucher_list_job(
    txns: DataFrame,
    shops: DataFrame,
    registry: DataFrame,
    roster: DataFrame,
    folder: str,
    council: str = COUNCIL,
) -> StreamJob:
    """Build a job that appends payments to the voucher list, joined to a startup snapshot of the registry and roster."""
    voucher_list = BatchLog(
        txns.sparkSession, f"{folder}/voucher_list", _VOUCHER_LIST_SCHEMA
    )
    roster_snapshot = writers.write_table(
        reports.roster_by_account(registry, roster), folder, "roster_by_account"
    )
    payments = reports.shop_payment_rows(txns, shops, council).select(
        "id", "shop", "sender", "amount", "round_time"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        redemptions = reports.attach_students(
            batch_df, prefilter_by_keys(roster_snapshot, "sender", batch_df, "sender")
        )
        voucher_list.append(reports.fill_transaction_fields(redemptions), batch_id)

    return StreamJob(
        deduplicate_stream(payments, "id", "shop"),
        folder,
        process_batch,
        voucher_list.read,
    )


def build_hourly_takings_job(
    txns: DataFrame, shops: DataFrame, vouchers: DataFrame, folder: str
) -> StreamJob:
    """Build a job that aggregates purchase count, distinct buyers, takings and largest purchase per shop and UTC hour.

    Each purchase also emits a buyer marker row for that shop and hour, with null id and amount. The markers are
    deduplicated, so distinct buyer counts are additive across batches and no set of buyers is needed in state.
    """
    keys = ["shop", "hour_start"]
    event_time = second_floor(col("hour_start"))
    takings = DailyTable(
        txns.sparkSession,
        f"{folder}/hourly_takings",
        _HOURLY_TAKINGS_SCHEMA,
        event_time,
        keys=keys,
    )
    receipts_with_markers = ledger.shop_receipts(txns, shops).select(
        "shop",
        utc_timestamp(floor_div(col("round_time"), HOUR) * HOUR).alias("hour_start"),
        "sender",
        explode_structs(
            make_struct(id="id", amount="amount"), make_struct(id=None, amount=None)
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = (
            ledger.filter_to_vouchers(
                batch_df,
                prefilter_by_keys(vouchers.select("addr"), "addr", batch_df, "sender"),
            )
            .groupBy(*takings.keys)
            .agg(
                count("id").alias("purchases"),
                count_if(isnull("id")).alias("buyers"),
                F.sum("amount").alias("amount"),
                F.max("amount").alias("largest"),
            )
        )
        aggregations = {
            "purchases": F.sum,
            "buyers": F.sum,
            "amount": F.sum,
            "largest": F.max,
        }
        takings.write(
            merge_totals(takings, increments, batch_id, aggregations), batch_id
        )

    return StreamJob(
        deduplicate_stream(receipts_with_markers, *keys, "sender", "id"),
        folder,
        process_batch,
        takings.read,
    )


def build_voucher_balances_job(
    txns: DataFrame, vouchers: DataFrame, folder: str
) -> StreamJob:
    """Build a job that maintains each voucher account's balance, payment count and last payment in ledger order.

    The aggregates are held in keyed streaming state, so a micro-batch updates only its own accounts and reads no
    table. All accounts are tracked, so the totals are also correct for vouchers that are listed later.
    """
    balances = KeyedTable(
        txns.sparkSession, f"{folder}/balances", _BALANCES_SCHEMA, ["addr"]
    )
    payments = deduplicate_stream(
        ledger.filter_complete_payments(txns).drop("tx_type", "note"), "id"
    )
    last_payment = F.max(struct(*ledger.LEDGER_ORDER)).alias("last")
    updates = (
        payment_legs(payments)
        .groupBy("addr")
        .agg(
            F.sum("change").alias("balance"), count("*").alias("payments"), last_payment
        )
    )

    def read_result() -> DataFrame:
        voucher_balances = balances.read().join(vouchers, "addr", "left_semi")
        return voucher_balances.selectExpr(
            "*", "last.id AS last_id", "last.round_time AS last_time"
        ).drop("last")

    return StreamJob(updates, folder, balances.upsert, read_result)


def ledger_page_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the available ledger pages and return the deduplicated transactions."""
    output = output or new_folder_path(spark, "page-stream")
    return build_transactions_job(
        read_table_stream(spark, data_dir, "ledger_pages"), output
    ).catch_up()


def voucher_list_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    council: str = COUNCIL,
) -> DataFrame:
    """Append the available transactions to the council's voucher list without recomputing the full report."""
    static_tables = load_tables(spark, data_dir, "shops", "student_accounts", "roster")
    output = output or new_folder_path(spark, "voucher-list-stream")
    return build_voucher_list_job(
        read_table_stream(spark, data_dir, "ledger_txns"),
        *static_tables,
        output,
        council,
    ).catch_up()


def shop_hourly_takings_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each shop's hourly takings with the available transactions, including late arrivals."""
    static_tables = load_tables(spark, data_dir, "shops", "issued_vouchers")
    output = output or new_folder_path(spark, "takings-stream")
    return build_hourly_takings_job(
        read_table_stream(spark, data_dir, "ledger_txns"), *static_tables, output
    ).catch_up()


def voucher_balances_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the voucher balances shown at tills with the available transactions."""
    output = output or new_folder_path(spark, "balances-stream")
    txns = read_table_stream(spark, data_dir, "ledger_txns")
    vouchers = load_table(spark, data_dir, "issued_vouchers")
    return build_voucher_balances_job(txns, vouchers, output).catch_up()
