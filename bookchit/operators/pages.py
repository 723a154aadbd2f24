"""Parse raw response pages from the ledger's search service into transactions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    lag,
    lit,
    posexplode,
    raise_error,
    struct,
    when,
)

from bookchit.functions.encodings import parse_json_object
from bookchit.functions.numbers import sum_or_zero
from bookchit.functions.times import parse_calendar_date
from bookchit.operators.joins import lookup
from bookchit.operators.rows import (
    explode_structs,
    union_by_name,
    with_pushdown_barrier,
)
from bookchit.programme import Period
from bookchit.schemas import PAGE_ELEMENT_SCHEMA
from bookchit.workspace import materialize

TRANSACTION_COLUMNS = (
    "id",
    "sender",
    "tx_type",
    "round_time",
    "seq",
    "fee",
    "amount",
    "receiver",
)
# A transaction's source position. Deduplication keeps the first occurrence of each id in this order.
POSITION_COLUMNS = ("page_id", "element_no")


def _parse_transactions(
    body: Column, element_schema: str = PAGE_ELEMENT_SCHEMA
) -> Column:
    return parse_json_object(body, f"transactions array<struct<{element_schema}>>")[
        "transactions"
    ]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Return each ``page_id`` with its parsed ``transactions``, or its raw ``body`` if the page is unreadable.

    A page is readable if its entire body is a single JSON object with a "transactions" array. A truncated page
    yields no transactions, even if some of its elements are complete.
    """
    parsed_pages = with_pushdown_barrier(
        pages, "transactions", _parse_transactions(col("body"))
    )
    return parsed_pages.select(
        "page_id",
        "transactions",
        when(col("transactions").isNull(), col("body")).alias("body"),
    )


def unreadable_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the ``page_id`` and ``body`` of pages that failed to parse, for quarantine."""
    return parsed_pages.filter("transactions IS NULL").select("page_id", "body")


def explode_pages(parsed_pages: DataFrame) -> DataFrame:
    """Explode readable pages into one flat transaction row per element, including duplicates."""
    return parsed_pages.select(
        "page_id", posexplode("transactions").alias("position", "txn")
    ).select(
        "page_id",
        (col("position") + 1).alias("element_no"),
        "txn.id",
        "txn.sender",
        col("txn.tx-type").alias("tx_type"),
        col("txn.round-time").alias("round_time"),
        "txn.seq",
        "txn.fee",
        "txn.payment-transaction.amount",
        "txn.payment-transaction.receiver",
        "txn.note",
    )


def has_required_fields() -> Column:
    """Return whether all four required transaction fields are non-null."""
    return expr(
        "id IS NOT NULL AND sender IS NOT NULL AND tx_type IS NOT NULL AND round_time IS NOT NULL"
    )


def explode_pages_strict(parsed_pages: DataFrame) -> DataFrame:
    """Like :func:`explode_pages`, but fail the job on an unreadable page or an element missing a required field."""

    def raise_page_error(message: str) -> Column:
        return raise_error(concat(lit(message), "page_id"))

    validated_pages = parsed_pages.withColumn(
        "transactions",
        coalesce("transactions", raise_page_error("unreadable ledger page: ")),
    )
    validated_id = when(has_required_fields(), col("id")).otherwise(
        raise_page_error("incomplete transaction in ledger page: ")
    )
    # Emit the columns from a struct generator so that filters cannot be pushed down past the validation.
    elements = explode_pages(validated_pages)
    return elements.select(
        explode_structs(struct(*elements.columns).withField("id", validated_id))
    )


def deduplicate_transactions(elements: DataFrame) -> DataFrame:
    """Drop incomplete transactions and deduplicate by id, keeping the first occurrence by page and element number."""
    value_cols = [
        column for column in elements.columns if column not in ("id", *POSITION_COLUMNS)
    ]
    first_occurrence = F.min(struct(*POSITION_COLUMNS, *value_cols)).alias("first")
    return (
        elements.filter(has_required_fields())
        .groupBy("id")
        .agg(first_occurrence)
        .select("id", "first.*")
    )


def filter_new_transactions(
    incoming_txns: DataFrame, stored_txns: DataFrame
) -> DataFrame:
    """Return the rows from :func:`deduplicate_transactions` whose id is not already in ``stored_txns``."""
    incoming_txns = materialize(incoming_txns, "found-transactions")
    # Semi-join the large stored table to the incoming ids first, so Spark can broadcast the incoming side when small.
    existing_ids = lookup(
        stored_txns.select("id"), incoming_txns.select("id"), "id", "left_semi"
    ).distinct()
    return incoming_txns.join(existing_ids, "id", "left_anti")


def audit_page_files(
    files: DataFrame, parsed_pages: DataFrame, stored_txns: DataFrame
) -> DataFrame:
    """Report whether each page file parsed (``good``), with its ``elements``, ``rejected`` and ``stored`` counts.

    The remaining elements are duplicates of stored transactions. ``amount`` sums the payments stored from the page.
    """
    audit_records = union_by_name(
        files.select("path", "n_bytes"),
        parsed_pages.selectExpr("page_id AS path", "transactions IS NOT NULL AS good"),
        explode_pages(parsed_pages).select(
            col("page_id").alias("path"), (~has_required_fields()).alias("rejected")
        ),
        stored_txns.select(
            "path", lit(True).alias("stored"), "payment_transaction.amount"
        ),
    )
    file_stats = audit_records.groupBy("path").agg(
        F.max("n_bytes").alias("n_bytes"),
        F.max("good").alias("good"),
        count("rejected").alias("elements"),
        count_if("rejected").alias("rejected"),
        count("stored").alias("stored"),
        sum_or_zero("amount").alias("amount"),
    )
    return file_stats.filter("n_bytes IS NOT NULL")


def find_fetched_intervals(pages: DataFrame) -> DataFrame:
    """Merge the date ranges of readable pages into contiguous intervals per shop, with the gap before each.

    Pages are first aggregated to one row per shop and start date, so the number of dates bounds each window partition.
    """
    periods = (
        pages.filter(_parse_transactions(col("body"), "id string").isNotNull())
        .select(
            "shop",
            parse_calendar_date(col("from_text")).alias("start_date"),
            parse_calendar_date(col("to_text")).alias("end_date"),
        )
        .filter("end_date > start_date")
        .groupBy("shop", "start_date")
        .agg(F.max("end_date").alias("end_date"), count("*").alias("pages"))
    )
    shop_window = Window.partitionBy("shop").orderBy("start_date")
    gap_days = datediff(
        "start_date",
        F.max("end_date").over(shop_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    return (
        periods.withColumn("gap_days", when(gap_days > 0, gap_days))
        .withColumn("stretch", count("gap_days").over(shop_window))
        .groupBy("shop", "stretch")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("pages").alias("pages"),
            F.max("gap_days").alias("gap_days"),
        )
        .drop("stretch")
    )


def find_coverage_gaps(pages: DataFrame, shops: DataFrame, period: Period) -> DataFrame:
    """Find each registered shop's intervals in ``period`` that no readable page covers. ``end_date`` is exclusive."""
    start = lit(period.start)
    end = lit(period.end)
    fetched_intervals = find_fetched_intervals(pages).join(
        shops, col("shop") == col("addr"), "left_semi"
    )
    # An empty sentinel interval at the end of the period terminates each shop's last gap, even if it was never fetched.
    sentinels = shops.select(col("addr").alias("shop"), end.alias("start_date"))
    covered_until = greatest(
        lag("end_date").over(Window.partitionBy("shop").orderBy("start_date")), start
    )
    return (
        union_by_name(fetched_intervals.filter(col("start_date") < end), sentinels)
        .select(
            "shop",
            covered_until.alias("start_date"),
            col("start_date").alias("end_date"),
        )
        .withColumn("days", datediff("end_date", "start_date"))
        .filter("days > 0")
    )
