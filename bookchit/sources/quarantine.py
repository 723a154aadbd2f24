"""Quarantine tables for invalid input. Writes are idempotent, so reprocessing the same input adds no duplicates."""

from pyspark.sql import DataFrame, SparkSession

from bookchit.operators import pages, uploads
from bookchit.schemas import FLAT_TRANSACTION_SCHEMA
from bookchit.sources.store import KeyedTable
from bookchit.sources.writers import write_table


def unreadable_pages(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of ledger pages that are not a single complete JSON response."""
    return KeyedTable(
        spark, f"{folder}/unreadable_pages", "page_id bigint, body string", ["page_id"]
    )


def rejected_elements(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of elements from readable pages that are missing an id, sender, type or timestamp."""
    schema = f"page_id bigint, element_no int, {FLAT_TRANSACTION_SCHEMA}, note string"
    return KeyedTable(
        spark, f"{folder}/rejected_elements", schema, pages.POSITION_COLUMNS
    )


def rejected_lines(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of rejected lines from uploaded roster files."""
    schema = "file_id bigint, record_no int, raw string"
    return KeyedTable(
        spark, f"{folder}/rejected_lines", schema, ["file_id", "record_no"]
    )


def quarantine_pages(
    parsed: DataFrame, folder: str, batch_id: int | None = None
) -> None:
    """Upsert the unreadable pages and rejected elements in ``parsed`` into their quarantine tables."""
    spark = parsed.sparkSession
    unreadable_pages(spark, folder).upsert(
        pages.unreadable_pages(parsed).distinct(), batch_id
    )
    rejected_elements(spark, folder).upsert(
        pages.explode_pages(parsed).filter(~pages.has_required_fields()).distinct(),
        batch_id,
    )


def quarantine_lines(
    lines: DataFrame, folder: str, batch_id: int | None = None
) -> None:
    """Upsert rejected upload lines into their quarantine table."""
    rejected_lines(lines.sparkSession, folder).upsert(
        uploads.rejected_lines(lines).distinct(), batch_id
    )


def overwrite_page_quarantine(parsed: DataFrame, folder: str) -> None:
    """Overwrite the tables of unreadable pages and rejected elements, for full-refresh jobs."""
    write_table(pages.unreadable_pages(parsed), folder, "unreadable_pages")
    write_table(
        pages.explode_pages(parsed).filter(~pages.has_required_fields()),
        folder,
        "rejected_elements",
    )
