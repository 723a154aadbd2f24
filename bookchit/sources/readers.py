"""Readers for input files from the council, the schools and the tills.

A path ending in ``.csv`` or ``.json`` (a file, a folder of such files, or a glob) is read in that format, and
any other path as Parquet. Either way the result has the columns of the table in :mod:`bookchit.schemas`. Folders are
read recursively. A folder with JSON pages and no Parquet files is read as a ledger regardless of its name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    some,
    unbase64,
)

from bookchit import schemas
from bookchit.functions.labels import POLICY_FILE, extract_address
from bookchit.functions.numbers import parse_long_strict
from bookchit.operators import pages
from bookchit.operators.ledger import nest_payment
from bookchit.operators.ordered import with_row_number
from bookchit.sources import quarantine, writers
from bookchit.sources.folders import (
    list_data_files,
    extract_file_name,
    read_whole_files,
)
from bookchit.sources.tables import read_table
from bookchit.workspace import checkpoint

# Numeric CSV columns, mapped to their label in error messages and their target type.
_NUMERIC_COLUMNS = {
    "id_minore": ("a student id", "bigint"),
    "stud_id": ("a student id", "bigint"),
    "classe": ("a grade", "int"),
    "codice_scuola": ("a school", "bigint"),
}


def _has_suffix(path: str, suffix: str) -> bool:
    return path.rstrip("/").lower().removesuffix(".gz").endswith(suffix)


def _scan_csv(
    spark: SparkSession,
    path: str,
    table: str,
    csv_schema: str,
    order_col: str = "line_no",
) -> DataFrame:
    """Read CSV columns by position, skipping the header. Missing fields are null; extra fields are dropped.

    A malformed number fails the read, as the student would otherwise silently be left without a voucher.
    Later lines override earlier ones, but Spark does not preserve row order, so each line gets a row number in
    ``order_col``, ordered by file path, block offset and position within the block.
    """
    if not _has_suffix(path, ".csv"):
        return read_table(spark, table, path)
    position_cols = {
        "_file": col("_metadata.file_path"),
        "_block": col("_metadata.file_block_start"),
        "_row": monotonically_increasing_id(),
    }
    lines = spark.read.csv(
        path,
        csv_schema,
        header=True,
        mode="PERMISSIVE",
        escape='"',
        recursiveFileLookup=True,
    )
    numeric_cols = {
        name: parse_long_strict(col(name), *_NUMERIC_COLUMNS[name])
        for name in lines.columns
        if name in _NUMERIC_COLUMNS
    }
    return with_row_number(
        lines.withColumns(position_cols | numeric_cols), list(position_cols), order_col
    ).select(order_col, *lines.columns)


def scan_tariffs(spark: SparkSession, path: str) -> DataFrame:
    """Read the tariff file: school year, grade, amount and the amount without the religion book."""
    return _scan_csv(spark, path, "tariffs", schemas.TARIFF_CSV_SCHEMA)


def scan_roster(spark: SparkSession, path: str) -> DataFrame:
    """Read the roster. Most lines have only the first four of the seven fields."""
    return _scan_csv(spark, path, "roster", schemas.ROSTER_CSV_SCHEMA)


def scan_student_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Read only the student id and address from the account registry."""
    return _scan_csv(
        spark, path, "student_accounts", schemas.STUDENT_REGISTRY_CSV_SCHEMA
    )


def scan_shops(spark: SparkSession, path: str) -> DataFrame:
    """Read the shop registry. CSV input is deduplicated by address, keeping the first line number."""
    shops = _scan_csv(spark, path, "shops", schemas.ADDRESS_CSV_SCHEMA)
    if not _has_suffix(path, ".csv"):
        return shops
    return (
        shops.filter("addr IS NOT NULL")
        .groupBy("addr")
        .agg(F.min("line_no").alias("line_no"))
    )


def scan_address_pool(spark: SparkSession, path: str) -> DataFrame:
    """Read the pool of unused addresses, numbered in allocation order."""
    return _scan_csv(spark, path, "address_pool", schemas.ADDRESS_CSV_SCHEMA, "ordinal")


def scan_transactions(
    spark: SparkSession, path: str, set_aside: str | None = None
) -> DataFrame:
    """Read transactions from an exported or stored ledger, or from search service responses (one JSON page per file).

    Pages overlap, so transactions are deduplicated, keeping the first by file path. Unreadable pages and incomplete
    transactions are quarantined in the folder ``set_aside``. Without that folder they raise an error, because reports
    would otherwise be silently wrong.
    """
    if not _contains_json_pages(spark, path):
        return read_table(spark, "ledger_txns", path)
    parsed = pages.parse_pages(read_ledger_pages(list_data_files(spark, path)))
    if set_aside is None:
        elements = pages.explode_pages_strict(parsed)
    else:
        parsed = checkpoint(parsed)
        quarantine.overwrite_page_quarantine(parsed, set_aside)
        elements = pages.explode_pages(parsed)
    return nest_payment(pages.deduplicate_transactions(elements)).drop(
        *pages.POSITION_COLUMNS
    )


def _contains_json_pages(spark: SparkSession, path: str) -> bool:
    if _has_suffix(path, ".json") or _has_suffix(path, ".parquet"):
        return _has_suffix(path, ".json")
    format_checks = (
        some(col("path").rlike(rf"(?i)\.{suffix}(\.gz)?$"))
        for suffix in ("json", "parquet")
    )
    has_json, has_parquet = list_data_files(spark, path).agg(*format_checks).first()
    return bool(has_json and not has_parquet)


def read_ledger_pages(files: DataFrame) -> DataFrame:
    """Read the listed files as ledger pages. ``page_id`` is the relative path, so it is unique across folders."""
    return read_whole_files(files).selectExpr(
        "path AS page_id", "string(content) AS body"
    )


def scan_policy_texts(
    spark: SparkSession, path: str, set_aside: str | None = None
) -> DataFrame:
    """Read each policy file under a folder in full, even if empty, with its ``path`` and the ``addr`` from its name.

    Files with other names are recorded in ``skipped_files`` under ``set_aside``, so that misnamed policies can be
    detected. A path ending in ``.parquet`` is read as a table of policy files with ``file_name`` and ``policy_text``.
    """
    if _has_suffix(path, ".parquet"):
        stored = spark.read.parquet(path)
        texts = stored.select(
            "path" if "path" in stored.columns else "file_name", "policy_text"
        )
    else:
        files = list_data_files(spark, path)
        is_policy = extract_address(
            extract_file_name(col("path")), POLICY_FILE
        ).isNotNull()
        if set_aside is not None:
            skipped_files = files.filter(~is_policy).select(
                "path", lit("not named as a policy").alias("reason")
            )
            writers.write_table(skipped_files, set_aside, "skipped_files")
        texts = read_whole_files(files.filter(is_policy)).selectExpr(
            "path", "string(content)"
        )
    file_name = extract_file_name(col("path"))
    return texts.toDF("path", "policy_text").select(
        extract_address(file_name, POLICY_FILE).alias("addr"),
        file_name.alias("file_name"),
        "policy_text",
        octet_length("policy_text").cast("bigint").alias("n_bytes"),
        "path",
    )


def scan_voucher_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read an export with one ``payload`` per line. Only LF and CRLF are treated as line endings.

    Following Spark's convention, files whose names begin with ``_`` or ``.`` are ignored. Raw till logs are
    read by :func:`bookchit.sources.folders.read_text_files`, which accepts any file name.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines.select(regexp_replace("value", r"\r\z", "").alias("payload"))


def scan_voucher_filter(spark: SparkSession, path: str) -> DataFrame:
    """Read the offline filter of issued addresses, as exported for the tills."""
    shards = spark.read.csv(path, schema="shard bigint, shards bigint, bits string")
    return shards.withColumn("bits", unbase64("bits"))


def read_policy_template(spark: SparkSession, path: str) -> str:
    """Read a single template file, preserving line endings."""
    files = spark.read.text(path, wholetext=True).take(2)
    if len(files) != 1:
        raise ValueError(f"{path} must be exactly one template file that is not empty")
    return files[0]["value"]
