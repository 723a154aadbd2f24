"""Writers for job results.

Each result is written under a fixed name in the caller's output directory. A rerun overwrites only that result. If
the path holds data that this library did not write, the job fails instead of overwriting it.
A result is a directory of part files; ordered results should be read in file name order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import base64, lit, replace

from bookchit.filesystem import is_file, list_directory, touch
from bookchit.schemas import (
    ACCOUNTING_SUMMARY_COLUMNS,
    EXTRACT_COLUMNS,
    VOUCHER_LIST_COLUMNS,
)

# Standard CSV. By default Spark would trim values and escape quotes with a backslash.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_OWNERSHIP_MARKER = "_BOOKCHIT_RESULTS"


def reserve_result_path(spark: SparkSession, folder: str, name: str) -> str:
    """Mark a result path as library-owned and return it. Raises ``FileExistsError`` if it holds unrelated files."""
    path = f"{folder}/{name}"
    marker_path = f"{folder}/{_OWNERSHIP_MARKER}/{name}"
    if not is_file(spark, marker_path):
        if list_directory(spark, path):
            raise FileExistsError(
                f"{path} is no result of an earlier run; choose another output folder"
            )
        touch(spark, marker_path)
    return path


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``rows`` as the Parquet table ``name`` and return a DataFrame that reads it back."""
    path = reserve_result_path(rows.sparkSession, folder, f"{name}.parquet")
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_partitions(
    rows: DataFrame, folder: str, name: str, partition_by: str
) -> None:
    """Overwrite only the partitions of table ``name`` that are present in ``rows``."""
    writer = rows.hint("rebalance", partition_by).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(
        reserve_result_path(rows.sparkSession, folder, f"{name}.parquet"),
        mode="overwrite",
        partitionBy=partition_by,
    )


def write_csv(rows: DataFrame, folder: str, name: str, *partition_by: str) -> str:
    """Write ``rows`` as CSV with a header, and return the path."""
    path = reserve_result_path(rows.sparkSession, folder, f"{name}.csv")
    rows.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    ).csv(path, mode="overwrite", **_CSV_OPTIONS)
    return path


def write_shop_extracts(extracts: DataFrame, folder: str, by_shop: bool = False) -> str:
    """Write CSV partitioned by shop. Rebalancing gives a small shop one file and splits a large one across tasks.

    Set ``by_shop`` to skip the rebalance when the input is already evenly partitioned by shop.
    """
    rows = extracts.select("shop", *EXTRACT_COLUMNS)
    return write_csv(
        rows if by_shop else rows.hint("rebalance", "shop"),
        folder,
        "shop_extracts",
        "shop",
    )


def write_voucher_list(voucher_list: DataFrame, folder: str) -> str:
    """Write the voucher list as CSV with the council's seven column headers."""
    return write_csv(
        _with_form_headers(voucher_list, VOUCHER_LIST_COLUMNS), folder, "voucher_list"
    )


def write_accounting_summary(summary: DataFrame, folder: str) -> str:
    """Write the accounting summary as CSV with the council's six column headers, preserving row number order."""
    return write_csv(
        _with_form_headers(summary, ACCOUNTING_SUMMARY_COLUMNS),
        folder,
        "accounting_summary",
    )


def _with_form_headers(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return rows.select(*columns).toDF(*(column.upper() for column in columns))


def write_student_registry(
    accounts: DataFrame, folder: str, id_column: str = "stud_id"
) -> str:
    """Write only the student id and address columns as CSV, preserving the order of ``accounts``."""
    return write_csv(
        accounts.select(id_column, "addr").toDF("Stud_ID", "Addr"),
        folder,
        "student_registry",
    )


def write_shop_registry(shops: DataFrame, folder: str) -> str:
    """Write only the shop addresses as CSV, ordered by line number."""
    return write_csv(
        shops.orderBy("line_no", "addr").select("addr").toDF("Addr"),
        folder,
        "shop_registry",
    )


def write_voucher_payloads(rows: DataFrame, folder: str) -> str:
    """Write the ``payload`` column as text, one payload per line."""
    path = reserve_result_path(rows.sparkSession, folder, "voucher_payloads.txt")
    rows.select("payload").write.mode("overwrite").text(path)
    return path


def write_voucher_filter(voucher_filter: DataFrame, folder: str) -> str:
    """Write the offline filter as gzipped CSV with base64-encoded bits, so a till can read it without Spark."""
    path = reserve_result_path(
        voucher_filter.sparkSession, folder, "voucher_filter.csv.gz"
    )
    encoded_df = voucher_filter.withColumn("bits", replace(base64("bits"), lit("\r\n")))
    encoded_df.hint("rebalance").write.csv(path, mode="overwrite", compression="gzip")
    return path
