"""Readers for the programme's tables, each a Parquet file or directory named ``<table>.parquet`` in a data directory."""

from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bookchit.filesystem import resolve_hadoop_path, is_file, list_directory, touch
from bookchit.operators.ledger import mark_unique
from bookchit.schemas import TABLE_SCHEMAS
from bookchit.sources.store import BatchLog

# Tables required to distinguish purchases from other transactions.
PURCHASE_TABLES = ("ledger_txns", "shops", "issued_vouchers")
_STORE_MARKER = "_BOOKCHIT_LEDGER"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table from the data directory using its declared schema."""
    return read_table(spark, table_name, table_path(data_dir, table_name))


def load_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Load several tables from the data directory, in the order given."""
    return [load_table(spark, data_dir, table_name) for table_name in table_names]


def read_table(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Read Parquet from ``path`` with the schema of ``table_name``. Raises ``ValueError`` if a column is missing.

    Without this check, Spark would fill missing columns with nulls, and a wrong path would produce an empty report.
    """
    if table_name == "ledger_txns" and _is_stored_ledger(spark, path):
        return mark_unique(open_stored_ledger(spark, path).read())
    df = _read_with_subfolders(spark, TABLE_SCHEMAS[table_name], path)
    expected_columns = StructType.fromDDL(TABLE_SCHEMAS[table_name]).names
    if missing_columns := _find_missing_columns(df, expected_columns):
        raise ValueError(
            f"{path} is no {table_name} table: it lacks {', '.join(missing_columns)}"
        )
    return df if df.columns == expected_columns else df.select(*expected_columns)


def _read_with_subfolders(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """Read with partition discovery if it finds every file, otherwise with recursive lookup. Spark cannot do both."""
    recursive_df = spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
    files = recursive_df._jdf.inputFiles()
    if not files or "=" not in files[0]:
        return recursive_df
    partitioned_df = spark.read.schema(schema).parquet(path)
    return (
        partitioned_df
        if len(partitioned_df._jdf.inputFiles()) == len(files)
        else recursive_df
    )


def _find_missing_columns(df: DataFrame, expected_columns: list[str]) -> list[str]:
    """Return columns absent from the first file's schema and partition path. Reads its footer to avoid a Spark job."""
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not files:
        return []
    parquet = spark._jvm.org.apache.parquet.hadoop
    path = unquote(files[0])
    file = parquet.util.HadoopInputFile.fromPath(
        resolve_hadoop_path(spark, path)[1], spark._jsc.hadoopConfiguration()
    )
    options = spark._jvm.org.apache.parquet.HadoopReadOptions.builder(
        file.getConfiguration()
    ).build()
    with closing(parquet.ParquetFileReader.open(file, options)) as reader:
        file_columns = {
            field.getName().lower()
            for field in reader.getFileMetaData().getSchema().getFields().toArray()
        }
    return sorted(
        column
        for column in expected_columns
        if column not in file_columns and f"/{column}=" not in path.lower()
    )


def open_stored_ledger(spark: SparkSession, path: str) -> BatchLog:
    """Open the deduplicated, day-partitioned ledger that fetched pages are merged into.

    Batch jobs read it in place of an exported ledger, which avoids the deduplication shuffle and allows partition
    pruning by date range. ``page_id`` or ``path`` identifies each row's source page or saved file.
    """
    return BatchLog(
        spark,
        path,
        f"{TABLE_SCHEMAS['ledger_txns']}, page_id bigint, path string, day date",
        ["day"],
    )


def get_or_create_stored_ledger(spark: SparkSession, path: str) -> BatchLog:
    """Open the stored ledger, creating its marker file if new. Raises ``ValueError`` if ``path`` holds unrelated files."""
    if not _is_stored_ledger(spark, path):
        if list_directory(spark, path):
            raise ValueError(
                f"{path} holds files that are no stored ledger; choose another output folder"
            )
        touch(spark, f"{path}/{_STORE_MARKER}")
    return open_stored_ledger(spark, path)


def _is_stored_ledger(spark: SparkSession, path: str) -> bool:
    return not is_file(spark, path) and is_file(spark, f"{path}/{_STORE_MARKER}")
