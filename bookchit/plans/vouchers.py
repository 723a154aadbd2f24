"""Jobs for printed vouchers: payload export, scan decoding and verification, and the tills' offline address filter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, when

from bookchit.operators import misreads, offline_filter, vouchers
from bookchit.sources import folders, readers, writers
from bookchit.sources.tables import read_table, load_table, load_tables
from bookchit.workspace import new_folder_path, scratch_scope


def voucher_payload_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the payload for each voucher's printed code, then read the file back to verify the round trip."""
    output = output or new_folder_path(spark, "payloads")
    issued = load_table(spark, data_dir, "issued_vouchers")
    path = writers.write_voucher_payloads(vouchers.encode_vouchers(issued), output)
    checked = vouchers.check_round_trip(
        issued, readers.scan_voucher_payloads(spark, path)
    )
    return vouchers.encode_vouchers(checked).select(
        "addr", "payload", "data_name", "image_name", "round_trip_ok"
    )


def voucher_payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each scanned code into address, fee, program, signature and key, flagging malformed payloads."""
    codes = (
        load_table(spark, data_dir, "voucher_scans")
        .select("scan_id", "seq", "payload")
        .distinct()
    )
    hex_columns = (
        lower(F.hex(part)).alias(f"{part}_hex") for part in vouchers.SIGNED_PARTS
    )
    return vouchers.decode_vouchers(codes).select(
        "scan_id",
        "seq",
        "well_formed",
        "addr",
        col("dummy_amount").alias("amount"),
        "fee",
        *hex_columns,
    )


def voucher_scan_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the first code in each scan decodes to the voucher issued for its address."""
    scans, issued = load_tables(spark, data_dir, "voucher_scans", "issued_vouchers")
    first_codes = vouchers.select_code_per_scan(
        scans.select("scan_id", "seq", "payload"), keep="first"
    )
    verified = vouchers.verify_vouchers(vouchers.decode_vouchers(first_codes), issued)
    return verified.select(
        "scan_id", "addr", "status", *(f"same_{part}" for part in vouchers.SIGNED_PARTS)
    )


@scratch_scope()
def run_scan_verification(
    spark: SparkSession, folder: str, issued: str, output: str
) -> DataFrame:
    """Verify each line of the scan files in ``folder`` against the vouchers at the ``issued`` path.

    Writes each line's status to ``output``, plus a separate table of unmatched lines with their raw text.
    Files are read recursively, regardless of name. Corrupt and non-text files are listed in ``unreadable_files``.
    """
    read_result = folders.read_text_files(folders.list_data_files(spark, folder))
    lines = read_result.lines.select(
        folders.extract_file_name(col("path")).alias("file_name"),
        "line_no",
        "raw",
        "path",
    )
    lines = vouchers.verify_lines(lines, read_table(spark, "issued_vouchers", issued))
    writers.write_table(
        read_result.files.filter("problem IS NOT NULL"), output, "unreadable_files"
    )
    is_unmatched = col("status") != "match"
    verified = writers.write_table(
        lines.withColumn("raw", when(is_unmatched, col("raw"))),
        output,
        "verified_lines",
    )
    writers.write_table(verified.filter(is_unmatched), output, "unmatched_lines")
    return verified.drop("raw")


def misread_voucher_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match codes that are truncated or have a single-character error to issued vouchers for reprinting."""
    return misreads.recover_misreads(
        *load_tables(spark, data_dir, "voucher_scans", "issued_vouchers")
    )


def scan_code_pick(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the code the till selects from each scan, along with the number of codes detected."""
    output = output or new_folder_path(spark, "picked-codes")
    scans = load_table(spark, data_dir, "voucher_scans").select(
        "scan_id", "seq", "payload", "shop", "seen_at"
    )
    selected_codes = vouchers.select_code_per_scan(scans).join(
        vouchers.summarise_scans(scans), "scan_id"
    )
    return writers.write_table(selected_codes, output, "picked_codes")


def offline_voucher_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter of issued addresses and return its result and the ground truth for each ledger sender."""
    output = output or new_folder_path(spark, "voucher-filter")
    issued, txns = load_tables(spark, data_dir, "issued_vouchers", "ledger_txns")
    path = writers.write_voucher_filter(
        offline_filter.build_bloom_filter(issued), output
    )
    senders = txns.select(col("sender").alias("addr")).distinct()
    ground_truth = senders.join(
        issued.select("addr", lit(True).alias("issued")), "addr", "left"
    ).fillna({"issued": False})
    filter_results = offline_filter.query_bloom_filter(
        ground_truth, readers.scan_voucher_filter(spark, path)
    )
    return filter_results.select("addr", "maybe_issued", "issued")
