"""Match scanned codes that are truncated or have one corrupted character to their source vouchers.

Printed payloads share long prefixes, so a short code can match every voucher. Candidates are counted, not enumerated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    overlay,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    unhex,
    when,
    zip_with,
)

from bookchit.functions.cases import first_matching_case
from bookchit.operators.joins import lookup
from bookchit.operators.ordered import LastValue, RunningSum, with_running_values
from bookchit.operators.rows import explode_structs, make_struct, union_by_name
from bookchit.operators.vouchers import (
    PAYLOAD_SUFFIX,
    decode_vouchers,
    encode_vouchers,
    verify_vouchers,
)
from bookchit.workspace import keeps_only_result, materialize, materialize_and_measure


@keeps_only_result
def recover_misreads(scans: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Return each non-empty scan that matches no voucher, with its number of possible sources as ``candidates``.

    If there is exactly one, ``status`` is the type of misread, ``addr`` is that voucher's address, and ``position``
    is the position of the first missing or corrupted character in its printed payload.
    """
    codes = scans.filter("payload != ''").selectExpr(
        "scan_id", "seq", "payload", "payload AS code"
    )
    failed_scans = verify_vouchers(decode_vouchers(codes), vouchers).filter(
        "status != 'match'"
    )
    failed_scans = materialize(
        failed_scans.select("scan_id", "seq", "code").distinct(), "failed-codes"
    )
    failed_codes = materialize(failed_scans.select("code").distinct(), "failed-texts")
    payloads = encode_vouchers(vouchers).selectExpr("addr", "payload AS printed")
    payloads, metrics = materialize_and_measure(
        payloads, "printed", lengths=collect_set(length("addr"))
    )
    corrupted = union_by_name(
        _match_corrupted_outside_address(
            failed_codes, payloads, list(metrics["lengths"])
        ),
        _match_corrupted_address(failed_codes, payloads),
    )
    corrupted = corrupted.withColumns({"candidates": lit(1), "how": lit("changed")})
    matches = (
        union_by_name(_match_truncated(failed_codes, payloads), corrupted)
        .groupBy("code")
        .agg(
            F.sum("candidates").alias("candidates"),
            when(
                F.sum("candidates") == 1,
                max_by(struct("how", "addr", "position"), "candidates"),
            ).alias("only"),
        )
    )
    unresolved_status = first_matching_case(
        {"no_candidate": col("candidates") == 0}, "ambiguous"
    )
    return lookup(failed_scans, matches, "code").select(
        "scan_id",
        "seq",
        "candidates",
        coalesce("only.how", unresolved_status).alias("status"),
        "only.addr",
        "only.position",
    )


def _match_truncated(codes: DataFrame, payloads: DataFrame) -> DataFrame:
    """Count prefix matches: payloads that sort, in byte order, between a code and that code with 0xFF appended."""
    code = col("code").cast("binary")
    bounds = explode_structs(
        make_struct(text=code, sign=-1),
        make_struct(text=concat(code, unhex(lit("ff"))), sign=1),
    )
    running_counts = with_running_values(
        union_by_name(
            payloads.select(col("printed").cast("binary").alias("text"), "addr"),
            codes.select("code", bounds),
        ),
        [],
        ["text", isnull("addr")],
        {
            "so_far": RunningSum(isnotnull("addr").cast("int")),
            "last_addr": LastValue(col("addr")),
        },
    )
    return (
        running_counts.filter("code IS NOT NULL")
        .groupBy("code")
        .agg(
            F.sum(col("sign") * col("so_far")).alias("candidates"),
            max_by("last_addr", "sign").alias("addr"),
        )
        .withColumns({"how": lit("cut"), "position": length("code") + 1})
    )


def _match_corrupted_outside_address(
    codes: DataFrame, payloads: DataFrame, address_lengths: list[int]
) -> DataFrame:
    """Match codes on their intact address, which is at a fixed offset from the end and identifies the only candidate."""
    codes_with_length = codes.withColumn(
        "length", explode(lit(address_lengths).cast("array<int>"))
    )
    codes_with_addr = codes_with_length.selectExpr(
        "code", f"substring(code, -length - {len(PAYLOAD_SUFFIX)}, length) AS addr"
    )
    pairs = lookup(codes_with_addr.distinct(), payloads, "addr", "inner").filter(
        "length(code) = length(printed)"
    )
    char_matches = zip_with(
        split("code", ""),
        split("printed", ""),
        lambda scanned, expected: scanned == expected,
    )
    return (
        pairs.withColumn("same", char_matches)
        .filter(size(array_remove("same", True)) == 1)
        .select(
            "code", "addr", array_position("same", False).cast("int").alias("position")
        )
    )


def _match_corrupted_address(codes: DataFrame, payloads: DataFrame) -> DataFrame:
    """Match codes with an intact blob that equal a payload once the same address position is masked in both."""
    codes = codes.filter(col("code").endswith(PAYLOAD_SUFFIX)).withColumn(
        "blob", substring_index("code", ",", 1)
    )
    payloads = payloads.withColumn("blob", substring_index("printed", ",", 1))
    payloads = lookup(payloads, codes.select("blob").distinct(), "blob", "left_semi")
    scanned_variants = codes.select(
        "code", _explode_masked_variants(col("code"), "read")
    )
    expected_variants = payloads.select(
        "addr", _explode_masked_variants(col("printed"), "meant")
    )
    return (
        lookup(scanned_variants, expected_variants, ["position", "rest"], "inner")
        .filter("read != meant")
        .select("code", "addr", "position")
    )


def _explode_masked_variants(text: Column, char_col: str) -> Column:
    def mask_position(position: Column) -> Column:
        masked_hash = unhex(sha2(overlay(text, lit(" "), position, 1), 256))
        return make_struct(
            position=position,
            rest=masked_hash,
            **{char_col: substring(text, position, 1)},
        )

    addr_start = length("blob") + 2
    addr_end = length(text) - len(PAYLOAD_SUFFIX)
    return inline(
        transform(
            when(addr_start <= addr_end, sequence(addr_start, addr_end)), mask_position
        )
    )
