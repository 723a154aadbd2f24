"""Encode and decode the payload of a voucher's printed code, and compare it with the issued voucher.

A payload is ``blob,addr,amount,fee``. The blob is a base64url-encoded JSON document containing the compiled policy,
its signature and the signing key, each also base64url-encoded. Signatures are only compared for equality, not
cryptographically verified.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    get,
    isnull,
    lit,
    max_by,
    min_by,
    nullif,
    sha2,
    split,
    struct,
    try_validate_utf8,
    unhex,
    when,
)

from bookchit.functions.cases import first_matching_case
from bookchit.functions.encodings import (
    from_base64url,
    is_base64url,
    extract_json_string,
    parse_json_object,
    to_base64url,
)
from bookchit.functions.labels import DATA_FILE, IMAGE_FILE, file_name
from bookchit.functions.numbers import try_parse_unsigned
from bookchit.operators.joins import lookup
from bookchit.operators.rows import make_struct, with_pushdown_barrier

SIGNED_PARTS = ("program", "sig", "sigkey")

# The payload's JSON template, and the fixed amount and fee appended to every issued payload.
_DOCUMENT_TEMPLATE = '{"lsig": {"l": "%s", "sig": "%s"}, "sigkey": "%s"}'
PAYLOAD_SUFFIX = ",1000000,1000"
_MAX_DIGITS = 18


def split_payload_fields(payload: Column) -> list[Column]:
    """Split a payload into its raw blob, address, amount and fee. Missing fields are null."""
    fields = split(payload, ",", 5)
    return [get(fields, index) for index in range(4)]


def _build_document(encoded_parts: list[Column]) -> Column:
    prefix, *suffixes = map(lit, _DOCUMENT_TEMPLATE.split("%s"))
    return concat(prefix, *map(concat, encoded_parts, suffixes))


def encode_vouchers(vouchers: DataFrame) -> DataFrame:
    """Add each voucher's encoded ``payload`` and its file names, ``data_name`` and ``image_name``."""
    addr = col("addr")
    document = _build_document([to_base64url(col(part)) for part in SIGNED_PARTS])
    payload = concat(
        to_base64url(document.cast("binary")), lit(","), addr, lit(PAYLOAD_SUFFIX)
    )
    file_names = {
        "data_name": file_name(addr, DATA_FILE),
        "image_name": file_name(addr, IMAGE_FILE),
    }
    return vouchers.withColumns({"payload": payload, **file_names})


def decode_vouchers(df: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``well_formed``, ``addr``, ``dummy_amount``, ``fee`` and the three signed parts.

    A malformed payload never raises: ``well_formed`` is false and the other new columns are null.
    """
    passthrough_columns = [column for column in df.columns if column != "payload"]
    blob, addr, amount, fee = split_payload_fields(col("payload"))
    unpacked = make_struct(
        document=try_validate_utf8(from_base64url(blob).cast("string")),
        addr=addr,
        dummy_amount=try_parse_unsigned(amount, max_digits=_MAX_DIGITS),
        fee=try_parse_unsigned(fee, max_digits=_MAX_DIGITS),
    )
    df = _extract_signed_parts(
        with_pushdown_barrier(df, "_code", unpacked), col("_code.document")
    )
    well_formed = col("_code.fee").isNotNull()
    for part in SIGNED_PARTS:
        well_formed &= is_base64url(col(f"_texts.{part}"))
    df = with_pushdown_barrier(df, "well_formed", well_formed.eqNullSafe(True))
    decoded = {name: col(f"_code.{name}") for name in ("addr", "dummy_amount", "fee")}
    decoded |= {part: from_base64url(col(f"_texts.{part}")) for part in SIGNED_PARTS}
    decoded_or_null = (
        when(col("well_formed"), value).alias(name) for name, value in decoded.items()
    )
    return df.select(*passthrough_columns, "well_formed", *decoded_or_null)


def _extract_signed_parts(df: DataFrame, document: Column) -> DataFrame:
    """Add ``_texts``, a struct of the three encoded signed parts in a JSON ``document``. Non-string parts are null.

    Most documents match the template exactly, so a fast path splits them on quotes. The rest fall back to JSON parsing.
    """
    tokens = split(document, '"')
    parts = [
        get(tokens, index)
        for index, token in enumerate(_DOCUMENT_TEMPLATE.split('"'))
        if token == "%s"
    ]
    matches_template = (document == _build_document(parts)) & ~document.contains("\\")
    df = with_pushdown_barrier(
        df,
        "_cut",
        when(
            matches_template, make_struct(**dict(zip(SIGNED_PARTS, parts, strict=True)))
        ),
    )
    parsed = parse_json_object(
        document, "lsig struct<l variant, sig variant>, sigkey variant"
    )
    df = with_pushdown_barrier(df, "_parsed", when(isnull("_cut"), parsed))
    fallback_parts = make_struct(
        program=extract_json_string(col("_parsed.lsig.l")),
        sig=extract_json_string(col("_parsed.lsig.sig")),
        sigkey=extract_json_string(col("_parsed.sigkey")),
    )
    return with_pushdown_barrier(df, "_texts", coalesce("_cut", fallback_parts))


def verify_vouchers(decoded: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Add ``status`` (malformed, unknown, match or mismatch) and ``same_<part>`` for each signed part."""
    issued = vouchers.select("addr", struct(*SIGNED_PARTS).alias("issued"))
    match_flags = {
        f"same_{part}": col(part) == col(f"issued.{part}") for part in SIGNED_PARTS
    }
    status = first_matching_case(
        {
            "malformed": ~col("well_formed"),
            "unknown": col("issued").isNull(),
            "match": struct(*SIGNED_PARTS) == col("issued"),
        },
        "mismatch",
    )
    return (
        lookup(decoded, issued, "addr")
        .withColumns({"status": status, **match_flags})
        .drop("issued")
    )


def verify_lines(lines: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Verify each non-empty ``raw`` line, adding ``addr``, ``status`` and the mismatched parts in ``differs``."""
    verified = verify_vouchers(
        decode_vouchers(lines.filter("raw != ''").withColumn("payload", col("raw"))),
        vouchers,
    )
    mismatched_parts = concat_ws(
        ",", *(when(~col(f"same_{part}"), part) for part in SIGNED_PARTS)
    )
    return verified.select(
        *lines.columns,
        "addr",
        "status",
        nullif(mismatched_parts, lit("")).alias("differs"),
    )


def check_round_trip(vouchers: DataFrame, payloads: DataFrame) -> DataFrame:
    """Add ``round_trip_ok``: whether the stored payload for each voucher's address decodes to its signed parts."""
    signed_parts = struct(*SIGNED_PARTS)
    decoded = decode_vouchers(payloads).select("addr", signed_parts.alias("read_back"))
    joined = vouchers.join(decoded, "addr", "left")
    return joined.withColumn(
        "round_trip_ok", signed_parts.eqNullSafe(col("read_back"))
    ).drop("read_back")


def select_code_per_scan(scans: DataFrame, keep: str = "last") -> DataFrame:
    """Keep one non-empty code per scan. Tills use the ``last``; the read-back test uses the ``first``."""
    agg_func = {"last": max_by, "first": min_by}[keep]
    code = agg_func(struct(*scans.drop("scan_id").columns), "seq").alias("code")
    return (
        scans.filter("payload != ''")
        .groupBy("scan_id")
        .agg(code)
        .select("scan_id", "code.*")
    )


def summarise_scans(scans: DataFrame) -> DataFrame:
    """Count total and distinct codes per scan, and flag whether the last code equals the first."""
    # Payloads are large and only compared for equality, so shuffle their SHA-256 digests instead.
    codes = scans.filter("payload != ''").select(
        "scan_id", "seq", unhex(sha2("payload", 256)).alias("code")
    )
    code_stats = codes.groupBy("scan_id", "code").agg(
        count_distinct("seq").alias("times"),
        F.min("seq").alias("first"),
        F.max("seq").alias("last"),
    )
    return code_stats.groupBy("scan_id").agg(
        F.sum("times").alias("n_codes"),
        count("*").alias("n_distinct"),
        (min_by("last", "first") == F.max("last")).alias("same_as_first"),
    )


def find_forged_vouchers(entries: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Aggregate till entries with a forged voucher by address and finding (``never_issued`` or ``altered``)."""
    decoded = decode_vouchers(
        entries.select("request_id", "entered_at", "shop", "payload")
    ).filter("well_formed")
    finding = (
        when(col("status") == "unknown", "never_issued")
        .otherwise("altered")
        .alias("finding")
    )
    forged = verify_vouchers(decoded, vouchers).filter("status != 'match'")
    return (
        forged.select(
            "request_id", "entered_at", "shop", "addr", finding, *SIGNED_PARTS
        )
        .distinct()
        .groupBy("addr", "finding")
        .agg(
            count("*").alias("entries"),
            count_distinct("shop").alias("n_shops"),
            count_distinct(*SIGNED_PARTS).alias("variants"),
            F.min("entered_at").alias("first_seen"),
            F.max("entered_at").alias("last_seen"),
        )
    )
