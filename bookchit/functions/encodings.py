"""Strict base64url and JSON handling. Spark's built-in decoders accept malformed input that must be rejected here."""

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    base64,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    replace,
    schema_of_variant,
    size,
    transform,
    unbase64,
    when,
    xxhash64,
)

# Java regexes match an enumerated character class more than twice as fast as one that uses ranges.
_BASE64URL_PATTERN = rf"\A[{ascii_letters}{digits}_-]*={{0,2}}\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def to_base64url(data: Column) -> Column:
    """Encode bytes as padded base64url without line breaks."""
    return _apply_replacements(base64(data), {"\r\n": "", "+": "-", "/": "_"})


def is_base64url(text: Column) -> Column:
    """Return whether ``text`` uses only the base64url alphabet and is padded to a multiple of four characters."""
    return (octet_length(text) % 4 == 0) & text.rlike(_BASE64URL_PATTERN)


def from_base64url(text: Column) -> Column:
    """Decode padded base64url text to bytes, returning null for invalid input."""
    return unbase64(
        _apply_replacements(when(is_base64url(text), text), {"-": "+", "_": "/"})
    )


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse ``text`` into a struct of ``fields_ddl``, returning null unless it is exactly one valid JSON object.

    ``from_json`` stops after the first value and ignores trailing content. To detect that, the text is parsed as the
    middle element of an array, between two sentinels containing its hash. Only a single complete value leaves both
    sentinels in place, and the input cannot forge them, as it would have to contain its own hash.
    """
    sentinel = concat(lit('{"_seal":'), xxhash64(text).cast("string"), lit("}"))
    wrapped = concat(
        lit('{"items":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    parsed = from_json(
        wrapped,
        f"items array<struct<_seal string, {fields_ddl}>>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(document: Column) -> Column:
        first, payload, last = (get(document["items"], index) for index in range(3))
        expected_hash = xxhash64(text).cast("string")
        is_well_formed = document["unreadable"].isNull() & (
            size(document["items"]) == 3
        )
        return when(
            is_well_formed
            & (first["_seal"] == expected_hash)
            & (last["_seal"] == expected_hash),
            payload,
        )

    # Bind the document to a lambda variable so that it is parsed once rather than once per check.
    return transform(array(parsed), unwrap_if_valid)[0]


def extract_json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
