"""Build and parse per-account and per-payment strings: notes, URLs, file names and policies."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_csv,
    get,
    instr,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    size,
    substr,
    substring,
    translate,
    when,
)

from bookchit.programme import CLASS_NOTE_PREFIX, SHOPS_PER_POLICY

EXPLORER_URL = "https://explorer.example/address/"

# The (prefix, suffix) around the address in each per-voucher file name.
POLICY_FILE = ("stud", ".teal")
DATA_FILE = ("data", "")
IMAGE_FILE = ("qr", ".png")

# Policy template placeholders: owner, first shop, second shop and cap.
POLICY_PLACEHOLDERS = (
    "!!ADDRESS!!",
    "!!!RECEIVER1!!!",
    "!!!RECEIVER2!!!",
    "!!!AMOUNT!!!",
)
# The policy term and its regex for each placeholder, in the same order.
_ADDRESS_PATTERN = "[A-Z2-7]{58}"
_POLICY_TERM_PATTERNS = {
    "owner": _ADDRESS_PATTERN,
    "receiver1": _ADDRESS_PATTERN,
    "receiver2": _ADDRESS_PATTERN,
    "cap": "[0-9]{1,18}",
}

# A human-readable summary of the policy, used when the caller does not supply a template.
DEFAULT_POLICY_TEMPLATE = """\
owner !!ADDRESS!!
pay !!!RECEIVER1!!! or !!!RECEIVER2!!!
cap !!!AMOUNT!!!
fee 10000
signed !!ADDRESS!!
"""


def format_class_note(class_name: Column) -> Column:
    """Build the ledger note for a purchase from its class name."""
    return concat(lit(CLASS_NOTE_PREFIX), class_name)


def extract_class_name(note: Column) -> Column:
    """Extract the raw class name from a purchase note, returning null for other notes."""
    return when(
        note.startswith(CLASS_NOTE_PREFIX),
        substr(note, lit(len(CLASS_NOTE_PREFIX) + 1)),
    )


def class_label(class_name: Column) -> Column:
    """Normalise a class name (``3b``, ``3 B``, ``3-B``) to uppercase ASCII letters and digits, or null if it has none."""
    alphanumeric = regexp_replace(class_name, "[^A-Za-z0-9]+", "")
    return nullif(
        translate(alphanumeric, string.ascii_lowercase, string.ascii_uppercase), lit("")
    )


def build_history_url(addr: Column, explorer_url: str = EXPLORER_URL) -> Column:
    """Build the explorer URL where a cashier can look up an account's transactions."""
    return concat(lit(explorer_url), addr)


def file_name(addr: Column, affixes: tuple[str, str]) -> Column:
    """Build an account's file name from a (prefix, suffix) pair such as ``POLICY_FILE``."""
    prefix, suffix = affixes
    return concat(lit(prefix), addr, lit(suffix))


def extract_address(file_name: Column, affixes: tuple[str, str]) -> Column:
    """Extract the address from a name built by :func:`file_name`, returning null for other names."""
    prefix, suffix = affixes
    addr = substring(
        file_name, len(prefix) + 1, length(file_name) - len(prefix + suffix)
    )
    return when(file_name.startswith(prefix) & file_name.endswith(suffix), addr)


def substring_after(text: Column, marker: str) -> Column:
    """Return the substring after the first occurrence of ``marker``, or null if it is not found."""
    return when(text.contains(marker), substr(text, instr(text, marker) + len(marker)))


def receivers_fit_template(receivers: Column) -> Column:
    """Return whether ``receivers`` has exactly one non-null address per receiver placeholder."""
    return (
        (size(receivers) == SHOPS_PER_POLICY)
        & get(receivers, 0).isNotNull()
        & get(receivers, 1).isNotNull()
    )


def policy_text(template: str, addr: Column, receivers: Column, cap: Column) -> Column:
    """Render the policy template, returning null unless ``receivers`` has exactly two addresses.

    The template is split on its placeholders once, so a value that looks like a placeholder is never substituted again.
    """
    shops = [get(receivers, index) for index in range(SHOPS_PER_POLICY)]
    values = dict(
        zip(POLICY_PLACEHOLDERS, (addr, *shops, cap.cast("string")), strict=True)
    )
    rendered = concat(
        *(
            values[token] if token in values else lit(token)
            for token in _split_on_placeholders(template)
        )
    )
    return when(receivers_fit_template(receivers), rendered)


def parse_policy_terms(template: str, text: Column) -> Column:
    """Parse :func:`policy_text` output into a struct of ``owner``, ``receiver1``, ``receiver2`` and ``cap``.

    Returns null unless the text matches the fully rendered template exactly (ignoring carriage returns) and each
    repeated placeholder has the same value throughout. Raises ``ValueError`` if the template is missing a placeholder.
    """
    tokens = _split_on_placeholders(template.replace("\r", ""))
    term_by_placeholder = dict(
        zip(POLICY_PLACEHOLDERS, _POLICY_TERM_PATTERNS, strict=True)
    )
    if missing := [
        placeholder for placeholder in POLICY_PLACEHOLDERS if placeholder not in tokens
    ]:
        raise ValueError(f"the template lacks {', '.join(missing)}")

    def token_to_regex(index: int, token: str) -> str:
        if (term := term_by_placeholder.get(token)) is None:
            return re.escape(token)
        return (
            f"(?<{term}>{_POLICY_TERM_PATTERNS[term]})"
            if tokens.index(token) == index
            else rf"\k<{term}>"
        )

    pattern = (
        r"\A"
        + "".join(token_to_regex(index, token) for index, token in enumerate(tokens))
        + r"\z"
    )
    text = replace(text, lit("\r"))
    terms_csv = when(
        text.rlike(pattern),
        regexp_replace(
            text, pattern, ",".join(f"${{{term}}}" for term in _POLICY_TERM_PATTERNS)
        ),
    )
    return from_csv(
        terms_csv, "owner string, receiver1 string, receiver2 string, cap bigint"
    )


def _split_on_placeholders(template: str) -> list[str]:
    return re.split(f"({'|'.join(map(re.escape, POLICY_PLACEHOLDERS))})", template)
