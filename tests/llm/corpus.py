"""Small synthetic corpora and reference implementations shared across tests."""

import re
from random import Random

from bookchit.llm.tokenizing import resolve_tokenizer_path
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
WORD_BPE = resolve_tokenizer_path("word_bpe_49k.json")
BYTE_BPE = resolve_tokenizer_path("byte_bpe_50k.json")
# Column names the operators use internally. Input columns with the same names must be preserved.
CLASHING_COLUMNS = (
    "key",
    "row",
    "fields",
    "_fields",
    "findings",
    "found",
    "mentions",
    "edits",
    "identity",
    "word",
    "size",
)
CLASHING_COLUMNS += ("_their_key", "_their__key", "_their_doc_id")


def generate_text(seed, n_words, vocab_size=3000):
    rng = Random(seed)
    return " ".join(spelled(rng.randrange(vocab_size)) for _ in range(n_words))


def spelled(number):
    return "".join(
        ("ka", "lo", "mi", "ne", "su", "ta", "ri", "vé", "do", "pu")[int(digit)]
        for digit in str(number)
    )


def words_of(text):
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode())


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c \n"),
    (9004, "One"),
    (9005, "one\n"),
    (9006, "ÉTÉ été İ ß 漢字 😀 a\x00b   é <|endoftext|> it's 2024"),
    (9007, generate_text("long", 40_000)),
    (9008, generate_text("twice", 30)),
    (9008, generate_text("twice", 30)),
    (9009, generate_text("one id", 30)),
    (9009, generate_text("two texts", 30)),
    (None, generate_text("no id", 30)),
    (None, None),
    (-5, "echo " * 500),
]


def documents(spark, rows, partitions=3):
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(partitions)


def with_clashing_columns(docs, *extra_columns):
    return docs.selectExpr(
        "*", *(f"'mine' AS {name}" for name in (*CLASHING_COLUMNS, *extra_columns))
    )


def assert_clashing_columns_preserved(rows):
    assert all(row[name] == "mine" for row in rows for name in CLASHING_COLUMNS)
