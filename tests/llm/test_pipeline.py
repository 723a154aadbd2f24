"""Test that every corpus pipeline stage is applied and clean documents pass through unchanged."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    WORD_BPE,
    assert_clashing_columns_preserved,
    generate_text,
)
from tests.support import make_arrow_table, assert_rows_equal

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, row string"
FOOTER = generate_text("footer", 8)
PASSAGE = generate_text("passage", 15)
LINES = [generate_text(f"line {number}", 40) for number in range(10)]
# Line deduplication would leave only this near-duplicate's two changed lines, which match no other document.
NEAR_DUPLICATE = "\n".join(
    [f"changed {LINES[0]}", *LINES[1:-1], f"{LINES[-1]} changed"]
)
# (doc_id, input text, expected output text or None if the document is dropped)
CASES = [
    *((n, generate_text(n, 40).replace(" ", " ## "), None) for n in range(20)),
    *((n, generate_text(n, 80), generate_text(n, 80)) for n in range(20, 60)),
    (100, generate_text(100, 40).replace(" ", " ## "), None),
    (101, f"{generate_text(101, 80)}\n{FOOTER}", f"{generate_text(101, 80)}\n{FOOTER}"),
    (102, f"{generate_text(102, 80)}\n{FOOTER}!", generate_text(102, 80)),
    (103, generate_text(20, 80), None),
    (104, f"{generate_text(21, 80)} two more", None),
    (105, f"{generate_text(105, 80)} {PASSAGE}.", f"{generate_text(105, 80)} …."),
    (106, generate_text(106, 80), generate_text(106, 80)),
    (106, generate_text(106, 80), None),
    (107, None, None),
    (108, "", None),
    (109, "\n".join(LINES), "\n".join(LINES)),
    (110, NEAR_DUPLICATE, None),
    (111, "\n".join([*LINES[:5], generate_text(111, 200)]), generate_text(111, 200)),
    (None, generate_text("no id", 80), generate_text("no id", 80)),
]


@pytest.mark.parametrize("cases", [CASES, []], ids=["planted cases", "empty tables"])
def test_pipeline_end_to_end(spark, tmp_path_factory, side_by_side, cases):
    def check(cases):
        data_dir = tmp_path_factory.mktemp("corpus")
        tables = {
            "documents": make_arrow_table(
                DOCUMENT_SCHEMA,
                [(i, text, None, "web", 0, "mine", "mine") for i, text, _ in cases],
            ),
            "labels": make_arrow_table(
                "doc_id bigint, quality int",
                [(i, int(i >= 20)) for i, _, _ in cases[:60]],
            ),
            "benchmark": make_arrow_table(
                "item_id bigint, text string", [(1, PASSAGE)] if cases else []
            ),
        }
        for name, table in tables.items():
            pq.write_table(table, data_dir / f"{name}.parquet")
        encode = Tokenizer.from_file(WORD_BPE).encode
        assert_rows_equal(
            corpus_pipeline.run(spark, str(data_dir)).select(
                "doc_id", "n_chars", "ids", "key", "row"
            ),
            [
                (doc_id, len(expected), encode(expected).ids, "mine", "mine")
                for doc_id, _, expected in cases
                if expected
            ],
        )

    side_by_side(check)


LONG = generate_text("long", 40_000)
TWICE = generate_text("twice", 30)
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, LONG),
    (4, TWICE),
    (4, TWICE),
    (None, generate_text("no id", 30)),
]
EXPECTED_EDGE_CASES_BY_STAGE = {
    "quality_rules": EDGE_CASE_DOCS[2:],
    "line_dedup": EDGE_CASE_DOCS,
    "near_duplicates": EDGE_CASE_DOCS[:4] + EDGE_CASE_DOCS[5:],
    "decontamination": EDGE_CASE_DOCS,
    "bpe_encoding": EDGE_CASE_DOCS,
}


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["odd rows", "no rows"])
@pytest.mark.parametrize("name", EXPECTED_EDGE_CASES_BY_STAGE)
def test_each_stage_in_isolation(spark, tmp_path_factory, side_by_side, name, rows):
    def check(name, rows):
        data_dir = tmp_path_factory.mktemp(name)
        extra_fields = ", ".join(f"{column} string" for column in CLASHING_COLUMNS)
        schema = (
            f"doc_id bigint, text string, lang string, n_chars bigint, {extra_fields}"
        )
        tables = {
            "documents": make_arrow_table(
                schema,
                [(*row, None, None, *["mine"] * len(CLASHING_COLUMNS)) for row in rows],
            ),
            "labels": make_arrow_table("doc_id bigint, quality int", [(None, None)]),
            "benchmark": make_arrow_table(
                "item_id bigint, text string", [(1, PASSAGE), (None, None)]
            ),
        }
        for table_name, table in tables.items():
            pq.write_table(table, data_dir / f"{table_name}.parquet")
        docs = spark.read.parquet(f"{data_dir}/documents.parquet")
        result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(data_dir))
        expected = EXPECTED_EDGE_CASES_BY_STAGE[name][: len(rows)]
        if name == "bpe_encoding":
            encode = Tokenizer.from_file(WORD_BPE).encode
            assert_rows_equal(
                result.select("doc_id", "ids"),
                [(doc_id, encode(text or "").ids) for doc_id, text in expected],
            )
        else:
            assert result.columns == docs.columns
            assert_rows_equal(result.select("doc_id", "text"), expected)
        assert_clashing_columns_preserved(result.collect())

    side_by_side(check)
