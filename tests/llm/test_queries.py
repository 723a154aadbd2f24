"""Test the jobs on the sample tables against reference SQL, the tokenizers library and Python references."""

import re
import zlib
from base64 import b32encode
from hashlib import sha1, sha256
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from bookchit.llm import queries
from bookchit.llm.__main__ import main
from bookchit.llm.edits import is_within_edit_distance
from tests.llm.corpus import WORD_BPE
from tests.llm.test_simhash import reference_components
from tests.llm.test_whitening import reference_whitening
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_df,
    get_sample_data_dir,
)


def run_sql(sql):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages", "embeddings"):
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{get_sample_data_dir('sf0.001')}/{name}.parquet'"
        )
    result = connection.sql(sql)
    return result.columns, result.fetchall()


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    return dict(run_sql("SELECT doc_id, text FROM documents ORDER BY doc_id")[1])


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        ("near_duplicate_components", "near_duplicate_components"),
        ("quality_verdicts", "quality_counts"),
        ("language_model_scores", "unigram_scores"),
        ("benchmark_contamination", "benchmark_hits"),
        ("archived_pages", "archived_pages"),
        ("hard_negative_triplets", "hard_negative_triplets"),
    ],
)
def test_exact_columns_match_reference_sql(spark, side_by_side, job, sql):
    def check(job, sql):
        columns, expected = run_sql(queries.load_reference_sql(sql))
        result = getattr(queries, job)(spark, get_sample_data_dir("sf0.001"))
        assert_rows_equal(result.select(*columns), expected)
        if "score" in result.columns:
            assert (
                result.filter("held_out")
                .selectExpr("sum(score) > sum(base_score)")
                .first()[0]
            )

    side_by_side(check)


def test_token_digests_and_shards_match_tokenizers_library(spark, texts):
    tokenizer = Tokenizer.from_file(WORD_BPE)
    encoded = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    assert_rows_equal(
        queries.bpe_round_trip(spark, get_sample_data_dir("sf0.001")),
        [
            (
                i,
                len(ids),
                digest(" ".join(map(str, ids))),
                digest(tokenizer.decode(ids)),
            )
            for i, ids in encoded.items()
        ],
    )
    offsets = accumulate((len(ids) + 1 for ids in encoded.values()), initial=0)
    assert_rows_equal(
        queries.token_shard_export(spark, get_sample_data_dir("sf0.001")),
        [
            (i, next(offsets), len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
            for i, ids in encoded.items()
        ],
    )


def test_line_deduplication_matches_brute_force(spark, texts):
    result = queries.deduplicated_lines(spark, get_sample_data_dir("sf0.001")).collect()
    lines = [line for row in result for line in row.text.split("\n") if line.strip()]
    n_input_lines = sum(
        bool(line.strip()) for text in texts.values() for line in text.split("\n")
    )
    assert (
        len(set(lines))
        == len(lines)
        == n_input_lines - sum(row.n_removed_lines for row in result)
        < n_input_lines
    )
    seen, expected = [], []
    for doc_id, text in texts.items():
        retained_lines = []
        for line in text.split("\n"):
            retained_lines += (
                []
                if line.strip()
                and any(
                    is_within_edit_distance(line, seen_line, 1) for seen_line in seen
                )
                else [line]
            )
            seen += [line] if line.strip() else []
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                text.count("\n") + 1 - len(retained_lines),
            )
        )
    assert_rows_equal(result, expected)


def test_archived_pages_match_reference_including_edge_cases(spark, tmp_path):
    rows = run_sql("SELECT page_id, url, html FROM pages")[1]
    rows += [
        (-3, None, None),
        (-2, "ftp://x y\n", ""),
        (-1, "x" * 2**20, "é\r\n\r\n" * 500_000),
        rows[0],
    ]
    make_df(spark, "page_id bigint, url string, html string", rows).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    first_id_by_payload, expected = {}, []
    for page_id, payload in sorted(
        (page_id, (html or "").encode()) for page_id, _, html in rows
    ):
        metadata = page_id, len(payload), b32encode(sha1(payload).digest()).decode()
        expected.append(
            (
                *metadata,
                "revisit" if payload in first_id_by_payload else "response",
                first_id_by_payload.get(payload),
            )
        )
        first_id_by_payload.setdefault(payload, page_id)
    assert_rows_equal(queries.archived_pages(spark, str(tmp_path)), expected)


def test_whitened_embeddings_match_reference(spark):
    rows = run_sql("SELECT vec_id, embedding FROM embeddings")[1]
    result = queries.whitened_embeddings(
        spark, get_sample_data_dir("sf0.001")
    ).collect()
    assert_rows_equal(
        [row[:3] for row in result],
        [(i, component, len(rows)) for i, _ in rows for component in (1, 2, 3, 4)],
    )
    expected, explained_variance = reference_whitening(rows, 4)
    for row in result:
        deviation, whitened = expected[row.vec_id]
        assert row.deviation == deviation and row.identity_error < 1e-9
        assert row.whitened == pytest.approx(whitened[row.component - 1])
        assert row.explained == pytest.approx(explained_variance[row.component - 1])


def test_simhash_groups_match_brute_force(spark, texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_components(texts.items())
    ]
    assert_rows_equal(
        queries.simhash_groups(spark, get_sample_data_dir("sf0.001")), expected
    )


def test_pii_is_replaced_and_other_documents_are_unchanged(spark, texts):
    pii_pattern = re.compile(
        r"(?i)[\w.]+@[\w.]+|\(\d{3}\) \d{3}-\d{4}|[0-9a-f]{40}|\d{16}|\d+\.\d+\.\d+\.\d+"
    )
    result = queries.pseudonymised_documents(
        spark, get_sample_data_dir("sf0.001")
    ).collect()
    original_pii = {
        match for text in texts.values() for match in pii_pattern.findall(text)
    }
    assert original_pii and not original_pii & {
        match for row in result for match in pii_pattern.findall(row.text)
    }
    changed = [(row.doc_id, row.text != texts[row.doc_id]) for row in result]
    assert_rows_equal(
        changed,
        [(doc_id, bool(pii_pattern.search(text))) for doc_id, text in texts.items()],
    )


@pytest.mark.parametrize(
    "job",
    [
        "hard_negative_triplets",
        "whitened_embeddings",
        "simhash_groups",
        "archived_pages",
    ],
)
def test_empty_tables_produce_no_rows(spark, tmp_path_factory, side_by_side, job):
    def check(job):
        data_dir = tmp_path_factory.mktemp(job)
        for name, schema in {
            "documents": "doc_id bigint, text string",
            "pages": "page_id bigint, url string, html string",
            "embeddings": "vec_id bigint, embedding array<float>, label int",
        }.items():
            pq.write_table(make_arrow_table(schema, []), data_dir / f"{name}.parquet")
        assert getattr(queries, job)(spark, str(data_dir)).collect() == []

    side_by_side(check)


@pytest.mark.parametrize(
    ("job", "shards"), [("benchmark_contamination", 0), ("token_shard_export", 1)]
)
def test_cli_writes_result_alongside_exported_files(
    spark, texts, tmp_path, job, shards
):
    main([job, f"--input={get_sample_data_dir('sf0.001')}", f"--output={tmp_path}"])
    assert spark.read.parquet(f"{tmp_path}/result.parquet").count() == len(texts)
    assert len(list(tmp_path.glob("*.tokens.zst"))) == shards


def test_cli_commits_each_batch_exactly_once(spark, texts, tmp_path):
    args = [
        "token_count_update",
        f"--input={get_sample_data_dir('sf0.001')}",
        f"--rollup={tmp_path}/totals",
    ]
    for run, batch_id in enumerate((7, 8, 7)):
        main([*args, f"--batch={batch_id}", f"--output={tmp_path}/{run}"])
    totals = spark.read.parquet(f"{tmp_path}/2/result.parquet").collect()
    assert sum(row.n_documents for row in totals) == 2 * len(texts)


def test_cli_rejects_empty_key_and_options_for_other_jobs(spark, tmp_path):
    (tmp_path / "key").touch()
    options = [
        f"--input={get_sample_data_dir('sf0.001')}",
        f"--output={tmp_path}",
        f"--key={tmp_path}/key",
    ]
    with pytest.raises(ValueError, match="secret key"):
        main(["pseudonymised_documents", *options])
    with pytest.raises(SystemExit):
        main(["quality_verdicts", *options])
