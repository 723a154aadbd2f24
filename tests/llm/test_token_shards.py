"""Shards store the exact tokenized corpus in order, and readers decompress only the frames they need."""

import io
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from bookchit.llm.seekable import CorruptShardError, ShardReader, ShardWriter
from bookchit.llm.token_shards import read_token_shards, write_token_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD_BPE,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df


def make_ten_document_shard():
    stream = io.BytesIO()
    writer = ShardWriter(stream, id_bytes=4, frame_tokens=64)
    writer.append(pa.array(range(10)), np.arange(70_000, 71_000), np.full(10, 100))
    writer.finish()
    return bytearray(stream.getvalue())


def test_standard_zstd_decompressor_returns_raw_token_ids():
    reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(make_ten_document_shard()), read_across_frames=True
    )
    assert np.frombuffer(reader.read(), "<u4").tolist() == list(range(70_000, 71_000))


def test_corruption_is_detected_only_in_accessed_frames():
    data = make_ten_document_shard()
    data[30] ^= 1
    shard = ShardReader(pa.BufferReader(data))
    assert shard.document(1).tolist() == list(range(70_100, 70_200))
    with pytest.raises(CorruptShardError):
        shard.document(0)
    for truncated in (data[:-1], data[1:], b""):
        with pytest.raises(CorruptShardError):
            ShardReader(pa.BufferReader(truncated))


def test_rejects_out_of_range_token_id():
    with pytest.raises(ValueError, match="2 unsigned bytes"):
        ShardWriter(io.BytesIO(), 2, 64).append(
            pa.array([1]), np.array([65_536]), np.array([1])
        )


def test_round_trip_preserves_order_and_supports_document_lookup(
    cluster_like, tmp_path
):
    rows = [(n * 7 % 100, generate_text(n, n)) for n in range(100)] + EDGE_CASE_ROWS
    shard_dir = str(tmp_path / "all shards")
    docs_df = with_clashing_columns(documents(cluster_like, rows), "shard")
    tokenizer = Tokenizer.from_file(WORD_BPE)
    write_token_shards(docs_df, shard_dir, WORD_BPE, end_id=1, frame_tokens=100)
    stored_rows = sorted(
        read_token_shards(cluster_like, shard_dir).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 1]) for doc_id, text in rows
    ]
    assert_rows_equal([(row.doc_id, row.ids) for row in stored_rows], expected)
    assert [row.doc_id for row in stored_rows] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(len(row.ids) for row in stored_rows)
    )
    assert len(list((tmp_path / "all shards").glob("*.zst"))) > 1

    doc_ids_df = make_df(
        cluster_like, "doc_id bigint", [(3,), (3,), (9008,), (None,), (12_345,)]
    )
    assert_rows_equal(
        [
            (*row[:3], bytes(row.ids))
            for row in read_token_shards(
                cluster_like, shard_dir, doc_ids_df, packed=True
            ).collect()
        ],
        [
            (*row[:3], np.array(row.ids, "<u4").tobytes())
            for row in stored_rows
            if row.doc_id in (3, 9008)
        ],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(docs_df, shard_dir, WORD_BPE, end_id=1)


def test_empty_corpus_round_trip(spark, tmp_path):
    write_token_shards(documents(spark, []), str(tmp_path), WORD_BPE, end_id=1)
    assert read_token_shards(spark, str(tmp_path)).isEmpty()
