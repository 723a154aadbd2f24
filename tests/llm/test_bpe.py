"""Test that fragment-based BPE encoding and decoding match the tokenizers library's output on full texts."""

import json
import time
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bookchit.llm import bpe, tokenizing
from tests.llm.corpus import (
    BYTE_BPE,
    EDGE_CASE_ROWS,
    WORD_BPE,
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df

TEXT_FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    " ",
    "　",
    "the",
    "aaaaa",
    "'s",
    "İ",
    "é",
    "̣",
    "ᄀ",
    "ᅡ",
    "12",
    "</w>",
]
TEXTS = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, ".", ",", "<|endoftext|>"]) | st.text(max_size=3),
    max_size=25,
).map("".join)


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE], ids=["word ends", "bytes"])
def path(request):
    return request.param


@pytest.fixture(scope="module")
def coders(path):
    definition = Path(path).read_text("utf-8")
    encoders = bpe.fragment_encoder(definition), tokenizing.library_encoder(definition)
    return Tokenizer.from_file(path), encoders, bpe.Decoder(definition)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_encode_and_decode_match_library(coders, texts):
    tokenizer, encoders, decoder = coders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for encoder in encoders:
        assert (ids := encoder(pa.array(texts))).to_pylist() == expected
    assert decoder(ids).to_pylist() == [
        tokenizer.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]


def test_encoding_is_unaffected_by_full_cache_and_hash_collisions(coders, monkeypatch):
    tokenizer, encoders, _ = coders
    monkeypatch.setattr(
        tokenizing, "hashes_of", lambda chunks: np.zeros(len(chunks), np.uint64)
    )
    for cache_limit in (1 << 20, 1 << 20, 0, 0):
        monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", cache_limit)
        for encoder in encoders:
            assert (
                encoder(pa.array(["to be, or not to be"]))[0].as_py()
                == tokenizer.encode("to be, or not to be").ids
            )


@pytest.mark.parametrize("alphabet", ["a", "ab", "etaoinshrdlu", "-=", "é漢😀"])
def test_encodes_mixed_long_and_short_fragments(coders, alphabet):
    tokenizer, (encoder, _), _ = coders
    texts = [
        f"see {''.join(Random(size).choices(alphabet, k=size))} too"
        for size in (*range(60, 70), 333, 5000)
    ]
    assert encoder(pa.array(texts)).to_pylist() == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_long_word_encoding_time_is_comparable_to_library(coders):
    tokenizer, (encoder, _), _ = coders
    word = "".join(Random(1).choices("etaoinshrdlu", k=400_000))
    library_start = time.process_time()
    expected = tokenizer.encode(word).ids
    encoder_start = time.process_time()
    actual = encoder(pa.array([word]))
    assert (
        time.process_time() - encoder_start < 5 * (encoder_start - library_start)
        and actual[0].as_py() == expected
    )


def test_no_token_spans_a_forced_boundary(path):
    model = json.loads(Path(path).read_text("utf-8"))["model"]
    expected_joinable = np.zeros((256, 256), bool)
    for token in model["vocab"].keys() - {"<|endoftext|>"}:
        token_bytes = list(
            bpe._token_to_bytes(token.removesuffix(model["end_of_word_suffix"] or ""))
        )
        expected_joinable[token_bytes[:-1], token_bytes[1:]] = True
    assert (
        bpe.MergeTable(model).joinable == expected_joinable
    ).all() and expected_joinable.mean() < 0.1


def test_encodes_and_decodes_edge_case_rows_in_spark(spark, path):
    tokenizer = Tokenizer.from_file(path)
    rows = [*EDGE_CASE_ROWS, (1, "a" * 20_001), (2, "hahaha" * 3000)]
    docs = with_clashing_columns(documents(spark, rows, 1), "ids", "decoded")
    ids = [tokenizer.encode(text or "").ids for _, text in rows]
    expected = [
        (row[0], token_ids, tokenizer.decode(token_ids, False))
        for row, token_ids in zip(rows, ids, strict=True)
    ]
    for decoded_df in (
        bpe.decode(bpe.encode(docs, path), path),
        bpe.encode_and_decode(docs, path),
    ):
        result = decoded_df.collect()
        assert_rows_equal(
            [(row.doc_id, row.ids, row.decoded) for row in result], expected
        )
        assert_clashing_columns_preserved(result)
    assert path != BYTE_BPE or all(row.decoded == (row.text or "") for row in result)
    assert bpe.encode_and_decode(documents(spark, []), path).isEmpty()


def test_decode_skips_null_and_unknown_ids(spark):
    encoded_df = make_df(
        spark,
        "ids array<int>",
        [(None,), ([],), ([64, None, 999_999, -1, 65],), ([127],)],
    )
    assert_rows_equal(
        bpe.decode(encoded_df.coalesce(1), BYTE_BPE).select("decoded"),
        [("",), ("",), ("ab",), ("�",)],
    )


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    config = json.loads(Path(BYTE_BPE).read_text("utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(documents(spark, []), str(tmp_path / "random.json"))
