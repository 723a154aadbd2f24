"""Test that incremental totals match a full recount after any sequence of changes and replays."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from bookchit.llm.token_counts import (
    TokenRollup,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from tests.llm.corpus import BYTE_BPE, EDGE_CASE_ROWS, WORD_BPE, with_clashing_columns
from tests.support import assert_rows_equal, make_df

DOCUMENT_SCHEMA = "source string, lang string, text string"
COUNTS_SCHEMA = (
    "source string, lang string, tokenizer string, n_tokens bigint, n_bytes bigint"
)


def reference_token_counts(rows, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    totals = defaultdict(int)
    for source, lang, text in rows:
        totals[source, lang] += np.array(
            [1, len(tokenizer.encode(text or "").ids), len((text or "").encode())]
        )
    return [(*key, *sums.tolist()) for key, sums in totals.items()]


def test_totals_reflect_inserts_deletes_and_tokenizer_change(spark, tmp_path):
    def make_counts_df(rows, tokenizer_path):
        return count_tokens(
            with_clashing_columns(
                make_df(spark, DOCUMENT_SCHEMA, rows), "n_tokens", "n_documents"
            ),
            tokenizer_path,
        )

    rows = [
        (["web", None][n % 2], ["en", "fr", None][n % 3], text)
        for n, (_, text) in enumerate(EDGE_CASE_ROWS)
    ]
    deleted_rows = [("books", "de", "Ein Buch"), rows[6]]
    rollup = TokenRollup(spark, str(tmp_path))
    assert rollup.totals().isEmpty()
    assert rollup.commit(
        insert_deltas(make_counts_df(rows + deleted_rows, WORD_BPE)), 10
    )
    assert rollup.commit(delete_deltas(make_counts_df(deleted_rows, WORD_BPE)), 7)
    assert rollup.commit(
        update_deltas(make_counts_df(rows, WORD_BPE), make_counts_df(rows, BYTE_BPE)),
        11,
    )
    assert not rollup.commit(delete_deltas(make_counts_df(deleted_rows, WORD_BPE)), 7)
    assert_rows_equal(
        rollup.totals().drop("tokenizer"), reference_token_counts(rows, BYTE_BPE)
    )
    assert_rows_equal(
        rollup.totals(after_batch=7).drop("tokenizer"),
        reference_token_counts(rows, WORD_BPE),
    )
    assert rollup.totals().first().tokenizer.startswith("byte_bpe_50k@")


def test_rejected_and_uncommitted_batches_leave_totals_unchanged(spark, tmp_path):
    smaller_df, larger_df = (
        make_df(spark, COUNTS_SCHEMA, [("web", "en", "v1", n_tokens, None)])
        for n_tokens in (5, 6)
    )
    rollup = TokenRollup(spark, str(tmp_path))
    rollup.commit(insert_deltas(smaller_df), 0)
    with pytest.raises(ValueError, match="other changes"):
        rollup.commit(insert_deltas(larger_df), 0)
    with pytest.raises(ValueError, match="more than was booked"):
        rollup.commit(delete_deltas(larger_df), 1)
    rollup.commit(insert_deltas(larger_df), 1)
    # Simulate a writer crash just before the commit.
    next((tmp_path / "commits").glob("1_*")).unlink()
    assert_rows_equal(rollup.totals(), [("web", "en", "v1", 1, 5, 0)])
    assert rollup.commit(insert_deltas(larger_df), 1) and rollup.commit(
        insert_deltas(make_df(spark, COUNTS_SCHEMA, [])), 2
    )
    assert_rows_equal(rollup.totals(), [("web", "en", "v1", 2, 11, 0)])


@pytest.mark.parametrize(
    ("rival_batch", "documents"),
    [(1, 2), (0, 1)],
    ids=["another batch", "the same batch"],
)
def test_concurrent_commits_do_not_lose_or_double_count_deltas(
    spark, tmp_path, rival_batch, documents
):
    deltas = insert_deltas(make_df(spark, COUNTS_SCHEMA, [("web", "en", "v1", 5, 20)]))
    concurrent_writer = TokenRollup(spark, str(tmp_path))

    class ConflictingRollup(TokenRollup):
        def _stored(self, attempt):
            concurrent_writer.commit(deltas, rival_batch)
            return super()._stored(attempt)

    assert ConflictingRollup(spark, str(tmp_path)).commit(deltas, 0) == (
        rival_batch != 0
    )
    assert_rows_equal(
        concurrent_writer.totals(),
        [("web", "en", "v1", documents, 5 * documents, 20 * documents)],
    )
    # Simulate a second writer committing at the same instant.
    (tmp_path / "commits" / "0_other_9").touch()
    with pytest.raises(RuntimeError, match="committed twice"):
        concurrent_writer.totals()
