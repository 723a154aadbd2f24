"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Each delta carries the counts to add or subtract, so the cost of a batch depends on its size: neither the corpus nor
earlier batches are rescanned. A null source or language is a valid grouping key, and duplicate rows are all counted.
"""

import hashlib
import uuid
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, octet_length

from bookchit.filesystem import resolve_hadoop_path, list_directory
from bookchit.functions.numbers import zero_if_null
from bookchit.llm.batches import apply_arrow_udf
from bookchit.llm.columns import text_or_empty
from bookchit.llm.tokenizing import library_encoder, broadcast_tokenizer_json
from bookchit.operators.rows import union_by_name

KEY_COLUMNS = ("source", "lang", "tokenizer")
MEASURE_COLUMNS = ("n_documents", "n_tokens", "n_bytes")
_DELTA_COLUMNS = tuple(f"{measure}_change" for measure in MEASURE_COLUMNS)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens`` and ``n_bytes`` for each full text (0 if null), and ``tokenizer`` (its name and digest).

    Duplicate rows are all counted, and empty input returns no rows. Existing columns with these names are replaced;
    all others are preserved.
    """
    tokenizer_json = broadcast_tokenizer_json(docs.sparkSession, tokenizer_path)
    version = f"{Path(tokenizer_path).stem}@{hashlib.sha256(tokenizer_json.value.encode()).hexdigest()[:12]}"
    n_tokens = apply_arrow_udf(
        docs.sparkSession,
        lambda texts: pc.list_value_length(
            library_encoder(tokenizer_json.value)(texts)
        ),
        col("text"),
        "bigint",
    )
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    return docs.withColumns(
        {"tokenizer": lit(version), "n_tokens": n_tokens, "n_bytes": n_bytes}
    )


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for inserted documents, given their :func:`count_tokens` output."""
    return _signed_deltas(counts, 1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for deleted documents, given their previously committed counts."""
    return _signed_deltas(counts, -1)


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas for documents whose text, source, language or tokenizer changed, given old and new counts."""
    return union_by_name(delete_deltas(before), insert_deltas(after))


def _signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    counts = counts.withColumn("n_documents", lit(1))
    return counts.select(
        *KEY_COLUMNS,
        *(
            (sign * zero_if_null(measure)).cast("bigint").alias(measure)
            for measure in MEASURE_COLUMNS
        ),
    )


class _Commit(NamedTuple):
    version: int
    attempt: str
    batch_id: int


@dataclass(frozen=True)
class TokenRollup:
    """Versioned token totals stored in a directory. Supports one writer at a time.

    Each batch writes its deltas and the new totals to its own directory, then commits atomically by creating an empty
    marker file that references it. A writer that fails before then has no effect, and readers never see a partial
    batch. A stale writer that detects a newer commit retries from the latest totals. If two writers commit
    simultaneously, all subsequent calls raise ``RuntimeError`` rather than lose a batch.
    """

    spark: SparkSession
    folder: str

    def commit(self, deltas: DataFrame, batch_id: int) -> bool:
        """Apply a batch idempotently and return whether it was newly committed. Compatible with ``foreachBatch``.

        Raises ``ValueError`` without committing if a total would become negative or ``batch_id`` was already committed
        with different deltas. Empty batches are committed too.
        """
        commits = self._commits()
        deltas = deltas.select(*KEY_COLUMNS, *MEASURE_COLUMNS).toDF(
            *KEY_COLUMNS, *_DELTA_COLUMNS
        )
        if existing := next(
            (commit for commit in commits if commit.batch_id == batch_id), None
        ):
            negated = self._stored(existing.attempt).select(
                *KEY_COLUMNS, *((-col(name)).alias(name) for name in _DELTA_COLUMNS)
            )
            if not _sum_by_key(
                union_by_name(deltas, negated), _DELTA_COLUMNS
            ).isEmpty():
                raise ValueError(f"batch {batch_id} was committed with other changes")
            return False
        attempt_id = uuid.uuid4().hex
        increments = deltas.withColumns(
            dict(zip(MEASURE_COLUMNS, map(col, _DELTA_COLUMNS), strict=True))
        )
        _sum_by_key(
            union_by_name(increments, self._totals(commits)),
            MEASURE_COLUMNS + _DELTA_COLUMNS,
        ).write.parquet(self._path(attempt_id))
        has_negative_totals = (
            not self._stored(attempt_id).filter(least(*MEASURE_COLUMNS) < 0).isEmpty()
        )
        if self._commits() != commits:
            return self.commit(deltas.toDF(*KEY_COLUMNS, *MEASURE_COLUMNS), batch_id)
        if has_negative_totals:
            raise ValueError(f"batch {batch_id} takes away more than was booked")
        file_system, marker = resolve_hadoop_path(
            self.spark,
            f"{self.folder}/commits/{len(commits)}_{attempt_id}_{batch_id:d}",
        )
        file_system.create(marker, False).close()
        return True

    def totals(self, after_batch: int | None = None) -> DataFrame:
        """Return one row per source, language and tokenizer with documents, as of ``after_batch`` (default: latest)."""
        commits = self._commits()
        if after_batch is not None:
            commits = commits[
                : [commit.batch_id for commit in commits].index(after_batch) + 1
            ]
        return self._totals(commits)

    def _totals(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            columns = [
                *(f"{key} string" for key in KEY_COLUMNS),
                *(f"{measure} bigint" for measure in MEASURE_COLUMNS),
            ]
            return self.spark.createDataFrame([], ", ".join(columns))
        return (
            self._stored(commits[-1].attempt)
            .select(*KEY_COLUMNS, *MEASURE_COLUMNS)
            .filter(greatest(*MEASURE_COLUMNS) > 0)
        )

    def _commits(self) -> list[_Commit]:
        names = list_directory(self.spark, f"{self.folder}/commits")
        parts = (name.split("_") for name in names if not name.startswith("."))
        commits = sorted(
            _Commit(int(version), attempt_id, int(batch_id))
            for version, attempt_id, batch_id in parts
        )
        if [commit.version for commit in commits] != list(range(len(commits))):
            raise RuntimeError(
                f"{self.folder} is damaged: a version is missing, or was committed twice"
            )
        return commits

    def _path(self, attempt_id: str) -> str:
        return f"{self.folder}/versions/{attempt_id}"

    def _stored(self, attempt_id: str) -> DataFrame:
        return self.spark.read.parquet(self._path(attempt_id))


def _sum_by_key(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Sum ``columns`` by key, dropping keys whose sums are all 0."""
    sums = df.groupBy(*KEY_COLUMNS).agg(
        *(zero_if_null(F.sum(column)).alias(column) for column in columns)
    )
    return sums.filter(greatest(*map(F.abs, columns)) > 0)
