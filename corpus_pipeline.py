"""Corpus preprocessing: quality filtering, line deduplication, near-duplicate removal, decontamination and BPE.

Each stage takes the session, the previous stage's output and the data directory, which contains ``labels`` and
``benchmark``. All stages except the last preserve the columns of ``documents``.

Every stage handles texts of any length without truncation, passes other columns through regardless of their names
or values, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from bookchit.llm import bpe
from bookchit.llm.decontamination import remove_contamination
from bookchit.llm.jaccard import drop_near_duplicates
from bookchit.llm.line_dedup import drop_repeated_lines
from bookchit.llm.quality import keep_good_documents, fit_quality_rules
from bookchit.llm.queries import TOKENIZER, read_corpus_table
from bookchit.llm.tokenizing import resolve_tokenizer_path
from bookchit.workspace import materialize, new_folder_path, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the base checks or a rule learned from the labels.

    Null and empty texts are dropped. Duplicate rows and null ids get no special handling.
    """
    return keep_good_documents(
        docs, fit_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents left with no words as a result.

    Null and empty texts are kept. Duplicate rows count as one document and get the same result. Null ids sort last.
    """
    return _recompute_n_chars(drop_repeated_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by a Jaccard similarity of at least 0.8 on five-word shingles.

    Documents are linked if either their current texts or their original texts, before line deduplication, are similar.
    Null and empty texts are kept. Duplicate rows are reduced to one, and null ids sort last.
    """
    return drop_near_duplicates(
        docs, originals=read_corpus_table(spark, sf_dir, "documents")
    )


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages, and drop documents in which more than half of the words are contaminated.

    Documents at exactly half are kept, as are null and empty texts, null ids and duplicate rows.
    """
    return _recompute_n_chars(
        remove_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``, the token count and the SHA-256 of the decoded text.

    Null and empty texts have no token ids. Each input row yields one output row. Existing ``ids``, ``n_tokens`` and
    ``decoded_sha256`` columns are overwritten, and ``decoded`` is dropped.
    """
    summary_columns = {
        "n_tokens": size("ids").cast("bigint"),
        "decoded_sha256": sha2("decoded", 256),
    }
    return (
        bpe.encode_and_decode(docs, resolve_tokenizer_path(TOKENIZER))
        .withColumns(summary_columns)
        .drop("text", "decoded")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet. Only the final output is retained."""
    output = output or new_folder_path(spark, "training-corpus")
    with scratch_scope():
        docs = read_corpus_table(spark, sf_dir, "documents")
        for name, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir), name)
        STAGES[-1][1](spark, docs, sf_dir).write.parquet(output)
    return spark.read.parquet(output)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )
