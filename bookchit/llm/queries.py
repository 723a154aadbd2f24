"""Jobs that run each operator on the tables in a data directory, using production parameters."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    substring_index,
)

from bookchit.llm import bpe
from bookchit.llm.decontamination import find_contamination
from bookchit.llm.hard_negatives import mine_hard_negatives
from bookchit.llm.jaccard import jaccard_components
from bookchit.llm.line_dedup import deduplicate_lines
from bookchit.llm.lm_scoring import fit_language_model, score_documents
from bookchit.llm.page_archives import extract_page_id, write_pages_as_arc
from bookchit.llm.pii import derive_corpus_key, pseudonymise
from bookchit.llm.quality import evaluate_quality, fit_quality_rules
from bookchit.llm.simhash import simhash_components
from bookchit.llm.token_counts import TokenRollup, count_tokens, insert_deltas
from bookchit.llm.token_shards import read_token_shards, write_token_shards
from bookchit.llm.tokenizing import resolve_tokenizer_path
from bookchit.llm.web_archives import convert_arc_to_warc, read_warc, resolve_revisits
from bookchit.llm.whitening import fit_whitening, whiten
from bookchit.sources.tables import table_path
from bookchit.workspace import new_folder_path

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
ANCHOR_SPACING = 100
WHITENED_COMPONENTS = 4


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, such as ``documents``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(table_path(data_dir, name))


def load_reference_sql(name: str) -> str:
    """Load the DuckDB reference query for a job's exact columns from ``sql/``. Tests compare the job against it."""
    return files(__package__).joinpath(f"sql/{name}.sql").read_text("utf-8")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity of at least 0.85 over four-word shingles."""
    return jaccard_components(_texts(spark, data_dir), shingle_words=4, threshold=0.85)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit rejection rules on the labelled documents and apply them to every document."""
    docs = _texts(spark, data_dir)
    evaluated = evaluate_quality(
        docs, fit_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are within edit distance 1 of an earlier line in the corpus."""
    cleaned = deduplicate_lines(_texts(spark, data_dir))
    return cleaned.select(
        "doc_id", "text", size("removed_lines").cast("bigint").alias("n_removed_lines")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as ARC, convert to WARC, and return page metadata read from the WARC files alone."""
    output = output or new_folder_path(spark, "page-archives")
    page_id = extract_page_id()
    crawl = write_pages_as_arc(
        read_corpus_table(spark, data_dir, "pages"), f"{output}/arc"
    )
    catalog = convert_arc_to_warc(
        crawl, f"{output}/warc", min_revisit_bytes=0, precedence=page_id
    )
    records = (
        read_warc(catalog)
        .filter("record_type != 'warcinfo'")
        .withColumn("page_id", page_id)
    )
    return resolve_revisits(
        records.drop("path", "url", "date", "http_head"), "page_id"
    ).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def token_count_update(
    spark: SparkSession, data_dir: str, rollup: str | None = None, batch: int = 0
) -> DataFrame:
    """Add the documents' token counts to the ``rollup`` directory and return the totals. Idempotent per ``batch``."""
    token_rollup = TokenRollup(spark, rollup or new_folder_path(spark, "token-rollup"))
    token_rollup.commit(
        insert_deltas(
            count_tokens(
                read_corpus_table(spark, data_dir, "documents"),
                resolve_tokenizer_path(TOKENIZER),
            )
        ),
        batch,
    )
    return token_rollup.totals()


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests for comparing tokenisations."""
    return bpe.encode_and_decode(
        _texts(spark, data_dir), resolve_tokenizer_path(TOKENIZER)
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_shard_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the tokenised corpus as seekable shards, read them back, and return each document's offset and checksum."""
    output = output or new_folder_path(spark, "token-shards")
    write_token_shards(
        _texts(spark, data_dir),
        output,
        resolve_tokenizer_path(TOKENIZER),
        END_OF_DOCUMENT_ID,
    )
    stored = read_token_shards(spark, output, packed=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the language model on a 6/7 training split and score all documents. Null ids are excluded from training."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    docs = _texts(spark, data_dir).withColumn("held_out", held_out)
    model = fit_language_model(docs.filter("NOT held_out"))
    scored = score_documents(docs, model).withColumn(
        "train_tokens", lit(model.n_tokens).cast("bigint")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def pseudonymised_documents(
    spark: SparkSession, data_dir: str, key: bytes | None = None
) -> DataFrame:
    """Replace PII in every document with surrogates. Pass a ``key`` to keep surrogates stable across runs."""
    docs = _texts(spark, data_dir)
    return pseudonymise(docs, derive_corpus_key(docs) if key is None else key)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram or by a full match of a shorter benchmark item."""
    contamination = find_contamination(
        _texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def hard_negative_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine training triplets for every hundredth embedding: five positives, each with ten lower-scoring negatives."""
    return build_triplets(read_corpus_table(spark, data_dir, "embeddings"))


def build_triplets(embeddings: DataFrame) -> DataFrame:
    """Build the triplets described in :func:`hard_negative_triplets` from any DataFrame of labelled embeddings."""
    return mine_hard_negatives(embeddings, col("vec_id") % ANCHOR_SPACING == 0)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's first four whitened coordinates, one per row, along with the fit statistics."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    model = fit_whitening(embeddings, WHITENED_COMPONENTS)
    coordinates = whiten(embeddings, model).select(
        "vec_id", "deviation", posexplode("whitened").alias("axis", "value")
    )
    return coordinates.select(
        "vec_id",
        (col("axis") + 1).alias("component"),
        lit(model.n).cast("bigint").alias("n"),
        col("deviation").try_cast("bigint").alias("deviation"),
        col("value").alias("whitened"),
        lit(model.explained.tolist())
        .cast("array<double>")[col("axis")]
        .alias("explained"),
        lit(model.identity_error).alias("identity_error"),
        col("deviation").cast("string").alias("deviation_digits"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose SimHash fingerprints are within Hamming distance 3."""
    groups = simhash_components(_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
