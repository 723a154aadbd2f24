"""Store a tokenised corpus as compressed shards that give training jobs random access to individual documents.

The output directory contains the shards (see :mod:`bookchit.llm.seekable`), ``catalog.parquet``, which maps documents
to shards, and ``manifest.parquet``, which records each shard's offset in the global token stream. The manifest is
written last: a directory without one is incomplete, and files it does not list are ignored.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, xxhash64

from bookchit.filesystem import qualify_path
from bookchit.llm import files
from bookchit.llm.batches import (
    SLICE_SIZE,
    flatten_list_array,
    to_list_array,
    map_arrow_partitions,
    lengths_to_offsets,
    iter_rows,
    iter_slices,
    iter_slices_by_size,
)
from bookchit.llm.seekable import ShardReader, ShardWriter
from bookchit.llm.tokenizing import (
    library_encoder,
    load_tokenizer,
    broadcast_tokenizer_json,
)
from bookchit.operators.joins import lookup
from bookchit.operators.ordered import RunningSum, with_running_values
from bookchit.workspace import scratch_scope


@scratch_scope()
def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    frame_tokens: int = 32_768,
) -> None:
    """Encode each text, append ``end_id``, and write the token ids to a new ``folder`` in ascending ``doc_id`` order.

    Null and empty texts produce only ``end_id``. Duplicate rows are all written; ties on ``doc_id`` are broken by a
    hash of the text, and null ids sort last. Each shuffle partition becomes one shard. Token ids use two bytes if the
    vocabulary fits, otherwise four. Smaller frames make random access cheaper but compress less well. Long texts are
    not truncated. Other columns are ignored regardless of name, and empty input produces no shards.
    """
    spark = docs.sparkSession
    folder, tokenizer_json = qualify_path(spark, folder), broadcast_tokenizer_json(
        spark, tokenizer_path
    )
    id_bytes = (
        2
        if max(end_id, *load_tokenizer(tokenizer_json.value).get_vocab().values())
        < 1 << 16
        else 4
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        filename = f"shard-{first_chunk['shard'][0].as_py():08}.tokens.zst"
        num_written = 0
        with files.created(f"{folder}/{filename}") as stream:
            writer = ShardWriter(stream, id_bytes, frame_tokens)
            for chunk in chain([first_chunk], chunks):
                ids, offsets = flatten_list_array(
                    library_encoder(tokenizer_json.value)(chunk["text"])
                )
                lengths, ordinals = np.diff(offsets) + 1, num_written + np.arange(
                    len(chunk)
                )
                writer.append(
                    chunk["doc_id"], np.insert(ids, offsets[1:], end_id), lengths
                )
                num_written += len(chunk)
                yield {
                    "doc_id": chunk["doc_id"],
                    "file": [filename] * len(chunk),
                    "ordinal": ordinals,
                    "n_tokens": lengths,
                }
            writer.finish()

    # Sort before encoding; otherwise, sampling the range partition bounds would run the tokenizer a second time.
    sort_keys = col("doc_id").asc_nulls_last(), xxhash64("text")
    sorted_docs = docs.select(col("doc_id").cast("bigint"), "text").repartitionByRange(
        *sort_keys
    )
    sorted_docs = sorted_docs.sortWithinPartitions(*sort_keys).withColumn(
        "shard", spark_partition_id()
    )
    catalog = map_arrow_partitions(
        sorted_docs,
        write_shard,
        "doc_id bigint, file string, ordinal bigint, n_tokens bigint",
    )
    catalog.write.parquet(f"{folder}/catalog.parquet")
    shards = spark.read.parquet(f"{folder}/catalog.parquet").groupBy("file")
    shards = shards.agg(
        count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
    manifest = with_running_values(
        shards, [], ["file"], {"end": RunningSum(col("n_tokens"))}
    )
    manifest.withColumn("start", col("end") - col("n_tokens")).write.parquet(
        f"{folder}/manifest.parquet"
    )


def read_token_shards(
    spark: SparkSession,
    folder: str,
    doc_ids: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read the ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` of each stored document.

    If ``doc_ids`` is given, only documents with a matching ``doc_id`` are read, once each, and only their frames are
    decompressed; null and unknown ids match nothing. If ``packed`` is true, ``ids`` is a binary column of
    little-endian uint32 values. A frame checksum mismatch fails the job.
    """
    folder = qualify_path(spark, folder)
    requests = spark.read.parquet(f"{folder}/manifest.parquet").select("file", "start")
    if doc_ids is not None:
        catalog = spark.read.parquet(f"{folder}/catalog.parquet")
        locations = lookup(
            catalog, doc_ids.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        requests = lookup(
            locations.select("file", "ordinal"), requests, "file", "inner"
        )
    requests = files.repartition_by_file(requests, "file").sortWithinPartitions(
        *requests.columns
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return map_arrow_partitions(
        requests, partial(_read_requested_documents, folder, packed), schema
    )


def _read_requested_documents(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for (filename, start), requests in groupby(
        iter_rows(batches), itemgetter("file", "start")
    ):
        with files.open_input_file(f"{folder}/{filename}") as file:
            shard = ShardReader(file)
            lengths = np.diff(shard.offsets)
            requested_ordinals = np.array(
                [row["ordinal"] for row in requests if "ordinal" in row]
                or range(len(lengths))
            )
            for row_slice in iter_slices_by_size(
                lengths[requested_ordinals], SLICE_SIZE // 4
            ):
                ordinals = requested_ordinals[row_slice]
                documents = [
                    shard.document(ordinal).astype("<i4") for ordinal in ordinals
                ]
                if packed:
                    ids = [document.tobytes() for document in documents]
                else:
                    ids = to_list_array(
                        np.concatenate(documents), lengths_to_offsets(lengths[ordinals])
                    )
                yield {
                    "doc_id": shard.doc_ids.take(ordinals),
                    "start": start + shard.offsets[ordinals],
                    "n_tokens": lengths[ordinals],
                    "ids": ids,
                }
