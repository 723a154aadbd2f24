"""A Bloom filter of issued addresses, small enough for offline use on a point-of-sale terminal.

The filter grows with the programme, so it is stored as a table of shards rather than a single object. Each address
hashes to a shard of at most 512 bytes, where its bits are set or tested. Building and querying are both distributed.
"""

from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    col,
    conv,
    explode,
    getbit,
    length,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from bookchit.functions.cases import holds

# Gives a false positive rate of about 1 in 800.
BITS_PER_ADDRESS = 14
_NUM_HASHES = 10
_MAX_SHARD_BYTES = 512


def _shard_index(addr: Column, num_shards: Column) -> Column:
    return pmod(xxhash64(addr), num_shards)


def _bit_positions(addr: Column, shard_bytes: Column) -> list[Column]:
    return [
        pmod(xxhash64(addr, lit(index)), shard_bytes * 8)
        for index in range(_NUM_HASHES)
    ]


def build_bloom_filter(vouchers: DataFrame) -> DataFrame:
    """Build the filter as one row per non-empty ``shard``, with its ``bits`` and the total number of ``shards``."""
    total_bytes = max(ceil(vouchers.count() * BITS_PER_ADDRESS / 8), 64)
    num_shards = ceil(total_bytes / _MAX_SHARD_BYTES)
    shard_bytes = ceil(total_bytes / num_shards)
    addr = col("addr")
    bit_position = explode(array(*_bit_positions(addr, lit(shard_bytes))))
    return (
        vouchers.select(
            _shard_index(addr, lit(num_shards)).alias("shard"),
            bit_position.alias("bit"),
        )
        .groupBy("shard")
        .agg(substring(bitmap_construct_agg("bit"), 1, shard_bytes).alias("bits"))
        .select("shard", lit(num_shards).cast("bigint").alias("shards"), "bits")
    )


def query_bloom_filter(addresses: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add a ``maybe_issued`` flag to distinct addresses. False positives are possible, but false negatives are not."""

    def is_bit_set(position: Column) -> Column:
        byte = conv(
            F.hex(substring("bits", shiftright(position, 3).cast("int") + 1, 1)), 16, 10
        ).cast("int")
        return getbit(byte, position % 8) == 1

    addr = col("addr")
    num_shards = bloom_filter.agg(F.max("shards")).first()[0] or 1
    might_contain = holds(
        reduce(and_, map(is_bit_set, _bit_positions(addr, length("bits"))))
    )
    return (
        addresses.withColumn("shard", _shard_index(addr, lit(num_shards)))
        .join(bloom_filter, "shard", "left")
        .select(*addresses.columns, might_contain.alias("maybe_issued"))
    )
