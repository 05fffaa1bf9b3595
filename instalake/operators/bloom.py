"""A distributed Bloom filter stored as a table, so no single machine has to build it or hold it in memory.

Each key sets a few bits in one 64-bit word (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom
filters", 2007). Words are packed into pages. A filter within the size limit is broadcast and probed without a shuffle.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    collect_list,
    floor,
    get,
    isnotnull,
    lit,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from instalake.functions.binary import single_bit_mask
from instalake.operators.joins import lookup_join

FILTER_SCHEMA = "page_no bigint, page array<bigint>, words bigint"

# The default broadcast limit fits about 160 million keys.
FILTER_BYTES_SETTING = "spark.instalake.maxFilterBroadcastBytes"
DEFAULT_FILTER_BYTES = 256 * 1024**2

# About 1% false positives at 1.6 bytes per key.
KEYS_PER_WORD = 5
BITS_PER_KEY = 6

WORDS_PER_PAGE = 256
# Large enough to make per-file overhead negligible.
WORDS_PER_FILE = 1_000_000


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a filter of the distinct non-null `key` values: one row per page, with the total word count in `words`."""
    keys_df = df.select(key).dropna()
    num_words = keys_df.distinct().count() // KEYS_PER_WORD + 1
    zero_words = df.sparkSession.range(num_words).select("id", lit(0))
    masks = keys_df.select(
        _word_index(key, num_words).alias("word_no"), _bit_mask(key).alias("bits")
    ).union(zero_words)
    words_df = (
        masks.groupBy("word_no")
        .agg(bit_or("bits").alias("bits"))
        .withColumn("page_no", _page_index())
    )
    page_groups = words_df.repartition(
        num_words // WORDS_PER_FILE + 1, "page_no"
    ).groupBy("page_no")
    page = sort_array(collect_list(struct("word_no", "bits")))["bits"]
    return page_groups.agg(
        page.alias("page"), lit(num_words).cast("bigint").alias("words")
    )


def with_membership(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`: true for every key in the filter and occasional false positives, false for null keys."""
    num_words = (bloom_filter.select("words").first() or [1])[0]
    probes = df.withColumn("word_no", _word_index(key, num_words))
    if 8 * num_words <= int(
        df.sparkSession.conf.get(FILTER_BYTES_SETTING, str(DEFAULT_FILTER_BYTES))
    ):
        pages = broadcast(bloom_filter.drop("words"))
        joined = probes.withColumn("page_no", _page_index()).join(
            pages, "page_no", "left"
        )
        bits = get("page", (col("word_no") % WORDS_PER_PAGE).cast("int"))
    else:
        exploded = bloom_filter.select(
            "page_no", posexplode("page").alias("place", "bits")
        )
        words_df = exploded.select(
            (col("page_no") * WORDS_PER_PAGE + col("place")).alias("word_no"), "bits"
        )
        joined = lookup_join(probes, words_df.hint("merge"), ["word_no"])
        bits = col("bits")
    missing_bits = _bit_mask(key).bitwiseAND(bitwise_not(bits))
    return joined.select(
        *df.columns, (isnotnull(key) & missing_bits.eqNullSafe(0)).alias(output_col)
    )


def _word_index(key: str, num_words: int) -> Column:
    return pmod(xxhash64(key), num_words)


def _page_index() -> Column:
    return floor(col("word_no") / WORDS_PER_PAGE)


def _bit_mask(key: str) -> Column:
    """Build the key's bit mask, using consecutive 6-bit slices of a single hash as bit positions."""
    key_hash = xxhash64(key, lit("bits"))
    bits = (single_bit_mask(shiftright(key_hash, 6 * i)) for i in range(BITS_PER_KEY))
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
