"""Duplicate-key detection and Bloom filtering, so that only the few rows that need a shuffle by key get one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    broadcast,
    col,
    count,
    explode_outer,
    expr,
    getbit,
    lit,
    sequence,
    shiftright,
    zeroifnull,
)

# Maximum size of the Bloom filter in 64-bit words, stored one per row.
FILTER_WORDS = 1 << 20


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of `key`, including null, that occur more than once. Only that column is shuffled."""
    return df.groupBy(key).agg(count("*").alias("_rows")).where("_rows > 1").select(key)


def build_id_bitmaps(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per `_block` of 64 consecutive values of an integer key; null gets its own block.

    Each row has the row count (`_rows`), bitmaps of the ids that occur (`_seen`) and that occur an odd
    number of times (`_odd`), and `extra_aggs`. Sequential ids are reduced 64-fold before the shuffle;
    sparse ids take one row each.
    """
    bit = expr(f"shiftleft(1L, int(`{key}` & 63))")
    blocks = df.groupBy(shiftright(col(f"`{key}`"), 6).alias("_block"))
    return blocks.agg(
        count("*").alias("_rows"),
        bit_or(bit).alias("_seen"),
        bit_xor(bit).alias("_odd"),
        *extra_aggs,
    )


def find_candidate_duplicate_ids(df: DataFrame, key: str) -> DataFrame:
    """Return a superset of `repeated_keys` for an integer key, using id bitmaps.

    If an id occurs more than twice, all other ids present in its block are returned too.
    """
    extra_rows = "_rows - bit_count(_seen)"
    even_bitmap = "_seen ^ _odd"
    # If the ids with an even count account for all of a block's extra rows, it has no other duplicates.
    candidate_bitmap = expr(
        f"IF({extra_rows} = bit_count({even_bitmap}), {even_bitmap}, _seen)"
    )
    blocks = build_id_bitmaps(df, key).where("_rows > coalesce(bit_count(_seen), 1)")
    offsets = F.filter(
        sequence(lit(0), lit(63)), lambda offset: getbit(candidate_bitmap, offset) == 1
    )
    candidates = blocks.select("_block", explode_outer(offsets).alias("_place"))
    return candidates.select(
        expr("shiftleft(_block, 6) + _place").cast(df.schema[key].dataType).alias(key)
    )


def split_by_candidate_keys(
    df: DataFrame, candidate_keys: DataFrame, key: str, num_words: int = FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key` may be in `candidate_keys` and rows whose key is not.

    The key must have the same type on both sides, and matching is null-safe. The broadcast Bloom filter
    has a bounded size, so more candidate keys mean more false positives in the first result.
    """
    word_index, mask = _place(key, num_words)
    bloom_filter = candidate_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = zeroifnull("_bits").bitwiseAND(mask) == mask
    return joined.where(might_match).drop("_word", "_bits"), joined.where(
        ~might_match
    ).drop("_word", "_bits")


def _place(key: str, num_words: int) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and its three-bit mask within that word."""
    hash_sql = f"xxhash64(`{key}`)"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    return expr(f"pmod({hash_sql}, {num_words})"), expr(mask_sql)
