"""A Bloom filter for pre-filtering a large table before a highly selective join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.settings import MAX_BROADCAST_BYTES

_KEYS_PER_WORD, _BITS_PER_KEY = 6, 4
_BROADCAST_BYTES_PER_WORD = 40


def apply_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys are in `build_df`, plus some false positives, without shuffling `df`.

    `build_df` should be materialized. Its keys are broadcast as a Bloom filter, stored as a table
    of 64-bit words. The filter size is capped at the broadcast limit, beyond which the false
    positive rate increases.
    """
    max_words = MAX_BROADCAST_BYTES.of(df.sparkSession) // _BROADCAST_BYTES_PER_WORD
    num_words = max(1, min(build_df.count() // _KEYS_PER_WORD, max_words))
    key_hash = F.xxhash64(*keys).alias("_hash")
    word_index_sql = (
        f"shiftrightunsigned(_hash, {6 * _BITS_PER_KEY}) % {num_words} AS _word"
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {6 * bit}) & 63))"
        for bit in range(_BITS_PER_KEY)
    )
    cast_keys = build_df.select(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    bloom_filter = (
        cast_keys.toDF(*keys)
        .select(key_hash)
        .selectExpr(word_index_sql, f"{bitmask_sql} AS _bits")
    )
    bloom_filter = (
        bloom_filter.groupBy("_word")
        .agg(F.bit_or("_bits"))
        .toDF("_marked_word", "_marks")
    )
    probes = df.select("*", key_hash).selectExpr(
        "*", word_index_sql, f"{bitmask_sql} AS _bits"
    )
    # Use a semi join: Spark would push a caller's downstream semi join below an inner join.
    might_contain = F.expr("_word = _marked_word AND (_bits & _marks) = _bits")
    return probes.join(
        bloom_filter.hint("broadcast"), might_contain, "left_semi"
    ).select(*df.columns)
