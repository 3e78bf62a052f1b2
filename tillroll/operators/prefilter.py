"""Join prefilters that drop rows with no possible match before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import can_broadcast

# Fixed size of the Bloom filter in `might_contain_key`, in 64-bit words.
_BLOOM_FILTER_WORDS = 1 << 12

# The filter in `split_by_keys` grows with its keys, each setting a few bits of one word. False positive rate: about 1%.
_KEYS_PER_WORD = 5
_BITS_PER_KEY = 4
_MOST_WORDS = 1 << 20


def might_contain_key(key: str, keys_df: DataFrame) -> Column:
    """Return a Bloom filter predicate that is true for every key in `keys_df`. False positives grow with that table."""
    word_index = F.pmod(F.xxhash64(key), F.lit(_BLOOM_FILTER_WORDS)).cast("int")
    bit_index = F.pmod(F.hash(key), F.lit(64))
    word_bits = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    )
    words = dict(keys_df.groupBy(word_index).agg(word_bits).collect())
    # Build the constant array from a single string literal to avoid one JVM call per element.
    serialized_words = F.lit(
        ",".join(str(words.get(i, 0)) for i in range(_BLOOM_FILTER_WORDS))
    )
    return (
        F.getbit(
            F.split(serialized_words, ",").cast("array<bigint>")[word_index], bit_index
        )
        == 1
    )


def split_by_keys(
    df: DataFrame, key: str, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches and definite non-matches for a materialized `keys_df`.

    A Bloom filter is used if the keys are too large to broadcast, so an exact join must follow. The filter stops
    growing at five million keys. Beyond that the false positive rate rises, but there are no false negatives.
    """
    keys_df = keys_df.select(key)
    if keys_df.dtypes != df.select(key).dtypes:
        raise TypeError(
            f"The key {key} must have the same type on both sides, or it would hash differently."
        )
    if can_broadcast(keys_df):
        return tuple(df.join(keys_df, key, how) for how in ("left_semi", "left_anti"))

    num_words = min(keys_df.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
    word_index = F.pmod(F.xxhash64(key), F.lit(num_words))
    mask = F.lit(0)
    for seed in range(_BITS_PER_KEY):
        bit_index = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(64)).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_marks")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col("_marks").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        probed.where(condition).drop("_word", "_marks")
        for condition in (might_match, ~might_match)
    )


def prefilter_by_keys(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Return the possible matches from `split_by_keys`, which include every row an inner join with `keys_df` needs."""
    return split_by_keys(df, key, keys_df)[0]
