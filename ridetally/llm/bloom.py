"""Bloom prefiltering to avoid shuffling wide rows in joins where most rows have no match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

# Filter size in 64-bit words. Gives a false positive rate of about 4% for two million keys.
FILTER_WORDS = 1 << 18
_HASH = "_llm_hash"
_WORD = "_llm_word"
_MASK = "_llm_mask"
_BITS = "_llm_bits"


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, join_key: str, n_words: int = FILTER_WORDS
) -> DataFrame:
    """Keep the rows whose `join_key` may be in `keys_df`, without shuffling `df`.

    Only a Bloom filter of at most `n_words` rows is broadcast, regardless of the number of keys.
    False positives increase as the filter fills up, so an exact join must follow.
    """
    key_bits_df = _with_bloom_bits(keys_df.select(join_key), join_key, n_words)
    bloom_df = key_bits_df.groupBy(_WORD).agg(bit_or(_MASK).alias(_BITS))
    probed_df = _with_bloom_bits(df, join_key, n_words).join(broadcast(bloom_df), _WORD)
    might_match = col(_BITS).bitwiseAND(col(_MASK)) == col(_MASK)
    return probed_df.filter(might_match).drop(_WORD, _MASK, _BITS)


def _with_bloom_bits(df: DataFrame, join_key: str, n_words: int) -> DataFrame:
    """Add the filter word index and a mask of three hashed bit positions for each row's key."""
    mask = _bit_mask(46).bitwiseOR(_bit_mask(52)).bitwiseOR(_bit_mask(58))
    hashed_df = df.withColumn(_HASH, xxhash64(join_key))
    return hashed_df.withColumns({_WORD: pmod(_HASH, lit(n_words)), _MASK: mask}).drop(
        _HASH
    )


def _bit_mask(shift: int) -> Column:
    return expr(f"shiftleft(1L, int(shiftright({_HASH}, {shift}) & 63))")
