"""A blocked Bloom filter, stored as a table of 64-bit words, to prune rows before a shuffle join.

Each key sets a few bits in a single word, so a membership test is one broadcast lookup in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answermill.functions.text import quote_identifier, unused_prefix

# These settings give a false positive rate of about 0.5%.
KEYS_PER_WORD = 4
NUM_HASH_FUNCTIONS = 5

# Caps the broadcast size. Exceeding the filter's capacity only raises the false positive rate.
MAX_WORDS = 2**21


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches against about `n_keys` keys.

    The columns of `keys_df` must also be in `df`, with the same types. Matching is null-safe. Every
    row appears in exactly one of the results, and `df` is not shuffled.
    """
    key_sql = ", ".join(map(quote_identifier, keys_df.columns))
    word_index = F.expr(
        f"pmod(xxhash64({key_sql}), {min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)})"
    )
    bit_exprs = (
        f"shiftleft(1L, int(xxhash64({key_sql}, {n}) & 63))"
        for n in range(NUM_HASH_FUNCTIONS)
    )
    mask = F.expr(" | ".join(bit_exprs))
    index_col, word_col = (unused_prefix(df) + name for name in ("place", "word"))
    bloom_df = F.broadcast(
        keys_df.groupBy(word_index.alias(index_col)).agg(F.bit_or(mask).alias(word_col))
    )
    might_contain = (F.col(index_col) == word_index) & (
        F.col(word_col).bitwiseAND(mask) == mask
    )
    return df.join(bloom_df, might_contain, "semi"), df.join(
        bloom_df, might_contain, "anti"
    )
