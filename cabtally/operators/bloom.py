"""A blocked Bloom filter stored as a DataFrame, so it can scale beyond a single machine.

All bits for a key are in one 64-bit word. Building is therefore a ``bit_or`` aggregation and probing
is a single lookup join, which avoids shuffling all rows of a hot key to one partition.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, lit, pmod

from cabtally.functions.numbers import fingerprint
from cabtally.operators.joins import join_lookup

# Four keys per word with six bits each give a false positive rate of about 0.4%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 6


def build_filter(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build a Bloom filter on ``key`` as rows of ``word``, ``bits`` and a constant ``word_count``."""
    word_count = max(1, math.ceil(df.count() / KEYS_PER_WORD))
    words = (
        _with_word_and_mask(df, key, word_count)
        .groupBy("word")
        .agg(bit_or("_mask").alias("bits"))
    )
    return words.withColumn("word_count", lit(word_count).cast("long"))


def probe_filter(
    df: DataFrame, bloom: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is false only if the key is definitely not in the filter."""
    first_row = bloom.first()
    if first_row is None:
        return df.withColumn(flag_col, lit(False))
    return (
        join_lookup(
            _with_word_and_mask(df, key, first_row.word_count),
            bloom.select("word", "bits"),
            ["word"],
        )
        .withColumn(flag_col, expr("(bits & _mask) <=> _mask"))
        .drop("word", "bits", "_mask")
    )


def _with_word_and_mask(
    df: DataFrame, key: Sequence[str], word_count: int
) -> DataFrame:
    """Add the key's ``word`` index and ``_mask``, using six hash bits for each bit position."""
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(_mask, {6 * i}) & 63))"
        for i in range(BITS_PER_KEY)
    )
    hash_cols = {
        "word": pmod(fingerprint(*key), lit(word_count)),
        "_mask": fingerprint(*key, seed=1),
    }
    return df.withColumns(hash_cols).withColumn("_mask", expr(" | ".join(bit_exprs)))
