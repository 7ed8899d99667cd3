"""Setting aside, without a shuffle, the rows that a join or a grouping would not touch.

The wanted keys are hashed into a bitmap of fixed size, which every executor receives. A row whose
bit is clear has none of those keys. The more keys there are, the more other rows pass along with
the wanted ones, which costs time and changes no result.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The bitmap has this many words of 64 bits. Only those with a bit set are stored.
BITMAP_WORDS = 2**19


class HashSplit(NamedTuple):
    """The two parts into which :func:`sift` divides a table."""

    possible: DataFrame
    """Every row that has a wanted key, and some that do not."""
    others: DataFrame
    """The remaining rows."""


def split_by_key_hash(
    table: DataFrame, key_hash: Column, wanted: DataFrame
) -> HashSplit:
    """Divide the rows by whether their 64-bit ``key_hash`` may be among the ``wanted`` hashes."""

    def word(hashed: Column) -> Column:
        return F.shiftright(hashed, 6).bitwiseAND(BITMAP_WORDS - 1)

    def bit(hashed: Column) -> Column:
        return F.call_function(
            "shiftleft", F.expr("1L"), hashed.bitwiseAND(63).cast("int")
        )

    # Neither column can be null, so no filter is inferred and both joins share one broadcast.
    bitmap = F.broadcast(
        wanted.toDF("hashed")
        .groupBy(word(F.col("hashed")).alias("_word"))
        .agg(F.coalesce(F.bit_or(bit(F.col("hashed"))), F.lit(0)).alias("_bits"))
    )
    is_set = (word(key_hash) == F.col("_word")) & (
        bit(key_hash).bitwiseAND(F.col("_bits")) != 0
    )
    return HashSplit(
        table.join(bitmap, is_set, "left_semi"), table.join(bitmap, is_set, "left_anti")
    )


def split_duplicate_candidates(table: DataFrame, keys: Sequence[str]) -> HashSplit:
    """Divide the rows by whether another may have the same ``keys``. Only hashes are shuffled."""
    hashed = F.xxhash64(*keys)
    repeated = table.groupBy(hashed.alias("hashed")).count().filter("count > 1")
    return split_by_key_hash(table, hashed, repeated.select("hashed"))
