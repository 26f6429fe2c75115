"""A filter that keeps a large table's rows out of a join they have no part in.

The keys of the smaller table are hashed to the bits of a bitmap of fixed size,
which every task gets. A row whose bit is not set has no partner, so it need not
be shuffled. Rows whose bit another key has set stay; the join drops them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of one row of the bitmap, as bitmap_construct_agg makes them, and rows: 8 MB together.
ROW_BITS, ROWS = 32_768, 2048


def _place(key: str) -> tuple[Column, Column]:
    """The bitmap's row and the bit in it that belong to a key."""
    # As text, since an int and a bigint have different hashes.
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(ROW_BITS * ROWS))
    return F.floor(slot / ROW_BITS).cast("int"), slot % ROW_BITS


def with_likely_partner(large: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """The rows of ``large`` whose ``key``, a number or text, is in ``small``, and a
    few others."""
    row, bit = _place(key)
    # Dealt first, so that each row of the bitmap is built once.
    bits = small.where(F.col(key).isNotNull()).select(row.alias("__row"), bit.alias("__bit")).repartition("__row")
    bitmap = bits.groupBy("__row").agg(F.bitmap_construct_agg("__bit").alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return large.join(F.broadcast(bitmap), row == F.col("__row")).where(is_set).select(*large.columns)
