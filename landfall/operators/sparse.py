"""Joins of long rows with keys that only some of them hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits that note keys by their hash; they are sent to every task, as 16 MB at most.
KEY_BITS = 1 << 27


def split_by_keys(rows: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``column`` may be among that of ``keys``, and all others.

    The first hold every row with a match and a few more, so they still have to be joined.
    The others have none and don't have to move.
    """
    place = F.pmod(F.xxhash64(column), F.lit(KEY_BITS))
    bits = keys.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    marked = rows.withColumns({"_bucket": F.bitmap_bucket_number(place), "_bit": F.bitmap_bit_position(place)}).join(
        F.broadcast(bits), "_bucket", "left")
    noted = F.coalesce(F.expr("shiftright(CAST(conv(hex(substring(_bits, CAST(_bit DIV 8 AS INT) + 1, 1)), 16, 10) AS INT), "
                              "CAST(_bit % 8 AS INT)) % 2 = 1"), F.lit(False))
    return marked.where(noted).select(*rows.columns), marked.where(~noted).select(*rows.columns)
