"""Keys that tell the rows of a document table apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


FILTER_BITS = 1 << 26  # 8 MB, in bitmaps of 4 KB


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Column ``row``: a document's id with its text's hash.

    It joins results back to their documents even where ids are NULL or repeat
    with different texts. Only rows equal in id and text share a key, and these
    always share their result.
    """
    return F.struct(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_hash")).alias("row")


def mark_likely_rows(table: DataFrame, rows: DataFrame, *key: str) -> DataFrame:
    """``table`` with a column ``likely``, which is false only where ``rows`` has no such ``key`` (by default ``row``).

    What no row of the other table belongs to then need not be moved for a
    join. The rows set the bits of a bitmap of fixed size, which every task
    gets; a fuller bitmap holds back fewer rows.
    """

    def bit() -> Column:
        return F.pmod(F.xxhash64(*(key or ["row"])), F.lit(FILTER_BITS)) + 1

    bitmaps = rows.groupBy(F.bitmap_bucket_number(bit()).alias("_bucket"))
    bitmaps = bitmaps.agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit())).alias("_bitmap"))
    position = F.bitmap_bit_position(bit())
    byte = F.hex(F.substring("_bitmap", (F.floor(position / 8) + 1).cast("int"), F.lit(1)))
    is_set = F.getbit(F.conv(byte, 16, 10).cast("long"), (position % 8).cast("int")) == 1
    found = table.withColumn("_bucket", F.bitmap_bucket_number(bit())).join(F.broadcast(bitmaps), "_bucket", "left")
    return found.withColumn("likely", F.coalesce(is_set, F.lit(False))).drop("_bucket", "_bitmap")


def join_likely(table: DataFrame, rows: DataFrame, *key: str) -> DataFrame:
    """The inner join of both tables; rows of ``table`` that surely find no match are not moved."""
    return mark_likely_rows(table, rows, *key).where("likely").drop("likely").join(rows, list(key))
