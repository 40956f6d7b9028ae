"""Column helpers shared by the text jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def unused(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


#: Bits of a member set: 2 MB, whatever the number of members.
MEMBER_BITS = 1 << 24


def mark_members(rows: DataFrame, members: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add the boolean `name`: whether a row's keys may be among those of `members`.

    Members travel to the rows as a broadcast bit set of fixed size, so no row
    is shuffled.  No member is missed; other rows are marked by chance, more of
    them the more members there are, and need an exact test later.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(MEMBER_BITS))
    bits = (
        members.select(F.bitmap_bucket_number(slot).alias("_bits_of"), F.bitmap_bit_position(slot).alias("_bit"))
        .groupBy("_bits_of").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    )
    position = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), position % 8)) % 2 == 1
    marked = rows.withColumn("_bits_of", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "_bits_of", "left")
    return marked.withColumn(name, F.coalesce(is_set, F.lit(False))).drop("_bits_of", "_bits")
