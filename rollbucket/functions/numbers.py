"""Sets of numbers as bits: one row holds any of 32,768 neighbouring numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_range(number: Column | str) -> Column:
    """Which row of a set a number belongs to."""
    return F.bitmap_bucket_number(number)


def number_bits(number: Column | str) -> Column:
    """Aggregate the numbers of one range to bits; ``bitmap_or_agg`` unites such sets."""
    return F.bitmap_construct_agg(F.bitmap_bit_position(number))


def has_number(bits: Column | str, number: Column | str) -> Column:
    """Whether a number's bit is set among those of its range; false for NULL bits."""
    place = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring(bits, (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
