"""Encoded sizes of record fields in the protobuf wire format, as column expressions.

A field is written as a tag, one byte for field numbers up to 15, and its
value. Variable-length integers take a byte for every seven bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def varint_size(number: Column) -> Column:
    """Bytes of a 64-bit number written seven bits a byte; a negative one takes all ten."""
    number = number.cast("long")
    more = [(number >= 1 << bits).cast("int") for bits in range(7, 63, 7)]
    return F.when(number < 0, 10).otherwise(sum(more, F.lit(1)))


def block_size(size: Column) -> Column:
    """Bytes of a value that is written after its own length, such as a string or a message."""
    return varint_size(size) + size


def text_size(text: Column) -> Column:
    return block_size(F.octet_length(text))


def integer_sizes(value: Column) -> dict[str, Column]:
    """Bytes of a 32-bit integer's value under each type that a record's field can give it.

    A plain type extends a negative value to 64 bits, an unsigned one takes its
    32 bits as they are, and a zigzag one writes 0, -1, 1, -2 as 0, 1, 2, 3.
    """
    value = value.cast("long")
    return {
        "int32": varint_size(value),
        "uint32": varint_size(value.bitwiseAND(F.lit(0xFFFFFFFF))),
        "sint32": varint_size(F.shiftleft(value, 1).bitwiseXOR(F.shiftright(value, 63))),
        "fixed32": F.lit(4),
        "sfixed32": F.lit(4),
    }
