"""Records whose reader and writer hold different versions of a schema.

Fields are matched by number, never by name or order. Schemas are protobuf
message descriptors, which the caller gives.
"""

from __future__ import annotations

from collections.abc import Iterator

from google.protobuf.descriptor import Descriptor, EnumValueDescriptor, FieldDescriptor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {FieldDescriptor.TYPE_STRING: "string", FieldDescriptor.TYPE_ENUM: "int", FieldDescriptor.TYPE_INT32: "int", FieldDescriptor.TYPE_INT64: "long"}


def leaf_fields(schema: Descriptor) -> dict[tuple[int, ...], FieldDescriptor]:
    """Every field that holds a value, by the numbers that lead to it through nested messages."""
    found = {}
    for field in schema.fields:
        inner = leaf_fields(field.message_type) if field.message_type else {(): field}
        found |= {(field.number, *path): leaf for path, leaf in inner.items()}
    return found


def enum_values(schema: Descriptor, name: str) -> list[EnumValueDescriptor]:
    return next(field.enum_type.values for field in leaf_fields(schema).values() if field.name == name)


def read_with(rows: DataFrame, version: str, writers: dict[int, Descriptor], reader: Descriptor) -> DataFrame:
    """Typed records as they look to a reader with another schema.

    ``rows`` has a column for every field by its name in the writer's schema,
    and ``version`` says which of ``writers`` that is. Fields of the reader
    replace them, and other columns stay. A field that the writer lacks has its
    default. A 64-bit number read as 32 bits keeps its lowest 32, and
    ``truncated`` lists the fields whose value changed by that. Numbers of enums
    are kept even if the reader has no name for them. ``had_unknown`` tells that
    the record carries a value in a field that the reader lacks.
    """
    own = leaf_fields(reader)
    columns, cut = {}, {}
    lost = F.coalesce(F.col("had_unknown"), F.lit(False)) if "had_unknown" in rows.columns else F.lit(False)
    for path, field in own.items():
        kind = f"array<{_TYPES[field.type]}>" if field.is_repeated else _TYPES[field.type]
        value = F.array() if field.is_repeated else F.lit("" if kind == "string" else 0)
        value, changed = value.cast(kind), F.lit(False)
        for number, writer in writers.items():
            written = leaf_fields(writer).get(path)
            if written is None:
                continue
            source = F.col(written.name)
            seen = source
            if (written.type, field.type) == (FieldDescriptor.TYPE_INT64, FieldDescriptor.TYPE_INT32):
                seen = F.shiftright(F.shiftleft(source, 32), 32)
                changed = F.when(F.col(version) == number, seen != source).otherwise(changed)
            value = F.when(F.col(version) == number, seen.cast(kind)).otherwise(value)
        columns[field.name] = value
        cut[field.name] = changed
    for number, writer in writers.items():
        for path, written in leaf_fields(writer).items():
            if path not in own:
                source = F.col(written.name)
                carried = F.size(source) > 0 if written.is_repeated else source != F.lit("" if _TYPES[written.type] == "string" else 0)
                lost = lost | ((F.col(version) == number) & F.coalesce(carried, F.lit(False)))
    gone = {field.name for writer in writers.values() for field in leaf_fields(writer).values()} | {"had_unknown", "truncated"}
    truncated = F.array_compact(F.array(*(F.when(changed, F.lit(name)) for name, changed in cut.items())))
    return rows.select(*(c for c in rows.columns if c not in gone), *(column.alias(name) for name, column in columns.items()),
                       truncated.alias("truncated"), lost.alias("had_unknown"))


def read_varint(record: bytes, at: int) -> tuple[int, int]:
    """The number that starts at a place, and the place after it."""
    number = shift = 0
    while True:
        number |= (record[at] & 0x7F) << shift
        at, shift = at + 1, shift + 7
        if record[at - 1] < 0x80:
            return number, at


def top_level_fields(record: bytes) -> Iterator[tuple[int, int, int]]:
    """(field number, wire type, bytes) of each field in turn; a group is one field with all it holds."""
    at = start = 0
    groups: list[int] = []
    while at < len(record):
        tag, at = read_varint(record, at)
        field, wire_type = tag >> 3, tag & 7
        if wire_type == 0:
            _, at = read_varint(record, at)
        elif wire_type == 1:
            at += 8
        elif wire_type == 2:
            size, at = read_varint(record, at)
            at += size
        elif wire_type == 3:
            groups.append(field)
        elif wire_type == 4:
            groups.pop()
            wire_type = 3
        elif wire_type == 5:
            at += 4
        if not groups:
            yield field, wire_type, at - start
            start = at


@F.udtf(returnType="field int, wire_type int, n long, n_bytes long", useArrow=True)
class ListFields:
    """A table function: the fields of one encoded record, with how often they occur and their bytes."""

    def eval(self, record: bytes):
        found: dict[tuple[int, int], list[int]] = {}
        for field, wire_type, size in top_level_fields(bytes(record)):
            counts = found.setdefault((field, wire_type), [0, 0])
            counts[0] += 1
            counts[1] += size
        for key, counts in found.items():
            yield *key, *counts
