"""Remove passages of several lines that earlier documents hold already.

From every line on, and up to every line, the shortest run of whole lines with
enough words is a window. Where a window begins and ends depends on its content
alone, so an earlier document that holds the same lines has the same window.
Each line of a repeated passage is in a window that lies within the passage, so
the windows found in earlier documents cover all repeated passages and nothing
else. Windows are told apart by a 128-bit cryptographic digest of their bytes;
common short lines stay, as does the first copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.rows import field, pack_row, packed_schema, unpacked
from keyflow.session import bound_batches, materialize, ship_code

#: Words from which a repeated passage is removed.
MIN_WORDS = 50


def line_windows(text: str, min_words: int) -> Iterator[tuple[int, int, bytes]]:
    """(first line, last line, digest) of each window; lines without words don't count."""
    lines = [(at, line, n) for at, line in enumerate(text.encode().split(b"\n")) if (n := len(line.split()))]
    before = [0, *accumulate(n for _, _, n in lines)]
    found, start, end = set(), 0, 0
    for start in range(len(lines)):  # the shortest from each line on
        while end < len(lines) and before[end] - before[start] < min_words:
            end += 1
        if before[end] - before[start] >= min_words:
            found.add((start, end))
    start = 0
    for end in range(1, len(before)):  # the shortest up to each line
        while start + 1 < end and before[end] - before[start + 1] >= min_words:
            start += 1
        if before[end] - before[start] >= min_words:
            found.add((start, end))
    for a, b in sorted(found):
        yield lines[a][0], lines[b - 1][0], blake2b(b"\n".join(line for _, line, _ in lines[a:b]), digest_size=16).digest()


def repeated_spans(docs: DataFrame, min_words: int) -> DataFrame:
    """(id, spans) of the texts of ``docs(id, text)`` that repeat windows of a text with a smaller id."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *window) for i, text in zip(batch.column(0).to_pylist(), batch.column(1)) for window in line_windows(text.as_py() or "", min_words)]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                                  names=["id", "first", "last", "digest"])

    windows = materialize(docs.mapInArrow(find, "id long, first int, last int, digest binary"))
    origin = windows.groupBy("digest").agg(F.min("id").alias("origin"), F.max("id").alias("latest")).where("origin < latest")
    return (windows.join(origin, "digest").where("id > origin")
            .groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans")))


def passages(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The runs of lines, first and last included, that overlapping spans form."""
    runs: list[list[int]] = []
    for first, last in sorted(spans):
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], last)
        else:
            runs.append([first, last])
    return [(a, b) for a, b in runs]


def remove_repeated_passages(docs: DataFrame, *, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the passages of ``min_words`` words or more that a row with a smaller key has.

    ``removed`` lists the passages taken out, in order, with overlapping ones as
    one. Every row is kept: a text
    may become empty, and a null text stays null. ``key`` is a unique integer. A
    column of the input named ``removed`` is replaced.
    """
    ship_code(docs.sparkSession)
    bound_batches(docs.sparkSession)
    spans = repeated_spans(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")), min_words)
    packed = pack_row(docs, F.col(key).cast("long").alias("id"), without=("removed",)).join(spans, "id", "left")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = field(batch.column(0), text).to_pylist(), []
            for i, found in enumerate(batch.column(1).to_pylist()):
                gone = passages([(s["first"], s["last"]) for s in found or []])
                lines = texts[i].split("\n") if gone else []
                removed.append(["\n".join(lines[a:b + 1]) for a, b in gone])
                for a, b in reversed(gone):
                    del lines[a:b + 1]
                if gone:
                    texts[i] = "\n".join(lines)
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), pa.array(removed, pa.list_(pa.string()))],
                                  names=["row", "cleaned", "removed"])

    kept = packed.select("row", "spans").mapInArrow(clean, packed_schema(packed, "cleaned string, removed array<string>"))
    columns = [F.col("cleaned").alias(c) if c == text else x for c, x in zip([c for c in docs.columns if c.lower() != "removed"], unpacked(docs, "removed"))]
    return kept.select(*columns, "removed")
