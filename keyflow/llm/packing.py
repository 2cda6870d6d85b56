"""Pack tokenized documents into training sequences of fixed length.

Documents longer than a sequence are cut into whole sequences and one shorter
first piece. The short pieces go through sum-of-squares bin packing: each is
placed where the squared counts of open sequences per remaining gap become
smallest, which keeps gaps varied enough for later pieces to fill them.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from keyflow.llm.rows import pack_row, packed_schema, unpacked
from keyflow.llm.words import slices
from keyflow.session import bound_batches, materialize, ship_code

#: Pieces that one task packs together; each such group leaves a few sequences partly filled.
GROUP_PIECES = 200_000
#: Documents that are packed together where their order counts: fewer keep it closer, more fill sequences better.
STRETCH = 2000
#: A document has fewer pieces than 2 to this power.
_PIECE_BITS = 22
#: Chunks whose ids a process remembers: up to this many used lately, and as many before them.
_CACHED_CHUNKS = 300_000
_CHUNKS, _WIDE_GAP = re.compile(r" (?=\S)"), re.compile(r" (?!\S)")
#: A word of Latin letters that a chunk begins with, where what follows is surely no letter.
_WORD = re.compile(r"[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+(?=[\x00-@\[-`{-\x7F]|\Z)")
#: What stands for a space in the vocabulary of byte-level pair encodings.
_SPACE_SIGN = "\u0120"
_encoders: dict[str, Callable[[list[str]], list[bytes]]] = {}


def chunks(text: str) -> list[str]:
    """``text`` cut at each space that stands before a visible character."""
    return _CHUNKS.split(text) if _WIDE_GAP.search(text) else text.split(" ")


def encoder(path: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their token ids, as little-endian unsigned 32-bit integers.

    Byte-level pair encodings of this family never join text across a space
    that stands before a visible character, so a text is cut there and the ids
    of short chunks are remembered. Nor do they join a word with the punctuation
    after it, so the word is encoded once for all that may follow. A text that
    holds one of the tokenizer's own special strings is encoded in one piece.
    """
    if path in _encoders:
        return _encoders[path]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer = Tokenizer.from_file(path)
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    normalizer, split, model = tokenizer.normalizer, tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model
    whole_words = normalizer is None and isinstance(tokenizer.pre_tokenizer, ByteLevel)
    spell = ByteLevel(add_prefix_space=True, use_regex=False).pre_tokenize_str

    def whole_ids(texts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def ids_of(spelled: list[tuple]) -> bytes:
        return array("I", [token.id for word, _ in spelled for token in model.tokenize(word)]).tobytes()

    @lru_cache(10_000)
    def rest_ids(text: str) -> bytes:
        return ids_of(split(normalizer.normalize_str(text) if normalizer else text))

    class Remembered(dict):
        """The ids of each chunk and the space before it, found when first asked for."""

        def __missing__(self, chunk: str) -> bytes:
            if len(chunk) > 64:
                return whole_ids([" " + chunk])[0]
            ids = older.get(chunk)
            if ids is None:
                word = _WORD.match(chunk) if whole_words else None
                if word is None:
                    ids = rest_ids(" " + chunk)
                elif word.end() < len(chunk):  # "word," and "word.\nNext" share the ids of "word"
                    ids = self[word[0]] + rest_ids(chunk[word.end():])
                else:
                    ids = ids_of([(_SPACE_SIGN + chunk, None)] if chunk.isascii() else spell(chunk))
            if "\n" not in chunk:
                self[chunk] = ids
            return ids

    recent, older = Remembered(), {}

    def encode(texts: list[str]) -> list[bytes]:
        nonlocal recent, older
        if len(recent) > _CACHED_CHUNKS:
            recent, older = Remembered(), dict(recent)
        parts = [[text] if any(token in text for token in special) else chunks(text) for text in texts]
        firsts = whole_ids([part.pop(0) for part in parts])
        return [b"".join([first, *map(recent.__getitem__, part)]) for first, part in zip(firsts, parts)]

    _encoders[path] = encode
    return encode


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: a shorter first one, if any, then full ones."""
    first = length % capacity
    starts = ([0] if first else []) + list(range(first, length, capacity))
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], length])]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end: int = 2, *,
                 key: str = "doc_id", text: str = "text", place: str | None = None, with_ids: bool = False) -> DataFrame:
    """The pieces of every document: (key, piece, start, length, ids_crc32) and, on request, ids.

    ``place`` names a column with each document's place in an order, which its
    pieces then carry as ``place``.

    A document is the ids of its whole text and then ``end``; a null text is
    empty. ``tokenizer`` is the path of a tokenizer file on the machine that
    starts the job; Spark hands it to the executors.
    """
    spark = docs.sparkSession
    ship_code(spark)
    bound_batches(spark)
    spark.sparkContext.addFile(tokenizer)
    name, last = os.path.basename(tokenizer), np.array([end], "<u4").tobytes()

    id_type = docs.schema[key].dataType
    schema = T.StructType([T.StructField(key, id_type), T.StructField("piece", T.IntegerType()),
                           *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32")),
                           *([T.StructField("place", T.LongType())] if place else []),
                           *([T.StructField("ids", T.BinaryType())] if with_ids else [])])
    arrow = to_arrow_schema(schema)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(arrow)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(SparkFiles.get(name))
        for batch in batches:
            out: list[tuple] = []
            size = 0
            texts = (encoded for start, stop in slices(batch.column(1)) for encoded in encode([t or "" for t in batch.column(1).slice(start, stop - start).to_pylist()]))
            for i, encoded, *at in zip(batch.column(0), texts, *batch.columns[2:]):
                ids = encoded + last
                for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    part = ids[4 * start:4 * (start + length)]
                    out.append((i.as_py(), piece, start, length, zlib.crc32(part), *(x.as_py() for x in at), *([part] if with_ids else [])))
                size += len(ids)
                if with_ids and size > 2 << 20:
                    yield as_batch(out)
                    out, size = [], 0
            yield as_batch(out)

    return docs.select(F.col(key), F.col(text), *([F.col(place).cast("long").alias("place")] if place else [])).mapInArrow(pieces, schema)


def fill(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each item, longest first: sum-of-squares packing with a tidy end.

    Sum-of-squares keeps bins open for items to come, and some of those never
    do. So the items of bins that it leaves unfilled are placed once more, each
    in the fullest bin that it fits.
    """
    bins, offsets = sum_of_squares(lengths, capacity)
    loose = np.flatnonzero(np.bincount(bins, weights=lengths)[bins] < capacity)
    again, places = sum_of_squares(lengths[loose], capacity, tight=True)
    if len(loose) and again.max() < len(np.unique(bins[loose])):
        bins[loose], offsets[loose] = bins.max() + 1 + again, places
    return np.unique(bins, return_inverse=True)[1], offsets


def sum_of_squares(lengths: np.ndarray, capacity: int, tight: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each item, in the order given; every length is below ``capacity``.

    With n[g] open bins of gap g, moving one from gap g to g - size changes
    the sum of squares by 2 (n[g - size] - n[g] + 1). New bins have the whole
    capacity as their gap, and full ones no longer count. ``tight`` picks the
    smallest gap instead.
    """
    counts = np.zeros(capacity + 1)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        change = counts[:capacity + 1 - size] - counts[size:] + 1
        change[0] -= 0.5
        change[-1] -= 0.5
        change[:-1][counts[size:-1] == 0] = np.inf
        gap = size + int(np.argmax(change < np.inf) if tight else np.argmin(change))
        if gap == capacity:
            bins[i], made = made, made + 1
        else:
            bins[i] = open_bins[gap].pop()
            counts[gap] -= 1
        offsets[i] = capacity - gap
        if gap > size:
            open_bins[gap - size].append(int(bins[i]))
            counts[gap - size] += 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 1024, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces(length, ...)`` with the ``sequence_id`` and ``offset`` of each.

    Every piece gets a place; a sequence's offsets are gapless from 0. Full
    pieces are sequences by themselves. The others are dealt at random into
    groups of about ``group_pieces``, each packed by one task, longest first.
    ``pieces`` is read twice and should be a written table.
    """
    ship_code(pieces.sparkSession)
    packed = pack_row(pieces, F.col("length").cast("long").alias("length"), F.xxhash64("*").alias("order"))
    short = packed.where(F.col("length") < capacity)
    groups = max(1, -(-short.count() // group_pieces))

    def place(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("order", "ascending")])
        bins, offsets = fill(group["length"].to_numpy(), capacity)
        return pa.table({"row": group["row"], "sequence_id": bins * groups + group["part"].to_numpy(), "offset": offsets})

    placed = (short.withColumn("part", F.pmod("order", F.lit(groups))).groupBy("part")
              .applyInArrow(place, packed_schema(packed, "sequence_id long, offset long")))
    full = packed.where(F.col("length") == capacity).select(
        "row", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.unionByName(full).select(*unpacked(pieces, "sequence_id", "offset"), "sequence_id", "offset")


def pack_in_order(pieces: DataFrame, capacity: int = 1024, stretch: int = STRETCH) -> DataFrame:
    """As ``pack``, but ``sequence_id`` follows the ``place`` of the documents, a column that is left out.

    Each ``stretch`` of places is packed by itself. A sequence is numbered by
    the piece that it begins with, so sequences of many short documents and of
    few long ones are spread alike.
    """
    ship_code(pieces.sparkSession)
    number = F.shiftleft("place", _PIECE_BITS) + F.col("piece")
    packed = pack_row(pieces, F.col("length").cast("long").alias("length"), F.xxhash64("*").alias("order"), number.alias("number"),
                      F.floor(F.col("place") / stretch).alias("part"), without=("place",))

    def place(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("order", "ascending")])
        bins, offsets = fill(group["length"].to_numpy(), capacity)
        first = np.empty(bins.max() + 1, np.int64)
        first[bins[offsets == 0]] = group["number"].to_numpy()[offsets == 0]
        return pa.table({"row": group["row"], "sequence_id": first[bins], "offset": offsets})

    placed = packed.where(F.col("length") < capacity).groupBy("part").applyInArrow(place, packed_schema(packed, "sequence_id long, offset long"))
    full = packed.where(F.col("length") == capacity).select("row", F.col("number").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.unionByName(full).select(*unpacked(pieces, "sequence_id", "offset", "place"), "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, *, place: str | None = None,
                   with_ids: bool = False, **options) -> DataFrame:
    """Tokenize ``docs`` once, write the pieces to the shared checkpoint folder and pack them, in the order of ``place`` if given.

    With ``with_ids`` each piece also has its token ids, as little-endian 32-bit
    numbers. Packing looks at lengths alone, and the ids join its result.
    """
    pieces = materialize(token_pieces(docs, tokenizer, capacity, place=place, with_ids=with_ids, **options))
    if with_ids:
        pieces = pieces.withColumn("_row", F.monotonically_increasing_id())  # fixed, as the pieces are written
    light = pieces.drop("ids")
    packed = pack_in_order(light, capacity) if place else pack(light, capacity)
    return packed.join(pieces.select("_row", "ids"), "_row").drop("_row") if with_ids else packed
