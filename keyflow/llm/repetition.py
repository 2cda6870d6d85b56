"""Quality rules on repetition inside a document, found with suffix arrays over words.

Neighbours in a text's suffix array share the longest prefixes, so their common
lengths give every maximal repeated passage. The union of those passages and
the longest of them are held against limits. Texts without a repeated run of
``min_words`` words are told apart by a cheap hash test first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.rows import field, pack_row, packed_schema, unpacked
from keyflow.llm.words import mix, slices, text_bytes, windows, word_hashes, word_spans
from keyflow.session import bound_batches, ship_code

MIN_WORDS = 8
#: A document fails when repeats cover more than this share of its words, or one repeat is longer than this share
#: and has at least so many words, which short texts with a common phrase don't reach.
MAX_COVERED = 0.3
MAX_LONGEST = 0.1
LONG_WORDS = 40

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_SPACES = " \t\n\v\f\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")


def suffix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Rank of every position by its first 1, 2, 4, ... symbols, up to ranks that all differ.

    The last symbol must occur once.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    new = np.append(True, symbols[order][1:] != symbols[order][:-1])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, width = [rank], 1
    while True:
        shared = np.bincount(rank, minlength=n)[rank] > 1
        at = np.flatnonzero(shared)
        if not len(at):
            return levels
        key = rank[at] * n + rank[np.minimum(at + width, n - 1)]
        order = np.argsort(key, kind="stable")
        key, at, old = key[order], at[order], rank[at[order]]
        i = np.arange(len(at))
        first = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), i, 0))
        same = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1]), i, 0))
        rank = rank.copy()
        rank[at] = old + same - first
        levels.append(rank)
        width *= 2


def repeats(symbols: np.ndarray) -> np.ndarray:
    """For every position, the length of the longest passage from there that occurs elsewhere too."""
    levels = suffix_ranks(symbols)
    order = np.empty(len(symbols), np.int64)
    order[levels[-1]] = np.arange(len(symbols))
    a, b = order[:-1], order[1:]
    common = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 2, -1, -1):
        at, other = np.minimum(a + common, len(symbols) - 1), np.minimum(b + common, len(symbols) - 1)
        common += (levels[k][at] == levels[k][other]).astype(np.int64) << k
    longest = np.zeros(len(symbols), np.int64)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def repeated_words(hashes: np.ndarray, bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the words in passages of ``min_words`` or more that it repeats, and the longest such passage."""
    texts = len(bounds) - 1
    covered, longest = np.zeros(texts, np.int64), np.zeros(texts, np.int64)
    text = np.repeat(np.arange(texts), np.diff(bounds))
    runs = windows(hashes, min_words)
    if not len(runs):
        return covered, longest
    whole = text[:len(runs)] == text[min_words - 1:]
    key = np.sort(text[:len(runs)][whole].astype(np.uint64) << np.uint64(40) | runs[whole] >> np.uint64(24))
    found = np.unique(key[1:][key[1:] == key[:-1]] >> np.uint64(40)).astype(np.int64)
    if not len(found):
        return covered, longest
    size = np.diff(bounds)[found]
    # The words of these texts, told apart by text, with a mark of its own after each.
    owner = np.repeat(found, size + 1)
    ends = np.cumsum(size + 1) - 1
    symbols = np.empty(len(owner), np.uint64)
    is_word = np.ones(len(owner), dtype=bool)
    is_word[ends] = False
    symbols[is_word] = mix(hashes[np.isin(text, found)] + text[np.isin(text, found)].astype(np.uint64))
    symbols[ends] = np.arange(len(ends), dtype=np.uint64)
    length = repeats(symbols)
    at = np.flatnonzero(length >= min_words)
    if len(at):
        change = np.zeros(len(owner) + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + length[at], -1)
        np.add.at(covered, owner, np.cumsum(change)[:-1] > 0)
        np.maximum.at(longest, owner[at], length[at])
    return covered, longest


def measure(texts: pa.Array, min_words: int = MIN_WORDS) -> dict[str, np.ndarray]:
    """The ``MEASURES`` of each text; a null text counts as empty."""
    parts = []
    for start, stop in slices(texts):
        part = texts.slice(start, stop - start)
        raw, ends = text_bytes(part)
        begins, bounds = word_spans(raw, ends)
        count = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[ends])
        covered, longest = repeated_words(word_hashes(raw, begins), bounds, min_words)
        lines = [[x for x in (t or "").split("\n") if x.strip(_SPACES)] for t in part.to_pylist()]
        characters = ((raw & 0xC0) != 0x80) & (raw != 32) & ((raw < 9) | (raw > 13))
        parts.append((np.diff(bounds), count(characters), count(_SYMBOL[raw]),
                      np.array([len(x) - len(set(x)) for x in lines], np.int64), covered, longest))
    return {name: np.concatenate(x) for name, x in zip(MEASURES, zip(*parts))} if parts else {m: np.zeros(0, np.int64) for m in MEASURES}


def score_repetition(docs: DataFrame, *, text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the ``MEASURES`` of each whole text.

    ``n_words`` words; ``word_chars`` characters in them; ``n_symbols``
    characters of ``#*$%&|<>``; ``n_dup_lines`` lines with a word that equal an
    earlier line; ``n_repeat_words`` words inside passages of ``min_words`` or
    more that the text holds twice, the first included; ``longest_repeat``
    words of the longest such passage. Columns of these names are replaced.
    """
    ship_code(docs.sparkSession)
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measure(field(batch.column(0), text), min_words)
            yield pa.record_batch([batch.column(0), *(pa.array(x, pa.int64()) for x in found.values())], names=["row", *found])

    packed = pack_row(docs, without=MEASURES)
    schema = packed_schema(packed, ", ".join(f"{m} long" for m in MEASURES))
    return packed.mapInArrow(run, schema).select(*unpacked(docs, *MEASURES), *MEASURES)


def judge_repetition(scored: DataFrame, max_covered: float = MAX_COVERED, max_longest: float = MAX_LONGEST,
                     long_words: int = LONG_WORDS) -> DataFrame:
    """``scored`` with ``repetitive``: whether repeats cover too much of the text, or one is too long."""
    return scored.withColumn("repetitive", (F.col("n_repeat_words") > max_covered * F.col("n_words"))
                             | ((F.col("longest_repeat") > max_longest * F.col("n_words")) & (F.col("longest_repeat") >= long_words)))
