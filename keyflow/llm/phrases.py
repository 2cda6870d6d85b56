"""Collocations: phrases whose words stand together more often than chance explains.

Phrases grow word by word. A phrase can only be frequent if the phrase without
its last word is, so each pass over the texts looks only at places where a
frequent phrase goes on. The phrases of one length form a double-array trie over
the bytes of their words' 64-bit hashes. It is broadcast, and NumPy moves the
states of all text positions through it together, one byte at a time. Positions
in accepting states are counted, and the counts of all tasks are added up.

A trie holds a bounded number of phrases; if there are more, several tries are
run one after another.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.words import slices, text_bytes, word_hashes_in_parts, word_spans
from keyflow.session import bound_batches, materialize, ship_code

#: Occurrences from which a phrase is frequent.
LEAST = 100
LONGEST = 5
TOP = 2000
#: Text in which a task counts repeats before it sends them on.
SLICE_BYTES = 4 << 20
#: Phrases that one broadcast trie holds.
TRIE = 500_000
UNKNOWN = "und"

# Space and tab part words; these characters also end the piece in which phrases are sought.
_ENDS = np.zeros(256, bool)
_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
_AS_SPACE = np.where(_ENDS, 0x20, np.arange(256)).astype(np.uint8)
_AS_LOWER = np.where((np.arange(256) >= 0x41) & (np.arange(256) <= 0x5A), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every word's hash, piece and text, with the bytes of all texts and where each word begins in them."""
    raw, ends = text_bytes(texts)
    spaced = _AS_SPACE[raw]
    starts, bounds = word_spans(spaced, ends)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    piece = np.cumsum(_ENDS[raw])[starts] + text  # grows by one or more wherever a phrase cannot go on
    return word_hashes_in_parts(spaced, starts, fold_case=True), piece, text, _AS_LOWER[spaced], starts


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, hash, word, n) of each batch's words, and a row without a word for all words of a language."""
    for batch in batches:
        for start, stop in slices(batch.column(1), SLICE_BYTES):
            langs, lang_of = np.unique(batch.column(0).slice(start, stop - start).to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            hashes, _, text, raw, starts = text_words(batch.column(1).slice(start, stop - start))
            lang = lang_of[text]
            order = np.lexsort((hashes, lang))
            first = np.flatnonzero(np.append(True, (np.diff(hashes[order]) != 0) | (np.diff(lang[order]) != 0))[:len(order)])
            at = order[first]
            ends = np.append(starts, len(raw))[at + 1]
            words = [raw[a:b].tobytes().split(None, 1)[0].decode() for a, b in zip(starts[at], ends)]
            total = np.bincount(lang, minlength=len(langs))
            yield pa.record_batch({
                "lang": pa.array(np.append(langs[lang[at]], langs), pa.string()),
                "hash": pa.array([*hashes[at].view(np.int64).tolist(), *[None] * len(langs)], pa.int64()),
                "word": pa.array([*words, *[None] * len(langs)], pa.string()),
                "n": np.append(np.diff(np.append(first, len(order))), total)})


def lang_hashes(langs: Iterable[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(lang) for lang in langs], np.uint64)


class DoubleArray:
    """A trie of equally long byte strings in two arrays.

    The state after a byte is ``base[state] + byte`` if ``check`` names the
    state there. Nodes with many children get a block of 256 places each; the
    others share places that fit, chosen at random. ``accept`` numbers the
    strings by their final states.
    """

    def __init__(self, strings: np.ndarray):
        node = np.zeros(len(strings), np.int64)
        parents, symbols, children = [], [], []
        n = 1
        for symbol in strings.T:
            keys, at = np.unique(node * 256 + symbol, return_inverse=True)
            parents.append(keys // 256)
            symbols.append(keys % 256)
            node = n + at
            children.append(n + np.arange(len(keys)))
            n += len(keys)
        parent, symbol, child = (np.concatenate(x) for x in (parents, symbols, children))
        fan = np.bincount(parent, minlength=n)
        wide = np.flatnonzero(fan > 4)
        base = np.full(n, -1)
        base[wide] = 256 * np.arange(len(wide))
        shared, room = 256 * len(wide), 2 * len(parent) + 512
        owner = np.full(shared + room + 256, -1)
        random = np.random.default_rng(n)
        settled = np.isin(parent, wide)
        owner[base[parent[settled]] + symbol[settled]] = parent[settled]
        left = np.flatnonzero(~settled)
        while len(left):
            nodes, own = np.unique(parent[left], return_inverse=True)
            place = shared + random.integers(0, room, len(nodes))[own] + symbol[left]
            free = owner[place] < 0
            claim = place[free]
            owner[claim] = parent[left][free]
            fits = np.bincount(own, owner[place] != parent[left], len(nodes)) == 0
            lost = claim[~fits[own[free]] & (owner[claim] == parent[left][free])]
            owner[lost] = -1
            base[nodes[fits]] = (place - symbol[left])[np.unique(own, return_index=True)[1]][fits]
            left = left[~fits[own]]
        state = np.zeros(n, np.int64)  # the root is state 0 of its own; others are their place plus 1
        state[child] = base[parent] + symbol + 1
        self.base = np.zeros(len(owner) + 1, np.int32)
        self.base[state] = np.maximum(base, 0) + 1
        self.check = np.full(len(owner) + 1, -1, np.int32)
        self.check[state[child]] = state[parent]
        self.accept = np.full(len(owner) + 1, -1, np.int32)
        self.accept[state[node]] = np.arange(len(strings))

    def move(self, rows: np.ndarray, states: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one hash for each state; returns the rows and states that are still inside the trie."""
        symbols = np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)
        at = np.arange(len(states))
        for i in range(8):
            to = self.base[states] + symbols[at, i]
            inside = self.check[to] == states
            at, states = at[inside], to[inside]
        return rows[at], states


def follow_phrases(shared: Broadcast, width: int, whole: bool):
    """(phrase, next, n): how often each phrase of a trie occurs (no next word), and with each next word.

    If the trie is the ``whole`` of its length, a phrase only grows where it
    stays frequent without its first word, too.
    """

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, size = shared.value
        for batch in batches:
            for start, stop in slices(batch.column(1), SLICE_BYTES):
                langs, lang_of = np.unique(batch.column(0).slice(start, stop - start).to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
                known, roots = trie.move(np.arange(len(langs)), np.zeros(len(langs), np.int64), lang_hashes(langs))
                root = np.full(len(langs), -1)
                root[known] = roots
                hashes, piece, text, _, _ = text_words(batch.column(1).slice(start, stop - start))
                states = root[lang_of[text]]
                rows = np.flatnonzero(states >= 0)
                states = states[rows]
                for i in range(width):
                    inside = rows + i < len(hashes)
                    inside[inside] = piece[rows[inside] + i] == piece[rows[inside]]
                    rows, states = trie.move(rows[inside], states[inside], hashes[rows[inside] + i])
                found = trie.accept[states]
                counts = np.bincount(found, minlength=size)
                phrase = np.flatnonzero(counts)
                yield pa.record_batch({"phrase": phrase, "next": pa.nulls(len(phrase), pa.int64()), "n": counts[phrase]})
                if width < LONGEST:
                    frequent = np.full(len(hashes) + 1, not whole)
                    frequent[rows] = True
                    inside = (rows + width < len(hashes)) & frequent[rows + 1]
                    inside[inside] = piece[rows[inside] + width] == piece[rows[inside]]
                    found, after = found[inside], hashes[rows[inside] + width]
                    order = np.lexsort((after, found))
                    found, after = found[order], after[order]
                    first = np.flatnonzero(np.append(True, (np.diff(found) != 0) | (np.diff(after) != 0))[:len(found)])
                    yield pa.record_batch({"phrase": found[first].astype(np.int64), "next": after[first].view(np.int64), "n": np.diff(np.append(first, len(found)))})

    return follow


def count_phrases(texts: DataFrame, phrases: DataFrame, width: int, least: int) -> tuple[DataFrame, DataFrame]:
    """The phrases of one length with their counts, and what they grow into: (lang, hashes, phrase, next)."""
    spark = texts.sparkSession
    tries = 1 + phrases.count() // TRIE
    counted, longer = [], []
    for part in range(tries):
        own = phrases.where(F.pmod(F.xxhash64("lang", "phrase"), F.lit(tries)) == part).select("lang", "hashes", "phrase").toPandas()
        if not len(own):
            continue
        path = np.column_stack([lang_hashes(own["lang"]), np.array(own["hashes"].tolist(), np.int64).view(np.uint64)])
        trie = DoubleArray(np.ascontiguousarray(path).view(np.uint8).reshape(len(own), -1))
        found = materialize(texts.mapInArrow(follow_phrases(spark.sparkContext.broadcast((trie, len(own))), width, tries == 1), "phrase long, next long, n long")
                            .groupBy("phrase", "next").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
        names = spark.createDataFrame(pa.table({"id": np.arange(len(own)), **{c: pa.array(own[c]) for c in own}}))
        named = found.withColumnRenamed("phrase", "id").join(names, "id").drop("id")
        counted.append(named.where("next is null").drop("next"))
        longer.append(named.where("next is not null").drop("n"))
    union = lambda parts: materialize(parts[0] if len(parts) == 1 else parts[0].unionByName(union(parts[1:])))
    return union(counted), union(longer)


def collocations(docs: DataFrame, *, text: str = "text", lang: str = "lang", least: int = LEAST, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the phrases of each language that tie their words together most.

    A phrase has 2 to 5 words and occurs ``a`` times, at least ``least``. Cut in
    two, its parts occur ``l`` and ``r`` times among the language's ``n`` words,
    and the score is 1000 * a * n / (l * r), rounded down, for the cut that gives
    the lowest. A phrase is left out if a longer one holds it and occurs as
    often. Ties go to more occurrences and then to the phrase in byte order.
    Null languages count as "und". Null and empty texts add nothing, repeated
    rows count each time, and an empty table gives no phrases.
    """
    ship_code(docs.sparkSession)
    bound_batches(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    words = materialize(texts.mapInArrow(count_words, "lang string, hash long, word string, n long")
                        .groupBy("lang", "hash", "word").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("word").isNull()))
    total = words.where("word is null").select("lang", F.col("n").alias("total"))
    words = words.where("word is not null")
    known = [words.select("lang", F.array("hash").alias("hashes"), F.col("word").alias("phrase"), F.col("n").alias("a"))]
    grown = known[0].drop("a")
    for width in range(1, LONGEST + 1):
        if grown.isEmpty():
            break
        counted, longer = count_phrases(texts, grown, width, least)
        if width > 1:
            known.append(counted.withColumnRenamed("n", "a"))
        grown = longer.join(words.select("lang", F.col("hash").alias("next"), "word"), ["lang", "next"]).select(
            "lang", F.concat("hashes", F.array("next")).alias("hashes"), F.concat_ws(" ", "phrase", "word").alias("phrase"))
    return rank_phrases(known, total, top)


def rank_phrases(known: list[DataFrame], total: DataFrame, top: int) -> DataFrame:
    """Score and rank the phrases of 2 words and more, given all frequent phrases by their length."""
    every = known[0]
    for more in known[1:]:
        every = every.unionByName(more)
    every = materialize(every.select("lang", "phrase", "a", F.split("phrase", " ").alias("words")))
    part = lambda first, n: F.array_join(F.slice("words", first, n), " ")
    size = F.size("words")
    longer = every.where(size > 2)
    inner = longer.select("lang", part(F.lit(1), size - 1).alias("phrase"), "a").unionByName(longer.select("lang", part(F.lit(2), size - 1).alias("phrase"), "a"))
    kept = every.where(size > 1).join(inner.distinct(), ["lang", "phrase", "a"], "left_anti")
    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"), part(F.col("cut") + 1, size - F.col("cut")).alias("rest"))
    count = lambda name, n: every.select("lang", F.col("phrase").alias(name), F.col("a").alias(n))
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    scored = (cuts.join(count("first", "l"), ["lang", "first"]).join(count("rest", "r"), ["lang", "rest"]).join(total, "lang")
              .withColumn("above", (wide("a") * wide("total")).cast("decimal(35,0)") * F.lit(1000).cast("decimal(4,0)"))
              .withColumn("score", F.expr("above div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")))
    lowest = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("low")).select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
