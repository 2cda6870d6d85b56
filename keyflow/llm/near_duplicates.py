"""Exact near-duplicate groups by the Jaccard similarity of word shingles.

Two texts are linked when their sets of shingles overlap enough, and the groups
are the connected components of the links. The work is cut down in steps, none
of which loses a group:

1. Every shingle is counted over the corpus. A text can only be linked if enough
   of its shingles occur elsewhere, which rules out most texts.
2. Texts with equal sets are joined, and each remaining text is compared with
   one leader for each of a few min-hashes. This connects most groups.
3. What is left are pairs in different groups that share one of their rarest
   shingles. These texts go into signature trees: each node holds the combined
   bitmap of its texts' shingles and the range of their sizes. Two trees are
   walked together, and pairs of nodes whose largest possible overlap is too
   small are dropped with all the texts below them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.components import connected_components
from keyflow.llm.words import mix, slices, text_bytes, windows, word_hashes, word_spans
from keyflow.session import bound_batches, materialize, ship_code

SHINGLE = 5
#: Similarity from which texts are linked, in percent.
PERCENT = 75
BLOCK_BYTES = 4 << 20
RANGE_BYTES = 8 << 20
LEADERS = 3
LEAF, FAN = 8, 8
PAIRS_A_TASK = 256
#: Parts into which a group of texts with equal sets is dealt.
SALTS = 32
_BITS = 2048


def shingle_sets(texts: pa.Array, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """(owner, shingle) of each text's distinct shingles, by owner and then shingle.

    A-Z is read as a-z. A text of fewer than ``width`` words is one shingle, and
    one without words has none.
    """
    owners, found = [], []
    for start, stop in slices(texts):
        raw, ends = text_bytes(texts.slice(start, stop - start))
        begins, bounds = word_spans(raw, ends)
        hashes = word_hashes(raw, begins, fold_case=True)
        text = np.repeat(np.arange(start, stop), np.diff(bounds))
        runs = windows(hashes, width)
        whole = text[:len(runs)] == text[width - 1:] if len(runs) else np.zeros(0, dtype=bool)
        owner, shingle = text[:len(runs)][whole], runs[whole]
        for i in np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < width)):
            own = hashes[bounds[i]:bounds[i + 1]]
            owner = np.append(owner, start + i)
            shingle = np.append(shingle, windows(own, len(own)) + np.uint64(len(own)))
        order = np.lexsort((shingle, owner))
        owner, shingle = owner[order], shingle[order]
        new = np.ones(len(owner), dtype=bool)
        new[1:] = (owner[1:] != owner[:-1]) | (shingle[1:] != shingle[:-1])
        owners.append(owner[new])
        found.append(shingle[new])
    return np.concatenate([np.zeros(0, np.int64), *owners]), np.concatenate([np.zeros(0, np.uint64), *found])


def pack(values: np.ndarray) -> bytes:
    """Integers as bytes, all first bytes first, so that sorted values compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


# Rows that carry packed shingles between tasks. kind 0: the texts of a block (ids, set sizes);
# 1: distinct shingles, how often, and the text of each that one text has; 2: (shingle, text) of the others.
_PARCEL = "part long, block long, kind int, shingles binary, counts binary, texts binary"
_PARCEL_SHAPE = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("kind", pa.int32()),
                           ("shingles", pa.binary()), ("counts", pa.binary()), ("texts", pa.binary())])


def parcels(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 6, _PARCEL_SHAPE)], schema=_PARCEL_SHAPE)


def send_shingles(parts: int):
    """For each block of texts, one parcel for every part of the range of shingles."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, stop in slices(batch.column(1), BLOCK_BYTES):
                owner, shingle = shingle_sets(batch.column(1).slice(start, stop - start))
                ids = batch.column(0).slice(start, stop - start).to_numpy().astype(np.int64)
                rows = [(block % parts, block, 0, pack(ids), pack(np.bincount(owner, minlength=len(ids)).astype(np.int64)), b"")]
                order = np.argsort(shingle, kind="stable")
                owner, shingle = owner[order].astype(np.uint32), shingle[order]
                first = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1])) if len(shingle) else np.zeros(0, np.int64)
                count = np.diff(np.append(first, len(shingle))).astype(np.uint32)
                many = np.repeat(count > 1, count)
                rows.append(((block + 1) % parts, block, 2, pack(shingle[many]), b"", pack(owner[many])))
                one = shingle[first]
                cuts = np.searchsorted(one >> np.uint64(40), np.arange(parts + 1) * ((1 << 24) / parts))
                for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if a < b:
                        rows.append((part, block, 1, pack(one[a:b]), pack(count[a:b]), pack(owner[first[a:b]])))
                yield parcels(rows)
                block += 1

    return send


def one_at_a_time(run: Callable[[list[tuple]], pa.RecordBatch], column: int):
    """Call ``run`` with all rows that share the value of a column, by which a task's rows are sorted."""

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, group in groupby(rows, key=itemgetter(column)):
            yield run(list(group))

    return groups


def count_shingles(rows: list[tuple]) -> pa.RecordBatch:
    """Send back to each block the shingles that more than one text has, with their counts over the corpus."""
    counted = [r for r in rows if r[2] == 1]
    out = [r for r in rows if r[2] != 1]
    if counted:
        shingle = np.concatenate([unpack(r[3], np.uint64) for r in counted])
        count = np.concatenate([unpack(r[4], np.uint32) for r in counted]).astype(np.int64)
        order = np.argsort(shingle, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(shingle[order]) != 0))
        total = np.empty(len(shingle), np.int64)
        total[order] = np.repeat(np.add.reduceat(count[order], first), np.diff(np.append(first, len(shingle))))
        at = 0
        for part, block, kind, data, _, texts in counted:
            own = unpack(data, np.uint64)
            shared = total[at:at + len(own)] > 1
            out.append((part, block, kind, pack(own[shared]), pack(total[at:at + len(own)][shared]), pack(unpack(texts, np.uint32)[shared])))
            at += len(own)
    return parcels(out)


_SETS = "doc_id long, n_shingles long, shared array<long>, sum long, sum2 long, hashes array<long>"


def shared_sets(rows: list[tuple]) -> pa.RecordBatch:
    """One row a text of a block: its set's size and, if it can have a link, its shared shingles, rarest first.

    ``sum`` and ``sum2`` tell different sets apart where all shingles are
    shared; ``hashes`` holds the set's min-hashes.
    """
    ids, size = next((unpack(r[3], np.int64), unpack(r[4], np.int64)) for r in rows if r[2] == 0)
    ones = [r for r in rows if r[2] == 1]
    join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
    shingle, total = join([unpack(r[3], np.uint64) for r in ones], np.uint64), join([unpack(r[4], np.int64) for r in ones], np.int64)
    owner = join([unpack(r[5], np.uint32) for r in ones], np.uint32)
    many = [(unpack(r[3], np.uint64), unpack(r[5], np.uint32)) for r in rows if r[2] == 2]
    more, more_owner = join([m[0] for m in many], np.uint64), join([m[1] for m in many], np.uint32)
    order = np.argsort(shingle)
    shingle, total, owner = shingle[order], total[order], owner[order]
    if len(more):  # all of these are among the counted ones, which name one of their texts
        single = ~np.isin(shingle, more)
        more_total = total[np.searchsorted(shingle, more)]
        shingle, total, owner = join([shingle[single], more], np.uint64), join([total[single], more_total], np.int64), join([owner[single], more_owner], np.uint32)
    order = np.lexsort((shingle, total, owner))
    shingle, bounds = shingle[order], np.searchsorted(owner[order], np.arange(len(ids) + 1))
    out = []
    for i, (key, n) in enumerate(zip(ids.tolist(), size.tolist())):
        own = shingle[bounds[i]:bounds[i + 1]]
        if n and 100 * len(own) >= PERCENT * n:
            whole = len(own) == n
            sums = (int(mix(own).sum().view(np.int64)), int(mix(own ^ np.uint64(0x9E3779B97F4A7C15)).sum().view(np.int64))) if whole else (key, -1)
            hashes = [int(mix(own + np.uint64(seed << 40)).min().view(np.int64)) for seed in range(1, LEADERS + 1)]
            out.append((key, n, own.view(np.int64), *sums, hashes))
        else:
            out.append((key, n, None, None, None, None))
    shape = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.list_(pa.int64())]
    names = ["doc_id", "n_shingles", "shared", "sum", "sum2", "hashes"]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), shape)], names=names)


def linked(a_size, b_size, overlap):
    """Whether two sets of these sizes and this overlap are similar enough."""
    return 100 * overlap >= PERCENT * (a_size + b_size - overlap)


def true_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs(a, b)`` whose sets are similar enough, each counted in full."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n{name}"), F.col("shared").alias(f"s{name}"))
    overlap = F.size(F.array_intersect("sa", "sb"))
    return (pairs.distinct().join(side("a"), "a").join(side("b"), "b")
            .where(linked(F.col("na"), F.col("nb"), overlap)).select("a", "b"))


def leader_links(sets: DataFrame) -> DataFrame:
    """Links between each text and the smallest id with an equal min-hash."""
    hashed = sets.select("doc_id", F.posexplode("hashes").alias("i", "hash"))
    leaders = hashed.groupBy("i", "hash").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    return true_links(hashed.join(leaders, ["i", "hash"]).select(F.col("doc_id").alias("a"), "b").where("a <> b"), sets)


class Nodes:
    """Nodes of one level of a signature tree, each over some texts.

    ``bits`` combines the bitmaps of a node's texts. ``extra`` is the most
    shingles that share a bit with another of their text, ``low`` and ``high``
    are the smallest and largest set, and ``label`` is the texts' group, or
    None if there are several.
    """

    def __init__(self, bits, extra, low, high, label):
        self.bits, self.extra, self.low, self.high, self.label = bits, extra, low, high, label

    def above(self, width: int) -> Nodes:
        """The parents of each ``width`` nodes."""
        at = np.arange(0, len(self.low), width)
        one = np.equal(np.repeat(self.label[at], width)[:len(self.label)], self.label)
        return Nodes(np.maximum.reduceat(self.bits, at, axis=0), np.maximum.reduceat(self.extra, at), np.minimum.reduceat(self.low, at),
                     np.maximum.reduceat(self.high, at), np.where(np.logical_and.reduceat(one, at), self.label[at], -1))

    def part(self, rows: slice) -> Nodes:
        return Nodes(self.bits[rows], self.extra[rows], self.low[rows], self.high[rows], self.label[rows])

    def may_link(self, other: Nodes) -> np.ndarray:
        """For each pair of nodes, whether texts of different groups below them could be similar enough."""
        overlap = self.bits @ other.bits.T + np.minimum.outer(self.extra, other.extra)
        overlap = np.minimum(overlap, np.minimum.outer(self.high, other.high))
        one_group = np.equal.outer(self.label, other.label) & (self.label >= 0)[:, None]
        return linked(self.low[:, None], other.low[None], overlap) & ~one_group


_TREE = """tree long, ids array<long>, labels array<long>, sizes array<long>, extra array<long>, bits binary,
    keys array<struct<key: long, rest: long, low: long, high: long>>"""
_KEYS = pa.list_(pa.struct([(name, pa.int64()) for name in ("key", "rest", "low", "high")]))


def grow_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a tree from rows of (doc_id, label, n_shingles, shared, keys), which come in order.

    A tree also lists its texts' ``keys``, each with the most shingles that a
    text has from there on and the range of the sizes of the texts that have it.
    """
    task = TaskContext.get()
    tree = task.partitionId() << 32 if task else 0
    for batch in batches:
        for start in range(0, len(batch), LEAF * FAN):
            rows = batch.slice(start, LEAF * FAN).to_pydict()
            bits = np.zeros((len(rows["doc_id"]), _BITS), dtype=bool)
            keys: dict[int, list[int]] = {}
            for i, (shared, own, n) in enumerate(zip(rows["shared"], rows["keys"], rows["n_shingles"])):
                bits[i, np.array(shared, np.int64).view(np.uint64) % np.uint64(_BITS)] = True
                for x in own:
                    rest, low, high = keys.get(x["key"], (0, n, n))
                    keys[x["key"]] = [max(rest, x["rest"]), min(low, n), max(high, n)]
            extra = [len(s) - int(n) for s, n in zip(rows["shared"], bits.sum(axis=1))]
            found = [{"key": k, "rest": v[0], "low": v[1], "high": v[2]} for k, v in keys.items()]
            yield pa.record_batch({"tree": [tree], "ids": [rows["doc_id"]], "labels": [rows["label"]], "sizes": [rows["n_shingles"]],
                                   "extra": [extra], "bits": [np.packbits(bits).tobytes()], "keys": pa.array([found], _KEYS)})
            tree += 1


def walk_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of texts that may be linked, from walking pairs of trees together."""

    def texts(tree: dict) -> Nodes:
        bits = np.unpackbits(np.frombuffer(tree["bits"], np.uint8)).reshape(-1, _BITS).astype(np.float32)
        sizes = np.array(tree["sizes"])
        return Nodes(bits, np.array(tree["extra"]), sizes, sizes, np.array(tree["labels"]))

    for batch in batches:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for i in range(len(batch)):
            a, b = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
            left, right = texts(a), texts(b)
            leaves, others = left.above(LEAF), right.above(LEAF)
            if not leaves.above(FAN).may_link(others.above(FAN)).any():
                continue
            for x, y in np.argwhere(leaves.may_link(others)) * LEAF:
                m, n = np.nonzero(left.part(slice(x, x + LEAF)).may_link(right.part(slice(y, y + LEAF))))
                found.append((np.array(a["ids"])[m + x], np.array(b["ids"])[n + y]))
        first, second = (np.concatenate(x) for x in zip(*found))
        yield pa.record_batch({"a": np.maximum(first, second), "b": np.minimum(first, second)})


def remaining_links(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """All links (a, b) between texts that ``groups(node, component)`` does not connect yet.

    Linked texts share one of the first n - ceil(0.75 n) + 1 shingles of either
    set, counted from the rarest; those that occur once come first and are
    skipped. From the first shingle that two texts share, the overlap is at most
    what is left of either. Only shingles that different groups share count.
    """
    rows = sets.join(groups, sets["doc_id"] == groups["node"], "left").select(
        F.coalesce("component", "doc_id").alias("label"), "doc_id", "n_shingles", "shared")
    n, known = F.col("n_shingles"), F.size("shared")
    first = (n - F.ceil(n * PERCENT / 100) + 1 - (n - known)).cast("int")
    keys = rows.where(first > 0).select("label", "doc_id", known.alias("known"), F.posexplode(F.slice("shared", F.lit(1), first)).alias("at", "key"))
    across = keys.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("key")
    own = keys.join(across, "key").groupBy("doc_id").agg(
        F.collect_list(F.struct("key", (F.col("known") - F.col("at")).cast("long").alias("rest"))).alias("keys"))
    trees = materialize(rows.join(own, "doc_id").select("doc_id", "label", "n_shingles", "shared", "keys")
                        .repartitionByRange("n_shingles", "doc_id").sortWithinPartitions("n_shingles", "label").mapInArrow(grow_trees, _TREE))
    at = trees.select("tree", F.inline("keys"))
    other = at.select(F.col("tree").alias("tree2"), "key", *(F.col(c).alias(f"{c}2") for c in ("rest", "low", "high")))
    sizes = (100 * F.col("high") >= PERCENT * F.col("low2")) & (100 * F.col("high2") >= PERCENT * F.col("low"))
    pairs = materialize(at.join(other, "key").where("tree <= tree2").where(sizes & linked(F.col("low"), F.col("low2"), F.least("rest", "rest2")))
                        .select("tree", "tree2").distinct())
    whole = lambda name, column: trees.select(F.col("tree").alias(name), F.struct(*trees.columns[1:-1]).alias(column))
    walks = 1 + pairs.count() // PAIRS_A_TASK
    found = (pairs.join(whole("tree", "a"), "tree").join(whole("tree2", "b"), "tree2").select("a", "b")
             .repartition(walks).mapInArrow(walk_trees, "a long, b long"))
    return true_links(found.where("a <> b"), sets)


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row; ``key`` is a unique integer.

    ``component_id`` is the smallest id that links lead to from a text, its own
    included. Null texts and those without words have an empty set and no link.
    """
    ship_code(docs.sparkSession)
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    parts = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES
    counted = (rows.mapInArrow(send_shingles(parts), _PARCEL).repartition(parts, "part").sortWithinPartitions("part")
               .mapInArrow(one_at_a_time(count_shingles, 0), _PARCEL))
    sets = materialize(counted.repartition(parts, "block").sortWithinPartitions("block")
                       .mapInArrow(one_at_a_time(shared_sets, 1), _SETS))
    able = sets.where("shared is not null")
    same = (able.groupBy("n_shingles", "sum", "sum2").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
            .select("n_shingles", "sum", "sum2", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    salted = able.select("doc_id", "n_shingles", "sum", "sum2", F.pmod(F.hash("doc_id"), F.lit(SALTS)).alias("salt"))
    copies = materialize(salted.join(same, ["n_shingles", "sum", "sum2", "salt"], "left").select("doc_id", F.coalesce("first", "doc_id").alias("first")))
    distinct = able.join(copies.where("doc_id = first").select("doc_id"), "doc_id")
    links = materialize(leader_links(distinct))
    more = remaining_links(distinct, connected_components(links))
    groups = connected_components(links.unionByName(more))
    component = copies.join(groups, copies["first"] == groups["node"], "left").select("doc_id", F.coalesce("component", "first").alias("found"))
    return (sets.select("doc_id", "n_shingles").join(component, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("found", "doc_id").alias("component_id")))
