"""Near-duplicate groups by 64-bit fingerprints whose Hamming distance is small.

A text's fingerprint keeps the bits that more than half of its shingles' hashes
have, so texts with mostly equal shingles differ in few bits. All pairs within
the distance are found through vantage-point trees:

* Two fingerprints within 3 bits differ by at most 1 bit in one of their halves.
  Each half therefore has a tree of its own, with a narrow search radius.
* The upper levels of a tree cut the table into shards. A level compares every
  half with one vantage point and parts them at the median distance. A
  fingerprint lives in one shard and also visits those that its radius reaches.
* Inside a shard the tree goes on, and branches that the triangle inequality
  rules out are never compared.

Equal fingerprints are folded first, and a shard returns links that connect its
groups, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.components import connected_components
from keyflow.llm.words import slices
from keyflow.session import bound_batches, materialize, ship_code

SHINGLE = 3
SEED = 42
#: Bits in which linked fingerprints may differ.
DISTANCE = 3
#: Fingerprints that live in one shard.
SHARD = 1 << 15
#: Pairs compared at a time.
BLOCK = 1 << 20
#: Parts into which a group of equal fingerprints is dealt.
SALTS = 32

_HALVES = [np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF00000000)]
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_VANTAGE = np.random.default_rng(7).integers(0, 1 << 64, 64, dtype=np.uint64)
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes | None) -> list[int]:
    """XXH64 of every run of three words, A-Z read as a-z; of all words if there are fewer."""
    words = (text or b"").lower().split()
    line = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda at, n: at + 1 + n))
    if len(words) <= SHINGLE:
        return [xxhash.xxh64_intdigest(line, SEED)] if words else []
    starts = [0, *(end + 1 for end in ends)]
    return [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends[SHINGLE - 1:])]


def majority_bits(hashes: np.ndarray) -> int:
    """The bits that more than half of the hashes have; 0 without hashes."""
    counts = np.zeros((8, 8), np.int64)
    for bit in range(8):  # each byte of a sum counts one bit, so at most 255 hashes are added at a time
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, np.arange(0, len(hashes), 255)) if len(hashes) else np.zeros(0, np.uint64)
        counts[:, bit] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts.reshape(-1) > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, fingerprint) from rows of (id, text)."""
    for batch in batches:
        texts = batch.column(1).cast(pa.large_string()).cast(pa.large_binary())
        for start, stop in slices(batch.column(1)):
            found = [majority_bits(np.array(shingle_hashes(t.as_py()), np.uint64)) for t in texts.slice(start, stop - start)]
            yield pa.record_batch({"id": batch.column(0).slice(start, stop - start), "fingerprint": pa.array(found, pa.int64())})


def deal_to_shards(medians: list[list[int]]):
    """Send each (fingerprint, id) to the shard it lives in and to later ones that its radius reaches."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy().view(np.uint64)
            for half, levels in enumerate(medians):
                row = np.arange(len(prints))
                home = np.zeros(len(prints), np.int64)
                shard = home.copy()
                for level, median in enumerate(levels):
                    away = np.bitwise_count((prints ^ _VANTAGE[level]) & _HALVES[half])[row].astype(np.int64)
                    far = (away > median).astype(np.int64)
                    both = np.flatnonzero((away == median) | (away == median + 1))
                    home = np.append(2 * home + far, (2 * home + far)[both])
                    shard = np.append(2 * shard + far, (2 * shard + 1 - far)[both])
                    row = np.append(row, row[both])
                kept = shard >= home  # a pair meets in the later of its two shards
                row, shard, home = row[kept], shard[kept], home[kept]
                yield pa.record_batch({"shard": 2 * shard + half, "fingerprint": batch.column(0).take(pa.array(row)),
                                       "id": batch.column(1).take(pa.array(row)), "lives": shard == home})

    return deal


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between each node and the smallest one it is connected with."""
    nodes, ends = np.unique(np.append(a, b), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while (label[a] != label[b]).any():
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label = label[label]
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def search_tree(points: np.ndarray, others: np.ndarray, half: np.uint64) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of fingerprints in ``points`` and ``others`` within the distance and 1 bit apart in ``half``.

    Both go down the tree together. At each node a vantage point parts the
    points at their median distance, and the others follow into each side that
    they can reach.
    """
    random = np.random.default_rng(len(points))
    nodes = [(np.arange(len(points)), np.arange(len(others)))]
    while nodes:
        p, o = nodes.pop()
        if not len(p) or not len(o):
            continue
        sides = None
        for bits, radius in ((half, 1), (_ALL, DISTANCE)) if len(p) * len(o) > BLOCK else ():
            vantage = points[random.choice(p)]
            near, away = (np.bitwise_count((x ^ vantage) & bits).astype(np.int64) for x in (points[p], others[o]))
            median = min(int(np.median(near)), int(near.max()) - 1)
            left = near <= median
            if 0.05 < left.mean() < 0.95:
                sides = [(p[left], o[away - radius <= median]), (p[~left], o[away + radius > median])]
                break
        if sides:
            nodes += sides
            continue
        step = max(1, BLOCK // len(o))
        for at in range(0, len(p), step):
            x, y = np.nonzero(np.bitwise_count(points[p[at:at + step], None] ^ others[o]) <= DISTANCE)
            yield p[at:at + step][x], o[y]


def link_shard(key: tuple, rows: pa.Table) -> pa.Table:
    """Links (a, b) that connect the linked fingerprints of one shard with its visitors and each other."""
    prints = rows["fingerprint"].to_numpy().view(np.uint64)
    ids, lives = rows["id"].to_numpy(), rows["lives"].to_numpy()
    links = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for a, b in search_tree(prints[lives], prints, _HALVES[key[0].as_py() % 2]):
        links.append(spanning_links(ids[lives][a], ids[b]))
    a, b = spanning_links(*(np.concatenate(side) for side in zip(*links)))
    return pa.table({"a": a, "b": b})


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row; ``key`` is an integer.

    ``fingerprint`` is written as 16 hex digits. ``component_id`` is the smallest
    id that links lead to, the row's own included. Null texts and those without
    words have the fingerprint zero and are linked like any other; rows that
    share an id stay separate rows. Other columns are not returned, and an empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    ship_code(spark)
    bound_batches(spark)
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    prints = materialize(rows.mapInArrow(fingerprint_texts, "id long, fingerprint long"))
    folded = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("id"), F.count("*").alias("n")))
    levels = max(0, ceil(log2(max(1, folded.count()) / SHARD)))
    away = [F.percentile_approx(F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(int(v.view(np.int64)))).bitwiseAND(F.lit(int(half.view(np.int64))))), 0.5)
            for half in _HALVES for v in _VANTAGE[:levels]]
    medians = [int(m or 0) for m in folded.agg(*away).first()] if away else []
    links = (folded.select("fingerprint", "id")
             .mapInArrow(deal_to_shards([medians[:levels], medians[levels:]]), "shard long, fingerprint long, id long, lives boolean")
             .groupBy("shard").applyInArrow(link_shard, "a long, b long"))
    groups = connected_components(links)
    known = (folded.join(groups, folded["id"] == groups["node"], "left").where("n > 1 or component is not null")
             .select("fingerprint", F.coalesce("component", "id").alias("component"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    return (prints.withColumn("salt", F.pmod(F.hash("id"), F.lit(SALTS))).join(known, ["fingerprint", "salt"], "left")
            .select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.coalesce("component", "id").alias("component_id")))
