"""Nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned from a sample turns vectors into 64-bit codes whose Hamming
distance follows their distance. Each block of the index keeps one table for
each quarter of the codes. Two codes within Hamming distance r agree in some
quarter up to r // 4 bits, so probing the four tables that far retrieves every
code within r. The vectors found are then ranked by their true distance.
Vectors and queries meet block by block, so no task holds all of either.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.session import ship_code

BITS, PARTS = 64, 4
#: The codes and the search radius are learned from so many vectors, those with the smallest hashes of their ids.
SAMPLE = 10_000
INDEX_BLOCK, QUERY_BLOCK = 16_384, 2_048
#: Share of the sample's true neighbours that must lie within the search radius.
TARGET = 0.985
_POPCOUNT = np.array([bin(i).count("1") for i in range(1 << 16)], np.uint8)


@dataclass
class Codes:
    mean: np.ndarray
    axes: np.ndarray  # (dimensions, BITS)
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """(n, PARTS) 16-bit quarters of each vector's code."""
        return np.packbits((vectors - self.mean) @ self.axes > 0, axis=1).view(np.uint16)


def hamming(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _POPCOUNT[a ^ b].sum(axis=-1, dtype=np.int64)


def learn_codes(sample: np.ndarray, k: int, target: float = TARGET, rounds: int = 30) -> Codes:
    """Rotate principal axes until signs lose least, and find the radius that holds the true neighbours.

    Vectors of fewer dimensions than the code has bits are first spread over
    that many random directions.
    """
    rng = np.random.default_rng(7)
    mean, dims = sample.mean(axis=0), sample.shape[1]
    _, _, axes = np.linalg.svd(sample - mean, full_matrices=False)
    axes = axes[:BITS].T
    if axes.shape[1] < BITS:
        axes = axes @ np.linalg.qr(rng.normal(size=(BITS, axes.shape[1])))[0].T
    flat = (sample - mean) @ axes
    turn = np.linalg.qr(rng.normal(size=(BITS, BITS)))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (u @ v).T
    codes = Codes(mean, axes @ turn, BITS)
    own = codes.encode(sample)
    distances = []
    for i in range(0, len(sample), max(1, len(sample) // 300)):
        gap = ((sample - sample[i]) ** 2).sum(axis=1)
        gap[i] = np.inf
        near = np.argsort(gap)[:min(k, len(sample) - 1)]
        distances.extend(hamming(own[near], own[i]))
    codes.radius = int(np.ceil(np.quantile(distances, target))) if distances else BITS
    return codes


class Tables:
    """One block of the index: for each quarter of the codes, the rows by its value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.parts = []
        for part in codes.T:
            order = np.argsort(part, kind="stable")
            values, first = np.unique(part[order], return_index=True)
            self.parts.append((values, np.append(first, len(part)), order))

    def within(self, query: np.ndarray, radius: int) -> np.ndarray:
        """The rows whose codes lie within ``radius`` of ``query``."""
        found = np.zeros(len(self.codes), dtype=bool)
        for (values, first, order), part in zip(self.parts, query):
            hit = _POPCOUNT[values ^ part] <= radius // PARTS
            found[order[np.repeat(hit, np.diff(first))]] = True
        rows = np.flatnonzero(found)
        return rows[hamming(self.codes[rows], query) <= radius]


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, codes: Codes, k: int):
    """(query, id, distance) of the ``k`` nearest vectors found for each query, itself left out.

    Where fewer than ``k`` lie within the radius, it grows until enough do.
    """
    tables, out = Tables(codes.encode(vectors)), []
    for query_id, query, code in zip(query_ids, queries, codes.encode(queries)):
        radius = codes.radius
        while True:
            rows = tables.within(code, radius)
            rows = rows[ids[rows] != query_id]
            if len(rows) >= k or radius >= BITS:
                break
            radius += PARTS
        gap = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[rows], gap))[:k]
        out.append((np.full(len(best), query_id), ids[rows][best], gap[best]))
    return [np.concatenate(x) for x in zip(*out)]


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector of doubles) of the rows that can take part.

    Null vectors, those with a null or non-finite component and those of only
    zeros are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("vector").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, *, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest ``vectors`` of each of the ``queries``: (query_id, rank, vec_id, score).

    ``score`` is the Euclidean distance; ties go to the smaller id. A query does
    not find the row with its own id. Rows that cannot take part (see
    ``usable``), or whose length is not the most common one, are left out.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    rows, asked = usable(vectors, key, vector), usable(queries, key, vector)
    schema = "query_id long, vec_id long, score double"
    lengths = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").limit(1).collect()
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dims, total = lengths[0]
    rows, asked = (x.where(F.size("vector") == dims) for x in (rows, asked))
    chosen = rows.select("id").orderBy(F.xxhash64("id"), "id").limit(SAMPLE)
    sample = rows.join(F.broadcast(chosen), "id", "left_semi").limit(SAMPLE).toArrow()
    codes = learn_codes(matrix(sample["vector"], dims), k)
    index_blocks, query_blocks = -(-total // INDEX_BLOCK), max(1, -(-asked.count() // QUERY_BLOCK))
    deal = lambda df, own, n, other, m: df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n))).withColumn(
        other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))))
    index = deal(rows, "block", index_blocks, "part", query_blocks)
    asked = deal(asked, "part", query_blocks, "block", index_blocks)

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(index) or not len(asked):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        found = search_block(index["id"].to_numpy(), matrix(index["vector"], dims), asked["id"].to_numpy(),
                             matrix(asked["vector"], dims), codes, k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    found = index.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(search, schema)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
