"""Ranked search over whole texts through an inverted index.

Each index row is a segment: the postings of a few megabytes of texts. A query
runs over a segment in two ways at once. The lists of its rare terms are short,
so they are summed into accumulators first. The accumulators then count as one
more list, with known maxima, and the long lists of common terms are read
beside it document by document: runs of documents that cannot reach the best
results so far are skipped in all lists.

Scores are integers, so results do not depend on the order of additions. Terms
are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.words import slices, text_bytes, word_hashes_in_parts, word_spans
from keyflow.session import bound_batches, ship_code

SEGMENT_BYTES = 8 << 20
#: Queries that go over the index together.
QUERIES = 1000
#: Documents that are read or skipped together.
RUN = 64
#: A query's shortest lists are summed first, up to this share of a segment's documents.
SHORT = 0.25

# ASCII letters and digits and all bytes of other characters belong to terms.
_TERM = np.full(256, 0x20, np.uint8)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _TERM[_first:_last + 1] = np.arange(_first, _last + 1)

_SEGMENT = """n_docs long, n_terms long, terms binary, sizes binary, docs binary, lengths binary, places binary, counts binary"""


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of the texts, and where each text's terms begin and end."""
    raw, ends = text_bytes(texts)
    raw = _TERM[raw]
    starts, bounds = word_spans(raw, ends)
    return word_hashes_in_parts(raw, starts, fold_case=True), bounds


def index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a segment from rows of (id, text); texts without terms are left out."""
    for batch in batches:
        for start, stop in slices(batch.column(1), SEGMENT_BYTES):
            hashes, bounds = text_terms(batch.column(1).slice(start, stop - start))
            lengths = np.diff(bounds)
            held = lengths > 0
            if not held.any():
                continue
            ids, lengths = batch.column(0).slice(start, stop - start).to_numpy()[held], lengths[held]
            order = np.argsort(hashes, kind="stable")  # a term's postings stay in the order of the texts
            hashes, place = hashes[order], np.repeat(np.arange(len(ids)), lengths)[order]
            new_term = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
            first = np.flatnonzero(new_term | np.append(True, place[1:] != place[:-1])[:len(hashes)])
            terms = np.flatnonzero(new_term[first])
            yield pa.record_batch({
                "n_docs": [len(ids)], "n_terms": [len(hashes)],
                "terms": [hashes[first[terms]].tobytes()], "sizes": [np.diff(np.append(terms, len(first))).astype(np.uint32).tobytes()],
                "docs": [ids.astype(np.int64).tobytes()], "lengths": [lengths.astype(np.int64).tobytes()],
                "places": [place[first].astype(np.uint32).tobytes()],
                "counts": [np.diff(np.append(first, len(hashes))).astype(np.uint32).tobytes()]})


def write_index(docs: DataFrame, folder: str, *, key: str = "doc_id", text: str = "text") -> None:
    """Write the inverted index of all texts to a new folder; ``key`` is a unique integer."""
    ship_code(docs.sparkSession)
    bound_batches(docs.sparkSession)
    rows = docs.where(F.col(text).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    rows.mapInArrow(index_segments, _SEGMENT).write.parquet(folder)


def expand(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of runs that are given by their start and size."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def term_sizes(vocabulary: np.ndarray):
    """(term, n) for the terms of a sorted vocabulary: in how many texts of each segment they are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, sizes in zip(*(c.to_pylist() for c in batch.columns)):
                terms = np.frombuffer(terms, np.uint64)
                known = np.isin(terms, vocabulary)
                yield pa.record_batch({"term": terms[known].view(np.int64), "n": np.frombuffer(sizes, np.uint32)[known].astype(np.int64)})

    return count


class Segment:
    """The postings of a segment for the terms of a vocabulary, each with the points it adds to its document.

    Postings are grouped into ``runs`` of neighbouring documents, whose largest
    points are known.
    """

    def __init__(self, row: dict, vocabulary: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int):
        read = lambda name, kind: np.frombuffer(row[name], kind)
        terms, sizes = read("terms", np.uint64), read("sizes", np.uint32).astype(np.int64)
        self.docs, self.width = read("docs", np.int64), 1 + len(row["docs"]) // 8 // RUN
        at = np.minimum(np.searchsorted(terms, vocabulary), len(terms) - 1)
        self.sizes = np.where(terms[at] == vocabulary, sizes[at], 0)
        postings = expand((np.cumsum(sizes) - sizes)[at], self.sizes)
        self.places = read("places", np.uint32)[postings].astype(np.int64)
        count = read("counts", np.uint32)[postings].astype(np.int64)
        norm = 10 + 90 * read("lengths", np.int64) * n_docs // n_terms
        self.points = np.repeat(weights, self.sizes) * (1_000_000_000 * count // (1000 * count + 8 * norm[self.places]))
        self.starts = np.cumsum(self.sizes) - self.sizes
        owner = np.repeat(np.arange(len(vocabulary)) * self.width, self.sizes) + self.places // RUN
        self.run_starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[:len(owner)])
        self.run_sizes = np.diff(np.append(self.run_starts, len(owner)))
        self.run_best = np.maximum.reduceat(self.points, self.run_starts) if len(owner) else self.points
        self.runs = owner[self.run_starts] % self.width
        bounds = np.searchsorted(owner[self.run_starts], np.arange(len(vocabulary) + 1) * self.width)
        self.first_run, self.n_runs = bounds[:-1], np.diff(bounds)

    def best(self, terms: np.ndarray, k: int, scores: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The k best of the given results and this segment's documents for a query's terms."""
        terms = terms[np.argsort(self.sizes[terms], kind="stable")]
        short = np.cumsum(self.sizes[terms]) <= SHORT * len(self.docs)
        total = np.zeros(self.width * RUN, np.int64)
        rare = expand(self.starts[terms[short]], self.sizes[terms[short]])
        np.add.at(total, self.places[rare], self.points[rare])
        runs = expand(self.first_run[terms[~short]], self.n_runs[terms[~short]])
        bound = total.reshape(-1, RUN).max(axis=1)
        np.add.at(bound, self.runs[runs], self.run_best[runs])
        known = np.append(scores, total[total > 0])  # sums so far are a floor of the results to beat
        least = max(1, np.partition(known, -k)[-k]) if len(known) >= k else 1
        order = np.argsort(-bound, kind="stable")
        step = 4
        while len(order := order[bound[order] >= least]):
            read, order = order[:step], order[step:]
            chosen = np.zeros(self.width, bool)
            chosen[read] = True
            own = runs[chosen[self.runs[runs]]]
            common = expand(self.run_starts[own], self.run_sizes[own])
            np.add.at(total, self.places[common], self.points[common])
            place = expand(np.sort(read) * RUN, np.full(len(read), RUN))
            place = place[total[place] >= least]
            scores, docs = np.append(scores, total[place]), np.append(docs, self.docs[place])
            top = np.lexsort((docs, -scores))[:k]
            scores, docs = scores[top], docs[top]
            if len(scores) == k:
                least = max(least, scores[-1])
            step *= 2
        return scores, docs


def find_best(queries: list[np.ndarray], vocabulary: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    """(query, doc_id, score) of the k best documents that a task's segments hold for each query."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            for i in range(len(batch)):
                segment = Segment(batch.slice(i, 1).to_pylist()[0], vocabulary, weights, n_docs, n_terms)
                best = [segment.best(terms, k, *found) for terms, found in zip(queries, best)]
        for query, (scores, docs) in enumerate(best):
            if len(docs):
                yield pa.record_batch({"query": np.full(len(docs), query, np.int32), "doc_id": docs, "score": scores})

    return find


def search(spark: SparkSession, folder: str, queries: DataFrame, *, k: int = 10, key: str = "item_id", text: str = "text") -> DataFrame:
    """(key, rank, doc_id, score) of the ``k`` best documents of an index for every query.

    Equal scores go by the smaller doc_id, and documents without a term of the
    query are never returned. Rows of ``queries`` that share a key are one query
    with all their terms; null texts and texts without terms find nothing.
    Queries are read in groups of ``QUERIES``, and each group is one pass over the index.
    """
    ship_code(spark)
    bound_batches(spark)
    index = spark.read.parquet(folder)
    n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    grouped = queries.groupBy(F.col(key).alias("key")).agg(F.collect_set(text).alias("texts"))
    kind = queries.schema[key].dataType.simpleString()
    found = spark.createDataFrame([], f"`{key}` {kind}, doc_id long, score long")
    for group in batched(grouped.toLocalIterator(), QUERIES) if n_terms else ():
        own = [np.unique(text_terms(pa.array(row["texts"], pa.string()))[0]) for row in group]
        vocabulary = np.unique(np.concatenate(own))
        sizes = {r["term"]: r["n"] for r in index.select("terms", "sizes").mapInArrow(term_sizes(vocabulary), "term long, n long")
                 .groupBy("term").agg(F.sum("n").alias("n")).collect()}
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sizes.get(t, 0) + 1))) for t in vocabulary.view(np.int64).tolist()], np.int64)
        best = index.mapInArrow(find_best([np.searchsorted(vocabulary, terms) for terms in own], vocabulary, weights, n_docs, n_terms, k),
                                "query int, doc_id long, score long")
        keys = spark.createDataFrame([(i, row["key"]) for i, row in enumerate(group)], f"query int, `{key}` {kind}")
        found = found.unionByName(best.join(F.broadcast(keys), "query").drop("query"))
    order = Window.partitionBy(key).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(key, "rank", "doc_id", "score")
