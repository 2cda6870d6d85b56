"""Toxicity scores from the nearest labelled examples.

Labelled texts become TF-IDF vectors over all their words, in which a word
weighs more the more it tells the two labels apart. A document's exact nearest
examples by cosine are found for many documents at a time: the words that most
examples have through one product of matrices, the others through an inverted
index. Their votes, weighted by squared cosine and by how common each label is,
give the score, and the examples themselves are the evidence for it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.rows import field, pack_row, packed_schema, unpacked
from keyflow.session import bound_batches, ship_code

#: Learning uses at most so many examples of each label, those with the smallest hashes of their keys.
EXAMPLES_PER_LABEL = 4000
NEIGHBOURS = 15
#: So many of the most frequent words are held as a full matrix.
_COMMON = 512
#: Documents that are compared with all examples at a time.
_TOGETHER = 64
_WORD = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


class NeighbourIndex:
    """Exact cosine search over labelled word counts.

    ``examples`` holds (key, label, {word: count}); ``weight`` has the number of
    labelled texts that an example of each label stands for.
    """

    def __init__(self, examples: list[tuple[int, int, dict[str, int]]], weight: dict[int, float]):
        examples = sorted(examples, key=lambda e: e[0])
        self.keys = [e[0] for e in examples]
        self.labels = np.array([e[1] for e in examples], np.int64)
        self.votes = np.array([weight[e[1]] for e in examples], float)
        frequency = Counter(word for e in examples for word in e[2])
        self.column = {word: i for i, (word, _) in enumerate(frequency.most_common())}
        size = np.array([len(e[2]) for e in examples], np.int64)
        owner = np.repeat(np.arange(len(examples), dtype=np.int32), size)
        column = np.fromiter((self.column[w] for e in examples for w in e[2]), np.int32, len(owner))
        count = np.fromiter((n for e in examples for n in e[2].values()), float, len(owner))
        self.weights = self.word_weights(owner, column)
        value = (1 + np.log(count)) * self.weights[column]
        value /= np.sqrt(np.bincount(owner, value * value, len(examples)))[owner]
        order = np.argsort(column, kind="stable")
        self.owner, self.value = owner[order], value[order]
        self.bounds = np.searchsorted(column[order], np.arange(len(self.column) + 1))
        self.common = np.zeros((min(_COMMON, len(self.column)), len(examples)))
        often = column < len(self.common)
        self.common[column[often], owner[often]] = value[often]
        if not examples:
            self.default = 0.0
            return
        # What to say of a text without any of the words: the rate among such examples, with one average text added.
        silent, rate = size == 0, self.votes[self.labels == 1].sum() / self.votes.sum()
        self.default = float((self.votes[silent & (self.labels == 1)].sum() + rate) / (self.votes[silent].sum() + 1))

    def word_weights(self, owner: np.ndarray, column: np.ndarray) -> np.ndarray:
        """Each word's inverse document frequency times its link with the label.

        The link is one more than chi-squared: about 2 by chance, and never 0,
        so that no word is left out.
        """
        toxic = self.labels[owner] == 1
        a, b = (np.bincount(column[x], minlength=len(self.column)) for x in (toxic, ~toxic))
        n, n_toxic = len(self.labels), int((self.labels == 1).sum())
        gap = a * (n - n_toxic - b) - b * (n_toxic - a)
        link = n * gap.astype(float)**2 / (max(n_toxic * (n - n_toxic), 1) * (a + b) * np.maximum(n - a - b, 0.5))
        return np.log(1 + self.votes.sum() / np.bincount(column, self.votes[owner], len(self.column))) * (1 + link)

    @property
    def postings(self) -> dict[str, tuple[np.ndarray, np.ndarray, float]]:
        """Of each word, the examples that have it, its weights there and the largest of them."""
        part = lambda i: slice(self.bounds[i], self.bounds[i + 1])
        return {word: (self.owner[part(i)], self.value[part(i)], self.value[part(i)].max()) for word, i in self.column.items()}

    def known(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """The columns of a text's words that examples have, and their weights in its vector."""
        column = np.fromiter(map(self.column.get, counts, repeat(-1)), np.int32, len(counts))
        count = np.fromiter(counts.values(), float, len(counts))[column >= 0]
        column = column[column >= 0]
        value = (1 + np.log(count)) * self.weights[column]
        return column, value / np.sqrt(value @ value) if len(value) else value

    def vector(self, counts: dict[str, int]) -> dict[str, float]:
        return dict(zip((w for w in counts if w in self.column), self.known(counts)[1].tolist()))

    def cosines(self, texts: list[dict[str, int]]) -> np.ndarray:
        """The cosine of every text with every example."""
        often, rare = np.zeros((len(texts), len(self.common))), np.zeros((len(texts), len(self.keys)))
        for i, counts in enumerate(texts):
            column, value = self.known(counts)
            here = column < len(self.common)
            often[i, column[here]] = value[here]
            column, value = column[~here], value[~here]
            start, size = self.bounds[column], self.bounds[column + 1] - self.bounds[column]
            at = np.repeat(start - np.cumsum(size) + size, size)
            at += np.arange(len(at))
            share = np.repeat(value, size)
            share *= self.value.take(at)
            rare[i] = np.bincount(self.owner.take(at), share, len(self.keys))
        rare += often @ self.common
        return rare

    def nearest(self, counts: dict[str, int], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of largest cosine above 0 and their cosines, ties to the smallest key."""
        return self.largest(self.cosines([counts])[0], k)

    def largest(self, score: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        bar = np.partition(score, -k)[-k] if len(score) > k else 0.0
        near = np.flatnonzero((score >= bar - 1e-9) & (score > 0))
        best = near[np.argsort(-np.round(score[near], 12), kind="stable")[:k]]
        return best, score[best]

    def scores(self, texts: Iterable[dict[str, int]]) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """For each text the chance that it is toxic, with its nearest examples and their cosines."""
        texts = iter(texts)
        while some := list(islice(texts, _TOGETHER)):
            for row in self.cosines(some):
                best, near = self.largest(row)
                if not len(best):
                    yield self.default, best, near
                    continue
                votes = near * near * self.votes[best]
                usual = self.votes.mean() / 2  # half a vote for the default, which decides where all examples are far
                toxic = votes[self.labels[best] == 1].sum()
                yield float((toxic + usual * self.default) / (votes.sum() + usual)), best, near


def learn(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic",
          per_label: int = EXAMPLES_PER_LABEL) -> NeighbourIndex:
    """Build the index from the texts of ``docs`` that ``labels`` marks 0 or 1.

    Other labels, and examples with a null text, are left out. Every word of an
    example counts. Without examples every text will score 0.
    """
    ship_code(docs.sparkSession)
    bound_batches(docs.sparkSession)
    marked = labels.select(F.col(key).cast("long").alias("key"), F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    all_of = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    order = Window.partitionBy("label").orderBy(F.xxhash64("key"), "key")
    chosen = marked.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_label).drop("n")
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    sample = texts.join(F.broadcast(chosen), "key").select("key", "text", "label")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [None if t is None else list(Counter(words(t)).items()) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(counts, pa.map_(pa.string(), pa.int64()))],
                                  names=["key", "label", "counts"])

    found = sample.mapInArrow(count, "key long, label int, counts map<string,long>").toArrow()
    size = Counter(found["label"].to_pylist())
    examples, known = [], {}  # one string a word, however many examples have it
    for batch in found.to_batches(max_chunksize=256):
        for i, mark, counts in zip(*(c.to_pylist() for c in batch.columns)):
            if counts is not None:
                examples.append((i, mark, {known.setdefault(w, w): n for w, n in counts}))
    return NeighbourIndex(examples, {label: all_of[label] / n for label, n in size.items()})


def score_toxicity(docs: DataFrame, index: NeighbourIndex, *, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1 and its ``evidence``.

    Whole texts are scored by their words alone. ``evidence`` lists up to three
    nearest examples with their keys, labels and cosines; it is empty for a text
    without any word of the examples, which gets the rate among examples without
    words, as null and empty texts do. Columns of these names are replaced.
    """
    ship_code(docs.sparkSession)
    bound_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(index)
    kind = "array<struct<key:bigint,toxic:int,similarity:double>>"
    shape = pa.list_(pa.struct([("key", pa.int64()), ("toxic", pa.int32()), ("similarity", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = sent.value
        for batch in batches:
            scores, evidence = [], []
            counts = (Counter(words(value.as_py())) for value in field(batch.column(0), text))
            for score, best, near in index.scores(counts):
                scores.append(score)
                evidence.append([{"key": index.keys[i], "toxic": int(index.labels[i]), "similarity": float(s)}
                                 for i, s in zip(best[:3], near)])
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64()), pa.array(evidence, shape)],
                                  names=["row", "toxicity", "evidence"])

    packed = pack_row(docs, without=("toxicity", "evidence"))
    return (packed.mapInArrow(run, packed_schema(packed, f"toxicity double, evidence {kind}"))
            .select(*unpacked(docs, "toxicity", "evidence"), "toxicity", "evidence"))
