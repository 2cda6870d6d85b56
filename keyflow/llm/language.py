"""Language identification by naive Bayes over hashed character n-grams.

Counts of hashed 1- to 3-character sequences per language give a matrix of log
probabilities of fixed size, which is broadcast. Texts are scored in NumPy by
summing the matrix rows of their sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.rows import field, pack_row, packed_schema, unpacked
from keyflow.llm.words import slices
from keyflow.session import bound_batches, ship_code

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
#: Learning uses at most so many texts of each language, chosen by a hash of their ids.
TEXTS_PER_LANGUAGE = 1000
MAX_LANGUAGES = 500
#: A text's evidence counts as that of so many characters at most, so that scores stay graded.
EVIDENCE = 40
UNKNOWN = "und"
_SLICE = 1 << 19
_MULTIPLIERS = np.array([2654435761, 2246822519, 3266489917], np.uint32)


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # (languages, BUCKETS) log probabilities


def grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, bucket, is a letter) of every n-gram, in parts of bounded size; a long text spans several.

    Texts are lower-cased, and all but letters reads as one space.
    """
    for start, stop in slices(texts, _SLICE):
        values = [(v or "").lower() for v in texts.slice(start, stop - start).to_pylist()]
        rows = np.repeat(np.arange(start, stop), [len(v) + 1 for v in values])
        chars = np.frombuffer("\n".join([*values, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        for at in range(0, len(chars), _SLICE):
            part, row = chars[at:at + _SLICE + 2], rows[at:at + _SLICE + 2]
            letter = is_letter(part)
            code = np.where(letter, part, 32).astype(np.uint32)
            value = np.zeros(len(code), np.uint32)
            for n in ORDERS:
                size = min(len(code) - n + 1, _SLICE)
                if size <= 0:
                    break
                value = value[:size] * np.uint32(31) + code[n - 1:n - 1 + size] * _MULTIPLIERS[n - 1]
                same = (row[:size] == row[n - 1:n - 1 + size]) & letter[:size]
                bucket = ((value ^ (value >> np.uint32(15))) * np.uint32(2246822519)) >> np.uint32(17)
                yield row[:size][same], bucket[same].astype(np.int64), n


_ASCII = np.array([chr(i).isalpha() for i in range(0x250)])


def is_letter(chars: np.ndarray) -> np.ndarray:
    """Which code points are letters."""
    known = chars < len(_ASCII)
    letter = known & _ASCII[np.where(known, chars, 0)]
    if not known.all():
        others, where = np.unique(chars[~known], return_inverse=True)
        letter[~known] = np.array([chr(c).isalpha() for c in others.tolist()])[where]
    return letter


def learn(docs: DataFrame, *, key: str = "doc_id", text: str = "text", language: str = "lang",
          texts_per_language: int = TEXTS_PER_LANGUAGE) -> Model:
    """Fit the model on rows that have a text and a language.

    At most ``texts_per_language`` texts of each language take part, those with
    the smallest hashes of their keys. Every language present is learned; more
    than ``MAX_LANGUAGES`` is an error. Without any, all texts will be ``und``.
    """
    ship_code(docs.sparkSession)
    bound_batches(docs.sparkSession)
    labelled = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("language"))
    order = Window.partitionBy("language").orderBy(F.xxhash64("key"), "key")
    chosen = (labelled.select("key", "language").withColumn("n", F.row_number().over(order))
              .where(F.col("n") <= texts_per_language).select("key", "language"))
    languages = sorted(r[0] for r in chosen.select("language").distinct().limit(MAX_LANGUAGES + 1).collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not languages:
        return Model([], np.zeros((0, BUCKETS), np.float32))
    number = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(languages) * BUCKETS, np.int64)
        for batch in batches:
            base = np.array([number[x] for x in batch.column(1).to_pylist()], np.int64) * BUCKETS
            for row, bucket, _ in grams(batch.column(0)):
                total += np.bincount(base[row] + bucket, minlength=len(total))
        cell = np.flatnonzero(total)
        yield pa.record_batch({"cell": cell, "n": total[cell]})

    counts = (labelled.join(F.broadcast(chosen), ["key", "language"], "left_semi").select("text", "language")
              .mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    matrix = np.full(len(languages) * BUCKETS, 0.5)
    matrix[counts["cell"].to_numpy(np.int64)] += counts["n"].to_numpy(np.float64)
    matrix = matrix.reshape(len(languages), BUCKETS)
    return Model(languages, np.log(matrix / matrix.sum(axis=1, keepdims=True)).astype(np.float32))


def identify(docs: DataFrame, model: Model, *, text: str = "text") -> DataFrame:
    """``docs`` with the predicted ``lang_pred`` and its ``score`` from 0 to 1.

    Whole texts are scored. A null text, or one without a letter, gets ``und``
    and score 0. Columns of the input with these two names are replaced.
    """
    spark = docs.sparkSession
    ship_code(spark)
    bound_batches(spark)
    sent = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            if not model.languages:
                yield pa.record_batch([batch.column(0), pa.array([UNKNOWN] * len(batch)), pa.array([0.0] * len(batch), pa.float64())],
                                      names=["row", "lang_pred", "score"])
                continue
            total, letters = np.zeros((len(model.languages), len(batch))), np.zeros(len(batch))
            for row, bucket, n in grams(field(batch.column(0), text)):
                if not len(row):
                    continue
                first = np.flatnonzero(np.diff(row, prepend=-1))
                for i, weights in enumerate(model.weights):
                    total[i, row[first]] += np.add.reduceat(weights[bucket], first, dtype=np.float64)
                if n == 1:
                    letters[row[first]] += np.diff(np.append(first, len(row)))
            total *= np.minimum(1, EVIDENCE / np.maximum(letters, 1))
            total -= total.max(axis=0, initial=-np.inf)
            share = np.exp(total)
            best = np.where(letters > 0, share.argmax(axis=0), len(model.languages))
            value = np.where(letters > 0, share.max(axis=0) / share.sum(axis=0), 0.0)
            yield pa.record_batch([batch.column(0), pa.array(names[best], pa.string()), pa.array(value)],
                                  names=["row", "lang_pred", "score"])

    packed = pack_row(docs, without=("lang_pred", "score"))
    return (packed.mapInArrow(score, packed_schema(packed, "lang_pred string, score double"))
            .select(*unpacked(docs, "lang_pred", "score"), "lang_pred", "score"))
