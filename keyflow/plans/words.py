"""Word and line jobs over ``text_lines``.

A word is a maximal run of Unicode letters; everything else separates
words, case is kept and no normalization is applied. Repeated lines count
again. Lines are routed by their first code point.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Callable
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import contains_any, first_char, words
from keyflow.operators.custom import apply_table_fn
from keyflow.operators.rows import flat_map, route_index, write_routes
from keyflow.operators.sketches import heavy_hitters
from keyflow.session import materialize, run_dir
from keyflow.sources.tables import read_table
from keyflow.sources.text import read_written_text, write_text, write_text_gzip

FREQUENT_MIN = 100
HEAVY_ERROR = 0.0001
ROUTE_CHARS = ("a", "p", "x")
GZIP_SHARDS = 16
#: Stretches of text that hold whole words in any Unicode form: ASCII letters and everything beyond ASCII.
UNSPLIT = r"[A-Za-z\x{80}-\x{10FFFF}]+"

_WORDS = r"(SELECT line_id, path, unnest(regexp_extract_all(value, '\p{L}+')) AS word FROM text_lines)"

# Occurrences of every word.
WORD_COUNTS_SQL = f"SELECT word, count(*) AS n FROM {_WORDS} GROUP BY word"

# Words occurring at least 100 times.
FREQUENT_WORDS_SQL = f"SELECT word, count(*) AS n FROM {_WORDS} GROUP BY word HAVING count(*) >= 100"

# Word occurrences per source file.
WORD_COUNTS_PER_PATH_SQL = f"SELECT path, word, count(*) AS n FROM {_WORDS} GROUP BY path, word"

# Each word occurrence with its 0-based position in its line.
LINE_WORDS_SQL = r"""
SELECT line_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word
FROM (SELECT line_id, regexp_extract_all(value, '\p{L}+') AS w FROM text_lines)
"""

_BRANCHED = """(SELECT line_id, value,
        CAST(CASE WHEN value = '' THEN 0 WHEN substr(value, 1, 1) <= 'e' THEN 1
                  WHEN substr(value, 1, 1) >= 'x' THEN 2 ELSE 0 END AS INTEGER) AS branch
 FROM text_lines)"""

# Branch of every line by its first code point.
ROUTE_LINES_SQL = f"SELECT line_id, branch FROM {_BRANCHED}"

# Labelled branches merged, keeping labels that contain a, p or x.
ROUTE_AND_MERGE_SQL = f"""
SELECT line_id, branch, label FROM (
  SELECT line_id, branch,
         CASE branch WHEN 0 THEN 'ONE:' || value WHEN 1 THEN 'TWO:' || value
                     ELSE 'THREE:' || repeat(value, 3) END AS label
  FROM {_BRANCHED})
WHERE contains(label, 'a') OR contains(label, 'p') OR contains(label, 'x')
"""

# Lines containing a, p or x.
LINES_CONTAINING_ANY_SQL = """
SELECT line_id, value FROM text_lines
WHERE contains(value, 'a') OR contains(value, 'p') OR contains(value, 'x')
"""

# The bag of line values as counts.
LINE_VALUE_COUNTS_SQL = "SELECT value, count(*) AS n FROM text_lines GROUP BY value"

# Each document's words with their share of it, times the logarithm of how rare they are among documents.
DOCUMENT_WORD_WEIGHTS_SQL = r"""
WITH found AS (SELECT doc_id, len(w) AS t, unnest(w) AS word
               FROM (SELECT doc_id, regexp_extract_all(text, '\p{L}+') AS w FROM documents)),
counts AS (SELECT doc_id, t, word, count(*) AS n FROM found GROUP BY ALL),
spread AS (SELECT word, count(*) AS d FROM counts GROUP BY word)
SELECT doc_id, word, n, n / t * ln((SELECT count(DISTINCT doc_id) FROM counts) / d) AS weight FROM counts JOIN spread USING (word)
"""


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def word_occurrences(lines: DataFrame, keep=()) -> DataFrame:
    """One row per word occurrence."""
    return flat_map(lines, words(F.col("value")), "word", keep=keep)


def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every distinct word across all lines."""
    return word_occurrences(_lines(spark, base_dir)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def frequent_words(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Words seen at least 100 times; also written as text, one word per line."""
    out = out_dir or run_dir(spark, "frequent_words")
    counts = word_counts(spark, base_dir).where(F.col("n") >= FREQUENT_MIN)
    kept = materialize(counts)
    write_text(kept, "word", f"{out}/words")
    return kept


def line_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's words in reading order: (line_id, pos, word)."""
    return flat_map(_lines(spark, base_dir), words(F.col("value")), "word", keep=["line_id"], position="pos")


def word_counts_per_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word occurrence counts per source file."""
    occ = word_occurrences(_lines(spark, base_dir), keep=["path"])
    return occ.groupBy("path", "word").agg(F.count(F.lit(1)).alias("n"))


def approx_frequent_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heavy-hitter words (threshold 100, error 0.0001) with estimated counts."""
    return heavy_hitters(word_occurrences(_lines(spark, base_dir)), "word", FREQUENT_MIN, HEAVY_ERROR,
                         name="word", estimate="n_est")


def without_accents(word: str) -> str:
    """The word without accents and case, the same in every language."""
    return "".join(c for c in unicodedata.normalize("NFKD", word) if unicodedata.category(c) != "Mn").casefold()


def merge_spellings(texts: DataFrame, text: str, merge: Callable[[str], str]) -> DataFrame:
    """Words that ``merge`` maps to the same form, with their count, spellings and the usual one.

    Texts are put into Unicode form NFC before words are told apart. Equal
    stretches of text are counted first, so Python sees each of them about once a task.
    """
    stretches = (texts.select(F.explode(F.regexp_extract_all(text, F.lit(UNSPLIT), 0)).alias("stretch"))
                 .groupBy("stretch").agg(F.count("*").alias("n")))

    def spell(rows: pd.DataFrame) -> pd.DataFrame:
        found = Counter()
        for stretch, n in zip(rows["stretch"], rows["n"]):
            for is_word, letters in groupby(unicodedata.normalize("NFC", stretch), str.isalpha):
                if is_word:
                    found["".join(letters)] += n
        return pd.DataFrame([(merge(spelling), spelling, n) for spelling, n in found.items()], columns=["word", "spelling", "n"])

    spellings = (apply_table_fn(stretches, spell, "word string, spelling string, n long")
                 .groupBy("word", "spelling").agg(F.sum("n").alias("n")))
    return spellings.groupBy("word").agg(
        F.sum("n").alias("n"), F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("usual"),
        F.array_sort(F.collect_list("spelling")).alias("spellings"))


def merge_word_spellings(spark: SparkSession, base_dir: str, merge: Callable[[str], str] = without_accents) -> DataFrame:
    """All words of the text lines, with spellings merged that differ only in case or accents."""
    return merge_spellings(_lines(spark, base_dir), "value", merge)


def branch_of(value) -> object:
    """0, 1 or 2 by the first code point: <= 'e' is 1, >= 'x' is 2, else (and empty) 0."""
    c = first_char(value)
    return (F.when(c == "", 0).when(c <= "e", 1).when(c >= "x", 2).otherwise(0)).cast("int")


def route_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every line to exactly one of three outputs, each written as its own table.

    Writes ``out_dir/branch=0..2`` in one pass and returns (line_id, branch)
    read back from the three tables.
    """
    out = out_dir or run_dir(spark, "route_lines")
    lines = _lines(spark, base_dir)
    write_routes(lines.select("line_id", "value"), branch_of(F.col("value")), 3, f"{out}/branches")
    return spark.read.schema("line_id bigint, value string, branch int").parquet(
        f"{out}/branches").select("line_id", "branch")


def route_and_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route three ways, label each branch, merge, and keep labels holding a, p or x.

    The branches are labelled by one conditional expression instead of
    three filtered copies of the input, so the lines are read once.
    """
    lines = _lines(spark, base_dir)
    branch = route_index(branch_of(F.col("value")), 3)
    v = F.col("value")
    label = (F.when(F.col("branch") == 0, F.concat(F.lit("ONE:"), v))
              .when(F.col("branch") == 1, F.concat(F.lit("TWO:"), v))
              .otherwise(F.concat(F.lit("THREE:"), F.repeat(v, 3))))
    labelled = lines.select("line_id", branch.alias("branch"), "value").select(
        "line_id", "branch", label.alias("label"))
    return labelled.where(contains_any(F.col("label"), ROUTE_CHARS))


def lines_containing_any(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that contain a, p or x (exact code points, case-sensitive)."""
    return _lines(spark, base_dir).where(contains_any(F.col("value"), ROUTE_CHARS)).select("line_id", "value")


def compress_text_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all lines as at most 16 gzip text shards; count the values read back."""
    out = out_dir or run_dir(spark, "compress_text_lines")
    write_text_gzip(_lines(spark, base_dir), "value", f"{out}/lines", num_shards=GZIP_SHARDS)
    back = read_written_text(spark, f"{out}/lines")
    return back.groupBy("value").agg(F.count(F.lit(1)).alias("n"))


def document_word_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, word, n, weight): how well each word tells its document from the others (TF-IDF).

    Documents without words give no rows and do not count.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", words(F.col("text")).alias("words"))
    docs = docs.where(F.size("words") > 0)
    counts = (docs.select("doc_id", F.size("words").alias("length"), F.explode("words").alias("word"))
              .groupBy("doc_id", "length", "word").agg(F.count("*").alias("n")))
    spread = counts.groupBy("word").agg(F.count_if(F.col("n") > 0).alias("d"))  # reads n, so that Spark counts and shuffles once for both
    weight = F.col("n") / F.col("length") * F.ln(F.lit(docs.count()) / F.col("d"))
    return counts.join(spread, "word").select("doc_id", "word", "n", weight.alias("weight"))
