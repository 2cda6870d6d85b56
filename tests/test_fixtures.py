"""Small hand-built inputs with known answers, including odd rows (nulls, repeats)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions.text import words
from keyflow.operators import aggregate, rows
from keyflow.operators.panes import count_trigger_panes
from keyflow.operators.sketches import heavy_hitters
from keyflow.operators.windows import fixed_window_agg, session_window_agg, sliding_window_agg
from keyflow.plans.words import branch_of

BASE = dt.datetime(2021, 5, 1, 10, 0)


def _events(spark, data):
    """(key, value, minute) rows stamped at BASE + minute."""
    rows_ = [(k, v, BASE + dt.timedelta(minutes=m), i) for i, (k, v, m) in enumerate(data)]
    return spark.createDataFrame(rows_, "key string, value int, ts timestamp, event_id bigint")


def _spans(df, value="total"):
    out = {}
    for r in df.collect():
        s = int((r.window_start - BASE).total_seconds() // 60)
        e = int((r.window_end - BASE).total_seconds() // 60)
        out.setdefault(r.key, []).append((s, e, r[value]))
    return {k: sorted(v) for k, v in out.items()}


def test_words(spark):
    df = spark.createDataFrame([("a b.",), (" a",), ("",), ("...",), ("Été 1x",), ("ka_Ka",)], "value string")
    got = [r.w for r in df.select(words(F.col("value")).alias("w")).collect()]
    assert got == [["a", "b"], ["a"], [], [], ["Été", "x"], ["ka", "Ka"]]


def test_routing_letters(spark):
    df = spark.createDataFrame([(c,) for c in "abcdpqrxyz"] + [("",), ("É",), ("A",)], "value string")
    branch = {r.value: r.b for r in df.select("value", branch_of(F.col("value")).alias("b")).collect()}
    assert [branch[c] for c in "abcdpqrxyz"] == [1, 1, 1, 1, 0, 0, 0, 2, 2, 2]
    assert (branch[""], branch["É"], branch["A"]) == (0, 2, 1)
    outs = rows.route(df, branch_of(F.col("value")), 3)
    assert sorted(r.value for o in outs for r in o.collect()) == sorted(r.value for r in df.collect())


def test_route_out_of_range_fails(spark):
    df = spark.createDataFrame([(5,)], "i int")
    with pytest.raises(Exception, match="route index out of range"):
        rows.route(df, F.col("i"), 3)[0].collect()


WIN_ROWS = [("A", 1, 0), ("A", 3, 5), ("A", 5, 11), ("A", 7, 14), ("A", 9, 21),
            ("B", 2, 3), ("B", 4, 8), ("B", 6, 13), ("B", 8, 21)]


def test_fixed_sliding_and_session_windows(spark):
    ev = _events(spark, WIN_ROWS)
    tot = aggregate.total(F.col("value")).alias("total")
    assert _spans(fixed_window_agg(ev, ["key"], "ts", "5 minutes", tot)) == {
        "A": [(0, 5, 1), (5, 10, 3), (10, 15, 12), (20, 25, 9)],
        "B": [(0, 5, 2), (5, 10, 4), (10, 15, 6), (20, 25, 8)]}
    assert _spans(sliding_window_agg(ev, ["key"], "ts", "5 minutes", "3 minutes", tot)) == {
        "A": [(-3, 2, 1), (0, 5, 1), (3, 8, 3), (9, 14, 5), (12, 17, 7), (18, 23, 9), (21, 26, 9)],
        "B": [(0, 5, 2), (3, 8, 2), (6, 11, 4), (9, 14, 6), (12, 17, 6), (18, 23, 8), (21, 26, 8)]}
    assert _spans(session_window_agg(ev, ["key"], "ts", 6 * 60 * 1000, tot)) == {
        "A": [(0, 11, 4), (11, 20, 12), (21, 27, 9)],
        "B": [(3, 19, 12), (21, 27, 8)]}


@pytest.mark.parametrize("values,discarding,accumulating", [
    ([i + 1 for i in range(19)], [[6, 15, 24, 10], [36, 45, 54, 0]], [[6, 21, 45, 55], [36, 81, 135, 135]]),
    ([2 ** (i % 10) for i in range(19)], [[7, 56, 448, 512], [7, 56, 448, 0]], [[7, 63, 511, 1023], [7, 63, 511, 511]]),
])
@pytest.mark.parametrize("bucketed", [False, True])
def test_count_trigger_panes(spark, values, discarding, accumulating, bucketed):
    ev = _events(spark, [("A", v, i) for i, v in enumerate(values)]).withColumn(
        "window_start", F.window("ts", "10 minutes").start)
    # Two-minute buckets split each window into several ranked pieces.
    bucket = F.floor(F.unix_millis("ts") / 120000) if bucketed else None
    for acc, want in ((False, discarding), (True, accumulating)):
        panes = count_trigger_panes(ev, ["key", "window_start"], ["ts", "event_id"], "value", 3,
                                    accumulating=acc, bucket=bucket)
        got = {}
        for r in panes.orderBy("window_start", "pane_index").collect():
            got.setdefault(r.window_start, []).append((r.total, r.timing, r.is_last))
        lists = [got[k] for k in sorted(got)]
        assert [[t for t, _, _ in w] for w in lists] == want
        assert all([x[1] for x in w] == ["EARLY"] * (len(w) - 1) + ["ON_TIME"] for w in lists)


def test_heavy_hitters_bounds(spark):
    items = ["a"] * 500 + ["b"] * 120 + ["c"] * 99 + [f"w{i}" for i in range(3000)]
    df = spark.createDataFrame([(x,) for x in items], "word string").repartition(5)
    got = {r.word: r.n_est for r in heavy_hitters(df, "word", 100, 0.001, name="word").collect()}
    n = len(items)
    assert "a" in got and "b" in got and "c" not in got
    assert all(abs(got[w] - items.count(w)) <= 0.001 * n for w in got)


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_session_fragments_do_not_depend_on_partitioning(spark, sf_small, parts):
    from keyflow.operators.windows import session_totals
    from keyflow.plans.windowed import SESSION_TOTALS_SQL
    from tests.oracle import assert_matches_sql
    ev = spark.read.parquet(f"{sf_small}/key_events.parquet").repartition(parts)
    got = session_totals(ev, ["key"], "event_ms", "value", 6 * 60 * 1000).select(
        "key", "window_start", "window_end", "total", "n")
    assert_matches_sql(got, sf_small, SESSION_TOTALS_SQL)


def test_session_fragments_fixture(spark):
    data = [("A", 1, 0), ("A", 3, 5), ("A", 5, 11), ("A", 7, 14), ("A", 9, 21),
            ("B", 2, 3), ("B", 4, 8), ("B", 6, 13), ("B", 8, 21), (None, 1, 0), (None, 2, 6)]
    ev = _events(spark, data).withColumn("ms", F.unix_millis("ts")).repartition(4)
    from keyflow.operators.windows import session_totals
    got = _spans(session_totals(ev, ["key"], "ms", "value", 6 * 60 * 1000))
    assert got == {"A": [(0, 11, 4), (11, 20, 12), (21, 27, 9)], "B": [(3, 19, 12), (21, 27, 8)],
                   None: [(0, 6, 1), (6, 12, 2)]}


def test_key_value_shaping(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("a", 1)], "k string, v int")
    keyed = rows.with_keys(df, F.upper("k"))
    assert sorted((r.key, r.value.v) for r in keyed.collect()) == [("A", 1), ("A", 1), ("B", 2)]
    assert sorted(r.k for r in rows.keys(df, "k").collect()) == ["a", "a", "b"]
    assert sorted(r.v for r in rows.values(df, "v").collect()) == [1, 1, 2]
    assert rows.swap_key_value(df, "k", "v").columns == ["v", "k"]
    rec = df.select("k", F.struct(F.lit(None).cast("string").alias("id"), F.col("v").alias("v")).alias("r"))
    assert {r.r.id for r in rows.embed_key(rec, "r", "id", F.col("k")).collect()} == {"a", "b"}
    assert rows.union_all([df, df, df]).count() == 9
    assert aggregate.count_per_element(df).where("n = 2").count() == 1


def test_threshold_complements_cover_the_input(spark):
    df = spark.createDataFrame([("A", 1), ("B", 11), ("C", 21), ("D", None)], "key string, value int")
    keep = rows.threshold_keys(df, "value", 10, ["key"])
    rej = rows.threshold_rejects(df, "value", 10, ["key"])
    assert sorted(r.key for r in keep.collect()) == ["B", "C"]
    assert sorted(r.key for r in rej.collect()) == ["A", "D"]
    assert [r.key for r in rows.threshold_keys(df, "value", 0, ["key"]).collect()] == ["A", "B", "C"]
    recs = rows.threshold_records(spark.createDataFrame([("B", 1), ("B", 11), ("B", 21)], "key string, value int"),
                                  "value", 20, [], ["key", "value"])
    assert [tuple(r.record) for r in recs.collect()] == [("B", 21)]


def test_event_gaps_equal_consecutive_differences(spark, sf_small):
    from keyflow.plans.quality import event_gaps
    ev = spark.read.parquet(f"{sf_small}/key_events.parquet")
    got = event_gaps(ev, ["key"], "event_ms").toPandas()
    pdf = ev.select("key", "event_ms").toPandas().dropna(subset=["event_ms"])
    pdf["key"] = pdf["key"].fillna("\0null")
    want = []
    for _, g in pdf.groupby("key"):
        t = sorted(g["event_ms"].astype("int64"))
        want += [b - a for a, b in zip(t, t[1:])]
    assert sorted(got["gap_ms"].astype("int64")) == sorted(want)
    # Made-up timestamps straddling one-second buckets, including a repeated instant.
    small = spark.createDataFrame([("k", 999), ("k", 1000), ("k", 1000), ("k", 5400), (None, 1), (None, 3)],
                                  "key string, ms bigint")
    from collections import Counter
    gaps = Counter((r.key, r.gap_ms) for r in event_gaps(small, ["key"], "ms").collect())
    assert gaps == Counter([("k", 1), ("k", 0), ("k", 4400), (None, 2)])


def test_pane_laws(spark, sf_small):
    from keyflow.plans import windowed
    disc = windowed.discarding_count_panes(spark, sf_small)
    acc = windowed.accumulating_count_panes(spark, sf_small)
    totals = windowed.window_metadata(spark, sf_small).select("key", "window_start", "total")
    summed = disc.groupBy("key", "window_start").agg(F.sum("total").alias("total"))
    last = acc.where("is_last").select("key", "window_start", "total")
    for df in (summed, last):
        assert df.exceptAll(totals).count() == 0 and totals.exceptAll(df).count() == 0


def test_route_then_union_returns_the_input(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/text_lines.parquet").select("line_id", "value")
    back = rows.union_all(rows.route(lines, branch_of(F.col("value")), 3)).drop("branch")
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0
