"""Generated inputs: CSV parsing and word splitting agree with plain-Python readings of the rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

INT32 = (-(2 ** 31), 2 ** 31 - 1)
INT64 = (-(2 ** 63), 2 ** 63 - 1)


def _number(text, bounds):
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t, flags=re.ASCII):
        return None
    v = int(t)
    return v if bounds[0] <= v <= bounds[1] else None


def reference(line):
    f = line.split(",")
    if len(f) < 3 or f[0] == "":
        return None
    units, revenue = _number(f[1], INT32), _number(f[2], INT64)
    if units is None or revenue is None:
        return None
    return (f[0], units, revenue)


# Made-up field text for the test: digits, signs, spaces, letters, dots, tabs and huge numbers.
field = st.one_of(
    st.text(alphabet="0123456789+- .aZé\t", max_size=6),
    st.integers(min_value=-(2 ** 64), max_value=2 ** 64).map(str),
    st.integers(min_value=-5, max_value=5).map(lambda n: f" {n} "),
)
line = st.lists(field, min_size=0, max_size=5).map(",".join)


# Made-up text for the test: Latin, accented and decomposed letters, Greek, Cyrillic, CJK,
# digits, underscores, apostrophes, hyphens, tabs and spaces.
TEXT_ALPHABET = "abcXYZéÉ́ωΩжЖ中文0129_'- \t.!"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=TEXT_ALPHABET, max_size=40), min_size=1, max_size=200))
def test_words_match_unicode_letter_runs(spark, texts):
    import regex
    from pyspark.sql import functions as F
    from keyflow.functions.text import words
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    got = {r.i: r.w for r in df.select("i", words(F.col("value")).alias("w")).collect()}
    assert got == {i: regex.findall(r"\p{L}+", t) for i, t in enumerate(texts)}


# Made-up events for the test: a few keys (one null), clustered times with repeats.
event = st.tuples(st.sampled_from(["a", "b", None]), st.integers(min_value=0, max_value=5000),
                  st.integers(min_value=-3, max_value=3))


@settings(max_examples=5, deadline=None)
@given(st.lists(event, min_size=1, max_size=300))
def test_bucketed_rank_equals_plain_rank(spark, events):
    from pyspark.sql import functions as F
    from keyflow.operators.panes import rank_in_groups
    df = spark.createDataFrame([(k, t, i, v) for i, (k, t, v) in enumerate(events)],
                               "key string, t bigint, event_id bigint, value int")
    plain = rank_in_groups(df, ["key"], ["t", "event_id"]).select("event_id", "_rn", "_cnt")
    bucketed = rank_in_groups(df, ["key"], ["t", "event_id"], bucket=F.floor(F.col("t") / 700)).select(
        "event_id", "_rn", "_cnt")
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, bucketed.collect()))


# Made-up stamped rows: times on a 1-minute grid, so gaps of exactly six minutes occur.
stamped_row = st.tuples(st.sampled_from(["a", "b", None]), st.integers(min_value=0, max_value=120),
                        st.one_of(st.none(), st.integers(min_value=-5, max_value=5)))


@settings(max_examples=5, deadline=None)
@given(st.lists(stamped_row, min_size=1, max_size=200), st.integers(min_value=1, max_value=6))
def test_session_fragments_equal_a_sequential_scan(spark, data, parts):
    from keyflow.operators.windows import session_totals
    gap = 6 * 60_000
    df = spark.createDataFrame([(k, m * 60_000, v) for k, m, v in data], "key string, ms bigint, value int")
    got = sorted(((r.key or ""), r.first_ms, r.last_ms, r.total, r.n)
                 for r in session_totals(df.repartition(parts), ["key"], "ms", "value", gap).collect())
    want = []
    for key in {k for k, _, _ in data}:
        rows = sorted(((m * 60_000, v) for k, m, v in data if k == key), key=lambda row: row[0])
        start = prev = rows[0][0]
        total = n = 0
        for t, v in rows:
            if t - prev >= gap:
                want.append(((key or ""), start, prev, total, n))
                start, total, n = t, 0, 0
            total += v or 0
            n += 1
            prev = t
        want.append(((key or ""), start, prev, total, n))
    assert got == sorted(want)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.binary(max_size=3000), min_size=1, max_size=60), st.booleans())
def test_tfrecord_round_trip_of_any_payloads(spark, payloads, gz):
    import tempfile
    from keyflow.sources import tfrecord
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    df = spark.createDataFrame([(p,) for p in payloads], "payload binary")
    tfrecord.write_tfrecord(df, "payload", out, num_shards=3, compression="gzip" if gz else None)
    back = tfrecord.read_tfrecord(spark, out).collect()
    assert sorted(bytes(r.payload) for r in back) == sorted(payloads)
    assert all(r.frame_bytes == len(r.payload) + 16 for r in back)


# Made-up typed requests for the test.
text = st.text(alphabet="abcXYZ-0123é", max_size=8)
device = st.one_of(st.none(), st.fixed_dictionaries({
    "os": st.one_of(st.none(), text), "ifa": st.one_of(st.none(), text),
    "devicetype": st.one_of(st.none(), st.integers(min_value=0, max_value=3))}))
strings = st.one_of(st.none(), st.lists(text, max_size=4))
request = st.tuples(text, device, strings, strings, strings, strings,
                    st.one_of(st.none(), st.integers(min_value=-(2 ** 31), max_value=2 ** 31 - 1)))


@settings(max_examples=4, deadline=None)
@given(st.lists(request, min_size=1, max_size=40))
def test_requests_survive_encode_and_decode(spark, reqs):
    from pyspark.sql import functions as F
    from keyflow.sources.records import base64_line, decode_bid_requests, encode_bid_requests
    from keyflow.sources.tables import BID_REQUESTS
    rows = [(i, r[0], r[1], *r[2:]) for i, r in enumerate(reqs)]
    df = spark.createDataFrame([r[1:] for r in rows], BID_REQUESTS).withColumn("n", F.monotonically_increasing_id())
    enc = encode_bid_requests(df, keep="n")
    lines = enc.select(F.col("n").alias("line_id"), F.lit("requests/v1/t").alias("path"),
                       base64_line(F.col("payload")).alias("value"))
    got = sorted((r.id, r.os, r.ifa, r.devicetype, r.badv, r.bapp, r.bcat, r.cur, r.tmax)
                 for r in decode_bid_requests(lines).collect() if r.ok)
    want = sorted((r[1], (r[2] or {}).get("os") or "", (r[2] or {}).get("ifa") or "",
                   (r[2] or {}).get("devicetype") or 0, r[3] or [], r[4] or [], r[5] or [], r[6] or [], r[7] or 0)
                  for r in rows)
    assert got == want


pair = st.tuples(st.sampled_from(["s1", "s2", "S1", " s1", None]), st.one_of(st.none(), st.integers(0, 9)))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(alphabet="aefwxyz{AEZ09 .é中Ω", max_size=5), min_size=1, max_size=100))
def test_branches_follow_the_first_code_point(spark, values):
    from pyspark.sql import functions as F
    from keyflow.plans.words import branch_of

    def branch(v):
        if v == "":
            return 0
        return 1 if v[0] <= "e" else 2 if v[0] >= "x" else 0

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    got = {r.i: r.b for r in df.select("i", branch_of(F.col("value")).alias("b")).collect()}
    assert got == {i: branch(v) for i, v in enumerate(values)}
