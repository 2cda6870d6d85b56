"""Watermark advice and open intervals against plain Python sweeps; record sizes against the protobuf runtime."""

import random

import pytest
from google.protobuf import descriptor_pb2
from pyspark.sql import functions as F

from keyflow.functions.wire import integer_sizes
from keyflow.operators.lateness import watermark_needs
from keyflow.operators.sweeps import most_at_once
from keyflow.plans.layouts import count_record_sizes
from keyflow.sources.records import _message_class, build_counts

MINUTE, DAY = 60_000, 86_400_000


def test_watermark_needs_equal_a_plain_sweep(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(600):  # bursts, equal times, late rows over several days and times before 1970
        arrival = rng.choice([0, DAY, 3 * DAY]) + rng.randrange(0, 20 * MINUTE, 7_000)
        rows.append((rng.choice(["a", "a", "b", None]), arrival - rng.choice([0, 0, 5, MINUTE, 3 * MINUTE, DAY]), arrival))
    rows += [("only", 5, 5), ("b", None, 7)]
    stamped = [r for r in rows if r[1] is not None]

    def clock(t):
        return max((e for _, e, a in stamped if a < t), default=None)

    times = sorted({a for _, _, a in stamped} | {a + 1 for _, _, a in stamped})
    at = {t: clock(t) for t in times}
    want = set()
    for key in {k for k, _, _ in stamped}:
        own = [(e, a) for k, e, a in stamped if k == key]
        delay = max(0, *(at[a] - e for e, a in own if at[a] is not None), 0)
        held = max(sum(a <= t and (at[t] is None or e >= at[t] - delay) for e, a in own) for t in times)
        want.add((key, delay, held))
    table = spark.createDataFrame(rows, "key string, event_ms bigint, arrival_ms bigint")
    assert {tuple(r) for r in watermark_needs(table).collect()} == want


def test_most_at_once_equals_counting_every_instant(spark):
    rng = random.Random(9)
    rows = [(rng.choice("xy"), s := rng.choice([0, DAY - 5, 2 * DAY]) + rng.randrange(40), rng.choice([None, s, s + 3, s + 30, s + DAY])) for _ in range(60)]
    want = set()
    for key in "xy":
        own = [(s, e) for k, s, e in rows if k == key]
        opened = {t: sum(s <= t and (e is None or t < e) for s, e in own) for t in {x for pair in own for x in pair if x is not None}}
        n, first = max((n, -t) for t, n in opened.items())
        want.add((key, n, -first))
    assert {tuple(r) for r in most_at_once(spark.createDataFrame(rows, "k string, start_ms bigint, end_ms bigint"), ["k"]).collect()} == want


def test_integer_sizes_equal_the_runtime(spark):
    file = descriptor_pb2.FileDescriptorProto(name="sizes.proto", package="sizes", syntax="proto3")
    record = file.message_type.add(name="Sizes")
    kinds = ["int32", "uint32", "sint32", "fixed32", "sfixed32"]
    for number, kind in enumerate(kinds, 1):
        record.field.add(name=kind, number=number, label=1, type=getattr(descriptor_pb2.FieldDescriptorProto, f"TYPE_{kind.upper()}"))
    sizes = _message_class(file, "sizes.Sizes")
    values = sorted({sign * (1 << bits) + d for bits in range(31) for sign in (1, -1) for d in (-1, 0, 1)} | {2**31 - 1, -(2**31)})
    values = [v for v in values if v and -(2**31) <= v < 2**31]
    found = spark.createDataFrame([(v,) for v in values], "v int").select("v", *(s.alias(k) for k, s in integer_sizes(F.col("v")).items()))
    for row in found.collect():
        for kind in kinds:
            value = row.v & 0xFFFFFFFF if kind in ("uint32", "fixed32") else row.v
            assert sizes(**{kind: value}).ByteSize() == 1 + row[kind], (row.v, kind)


@pytest.mark.parametrize("pairs", [{}, {"a": 1}, {"é" * 70: 200, "b": 1, "c" * 300: 2**31 - 1}, {f"app{i}": i + 1 for i in range(400)}])
def test_count_record_sizes_equal_the_runtime(spark, pairs):
    row = spark.createDataFrame([(pairs,)], "counts map<string, int>").select(*(s.alias(k) for k, s in count_record_sizes(F.col("counts")).items())).first()
    assert row.asDict() == {name: record.ByteSize() for name, record in build_counts(list(pairs.items())).items()}
