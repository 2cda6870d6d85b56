"""Record datasets: encodings checked against the protobuf runtime, round trips, sizes."""

import base64
import gzip
import json
import math
import os
import random
import tracemalloc
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from google.protobuf.json_format import MessageToDict
from pyarrow import fs
from pyspark.sql import functions as F

from keyflow.plans import bid_requests as br
from keyflow.plans import purchases
from keyflow.sources import tfrecord
from keyflow.sources.joined import copy_pieces, ranges_of
from keyflow.sources.records import _decode_batches, _encode_requests, build_request, message_class, summary_class


def _typed_rows(spark, base):
    return [r.asDict(recursive=True) for r in spark.read.parquet(f"{base}/bid_requests.parquet").collect()]


def test_crc32c_known_values():
    got = tfrecord.crc32c_many([b"123456789", b"", b"a"]).tolist()
    assert got == [0xE3069283, 0, 0xC1D04330]


def test_crc32c_equals_a_plain_loop_for_any_length():
    rng = random.Random(2)
    payloads = [rng.randbytes(n) for n in (*range(20), 31, 32, 33, 1000, 4096, 70_001)] + [b"\0" * 50, b"\xff" * 3]

    def plain(payload):
        crc = 0xFFFFFFFF
        for byte in payload:
            crc = int(tfrecord._TABLE[(crc ^ byte) & 0xFF]) ^ crc >> 8
        return crc ^ 0xFFFFFFFF

    want = [plain(p) for p in payloads]
    assert tfrecord.crc32c_many(payloads).tolist() == want
    assert [int(tfrecord.crc32c_many([p])[0]) for p in payloads] == want
    assert len(tfrecord.crc32c_many([])) == 0


def test_one_long_record_among_short_ones_takes_little_memory():
    payloads = [b"short"] * 500 + [bytes(50_000_000)]
    tracemalloc.start()
    tfrecord.crc32c_many(payloads)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200_000_000


def test_base64_export_decodes_to_the_input(spark, sf_mid, scratch):
    out = br.export_bid_requests_base64(spark, sf_mid, out_dir=scratch)
    by_id = Counter()
    want = Counter()
    for r in _typed_rows(spark, sf_mid):
        want[build_request(r).SerializeToString()] += 1
    for r in out.collect():
        assert "\n" not in r.line and "\r" not in r.line
        payload = base64.b64decode(r.line, validate=True)
        m = message_class(1)()
        m.ParseFromString(payload)
        assert m.id == r.id
        by_id[payload] += 1
    assert by_id == want
    written = spark.read.text(f"{scratch}/base64")
    assert sorted(x.value for x in written.collect()) == sorted(r.line for r in out.collect())


def test_a_task_turns_few_records_at_a_time_into_objects():
    text, texts = pa.string(), pa.list_(pa.string())
    rows = [{"id": str(i), "device": {"os": "x"}, "badv": None if i % 3 else [str(i), None], "bapp": [], "bcat": ["a"] * (i % 4), "cur": [], "tmax": i}
            for i in range(1200)]
    schema = pa.schema([("id", text), ("device", pa.struct([("os", text)])), *((c, texts) for c in ("badv", "bapp", "bcat", "cur")), ("tmax", pa.int32())])
    encoded = list(_encode_requests("id", None)([pa.RecordBatch.from_pylist(rows, schema)]))
    assert max(map(len, encoded)) <= 500
    assert [x for batch in encoded for x in batch["payload"].to_pylist()] == [build_request(row).SerializeToString() for row in rows]
    lines = pa.record_batch({"line_id": list(range(1200)), "version": [1] * 1200, "payload": [x for batch in encoded for x in batch["payload"].to_pylist()]})
    decoded = list(_decode_batches(None)([lines]))
    assert max(map(len, decoded)) <= 500 and [x for batch in decoded for x in batch["id"].to_pylist()] == [row["id"] for row in rows]


def test_encoding_matches_protobuf_field_by_field(spark, sf_small):
    rows = _typed_rows(spark, sf_small)
    enc = {r.id: bytes(r.payload) for r in br.encoded_requests(spark, sf_small).collect()}
    for r in rows:
        m = message_class(1)()
        m.ParseFromString(enc[r["id"]])
        assert m.id == (r["id"] or "")
        assert list(m.bapp) == list(r["bapp"] or [])
        assert list(m.cur) == list(r["cur"] or [])
        assert m.tmax == (r["tmax"] or 0)
        assert m.HasField("device") == (r["device"] is not None)


def test_tfrecord_round_trip_and_frames(spark, sf_mid, scratch):
    out = br.export_bid_requests_tfrecord(spark, sf_mid, out_dir=scratch)
    rows = out.collect()
    enc = Counter((r.id, bytes(r.payload)) for r in br.encoded_requests(spark, sf_mid).collect())
    assert Counter((r.id, bytes(r.payload)) for r in rows) == enc
    assert all(r.frame_bytes == len(r.payload) + 16 for r in rows)
    files = [f for f in os.listdir(f"{scratch}/tfrecord") if f.startswith("part-")]
    total = sum(os.path.getsize(f"{scratch}/tfrecord/{f}") for f in files)
    assert total == sum(len(p) + 16 for (_, p), n in enc.items() for _ in range(n))
    assert not [f for f in os.listdir(f"{scratch}/tfrecord") if f.startswith("_temporary")]


def test_tfrecord_gzip_round_trip(spark, scratch):
    # Made-up payloads for the test, including an empty one and a long one.
    payloads = [b"", b"x", bytes(range(256)) * 40, b"abc", bytes(9_000_000)]
    df = spark.createDataFrame([(p,) for p in payloads], "payload binary")
    tfrecord.write_tfrecord(df, "payload", f"{scratch}/t", num_shards=2, compression="gzip")
    back = tfrecord.read_tfrecord(spark, f"{scratch}/t").collect()
    assert sorted(bytes(r.payload) for r in back) == sorted(payloads)
    names = [f for f in os.listdir(f"{scratch}/t") if f.startswith("part-")]
    assert names and all(n.endswith(".tfrecord.gz") for n in names)
    for n in names:
        gzip.decompress(open(f"{scratch}/t/{n}", "rb").read())


def test_compare_formats_sizes_and_read_back(spark, sf_small, scratch):
    sizes = {r.format: r.bytes for r in br.compare_formats(spark, sf_small, out_dir=scratch).collect()}
    enc = [bytes(r.payload) for r in br.encoded_requests(spark, sf_small).collect()]
    assert sizes["base64"] == sum(4 * math.ceil(len(p) / 3) + 1 for p in enc)
    assert sizes["tfrecord"] == sum(len(p) + 16 for p in enc)
    assert sizes["base64_gzip"] < sizes["base64"] and sizes["tfrecord_gzip"] < sizes["tfrecord"]
    for fmt in ("base64", "base64_gzip"):
        lines = spark.read.text(f"{scratch}/{fmt}").collect()
        assert sorted(base64.b64decode(x.value) for x in lines) == sorted(enc)
    for fmt in ("tfrecord", "tfrecord_gzip"):
        back = tfrecord.read_tfrecord(spark, f"{scratch}/{fmt}").collect()
        assert sorted(bytes(x.payload) for x in back) == sorted(enc)


def _gzip_members(data):
    members = []
    while data:
        member = zlib.decompressobj(wbits=31)
        members.append(member.decompress(data))
        data = member.unused_data
    return members


def test_compare_formats_writes_each_shard_by_several_tasks(spark, scratch):
    # Made-up requests for the test.
    rows = [(f"r{i}", ("iOS", str(i), i % 4), [f"a{i}"], ["b"] * (i % 5), None, ["USD"], i) for i in range(300)]
    lists = ", ".join(f"{c} array<string>" for c in ("badv", "bapp", "bcat", "cur"))
    df = spark.createDataFrame(rows, f"id string, device struct<os: string, ifa: string, devicetype: int>, {lists}, tmax int")
    for i in range(16):  # files of one task each
        df.where(F.col("tmax") % 16 == i).coalesce(1).write.mode("append").parquet(f"{scratch}/bid_requests.parquet")
    br.compare_formats(spark, scratch, out_dir=f"{scratch}/out")
    want = sorted(bytes(r.payload) for r in br.encoded_requests(spark, scratch).collect())
    for fmt in ("base64", "base64_gzip", "tfrecord", "tfrecord_gzip"):
        (name,) = [n for n in os.listdir(f"{scratch}/out/{fmt}") if not n.startswith("_SUCCESS")]
        with open(f"{scratch}/out/{fmt}/{name}", "rb") as f:
            members = _gzip_members(f.read()) if fmt.endswith("gzip") else []
        assert name.startswith("part-") and (len(members) > 1 or not fmt.endswith("gzip"))
        if fmt.startswith("base64"):
            found = [base64.b64decode(x.value) for x in spark.read.text(f"{scratch}/out/{fmt}").collect()]
        else:
            found = [bytes(x.payload) for x in tfrecord.read_tfrecord(spark, f"{scratch}/out/{fmt}").collect()]
        assert sorted(found) == want


def test_compare_formats_without_requests(spark, sf_small, scratch):
    spark.read.parquet(f"{sf_small}/bid_requests.parquet").limit(0).write.parquet(f"{scratch}/bid_requests.parquet")
    sizes = {r.format: r.bytes for r in br.compare_formats(spark, scratch, out_dir=f"{scratch}/out").collect()}
    assert sizes["base64"] == sizes["tfrecord"] == 0 and len(sizes) == 4


@pytest.mark.parametrize("in_order", [False, True])
def test_ranges_of_parts_fill_one_file(tmp_path, in_order):
    parts = [bytes([65 + i]) * n for i, n in enumerate((25, 0, 3, 4, 10, 1))]
    for i, part in enumerate(parts):
        (tmp_path / str(i)).write_bytes(part)
    (tmp_path / "whole").write_bytes(b"")
    # A file system of another type stands for storage that takes no ranges.
    system, root = (fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()), "") if in_order else (fs.LocalFileSystem(), f"{tmp_path}/")
    ranges = ranges_of([(f"{root}{i}", len(part)) for i, part in enumerate(parts)], None if in_order else 10)
    assert len(ranges) == 1 if in_order else max(sum(n for *_, n in own) for own in ranges) < 20
    for own in [*reversed(ranges), ranges[0]]:  # in any order, and one of them twice
        copy_pieces(system, f"{root}whole", own)
    assert (tmp_path / "whole").read_bytes() == b"".join(parts)


def test_json_export_matches_protobuf_json(spark, sf_small, scratch):
    out = {r.id: r.json for r in br.export_bid_requests_json(spark, sf_small, out_dir=scratch).collect()}
    for r in _typed_rows(spark, sf_small):
        d = MessageToDict(build_request(r), preserving_proto_field_name=True)
        assert json.loads(out[r["id"]]) == d
        assert ", " not in out[r["id"]] and '": ' not in out[r["id"]]


def test_purchase_summary_base64(spark, sf_small, scratch):
    out = purchases.device_purchases_base64(spark, sf_small, out_dir=scratch).collect()
    summaries = {r.dev_id: r for r in purchases.device_purchases(spark, sf_small, out_dir=f"{scratch}/p").collect()}
    assert len(out) == len(summaries)
    for r in out:
        m = summary_class()()
        m.ParseFromString(base64.b64decode(r.line, validate=True))
        s = summaries[r.dev_id]
        assert (m.dev_id.id, m.iap_total, list(m.iap_app)) == (s.dev_id, s.iap_total, list(s.iap_app))


def _line(version, msg):
    return base64.b64encode(msg.SerializeToString()).decode()


def test_ingest_quarantines_what_does_not_decode(spark, scratch):
    v1 = message_class(1)(id="a", tmax=-5)
    v1.cur.extend(["USD"])
    v1.device.devicetype = 3
    v2 = message_class(2)(id="b", tmax=2 ** 40, bidfloor_micros=7)
    v2.device.devicetype = 6
    good1, good2 = _line(1, v1), _line(2, v2)
    long_msg = message_class(2)(id="c" * 100)
    rows = [  # made-up encoded lines for the test
        (1, "requests/v1/x", good1), (2, "requests/v2/x", good2), (3, "requests/v2/x", ""),
        (4, "requests/v1/x", good1 + "\r"), (5, "requests/v2/x", "!" + good2[1:]),
        (6, "requests/v2/x", _line(2, long_msg)[:76]), (7, "requests/v3/x", good1),
        (8, "requests/v2/x", base64.b64encode(v2.SerializeToString()[:-1]).decode()),
    ]
    lines = spark.createDataFrame(rows, "line_id bigint, path string, value string")
    from keyflow.sources.records import decode_bid_requests
    d = {r.line_id: r for r in decode_bid_requests(lines).collect()}
    assert {k for k, r in d.items() if r.ok} == {1, 2, 3}
    assert (d[1].tmax, d[1].cur, d[1].devicetype, d[1].bidfloor_micros) == (-5, ["USD"], 3, 0)
    assert (d[2].tmax, d[2].cur, d[2].devicetype, d[2].bidfloor_micros) == (2 ** 40, [], 6, 7)
    assert (d[3].id, d[3].os, d[3].devicetype, d[3].badv) == ("", "", 0, [])
    m = {r.line_id: r for r in decode_bid_requests(lines, reader_version=2).collect() if r.ok}
    assert m[1].had_unknown and m[1].tmax == -5 and not m[2].had_unknown


def test_ingest_migrate_audit_agree(spark, sf_mid, scratch):
    typed = br.ingest_bid_requests(spark, sf_mid, out_dir=f"{scratch}/i")
    q = spark.read.parquet(f"{scratch}/i/quarantine")
    n_lines = spark.read.parquet(f"{sf_mid}/encoded_requests.parquet").count()
    assert typed.count() + q.count() == n_lines
    assert set(q.columns) >= {"line_id", "path"}
    mig = br.migrate_bid_requests(spark, sf_mid, out_dir=f"{scratch}/m")
    assert mig.count() == typed.count()
    audit = {r.version: r for r in br.audit_bid_request_migration(spark, sf_mid).collect()}
    by_version = {r.version: r["count"] for r in typed.groupBy("version").count().collect()}
    assert {v: a.n_valid for v, a in audit.items()} == by_version
    assert audit[1].n_truncated == 0 and audit[1].n_unknown_enum == 0
    assert audit[1].n_stripped == mig.where("version = 1 AND had_unknown").count()
    assert audit[2].n_unknown_enum == typed.where("version = 2 AND devicetype NOT BETWEEN 0 AND 3").count()


def test_generated_requests_are_reproducible(spark, sf_small):
    a = br.generate_bid_requests(spark, sf_small, n=40_000, seed=7, num_partitions=2)
    b = br.generate_bid_requests(spark, sf_small, n=40_000, seed=7, num_partitions=5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    stats = a.agg(F.count_distinct("id").alias("ids"), F.count_distinct("ifa").alias("ifas"),
                  F.avg((F.col("os") == "iOS").cast("int")).alias("ios"),
                  F.avg(F.size("bapp")).alias("bapp")).first()
    vocab = br.request_vocabularies(spark.read.parquet(f"{sf_small}/bid_requests.parquet"))
    assert stats.ids == 40_000 and stats.ifas == 40_000
    assert abs(stats.ios - 0.5) < 0.01
    assert abs(stats.bapp / len(vocab["bapp"]) - 0.5) < 0.01
    first = a.first()
    assert len(first.id) == 36 and first.id == first.id.lower()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_encoded_sizes_match_sql(spark, data_root, scale):
    from tests.oracle import assert_matches_sql
    base = os.path.join(data_root, scale)
    assert_matches_sql(br.profile_encoded_size(spark, base), base, br.ENCODED_SIZE_SQL)


def test_reading_v2_records_as_v1_truncates_and_strips(spark):
    from keyflow.sources.records import decode_bid_requests
    v2 = message_class(2)(id="z", tmax=2_000_000_000_000, bidfloor_micros=5)
    v2.device.devicetype = 7
    lines = spark.createDataFrame([(1, "requests/v2/x", _line(2, v2))], "line_id bigint, path string, value string")
    (r,) = decode_bid_requests(lines, reader_version=1).collect()
    assert r.ok and r.tmax == -1454759936 and r.devicetype == 7 and r.had_unknown and r.bidfloor_micros == 0
