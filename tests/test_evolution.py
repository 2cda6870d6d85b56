"""Schema versions and bare records: equal to what the protobuf runtime reads."""

import base64

from pyspark.sql import functions as F

from keyflow.plans import bid_requests as br
from keyflow.sources.evolution import read_with, top_level_fields
from keyflow.sources.records import decode_bid_requests, message_class, strict_base64_bytes


def _lines(spark, records):
    rows = [(i, f"requests/v{version}/x", base64.b64encode(record).decode()) for i, (version, record) in enumerate(records, 1)]
    return spark.createDataFrame(rows, "line_id bigint, path string, value string")


def test_any_version_reads_like_the_runtime(spark, sf_mid):
    lines = spark.read.parquet(f"{sf_mid}/encoded_requests.parquet")
    schemas = {v: message_class(v).DESCRIPTOR for v in (1, 2)}
    columns = ["line_id", "id", "os", "ifa", "devicetype", "badv", "tmax", "had_unknown"]
    for reader in (1, 2):
        seen = read_with(decode_bid_requests(lines).where("ok"), "version", schemas, schemas[reader])
        runtime = decode_bid_requests(lines, reader_version=reader).where("ok")
        own = [*columns, "cur"] if reader == 1 else [*columns, "bidfloor_micros"]
        cast = [F.col(c).cast("long").alias(c) if c == "tmax" else F.col(c) for c in own]
        assert seen.count() > 100
        assert seen.select(*cast).exceptAll(runtime.select(*cast)).isEmpty() and runtime.select(*cast).exceptAll(seen.select(*cast)).isEmpty()


def test_downgrade_flags_what_is_lost(spark, scratch):
    new = message_class(2)(id="a", tmax=2_000_000_000_000, bidfloor_micros=5)
    new.device.devicetype = 7
    old = message_class(1)(id="b", tmax=-5, cur=["USD"])
    old.device.devicetype = 2
    lines = _lines(spark, [(2, new.SerializeToString()), (1, old.SerializeToString()), (2, b""), (2, message_class(2)(tmax=2**31).SerializeToString())])
    schemas = {v: message_class(v).DESCRIPTOR for v in (1, 2)}
    found = [tuple(r) for r in br.downgrade_requests(lines, schemas, schemas[1], scratch).orderBy("line_id").collect()]
    assert found == [(1, 2, "a", 7, "UNRECOGNIZED", [], -1454759936, True, True), (2, 1, "b", 2, "PC", ["USD"], -5, False, False),
                     (3, 2, "", 0, "UNKNOWN", [], 0, False, False), (4, 2, "", 0, "UNKNOWN", [], -(2**31), True, False)]


def test_record_fields_cover_every_byte(spark, sf_mid):
    rows = br.list_record_fields(spark, sf_mid)
    lines = spark.read.parquet(f"{sf_mid}/encoded_requests.parquet")
    valid = decode_bid_requests(lines).where("ok").select("line_id")
    sizes = {r[0]: r[1] for r in lines.join(valid, "line_id").select("line_id", F.octet_length(strict_base64_bytes(F.col("value")))).collect()}
    found = {r[0]: r[1] for r in rows.groupBy("line_id").agg(F.sum("n_bytes")).collect()}
    assert found == {line: size for line, size in sizes.items() if size}
    lost = {(r.version, r.field) for r in rows.where("lost").select("version", "field").distinct().collect()}
    assert lost == {(1, 6), (2, 8)}


def test_fields_of_every_wire_type():
    # Made up for the test: number 9 as a varint, 10 as 8 bytes, 11 as 4 bytes, 12 as a group that holds a group, 9 again.
    record = b"\x48\xac\x02" + b"\x51" + b"x" * 8 + b"\x5d" + b"y" * 4 + b"\x63\x6b\x08\x01\x6c\x64" + b"\x48\x00"
    assert list(top_level_fields(record)) == [(9, 0, 3), (10, 1, 9), (11, 5, 5), (12, 3, 6), (9, 0, 2)]


def test_unknown_device_type_is_a_bare_number_in_json(spark):
    rows = [("a", (None, None, 7)), ("b", ("iOS", None, 2)), ("c", (None, None, 0))]
    table = spark.createDataFrame([(*r, [], [], [], [], 5) for r in rows], "id string, device struct<os: string, ifa: string, devicetype: int>, "
                                  "badv array<string>, bapp array<string>, bcat array<string>, cur array<string>, tmax int")
    assert [r[0] for r in table.select(br.request_json(table)).collect()] == [
        '{"id":"a","device":{"devicetype":7},"tmax":5}', '{"id":"b","device":{"os":"iOS","devicetype":"PC"},"tmax":5}', '{"id":"c","device":{},"tmax":5}']


def test_audit_has_a_row_for_a_version_without_lines(spark, scratch):
    _lines(spark, [(1, b""), (3, b"")]).write.parquet(f"{scratch}/encoded_requests.parquet")
    assert [tuple(r) for r in br.audit_bid_request_migration(spark, scratch).orderBy("version").collect()] == [(1, 1, 0, 0, 0), (2, 0, 0, 0, 0)]
