"""Binary records: bid-request and purchase-summary schemas, encoding, decoding.

Two writer versions exist. Version 1: ``id``=1 string; ``device``=2
{``os``=1 string, ``ifa``=2 string, ``devicetype``=3 enum}; ``badv``=3,
``bapp``=4, ``bcat``=5, ``cur``=6 repeated string; ``tmax``=7 int32.
Version 2 drops ``cur``, widens ``tmax`` to int64, adds
``bidfloor_micros``=8 int64 and four device types. Enums are open: unknown
numbers are kept.

A purchase summary is ``dev_id``=1 {``id``=1 string}, ``iap_total``=2
int64, ``iap_app``=3 repeated string.

Encoding and decoding use the public protobuf runtime with descriptors
built in code (no generated classes, no ``protoc``). They run in Arrow
batches on the executors (``mapInArrow``); message classes are built once
per Python worker. proto3 rules apply: fields in number order, default
values (empty string, 0, empty list) omitted, a present sub-message written
even when empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.session import bound_batches, ship_code

# Strict standard Base64: groups of four from A-Z a-z 0-9 + /, padding only at the end.
STRICT_BASE64 = r"\A(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"

# Device type names by number, for each version.
DEVICE_TYPES_V1 = {0: "DEVICE_UNKNOWN", 1: "MOBILE", 2: "PC", 3: "TV"}
DEVICE_TYPES_V2 = {**DEVICE_TYPES_V1, 4: "PHONE", 5: "TABLET", 6: "CONNECTED", 7: "SET_TOP_BOX"}

DECODED = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("ifa", T.StringType()),
    T.StructField("devicetype", T.IntegerType()),
    T.StructField("badv", T.ArrayType(T.StringType())),
    T.StructField("bapp", T.ArrayType(T.StringType())),
    T.StructField("bcat", T.ArrayType(T.StringType())),
    T.StructField("cur", T.ArrayType(T.StringType())),
    T.StructField("tmax", T.LongType()),
    T.StructField("bidfloor_micros", T.LongType()),
    T.StructField("had_unknown", T.BooleanType()),
])


def _file_descriptor(version: int):
    from google.protobuf import descriptor_pb2 as d

    f = d.FileDescriptorProto(name=f"bid_request_v{version}.proto", package=f"bidreq.v{version}",
                              syntax="proto3")
    enum = f.enum_type.add(name="DeviceType")
    names = DEVICE_TYPES_V1 if version == 1 else DEVICE_TYPES_V2
    for number, name in names.items():
        enum.value.add(name=name, number=number)
    L, R = d.FieldDescriptorProto.LABEL_OPTIONAL, d.FieldDescriptorProto.LABEL_REPEATED
    S = d.FieldDescriptorProto.TYPE_STRING
    device = f.message_type.add(name="Device")
    device.field.add(name="os", number=1, label=L, type=S)
    device.field.add(name="ifa", number=2, label=L, type=S)
    device.field.add(name="devicetype", number=3, label=L, type=d.FieldDescriptorProto.TYPE_ENUM,
                     type_name=f".bidreq.v{version}.DeviceType")
    req = f.message_type.add(name="BidRequest")
    req.field.add(name="id", number=1, label=L, type=S)
    req.field.add(name="device", number=2, label=L, type=d.FieldDescriptorProto.TYPE_MESSAGE,
                  type_name=f".bidreq.v{version}.Device")
    for name, number in (("badv", 3), ("bapp", 4), ("bcat", 5)):
        req.field.add(name=name, number=number, label=R, type=S)
    if version == 1:
        req.field.add(name="cur", number=6, label=R, type=S)
        req.field.add(name="tmax", number=7, label=L, type=d.FieldDescriptorProto.TYPE_INT32)
    else:
        req.field.add(name="tmax", number=7, label=L, type=d.FieldDescriptorProto.TYPE_INT64)
        req.field.add(name="bidfloor_micros", number=8, label=L, type=d.FieldDescriptorProto.TYPE_INT64)
    return f


def _summary_descriptor():
    from google.protobuf import descriptor_pb2 as d

    f = d.FileDescriptorProto(name="purchase_summary.proto", package="purchases", syntax="proto3")
    dev = f.message_type.add(name="DeviceId")
    dev.field.add(name="id", number=1, label=d.FieldDescriptorProto.LABEL_OPTIONAL,
                  type=d.FieldDescriptorProto.TYPE_STRING)
    m = f.message_type.add(name="PurchaseSummary")
    m.field.add(name="dev_id", number=1, label=d.FieldDescriptorProto.LABEL_OPTIONAL,
                type=d.FieldDescriptorProto.TYPE_MESSAGE, type_name=".purchases.DeviceId")
    m.field.add(name="iap_total", number=2, label=d.FieldDescriptorProto.LABEL_OPTIONAL,
                type=d.FieldDescriptorProto.TYPE_INT64)
    m.field.add(name="iap_app", number=3, label=d.FieldDescriptorProto.LABEL_REPEATED,
                type=d.FieldDescriptorProto.TYPE_STRING)
    return f


#: Layouts of a record of counts by name: a map field, a list of pairs, and two lists in the same order.
COUNT_LAYOUTS = ("map", "entries", "lists")


def _counts_descriptor():
    from google.protobuf import descriptor_pb2 as d

    f = d.FileDescriptorProto(name="counts.proto", package="counts", syntax="proto3")
    one, many = d.FieldDescriptorProto.LABEL_OPTIONAL, d.FieldDescriptorProto.LABEL_REPEATED
    text, number, message = d.FieldDescriptorProto.TYPE_STRING, d.FieldDescriptorProto.TYPE_INT32, d.FieldDescriptorProto.TYPE_MESSAGE
    as_map = f.message_type.add(name="map")
    pair = as_map.nested_type.add(name="CountsEntry")
    pair.options.map_entry = True
    pair.field.add(name="key", number=1, label=one, type=text)
    pair.field.add(name="value", number=2, label=one, type=number)
    as_map.field.add(name="counts", number=1, label=many, type=message, type_name=".counts.map.CountsEntry")
    entries = f.message_type.add(name="entries")
    entry = entries.nested_type.add(name="Entry")
    entry.field.add(name="id", number=1, label=one, type=text)
    entry.field.add(name="val", number=2, label=one, type=number)
    entries.field.add(name="counts", number=2, label=many, type=message, type_name=".counts.entries.Entry")
    lists = f.message_type.add(name="lists")
    lists.field.add(name="ids", number=1, label=many, type=text)
    lists.field.add(name="vals", number=2, label=many, type=number)
    return f


def _message_class(file_proto, full_name: str):
    from google.protobuf import descriptor_pool, message_factory

    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName(full_name))


@lru_cache(maxsize=None)
def message_class(version: int):
    """The BidRequest message class of a schema version (built once per process)."""
    return _message_class(_file_descriptor(version), f"bidreq.v{version}.BidRequest")


@lru_cache(maxsize=None)
def summary_class():
    """The PurchaseSummary message class (built once per process)."""
    return _message_class(_summary_descriptor(), "purchases.PurchaseSummary")


@lru_cache(maxsize=None)
def counts_class(layout: str):
    """The message class of a record of counts in one of ``COUNT_LAYOUTS`` (built once per process)."""
    return _message_class(_counts_descriptor(), f"counts.{layout}")


def build_counts(pairs: list[tuple[str, int]]) -> dict:
    """A record of counts in every layout."""
    entries = counts_class("entries")()
    for name, n in pairs:
        entries.counts.add(id=name, val=n)
    return {"map": counts_class("map")(counts=dict(pairs)), "entries": entries,
            "lists": counts_class("lists")(ids=[name for name, _ in pairs], vals=[n for _, n in pairs])}


def _encode_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = [build_counts(pairs or []) for pairs in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_pydict({name: pa.array([r[name].SerializeToString() for r in records], pa.binary()) for name in COUNT_LAYOUTS})


def encode_counts(df: DataFrame, counts: str) -> DataFrame:
    """The bytes of a column of type map<string, int> in every layout, one column for each of ``COUNT_LAYOUTS``."""
    ship_code(df.sparkSession)
    return df.select(counts).mapInArrow(_encode_counts, ", ".join(f"{name} binary" for name in COUNT_LAYOUTS))


# Fields written by each bid-request layout: 'full' is the whole version 1 record.
LAYOUTS = {"full": None, "core": ("id", "device", "tmax")}


def build_request(row: dict, fields=None):
    """A version 1 message from a typed row; ``fields`` limits which fields are written."""
    return _request(message_class(1), row.get("id"), row.get("device"), row.get("badv"), row.get("bapp"),
                    row.get("bcat"), row.get("cur"), row.get("tmax"), fields)


def _request(cls, id_, device, badv, bapp, bcat, cur, tmax, fields):
    kw = {}

    def want(name):
        return fields is None or name in fields

    if want("id") and id_:
        kw["id"] = id_
    for name, items in (("badv", badv), ("bapp", bapp), ("bcat", bcat), ("cur", cur)):
        if want(name) and items:
            kw[name] = ["" if x is None else x for x in items]
    if want("tmax") and tmax:
        kw["tmax"] = tmax
    m = cls(**kw)
    if want("device") and device is not None:
        m.device.SetInParent()
        if device.get("os"):
            m.device.os = device["os"]
        if device.get("ifa"):
            m.device.ifa = device["ifa"]
        if device.get("devicetype"):
            m.device.devicetype = device["devicetype"]
    return m


def _lists(col: pa.Array) -> list:
    """A list<string> column as Python lists (None where null), via offsets: ~10x faster than to_pylist."""
    offs = col.offsets.to_numpy()
    vals = col.values[offs[0]:offs[-1]].to_numpy(zero_copy_only=False)
    offs = offs - offs[0]
    valid = col.is_valid().to_numpy(zero_copy_only=False)
    return [vals[offs[i]:offs[i + 1]].tolist() if valid[i] else None for i in range(len(col))]


def _requests_of(batch: pa.RecordBatch, fields):
    """Version 1 messages of a batch of typed requests, built column by column."""
    cls = message_class(1)
    cols = [batch.column("id").to_pylist(), batch.column("device").to_pylist(),
            *[_lists(batch.column(c)) for c in ("badv", "bapp", "bcat", "cur")],
            batch.column("tmax").to_pylist()]
    return [_request(cls, *vals, fields) for vals in zip(*cols)]


#: Records that are Python objects at a time: what a task holds does not grow with its batches.
RECORDS_AT_ONCE = 500


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = RECORDS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def _encode_requests(keep: str, fields):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            payloads = [m.SerializeToString() for m in _requests_of(batch, fields)]
            yield pa.RecordBatch.from_arrays([batch.column(keep), pa.array(payloads, pa.binary())],
                                             names=[keep, "payload"])
    return run


def encode_bid_requests(df: DataFrame, keep: str = "id", layout: str = "full") -> DataFrame:
    """``(keep, payload)``: each typed request as version 1 record bytes under ``layout``."""
    ship_code(df.sparkSession)
    bound_batches(df.sparkSession)
    schema = T.StructType([df.schema[keep], T.StructField("payload", T.BinaryType())])
    cols = list(dict.fromkeys([keep, "id", "device", "badv", "bapp", "bcat", "cur", "tmax"]))
    return df.select(*cols).mapInArrow(_encode_requests(keep, LAYOUTS[layout]), schema)


def _request_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        out = {f"{name}_bytes": [m.ByteSize() for m in _requests_of(batch, f)] for name, f in LAYOUTS.items()}
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([(k, pa.int64()) for k in out]))


def encoded_sizes(df: DataFrame) -> DataFrame:
    """Per request, its encoded size under every layout (``full_bytes``, ``core_bytes``)."""
    ship_code(df.sparkSession)
    bound_batches(df.sparkSession)
    schema = T.StructType([T.StructField(f"{n}_bytes", T.LongType()) for n in LAYOUTS])
    return df.select("id", "device", "badv", "bapp", "bcat", "cur", "tmax").mapInArrow(_request_sizes, schema)


def _encode_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cls = summary_class()
    for batch in batches:
        payloads = []
        for r in batch.to_pylist():
            m = cls()
            m.dev_id.SetInParent()
            if r["dev_id"]:
                m.dev_id.id = r["dev_id"]
            if r["iap_total"]:
                m.iap_total = r["iap_total"]
            if r["iap_app"]:
                m.iap_app.extend(r["iap_app"])
            payloads.append(m.SerializeToString())
        yield pa.RecordBatch.from_arrays([batch.column("dev_id"), pa.array(payloads, pa.binary())],
                                         names=["dev_id", "payload"])


def encode_purchase_summaries(df: DataFrame) -> DataFrame:
    """``(dev_id, payload)``: each (dev_id, iap_total, iap_app) summary as record bytes."""
    ship_code(df.sparkSession)
    schema = T.StructType([T.StructField("dev_id", T.StringType()), T.StructField("payload", T.BinaryType())])
    return df.select("dev_id", "iap_total", "iap_app").mapInArrow(_encode_summaries, schema)


def base64_line(payload: Column) -> Column:
    """Standard Base64 with padding and no line breaks."""
    return F.regexp_replace(F.base64(payload), "[\r\n]", "")


def decode_one(payload: bytes, version: int):
    """Parse one record under ``version``; returns the message or raises."""
    msg = message_class(version)()
    msg.ParseFromString(payload)
    return msg


def _decode_batches(reader_version: int | None):
    from google.protobuf.unknown_fields import UnknownFieldSet

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = DECODED.names
        for batch in in_slices(batches):
            cols = {n: [] for n in names}
            ids = batch.column("line_id").to_pylist()
            versions = batch.column("version").to_pylist()
            payloads = batch.column("payload").to_pylist()
            for line_id, version, payload in zip(ids, versions, payloads):
                as_version = reader_version or version
                row = dict.fromkeys(names)
                row["line_id"], row["version"] = line_id, version
                try:
                    if payload is None or version not in (1, 2):
                        raise ValueError("not strict Base64 or unknown version")
                    if as_version != version:
                        decode_one(payload, version)  # valid only if it decodes as written
                    m = decode_one(payload, as_version)
                except Exception as e:  # a record that does not decode is quarantined
                    row["ok"], row["error"] = False, f"{type(e).__name__}: {e}"
                else:
                    row["ok"] = True
                    row["id"], row["os"], row["ifa"] = m.id, m.device.os, m.device.ifa
                    row["devicetype"] = int(m.device.devicetype)
                    row["badv"], row["bapp"], row["bcat"] = list(m.badv), list(m.bapp), list(m.bcat)
                    row["cur"] = list(m.cur) if as_version == 1 else []
                    row["tmax"] = int(m.tmax)
                    row["bidfloor_micros"] = int(m.bidfloor_micros) if as_version == 2 else 0
                    row["had_unknown"] = len(UnknownFieldSet(m)) > 0
                for n in names:
                    cols[n].append(row[n])
            kept = batch.schema.names[3:]
            fields = [*_ARROW_DECODED, *(batch.schema.field(name) for name in kept)]
            yield pa.RecordBatch.from_pydict(cols | {name: batch.column(name) for name in kept}, schema=pa.schema(fields))
    return run


_ARROW_DECODED = pa.schema([
    ("line_id", pa.int64()), ("version", pa.int32()), ("ok", pa.bool_()), ("error", pa.string()),
    ("id", pa.string()), ("os", pa.string()), ("ifa", pa.string()), ("devicetype", pa.int32()),
    ("badv", pa.list_(pa.string())), ("bapp", pa.list_(pa.string())), ("bcat", pa.list_(pa.string())),
    ("cur", pa.list_(pa.string())), ("tmax", pa.int64()), ("bidfloor_micros", pa.int64()),
    ("had_unknown", pa.bool_()),
])


def version_from_path(path: Column) -> Column:
    """1 or 2 from a ``requests/v1/`` or ``requests/v2/`` path prefix; null otherwise."""
    return F.regexp_extract(path, r"^requests/v([12])/", 1).try_cast("int")


def strict_base64_bytes(text: Column) -> Column:
    """The bytes of strict standard Base64 text; null when the text is not strict."""
    return F.when(text.rlike(STRICT_BASE64), F.unbase64(text))


def decode_bid_requests(lines: DataFrame, reader_version: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode ``(line_id, path, value)`` Base64 lines into typed rows plus ``ok``/``error``.

    A line is valid (``ok``) when it is strict Base64 and decodes under its
    writer's version. Its fields are read under that version, or under
    ``reader_version`` when given (a schema migration). Text checks and
    Base64 decoding run in the JVM; only the record parse runs in Python.
    ``keep`` names columns of ``lines`` to return as well, or ``record`` for the
    record's own bytes.
    """
    ship_code(lines.sparkSession)
    bound_batches(lines.sparkSession)
    payload = strict_base64_bytes(F.col("value"))
    prepared = lines.select("line_id", version_from_path(F.col("path")).alias("version"), payload.alias("payload"),
                            *(payload.alias(name) if name == "record" else F.col(name) for name in keep))
    return prepared.mapInArrow(_decode_batches(reader_version), T.StructType([*DECODED, *(prepared.schema[name] for name in keep)]))
