"""Bid-request record datasets: export, ingest, migration, formats and sizes.

Typed requests (``bid_requests``) are encoded with the version 1 wire
schema (see ``keyflow.sources.records``). Encoded lines
(``encoded_requests``) are decoded under their writer's version, or under
version 2 for migration; lines that do not decode are quarantined.
"""

from __future__ import annotations

from google.protobuf.descriptor import Descriptor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.operators.rows import flat_map
from keyflow.session import materialize, run_dir, ship_code
from keyflow.sources import tfrecord
from keyflow.sources.evolution import ListFields, enum_values, read_with
from keyflow.sources.joined import one_file
from keyflow.sources.records import (base64_line, decode_bid_requests, decode_one, encode_bid_requests,
                                     encoded_sizes, message_class)
from keyflow.sources.tables import read_table
from keyflow.sources.text import write_text

GENERATED_ROWS = 1_000_000
GENERATOR_SEED = 686
INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1

# Requests per operating system as written.
OS_COUNTS_SQL = "SELECT device.os AS os, count(*) AS n FROM bid_requests GROUP BY device.os"

# One row per element of each request's blocked-app list.
BLOCKED_APPS_SQL = """
SELECT id, CAST(generate_subscripts(bapp, 1) - 1 AS INTEGER) AS pos, unnest(bapp) AS app FROM bid_requests
"""

# How many list elements name each blocked app.
BLOCKED_APP_FREQUENCY_SQL = """
SELECT app, count(*) AS n FROM (SELECT unnest(bapp) AS app FROM bid_requests) GROUP BY app
"""

# For every advertiser and category, the distinct requests whose lists hold neither.
CAMPAIGN_INVENTORY_SQL = """
WITH requests AS (SELECT DISTINCT ON (id) badv, bcat FROM bid_requests),
advertisers AS (SELECT DISTINCT x AS advertiser FROM (SELECT unnest(badv) AS x FROM requests) WHERE x IS NOT NULL),
categories AS (SELECT DISTINCT x AS category FROM (SELECT unnest(bcat) AS x FROM requests) WHERE x IS NOT NULL)
SELECT advertiser, category, count(*) FILTER (WHERE NOT coalesce(list_contains(badv, advertiser), false)
                                              AND NOT coalesce(list_contains(bcat, category), false)) AS n_requests
FROM advertisers, categories, requests GROUP BY ALL
"""


def _varint_len(x: str) -> str:
    """DuckDB expression: bytes of the varint of the 64-bit integer ``x``."""
    steps = " ".join(f"WHEN {x} < {1 << (7 * k)} THEN {k}" for k in range(1, 10))
    return f"(CASE WHEN {x} < 0 THEN 10 {steps} ELSE 10 END)"


def _str_len(s: str) -> str:
    n = f"strlen(coalesce({s}, ''))"
    return f"(CASE WHEN {n} > 0 THEN 1 + {_varint_len(n)} + {n} ELSE 0 END)"


def _list_len(lst: str) -> str:
    inner = f"list_sum(list_transform({lst}, lambda e: 1 + {_varint_len('strlen(e)')} + strlen(e)))"
    return f"coalesce({inner}, 0)"


def _int_len(v: str) -> str:
    return f"(CASE WHEN coalesce({v}, 0) <> 0 THEN 1 + {_varint_len(v)} ELSE 0 END)"


_DEVICE_BODY = f"({_str_len('device.os')} + {_str_len('device.ifa')} + {_int_len('device.devicetype')})"
_DEVICE_LEN = f"(CASE WHEN device IS NULL THEN 0 ELSE 1 + {_varint_len(_DEVICE_BODY)} + {_DEVICE_BODY} END)"
_CORE_LEN = f"({_str_len('id')} + {_DEVICE_LEN} + {_int_len('tmax')})"
_FULL_LEN = (f"({_CORE_LEN} + {_list_len('badv')} + {_list_len('bapp')} + {_list_len('bcat')} "
             f"+ {_list_len('cur')})")

# Records, total and mean encoded bytes per layout ('full' v1 encoding, 'core' fields 1, 2, 7).
ENCODED_SIZE_SQL = f"""
SELECT layout, n_records, total_bytes, total_bytes / n_records AS mean_bytes FROM (
  SELECT 'full' AS layout, count(*) AS n_records, CAST(sum({_FULL_LEN}) AS BIGINT) AS total_bytes FROM bid_requests
  UNION ALL
  SELECT 'core', count(*), CAST(sum({_CORE_LEN}) AS BIGINT) FROM bid_requests)
"""


def _json_list(name: str) -> str:
    return f"""CASE WHEN len({name}) > 0 THEN '"{name}":' || to_json({name}) END"""


def _json_text(name: str, expr: str) -> str:
    return f"""CASE WHEN coalesce({expr}, '') <> '' THEN '"{name}":' || to_json({expr}) END"""


_DEVICE_TYPE_JSON = """CASE WHEN device.devicetype = 1 THEN '"devicetype":"MOBILE"'
     WHEN device.devicetype = 2 THEN '"devicetype":"PC"'
     WHEN device.devicetype = 3 THEN '"devicetype":"TV"'
     WHEN coalesce(device.devicetype, 0) <> 0 THEN '"devicetype":' || CAST(device.devicetype AS VARCHAR) END"""

# Each request as compact JSON in field-number order, defaults and nulls omitted.
REQUEST_JSON_SQL = f"""
SELECT id, '{{' || concat_ws(',',
    {_json_text('id', 'id')},
    CASE WHEN device IS NOT NULL THEN '"device":{{' || concat_ws(',',
        {_json_text('os', 'device.os')}, {_json_text('ifa', 'device.ifa')}, {_DEVICE_TYPE_JSON}) || '}}' END,
    {_json_list('badv')}, {_json_list('bapp')}, {_json_list('bcat')}, {_json_list('cur')},
    CASE WHEN coalesce(tmax, 0) <> 0 THEN '"tmax":' || CAST(tmax AS VARCHAR) END) || '}}' AS json
FROM bid_requests
"""


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bid_requests")


def encoded_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """(id, payload): every request with its version 1 bytes."""
    return encode_bid_requests(_requests(spark, base_dir))


def export_bid_requests_base64(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each request as one Base64 line of its binary record to text shards."""
    out = out_dir or run_dir(spark, "export_bid_requests_base64")
    enc = encoded_requests(spark, base_dir)
    lines = materialize(enc.select("id", base64_line(F.col("payload")).alias("line")))
    write_text(lines, "line", f"{out}/base64")
    return lines


def export_bid_requests_tfrecord(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the records as TFRecord shards and describe what reads back.

    Returns (id, payload, frame_bytes) for every record read from the files.
    """
    out = out_dir or run_dir(spark, "export_bid_requests_tfrecord")
    tfrecord.write_tfrecord(encoded_requests(spark, base_dir), "payload", f"{out}/tfrecord")
    back = tfrecord.read_tfrecord(spark, f"{out}/tfrecord")
    return back.select(record_id(F.col("payload")).alias("id"), "payload", "frame_bytes")


def record_id(payload: Column) -> Column:
    """The ``id`` field of a version 1 record, decoded in Arrow batches."""
    return _record_id(payload)


@F.pandas_udf(T.StringType())
def _record_id(payloads):
    import pandas as pd
    return pd.Series([decode_one(bytes(p), 1).id if p is not None else None for p in payloads])


def request_json(df: DataFrame) -> Column:
    """Compact JSON of a request in field-number order; defaults and nulls omitted.

    A device type without a name is written as a number. Text and numbers take
    two fields of one name, of which one is always null and so left out.
    """
    def text(c):
        return F.when(c.isNotNull() & (F.length(c) > 0), c)

    def items(c):
        return F.when(F.size(c) > 0, c)

    dt = F.col("device.devicetype")
    name = F.when(dt == 1, "MOBILE").when(dt == 2, "PC").when(dt == 3, "TV")
    number = F.when((dt != 0) & name.isNull(), dt)
    device = F.when(F.col("device").isNotNull(), F.struct(
        text(F.col("device.os")).alias("os"), text(F.col("device.ifa")).alias("ifa"),
        name.alias("devicetype"), number.alias("devicetype")))
    return F.to_json(F.struct(
        text(F.col("id")).alias("id"), device.alias("device"),
        items(F.col("badv")).alias("badv"), items(F.col("bapp")).alias("bapp"),
        items(F.col("bcat")).alias("bcat"), items(F.col("cur")).alias("cur"),
        F.when(F.col("tmax") != 0, F.col("tmax")).alias("tmax")))


def export_bid_requests_json(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each request as a JSON line with its field names; returns (id, json)."""
    out = out_dir or run_dir(spark, "export_bid_requests_json")
    req = _requests(spark, base_dir)
    lines = materialize(req.select("id", request_json(req).alias("json")))
    write_text(lines, "json", f"{out}/json")
    return lines


def compare_formats(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the records as Base64 text and TFRecord, plain and gzip, one shard each; report sizes."""
    out = out_dir or run_dir(spark, "compare_formats")
    enc = materialize(encoded_requests(spark, base_dir))
    b64 = enc.select(base64_line(F.col("payload")).alias("line"))
    for suffix, compression in (("", None), ("_gzip", "gzip")):
        with one_file(spark, f"{out}/base64{suffix}") as parts:
            write_text(b64, "line", parts, compression=compression)
        with one_file(spark, f"{out}/tfrecord{suffix}") as parts:
            tfrecord.write_tfrecord(enc, "payload", parts, compression=compression)
    sizes = None
    for fmt in ("base64", "base64_gzip", "tfrecord", "tfrecord_gzip"):
        one = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{out}/{fmt}")
               .agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"))
               .select(F.lit(fmt).alias("format"), "bytes"))
        sizes = one if sizes is None else sizes.unionByName(one)
    return materialize(sizes)


def profile_encoded_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, total and mean encoded bytes under the 'full' and 'core' layouts, in one pass."""
    sizes = encoded_sizes(_requests(spark, base_dir))
    sums = sizes.agg(F.count(F.lit(1)).alias("n"),
                     F.sum("full_bytes").cast("bigint").alias("full"),
                     F.sum("core_bytes").cast("bigint").alias("core"))
    rows = sums.select(F.explode(F.array(
        F.struct(F.lit("full").alias("layout"), F.col("n").alias("n_records"), F.col("full").alias("total_bytes")),
        F.struct(F.lit("core").alias("layout"), F.col("n").alias("n_records"), F.col("core").alias("total_bytes")),
    )).alias("r")).select("r.*")
    return rows.withColumn("mean_bytes", F.col("total_bytes") / F.col("n_records"))


def bid_request_os_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per operating system exactly as written; null device or os is one group."""
    return (_requests(spark, base_dir).groupBy(F.col("device.os").alias("os"))
            .agg(F.count(F.lit(1)).alias("n")))


def flatten_blocked_apps(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per blocked-app entry: (id, pos, app)."""
    return flat_map(_requests(spark, base_dir), F.col("bapp"), "app", keep=["id"], position="pos")


def blocked_app_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many list elements across all requests name each blocked app."""
    apps = flat_map(_requests(spark, base_dir), F.col("bapp"), "app")
    return apps.groupBy("app").agg(F.count(F.lit(1)).alias("n"))


def campaign_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every advertiser and category, the requests that block neither.

    Requests that block both are counted from the pairs in their lists. The
    others follow from the number of requests that block one of the two, so no
    request meets an advertiser it doesn't name. A request logged twice counts once.
    """
    blocked = lambda name: F.array_distinct(F.array_compact(F.coalesce(name, F.array().cast("array<string>"))))
    requests = materialize(_requests(spark, base_dir).select("id", "badv", "bcat").dropDuplicates(["id"])
                           .select(blocked("badv").alias("badv"), blocked("bcat").alias("bcat")))
    count = lambda name, item, n: requests.select(F.explode(name).alias(item)).groupBy(item).agg(F.count("*").alias(n))
    both = (requests.select(F.explode("badv").alias("advertiser"), "bcat").select("advertiser", F.explode("bcat").alias("category"))
            .groupBy("advertiser", "category").agg(F.count("*").alias("n_both")))
    # The result is this grid: one row for every advertiser and category.
    grid = count("badv", "advertiser", "n_advertiser").crossJoin(count("bcat", "category", "n_category"))
    free = F.lit(requests.count()) - F.col("n_advertiser") - F.col("n_category") + F.coalesce("n_both", F.lit(0))
    return grid.join(both, ["advertiser", "category"], "left").select("advertiser", "category", free.alias("n_requests"))


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "encoded_requests")


TYPED_COLUMNS = ["line_id", "version", "id", "os", "ifa", "devicetype", "badv", "bapp", "bcat", "cur",
                 "tmax", "bidfloor_micros"]


def ingest_bid_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of every line that decodes under its own version; the rest quarantined.

    Decodes once into the checkpoint folder, then writes ``quarantine``
    (line_id, path, error) and the typed table, and returns the typed table.
    """
    out = out_dir or run_dir(spark, "ingest_bid_requests")
    lines = _lines(spark, base_dir)
    decoded = materialize(decode_bid_requests(lines, keep=("path",)))
    decoded.where(~F.col("ok")).select("line_id", "path", "error").write.mode("error").parquet(f"{out}/quarantine")
    decoded.where(F.col("ok")).select(*TYPED_COLUMNS).write.mode("error").parquet(f"{out}/requests")
    return spark.read.parquet(f"{out}/requests")


def migrate_bid_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every valid line, of either version, read under the version 2 schema.

    A version 1 line's ``cur`` is unknown to version 2 and only sets
    ``had_unknown``. Writes the migrated table and returns it.
    """
    out = out_dir or run_dir(spark, "migrate_bid_requests")
    migrated = decode_bid_requests(_lines(spark, base_dir), reader_version=2).where(F.col("ok")).select(
        "line_id", "version", "id", "devicetype", "tmax", "bidfloor_micros", "had_unknown")
    migrated.write.mode("error").parquet(f"{out}/migrated")
    return spark.read.parquet(f"{out}/migrated")


def audit_bid_request_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per writer version: valid lines, and how many the other version would truncate, strip or misname."""
    d = decode_bid_requests(_lines(spark, base_dir)).where(F.col("ok"))
    v2 = F.col("version") == 2
    found = d.groupBy("version").agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.count_if(v2 & ((F.col("tmax") < INT32_MIN) | (F.col("tmax") > INT32_MAX))).alias("n_truncated"),
        F.count_if(v2 & ~F.col("devicetype").between(0, 3)).alias("n_unknown_enum"),
        F.count_if(F.when(v2, F.col("bidfloor_micros") != 0).otherwise(F.size("cur") > 0)).alias("n_stripped"))
    versions = spark.range(1, 3).select(F.col("id").cast("int").alias("version"))  # also those without valid lines
    return versions.join(found, "version", "left").na.fill(0)


def downgrade_requests(lines: DataFrame, writers: dict[int, Descriptor], reader: Descriptor, out_dir: str) -> DataFrame:
    """Every valid line as a program sees it that reads all of them with one schema; written to ``out_dir/requests``.

    ``writers`` names the schema of each version of the lines. ``truncated``
    tells that ``tmax`` lost its upper bits, ``had_unknown`` that the record
    carries a field which the reader's schema lacks.
    """
    rows = read_with(decode_bid_requests(lines).where("ok"), "version", writers, reader)
    names = {v.number: v.name.removeprefix("DEVICE_") for v in enum_values(reader, "devicetype")}
    named = F.element_at(F.create_map(*(F.lit(x) for pair in names.items() for x in pair)), F.col("devicetype"))
    (rows.select("line_id", "version", "id", "devicetype", F.coalesce(named, F.lit("UNRECOGNIZED")).alias("devicetype_name"), "cur", "tmax",
                 F.array_contains("truncated", "tmax").alias("truncated"), "had_unknown")
     .write.mode("error").parquet(f"{out_dir}/requests"))
    return lines.sparkSession.read.parquet(f"{out_dir}/requests")


def downgrade_bid_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every valid request line, of either version, as a reader on version 1 sees it."""
    schemas = {version: message_class(version).DESCRIPTOR for version in (1, 2)}
    return downgrade_requests(_lines(spark, base_dir), schemas, schemas[1], out_dir or run_dir(spark, "downgrade_bid_requests"))


def list_record_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fields that each valid line's record carries, and whether readers on the other version would lose them.

    Records are taken apart without a schema, so fields that neither version
    knows are listed, too.
    """
    lines = decode_bid_requests(_lines(spark, base_dir), keep=("record",)).where("ok").select("line_id", "version", "record")
    numbers = {version: [field.number for field in message_class(version).DESCRIPTOR.fields] for version in (1, 2)}
    known = F.when(F.col("version") == 1, F.col("field").isin(numbers[2])).otherwise(F.col("field").isin(numbers[1]))
    return lines.lateralJoin(ListFields(F.col("record").outer())).select("line_id", "version", "field", "wire_type", "n", "n_bytes", (~known).alias("lost"))


def _uuid_text(unique: Column, random_bits: Column) -> Column:
    h = F.lower(F.concat(F.lpad(F.hex(unique), 16, "0"), F.lpad(F.hex(random_bits), 16, "0")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def request_vocabularies(requests: DataFrame) -> dict[str, list[str]]:
    """The sorted distinct entries of each of the four lists.

    A generated row holds about half of them, so they are no larger than a few rows.
    """
    entries = (requests.select(F.explode(F.array(*[F.struct(F.lit(c).alias("list"), F.col(c).alias("items")) for c in LISTS])).alias("p"))
               .select("p.list", F.explode("p.items").alias("entry")).where(F.col("entry").isNotNull()).distinct())
    found = dict(entries.groupBy("list").agg(F.array_sort(F.collect_list("entry"))).collect())
    return {c: found.get(c, []) for c in LISTS}


def generate_bid_requests(spark: SparkSession, base_dir: str, n: int = GENERATED_ROWS,
                          seed: int = GENERATOR_SEED, num_partitions: int | None = None) -> DataFrame:
    """n reproducible random requests drawn from the vocabularies of ``bid_requests``.

    Every value is a function of (seed, row number), so a row does not depend
    on partitioning or on which attempt of a task computes it. The random
    draws run vectorized over Arrow batches (``random_requests``); ids and
    ifas are distinct because half of each is a bijection of the row number.
    """
    ship_code(spark)
    vocab = request_vocabularies(_requests(spark, base_dir))
    rows = spark.range(0, n, 1, num_partitions) if num_partitions else spark.range(n)
    drawn = rows.mapInArrow(random_requests(vocab, seed), GENERATED_DRAWS)
    return drawn.select(
        _uuid_text(F.col("id_unique"), F.col("id_random")).alias("id"),
        F.when(F.col("ios"), "iOS").otherwise("Android").alias("os"),
        _uuid_text(F.col("ifa_unique"), F.col("ifa_random")).alias("ifa"),
        "badv", "bapp", "bcat", "cur")


LISTS = ("badv", "bapp", "bcat", "cur")

GENERATED_DRAWS = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("id_unique", "id_random", "ifa_unique", "ifa_random")]
    + [T.StructField("ios", T.BooleanType())]
    + [T.StructField(c, T.ArrayType(T.StringType())) for c in LISTS])


def _splitmix64(x):
    """The splitmix64 finalizer on uint64 arrays: a bijection with well-mixed output bits."""
    import numpy as np
    x = (x + np.uint64(0x9E3779B97F4A7C15))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_requests(vocab: dict[str, list[str]], seed: int):
    """Arrow-batch function: random request fields for a batch of row numbers."""
    import numpy as np
    import pyarrow as pa

    salts = {name: int(_splitmix64(np.array([seed * 1000003 + i], dtype=np.uint64))[0])
             for i, name in enumerate(("id", "id_r", "ifa", "ifa_r", "os") + LISTS)}
    words = {c: pa.array(vocab[c], pa.string()) for c in LISTS}

    def draw(rows, salt):
        with np.errstate(over="ignore"):
            return _splitmix64(rows ^ np.uint64(salt))

    def run(batches):
        with np.errstate(over="ignore"):
            for batch in batches:
                rows = batch.column(0).to_numpy().astype(np.uint64)
                out = {k: pa.array(draw(rows, salts[s]).view(np.int64))
                       for k, s in (("id_unique", "id"), ("id_random", "id_r"),
                                    ("ifa_unique", "ifa"), ("ifa_random", "ifa_r"))}
                out["ios"] = pa.array((draw(rows, salts["os"]) & np.uint64(1)) == 0)
                for c in LISTS:
                    size = len(words[c])
                    # Entry i is kept when bit i % 64 of the row's (i // 64)-th draw is set.
                    own = draw(rows, salts[c])
                    blocks = [_splitmix64(own + _splitmix64(np.full(1, j, np.uint64))) for j in range((size + 63) // 64)]
                    bits = np.zeros((len(rows), size), dtype=bool)
                    for i in range(size):
                        bits[:, i] = (blocks[i // 64] >> np.uint64(i % 64)) & np.uint64(1) == 1
                    r, col = np.nonzero(bits)
                    offsets = np.zeros(len(rows) + 1, dtype=np.int32)
                    np.cumsum(bits.sum(axis=1), out=offsets[1:])
                    out[c] = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                                      words[c].take(pa.array(col, pa.int64())))
                yield pa.RecordBatch.from_pydict(out)
    return run
