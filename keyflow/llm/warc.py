"""Web archives in which every record is compressed alone, with a shared dictionary.

An archive begins with a skippable Zstandard frame that holds a dictionary
trained on a sample of the records. Each WARC record follows as a frame of its
own, so a reader can open any record by its offset. Pages with equal payloads
are stored once: the one with the smallest id as a response, the others as
revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import materialize, ship_code
from keyflow.sources.paths import open_path, qualified

#: The dictionary is trained on so many pages, those with the smallest hashes of their ids, and so many bytes of each.
SAMPLE_PAGES = 1000
SAMPLE_BYTES = 16 << 10
DICTIONARY_BYTES = 110 << 10
FILE_BYTES = 1 << 30
LEVEL = 3
_DICTIONARY_FRAME = 0x184D2A5D
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int, url: str | None, payload: bytes, first: int, date: str) -> bytes:
    """One WARC record: a response, or a revisit if ``first`` is another page."""
    revisit = first != page
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = head if revisit else head + payload
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page}>", "WARC-Date": date,
              "WARC-Target-URI": quote(url or f"urn:page:{page}", safe=";/?:@&=+$,#%[]!'()*~"),
              "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    if revisit:
        fields |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": f"<urn:page:{first}>"}
    fields["Content-Length"] = str(len(body))
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode() + body + b"\r\n\r\n"


def train_dictionary(pages: DataFrame, date: str) -> bytes:
    """A Zstandard dictionary from a bounded sample of ``pages(page_id, url, html)``; empty if there is too little."""
    chosen = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES)
    sample = (pages.join(F.broadcast(chosen), "page_id", "left_semi")
              .select("page_id", "url", F.substring("html", 1, SAMPLE_BYTES).alias("html")).limit(SAMPLE_PAGES).collect())
    records = [record(r["page_id"], r["url"], (r["html"] or "").encode(), r["page_id"], date) for r in sample]
    size = min(DICTIONARY_BYTES, sum(map(len, records)) // 10)
    if len(records) < 8 or size < 1024:
        return b""
    return zstandard.train_dictionary(size, records).as_bytes()


def with_first_copy(pages: DataFrame) -> DataFrame:
    """``pages`` with ``first``, the smallest id of the pages with an equal payload.

    Only digests and ids are grouped, and only repeated digests are joined back.
    """
    keyed = pages.withColumn("digest", F.sha2(F.coalesce("html", F.lit("")), 256))
    repeated = keyed.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return keyed.join(repeated, "digest", "left").select("page_id", "url", "html", F.coalesce("first", "page_id").alias("first"))


def write_archives(pages: DataFrame, folder: str, *, date: datetime | None = None, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write every row of ``pages(page_id, url, html)`` and return the finished files: (path, records).

    ``page_id`` is a unique integer. A null html counts as empty, and a null url
    gets a made-up one from the id. A task that runs twice writes new files;
    only those that are returned belong to the archive, so keep that list.
    """
    spark = pages.sparkSession
    ship_code(spark)
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    trained, root = train_dictionary(pages, stamp), qualified(spark, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, top = open_path(root)
        system.create_dir(top, recursive=True)
        shared = zstandard.ZstdCompressionDict(trained) if trained else None
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=True)
        out, name, count, size = None, "", 0, 0
        for batch in batches:
            for page, url, html, first in zip(*(batch.column(i) for i in range(4))):
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.zst"
                    out, count, size = system.open_output_stream(f"{top}/{name}", compression=None), 0, 0
                    if trained:
                        out.write(struct.pack("<II", _DICTIONARY_FRAME, len(trained)) + trained)
                payload = (html.as_py() or "").encode()
                size += out.write(compressor.compress(record(page.as_py(), url.as_py(), payload, first.as_py(), stamp)))
                count += 1
                if size >= file_bytes:
                    out.close()
                    out = None
                    yield pa.record_batch({"path": [f"{root}/{name}"], "records": [count]})
        if out is not None:
            out.close()
            yield pa.record_batch({"path": [f"{root}/{name}"], "records": [count]})

    return materialize(with_first_copy(pages).mapInArrow(write, "path string, records long"))


def frames(stream) -> Iterator[bytes]:
    """The content of every compressed frame in an open archive, read with the archive's own dictionary."""
    magic, size = struct.unpack("<II", stream.read(8))
    shared = None
    if magic == _DICTIONARY_FRAME:
        shared = zstandard.ZstdCompressionDict(stream.read(size))
    else:
        stream.seek(0)
    decompressor, left = zstandard.ZstdDecompressor(dict_data=shared), b""
    while left or (left := stream.read(1 << 20)):
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(left))
            if frame.eof:
                left = frame.unused_data
                break
            if not (left := stream.read(1 << 20)):
                raise ValueError("an archive ends within a record")
        yield b"".join(parts)


def parse(record: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields and body of a WARC record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"not a WARC record: {version[:40]}")
    fields = dict(line.split(": ", 1) for line in lines)
    return fields, rest[:int(fields["Content-Length"])]


def read_archives(spark: SparkSession, files: DataFrame) -> DataFrame:
    """All records of the archives listed in ``files(path, ...)``, one task or more a file.

    Returns page_id, url, html (null for a revisit), payload_bytes,
    payload_digest, record_type and refers_to (the page that a revisit repeats).
    A response whose payload does not match its digest is an error.
    """
    ship_code(spark)
    page = lambda value: int(value.strip("<>").rpartition(":")[2])
    schema = "page_id long, url string, html string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    shape = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string()), ("payload_bytes", pa.int64()),
                       ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = open_path(path)
                rows, size = [], 0
                with system.open_input_file(name) as stream:
                    for fields, body in map(parse, frames(stream)):
                        head, _, payload = body.partition(b"\r\n\r\n")
                        http = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                        sha, refers = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields.get("WARC-Refers-To")
                        if not refers and digest(payload) != sha:
                            raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {path}")
                        rows.append((page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], None if refers else payload.decode(),
                                     int(http["Content-Length"]), sha, fields["WARC-Type"], page(refers) if refers else None))
                        size += len(payload)
                        if size > 16 << 20:
                            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), shape)], schema=shape)
                            rows, size = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), shape)], schema=shape)

    return files.select("path").mapInArrow(read, schema)
