"""TFRecord files as a Spark data source (``format("tfrecord")``).

A frame is an 8-byte little-endian payload length, the masked CRC32C of
those 8 bytes, the payload, and the masked CRC32C of the payload. The mask
rotates the CRC right by 15 bits and adds 0xa282ead8, modulo 2**32.

Writing: each task writes one shard under a temporary name that includes
its attempt; the job commit renames exactly the shards of the successful
attempts, so a retried or speculative task never leaves duplicate records.
Reading: one partition per shard; frames are checked against their CRCs.
Files go through ``pyarrow.fs``, so local, HDFS and object-store paths work
alike. Option ``compression`` = ``gzip`` compresses each shard.
"""

from __future__ import annotations

import struct
import threading
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition,
                                    WriterCommitMessage)

from keyflow.session import ship_code
from keyflow.sources.paths import open_path, qualified

_CRC32C_POLY = 0x82F63B78  # Castagnoli polynomial, bit-reversed form
_MASK_DELTA = 0xA282EAD8
#: Shards that the job's end renames at a time.
RENAMES = 16


def _crc_table() -> np.ndarray:
    table = np.zeros(256, dtype=np.uint32)
    for i in range(256):
        c = i
        for _ in range(8):
            c = (c >> 1) ^ _CRC32C_POLY if c & 1 else c >> 1
        table[i] = c
    return table


_TABLE = _crc_table()


def _start_bytes() -> np.ndarray:
    """The four bytes that take a register from 0 to all ones, where every checksum starts."""
    crc = 0xFFFFFFFF
    for _ in range(4):
        entry = int(np.flatnonzero(_TABLE >> 24 == crc >> 24)[0])
        crc = ((crc ^ int(_TABLE[entry])) << 8 | entry) & 0xFFFFFFFF
    return np.frombuffer(crc.to_bytes(4, "little"), np.uint8)


_START = _start_bytes()


def crc32c_many(payloads: list[bytes]) -> np.ndarray:
    """CRC32C of each payload, computed for the whole batch at once.

    Payloads are cut into segments of one width that run side by side, so memory
    follows the bytes given and a long payload takes few more steps than short
    ones. Registers are linear: what a payload comes to is its last segment's
    own result, started from 0, plus that of the segments before, moved on by as
    many bytes. A register of 0 stays 0 over zeros, so payloads are filled up in
    front.
    """
    sizes = np.fromiter(map(len, payloads), np.int64, len(payloads))
    width = 1 << max(3, int(sizes.sum()).bit_length() // 2 - 1)
    counts = -(-(sizes + len(_START)) // width)
    ends = np.cumsum(counts) * width
    n = int(counts.sum())
    data = np.zeros((n + 32) * width, np.uint8)
    for payload, start, end in zip(payloads, (ends - sizes).tolist(), ends.tolist()):
        data[start - len(_START):start] = _START
        data[start:end] = np.frombuffer(payload, np.uint8)
    # The last 32 registers start with one bit each and read zeros: how every bit moves on by one width.
    crc = np.append(np.zeros(n, np.uint32), np.uint32(1) << np.arange(32, dtype=np.uint32))
    for column in np.ascontiguousarray(data.reshape(-1, width).T):
        crc = _TABLE[(crc ^ column) & 0xFF] ^ (crc >> np.uint32(8))
    moved = np.zeros((4, 256), np.uint32)
    for bit in range(8):
        moved[:, np.arange(256) >> bit & 1 == 1] ^= crc[n:].reshape(4, 8)[:, bit, None]
    total, first = np.zeros(len(payloads), np.uint32), np.cumsum(counts) - counts
    longest = np.argsort(-counts, kind="stable")
    active = np.searchsorted(-counts[longest], -np.arange(int(counts.max(initial=0))), side="left")
    for step, some in enumerate(active.tolist()):
        own = longest[:some]
        t = total[own]
        total[own] = (moved[0][t & 0xFF] ^ moved[1][t >> 8 & 0xFF] ^ moved[2][t >> 16 & 0xFF] ^ moved[3][t >> 24]) ^ crc[first[own] + step]
    return total ^ np.uint32(0xFFFFFFFF)


def masked(crc: np.ndarray) -> np.ndarray:
    c = crc.astype(np.uint64)
    return ((((c >> 15) | (c << 17)) & 0xFFFFFFFF) + _MASK_DELTA) & 0xFFFFFFFF


def frames(payloads: list[bytes]) -> bytes:
    """The TFRecord frames of ``payloads``, concatenated in order."""
    sizes = np.fromiter(map(len, payloads), "<u8", len(payloads)).tobytes()
    headers = [sizes[i:i + 8] for i in range(0, len(sizes), 8)]
    checks = [masked(crc32c_many(parts)).astype("<u4").tobytes() for parts in (headers, payloads)]
    at = range(0, 4 * len(payloads), 4)
    return b"".join(part for i, header, payload in zip(at, headers, payloads) for part in (header, checks[0][i:i + 4], payload, checks[1][i:i + 4]))


def portions(payloads: Iterable[bytes], size: int = 2 << 20) -> Iterator[list[bytes]]:
    """Payloads in lists of about ``size`` bytes; a longer one ends its list."""
    own, held = [], 0
    for payload in payloads:
        own.append(payload)
        held += len(payload) + 16
        if held >= size:
            yield own
            own, held = [], 0
    if own:
        yield own


@dataclass
class _Shard(WriterCommitMessage):
    temp: str
    final: str


class _TFRecordWriter(DataSourceArrowWriter):
    def __init__(self, path: str, compression: str | None):
        self.path, self.compression = path, compression
        # One staging folder per write job, so commit removes only what this job made.
        self.staging = f"_temporary-{uuid.uuid4().hex[:12]}"

    def write(self, iterator: Iterator) -> _Shard:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part, attempt = ctx.partitionId(), ctx.attemptNumber()
        fs, root = open_path(self.path)
        suffix = ".tfrecord.gz" if self.compression == "gzip" else ".tfrecord"
        temp = f"{root}/{self.staging}/part-{part:05d}-{attempt}-{uuid.uuid4().hex[:8]}{suffix}"
        final = f"{root}/part-{part:05d}-{self.staging[-12:]}{suffix}"
        fs.create_dir(f"{root}/{self.staging}", recursive=True)
        with fs.open_output_stream(temp, compression=self.compression) as out:
            for payloads in portions(payload for batch in iterator for payload in batch.column(0).to_pylist()):
                out.write(frames(payloads))
        return _Shard(temp, final)

    def commit(self, messages) -> None:
        if not messages:
            return
        fs, root = open_path(self.path)
        with ThreadPoolExecutor(RENAMES) as pool:
            list(pool.map(lambda m: fs.move(m.temp, m.final), filter(None, messages)))
        fs.delete_dir(f"{root}/{self.staging}")
        with fs.open_output_stream(f"{root}/_SUCCESS"):
            pass

    def abort(self, messages) -> None:
        fs, _ = open_path(self.path)
        for m in messages or []:
            if m is not None:
                try:
                    fs.delete_file(m.temp)
                except OSError:
                    pass


class _TFRecordReader(DataSourceReader):
    def __init__(self, path: str, verify: bool):
        self.path, self.verify = path, verify

    def partitions(self):
        from pyarrow import fs as pafs

        fs, root = open_path(self.path)
        infos = fs.get_file_info(pafs.FileSelector(root, recursive=False))
        files = sorted(i.path for i in infos
                       if i.type == pafs.FileType.File and i.base_name.startswith("part-"))
        return [InputPartition(f) for f in files]

    def read(self, partition):
        fs, _ = open_path(self.path)
        name = partition.value
        compression = "gzip" if name.endswith(".gz") else None
        with fs.open_input_stream(name, compression=compression) as src:
            checks: list[bytes] = []
            for payloads in portions(_payloads(src, name, checks)):
                if self.verify:
                    headers = [struct.pack("<Q", len(p)) for p in payloads]
                    found = np.column_stack([masked(crc32c_many(headers)), masked(crc32c_many(payloads))]).astype("<u4").tobytes()
                    if found != b"".join(checks):
                        raise ValueError(f"CRC mismatch in {name}")
                checks.clear()
                yield pa.record_batch({"payload": pa.array(payloads, pa.binary()), "frame_bytes": pa.array([len(p) + 16 for p in payloads], pa.int64())})


def _payloads(src, name: str, checks: list[bytes]) -> Iterator[bytes]:
    """Each frame's payload; both of its checksums as written are added to ``checks``."""
    while header := src.read(12):
        size = int.from_bytes(header[:8], "little")
        payload, trailer = src.read(size), src.read(4)
        if len(header) < 12 or len(payload) < size or len(trailer) < 4:
            raise ValueError(f"truncated frame in {name}")
        checks.append(header[8:] + trailer)
        yield payload


class TFRecordDataSource(DataSource):
    """``format("tfrecord")``: write a ``payload`` binary column; read ``payload, frame_bytes``."""

    @classmethod
    def name(cls) -> str:
        return "tfrecord"

    def schema(self) -> str:
        return "payload binary, frame_bytes bigint"

    def reader(self, schema):
        return _TFRecordReader(self.options["path"], self.options.get("verify", "true") == "true")

    def writer(self, schema, overwrite: bool):
        return _TFRecordWriter(self.options["path"], self.options.get("compression"))


_REGISTERED: set[int] = set()
_REGISTER_LOCK = threading.Lock()


def register(spark: SparkSession) -> None:
    """Register ``format("tfrecord")`` with the session, once (safe from several threads)."""
    ship_code(spark)
    with _REGISTER_LOCK:
        key = id(spark._jsparkSession)
        if key not in _REGISTERED:
            spark.dataSource.register(TFRecordDataSource)
            _REGISTERED.add(key)


def write_tfrecord(df: DataFrame, payload: str, path: str, num_shards: int | None = None,
                   compression: str | None = None) -> None:
    """Write the binary column ``payload`` as TFRecord shards under ``path``."""
    register(df.sparkSession)
    out = df.select(payload)
    if num_shards:
        out = out.repartition(num_shards)
    w = out.write.format("tfrecord").mode("append")
    if compression:
        w = w.option("compression", compression)
    w.save(qualified(df.sparkSession, path))


def read_tfrecord(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the TFRecord shards under ``path``: ``payload, frame_bytes``."""
    register(spark)
    return spark.read.format("tfrecord").load(qualified(spark, path))
