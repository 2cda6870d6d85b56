"""One file that many tasks write.

Lines, TFRecord frames and gzip members may simply follow each other in a
file. So tasks write parts side by side, then copy them to their places in the
one file. Storage that takes a file only from its start to its end, as HDFS and
object stores do, leaves this copying to one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby

from pyarrow import fs
from pyspark.sql import SparkSession

from keyflow.session import ship_code
from keyflow.sources.paths import open_path, qualified

#: Bytes of the file that a task copies, and that it holds at a time.
RANGE, HELD = 64 << 20, 4 << 20


@contextmanager
def one_file(spark: SparkSession, path: str) -> Iterator[str]:
    """Yields a folder to write ``part-*`` files to; they end up as the only one of the new folder ``path``."""
    uri = qualified(spark, path)
    system, root = open_path(uri)
    if system.get_file_info(root).type != fs.FileType.NotFound:
        raise FileExistsError(f"{path} already exists")
    own = f"_joining-{uuid.uuid4().hex[:12]}"
    system.create_dir(f"{root}/{own}", recursive=True)
    try:
        yield f"{uri}/{own}/parts"
        found = system.get_file_info(fs.FileSelector(f"{root}/{own}/parts"))
        parts = sorted((f for f in found if f.base_name.startswith("part-")), key=lambda f: f.path)
        whole = f"{root}/{own}/whole"
        with system.open_output_stream(whole):
            pass
        ranges = ranges_of([(f.path, f.size) for f in parts], RANGE if isinstance(system, fs.LocalFileSystem) else None)
        if ranges:
            ship_code(spark)
            spark.sparkContext.parallelize(ranges, len(ranges)).foreach(partial(_copy_at, uri, whole))
        system.move(whole, f"{root}/{parts[0].base_name}")
    finally:
        system.delete_dir(f"{root}/{own}")
    with system.open_output_stream(f"{root}/_SUCCESS"):
        pass


def ranges_of(parts: list[tuple[str, int]], size: int | None) -> list[list[tuple[int, str, int, int]]]:
    """What each task copies: (place in the file, part, start in the part, bytes), less than two ``size`` in all.

    Without a size, one task copies everything.
    """
    pieces, place = [], 0
    for path, length in parts:
        for start in range(0, length, size or max(length, 1)):
            n = min(size or length, length - start)
            pieces.append((place, path, start, n))
            place += n
    return [list(own) for _, own in groupby(pieces, lambda piece: piece[0] // size if size else 0)]


def _copy_at(uri: str, whole: str, pieces: list[tuple[int, str, int, int]]) -> None:
    copy_pieces(open_path(uri)[0], whole, pieces)


def copy_pieces(system: fs.FileSystem, whole: str, pieces: list[tuple[int, str, int, int]]) -> None:
    """Copy adjoining pieces to their place in the file ``whole``; another attempt writes the same bytes there."""
    with open(whole, "r+b") if isinstance(system, fs.LocalFileSystem) else system.open_output_stream(whole) as out:
        if pieces[0][0]:
            out.seek(pieces[0][0])
        for _, path, start, n in pieces:
            with system.open_input_file(path) as part:
                part.seek(start)
                while n:
                    held = part.read(min(n, HELD))
                    if not held:
                        raise EOFError(f"{path} is shorter than listed")
                    out.write(held)
                    n -= len(held)
