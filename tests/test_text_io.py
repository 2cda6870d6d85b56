"""Text files in and out: globs keep repeated lines; gzip shards read back to the same bag."""

import os

from keyflow.sources.text import read_text, read_written_text, write_text, write_text_gzip


def test_read_text_glob_keeps_every_line(spark, scratch):
    # Made-up files for the test: a repeated line, an empty line, a carriage return inside a line.
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.txt", "w", newline="") as f:
        f.write("x\nx\n\nwith\rreturn\n")
    with open(f"{scratch}/in/b.txt", "w", newline="") as f:
        f.write("y\n")
    rows = read_text(spark, f"{scratch}/in/*.txt").collect()
    assert sorted(r.value for r in rows) == sorted(["x", "x", "", "with\rreturn", "y"])
    assert {os.path.basename(r.path) for r in rows} == {"a.txt", "b.txt"}


def test_write_text_shards_and_gzip(spark, scratch):
    df = spark.createDataFrame([(v,) for v in ["a", "", " b ", "a", "é"] * 20], "value string")
    write_text(df, "value", f"{scratch}/plain", num_shards=3)
    write_text_gzip(df, "value", f"{scratch}/gz", num_shards=2)
    plain = [f for f in os.listdir(f"{scratch}/plain") if f.startswith("part-")]
    gz = [f for f in os.listdir(f"{scratch}/gz") if f.startswith("part-")]
    assert len(plain) <= 3 and len(gz) <= 2 and all(f.endswith(".gz") for f in gz)
    for path in (f"{scratch}/plain", f"{scratch}/gz"):
        back = sorted(r.value for r in read_written_text(spark, path).collect())
        assert back == sorted(r.value for r in df.collect())
