"""Streaming jobs equal their batch forms, survive a restart, and drop late rows as intended."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from keyflow.plans import streams, windowed
from keyflow.sources.tables import KEY_EVENTS
from keyflow.streaming.events import Source


def _same(a, b):
    cols = b.columns
    a = a.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split_by_arrival(spark, sf_dir, folder, parts):
    """Write key_events as ``parts`` files in arrival order; returns the file folders in order."""
    ev = spark.read.schema(KEY_EVENTS).parquet(f"{sf_dir}/key_events.parquet")
    bounds = ev.approxQuantile("arrival_ms", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    out = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond &= F.col("arrival_ms") > edges[i]
        if edges[i + 1] is not None:
            cond &= F.col("arrival_ms") <= edges[i + 1]
        path = f"{folder}/staged-{i}"
        ev.where(cond).coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _publish(staged, dest):
    os.makedirs(dest, exist_ok=True)
    for f in sorted(os.listdir(staged)):
        if f.endswith(".parquet"):
            os.link(f"{staged}/{f}", f"{dest}/{os.path.basename(staged)}-{f}")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_append_jobs_equal_batch(spark, data_root, scale, scratch):
    base = os.path.join(data_root, scale)
    _same(streams.stream_session_totals(spark, base, out_dir=f"{scratch}/s"),
          windowed.session_totals(spark, base))
    _same(streams.stream_window_values(spark, base, out_dir=f"{scratch}/v"),
          windowed.window_values(spark, base))


@pytest.mark.parametrize("name", ["stream_count_panes", "stream_fixed_window_totals", "stream_global_key_totals", "stream_late_rows",
                                  "stream_session_totals", "stream_window_values"])
def test_a_table_may_be_a_folder_of_files(spark, sf_small, scratch, name):
    spark.read.parquet(f"{sf_small}/key_events.parquet").repartition(3).write.parquet(f"{scratch}/key_events.parquet")
    job = getattr(streams, name)
    _same(job(spark, scratch), job(spark, sf_small))


def test_sessions_restart_and_close_at_end(spark, sf_small, scratch):
    staged = _split_by_arrival(spark, sf_small, f"{scratch}/staged", 3)
    src = f"{scratch}/landing"
    for p in staged:
        _publish(p, src)
    got = streams.stream_session_totals(spark, sf_small, out_dir=f"{scratch}/run", source=Source(src))
    _same(got, windowed.session_totals(spark, sf_small))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_count_panes_stream_equals_batch(spark, data_root, scale, scratch):
    base = os.path.join(data_root, scale)
    got = streams.stream_count_panes(spark, base, out_dir=f"{scratch}/p")
    _same(got.drop("total_so_far"), windowed.discarding_count_panes(spark, base))
    acc = got.drop("total").withColumnRenamed("total_so_far", "total")
    _same(acc, windowed.accumulating_count_panes(spark, base))


def test_late_rows_fixture(spark, scratch):
    # Made-up micro-batches: key A, value@minute, zero allowed lateness, 10-minute windows.
    base = dt.datetime(2021, 5, 1, 10, tzinfo=dt.timezone.utc)
    batches = [[(1, 1), (2, 2)], [(4, 14)], [(8, 15)], [(16, 3), (32, 11)], [(64, 40)]]
    src = f"{scratch}/landing"
    eid = 0
    for i, rows in enumerate(batches):
        data = []
        for value, minute in rows:
            ms = int((base + dt.timedelta(minutes=minute)).timestamp() * 1000)
            data.append((eid, "A", value, ms, ms))
            eid += 1
        spark.createDataFrame(data, KEY_EVENTS).coalesce(1).write.parquet(f"{scratch}/staged-{i}")
        _publish(f"{scratch}/staged-{i}", src)
        os.utime(src, None)
    got = streams.stream_late_rows(spark, "", out_dir=f"{scratch}/run", source=Source(src), max_files_per_trigger=1)
    rows = sorted((r.window_start.minute, r.total) for r in got.collect())
    assert rows == [(0, 3), (10, 44), (40, 64)]


def test_late_rows_do_not_depend_on_the_cut(spark, sf_small, scratch):
    for path in _split_by_arrival(spark, sf_small, f"{scratch}/staged", 4):
        _publish(path, f"{scratch}/landing")
    whole = streams.stream_late_rows(spark, sf_small, out_dir=f"{scratch}/whole")
    cut = streams.stream_late_rows(spark, sf_small, out_dir=f"{scratch}/cut", source=Source(f"{scratch}/landing"), max_files_per_trigger=1)
    _same(cut, whole)
    stamped = spark.read.parquet(f"{sf_small}/key_events.parquet").where("event_ms is not null").count()
    assert 0 < whole.agg(F.sum("n")).first()[0] < stamped


def test_rows_after_the_end_of_input_fail_the_run(spark, sf_small, scratch):
    first, second = _split_by_arrival(spark, sf_small, f"{scratch}/staged", 2)
    _publish(first, f"{scratch}/landing")
    streams.stream_session_totals(spark, sf_small, out_dir=f"{scratch}/run", source=Source(f"{scratch}/landing"))
    _publish(second, f"{scratch}/landing")
    with pytest.raises(ValueError, match="after their windows had closed"):
        streams.stream_session_totals(spark, sf_small, out_dir=f"{scratch}/run", source=Source(f"{scratch}/landing"))


def test_a_row_many_days_late_counts(spark, scratch):
    day = 86_400_000
    for i, (event, arrival) in enumerate([(20 * day, 20 * day), (10 * day, 21 * day), (22 * day, 22 * day)]):
        spark.createDataFrame([(i, "A", 1, event, arrival)], KEY_EVENTS).coalesce(1).write.parquet(f"{scratch}/staged-{i}")
        _publish(f"{scratch}/staged-{i}", f"{scratch}/landing")
    got = streams.count_panes_stream(spark, Source(f"{scratch}/landing"), out_dir=f"{scratch}/run", max_files_per_trigger=1)
    assert got.agg(F.sum("n_new")).first()[0] == 3


def test_a_half_written_batch_does_not_count(spark, scratch):
    from keyflow.streaming.sinks import BatchTable, read_append_table
    rows = spark.range(10)
    rows.limit(3).write.parquet(f"{scratch}/t/batch=0/attempt=zz")  # as left by a writer that was lost
    BatchTable(f"{scratch}/t")(rows, 0)
    assert read_append_table(spark, f"{scratch}/t", "id bigint").count() == 10


def test_window_values_restart_then_end_of_input(spark, sf_small, scratch):
    from keyflow.streaming import events as ev
    staged = _split_by_arrival(spark, sf_small, f"{scratch}/staged", 4)
    src = f"{scratch}/landing"
    run = ev.StreamRun(f"{scratch}/run")

    def build(e):
        return ev.window_values_query(e, "10 minutes", "4 days")

    for p in staged[:2]:
        _publish(p, src)
    partial = ev.run_append_job(spark, Source(src), run, build, ev.WINDOW_VALUES_SCHEMA, end_of_input=False)
    n_first = partial.count()
    for p in staged[2:]:
        _publish(p, src)
    final = ev.run_append_job(spark, Source(src), run, build, ev.WINDOW_VALUES_SCHEMA, end_of_input=True)
    assert final.count() >= n_first
    _same(final, windowed.window_values(spark, sf_small))


def test_replayed_batch_is_counted_once(spark, scratch):
    from keyflow.streaming.sinks import BatchTable, read_append_table, read_upsert_table
    sink = BatchTable(f"{scratch}/t")
    b0 = spark.createDataFrame([("a", 1), ("b", 2)], "key string, total bigint")
    b1 = spark.createDataFrame([("a", 5)], "key string, total bigint")
    sink(b0, 0)
    sink(b0, 0)  # the same batch delivered again after a restart
    sink(b1, 1)
    rows = sorted(tuple(r) for r in read_append_table(spark, f"{scratch}/t", "key string, total bigint").collect())
    assert rows == [("a", 1), ("a", 5), ("b", 2)]
    latest = read_upsert_table(spark, f"{scratch}/t", "key string, total bigint", ["key"])
    assert sorted(tuple(r) for r in latest.collect()) == [("a", 5), ("b", 2)]


def test_panes_go_on_over_micro_batches(spark, sf_small, scratch):
    staged = _split_by_arrival(spark, sf_small, f"{scratch}/staged", 4)
    for path in staged[:2]:
        _publish(path, f"{scratch}/landing")
    source = Source(f"{scratch}/landing")
    rows = spark.read.schema(KEY_EVENTS).parquet(f"{sf_small}/key_events.parquet").where("event_ms is not null")
    streams.count_panes_stream(spark, source, out_dir=f"{scratch}/run", max_files_per_trigger=1)
    for path in staged[2:]:
        _publish(path, f"{scratch}/landing")
    got = streams.count_panes_stream(spark, source, out_dir=f"{scratch}/run", max_files_per_trigger=1)
    # The same panes from plain Python, rows in the order of the files.
    want, held = set(), {}
    for path in staged:
        own = spark.read.schema(KEY_EVENTS).parquet(path).where("event_ms is not null").collect()
        for r in sorted(own, key=lambda r: (r.event_ms, r.event_id)):
            held.setdefault((r.key, r.event_ms // 600_000), []).append(r.value or 0)
    for (key, window), values in held.items():
        for pane in range(len(values) // 3 + 1):
            new = values[3 * pane:3 * pane + 3]
            want.add((key, window * 600, pane, len(new) < 3, len(new), sum(new), sum(values[:3 * pane + 3])))
    found = [(r.key, int(r.window_start.timestamp()), r.pane_index, r.is_last, r.n_new, r.total, r.total_so_far) for r in got.collect()]
    assert len(found) == len(want) and set(found) == want and sum(r[4] for r in found) == rows.count()


def test_panes_close_once_events_are_far_enough_past(spark, scratch):
    minute = 60_000
    for i, times in enumerate([[1, 2, 11], [3, 25], [26]]):  # made-up minutes of events
        spark.createDataFrame([(10 * i + j, "A", 1, t * minute, i) for j, t in enumerate(times)], KEY_EVENTS).coalesce(1).write.parquet(f"{scratch}/staged-{i}")
        _publish(f"{scratch}/staged-{i}", f"{scratch}/landing")
    run = lambda: streams.count_panes_stream(spark, Source(f"{scratch}/landing"), f"{scratch}/run", 5 * minute, 1, end_of_input=False)
    assert sorted((r.window_start.minute, r.pane_index, r.n_new, r.is_last) for r in run().collect()) == [(0, 0, 3, False), (0, 1, 0, True), (10, 0, 1, True)]
    spark.createDataFrame([(99, "A", 1, 4 * minute, 9)], KEY_EVENTS).coalesce(1).write.parquet(f"{scratch}/staged-9")
    _publish(f"{scratch}/staged-9", f"{scratch}/landing")
    with pytest.raises(Exception, match="after their windows had closed"):
        run()


def test_rows_that_arrive_together_share_a_clock_across_files(spark, scratch):
    rows = [(1, "A", 1, 0, 5), (2, "A", 2, 1_200_000, 7), (3, "A", 4, 60_000, 7), (4, "A", 8, 120_000, 8)]
    spark.createDataFrame(rows, KEY_EVENTS).coalesce(1).write.parquet(f"{scratch}/whole")
    for i, row in enumerate(rows):
        spark.createDataFrame([row], KEY_EVENTS).coalesce(1).write.parquet(f"{scratch}/staged-{i}")
        _publish(f"{scratch}/staged-{i}", f"{scratch}/landing")
    read = lambda name, folder, files: sorted((r.window_start.minute, r.total, r.n) for r in streams.stream_late_rows(
        spark, "", out_dir=f"{scratch}/{name}", source=Source(folder), max_files_per_trigger=files).collect())
    assert read("one", f"{scratch}/whole", None) == read("four", f"{scratch}/landing", 1) == [(0, 5, 2), (20, 2, 1)]


def test_upsert_table_reads_one_volume(spark, scratch):
    from keyflow.streaming.sinks import BatchTable, UpsertTable
    table = UpsertTable(f"{scratch}/t", "key string, total bigint", ["key"], batches=3)
    want = {}
    for batch in range(8):
        rows = [(f"k{batch % 5}", batch), (None, batch * 10)]
        want |= dict(rows)
        table(spark.createDataFrame(rows, "key string, total bigint"), batch)
        if batch % 3 == 0:  # delivered again after a restart
            table(spark.createDataFrame(rows, "key string, total bigint"), batch)
        found = table.read(spark)
        assert dict(map(tuple, found.collect())) == want
        assert len(found.inputFiles()) <= 40
        assert not any("volume-0/" in f for f in found.inputFiles()) or batch < 3
    spark.createDataFrame([("lost", 1)], "key string, total bigint").write.parquet(f"{scratch}/t/volume-3/batch=-1/attempt=zz")  # half begun
    BatchTable(table.volume(3))(spark.createDataFrame([], "key string, total bigint"), 9)
    assert dict(map(tuple, table.read(spark).collect())) == want


def test_stream_sessions_are_merged_before_the_shuffle(spark, sf_small, scratch, capfd):
    from keyflow.streaming import events as ev
    stream = ev.event_stream(spark, Source(sf_small, "key_events.parquet"))
    query = ev.session_totals_query(stream, 360_000, "4 days").drop(ev.MARKER).writeStream.format("noop").outputMode("append").option(
        "checkpointLocation", f"{scratch}/c").trigger(availableNow=True).start()
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    steps = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line or "MergingSessions" in line]
    assert "Exchange" not in steps[-1] and any("Exchange" in step for step in steps)  # plans read from the last step to the first
