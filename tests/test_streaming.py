"""Streaming jobs end with the batch results, also across restarts and
when input arrives in several files."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from laborlens.plans import logs
from laborlens.streaming.batches import append_attempt, read_batches
from laborlens.streaming.daily_users import current_days, run_daily_users_stream
from laborlens.streaming.devices import read_stream_output, run_device_stream
from laborlens.streaming.visits import compact_visits, current_visits, run_visit_stream
from laborlens.streaming.weblog import compact_counts, current_counts, run_request_count_stream


def _split_into_files(src: str, folder: str, parts: int, name=lambda i: f"part-{i:03d}.parquet") -> None:
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    os.makedirs(folder)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, name(i)))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_device_stream_in_batches_with_restart(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    work = tempfile.mkdtemp(prefix="laborlens-test-stream-")
    src = os.path.join(work, "in")
    _split_into_files(os.path.join(root, "device_status.parquet"), src, 4)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    run_device_stream(spark, src, out, ckpt, max_files_per_trigger=1)
    run_device_stream(spark, src, out, ckpt, max_files_per_trigger=1)
    got = read_stream_output(spark, out).select("line_id", "date", "manufacturer", "device_id", "latitude", "longitude")
    assert _rows(got) == _rows(logs.device_status_clean(spark, root))
    rejected = read_stream_output(spark, out, "quarantine").select("line_id", "line", "reason")
    assert _rows(rejected) == _rows(logs.device_status_rejected(spark, root))


def test_request_count_stream_out_of_order_files(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    work = tempfile.mkdtemp(prefix="laborlens-test-stream-")
    staged = os.path.join(work, "staged")
    # File names sort so that the first part of the log arrives last.
    _split_into_files(os.path.join(root, "weblog.parquet"), staged, 5, lambda i: f"{'z' if i == 0 else 'a'}-{i:03d}.parquet")
    src = os.path.join(work, "in")
    os.makedirs(src)
    names = sorted(os.listdir(staged))

    def arrive(batch):
        for name in batch:
            with open(os.path.join(staged, name), "rb") as fin, open(os.path.join(src, name), "wb") as fout:
                fout.write(fin.read())

    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    arrive(names[:3])
    run_request_count_stream(spark, src, out, ckpt, max_files_per_trigger=2)
    compact_counts(spark, out)
    arrive(names[3:])
    run_request_count_stream(spark, src, out, ckpt, max_files_per_trigger=2)
    run_request_count_stream(spark, src, out, ckpt, max_files_per_trigger=2)
    assert _rows(current_counts(spark, out)) == _rows(logs.requests_per_user(spark, root))
    compact_counts(spark, out)
    compact_counts(spark, out)
    assert _rows(current_counts(spark, out)) == _rows(logs.requests_per_user(spark, root))
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).select("line_id", "file_name", "line")
    assert _rows(quarantined) == _rows(logs.weblog_rejected(spark, root))


def test_only_committed_attempts_count(spark):
    path = tempfile.mkdtemp(prefix="laborlens-test-attempts-") + "/out"
    schema = "id bigint"
    assert read_batches(spark, path, schema).count() == 0
    append_attempt(spark.range(10), path, 0)
    # A replayed batch, and the files of a write that was cut short.
    append_attempt(spark.range(10), path, 0)
    spark.range(3).coalesce(1).write.parquet(f"{path}/rows/batch=0/attempt=0")
    spark.range(3).coalesce(1).write.parquet(f"{path}/rows/batch=1/attempt=0")
    assert _rows(read_batches(spark, path, schema).select("id")) == [(i,) for i in range(10)]


def test_streams_without_an_accepted_line_are_empty(spark):
    work = tempfile.mkdtemp(prefix="laborlens-test-stream-")
    spark.createDataFrame([(1, "short")], "line_id bigint, line string").write.parquet(f"{work}/in")
    run_device_stream(spark, f"{work}/in", f"{work}/out", f"{work}/ckpt")
    assert read_stream_output(spark, f"{work}/out").count() == 0
    assert read_stream_output(spark, f"{work}/out", "quarantine").count() == 1


# Log lines made up for the test: a late line, one that joins two visits, repeats, an unreadable day.
LOG_BATCHES = [
    ["1 - a [01/Mar/2014:10:00:00 +0000] x", "1 - a [01/Mar/2014:11:00:00 +0000] x", "1 - - [01/Mar/2014:11:00:00 +0000] x"],
    ["1 - b [02/Mar/2014:00:00:00 +0000] x", "1 - a [31/Feb/2014:10:00:00 +0000] x", "1 - - [03/Mar/2014:10:00:00 +0000] x", "short"],
    ["1 - a [01/Mar/2014:10:30:00 +0000] x", "1 - a [01/Mar/2014:10:30:00 +0000] x", "1 - b [01/Mar/2014:23:45:00 +0000] x"],
]


def _arrive(spark, source, lines, first_id):
    spark.createDataFrame([(first_id + i, "f", x) for i, x in enumerate(lines)], "line_id bigint, file_name string, line string").write.mode("append").parquet(source)


def test_days_and_visits_follow_late_lines(spark):
    work = tempfile.mkdtemp(prefix="laborlens-test-stream-")
    days, visits = [], []
    for i, lines in enumerate(LOG_BATCHES):
        _arrive(spark, f"{work}/in", lines, 100 * i)
        for _ in range(2):  # the second run finds nothing new
            run_daily_users_stream(spark, f"{work}/in", f"{work}/days", f"{work}/days-ckpt", max_files_per_trigger=1)
            run_visit_stream(spark, f"{work}/in", f"{work}/visits", f"{work}/visits-ckpt", max_files_per_trigger=1)
        days.append([(str(r.day), r.requests, r.users) for r in current_days(spark, f"{work}/days").orderBy("day").collect()])
        visits.append(sorted((r.user_id, f"{r.visit_start:%d %H:%M}", f"{r.visit_end:%d %H:%M}", r.requests) for r in current_visits(spark, f"{work}/visits").collect()))
        compact_visits(spark, f"{work}/visits")
    assert days[0] == [("2014-03-01", 3, 1)]
    assert days[-1] == [("2014-03-01", 6, 2), ("2014-03-02", 1, 1), ("2014-03-03", 1, 0)]
    assert visits[0] == [("a", "01 10:00", "01 10:00", 1), ("a", "01 11:00", "01 11:00", 1)]
    assert visits[-1] == [("a", "01 10:00", "01 11:00", 4), ("b", "01 23:45", "02 00:00", 2)]


def test_live_visits_end_as_the_batch_result(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    work = tempfile.mkdtemp(prefix="laborlens-test-stream-")
    _split_into_files(os.path.join(root, "weblog.parquet"), f"{work}/in", 5, lambda i: f"{(3 * i) % 5}.parquet")
    run_visit_stream(spark, f"{work}/in", f"{work}/out", f"{work}/ckpt", max_files_per_trigger=2)
    assert _rows(current_visits(spark, f"{work}/out")) == _rows(logs.user_visits(spark, root))
