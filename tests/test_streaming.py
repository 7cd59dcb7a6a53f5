"""Streaming jobs over small made-up heartbeat files, checked against the batch jobs.

Beats arrive out of event order, one arrives years late, and one is a copy
of an earlier beat; the streamed results must equal the batch results.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from spark_marts.plans import activity
from spark_marts.session import new_run_dir
from spark_marts.streaming import jobs as J

SCHEMA = ("id bigint, user_id bigint, time double, category string, project string, language string, "
          "editor string, entity string, is_write boolean, lineno int, created_at timestamp")
T0 = 1_780_000_000.0


def _beat(i, user, seconds, arrived_day, category="coding"):
    arrived = dt.datetime(2026, 6, 1) + dt.timedelta(days=arrived_day, seconds=i)
    return (i, user, seconds, category, "p", "py", "ed", "a/b.py", True, 1, arrived)


# Made-up beats: (id, user, epoch seconds, arrival day).
BATCHES = [
    [_beat(1, 1, T0, 0), _beat(2, 1, T0 + 30, 0), _beat(3, 2, T0 + 5, 0), _beat(4, 1, T0 + 400, 0)],
    [_beat(5, 1, T0 + 60, 1), _beat(2, 1, T0 + 30, 0), _beat(6, 2, T0 + 86400, 1)],
    [_beat(7, 1, 0.0, 2), _beat(8, 2, T0 + 86400 + 50, 2), _beat(9, 1, T0 + 90, 2, "browsing")],
]


def _source(spark):
    """A folder holding one file per batch, file times in batch order."""
    staged, source = new_run_dir(spark, "t-staged"), new_run_dir(spark, "t-source")
    os.makedirs(source)
    for n, rows in enumerate(BATCHES):
        path = f"{staged}/{n:03d}"
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
        part = next(name for name in os.listdir(path) if name.endswith(".parquet"))
        target = f"{source}/{n:03d}.parquet"
        os.link(f"{path}/{part}", target)
        os.utime(target, (1_700_000_000 + n * 10,) * 2)
    return source


def test_streamed_gaps_equal_batch_gaps(spark):
    source = _source(spark)
    out, hourly = new_run_dir(spark, "t-gaps"), new_run_dir(spark, "t-hourly")
    state, ckpt = new_run_dir(spark, "t-state"), new_run_dir(spark, "t-ckpt")
    schema = spark.createDataFrame([], SCHEMA).schema
    J.run_until_drained(J.capped_gaps(J.read_stream(spark, source, schema), out, state, ckpt, hourly_out=hourly))

    everything = spark.createDataFrame([r for b in BATCHES for r in b], SCHEMA)
    want = sorted(map(tuple, activity.heartbeat_gaps(everything).collect()))
    got = sorted(map(tuple, spark.read.parquet(out).select("id", "user_id", "ts", "project", "gap_seconds").collect()))
    assert got == want
    assert dict((r[0], r[4]) for r in got)[1] == 120.0  # the 1970 beat now precedes beat 1

    no_emails = spark.createDataFrame([], "user_id bigint, email string, id bigint")
    batch_hours = (activity.hourly_project_activity(everything, no_emails)
                   .select("editor_user_id", "project_name", "activity_time", "coding_hours"))
    streamed = spark.read.parquet(hourly).drop("beat_day")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch_hours.collect()))


def test_landing_keeps_each_id_once(spark):
    source = _source(spark)
    out, ckpt = new_run_dir(spark, "t-landed"), new_run_dir(spark, "t-ckpt")
    schema = spark.createDataFrame([], SCHEMA).schema
    J.run_until_drained(J.land_unique(J.read_stream(spark, source, schema), "id", "created_at", out, ckpt))
    ids = [r["id"] for r in spark.read.parquet(out).select("id").collect()]
    assert sorted(ids) == sorted({r[0] for b in BATCHES for r in b})


def test_a_failed_hourly_write_is_made_good_after_a_restart(spark, monkeypatch):
    source = _source(spark)
    out, hourly, state, ckpt = (new_run_dir(spark, name) for name in ("t-gaps", "t-hourly", "t-state", "t-ckpt"))
    schema = spark.createDataFrame([], SCHEMA).schema
    write, failed = J._overwrite_partitions, []

    def fail_once(df, path, partition_by):
        if path == hourly and not failed:
            failed.append(path)
            raise OSError("no space left")
        write(df, path, partition_by)

    monkeypatch.setattr(J, "_overwrite_partitions", fail_once)

    def writer():
        return J.capped_gaps(J.read_stream(spark, source, schema), out, state, ckpt, hourly_out=hourly)
    with pytest.raises(Exception, match="no space left"):
        J.run_until_drained(writer())
    J.run_until_drained(writer())
    everything = spark.createDataFrame([r for b in BATCHES for r in b], SCHEMA)
    no_emails = spark.createDataFrame([], "user_id bigint, email string, id bigint")
    want = activity.hourly_project_activity(everything, no_emails).select("editor_user_id", "project_name", "activity_time", "coding_hours")
    assert sorted(map(tuple, spark.read.parquet(hourly).drop("beat_day").collect())) == sorted(map(tuple, want.collect()))


def test_an_id_that_first_arrives_a_month_late_is_landed_once(spark, monkeypatch):
    late = [_beat(20, 1, T0, -30), _beat(1, 1, T0, 0)]
    monkeypatch.setitem(globals(), "BATCHES", [*BATCHES, late, late])
    source, out, ckpt = _source(spark), new_run_dir(spark, "t-landed"), new_run_dir(spark, "t-ckpt")
    schema = spark.createDataFrame([], SCHEMA).schema
    J.run_until_drained(J.land_unique(J.read_stream(spark, source, schema), "id", "created_at", out, ckpt))
    assert sorted(r["id"] for r in spark.read.parquet(out).select("id").collect()) == [*range(1, 10), 20]


def test_each_hour_is_appended_once_it_is_final(spark):
    source, beats = _source(spark), spark.createDataFrame([r for b in BATCHES for r in b], SCHEMA)
    gaps, out, state, ckpt = (new_run_dir(spark, name) for name in ("t-gaps", "t-final", "t-state", "t-ckpt"))
    J.run_until_drained(J.capped_gaps(J.read_stream(spark, source, beats.schema), gaps, state, ckpt))
    want = activity.hourly_project_activity(beats, spark.createDataFrame([], "user_id bigint, email string, id bigint"))
    want = sorted(map(tuple, want.select("editor_user_id", "project_name", "activity_time", "coding_hours").collect()))

    def written():
        return sorted(tuple(r)[:4] for r in spark.read.parquet(out).collect())
    hour = int(T0) // 3600 * 3600
    J.append_final_hours(spark, gaps, out, hour + 3599)
    assert not J.table_exists(spark, out) or written() == []
    J.append_final_hours(spark, gaps, out, hour + 3600)
    first = written()
    assert first == [r for r in want if r[2].timestamp() <= T0] and 0 < len(first) < len(want)
    for _ in range(2):
        J.append_final_hours(spark, gaps, out)
        assert written() == want
