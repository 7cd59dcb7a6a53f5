"""The change feed of versioned records against plain Python, after replays, late rows and a restart."""

from __future__ import annotations

import datetime as dt
import os
import random

from spark_marts.session import new_run_dir
from spark_marts.streaming import changes as C
from spark_marts.streaming import jobs as J

SCHEMA = "record_id string, fields string, created_time timestamp, synced_at timestamp"
T0 = dt.datetime(2026, 6, 1)


def by_plain_python(rows):
    best = {}
    for record, fields, created, synced in rows:
        key = (record, synced.date())
        best[key] = max(best.get(key, (synced, fields, created)), (synced, fields, created))
    out, before = set(), {}
    for record, day in sorted(best):
        synced, *content = best[record, day]
        out.add((record, day, "insert" if record not in before else "unchanged" if before[record] == content else "update", synced))
        before[record] = content
    return out


def test_feed_equals_plain_python_after_replay_and_restart(spark):
    rng = random.Random(7)
    rows = [(f"r{rng.randrange(12)}", rng.choice("abB"), T0 + dt.timedelta(days=rng.randrange(2)), T0 + dt.timedelta(days=d, hours=rng.randrange(24))) for d in range(6) for _ in range(15)]
    source, out, checkpoint = new_run_dir(spark, "changes-source"), new_run_dir(spark, "changes"), new_run_dir(spark, "ckpt")
    os.makedirs(source)

    def land(day, n, late=()):
        """The day's rows, those of the day before again, and rows that come late."""
        batch = [r for r in rows if (r[3] - T0).days in (day - 1, day)] + list(late)
        staged = new_run_dir(spark, "changes-staged")
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.parquet(staged)
        part = next(name for name in os.listdir(staged) if name.endswith(".parquet"))
        os.link(f"{staged}/{part}", f"{source}/{n:03d}.parquet")
        os.utime(f"{source}/{n:03d}.parquet", (1_700_000_000 + 10 * n,) * 2)

    def run():
        J.run_until_drained(C.record_changes(J.read_stream(spark, source, spark.createDataFrame([], SCHEMA).schema, 1), ["record_id"], "synced_at", "fields", "created_time", out, checkpoint))
        return {tuple(r) for r in C.change_feed(spark, ["record_id"], "synced_at", out).collect()}

    for day in range(3):
        land(day, day)
    assert run() == by_plain_python([r for r in rows if (r[3] - T0).days < 3])
    late = [("r1", "late", T0, T0 + dt.timedelta(days=1, hours=23, minutes=59))]
    for day in range(3, 6):
        land(day, day, late if day == 4 else ())
    feed = run()
    assert feed == by_plain_python(rows + late) == run()
    assert sum(r[2] == "insert" for r in feed) == len({r[0] for r in rows})
