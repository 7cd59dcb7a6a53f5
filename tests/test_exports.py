"""Snapshots and CSV exports: manifests match the files, reruns leave no stale files, values round-trip."""

from __future__ import annotations

import datetime as dt
import glob
import hashlib
import os

import pyarrow.parquet as pq

from spark_marts.plans import exports as X
from spark_marts.session import new_run_dir
from spark_marts.sources.tables import read_table

DAY = dt.date(2026, 9, 1)
TABLES = ("shop_orders", "audience_export", "heartbeats")


def test_snapshot_manifest_describes_the_files(spark, odd_dir):
    target = new_run_dir(spark, "t-snap")
    manifest = X.daily_snapshot(spark, odd_dir, target, DAY, TABLES, rows_per_file=500)
    rows = manifest.collect()
    for table in TABLES:
        folder = X.day_folder(target, table, DAY)
        files = sorted(glob.glob(f"{folder}/*.parquet"))
        mine = {r["filename"]: r for r in rows if r["table"] == table}
        assert sorted(mine) == sorted(os.path.basename(f) for f in files)
        for f in files:
            r = mine[os.path.basename(f)]
            meta = pq.ParquetFile(f).metadata
            assert r["row_count"] == meta.num_rows
            assert r["byte_size"] == os.path.getsize(f)
            assert r["sha256"] == hashlib.sha256(open(f, "rb").read()).hexdigest()
        src = read_table(spark, odd_dir, table)
        assert sum(r["row_count"] for r in mine.values()) == src.count()
        assert {r["column_count"] for r in mine.values()} == {len(src.columns)}
        back = spark.read.parquet(folder)
        assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_snapshot_rerun_leaves_no_stale_files(spark, small_dir):
    target = new_run_dir(spark, "t-snap")
    X.daily_snapshot(spark, small_dir, target, DAY, ("heartbeats",), rows_per_file=100)
    many = len(glob.glob(f"{X.day_folder(target, 'heartbeats', DAY)}/*.parquet"))
    X.daily_snapshot(spark, small_dir, target, DAY, ("heartbeats",), rows_per_file=10_000)
    few = glob.glob(f"{X.day_folder(target, 'heartbeats', DAY)}/*.parquet")
    assert many > len(few) >= 1


def test_bulk_csv_forms(spark):
    # Made-up rows: NULL text, empty text, a quote, a nested list and booleans.
    df = spark.createDataFrame(
        [(1, None, True, [1, 2]), (2, "", False, None), (3, 'say "hi"', None, [])],
        "id int, note string, flag boolean, xs array<int>")
    path = X.export_bulk_csv(df.coalesce(1), new_run_dir(spark, "t-csv"))
    lines = sorted(r["value"] for r in spark.read.text(path).collect())
    assert lines == sorted(["id,note,flag,xs", '1,,t,"[1,2]"', '2,"",f,', '3,"say ""hi""",,[]'])
