"""File readers on small made-up files: typed CSV, malformed rows, day-pruned JSON lines."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from spark_marts.session import new_run_dir
from spark_marts.sources import files as FL


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def test_csv_export_is_typed_from_all_rows(spark):
    folder = new_run_dir(spark, "t-csv")
    # Made-up contacts; the second note spans two lines inside quotes.
    _write(folder, "export.csv", 'email,age,score,joined,is_active,note\n'
           'a@x.org,31,1.5,2026-01-02,yes,"plain"\n'
           'b@x.org,,2,2026-02-03,no,"two\nlines"\n'
           'c@x.org,40,3e2,2026-03-04,1,\n')
    df = FL.read_csv_export(spark, folder)
    assert dict(df.dtypes) == {"email": "string", "age": "bigint", "score": "double", "joined": "date",
                               "is_active": "boolean", "note": "string"}
    rows = {r["email"]: r for r in df.collect()}
    assert rows["b@x.org"]["age"] is None and rows["b@x.org"]["note"] == "two\nlines"
    assert rows["c@x.org"]["score"] == 300.0 and rows["c@x.org"]["is_active"] is True


def test_csv_export_fails_on_a_malformed_row(spark):
    folder = new_run_dir(spark, "t-csv")
    _write(folder, "export.csv", "email,age\na@x.org,31\nb@x.org,32,extra\n")
    with pytest.raises(Exception):
        FL.read_csv_export(spark, folder).collect()


def test_daily_jsonl_reads_only_later_days(spark):
    folder = new_run_dir(spark, "t-jsonl")
    rows = [(1, dt.datetime(2026, 1, 1, 5)), (2, dt.datetime(2026, 1, 2, 5)), (3, dt.datetime(2026, 1, 3, 5))]
    df = spark.createDataFrame(rows, "id long, at timestamp")
    FL.write_daily_jsonl(df, "at", folder)
    assert len([d for d in os.listdir(folder) if d.startswith("day=")]) == 3
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("at", T.TimestampType())])
    later = FL.read_daily_jsonl(spark, folder, schema, dt.date(2026, 1, 1))
    assert sorted(r["id"] for r in later.collect()) == [2, 3]
    assert FL.read_daily_jsonl(spark, folder, schema).count() == 3
