"""Sync operators on small hand-built tables, checked against brute-force Python.

The rows include NULLs, empty text, repeated keys and repeated whole rows.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from spark_marts.operators import sync as S
from spark_marts.plans import sync as P
from spark_marts.plans import sync_sql
from spark_marts.session import new_run_dir

from sql_rows import assert_same_as_sql, duck

SCHEMA = "id bigint, name string, amount int"
SOURCE = [(1, "a", 10), (2, "b", None), (3, "", 30), (4, None, 40), (6, "f", 60)]
COPY = [(1, "a", 10), (2, "b", 0), (3, None, 30), (4, None, 40), (5, "e", 50)]


def _hashes(df):
    return {r[0]: bytes(r[1]) for r in df.select("id", S.row_hash(df).alias("h")).collect()}


def test_row_hash_tells_null_empty_and_shifted_text_apart(spark):
    rows = [(1, "ab", "c"), (2, "a", "bc"), (3, None, "x"), (4, "", "x"), (5, "x", None), (6, "x", "")]
    h = _hashes(spark.createDataFrame(rows, "id int, p string, q string").drop("id")
                .withColumn("id", F.monotonically_increasing_id()).select("id", "p", "q"))
    assert len(set(h.values())) == len(rows)
    assert all(len(v) == 16 for v in h.values())


def test_row_hash_is_stable_and_depends_on_order(spark):
    df = spark.createDataFrame(SOURCE, SCHEMA)
    first = [bytes(r[0]) for r in df.select(S.row_hash(df)).collect()]
    again = [bytes(r[0]) for r in df.select(S.row_hash(df)).collect()]
    swapped = [bytes(r[0]) for r in df.select(S.row_hash(df, ["id", "amount", "name"])).collect()]
    assert first == again
    assert all(a != b for a, b in zip(first, swapped))


def test_diff_by_key_matches_brute_force(spark):
    src, cpy = spark.createDataFrame(SOURCE, SCHEMA), spark.createDataFrame(COPY, SCHEMA)
    diff = S.diff_by_key(src, cpy, ["id"])
    got = {r["id"]: r["change"] for r in diff.rows.collect()}
    s, c = {r[0]: r for r in SOURCE}, {r[0]: r for r in COPY}
    want = {}
    for k in s.keys() | c.keys():
        if k not in c:
            want[k] = "insert"
        elif k not in s:
            want[k] = "delete"
        else:
            want[k] = "in_sync" if s[k] == c[k] else "update"
    assert got == want
    assert diff.counts == {"insert": 1, "delete": 1, "update": 2, "in_sync": 2}
    assert diff.change_pct == round(100 * 4 / 5, 2)


@pytest.mark.parametrize("threshold,mode", [(90.0, "incremental"), (50.0, "full")])
def test_apply_diff_yields_exactly_the_source(spark, threshold, mode):
    src, cpy = spark.createDataFrame(SOURCE, SCHEMA), spark.createDataFrame(COPY, SCHEMA)
    path = new_run_dir(spark, "test-apply")
    report = P.sync_copy(src, cpy, ["id"], path, full_reload_pct=threshold)
    assert report["mode"] == mode
    assert sorted(map(tuple, spark.read.parquet(path).collect()), key=str) == sorted(SOURCE, key=str)


def test_diff_by_content_without_key(spark):
    src = spark.createDataFrame(SOURCE + [SOURCE[0]], SCHEMA)
    cpy = spark.createDataFrame(COPY + [COPY[4]], SCHEMA)
    got = sorted(((tuple(r[:3]), r["change"]) for r in S.diff_by_content(src, cpy).collect()), key=str)
    want = ([(r, "insert") for r in set(SOURCE) - set(COPY)]
            + [(r, "delete") for r in set(COPY) - set(SOURCE)])
    assert got == sorted(want, key=str)


def test_drop_repeated_keys_keeps_one_row_per_key(spark):
    rows = [(1, "a", 1), (1, "a", 1), (1, "b", 2), (2, None, None), (3, "c", 3), (3, "c", 3)]
    got = S.drop_repeated_keys(spark.createDataFrame(rows, SCHEMA), ["id"]).collect()
    assert sorted(r["id"] for r in got) == [1, 2, 3]
    assert {r["id"]: r["repeats"] for r in got} == {1: 2, 2: 0, 3: 1}
    for r in got:
        assert (r["id"], r["name"], r["amount"]) in rows


def test_stamp_changes_moves_only_changed_rows(spark):
    old, now = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    prev_df = spark.createDataFrame(COPY, SCHEMA)
    previous = P.row_fingerprint(prev_df).withColumn("row_hash_at", F.lit(old))
    out = S.stamp_changes(spark.createDataFrame(SOURCE, SCHEMA), previous, ["id"], F.lit(now)).collect()
    copy_rows = set(COPY)
    for r in out:
        row = next(s for s in SOURCE if s[0] == r["id"])
        assert r["changed"] == (row not in copy_rows)
        assert r["row_hash_at"] == (now if r["changed"] else old)


def test_schema_changes_and_alignment(spark):
    src = spark.createDataFrame(SOURCE, SCHEMA)
    cpy = spark.createDataFrame([(1, "a", "10", True)], "id bigint, name string, amount string, legacy boolean")
    changes = sorted(S.schema_changes(src.schema, cpy.schema))
    assert changes == [("amount", "retype", "string", "int"), ("legacy", "drop", "boolean", None)]
    aligned = S.align_to_schema(cpy, src.schema)
    assert aligned.schema == src.schema
    assert aligned.collect()[0].asDict() == {"id": 1, "name": "a", "amount": None}


def test_upsert_latest_lets_last_occurrence_win(spark):
    schema = "k1 string, k2 int, v string, at int"
    target = spark.createDataFrame([("x", 1, "old", 1), ("y", 1, "keep", 1)], schema)
    batch = spark.createDataFrame([("x", 1, "mid", 2), ("x", 1, "new", 3), ("z", None, "null-key", 1)], schema)
    got = sorted(map(tuple, S.upsert_latest(target, batch, ["k1", "k2"], "at").collect()), key=str)
    assert got == sorted([("y", 1, "keep", 1), ("x", 1, "new", 3), ("z", None, "null-key", 1)], key=str)


def test_rows_past_mark(spark):
    src = spark.createDataFrame([(1, 5), (2, 7), (3, 9)], "id int, at int")
    assert S.rows_past_mark(src, src.where("at < 0"), "at").count() == 3
    assert [r["id"] for r in S.rows_past_mark(src, src.where("at <= 7"), "at").collect()] == [3]


def test_replace_partitions_touches_only_batch_days(spark):
    path = new_run_dir(spark, "test-parts")
    base = spark.createDataFrame([(1, "d1"), (2, "d1"), (3, "d2")], "id int, day string")
    base.write.partitionBy("day").parquet(path)
    S.replace_partitions(spark.createDataFrame([(9, "d1")], "id int, day string"), path, ["day"])
    got = sorted(map(tuple, spark.read.parquet(path).collect()))
    assert got == [(3, "d2"), (9, "d1")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repair_duplicate_keys_matches_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = P.repair_duplicate_keys_job(spark, root)
    assert_same_as_sql(df, duck(root), sync_sql.REPAIR_DUPLICATE_KEYS_SQL)


def test_upsert_columns_applies_each_policy(spark):
    schema = "k int, a string, b string, c string, at int"
    target = spark.createDataFrame([(1, "a1", "b1", "c1", 1), (2, "a2", "b2", "c2", 1)], schema)
    batch = spark.createDataFrame([(1, "A1", None, None, 2), (1, "old", "x", "x", 0), (3, "A3", "B3", None, 2)], schema)
    policy = {"a": "overwrite", "b": "non_null", "c": "keep"}
    got = sorted(map(tuple, S.upsert_columns(target, batch, ["k"], policy, "at").collect()))
    assert got == [(1, "A1", "b1", "c1", 2), (2, "a2", "b2", "c2", 1), (3, "A3", "B3", None, 2)]


def test_sweep_stale_only_in_complete_scopes(spark):
    rows = [("s1", 1, 5), ("s1", 2, 20), ("s2", 3, 5), ("s3", 4, None)]
    target = spark.createDataFrame(rows, "scope string, id int, touched int")
    status = spark.createDataFrame([("s1", "complete"), ("s2", "error"), ("s3", "complete")], "scope string, status string")
    got = sorted(r["id"] for r in S.sweep_stale(target, "touched", F.lit(10), ["scope"], status).collect())
    assert got == [2, 3]


def test_replace_children_by_parent_status(spark):
    schema = "parent int, pos int, v string"
    stored = spark.createDataFrame([(1, 0, "old"), (1, 1, "old"), (2, 0, "old"), (3, 0, "old"), (4, 0, "old"),
                                    (5, 0, "old")], schema)
    fetched = spark.createDataFrame([(1, 0, "new")], schema)
    status = spark.createDataFrame([(1, "ok"), (2, "not_found"), (3, "empty"), (4, "failed")], "parent int, status string")
    got = sorted(map(tuple, S.replace_children(stored, fetched, status, "parent", ["parent", "pos"]).collect()))
    assert got == [(1, 0, "new"), (4, 0, "old"), (5, 0, "old")]


def test_changed_since_reads_from_earliest_unsynced_stamp(spark):
    schema = "k int, row_hash string, at int"
    source = spark.createDataFrame([(1, "h1", 1), (2, "h2", 5), (3, "h3", 9), (4, "h4", 7)], schema)
    target = spark.createDataFrame([(1, "h1", 1), (2, "h2", 5), (3, "old", 2)], schema)
    assert sorted(r["k"] for r in S.changed_since(source, target, ["k"], "at").collect()) == [3, 4]
    unstamped = source.union(spark.createDataFrame([(5, "h5", None)], schema))
    assert S.changed_since(unstamped, target, ["k"], "at").count() == 5
    assert S.changed_since(target, target, ["k"], "at").count() == 0


def test_backfill_columns_by_key_and_by_hash(spark):
    source = spark.createDataFrame([(1, "x", 10), (2, "y", 20)], "k int, v string, extra int")
    copy = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "k int, v string").withColumn(
        "extra", F.lit(None).cast("int"))
    by_key = sorted(map(tuple, S.backfill_columns(copy, source, ["extra"], ["k"]).collect()))
    by_hash = sorted(map(tuple, S.backfill_columns(copy, source, ["extra"]).select("k", "v", "extra").collect()))
    assert by_key == by_hash == [(1, "x", 10), (2, "y", 20), (3, "z", None)]


def test_mirror_increment_rereads_the_window_before_the_mark(spark):
    schema = "who string, what string, at timestamp"
    t = dt.datetime(2026, 1, 1, 12, 0)
    rows = [("u1", "a", t), ("u1", "a", t), ("u2", "b", t + dt.timedelta(minutes=5)),
            ("u3", "late", t + dt.timedelta(minutes=9)), ("u4", "new", t + dt.timedelta(minutes=20))]
    source = spark.createDataFrame(rows, schema)
    first = S.mirror_increment(source.where("who in ('u1', 'u2')"), None, "at", ["who", "what"], 600)
    assert first.count() == 2
    more = S.mirror_increment(source, first, "at", ["who", "what"], 600)
    assert sorted(r["who"] for r in more.collect()) == ["u3", "u4"]
    assert len({r["log_id"] for r in first.unionByName(more).collect()}) == 4


def test_lake_sync_brings_every_table_into_line(spark):
    keyed_old = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (5, "e", "z")], "id bigint, name string, extra string")
    keyed_new = spark.createDataFrame(SOURCE, SCHEMA)
    loose_old = spark.createDataFrame([("p", 1), ("q", 2), ("q", 2)], "k string, v int")
    loose_new = spark.createDataFrame([("p", 1), ("q", 2), ("q", 2), ("r", 3)], "k string, v int")
    lake = new_run_dir(spark, "t-lake")
    keys = {"keyed": ["id"], "loose": None}
    P.lake_sync(spark, {"keyed": keyed_old, "loose": loose_old}, lake, keys, run_id="1")
    report = {r["table"]: r for r in
              P.lake_sync(spark, {"keyed": keyed_new, "loose": loose_new}, lake, keys, run_id="2").collect()}
    assert report["keyed"]["schema_changes"] == 2 and report["loose"]["inserted"] == 1
    keyed = P.lake_copy(spark, lake, "keyed")
    assert sorted(map(tuple, keyed.collect()), key=str) == sorted(SOURCE, key=str)
    assert sorted(map(tuple, P.lake_copy(spark, lake, "loose").collect())) == [("p", 1), ("q", 2), ("q", 2), ("r", 3)]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_few_changes_leave_unchanged_rows_where_they_are(spark):
    src, cpy = spark.createDataFrame(SOURCE, SCHEMA), spark.createDataFrame(COPY, SCHEMA)
    by_key, _ = S.apply_diff(src, cpy, ["id"], S.diff_by_key(src, cpy, ["id"]), full_reload_pct=90.0)
    for df in (S.diff_by_content(src, cpy), by_key):
        assert "BroadcastHashJoin" in _plan(df) and "SortMergeJoin" not in _plan(df)


def test_many_changes_are_found_and_applied_without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(S, "BROADCAST_KEYS", 0)
    test_diff_by_content_without_key(spark)
    test_apply_diff_yields_exactly_the_source(spark, 90.0, "incremental")
    test_lake_sync_removes_and_adds_rows_without_a_key(spark)


def test_joins_on_the_row_hash_do_not_compute_it_twice(spark):
    df = S.with_row_hash(spark.createDataFrame(SOURCE, SCHEMA))
    assert not df.schema["row_hash"].nullable
    assert _plan(df.join(df.select("row_hash").limit(1), "row_hash", "left_semi")).count("isnotnull(") == 0


def test_lake_sync_removes_and_adds_rows_without_a_key(spark):
    old = spark.createDataFrame([("p", 1), ("q", 2), ("q", 2), ("s", None), ("s", None)], "k string, v int")
    new = spark.createDataFrame([("p", 1), ("q", 2), ("q", 2), (None, 3)], "k string, v int")
    lake = new_run_dir(spark, "t-lake")
    P.lake_sync(spark, {"loose": old}, lake, {}, run_id="1")
    report = P.lake_sync(spark, {"loose": new}, lake, {}, run_id="2").first()
    assert (report["inserted"], report["deleted"], report["change_pct"]) == (1, 1, 50.0)
    assert sorted(map(tuple, P.lake_copy(spark, lake, "loose").collect()), key=str) == sorted(map(tuple, new.collect()), key=str)


def test_first_load_into_the_lake_computes_its_source_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(k):
        seen.add(1)
        return k

    source = spark.range(100).where(F.udf(counted, "bigint")("id") >= 0)
    report = P.lake_sync(spark, {"t": source}, new_run_dir(spark, "t-lake"), {"t": ["id"]}, run_id="1").first()
    assert report["inserted"] == 100 and seen.value == 100


def test_reverse_sync_plan_normalises_before_comparing(spark):
    desired = spark.createDataFrame(
        [("a", "Team", "2026-01-02", "x,y"), ("b", "", "2026-01-02T03:04:05Z", None), ("c", "New", None, None)],
        "k string, grp string, at string, tags string")
    existing = spark.createDataFrame(
        [("a", 1, '{"name": "Team"}', "2026-01-02 00:00:00", '["y", "x"]'),
         ("b", 2, '{"name": ""}', "2026-01-02 03:04:06", None),
         ("b", 3, None, None, None), ("d", 4, "Old", None, None)],
        "k string, rid int, grp string, at string, tags string")
    plan = S.reverse_sync_plan(desired, existing, "k", ["grp", "at", "tags"], "rid").collect()
    got = sorted((r["k"], r["rid"], r["action"]) for r in plan)
    assert got == [("a", 1, "skip"), ("b", 2, "update"), ("b", 3, "delete"), ("c", None, "create"),
                   ("d", 4, "delete")]
