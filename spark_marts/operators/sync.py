"""Keeping a copy of a table in step with its source: fingerprints, diffs and upserts.

Every operator here is a plain DataFrame plan. Comparisons go through a
128-bit row fingerprint, so a diff ships 16 bytes per row of the copy through
the shuffle instead of whole rows, and nulls compare equal to nulls.
Writers always put a new table state at a new location (or replace whole
partitions) and never overwrite the path the plan is reading.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.sinks import rebuilt_table
from .windows import best_row

# ----------------------------------------------------------------- fingerprints


def _canonical_text(field: T.StructField) -> Column:
    """A zone- and locale-independent text form of one column value (NULL stays NULL)."""
    c = F.col(f"`{field.name}`")
    dt = field.dataType
    if isinstance(dt, T.StringType):
        return c
    if isinstance(dt, T.BinaryType):
        return F.hex(c)
    if isinstance(dt, T.TimestampType):
        return F.unix_micros(c).cast("string")
    if isinstance(dt, T.DateType):
        return F.unix_date(c).cast("string")
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def row_hash(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """128-bit fingerprint (16 bytes) of the given columns, in the given order.

    Each value is written as ``v<length>:<text>`` and a NULL as ``n``, so a
    NULL differs from '' and from any value, and moving text across a column
    boundary (('ab', 'c') against ('a', 'bc')) changes the bytes. The result is
    the MD5 digest of that encoding: the same on every run and machine, and
    computed inside whole-stage code generation. It is never NULL, and is
    declared so: a join on it then needs no filter that computes it once more.
    """
    names = list(columns) if columns is not None else df.columns
    fields = {f.name: f for f in df.schema.fields}
    pieces = []
    for name in names:
        text = _canonical_text(fields[name])
        pieces.append(F.coalesce(F.concat(F.lit("v"), F.length(text).cast("string"), F.lit(":"), text),
                                 F.lit("n")))
    return F.coalesce(F.unhex(F.md5(F.concat(*pieces))), F.lit("").cast("binary"))


def with_row_hash(df: DataFrame, out: str = "row_hash", columns: Sequence[str] | None = None) -> DataFrame:
    return df.withColumn(out, row_hash(df, columns))


# ------------------------------------------------------------------ repeats


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys stored more than once, with the number of extra copies (``repeats``)."""
    return (df.groupBy(*keys).agg((F.count(F.lit(1)) - 1).alias("repeats"))
            .where(F.col("repeats") > 0))


def drop_repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, the copy with the lowest row fingerprint, plus ``repeats``.

    A plain aggregation: partial ``min_by`` runs map-side, so a key stored
    many times costs one struct per map task in the shuffle.
    """
    value_cols = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(f"`{c}`") for c in value_cols])
    kept = (df.withColumn("_h", row_hash(df))
            .groupBy(*keys)
            .agg(F.min_by(packed, F.col("_h")).alias("_kept"),
                 (F.count(F.lit(1)) - 1).alias("repeats")))
    return kept.select(*keys, *[F.col(f"_kept.`{c}`").alias(c) for c in value_cols], "repeats")


# -------------------------------------------------------------------- diffs

# Up to this many keys or fingerprints go to every task, so that the rows they are looked up for stay where they are.
BROADCAST_KEYS = 100_000


def listed(keys: DataFrame, n: int) -> DataFrame:
    """``keys``, known to be ``n`` rows, as the right side of a semi or anti join: broadcast if they are few."""
    return F.broadcast(keys) if n <= BROADCAST_KEYS else keys


@dataclass
class Diff:
    """A labelled diff and its counts."""
    rows: DataFrame          # keys + change ('insert', 'update', 'delete', 'in_sync')
    counts: dict[str, int]
    source_rows: int
    target_rows: int

    @property
    def changed(self) -> int:
        return self.counts.get("insert", 0) + self.counts.get("update", 0) + self.counts.get("delete", 0)

    @property
    def change_pct(self) -> float:
        """100 * changed / max(source rows, 1), rounded to 2 places; 100 for an empty copy."""
        if self.target_rows == 0:
            return 100.0
        return round(100.0 * self.changed / max(self.source_rows, 1), 2)


def diff_by_key(source: DataFrame, target: DataFrame, keys: Sequence[str], checkpoint: bool = True) -> Diff:
    """Label every key found on either side as insert, update, delete or in_sync.

    Only keys and a 16-byte fingerprint of the other columns cross the
    shuffle. NULL equals NULL in the comparison. The labelled rows are written
    below the shared checkpoint folder so that the counts and later steps do
    not recompute the join.
    """
    value_cols = [c for c in source.columns if c not in keys]
    s = source.select(*keys, row_hash(source, value_cols).alias("_hs"))
    t = target.select(*keys, row_hash(target, value_cols).alias("_ht"))
    joined = s.join(t, list(keys), "full_outer")
    change = (F.when(F.col("_ht").isNull(), F.lit("insert"))
              .when(F.col("_hs").isNull(), F.lit("delete"))
              .when(F.col("_hs") != F.col("_ht"), F.lit("update"))
              .otherwise(F.lit("in_sync")))
    rows = joined.select(*keys, change.alias("change"))
    if checkpoint:
        rows = rebuilt_table(rows, "diff")
    counts = {r["change"]: r["n"] for r in rows.groupBy("change").agg(F.count(F.lit(1)).alias("n")).collect()}
    source_rows = sum(v for k, v in counts.items() if k != "delete")
    target_rows = sum(v for k, v in counts.items() if k != "insert")
    return Diff(rows, counts, source_rows, target_rows)


def diff_by_content(source: DataFrame, target: DataFrame) -> DataFrame:
    """Distinct rows only in ``source`` ('insert') or only in ``target`` ('delete').

    Rows are compared on all columns through their fingerprint; repeated
    identical rows collapse to one. One aggregation over the fingerprints of
    both sides finds those that only one side has. They are written below the
    shared checkpoint folder, and whole rows are read for them alone.
    """
    s = with_row_hash(source, "_h")
    t = with_row_hash(target.select(*source.columns), "_h")
    sides = (s.select("_h", F.lit(True).alias("_s"), F.lit(False).alias("_t"))
             .union(t.select("_h", F.lit(False), F.lit(True))))
    found = sides.groupBy("_h").agg(F.max("_s").alias("_s"), F.max("_t").alias("_t"))
    change = F.when(F.col("_s"), F.lit("insert")).otherwise(F.lit("delete"))
    lone = rebuilt_table(found.where(F.col("_s") != F.col("_t")).select("_h", change.alias("change")), "content-diff")
    counts = {r["change"]: r["n"] for r in lone.groupBy("change").agg(F.count(F.lit(1)).alias("n")).collect()}

    def only(rows: DataFrame, kind: str) -> DataFrame:
        prints = listed(lone.where(F.col("change") == kind).select("_h"), counts.get(kind, 0))
        return rows.join(prints, "_h", "left_semi").dropDuplicates(["_h"]).withColumn("change", F.lit(kind))

    return only(s, "insert").unionByName(only(t, "delete")).drop("_h")


def apply_diff(source: DataFrame, target: DataFrame, keys: Sequence[str], diff: Diff,
               full_reload_pct: float = 80.0) -> tuple[DataFrame, str]:
    """The new state of the copy, and whether it is a 'full' reload or 'incremental'.

    Past ``full_reload_pct`` changed rows (or for an empty copy) the source is
    taken whole. Otherwise the copy keeps its untouched rows and takes the
    source rows of inserted and updated keys; deleted and updated keys leave.
    Either way the result holds exactly the source's rows.
    """
    if diff.target_rows == 0 or diff.change_pct >= full_reload_pct:
        return source, "full"
    changed = diff.rows.where(F.col("change") != "in_sync")
    leaving = changed.where(F.col("change").isin("update", "delete")).select(*keys)
    arriving = changed.where(F.col("change").isin("insert", "update")).select(*keys)
    updated = diff.counts.get("update", 0)
    leaving = listed(leaving, updated + diff.counts.get("delete", 0))
    arriving = listed(arriving, updated + diff.counts.get("insert", 0))
    kept = target.select(*source.columns).join(leaving, list(keys), "left_anti")
    incoming = source.join(arriving, list(keys), "left_semi")
    return kept.unionByName(incoming), "incremental"


def stamp_changes(current: DataFrame, previous: DataFrame, keys: Sequence[str], now: Column,
                  hash_col: str = "row_hash", stamp_col: str = "row_hash_at") -> DataFrame:
    """Per current key: new fingerprint, whether it moved, and its change stamp.

    ``previous`` holds keys, ``hash_col`` (the fingerprint of all columns,
    keys included, in table order) and ``stamp_col`` from the last run. A
    row whose fingerprint differs (or that is new) gets ``now``; every other
    row keeps its previous stamp.
    """
    cur = current.select(*keys, row_hash(current).alias("_h"))
    prev = previous.select(*keys, F.col(hash_col).alias("_ph"), F.col(stamp_col).alias("_pt"))
    joined = cur.join(prev, list(keys), "left")
    changed = F.col("_ph").isNull() | (F.col("_ph") != F.col("_h"))
    return joined.select(*keys, F.col("_h").alias(hash_col), changed.alias("changed"),
                         F.when(changed, now).otherwise(F.col("_pt")).alias(stamp_col))


# --------------------------------------------------------------- schema drift

# Type names a copy may use for text that holds JSON; they count as plain text.
JSON_TEXT_TYPES = ("json", "jsonb")


def _type_name(dt: T.DataType | str) -> str:
    name = dt if isinstance(dt, str) else dt.simpleString()
    return "string" if name.lower() in JSON_TEXT_TYPES else name.lower()


def schema_changes(source: T.StructType, copy: T.StructType) -> list[tuple[str, str, str | None, str | None]]:
    """(column, change, old type, new type) for each column that differs by name or type.

    'add' for a source column the copy lacks, 'drop' for a copy column the
    source lacks, 'retype' where the types differ (a drop and an add of that
    column); JSON-typed text is the same as text.
    """
    src = {f.name: _type_name(f.dataType) for f in source.fields}
    cpy = {f.name: _type_name(f.dataType) for f in copy.fields}
    out = []
    for name, new in src.items():
        if name not in cpy:
            out.append((name, "add", None, new))
        elif cpy[name] != new:
            out.append((name, "retype", cpy[name], new))
    for name, old in cpy.items():
        if name not in src:
            out.append((name, "drop", old, None))
    return out


def align_to_schema(copy: DataFrame, source: T.StructType) -> DataFrame:
    """The copy with the source's columns, in the source's order.

    Dropped columns go, added columns arrive as NULL, and a retyped column is
    dropped and added again (NULL until it is backfilled from the source).
    """
    cpy = {f.name: _type_name(f.dataType) for f in copy.schema.fields}
    cols = []
    for f in source.fields:
        if f.name in cpy and cpy[f.name] == _type_name(f.dataType):
            cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return copy.select(*cols)


# ------------------------------------------------------------------- upserts


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: greatest ``order_col``, ties broken by fingerprint so reruns agree."""
    return best_row(with_row_hash(df, "_h"), keys, [F.col(order_col).desc(), F.col("_h").asc()]).drop("_h")


def upsert_latest(target: DataFrame, batch: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Target rows whose key is not in the batch, plus the batch's latest row per key.

    The batch is reduced to one row per key first, then the target drops the
    batch's keys with an anti join on keys alone.
    """
    latest = latest_per_key(batch, keys, order_col)
    kept = target.select(*batch.columns).join(latest.select(*keys), list(keys), "left_anti")
    return kept.unionByName(latest)


def rows_past_mark(source: DataFrame, target: DataFrame, cursor: str) -> DataFrame:
    """Source rows strictly past the target's high-water mark on ``cursor``; all rows when it is empty.

    The mark is one scalar aggregate; as a literal it reaches the Parquet
    scan as a pushed filter, so row groups before the mark are skipped.
    """
    mark = target.agg(F.max(cursor).alias("m")).first()["m"]
    if mark is None:
        return source
    return source.where(F.col(cursor) > F.lit(mark))


def replace_partitions(batch: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``batch`` under ``path``; others stay untouched."""
    (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def refresh_open_rows(source: DataFrame, stored: DataFrame, key: str, is_open: Column) -> DataFrame:
    """The stored copy after re-fetching new rows and rows it still holds as open.

    Fetched rows are the source rows with a key above the stored maximum plus
    the source rows whose key is open in the stored copy; they replace their
    stored versions by key, and every other stored row stays as it is.
    """
    mark = stored.agg(F.max(key).alias("m")).first()["m"]
    newer = source if mark is None else source.where(F.col(key) > F.lit(mark))
    still_open = stored.where(is_open).select(key)
    fetched = newer.unionByName(source.join(still_open, key, "left_semi")).dropDuplicates([key])
    kept = stored.select(*source.columns).join(fetched.select(key), key, "left_anti")
    return kept.unionByName(fetched)


# ------------------------------------------------------------ sync writers

COLUMN_POLICIES = ("overwrite", "keep", "non_null")


def upsert_columns(target: DataFrame, batch: DataFrame, keys: Sequence[str], policy: dict[str, str],
                   order_col: str | None = None) -> DataFrame:
    """Upsert with a merge policy per column: 'overwrite', 'keep' (the stored value) or 'non_null'.

    The batch is reduced to one row per key first (greatest ``order_col``).
    Columns not named in ``policy`` are overwritten. New keys take the batch
    row; keys absent from the batch keep the stored row.
    """
    keys = list(keys)
    if order_col is not None:
        batch = latest_per_key(batch, keys, order_col)
    values = [c for c in target.columns if c not in keys]
    t = target.select(*keys, *[F.col(f"`{c}`").alias(f"_t_{c}") for c in values], F.lit(True).alias("_in_t"))
    b = batch.select(*keys, *[F.col(f"`{c}`").alias(f"_b_{c}") for c in values], F.lit(True).alias("_in_b"))
    j = t.join(b, keys, "full_outer")
    out = []
    for c in values:
        tv, bv = F.col(f"_t_{c}"), F.col(f"_b_{c}")
        rule = policy.get(c, "overwrite")
        if rule not in COLUMN_POLICIES:
            raise ValueError(f"unknown policy {rule!r} for column {c}")
        merged = {"overwrite": bv, "keep": tv, "non_null": F.coalesce(bv, tv)}[rule]
        out.append(F.when(F.col("_in_t").isNull(), bv).when(F.col("_in_b").isNull(), tv)
                   .otherwise(merged).alias(c))
    return j.select(*keys, *out).select(*target.columns)


def sweep_stale(target: DataFrame, touched_col: str, run_started: Column, scope_cols: Sequence[str],
                scope_status: DataFrame, complete: str = "complete") -> DataFrame:
    """The target without rows this run did not touch, but only in scopes fetched completely.

    ``scope_status`` holds one row per scope with a ``status`` column; a scope
    missing from it, or with any other status, keeps all of its rows.
    """
    done = scope_status.where(F.col("status") == complete).select(*scope_cols).withColumn("_done", F.lit(True))
    stale = F.col(touched_col).isNull() | (F.col(touched_col) < run_started)
    return (target.join(done, list(scope_cols), "left")
            .where(~(F.coalesce(F.col("_done"), F.lit(False)) & stale))
            .drop("_done").select(*target.columns))


def replace_children(stored: DataFrame, fetched: DataFrame, parent_status: DataFrame, parent_key: str,
                     child_keys: Sequence[str], settled=("ok", "not_found", "empty")) -> DataFrame:
    """Children after a fetch: settled parents lose their old children and take the fetched ones.

    A parent whose fetch failed (or has no status) keeps its stored children;
    fetched children are upserted by ``child_keys`` either way.
    """
    settled_parents = parent_status.where(F.col("status").isin(*settled)).select(parent_key)
    kept = stored.join(settled_parents, parent_key, "left_anti")
    kept = kept.join(fetched.select(*child_keys), list(child_keys), "left_anti")
    return kept.unionByName(fetched.select(*stored.columns))


def changed_since(source: DataFrame, target: DataFrame, keys: Sequence[str], stamp_col: str,
                  hash_col: str = "row_hash") -> DataFrame:
    """Source rows from the earliest change stamp among rows the target does not hold yet.

    Unsynced rows are found on keys and fingerprint alone (a narrow anti
    join). Their earliest stamp becomes a literal filter that reaches the
    source scan; a NULL stamp among them means everything is read.
    """
    narrow = source.select(*keys, hash_col, stamp_col)
    unsynced = narrow.join(target.select(*keys, hash_col), [*keys, hash_col], "left_anti")
    stats = unsynced.agg(F.count(F.lit(1)).alias("n"), F.count(stamp_col).alias("stamped"),
                         F.min(stamp_col).alias("since")).first()
    if stats["n"] == 0:
        return source.limit(0)
    if stats["stamped"] < stats["n"]:
        return source
    return source.where(F.col(stamp_col) >= F.lit(stats["since"]))


def backfill_columns(target: DataFrame, source: DataFrame, columns: Sequence[str],
                     keys: Sequence[str] | None = None) -> DataFrame:
    """Fill ``columns`` (new in the target) from the source by key, or by the fingerprint of shared columns.

    The source side is pruned to the match columns and the filled columns
    before the join, and reduced to one row per match.
    """
    shared = [c for c in target.columns if c in source.columns and c not in columns]
    if keys:
        on = list(keys)
        src = source.select(*on, *columns).dropDuplicates(on)
        tgt = target.drop(*[c for c in columns if c in target.columns])
        return tgt.join(src, on, "left").select(*[c for c in target.columns if c not in columns], *columns)
    src = source.select(row_hash(source, shared).alias("_h"), *columns).dropDuplicates(["_h"])
    tgt = target.drop(*[c for c in columns if c in target.columns]).withColumn("_h", row_hash(target, shared))
    return tgt.join(src, "_h", "left").drop("_h")


def surrogate_key(columns: Sequence[str], length: int = 24) -> Column:
    """Stable id for keyless rows: SHA-256 of the joined fields, cut to ``length``.

    Each field is led by its length, and a NULL is written without one, so no two different rows join to the same text.
    """
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    joined = F.concat(*[F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("n")) for t in texts])
    return F.substring(F.sha2(joined, 256), 1, length)


def mirror_increment(source: DataFrame, mirror: DataFrame | None, ts_col: str, id_cols: Sequence[str],
                     lookback_seconds: int, id_col: str = "log_id") -> DataFrame:
    """New rows of a keyless log: those from ``lookback_seconds`` before the mirror's high-water mark on.

    Each row gets a surrogate id from ``id_cols``; rows whose id the mirror
    already holds, and repeats inside the window, are dropped. Re-reading a
    window before the mark catches rows that landed late in the source.
    """
    keyed = source.withColumn(id_col, surrogate_key(id_cols))
    if mirror is None:
        return keyed.dropDuplicates([id_col])
    mark = mirror.agg(F.max(ts_col).alias("m")).first()["m"]
    if mark is None:
        return keyed.dropDuplicates([id_col])
    window = keyed.where(F.col(ts_col) > F.lit(mark) - F.expr(f"INTERVAL {int(lookback_seconds)} SECONDS"))
    known = mirror.where(F.col(ts_col) > F.lit(mark) - F.expr(f"INTERVAL {int(lookback_seconds)} SECONDS"))
    return window.dropDuplicates([id_col]).join(known.select(id_col), id_col, "left_anti")


def comparable_text(col: Column) -> Column:
    """A value in the form used to compare with an outside copy.

    A select object ({"name": ...}) becomes its name, a list becomes its
    sorted items joined by ',', an ISO timestamp becomes UTC
    'yyyy-MM-dd HH:mm:ss.SSSSSS' (a bare ISO date is its midnight), and other
    text is trimmed; blank is NULL.
    """
    s = F.trim(col.cast("string"))
    ts = s.try_cast("timestamp")
    value = (F.when(s.isNull() | (s == ""), None)
             .when(s.rlike(r"^\{.*\}$"), F.trim(F.get_json_object(s, "$.name")))
             .when(s.rlike(r"^\[.*\]$"), F.array_join(F.array_sort(F.from_json(s, "array<string>")), ","))
             .when(s.rlike(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}.*)?$") & ts.isNotNull(),
                   F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
             .otherwise(s))
    return F.when(value != "", value)


def reverse_sync_plan(desired: DataFrame, existing: DataFrame, key: str, fields: Sequence[str],
                      existing_id: str) -> DataFrame:
    """Per key: 'create', 'update', 'skip' or 'delete' to make an outside copy match ``desired``.

    Fields are compared in :func:`comparable_text` form, NULL equal to NULL.
    When the outside copy holds a key more than once, the copy with the
    smallest ``existing_id`` is the one compared and every other copy is
    deleted.
    """
    w = F.row_number().over(Window.partitionBy(key).orderBy(F.col(existing_id).asc()))
    ranked = existing.withColumn("_n", w)
    extra = ranked.where(F.col("_n") > 1).select(key, existing_id, F.lit("delete").alias("action"))
    first = ranked.where(F.col("_n") == 1)
    d = desired.select(key, *[comparable_text(F.col(c)).alias(f"_d_{c}") for c in fields], F.lit(True).alias("_in_d"))
    e = first.select(key, existing_id, *[comparable_text(F.col(c)).alias(f"_e_{c}") for c in fields],
                     F.lit(True).alias("_in_e"))
    same = F.lit(True)
    for c in fields:
        same = same & F.col(f"_d_{c}").eqNullSafe(F.col(f"_e_{c}"))
    action = (F.when(F.col("_in_e").isNull(), "create").when(F.col("_in_d").isNull(), "delete")
              .when(same, "skip").otherwise("update"))
    planned = d.join(e, key, "full_outer").select(key, existing_id, action.alias("action"))
    return planned.unionByName(extra)
