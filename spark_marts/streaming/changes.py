"""Change feed of versioned records, from keyed state in Spark's state store."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

DAY_MICROS = 86_400_000_000
EPOCH = dt.date(1970, 1, 1)


def _after(versions: dict[str, list], rows: Iterator[tuple]) -> dict[str, list]:
    """Versions per day after more rows: each day keeps the one with the greatest order, then content, then creation time."""
    out = dict(versions)
    for at, content, created in rows:
        day, version = str(at // DAY_MICROS), [at, content, created]
        if day not in out or version > out[day]:
            out[day] = version
    return out


def _labelled(versions: dict[str, list]) -> dict[str, tuple[str, int]]:
    """Each day's change against the latest day before it, and the version's order value."""
    out, before = {}, None
    for day in sorted(versions, key=int):
        at, *content = versions[day]
        out[day] = ("insert" if before is None else "unchanged" if content == before else "update", at)
        before = content
    return out


def record_changes(stream: DataFrame, keys: Sequence[str], order_col: str, content: str, created: str, out: str, checkpoint: str) -> DataStreamWriter:
    """Write how each record changed on each day that it arrived: 'insert', 'update' or 'unchanged'.

    A day is the UTC date of ``order_col``. The record's version that day has the greatest ``order_col``, ties going to the greatest ``content`` text and then
    ``created``. Content and creation time make a change, a later ``order_col`` alone doesn't. The state store holds each record's versions per day. So repeats add nothing, and a row that comes late
    corrects the label of its own day and of the next one.

    Each batch is written to its own folder below ``out``, which a replay of the batch overwrites. Read the feed with ``change_feed``.
    """
    keys = list(keys)

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = json.loads(state.get[0]) if state.exists else {}
        after = _after(before, (row for frame in frames for row in frame[["at", "content", "created"]].itertuples(index=False, name=None)))
        if after != before:
            state.update((json.dumps(after),))
            known = _labelled(before)
            rows = [(*key, EPOCH + dt.timedelta(days=int(day)), *found) for day, found in _labelled(after).items() if known.get(day) != found]
            yield pd.DataFrame(rows, columns=[*keys, "batch_date", "change", "at"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    rows = stream.select(*keys, F.unix_micros(order_col).alias("at"), F.coalesce(content, F.lit("")).alias("content"), F.coalesce(F.unix_micros(created), F.lit(0)).alias("created")).where("at IS NOT NULL")
    kinds = ", ".join(f"{k} {stream.schema[k].dataType.simpleString()}" for k in keys)
    changes = rows.groupBy(*keys).applyInPandasWithState(update, f"{kinds}, batch_date date, change string, at long", "versions string", "update", GroupStateTimeout.NoTimeout)
    return changes.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)


def change_feed(spark: SparkSession, keys: Sequence[str], order_col: str, out: str) -> DataFrame:
    """The feed that ``record_changes`` wrote: one row per record and day, as last corrected."""
    written = spark.read.parquet(out)
    last = written.groupBy(*keys, "batch_date").agg(F.max_by(F.struct("change", "at"), "batch").alias("last"))
    return last.select(*keys, "batch_date", "last.change", F.timestamp_micros("last.at").alias(order_col))
