"""Asking outside services about changed rows, and sending patches to outside tables.

The caller brings the service as a plain function that tasks can call. Answers and outcomes are written below
``spark.checkpoint.dir`` at once, so later steps read them and no service is asked again. Only a task that is lost before
its files are committed calls again, with the same requests.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir

#: Takes inputs and gives an answer for each, in order; None where there is nothing to tell.
Provider = Callable[[list[dict]], Sequence[dict | None]]
#: Takes the id of a request and its records, and gives an error or None for each, in order. It should ignore an id that it has served.
Sender = Callable[[str, list[dict]], Sequence[str | None]]


class PatchesRefused(RuntimeError):
    """An outside table took less than half of the records sent to it."""


def _kept(df: DataFrame, label: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _told(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"[:500]


def input_key(inputs: Sequence[str]) -> Column:
    """SHA-256 of the input columns; null where all of them are null."""
    some = F.coalesce(*(F.col(c).cast("string") for c in inputs)).isNotNull()
    return F.when(some, F.sha2(F.to_json(F.struct(*inputs), {"ignoreNullFields": "false"}), 256))


def _answers(provider: Provider, asked: list[dict]) -> list[tuple[str | None, str | None]]:
    """An answer as JSON, or an error, for each input. When a request fails, its inputs are asked one by one."""
    try:
        answers = [None if a is None else json.dumps(a, default=str) for a in provider(asked)]
        if len(answers) != len(asked):
            raise ValueError(f"{len(answers)} answers to {len(asked)} inputs")
        return [(a, None) for a in answers]
    except Exception as error:
        if len(asked) == 1:
            return [(None, _told(error))]
        return [pair for one in asked for pair in _answers(provider, [one])]


def enrich_changed(rows: DataFrame, inputs: Sequence[str], stored_key: str, provider: Provider, answer: str,
                   key: Column | None = None, batch_size: int = 50, callers: int = 8) -> DataFrame:
    """The rows whose inputs changed since their last answer, each with its new answer.

    ``stored_key`` names the column with the key of the inputs that a row's last answer was for, null if it has none. ``key`` works
    that key out, by default ``input_key(inputs)``. Returned are the changed rows with

    - ``answer``: a struct with the fields of the DDL schema ``answer``; null where the service has nothing to tell.
    - ``error``: why there is no answer, else null.
    - ``rejected``: an answer, as JSON, that doesn't fit the schema. It counts as an error.
    - ``stored_key``: the new key where the service answered. After an error it stays as it was, so the next run asks again.

    Rows with a null key are left out. Each different input is asked once, however many rows share it, in requests of ``batch_size``
    by ``callers`` tasks. One failing input costs no other its answer. Columns named like the added ones are replaced.
    """
    names = list(inputs)
    rest = rows.drop("answer", "error", "rejected", "_key")
    changed = rest.withColumn("_key", input_key(names) if key is None else key).where(F.col("_key").isNotNull() & ~F.col("_key").eqNullSafe(F.col(stored_key)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, asked = batch.column(0), batch.select(names).to_pylist()
            found = [pair for some in batched(asked, batch_size) for pair in _answers(provider, list(some))]
            yield pa.RecordBatch.from_arrays([keys, *(pa.array([pair[i] for pair in found], pa.string()) for i in (0, 1))], names=["_key", "answer", "error"])

    asked = changed.select("_key", *names).dropDuplicates(["_key"]).repartition(callers, "_key")
    answers = _kept(asked.mapInArrow(run, "_key string, answer string, error string"), "answers")
    read = F.from_json("answer", f"{answer}, _rejected string", {"columnNameOfCorruptRecord": "_rejected"})
    fits = F.col("read._rejected").isNull()
    told = answers.withColumn("read", read).select(
        "_key", F.when(fits, F.col("read").dropFields("_rejected")).alias("answer"),
        F.coalesce("error", F.when(~fits, "the answer doesn't fit its schema")).alias("error"), F.col("read._rejected").alias("rejected"))
    return (changed.join(told, "_key").withColumn(stored_key, F.when(F.col("error").isNull(), F.col("_key")).otherwise(F.col(stored_key)))
            .select(*rest.columns, "answer", "error", "rejected"))


def write_patches(patches: DataFrame, key: str, sender: Sender, batch_size: int = 10, callers: int = 4) -> DataFrame:
    """Send the non-null fields of each row to an outside table: (``key``, ``request``, ``fields``, ``error``) for each record sent.

    Records go out in requests of ``batch_size`` by ``callers`` tasks. ``fields`` is what was sent, as JSON. Rows without a key or without
    any field are not sent. A request that raises counts as failed for all its records. Raises ``PatchesRefused`` when under half of all records succeed.

    A request's id depends on its records alone, and requests are cut from sorted rows of a written table. So a task that runs
    again repeats the ids of its first run, and the service can tell that it has had them.
    """
    fields = F.to_json(F.struct(*(c for c in patches.columns if c != key)))
    ready = _kept(patches.select(F.col(key).cast("string").alias("key"), fields.alias("fields")).where("key IS NOT NULL AND fields != '{}'"), "patches")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for some in batched(rows, batch_size):
            request = hashlib.sha256(json.dumps(some).encode()).hexdigest()
            try:
                errors = list(sender(request, [{key: k, **json.loads(sent)} for k, sent in some]))
                if len(errors) != len(some):
                    raise ValueError(f"{len(errors)} outcomes for {len(some)} records")
            except Exception as error:
                errors = [_told(error)] * len(some)
            columns = [k for k, _ in some], [request] * len(some), [sent for _, sent in some], errors
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], names=["key", "request", "fields", "error"])

    dealt = ready.repartition(callers, "key").sortWithinPartitions("key", "fields")
    outcomes = _kept(dealt.mapInArrow(run, "key string, request string, fields string, error string"), "outcomes")
    sent, failed = outcomes.agg(F.count(F.lit(1)), F.count("error")).first()
    if 2 * failed > sent:
        raise PatchesRefused(f"{failed} of {sent} records failed")
    return outcomes.withColumnRenamed("key", key)
