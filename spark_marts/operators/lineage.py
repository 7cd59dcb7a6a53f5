"""Cutting lineage of iterative plans through the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import shared_dir


def cut_lineage(df: DataFrame, label: str = "step") -> DataFrame:
    """Materialise ``df`` reliably and return it with a fresh, short plan.

    Uses ``DataFrame.checkpoint`` into ``spark.checkpoint.dir``, which must be
    storage all executors share: a lost executor then costs nothing, unlike a
    local checkpoint, whose blocks die with it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
