"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.session import run_dir

#: Ids that may be sent to every task; a longer list is joined by a shuffle.
BROADCAST_IDS = 500_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage: the rows are computed once and survive the loss of
    any executor.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all where it has fewer; the choice is repeatable."""
    return df.sample(fraction=min(1.0, rows / max(1, df.count())), seed=7)


def without(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """``df`` without the rows whose ``key`` is in ``ids``."""
    gone = stored(ids.select(key).distinct(), "dropped_ids")
    few = gone.count() <= BROADCAST_IDS
    return df.join(F.broadcast(gone) if few else gone, key, "left_anti").select(df.columns)
