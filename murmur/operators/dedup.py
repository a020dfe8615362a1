"""Deduplication of raw post records.

A record is one (source_file, pos) pair: the same record read twice gives
identical rows.  Per non-null id the first record by (source_file, pos)
survives; records without an id are all kept, once each.

The plan is one shuffle: ``row_number() == 1`` over a window keyed by id
(records without an id are keyed by their own (source_file, pos), so they
never pile up in one task).  Spark turns the rank filter into a partial
per-key limit before the exchange, so an id that recurs very often is cut to
one row per map task before anything moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _dedup_key(id_col: str, order: list[str]) -> list[Column]:
    ident = F.col(id_col)
    return [ident] + [F.when(ident.isNull(), F.col(c)) for c in order]


def dedup_first(df: DataFrame, key: str = "id", order: tuple[str, ...] = ("source_file", "pos")) -> DataFrame:
    """Keep the first row per non-null ``key`` by ``order``; keep every
    distinct ``order`` record whose key is null."""
    order = list(order)
    w = Window.partitionBy(*_dedup_key(key, order)).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dedup_report(df: DataFrame, key: str = "id", record: tuple[str, ...] = ("source_file", "pos")) -> DataFrame:
    """One row: distinct records before, records kept after, removed, null ids.

    Only the key and record columns are scanned; both aggregations are
    partial on the map side."""
    records = df.select(*record, key).dropDuplicates(list(record))
    return records.agg(
        F.count(F.lit(1)).alias("rows_before"),
        (F.count_distinct(F.col(key)) + F.count_if(F.col(key).isNull())).alias("rows_after"),
        F.count_if(F.col(key).isNull()).alias("null_ids"),
    ).select(
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("removed"),
        "null_ids",
    )


def distinct_records(df: DataFrame, record: tuple[str, ...] = ("source_file", "pos")) -> DataFrame:
    """One row per record: repeated reads of the same record collapse."""
    return df.dropDuplicates(list(record))
