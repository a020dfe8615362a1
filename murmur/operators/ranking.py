"""Exact ranks within groups that stay balanced when one group is huge.

A window partitioned by group puts each group in one task, so a community
or class holding a third of the rows becomes a third of the work of one
task.  Here the rows are range-partitioned on (group, order) instead, which
splits a hot group across many tasks.  Each task numbers its rows in order;
a small table of per-task, per-group counts gives every task the offset of
its first row within the group.  The result is the same as ``row_number()``
over the group window, provided the order is total.

The numbered rows are written once to the shared folder before the counts
are taken, so the counts and the rows come from the same partitioning (a
range partitioning samples its bounds, and two evaluations could differ)
and the input is computed only once.  The offset table has one row per
(task, group) pair, at most groups + tasks rows because the ranges are
contiguous; it is broadcast when its counted size allows, else joined by
a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.session import run_dir
from murmur.sources.files import write_table

# Largest offset table (rows) that is broadcast to every task.
MAX_BROADCAST_OFFSETS = 1_000_000


def rank_within(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based rank of each row within its ``by`` group by ``order``.

    ``order`` must be a total order (end it with a unique key) so that the
    ranks do not depend on how rows arrive."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in by] + list(order)
    tagged = write_table(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()),
        run_dir(spark, "rank_within"),
    )
    counts = tagged.groupBy("_part", *by).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", *[F.col(c).alias(f"_g_{c}") for c in by], "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    if offsets.count() <= MAX_BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)
    cond = tagged["_part"] == offsets["_part"]
    for c in by:
        cond = cond & tagged[c].eqNullSafe(offsets[f"_g_{c}"])
    joined = tagged.join(offsets, cond, "inner")
    rank = (F.col("_offset") + (F.col("_row") - F.col("_first")) + 1).cast("bigint")
    return joined.select(*[tagged[c] for c in df.columns], rank.alias(rank_col))
