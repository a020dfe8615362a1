"""Connected components of links between rows, computed as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.tables import stored


def _lowest_neighbour(pairs: DataFrame) -> DataFrame:
    """``pairs`` (u, v) with m: the smallest of u and all its v."""
    low = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(low, "u")


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id that it reaches.

    Each pass hangs the larger neighbours of every id, then the smaller ones,
    on the smallest; the links turn into stars after a number of passes that
    grows with the logarithm of the longest chain.  Each pass is written to
    the shared folder.  Null ids and links of an id to itself are left out.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    stars, seen = stored(stars, "links"), None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _lowest_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        found = _lowest_neighbour(larger)
        smaller = found.select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("s"))
        stars = stored(smaller.select(F.col("s.u").alias("u"), F.col("s.m").alias("v")).where("u <> v").distinct(), "links")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first()
        if state == seen:
            break
        seen = state
    roots = stars.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
