"""Array-to-rows helpers that keep an expensive array expression single.

For a plain ``explode`` Spark infers the filter ``size(array) > 0`` and
pushes it down through the projections that compute the array, so an array
built by cleaning, tokenising or JSON parsing is evaluated twice per row:
once in the pushed filter and once for the rows.  The outer forms infer no
filter; the one null row they emit for an empty or null array is dropped
right after, which gives exactly the rows of the plain form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_rows(df: DataFrame, array: Column | str, alias: str, keep: list[str | Column]) -> DataFrame:
    """``keep`` columns plus one row per element of ``array`` (named ``alias``);
    null elements and empty or null arrays give no row."""
    arr = F.col(array) if isinstance(array, str) else array
    return df.select(*keep, F.explode_outer(arr).alias(alias)).filter(F.col(alias).isNotNull())


def posexplode_rows(
    df: DataFrame, array: Column | str, pos: str, alias: str, keep: list[str | Column]
) -> DataFrame:
    """``keep`` columns plus one row per element of ``array`` with its 0-based
    position; empty or null arrays give no row (null elements are kept)."""
    arr = F.col(array) if isinstance(array, str) else array
    return df.select(*keep, F.posexplode_outer(arr).alias(pos, alias)).filter(F.col(pos).isNotNull())
