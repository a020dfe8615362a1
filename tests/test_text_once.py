"""Jobs that only keep posts with text, and those that count terms, do the
costly work on each text once."""

from __future__ import annotations

from murmur.functions import text as tx
from murmur.operators import posts
from murmur.plans.posts import drop_empty_text


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_dropping_empty_texts_cleans_each_text_once(spark, sf0001):
    # Title, body and flair are cleaned.
    assert _plan(drop_empty_text(spark, sf0001)).count(tx.PHONE) == 3


def test_dropping_empty_texts_keeps_rows_and_columns(spark):
    df = spark.createDataFrame([(1, "a", 2), (1, "a", 2), (2, "", 3), (3, None, 4), (None, " ", None)], "id int, full_text string, n int")
    kept = posts.drop_empty_text(df)
    assert kept.columns == df.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == [(1, "a", 2), (1, "a", 2), (None, " ", None)]
