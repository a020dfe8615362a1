"""Splits, batches, vocabulary and TF-IDF checked against brute force in
Python on the smallest tables."""

from __future__ import annotations

import collections
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from murmur.operators.ranking import rank_within
from murmur.plans import  posts


def test_rank_within_equals_row_number(spark, sf0001):
    clean = posts.load_clean_posts(spark, sf0001).filter("id is not null")
    order = [F.col("created_utc").desc_nulls_last(), F.col("id").asc()]
    a = rank_within(clean, ["subreddit"], order, partitions=5).select("id", "rank")
    w = Window.partitionBy("subreddit").orderBy(*order)
    b = clean.select("id", F.row_number().over(w).cast("bigint").alias("rank"))
    assert sorted(a.collect()) == sorted(b.collect())


def _terms_py(text, stops):
    import regex

    toks = [t for t in regex.findall(r"[\p{L}\p{N}_]{2,}", (text or "").lower()) if t not in stops]
    return toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]
