"""Distress shares against counting posts one by one; the posts are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from murmur.plans import trends


def test_shares_match_plain_counts(spark):
    rng = random.Random(6)
    start = dt.datetime(2025, 2, 1)
    posts = [(rng.choice(["a", "A", None]), start + dt.timedelta(days=rng.choice(range(0, 70, 3)), hours=rng.randrange(24)), rng.randrange(2)) for _ in range(200)]
    df = spark.createDataFrame([*posts, ("a", None, 1)], "subreddit string, created_utc timestamp, auto_label int")
    got = {(r.subreddit, r.day): tuple(r)[2:] for r in trends.distress_shares(df).collect()}

    def count(community, first, last):
        held = [label for s, at, label in posts if (s or "") == community and first <= at.date() <= last]
        return len(held), sum(held)

    assert got.keys() == {(s or "", at.date()) for s, at, _ in posts}
    for (community, day), row in got.items():
        n, hits = count(community, day - dt.timedelta(6), day)
        before, hits_before = count(community, day - dt.timedelta(34), day - dt.timedelta(7))
        assert row == (n, hits, hits / n, before, hits_before, hits_before / before if before else None)
