"""Feed jobs on small made-up files and on the stored tables, against plain Python."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from murmur.ml import mlp
from murmur.plans import model, posts
from murmur.session import read_table


def test_counts_of_small_communities(spark, sf001):
    feed = read_table(spark, sf001, "feed_posts")
    exact = {r.subreddit: r.n for r in feed.groupBy("subreddit").agg(F.count_distinct("id").alias("n")).collect()}
    got = {r.subreddit: r.approx_posts for r in posts.approx_posts_per_community(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.02 * n for k, n in exact.items() if n <= 1000)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feed_and_page_posts_count_once(spark, sf001, folder):
    root = os.path.join(os.path.dirname(sf001), folder)
    got = posts.clean_posts_with_pages(spark, root).collect()
    feed_ids = {r.id for r in read_table(spark, root, "feed_posts").select("id").collect()}
    first = defaultdict(list)
    for r in read_table(spark, root, "page_posts").collect():
        key = (r.postId or "").removeprefix("t3_")
        if key and key not in feed_ids:
            first[key].append((r.poll_ts, r.tab_url, r.title, r.content, r.score, r.comments, r.flair))
    pages = {r.id: r for r in got if r.origin == "page"}
    assert pages.keys() == first.keys() and sum(r.origin == "page" for r in got) == len(pages)
    for key, seen in first.items():
        score = min(seen)[4]
        assert pages[key].score == (int(score) if score.isdigit() else 0)
        assert (pages[key].source_file, pages[key].subreddit, pages[key].label) == (None, "", 0)
    clean = posts.clean_feed_posts(spark, root)
    columns = clean.columns
    feed = spark.createDataFrame([tuple(r[c] for c in columns) for r in got if r.origin == "feed"], clean.schema)
    assert feed.exceptAll(clean).isEmpty() and clean.exceptAll(feed).isEmpty()


def test_a_stream_with_wrong_vectors_fails(spark, tmp_path):
    rng = np.random.default_rng(0)
    sizes = (4, 3, 2, 1)
    params = {}
    for i, (a, b) in enumerate(zip(sizes, sizes[1:]), 1):
        params[f"w{i}"], params[f"b{i}"] = rng.standard_normal((a, b)), np.zeros(b)
    mlp.save_model(spark, params, str(tmp_path / "model"))
    schema = "id string, features array<double>"
    for name, width in (("good", 4), ("bad", 3)):
        source = str(tmp_path / name)
        spark.createDataFrame([("p", [0.5] * width)], schema).write.parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        started = model.start_stream_scoring(spark, stream, str(tmp_path / "model"), f"{source}-out", f"{source}-checkpoint")
        if name == "good":
            started.awaitTermination()
            row = spark.read.parquet(f"{source}-out").first()
            assert row.id == "p" and 0 < row.probability < 1 and row.predicted_label == int(row.probability >= 0.5)
        else:
            with pytest.raises(Exception, match="the model takes 4 values, not 3"):
                started.awaitTermination()
