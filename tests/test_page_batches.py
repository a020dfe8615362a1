"""Saved page batches: whole posts, in files that read back the same."""

from __future__ import annotations

import datetime as dt
import json
import os

from murmur.session import run_dir
from murmur.sources.files import read_posts_csv
from murmur.streaming import pages

POLL = f"tab_url string, poll_ts timestamp, {pages.POST}"
T0 = dt.datetime(2025, 3, 1, 12)

# Made-up polls for the test: seconds after the start, post ids and titles.
POLLS = [(1, [("a", "z"), ("a", "b"), (None, "x")]), (2, [("a", "0"), ("c", 'say "hi",\nyou')]), (70, [("d", "late")]), (71, [("a", "again")])]


def test_files_hold_the_first_sighting_of_each_post(spark):
    out = run_dir(spark, "page-batches-test")
    for tab in ("https://x.example/r/a_b/new/", "https://y.example/r/a_b/new/"):
        for seconds, posts in POLLS:
            rows = [(tab, T0 + dt.timedelta(seconds=seconds), i, title, "Not found", "1.2k", "3", "No flair") for i, title in posts]
            spark.createDataFrame(rows, POLL).coalesce(1).write.mode("append").parquet(f"{out}/polls")
    stream = spark.readStream.schema(POLL).option("maxFilesPerTrigger", 3).parquet(f"{out}/polls")
    pages.start_tab_batches(stream, f"{out}/sink", f"{out}/checkpoint").awaitTermination()
    rows = pages.batch_posts(pages.flush_tab_batches(spark, f"{out}/sink")).collect()

    assert sorted((r.batch_no, r.postId, r.title, r.file_name) for r in rows) == sorted(
        [(0, "a", "b", "a_b_2025-03-01_12-01-10_3"), (0, "c", 'say "hi",\nyou', "a_b_2025-03-01_12-01-10_3"),
         (0, "d", "late", "a_b_2025-03-01_12-01-10_3")] * 2
    )
    stored = [os.path.join(d, f) for d, _, fs in os.walk(f"{out}/sink/files") for f in fs if f.startswith("part-")]
    texts = [f for f in stored if f.endswith(".txt")]
    tables = [f for f in stored if f.endswith(".csv")]
    assert len(texts) == len(tables) == 2
    for path in texts:
        with open(path, encoding="utf-8") as file:
            posts = json.load(file)
        assert [(p["postId"], p["title"], p["flair"]) for p in posts] == [("a", "b", "No flair"), ("c", 'say "hi",\nyou', "No flair"), ("d", "late", "No flair")]
    for path in tables:
        back = read_posts_csv(spark, path).collect()
        assert sorted((r["Post ID"], r["Title"], r["Votes"]) for r in back) == [("a", "b", "1.2k"), ("c", 'say "hi",\nyou', "1.2k"), ("d", "late", "1.2k")]


def test_sightings_within_a_time_forget_old_posts(spark):
    out = run_dir(spark, "sightings-test")
    for minute, ids in ((0, "ab"), (5, "ac"), (9, "b"), (40, "d"), (41, "e"), (42, "ad")):
        rows = [("tab", T0 + dt.timedelta(minutes=minute), i, "t", "c", "1", "2", "f") for i in (*ids, None)]
        spark.createDataFrame(rows, POLL).coalesce(1).write.mode("append").parquet(f"{out}/polls")
    stream = spark.readStream.schema(POLL).option("maxFilesPerTrigger", 1).parquet(f"{out}/polls")
    query = pages.start_first_sightings(stream, f"{out}/seen", f"{out}/checkpoint", within="10 minutes")
    query.awaitTermination()
    seen = sorted((r.postId, (r.first_seen - T0).seconds // 60) for r in spark.read.parquet(f"{out}/seen").collect())
    assert seen == [("a", 0), ("a", 42), ("b", 0), ("c", 5), ("d", 40), ("e", 41)]
    held = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert max(held) <= 5 and held[-1] == 3


def test_streams_hold_no_more_partitions_than_cores(spark):
    out = run_dir(spark, "partitions-test")
    spark.createDataFrame([("tab", T0, "a", "t", "c", "1", "2", "f")], POLL).write.parquet(f"{out}/polls")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        query = pages.start_first_sightings(spark.readStream.schema(POLL).parquet(f"{out}/polls"), f"{out}/seen", f"{out}/checkpoint")
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert query.recentProgress[0]["stateOperators"][0]["numShufflePartitions"] <= spark.sparkContext.defaultParallelism


def test_first_sightings_are_kept_by_a_plain_aggregation(spark):
    out = run_dir(spark, "first-sightings-test")
    for run, polls in enumerate([[(0, "ab"), (5, "ca")], [(9, "bd"), (40, "a")], [(41, "de")]]):
        for minute, ids in polls:
            rows = [("tab", T0 + dt.timedelta(minutes=minute + late), i, "t", "c", "1", "2", "f") for i in (*ids, None) for late in (1, 0)]
            spark.createDataFrame(rows, POLL).coalesce(1).write.mode("append").parquet(f"{out}/polls")
        stream = spark.readStream.schema(POLL).option("maxFilesPerTrigger", 1).parquet(f"{out}/polls")
        query = pages.start_first_sightings(stream, f"{out}/seen", f"{out}/checkpoint")
        query.awaitTermination()
        assert query.recentProgress[0]["stateOperators"][0]["operatorName"] == "stateStoreSave"
    seen = sorted((r.postId, (r.first_seen - T0).seconds // 60) for r in spark.read.parquet(f"{out}/seen").collect())
    assert seen == [("a", 0), ("b", 0), ("c", 5), ("d", 9), ("e", 41)]


def test_the_last_batches_are_written_by_no_more_tasks_than_cores(spark, monkeypatch):
    out, used = run_dir(spark, "last-batches-test"), []
    spark.createDataFrame([("tab", 0, ["a"], ["{}"], T0, False)], pages.BATCH).write.parquet(f"{out}/emitted/batch=0")
    monkeypatch.setattr(pages, "write_batch_files", lambda batches, out: used.append(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert pages.flush_tab_batches(spark, out).count() == 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert used == [spark.sparkContext.defaultParallelism]


def test_batch_files_take_one_job_and_read_back_as_a_table(spark):
    out, context = run_dir(spark, "batch-files-test"), spark.sparkContext
    rows = [(f"https://x.example/r/a{n}/", n, ["p"], [json.dumps({"postId": "p", "title": ' "é" '})], T0, True) for n in range(9)]
    batches = spark.createDataFrame(rows, pages.BATCH)
    context.setJobGroup("batch-files-test", "write the files of nine batches")
    try:
        pages.write_batch_files(batches, f"{out}/files")
        assert len(context.statusTracker().getJobIdsForGroup("batch-files-test")) == 1
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    for kind, values in (("json", ['[{"postId":"p","title":" \\"é\\" "}]']), ("csv", ['"Post ID","Title","Content","Votes","Comments"', '"p","""é""","","",""'])):
        lines = spark.read.text(f"{out}/files/{kind}").collect()
        assert sorted((r.file_name, r.value) for r in lines) == sorted((f"a{n}_2025-03-01_12-00-00_1", v) for n in range(9) for v in values)
