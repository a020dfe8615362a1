"""The tab collector against a plain statement of its rules; all polls are made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import time

import pytest

from murmur.session import run_dir
from murmur.streaming import collection, pages

POLL = f"tab_url string, poll_ts timestamp, {pages.POST}"
T0 = dt.datetime(2025, 3, 1, 12)
LIMITS = {"size": 10, "wait": 60, "target": 40, "deadline": 300}


def plain_batches(polls, size, wait, target, deadline):
    """(tab, batch, ids, second it closes, reason) by walking through every tab's polls."""
    out = []
    for tab, rows in itertools.groupby(sorted(polls, key=lambda p: (p[0], p[1])), key=lambda p: p[0]):
        rows = list(rows)
        begin = last = rows[0][1]
        seen, held, batches, reason = set(), [], [], "end"
        for _, at, ids in rows:
            due = min(last + wait, begin + deadline)
            if held and due < at:
                batches.append((sorted(held), due))
                held, last = [], due
            if at > begin + deadline:
                reason = "deadline"
                break
            new = {i for i in ids if i} - seen
            seen |= new
            held += new
            if len(seen) >= target:
                reason = "target"
            if held and (reason == "target" or len(held) >= size or at - last >= wait):
                batches.append((sorted(held), at))
                held, last = [], at
            if reason == "target":
                break
        if held:
            batches.append((sorted(held), at))
        out += [(tab, n, ids, at, reason) for n, (ids, at) in enumerate(batches)]
    return out


def land(spark, folder, polls):
    """Store polls as one file."""
    rows = [(tab, T0 + dt.timedelta(seconds=at), i, f"title {i}", "Not found", "1.2k", "3", "No flair") for tab, at, ids in polls for i in ids]
    spark.createDataFrame(rows, POLL).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder):
    return spark.readStream.schema(POLL).option("maxFilesPerTrigger", 1).parquet(folder)


def settle(query):
    """Wait until the query has read all files that are there; it runs on for its timers."""
    end = time.monotonic() + 300
    while time.monotonic() < end:
        progress = query.lastProgress
        if progress and progress["batchId"] > 0 and not progress["numInputRows"]:
            return
        time.sleep(0.2)
    raise TimeoutError(query.exception())


def found(batches):
    return sorted((r.tab_url, r.batch_no, r.post_ids, int((r.closed_at - T0).total_seconds()), r.stopped_by) for r in batches.collect())


@pytest.fixture(scope="module")
def polls():
    rng = random.Random(4)
    rows = []
    for tab, (step, new, last) in {"slow": (25, 1, 280), "late": (70, 2, 900), "full": (5, 6, 400), "still": (100, 1, 290), "one": (9, 3, 5)}.items():
        shown = 0
        for at in range(rng.randrange(20), last, step):
            shown += rng.randrange(new + 1)
            rows.append((f"https://x.example/r/{tab}/new/", at, [f"{tab}{i}" for i in range(max(0, shown - 8), shown + 1)] + [None]))
    return sorted(rows, key=lambda p: p[1])


def test_collection_follows_the_rules_and_survives_a_restart(spark, polls):
    out = run_dir(spark, "collection-test")
    half = len(polls) // 2
    land(spark, f"{out}/polls", polls[:half])
    query = collection.start(stream(spark, f"{out}/polls"), f"{out}/sink", f"{out}/checkpoint", **LIMITS)
    settle(query)
    collection.stop_between_triggers(query)
    land(spark, f"{out}/polls", polls[half : half + 9])
    land(spark, f"{out}/polls", polls[half + 9 :])
    batches = collection.collect(stream(spark, f"{out}/polls"), f"{out}/sink", f"{out}/checkpoint", tabs=5, idle=5, **LIMITS)
    expected = plain_batches(polls, **LIMITS)
    assert found(batches) == sorted(expected)
    assert {reason for *_, reason in expected} == {"target", "deadline", "end"}
    totals = {r.tab_url: (r.collected, r.stopped_by) for r in spark.read.parquet(f"{out}/sink/totals").collect()}
    assert totals == {tab: (sum(len(b[2]) for b in group), reason) for (tab, reason), group in
                      ((k, list(g)) for k, g in itertools.groupby(sorted(expected), key=lambda b: (b[0], b[4])))}
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").csv(f"{out}/sink/files", header=True)
    assert files.count() == sum(len(b[2]) for b in expected)


def test_a_due_batch_closes_in_silence_and_the_stream_ends(spark):
    out = run_dir(spark, "collection-test")
    land(spark, f"{out}/polls", [("a", 0, ["x", "y"]), ("a", 1, ["z"])])
    query = collection.start(stream(spark, f"{out}/polls"), f"{out}/sink", f"{out}/checkpoint", wait=3, target=4)
    settle(query)
    collection.stop_between_triggers(query)  # The timer has to outlive the query.
    query = collection.start(stream(spark, f"{out}/polls"), f"{out}/sink", f"{out}/checkpoint", wait=3, target=4)
    saved, end = [], time.monotonic() + 300
    while not saved and time.monotonic() < end:
        time.sleep(1)
        saved = spark.read.schema(collection.EVENT).parquet(f"{out}/sink/events").where("batch_no is not null").collect()
    assert [(r.post_ids, r.collected) for r in saved] == [(["x", "y", "z"], 3)]
    land(spark, f"{out}/polls", [("a", 200, ["x", "w"])])
    began = time.monotonic()
    collection.wait_until_collected(spark, query, f"{out}/sink", tabs=1, idle=1000)
    assert not query.isActive and time.monotonic() - began < 500
    batches = collection.finish(spark, f"{out}/sink", f"{out}/checkpoint")
    assert found(batches) == [("a", 0, ["x", "y", "z"], 3, "target"), ("a", 1, ["w"], 200, "target")]
