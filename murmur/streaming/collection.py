"""Collecting posts from open community tabs until every tab has had its share.

One stateful stream does what a tab's collector does: take in each post once,
save batches on size or time, and stop at a target or a deadline.  Spark keeps
each tab's state in parts, so a trigger touches only what its polls bring:

* ``seen``: the ids of its posts, one entry each;
* ``open``: the posts of the batch that is not saved yet;
* ``clock``: times and counts.

A batch that is due closes by a timer of the state store, with or without a
new poll, and also after a restart.  Due times are told by the polls' own
clock, so a replay gives the same batches as the live stream.

``collect`` runs the stream and ends it once all tabs have stopped.
"""

from __future__ import annotations

import json
import os
import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from murmur.session import stream_partitions
from murmur.sources.files import write_table
from murmur.streaming.pages import POST_FIELDS, write_batch_files

SECOND = 1_000_000
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Times are microseconds since 1970.  ``stopped_by`` is null while the tab collects.
CLOCK = "start bigint, last_close bigint, last_poll bigint, batch_no int, collected bigint, stopped_by string"
#: A row per saved batch, and one without a batch number for each tab that stops.
EVENT = "tab_url string, batch_no int, post_ids array<string>, posts array<string>, closed bigint, collected bigint, stopped_by string"


class TabCollector(StatefulProcessor):
    """One tab's collector: polls in, saved batches and its stop out."""

    def __init__(self, size: int, wait: float, target: int, deadline: float) -> None:
        self.size, self.wait, self.target, self.deadline = size, round(wait * SECOND), target, round(deadline * SECOND)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.seen = handle.getMapState("seen", "id string", "poll bigint")
        self.open = handle.getMapState("open", "id string", "post string")
        self.clock = handle.getValueState("clock", CLOCK)

    def close(self) -> None:
        pass

    def _save(self, tab: str, at: int) -> tuple:
        """Close the open batch at a time of the polls' clock."""
        posts = {key[0]: value[0] for key, value in self.open.iterator()}
        self.open.clear()
        event = (tab, self.batch_no, sorted(posts), [posts[i] for i in sorted(posts)], at, self.collected, None)
        self.batch_no, self.last_close = self.batch_no + 1, at
        return event

    def _due(self) -> int:
        return min(self.last_close + self.wait, self.start + self.deadline)

    def _load(self) -> None:
        self.start, self.last_close, self.last_poll, self.batch_no, self.collected, self.stopped_by = self.clock.get()

    def _store(self) -> None:
        self.clock.update((self.start, self.last_close, self.last_poll, self.batch_no, self.collected, self.stopped_by))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        polls = pd.concat(list(rows)).sort_values(["poll", *POST_FIELDS])
        if self.clock.exists():
            self._load()
        else:
            first = int(polls["poll"].iloc[0])
            self.start, self.last_close, self.last_poll, self.batch_no, self.collected, self.stopped_by = first, first, first, 0, 0, None
        if self.stopped_by:
            return
        events, (tab,) = [], key
        held = sum(1 for _ in self.open.keys())
        for at, poll in polls.groupby("poll", sort=True):
            at = int(at)
            if held and self._due() < at:
                events.append(self._save(tab, self._due()))
                held = 0
            if at > self.start + self.deadline:
                self.stopped_by = "deadline"
                break
            self.last_poll = at
            for post in poll[poll["postId"].notna()][list(POST_FIELDS)].to_dict("records"):
                if not self.seen.containsKey((post["postId"],)):
                    self.seen.updateValue((post["postId"],), (at,))
                    self.open.updateValue((post["postId"],), (json.dumps({k: v for k, v in post.items() if pd.notna(v)}),))
                    held, self.collected = held + 1, self.collected + 1
            if self.collected >= self.target:
                self.stopped_by = "target"
            if held and (self.stopped_by or held >= self.size or at - self.last_close >= self.wait):
                events.append(self._save(tab, at))
                held = 0
            if self.stopped_by:
                break
        if self.stopped_by:
            self.seen.clear()
            events.append((tab, None, None, None, None, self.collected, self.stopped_by))
        self._store()
        self._set_timer(timerValues, held)
        yield pd.DataFrame(events, columns=[part.split()[0] for part in EVENT.split(", ")])

    def _set_timer(self, timerValues, held: int) -> None:
        """Come back when the open batch is due, as long after now as that is after the last poll."""
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if held:
            self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + max(1, (self._due() - self.last_poll) // 1000))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self._load()
        event = self._save(key[0], self._due())
        self._store()
        yield pd.DataFrame([event], columns=[part.split()[0] for part in EVENT.split(", ")])


def tab_events(polls: DataFrame, size: int, wait: float, target: int, deadline: float) -> DataFrame:
    """Saved batches and stops of all tabs."""
    rows = polls.select("tab_url", F.unix_micros("poll_ts").alias("poll"), *POST_FIELDS)
    collector = TabCollector(size, wait, target, deadline)
    return rows.groupBy("tab_url").transformWithStateInPandas(collector, EVENT, "Append", "ProcessingTime")


def _sink(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        events = batch.persist()
        events.write.mode("overwrite").parquet(os.path.join(out, "events", f"trigger={batch_id}"))
        stops = events.where("stopped_by is not null").select("tab_url")
        if not stops.isEmpty():
            stops.write.mode("overwrite").parquet(os.path.join(out, "stops", f"trigger={batch_id}"))
        saved = events.where("batch_no is not null")
        if not saved.isEmpty():
            write_batch_files(saved.withColumn("closed_at", F.timestamp_micros("closed")), os.path.join(out, "files", f"trigger={batch_id}"))
        events.unpersist()

    return write


def start(polls: DataFrame, out: str, checkpoint: str, size: int = 100, wait: float = 60, target: int = 1000,
          deadline: float = 300, interval: str = "1 second") -> StreamingQuery:
    """Start collecting: batches of ``size`` posts or ``wait`` seconds, tabs of
    ``target`` posts or ``deadline`` seconds."""
    polls.sparkSession.conf.set(STATE_STORE, ROCKS_DB)
    writer = tab_events(polls, size, wait, target, deadline).writeStream.foreachBatch(_sink(out))
    with stream_partitions(polls.sparkSession):
        return writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()


def _stopped_tabs(spark: SparkSession, out: str) -> int:
    spark.createDataFrame([], "tab_url string").write.mode("ignore").parquet(os.path.join(out, "stops", "trigger=-1"))
    return spark.read.parquet(os.path.join(out, "stops")).select("tab_url").distinct().count()


def stop_between_triggers(query: StreamingQuery, patience: float = 60) -> None:
    """Stop the query while it rests, so that no trigger's files stay half written."""
    end = time.monotonic() + patience
    while query.isActive and query.status["isTriggerActive"] and time.monotonic() < end:
        time.sleep(0.01)
    query.stop()


def wait_until_collected(spark: SparkSession, query: StreamingQuery, out: str, tabs: int, idle: float = 120) -> None:
    """End the stream when ``tabs`` tabs have reached their target or deadline,
    or when no poll has come for ``idle`` seconds."""
    seen, last_input = None, time.monotonic()
    while not query.awaitTermination(1):
        progress = query.lastProgress
        if not progress or progress["batchId"] == seen:
            continue
        seen = progress["batchId"]
        if progress["numInputRows"]:
            last_input = time.monotonic()
        if time.monotonic() - last_input > idle or _stopped_tabs(spark, out) >= tabs:
            stop_between_triggers(query)


def finish(spark: SparkSession, out: str, checkpoint: str) -> DataFrame:
    """Save what tabs without a stop still hold, and return all batches.

    Such a tab stopped with its last poll ('end'), and so did its last batch.
    Every tab's total is stored under ``out``/totals.  One row per batch:
    tab_url, batch_no, post_ids, posts, closed_at, stopped_by."""
    state = lambda name: spark.read.format("statestore").option("path", checkpoint).option("stateVarName", name).load()
    tabs = state("clock").select("key.tab_url", "value.*").persist()
    held = state("open").groupBy("key.tab_url").agg(F.sort_array(F.collect_list(F.struct("user_map_key.id", "user_map_value.post"))).alias("held"))
    saved = spark.read.schema(EVENT).parquet(os.path.join(out, "events")).where("batch_no is not null").select("tab_url", "batch_no", "post_ids", "posts", "closed")
    left = held.join(tabs, "tab_url").select("tab_url", "batch_no", F.col("held.id").alias("post_ids"), F.col("held.post").alias("posts"), F.col("last_poll").alias("closed"))
    left = left.join(saved, ["tab_url", "batch_no"], "left_anti").persist()
    write_batch_files(left.withColumn("closed_at", F.timestamp_micros("closed")), os.path.join(out, "files", "end"))
    reasons = tabs.select("tab_url", "last_poll", "collected", F.coalesce("stopped_by", F.lit("end")).alias("stopped_by"))
    reasons.select("tab_url", "collected", "stopped_by").write.mode("overwrite").parquet(os.path.join(out, "totals"))
    closed = F.when(F.col("stopped_by") == "end", F.least("closed", "last_poll")).otherwise(F.col("closed"))
    batches = saved.unionByName(left).join(reasons, "tab_url").select(
        "tab_url", "batch_no", "post_ids", "posts", F.timestamp_micros(closed).alias("closed_at"), "stopped_by"
    )
    return write_table(batches, os.path.join(out, "batches"))


def collect(polls: DataFrame, out: str, checkpoint: str, tabs: int, idle: float = 120, **limits) -> DataFrame:
    """Collect from ``tabs`` open tabs until each has stopped, and return their
    batches; ``limits`` are those of ``start``.

    After a failure, call it again with the same folders to go on."""
    spark = polls.sparkSession
    wait_until_collected(spark, start(polls, out, checkpoint, **limits), out, tabs, idle)
    return finish(spark, out, checkpoint)
