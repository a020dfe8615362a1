"""Streaming jobs over polled page posts.

A collector polls each open community tab every few seconds; every poll
returns the posts visible in the tab.  These jobs consume the poll rows as a
Structured Streaming source and keep per-key state in Spark's state store,
so a restart from the checkpoint resumes exactly where it stopped:

* ``first_sightings``: each post once, at its first sighting (state per
  post id: when it was first seen; never evicted), as a plain aggregation.
* ``tab_batches``: each tab's newly seen posts cut into batches that close at
  ``size`` posts or ``max_wait`` after the previous close.
* ``tab_collection``: each tab's running count of distinct posts until a
  target count or a deadline.

The logic per tab is sequential in poll time, so it runs in
``applyInPandasWithState``: Spark shuffles rows by key and hands each key's
rows of a micro-batch to one call, with that key's state.  Per-tab state is
the tab's open batch and its seen ids, bounded by what one tab shows.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from murmur.functions import text as tx
from murmur.session import stream_partitions
from murmur.sources.files import EXPORT_COLUMNS


# --- first sighting of each post -------------------------------------------------

def first_sightings(polls: DataFrame) -> DataFrame:
    """Each non-null post id of a trigger with first_seen, its earliest poll
    time, and new: whether no trigger before brought it.

    For output mode "update".  A trigger's rows all carry its start time, which
    its checkpoint keeps for a repeated run, so an id is new while it has met
    one start time only.  Rows must arrive in poll order across triggers (as a
    collector appends them)."""
    rows = polls.where("postId is not null").select("postId", "poll_ts", F.current_timestamp().alias("_came"))
    seen = rows.groupBy("postId").agg(F.min("poll_ts").alias("first_seen"), F.min("_came").alias("_from"), F.max("_came").alias("_to"))
    return seen.select("postId", "first_seen", (F.col("_from") == F.col("_to")).alias("new"))


def sightings_within(polls: DataFrame, within: str = "1 hour") -> DataFrame:
    """Each non-null post id once per ``within``, with the time of that poll.

    For streams without an end: Spark forgets an id once all polls up to
    ``within`` after it have come in, so state does not grow with the posts
    ever seen.  An id that shows up again later counts as new; polls that
    come in later than that are left out."""
    rows = polls.where("postId is not null").select("postId", F.col("poll_ts").alias("first_seen"))
    return rows.withWatermark("first_seen", within).dropDuplicatesWithinWatermark(["postId"])


# --- batches per tab --------------------------------------------------------------

POST_FIELDS = ("postId", "title", "content", "score", "comments", "flair")
POST = ", ".join(f"{c} string" for c in POST_FIELDS)

# ``posts`` holds the posts of ``post_ids`` in the same order, as JSON text.
BATCH = "tab_url string, batch_no int, post_ids array<string>, posts array<string>, closed_at timestamp, closed boolean"
BATCH_STATE = (
    "seen array<string>, open array<string>, posts array<string>, last_close timestamp, last_poll timestamp, batch_no int"
)


def _tab_batcher(size: int, max_wait: dt.timedelta):
    wait = pd.Timedelta(max_wait)

    def run(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(pdfs), ignore_index=True)
        if state.exists:
            seen_l, ids, posts, last_close, last_poll, batch_no = state.get
            seen, opened = set(seen_l), dict(zip(ids, posts))
        else:
            seen, opened, last_close, last_poll, batch_no = set(), {}, None, None, 0
        out = []

        def emit(closed_at, closed: bool) -> None:
            ids = sorted(opened)
            out.append((key[0], batch_no, ids, [opened[i] for i in ids], closed_at, closed))

        for poll_ts, poll in rows.sort_values(["poll_ts", *POST_FIELDS]).groupby("poll_ts", sort=True):
            if last_close is None:
                last_close = poll_ts
            for post in poll[poll["postId"].notna()][list(POST_FIELDS)].to_dict("records"):
                if post["postId"] not in seen:
                    seen.add(post["postId"])
                    opened[post["postId"]] = json.dumps({k: v for k, v in post.items() if pd.notna(v)})
            last_poll = poll_ts
            if opened and (len(opened) >= size or poll_ts - pd.Timestamp(last_close) >= wait):
                emit(poll_ts, True)
                batch_no, opened, last_close = batch_no + 1, {}, poll_ts
        if opened:
            # The open batch as it stands; it closes at the tab's last poll if the stream ends.
            emit(last_poll, False)
        state.update((sorted(seen), list(opened), list(opened.values()), last_close, last_poll, batch_no))
        if out:
            yield pd.DataFrame(out, columns=["tab_url", "batch_no", "post_ids", "posts", "closed_at", "closed"])

    return run


def tab_batches(polls: DataFrame, size: int = 100, max_wait: dt.timedelta = dt.timedelta(minutes=1)) -> DataFrame:
    """Closed batches per tab, plus the open batch of each tab touched in the
    micro-batch (``closed`` false) so that the end of the stream can flush it.

    A post is kept as its tab first showed it; of rows that tie within a poll
    the smallest counts, by title, content, score, comments and flair."""
    return (
        polls.select("tab_url", "poll_ts", *POST_FIELDS)
        .groupBy("tab_url")
        .applyInPandasWithState(
            _tab_batcher(size, max_wait), BATCH, BATCH_STATE, "append", GroupStateTimeout.NoTimeout
        )
    )


def final_batches(emitted: DataFrame) -> DataFrame:
    """Closed batches, plus each tab's last open batch flushed at the end."""
    closed = emitted.filter("closed").drop("closed")
    opened = emitted.filter(~F.col("closed")).groupBy("tab_url", "batch_no").agg(
        F.max_by(F.struct("post_ids", "posts", "closed_at"), F.struct("closed_at", F.size("post_ids"))).alias("b")
    )
    last_open = opened.groupBy("tab_url").agg(F.max_by(F.struct("batch_no", "b"), "batch_no").alias("o"))
    flushed = last_open.select("tab_url", "o.batch_no", "o.b.post_ids", "o.b.posts", "o.b.closed_at").join(
        closed.select("tab_url", "batch_no"), ["tab_url", "batch_no"], "left_anti"
    )
    return closed.unionByName(flushed)


# --- collection budget per tab ----------------------------------------------------

COLLECT = "tab_url string, collected bigint, stopped_by string, reported_at timestamp"
COLLECT_STATE = "start timestamp, seen array<string>, stopped_by string"


def _tab_collector(target: int, deadline: dt.timedelta):
    limit = pd.Timedelta(deadline)

    def run(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(pdfs), ignore_index=True).sort_values("poll_ts")
        if state.exists:
            start, seen_l, stopped = state.get
            seen = set(seen_l)
        else:
            start, seen, stopped = None, set(), None
        last = None
        if stopped is None:
            for poll_ts, poll in rows.groupby("poll_ts", sort=True):
                start = poll_ts if start is None else start
                last = poll_ts
                if poll_ts - pd.Timestamp(start) > limit:
                    stopped = "deadline"
                    break
                seen.update(poll["postId"].dropna())
                if len(seen) >= target:
                    stopped = "target"
                    break
        # A stopped tab ignores later polls, so its seen ids can go.
        state.update((start, [] if stopped else sorted(seen), stopped))
        if last is not None:
            yield pd.DataFrame(
                [(key[0], min(len(seen), target), stopped or "running", last)],
                columns=["tab_url", "collected", "stopped_by", "reported_at"],
            )

    return run


def tab_collection(polls: DataFrame, target: int = 1000, deadline: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Running total of distinct posts per tab, with the reason it stopped
    once the target or the deadline is reached ('running' until then)."""
    return (
        polls.select("tab_url", "poll_ts", "postId")
        .groupBy("tab_url")
        .applyInPandasWithState(
            _tab_collector(target, deadline), COLLECT, COLLECT_STATE, "append", GroupStateTimeout.NoTimeout
        )
    )


def final_collection(reports: DataFrame) -> DataFrame:
    """The last report of every tab; a tab still running at the end stopped by 'end'."""
    last = reports.groupBy("tab_url").agg(F.max_by(F.struct("collected", "stopped_by"), "reported_at").alias("r"))
    return last.select(
        "tab_url",
        F.col("r.collected").alias("collected"),
        F.when(F.col("r.stopped_by") == "running", "end").otherwise(F.col("r.stopped_by")).alias("stopped_by"),
    )


# --- files of saved batches -------------------------------------------------------

#: Characters that Spark escapes in the folder names of partitions.
ESCAPED = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def _folder(column: str, value: str) -> str:
    return f"{column}=" + ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", value)


def _file_writer(out: str):
    """Writes each row's texts as two files; an unfinished file has a hidden name."""

    def run(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = FileSystem.from_uri(out.removeprefix("file:") if out.startswith("file:/") else out)
        for part in rows:
            for row in part.itertuples():
                for kind, suffix, text in (("json", "txt", row.json), ("csv", "csv", row.csv)):
                    folder = "/".join([base, kind, _folder("file_name", row.file_name), _folder("batch", row.batch)])
                    system.create_dir(folder)
                    with system.open_output_stream(f"{folder}/_part-00000.{suffix}") as file:
                        file.write(text.encode())
                    system.move(f"{folder}/_part-00000.{suffix}", f"{folder}/part-00000.{suffix}")
            yield part[["batch"]]

    return run


# --- running the queries ----------------------------------------------------------


def _start(spark: SparkSession, writer, available_now: bool, out: str | None = None):
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    with stream_partitions(spark):
        return writer.start(out)


def start_first_sightings(polls: DataFrame, out: str, checkpoint: str, available_now: bool = True, within: str | None = None):
    """Append each post's first sighting, ever or ``within`` a time, to the Parquet table ``out``.

    First sightings ever lie in a partition ``trigger`` for each trigger; a repeated trigger replaces its own."""
    if within:
        writer = sightings_within(polls, within).writeStream.format("parquet").option("checkpointLocation", checkpoint)
        return _start(polls.sparkSession, writer.outputMode("append"), available_now, out)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.where("new").drop("new").write.mode("overwrite").parquet(os.path.join(out, f"trigger={batch_id}"))

    writer = first_sightings(polls).writeStream.foreachBatch(write).outputMode("update")
    return _start(polls.sparkSession, writer.option("checkpointLocation", checkpoint), available_now)


def _file_name() -> Column:
    """A batch's community, closing time in UTC and number of posts."""
    closed = tx.utc_text("closed_at", "yyyy-MM-dd_HH-mm-ss")
    return F.concat_ws("_", tx.community_from_url("tab_url"), closed, F.size("posts").cast("string"))


def batch_posts(batches: DataFrame) -> DataFrame:
    """One row per post of each batch, with all its fields and the batch's file name."""
    rows = batches.select("tab_url", "batch_no", _file_name().alias("file_name"), F.explode("posts").alias("_post"))
    return rows.withColumn("_post", F.from_json("_post", POST)).select("tab_url", "batch_no", "_post.*", "file_name")


def write_batch_files(batches: DataFrame, out: str) -> None:
    """Write each batch as one JSON array file and one CSV file with every
    value quoted.

    Each file lies in a folder ``file_name=NAME/batch=KEY``; the key is made of
    tab and batch number, so batches with equal names stay apart.  ``out``
    belongs to one trigger, so a replayed trigger rewrites the same files.

    Tasks write the files themselves, as Spark's writers take longer to open a
    small file than to fill it.  ``out`` has to be a mounted folder or a store
    that Arrow's file systems reach."""
    exported = dict(zip(("postId", "title", "content", "score", "comments"), EXPORT_COLUMNS))
    line = lambda post: F.to_csv(F.struct(*[post[c].alias(name) for c, name in exported.items()]), {"quoteAll": "true", "escape": '"'})
    header = ",".join(f'"{name}"' for name in EXPORT_COLUMNS)
    (
        batches.select(
            _file_name().alias("file_name"),
            F.concat_ws("-", F.md5("tab_url"), F.col("batch_no").cast("string")).alias("batch"),
            F.sort_array(F.transform("posts", lambda post: F.from_json(post, POST))).alias("_posts"),
        )
        .select(
            "file_name",
            "batch",
            F.concat(F.to_json("_posts"), F.lit("\n")).alias("json"),
            F.concat(F.array_join(F.concat(F.array(F.lit(header)), F.transform("_posts", line)), "\n"), F.lit("\n")).alias("csv"),
        )
        .mapInPandas(_file_writer(out), "batch string")
        .write.format("noop")
        .mode("overwrite")
        .save()
    )


def _batch_sink(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        emitted = batch.persist()
        emitted.write.mode("overwrite").parquet(os.path.join(out, "emitted", f"batch={batch_id}"))
        closed = emitted.filter("closed").drop("closed")
        write_batch_files(closed, os.path.join(out, "files", f"batch={batch_id}"))
        emitted.unpersist()

    return write


def start_tab_batches(polls: DataFrame, out: str, checkpoint: str, size: int = 100,
                      max_wait: dt.timedelta = dt.timedelta(minutes=1), available_now: bool = True):
    """Run the per-tab batcher; closed batches are written as files per trigger."""
    writer = tab_batches(polls, size, max_wait).writeStream.foreachBatch(_batch_sink(out))
    return _start(polls.sparkSession, writer.option("checkpointLocation", checkpoint), available_now)


def flush_tab_batches(spark: SparkSession, out: str) -> DataFrame:
    """At the end of the stream: write the still-open batches and return all batches."""
    emitted = spark.read.parquet(os.path.join(out, "emitted")).drop("batch")
    every = final_batches(emitted)
    flushed = every.join(emitted.filter("closed").select("tab_url", "batch_no"), ["tab_url", "batch_no"], "left_anti")
    with stream_partitions(spark):
        write_batch_files(flushed, os.path.join(out, "files", "flush"))
    return every


def start_tab_collection(polls: DataFrame, out: str, checkpoint: str, target: int = 1000,
                         deadline: dt.timedelta = dt.timedelta(minutes=5), available_now: bool = True):
    """Append each tab's running totals to the Parquet table ``out``."""
    writer = tab_collection(polls, target, deadline).writeStream.format("parquet")
    return _start(polls.sparkSession, writer.option("checkpointLocation", checkpoint).outputMode("append"), available_now, out)
