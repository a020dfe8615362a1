"""Watch distress while collector files arrive.

Each trigger scores the posts of its files and stores one small row per post
under ``scored/batch=N``; a replayed trigger overwrites its own folder, so a
restart from the checkpoint neither loses nor repeats a post.  A post may be
fetched again at any later time.  ``distress_by_day`` therefore counts its first
record in file order over all that is stored, however many files a trigger took.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import text as tx
from murmur.plans.scoring import TextClassifier, score_raw_posts
from murmur.session import stream_partitions
from murmur.sources import feeds
from murmur.streaming.ingest import report_files


def _batch_scorer(classifier: TextClassifier, out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = feeds.parse_files(batch).persist()
        report_files(parsed, out, batch_id)
        raw = feeds.raw_posts(feeds.explode_posts(parsed, keep=("fetched_at",)), keep=("fetched_at",))
        scored = score_raw_posts(raw, classifier, keep=("subreddit", "created_utc", "fetched_at"))
        scored.select(
            F.regexp_replace("id", "^t3_", "").alias("post"),
            F.coalesce("subreddit", F.lit("")).alias("subreddit"),
            F.to_date(tx.utc_text(tx.parse_created("created_utc"), "yyyy-MM-dd")).alias("day"),
            "predicted_label",
            "engagement_score",
            F.struct("fetched_at", "source_file", "pos").alias("place"),
        ).write.mode("overwrite").parquet(os.path.join(out, "scored", f"batch={batch_id}"))
        parsed.unpersist()

    return write


def start_monitor(
    files: DataFrame, classifier: TextClassifier, out: str, checkpoint: str, available_now: bool = True, interval: str = "10 seconds"
):
    """Score a stream of (file_name, fetched_at, body) into ``out``: until the
    input is used up, or every ``interval`` when not ``available_now``."""
    writer = files.writeStream.foreachBatch(_batch_scorer(classifier, out)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    with stream_partitions(files.sparkSession):
        return writer.start()


def distress_by_day(spark: SparkSession, out: str) -> DataFrame:
    """Per community and day of writing: posts, how many the classifier flags,
    their share and the mean engagement.  Posts without an id all count."""
    stored = spark.read.parquet(os.path.join(out, "scored")).drop("batch")
    facts = ("subreddit", "day", "predicted_label", "engagement_score")
    first = stored.where("post is not null").groupBy("post").agg(F.min_by(F.struct(*facts), "place").alias("first"))
    counted = first.select("first.*").unionByName(stored.where("post is null").select(*facts))
    return (
        counted.groupBy("subreddit", "day")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if(F.col("predicted_label") == 1).alias("distressed"),
            F.avg("engagement_score").alias("mean_engagement"),
        )
        .select("subreddit", "day", "posts", "distressed", (F.col("distressed") / F.col("posts")).alias("share"), "mean_engagement")
    )
