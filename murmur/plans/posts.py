"""Jobs over the raw feed: cleaning, deduplication and per-post text views.

Each job takes the session and the folder holding the input tables and
returns a DataFrame; jobs that store a table write it under the shared
output folder and return what was written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.functions import text as tx
from murmur.functions.lookups import emoji_pairs
from murmur.operators import dedup, posts
from murmur.session import read_table, run_dir
from murmur.sources import files
from murmur.sources.files import write_table

log = logging.getLogger("murmur")


def feed_records(spark: SparkSession, root: str) -> DataFrame:
    """The raw feed with repeated reads of a record collapsed."""
    return dedup.distinct_records(read_table(spark, root, "feed_posts"))


def load_emoji(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    return emoji_pairs(read_table(spark, root, "emoji_names"))


def load_clean_posts(spark: SparkSession, root: str) -> DataFrame:
    """The clean post table, computed lazily from the raw feed."""
    return posts.clean_posts(read_table(spark, root, "feed_posts"), load_emoji(spark, root))


def clean_feed_posts(spark: SparkSession, root: str) -> DataFrame:
    """Clean and deduplicate the raw feed, report the duplicates removed and
    store the clean post table."""
    raw = read_table(spark, root, "feed_posts")
    out = run_dir(spark, "clean_feed_posts")
    report = write_table(dedup.dedup_report(raw), f"{out}/report")
    clean = write_table(posts.clean_posts(raw, load_emoji(spark, root)), f"{out}/posts")
    r = report.first()
    log.info("clean posts: %d records before, %d after, %d duplicates removed", r.rows_before, r.rows_after, r.removed)
    return clean


def dedup_feed_posts(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "feed_posts")
    return dedup.dedup_first(raw).select(
        "source_file", "pos", "id", "title", "selftext", "score", "num_comments", "created_utc", "label"
    )


def dedup_report(spark: SparkSession, root: str) -> DataFrame:
    return dedup.dedup_report(read_table(spark, root, "feed_posts"))


def resolve_post_flair(spark: SparkSession, root: str) -> DataFrame:
    r = feed_records(spark, root)
    return r.select("source_file", "pos", tx.resolve_flair("link_flair", "link_flair_text").alias("raw_flair"))


def flag_media_posts(spark: SparkSession, root: str) -> DataFrame:
    r = feed_records(spark, root)
    return r.select("source_file", "pos", tx.has_media("media", "preview").alias("has_media"))


def compose_full_text(spark: SparkSession, root: str) -> DataFrame:
    pairs = load_emoji(spark, root)
    r = feed_records(spark, root)
    title = tx.clean_strict("title", pairs)
    flair = tx.clean_strict(tx.resolve_flair("link_flair", "link_flair_text"), pairs)
    body = tx.clean_strict("selftext", pairs)
    return r.select("source_file", "pos", tx.compose_text(title, flair, body).alias("full_text"))


def _body_view(spark: SparkSession, root: str, expr, name: str = "body") -> DataFrame:
    r = feed_records(spark, root)
    return r.select("source_file", "pos", expr(F.col("selftext")).alias(name))


def clean_text_strict(spark: SparkSession, root: str) -> DataFrame:
    pairs = load_emoji(spark, root)
    return _body_view(spark, root, lambda c: tx.clean_strict(c, pairs), "clean")


def clean_text_light(spark: SparkSession, root: str) -> DataFrame:
    pairs = load_emoji(spark, root)
    return _body_view(spark, root, lambda c: tx.clean_light(c, pairs), "clean")


def blank_tombstones(spark: SparkSession, root: str) -> DataFrame:
    return _body_view(spark, root, tx.blank_tombstones)


def name_emoji(spark: SparkSession, root: str) -> DataFrame:
    pairs = load_emoji(spark, root)
    return _body_view(spark, root, lambda c: tx.name_emoji(c, pairs))


def strip_urls(spark: SparkSession, root: str) -> DataFrame:
    return _body_view(spark, root, tx.strip_urls)


def strip_emails(spark: SparkSession, root: str) -> DataFrame:
    return _body_view(spark, root, tx.strip_emails)


def strip_phones(spark: SparkSession, root: str) -> DataFrame:
    return _body_view(spark, root, tx.strip_phones)


def strip_symbols(spark: SparkSession, root: str) -> DataFrame:
    return _body_view(spark, root, tx.strip_symbols)


def squeeze_spaces(spark: SparkSession, root: str) -> DataFrame:
    return _body_view(spark, root, tx.squeeze_spaces)


def ensure_full_text(spark: SparkSession, root: str) -> DataFrame:
    r = feed_records(spark, root)
    return posts.ensure_full_text(r).select("source_file", "pos", "full_text")


def drop_empty_text(spark: SparkSession, root: str) -> DataFrame:
    return posts.drop_empty_text(load_clean_posts(spark, root)).select("source_file", "pos", "id", "full_text")


def format_created(spark: SparkSession, root: str) -> DataFrame:
    r = feed_records(spark, root)
    return r.select("source_file", "pos", tx.format_created("created_utc").alias("created_text"))


def post_text_features(spark: SparkSession, root: str) -> DataFrame:
    return posts.post_text_features(load_clean_posts(spark, root)).select(
        "source_file", "pos", "text_length", "engagement_score"
    )


def community_from_url(spark: SparkSession, root: str) -> DataFrame:
    pages = read_table(spark, root, "stored_pages")
    return pages.select("page_id", tx.community_from_url("url").alias("community"))


def page_post_numbers(spark: SparkSession, root: str) -> DataFrame:
    p = read_table(spark, root, "page_posts")
    return p.select(
        "poll_ts",
        "postId",
        tx.whole_number("score").alias("votes"),
        tx.whole_number("comments").alias("comments"),
    )


def union_feed_and_page_posts(spark: SparkSession, root: str) -> DataFrame:
    feed = read_table(spark, root, "feed_posts").select(
        F.lit("feed").alias("origin"),
        "id", "title", "selftext", "link_flair_text", "subreddit", "score", "num_comments",
    )
    page = posts.page_posts_as_raw(read_table(spark, root, "page_posts")).withColumn("origin", F.lit("page"))
    return posts.union_posts(feed, page).select(
        "origin", "id", "title", "selftext", "link_flair_text", "subreddit", "score", "num_comments"
    )


def clean_posts_with_pages(spark: SparkSession, root: str) -> DataFrame:
    """One clean post table from feed and page posts, each post once.

    A post that the feed holds comes from there; any other comes from its
    first sighting on a page.  Page ids lose their leading 't3_' to match."""
    feed = read_table(spark, root, "feed_posts")
    pages = read_table(spark, root, "page_posts").withColumn("postId", F.regexp_replace("postId", "^t3_", "")).where("postId <> ''")
    sighting = ("poll_ts", "tab_url", "title", "content", "score", "comments", "flair")
    unseen = dedup.dedup_first(pages, key="postId", order=sighting).join(
        feed.select(F.col("id").alias("postId")), "postId", "left_anti"
    )
    emoji = load_emoji(spark, root)
    both = posts.clean_posts(feed, emoji).withColumn("origin", F.lit("feed")).unionByName(
        posts.normalize_posts(posts.page_posts_as_raw(unseen), emoji).withColumn("origin", F.lit("page"))
    )
    clean = write_table(both.select("origin", *posts.CLEAN_POST_COLUMNS), f"{run_dir(spark, 'clean_posts_with_pages')}/posts")
    before = dedup.distinct_records(feed.select("source_file", "pos")).count() + pages.count()
    after = clean.count()
    log.info("clean posts with pages: %d rows before, %d after, %d removed", before, after, before - after)
    return clean


def newest_posts(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The newest ``n`` posts of every community, as its listing shows them.

    A rank filter over a window: Spark applies a partial per-community limit
    before the shuffle, so even a community holding most posts sends at most
    ``n`` rows per map task."""
    clean = load_clean_posts(spark, root).filter(F.col("id").isNotNull() & F.col("created_utc").isNotNull())
    w = Window.partitionBy("subreddit").orderBy(F.col("created_utc").desc(), F.col("id").asc())
    return (
        clean.select("subreddit", "id", "created_utc")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("subreddit", "rank", "id", "created_utc")
    )


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    from murmur.operators.metrics import label_distribution as dist

    return dist(load_clean_posts(spark, root), "label").withColumnRenamed("count", "posts")


def minimum_slice_report(spark: SparkSession, root: str) -> DataFrame:
    """After cleaning and deduplication: posts and text held per label."""
    clean = load_clean_posts(spark, root)
    return clean.groupBy("label").agg(
        F.count(F.lit(1)).alias("posts"), F.sum(tx.text_length("full_text")).cast("bigint").alias("text_chars")
    )


def community_distress_rates(spark: SparkSession, root: str) -> DataFrame:
    clean = load_clean_posts(spark, root)
    return clean.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("label") == 1).alias("distressed"),
    ).withColumn("share", F.col("distressed") / F.col("posts"))


def approx_posts_per_community(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct ids per community, for monitoring without a
    distinct shuffle.  The sketch is exact for small communities and within
    about 1% for large ones."""
    raw = read_table(spark, root, "feed_posts")
    sketch = F.hll_sketch_agg("id", F.lit(14))
    return raw.groupBy("subreddit").agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias("approx_posts"))


def extract_page_posts(spark: SparkSession, root: str) -> DataFrame:
    """The six fields of every post on the saved listing pages."""
    from murmur.sources.pages import extract_posts

    return extract_posts(read_table(spark, root, "stored_pages"))


def export_posts_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the posts of the saved listing pages as the collector's CSV
    file (Post ID, Title, Content, Votes, Comments, every value quoted,
    flair left out) and return the file as read back.

    Pages are parsed in parallel and the export is written by every task at
    once; nothing passes through the driver."""
    from murmur.sources.pages import extract_posts

    out = run_dir(spark, "export_posts_csv")
    extracted = extract_posts(read_table(spark, root, "stored_pages")).select(
        F.col("post_id").alias("id"),
        "title",
        F.col("content").alias("selftext"),
        "score",
        F.col("comments").alias("num_comments"),
    )
    files.export_posts_csv(extracted, f"{out}/posts_csv")
    return files.read_posts_csv(spark, f"{out}/posts_csv")
