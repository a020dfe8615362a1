"""Declared schemas of the tables the jobs exchange."""

from __future__ import annotations

from pyspark.sql import types as T

CLEAN_POST = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("flair", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("created_utc", T.TimestampType()),
        T.StructField("score", T.LongType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("upvote_ratio", T.DoubleType()),
        T.StructField("has_media", T.IntegerType()),
        T.StructField("full_text", T.StringType()),
        T.StructField("label", T.IntegerType()),
    ]
)

CLEAN_POST_COLUMNS = [f.name for f in CLEAN_POST.fields]

# Raw post fields a collector keeps; everything else (author, ...) is dropped.
ESSENTIAL_FIELDS = [
    "id",
    "title",
    "selftext",
    "subreddit",
    "created_utc",
    "num_comments",
    "score",
    "upvote_ratio",
    "author_flair_text",
    "link_flair_text",
    "url",
    "url_overridden_by_dest",
    "preview",
    "media",
    "secure_media",
]

FEATURES = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("label", T.IntegerType()),
    ]
)
