"""Row-wise post transformations: the clean post table and its text column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions import text as tx
from murmur.operators.arrays import explode_rows
from murmur.operators.dedup import dedup_first
from murmur.schemas import CLEAN_POST_COLUMNS


def _maybe(df: DataFrame, name: str, dtype: str = "string") -> Column:
    """A column if the table has it, else a typed null."""
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def normalize_posts(
    df: DataFrame, emoji_pairs: Sequence[tuple[str, str]], extra: Sequence[str] = ()
) -> DataFrame:
    """Build the clean post columns from raw post columns.

    Text is strict-cleaned; flair comes from ``link_flair`` or, failing that,
    ``link_flair_text``; creation times become UTC instants; missing numbers
    and labels get their defaults row by row.  One ``select``: every
    expression is evaluated in the same stage as the scan.
    """
    title = tx.clean_strict(_maybe(df, "title"), emoji_pairs)
    body = tx.clean_strict(_maybe(df, "selftext"), emoji_pairs)
    flair = tx.clean_strict(
        tx.resolve_flair(_maybe(df, "link_flair"), _maybe(df, "link_flair_text")), emoji_pairs
    )
    staged = df.select(
        _maybe(df, "source_file").alias("source_file"),
        _maybe(df, "pos", "int").cast("int").alias("pos"),
        _maybe(df, "id").alias("id"),
        title.alias("title"),
        body.alias("selftext"),
        flair.alias("flair"),
        F.coalesce(_maybe(df, "subreddit"), F.lit("")).alias("subreddit"),
        tx.parse_created(_maybe(df, "created_utc").cast("string")).alias("created_utc"),
        F.coalesce(_maybe(df, "score", "bigint").cast("bigint"), F.lit(0).cast("bigint")).alias("score"),
        F.coalesce(_maybe(df, "num_comments", "bigint").cast("bigint"), F.lit(0).cast("bigint")).alias(
            "num_comments"
        ),
        F.coalesce(_maybe(df, "upvote_ratio", "double").cast("double"), F.lit(0.0)).alias("upvote_ratio"),
        tx.has_media(_maybe(df, "media"), _maybe(df, "preview")).alias("has_media"),
        F.coalesce(_maybe(df, "label", "int").cast("int"), F.lit(0)).alias("label"),
        *[F.col(c) for c in extra],
    )
    return staged.withColumn(
        "full_text", tx.compose_text("title", "flair", "selftext")
    ).select(*CLEAN_POST_COLUMNS, *extra)


def clean_posts(raw: DataFrame, emoji_pairs: Sequence[tuple[str, str]], extra: Sequence[str] = ()) -> DataFrame:
    """Deduplicate raw posts first (cleaning never changes id), then clean."""
    return normalize_posts(dedup_first(raw), emoji_pairs, extra)


def ensure_full_text(df: DataFrame) -> DataFrame:
    """Guarantee a ``full_text`` column.

    If the table has one, nulls become ''.  Otherwise it is title and body
    (nulls as '') joined by one space, with Unicode white space trimmed from
    both ends and nothing else changed."""
    if "full_text" in df.columns:
        return df.withColumn("full_text", F.coalesce(F.col("full_text"), F.lit("")))
    joined = F.concat(
        F.coalesce(_maybe(df, "title"), F.lit("")), F.lit(" "), F.coalesce(_maybe(df, "selftext"), F.lit(""))
    )
    trimmed = F.regexp_replace(joined, rf"^[{tx.WS}]+|[{tx.WS}]+$", "")
    return df.withColumn("full_text", trimmed)


def drop_empty_text(df: DataFrame, column: str = "full_text") -> DataFrame:
    """Keep rows whose text has at least one character; null goes.

    A plain filter would be pushed below the projection that cleans the text
    and clean it once more for the test, so the text goes through an array of
    one element, or null, instead."""
    kept = F.when(F.length(F.col(column)) > 0, F.array(F.col(column)))
    others = [c for c in df.columns if c != column]
    return explode_rows(df, kept, column, others).select(df.columns)


def post_text_features(df: DataFrame) -> DataFrame:
    """Add the two numeric model features: text length and engagement."""
    return df.withColumn("text_length", tx.text_length("full_text")).withColumn(
        "engagement_score", tx.engagement_score("score", "num_comments")
    )


PAGE_SENTINELS = ("Not found", "No flair")


def _unsentinel(c: Column) -> Column:
    return F.when(~c.isin(*PAGE_SENTINELS), c)


def page_posts_as_raw(pages: DataFrame) -> DataFrame:
    """Map tab-polled page posts onto raw post columns.

    ``postId, content, comments, flair`` become ``id, selftext,
    num_comments, link_flair_text``; sentinels become null; vote and comment
    text that is a whole number becomes that number."""
    return pages.select(
        F.col("postId").alias("id"),
        _unsentinel(F.col("title")).alias("title"),
        _unsentinel(F.col("content")).alias("selftext"),
        _unsentinel(F.col("flair")).alias("link_flair_text"),
        tx.whole_number(F.col("score")).alias("score"),
        tx.whole_number(F.col("comments")).alias("num_comments"),
    )


def union_posts(*dfs: DataFrame) -> DataFrame:
    """Append tables by column name, keeping duplicates; absent columns are null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
