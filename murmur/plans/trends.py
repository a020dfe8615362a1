"""Where distress is rising, by community and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.plans.labels import labelled_posts
from murmur.session import run_dir

#: Days of the recent span, and of the one before that it is compared with.
RECENT_DAYS, EARLIER_DAYS = 7, 28


def distress_shares(posts: DataFrame, label: str = "auto_label") -> DataFrame:
    """For every community and day with posts: posts and distressed posts of
    the seven days that end with it, and of the four weeks before these.

    Posts are counted per community and day first, so the spans run over one
    row a day however many posts a community has."""
    day = F.to_date("created_utc")
    community = F.coalesce("subreddit", F.lit("")).alias("subreddit")
    daily = posts.where("created_utc is not null").groupBy(community, day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(label).alias("hits")
    )
    by_day = Window.partitionBy("subreddit").orderBy(F.unix_date("day"))
    recent = by_day.rangeBetween(1 - RECENT_DAYS, 0)
    earlier = by_day.rangeBetween(1 - RECENT_DAYS - EARLIER_DAYS, -RECENT_DAYS)
    total = lambda column, span: F.coalesce(F.sum(column).over(span), F.lit(0)).cast("bigint")
    counted = daily.select(
        "subreddit", "day", total("n", recent).alias("posts"), total("hits", recent).alias("distressed"),
        total("n", earlier).alias("posts_before"), total("hits", earlier).alias("distressed_before"),
    )
    return counted.select(
        "subreddit", "day", "posts", "distressed", (F.col("distressed") / F.col("posts")).alias("share"),
        "posts_before", "distressed_before", F.try_divide("distressed_before", "posts_before").alias("share_before"),
    )


def distress_trends(spark: SparkSession, root: str) -> DataFrame:
    """The share of automatically labelled distress in each community's last
    seven days, against the four weeks before."""
    return distress_shares(labelled_posts(spark, root, run_dir(spark, "distress_trends")))
