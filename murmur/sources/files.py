"""Table sinks and stage files: Parquet tables, headed CSV stages, JSON batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that round-trip text exactly: quotes doubled, white space kept,
# records may span lines.  Time stamps carry their offset.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the table read back.

    Reading the written files cuts the lineage: later stages start from
    stored data instead of recomputing the plan."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a headed CSV stage file: no index column, text quoted where needed."""
    writer = df.write.mode("errorifexists").options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV stage with a declared schema (no inference)."""
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


# Header of the collector's post export, in file order.
EXPORT_COLUMNS = ("Post ID", "Title", "Content", "Votes", "Comments")
EXPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])


def export_posts_csv(df: DataFrame, path: str) -> None:
    """Export posts as 'Post ID,Title,Content,Votes,Comments', every value
    quoted (quotes inside doubled); flair is left out."""
    out = df.select(
        F.col("id").alias("Post ID"),
        F.col("title").alias("Title"),
        F.col("selftext").alias("Content"),
        F.col("score").cast("string").alias("Votes"),
        F.col("num_comments").cast("string").alias("Comments"),
    )
    out.write.mode("errorifexists").options(header="true", quoteAll="true", escape='"').csv(path)


def read_posts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a post export back as text columns.  The format has no null, so
    an empty value reads as ''."""
    back = (
        spark.read.options(header="true", quote='"', escape='"', multiLine="true", mode="FAILFAST")
        .schema(EXPORT_SCHEMA)
        .csv(path)
    )
    return back.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in EXPORT_COLUMNS])


def write_json_batches(
    batches: DataFrame, path: str, name_col: str = "batch_name", posts_col: str = "posts", mode: str = "errorifexists"
) -> None:
    """Write one JSON array file per batch, in a folder named after the batch.

    ``batches`` has one row per batch whose ``posts_col`` is an array of
    structs already in the wanted order (a batch is bounded in size)."""
    (
        batches.select(F.col(name_col), F.to_json(F.col(posts_col)).alias("value"))
        .repartition(F.col(name_col))
        .write.mode(mode)
        .partitionBy(name_col)
        .text(path)
    )
