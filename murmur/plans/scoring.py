"""Score posts from their text: encode it, add the two numeric features and
apply the stored classifier."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.ml import inference, mlp, token_models
from murmur.operators import posts
from murmur.plans.ingest import stage_files
from murmur.session import read_table, run_dir
from murmur.sources import feeds
from murmur.sources.files import write_table


def text_vectors(df: DataFrame, encoder: Callable) -> DataFrame:
    """Add ``features``: the encoded ``full_text``, then text length and engagement."""
    encoded = inference.embed_text(posts.post_text_features(df), "full_text", encoder, "_embedding")
    numbers = F.array(F.col("text_length").cast("double"), F.col("engagement_score").cast("double"))
    return encoded.withColumn("features", F.concat(F.col("_embedding").cast("array<double>"), numbers)).drop("_embedding")


@dataclass
class TextClassifier:
    """A text encoder and the classifier trained on its vectors."""

    encoder: Callable
    params: dict[str, np.ndarray]

    def __post_init__(self) -> None:
        mlp.check_width(self.params, len(self.encoder()(np.array([""]))[0]) + 2)

    def score(self, df: DataFrame, keep: tuple[str, ...]) -> DataFrame:
        """``keep`` columns, probability and predicted label of every row, from
        its ``full_text``, ``score`` and ``num_comments``."""
        scored = mlp.score(text_vectors(df, self.encoder), self.params, keep=keep)
        return mlp.probability_columns(scored).drop("logit")


def load_encoder(spark: SparkSession, root: str) -> Callable:
    return token_models.text_encoder(read_table(spark, root, "encoder_vectors"))


def load_classifier(spark: SparkSession, root: str) -> TextClassifier:
    """The stored encoder and classifier; a missing model or one of another
    width than the encoder's vectors is an error."""
    return TextClassifier(load_encoder(spark, root), mlp.model_from_units(read_table(spark, root, "classifier_units")))


def load_text_classifier(spark: SparkSession, root: str, path: str) -> TextClassifier:
    """The stored encoder with a classifier that a training job saved under ``path``."""
    return TextClassifier(load_encoder(spark, root), mlp.load_model(spark, path))


def embed_text(spark: SparkSession, root: str) -> DataFrame:
    """The stored encoder's vector of every feed post's text."""
    texts = posts.drop_empty_text(posts.ensure_full_text(feeds_once(spark, root)))
    return inference.embed_text(texts, "full_text", load_encoder(spark, root)).select("source_file", "pos", "id", "embedding")


def feeds_once(spark: SparkSession, root: str) -> DataFrame:
    """Each feed record once, with the columns that its text needs."""
    return read_table(spark, root, "feed_posts").select("source_file", "pos", "id", "title", "selftext").distinct()


SCORED = ("source_file", "pos", "id", "text_length", "engagement_score")


def score_raw_posts(raw: DataFrame, classifier: TextClassifier, keep: tuple[str, ...] = ()) -> DataFrame:
    """Predictions for raw posts that have text, repeated ids included."""
    texts = posts.post_text_features(posts.drop_empty_text(posts.ensure_full_text(raw)))
    return classifier.score(texts, keep=(*SCORED, *keep))


def score_files(files: DataFrame, classifier: TextClassifier, out: str) -> DataFrame:
    """From collector files (file_name, body) to predictions, stored under ``out``.

    Unreadable files are skipped and reported; the posts of all others are
    encoded, scored and stored with their probability and label."""
    staged, _ = stage_files(files, out)
    raw = feeds.raw_posts(feeds.explode_posts(staged)).select("source_file", "pos", "id", "title", "selftext", "score", "num_comments")
    return write_table(score_raw_posts(write_table(raw, f"{out}/posts"), classifier), f"{out}/predictions")


def score_new_posts(spark: SparkSession, root: str) -> DataFrame:
    """Score the posts of all collector files with the stored classifier."""
    return score_files(read_table(spark, root, "feed_files"), load_classifier(spark, root), run_dir(spark, "score_new_posts"))


def explain_flagged_posts(spark: SparkSession, root: str) -> DataFrame:
    """For every post of the collector files that the stored classifier flags:
    its words and how far each of them drives the flag.

    The explanations are stored beside the predictions."""
    out = run_dir(spark, "explain_flagged_posts")
    classifier = load_classifier(spark, root)
    predictions = score_files(read_table(spark, root, "feed_files"), classifier, out)
    raw = posts.drop_empty_text(posts.ensure_full_text(spark.read.parquet(f"{out}/posts"))).select("source_file", "pos", "full_text")
    flagged = predictions.where("predicted_label = 1").join(raw, ["source_file", "pos"])
    effects = token_models.word_effects(flagged, read_table(spark, root, "encoder_vectors"), classifier.params, ("source_file", "pos"))
    return write_table(effects, f"{out}/explanations")
