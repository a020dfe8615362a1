"""Classifier jobs: train the distress MLP on the feature table, keep the
best epoch's weights, and score posts with them in batch or as a stream."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.ml import mlp
from murmur.operators.metrics import per_class_scores
from murmur.plans.datasets import split_rows
from murmur.plans.features import holdout_features, stored_features
from murmur.plans.labels import labelled_posts
from murmur.plans.scoring import load_encoder, load_text_classifier, score_files, text_vectors
from murmur.session import read_table, run_dir
from murmur.sources.files import write_table

log = logging.getLogger("murmur")

HISTORY_SCHEMA = "epoch int, train_loss double, val_loss double, val_acc double, val_f1 double, is_best boolean"


def train_and_save(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, str | None, DataFrame]:
    """Build the feature table, hold out 20% for validation, train, and save
    the best epoch's weights under ``out/model``.

    Returns the stored per-epoch metrics, the model path and the stored
    feature table.  When no epoch reaches an F1 above 0 nothing is saved,
    the path is None and the failure is logged as an error."""
    table = stored_features(spark, root, out)
    dealt = write_table(holdout_features(table), f"{out}/holdout")
    metrics, path = fit_and_save(dealt.filter(~F.col("holdout")), dealt.filter(F.col("holdout")), out)
    return metrics, path, table


def fit_and_save(train: DataFrame, validation: DataFrame, out: str, path: str | None = None) -> tuple[DataFrame, str | None]:
    """Train on one table, choose the best epoch on the other and save its
    weights under ``path`` (by default in ``out``); returns the stored
    per-epoch metrics and the model path, if any."""
    spark = train.sparkSession
    history, best = mlp.train(train, validation)
    rows = [tuple(r[c] for c in mlp_columns()) for r in history]
    metrics = write_table(spark.createDataFrame(rows, HISTORY_SCHEMA), f"{out}/epochs")
    if best is None:
        log.error("no epoch reached a validation F1 above 0; no model saved")
        return metrics, None
    path = path or os.path.join(out, "model")
    mlp.save_model(spark, best, path)
    return metrics, path


def require_model(path: str | None) -> str:
    if path is None:
        raise mlp.NoUsefulEpoch("training saved no model: no epoch reached a validation F1 above 0")
    return path


def mlp_columns() -> list[str]:
    return [f.split()[0] for f in HISTORY_SCHEMA.split(", ")]


def train_distress_mlp(spark: SparkSession, root: str) -> DataFrame:
    metrics, _, _ = train_and_save(spark, root, run_dir(spark, "train_distress_mlp"))
    return metrics


def train_text_classifier(spark: SparkSession, root: str, out: str, path: str) -> DataFrame:
    """Train a classifier on the text of all clean posts, without human labels,
    and save it under ``path``; returns the encoded posts with their split.

    Posts are labelled automatically.  Those of the test split take no part
    in training.  Training that leads to no useful epoch is an error."""
    posts = labelled_posts(spark, root, out).where("id is not null and length(full_text) > 0")
    vectors = text_vectors(posts, load_encoder(spark, root)).select("id", "features", F.col("auto_label").alias("label"))
    dealt = write_table(split_rows(write_table(vectors, f"{out}/features")), f"{out}/splits", partition_by=["split"])
    _, saved = fit_and_save(dealt.where("split = 'train'"), dealt.where("split = 'validation'"), out, path)
    require_model(saved)
    return dealt


def train_auto_label_classifier(spark: SparkSession, root: str) -> DataFrame:
    """From clean posts to a saved classifier without human labels, tested on
    posts that no training step has seen."""
    out = run_dir(spark, "train_auto_label_classifier")
    dealt = train_text_classifier(spark, root, out, f"{out}/model")
    params = mlp.load_model(spark, f"{out}/model")
    tested = mlp.probability_columns(mlp.score(dealt.where("split = 'test'"), params, keep=("id", "label")))
    return per_class_scores(tested, "label", "predicted_label")


def score_files_with_trained_model(spark: SparkSession, root: str) -> DataFrame:
    """The whole course: train a classifier on the collected posts, save it,
    and score the posts of collector files with what was saved."""
    out = run_dir(spark, "score_files_with_trained_model")
    train_text_classifier(spark, root, f"{out}/training", f"{out}/model")
    return score_files(read_table(spark, root, "feed_files"), load_text_classifier(spark, root, f"{out}/model"), f"{out}/scoring")


def score_features(spark: SparkSession, features: DataFrame, model_path: str) -> DataFrame:
    """Score feature rows with a saved model: probability and predicted label,
    plus the two numeric features that end each vector.  A missing model or a
    different vector width is an error."""
    params = mlp.load_model(spark, model_path)
    return _scored(mlp.score(features, params, keep=("id", "features")), params)


def _scored(scored: DataFrame, params) -> DataFrame:
    return mlp.probability_columns(scored).select(
        "id",
        F.element_at("features", -2).cast("bigint").alias("text_length"),
        F.element_at("features", -1).cast("bigint").alias("engagement_score"),
        "probability",
        "predicted_label",
    )


def score_posts(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Score every post of the feature table with the model saved under
    ``model_path`` and store the predictions; without a path, one is trained first."""
    out = run_dir(spark, "score_posts")
    if model_path is None:
        _, path, table = train_and_save(spark, root, out)
        model_path = require_model(path)
    else:
        table = stored_features(spark, root, out)
    mlp.check_width(mlp.load_model(spark, model_path), mlp.feature_width(table))
    return write_table(score_features(spark, table, model_path), f"{out}/predictions")


def start_stream_scoring(spark: SparkSession, stream: DataFrame, model_path: str, out: str, checkpoint: str):
    """Score a stream of feature rows with a saved model, appending
    predictions to the Parquet table ``out``; the checkpoint records progress.
    A vector of another width than the model's stops the stream with an error."""
    params = mlp.load_model(spark, model_path)
    width = params["w1"].shape[0]
    wrong = F.raise_error(F.concat(F.lit(f"the model takes {width} values, not "), F.coalesce(F.size("features"), F.lit(0)).cast("string")))
    checked = stream.withColumn("features", F.when(F.size("features") == width, F.col("features")).otherwise(wrong))
    scored = mlp.probability_columns(mlp.score(checked, params, keep=("id",))).select(
        "id", "probability", "predicted_label"
    )
    return (
        scored.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .outputMode("append")
        .start(out)
    )
