"""From a folder of collector files to splits, and scoring with a saved model; all posts are made up for the test."""

from __future__ import annotations

import json

import pytest

from murmur.ml import mlp
from murmur.plans import model, scoring
from murmur.session import read_table, run_dir

SAD = "everything hurts and i am hopeless, lonely and sad"


def test_saved_models_score_features_and_files(spark, sf0001):
    out = run_dir(spark, "saved-model-test")
    mlp.save_model(spark, mlp.unpack(mlp.init_parameters(130, 1), 130), f"{out}/model")
    scored = model.score_posts(spark, sf0001, f"{out}/model").collect()
    assert scored and all(0 <= r.probability <= 1 and r.predicted_label == int(r.probability >= 0.5) for r in scored)
    files = read_table(spark, sf0001, "feed_files")
    classifier = scoring.load_text_classifier(spark, sf0001, f"{out}/model")
    rows = scoring.score_files(files, classifier, f"{out}/all").collect()
    some = files.limit(1)
    alone = scoring.score_files(some, classifier, f"{out}/some").collect()
    every = {(r.source_file, r.pos): r.probability for r in rows}
    assert all(every[r.source_file, r.pos] == pytest.approx(r.probability, abs=1e-9) for r in alone)
    mlp.save_model(spark, mlp.unpack(mlp.init_parameters(7, 1), 7), f"{out}/narrow")
    for path, error in ((f"{out}/narrow", ValueError), (f"{out}/none", FileNotFoundError)):
        with pytest.raises(error):
            scoring.load_text_classifier(spark, sf0001, path)
        with pytest.raises(error):
            model.score_posts(spark, sf0001, path)
