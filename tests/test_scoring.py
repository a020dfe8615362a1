"""Jobs with the stored text models, against plain Python over the same tables."""

from __future__ import annotations

import math
import os
import re

import duckdb
import numpy as np
import pytest

from murmur.ml import mlp


def table(root: str, name: str, columns: str = "*") -> list[tuple]:
    return duckdb.sql(f"SELECT {columns} FROM read_parquet('{os.path.join(root, name)}.parquet')").fetchall()


def plain_classifier(root: str):
    vectors = {t: np.array(v, dtype=float) for t, v in table(root, "encoder_vectors", "token, vector")}
    units = sorted(table(root, "classifier_units", "layer, unit, weights, bias"))

    def probability(text: str, engagement: int) -> float:
        words = ["[CLS]", *re.findall(r"\w+", text.lower())][:512]
        values = [*np.mean([vectors.get(w, vectors["[UNK]"]) for w in words], axis=0), len(text), engagement]
        for layer in (1, 2, 3):
            sums = [float(np.dot(w, values)) + b for at, _, w, b in units if at == layer]
            values = sums if layer == 3 else [max(0.0, x) for x in sums]
        return 1 / (1 + math.exp(-values[0]))

    return probability


# Made-up weights for the test.
WEIGHTS = [("[CLS]", -1.0), ("[UNK]", 0.0), ("sad", 3.0)]


def test_incomplete_classifier_is_an_error(spark, sf0001):
    units = spark.read.parquet(os.path.join(sf0001, "classifier_units.parquet"))
    assert mlp.model_from_units(units)["w1"].shape == (130, 256)
    for part in (units.where("false"), units.where("not (layer = 2 and unit = 5)"), units.where("layer < 3")):
        with pytest.raises(ValueError):
            mlp.model_from_units(part)
