"""The data-parallel MLP learns a separable problem, holds out accuracy,
round-trips its weights and scores batches and streams alike."""

from __future__ import annotations

import os
import tempfile
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from murmur.ml import mlp


def _rows(n, seed):
    # Made-up data for the test: two Gaussian clouds, the label is the side.
    rng = np.random.default_rng(seed)
    y = rng.random(n) < 0.3
    x = rng.normal(size=(n, 6)) + np.where(y[:, None], 1.5, -1.5)
    return [(f"r{seed}_{i}", [float(v) for v in x[i]], int(y[i])) for i in range(n)]


@pytest.fixture(scope="module")
def data(spark):
    schema = "id string, features array<double>, label int"
    return spark.createDataFrame(_rows(600, 1), schema), spark.createDataFrame(_rows(200, 2), schema)


@pytest.mark.parametrize("rows_per_shard", [10_000, 150])
def test_learns_separable_data(data, rows_per_shard):
    train, val = data
    history, best = mlp.train(train, val, epochs=8, lr=1e-3, rows_per_shard=rows_per_shard)
    assert [h["epoch"] for h in history] == list(range(1, 9))
    assert all(h["train_loss"] > 0 and h["val_loss"] > 0 for h in history)
    assert best is not None
    assert max(h["val_f1"] for h in history) > 0.9
    flags = [h["is_best"] for h in history]
    assert sum(flags) == 1
    top = max(h["val_f1"] for h in history)
    assert history[flags.index(True)]["val_f1"] == top
    assert all(h["val_f1"] < top for h in history[: flags.index(True)])


def test_weights_roundtrip_and_scoring(spark, data):
    train, val = data
    _, best = mlp.train(train, val, epochs=2, lr=1e-3)
    path = os.path.join(tempfile.mkdtemp(prefix="mlp-test-"), "model")
    mlp.save_model(spark, best, path)
    back = mlp.load_model(spark, path)
    assert set(back) == set(best)
    for k in best:
        np.testing.assert_array_equal(back[k], best[k])
    scored = mlp.probability_columns(mlp.score(val, back, keep=("id", "features")))
    for r in scored.collect():
        z = mlp.logits(best, np.asarray([r.features]))[0]
        assert r.logit == pytest.approx(z)
        assert r.probability == pytest.approx(1 / (1 + np.exp(-z)))
        assert r.predicted_label == int(r.probability >= 0.5)
    with pytest.raises(ValueError):
        mlp.check_width(back, 7)


def test_stream_scoring_equals_batch(spark, data):
    from murmur.plans import model

    train, val = data
    _, best = mlp.train(train, val, epochs=1, lr=1e-3)
    base = tempfile.mkdtemp(prefix="mlp-stream-")
    path = os.path.join(base, "model")
    mlp.save_model(spark, best, path)
    src = os.path.join(base, "src")
    val.repartition(4).write.parquet(src)
    stream = spark.readStream.schema(val.schema).option("maxFilesPerTrigger", 1).parquet(src)
    q = model.start_stream_scoring(spark, stream, path, os.path.join(base, "out"), os.path.join(base, "ck"))
    q.awaitTermination()
    got = {r.id: (r.probability, r.predicted_label) for r in spark.read.parquet(os.path.join(base, "out")).collect()}
    want = {
        r.id: (r.probability, r.predicted_label)
        for r in model.score_features(spark, val, path).collect()
    }
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == pytest.approx(want[k][0], abs=1e-6) and got[k][1] == want[k][1]


def test_missing_model_is_an_error(spark):
    with pytest.raises(Exception):
        mlp.load_model(spark, os.path.join(tempfile.mkdtemp(prefix="mlp-none-"), "absent"))


def test_a_shard_takes_little_more_memory_than_its_matrix():
    rows, width = 20_000, 130
    values = np.random.default_rng(3).normal(size=rows * width)
    features = pa.ListArray.from_arrays(pa.array(np.arange(0, rows * width + 1, width), pa.int32()), pa.array(values))
    shard = pa.table({"id": [f"r{i}" for i in range(rows)], "features": features, "label": np.arange(rows) % 2})
    size = mlp.parameter_count(width)
    state = SimpleNamespace(value=(mlp.init_parameters(width, 1), np.zeros(size), np.zeros(size), 0))
    tracemalloc.start()
    try:
        mlp._shard_trainer(state, width, 1e-4, 2_000, 1, 1)((pa.scalar(0),), shard)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 3 * values.nbytes


def test_a_shard_is_trained_without_a_copy_of_its_vectors():
    rows, width = 20_000, 130
    values = np.random.default_rng(3).normal(size=(4, rows // 4 * width))
    ends = pa.array(np.arange(0, rows // 4 * width + 1, width), pa.int32())
    features = pa.chunked_array([pa.ListArray.from_arrays(ends, pa.array(part)) for part in values])
    shard = pa.table({"id": [f"r{i}" for i in range(rows)], "features": features, "label": np.arange(rows) % 2})
    taken = mlp._vectors(shard["features"], width)(np.array([0, 19_999, 5_000, 4_999]))
    np.testing.assert_array_equal(taken, values.reshape(rows, width)[[0, 19_999, 5_000, 4_999]])
    size = mlp.parameter_count(width)
    state = SimpleNamespace(value=(mlp.init_parameters(width, 1), np.zeros(size), np.zeros(size), 0))
    tracemalloc.start()
    try:
        mlp._shard_trainer(state, width, 1e-4, 100, 1, 1)((pa.scalar(0),), shard)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < values.nbytes
