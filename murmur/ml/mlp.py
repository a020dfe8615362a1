"""The feed-forward distress classifier, trained data-parallel on Spark.

Model: width d -> 256 -> 64 -> 1 with ReLU and dropout 0.3 after each
hidden layer, binary cross-entropy on the logit, Adam.

Training is synchronous model averaging.  Each epoch the current weights and
Adam moments are broadcast (their size is the model's, checked against a
bound); the rows are dealt into shards of bounded size by a seeded hash of
id and epoch, so every epoch reshuffles; each shard runs mini-batch Adam over
its rows in one ``applyInArrow`` call; the shards' weights and moments are
averaged by row count on the cluster, in fixed-size chunks, and only the
averaged model (its size independent of the data) reaches the driver.  With
one shard this is exactly sequential mini-batch training.

Scoring is a ``mapInPandas`` over Arrow batches with the weights broadcast,
so it works on batch and streaming DataFrames alike and never shuffles.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators.metrics import binary_metrics

log = logging.getLogger("murmur")

HIDDEN = (256, 64)
DROPOUT = 0.3
ADAM_BETAS = (0.9, 0.999)
ADAM_EPS = 1e-8
# Largest model (parameters) that is broadcast and averaged.
MAX_PARAMETERS = 50_000_000
# Rows one shard trains on per epoch; more rows give more shards.
ROWS_PER_SHARD = 200_000
# Largest feature matrix (bytes) one shard holds in its Python worker.
MAX_SHARD_BYTES = 256 * 1024 * 1024
# Values per chunk when shard models are averaged.
AVERAGE_CHUNK = 4096


class NoUsefulEpoch(RuntimeError):
    """No epoch reached an F1 of class 1 above 0 on the validation rows."""


def layer_shapes(width: int, hidden=HIDDEN) -> list[tuple[str, tuple[int, ...]]]:
    dims = [width, *hidden, 1]
    shapes = []
    for i, (a, b) in enumerate(zip(dims, dims[1:]), start=1):
        shapes += [(f"w{i}", (a, b)), (f"b{i}", (b,))]
    return shapes


def parameter_count(width: int, hidden=HIDDEN) -> int:
    return sum(math.prod(s) for _, s in layer_shapes(width, hidden))


def init_parameters(width: int, seed: int, hidden=HIDDEN) -> np.ndarray:
    """Uniform(-1/sqrt(fan_in), 1/sqrt(fan_in)) weights and biases, flat."""
    rng = np.random.default_rng(seed)
    parts = []
    for name, shape in layer_shapes(width, hidden):
        fan_in = shape[0] if name.startswith("w") else parts[-1].shape[0] // shape[0]
        bound = 1.0 / math.sqrt(fan_in)
        parts.append(rng.uniform(-bound, bound, size=math.prod(shape)))
    return np.concatenate(parts)


def unpack(flat: np.ndarray, width: int, hidden=HIDDEN) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for name, shape in layer_shapes(width, hidden):
        n = math.prod(shape)
        out[name] = flat[at:at + n].reshape(shape)
        at += n
    return out


def logits(params: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Forward pass without dropout."""
    h = np.maximum(x @ params["w1"] + params["b1"], 0.0)
    h = np.maximum(h @ params["w2"] + params["b2"], 0.0)
    return (h @ params["w3"] + params["b3"])[:, 0]


def _bce(z: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum(z, 0.0) - z * y + np.log1p(np.exp(-np.abs(z)))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -z))


def _train_rows(flat, m, v, step, x, y, order, width, lr, batch_size, rng, hidden=HIDDEN):
    """Mini-batch Adam over the rows numbered by ``order``, whose vectors ``x``
    looks up; returns the new state and the summed per-row training loss."""
    b1, b2 = ADAM_BETAS
    keep = 1.0 - DROPOUT
    loss_sum = 0.0
    for start in range(0, len(order), batch_size):
        rows = order[start:start + batch_size]
        xb, yb = x(rows), y[rows]
        p = unpack(flat, width, hidden)
        a1 = xb @ p["w1"] + p["b1"]
        d1 = (rng.random(a1.shape) < keep) / keep
        h1 = np.maximum(a1, 0.0) * d1
        a2 = h1 @ p["w2"] + p["b2"]
        d2 = (rng.random(a2.shape) < keep) / keep
        h2 = np.maximum(a2, 0.0) * d2
        z = (h2 @ p["w3"] + p["b3"])[:, 0]
        loss_sum += float(_bce(z, yb).sum())
        dz = ((_sigmoid(z) - yb) / len(yb))[:, None]
        g = {"w3": h2.T @ dz, "b3": dz.sum(0)}
        dh2 = (dz @ p["w3"].T) * d2 * (a2 > 0)
        g["w2"], g["b2"] = h1.T @ dh2, dh2.sum(0)
        dh1 = (dh2 @ p["w2"].T) * d1 * (a1 > 0)
        g["w1"], g["b1"] = xb.T @ dh1, dh1.sum(0)
        grad = np.concatenate([g[name].ravel() for name, _ in layer_shapes(width, hidden)])
        step += 1
        m = b1 * m + (1 - b1) * grad
        v = b2 * v + (1 - b2) * grad * grad
        mhat = m / (1 - b1 ** step)
        vhat = v / (1 - b2 ** step)
        flat = flat - lr * mhat / (np.sqrt(vhat) + ADAM_EPS)
    return flat, m, v, step, loss_sum


SHARD_OUT = "chunk int, n bigint, loss double, steps bigint, values array<double>"
SHARD_ARROW = pa.schema([
    ("chunk", pa.int32()), ("n", pa.int64()), ("loss", pa.float64()), ("steps", pa.int64()), ("values", pa.list_(pa.float64()))
])


def _vectors(column: pa.ChunkedArray, width: int):
    """A function from row numbers to the matrix of these rows' vectors.

    It reads them where Arrow holds them, so that the shard is not copied."""
    parts = [c.flatten().to_numpy(zero_copy_only=False).reshape(-1, width) for c in column.chunks]
    starts = np.cumsum([0, *map(len, parts)])

    def take(rows: np.ndarray) -> np.ndarray:
        part = np.searchsorted(starts, rows, side="right") - 1
        return np.stack([parts[p][r] for p, r in zip(part.tolist(), (rows - starts[part]).tolist())])

    return take


def _shard_trainer(state_bc, width: int, lr: float, batch_size: int, seed: int, epoch: int):
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        flat, m, v, step = state_bc.value
        rng = np.random.default_rng([seed, epoch, key[0].as_py()])
        x = _vectors(rows["features"], width)
        y = rows["label"].to_numpy().astype(np.float64)
        by_id = rows["id"].to_pandas().reset_index(drop=True).sort_values(kind="stable").index.to_numpy()
        order = by_id[rng.permutation(len(by_id))]
        flat, m, v, steps, loss = _train_rows(flat.copy(), m.copy(), v.copy(), step, x, y, order, width, lr, batch_size, rng)
        state = np.concatenate([flat, m, v])
        n = len(y)
        chunks = []
        for c, at in enumerate(range(0, len(state), AVERAGE_CHUNK)):
            chunks.append((c, n, loss if c == 0 else 0.0, steps - step, (state[at:at + AVERAGE_CHUNK] * n).tolist()))
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*chunks), SHARD_ARROW.types)], schema=SHARD_ARROW)

    return run


def _average(shards: DataFrame, size: int) -> tuple[np.ndarray, float, float]:
    """Row-weighted mean of the shard states, summed chunk by chunk on the
    cluster; returns the mean state, the mean training loss and mean steps.

    The sum is MLlib's vector summarizer, which adds partial sums inside
    each task before the shuffle, so a chunk's memory stays one vector
    however many shards there are."""
    summed = shards.groupBy("chunk").agg(
        vector_to_array(Summarizer.sum(array_to_vector("values"))).alias("s"),
        F.sum("n").alias("n"),
        F.sum("loss").alias("loss"),
        F.sum(F.col("steps") * F.col("n")).alias("steps_n"),
    )
    rows = summed.orderBy("chunk").collect()
    n = rows[0]["n"]
    state = np.concatenate([np.asarray(r["s"], dtype=np.float64) for r in rows]) / n
    if len(state) != size:
        raise RuntimeError("averaged model has the wrong size")
    return state, rows[0]["loss"] / n, rows[0]["steps_n"] / n


def score(df: DataFrame, params: dict[str, np.ndarray], features: str = "features", keep=("id",)) -> DataFrame:
    """Add ``logit`` to every row, dropout off.  Works on streams too."""
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(params)
    cols = list(keep)
    schema = ", ".join([f"`{c}` {t}" for c, t in df.select(*cols).dtypes] + ["logit double"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p = bc.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf[features].to_numpy()).astype(np.float64)
            out = pdf[cols].copy()
            out["logit"] = logits(p, x)
            yield out

    inputs = cols if features in cols else [*cols, features]
    return df.select(*inputs).mapInPandas(run, schema)


def probability_columns(scored: DataFrame) -> DataFrame:
    """``probability`` = sigmoid(logit); ``predicted_label`` 1 when it is at
    least 0.5, null when it is NaN."""
    z = F.col("logit")
    prob = F.when(z >= 0, 1.0 / (1.0 + F.exp(-z))).otherwise(F.exp(z) / (1.0 + F.exp(z)))
    return scored.withColumn("probability", prob).withColumn(
        "predicted_label",
        F.when(F.isnan("probability") | F.col("probability").isNull(), F.lit(None).cast("int"))
        .when(F.col("probability") >= 0.5, 1)
        .otherwise(0),
    )


def feature_width(df: DataFrame, features: str = "features") -> int:
    """The single vector width of a feature table; mixed widths are an error."""
    r = df.agg(F.min(F.size(features)).alias("lo"), F.max(F.size(features)).alias("hi")).first()
    if r["lo"] is None:
        raise ValueError("the feature table is empty")
    if r["lo"] != r["hi"]:
        raise ValueError(f"feature vectors have widths from {r['lo']} to {r['hi']}")
    return int(r["lo"])


def train(
    train_rows: DataFrame,
    validation_rows: DataFrame,
    epochs: int = 10,
    batch_size: int = 32,
    lr: float = 1e-4,
    seed: int = 42,
    rows_per_shard: int = ROWS_PER_SHARD,
):
    """Train the classifier; returns (per-epoch metrics as a list of dicts,
    the best epoch's parameters or None).

    The best epoch is the earliest with the highest validation F1 of class
    1, if that F1 is above 0."""
    spark: SparkSession = train_rows.sparkSession
    width = feature_width(train_rows)
    size = parameter_count(width)
    if size > MAX_PARAMETERS:
        raise ValueError(f"model of {size} parameters is above {MAX_PARAMETERS}")
    n_rows = train_rows.count()
    rows_per_shard = max(1, min(rows_per_shard, MAX_SHARD_BYTES // (8 * width)))
    shards = max(1, math.ceil(n_rows / rows_per_shard))
    flat = init_parameters(width, seed)
    m, v, step = np.zeros(size), np.zeros(size), 0
    history, best, best_f1 = [], None, 0.0
    for epoch in range(1, epochs + 1):
        bc = spark.sparkContext.broadcast((flat, m, v, step))
        dealt = train_rows.withColumn(
            "_shard", F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(epoch)), F.lit(shards)).cast("int")
        )
        out = dealt.select("_shard", "id", "features", "label").groupBy("_shard").applyInArrow(
            _shard_trainer(bc, width, lr, batch_size, seed, epoch), SHARD_OUT
        )
        state, train_loss, steps = _average(out, 3 * size)
        bc.unpersist()
        flat, m, v = state[:size], state[size:2 * size], state[2 * size:]
        step += int(round(steps))
        params = unpack(flat, width)
        metrics = binary_metrics(score(validation_rows, params, keep=("id", "label"))).first()
        row = {
            "epoch": epoch,
            "train_loss": float(train_loss),
            "val_loss": float(metrics["loss"]),
            "val_acc": float(metrics["accuracy"]),
            "val_f1": float(metrics["f1"]),
        }
        log.info("epoch %d: %s", epoch, row)
        history.append(row)
        if row["val_f1"] > best_f1:
            best_f1, best = row["val_f1"], (epoch, params)
    for row in history:
        row["is_best"] = best is not None and row["epoch"] == best[0]
    return history, (best[1] if best else None)


MODEL_SCHEMA = "name string, shape array<int>, values array<double>"


def save_model(spark: SparkSession, params: dict[str, np.ndarray], path: str) -> None:
    """Store the parameters as one row per tensor (name, shape, values)."""
    rows = [(k, [int(s) for s in a.shape], a.ravel().tolist()) for k, a in params.items()]
    spark.createDataFrame(rows, MODEL_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(path)


def load_model(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Read stored parameters; a missing model is an error."""
    try:
        rows = spark.read.schema(MODEL_SCHEMA).parquet(path).collect()
    except AnalysisException as missing:
        raise FileNotFoundError(f"no model is stored at {path}") from missing
    params = {r["name"]: np.asarray(r["values"], dtype=np.float64).reshape(r["shape"]) for r in rows}
    if set(params) != {n for n, _ in layer_shapes(params.get("w1", np.zeros((1, 1))).shape[0])}:
        raise ValueError(f"stored model at {path} is incomplete")
    return params


def model_from_units(units: DataFrame) -> dict[str, np.ndarray]:
    """Parameters from a table with one row per unit: layer and unit number,
    its weights for the units of the layer before, and its bias.

    The rows may come in any order; a missing layer, unit or weight is an error."""
    values = units.selectExpr("sum(size(weights) + 1)").first()[0] or 0
    if values > MAX_PARAMETERS:
        raise ValueError(f"model of {values} parameters is above {MAX_PARAMETERS}")
    rows = sorted(units.select("layer", "unit", "weights", "bias").collect(), key=lambda r: (r["layer"], r["unit"]))
    if not rows:
        raise ValueError("the table holds no model")
    width = len(rows[0]["weights"])
    params, at = {}, 0
    for layer, (inputs, outputs) in enumerate(zip([width, *HIDDEN], [*HIDDEN, 1]), start=1):
        part = rows[at:at + outputs]
        at += outputs
        if [(r["layer"], r["unit"], len(r["weights"])) for r in part] != [(layer, u, inputs) for u in range(outputs)]:
            raise ValueError(f"layer {layer} of the stored model needs {outputs} units of {inputs} weights")
        params[f"w{layer}"] = np.array([r["weights"] for r in part], dtype=np.float64).T
        params[f"b{layer}"] = np.array([r["bias"] for r in part], dtype=np.float64)
    if at != len(rows):
        raise ValueError("the stored model has units of unknown layers")
    return params


def check_width(params: dict[str, np.ndarray], width: int) -> None:
    expected = params["w1"].shape[0]
    if width != expected:
        raise ValueError(f"feature width {width} does not match the model's {expected}")
