"""Quality classification by compression.

Two Zstandard dictionaries are built, one from texts labelled good and one
from texts labelled bad.  A text that resembles the good ones compresses
better with the first.  Texts are compressed in chunks, so that the
dictionaries matter from the first to the last byte.  The difference of the
two compressed sizes, divided by the text's size, and the compressed share
itself become a probability through a logistic fit on the labelled texts.

The fit uses a bounded sample of labelled rows (``SAMPLE_ROWS`` of each
label, picked by a hash of their id); scoring covers every row, inside its
task and without a shuffle.  Null texts count as empty; empty texts get the
share of good labels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from murmur.llm.batches import text_slices, texts

#: Labelled rows of each label that the dictionaries and the fit may use.
SAMPLE_ROWS = 3_000
#: Bytes of each sampled text that go into a dictionary, taken in chunks spread over it.
SAMPLE_BYTES = 16_384
DICTIONARY_BYTES = 112_640
CHUNK = 2_048
LEVEL = 3


def _chunks(raw: bytes) -> list[bytes]:
    return [raw[i : i + CHUNK] for i in range(0, len(raw), CHUNK)]


def _spread(raw: bytes) -> list[bytes]:
    parts = _chunks(raw)
    return parts[:: max(1, -(-len(parts) * CHUNK // SAMPLE_BYTES))]


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the weights that turn sizes into a probability."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    prior: float

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        kept = [zstandard.ZstdCompressionDict(d) for d in (self.good, self.bad)]
        for d in kept:
            d.precompute_compress(level=LEVEL)
        return [
            zstandard.ZstdCompressor(level=LEVEL, dict_data=d, write_checksum=False, write_content_size=False, write_dict_id=False)
            for d in kept
        ]

    def score(self, documents: list[str], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
        sizes = measure(documents, compressors)
        p = 1 / (1 + np.exp(-np.clip(_features(sizes) @ np.array(self.weights), -30, 30)))
        return np.where(sizes[:, 0] > 0, p, self.prior)


def measure(documents: list[str], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Plain size and the size under each compressor, per document."""
    out = np.zeros((len(documents), 1 + len(compressors)))
    for i, text in enumerate(documents):
        raw = text.encode("utf-8", "surrogatepass")
        parts = _chunks(raw)
        out[i] = [len(raw), *(sum(len(c.compress(p)) for p in parts) for c in compressors)]
    return out


def _features(sizes: np.ndarray) -> np.ndarray:
    plain = np.maximum(sizes[:, 0], 1)
    difference = (sizes[:, 2] - sizes[:, 1]) / plain
    share = np.log(np.minimum(sizes[:, 1], sizes[:, 2]).clip(1) / plain)
    short = 1 / np.sqrt(plain)
    return np.stack([np.ones_like(plain), 10 * difference, share, share**2, 10 * short, 100 * difference * short], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weighted logistic regression by Newton's method; a step that overshoots is halved."""

    def loss(w: np.ndarray) -> float:
        return float((weight * np.logaddexp(0, np.where(y == 1, -1, 1) * (x @ w))).sum() + ridge * (w @ w) / 2)

    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - ridge * w
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Build both dictionaries and calibrate the score.

    ``labels`` holds doc_id and quality (1 good, 0 bad); at most ``rows`` of
    each label are used.  Half of the sample builds the dictionaries, the
    other half calibrates, so that no text is measured with its own words.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct()
    shares = dict(known.groupBy("quality").count().collect())
    if len(shares) < 2:
        raise ValueError("labelled documents of both kinds are needed")
    order = F.xxhash64("doc_id")
    picked = [known.where(F.col("quality") == q).orderBy(order).limit(rows) for q in (0, 1)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))
    found = documents.select("doc_id", "text").where("text <> ''").join(chosen, "doc_id").select(
        "quality", "text", (F.pmod(order, F.lit(2)) == 0).alias("build")
    )
    build: dict[int, list[bytes]] = {0: [], 1: []}
    held: list[tuple[int, str]] = []
    for row in found.toLocalIterator():
        if row.build:
            build[row.quality] += _spread(row.text.encode("utf-8", "surrogatepass"))
        else:
            held.append((row.quality, row.text))
    dictionaries = [_dictionary(build[q]) for q in (1, 0)]
    prior = shares[1] / (shares[0] + shares[1])
    model = QualityModel(*dictionaries, weights=(), prior=prior)
    y = np.array([q for q, _ in held], float)
    sizes = measure([t for _, t in held], model.compressors())
    counts = np.bincount(y.astype(int), minlength=2).clip(1)
    weight = np.where(y == 1, prior * len(y) / counts[1], (1 - prior) * len(y) / counts[0])
    return QualityModel(*dictionaries, weights=tuple(_logistic(_features(sizes), y, weight)), prior=prior)


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the plain samples where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:].ljust(8, b" ")


def score(df: DataFrame, model: QualityModel, text: str = "text", column: str = "score") -> DataFrame:
    """``df`` with ``column``: the probability that the whole ``text`` is good."""
    if column in df.columns:
        raise ValueError(f"column name already taken: {column}")
    schema = T.StructType([*df.schema.fields, T.StructField(column, T.DoubleType())])
    arrow = to_arrow_schema(schema)
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = shared.value.compressors()
        for batch in text_slices(batches, text):
            columns = [*batch.columns, pa.array(shared.value.score(texts(batch, text), compressors))]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)
