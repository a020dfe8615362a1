"""Near-duplicate vectors by learned binary codes.

Iterative quantisation learns a rotation after which the signs of a vector's
coordinates are balanced and lose little.  Several rotations, each from its
own random start, give a long code.  The code is cut into short keys, one
lookup table each; vectors with the same label that share a key and differ in
few bits are candidates, and their cosine is computed from the original
vectors.

Rotations are learned from a bounded sample (``SAMPLE_VECTORS``); every
vector is coded, looked up and compared.  Equal vectors with the same label
are compared once, and counted with all their copies.  At a cosine of 0.93 a
pair is found with a probability of about 98 %, at 0.98 practically always.

Vectors that are null, zero, without a label, or that hold null or non-finite
values link with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.components import components
from murmur.llm.tables import bounded_sample, stored

SAMPLE_VECTORS = 20_000
ROTATIONS = 3
#: Bits of each rotation's code, and of each lookup key.
CODE_BITS, KEY_BITS = 64, 12
ROUNDS = 30


def learn_rotations(sample: np.ndarray, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The sample's mean, and a projection to ``ROTATIONS * CODE_BITS`` balanced signs."""
    rng = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    columns = []
    while sum(c.shape[1] for c in columns) < ROTATIONS * CODE_BITS:
        rotation, _ = np.linalg.qr(rng.standard_normal((len(axes), len(axes))))
        turned = centred @ axes
        for _ in range(ROUNDS):
            left, _, right = np.linalg.svd(turned.T @ np.sign(turned @ rotation))
            rotation = left @ right
        columns.append(axes @ rotation)
    return mean, np.hstack(columns)[:, : ROTATIONS * CODE_BITS]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def encode(vectors: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's code as 64-bit words, and its lookup keys."""
    bits = (_unit(vectors) - mean) @ projection > 0
    words = np.packbits(bits, axis=1).view(np.int64)
    tables = bits.shape[1] // KEY_BITS
    keys = bits[:, : tables * KEY_BITS].reshape(len(bits), tables, KEY_BITS) @ (1 << np.arange(KEY_BITS))
    return words, keys + (np.arange(tables) << KEY_BITS)


def _most_differing_bits(cosine: float) -> int:
    """Bits in which a pair at ``cosine`` differs at most, but for one in ten thousand."""
    share, bits = math.acos(cosine) / math.pi, ROTATIONS * CODE_BITS
    return math.ceil(bits * share + 4 * math.sqrt(bits * share * (1 - share)))


def _usable(vector: str, label: str) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(F.col(label).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def similar_pairs(classes: DataFrame, cosine: float) -> DataFrame:
    """(a, b) with a < b: ids in ``classes`` (id, label, vector) whose cosine is at least ``cosine``."""
    sample = np.array([r.vector for r in bounded_sample(classes.select("vector"), SAMPLE_VECTORS).collect()])
    if not len(sample):
        return classes.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    mean, projection = learn_rotations(_unit(sample))
    schema = pa.schema([("id", pa.int64()), ("label", pa.int32()), ("code", pa.list_(pa.int64())), ("keys", pa.list_(pa.int64()))])

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
                words, keys = encode(flat.reshape(batch.num_rows, -1), mean, projection)
                columns = [batch.column("id"), batch.column("label"), pa.array(list(words)), pa.array(list(keys))]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    coded = classes.mapInArrow(code, "id bigint, label int, code array<bigint>, keys array<bigint>")
    posted = stored(coded.select("id", "label", "code", F.explode("keys").alias("key")), "vector_keys")
    other = posted.select(F.col("id").alias("b"), "label", F.col("code").alias("code_b"), "key")
    differing = sum((F.bit_count(F.col("code")[i].bitwiseXOR(F.col("code_b")[i])) for i in range(ROTATIONS)), F.lit(0))
    near = posted.withColumnRenamed("id", "a").join(other, ["label", "key"]).where(
        (F.col("a") < F.col("b")) & (differing <= _most_differing_bits(cosine))
    )
    pairs = near.select("a", "b").distinct()
    own = classes.select("id", "vector", F.sqrt(_dot("vector", "vector")).alias("norm"))
    sides = [own.select(F.col("id").alias(s), F.col("vector").alias(f"vector_{s}"), F.col("norm").alias(f"norm_{s}")) for s in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b")
    return both.where(_dot("vector_a", "vector_b") / (F.col("norm_a") * F.col("norm_b")) >= cosine).select("a", "b")


def near_duplicates(
    df: DataFrame, cosine: float = 0.93, id: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """For each row: vec_id, n_links (other vectors linked with it), component_id
    (the smallest id that it reaches) and kept (whether that is its own).

    Vectors of different length must not share a table.
    """
    rows = df.select(
        F.col(id).cast("bigint").alias("vec_id"), F.col(label).cast("int").alias("label"),
        F.col(vector).cast("array<double>").alias("vector"), _usable(vector, label).alias("usable"),
    ).withColumns({"hash": F.xxhash64("vector"), "hash2": F.hash("vector")})
    same = ["label", "hash", "hash2"]
    classes = stored(
        rows.where("usable and vec_id is not null").groupBy(*same).agg(
            F.min(F.struct("vec_id", "vector")).alias("first"), F.count("*").alias("copies")
        ).select(*same, F.col("first.vec_id").alias("id"), F.col("first.vector").alias("vector"), "copies"),
        "vector_classes",
    )
    links = stored(similar_pairs(classes.select("id", "label", "vector"), cosine), "vector_links")
    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = ends.join(classes.select(F.col("id").alias("b"), "copies"), "b").groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("others"))
    placed = classes.drop("vector").join(linked, "id", "left").join(components(links), "id", "left").select(
        *same, (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("found")
    )
    joined = rows.drop("vector").join(placed.withColumn("usable", F.lit(True)), [*same, "usable"], "left")
    component = F.coalesce("found", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
