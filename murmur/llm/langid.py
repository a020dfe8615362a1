"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model over character n-grams.  A text belongs to the language with
the lowest cross-entropy per character.  Texts that fit even their best
language worse than nearly all training texts do are marked as rejected.

N-grams are counted over all training rows, and all of them are kept.  Counts,
discounts and back-offs are aggregations over distinct n-grams; the result is
written to the cluster's shared folder as files of sorted n-gram hashes.
Scoring tasks read these files, hold a bounded number of n-grams at a time and
look each distinct n-gram of a slice up once.  Only letters matter, in lower
case; anything between them is one space.  Texts without letters, and null
texts, have no language (``und``).
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from murmur.llm.batches import text_slices, texts
from murmur.llm.tables import stored

ORDER = 4
UNKNOWN = "und"
#: N-grams in a file of the model, about, and those that a task holds at once.
FILE_GRAMS, HELD_GRAMS = 2_000_000, 16_000_000
#: Chance of a letter that a language does not have.
STRANGE = np.exp(-16.0)
#: How fast a score may fall with a rival's closeness; training texts tell which fits best.
SHARPNESS = (1.0, 2.0, 4.0, 8.0, 16.0, 32.0)
#: Share of training texts that count as typical of their language.
TYPICAL = 0.999
SPACE = 32
#: Bytes of text whose n-grams a task holds at once.
SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def _characters(documents: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All characters, each text led by one space, and the text each belongs to."""
    lowered = [f" {t.lower()} " for t in documents]
    chars = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    doc = np.repeat(np.arange(len(lowered)), [len(t) for t in lowered])
    letter = _letters()[chars]
    first = np.empty(len(chars), bool)
    first[:1], first[1:] = True, letter[:-1] | (doc[1:] != doc[:-1])
    keep = letter | first
    return np.where(letter, chars, SPACE)[keep].astype(np.uint64), doc[keep]


def _hashes(chars: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` characters up to each of ``ends``."""
    out = np.zeros(len(ends), np.uint64)
    for back in range(size):
        out += (chars[ends - back] + np.uint64(1)) * np.uint64(pow(_BASE, back, 1 << 64))
    return out


def _ends(doc: np.ndarray, order: int) -> np.ndarray:
    """Positions with ``order`` characters of the same text up to them."""
    at = np.arange(order - 1, len(doc))
    return at[doc[at] == doc[at - order + 1]]


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key stands first, and which of them each key is."""
    which, distinct = pd.factorize(keys)
    first = np.empty(len(distinct), np.int64)
    first[which[::-1]] = np.arange(len(keys) - 1, -1, -1)
    return first, which


_held: dict[str, dict[int, tuple[np.ndarray, np.ndarray]]] = {}


def _tables(file: str) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The sorted hashes and values of each table in ``file``.

    Files are asked for in the same order again and again, so the last one
    makes room for the next.
    """
    if file not in _held:
        system, path = FileSystem.from_uri(file)
        rows = pq.read_table(path, filesystem=system)
        table, keys, values = (rows.column(c).to_numpy() for c in ("table", "key", "value"))
        while _held and sum(len(k) for f in _held.values() for k, _ in f.values()) + len(keys) > HELD_GRAMS:
            _held.popitem()
        cuts = [0, *(np.flatnonzero(np.diff(table)) + 1).tolist(), len(table)]
        _held[file] = {int(table[a]): (keys[a:b], values[a:b]) for a, b in zip(cuts, cuts[1:])}
    return _held[file]


@dataclass
class LanguageModels:
    """Where each language's model is stored, and what is typical of the language.

    ``files`` names the files that hold a table.  Each language has two tables
    for each n-gram length: what an n-gram's own count adds to its chance, and
    the share that a context leaves to the shorter n-gram.
    """

    order: int
    languages: list[str]
    files: dict[int, list[str]]
    limits: dict[str, float] = field(default_factory=dict)
    sharpness: float = 10.0

    def _look_up(self, table: int, wanted: np.ndarray, missing: float) -> np.ndarray:
        out = np.full(len(wanted), missing)
        for file in self.files.get(table, ()):
            keys, values = _tables(file)[table]
            near = np.flatnonzero((wanted >= keys[0]) & (wanted <= keys[-1]))
            at = np.searchsorted(keys, wanted[near])
            hit = keys[at] == wanted[near]
            out[near[hit]] = values[at[hit]]
        return out

    def entropies(self, documents: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character for each text and language, and the number of characters."""
        chars, doc = _characters(documents)
        ends = _ends(doc, 2)
        owner = doc[ends]
        sizes = np.bincount(owner, minlength=len(documents))
        out = np.zeros((len(documents), len(self.languages)))
        if not len(ends):
            return out, sizes
        # Positions early in a text have shorter histories; padding keeps one path for all.
        padded = np.concatenate([np.full(self.order, SPACE, np.uint64), chars])
        held = np.bincount(doc, minlength=len(documents))
        history = np.minimum(ends - (np.cumsum(held) - held)[owner], self.order - 1)
        key = _hashes(padded, ends + self.order, self.order) * np.uint64(self.order) + history.astype(np.uint64)
        first, which = _distinct(key)
        at, depth = ends[first] + self.order, history[first]
        grams = [_hashes(padded, at, size).view(np.int64) for size in range(1, self.order + 1)]
        contexts = [_hashes(padded, at - 1, size).view(np.int64) for size in range(self.order)]
        for j in range(len(self.languages)):
            chance = np.full(len(at), STRANGE)
            for size in range(1, self.order + 1):
                own = self._look_up(_table(j, size, self.order), grams[size - 1], 0.0)
                left = self._look_up(_table(j, size, self.order) + 1, contexts[size - 1], 1.0)
                chance = np.where(depth >= size - 1, own + left * chance, chance)
            out[:, j] = np.bincount(owner, -np.log(chance)[which], len(documents)) / np.maximum(sizes, 1)
        return out, sizes

    def identify(self, documents: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and whether the text is rejected, for each text."""
        entropy, _ = self.entropies(documents)
        lettered = np.array([any(map(str.isalpha, t)) for t in documents], bool)
        names = np.array([*self.languages, UNKNOWN], object)
        best = entropy.argmin(axis=1) if len(documents) else np.zeros(0, int)
        lowest = entropy.min(axis=1, keepdims=True) if len(documents) else entropy
        score = 1 / np.exp(-self.sharpness * (entropy - lowest)).sum(axis=1)
        limit = np.array([self.limits.get(n, np.inf) for n in self.languages])
        rejected = (lowest[:, 0] > limit[best]) | ~lettered
        return list(names[np.where(lettered, best, -1)]), np.where(lettered, score, 0.0), rejected


def _table(language: int, size: int, order: int) -> int:
    """Number of the table for a language's n-grams of ``size``; the one for their contexts follows."""
    return 2 * (language * order + size - 1)


def chances(counted: DataFrame, order: int) -> DataFrame:
    """lang, size, context, gram and value of interpolated Kneser-Ney models.

    ``counted`` holds lang, gram and n for the longest n-grams.  A shorter one
    counts as often as different characters stand before it.  Rows with
    ``context`` hold the share that the context ``gram`` leaves to shorter
    n-grams, the others what an n-gram's own count adds.
    """
    levels = [counted.select("lang", "gram", "n")]
    for size in range(order - 1, 0, -1):
        levels.append(levels[-1].groupBy("lang", F.substring("gram", 2, size).alias("gram")).agg(F.count("*").alias("n")))
    sized = [level.withColumn("size", F.lit(order - i)) for i, level in enumerate(levels)]
    every = stored(reduce(DataFrame.unionByName, sized), "ngram_counts").withColumn("before", F.expr("substring(gram, 1, size - 1)"))
    once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    discount = F.when((once > 0) & (twice > 0), once / (once + 2 * twice)).otherwise(0.5)
    discounts = every.groupBy("lang", "size").agg(discount.alias("discount"), F.count("*").alias("distinct"))
    totals = every.groupBy("lang", "size", "before").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    left = totals.join(F.broadcast(discounts), ["lang", "size"]).withColumn("left", F.col("discount") * F.col("kinds") / F.col("total"))
    # Below single letters, all letters of a language and one unknown are equally likely.
    even = F.when(F.col("size") == 1, F.col("left") / (F.col("distinct") + 1)).otherwise(0.0)
    own = every.join(left, ["lang", "size", "before"]).select(
        "lang", "size", F.lit(False).alias("context"), "gram", ((F.col("n") - F.col("discount")) / F.col("total") + even).alias("value")
    )
    return own.unionByName(left.select("lang", "size", F.lit(True).alias("context"), F.col("before").alias("gram"), F.col("left").alias("value")))


def _hashed(values: DataFrame, languages: list[str], order: int) -> DataFrame:
    """table, key and value for the rows of ``chances``."""
    schema = pa.schema([("table", pa.int32()), ("key", pa.int64()), ("value", pa.float64())])
    first = {name: _table(i, 1, order) for i, name in enumerate(languages)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, context = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("size", "context"))
            grams = np.array(batch.column("gram").to_pylist(), object)
            keys = np.zeros(len(grams), np.uint64)
            for length in range(1, order + 1):
                some = np.flatnonzero(size - context == length)
                chars = np.frombuffer("".join(grams[some]).encode("utf-32-le"), np.uint32).astype(np.uint64)
                keys[some] = _hashes(chars, np.arange(len(some)) * length + length - 1, length)
            table = np.array([first[name] for name in batch.column("lang").to_pylist()], np.int64) + 2 * (size - 1) + context
            yield pa.RecordBatch.from_arrays([pa.array(table.astype(np.int32)), pa.array(keys.view(np.int64)), batch.column("value")], schema=schema)

    return values.mapInArrow(run, "table int, key bigint, value double")


def count_ngrams(df: DataFrame, order: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """lang, gram and n over all rows; texts start and end with a space."""
    schema = pa.schema([("lang", pa.string()), ("gram", pa.string()), ("n", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text, SLICE):
            held, langs = texts(batch, text), np.array(batch.column(lang).to_pylist(), object)
            for name in dict.fromkeys(langs):
                chars, doc = _characters([held[i] for i in np.flatnonzero(langs == name)])
                ends = _ends(doc, order)
                first, which = _distinct(_hashes(chars, ends, order))
                plain = chars.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
                grams = [plain[e - order + 1 : e + 1] for e in ends[first].tolist()]
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams, pa.string()), pa.array(np.bincount(which, minlength=len(first)))], schema=schema)

    partial = df.select(F.col(text).alias(text), F.col(lang).alias(lang)).mapInArrow(run, "lang string, gram string, n bigint")
    return partial.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train(df: DataFrame, order: int = ORDER, text: str = "text", lang: str = "lang") -> LanguageModels:
    """Learn one model per non-null ``lang`` from every row of ``df``."""
    known = df.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counted = stored(count_ngrams(known, order, text, lang), "ngrams")
    languages = sorted(r.lang for r in counted.select("lang").distinct().collect())
    # The shorter n-grams and all contexts are together about as many again.
    parts = 1 + 2 * counted.count() // FILE_GRAMS
    hashed = _hashed(chances(counted, order), languages, order)
    model = stored(hashed.repartitionByRange(parts, "table", "key").sortWithinPartitions("table", "key"), "language_models")
    files: dict[int, list[str]] = {}
    for row in model.select("table", F.input_file_name().alias("file")).distinct().orderBy("file").collect():
        files.setdefault(row.table, []).append(row.file)
    models = LanguageModels(order, languages, files)
    if languages:
        _calibrate(models, known.select(F.col(text).alias("text"), F.col(lang).alias("lang")))
    return models


def _calibrate(models: LanguageModels, known: DataFrame) -> None:
    """Set what cross-entropy is typical, and how fast the score falls with a rival's
    closeness, from every training text that has letters."""
    places = {name: i for i, name in enumerate(models.languages)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE):
            entropy, sizes = models.entropies(texts(batch, "text"))
            own = entropy[np.arange(len(entropy)), [places[name] for name in batch.column("lang").to_pylist()]]
            nearness = entropy.min(axis=1, keepdims=True) - entropy
            losses = [np.log(np.exp(s * nearness).sum(axis=1)) + s * (own - entropy.min(axis=1)) for s in SHARPNESS]
            rows = pa.RecordBatch.from_arrays([batch.column("lang").cast(pa.string()), *map(pa.array, [own, *losses])], names=["lang", "own", *columns])
            yield rows.filter(pa.array(sizes > 0))

    columns = [f"loss{i}" for i in range(len(SHARPNESS))]
    fits = known.mapInArrow(run, ", ".join(["lang string", "own double", *(f"{c} double" for c in columns)]))
    typical = F.percentile_approx("own", TYPICAL, 100_000).alias("typical")
    found = fits.groupBy("lang").agg(typical, *[F.sum(c).alias(c) for c in columns]).collect()
    models.limits.update({row.lang: row.typical + 0.5 for row in found})
    if found:
        models.sharpness = SHARPNESS[int(np.argmin([sum(row[c] for row in found) for c in columns]))]


def identify(df: DataFrame, models: LanguageModels, text: str = "text") -> DataFrame:
    """``df`` with lang_pred, score (0 to 1) and rejected."""
    fields = [("lang_pred", T.StringType()), ("score", T.DoubleType()), ("rejected", T.BooleanType())]
    clash = {n for n, _ in fields} & set(df.columns)
    if clash:
        raise ValueError(f"column names already taken: {sorted(clash)}")
    schema = T.StructType([*df.schema.fields, *(T.StructField(n, t) for n, t in fields)])
    arrow = to_arrow_schema(schema)
    shared = df.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text, SLICE):
            columns = [*batch.columns, *map(pa.array, shared.value.identify(texts(batch, text)))]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)
