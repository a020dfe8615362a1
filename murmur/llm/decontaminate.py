"""Benchmark decontamination with a stored positional inverted index.

Training documents are indexed in segments of a few megabytes: for every word
of the test set, the positions at which it stands in the segment.  The index
is written to the shared folder.  A search takes each window of test words
and starts from its rarest word in the whole corpus: that word's positions,
shifted by its place in the window, are intersected with the shifted lists of
the next rarest words until none are left or all words agree.  What agrees
exactly is a phrase match; what agrees within ``slop`` words is a proximity
match.

A segment holds whole documents, so a search needs no shuffle, and a common
passage only lengthens the lists of its own segments.  The distinct words of
the test set are held in memory; its windows are searched in blocks.

Words are runs of letters, digits and non-ASCII characters, A-Z in lower
case.  Null and empty texts have no words and match nothing.  Repeated rows
are reported row by row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.batches import text_slices, texts
from murmur.session import run_dir

WINDOW = 10
SLOP = 2
#: Characters of test items whose windows one search pass holds in memory.
BLOCK_CHARS = 50_000_000

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_FOLD = bytes.maketrans(
    _SEPARATORS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(_SEPARATORS) + b"abcdefghijklmnopqrstuvwxyz"
)

INDEX_SCHEMA = "ids array<bigint>, n_words array<int>, terms array<int>, counts array<int>, places binary"
MATCH_SCHEMA = (
    "segment bigint, place int, id bigint, n_words int, matches array<struct<item_id: bigint, start: int, end: int, exact: boolean>>"
)


def words(text: str | None) -> list[bytes]:
    """The words of ``text``, in order."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def _starts(sizes: np.ndarray, gap: int) -> np.ndarray:
    """Where each document begins in its segment; ``gap`` places lie between two."""
    return np.cumsum(sizes + gap) - sizes - gap


def index_documents(df: DataFrame, terms: dict[bytes, int], gap: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per segment: its documents, and where they hold each of ``terms``."""
    known = df.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value
        for batch in text_slices(batches, text):
            found = [np.array([number.get(w, -1) for w in words(t)], np.int32) for t in texts(batch, text)]
            sizes = np.array([len(f) for f in found], np.int64)
            term = np.concatenate(found)
            place = np.arange(len(term)) + np.repeat(_starts(sizes, gap) - (np.cumsum(sizes) - sizes), sizes)
            term, place = term[term >= 0], place[term >= 0]
            order = np.argsort(term, kind="stable")
            distinct, counts = np.unique(term, return_counts=True)
            yield pa.RecordBatch.from_pylist([{
                "ids": batch.column(id).to_pylist(), "n_words": sizes, "terms": distinct, "counts": counts,
                "places": place[order].astype(np.int32).tobytes(),
            }], schema=pa.schema([
                ("ids", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int32())), ("terms", pa.list_(pa.int32())),
                ("counts", pa.list_(pa.int32())), ("places", pa.binary()),
            ]))

    return df.select(F.col(id).cast("bigint").alias(id), F.col(text).alias(text)).mapInArrow(run, INDEX_SCHEMA)


def _windows(items: list, terms: dict[bytes, int], rarity: dict[int, int], size: int) -> dict[int, list]:
    """Distinct windows by their rarest term: [(terms with offsets, rarest first), their items]."""
    owners: dict[tuple[int, ...], set] = defaultdict(set)
    for item in items:
        ids = [terms[w] for w in words(item.text)]
        for i in range(max(1, len(ids) - size + 1) if ids else 0):
            owners[tuple(ids[i : i + size])].add(item.item_id)
    anchored: dict[int, list] = defaultdict(list)
    for window, owner in owners.items():
        if all(t in rarity for t in window):
            ranked = sorted((rarity[t], t, i) for i, t in enumerate(window))
            anchored[ranked[0][1]].append(([(t, i) for _, t, i in ranked], sorted(owner, key=lambda x: (x is None, x))))
    return anchored


def _agree(starts: np.ndarray, places: np.ndarray, slop: int) -> np.ndarray:
    """Those ``starts`` that have one of the sorted ``places`` within ``slop``."""
    at = np.searchsorted(places, starts - slop)
    near = at < len(places)
    near[near] = places[at[near]] <= starts[near] + slop
    return starts[near]


def search(index: DataFrame, anchored: dict[int, list], gap: int, slop: int) -> DataFrame:
    """One row per indexed document, told by its segment and place there, with the test windows found in it."""
    wanted = index.sparkSession.sparkContext.broadcast(anchored)
    kind = pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())])
    schema = pa.schema([("segment", pa.int64()), ("place", pa.int32()), ("id", pa.int64()), ("n_words", pa.int32()), ("matches", pa.list_(kind))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                places = np.frombuffer(row["places"], np.int32).astype(np.int64)
                held = dict(zip(row["terms"], np.split(places, np.cumsum(row["counts"])[:-1])))
                begins = _starts(np.array(row["n_words"], np.int64), gap)
                matches: list[list[dict]] = [[] for _ in row["ids"]]
                for term in held.keys() & wanted.value.keys():
                    for ranked, owners in wanted.value[term]:
                        starts = held[term] - ranked[0][1]
                        for t, offset in ranked[1:]:
                            starts = _agree(starts, held[t] - offset, slop) if t in held else starts[:0]
                            if not len(starts):
                                break
                        if not len(starts):
                            continue
                        exact = starts
                        for t, offset in ranked[1:]:
                            exact = _agree(exact, held[t] - offset, 0)
                        exact = set(exact.tolist())
                        docs = np.searchsorted(begins, starts + ranked[0][1], side="right") - 1
                        for doc, start in zip(docs.tolist(), starts.tolist()):
                            first = start - int(begins[doc])
                            matches[doc] += [
                                {"item_id": o, "start": max(first, 0), "end": first + len(ranked), "exact": start in exact}
                                for o in owners
                            ]
                size = len(matches)
                columns = ([row["segment"]] * size, range(size), row["ids"], row["n_words"], matches)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return index.mapInArrow(run, MATCH_SCHEMA)


def find_test_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = SLOP
) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): its number of words, and
    every window of ``window`` consecutive words of a ``benchmark`` item
    (item_id, text) that it repeats.  Shorter items form one window.

    Returns id, n_words and matches: item_id, start and end in words (end
    exclusive), and whether the words agree exactly or only within ``slop``.
    """
    spark: SparkSession = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    part = F.pmod(F.xxhash64("text"), F.lit(blocks))
    terms: dict[bytes, int] = {}
    for b in range(blocks):
        for item in items.where(part == b).toLocalIterator():
            for w in words(item.text):
                terms.setdefault(w, len(terms))
    gap = window + 2 * slop
    path = run_dir(spark, "positional_index")
    index_documents(documents, terms, gap).withColumn("segment", F.monotonically_increasing_id()).write.parquet(path)
    index = spark.read.schema(f"{INDEX_SCHEMA}, segment bigint").parquet(path)
    counted = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t"))
    rarity = {r.term: r.n for r in counted.groupBy(F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("n")).collect()}
    found = [
        search(index, _windows(items.where(part == b).collect(), terms, rarity, window), gap, slop) for b in range(blocks)
    ]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    if blocks > 1:
        # Rows may share an id or have none, so each is told by where the index holds it.
        every = every.groupBy("segment", "place", "id", "n_words").agg(F.flatten(F.collect_list("matches")).alias("matches"))
    return every.select("id", "n_words", "matches")
