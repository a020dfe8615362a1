"""Near-duplicate groups by the Jaccard similarity of word n-grams, without misses.

1. Each document becomes the set of its distinct n-grams, as hashes.
   Documents with equal sets form a class, which its smallest id stands for.
2. Two sets that are similar enough differ in at most ``d`` n-grams.  Cut into
   more than ``d`` parts by hash range, they agree in several whole parts.
   Sets that share a telling part are candidates; candidates that hang
   together form a cluster.  Short and common parts, as a passage makes them
   that many documents share, only count for sets that have hardly any other.
3. Each cluster is joined with itself through signature trees.  A node holds
   the combined bitmap and the size range of the sets below it.  Two trees are
   walked together; pairs of nodes whose largest possible overlap is too small
   are left out, and so are nodes whose sets are already linked to each other.
   What remains is compared exactly.

Large clusters are cut into chunks and every two chunks are joined in a task
of their own, so a task holds a bounded number of n-grams however many near
copies there are.

Null and empty texts have an empty set and are linked with nothing.  Rows
that repeat an id count as one document with that id.  Rows without an id
are kept without a component.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.batches import text_slices, texts
from murmur.llm.components import components
from murmur.llm.tables import stored, without

#: Members of clusters that may be sent to every task with their lists of joins; more are joined by a shuffle.
BROADCAST_MEMBERS = 50_000
#: N-grams that a task of the final join holds per chunk.
CHUNK_SHINGLES = 1_500_000
SIGNATURE_BITS = 8_192
FANOUT = 8
#: Equal parts that a similar pair has besides the one that is needed: at least
#: so many, and so many more for each hundred n-grams in which it may differ.
SPARE_PARTS, SPARE_PERCENT = 3, 30
#: A part says little if it has fewer n-grams, or if more sets than this share it.
WEAK_PART, COMMON_PART = 2, 20
SLICE = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values."""
    x = x + np.uint64((0x632BE59BD9B4E019 * (salt + 1)) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _running(x: np.ndarray) -> np.ndarray:
    """Sums of the values before each position, and of all."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)])


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def shingle_sets(documents: list[str], words: int) -> list[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of ``words`` words.

    A-Z count as lower case and words end at ASCII white space.  A shorter
    text is one run.
    """
    raw = [t.encode("utf-8", "surrogatepass").lower() + b" " for t in documents]
    data = np.frombuffer(b"".join(raw), np.uint8)
    if not len(data):
        return []
    white = _WHITE[data]
    starts = np.flatnonzero(~white & np.concatenate([[True], white[:-1]]))
    ends = np.flatnonzero(white & np.concatenate([[False], ~white[:-1]]))
    size = 1 << int(len(data)).bit_length()
    sums = _running((data + np.uint64(1)) * _powers(_BASE, size)[: len(data)])
    word = _mix((sums[ends] - sums[starts]) * _powers(_UNBASE, size)[starts])
    doc = np.searchsorted(np.cumsum([len(r) for r in raw]), starts, side="right")
    counts = np.bincount(doc, minlength=len(documents))
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(doc))
    run = np.zeros(len(word), np.uint64)
    for j in range(min(words, len(word))):
        run[: len(word) - j] += np.where(left[: len(word) - j] > j, _mix(word[j:], j + 1), np.uint64(0))
    whole = (left >= words) | (left == counts[doc])
    run, kept = _mix(run[whole]), np.bincount(doc[whole], minlength=len(documents))
    return [np.unique(part) for part in np.split(run, np.cumsum(kept)[:-1])]


@lru_cache(maxsize=8)
def _bounds(longest: int = 1 << 40) -> list[int]:
    """Where the size classes begin; each is about half as large again as the one before."""
    out = [1]
    while out[-1] < longest:
        out.append(max(out[-1] + 1, out[-1] * 3 // 2))
    return out


def class_parts(size_class: int, percent: int) -> tuple[int, int]:
    """Into how many parts the sets of a size class are cut, and how many spare ones that includes."""
    differing = (100 - percent) * 2 * (_bounds()[size_class] - 1) // (100 + percent)
    spare = SPARE_PARTS + differing * SPARE_PERCENT // 100
    return differing + 1 + spare, spare


def part_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, dict[int, int]]:
    """Keys of a set's parts in its own size class and the next, where a similar
    set may be, and for both classes how many weak parts the set may have.

    Similar sets agree in more parts than a class has spare ones, some of which
    may be empty or weak.  The last 7 bits of a key hold the size class, and
    whether the part is weak: it has fewer than ``WEAK_PART`` n-grams.
    """
    n, bounds, keys, rooms = len(shingles), _bounds(), [np.empty(0, np.uint64)], {}
    sums = _running(_mix(shingles, 5))
    for size_class in range(bisect_right(bounds, n), bisect_right(bounds, n * 100 // percent) + 1) if n else ():
        parts, spare = class_parts(size_class, percent)
        if parts == spare + 1:
            continue  # sets this small are only similar when they are equal
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        cut = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
        held = np.diff(cut)
        empty = parts - np.count_nonzero(held)
        number = np.flatnonzero(held) if empty <= spare else np.arange(parts)
        name = _mix(number.astype(np.uint64), 7) + np.uint64(size_class)
        key = _mix(sums[cut[number + 1]] - sums[cut[number]] + name) & ~np.uint64(127)
        keys.append(key | np.uint64(2 * size_class) | (held[number] < WEAK_PART).astype(np.uint64))
        rooms[size_class] = int(spare - empty)
    return np.concatenate(keys).view(np.int64), rooms


def describe(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the set, its part keys and its room for weak ones."""
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.int64()), ("digest2", pa.int64()),
        ("keys", pa.list_(pa.int64())), ("rooms", pa.map_(pa.int64(), pa.int32())),
    ])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE):
            sets = shingle_sets(texts(batch, "text"), words)
            digests = [np.array([_mix(s, salt).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for salt in (11, 13)]
            keys = [part_keys(s, percent) for s in sets]
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(k) for k, _ in keys])]), pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, digests),
                pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([k for k, _ in keys]))),
                pa.array([list(rooms.items()) for _, rooms in keys], schema.field("rooms").type),
            ], schema=schema)

    columns = "doc_id bigint, n_shingles bigint, digest bigint, digest2 bigint, keys array<bigint>, rooms map<bigint, int>"
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, columns)


class Node:
    """Sets below it: their combined bitmap, sizes, and the fewest bits of any."""

    __slots__ = ("bits", "fewest", "low", "high", "parts", "first", "whole")

    def __init__(self, bits: int, fewest: int, low: int, high: int, parts: list[Node], first: int):
        self.bits, self.fewest, self.low, self.high = bits, fewest, low, high
        self.parts, self.first, self.whole = parts, first, not parts


def _leaf(shingles: np.ndarray, number: int) -> Node:
    mask = np.zeros(SIGNATURE_BITS, bool)
    mask[(shingles % np.uint64(SIGNATURE_BITS)).astype(np.int64)] = True
    return Node(int.from_bytes(np.packbits(mask).tobytes(), "big"), int(mask.sum()), len(shingles), len(shingles), [], number)


def build_tree(sets: list[np.ndarray], numbers: Iterable[int]) -> Node:
    """A tree over ``sets[i]`` for each of ``numbers``, sets of similar size side by side."""
    level = sorted((_leaf(sets[i], i) for i in numbers), key=lambda n: n.low)
    while len(level) > 1:
        groups = [level[i : i + FANOUT] for i in range(0, len(level), FANOUT)]
        level = []
        for group in groups:
            bits = 0
            for node in group:
                bits |= node.bits
            level.append(Node(
                bits, min(n.fewest for n in group), group[0].low, max(n.high for n in group), group, group[0].first
            ))
    return level[0]


class TreeJoin:
    """Walks two trees together and links similar sets until all groups are known."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.parent = list(range(len(sets)))
        self.links: list[tuple[int, int]] = []

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def _linked(self, node: Node) -> bool:
        """Whether all sets below ``node`` are linked with each other."""
        if not node.whole:
            own = self.root(node.first)
            node.whole = all(p.whole and self.root(p.first) == own for p in node.parts)
        return node.whole

    def _possible(self, a: Node, b: Node) -> bool:
        """Whether the largest possible overlap below ``a`` and ``b`` suffices for a link."""
        if a.high * 100 < b.low * self.percent or b.high * 100 < a.low * self.percent:
            return False
        common = (a.bits & b.bits).bit_count()
        overlap = min(a.high - max(0, a.fewest - common), b.high - max(0, b.fewest - common))
        return overlap * (100 + self.percent) >= self.percent * (a.low + b.low)

    def _similar(self, s: np.ndarray, t: np.ndarray) -> bool:
        at = np.minimum(np.searchsorted(t, s), len(t) - 1)
        shared = int((t[at] == s).sum())
        return 100 * shared >= self.percent * (len(s) + len(t) - shared)

    def walk(self, first: Node, second: Node) -> None:
        todo = [(first, second)]
        while todo:
            a, b = todo.pop()
            if self._linked(a) and self._linked(b) and self.root(a.first) == self.root(b.first):
                continue
            if a is b:
                todo += [(x, y) for i, x in enumerate(a.parts) for y in a.parts[i + 1 :]]
                todo += [(x, x) for x in a.parts]
            elif self._possible(a, b):
                if a.parts and (not b.parts or len(a.parts) >= len(b.parts)):
                    todo += [(x, b) for x in a.parts]
                elif b.parts:
                    todo += [(a, y) for y in b.parts]
                elif self._similar(self.sets[a.first], self.sets[b.first]):
                    self.parent[self.root(a.first)] = self.root(b.first)
                    self.links.append((a.first, b.first))


def _join_cluster(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that tie similar ``sets`` together; with two sides, each side is joined first."""
    join = TreeJoin(sets, percent)
    trees = [build_tree(sets, np.flatnonzero(sides == side).tolist()) for side in np.unique(sides)]
    for tree in trees:
        join.walk(tree, tree)
    if len(trees) == 2:
        join.walk(*trees)
    return join.links


def _chunked(members: DataFrame) -> DataFrame:
    """``members`` (doc_id, cluster, n_shingles) with the tasks in which each is joined.

    Small clusters share a task; a large one has a task for every two chunks.
    """
    sizes = members.groupBy("cluster").agg(F.sum("n_shingles").alias("total"))
    every = members.agg(F.sum("n_shingles")).first()[0] or 0
    bins = every // CHUNK_SHINGLES + 1
    chunks = F.ceil(F.col("total") / CHUNK_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: F.struct(
        F.concat_ws(":", F.col("cluster"), F.least(own, other), F.greatest(own, other)).alias("task"),
        (own > other).cast("int").alias("side"),
    ))
    shared = F.array(F.struct(F.pmod(F.xxhash64("cluster"), F.lit(bins)).cast("string").alias("task"), F.lit(0).alias("side")))
    dealt = members.join(sizes, "cluster").withColumn("chunks", chunks)
    return dealt.select("doc_id", "cluster", F.when(F.col("chunks") == 1, shared).otherwise(pairs).alias("tasks"))


def _links(documents: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b) for similar documents that tie every group of ``members`` together."""
    few = members.count() <= BROADCAST_MEMBERS
    dealt = _chunked(members)
    held = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(
        F.broadcast(dealt) if few else dealt, "doc_id"
    )
    kind = pa.list_(pa.struct([("task", pa.string()), ("side", pa.int32())]))
    schema = pa.schema([("doc_id", pa.int64()), ("cluster", pa.int64()), ("tasks", kind), ("shingles", pa.binary())])

    def to_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE):
            sets = shingle_sets(texts(batch, "text"), words)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("cluster"), batch.column("tasks").cast(kind),
                pa.array([s.tobytes() for s in sets], pa.binary()),
            ], schema=schema)

    def join_task(table: pa.Table) -> pa.Table:
        ids, clusters = (table.column(c).to_numpy() for c in ("doc_id", "cluster"))
        sides, raw = table.column("side").to_numpy(), table.column("shingles").to_pylist()
        order = np.lexsort((ids, clusters))
        found: list[tuple[int, int]] = []
        for group in np.split(order, np.flatnonzero(np.diff(clusters[order])) + 1):
            sets = [np.frombuffer(raw[i], np.uint64) for i in group]
            found += [(ids[group[a]], ids[group[b]]) for a, b in _join_cluster(sets, sides[group], percent)]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    columns = "doc_id bigint, cluster bigint, tasks array<struct<task: string, side: int>>, shingles binary"
    sets = held.select("doc_id", "cluster", "tasks", "text").mapInArrow(to_sets, columns)
    spread = sets.select("doc_id", "cluster", "shingles", F.explode("tasks").alias("t"))
    spread = spread.select("doc_id", "cluster", "shingles", F.col("t.task").alias("task"), F.col("t.side").alias("side"))
    return spread.groupBy("task").applyInArrow(join_task, "a bigint, b bigint")


def _candidates(sets: DataFrame) -> DataFrame:
    """(a, b) that tie all ``sets`` (doc_id, keys, rooms) together that may be similar.

    Sets that share a telling part are tied.  Parts that say little, because
    they are short or common, tie only sets that have more of them than their
    room allows: any other set also shares a telling part with each similar set.
    """
    together = Window.partitionBy("key")
    postings = sets.select(F.col("doc_id").alias("id"), F.explode("keys").alias("key"))
    shared = stored(
        postings.select("id", "key", F.count("*").over(together).alias("n")).where("n > 1").select(
            "id", "key", ((F.col("n") > COMMON_PART) | (F.col("key").bitwiseAND(1) == 1)).alias("weak"),
            F.shiftright("key", 1).bitwiseAND(63).alias("class"),
        ),
        "shared_parts",
    )
    weak = shared.where("weak")
    rooms = sets.select(F.col("doc_id").alias("id"), F.explode("rooms").alias("class", "room"))
    leaning = weak.groupBy("id", "class").count().join(rooms, ["id", "class"]).where("count > room").select("id", "class").distinct()
    used = shared.where("not weak").select("id", "key").unionByName(weak.join(leaning, ["id", "class"]).select("id", "key"))
    led = used.select("id", F.min("id").over(together).alias("leader"))
    return led.where("id <> leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of ``documents`` (doc_id, text).

    Two documents link when their sets of ``words``-word runs share at least
    ``percent`` of their union; ``component_id`` is the smallest doc_id that a
    document reaches over links, itself included.
    """
    described = stored(describe(documents, words, percent), "shingle_sets")
    filled = described.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("digest", "digest2").agg(F.min("doc_id").alias("first"))
    copies = filled.select("doc_id", "digest", "digest2").join(classes, ["digest", "digest2"]).where("doc_id <> first")
    clusters = components(_candidates(without(filled.select("doc_id", "keys", "rooms"), copies)))
    sizes = filled.select(F.col("doc_id").alias("id"), "n_shingles")
    members = stored(
        clusters.join(sizes.groupBy("id").agg(F.max("n_shingles").alias("n_shingles")), "id").select(
            F.col("id").alias("doc_id"), F.col("component").alias("cluster"), "n_shingles"
        ),
        "clusters",
    )
    groups = components(_links(documents, members, words, percent))
    return _assign(described, groups)


def _assign(described: DataFrame, groups: DataFrame) -> DataFrame:
    """Each document's component: that of its class's smallest id."""
    small = described.select("doc_id", "n_shingles", "digest", "digest2")
    classes = small.where("n_shingles > 0 and doc_id is not null").groupBy("digest", "digest2").agg(F.min("doc_id").alias("id"))
    placed = classes.join(groups, "id", "left").select(
        "digest", "digest2", F.coalesce("component", "id").alias("found")
    )
    found = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("found")).otherwise(F.col("doc_id"))
    return small.join(placed, ["digest", "digest2"], "left").select("doc_id", "n_shingles", found.alias("component_id"))
