"""Alignment of two tokenizers over the same texts.

Both tokenizers cut the same bytes, so the places where tokens end tell which
belong together: between two places where tokens of both end lies a group.
Mostly one token stands against one.  The search therefore keeps the current
shift between the two lists of ends, compares stretches of doubling length at
that shift, and jumps over all that agree.  Where the ends differ it walks to
the next common end, which closes an irregular group, and goes on with the
shift found there.

Tokens are linked when they share bytes.  How many documents link two ids is
counted over the whole corpus in Spark; ids that link most often are each
other's best counterparts.

Texts that are null or empty, or that a tokenizer does not give back byte for
byte (with a leading space), have no tokens and no groups.  Repeated rows
count as documents of their own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from murmur.llm.batches import text_slices, texts
from murmur.llm.tables import stored
from murmur.llm.words import WordIds

#: The two vocabularies: byte-level BPE, and pieces with byte fallback.
FIRST_FILE, SECOND_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Linked id pairs that may be sent to every task; more are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000
#: Bytes of text that a task aligns at once; lists of tokens and links take many times as much.
SLICE = 1 << 20
#: A space between two visible characters: no token of either vocabulary reaches across its start.
CUT = re.compile(r"(?<=\S) (?=\S)")
LINK = T.StructType([T.StructField(name, T.IntegerType()) for name in ("first", "second", "times")])
ADDED = T.StructType([
    *(T.StructField(name, T.LongType()) for name in ("n_first", "n_second", "n_groups", "n_links")),
    T.StructField("groups", T.StringType()), T.StructField("links", T.ArrayType(LINK)),
])


def byte_characters() -> dict[str, int]:
    """The visible characters that stand for bytes in byte-level vocabularies."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(others)}


class Vocabulary:
    """A tokenizer's ids for words, each with a leading space, and its tokens' bytes."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], spelled: list[bytes]) -> None:
        self.encode, self.spelled, self.words = encode, spelled, WordIds(self.checked)
        self.sizes = np.array([len(s) for s in spelled])
        #: Words that the tokens do not spell byte for byte.
        self.changed: set[str] = set()

    def checked(self, words: list[str]) -> list[list[int]]:
        coded = self.encode(words)
        self.changed.update(w for w, ids in zip(words, coded) if b"".join(map(self.spelled.__getitem__, ids)) != b" " + w.encode())
        return coded

    @classmethod
    def byte_level(cls, path: str) -> Vocabulary:
        tokenizer, characters = Tokenizer.from_file(path), byte_characters()
        tokenizer.encode_special_tokens = True
        spelled = [bytes(characters.get(c, 0) for c in tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())]
        return cls(lambda words: [c.ids for c in tokenizer.encode_batch([" " + w for w in words], add_special_tokens=False)], spelled)

    @classmethod
    def pieces(cls, path: str) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        spell = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        return cls(lambda words: model.encode(words, num_threads=1), [spell(i) for i in range(model.get_piece_size())])


def irregular_groups(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Groups of other than one token each, and their links, from the ends of two lists of tokens.

    A group is four numbers: its first token's index in ``a`` and in ``b``,
    and its last one's.  A link is two: an index in each.  All other tokens stand
    one against one.  Both lists rise and end alike.
    """
    groups, links = [], []
    add = links.append
    size, i, j = len(a), 0, 0
    while i < size:
        if a[i] == b[j]:
            i, j, step = i + 1, j + 1, 2
            while i < size and a[i : i + step] == b[j : j + step]:
                i, j, step = i + step, j + step, 2 * step
            while step > 1:
                step //= 2
                if a[i : i + step] == b[j : j + step]:
                    i, j = i + step, j + step
            continue
        groups += i, j
        end_a, end_b = a[i], b[j]
        add(i)
        add(j)
        while end_a != end_b:
            if end_a < end_b:
                i += 1
                end_a = a[i]
            else:
                j += 1
                end_b = b[j]
            add(i)
            add(j)
        groups += i, j
        i, j = i + 1, j + 1
    return groups, links


def _inside(size: int, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """For each of ``size`` places, whether it lies in [first, last) of one of the disjoint spans."""
    change = np.zeros(size + 1, np.int8)
    change[firsts] += 1
    change[lasts] -= 1
    return np.cumsum(change[:-1], dtype=np.int8) > 0


class Aligner:
    """Aligns the tokens of documents and writes the groups down."""

    def __init__(self, first: Vocabulary, second: Vocabulary) -> None:
        self.sides = first, second
        # Each id in decimal digits, with the mark that follows it inside and at the end of its group.
        self.written = [[f"{i}{mark}" for i in range(len(side.spelled)) for mark in f",{end}"] for side, end in zip(self.sides, "|;")]
        self.written = self.written[0] + self.written[1]

    def align(self, ids: list[np.ndarray]) -> tuple[int, int, str, np.ndarray]:
        """The number of groups and links, the groups as text, and the linked pairs: first id, second id, times."""
        groups, links = irregular_groups(*(np.cumsum(side.sizes[x]).tolist() for side, x in zip(self.sides, ids)))
        spans, linked = np.array(groups, int).reshape(-1, 4), np.array(links, int).reshape(-1, 2)
        open_first = _inside(len(ids[0]), spans[:, 0], spans[:, 2])
        open_second = _inside(len(ids[1]), spans[:, 1], spans[:, 3])
        ends = np.flatnonzero(~open_first), np.flatnonzero(~open_second)
        alone = np.diff(ends[0], prepend=-1) + np.diff(ends[1], prepend=-1) == 2
        pairs = np.concatenate([np.column_stack([ends[0][alone], ends[1][alone]]), linked])
        codes, times = np.unique(ids[0][pairs[:, 0]].astype(np.int64) << 32 | ids[1][pairs[:, 1]], return_counts=True)
        # A group's tokens of the first side precede those of the second.
        group_first, group_second = np.cumsum(~open_first) - ~open_first, np.cumsum(~open_second) - ~open_second
        order = np.empty(len(ids[0]) + len(ids[1]), int)
        order[np.arange(len(ids[0])) + np.r_[0, ends[1] + 1][group_first]] = 2 * ids[0] + ~open_first
        order[np.arange(len(ids[1])) + (ends[0] + 1)[group_second]] = 2 * (len(self.sides[0].spelled) + ids[1]) + ~open_second
        text = "".join(map(self.written.__getitem__, order.tolist()))[:-1]
        return len(ends[0]), len(pairs), text, np.column_stack([codes >> 32, codes & 0xFFFFFFFF, times])

    def documents(self, batch: list[str]) -> Iterator[tuple[int, int, int, int, str, np.ndarray]]:
        words = [CUT.split(text) if text else [] for text in batch]
        for own, *coded in zip(words, *(side.words.encode(words) for side in self.sides)):
            ids = [np.frombuffer(c, "<u4").astype(np.int64) for c in coded]
            if own and all(side.changed.isdisjoint(own) for side in self.sides):
                n_groups, n_links, written, pairs = self.align(ids)
                yield len(ids[0]), len(ids[1]), n_groups, n_links, written, pairs
            else:
                yield 0, 0, 0, 0, "", np.zeros((0, 3), int)


@lru_cache(maxsize=1)
def _aligner(first: str, second: str) -> Aligner:
    return Aligner(Vocabulary.byte_level(first), Vocabulary.pieces(second))


def align(df: DataFrame, text: str = "text", first: str | None = None, second: str | None = None) -> DataFrame:
    """``df`` with the alignment of both tokenizers in place of ``text``.

    groups lists the groups as ``a1,a2|b1;a3|b2,b3`` with the ids of both
    sides, links the distinct linked id pairs and how often each occurs.
    ``first`` and ``second`` name the vocabulary files; by default they are
    looked up in the folder that the environment variable TOKENIZER_DIR names
    on every worker.  Existing columns of the added names are replaced.
    """
    rest = [c for c in df.columns if c != text and c not in ADDED.names]

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = os.environ.get("TOKENIZER_DIR", "")
        aligner = _aligner(first or os.path.join(folder, FIRST_FILE), second or os.path.join(folder, SECOND_FILE))
        for batch in text_slices(batches, "__text", SLICE):
            *counts, written, pairs = zip(*aligner.documents(texts(batch, "__text")))
            offsets = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
            values = [pa.array(column, pa.int32()) for column in np.concatenate(pairs).T]
            links = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(values, ["first", "second", "times"]))
            columns = [*batch.select(rest).columns, *map(pa.array, counts), pa.array(written), links]
            yield pa.record_batch(columns, [*rest, *ADDED.names])

    return df.select(*rest, F.col(text).alias("__text")).mapInArrow(aligned, T.StructType([*df.select(rest).schema, *ADDED]))


def count_links(aligned: DataFrame) -> DataFrame:
    """Each linked id pair of an aligned table: first, second, documents that link it, and
    best: whether no other pair of the first id is linked in more."""
    counted = aligned.select(F.inline("links")).groupBy("first", "second").agg(F.count("*").alias("documents"))
    return counted.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("first")))


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with n_best, its links whose pair is the first id's best, and count_sum, their pairs' documents in total.

    In place of ``groups`` and ``links``.
    """
    keyed = stored(aligned.withColumn("__row", F.monotonically_increasing_id()), "aligned")
    pairs = stored(count_links(keyed), "linked_ids")
    few = pairs.count() <= BROADCAST_PAIRS
    rated = keyed.select("__row", F.inline("links")).join(F.broadcast(pairs) if few else pairs, ["first", "second"])
    sums = rated.groupBy("__row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")
    )
    joined = keyed.drop("groups", "links").join(sums, "__row", "left").drop("__row")
    return joined.withColumns({c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("n_best", "count_sum")})
