"""Byte-level BPE encoding and decoding as set operations inside each task.

Every task holds the vocabulary in an in-process DuckDB database.  Words the
task has not met yet become rows (word, position, token), one per byte.  A
recursive query joins neighbouring tokens with the merge table and contracts,
in every word at once, the pair of lowest rank from the left, until no pair
can be merged.  The query keeps every step's rows, which grow with the square
of a word's length, so words go through it in bounded batches, and very long
ones are contracted one by one with a queue of their pairs.  Decoding joins token positions with the vocabulary and puts
the pieces together by an ordered aggregation.

Words repeat, so each distinct word is encoded once per task; a document's
ids are then gathered by position.  Nothing is shuffled, and a lost task is
simply run again.

Null texts count as empty and give no tokens.  Repeated rows and all other
columns pass through unchanged.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from murmur.llm.batches import text_slices, texts

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: How text is cut into words before merging, as published with the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words whose ids a task remembers; beyond that only those of the texts at hand stay.
REMEMBERED_WORDS = 100_000
#: Bytes of text that a task encodes at once.
SLICE = 1 << 20
#: Bytes from which a word counts as very long.
LONG_WORD = 200
#: Sum of squared word lengths, in bytes, from which words form a new batch.
BATCH_SQUARES = 8_000_000
TOKEN_SLICE = 500_000

#: Contracts one pair of every word per step; a word's tokens are one list.
CONTRACT = """
WITH RECURSIVE state(word, toks, step) AS (
    SELECT word, list(tok ORDER BY pos), 0 FROM letters GROUP BY word
    UNION ALL
    SELECT word, toks[:place - 1] || [rank] || toks[place + 2:], step + 1
    FROM state JOIN (
        SELECT word, min((rank::BIGINT << 32) + i) AS lowest,
               (lowest >> 32)::INT AS rank, (lowest & 4294967295)::INT AS place
        FROM (
            SELECT word, unnest(toks[:-2]) AS head, unnest(toks[2:]) AS tail, unnest(range(1, len(toks))) AS i
            FROM state WHERE len(toks) > 1
        ) JOIN merges USING (head, tail)
        GROUP BY word
    ) USING (word)
)
SELECT word, unnest(toks) AS tok
FROM (SELECT word, toks FROM state QUALIFY step = max(step) OVER (PARTITION BY word) ORDER BY word)
"""

#: The sorted rows reach the aggregation in order, as the database has one thread.
JOIN_PIECES = """
SELECT doc, string_agg(piece, '') AS text
FROM (SELECT doc, piece FROM tokens JOIN vocabulary USING (tok) ORDER BY pos)
GROUP BY doc
"""


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the standard vocabulary in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Coder:
    """Encoder and decoder over one in-process database."""

    def __init__(self, ranks: dict[bytes, int]):
        self.split = regex.compile(SPLIT)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
        merges = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.ranks = {(head, tail): rank for head, tail, rank in merges}
        head, tail, rank = (pa.array(c, pa.int32()) for c in zip(*merges))
        self._store("merges", pa.table({"head": head, "tail": tail, "rank": rank}))
        # Bytes are held as the characters of the same number, so that they can be joined as text.
        pieces = pa.table({"tok": pa.array(ranks.values(), pa.int32()), "piece": [t.decode("latin-1") for t in ranks]})
        self._store("vocabulary", pieces)
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _store(self, name: str, rows: pa.Table) -> None:
        self.db.register("incoming", rows)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def _contract(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in order, and how many each word has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
        letters = pa.table({
            "word": np.repeat(np.arange(len(words), dtype=np.int32), sizes),
            "pos": (np.arange(sizes.sum()) - starts).astype(np.int32),
            "tok": self.byte_ids[np.frombuffer(b"".join(words), np.uint8)],
        })
        self.db.register("letters", letters)
        found = self.db.execute(CONTRACT).fetchnumpy()
        self.db.unregister("letters")
        return found["tok"].astype(np.int32), np.bincount(found["word"], minlength=len(words))

    def _contract_long(self, word: bytes) -> np.ndarray:
        """The ids of one word, in time and memory about proportional to its length."""
        toks = array("i", self.byte_ids[np.frombuffer(word, np.uint8)].tolist())
        size = len(toks)
        after, before = array("q", range(1, size + 1)), array("q", range(-1, size - 1))
        rank_of = self.ranks.get
        # A pair is queued as its rank and, in the lower 40 bits, its place.
        queue = [rank << 40 | i for i in range(size - 1) if (rank := rank_of((toks[i], toks[i + 1]))) is not None]
        heapify(queue)
        while queue:
            rank, i = divmod(heappop(queue), 1 << 40)
            j = after[i]
            if toks[i] < 0 or j == size or rank_of((toks[i], toks[j])) != rank:
                continue  # one of the two has been merged since
            toks[i], toks[j] = rank, -1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and right < size and (new := rank_of((toks[left], toks[right]))) is not None:
                    heappush(queue, new << 40 | left)
        ids = np.array(toks, np.int32)
        return ids[ids >= 0]

    def _learn(self, words: list[str]) -> None:
        """Encode distinct ``words`` and remember their ids."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        order = np.argsort(sizes, kind="stable")
        short = order[: np.searchsorted(sizes[order], LONG_WORD)]
        batch = np.cumsum(sizes[short] ** 2) // BATCH_SQUARES
        found = [self._contract([raw[i] for i in part]) for part in np.split(short, np.flatnonzero(np.diff(batch)) + 1) if len(part)]
        for i in order[len(short) :]:
            ids = self._contract_long(raw[i])
            found.append((ids, np.array([len(ids)])))
        self.known.update(zip((words[i] for i in order), range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in found)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate([counts for _, counts in found]))])

    def _forget(self, kept: list[str]) -> None:
        """Remember only the ids of the known words ``kept``."""
        index = np.fromiter(map(self.known.__getitem__, kept), np.int64, len(kept))
        self.ids, sizes = self._gather(index)
        self.known, self.ends = dict(zip(kept, range(len(kept)))), np.concatenate([[0], np.cumsum(sizes)])

    def _gather(self, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words numbered ``index`` in order, and how many each has."""
        starts, sizes = self.ends[index], self.ends[index + 1] - self.ends[index]
        return self.ids[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)], sizes

    def encode(self, documents: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in order, and how many each document has."""
        found = [self.split.findall(text) for text in documents]
        words = list(chain.from_iterable(found))
        distinct = set(words)
        fresh = distinct.difference(self.known)
        if len(self.known) + len(fresh) > REMEMBERED_WORDS:
            self._forget(list(distinct - fresh))
        if fresh:
            self._learn(list(fresh))
        index = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        ids, sizes = self._gather(index)
        upto = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *map(len, found)])]
        return ids, np.diff(upto)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The bytes that each document's ids stand for."""
        parts: list[list[bytes]] = [[] for _ in counts]
        doc = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        for at in range(0, len(ids), TOKEN_SLICE):
            piece = slice(at, at + TOKEN_SLICE)
            rows = {"doc": doc[piece], "pos": np.arange(len(doc[piece]), dtype=np.int32), "tok": ids[piece]}
            self.db.register("tokens", pa.table(rows))
            for i, text in self.db.execute(JOIN_PIECES).fetchall():
                parts[i].append(text.encode("latin-1"))
            self.db.unregister("tokens")
        return [b"".join(p) for p in parts]


@lru_cache(maxsize=1)
def coder(path: str) -> Coder:
    """The worker's coder for the vocabulary at ``path``."""
    return Coder(read_ranks(path))


def _offsets(counts: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())


def _with_fields(df: DataFrame, fields: list[tuple[str, T.DataType]]) -> T.StructType:
    names = {n for n, _ in fields}
    clash = names & set(df.columns)
    if clash:
        raise ValueError(f"column names already taken: {sorted(clash)}")
    return T.StructType([*df.schema.fields, *(T.StructField(n, t) for n, t in fields)])


def encode(
    df: DataFrame, text: str = "text", tokens: str = "tokens", decoded: str | None = None, vocabulary: str | None = None
) -> DataFrame:
    """``df`` with the array column ``tokens``: the ids of each whole ``text``.

    With ``decoded``, a binary column of that name holds the ids turned back
    into bytes in the same pass.  ``vocabulary`` is a rank file that every
    worker can read; it defaults to the one in TOKENIZER_DIR.
    """
    fields: list[tuple[str, T.DataType]] = [(tokens, T.ArrayType(T.IntegerType()))]
    if decoded:
        fields.append((decoded, T.BinaryType()))
    schema = _with_fields(df, fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(vocabulary_path(vocabulary))
        for batch in text_slices(batches, text, SLICE):
            ids, counts = own.encode(texts(batch, text))
            columns = [*batch.columns, pa.ListArray.from_arrays(_offsets(counts), pa.array(ids, pa.int32()))]
            if decoded:
                columns.append(pa.array(own.decode(ids, counts), pa.binary()))
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def decode(
    df: DataFrame, tokens: str = "tokens", decoded: str = "decoded", vocabulary: str | None = None
) -> DataFrame:
    """``df`` with the binary column ``decoded``: the bytes that ``tokens`` stand for.

    A null array gives no bytes.  Ids outside the vocabulary stand for nothing.
    """
    schema = _with_fields(df, [(decoded, T.BinaryType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(vocabulary_path(vocabulary))
        for batch in batches:
            lists = batch.column(tokens)
            counts = np.array([len(x) if x.is_valid else 0 for x in lists], np.int64)
            ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int32)
            columns = [*batch.columns, pa.array(own.decode(ids, counts), pa.binary())]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)
