"""Packing documents into as few token sequences of a fixed length as possible.

Documents become token ids with an end token.  Only documents longer than a
sequence are cut.  What goes together is decided on the histogram of piece
lengths alone, which never has more entries than a sequence has tokens:

* A configuration is a set of lengths that fits one sequence.  The linear
  program asks how often to use which configuration so that every piece has
  a place and the fewest sequences are used.
* Multiplicative weights solve it: lengths that are short of places gain
  value, a knapsack table finds the most valuable configurations, and these
  get a share of the places.
* The shares are rounded to whole sequences, the rest is solved again, and
  what remains is placed by best fit, longest first.

Spark numbers the pieces of each length and looks up each number's place, so
the work in tasks is a ranking of short rows and grows with their number only.

Null and empty texts hold just the end token.  Repeated rows and ids are
packed one by one; an empty table gives no pieces.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from murmur.llm.batches import text_slices, texts
from murmur.llm.tables import stored
from murmur.llm.words import WordIds
from murmur.operators.ranking import rank_within

VOCABULARY_FILE = "word_bpe_49k.json"
END_TOKEN = 1
SEQUENCE_TOKENS = 4096
#: Solving: how often the program is solved anew for what rounding has left, the
#: knapsack tables per solution, the configurations taken from each, and the
#: share of a length's pieces that a configuration gets places for.
SOLUTIONS, TABLES, TAKEN, SHARE = 1, 200, 64, 0.25
#: How fast a length loses value with its places, and how near to the most
#: valuable configuration another has to be.
DECAY, NEAR = 0.1, 0.995

#: Pairs of a length and how often a sequence holds it.
Configuration = tuple[tuple[int, int], ...]


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    tokenizer = Tokenizer.from_file(path)
    model = tokenizer.model

    marks = {mark: tokenizer.encode(mark, add_special_tokens=False).ids for mark in ("", ".", ",")}

    def encode(words: list[str]) -> list[list[int]]:
        # English letters need no normalising, which costs more than finding the tokens.
        coded, others = {}, []
        for word in words:
            letters, mark = (word[:-1], word[-1]) if word.endswith((".", ",")) else (word, "")
            if letters.isascii() and letters.isalpha():
                coded[word] = [token.id for token in model.tokenize(letters.lower())] + marks[mark]
            else:
                others.append(word)
        coded.update(zip(others, (c.ids for c in tokenizer.encode_batch(others, add_special_tokens=False))))
        return [coded[word] for word in words]

    return WordIds(encode)


def _words(text: str) -> list[str]:
    """Parts of ``text``; the tokens of this vocabulary never reach across white space."""
    return text.replace("\n", " ").split(" ")


def cut(
    df: DataFrame, text: str = "text", length: int = SEQUENCE_TOKENS, end: int = END_TOKEN, path: str | None = None
) -> DataFrame:
    """Encode ``text`` and cut it into pieces of at most ``length`` tokens.

    In place of ``text`` come piece (from 0), start (its first token's place in
    the document), length, and tokens (little-endian 32-bit ids).  ``path``
    names the vocabulary file; by default it is looked up in the folder that
    the environment variable TOKENIZER_DIR names on every worker.
    """
    rest = [c for c in df.columns if c not in (text, "piece", "start", "length", "tokens")]
    added = T.StructType.fromDDL("piece int, start bigint, length bigint, tokens binary")
    stop = np.array([end], "<u4").tobytes()

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = _word_ids(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
        for batch in text_slices(batches, "__text"):
            coded = [ids + stop for ids in word_ids.encode([_words(text) for text in texts(batch, "__text")])]
            spans = [(row, at) for row, ids in enumerate(coded) for at in range(0, len(ids), 4 * length)]
            rows, starts = np.array(spans).T
            tokens = [coded[row][at : at + 4 * length] for row, at in spans]
            sizes = np.array([len(t) // 4 for t in tokens])
            kept = batch.take(pa.array(rows)).select(rest).columns
            columns = [pa.array(starts // (4 * length), pa.int32()), pa.array(starts // 4), pa.array(sizes), pa.array(tokens)]
            yield pa.record_batch([*kept, *columns], [*rest, *added.names])

    return df.select(*rest, F.col(text).alias("__text")).mapInArrow(pieces, T.StructType([*df.select(rest).schema, *added]))


def most_valuable(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each room up to the last length: the most value that fits, and the length it takes next (0: none).

    ``values[k]`` is the value of a piece of length k, 0 for lengths not in use.
    """
    room = len(values) - 1
    best, backward, taken = np.zeros(room + 1), np.zeros(room + 1), np.zeros(room + 1, int)
    for c in range(1, room + 1):
        totals = values[1 : c + 1] + backward[room - c + 1 :]
        k = int(totals.argmax())
        best[c] = backward[room - c] = totals[k]
        taken[c] = k + 1
    return best, taken


def _filled(taken: np.ndarray, values: np.ndarray, first: int) -> Configuration:
    """The most valuable configuration that holds a piece of length ``first``."""
    held, room = defaultdict(int, {first: 1}), len(taken) - 1 - first
    while room:
        size = int(taken[room])
        if values[size]:
            held[size] += 1
        room -= size
    return tuple(sorted(held.items(), reverse=True))


def solve(counts: np.ndarray, seed: int = 3) -> dict[Configuration, float]:
    """How many sequences of which configuration give every piece a place; ``counts[k]`` pieces have length k."""
    rng = np.random.default_rng(seed)
    room, lengths = len(counts) - 1, np.flatnonzero(counts)
    places, used = np.zeros(room + 1), defaultdict(float)
    for _ in range(TABLES):
        covered = places[lengths] / counts[lengths]
        values = np.zeros(room + 1)
        # The slight noise makes equally good configurations take turns.
        values[lengths] = lengths * np.exp(-DECAY * np.maximum(covered - np.median(covered), -3)) * (1 + rng.random(len(lengths)) / 1000)
        best, taken = most_valuable(values)
        good = values[lengths] + best[room - lengths] >= NEAR * best[room]
        for first in lengths[good][np.argsort(covered[good], kind="stable")][:TAKEN].tolist():
            configuration = _filled(taken, values, first)
            times = SHARE * counts[first] / dict(configuration)[first]
            used[configuration] += times
            for size, n in configuration:
                places[size] += times * n
    # Places in all are as many tokens as the pieces have.
    scale = (counts * np.arange(room + 1)).sum() / (places * np.arange(room + 1)).sum()
    return {configuration: times * scale for configuration, times in used.items()}


def best_fit(counts: np.ndarray) -> list[tuple[Configuration, int]]:
    """Place pieces, longest first, where the least room is left; equal sequences are filled together."""
    capacity, rooms, done = len(counts) - 1, defaultdict(list), []
    open_rooms = 0  # bit k is set where a started sequence has room for k tokens
    for size in range(capacity, 0, -1):
        left = int(counts[size])
        while left:
            fitting = open_rooms >> size
            room = (fitting & -fitting).bit_length() - 1 + size if fitting else capacity
            held, sequences = rooms[room].pop() if fitting else ((), left)
            each = room // size
            full = min(sequences, left // each)
            filled = [(each, full), (left - full * each, int(sequences > full and left > full * each))]
            if fitting and sequences > full + filled[1][1]:
                rooms[room].append((held, sequences - full - filled[1][1]))
            for n, times in filled:
                if times:
                    n = min(n, each)
                    rooms[room - n * size].append(((*held, (size, n)), times))
                    open_rooms |= 1 << room - n * size
                    left -= n * times
            if not rooms[room]:
                open_rooms &= ~(1 << room)
    for groups in rooms.values():
        done += groups
    return done


def plan(counts: np.ndarray) -> list[tuple[Configuration, int]]:
    """Configurations and their numbers of sequences that hold exactly ``counts[k]`` pieces of each length k."""
    left, whole = counts.copy(), []
    room = len(counts) - 1
    for _ in range(SOLUTIONS):
        if not left.any():
            break
        shares = solve(left)
        empty = {configuration: room - sum(size * n for size, n in configuration) for configuration in shares}
        usual = np.median([empty[c] for c in shares])
        for configuration, times in sorted(shares.items(), key=lambda share: -share[1]):
            sequences = min(round(times), *(int(left[size]) // n for size, n in configuration))
            if sequences and empty[configuration] <= usual:
                whole.append((configuration, sequences))
                for size, n in configuration:
                    left[size] -= n * sequences
    return whole + best_fit(left)


def pack(pieces: DataFrame, order: list[str], length: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id and offset, their place in sequences of ``length`` tokens.

    Pieces lie one after the other without gaps.  The column length holds
    their sizes (1 to ``length``); ``order`` names columns that tell pieces
    apart, so that the result is the same in every run.  Leave out wide
    columns and join them later: the rows are sorted once.
    """
    # Sorting reads its input twice, and encoding texts again would cost more than storing their lengths.
    numbered = rank_within(stored(pieces, "pieces"), ["length"], [F.col(c) for c in order], "__rank")
    counts = np.zeros(length + 1, np.int64)
    for size, n in numbered.groupBy("length").count().collect():
        counts[size] = n
    slots, first = [], 0  # (length, rank of its first piece there, pieces per sequence, first sequence, offset)
    given = np.zeros(length + 1, np.int64)
    for configuration, sequences in plan(counts):
        offset = 0
        for size, n in configuration:
            slots.append((size, given[size], n, first, offset))
            given[size] += n * sequences
            offset += n * size
        first += sequences
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)
    sizes = np.searchsorted(table[:, 0], np.arange(length + 2))
    columns = pieces.columns

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = (batch.column(c).to_numpy() for c in ("length", "__rank"))
            rank, at = rank - 1, np.zeros(len(rank), np.int64)
            for one in np.unique(size):
                rows, low, high = size == one, sizes[one], sizes[one + 1]
                at[rows] = low + np.searchsorted(table[low:high, 1], rank[rows], side="right") - 1
            _, begin, each, sequence, offset = table[at].T
            sequence, offset = sequence + (rank - begin) // each, offset + (rank - begin) % each * size
            yield pa.record_batch([*batch.select(columns).columns, pa.array(sequence), pa.array(offset)], [*columns, "sequence_id", "offset"])

    added = T.StructType.fromDDL("sequence_id bigint, offset bigint")
    return numbered.mapInArrow(place, T.StructType([*pieces.schema, *added]))
