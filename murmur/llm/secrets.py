"""Secret scanning: fixed patterns, and values that would be hard to guess.

Patterns find assignments of long values to credential names, access keys and
long hexadecimal runs.  On top of these, every value that stands in a
credential context ("the password is ...") is judged by how many guesses an
informed attacker would need.  A dynamic programme cuts the value into words,
dates, repeats, keyboard walks and single characters so that the product of
the guesses is smallest; values above a threshold are reported.

What counts as a word is learned from the scanned table itself: a word costs
as many guesses as there are words in more documents.  Values in credential
contexts do not count, so a password does not vouch for itself.  Only the
counts are shuffled, and only the words that such values contain are sent to
the tasks, which then scan each document on its own.
Null texts count as empty and hold no secrets; repeated rows are reported row
by row.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from murmur.llm.batches import text_slices, texts
from murmur.llm.tables import stored

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGN_CHARS, ACCESS_CHARS = 12, 18
#: Kinds in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "guess")

#: Names that announce a credential, and how a value follows them.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private)[_ -]?key)["']?"""
    r"""(?:\x20*(?::=|=>|[:=])|\x20+(?:is|was))\x20*["'`]?([^\s"'`<>,;]{6,})""",
    re.ASCII | re.IGNORECASE,
)
HINTS = ("pass", "pwd", "secret", "token", "credential", "key")

#: Decimal logarithm of the guesses from which a value counts as a secret.
MIN_GUESSES = 10.0
#: Words that people build passwords from, the most usual first.
COMMON_WORDS = (
    "password love admin welcome dragon monkey master shadow sunshine princess football baseball superman batman "
    "summer winter spring autumn hello secret login flower freedom whatever soccer hockey killer pepper ginger "
    "cookie cheese coffee orange purple yellow silver golden tiger eagle falcon wizard ninja pirate hunter ranger "
    "michael jordan thomas robert daniel andrew jessica ashley nicole charlie maggie buster harley mustang ferrari "
    "london paris berlin madrid mother father friend family angel lucky happy smile magic music guitar computer "
    "internet server system default change letmein access guest user test demo example sample token key pass home "
    "house office money dollar phone house water fire earth star moon"
).split()
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "1qaz2wsx3edc4rfv5tgb", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?[01]\d(?:[-/.]?[0-3]\d)?)?|[0-3]?\d[-/.][01]?\d[-/.](?:19|20)?\d\d")
REPEAT = re.compile(r"(.{1,8}?)\1+", re.DOTALL)
LEET = str.maketrans("013457@$!", "oieastasi")
WORD = re.compile(r"\b[^\W\d_]{3,}\b")
#: Letters as words hardly have them: five consonants in a row, or no vowel at all.
UNSPEAKABLE_RUN, VOWEL = re.compile(r"[bcdfghjklmnpqrstvwxz]{5}"), re.compile(r"[^bcdfghjklmnpqrstvwxz]")
#: Rows that must hold a word with such letters before it counts as one.
UNSPEAKABLE_ROWS = 100
#: Distinct words that a task counts before it passes them on.
COUNTED_AT_ONCE = 200_000

_WORD_COST = {w: math.log10(rank + 1) for rank, w in reversed(list(enumerate(COMMON_WORDS, 1)))}
_WALKS = [walk for row in KEY_ROWS for walk in (row, row[::-1])]
_DATE_COST, _SPAN = math.log10(365 * 120), 40


def _char_cost(c: str) -> float:
    size = 10 if c.isdigit() else 26 if c.isascii() and c.isalpha() else 33 if c.isascii() else 200
    return math.log10(size)


def _plain(value: str) -> str:
    """``value`` in lower case with letters for the signs that stand for them, of the same length."""
    return value.lower().translate(LEET) if len(value.lower()) == len(value) else value


def guess_cost(value: str, words: Mapping[str, float] = _WORD_COST) -> float:
    """Decimal logarithm of the guesses for ``value``'s cheapest segmentation.

    ``words`` holds the cost of each known word.  Segments are looked at up to 40 characters; longer repeats and walks are
    several segments, so the time is proportional to the length.
    """
    plain = _plain(value)
    lower = value.lower() if len(value.lower()) == len(value) else value
    best = [0.0] + [math.inf] * len(value)
    for i, c in enumerate(value):
        here = best[i]
        best[i + 1] = min(best[i + 1], here + _char_cost(c))
        for j in range(i + 3, min(len(value), i + _SPAN) + 1):
            cost = words.get(plain[i:j])
            if cost is not None:
                changed = sum(a != b for a, b in zip(value[i:j], plain[i:j]))
                best[j] = min(best[j], here + cost + 0.3 * changed)
        if c.isdigit() and (m := DATE.match(value, i)):
            best[m.end()] = min(best[m.end()], here + _DATE_COST)
        for walk in _WALKS:
            at, n = walk.find(lower[i : i + 3]), 3
            if at >= 0 and i + 3 <= len(value):
                while i + n < len(value) and walk[at : at + n + 1] == lower[i : i + n + 1]:
                    n += 1
                best[i + n] = min(best[i + n], here + math.log10(len(_WALKS) * 10 * n))
        if m := REPEAT.match(value, i, i + _SPAN):
            unit = sum(map(_char_cost, m[1]))
            best[m.end()] = min(best[m.end()], here + unit + math.log10(len(m[0]) / len(m[1])))
    return best[-1]


def _base_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [("hex", *m.span()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_CHARS]
    if _hinted(text):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_CHARS]
    return spans


def _hinted(text: str) -> bool:
    folded = text.lower()
    return any(hint in folded for hint in HINTS)


def _open_values(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Where values in credential contexts stand that ``spans`` do not cover whole."""
    taken = sorted(s[1:] for s in spans)
    for m in CONTEXT.finditer(text) if _hinted(text) else ():
        upto = m.start(1)
        for start, end in taken:
            if start <= upto:
                upto = max(upto, end)
        if upto < m.end(1):
            yield m.span(1)


def find_secrets(
    text: str, threshold: float = MIN_GUESSES, words: Mapping[str, float] = _WORD_COST
) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start, then in the order of KINDS."""
    spans = _base_spans(text)
    spans += [("guess", a, b) for a, b in _open_values(text, spans) if guess_cost(text[a:b], words) >= threshold]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _parts(value: str) -> Iterator[str]:
    """Everything in ``value`` that could be a word."""
    plain = _plain(value)
    for i in range(len(plain)):
        for j in range(i + 1, min(len(plain), i + _SPAN) + 1):
            if not plain[j - 1].isalpha():
                break
            if j >= i + 3:
                yield plain[i:j]


def _speakable(word: str) -> bool:
    return not UNSPEAKABLE_RUN.search(word) and bool(VOWEL.search(word))


def word_costs(df: DataFrame, text: str = "text") -> dict[str, float]:
    """The cost of each word that values in credential contexts contain.

    Words are ranked by the number of rows of ``df`` that hold them outside
    such values; the usual words of passwords keep their own rank if it is better.
    What hardly looks like a word has to be in many rows, since a secret that was
    once pasted elsewhere is none.
    """
    schema = pa.schema([("word", pa.string()), ("n", pa.int64()), ("wanted", pa.bool_())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        wanted: set[str] = set()

        def flush() -> pa.RecordBatch:
            names = [*held, *wanted]
            flags = [False] * len(held) + [True] * len(wanted)
            rows = [pa.array(names, pa.string()), pa.array([*held.values(), *[0] * len(wanted)], pa.int64()), pa.array(flags, pa.bool_())]
            held.clear()
            wanted.clear()
            return pa.RecordBatch.from_arrays(rows, schema=schema)

        for batch in text_slices(batches, text):
            for t in texts(batch, text):
                for a, b in _open_values(t, _base_spans(t)):
                    for part in _parts(t[a:b]):
                        wanted.add(part)
                        if len(wanted) >= COUNTED_AT_ONCE:
                            yield flush()
                held.update(set(WORD.findall((CONTEXT.sub(" ", t) if _hinted(t) else t).lower())))
                if len(held) >= COUNTED_AT_ONCE:
                    yield flush()
        yield flush()

    partial = df.select(F.col(text).alias(text)).mapInArrow(run, "word string, n bigint, wanted boolean")
    counted = stored(partial.groupBy("word").agg(F.sum("n").alias("n"), F.max("wanted").alias("wanted")).where("n > 0"), "word_counts")
    # Far fewer counts differ than words: k different ones need k * k / 2 words in rows.
    rank, ranks = 0, {}
    for r in counted.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        ranks[r.n] = math.log10(rank + 2)
        rank += r.words
    costs = dict(_WORD_COST)
    for r in counted.where("wanted").toLocalIterator():
        if r.n >= UNSPEAKABLE_ROWS or _speakable(r.word):
            costs[r.word] = min(ranks[r.n], costs.get(r.word, math.inf))
    return costs


SPAN = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
])


def scan(df: DataFrame, text: str = "text", spans: str = "spans", threshold: float = MIN_GUESSES) -> DataFrame:
    """``df`` with the array column ``spans``: kind, start and end of each secret
    in ``text``, in code points, end exclusive.  ``df`` is read twice: for its
    words, and for its secrets."""
    if spans in df.columns:
        raise ValueError(f"column name already taken: {spans}")
    schema = T.StructType([*df.schema.fields, T.StructField(spans, T.ArrayType(SPAN))])
    arrow = to_arrow_schema(schema)
    words = df.sparkSession.sparkContext.broadcast(word_costs(df, text))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            found = [
                [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t, threshold, words.value)] for t in texts(batch, text)
            ]
            columns = [*batch.columns, pa.array(found, arrow.field(spans).type)]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def redact(df: DataFrame, mark: str = "[secret]", text: str = "text") -> DataFrame:
    """``df`` with every secret in ``text`` replaced by ``mark``.

    Overlapping secrets become one mark; rows without any keep their text.
    """
    own = "__spans"

    def cut(acc: Column, s: Column) -> Column:
        fresh = s.start >= acc.upto
        piece = F.substring(F.col(text), acc.upto + 1, s.start - acc.upto)
        return F.struct(
            F.when(fresh, F.concat(acc.out, piece, F.lit(mark))).otherwise(acc.out).alias("out"),
            F.greatest(acc.upto, s.end).alias("upto"),
        )

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("upto"))
    done = F.aggregate(own, start, cut, lambda acc: F.concat(acc.out, F.substring(F.col(text), acc.upto + 1, F.length(text))))
    found = scan(df, text, own)
    return found.withColumn(text, F.when(F.size(own) > 0, done).otherwise(F.col(text))).select(df.columns)
