"""Column expressions for cleaning and reading post text.

Every function maps a Column to a Column and runs inside Spark's JVM
(regular expressions, string and array functions), so cleaning scales with
the number of executors.  None of them uses an array lambda, so a projection
of cleaned text stays inside whole-stage code generation.

White space, letters and digits follow Unicode, not ASCII: Java's ``\\s`` and
``\\w`` are ASCII-only, so the classes below spell out the Unicode sets that
Python's ``re`` uses for ``\\s`` and ``\\w``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as a character-class body: tab to carriage return,
# the four information separators, next line, and every separator category.
WS = r"\t-\r\x1c-\x1f\x85\p{Z}"

# Web links: from 'http' or 'www' up to the next white space.
URL = rf"http[^{WS}]+|www[^{WS}]+"
# E-mail-like tokens: a run of non-space characters with an inner '@'.  The
# look-behind anchors a match at a token start, which gives the same matches
# while avoiding quadratic backtracking on long tokens.
EMAIL = rf"(?<![^{WS}])[^{WS}]+@[^{WS}]+"
# Phone-like runs: optional '+', a digit, 8 to 12 digits, spaces or hyphens, a digit.
PHONE = r"\+?\p{Nd}[\p{Nd} -]{8,12}\p{Nd}"
# Anything that is not a letter, number, underscore, white space, '!', '?' or '.'.
SYMBOL = rf"[^\p{{L}}\p{{N}}_{WS}!?.]"
SPACES = rf"[{WS}]+"
# Term tokens: two or more letters, numbers or underscores.
TOKEN = r"[\p{L}\p{N}_]{2,}"

# Body values that mark a deleted post.
TOMBSTONES = ("[deleted]", "[removed]")

# JSON values that count as "no media": null, empty object, empty array,
# empty string, false and zero (white space around them ignored).
_EMPTY_JSON = ("null", "{}", "[]", '""', "false")
_JSON_ZERO = r"^-?0(\.0+)?([eE][+-]?[0-9]+)?$"
_JSON_EMPTY_CONTAINER = r"^(\{[ \t\n\r]*\}|\[[ \t\n\r]*\])$"
_JSON_TRIM = r"^[ \t\n\r]+|[ \t\n\r]+$"

# Collector time stamps: 'yyyy-MM-dd HH:mm:ss UTC'.
UTC_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC$"
# Epoch seconds, optionally with a fraction.
EPOCH_TEXT = r"^[0-9]+(\.[0-9]*)?$"
# The last second of the year 9999, after which a time has no four-digit year.
LAST_SECOND = 253_402_300_799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_tombstones(c: Column | str) -> Column:
    """Null, '[deleted]' and '[removed]' (exact) become ''; other values pass."""
    c = _col(c)
    return F.when(c.isNull() | c.isin(*TOMBSTONES), F.lit("")).otherwise(c)


def _quote(literal: str) -> str:
    return r"\Q" + literal + r"\E"


# Emoji tables up to this size are replaced by a chain of plain string
# replacements, which Spark compiles into generated code; larger tables take
# the array path, which is evaluated row by row outside generated code.
MAX_CHAINED_EMOJI = 128
# Control characters used to mark matched emoji inside the text: ESCAPE is
# doubled into ESCAPE + KEEP where the text already has it, so ESCAPE + MARK
# only ever appears around a match.
ESCAPE, KEEP, MARK = "\x01", "\x02", "\x03"


def _emoji_pattern(ordered: Sequence[tuple[str, str]]) -> str:
    """Alternation of the emoji, longest first, behind a look-ahead on their
    first characters so that most positions are rejected by one class test."""
    firsts = "".join(sorted({rf"\x{{{ord(e[0]):X}}}" for e, _ in ordered}))
    return f"(?=[{firsts}])(?:" + "|".join(_quote(e) for e, _ in ordered) + ")"


def name_emoji(c: Column | str, pairs: Sequence[tuple[str, str]]) -> Column:
    """Replace each listed emoji by its name, scanning left to right and
    taking the longest listed emoji that starts at each position.

    ``pairs`` is a bounded lookup of (emoji, name).  One regular expression
    pass, with the alternation ordered longest first, finds the
    leftmost-longest matches and wraps each in markers; each marked emoji is
    then swapped for its name by plain replacement.  Because markers delimit
    exactly the matched spans, the order of the replacements does not matter
    and a name is never matched again.  Null stays null.
    """
    c = _col(c)
    if not pairs:
        return c
    ordered = sorted(pairs, key=lambda p: (-len(p[0]), p[0]))
    control = ESCAPE + KEEP + MARK
    if len(ordered) > MAX_CHAINED_EMOJI or any(ch in control for e, n in ordered for ch in e + n):
        return _name_emoji_arrays(c, ordered)
    pattern = _emoji_pattern(ordered)
    opened = ESCAPE + MARK
    marked = F.regexp_replace(F.replace(c, F.lit(ESCAPE), F.lit(ESCAPE + KEEP)), pattern, f"{opened}$0{opened}")
    named = marked
    for e, n in ordered:
        named = F.replace(named, F.lit(f"{opened}{e}{opened}"), F.lit(n))
    named = F.replace(named, F.lit(ESCAPE + KEEP), F.lit(ESCAPE))
    return F.when(marked.contains(opened), named).otherwise(c)


def _name_emoji_arrays(c: Column, ordered: Sequence[tuple[str, str]]) -> Column:
    """The same replacement for large tables: split the text on the
    matches and interleave the pieces with the names looked up in a map."""
    pattern = _emoji_pattern(ordered)
    names = F.create_map(*[F.lit(x) for e, n in ordered for x in (e, n)])
    pieces = F.split(c, pattern, -1)
    found = F.regexp_extract_all(c, F.lit(f"({pattern})"), 1)
    named = F.concat(F.transform(found, lambda m: names[m]), F.array(F.lit("")))
    rebuilt = F.array_join(F.zip_with(pieces, named, lambda p, n: F.concat(p, n)), "")
    return F.when(c.rlike(pattern), rebuilt).otherwise(c)


def lowercase(c: Column | str) -> Column:
    return F.lower(_col(c))


def strip_urls(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), URL, "")


def strip_emails(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), EMAIL, "")


def strip_phones(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), PHONE, "")


def strip_symbols(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), SYMBOL, "")


def squeeze_spaces(c: Column | str) -> Column:
    """Collapse Unicode white-space runs to one space and trim the ends."""
    return F.trim(F.regexp_replace(_col(c), SPACES, " "))


def clean_strict(c: Column | str, emoji_pairs: Sequence[tuple[str, str]]) -> Column:
    """Cleaning used for stored posts: tombstones, emoji, case, links,
    e-mails, phones, symbols, then white space."""
    x = blank_tombstones(c)
    x = name_emoji(x, emoji_pairs)
    x = lowercase(x)
    x = strip_urls(x)
    x = strip_emails(x)
    x = strip_phones(x)
    x = strip_symbols(x)
    return squeeze_spaces(x)


def clean_light(c: Column | str, emoji_pairs: Sequence[tuple[str, str]]) -> Column:
    """Cleaning used before sentiment scoring: keeps punctuation and tombstones."""
    x = F.coalesce(_col(c), F.lit(""))
    x = name_emoji(x, emoji_pairs)
    x = lowercase(x)
    x = strip_urls(x)
    x = strip_emails(x)
    x = strip_phones(x)
    return squeeze_spaces(x)


def resolve_flair(primary: Column | str, fallback: Column | str) -> Column:
    """The primary flair when non-null and non-empty, else the fallback, else ''."""
    p, f = _col(primary), _col(fallback)
    return F.when(p.isNotNull() & (p != ""), p).otherwise(F.coalesce(f, F.lit("")))


def json_present(c: Column | str) -> Column:
    """True when a JSON text holds a value other than null, {}, [], "", false or 0."""
    c = _col(c)
    t = F.regexp_replace(c, _JSON_TRIM, "")
    empty = (
        t.isin(*_EMPTY_JSON)
        | (t == "")
        | t.rlike(_JSON_EMPTY_CONTAINER)
        | t.rlike(_JSON_ZERO)
    )
    return c.isNotNull() & ~empty


def has_media(media: Column | str, preview: Column | str) -> Column:
    return F.when(json_present(media) | json_present(preview), 1).otherwise(0).cast("int")


def compose_text(*parts: Column | str) -> Column:
    """Join the non-empty parts with one space, in order; all empty gives ''."""
    return F.concat_ws(" ", *[F.nullif(_col(p), F.lit("")) for p in parts])


def _epoch_seconds(c: Column) -> Column:
    """The whole seconds a text starts with; null where no time has that many."""
    seconds = F.regexp_extract(c, r"^([0-9]+)", 1).try_cast("bigint")
    return F.when(seconds <= LAST_SECOND, seconds)


def parse_created(c: Column | str) -> Column:
    """Epoch seconds (fraction dropped) or 'yyyy-MM-dd HH:mm:ss UTC' as a
    timestamp; any other text, or null, gives null.  Independent of the
    session time zone."""
    c = _col(c)
    seconds = _epoch_seconds(c)
    return (
        F.when(c.rlike(EPOCH_TEXT), F.timestamp_seconds(seconds))
        .when(c.rlike(UTC_TEXT), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss z")))
        .otherwise(F.lit(None).cast("timestamp"))
    )


def utc_text(ts: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render a timestamp as UTC wall-clock text whatever the session time zone."""
    wall = F.convert_timezone(
        F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz")
    )
    return F.date_format(wall, pattern)


def format_created(c: Column | str) -> Column:
    """Raw creation time as the collector's 'yyyy-MM-dd HH:mm:ss UTC' text.

    Epoch seconds are truncated and rendered in UTC; text already in that form
    passes unchanged; anything else gives null."""
    c = _col(c)
    seconds = _epoch_seconds(c)
    rendered = F.concat(utc_text(F.timestamp_seconds(seconds)), F.lit(" UTC"))
    return (
        F.when(c.rlike(EPOCH_TEXT), rendered)
        .when(c.rlike(UTC_TEXT), c)
        .otherwise(F.lit(None).cast("string"))
    )


def community_from_url(url: Column | str) -> Column:
    """Second path segment of a URL, or 'UnknownSubreddit' if there is none."""
    path = F.regexp_extract(_col(url), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*)?([^?#]*)", 1)
    segment = F.get(F.split(path, "/", -1), 2)
    return F.coalesce(segment, F.lit("UnknownSubreddit"))


def text_length(c: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.length(_col(c)).cast("bigint")


def engagement_score(score: Column | str, comments: Column | str) -> Column:
    return (F.coalesce(_col(score), F.lit(0)) + F.coalesce(_col(comments), F.lit(0))).cast("bigint")


def whole_number(c: Column | str) -> Column:
    """Text of a decimal number whose value is whole ('12', '12.0') as a long;
    anything else ('1.2k', 'Vote', 'Not found', null) gives null."""
    c = _col(c)
    return F.when(
        c.rlike(r"^[+-]?[0-9]+(\.0*)?$"),
        F.regexp_extract(c, r"^([+-]?[0-9]+)", 1).try_cast("bigint"),
    )
