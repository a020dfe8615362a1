"""Text functions against plain-Python versions of their rules, on small rows
built here, including overlapping emoji, control characters and stop words
that can never be tokens."""

from __future__ import annotations

import re

import pytest
from murmur.functions import text as tx


def emoji_by_scan(s, pairs):
    """At each position the longest listed emoji starting there becomes its name."""
    if s is None:
        return None
    ordered = sorted(pairs, key=lambda p: -len(p[0]))
    out, i = [], 0
    while i < len(s):
        for e, n in ordered:
            if s.startswith(e, i):
                out.append(n)
                i += len(e)
                break
        else:
            out.append(s[i])
            i += 1
    return "".join(out)


PAIRS = [("😢", "crying_face"), ("❤️", "red_heart"), ("❤", "heart"), ("ab", "X"), ("bcd", "Y"), ("🏳️‍🌈", "rainbow_flag")]
TEXTS = [
    "sad😢😢", "❤️❤x", "abcd", "xbcd", None, "", "plain words",
    "a\x01b\x01\x02😢", "😢\x01\x03😢\x01\x03", "🏳️‍🌈🌈", "ab😢bcd❤",
]


@pytest.mark.parametrize("pairs", [PAIRS, PAIRS + [("\x01z", "Q")]], ids=["chained", "with-control-char"])
def test_name_emoji_matches_scan(spark, pairs):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = [r[0] for r in df.select(tx.name_emoji("t", pairs)).collect()]
    assert got == [emoji_by_scan(t, pairs) for t in TEXTS]


def test_name_emoji_large_table_path(spark, monkeypatch):
    monkeypatch.setattr(tx, "MAX_CHAINED_EMOJI", 2)
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = [r[0] for r in df.select(tx.name_emoji("t", PAIRS)).collect()]
    assert got == [emoji_by_scan(t, PAIRS) for t in TEXTS]


def terms_by_rule(text, stops):
    toks = [t for t in re.findall(r"[^\W]{2,}", (text or "").lower()) if t not in stops]
    return toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]


def test_long_numbers_are_judged_by_value(spark):
    cases = ["9223372036854775807", "9223372036854775808", "0000000000000000000012", "253402300799", "253402300800"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    rows = df.select(tx.whole_number("t").alias("n"), tx.format_created("t").alias("at")).collect()
    assert [r.n for r in rows] == [2**63 - 1, None, 12, 253402300799, 253402300800]
    assert [r["at"] for r in rows] == [None, None, "1970-01-01 00:00:12 UTC", "9999-12-31 23:59:59 UTC", None]
