"""Properties that must hold for any input: cleaned text is squeezed and
holds only kept characters, and deduplication is idempotent and keeps the
first record per id.  Rows are generated here, including null ids, repeated
records and odd white space."""

from __future__ import annotations

import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from murmur.functions import text as tx
from murmur.operators.dedup import dedup_first

# A small alphabet with the cases that matter: letters in both cases,
# accents, digits, punctuation, emoji, '@', URL pieces and odd white space.
ALPHABET = list("aAbBzZéÉßİΣ019_!?.,;:@/-+#'\"() ") + ["\t", "\n", " ", " ", "​", "😢", "❤️", "🇺🇸"]
WORDS = ["http://x.io/a", "www.site", "me@mail.org", "555-123-4567", "[deleted]", "[removed]", "Vent"]
TEXT = st.lists(st.one_of(st.sampled_from(ALPHABET), st.sampled_from(WORDS)), max_size=30).map("".join)
EMOJI = [("😢", "crying_face"), ("❤️", "red_heart"), ("🇺🇸", "flag_united_states")]


def _kept(ch: str) -> bool:
    return ch in " _!?." or unicodedata.category(ch)[0] in "LN"


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=60))
def test_strict_cleaning_is_squeezed_and_kept(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for (out,) in df.select(tx.clean_strict("t", EMOJI)).collect():
        assert out is not None
        assert out == out.strip(" ") and "  " not in out
        assert all(_kept(ch) for ch in out), out


ROW = st.tuples(
    st.sampled_from(["f1.json", "f2.json", "f3.json"]),
    st.integers(0, 4),
    st.one_of(st.none(), st.sampled_from(["a", "b", "c"])),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=40))
def test_dedup_keeps_first_per_id_and_is_idempotent(spark, rows):
    # Records equal in (file, position) are copies, as in the feed.
    first = {}
    for f, p, i in rows:
        first.setdefault((f, p), i)
    records = [(f, p, i) for (f, p), i in first.items()]
    copies = [(f, p, first[(f, p)]) for f, p, _ in rows]
    df = spark.createDataFrame(copies, "source_file string, pos int, id string")
    once = sorted(map(tuple, dedup_first(df).collect()), key=repr)
    twice = sorted(map(tuple, dedup_first(dedup_first(df)).collect()), key=repr)
    assert once == twice
    want = [r for r in records if r[2] is None]
    for ident in {r[2] for r in records if r[2] is not None}:
        want.append(min((r for r in records if r[2] == ident), key=lambda r: (r[0], r[1])))
    assert once == sorted(set(want), key=repr)
