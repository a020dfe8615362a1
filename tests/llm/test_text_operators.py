"""Token encoding, secrets, quality, language and page text on small rows and on the stored tables.

All credentials below are made up for the tests.
"""

import os
import random
import zlib

import pytest
import tiktoken
from pyspark.sql import functions as F

from murmur.llm import bpe, html_text, jobs, langid, quality, secrets

ODD_TEXTS = [None, "", " ", "a", "a" * 5000, "ab" * 900, "it's 12 o'clock\n\n  x", "Ünï ￿ 😢😢", "\x00\x01", "word " * 20000, "a", "a"]


def test_encoding_matches_the_published_tokenizer(spark, make):
    ranks = bpe.read_ranks(bpe.vocabulary_path())
    reference = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    df = make([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id bigint, text string, source string")
    coded = bpe.encode(df, decoded="plain").collect()
    assert len(coded) == len(ODD_TEXTS)
    for row in coded:
        assert row.tokens == reference.encode_ordinary(row.text or "")
        assert bytes(row.plain) == (row.text or "").encode()
    again = bpe.decode(bpe.encode(df)).collect()
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in again)


def test_encoding_refuses_a_taken_column_name_and_accepts_no_rows(make):
    df = make([], "text string, tokens int")
    with pytest.raises(ValueError):
        bpe.encode(df)
    assert bpe.encode(df.drop("tokens")).collect() == []


def test_forgetting_words_changes_nothing(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 3)
    coder = bpe.Coder(bpe.read_ranks(bpe.vocabulary_path()))
    for text in ("one two three", "four five six seven", "one two"):
        ids, counts = coder.encode([text])
        assert coder.decode(ids, counts) == [text.encode()]


def test_words_at_hand_are_not_encoded_again(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 4)
    coder, learnt = bpe.Coder(bpe.read_ranks(bpe.vocabulary_path())), []
    learn = coder._learn
    monkeypatch.setattr(coder, "_learn", lambda words: (learnt.extend(words), learn(words)))
    for word in ("one", "two", "three", "four", "five", "six"):
        ids, counts = coder.encode([f"the cat {word}"])
        assert coder.decode(ids, counts) == [f"the cat {word}".encode()]
        assert len(coder.known) <= 4
    assert learnt.count("the") == learnt.count(" cat") == 1


def test_long_runs_of_mixed_letters():
    ranks = bpe.read_ranks(bpe.vocabulary_path())
    reference = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    letters = lambda size: "".join(rng.choices("ACDEFGHIKLMNPQRSTVWYabcdefghijklmnopqrstuvwxyz", k=size))
    lines = " ".join(letters(180) for _ in range(6000))
    documents = [letters(50_000), lines, letters(199) + " " + letters(200) + " " + letters(201)]
    ids, counts = bpe.Coder(ranks).encode(documents)
    expected = [reference.encode_ordinary(t) for t in documents]
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


def test_secret_patterns():
    found = secrets.find_secrets('x token = "abcdefghijkl" AKIA' + "A1" * 8 + " deadbeefdeadbeef0 AKIASHORT")
    assert [k for k, _, _ in found] == ["assign", "access", "hex"]
    # A short value takes part in the match, so what follows it does not start a new one.
    assert secrets.find_secrets("token=secret:abcdefghijklmnop") == []
    # The Kelvin sign is no k, although Unicode folds it to one.
    assert secrets.find_secrets("toKen=abcdefghijklmnop") == []


def test_guess_cost_orders_values():
    weak = ["password123", "aaaaaaaaaaaa", "qwertyuiop", "2024-01-20", "summer2024!"]
    assert max(map(secrets.guess_cost, weak)) < secrets.MIN_GUESSES < secrets.guess_cost("Xk9$mQ2!vR7z")
    assert secrets.guess_cost("") == 0
    assert secrets.find_secrets("the password is Xk9$mQ2!vR7z today") == [("guess", 16, 28)]
    assert secrets.find_secrets("the password is password123 today") == []


def test_ordinary_words_are_no_secrets(make):
    plain = ["Your password is required here", "the secret is patience", "A reply is required, with patience", "Patience is a virtue"]
    rows = [*plain, "the password is zvkqwxjhtrbn", "again, the password is zvkqwxjhtrbn"]
    got = [r.text for r in secrets.redact(make([(t,) for t in rows], "text string")).collect()]
    assert sorted(got) == sorted([*plain, "the password is [secret]", "again, the password is [secret]"])


def test_a_secret_seen_elsewhere_stays_a_secret(make):
    rows = ["the password is zvkqwxjhtrbn", "what does zvkqwxjhtrbn mean?", "the secret is patience", "patience is a virtue"]
    got = [r.text for r in secrets.redact(make([(t,) for t in rows], "text string")).collect()]
    assert sorted(got) == sorted(["the password is [secret]", *rows[1:]])


def test_a_secret_is_found_to_its_end(make):
    rows = [("password=Abcdefgh1234$XyZ9! b",), ("password: Qz$deadbeefdeadbeef0#Xw b",), ("password=Abcdefgh1234 b",)]
    got = [r.text for r in secrets.redact(make(rows, "text string")).collect()]
    assert sorted(got) == ["[secret] b", "[secret] b", "password: [secret] b"]


def test_redaction_keeps_other_text(make):
    rows = [(1, 'a token = "abcdefghijkl0123456789abcdef" b'), (2, None), (3, ""), (4, "clean"), (4, "clean")]
    got = {(r.doc_id, r.text) for r in secrets.redact(make(rows, "doc_id bigint, text string")).collect()}
    assert got == {(1, 'a [secret]" b'), (2, None), (3, ""), (4, "clean")}


def test_quality_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    rows = jobs.score_quality(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rows)
    assert sum(r.predicted == r.quality for r in rows) >= 0.93 * len(rows)


def test_quality_of_odd_texts(spark, make, sf001):
    read = lambda name: spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
    model = quality.fit(read("documents"), read("labels"))
    rows = quality.score(make([(t,) for t in ODD_TEXTS], "text string"), model).collect()
    assert len(rows) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in rows if not r.text} == {model.prior}
    with pytest.raises(ValueError):
        quality.fit(read("documents"), read("labels").where("quality = 1"))


def test_languages_on_held_out_documents(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    rows = jobs.identify_languages(spark, sf001).join(documents, "doc_id").collect()
    assert len(rows) == documents.count()
    held = [r for r in rows if zlib.crc32(str(r.doc_id).encode()) % 3 == 1]
    assert held and all(r.held_out for r in held)
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)


def test_languages_of_odd_texts(make):
    train = make([("the cat sat on the mat", "en"), ("der hund und die katze", "de"), (None, "en"), ("x", None)], "text string, lang string")
    models = langid.train(train)
    rows = langid.identify(make([(t,) for t in [*ODD_TEXTS, "1 2 !", "the mat"]], "text string"), models).collect()
    by_text = {r.text: r for r in rows}
    assert all(by_text[t].lang_pred == "und" and by_text[t].score == 0 for t in (None, "", " ", "1 2 !", "\x00\x01"))
    assert by_text["the mat"].lang_pred == "en" and 0 < by_text["the mat"].score <= 1


def test_ngram_counts_match_plain_counting(make):
    df = make([("abab", "x"), ("ab", "x"), ("ab", "y")], "text string, lang string")
    got = {(r.lang, r.gram): r.n for r in langid.count_ngrams(df, 2).collect()}
    assert got == {("x", " a"): 2, ("x", "ab"): 3, ("x", "ba"): 1, ("x", "b "): 2, ("y", " a"): 1, ("y", "ab"): 1, ("y", "b "): 1}


def test_rare_ngrams_of_every_length_are_kept(make, monkeypatch):
    # With "aaaa" sixty million times, everything else is below a ten-millionth of the text.
    counted = make([("x", "aaaa", 60_000_000), ("x", "aaab", 1), ("x", "aabq", 1), ("x", "abqa", 2)], "lang string, gram string, n bigint")
    monkeypatch.setattr(langid, "count_ngrams", lambda *_: counted)
    monkeypatch.setattr(langid, "FILE_GRAMS", 5)
    monkeypatch.setattr(langid, "HELD_GRAMS", 6)
    models = langid.train(make([("aaaa", "x")], "text string, lang string"))
    values = {(r.size, r.context, r.gram): r.value for r in langid.chances(counted, 4).collect()}
    assert {g for size, context, g in values if size == 4 and not context} == {"aaaa", "aaab", "aabq", "abqa"}
    # Two of the four n-grams are seen once and one twice, so the discount is 2 / (2 + 2 * 1).
    assert values[4, False, "abqa"] == (2 - 0.5) / 2 and values[4, True, "abq"] == 0.5 / 2
    assert len({f for files in models.files.values() for f in files}) > 1
    known, strange = models.entropies(["q", "z"])[0][:, 0]
    assert known < strange


PAGE = """<html><head><title>T</title><script>var p = "<p>no</p>";</script></head><body>
<nav><a href="/">Home</a></nav><header>Site name</header>
<article><h1>Big &amp; news</h1><p>First <b>bold</b>
 line.<br>Same block.<p>Second one is here too.<div class="ad">Buy now</div><p>Third &lt;tag&gt;.</article>
<div id="comments"><p>I disagree with all of this.</p></div><footer>&copy; nobody</footer></body></html>"""


def test_page_text():
    weights = html_text.learn([PAGE] * 5)
    expected = "Big & news\nFirst bold line. Same block.\nSecond one is here too.\nThird <tag>."
    assert html_text.main_text(PAGE, weights) == expected
    assert html_text.main_text(PAGE.replace("article>", "section>"), weights).startswith("Big & news\nFirst bold")
    assert html_text.main_text(PAGE[: PAGE.index("Second")], weights) == "Big & news\nFirst bold line. Same block."
    assert html_text.main_text("", weights) == html_text.main_text("<nav>a</nav>", {}) == ""


def test_names_do_not_hide_the_article():
    weights = html_text.learn([PAGE] * 5)
    expected = html_text.main_text(PAGE, weights)
    for tag, names in (("div", ' class="content-sidebar-wrap"'), ("form", "")):
        wrapped = PAGE.replace("<article>", f"<{tag}{names}><article>").replace("</article>", f"</article></{tag}>")
        assert html_text.main_text(wrapped, weights) == expected
    named = PAGE.replace("<h1>", '<h1 id="how-to-share-files">').replace("<p>Second", "<figcaption>A view</figcaption><p>Second")
    assert html_text.main_text(named, weights).split("\n") == [*expected.split("\n")[:2], "A view", *expected.split("\n")[2:]]
    teaser = PAGE.replace("<p>I disagree with all of this.</p>", "<article><p>I disagree with all of this.</p></article>")
    assert html_text.main_text(teaser, weights) == expected


def test_every_page_gives_a_row(spark, odd, make):
    rows = jobs.extract_pages(spark, odd).collect()
    assert len(rows) == spark.read.parquet(os.path.join(odd, "pages.parquet")).count()
    assert all(r.n_chars == len(r.text) for r in rows)
    empty = make([(1, None), (2, "")], "page_id bigint, html string")
    assert [r.text for r in html_text.extract(empty, html_text.learn_weights(empty)).collect()] == ["", ""]


@pytest.mark.parametrize("job", [jobs.encode_documents, jobs.scan_secrets, jobs.score_quality, jobs.identify_languages])
def test_jobs_return_every_row_of_odd_tables(spark, odd, job):
    assert job(spark, odd).count() == spark.read.parquet(os.path.join(odd, "documents.parquet")).count()


def test_scan_digest(make):
    df = secrets.scan(make([("token=abcdefghijkl ffffffffffffffff",)], "text string"))
    assert df.select(secrets.listed(F.col("spans"))).first()[0] == "assign:0:18,hex:19:35"


def test_every_training_text_sets_what_is_typical(make):
    rare = [(f"{letter * 3} {letter * 5}", letter) for letter in "bcdefgh"]
    models = langid.train(make([("a aa aaa", "a")] * 4_000 + rare, "text string, lang string"))
    assert sorted(models.limits) == models.languages == list("abcdefgh")
