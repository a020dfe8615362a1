"""Vector whitening, sequence packing and tokenizer alignment against plain computations.

All texts are made up for the tests.
"""

import hashlib
import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from murmur.llm import alignment, jobs, packing, whitening, words

ODD_TEXTS = [None, "", " ", "a", "a" * 5000, "it's 12 o'clock\n\n  x", "Ünï ￿ 😢😢", "\x00\x01 \x1c!", "x  y \n z\t.", "a▁b",
             "<|endoftext|> is <s> text", "Ａ ﬁ ́e é", "word " * 3000, "same", "same", "e f g h"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# Whitening


def test_whitening_matches_plain_covariance(make):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((300, 5)) @ rng.standard_normal((5, 5)) + 1000).round(3)
    odd = [None, [], [None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1e30] * 5, [1.0, 2.0]]
    rows = [(i, v, 7) for i, v in enumerate([*vectors.tolist(), *odd, vectors[0].tolist()])]
    df = make(rows, "vec_id bigint, embedding array<double>, whitened int")
    model = whitening.fit(df)
    got = whitening.transform(df, model, kept=3).orderBy("vec_id").collect()
    kept = np.floor(np.vstack([vectors, vectors[:1]]) * 1024)
    assert [r.vec_id for r in got] == [*range(300), 300 + len(odd)] and model.n == len(kept) == 301
    values, axes = np.linalg.eigh(np.cov(kept.T, bias=True))
    plain = (kept - kept.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert np.allclose(np.abs([r.whitened for r in got]), np.abs(plain), atol=1e-8)
    assert np.allclose(model.explained, values[::-1] / values.sum(), atol=1e-12)
    whole = kept.astype(int)
    assert [r.deviation for r in got] == ((301 * whole - whole.sum(axis=0)) ** 2).sum(axis=1).tolist()


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 4).flatmap(lambda w: st.lists(st.lists(st.integers(-(2**40) + 1, 2**40 - 1), min_size=w, max_size=w), min_size=1, max_size=150)))
def test_bit_planes_give_exact_products(rows):
    scatter = whitening.Scatter(len(rows[0]))
    scatter.add(np.array(rows[:70]))
    if rows[70:]:
        scatter.add(np.array(rows[70:]))
    exact = np.array(rows, object)
    assert (scatter.products == exact.T @ exact).all() and (scatter.sums == exact.sum(axis=0)).all() and scatter.n == len(rows)


def test_whitening_without_variation(make):
    for rows in ([], [(1, None)], [(1, [2.0, 3.0])], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]):
        df = make(rows, "vec_id bigint, embedding array<double>")
        model = whitening.fit(df)
        assert model.explained == [] and all(r.whitened == [] for r in whitening.transform(df, model).collect())
        assert whitening.identity_error(df, 0) == 0


def test_whitening_job(spark, sf0001, odd):
    for root in (sf0001, odd):
        rows = jobs.whiten_vectors(spark, root).collect()
        assert rows and {r.component for r in rows} == set(range(1, 9)) and len({r.vec_id for r in rows}) * 8 == len(rows)
        assert max(r.identity_error for r in rows) < 1e-10


# Packing


def token_counts(documents):
    tokenizer = Tokenizer.from_file(vocabulary(packing.VOCABULARY_FILE))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in documents]


def test_pieces_hold_the_tokenizers_ids(make):
    rows = packing.cut(make([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id int, text string, length string"), length=50).collect()
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == 50 * r.piece == len(found[r.doc_id]) and r.length == len(r.tokens) // 4 <= 50
        found[r.doc_id] += np.frombuffer(r.tokens, "<u4").tolist()
    assert [found[i] for i in range(len(ODD_TEXTS))] == token_counts(ODD_TEXTS)


def check_places(rows, length):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, size in sorted(places):
            assert offset == end
            end += size
        assert end <= length
    return len(sequences)


def test_packing_is_gapless_and_tight(make):
    rng = np.random.default_rng(2)
    sizes = np.minimum(rng.geometric(0.02, 3000), 100).tolist()
    rows = packing.pack(make(list(enumerate(sizes)), "id int, length bigint"), ["id"], length=100).collect()
    assert sorted((r.id, r.length) for r in rows) == list(enumerate(sizes))
    assert check_places(rows, 100) <= math.ceil(sum(sizes) / 100) * 1.002 + 1
    assert packing.pack(make([], "id int, length bigint"), ["id"], length=100).collect() == []


def test_large_pieces_are_paired_with_fitting_ones():
    counts = np.zeros(101, int)
    counts[[60, 55, 45, 40]] = 500
    planned = packing.plan(counts)
    assert sum(n for _, n in planned) == 1000
    counts[:], counts[51] = 0, 9
    assert sum(n for _, n in packing.plan(counts)) == 9


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_best_fit_equals_placing_pieces_one_by_one(sizes):
    rooms = []
    for size in sorted(sizes, reverse=True):
        fitting = [room for room in rooms if room >= size]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append(min(fitting, default=30) - size)
    groups = packing.best_fit(np.bincount(sizes, minlength=31))
    assert sorted(rooms) == sorted(30 - sum(s * n for s, n in held) for held, times in groups for _ in range(times))


def test_the_knapsack_table_finds_the_best_configuration():
    values = np.array([0, 1, 0, 3.5, 5, 0, 0, 9, 0, 0, 0])
    best, taken = packing.most_valuable(values)
    plain = [0.0]
    for room in range(1, 11):
        plain.append(max(values[k] + plain[room - k] for k in range(1, room + 1)))
    assert best.tolist() == plain and packing._filled(taken, values, 3) == ((7, 1), (3, 1))


def test_packing_job(spark, sf0001, odd):
    for root in (sf0001, odd):
        documents = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "text").collect()
        rows = jobs.pack_documents(spark, root).collect()
        expected = Counter()
        for row, ids in zip(documents, token_counts([d.text for d in documents])):
            for start in range(0, len(ids), 4096):
                part = np.array(ids[start : start + 4096], "<u4")
                expected[row.doc_id, start // 4096, start, len(part), zlib.crc32(part.tobytes())] += 1
        assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
        assert check_places(rows, 4096) <= math.ceil(sum(r.length for r in rows) / 4096) + 1


# Alignment


def plain_alignment(text):
    """Groups and links of one text from every common byte offset and every overlap."""
    first, second = Tokenizer.from_file(vocabulary(alignment.FIRST_FILE)), sentencepiece.SentencePieceProcessor(model_file=vocabulary(alignment.SECOND_FILE))
    first.encode_special_tokens = True
    if not text:
        return "", Counter()
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    characters = alignment.byte_characters()
    spell_a = [bytes(characters[c] for c in first.id_to_token(i)) for i in a]
    spell_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if b"".join(spell_a) != (" " + text).encode() or b"".join(spell_b) != (" " + text).encode():
        return "", Counter()
    ends = [np.cumsum([len(s) for s in side]).tolist() for side in (spell_a, spell_b)]
    groups, start = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, at) if start < e <= end) for ids, at in zip((a, b), ends)))
        start = end
    links, j = Counter(), 0
    for i, end in enumerate(ends[0]):
        begin = end - len(spell_a[i])
        while ends[1][j] <= begin:
            j += 1
        k = j
        while k < len(b) and ends[1][k] - len(spell_b[k]) < end:
            links[a[i], b[k]] += 1
            k += 1
    return ";".join(groups), links


def check_alignment(rows, documents):
    """``rows`` and ``documents`` in the same order."""
    plain = [plain_alignment(t) for t in documents]
    count = Counter(pair for _, links in plain for pair in links)
    most = Counter()
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    for row, (groups, links) in zip(rows, plain, strict=True):
        expected = (
            len(groups.replace("|", ";").replace(",", ";").split(";")) if groups else 0, len(groups.split(";")) if groups else 0, links.total(),
            sum(n for pair, n in links.items() if count[pair] == most[pair[0]]), sum(n * count[pair] for pair, n in links.items()),
            hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        )
        assert (row.n_a + row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum, row.groups_sha256) == expected


def test_alignment_of_odd_texts(spark, make, tmp_path, monkeypatch):
    documents = [*ODD_TEXTS, "incomprehensibilities étaient overwhelmingly naïve, unerhört"]
    make([(i, t) for i, t in enumerate(documents)], "doc_id bigint, text string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    for pairs in (alignment.BROADCAST_PAIRS, 0):
        monkeypatch.setattr(alignment, "BROADCAST_PAIRS", pairs)
        check_alignment(jobs.align_tokenizers(spark, str(tmp_path)).orderBy("doc_id").collect(), documents)


def test_alignment_job(spark, sf0001):
    documents = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).orderBy("doc_id").collect()
    check_alignment(jobs.align_tokenizers(spark, sf0001).orderBy("doc_id").collect(), [d.text for d in documents])


def test_alignment_keeps_other_columns(make):
    df = make([(1, "a b", 5)], "doc_id int, text string, links int")
    assert alignment.align(df).columns == ["doc_id", *alignment.ADDED.names]
    assert alignment.rate_links(alignment.align(df.where("doc_id = 2"))).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.booleans(), st.booleans()), max_size=80))
def test_groups_close_at_every_common_end(cuts):
    cuts = [*cuts, (True, True)]
    a, b = ([at for at, cut in enumerate(cuts) if cut[side]] for side in (0, 1))
    groups, links = alignment.irregular_groups(a, b)
    common, start, expected = sorted(set(a) & set(b)), -1, []
    for end in common:
        first, second = ([i for i, e in enumerate(side) if start < e <= end] for side in (a, b))
        if len(first) + len(second) > 2:
            expected += [first[0], second[0], first[-1], second[-1]]
        start = end
    assert groups == expected
    assert len(links) // 2 == sum(expected[k + 2] - expected[k] + expected[k + 3] - expected[k + 1] + 1 for k in range(0, len(expected), 4))


def test_only_words_that_come_again_stay_remembered(monkeypatch):
    monkeypatch.setattr(words, "REMEMBERED_WORDS", 5)
    encoded = []
    own = words.WordIds(lambda new: (encoded.extend(new), [[len(w), ord(w[0])] for w in new])[1])
    for i in range(100):
        told = ["the", f"w{i}", "cat"]
        assert own.encode([told]) == [b"".join(words.pack("<2I", len(w), ord(w[0])) for w in told)]
        assert len(own.known) + len(own.older) <= 2 * (5 + 3)
    assert encoded.count("the") == encoded.count("cat") == 1
