"""Near duplicates, test passages, URL rules, shards and the pipeline against brute force."""

import itertools
import os
import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from murmur.llm import decontaminate, jaccard, jobs, shards, urls, vectors
from murmur.llm.components import components


def grouped(ids, linked):
    """Smallest id that each id reaches over the pairs for which ``linked`` holds."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(root), 2):
        if linked(a, b):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: find(i) for i in root}


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def edited(seed):
    """Families of texts with a few changed words, exact copies, and a passage in all of them."""
    rng = random.Random(seed)
    passage = " ".join(f"p{i}" for i in range(12))
    texts = [None, "", " ", "a", "a", "a b", "A  b", "one two three four", "x " * 3000]
    for family in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice((6, 9, 14, 60, 300)))]
        for _ in range(10):
            new = [w if rng.random() > 0.012 else f"n{rng.random()}" for w in words]
            texts.append(" ".join(new) + (" " + passage if family % 2 else ""))
    return texts


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_text_groups_match_brute_force(make, monkeypatch, words, percent):
    monkeypatch.setattr(jaccard, "CHUNK_SHINGLES", 500)
    texts = edited(words)
    sets = {i: shingles(t, words) for i, t in enumerate(texts)}
    similar = lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    expected = grouped(sets, similar)
    df = make([(i, t, "k", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, component string, keys int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(df, words, percent).collect()}
    assert got == {i: (len(sets[i]), expected[i]) for i in sets}


def test_long_lists_of_cluster_members_are_not_broadcast(make, monkeypatch):
    df = make([(i, t) for i, t in enumerate(edited(3))], "doc_id bigint, text string")
    groups = lambda: sorted(map(tuple, jaccard.near_duplicates(df, 3, 90).collect()))
    expected, dealt = groups(), []
    monkeypatch.setattr(jaccard, "BROADCAST_MEMBERS", 0)
    monkeypatch.setattr(jaccard.F, "broadcast", lambda table: (dealt.append("tasks" in table.columns), table)[1])
    assert groups() == expected
    assert not any(dealt)


def test_text_groups_of_repeated_and_missing_ids(make):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "a b c d")]
    got = jaccard.near_duplicates(make(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (1, 1), (1, 1), (2, 1)]
    assert jaccard.near_duplicates(make([], "doc_id bigint, text string")).collect() == []


def test_a_short_text_alone_is_one_run(make):
    assert [len(s) for s in jaccard.shingle_sets(["one two three"], 5)] == [1]
    got = jaccard.near_duplicates(make([(1, "one two three")], "doc_id bigint, text string"), words=5, percent=80).collect()
    assert [(r.doc_id, r.n_shingles, r.component_id) for r in got] == [(1, 1, 1)]


def test_components_of_a_long_chain(make):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    got = {r.id: r.component for r in components(make(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_vector_groups_match_brute_force(make):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 64))
    near = np.vstack([base + rng.standard_normal(base.shape) * s for s in (0.0, 0.05, 0.15, 0.25)])
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(near)]
    rows += [(500, None, 1), (501, [0.0] * 64, 1), (502, [float("nan")] * 64, 1), (503, rows[0][1], None), (504, [None] * 64, 0)]
    got = {r.vec_id: r for r in vectors.near_duplicates(make(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    same = np.arange(len(near)) % 2
    linked = (unit @ unit.T >= 0.93) & (same[:, None] == same)
    found, all_links = sum(got[i].n_links for i in range(len(near))), int(linked.sum()) - len(near)
    assert 0.9 * all_links <= found <= all_links and all_links > 100
    assert all(got[i].n_links == 0 and got[i].kept and got[i].component_id == i for i in range(500, 505))


def test_passages_match_brute_force(spark, sf001):
    read = lambda name: duckdb.sql(f"SELECT * FROM '{sf001}/{name}.parquet'").fetchall()
    windows = {}
    for item, text, *_ in read("benchmark"):
        words = decontaminate.words(text)
        for i in range(max(1, len(words) - 9)):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item)
    sizes = {len(w) for w in windows}
    expected = {}
    for doc, text, *_ in read("documents"):
        words, hit, items = decontaminate.words(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        expected[doc] = (len(words), len(hit), len(items), bool(hit))
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in jobs.find_contamination(spark, sf001).collect()}
    assert got == expected and any(e[3] for e in expected.values())


def test_moved_words_are_proximity_matches(make):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = [(1, f"x {item} y"), (2, item.replace("zeta", "very zeta")), (3, "alpha kappa"), (4, None), (5, "KAPPA! " + item.upper())]
    found = decontaminate.find_test_passages(
        make(docs, "doc_id bigint, text string"), make([(9, item), (8, None), (7, "")], "item_id bigint, text string")
    )
    got = {r.id: [(m.item_id, m.start, m.end, m.exact) for m in r.matches] for r in found.collect()}
    assert got[1] == [(9, 1, 11, True)] and got[5] == [(9, 1, 11, True)]
    assert [m[3] for m in got[2]] == [False] and got[3] == got[4] == []


def test_rows_without_an_own_id_stay_apart(make, monkeypatch):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = make([(1, item), (1, "other words"), (None, item), (None, None), (None, item)], "doc_id bigint, text string").repartition(2)
    benchmark = make([(9, item), (8, "some other text here")], "item_id bigint, text string")
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 5)
    rows = decontaminate.find_test_passages(docs, benchmark).collect()
    assert sorted((r.id or 0, len(r.matches)) for r in rows) == [(0, 0), (0, 1), (0, 1), (1, 0), (1, 1)]


URLS = {
    "https://A.example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
    "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
    "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
    "http://x.example.com/de/1#t": ("x.example.com", "/de/1", "example.com/de/", "block"),
    "http://b.org/fr/": ("b.org", "/fr/", "org/fr/", "allow"),
    "ftp://h?x": ("h", "", None, "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
}


def test_url_rules(make):
    pages = make([(i, u, None) for i, u in enumerate(URLS)], "page_id bigint, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(pages).collect()}
    assert got == dict(enumerate(URLS.values()))


def test_hosts_that_link_to_blocked_ones_are_blocked(make):
    bad = "".join(f'<a href="http://spam.net/{i}">x</a>' for i in range(9))
    pages = [(1, "http://spam.net/", ""), (2, "http://friend.info/", bad), (3, "http://other.info/", '<a href="http://fine.info/">y</a>')]
    got = {r.page_id: r.verdict for r in urls.judge(make(pages, "page_id bigint, url string, html string")).collect()}
    assert got == {1: "block", 2: "block", 3: "allow"}


def test_a_portal_does_not_clear_hosts_that_link_only_to_spam(make):
    link = lambda *hosts: "".join(f'<a href="https://{h}/">x</a>' for h in hosts)
    farm = [f"h{i}.info" for i in range(50)]
    pages = [("http://portal.org/fr/", link(*farm, "news.info")), ("http://spam.net/", ""), ("http://news.info/", link("portal.org", "fine.info", "spam.net", "b.info", "c.info", "d.info"))]
    rows = [(i, u, h) for i, (u, h) in enumerate([*pages, *((f"http://{h}/", link("spam.net")) for h in farm)])]
    verdicts = {r.host: r.verdict for r in urls.judge(make(rows, "page_id bigint, url string, html string")).collect()}
    assert all(verdicts[h] == "block" for h in farm) and verdicts["news.info"] == verdicts["portal.org"] == "allow"


def test_host_scores_equal_plain_iteration(make):
    rng = random.Random(8)
    hosts = [f"h{i}" for i in range(40)]
    links = sorted({(rng.choice(hosts[:30]), rng.choice(hosts)) for _ in range(150)})
    links = [(a, b) for a, b in links if a != b]
    seeds = [("h1", 1.0, 0.0), ("h2", 0.5, 0.0), ("h3", 0.0, 1.0), ("alone", 1.0, 0.0)]
    got = urls.host_scores(make(seeds, "host string, trust double, distrust double"), make(links, "source string, target string")).collect()
    for kind, at, edges in (("trust", 1, links), ("distrust", 2, [(b, a) for a, b in links])):
        own = {s[0]: s[at] for s in seeds}
        out, score = Counter(a for a, _ in edges), dict.fromkeys({*own, *(h for e in edges for h in e)}, 0.0)
        for _ in range(300):
            new = {h: 0.15 * own.get(h, 0) for h in score}
            for a, b in edges:
                new[b] += 0.85 * score[a] / out[a]
            score = new
        assert {r.host: r[kind] for r in got} == pytest.approx(score, rel=1e-3)


def test_no_pages_and_no_links(make):
    assert urls.judge(make([], "page_id bigint, url string, html string")).collect() == []


def test_flow_is_cheapest():
    flow = shards.min_cost_flow([10, 4, 0], [7, 7], [[0, 1], [1, 0], [1, 1]])
    assert [sum(f) for f in flow] == [10, 4, 0] and flow[0][0] == 7 and flow[1][1] == 4


def test_shards_are_equal_and_numbered(spark, sf001):
    rows = jobs.grow_shards(spark, sf001).collect()
    sizes, slots = {}, {}
    for r in rows:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) - min(sizes.values()) < 0.02 * max(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    crc = dict(duckdb.sql(f"SELECT doc_id, text FROM '{sf001}/documents.parquet'").fetchall())
    import zlib

    assert all(r.text_crc32 == zlib.crc32(crc[r.doc_id].encode()) and r.size == len(crc[r.doc_id].encode()) + 1 for r in rows)


def test_a_very_frequent_text_is_spread(make):
    rows = [(i, "same text again" if i % 3 else f"text {i}", 0) for i in range(3000)]
    moved = shards.reshard(make(rows, "doc_id bigint, text string, old_shard int"), 8)
    sizes = [r["s"] for r in moved.groupBy("shard").agg(F.sum("size").alias("s")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.1 * min(sizes)
    assert shards.reshard(make([], "doc_id bigint, text string, old_shard int"), 8).collect() == []


def test_merging_shards_keeps_the_rows_of_unchanged_ones(make):
    # Shards 0 and 1 are full, 2 to 5 half full; four full ones are to remain.
    old = [0] * 40 + [1] * 40 + [s for s in (2, 3, 4, 5) for _ in range(20)]
    df = make([(i, f"text {i:04}", s) for i, s in enumerate(old)], "doc_id bigint, text string, old_shard int")
    assert shards.deal(df, 4)[1] == {2, 3, 4, 5}
    rows = shards.reshard(df, 4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(160))
    assert all(r.shard == r.old_shard for r in rows if r.old_shard < 4)
