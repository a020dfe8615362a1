"""Host trust against a plain iteration over links found with simple patterns; the pages are made up for the test."""

from collections import Counter

import pytest

from murmur.llm import hosts, jobs, urls

PAGES = [
    (1, "https://user:pw@A.example:8080/x?//no", '<a href=" https://B.example/1 ">x</a><a href="//b.example">y</a><a href=/local>z</a><!-- <a href="//c.example">n</a> -->'),
    (2, "http://a.example", '<script>"<a href=//c.example>"</script><a class=k HREF="HTTP://d.example:80/?u=//c.example&amp;x">q</a><a href="mailto:x@e.example">m</a><a>'),
    (3, "http://b.example/", '<a href="&#104;ttp://d.example/">w</a><a href="http://b.example/own">o</a>'),
    (4, "http://b.example/", None), (5, "no address", '<a href="//a.example">x</a>'), (6, None, ""), (7, "http://lonely.example", ""),
]
REVIEWS = [("a.example", "trusted"), ("d.example", "spam"), ("f.example", "spam")]
LINKS = {("a.example", "b.example"), ("a.example", "d.example"), ("b.example", "d.example")}


def plain_scores(links, seeds):
    out = Counter(a for a, _ in links)
    score = Counter()
    for _ in range(300):
        new = Counter({h: 0.15 for h in seeds})
        for a, b in links:
            new[b] += 0.85 * score[a] / out[a]
        score = new
    return score


def test_report_of_made_up_pages(make):
    rows = hosts.report(make(PAGES, "page_id bigint, url string, html string"), make(REVIEWS, "host string, review string")).collect()
    got = {r.host: tuple(r)[1:5] for r in rows}
    assert got == {
        "a.example": ("trusted", 2, 2, 0), "b.example": (None, 2, 1, 1), "d.example": ("spam", 0, 0, 2), "f.example": ("spam", 0, 0, 0),
        "lonely.example": (None, 1, 0, 0),
    }
    trust, distrust = plain_scores(LINKS, ["a.example"]), plain_scores({(b, a) for a, b in LINKS}, ["d.example", "f.example"])
    for r in rows:
        assert (r.trust, r.distrust) == (pytest.approx(trust[r.host], rel=1e-3), pytest.approx(distrust[r.host], rel=1e-3))


def test_report_job(spark, sf0001, odd):
    for root in (sf0001, odd):
        rows = jobs.host_trust_report(spark, root).collect()
        assert len({r.host for r in rows}) == len(rows) and sum(r.links_to for r in rows) == sum(r.linked_from for r in rows) > 0
        assert all(r.trust >= 0.15 for r in rows if r.review == "trusted") and all(r.distrust >= 0.15 for r in rows if r.review == "spam")


def test_rounds_send_no_scores_through_the_driver(make, monkeypatch):
    plans, store = [], urls.stored

    def stored(df, name):
        plans.append((name, df._jdf.queryExecution().executedPlan().toString()))
        return store(df, name)

    monkeypatch.setattr(urls, "stored", stored)
    urls.host_scores(make([("a", 1.0, 0.0)], "host string, trust double, distrust double"), make([("a", "b")], "source string, target string"))
    rounds = [plan for name, plan in plans if name == "host_scores"][1:]
    assert rounds and not any("BroadcastHashJoin" in plan for plan in rounds)
