"""Trust and distrust of web hosts, from the links between them and people's reviews."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.tables import stored
from murmur.llm.urls import host_scores

ADDRESS = re.compile(r"(?:https?:)?//([^/?#]*)", re.IGNORECASE)


class _Links(HTMLParser):
    """The addresses of a page's a elements; comments and scripts hold none."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: set[str] = set()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "a":
            self.found.update(value for name, value in attrs if name == "href" and value)


def host_of(address: str) -> str:
    """The host of a web address in lower case, without user name and port; empty if it has none."""
    match = ADDRESS.match(address.strip())
    return match[1].rpartition("@")[2].partition(":")[0].lower() if match else ""


def page_links(pages: DataFrame) -> DataFrame:
    """(page_id, host, targets): each page's host and the other hosts that it links to."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page, url, html in zip(batch["page_id"], batch["url"], batch["html"]):
                parser, own = _Links(), host_of(url or "")
                parser.feed(html or "")
                parser.close()
                rows.append((page, own, sorted({host_of(a) for a in parser.found} - {own, ""})))
            yield pd.DataFrame(rows, columns=["page_id", "host", "targets"])

    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id bigint, host string, targets array<string>")


def report(pages: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per host that has a page, a link to it or a review: host, review,
    pages, links_to, linked_from, trust and distrust.

    Hosts reviewed as trusted feed in trust, those reviewed as spam distrust.
    Pages and links of addresses without a host are left out; repeated links count once."""
    linked = stored(page_links(pages), "page_links").where("host <> ''")
    links = stored(linked.select(F.col("host").alias("source"), F.explode("targets").alias("target")).distinct(), "host_links")
    reviewed = reviews.groupBy("host").agg(F.min("review").alias("review"))
    seeds = reviewed.select("host", *[(F.col("review") == kind).cast("double").alias(name) for kind, name in (("trusted", "trust"), ("spam", "distrust"))])
    counts = [
        linked.groupBy("host").agg(F.count("*").alias("pages")),
        links.groupBy(F.col("source").alias("host")).agg(F.count("*").alias("links_to")),
        links.groupBy(F.col("target").alias("host")).agg(F.count("*").alias("linked_from")),
    ]
    every = linked.select("host", F.lit(0.0).alias("trust"), F.lit(0.0).alias("distrust"))
    fed = seeds.unionByName(every).groupBy("host").agg(F.max("trust").alias("trust"), F.max("distrust").alias("distrust"))
    found = host_scores(fed, links).join(reviewed, "host", "left")
    for count in counts:
        found = found.join(count, "host", "left")
    number = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return found.select("host", "review", number("pages"), number("links_to"), number("linked_from"), "trust", "distrust")
