"""URL filtering by rules and by the company a host keeps.

A rule names a host and a path prefix and holds for all subdomains; the
longest fitting rule decides.  Pages without a rule are judged by their host.
Trust spreads from allowed hosts along the links between hosts, each host
dealing out its trust evenly among those it links to.  Distrust spreads from
blocked hosts against the links, dealt out evenly among those that link to a
host.  Both are personalised PageRanks; a host's own share of allowed or
blocked pages feeds them, and stops the other kind from passing through.

A host is blocked if its distrust exceeds half its trust and either half of its
own pages are blocked, or its links bring it more than half the distrust that
as many links bring on average.  So the threshold of a host follows the trust
it has and the number of its links: a large site is not blocked for a few bad
ones, and one link from a trusted portal does not clear a host.

Links are those in the pages' own markup.  Every host also belongs to its
parent domain and is linked with it both ways, which ties subdomains of one
site together.

All steps are DataFrame operations.  Rows without a usable URL have an empty
host and path, no rule, and are allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.tables import stored

DAMPING = 0.85
#: Scores have settled when a round changes none by a larger share.
SETTLED = 1e-4
#: Share of its pages, of its trust, and of the average distrust for its links, from which a host is blocked.
BLOCKED_PAGES, OF_TRUST, OF_AVERAGE = 0.5, 0.5, 0.5
#: Rounds whose joins run as one query before the scores are written.
ROUNDS_AT_ONCE = 4


@dataclass(frozen=True)
class Rule:
    """``action`` (allow or block) for a host, its subdomains, and paths that start with ``path``."""

    action: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _host_rules(hosts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """For each host, the rules that name it or a domain above it."""
    table = hosts.sparkSession.createDataFrame(
        [(r.host, r.path, r.name, r.action) for r in rules], "domain string, prefix string, name string, action string"
    )
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = hosts.select("host", F.explode(domains).alias("domain")).join(table, "domain")
    return fitting.groupBy("host").agg(F.collect_list(F.struct(F.length("name").alias("size"), "name", "prefix", "action")).alias("rules"))


def apply_rules(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``pages`` (with host and path) plus ``best``: the longest rule that fits, or null."""
    fitting = _host_rules(pages.select("host").where("host <> ''").distinct(), rules)
    best = F.array_max(F.filter("rules", lambda r: F.startswith("path", r.prefix)))
    return pages.join(fitting, "host", "left").withColumn("best", best).drop("rules")


def host_links(pages: DataFrame, html: str = "html") -> DataFrame:
    """(source, target): distinct links between different hosts, and between hosts and their parent domains."""
    found = F.regexp_extract_all(html, F.lit(r"""(?i)\shref\s*=\s*["']?\s*(https?://[^/?#"'\s>]+)"""), F.lit(1))
    linked = pages.select(F.col("host").alias("source"), F.explode(found).alias("url")).select("source", url_host(F.col("url")).alias("target"))
    counted = linked.where("source <> '' and target <> '' and source <> target").distinct()
    hosts = pages.select("host").unionByName(counted.select(F.col("target").alias("host"))).distinct()
    above = hosts.select("host", F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1).alias("parent")).where("parent <> ''")
    family = above.select(F.explode(F.array(F.struct("host", "parent"), F.struct(F.col("parent").alias("host"), F.col("host").alias("parent")))).alias("f"))
    return counted.unionByName(family.select(F.col("f.host").alias("source"), F.col("f.parent").alias("target"))).distinct()


def host_scores(seeds: DataFrame, links: DataFrame, guarded: bool = False) -> DataFrame:
    """host, trust and distrust of every host in ``seeds`` or ``links``.

    ``seeds`` holds host, trust and distrust to feed in, ``links`` distinct
    pairs of source and target.  The scores solve

        trust(b) = (1 - d) seed(b) + d * sum of trust(a) / targets of a, over a that link to b
        distrust(a) = (1 - d) seed(a) + d * sum of distrust(b) / sources of b, over b that a links to

    with the damping d.  Rounds go on until no score changes by more than
    ``SETTLED`` of its size.  With ``guarded``, hosts that feed in trust pass no
    distrust on, and those that feed in distrust no trust; else a host would
    be blamed for linking to a trusted portal that links to everyone.
    """
    kinds = F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("source").alias("from"), F.col("target").alias("host")),
        F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("from"), F.col("source").alias("host")),
    ))
    votes = links.select(kinds.alias("v")).select("v.*")
    dealt = votes.groupBy("kind", "from").agg((1 / F.count("*")).alias("share"))
    votes = votes.join(dealt, ["kind", "from"])
    if guarded:
        sides = F.explode(F.array(F.when(F.col("trust") > 0, "distrust"), F.when(F.col("distrust") > 0, "trust")))
        votes = votes.join(seeds.select(F.col("host").alias("from"), sides.alias("kind")), ["kind", "from"], "left_anti")
    votes = stored(votes, "host_votes")
    every = seeds.select("host").unionByName(links.select(F.explode(F.array("source", "target")).alias("host"))).distinct()
    start = every.join(seeds, "host", "left").select(
        "host", F.explode(F.create_map(
            F.lit("trust"), F.coalesce("trust", F.lit(0.0)), F.lit("distrust"), F.coalesce("distrust", F.lit(0.0))
        )).alias("kind", "seed"),
    )
    own = (1 - DAMPING) * F.col("seed")
    # Scores go from task to task: sent out whole, those of every round would pass through the driver.
    scores, moved = stored(start.withColumns({"score": own, "before": F.lit(0.0)}), "host_scores"), 1.0
    while moved > SETTLED:
        for _ in range(ROUNDS_AT_ONCE):
            told = votes.join(scores.where("score > 0").select("kind", F.col("host").alias("from"), "score").hint("shuffle_hash"), ["kind", "from"])
            heard = told.groupBy("kind", "host").agg(F.sum(F.col("share") * F.col("score")).alias("heard"))
            mixed = own + DAMPING * F.coalesce("heard", F.lit(0.0))
            scores = scores.join(heard.hint("shuffle_hash"), ["kind", "host"], "left").select("host", "kind", "seed", mixed.alias("score"), F.col("score").alias("before"))
        scores = stored(scores, "host_scores")
        moved = scores.where("score > 0").agg(F.max(1 - F.col("before") / F.col("score"))).first()[0] or 0.0
    pick = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("score"))).alias(kind)
    return scores.groupBy("host").agg(pick("trust"), pick("distrust"))


def bad_hosts(scores: DataFrame, seeds: DataFrame, links: DataFrame) -> DataFrame:
    """host, trust, distrust and bad: whether pages of the host are blocked where no rule fits."""
    scores = stored(scores, "host_scores")
    total, n_links = scores.agg(F.sum("distrust")).first()[0] or 0.0, links.count()
    targets = links.groupBy(F.col("source").alias("host")).agg(F.count("*").alias("targets"))
    usual = DAMPING * total / max(1, n_links) * F.coalesce("targets", F.lit(0))
    blocked = F.coalesce(seeds["distrust"], F.lit(0.0))
    joined = scores.join(targets, "host", "left").join(seeds, "host", "left")
    heard = scores["distrust"] - (1 - DAMPING) * blocked
    bad = (scores["distrust"] > OF_TRUST * scores["trust"]) & ((blocked >= BLOCKED_PAGES) | (heard > OF_AVERAGE * usual))
    return joined.select("host", scores["trust"], scores["distrust"], bad.alias("bad"))


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES, url: str = "url", html: str = "html") -> DataFrame:
    """page_id, host, path, rule, verdict, trust and distrust for each of ``pages`` (page_id, url, html)."""
    split = pages.select("page_id", url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    ruled = stored(apply_rules(split, rules), "ruled_pages")
    share = lambda action: F.avg(F.coalesce((F.col("best.action") == action).cast("double"), F.lit(0.0)))
    seeds = stored(ruled.where("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust")), "host_seeds")
    links = stored(host_links(pages.select(url_host(F.col(url)).alias("host"), F.col(html).alias("html"))), "host_links")
    judged = ruled.join(bad_hosts(host_scores(seeds, links, guarded=True), seeds, links), "host", "left")
    return judged.select(
        "page_id", "host", "path", F.col("best.name").alias("rule"),
        F.coalesce("best.action", F.when(F.col("bad"), "block").otherwise("allow")).alias("verdict"), "trust", "distrust",
    )
