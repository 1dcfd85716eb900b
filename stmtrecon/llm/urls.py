"""Allow or block pages by URL rules, and by link neighbourhood where no rule fits.

Trust spreads from hosts with allowed pages along links, distrust from hosts
with blocked pages against them (whoever links to a bad host is suspect).
Both are personalised PageRanks over host edges.  A domain and its subdomains
count as linking each other, whether or not the domain has pages itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stmtrecon.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DAMPING = 0.85
#: Ranks have settled once none changes by more than this share of itself.
SETTLED = 1e-4
#: Steps between two stored results, which bounds the plan and what a lost executor costs.
STORE_EVERY = 4
#: A host is blocked if its distrust is this many times its trust.
SUSPECT = 1.0
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: A domain below a top-level one, unlike an address of numbers; names have 253 characters at most.
_DOMAIN = r"^(?=.{1,253}$).+\.[^.]*[^.0-9:][^.]*$"


@dataclass(frozen=True)
class Rule:
    """Holds for a host, all its subdomains and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def longest_rule(rules: list[Rule], host: Column, path: Column, value: str) -> Column:
    """``text`` or ``verdict`` of the longest rule that fits; null if none does."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        out = F.when(rule.fits(host, path), F.lit(getattr(rule, value))).otherwise(out)
    return out


def host_edges(pages: DataFrame) -> DataFrame:
    """Each pair of different hosts (``source``, ``target``) that are linked.

    A host is linked with those that its pages link, and each host, with pages
    or only linked, both ways with the domain right above it, and so on up to
    the domain below the top-level one.  Top-level domains join nothing.
    """
    links = pages.select(
        "host", F.explode(F.regexp_extract_all("html", F.lit(r"(?i)href\s*=\s*[\"']?([a-z]+://[^\"'\s>]+)"), F.lit(1)))
    )
    links = links.select("host", host_of(F.col("col")).alias("col")).distinct()
    hosts = pages.select("host").union(links.select("col")).distinct().where(F.col("host").rlike(_DOMAIN))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    pairs = hosts.select(F.explode(F.arrays_zip(domains.alias("low"), F.slice(domains, 2, F.size(labels)).alias("high"))).alias("pair"))
    pairs = pairs.select("pair.low", "pair.high").where("high is not null").distinct()
    edges = links.union(pairs).union(pairs.select("high", "low"))
    return edges.where("host <> '' and col <> '' and host <> col").toDF("source", "target").distinct()


def spread_trust(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """``trust`` and ``distrust`` of every host that either reaches.

    ``seeds`` has ``host`` and its ``trust`` and ``distrust`` to start from.
    Steps go on until every host that can be reached is, and its ranks settle.
    """
    both = edges.select(F.lit("trust").alias("kind"), F.col("source").alias("from"), F.col("target").alias("to")).union(
        edges.select(F.lit("distrust"), "target", "source")
    )
    degree = both.groupBy("kind", "from").agg(F.count("*").alias("degree"))
    both = stored(both.join(degree, ["kind", "from"]), "host-edges")
    start = seeds.selectExpr("stack(2, 'trust', host, trust, 'distrust', host, distrust) as (kind, host, mass)")
    start = stored(start.where("mass > 0"), "host-seeds")
    restart = start.select("kind", "host", (F.col("mass") * (1 - DAMPING)).alias("mass"))
    rank, moving = start, True
    while moving:
        before = rank.withColumnRenamed("mass", "before")
        for _ in range(STORE_EVERY):
            moved = both.join(rank.withColumnRenamed("host", "from"), ["kind", "from"]).select(
                "kind", F.col("to").alias("host"), (F.col("mass") * DAMPING / F.col("degree")).alias("mass")
            )
            rank = moved.unionByName(restart).groupBy("kind", "host").agg(F.sum("mass").alias("mass"))
        rank = stored(rank, "host-ranks")
        # A host that was reached only now has changed by all of its rank.
        change = F.abs(F.col("mass") - F.coalesce("before", F.lit(0.0)))
        moving = not rank.join(before, ["kind", "host"], "left").where(change > SETTLED * F.col("mass")).isEmpty()
    mass = {k: F.sum(F.when(F.col("kind") == k, F.col("mass")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")}
    return rank.groupBy("host").agg(*mass.values())


def judge_pages(pages: DataFrame, rules: list[Rule], suspect: float = SUSPECT) -> DataFrame:
    """Verdict on every page of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits,
    or null), ``verdict`` (``allow`` or ``block``) and the host's ``trust`` and
    ``distrust``.  Where no rule fits, a host is blocked if its distrust
    exceeds ``suspect`` times its trust by more than the ranks are exact to;
    hosts that neither reaches are allowed.  Urls that are null or lack ``://`` have an empty host and path,
    which no rule fits.
    """
    parts = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    host, path = F.col("host"), F.col("path")
    judged = parts.select(
        "page_id",
        "host",
        "path",
        longest_rule(rules, host, path, "text").alias("rule"),
        longest_rule(rules, host, path, "verdict").alias("ruled"),
    )
    share = {v: F.avg(F.when(F.col("ruled") == v, 1.0).otherwise(0.0)) for v in ("allow", "block")}
    seeds = judged.groupBy("host").agg(share["allow"].alias("trust"), share["block"].alias("distrust"))
    ranks = spread_trust(host_edges(parts), seeds.where("host <> ''"))
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    other = F.when(distrust > suspect * trust * (1 + 2 * SETTLED), "block").otherwise("allow")
    return judged.join(ranks, "host", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("ruled", other).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )
