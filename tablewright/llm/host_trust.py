"""URL verdicts from rules and from trust that spreads over the link graph of hosts.

A rule decides the URLs it fits.  For the rest, hosts with allowed pages lend
trust to the hosts they link to, and hosts with blocked pages spread distrust
backwards to the hosts that link to them; both are personalised PageRanks.  A
host is blocked where distrust clearly outweighs trust.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\shref\s*=\s*["']?\s*((?:https?:)?//[^\s"'>]+)"""


@dataclass(frozen=True)
class Rule:
    """A verdict for the pages of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


@dataclass(frozen=True)
class Spread:
    """How far trust travels, and when distrust blocks a host."""

    damping: float = 0.85
    rounds: int = 8
    least_distrust: float = 0.05     # share of blocked pages that suffices without links
    distrust_ratio: float = 2.0      # distrust must exceed this many times the trust


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def apply_rules(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(rule.fits(host, path), named).otherwise(chosen)
    return chosen


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Links between different hosts as (source, target, links).

    A host and its parent domain also link to each other once, where both have pages.
    """
    own = host_of(pages[url].cast("string"))
    found = (pages.select(own.alias("source"), F.explode(F.transform(
                F.regexp_extract_all(pages[html].cast("string"), F.lit(_LINK), 1),
                lambda link: F.when(link.startswith("//"), F.concat(F.lit("http:"), link)).otherwise(link)
             )).alias("link"))
             .select("source", host_of(F.col("link")).alias("target")))
    hosts = pages.select(own.alias("host")).distinct()
    parents = (hosts.select("host", F.regexp_extract("host", r"^[^.]+\.(.+)$", 1).alias("parent"))
               .join(hosts.select(F.col("host").alias("parent")), "parent"))
    family = parents.select(F.explode(F.array(
        F.struct(F.col("host").alias("source"), F.col("parent").alias("target")),
        F.struct(F.col("parent").alias("source"), F.col("host").alias("target")))).alias("e")).select("e.*")
    return (found.unionByName(family).where("source != target AND source != '' AND target != ''")
            .groupBy("source", "target").agg(F.count("*").alias("links")))


def spread_scores(seeds: DataFrame, links: DataFrame, spread: Spread = Spread()) -> DataFrame:
    """Personalised PageRank of trust along links and of distrust against them.

    ``seeds`` holds (host, trust, distrust), the restart weights.  Returns the
    same columns for every host that either reaches.  A host keeps its whole seed
    and adds what links bring, so links between other hosts do not change it.
    """
    def flows(start: str, end: str, kind: str) -> DataFrame:
        total = links.groupBy(start).agg(F.sum("links").alias("total"))
        return links.join(total, start).select(
            F.lit(kind).alias("kind"), F.col(start).alias("host"), F.col(end).alias("next"),
            (spread.damping * F.col("links") / F.col("total")).alias("share"))

    edges = flows("source", "target", "trust").unionByName(flows("target", "source", "distrust")).checkpoint()
    restart = seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), F.col("trust"), F.lit("distrust"), F.col("distrust"))).alias("kind", "score")
    ).where("score > 0").checkpoint()
    ranks = restart
    for _ in range(spread.rounds):
        moved = edges.join(ranks, ["kind", "host"]).select(
            F.col("next").alias("host"), "kind", (F.col("share") * F.col("score")).alias("score"))
        ranks = (moved.unionByName(restart.select("host", "kind", "score")).groupBy("host", "kind")
                 .agg(F.sum("score").alias("score")).checkpoint())
    return ranks.groupBy("host").agg(*(F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
                                       .alias(kind) for kind in ("trust", "distrust")))


def judge_urls(pages: DataFrame, rules: list[Rule], spread: Spread = Spread(), key: str = "page_id",
               url: str = "url", html: str = "html") -> DataFrame:
    """Decide for every page whether its URL is allowed.

    Returns one row per input row: the key, ``host``, ``path``, the ``rule`` that
    decided (null where none fits), ``verdict`` (allow or block), and the host's
    ``trust`` and ``distrust``.  URLs that are null or have no ``://`` have an
    empty host and path and are allowed.  Repeated rows count again as seeds;
    other columns are ignored.  ``rules`` is a short list, applied in one pass.
    """
    address = pages[url].cast("string")
    placed = pages.select(pages[key].alias("key"), host_of(address).alias("host"), path_of(address).alias("path"))
    ruled = placed.withColumn("found", apply_rules(F.col("host"), F.col("path"), rules))

    def part(verdict: str) -> Column:
        return F.avg(F.when(F.col("found.verdict") == verdict, 1.0).otherwise(0.0))

    seeds = ruled.where("host != ''").groupBy("host").agg(part("allow").alias("trust"), part("block").alias("distrust"))
    scores = spread_scores(seeds, host_links(pages, url, html), spread)
    judged = ruled.join(scores, "host", "left").na.fill(0.0, ["trust", "distrust"])
    bad = (F.col("distrust") >= spread.least_distrust) & (
        F.col("distrust") > spread.distrust_ratio * F.col("trust"))
    return judged.select(F.col("key").alias(key), "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"),
                         "trust", "distrust")
