"""URL verdicts from rules and from trust that spreads over the host graph.

Rules judge the urls they fit. For the others, the host decides: trust starts at
hosts whose pages the rules allow and follows links; distrust starts at blocked
hosts and follows links backwards, to whoever links there. Both are personalised
PageRanks. A host is blocked when distrust holds more than a given share of the
two; a host that neither reaches is allowed.

Edges are the absolute links of pages, counted per pair of hosts before they are
shuffled, and one edge each way between a host and its parent domain.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

DAMPING = 0.85
ROUNDS = 10
MAX_DISTRUST = 0.75
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` for urls on ``host`` or a subdomain whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest fitting rule as a struct ``(rule, verdict)``, or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        named = F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
        chosen = F.when(fits, named).otherwise(chosen)
    return chosen


def host_edges(pages: DataFrame) -> DataFrame:
    """Weighted edges ``(src, dst, weight)`` between different hosts of ``pages (host, html)``."""
    target = F.explode(F.regexp_extract_all("html", F.lit(r"(?i)href\s*=\s*[\"']?((?:https?:)?//[^\"'\s>]+)"), 1))
    to = host_of(F.concat(F.lit("http:"), F.regexp_replace("url", "(?i)^https?:", "")))
    links = pages.select("host", target.alias("url")).groupBy(F.col("host").alias("src"), to.alias("dst"))
    linked = links.agg(F.count("*").cast("double").alias("weight"))
    hosts = linked.select(F.explode(F.array("src", "dst")).alias("host")).union(pages.select("host")).distinct()
    parent = F.regexp_extract("host", r"\A[^.]+\.([^.]+\..+)\z", 1)
    family = hosts.select("host", parent.alias("parent")).where("parent != ''")
    up = family.select(F.col("host").alias("src"), F.col("parent").alias("dst"), F.lit(1.0).alias("weight"))
    down = up.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    edges = linked.union(up).union(down).where("src != dst and src != '' and dst != ''")
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def personalised_rank(edges: DataFrame, seeds: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """PageRank ``(host, rank)`` that restarts at ``seeds (host, share)``; unreached hosts have no row."""
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    steps = edges.join(out, "src").select(F.col("src").alias("host"), "dst", (F.col("weight") / F.col("_out")).alias("p"))
    steps = steps.checkpoint()
    restart = seeds.select("host", ((1 - damping) * F.col("share")).alias("rank"))
    rank = seeds.select("host", F.col("share").alias("rank"))
    for _ in range(rounds):
        moved = rank.join(steps, "host").select(F.col("dst").alias("host"), (damping * F.col("rank") * F.col("p")).alias("rank"))
        rank = moved.union(restart).groupBy("host").agg(F.sum("rank").alias("rank")).checkpoint()
    return rank


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, max_distrust: float = MAX_DISTRUST) -> DataFrame:
    """``(page_id, host, path, rule, verdict, distrust)`` for every row of ``pages (page_id, url, html)``.

    A null url, or one without ``://``, has an empty host and path; no rule or
    host judges it, so it is allowed. ``distrust`` is the host's share, 0 if unreached.
    """
    checkpoint_root(pages.sparkSession)
    named = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = named.withColumn("_rule", rule_for(F.col("host"), F.col("path"), rules))
    edges = host_edges(named).checkpoint()
    by_rule = judged.where("host != '' and _rule is not null").groupBy("host", "_rule.verdict").agg(F.count("*").alias("n")).checkpoint()

    total = by_rule.agg(F.sum("n")).first()[0] or 1  # one total for both, so that trust and distrust compare

    def seeds(verdict: str) -> DataFrame:
        return by_rule.where(F.col("verdict") == verdict).select("host", (F.col("n") / F.lit(total)).alias("share"))

    backwards = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    trust = personalised_rank(edges, seeds("allow")).withColumnRenamed("rank", "_trust")
    distrust = personalised_rank(backwards, seeds("block")).withColumnRenamed("rank", "_distrust")
    share = F.coalesce("_distrust", F.lit(0.0)) / (F.coalesce("_trust", F.lit(0.0)) + F.coalesce("_distrust", F.lit(0.0)))
    hosts = trust.join(distrust, "host", "full").select("host", share.alias("distrust"))
    share = F.coalesce("distrust", F.lit(0.0))
    by_host = F.when(share > max_distrust, "block").otherwise("allow")
    found = judged.drop("html").join(hosts, "host", "left")
    return found.select(
        "page_id", "host", "path", "_rule.rule", F.coalesce("_rule.verdict", by_host).alias("verdict"), share.alias("distrust")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's url: ``(page_id, host, path, rule, verdict, distrust)``."""
    return judge_urls(read_table(spark, data_dir, "pages"))
