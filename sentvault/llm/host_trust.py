"""Page filter by address rules, and by trust and distrust that spread over links between hosts.

Rules name a host and the beginning of a path.  A rule fits its host and all
subdomains; of the rules that fit, the longest decides.

Hosts that no rule fits are judged by the company they keep.  Trust starts at hosts
whose pages rules allow and follows links; distrust starts at hosts whose pages rules
block and goes against the links, to the hosts that point there: two personalised
PageRanks over the same edges.  Each is divided by what would arrive if all pages of
the hosts that rules know were allowed, or blocked.  So scores are shares of the
evidence that reaches a host, however many links it is dealt over, and a host without
links keeps the shares of its own pages.  A host is blocked when its distrust exceeds
its trust by ``threshold``.  Besides links between pages, a host that has pages of its own is
tied to its subdomains.

All steps are joins and aggregations of narrow rows.  Null addresses, and those
without ``://``, have an empty host and path; no rule fits them and they are allowed.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentvault.llm.common import stored

DAMPING = 0.85
ROUNDS = 8


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    allow: bool


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def matched_rule(rules: list[Rule], value) -> Column:
    """``value(rule)`` of the longest rule that fits the columns host and path, else null."""
    out = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        out = F.when(fits, F.lit(value(rule))).otherwise(out)
    return out


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target) of links from one host's pages to another host, each pair once."""
    links = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(r"""(?i)\bhref\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""), 1)).alias("link"))
    target = host_of(F.regexp_replace("link", "^//", "http://"))
    return links.select("source", target.alias("target")).filter("source != target and source != '' and target != ''").distinct()


def host_scores(hosts: DataFrame, links: DataFrame) -> DataFrame:
    """(host, trust, distrust), each between 0 and 1.

    ``hosts`` has host, allowed and blocked: the shares of its pages that rules
    allow and block, from which the scores start.
    """
    parent = hosts.select("host", F.regexp_replace("host", r"^[^.]*\.", "").alias("parent")).filter("host != parent")
    tied = parent.join(hosts.select(F.col("host").alias("parent")), "parent")
    ties = tied.select(F.col("host").alias("source"), F.col("parent").alias("target"))
    edges = links.union(ties).union(ties.select("target", "source")).distinct()
    outgoing = edges.groupBy("source").agg(F.count("*").alias("out"))
    incoming = edges.groupBy("target").agg(F.count("*").alias("in"))
    edges = stored(edges.join(outgoing, "source").join(incoming, "target").select("source", "target", "out", "in"), "host-edges")
    seeds = stored(hosts.select("host", "allowed", "blocked"), "host-seeds")
    if not edges.head(1):
        return seeds.select("host", F.col("allowed").alias("trust"), F.col("blocked").alias("distrust"))
    known = F.when(F.col("allowed") + F.col("blocked") > 0, 1.0).otherwise(0.0)
    start = seeds.select("host", F.col("allowed").alias("t"), known.alias("all_t"), F.col("blocked").alias("d"), known.alias("all_d"))
    forward, backward, none = ("t", "all_t"), ("d", "all_d"), F.lit(0.0)
    scores = start
    for k in range(ROUNDS):
        trust = edges.join(scores, F.col("source") == F.col("host")).select(F.col("target").alias("host"), *[(F.col(c) / F.col("out")).alias(c) for c in forward], *[none.alias(c) for c in backward])
        distrust = edges.join(scores, F.col("target") == F.col("host")).select(F.col("source").alias("host"), *[none.alias(c) for c in forward], *[(F.col(c) / F.col("in")).alias(c) for c in backward])
        again = start.select("host", *[(F.col(c) * (1 - DAMPING) / DAMPING).alias(c) for c in forward + backward])
        scores = trust.union(distrust).union(again).groupBy("host").agg(*[(F.sum(c) * DAMPING).alias(c) for c in forward + backward])
        if k % 2:
            scores = stored(scores, "host-scores")
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
    return scores.select("host", share(*forward).alias("trust"), share(*backward).alias("distrust"))


def judged_pages(pages: DataFrame, rules: list[Rule], threshold: float = 0.5) -> DataFrame:
    """page_id, host, path, rule (null if none fits) and verdict (allow or block) of every page."""
    located = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = located.withColumn("rule", matched_rule(rules, lambda r: r.host + r.path)).withColumn(
        "decided", matched_rule(rules, lambda r: "allow" if r.allow else "block")
    )
    share = lambda verdict: F.avg(F.when(F.col("decided") == verdict, 1.0).otherwise(0.0))
    hosts = ruled.filter("host != ''").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked"))
    scores = host_scores(hosts, host_links(located))
    bad = stored(scores.filter(F.col("distrust") - F.col("trust") >= threshold).select("host", F.lit("block").alias("by_host")), "blocked-hosts")
    return ruled.drop("html").join(bad, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("decided", "by_host", F.lit("allow")).alias("verdict")
    )
