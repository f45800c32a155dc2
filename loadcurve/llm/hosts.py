"""Judging web pages by their host's reputation, learned from labelled pages.

A host with few labelled pages says little by itself. Its share of good pages is
therefore shrunk towards that of its registered domain, this one's towards that of
its suffix, and that towards the share of all pages. Each level is a beta-binomial
model whose prior weighs as much as the scatter between its members allows. A page
is blocked when even the upper bound of its host's share of good pages is too low.
Listed rules come before this judgement. Built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stage_table

# Hosts whose share of good pages is surely below this are blocked.
LEAST_GOOD = 0.5
# Standard deviations between a share's estimate and its upper bound: 95 % of cases, one-sided.
BOUND = 1.645
# Limits of a prior's weight in pages, where the scatter says too little.
PRIOR_PAGES = (1.0, 1000.0)


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule like ``example.org/en/`` whose host is ``host`` or above it and whose path starts ``path``."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _prior(good: float, n: float, squares: float, members: int, shares: float) -> float:
    """The weight in pages of a beta-binomial prior, by the method of moments.

    ``squares`` is the sum of the members' squared sizes, ``shares`` that of good * good / n.
    """
    least, most = PRIOR_PAGES
    chance = good / n * (1 - good / n)
    room = (n - squares / n - members + 1) * chance
    # How much members scatter beyond chance, from 0 for not at all to 1.
    scatter = (shares - good * good / n - (members - 1) * chance) / room if room > 0 else 0
    return min(most, max(least, 1 / scatter - 1)) if scatter > 0 else most


def _level(counts: DataFrame, parent: DataFrame, key: str, above: str) -> DataFrame:
    """(key, mean, weight): each member's share of good pages, shrunk towards its parent's."""
    members = counts.groupBy(key, above).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    good, n, squares, k, shares = members.agg(F.sum("good"), F.sum("n"), F.sum(F.expr("double(n) * n")), F.count("*"), F.sum(F.expr("good * good / n"))).first()
    prior = _prior(good, n, squares, k, shares) if k else PRIOR_PAGES[1]
    shrunk = members.join(parent.select(F.col("key").alias(above), F.col("mean").alias("_mean")), above)
    return shrunk.select(F.col(key).alias("key"), ((F.col("good") + prior * F.col("_mean")) / (F.col("n") + prior)).alias("mean"),
                         (F.col("n") + prior).alias("weight"))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """(key, mean, weight) of every host, registered domain (as ``*.example.org``), suffix (``*.org``) and of all (``*``).

    ``outcomes`` has a ``host`` and a boolean ``good`` per labelled page; rows with a
    null in either, or an empty host, are passed over.
    """
    labels = F.split("host", r"\.")
    counts = outcomes.where("host != '' and good is not null").groupBy("host").agg(
        F.sum(F.col("good").cast("long")).alias("good"), F.count("*").alias("n"))
    counts = counts.withColumn("domain", F.concat(F.lit("*."), F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(2)), 2), "."))).withColumn(
        "suffix", F.concat(F.lit("*."), F.element_at(labels, -1))).withColumn("all", F.lit("*"))
    counts = stage_table(counts, "host-counts")
    root = counts.agg(F.expr("(coalesce(sum(good), 0) + 1) / (coalesce(sum(n), 0) + 2)").alias("mean"), F.expr("double(coalesce(sum(n), 0) + 2)").alias("weight"))
    root = root.select(F.lit("*").alias("key"), "mean", "weight")
    suffixes = _level(counts, root, "suffix", "all")
    domains = _level(counts, suffixes, "domain", "suffix")
    return _level(counts, domains, "host", "domain").unionByName(domains).unionByName(suffixes).unionByName(root)


def judge_urls(pages: DataFrame, reputation: DataFrame, rules: dict[str, str] | None = None, url: str = "url",
               least_good: float = LEAST_GOOD, bound: float = BOUND) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``good_share``, the bound that was judged.

    ``rules`` maps rules like ``example.org/en/`` to ``allow`` or ``block``; the longest
    that fits decides. Hosts without labelled pages are judged by their domain, suffix
    or all pages, whichever is known. A null or malformed url has an empty host, which
    is judged by all pages. Columns called like an added one are replaced.
    """
    rules = rules or {}
    pages = pages.drop("host", "path", "rule", "verdict", "good_share").withColumns({"host": url_host(url), "path": url_path(url)})
    upper = F.least(F.lit(1.0), F.expr(f"mean + {bound} * sqrt(mean * (1 - mean) / (weight + 1))"))
    reputation = reputation.select("key", upper.alias("_share"))
    labels = F.split("host", r"\.")
    keys = {"host": F.col("host"), "domain": F.concat(F.lit("*."), F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(2)), 2), ".")),
            "suffix": F.concat(F.lit("*."), F.element_at(labels, -1)), "all": F.lit("*")}
    # One judgement per host, then one join of the pages.
    hosts = pages.select("host").distinct()
    for name, key in keys.items():
        hosts = hosts.withColumn("_key", key).join(reputation.withColumnsRenamed({"key": "_key", "_share": f"_{name}"}), "_key", "left").drop("_key")
    hosts = hosts.select("host", F.coalesce(*(f"_{name}" for name in keys)).alias("good_share"))
    rule = rule_for(F.col("host"), F.col("path"), rules)
    listed = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.create_map(F.lit(""), F.lit(""))
    judged = F.when(F.col("good_share") < least_good, "block").otherwise("allow")
    return pages.join(hosts, "host", "left").withColumn("rule", rule).withColumn(
        "verdict", F.coalesce(F.when(F.col("rule").isNotNull(), F.try_element_at(listed, F.col("rule"))), judged))
