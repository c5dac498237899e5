"""URL filters: address rules first, then the reputation of the host.

A rule names a host and a start of the path, and allows or blocks what fits it.  Pages that a rule
decides are labelled outcomes.  From these the share of blocked pages of each host is estimated by
empirical Bayes: a host's few outcomes are shrunk towards its registered domain, a domain's towards
its suffix and a suffix's towards all pages.  How strongly is learned per level from how much the
shares differ (beta-binomial, by moments).  A page without a rule is blocked when its host's share
is above one half by ``DEVIATIONS`` posterior standard deviations.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.sources.staging import stage
from pricegrid.sources.tables import read_table

#: Host and path start, and whether pages there are allowed.
RULES = (
    ("org", "/", True),
    ("example.org", "/es/", False),
    ("example.org", "/en/1", False),
    ("com", "/fr/", True),
    ("com", "/de/", False),
)
DEVIATIONS = 1.645
#: Second-level names that belong to the suffix where the last part is a country code, as in co.uk.
SECOND_LEVEL = "ac|co|com|edu|gov|net|org"
LEVELS = ("suffix", "domain", "host")


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both are empty for null or without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, bool]]) -> Column:
    """The longest rule that fits, as ``struct<rule, allowed>``; null if none does.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    found = F.lit(None)
    for name, start, allowed in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(allowed).alias("allowed"))).otherwise(found)
    return found


def host_shares(outcomes: DataFrame) -> DataFrame:
    """Posterior share of blocked pages for each host: ``host``, ``share``, ``deviation``.

    ``outcomes`` has one row per page: ``host`` and ``blocked``, null where unknown.  Hosts without known
    outcomes take their parent's share; without any outcome at all every share is one half.
    """
    suffix = F.regexp_extract("host", rf"((?:(?:^|\.)(?:{SECOND_LEVEL})\.[a-z][a-z]|[^.]*))$", 1)
    hosts = outcomes.groupBy("host").agg(F.count("blocked").alias("n"), F.count_if("blocked").alias("k"))
    hosts = hosts.withColumn("suffix", F.ltrim(F.lit("."), suffix)).withColumn(
        "domain", F.expr("regexp_extract(left(host, greatest(0, length(host) - length(suffix) - 1)), '[^.]*$', 0) || '.' || suffix")
    )
    hosts = stage(hosts, "hosts")
    n, k = hosts.agg(F.sum("n"), F.sum("k")).first()
    shares = hosts.withColumn("share", F.lit((k + 1) / (n + 2) if n else 0.5)).withColumn("deviation", F.lit(0.5))
    for level in LEVELS:
        own = shares.groupBy(level).agg(F.sum("n").alias("own_n"), F.sum("k").alias("own_k"), F.first("share").alias("parent"))
        spread, pages, pairs = own.agg(
            F.sum((F.col("own_k") - F.col("own_n") * F.col("parent")) ** 2 / (F.col("parent") * (1 - F.col("parent")))),
            F.sum("own_n"), F.sum(F.col("own_n") * (F.col("own_n") - 1)),
        ).first()
        alike = min(0.99, max(0.01, (spread - pages) / pairs)) if pairs else 0.5
        weight = 1 / alike - 1
        share = (F.col("own_k") + weight * F.col("parent")) / (F.col("own_n") + weight)
        own = own.select(level, share.alias("share"), F.sqrt(share * (1 - share) / (F.col("own_n") + weight + 1)).alias("deviation"))
        shares = shares.drop("share", "deviation").join(own, level)
    return shares.select("host", "share", "deviation")


def judge_addresses(pages: DataFrame, rules: Sequence[tuple[str, str, bool]] = RULES) -> DataFrame:
    """One row per row of ``pages(page_id, url)``: ``host``, ``path``, ``rule``, ``verdict`` and ``share``."""
    host, path = address_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    shares = host_shares(parts.select("host", (~F.col("found.allowed")).alias("blocked")))
    trusted = F.col("share") - DEVIATIONS * F.col("deviation") <= 0.5
    return parts.join(shares, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.when(F.coalesce(F.col("found.allowed"), trusted), "allow").otherwise("block").alias("verdict"), "share",
    )


def address_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    return judge_addresses(read_table(spark, data_dir, "pages"))
