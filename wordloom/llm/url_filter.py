"""URL allow and block rules by host and path.

A rule names a host and a path. It covers the host and its subdomains, and all
URLs whose path starts with the rule's; of several covering rules the longest
wins. Each URL expands into the combinations of its host's suffixes and its
path's prefixes. These meet the rules in an equi-join on the first eight hex
digits of their SHA-256 digest, and the full digest confirms a match.

Rule paths end in ``/``, so only prefixes that end in one are expanded, no
deeper than the deepest rule. Every URL is judged once, however many pages have
it, and only built-in Spark functions are used.

Edge cases: a null URL or one without ``://`` has an empty host and path and no
rule; equal rules for both actions block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.operators.joins import small_side

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Hex digits of a digest that the join compares first.
SHORT_DIGITS = 8

DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expressions(host: Column, path: Column, labels: int, depth: int) -> Column:
    """All host suffixes of up to ``labels`` labels, each with all path prefixes
    of up to ``depth`` segments."""
    parts = F.split(host, "\\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
        lambda n: F.array_join(F.slice(parts, -n, n), "."),
    )
    slashes = F.size(F.split(path, "/")) - 1
    prefixes = F.transform(
        F.filter(F.sequence(F.lit(0), F.least(slashes, F.lit(depth))), lambda n: n > 0),
        lambda n: F.concat(F.array_join(F.slice(F.split(path, "/"), F.lit(1), n), "/"), F.lit("/")),
    )
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` (with ``url``) and the columns ``host``, ``path``, ``rule`` (the
    winning rule's host and path, null without one) and ``verdict``, which replace
    columns of these names.

    ``rules`` has ``host``, ``path`` and ``action`` (``allow`` or ``block``).
    """
    bound = rules.agg(
        F.max(F.size(F.split("host", "\\."))).alias("labels"),
        F.max(F.size(F.split("path", "/")) - 1).alias("depth"),
    ).first()
    rule = F.concat("host", "path")
    digests = small_side(
        rules.select(
            rule.alias("rule"), "action", F.sha2(rule, 256).alias("rule_digest"),
            F.substring(F.sha2(rule, 256), 1, SHORT_DIGITS).alias("short"),
        )
    )
    judged = pages.drop("rule", "verdict").withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    best = (
        judged.select("host", "path")
        .distinct()
        .select(
            "host", "path",
            F.explode(_expressions(F.col("host"), F.col("path"), bound.labels or 0, bound.depth or 0)).alias("part"),
        )
        .select("host", "path", F.sha2("part", 256).alias("digest"))
        .withColumn("short", F.substring("digest", 1, SHORT_DIGITS))
        .join(digests, "short")
        .filter(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule"), "action", "rule")).alias("best"))
        .select("host", "path", "best.rule", F.col("best.action").alias("verdict"))
    )
    return judged.join(best, ["host", "path"], "left").withColumn(
        "verdict", F.coalesce("verdict", F.lit(DEFAULT_VERDICT))
    )
