"""Judge URLs by allow and block rules for hosts and paths.

A rule (host, path, verdict) fits its host and every subdomain when the URL's path starts with the
rule's path. Each URL is expanded into its host suffixes and path prefixes, but only of lengths
that some rule has. The expansions meet the rules on a 32-bit hash prefix, and the full digest
confirms a match. The longest matching rule wins: longer host and path together, then longer
host; of one rule with both verdicts, block wins.

The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
lower-cased. The path then runs up to ``?``, ``#`` or the end. Null URLs and those without ``://``
have an empty host and path, which no rule fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtrail.llm.decontamination import LOWER, UPPER
from authtrail.sources.scratch import stash

MAX_BROADCAST_RULES = 500_000
HOST = r"^.*?://([^/?#]*)"
PATH = r"^.*?://[^/?#]*([^?#]*)"


def url_host(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)" + HOST, 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)" + PATH, 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """(page_id, url, host, path, rule, verdict) per distinct page_id and url.

    ``rule`` is the winning rule's host and path, or null where ``default`` applies. Rules with a null
    field or an empty host are ignored.
    """
    rules = stash(rules.where("host != '' and path is not null and verdict is not null")
                  .groupBy(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"))
                  .agg(F.max(F.col("verdict") == "block").alias("blocks"))
                  .withColumn("digest", _digest(F.col("rule_host"), F.col("rule_path")))
                  .withColumn("prefix", F.substring("digest", 1, 8)), "url-rules")
    # Distinct lengths: few, whatever the number of rules.
    sizes = rules.agg(F.collect_set(F.length("rule_host")), F.collect_set(F.length("rule_path"))).first()
    judged = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    expressions = judged.withColumn("as", F.explode_outer(_expand(F.col("host"), F.col("path"), *map(sorted, sizes)))
                                    ).withColumn("full", _digest(F.col("as.host"), F.col("as.path")))
    table = F.broadcast(rules) if rules.count() <= MAX_BROADCAST_RULES else rules
    matched = expressions.join(table, (F.substring("full", 1, 8) == F.col("prefix")) & (F.col("full") == F.col("digest")),
                               "left")
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.when(F.col("digest").isNotNull(), F.struct(
        F.length(rule).alias("length"), F.length("rule_host").alias("host_length"), "blocks", rule.alias("rule"))))
    return (matched.groupBy("page_id", "url", "host", "path").agg(best.alias("best"))
            .select("page_id", "url", "host", "path", F.col("best.rule").alias("rule"),
                    F.when(F.col("best").isNull(), F.lit(default)).when(F.col("best.blocks"), "block")
                    .otherwise("allow").alias("verdict")))


def _expand(host: Column, path: Column, host_sizes: list[int], path_sizes: list[int]) -> Column:
    """Host suffixes that start at a label, with path prefixes, of the given lengths."""
    length = F.length(host)
    suffixes = F.filter(F.array(*map(F.lit, host_sizes)).cast("array<int>"), lambda n: (n == length) | (
        (n < length) & (F.substring(host, length - n, F.lit(1)) == ".")))
    prefixes = F.filter(F.array(*map(F.lit, path_sizes)).cast("array<int>"), lambda n: n <= F.length(path))
    return F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: F.struct(
        F.right(host, h).alias("host"), F.left(path, p).alias("path")))))
