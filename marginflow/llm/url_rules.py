"""Judge URLs by host and path rules with joins on hashed expressions.

A URL stands for many expressions: each suffix of its host from a label on,
with each prefix of its path.  Rules are found by an equi-join on a short prefix
of the expressions' digests, confirmed by the full digest, and the longest wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of a digest that the join compares first.
PREFIX_DIGITS = 8
UPPER, LOWER = ("".join(map(chr, range(ord(a), ord(a) + 26))) for a in "Aa")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z lowered; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Every row of ``pages`` (page_id, url) with its host, path, the winning rule or null, and the verdict.

    ``rules`` have host, path and verdict.  A rule fits its host and all subdomains if the URL's path starts with the
    rule's path.  The longest rule wins (host and path together), then the one with the longer host, then ``block``.
    URLs that no rule fits, null ones and those without ``://`` get ``default``.
    """
    named = rules.select(F.concat("host", "path").alias("rule"), "verdict", F.length("path").alias("path_chars"),
                         F.length("host").alias("host_chars"), digest(F.col("host"), F.col("path")).alias("rule_digest"))
    # one number per path length in use: a URL needs no other prefixes
    lengths = [r.path_chars for r in named.select("path_chars").distinct().orderBy("path_chars").collect()]
    read = pages.select(F.col("page_id"), F.col("url")).select("page_id", "url", url_host(F.col("url")).alias("host"),
                                                               url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]).cast("array<string>")
    expressions = (read.where("host <> ''").select("host", "path").distinct()
                   .withColumn("suffix", F.explode(suffixes)).withColumn("prefix", F.explode(prefixes))
                   .where("prefix is not null")
                   .select("host", "path", digest(F.col("suffix"), F.col("prefix")).alias("own_digest")))
    short = F.substring("own_digest", 1, PREFIX_DIGITS) == F.substring("rule_digest", 1, PREFIX_DIGITS)
    fitting = expressions.join(named, short).where("own_digest = rule_digest")
    rank = F.struct(F.length("rule"), "host_chars", "verdict")
    verdicts = (fitting.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), rank).alias("best"))
                .select("host", "path", "best.rule", "best.verdict"))
    return (read.join(verdicts, ["host", "path"], "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")))
