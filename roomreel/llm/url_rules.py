"""Judging URLs by allow and block rules, the way safe-browsing lists are looked up.

A rule is a host and a path prefix. A URL is expanded into the expressions that could be a rule:
each suffix of its host with each prefix of its path. These meet the rules in an equi-join on four
bytes of their SHA-256; the full digest then confirms a hit, and the longest rule wins.

Each distinct host and path is judged once, so a page that a third of all rows link to costs no
more than any other, and the verdicts go back to the rows in a join that adaptive execution splits.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomreel.llm.columns import without

RULE_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()), T.StructField("path", T.StringType()), T.StructField("verdict", T.StringType())])
#: Rules of the page tables: (host, path prefix, verdict).
PAGE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]
DEFAULT = "allow"
#: Hex digits of a digest that the join compares first.
SHORT = 8


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = DEFAULT) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if the
    URL's path starts with the rule's. The longest fitting rule wins, of equal ones the one with the
    longer host, then "allow"; without one ``rule`` is null and the verdict is ``default``. A null
    URL, or one without ``://``, has an empty host and path, which no rule fits. Repeated rows are
    all kept; columns with the added names are replaced.
    """
    usable = rules.filter(F.col("host").isNotNull() & F.col("path").isNotNull() & (F.col("host") != ""))
    listed = usable.groupBy(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length")).agg(
        F.min("verdict").alias("verdict"))
    listed = listed.withColumn("digest", F.sha2("rule", 256)).withColumn("short", F.left("digest", F.lit(SHORT)))
    # The path lengths that rules have: a URL needs no other prefixes.
    lengths = sorted(row[0] for row in usable.select(F.length("path")).distinct().collect())

    address = F.col("_address")
    urls = without(pages.withColumn("_address", F.col(url)), ["host", "path", "rule", "verdict"])
    urls = urls.withColumns({"host": url_host(address), "path": url_path(address)}).drop("_address")
    parts = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    prefixes = F.transform(F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path")),
                           lambda n: F.left("path", n))
    expanded = (
        urls.select("host", "path").distinct()
        .withColumn("host_suffix", F.explode(hosts))
        .withColumn("path_prefix", F.explode(prefixes))
        .select("host", "path", F.length("host_suffix").alias("host_length"),
                F.sha2(F.concat("host_suffix", "path_prefix"), 256).alias("digest"))
        .withColumn("short", F.left("digest", F.lit(SHORT)))
    )
    # Short prefixes find the candidates, full digests confirm them.
    rule = listed.withColumnsRenamed({"digest": "rule_digest", "host_length": "rule_host_length"})
    hits = expanded.join(rule, "short").filter((F.col("digest") == F.col("rule_digest")) & (F.col("host_length") == F.col("rule_host_length")))
    best = hits.groupBy("host", "path").agg(F.max(F.struct(
        F.length("rule"), "host_length", (F.col("verdict") == "allow").alias("allows"), "rule", "verdict")).alias("best"))
    best = best.select("host", "path", "best.rule", F.col("best.verdict").alias("_ruled"))
    judged = urls.join(best, ["host", "path"], "left")
    first = [c for c in urls.columns if c not in ("host", "path")]
    return judged.select(*[F.col(f"`{c}`") for c in first], "host", "path", "rule",
                         F.coalesce("_ruled", F.lit(default)).alias("verdict"))
