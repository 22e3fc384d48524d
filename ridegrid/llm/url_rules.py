"""Allow and block rules for URLs, matched through hashed host and path expressions.

Each URL is expanded into the expressions a rule could be filed under (every
host suffix with every path prefix that ends in a slash). Expressions and rules
meet on a short prefix of their digests; a match then has to agree in the full
digest and in the rest of the rule's path, and the longest matching rule wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.rows import ascii_lower
from ridegrid.operators.joins import sized_broadcast
from ridegrid.sources.tables import read_table

# (verdict, host, path): a rule covers its host and all subdomains, and all
# paths that start with its path.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"),
         ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

PREFIX_DIGITS = 8
MAX_BROADCAST_RULES = 100_000


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    ``rules`` has ``verdict``, ``host`` and ``path``; rules with a null in any of
    them never match. Of several matching rules the longest wins (host and path
    together, then the host), and of equal ones a block. A null URL, or one
    without ``://``, has an empty host and path; what no rule matches gets
    ``default`` and a null rule. Repeated rows are judged alike; other columns
    are ignored.
    """
    part = lambda k: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    rows = pages.select("page_id", ascii_lower(part(1)).alias("host"), part(2).alias("path"))

    digest = lambda host, path: F.sha2(F.concat(host, F.lit("\n"), path), 256)
    filed = (rules.select("verdict", F.col("host").alias("rule_host"), F.col("path").alias("rule_path"))
             .dropna().distinct()
             .withColumn("digest", digest(F.col("rule_host"),
                                          F.regexp_extract("rule_path", r"(?s)^(.*/)?", 1)))
             .withColumn("short", F.substring("digest", 1, PREFIX_DIGITS)))
    # No expression is longer than the longest rule, which bounds the expansion of any URL.
    labels, slashes = filed.agg(
        F.coalesce(F.max(F.size(F.split("rule_host", r"\."))), F.lit(1)),
        F.coalesce(F.max(F.size(F.split("rule_path", "/")) - 1), F.lit(0))).first()

    urls = rows.select("host", "path").distinct()
    tails = [F.substring_index("host", ".", -k) for k in range(1, labels + 1)]
    heads = [F.when(F.substring_index("path", "/", k) != F.col("path"),
                    F.concat(F.substring_index("path", "/", k), F.lit("/")))
             for k in range(1, slashes + 1)]
    expressions = (urls
                   .select("host", "path", F.explode(F.array_distinct(F.array(*tails))).alias("tail"))
                   .select("host", "path", "tail",
                           F.explode(F.array(F.lit(""), *heads)).alias("head"))
                   .filter("head is not null")
                   .select("host", "path", digest(F.col("tail"), F.col("head")).alias("full"))
                   .withColumn("short", F.substring("full", 1, PREFIX_DIGITS)))
    best = (expressions.join(sized_broadcast(filed, MAX_BROADCAST_RULES), "short")
            .filter((F.col("full") == F.col("digest")) & F.col("path").startswith(F.col("rule_path")))
            .withColumn("rule", F.concat("rule_host", "rule_path"))
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("n"), F.length("rule_host").alias("h"),
                                (F.col("verdict") == "block").alias("b"), "rule", "verdict"))
                 .alias("best")))
    return (rows.join(best, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def judged_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`judge_urls` over every page with :data:`RULES`."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(read_table(spark, folder, "pages"), rules)
