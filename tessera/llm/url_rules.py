"""Allow and block URLs by host and path rules.

A rule such as ``example.com/en/`` covers its host with all subdomains and
every path that starts with its path. Each URL is expanded into the host
suffixes and slash-terminated path prefixes that a rule could have, the
expressions meet the rules on the first bytes of their digests, full digests
confirm the match, and the longest rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.lookup import bounded_broadcast
from tessera.sources.tables import read_table

#: Site policy of ``judged_pages``: verdict, host and path of each rule.
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def _lowered(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case; empty without ``://``."""
    return _lowered(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """From the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame([*rules], "verdict string, host string, path string")


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", id: str = "page_id", default: str = "allow", prefix: int = 8) -> DataFrame:
    """``id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row.

    ``rules`` has the columns ``verdict``, ``host`` and ``path`` and may be of
    any size. The rule with the longest host plus path wins, then the one with
    the longest host, then ``block``. A URL that no rule fits, and a null URL
    (empty host and path), gets a null rule and the verdict ``default``.
    Repeated rows and null ids are judged each; rules with a null are ignored.
    ``prefix`` is the number of hexadecimal digits that the join compares. Rules
    up to a checked number are sent to all tasks, which then judge each URL where
    it is read."""
    # A rule is found at the last slash of its path; what follows is compared.
    known = rules.where("verdict is not null and host is not null and path is not null").select(
        F.col("verdict").alias("_verdict"),
        _lowered(F.col("host")).alias("_host"),
        F.col("path").alias("_path"),
        F.regexp_extract("path", r"(?s)\A(.*/)?", 1).alias("_folder"),
    )
    known = known.withColumn("_digest", _digest(F.col("_host"), F.col("_folder"))).withColumn("_short", F.substring("_digest", 1, prefix))
    # No rule is deeper than the deepest one, so longer expressions are not made.
    deepest = known.agg(F.max(F.size(F.split("_host", r"\."))), F.max(F.size(F.split("_folder", "/")))).first()
    labels, folders = (deepest[0] or 1), (deepest[1] or 1)

    rows = urls.select(
        F.monotonically_increasing_id().alias("_row"), F.col(id).alias("_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")
    )
    parts, steps = F.split("host", r"\."), F.split("path", "/")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))), lambda n: F.array_join(F.slice(parts, -n, n), "."))
    prefixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(steps), F.lit(folders))),
        lambda n: F.when(n == 1, "").otherwise(F.concat(F.array_join(F.slice(steps, 1, n - 1), "/"), F.lit("/"))),
    )
    pairs = F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: _digest(h, p))))
    expressions = rows.select("*", F.explode(pairs).alias("_own")).withColumn("_key", F.substring("_own", 1, prefix))
    fits = (F.col("_key") == F.col("_short")) & (F.col("_own") == F.col("_digest")) & F.col("path").startswith(F.col("_path"))
    text = F.concat("_host", "_path")
    rank = F.when(F.col("_host").isNotNull(), F.struct(F.length(text).alias("size"), F.length("_host").alias("host"), F.col("_verdict").alias("verdict"), text.alias("rule")))
    best = expressions.join(bounded_broadcast(known), fits, "left").groupBy("_row", "_id", "host", "path").agg(F.max(rank).alias("_best"))
    return best.select(F.col("_id").alias(id), "host", "path", F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the site policy on the URL of every page."""
    return judge_urls(read_table(spark, data_dir, "pages"), rule_table(spark, SITE_RULES))


#: The verdicts of ``judged_pages``, with every rule tried on every page.
JUDGED_PAGES_SQL = r"""
WITH rules(verdict, host, path) AS (VALUES
  ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
  ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
parts AS (
  SELECT row_number() OVER () AS n, page_id,
    lower(regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)', 1)) AS host,
    regexp_extract(coalesce(url, ''), '^.*?://[^/?#]*([^?#]*)', 1) AS path
  FROM pages),
best AS (
  SELECT p.n, max(struct_pack(size := length(r.host || r.path), rule := r.host || r.path, verdict := r.verdict)) AS b
  FROM parts p JOIN rules r ON (p.host = r.host OR p.host LIKE '%.' || r.host) AND starts_with(p.path, r.path)
  GROUP BY p.n)
SELECT page_id, host, path, b.rule AS rule, coalesce(b.verdict, 'allow') AS verdict
FROM parts LEFT JOIN best USING (n)
"""
