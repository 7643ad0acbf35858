"""Hourly page-view logs: one text line per (domain, page) with a view count
and a byte size, separated by whitespace.

``parse_pageviews`` is the one parser every query shares: split at runs of
whitespace, take fields 0-3 (null past the end), and read the two numbers as
plain decimals rounded half away from zero, null when not a number or out of
range. It is a projection only, so it fuses with the scan in one codegen stage
and filters on its outputs still prune the scan's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import array_item, lenient_integral, namespace_of, split_whitespace
from tessera.operators.ranking import top_k, top_k_per_group, with_position
from tessera.session import scratch_path
from tessera.sources.tables import read_table

PARSED_COLUMNS = ["domain", "pageName", "viewCount", "size"]


def parse_pageviews(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Parse raw lines (column ``value``) into domain, pageName, viewCount and
    size, keeping the ``keep`` columns."""
    parts = split_whitespace("value")
    return lines.select(
        *keep,
        array_item(parts, 0).alias("domain"),
        array_item(parts, 1).alias("pageName"),
        lenient_integral(array_item(parts, 2), "int").alias("viewCount"),
        lenient_integral(array_item(parts, 3), "bigint").alias("size"),
    )


def pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pageview_lines table, parsed."""
    return parse_pageviews(read_table(spark, data_dir, "pageview_lines"))


def pageviews_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line as (file_name, line_no, domain, pageName, viewCount, size)."""
    return pageviews(spark, data_dir)


SORT_COLUMNS = ["viewCount", "domain", "pageName", "size", "file_name", "line_no"]


def sort_order() -> list:
    """Ascending view count, nulls first, then every other column: a total
    order, since (file_name, line_no) identifies a line."""
    return [F.asc_nulls_first(c) for c in SORT_COLUMNS]

POSITIONED_COLUMNS = ["position", "file_name", "line_no", *PARSED_COLUMNS]


def pageviews_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows with their 1-based place in ascending view count (nulls
    first), ties broken by the remaining columns."""
    return with_position(pageviews(spark, data_dir), sort_order()).select(*POSITIONED_COLUMNS)


def en_prefix_pages_sorted(spark: SparkSession, data_dir: str, prefix: str = "en") -> DataFrame:
    """Rows whose domain starts with ``prefix``, positioned as in
    ``pageviews_sorted``; the filter runs before the sort."""
    rows = pageviews(spark, data_dir).where(F.col("domain").startswith(prefix))
    return with_position(rows, sort_order()).select(*POSITIONED_COLUMNS)


def en_pages_over_500_views(spark: SparkSession, data_dir: str, domain: str = "en", views: int = 500) -> DataFrame:
    """Lines of ``domain`` with more than ``views`` views, filtered in turn."""
    return (
        pageviews(spark, data_dir)
        .where(F.col("domain") == domain)
        .where(F.col("viewCount") > views)
    )


def top_order() -> list:
    """Most views first (nulls last), then page name and size."""
    return [F.desc_nulls_last("viewCount"), F.asc_nulls_first("pageName"), F.asc_nulls_first("size")]


def _ranked(rows: DataFrame, k: int) -> DataFrame:
    best = top_k(rows.select(*PARSED_COLUMNS), top_order(), k, rank_col="rank")
    return best.select(F.col("rank").cast("int"), *PARSED_COLUMNS)


def pageview_top_pages(spark: SparkSession, data_dir: str, domain: str = "en", k: int = 5) -> DataFrame:
    """The k most viewed lines of ``domain`` (lines, not pages)."""
    return _ranked(pageviews(spark, data_dir).where(F.col("domain") == domain), k)


def pageview_top_articles(spark: SparkSession, data_dir: str, domain: str = "en", k: int = 5) -> DataFrame:
    """As ``pageview_top_pages`` without page names containing ':'."""
    rows = pageviews(spark, data_dir).where(F.col("domain") == domain)
    rows = rows.where(F.col("pageName").isNotNull() & ~F.col("pageName").contains(":"))
    return _ranked(rows, k)


def first_five_pageviews(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Any n parsed rows, for a quick look; only the first tasks run."""
    return pageviews(spark, data_dir).select(*PARSED_COLUMNS).limit(n)


def even_views_square_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sum of squares of even view counts."""
    vc = F.col("viewCount")
    square = vc.cast("decimal(38,0)") * vc.cast("decimal(38,0)")
    total = F.sum(F.when(vc.isNotNull() & (vc % 2 == 0), square))
    return pageviews(spark, data_dir).agg(F.coalesce(total, F.lit(0)).cast("decimal(38,0)").alias("total"))


def domain_totals(rows: DataFrame) -> DataFrame:
    """Lines, views and exact total size per domain."""
    return rows.groupBy("domain").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("viewCount").cast("bigint")), F.lit(0)).cast("bigint").alias("views"),
        F.coalesce(F.sum(F.col("size").cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)").alias("total_size"),
    )


def views_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, views and bytes per exact domain ('' is a domain)."""
    return domain_totals(pageviews(spark, data_dir))


def top_pages_per_domain(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k pages with most views (summed over lines) in each domain. Lines
    are summed per page with partial aggregation; the ranking keeps k pages
    per domain inside each task before the per-domain shuffle."""
    rows = pageviews(spark, data_dir).where(
        F.col("domain").isNotNull() & F.col("pageName").isNotNull() & F.col("viewCount").isNotNull()
    )
    per_page = rows.groupBy("domain", "pageName").agg(F.sum(F.col("viewCount").cast("bigint")).alias("views"))
    ranked = top_k_per_group(per_page, ["domain"], [F.desc("views"), F.asc("pageName")], k)
    return ranked.select("domain", F.col("rank").cast("int"), "pageName", "views")


def namespace_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and views per page namespace (text before the first ':')."""
    rows = pageviews(spark, data_dir).where(F.col("pageName").isNotNull())
    return rows.groupBy(namespace_of("pageName").alias("namespace")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("viewCount").cast("bigint")), F.lit(0)).cast("bigint").alias("views"),
    )


def approx_view_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of view counts per domain
    (Greenwald-Khanna sketches, merged across tasks; rank error 1/accuracy)."""
    rows = pageviews(spark, data_dir).where(F.col("domain").isNotNull() & F.col("viewCount").isNotNull())
    q = F.percentile_approx("viewCount", [0.5, 0.95], accuracy)
    return rows.groupBy("domain").agg(q.alias("_q")).select(
        "domain", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p95")
    )


TYPED_SCHEMA = "file_name string, line_no bigint, domain string, pageName string, viewCount int, size bigint"
REJECTED_SCHEMA = "file_name string, line_no bigint, value string"


def load_pageviews(lines: DataFrame, path: str) -> None:
    """Write raw lines to two tables in one pass: complete ones, typed, to
    ``<path>/state=loaded``, and the others, unchanged, to ``<path>/state=rejected``.

    A line is complete if it has a domain, a page name and both numbers. Each
    is parsed once, and a failed load leaves neither table. Read them with
    ``loaded_pageviews`` and ``rejected_pageviews``."""
    parsed = parse_pageviews(lines, keep=("file_name", "line_no", "value"))
    complete = F.lit(True)
    for c in ("domain", "pageName"):
        complete &= F.coalesce(F.col(c) != "", F.lit(False))
    complete &= F.col("viewCount").isNotNull() & F.col("size").isNotNull()
    columns = [F.when(F.col("_complete"), F.col(c)).alias(c) for c in PARSED_COLUMNS]
    rows = parsed.withColumn("_complete", complete).select(
        "file_name", "line_no", *columns, F.when(~F.col("_complete"), F.col("value")).alias("value"),
        F.when(F.col("_complete"), "loaded").otherwise("rejected").alias("state"),
    )
    rows.write.partitionBy("state").parquet(path)


def _state(spark: SparkSession, path: str, state: str, schema: str) -> DataFrame:
    """One of the two tables; a state that no line had has no folder yet."""
    whole = spark.read.schema(f"{schema}, state string").parquet(path)
    return whole.where(F.col("state") == state).drop("state")


def loaded_pageviews(spark: SparkSession, path: str) -> DataFrame:
    """The typed table of ``load_pageviews``."""
    return _state(spark, path, "loaded", TYPED_SCHEMA)


def rejected_pageviews(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine table of ``load_pageviews``."""
    return _state(spark, path, "rejected", REJECTED_SCHEMA)


def pageview_table_load(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Load the raw log into a typed and a quarantine table under ``path`` (a new
    folder under the checkpoint directory unless given) and report, as read
    back, how many lines of each file went where."""
    path = path or scratch_path(spark, "pageviews")
    load_pageviews(read_table(spark, data_dir, "pageview_lines"), path)
    loaded = loaded_pageviews(spark, path).select("file_name", F.lit(1).alias("loaded"), F.col("viewCount").cast("bigint").alias("views"))
    rejected = rejected_pageviews(spark, path).select("file_name", F.lit(0).alias("loaded"), F.lit(0).cast("bigint").alias("views"))
    return loaded.unionByName(rejected).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("loaded").alias("loaded"), F.sum(1 - F.col("loaded")).alias("rejected"), F.sum("views").alias("views")
    )


def trending_pages(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per hour of the dump, the k pages that gained most views against the hour
    before, in which a page without lines had none. Pages are summed up per
    hour within each task, and ranked there before the best meet."""
    stamp = F.regexp_extract("file_name", r"^pageviews-([0-9]{8}-[0-9]{2})", 1)
    hour = F.when(stamp != "", F.try_to_timestamp(F.concat(stamp, F.lit("+0000")), F.lit("yyyyMMdd-HHXX")))
    rows = pageviews(spark, data_dir).withColumn("hour", hour).where(
        F.col("hour").isNotNull() & F.col("domain").isNotNull() & F.col("pageName").isNotNull() & F.col("viewCount").isNotNull()
    )
    per_hour = rows.groupBy("hour", "domain", "pageName").agg(F.sum(F.col("viewCount").cast("bigint")).alias("views"))
    before = Window.partitionBy("domain", "pageName").orderBy("hour")
    follows = F.lag("hour").over(before) + F.expr("interval 1 hour") == F.col("hour")
    gains = per_hour.withColumn("previous_views", F.when(follows, F.lag("views").over(before)).otherwise(F.lit(0).cast("bigint")))
    gains = gains.withColumn("gain", F.col("views") - F.col("previous_views")).where("gain > 0")
    ranked = top_k_per_group(gains, ["hour"], [F.desc("gain"), F.asc("domain"), F.asc("pageName")], k)
    return ranked.select("hour", F.col("rank").cast("int"), "domain", "pageName", "views", "previous_views", "gain")


def file_hour(file_name: str = "file_name"):
    """Hour of an hourly dump, from a name such as
    ``pageviews-20261003-140000-00017.txt``, as written (no time zone); null
    when the name carries no valid stamp."""
    stamp = F.regexp_extract(F.col(file_name), r"^pageviews-([0-9]{8}-[0-9]{6})", 1)
    parsed = F.try_to_timestamp(stamp, F.lit("yyyyMMdd-HHmmss")).cast("timestamp_ntz")
    return F.when(stamp != "", parsed)


def pageview_hourly_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and views per (hour of the dump, domain): the views time series
    of each domain. One partial aggregation; the hour is computed from the
    file name in the scan's codegen stage."""
    rows = pageviews(spark, data_dir)
    return rows.groupBy(file_hour().alias("hour"), "domain").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("viewCount").cast("bigint")), F.lit(0)).cast("bigint").alias("views"),
    )

# Reference SQL (DuckDB dialect) stating each query's result; the tests
# compare the Spark jobs with it. PAGEVIEWS_PARSED_SQL is the shared parse.

PAGEVIEWS_PARSED_SQL = r"""
WITH split_lines AS (
  SELECT file_name, line_no,
         regexp_split_to_array(regexp_replace(value, '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]+') AS f
  FROM pageview_lines)
SELECT file_name, line_no, f[1] AS domain, f[2] AS pageName,
       CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(TRY_CAST(f[3] AS DECIMAL(38,0)) AS INTEGER) END AS viewCount,
       CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(TRY_CAST(f[4] AS DECIMAL(38,0)) AS BIGINT) END AS size
FROM split_lines
"""

PAGEVIEWS_PARSE_SQL = PAGEVIEWS_PARSED_SQL

PAGEVIEWS_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY viewCount ASC NULLS FIRST, domain ASC NULLS FIRST,
         pageName ASC NULLS FIRST, size ASC NULLS FIRST, file_name, line_no) AS position,
       file_name, line_no, domain, pageName, viewCount, size
FROM ({PAGEVIEWS_PARSED_SQL})
"""

EN_PREFIX_PAGES_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY viewCount ASC NULLS FIRST, domain ASC NULLS FIRST,
         pageName ASC NULLS FIRST, size ASC NULLS FIRST, file_name, line_no) AS position,
       file_name, line_no, domain, pageName, viewCount, size
FROM ({PAGEVIEWS_PARSED_SQL}) WHERE starts_with(domain, 'en')
"""

EN_PAGES_OVER_500_VIEWS_SQL = f"""
SELECT * FROM ({PAGEVIEWS_PARSED_SQL}) WHERE domain = 'en' AND viewCount > 500
"""

PAGEVIEW_TOP_PAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY viewCount DESC NULLS LAST, pageName ASC NULLS FIRST, size ASC NULLS FIRST) AS INTEGER) AS rank,
       domain, pageName, viewCount, size
FROM ({PAGEVIEWS_PARSED_SQL}) WHERE domain = 'en'
ORDER BY viewCount DESC NULLS LAST, pageName ASC NULLS FIRST, size ASC NULLS FIRST LIMIT 5
"""

PAGEVIEW_TOP_ARTICLES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY viewCount DESC NULLS LAST, pageName ASC NULLS FIRST, size ASC NULLS FIRST) AS INTEGER) AS rank,
       domain, pageName, viewCount, size
FROM ({PAGEVIEWS_PARSED_SQL}) WHERE domain = 'en' AND pageName IS NOT NULL AND NOT contains(pageName, ':')
ORDER BY viewCount DESC NULLS LAST, pageName ASC NULLS FIRST, size ASC NULLS FIRST LIMIT 5
"""

EVEN_VIEWS_SQUARE_SUM_SQL = f"""
SELECT CAST(coalesce(sum(CAST(viewCount AS HUGEINT) * viewCount) FILTER (WHERE viewCount % 2 = 0), 0) AS DECIMAL(38,0)) AS total
FROM ({PAGEVIEWS_PARSED_SQL})
"""

VIEWS_BY_DOMAIN_SQL = f"""
SELECT domain, count(*) AS lines, CAST(coalesce(sum(viewCount), 0) AS BIGINT) AS views,
       CAST(coalesce(sum(size), 0) AS DECIMAL(38,0)) AS total_size
FROM ({PAGEVIEWS_PARSED_SQL}) GROUP BY domain
"""

PAGEVIEW_STREAM_DOMAIN_TOTALS_SQL = VIEWS_BY_DOMAIN_SQL

TOP_PAGES_PER_DOMAIN_SQL = f"""
SELECT domain, CAST(rank AS INTEGER) AS rank, pageName, views FROM (
  SELECT domain, pageName, views, row_number() OVER (PARTITION BY domain ORDER BY views DESC, pageName) AS rank
  FROM (SELECT domain, pageName, CAST(sum(viewCount) AS BIGINT) AS views
        FROM ({PAGEVIEWS_PARSED_SQL})
        WHERE domain IS NOT NULL AND pageName IS NOT NULL AND viewCount IS NOT NULL
        GROUP BY domain, pageName))
WHERE rank <= 3
"""

NAMESPACE_COUNTS_SQL = f"""
SELECT CASE WHEN contains(pageName, ':') THEN split_part(pageName, ':', 1) ELSE '' END AS namespace,
       count(*) AS lines, CAST(coalesce(sum(viewCount), 0) AS BIGINT) AS views
FROM ({PAGEVIEWS_PARSED_SQL}) WHERE pageName IS NOT NULL GROUP BY 1
"""

PAGEVIEW_HOURLY_VIEWS_SQL = f"""
SELECT try_strptime(regexp_extract(file_name, '^pageviews-([0-9]{{8}}-[0-9]{{6}})', 1), '%Y%m%d-%H%M%S') AS hour,
       domain, count(*) AS lines, CAST(coalesce(sum(viewCount), 0) AS BIGINT) AS views
FROM ({PAGEVIEWS_PARSED_SQL}) GROUP BY 1, 2
"""

PAGEVIEW_TABLE_LOAD_SQL = f"""
WITH p AS (SELECT *, coalesce(domain <> '' AND pageName <> '' AND viewCount IS NOT NULL AND size IS NOT NULL, false) AS ok
           FROM ({PAGEVIEWS_PARSE_SQL}))
SELECT file_name, count(*) AS lines, count(*) FILTER (ok) AS loaded, count(*) FILTER (NOT ok) AS rejected,
       CAST(coalesce(sum(viewCount) FILTER (ok), 0) AS BIGINT) AS views
FROM p GROUP BY file_name
"""

TRENDING_PAGES_SQL = rf"""
WITH t AS (
  SELECT strptime(regexp_extract(file_name, '^pageviews-(\d{{8}}-\d{{2}})', 1), '%Y%m%d-%H') AS hour, domain, pageName, sum(viewCount) AS views
  FROM ({PAGEVIEWS_PARSE_SQL}) WHERE domain IS NOT NULL AND pageName IS NOT NULL AND viewCount IS NOT NULL GROUP BY 1, 2, 3),
g AS (SELECT t.*, coalesce(b.views, 0) AS previous_views, t.views - coalesce(b.views, 0) AS gain
      FROM t LEFT JOIN t b ON b.hour = t.hour - INTERVAL 1 HOUR AND b.domain = t.domain AND b.pageName = t.pageName)
SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY gain DESC, domain, pageName) AS INTEGER) AS rank,
       domain, pageName, views, previous_views, gain
FROM g WHERE gain > 0 QUALIFY rank <= 5
"""
