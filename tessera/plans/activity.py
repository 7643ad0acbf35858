"""Analytics over public code-hosting activity events (nested JSON records:
id, type, created_at, actor, repo, org, payload).

Counting queries aggregate with map-side partial aggregation, so the bot or
the busiest actor (each near a tenth of all events) is reduced inside every
task before the shuffle. Distinct-event counts group by (key, id) first and
then by key, which spreads a hot key over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import top_k, top_k_per_group
from tessera.operators.lookup import bounded_broadcast
from tessera.session import scratch_path
from tessera.sources.tables import read_table



def _login():
    return F.col("actor.login")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity_events table."""
    return read_table(spark, data_dir, "activity_events")


def actor_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested actor login of every event; the column takes the leaf name."""
    return events(spark, data_dir).select("id", "actor.login")


def actor_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole nested actor record of every event."""
    return events(spark, data_dir).select("actor")


def login_counts(df: DataFrame) -> DataFrame:
    """Rows per actor login (a null login is one group)."""
    return df.groupBy(_login().alias("login")).count()


def login_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per actor login, repeats included; a null login is one group."""
    return login_counts(events(spark, data_dir))


def top_contributors(df: DataFrame, k: int = 20, count_col: str = "count") -> DataFrame:
    """The k logins with most rows, ties by login with null first."""
    counted = login_counts(df).withColumnRenamed("count", count_col)
    return top_k(counted, [F.desc(count_col), F.asc_nulls_first("login")], k)


def activity_top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty logins with most events, ties by login (nulls first)."""
    return top_contributors(events(spark, data_dir))


TOP_CONTRIBUTORS_SQL = """
SELECT actor.login AS login, count(*) AS entryCount
FROM activity
GROUP BY actor.login
ORDER BY entryCount DESC, login ASC NULLS FIRST
LIMIT :k
"""


def top_contributors_sql(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The same ranking as SQL text over a temporary view named activity,
    with the row count bound as a SQL parameter."""
    events(spark, data_dir).createOrReplaceTempView("activity")
    return spark.sql(TOP_CONTRIBUTORS_SQL, args={"k": k})


def distinct_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct logins; a null login counts as one value.
    The distinct step is a grouping with partial aggregation, so the final
    count reads one row per login."""
    logins = events(spark, data_dir).select(_login().alias("login")).distinct()
    return logins.agg(F.count(F.lit(1)).alias("logins"))


def approx_distinct_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null logins. rsd=0.015 gives
    2^13 registers per sketch (about 1.15% standard error), so the estimate
    stays within 5% of the exact count with wide margin; sketches are merged
    across tasks, never the logins themselves."""
    return events(spark, data_dir).agg(F.approx_count_distinct(_login(), rsd=0.015).cast("bigint").alias("estimate"))


def create_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of type CreateEvent; the filter is pushed into the Parquet scan."""
    return events(spark, data_dir).where(F.col("type") == "CreateEvent").agg(F.count(F.lit(1)).alias("events"))


def one_event_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type, the event with the smallest id. The minimum id per type is a
    hash aggregate, broadcast after a size check, so events are neither
    shuffled nor sorted to find the kept rows."""
    df = events(spark, data_dir)
    firsts = bounded_broadcast(df.groupBy("type").agg(F.min("id").alias("id")))
    kept = df.join(firsts, [df["type"].eqNullSafe(firsts["type"]), df["id"] == firsts["id"]], "left_semi")
    return kept.groupBy("type").agg(
        F.min(F.struct("id", "created_at", _login().alias("login"))).alias("e")
    ).select("type", "e.id", "e.created_at", "e.login")


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct ids per type."""
    per_id = events(spark, data_dir).groupBy("type", "id").agg(F.count(F.lit(1)).alias("_copies"))
    return per_id.groupBy("type").agg(
        F.sum("_copies").cast("bigint").alias("events"), F.count(F.lit(1)).alias("distinct_events")
    )


def daily_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events per UTC day (first ten characters of created_at) and type."""
    df = events(spark, data_dir).select(F.substring("created_at", 1, 10).alias("day"), "type", "id")
    return df.groupBy("day", "type").agg(F.count_distinct("id").alias("events"))


def top_repos(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k repositories with most distinct events; the name comes from the
    repo's event with the largest id. Counting uses hash aggregates only
    (per (repo, id), then per repo); names are picked up afterwards by
    joining the events to the k winners, a broadcast of k rows."""
    df = events(spark, data_dir)
    per_repo = (
        df.select(F.col("repo.id").alias("repo_id"), "id")
        .distinct()
        .groupBy("repo_id")
        .agg(F.count(F.lit(1)).alias("events"), F.max("id").alias("_last_id"))
    )
    winners = top_k(per_repo, [F.desc("events"), F.asc("repo_id")], k, rank_col="rank")
    last_events = df.select(F.col("repo.id").alias("_rid"), F.col("id").alias("_eid"), F.col("repo.name").alias("name"))
    # Null-safe, so a null repo id is a group like any other.
    match = last_events["_rid"].eqNullSafe(winners["repo_id"]) & (last_events["_eid"] == winners["_last_id"])
    named = last_events.join(F.broadcast(winners), match)
    # Copies of the last event carry the same name; keep one row per repo.
    return named.groupBy("rank", "repo_id", "events").agg(F.max("name").alias("name")).select(
        F.col("rank").cast("int"), "repo_id", "name", "events"
    )


def org_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organization id: its login on the event with the largest id,
    distinct events and distinct actors. Counts come from hash aggregates
    (per (org, actor, id), per (org, actor), per org); the login is then
    picked up by joining the events on (org, largest id), so no step sorts
    all events."""
    with_org = events(spark, data_dir).where(F.col("org").isNotNull())
    per_actor = (
        with_org.select(F.col("org.id").alias("org_id"), F.col("actor.id").alias("actor_id"), "id")
        .distinct()
        .groupBy("org_id", "actor_id")
        .agg(F.count(F.lit(1)).alias("events"), F.max("id").alias("_last_id"))
    )
    per_org = per_actor.groupBy("org_id").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count("actor_id").alias("actors"),
        F.max("_last_id").alias("_last_id"),
    )
    per_org = bounded_broadcast(per_org)
    last_events = with_org.select(F.col("org.id").alias("_oid"), F.col("id").alias("_eid"), F.col("org.login").alias("login"))
    # Null-safe, so a null org id is a group like any other.
    match = last_events["_oid"].eqNullSafe(per_org["org_id"]) & (last_events["_eid"] == per_org["_last_id"])
    named = last_events.join(per_org, match)
    # Copies of the last event carry the same login; keep one row per org.
    return named.groupBy("org_id", "events", "actors").agg(F.max("login").alias("login")).select(
        "org_id", "login", "events", "actors"
    )


def org_top_contributors(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k logins with most distinct events in each organization, ties by
    login (nulls first). Events are counted per (org, login, id) and then per
    (org, login) with partial aggregation, and the per-org ranking keeps k
    rows per org inside each task before the shuffle, so an organization
    holding a third of all events is ranked by many tasks."""
    per_event = (
        events(spark, data_dir)
        .where(F.col("org").isNotNull())
        .select(F.col("org.id").alias("org_id"), _login().alias("login"), "id")
        .distinct()
    )
    per_login = per_event.groupBy("org_id", "login").agg(F.count(F.lit(1)).alias("events"))
    ranked = top_k_per_group(per_login, ["org_id"], [F.desc("events"), F.asc_nulls_first("login")], k)
    return ranked.select("org_id", F.col("rank").cast("int"), "login", "events")


def contributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many contributors are active that were first seen on a given
    day. Each contributor is reduced to their set of days, most of it within
    the tasks that read them, so a very active one weighs little."""
    day = F.substring("created_at", 1, 10)
    events = read_table(spark, data_dir, "activity_events").where(F.col("actor.id").isNotNull())
    days = events.groupBy(F.col("actor.id").alias("id")).agg(F.collect_set(day).alias("days"))
    active = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    return active.groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("contributors"))


def daily_logins(df: DataFrame, precision: int = 14) -> DataFrame:
    """``day`` and ``logins``, a sketch of the day's distinct logins that can be
    merged with those of other days. It takes at most 2 to ``precision`` bytes,
    however many logins there are; 14 gives a standard error of 0.8 percent."""
    return df.groupBy(F.substring("created_at", 1, 10).alias("day")).agg(F.hll_sketch_agg(_login(), F.lit(precision)).alias("logins"))


def logins_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """``estimate``: about how many logins were active from day ``first`` to
    ``last``, from the summaries of ``daily_logins`` alone. A day may have
    several, one from each load."""
    merged = summaries.where(F.col("day").between(first, last)).agg(F.hll_union_agg("logins").alias("all"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("all"), F.lit(0)).cast("bigint").alias("estimate"))


def logins_by_range(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """About how many distinct logins were active in every range of days. The
    summary of each day is written to ``table`` (a new folder under the checkpoint
    directory unless given); ranges are answered from there, each from the sketch
    of the one that is a day shorter."""
    path = table or scratch_path(spark, "daily-logins")
    daily_logins(events(spark, data_dir)).write.mode("errorifexists").parquet(path)
    summaries = spark.read.parquet(path)
    days = summaries.agg(F.collect_set("day").alias("days"))  # one short text per day
    starts = summaries.join(F.broadcast(days)).select("day", "logins", F.explode(F.filter("days", lambda d: d <= F.col("day"))).alias("from_day"))
    so_far = Window.partitionBy("from_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = starts.withColumn("all", F.hll_union_agg("logins").over(so_far))
    return merged.select("from_day", F.col("day").alias("to_day"), F.hll_sketch_estimate("all").alias("estimate"))


# Reference SQL (DuckDB dialect) stating each query's result over the table
# of the same name; the tests compare the Spark jobs with it.

ACTOR_LOGINS_SQL = "SELECT id, actor.login AS login FROM activity_events"

ACTOR_STRUCTS_SQL = "SELECT actor FROM activity_events"

LOGIN_EVENT_COUNTS_SQL = """
SELECT actor.login AS login, count(*) AS count FROM activity_events GROUP BY actor.login
"""

ACTIVITY_TOP_CONTRIBUTORS_SQL = """
SELECT actor.login AS login, count(*) AS count FROM activity_events
GROUP BY actor.login ORDER BY count DESC, login ASC NULLS FIRST LIMIT 20
"""

TOP_CONTRIBUTORS_ENTRY_COUNT_SQL = """
SELECT actor.login AS login, count(*) AS entryCount FROM activity_events
GROUP BY actor.login ORDER BY entryCount DESC, login ASC NULLS FIRST LIMIT 20
"""

DISTINCT_LOGINS_SQL = """
SELECT count(*) AS logins FROM (SELECT DISTINCT actor.login FROM activity_events)
"""

CREATE_EVENT_COUNT_SQL = """
SELECT count(*) AS events FROM activity_events WHERE type = 'CreateEvent'
"""

ONE_EVENT_PER_TYPE_SQL = """
SELECT type, id, created_at, login FROM (
  SELECT type, id, created_at, actor.login AS login,
         row_number() OVER (PARTITION BY type ORDER BY id) AS rn
  FROM activity_events) WHERE rn = 1
"""

EVENT_TYPE_COUNTS_SQL = """
SELECT type, count(*) AS events, count(DISTINCT id) AS distinct_events
FROM activity_events GROUP BY type
"""

DAILY_TYPE_COUNTS_SQL = """
SELECT substr(created_at, 1, 10) AS day, type, count(DISTINCT id) AS events
FROM activity_events GROUP BY 1, 2
"""

TOP_REPOS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY events DESC, repo_id) AS INTEGER) AS rank, repo_id, name, events
FROM (SELECT repo.id AS repo_id, arg_max(repo.name, id) AS name, count(DISTINCT id) AS events
      FROM activity_events GROUP BY repo.id)
ORDER BY events DESC, repo_id LIMIT 10
"""

ORG_EVENT_COUNTS_SQL = """
SELECT org.id AS org_id, arg_max(org.login, id) AS login, count(DISTINCT id) AS events,
       count(DISTINCT actor.id) AS actors
FROM activity_events WHERE org IS NOT NULL GROUP BY org.id
"""

ACTIVITY_STREAM_LOGIN_COUNTS_SQL = """
SELECT actor.login AS login, count(DISTINCT id) AS events FROM activity_events GROUP BY actor.login
"""

ORG_TOP_CONTRIBUTORS_SQL = """
SELECT org_id, CAST(rank AS INTEGER) AS rank, login, events FROM (
  SELECT org_id, login, events,
         row_number() OVER (PARTITION BY org_id ORDER BY events DESC, login ASC NULLS FIRST) AS rank
  FROM (SELECT org.id AS org_id, actor.login AS login, count(DISTINCT id) AS events
        FROM activity_events WHERE org IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""

CONTRIBUTOR_RETENTION_SQL = """
WITH e AS (SELECT DISTINCT actor.id AS id, created_at[1:10] AS day FROM activity_events WHERE actor.id IS NOT NULL),
f AS (SELECT id, min(day) AS first_day FROM e GROUP BY id)
SELECT first_day, day, count(*) AS contributors FROM e JOIN f USING (id) GROUP BY 1, 2
"""

#: The exact numbers that ``logins_by_range`` estimates.
LOGINS_BY_RANGE_SQL = """
WITH e AS (SELECT DISTINCT created_at[1:10] AS day, actor.login AS login FROM activity_events),
d AS (SELECT DISTINCT day FROM e)
SELECT a.day AS from_day, b.day AS to_day, count(DISTINCT login) AS logins
FROM d a JOIN d b ON a.day <= b.day JOIN e ON e.day BETWEEN a.day AND b.day GROUP BY 1, 2
"""

CONTRIBUTOR_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT actor.id AS actor_id, id, TRY_CAST(created_at AS TIMESTAMPTZ) AS t FROM activity_events WHERE actor.id IS NOT NULL),
s AS (SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
      FROM e WHERE t IS NOT NULL WINDOW w AS (PARTITION BY actor_id ORDER BY t, id)),
g AS (SELECT *, sum(new) OVER (PARTITION BY actor_id ORDER BY t, id) AS n FROM s)
SELECT actor_id, min(t) AS session_start, max(t) AS session_end, count(*) AS events FROM g GROUP BY actor_id, n
"""
