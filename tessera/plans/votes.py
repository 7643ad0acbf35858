"""Vote ingest: strict parsing, party lookup and a keyed voters table.

A vote is (cpf, genero, idade, sigla). Vote files and message bodies hold one
vote object or an array of them. The party dimension is reduced to one name
per code (the latest row), broadcast after a size check, and joined strictly:
a null or unknown code fails the job, as does malformed JSON or a
non-integer age. The voters table is keyed by cpf and upserted with merge on
read (``KeyedTable``), so a rerun or a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.json import (
    VOTE_SCHEMA,
    integers_ok,
    is_blank,
    parse_records,
    text_records,
)
from tessera.operators.lookup import bounded_broadcast, latest_per_key, strict_lookup, value_as_of
from tessera.operators.ranking import top_k
from tessera.operators.sequence import with_previous
from tessera.session import scratch_path
from tessera.sources.keyed import ORDER, KeyedTable
from tessera.sources.tables import read_table

VOTER_KEYS = ["cpf"]
VOTER_VALUES = ["genero", "idade", "partido"]
VOTER_COLUMNS = VOTER_KEYS + VOTER_VALUES

# Order of a vote, the same for all loads, so that they can share a table: the
# rank of its load, then file time and name or message offset, then its place.
# Rows already in the table carry rank 0 and lose to any vote; votes of files
# have rank 1 and lose to those of messages, which have rank 2.
VOTE_ORDER = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("position", T.IntegerType()),
    ]
)


def party_names(parties: DataFrame) -> DataFrame:
    """One partido per exact sigla: the latest updated_at, then the greatest name."""
    return latest_per_key(parties, "sigla", "partido", ["updated_at"])


def party_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One party name per exact party code."""
    return party_names(read_table(spark, data_dir, "parties"))


def parse_vote_documents(docs: DataFrame) -> DataFrame:
    """(file_name, modified_at, position, cpf, genero, idade, sigla), one row
    per vote; malformed JSON or a non-integer idade fails the job."""
    votes = parse_records("content", VOTE_SCHEMA, strict=True)
    return docs.select("file_name", "modified_at", F.posexplode(votes).alias("position", "v")).select(
        "file_name", "modified_at", F.col("position").cast("int").alias("position"), "v.*"
    )


def vote_documents_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vote of each vote file, with its 0-based position; strict."""
    parsed = parse_vote_documents(read_table(spark, data_dir, "vote_documents"))
    return parsed.select("file_name", "position", "cpf", "genero", "idade", "sigla")


def enrich_votes(votes: DataFrame, names: DataFrame, names_are_small: bool | None = None) -> DataFrame:
    """Attach partido by exact sigla from ``names`` (one row per sigla, see
    ``party_names``), failing on a null or unknown code, and default a
    missing idade to 0."""
    named = strict_lookup(
        votes, names, "sigla", "partido", "unknown or null party code", dim_is_small=names_are_small
    )
    return named.withColumn("idade", F.coalesce("idade", F.lit(0)))


VOTER_SCHEMA = T.StructType(
    [
        T.StructField("cpf", T.StringType()),
        T.StructField("genero", T.StringType()),
        T.StructField("idade", T.IntegerType()),
        T.StructField("partido", T.StringType()),
    ]
)


def voters_table(spark: SparkSession, path: str, initial: DataFrame | None = None) -> KeyedTable:
    """The keyed voters table at ``path``; ``initial`` (see ``initial_voters``)
    is an existing voters table read in place as the starting state."""
    return KeyedTable(spark, path, VOTER_KEYS, VOTER_VALUES, initial, schema=VOTER_SCHEMA)


def _base_order(order_type: T.StructType):
    return F.struct(
        *[
            (F.lit(0) if f.name == "rank" else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in order_type.fields
        ]
    )


def initial_voters(voters: DataFrame, order_type: T.StructType) -> DataFrame:
    """Existing voters with an order that loses to every vote."""
    return voters.select(*VOTER_COLUMNS, _base_order(order_type).alias(ORDER))


def seed_voters(table: KeyedTable, voters: DataFrame, order_type: T.StructType) -> str:
    """Copy existing voters into the table as its first change set, ranked
    below every vote (for a table that must outlive its source)."""
    return table.upsert(voters.select(*VOTER_COLUMNS), _base_order(order_type), "base")


def append_voters(docs: DataFrame, parties: DataFrame, format: str, options: dict[str, str]) -> None:
    """The batch load into a keyed store that Spark writes to through a data
    source and that replaces rows by key: each voter's last vote is appended."""
    votes = enrich_votes(parse_vote_documents(docs), party_names(parties))
    last = F.max(F.struct("modified_at", "file_name", "position", *VOTER_VALUES)).alias("v")
    votes.groupBy("cpf").agg(last).select("cpf", *[f"v.{c}" for c in VOTER_VALUES]).write.format(format).options(**options).mode("append").save()


def load_vote_documents(table: KeyedTable, docs: DataFrame, parties: DataFrame, label: str = "load") -> str:
    """The batch load: parse every file whole and strictly, look up party
    names, and upsert each voter's last vote (by modified_at, file_name,
    position). Any failure aborts the write, leaving the table unchanged."""
    votes = enrich_votes(parse_vote_documents(docs), party_names(parties))
    order: Column = F.struct(
        F.lit(1).alias("rank"),
        F.col("modified_at").cast("timestamp").alias("modified_at"),
        "file_name",
        F.lit(None).cast("bigint").alias("offset"),
        "position",
    )
    return table.upsert(votes, order, label)


def votes_batch_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    """Load ``vote_documents`` into a voters table that starts from
    ``voters``, read in place; only the loaded changes are written."""
    initial = initial_voters(read_table(spark, data_dir, "voters"), VOTE_ORDER)
    table = voters_table(spark, scratch_path(spark, "voters"), initial)
    load_vote_documents(table, read_table(spark, data_dir, "vote_documents"), read_table(spark, data_dir, "parties"))
    return table


def votes_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The voters table after loading every vote file."""
    return votes_batch_table(spark, data_dir).read()


def party_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voters per party name after the batch load."""
    return votes_batch(spark, data_dir).groupBy("partido").agg(F.count(F.lit(1)).alias("voters"))


def voter_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voters the batch load inserted or altered (null equals null), with
    their values after the load."""
    return changes_between(read_table(spark, data_dir, "voters"), votes_batch(spark, data_dir))


def changes_between(before_table: DataFrame, after: DataFrame) -> DataFrame:
    """(cpf, change, values after) for each cpf of ``after`` that is new or
    whose values differ from ``before_table`` (null equals null). Both sides
    hold one row per cpf, so the join has no hot key."""
    before = before_table.select(
        "cpf", *[F.col(c).alias(f"_old_{c}") for c in VOTER_VALUES], F.lit(True).alias("_existed")
    )
    same = F.lit(True)
    for c in VOTER_VALUES:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    joined = after.join(before, "cpf", "left")
    return joined.where(F.col("_existed").isNull() | ~same).select(
        "cpf",
        F.when(F.col("_existed").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("change"),
        *VOTER_VALUES,
    )


# ---------------------------------------------------------------------------
# Message-level checks on the vote topic


POSITION = ["topic", "partition", "offset"]


def deduplicated(msgs: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); repeated deliveries are copies."""
    return msgs.dropDuplicates(POSITION)


def distinct_bodies(msgs: DataFrame) -> DataFrame:
    """(topic, partition, offset, value) once per message. Copies are equal in
    every column, so a plain distinct is exact and runs as a hash aggregate."""
    return msgs.select("topic", "partition", "offset", "value").distinct()


def message_votes(msgs: DataFrame, strict: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Votes in message bodies with their (partition, offset, position) and
    the ``keep`` columns; null or blank bodies hold no vote."""
    bodies = msgs.where(~is_blank("value"))
    votes = parse_records("value", VOTE_SCHEMA, strict=strict)
    return bodies.select(
        "topic", "partition", "offset", *keep, F.posexplode(votes).alias("position", "v")
    ).select("topic", "partition", "offset", *keep, F.col("position").cast("int").alias("position"), "v.*")


def with_vote_count(msgs: DataFrame, name: str = "votes") -> DataFrame:
    """Add the number of vote objects in each body: 1 for an object, the
    element count for an array, 0 for a null, blank or undecodable body."""
    records = text_records("value", "cpf")
    count = F.when(records.isNotNull(), F.size(records)).otherwise(F.lit(0))
    return msgs.withColumn(name, F.when(is_blank("value"), F.lit(0)).otherwise(count))


def hot_voters(spark: SparkSession, data_dir: str, topic: str = "votos", k: int = 10) -> DataFrame:
    """The k cpfs with most votes on ``topic``, each delivery counted once.
    Counting is a partial aggregation, so the hot voter is summed inside each
    task before the shuffle."""
    msgs = read_table(spark, data_dir, "vote_messages").where(F.col("topic") == topic)
    # Bodies are parsed where they are read; only positions and cpfs are shuffled.
    cast = message_votes(msgs).where(F.col("cpf").isNotNull()).select("partition", "offset", "position", "cpf").distinct()
    counts = cast.groupBy("cpf").agg(F.count(F.lit(1)).alias("votes"))
    ranked = top_k(counts, [F.desc("votes"), F.asc("cpf")], k, rank_col="rank")
    return ranked.select(F.col("rank").cast("int"), "cpf", "votes")


def party_switches(spark: SparkSession, data_dir: str, topic: str = "votos") -> DataFrame:
    """How often voters on ``topic`` move from one party code to another, and
    how many of them. Each vote is compared with the one before it of the same
    voter; the votes of a very busy voter are compared in many tasks."""
    msgs = read_table(spark, data_dir, "vote_messages").where(F.col("topic") == topic)
    cast = message_votes(msgs).where(F.col("cpf").isNotNull() & F.col("sigla").isNotNull())
    cast = cast.select("partition", "offset", "position", "cpf", "sigla").distinct()
    compared = with_previous(cast, "cpf", ["offset", "partition", "position"], ["sigla"])
    moved = compared.where(F.col("previous.sigla") != F.col("sigla"))
    per_voter = moved.groupBy(F.col("previous.sigla").alias("from_sigla"), F.col("sigla").alias("to_sigla"), "cpf").agg(F.count(F.lit(1)).alias("n"))
    return per_voter.groupBy("from_sigla", "to_sigla").agg(F.sum("n").alias("switches"), F.count(F.lit(1)).alias("voters"))


def votes_party_as_of(spark: SparkSession, data_dir: str, topic: str = "votos") -> DataFrame:
    """Every vote on ``topic`` with the name that its party had when the vote was
    cast, whenever its message arrived. A party without a name by then is null."""
    msgs = read_table(spark, data_dir, "vote_messages").where(F.col("topic") == topic)
    cast = message_votes(msgs, keep=("produced_at",)).select("partition", "offset", "position", "cpf", "sigla", "produced_at").distinct()
    return value_as_of(cast, read_table(spark, data_dir, "party_names"), "sigla", "produced_at", "partido", "valid_from")


def party_standings(spark: SparkSession, data_dir: str, topic: str = "votos") -> DataFrame:
    """Voters of each party code at the end of every hour with a vote, where a
    voter counts for their latest vote until then.

    Votes are first reduced to the last one of each voter and hour. Voters then
    only add to or take from a party when they move, and these changes are summed
    up over the hours, so no hour looks at all voters again."""
    msgs = read_table(spark, data_dir, "vote_messages").where(F.col("topic") == topic)
    cast = message_votes(msgs, keep=("produced_at",)).where(F.col("cpf").isNotNull() & F.col("sigla").isNotNull())
    hour = F.window("produced_at", "1 hour")["start"].alias("hour")
    last = cast.groupBy("cpf", hour).agg(F.max(F.struct("offset", "position", "sigla")).alias("vote"))
    by_hour = Window.partitionBy("cpf").orderBy("hour")
    # A late message has a lower offset than votes of earlier hours may have.
    standing = last.withColumn("now", F.max("vote").over(by_hour)).withColumn("before", F.lag("now").over(by_hour))
    moved = F.when(F.col("before.sigla") == F.col("now.sigla"), 0).otherwise(1)
    steps = F.array(F.struct(F.col("now.sigla").alias("sigla"), moved.alias("by")), F.struct(F.col("before.sigla").alias("sigla"), (-moved).alias("by")))
    # Steps of 0 keep the hours in which nobody moved.
    changes = standing.select("hour", F.inline(steps)).where("sigla is not null").groupBy("hour", "sigla").agg(F.sum("by").alias("by")).checkpoint()

    # One row per hour: few enough to number in one task.
    hours = changes.select("hour").distinct()
    hours = hours.select("hour", F.row_number().over(Window.orderBy("hour")).alias("n"), F.count("*").over(Window.partitionBy(F.lit(0))).alias("hours"))
    by_party = Window.partitionBy("sigla").orderBy("n")
    totals = changes.join(hours, "hour").select("sigla", "n", F.sum("by").over(by_party).alias("voters"), (F.coalesce(F.lead("n").over(by_party), F.col("hours") + 1) - 1).cast("int").alias("last"))
    return totals.where("voters > 0").select("sigla", "voters", F.explode(F.sequence("n", "last")).alias("n")).join(hours, "n").select("hour", "sigla", "voters")


def overwritten_votes(spark: SparkSession, data_dir: str, topic: str = "votos") -> DataFrame:
    """Voters whose last vote from a file is newer than their last one on
    ``topic``, which replaces it when both are loaded into one table."""
    docs = parse_vote_documents(read_table(spark, data_dir, "vote_documents")).where(F.col("cpf").isNotNull())
    lost = docs.groupBy("cpf").agg(F.max(F.struct("modified_at", "file_name", "position", "sigla")).alias("lost"))
    msgs = read_table(spark, data_dir, "vote_messages").where(F.col("topic") == topic)
    cast = message_votes(msgs, keep=("produced_at",)).where(F.col("cpf").isNotNull())
    kept = cast.groupBy("cpf").agg(F.max(F.struct("offset", "position", "partition", "produced_at", "sigla")).alias("kept"))
    both = lost.join(kept, "cpf").where(F.col("lost.modified_at") > F.col("kept.produced_at"))
    return both.select(
        "cpf", F.col("lost.sigla").alias("lost_sigla"), "lost.file_name", "lost.modified_at",
        F.col("kept.sigla").alias("kept_sigla"), "kept.partition", "kept.offset", "kept.produced_at",
    )


def vote_changes(votes: DataFrame, table: KeyedTable, order: Column) -> DataFrame:
    """The votes that add a voter to the keyed table or alter one, compared with
    the vote just before them or, for a voter's first, with the table as it was
    before it. ``votes`` has partition, offset, position and the voter columns;
    ``order`` is the one it is upserted by. Null equals null."""
    rows = with_previous(votes.select("partition", "offset", "position", *VOTER_COLUMNS), "cpf", ["offset", "partition", "position"], VOTER_VALUES)
    known = table.as_before(votes.groupBy("cpf").agg(F.min(order).alias("limit")))
    known = known.select(F.col("cpf").alias("_cpf"), F.struct(*VOTER_VALUES).alias("_known"))
    compared = rows.join(known, rows["cpf"].eqNullSafe(known["_cpf"]), "left").withColumn("previous", F.coalesce("previous", "_known"))
    same = F.lit(True)
    for c in VOTER_VALUES:
        same &= F.col(c).eqNullSafe(F.col(f"previous.{c}"))
    change = F.when(F.col("previous").isNull(), "insert").when(~same, "update")
    return compared.withColumn("change", change).where("change is not null").select("partition", "offset", "position", "cpf", "change", *VOTER_VALUES)


#: What a message can be, by rising severity.
STATUSES = ["ok", "unknown_party", "bad_type", "malformed", "empty"]


def message_statuses(msgs: DataFrame, parties: DataFrame) -> DataFrame:
    """One of ``STATUSES`` for each distinct message, the worst that applies, and
    its vote count.

    Bodies are parsed and their party codes looked up where they are read (the
    known codes are broadcast after a size check), so only positions and numbers
    are shuffled, to judge each message once."""
    known = bounded_broadcast(
        parties.select(F.col("sigla").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    )
    level = {name: F.lit(i) for i, name in enumerate(STATUSES)}
    parsed = msgs.select(*POSITION, "value", text_records("value", "idade", "sigla").alias("_votes")).select(
        *POSITION,
        F.when(is_blank("value"), level["empty"])
        .when(F.col("_votes").isNull(), level["malformed"])
        .when(~integers_ok("value", "idade"), level["bad_type"])
        .otherwise(level["ok"])
        .alias("_level"),
        F.when(is_blank("value") | F.col("_votes").isNull(), F.lit(0)).otherwise(F.size("_votes")).alias("_n"),
        F.array_distinct(F.transform("_votes", lambda v: F.struct(v["sigla"].alias("sigla")))).alias("_codes"),
    )
    coded = parsed.select(*POSITION, "_level", "_n", F.explode_outer("_codes").alias("_code"))
    checked = coded.join(known, coded["_code"]["sigla"] == known["_known"], "left")
    unknown = F.when(F.col("_code").isNotNull() & F.col("_known").isNull(), level["unknown_party"]).otherwise(level["ok"])
    judged = checked.groupBy(*POSITION).agg(F.max(F.greatest("_level", unknown)).alias("_level"), F.max("_n").alias("votes"))
    return judged.select(*POSITION, F.get(F.array(*map(F.lit, STATUSES)), F.col("_level")).alias("status"), "votes")


def split_messages(msgs: DataFrame, statuses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The messages whose status is 'ok', as they were delivered, and the others,
    once each with status and vote count. ``statuses`` should be stored, as it
    is read more than once. While few are rejected, no body is shuffled."""
    rejected = bounded_broadcast(statuses.where(F.col("status") != "ok"))
    held = deduplicated(msgs.select(*POSITION, "value").join(rejected, POSITION))
    return msgs.join(rejected, POSITION, "left_anti"), held


def vote_message_validation(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Classify every delivered message. Those whose status is not 'ok' are
    written with their body and status to ``quarantine`` (a new folder under
    the checkpoint directory unless given), to be repaired and sent again."""
    target = quarantine or scratch_path(spark, "vote-messages-rejected")
    msgs = read_table(spark, data_dir, "vote_messages")
    statuses = message_statuses(msgs, read_table(spark, data_dir, "parties")).checkpoint()
    _, held = split_messages(msgs, statuses)
    held.write.mode("errorifexists").parquet(target)
    return statuses


# Reference SQL (DuckDB dialect) stating each query's result; the tests
# compare the Spark jobs with it.

PARTY_LOOKUP_SQL = """
SELECT sigla, partido FROM (
  SELECT sigla, partido, row_number() OVER (PARTITION BY sigla ORDER BY updated_at DESC, partido DESC) AS rn
  FROM parties) WHERE rn = 1
"""

DOCUMENT_VOTES_SQL = """
WITH docs AS (
  SELECT file_name, modified_at,
         CASE WHEN json_type(CAST(content AS JSON)) = 'OBJECT' THEN [CAST(content AS JSON)]
              ELSE json_extract(CAST(content AS JSON), '$[*]') END AS es
  FROM vote_documents),
items AS (SELECT file_name, modified_at, unnest(es) AS e, generate_subscripts(es, 1) - 1 AS position FROM docs)
SELECT file_name, modified_at, CAST(position AS INTEGER) AS position, e->>'$.cpf' AS cpf, e->>'$.genero' AS genero,
       CAST(e->>'$.idade' AS INTEGER) AS idade, e->>'$.sigla' AS sigla
FROM items
"""

VOTE_DOCUMENTS_PARSE_SQL = f"SELECT file_name, position, cpf, genero, idade, sigla FROM ({DOCUMENT_VOTES_SQL})"

VOTES_BATCH_SQL = f"""
WITH v AS ({DOCUMENT_VOTES_SQL}),
names AS ({PARTY_LOOKUP_SQL}),
last_vote AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY cpf ORDER BY modified_at DESC, file_name DESC, position DESC) AS rn FROM v)
  WHERE rn = 1)
SELECT l.cpf, l.genero, coalesce(l.idade, 0) AS idade, n.partido
FROM last_vote l JOIN names n ON n.sigla = l.sigla
UNION ALL
SELECT cpf, genero, idade, partido FROM voters o WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.cpf = o.cpf)
"""

PARTY_TALLY_SQL = f"SELECT partido, count(*) AS voters FROM ({VOTES_BATCH_SQL}) GROUP BY partido"

VOTER_CHANGES_SQL = f"""
SELECT a.cpf, CASE WHEN b.cpf IS NULL THEN 'insert' ELSE 'update' END AS change, a.genero, a.idade, a.partido
FROM ({VOTES_BATCH_SQL}) a LEFT JOIN voters b ON a.cpf = b.cpf
WHERE b.cpf IS NULL OR a.genero IS DISTINCT FROM b.genero OR a.idade IS DISTINCT FROM b.idade
   OR a.partido IS DISTINCT FROM b.partido
"""

MESSAGE_VOTES_SQL = r"""
WITH msgs AS (
  SELECT DISTINCT "partition", "offset", value FROM vote_messages
  WHERE topic = 'votos' AND value IS NOT NULL AND regexp_matches(value, '[^ \t\n\v\f\r]')),
docs AS (
  SELECT "partition", "offset",
         CASE WHEN json_type(CAST(value AS JSON)) = 'OBJECT' THEN [CAST(value AS JSON)]
              ELSE json_extract(CAST(value AS JSON), '$[*]') END AS es
  FROM msgs),
items AS (SELECT "partition", "offset", unnest(es) AS e, generate_subscripts(es, 1) - 1 AS position FROM docs)
SELECT "partition", "offset", position, e->>'$.cpf' AS cpf, e->>'$.genero' AS genero,
       CAST(e->>'$.idade' AS INTEGER) AS idade, e->>'$.sigla' AS sigla
FROM items
"""

VOTES_STREAM_SQL = f"""
WITH v AS ({MESSAGE_VOTES_SQL}),
names AS ({PARTY_LOOKUP_SQL}),
last_vote AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY cpf ORDER BY "offset" DESC, position DESC) AS rn FROM v) WHERE rn = 1)
SELECT l.cpf, l.genero, coalesce(l.idade, 0) AS idade, n.partido
FROM last_vote l JOIN names n ON n.sigla = l.sigla
UNION ALL
SELECT cpf, genero, idade, partido FROM voters o WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.cpf = o.cpf)
"""

PARTY_SWITCHES_SQL = f"""
WITH s AS (SELECT cpf, sigla, lag(sigla) OVER (PARTITION BY cpf ORDER BY "offset", position) AS before
           FROM ({MESSAGE_VOTES_SQL}) WHERE cpf IS NOT NULL AND sigla IS NOT NULL)
SELECT before AS from_sigla, sigla AS to_sigla, count(*) AS switches, count(DISTINCT cpf) AS voters
FROM s WHERE before <> sigla GROUP BY 1, 2
"""

#: The changes of a stream that reads the whole topic in its first micro-batch.
VOTER_CHANGES_STREAM_SQL = f"""
WITH v AS ({MESSAGE_VOTES_SQL}),
names AS ({PARTY_LOOKUP_SQL}),
every AS (
  SELECT 1 AS rank, "partition", "offset", position, cpf, genero, coalesce(idade, 0) AS idade, partido FROM v JOIN names USING (sigla)
  UNION ALL SELECT 0, NULL, NULL, NULL, cpf, genero, idade, partido FROM voters),
compared AS (
  SELECT *, row_number() OVER w AS n, lag(genero) OVER w AS g, lag(idade) OVER w AS i, lag(partido) OVER w AS p
  FROM every WINDOW w AS (PARTITION BY cpf ORDER BY rank, "offset", position))
SELECT "partition", "offset", CAST(position AS INTEGER) AS position, cpf, CASE WHEN n = 1 THEN 'insert' ELSE 'update' END AS change,
       genero, idade, partido, CAST(0 AS BIGINT) AS batch_id
FROM compared
WHERE rank = 1 AND (n = 1 OR genero IS DISTINCT FROM g OR idade IS DISTINCT FROM i OR partido IS DISTINCT FROM p)
"""

HOT_VOTERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY votes DESC, cpf) AS INTEGER) AS rank, cpf, votes FROM (
  SELECT cpf, count(*) AS votes FROM ({MESSAGE_VOTES_SQL}) WHERE cpf IS NOT NULL GROUP BY cpf)
ORDER BY votes DESC, cpf LIMIT 10
"""

VOTES_PER_HOUR_SQL = r"""
WITH msgs AS (SELECT DISTINCT "partition", "offset", value, produced_at FROM vote_messages WHERE topic = 'votos')
SELECT to_timestamp(floor(epoch(produced_at) / 3600) * 3600) AS window_start, count(*) AS messages,
       CAST(sum(CASE WHEN value IS NULL OR NOT regexp_matches(value, '[^ \t\n\v\f\r]') THEN 0
                     WHEN json_type(CAST(value AS JSON)) = 'ARRAY' THEN json_array_length(CAST(value AS JSON))
                     ELSE 1 END) AS BIGINT) AS votes
FROM msgs GROUP BY 1
"""

VOTE_MESSAGE_VALIDATION_SQL = r"""
WITH msgs AS (SELECT DISTINCT topic, "partition", "offset", value FROM vote_messages),
docs AS (
  SELECT topic, "partition", "offset", value,
         CASE WHEN value IS NULL OR NOT regexp_matches(value, '[^ \t\n\v\f\r]') THEN 'empty' END AS empty_status,
         CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
  FROM msgs),
shaped AS (
  SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN [j]
                 WHEN json_type(j) = 'ARRAY'
                      AND coalesce(list_bool_and(list_transform(json_extract(j, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
                 THEN json_extract(j, '$[*]') END AS es
  FROM docs),
known AS (SELECT list(DISTINCT sigla) AS siglas FROM parties)
SELECT topic, "partition", "offset",
  CASE WHEN empty_status IS NOT NULL THEN 'empty'
       WHEN es IS NULL THEN 'malformed'
       WHEN NOT coalesce(list_bool_and(list_transform(es, lambda x:
              json_type(x, '$.idade') IS NULL OR json_type(x, '$.idade') = 'NULL'
              OR (json_type(x, '$.idade') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(x->>'$.idade' AS INTEGER) IS NOT NULL))), true)
         THEN 'bad_type'
       WHEN NOT coalesce(list_bool_and(list_transform(es, lambda x:
              json_type(x, '$.sigla') = 'VARCHAR' AND list_contains(siglas, x->>'$.sigla'))), true)
         THEN 'unknown_party'
       ELSE 'ok' END AS status,
  CAST(CASE WHEN empty_status IS NOT NULL OR es IS NULL THEN 0 ELSE len(es) END AS INTEGER) AS votes
FROM shaped, known
"""

VOTES_STREAM_QUARANTINED_SQL = f"""
WITH checked AS ({VOTE_MESSAGE_VALIDATION_SQL}),
ok AS (SELECT DISTINCT m."partition", m."offset", m.value FROM vote_messages m
       JOIN checked c ON c.topic = m.topic AND c."partition" = m."partition" AND c."offset" = m."offset"
       WHERE m.topic = 'votos-legado' AND c.status = 'ok'),
docs AS (
  SELECT "partition", "offset",
         CASE WHEN json_type(CAST(value AS JSON)) = 'OBJECT' THEN [CAST(value AS JSON)]
              ELSE json_extract(CAST(value AS JSON), '$[*]') END AS es
  FROM ok),
items AS (SELECT "partition", "offset", unnest(es) AS e, generate_subscripts(es, 1) - 1 AS position FROM docs),
v AS (SELECT "offset", position, e->>'$.cpf' AS cpf, e->>'$.genero' AS genero,
             CAST(e->>'$.idade' AS INTEGER) AS idade, e->>'$.sigla' AS sigla FROM items),
names AS ({PARTY_LOOKUP_SQL}),
last_vote AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY cpf ORDER BY "offset" DESC, position DESC) AS rn FROM v) WHERE rn = 1)
SELECT l.cpf, l.genero, coalesce(l.idade, 0) AS idade, n.partido
FROM last_vote l JOIN names n ON n.sigla = l.sigla
UNION ALL
SELECT cpf, genero, idade, partido FROM voters o WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.cpf = o.cpf)
"""

VOTES_BY_PARTY_AND_HOUR_SQL = f"""
WITH v AS ({MESSAGE_VOTES_SQL}),
t AS (SELECT DISTINCT "partition", "offset", produced_at FROM vote_messages WHERE topic = 'votos'),
names AS ({PARTY_LOOKUP_SQL})
SELECT to_timestamp(floor(epoch(t.produced_at) / 3600) * 3600) AS window_start, n.partido, count(*) AS votes
FROM v JOIN t ON t."partition" = v."partition" AND t."offset" = v."offset"
JOIN names n ON n.sigla = v.sigla
GROUP BY 1, 2
"""

STREAM_VOTER_CHANGES_SQL = f"""
SELECT a.cpf, CASE WHEN b.cpf IS NULL THEN 'insert' ELSE 'update' END AS change, a.genero, a.idade, a.partido
FROM ({VOTES_STREAM_SQL}) a LEFT JOIN voters b ON a.cpf = b.cpf
WHERE b.cpf IS NULL OR a.genero IS DISTINCT FROM b.genero OR a.idade IS DISTINCT FROM b.idade
   OR a.partido IS DISTINCT FROM b.partido
"""

#: The voters table after the vote files and then the stream.
VOTES_BATCH_THEN_STREAM_SQL = VOTES_STREAM_SQL.replace("FROM voters o", f"FROM ({VOTES_BATCH_SQL}) o")

#: The stream from the stored offsets of a group on.
VOTES_STREAM_RESTART_SQL = VOTES_STREAM_SQL.replace(
    f"WITH v AS ({MESSAGE_VOTES_SQL})",
    f"""WITH saves AS (
  SELECT unnest(ranges) AS r FROM offset_log WHERE group_name = 'carga-votos' AND topic_name = 'votos'
    AND saved_at = (SELECT max(saved_at) FROM offset_log WHERE group_name = 'carga-votos' AND topic_name = 'votos')),
starts AS (SELECT r.partition AS p, min(r.from_offset) AS first FROM saves GROUP BY 1),
v AS (SELECT m.* FROM ({MESSAGE_VOTES_SQL}) m LEFT JOIN starts ON m."partition" = p WHERE first IS NULL OR "offset" >= first)""",
)

MESSAGE_TIMES_SQL = """SELECT DISTINCT "partition", "offset", produced_at FROM vote_messages WHERE topic = 'votos'"""

VOTES_PARTY_AS_OF_SQL = f"""
SELECT v."partition", v."offset", CAST(position AS INTEGER) AS position, cpf, v.sigla, produced_at,
  (SELECT arg_max(n.partido, n.valid_from) FROM party_names n WHERE n.sigla = v.sigla AND n.valid_from <= produced_at) AS partido
FROM ({MESSAGE_VOTES_SQL}) v JOIN ({MESSAGE_TIMES_SQL}) USING ("partition", "offset")
"""

#: For every hour, the last of all votes that each voter had cast by its end.
PARTY_STANDINGS_SQL = f"""
WITH c AS (SELECT to_timestamp(floor(epoch(produced_at) / 3600) * 3600) AS hour, v.*
           FROM ({MESSAGE_VOTES_SQL}) v JOIN ({MESSAGE_TIMES_SQL}) USING ("partition", "offset") WHERE cpf IS NOT NULL AND sigla IS NOT NULL),
s AS (SELECT h.hour, cpf, sigla FROM (SELECT DISTINCT hour FROM c) h JOIN c ON c.hour <= h.hour
      QUALIFY row_number() OVER (PARTITION BY h.hour, cpf ORDER BY "offset" DESC, position DESC) = 1)
SELECT hour, sigla, count(*) AS voters FROM s GROUP BY 1, 2
"""

OVERWRITTEN_VOTES_SQL = f"""
WITH lost AS (SELECT * FROM ({DOCUMENT_VOTES_SQL}) WHERE cpf IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY cpf ORDER BY modified_at DESC, file_name DESC, position DESC) = 1),
kept AS (SELECT v.*, produced_at FROM ({MESSAGE_VOTES_SQL}) v JOIN ({MESSAGE_TIMES_SQL}) USING ("partition", "offset") WHERE cpf IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY cpf ORDER BY "offset" DESC, position DESC) = 1)
SELECT cpf, l.sigla AS lost_sigla, file_name, modified_at, k.sigla AS kept_sigla, "partition", "offset", produced_at
FROM lost l JOIN kept k USING (cpf) WHERE modified_at > produced_at
"""
