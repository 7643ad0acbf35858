"""Command line entry points.

    python -m tessera.cli line-counts PATH [PATH ...]
    python -m tessera.cli votes-batch --documents DIR --parties TABLE --voters-table DIR [--seed-voters TABLE]
    python -m tessera.cli votes-stream --parties TABLE --state DIR (--kafka SERVERS | --files DIR)
                                       [--topic votos] [--group carga-votos] [--seed-voters TABLE]
                                       [--trigger-seconds 5] [--max-per-trigger N] [--quarantine]
                                       [--resume-from-store --partitions N] [--voters-table DIR]

Both vote loads may name the same voters table, where votes of the stream replace
those of files. With ``--append-format`` and ``--append-option NAME=VALUE`` they
also append the voters to a store that Spark writes to. Tables are Parquet paths. The session comes from ``spark-submit`` or the
environment; stateful commands need ``spark.checkpoint.dir`` on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tessera.plans import votes
from tessera.sources.files import line_counts_for_files, whole_text_files
from tessera.sources.offsets import OffsetStore
from tessera.streaming.jobs import run_votes_stream
from tessera.streaming.sources import message_stream

MESSAGE_FILE_SCHEMA = "topic string, partition int, offset long, msg_key string, value string, produced_at timestamp"


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tessera")
    sub = parser.add_subparsers(dest="command", required=True)
    counts = sub.add_parser("line-counts", help="count the lines of each path")
    counts.add_argument("paths", nargs="+")

    batch = sub.add_parser("votes-batch", help="load vote files into the voters table")
    batch.add_argument("--documents", required=True, help="folder or glob of JSON vote files")
    batch.add_argument("--parties", required=True)
    batch.add_argument("--voters-table", required=True, help="keyed voters table folder")
    batch.add_argument("--seed-voters", help="existing voters to start the table from")

    stream = sub.add_parser("votes-stream", help="consume a vote topic into the voters table")
    stream.add_argument("--parties", required=True)
    stream.add_argument("--state", required=True, help="folder for the table, offsets and checkpoint")
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="bootstrap servers")
    source.add_argument("--files", help="folder of Parquet message files")
    stream.add_argument("--topic", default="votos")
    stream.add_argument("--group", default="carga-votos")
    stream.add_argument("--seed-voters")
    stream.add_argument("--trigger-seconds", type=float)
    stream.add_argument("--max-per-trigger", type=int)
    stream.add_argument("--quarantine", action="store_true", help="hold invalid messages instead of stopping")
    stream.add_argument(
        "--resume-from-store",
        action="store_true",
        help="with --kafka and no checkpoint yet, start from the offsets saved for the group",
    )
    stream.add_argument("--partitions", type=int, help="number of partitions of the topic, all of which a restart must list")
    stream.add_argument("--voters-table", help="keyed voters table folder; in the state folder unless given")
    for load in (batch, stream):
        load.add_argument("--append-format", help="data source format of a store to append the voters to as well")
        load.add_argument("--append-option", action="append", default=[], metavar="NAME=VALUE")
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run one command; returns the process exit code."""
    parser = _parser()
    args = parser.parse_args(argv)
    if getattr(args, "resume_from_store", False) and not args.partitions:
        parser.error("--resume-from-store needs --partitions, the number of partitions of the topic")
    spark = SparkSession.builder.appName(f"tessera-{args.command}").getOrCreate()
    if args.command == "line-counts":
        for r in line_counts_for_files(spark, args.paths).orderBy("argument").collect():
            print(f"{r['path']}\t{r['lines']}")
        return 0
    parties = spark.read.parquet(args.parties)
    seed = spark.read.parquet(args.seed_voters) if args.seed_voters else None
    store = (args.append_format, dict(o.split("=", 1) for o in args.append_option)) if args.append_format else None
    if args.command == "votes-batch":
        table = votes.voters_table(spark, args.voters_table)
        if seed is not None and not table.exists():
            votes.seed_voters(table, seed, votes.VOTE_ORDER)
        votes.load_vote_documents(table, whole_text_files(spark, args.documents), parties)
        if store:
            votes.append_voters(whole_text_files(spark, args.documents), parties, *store)
        return 0
    if args.kafka:
        starting = None
        if args.resume_from_store:
            starting = OffsetStore(spark, f"{args.state}/offsets").starting_offsets(args.group, args.topic, args.partitions)
        msgs = message_stream(
            spark, args.topic, args.kafka, max_per_trigger=args.max_per_trigger, starting_offsets=starting or "earliest"
        )
    else:
        msgs = message_stream(
            spark, args.topic, args.files, format="parquet", schema=MESSAGE_FILE_SCHEMA, max_per_trigger=args.max_per_trigger
        )
    table = votes.voters_table(spark, args.voters_table or f"{args.state}/voters")
    if seed is not None and not table.exists():
        votes.seed_voters(table, seed, votes.VOTE_ORDER)
    job = run_votes_stream(
        spark,
        msgs,
        parties,
        None,
        args.state,
        group=args.group,
        topic=args.topic,
        trigger_seconds=args.trigger_seconds,
        quarantine=args.quarantine,
        table_path=table.path,
        also_append=store,
    )
    if job.query is not None and args.trigger_seconds is not None:
        job.query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
