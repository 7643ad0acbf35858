"""The command line runs the line counter and both vote loads on files."""

import os

import pytest

from tessera import cli
from tessera.plans import votes


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_line_counts_command(spark, scratch, capsys):
    write(f"{scratch}/a.txt", "x\ny\n")
    write(f"{scratch}/b.txt", "")
    assert cli.main(["line-counts", f"{scratch}/a.txt", f"{scratch}/b.txt"]) == 0
    out = capsys.readouterr().out.strip().splitlines()
    assert [line.split("\t")[1] for line in out] == ["2", "0"]


def test_vote_commands(spark, scratch):
    spark.createDataFrame([("P1", "One", 1)], "sigla string, partido string, updated_at int").write.parquet(f"{scratch}/parties")
    spark.createDataFrame([("00000000009", "M", 3, "One")], "cpf string, genero string, idade int, partido string").write.parquet(
        f"{scratch}/voters"
    )
    # Made-up vote files.
    write(f"{scratch}/docs/a.json", '[{"cpf": "00000000001", "genero": "F", "idade": 30, "sigla": "P1"}]')
    write(f"{scratch}/docs/b.json", '{"cpf": "00000000002", "sigla": "P1"}')
    args = ["votes-batch", "--documents", f"{scratch}/docs", "--parties", f"{scratch}/parties"]
    args += ["--voters-table", f"{scratch}/table", "--seed-voters", f"{scratch}/voters"]
    assert cli.main(args) == 0
    rows = sorted(tuple(r) for r in votes.voters_table(spark, f"{scratch}/table").read().collect())
    assert rows == [("00000000001", "F", 30, "One"), ("00000000002", None, 0, "One"), ("00000000009", "M", 3, "One")]

    msgs = [("votos", 0, 1, None, '{"cpf": "00000000003", "sigla": "P1"}', None)]
    spark.createDataFrame(msgs, cli.MESSAGE_FILE_SCHEMA).write.parquet(f"{scratch}/msgs/1")
    args = ["votes-stream", "--parties", f"{scratch}/parties", "--state", f"{scratch}/state", "--files", f"{scratch}/msgs/*"]
    assert cli.main(args) == 0
    rows = sorted(tuple(r) for r in votes.voters_table(spark, f"{scratch}/state/voters").read().collect())
    assert rows == [("00000000003", None, 0, "One")]

    # A made-up bad message is held back with --quarantine.
    bad = [("votos", 0, 2, None, '{"cpf": "00000000004", "sigla": "XYZ"}', None)]
    spark.createDataFrame(bad, cli.MESSAGE_FILE_SCHEMA).write.parquet(f"{scratch}/msgs2/1")
    args = ["votes-stream", "--parties", f"{scratch}/parties", "--state", f"{scratch}/state2", "--files", f"{scratch}/msgs2/*"]
    assert cli.main(args + ["--quarantine"]) == 0
    assert [r.status for r in spark.read.parquet(f"{scratch}/state2/quarantine").collect()] == ["unknown_party"]


def test_both_vote_loads_share_a_table_and_a_store(spark, scratch):
    # Made-up votes: the stream's vote of 1 replaces that of the file.
    spark.createDataFrame([("P1", "One", 1), ("P2", "Two", 1)], "sigla string, partido string, updated_at int").write.parquet(f"{scratch}/parties")
    write(f"{scratch}/docs/a.json", '[{"cpf": "1", "idade": 30, "sigla": "P1"}, {"cpf": "2", "sigla": "P1"}]')
    spark.createDataFrame([("votos", 0, 1, None, '{"cpf": "1", "sigla": "P2"}', None)], cli.MESSAGE_FILE_SCHEMA).write.parquet(f"{scratch}/msgs/1")
    shared = ["--parties", f"{scratch}/parties", "--voters-table", f"{scratch}/table", "--append-format", "json", "--append-option", f"path={scratch}/store"]
    stream = ["votes-stream", "--state", f"{scratch}/state", "--files", f"{scratch}/msgs/*", *shared]
    assert cli.main(["votes-batch", "--documents", f"{scratch}/docs", *shared]) == cli.main(stream) == 0
    rows = sorted(tuple(r) for r in votes.voters_table(spark, f"{scratch}/table").read().collect())
    assert rows == [("1", None, 0, "Two"), ("2", None, 0, "One")]
    assert sorted((r.cpf, r.partido) for r in spark.read.json(f"{scratch}/store").collect()) == [("1", "One"), ("1", "Two"), ("2", "One")]


def test_a_restart_from_stored_offsets_needs_the_partition_count(scratch):
    args = ["votes-stream", "--parties", "p", "--state", scratch, "--kafka", "host:1", "--resume-from-store"]
    with pytest.raises(SystemExit):
        cli.main(args)
