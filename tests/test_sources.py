"""File sources read back what a test writes."""

import json
import os

import pytest
from pyspark.sql import types as T

from tessera.functions.json import PERSON_SCHEMA, PERSON_WITH_ADDRESS_SCHEMA
from tessera.sources import files


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_text_lines_single_file_and_glob(spark, scratch):
    write(f"{scratch}/a.data", "one diamond\ntwo\n")
    write(f"{scratch}/b.data", "three diamonds\n")
    write(f"{scratch}/c.txt", "four diamond\n")
    assert files.text_lines(spark, f"{scratch}/a.data").count() == 2
    glob = files.text_lines(spark, f"{scratch}/*.data")
    assert glob.count() == 3
    assert glob.where(glob.value.contains("diamond")).count() == 2


def test_whole_text_files_one_row_per_file(spark, scratch):
    write(f"{scratch}/x/1.json", '[{"cpf": "1"},\n {"cpf": "2"}]')
    write(f"{scratch}/x/2.json", '{"cpf": "3"}')
    rows = files.whole_text_files(spark, f"{scratch}/x").collect()
    assert len(rows) == 2
    assert any("\n" in r.content for r in rows)


def test_json_inferred_sorts_fields_and_uses_long(spark, scratch):
    write(f"{scratch}/p.json", '{"name": "Ivo", "age": 35, "gender": "M"}\n')
    df = files.json_inferred(spark, f"{scratch}/p.json")
    assert df.columns == ["age", "gender", "name"]
    assert isinstance(df.schema["age"].dataType, T.LongType)


def test_json_declared_keeps_order_and_nests_address(spark, scratch):
    # Made-up people records.
    write(
        f"{scratch}/p.json",
        "\n".join(
            [
                json.dumps({"age": 35, "name": "Ivo", "gender": "M", "address": {"zip": "01234", "city": "X"}}),
                '{"name": "Tilda", "age": "52"}',
            ]
        ),
    )
    flat = files.json_declared(spark, f"{scratch}/p.json", PERSON_SCHEMA)
    assert flat.columns == ["name", "gender", "age"]
    nested = files.json_declared(spark, f"{scratch}/p.json", PERSON_WITH_ADDRESS_SCHEMA).collect()
    assert nested[0].address.zip == "01234"
    assert nested[1].age is None and nested[1].name == "Tilda"


def test_json_strict_documents_positions_and_failure(spark, scratch):
    # Made-up vote files, the last two broken on purpose.
    write(f"{scratch}/ok/a.json", '[\r\n {"cpf": "1", "idade": 30, "sigla": "P1"},\r\n {"cpf": "2", "idade": null}\r\n]')
    write(f"{scratch}/ok/b.json", '{"cpf": "3", "genero": "F", "extra": {"x": 1}}')
    write(f"{scratch}/ok/c.json", "[]")
    rows = sorted((r.cpf, r.position, r.idade) for r in files.json_strict_documents(spark, f"{scratch}/ok").collect())
    assert rows == [("1", 0, 30), ("2", 1, None), ("3", 0, None)]
    write(f"{scratch}/bad/a.json", '[{"cpf": "1", "idade": "30"}]')
    with pytest.raises(Exception):
        files.json_strict_documents(spark, f"{scratch}/bad").collect()
    write(f"{scratch}/bad2/a.json", '[{"cpf": "1"')
    with pytest.raises(Exception):
        files.json_strict_documents(spark, f"{scratch}/bad2").collect()


def test_table_scan_and_key_scan(spark, scratch):
    df = spark.createDataFrame([("g1", "t", 1), ("g2", "t", 2)], "nom_grpo string, nom_tpic string, n int")
    df.write.parquet(f"{scratch}/t")
    assert files.table_scan(spark, "parquet", ["nom_grpo"], path=f"{scratch}/t").columns == ["nom_grpo"]
    rows = files.table_key_scan(spark, "parquet", ["n"], "nom_grpo", "g2", path=f"{scratch}/t").collect()
    assert [r.n for r in rows] == [2]


def test_line_counts_for_files_keeps_every_argument(spark, scratch):
    write(f"{scratch}/a.txt", "1\n2\n3\n")
    write(f"{scratch}/empty.txt", "")
    rows = files.line_counts_for_files(spark, [f"{scratch}/a.txt", f"{scratch}/empty.txt", f"{scratch}/a.txt"])
    assert [r.lines for r in rows.orderBy("argument").collect()] == [3, 0, 3]
    with pytest.raises(ValueError):
        files.line_counts_for_files(spark, [])


def test_json_strict_documents_reject_text_after_the_value(spark, scratch):
    # A made-up vote file with junk after the document.
    write(f"{scratch}/t/a.json", '[{"cpf": "1"}]\n  trailing')
    with pytest.raises(Exception, match="malformed JSON"):
        files.json_strict_documents(spark, f"{scratch}/t").collect()


def test_table_scan_works_for_other_formats(spark, scratch):
    df = spark.createDataFrame([("g1", 1), ("g2", 2)], "nom_grpo string, n long")
    df.write.json(f"{scratch}/j")
    df.write.orc(f"{scratch}/o")
    for fmt, path in (("json", f"{scratch}/j"), ("orc", f"{scratch}/o")):
        rows = files.table_key_scan(spark, fmt, ["n"], "nom_grpo", "g1", path=path).collect()
        assert [r.n for r in rows] == [1]


def test_an_unreadable_offset_store_is_an_error(spark, scratch):
    from tessera.sources.offsets import OffsetStore

    store = OffsetStore(spark, f"{scratch}/offsets")
    assert store.current("g", "t") is None
    os.makedirs(f"{scratch}/offsets/saves")
    with open(f"{scratch}/offsets/saves/part-0.parquet", "w") as file:
        file.write("not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet|footer|read"):
        store.current("g", "t")
