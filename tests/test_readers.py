"""File readers: CSV matched by header, JSON lines, listing and line numbers."""

import datetime
import os

from pyspark.sql import types as T

from layerflow.sources import files as FS


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_columns_follow_each_files_header(spark, tmp):
    write(f"{tmp}/in/2026/01/a.csv", 'id,first,last\n1,ann,"lee, jr"\n\n2,bo,"x""y"')
    write(f"{tmp}/in/2026/02/b.csv", "last,first,id,zip\nkim,cy,3,007,surplus\nlo,di")
    write(f"{tmp}/in/2026/02/_SUCCESS", "")
    write(f"{tmp}/in/2026/03/c.csv", "id,first,last")
    df = FS.read_csv_files(spark, f"{tmp}/in", {"header": "true"})
    assert df.columns == ["id", "first", "last", "zip"]
    rows = {tuple(r) for r in df.collect()}
    assert rows == {
        ("1", "ann", "lee, jr", None),
        ("2", "bo", 'x"y', None),
        ("3", "cy", "kim", "007"),
        (None, "di", "lo", None),
    }


def test_csv_separator_is_per_flow(spark, tmp):
    write(f"{tmp}/semi/a.csv", "id;name\n1;a,b")
    assert FS.read_csv_files(spark, f"{tmp}/semi", {"sep": ";"}).collect()[0]["name"] == "a,b"


def test_glob_filter_skips_other_files(spark, tmp):
    write(f"{tmp}/g/a.csv", "id\n1")
    write(f"{tmp}/g/b.txt", "id\n2")
    assert FS.read_csv_files(spark, f"{tmp}/g", {"pathGlobFilter": "*.csv"}).count() == 1
    assert FS.list_data_files(spark, f"{tmp}/g").count() == 2
    assert FS.list_data_files(spark, f"{tmp}/missing").count() == 0


def test_json_lines_keep_broken_lines(spark, tmp):
    write(f"{tmp}/j/a.json", '{"id": "a", "n": 1}\n\n{"id": 7}\n{"id": "tr')
    df = FS.read_json_files(spark, f"{tmp}/j")
    rows = sorted(((r["id"], r["_corrupt_record"]) for r in df.collect()), key=str)
    assert rows == sorted([("a", None), ("7", None), (None, '{"id": "tr')], key=str)


def test_line_numbers_are_exact(spark, tmp):
    write(f"{tmp}/n/a.txt", "a\n\nc\nd")
    write(f"{tmp}/n/b.txt", "x")
    df = FS.number_lines(FS.read_lines(spark, f"{tmp}/n"))
    got = sorted((os.path.basename(r["file_path"]), r["line_no"], r["line"]) for r in df.collect())
    assert got == [("a.txt", 1, "a"), ("a.txt", 2, ""), ("a.txt", 3, "c"), ("a.txt", 4, "d"), ("b.txt", 1, "x")]


def test_type_inference_rules(spark):
    df = spark.createDataFrame([("007", "1", "1.5", "x", None), ("12", "99999999999", "2", "1", None)],
                               "a string, b string, c string, d string, e string")
    got = {r["column_name"]: r["data_type"] for r in FS.infer_text_types(df, df.columns).collect()}
    assert got == {"a": "int", "b": "bigint", "c": "double", "d": "string", "e": "string"}


def test_declared_schema_types_csv_and_parquet(spark, tmp):
    schema = T.StructType().add("id", "long").add("name", "string").add("at", "timestamp_ntz")
    for name, text in (("plain", "1|a|2026-01-02T03:04:05\nx||\n"), ("titled", "name|other|id\na|?|1\n|?|x\n")):
        os.makedirs(f"{tmp}/{name}")
        with open(f"{tmp}/{name}/part.csv", "w") as f:
            f.write(text)
    at = datetime.datetime(2026, 1, 2, 3, 4, 5)
    plain = FS.read_source(spark, "csv", f"{tmp}/plain", {"header": "false", "sep": "|"}, schema.json())
    assert plain.schema == schema and [tuple(r) for r in plain.collect()] == [(1, "a", at), (None, None, None)]
    titled = FS.read_source(spark, "csv", f"{tmp}/titled", {"header": "true", "sep": "|"}, schema.json())
    assert titled.schema == schema and [tuple(r)[::2] for r in titled.collect()] == [(1, None), (None, None)]
    spark.range(1).selectExpr("'x' AS name", "id", "1 AS extra").write.parquet(f"{tmp}/pq")
    table = FS.read_source(spark, "parquet", f"{tmp}/pq", {}, schema.json())
    assert table.schema == schema and [tuple(r) for r in table.collect()] == [(0, "x", None)]
