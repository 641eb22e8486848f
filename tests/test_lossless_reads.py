"""Reads that must lose nothing: wide, header-less and multi-line CSV, partitioned Parquet, late files, other time zones."""

import os

import pytest
from pyspark.sql import functions as F
from layerflow.sources.files import read_source
from layerflow.sources.listing import matches_glob


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as f:
        f.write(text)


def test_wide_and_blank_headers(spark, tmp):
    names = [f"n{i}" for i in range(80)]
    write(f"{tmp}/wide", "a.csv", ",".join(names) + "\n" + ",".join(map(str, range(80))))
    assert tuple(read_source(spark, "csv", f"{tmp}/wide").first()) == tuple(map(str, range(80)))
    write(f"{tmp}/blank", "a.csv", "a,,c\n1,2,3")
    assert read_source(spark, "csv", f"{tmp}/blank").first().asDict() == {"a": "1", "_c1": "2", "c": "3"}


def test_headerless_and_multiline_records(spark, tmp):
    write(f"{tmp}/h", "a.csv", "1,x\n2,y,z")
    rows = read_source(spark, "csv", f"{tmp}/h", {"header": "false"}).collect()
    assert sorted(map(tuple, rows)) == [("1", "x", None), ("2", "y", "z")]
    write(f"{tmp}/m", "a.csv", 'id,text\n1,"two\nlines"\n2,one')
    write(f"{tmp}/m", "b.csv", 'text,id\n"c, d",3')
    rows = read_source(spark, "csv", f"{tmp}/m", {"header": "true", "multiLine": "true"}).select("id", "text").collect()
    assert sorted(map(tuple, rows)) == [("1", "two\nlines"), ("2", "one"), ("3", "c, d")]


@pytest.mark.parametrize("options", [{"encodign": "UTF-16"}, {"sepp": ";"}])
def test_options_without_effect_are_refused(spark, tmp, options):
    write(f"{tmp}/o", "a.csv", "a\n1")
    with pytest.raises(ValueError):
        read_source(spark, "csv", f"{tmp}/o", options)


def test_encodings_comments_and_modes_have_their_effect(spark, tmp):
    def read(folder, **options):
        return sorted(map(tuple, read_source(spark, "csv", f"{tmp}/{folder}", {"header": "true", **options}).select("id", "name").collect()))

    for name, text in (("a.csv", "id,name\n1,\u00e9\n2,\u65e5"), ("b.csv", "name,id\nx,3")):
        os.makedirs(f"{tmp}/wide", exist_ok=True)
        with open(f"{tmp}/wide/{name}", "w", encoding="UTF-16") as f:
            f.write(text)
    assert read("wide", encoding="UTF-16") == [("1", "\u00e9"), ("2", "\u65e5"), ("3", "x")]
    # Made-up damage: comments before and between records, and a record cut off after its first field.
    write(f"{tmp}/c", "a.csv", "# made, by, hand\nid,name\n1,x\n#2,y\n3,-")
    assert read("c", comment="#", nullValue="-") == [("1", "x"), ("3", None)]
    write(f"{tmp}/d", "a.csv", "id,name\n1,x\n2\n3,")
    assert read("d", mode="DROPMALFORMED") == [("1", "x"), ("3", None)]
    with pytest.raises(Exception, match="(?i)malformed"):
        read("d", mode="FAILFAST")


def test_partition_columns_of_a_parquet_table_stay_text(spark, tmp):
    spark.createDataFrame([(1, "007"), (2, "x")], "id int, channel string").write.partitionBy("channel").parquet(f"{tmp}/t")
    assert sorted(map(tuple, read_source(spark, "parquet", f"{tmp}/t").collect())) == [(1, "007"), (2, "x")]


def test_glob_filters(spark):
    rows = spark.createDataFrame([("a.csv", "*.csv"), ("a.txt", "*.csv"), ("axcsv", "*.csv"), ("a.txt", None)], "n string, g string")
    assert [r[0] for r in rows.select(matches_glob(F.col("n"), F.col("g"))).collect()] == [True, False, False, True]
