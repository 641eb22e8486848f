"""Overwrite writes and catalog publication."""

import os

from layerflow.sinks.tables import publish, read_table, schema_ddl_of, write_dataset


def test_overwrite_replaces_the_directory(spark, tmp):
    target = f"{tmp}/t"
    assert write_dataset(spark.range(100), target) == 100
    assert write_dataset(spark.range(3).where("id > 5"), target) == 0
    assert spark.read.parquet(target).count() == 0


def test_publish_twice_and_republish_new_schema(spark, tmp):
    target = f"{tmp}/o'brien files/t"
    write_dataset(spark.range(10), target)
    publish(spark, "db_q", "tbl", target)
    publish(spark, "db_q", "tbl", target)
    assert read_table(spark, "db_q", "tbl").count() == 10
    write_dataset(spark.range(4).selectExpr("id", "'x' AS extra"), target)
    publish(spark, "db_q", "tbl", target)
    t = read_table(spark, "db_q", "tbl")
    assert t.columns == ["id", "extra"] and t.count() == 4
    assert os.path.exists(target)


def test_partitioned_publish_keeps_text_values(spark, tmp):
    df = spark.createDataFrame([(1, "WEB "), (2, "web"), (3, None), (4, "007")], "id int, channel string")
    target = f"{tmp}/p"
    write_dataset(df, target, partition_by=["channel"])
    publish(spark, "pdb", "p", target, ["channel"], schema_ddl_of(df, ["channel"]))
    got = sorted((r["id"], r["channel"]) for r in read_table(spark, "pdb", "p").collect())
    assert got == [(1, "WEB "), (2, "web"), (3, None), (4, "007")]


def test_writer_options_cap_rows_per_file(spark, tmp):
    target = f"{tmp}/w"
    write_dataset(spark.range(2500).coalesce(1), target, options={"maxRecordsPerFile": "1000"})
    files = [f for f in os.listdir(target) if f.endswith(".parquet")]
    assert len(files) == 3
