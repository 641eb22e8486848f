"""Sinks: full-refresh writes and catalog publication of layer tables.

A layer table is a Parquet directory plus an external catalog entry. Writes
replace the whole directory; publication (re)creates the catalog entry over
it, so a changed schema or location takes effect. Dropping an external table
never removes its files.

A new version of a directory is written to a spare one beside it, and the two
change places once it is whole. A job that stops at any point leaves the old or
the new version; ``settle`` ends a change of places that was cut short.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from layerflow.sources.files import read_text, write_text

SUPPORTED_TARGETS = ("parquet",)


def quote_ident(name: str) -> str:
    """Quote one identifier part for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def table_ident(database: str, table: str) -> str:
    return f"{quote_ident(database)}.{quote_ident(table)}"


def quote_string(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def write_dataset(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
    mode: str = "overwrite",
    table_schema: str | None = None,
) -> int:
    """Write ``df`` to ``path``, replacing the directory, and return the rows written.

    The row count is observed during the write itself (``DataFrame.observe``),
    so no second scan is needed. With ``partition_by`` the data is first
    rebalanced on those columns (a hint that adaptive execution turns into
    evenly sized output files), then written one folder per value.
    ``table_schema``, the columns for CREATE TABLE, is kept with the data, so
    that ``recover_table`` can register the table.
    """
    if fmt.lower() not in SUPPORTED_TARGETS:
        raise ValueError(f"unsupported target format {fmt!r}; targets are Parquet")
    obs = Observation()
    source = df.hint("rebalance", *partition_by) if partition_by else df
    observed = source.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode).format(fmt.lower())
    if options:
        writer = writer.options(**dict(options))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    spark = df.sparkSession
    if mode == "overwrite":
        settle(spark, path)
        writer.save(spare_of(path))
        if table_schema:
            described = json.dumps({"schema": table_schema, "partition_by": list(partition_by)})
            write_text(spark, f"{spare_of(path)}/{DESCRIPTION}", described)
        change_places(spark, path)
    else:
        writer.save(path)
    try:
        return int(obs.get.get("rows", 0))
    except Exception:
        # Adaptive execution may replace an empty input by an empty relation,
        # dropping the metrics node; the written files then hold no rows or are
        # counted from their footers.
        return spark.read.format(fmt.lower()).load(path).count()


#: In a table's folder: the schema and partitions to register it with, for a recovery.
DESCRIPTION = "_table.json"


def spare_of(path: str) -> str:
    """The folder beside ``path`` that its next version is written to; readers of the parent folder pass over it."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/_{name}.spare"


def _paths(spark: SparkSession, path: str):
    """The file system and the places of the current, the next and the previous version."""
    new = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    spare = spare_of(path)
    target = new(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target, new(spare), new(spare[: -len("spare")] + "last")


def rename(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"could not rename {source} to {target}")


def change_places(spark: SparkSession, path: str) -> None:
    """Put the version that was written to the spare folder in place, and empty the previous one."""
    fs, target, spare, last = _paths(spark, path)
    if fs.exists(target):
        rename(fs, target, last)
    rename(fs, spare, target)
    spark.catalog.refreshByPath(path)
    settle(spark, path)


def settle(spark: SparkSession, path: str) -> None:
    """End a change of places that stopped part way; leave nothing of a version that is not in place.

    A previous version that stands aside tells that the next one is whole.
    """
    fs, target, spare, last = _paths(spark, path)
    if fs.exists(last):
        if not fs.exists(target):
            rename(fs, spare, target)
            spark.catalog.refreshByPath(path)
        rename(fs, last, spare)
    if fs.exists(spare) and fs.getContentSummary(spare).getLength():
        # An overwriting write without rows, as every removal of data here.
        spark.createDataFrame([], "value string").write.mode("overwrite").text(spare_of(path))


def recover_table(spark: SparkSession, database: str, table: str, path: str) -> bool:
    """Make a table whole whose write or registration stopped; False if no write of it ever ended."""
    settle(spark, path)
    text = read_text(spark, f"{path.rstrip('/')}/{DESCRIPTION}")
    if text is None:
        return False
    described = json.loads(text)
    publish(spark, database, table, path, described["partition_by"], described["schema"])
    return True


def create_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}")


def unpublish(spark: SparkSession, database: str, table: str) -> None:
    """Drop the catalog entry; the external table's files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {table_ident(database, table)}")


def publish(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    partition_by: Sequence[str] = (),
    schema_ddl: str | None = None,
    options: Mapping[str, str] | None = None,
) -> str:
    """Register ``database.table`` as an external Parquet table over ``path``.

    The database is created when absent and an older entry is replaced, so
    publishing twice is harmless and a new schema or location takes effect.
    A partitioned table is declared with its schema and partition list and
    then has its partitions recovered, so it is not read as empty and its
    partition values keep their text. ``options`` apply whenever the table is read.
    """
    create_database(spark, database)
    unpublish(spark, database, table)
    ident = table_ident(database, table)
    if partition_by:
        if schema_ddl is None:
            raise ValueError("a partitioned table needs its schema")
        cols = ", ".join(quote_ident(c) for c in partition_by)
        spark.sql(
            f"CREATE TABLE {ident} ({schema_ddl}) USING parquet "
            f"PARTITIONED BY ({cols}) LOCATION {quote_string(path)}"
        )
        spark.catalog.recoverPartitions(ident)
    elif schema_ddl is not None:
        listed = ", ".join(f"{quote_string(k)} {quote_string(v)}" for k, v in (options or {}).items())
        chosen = f"OPTIONS ({listed}) " if listed else ""
        spark.sql(f"CREATE TABLE {ident} ({schema_ddl}) USING parquet {chosen}LOCATION {quote_string(path)}")
    else:
        spark.catalog.createTable(ident, path=path, source="parquet")
    return f"{database}.{table}"


def schema_ddl_of(df: DataFrame, partition_by: Sequence[str] = ()) -> str:
    """Column list for CREATE TABLE with partition columns last, as Spark stores them."""
    fields = [f for f in df.schema.fields if f.name not in partition_by] + [
        df.schema[c] for c in partition_by
    ]
    return ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in fields)


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Scan a published table by name."""
    return spark.table(table_ident(database, table))


def publish_version(spark: SparkSession, df: DataFrame, base_path: str, database: str, table: str,
                    version: int) -> str:
    """Write ``df`` as a new version folder below ``base_path`` and point the table at it.

    Readers of the old version are never disturbed by a half-written new one:
    the catalog switches only after the write has committed.
    """
    path = f"{base_path.rstrip('/')}/v{version:06d}"
    write_dataset(df, path)
    publish(spark, database, table, path)
    return path
