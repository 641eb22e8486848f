"""Control-file sources.

A control file is one JSON array of entry objects. Each entry describes one
data flow: its source, its ``raw`` and ``intg`` targets and optional
partitioning, CDC, quality and quarantine settings. Keys suffixed ``_<env>``
hold per-environment values.

Entries are carried in one layout whatever their origin:

``entry_no bigint, position int, entry map<string,string>,
source_details map<string,string>, reader_options map<string,string>, n_keys int``

``entry`` holds the top-level keys with non-null values as text, so any
environment suffix can be looked up without a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.functions.lists import options_map

NESTED_KEYS = ("source_details", "reader_options", "raw_reader_options")


class ControlFileError(ValueError):
    """The control file has the wrong type or is not a JSON array of objects."""


def _non_null(m):
    return F.map_filter(m, lambda k, v: v.isNotNull())


def read_control_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a multi-line JSON control file into one row per entry.

    The name must end in ``.json`` (any case). The document is parsed as a
    whole with ``from_json`` and ``posexplode``; text that is not a JSON array
    of objects fails the job with an error naming the file.
    """
    if not path.rstrip("/").lower().endswith(".json"):
        raise ControlFileError(f"control file must be a .json file: {path}")
    raw = spark.read.text(path, wholetext=True)
    arr = F.from_json(F.col("value"), "array<map<string,string>>")
    checked = raw.select(
        F.when(
            F.ltrim(F.col("value")).startswith("[") & arr.isNotNull(),
            arr,
        )
        .otherwise(F.raise_error(F.lit(f"control file is not a JSON array of objects: {path}")))
        .alias("entries")
    )
    exploded = checked.select(F.posexplode("entries").alias("position", "e"))
    return _canonical(
        exploded.select(
            F.col("position").cast("int").alias("position"),
            F.when(F.col("e").isNull(), F.raise_error(F.lit(f"control entry is not an object: {path}"))).otherwise(
                F.col("e")
            ).alias("e"),
        )
    )


def _canonical(df: DataFrame) -> DataFrame:
    e = F.col("e")
    options = F.coalesce(
        F.from_json(F.element_at(e, F.lit("reader_options")), "map<string,string>"),
        F.from_json(F.element_at(e, F.lit("raw_reader_options")), "map<string,string>"),
        F.create_map().cast("map<string,string>"),
    )
    return df.select(
        (F.col("position") + 1).cast("bigint").alias("entry_no"),
        F.col("position"),
        _non_null(F.map_filter(e, lambda k, v: ~k.isin(*NESTED_KEYS))).alias("entry"),
        _non_null(
            F.coalesce(
                F.from_json(F.element_at(e, F.lit("source_details")), "map<string,string>"),
                F.create_map().cast("map<string,string>"),
            )
        ).alias("source_details"),
        _non_null(options).alias("reader_options"),
        F.size(e).cast("int").alias("n_keys"),
    )


def entries_from_table(df: DataFrame) -> DataFrame:
    """Bring a table of control entries into the canonical entry layout.

    The table has one row per entry, ``entry_no`` (1-based), a string column
    per top-level key, ``source_details`` as a struct and ``reader_options``
    as ``array<struct<key,value>>``. Null columns count as absent keys.
    """
    scalar = [f.name for f in df.schema.fields if f.name not in ("entry_no",) + NESTED_KEYS]
    pairs = []
    for name in scalar:
        pairs += [F.lit(name), F.col(name).cast("string")]
    entry = _non_null(F.create_map(*pairs))
    details = (
        _non_null(F.from_json(F.to_json("source_details"), "map<string,string>"))
        if "source_details" in df.columns
        else F.create_map().cast("map<string,string>")
    )
    options = (
        options_map(F.col("reader_options"))
        if "reader_options" in df.columns
        else F.create_map().cast("map<string,string>")
    )
    nested_present = [
        F.col(c).isNotNull().cast("int") for c in ("source_details", "reader_options") if c in df.columns
    ]
    n_nested = sum(nested_present[1:], nested_present[0]) if nested_present else F.lit(0)
    return df.select(
        F.col("entry_no").cast("bigint").alias("entry_no"),
        (F.col("entry_no") - 1).cast("int").alias("position"),
        F.coalesce(entry, F.create_map().cast("map<string,string>")).alias("entry"),
        F.coalesce(details, F.create_map().cast("map<string,string>")).alias("source_details"),
        F.coalesce(options, F.create_map().cast("map<string,string>")).alias("reader_options"),
        (F.size(F.coalesce(entry, F.create_map().cast("map<string,string>"))) + n_nested).cast("int").alias("n_keys"),
    )


def scan_summary(entries: DataFrame) -> DataFrame:
    """One row per entry: position, id, group, format as written and top-level key count."""
    e = F.col("entry")
    return entries.select(
        "position",
        F.element_at(e, F.lit("data_flow_id")).alias("data_flow_id"),
        F.element_at(e, F.lit("data_flow_group")).alias("data_flow_group"),
        F.element_at(e, F.lit("source_format")).alias("source_format"),
        "n_keys",
    )
