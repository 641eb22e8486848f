"""Landing metadata tables: a file listing plus the files' lines.

An export of a landing zone holds ``landed_files`` (one row per file),
``csv_lines`` and ``change_lines`` (one row per line of a text file) and
``purchases`` (the rows of Parquet extracts), next to the control entries
(``flow_entries``) and placeholder values (``path_vars``). These readers
join lines to their files so every line knows its flow and arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.functions.lists import options_map
from layerflow.functions.paths import file_name, is_marker_name
from layerflow.sources.files import csv_by_header, csv_width, header_columns, header_names, project_by_header, with_csv_fields


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "landed_files")


def lines_with_arrival(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Lines of landed text files with ``data_flow_id``, ``modified_at`` and ``arrival``."""
    files = landed_files(spark, tables_dir).select("file_id", "data_flow_id", "modified_at", "path")
    lines = read(spark, tables_dir, table)
    return lines.join(files, "file_id").withColumn(
        "arrival",
        F.struct(F.col("modified_at"), F.col("file_id"), F.col("line_no")),
    )


def change_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_with_arrival(spark, tables_dir, "change_lines")


def flow_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reader options per data_flow_id (the first entry of an id wins)."""
    fe = read(spark, tables_dir, "flow_entries").where(F.col("data_flow_id").isNotNull())
    first = fe.groupBy("data_flow_id").agg(F.min_by("reader_options", "entry_no").alias("reader_options"))
    return first.select("data_flow_id", options_map(F.col("reader_options")).alias("options"))


def csv_parse_groups(spark: SparkSession, tables_dir: str) -> list[dict[str, str]]:
    """Distinct parse-option sets (sep, quote) among flows; only these reach the driver."""
    opts = flow_options(spark, tables_dir).select(
        F.coalesce(F.element_at("options", F.lit("sep")), F.lit(",")).alias("sep"),
        F.coalesce(F.element_at("options", F.lit("quote")), F.lit('"')).alias("quote"),
    ).distinct().collect()
    groups = [{"sep": r["sep"], "quote": r["quote"]} for r in opts]
    if {"sep": ",", "quote": '"'} not in groups:
        groups.append({"sep": ",", "quote": '"'})
    return groups


def matches_glob(name: Column, glob: Column) -> Column:
    """Whether a file name fits a flow's ``pathGlobFilter`` (with * and ?); without one every name does."""
    pattern = F.regexp_replace(F.regexp_replace(F.regexp_replace(glob, r"([.+^$(){}|\\])", r"\\$1"), r"\*", ".*"), r"\?", ".")
    return glob.isNull() | F.rlike(name, F.concat(F.lit("^"), pattern, F.lit("$")))


def csv_lines_by_options(spark: SparkSession, tables_dir: str, data_files_only: bool = True,
                         selected_only: bool = False) -> DataFrame:
    """CSV lines with their flow, arrival and the flow's (sep, quote).

    With ``selected_only``, files that the flow's own glob filter excludes are left out.
    """
    lines = lines_with_arrival(spark, tables_dir, "csv_lines")
    if data_files_only:
        lines = lines.where(~is_marker_name(file_name(F.col("path"))))
    opts = flow_options(spark, tables_dir).select(
        "data_flow_id",
        F.coalesce(F.element_at("options", F.lit("sep")), F.lit(",")).alias("sep"),
        F.coalesce(F.element_at("options", F.lit("quote")), F.lit('"')).alias("quote"),
        F.element_at("options", F.lit("pathGlobFilter")).alias("glob"),
    )
    lines = lines.join(opts, "data_flow_id", "left")
    if selected_only:
        lines = lines.where(matches_glob(file_name(F.col("path")), F.col("glob")))
    return lines.drop("glob").select(
        "*", F.coalesce("sep", F.lit(",")).alias("_sep"), F.coalesce("quote", F.lit('"')).alias("_quote")
    ).drop("sep", "quote")


def csv_headers_and_records(spark: SparkSession, tables_dir: str, selected_only: bool = False) -> tuple[DataFrame, DataFrame]:
    """Headers (one row per file) and records (header, fields) of every landed CSV file.

    Each option set is parsed with its own ``from_csv`` literal; the sets are
    few (separator and quote per flow), so this is a short union of scans.
    """
    base = csv_lines_by_options(spark, tables_dir, selected_only=selected_only).withColumn("is_header", F.col("line_no") == 1)
    heads, recs = [], []
    for g in csv_parse_groups(spark, tables_dir):
        part = base.where((F.col("_sep") == g["sep"]) & (F.col("_quote") == g["quote"]))
        width = csv_width(part, "line", g)
        r = csv_by_header(part, g, width, file_key="file_id")
        recs.append(r)
        heads.append(
            with_csv_fields(
                part.where("is_header").select("file_id", "data_flow_id", "modified_at", "line"), "line", g, "header", width,
            ).withColumn("header", header_names(F.col("header"))).drop("line")
        )
    headers = heads[0]
    records = recs[0]
    for h in heads[1:]:
        headers = headers.unionByName(h)
    for r in recs[1:]:
        records = records.unionByName(r)
    return headers, records


def csv_records(spark: SparkSession, tables_dir: str, selected_only: bool = False) -> DataFrame:
    """Every CSV record of every flow, by its file's header, with flow and arrival."""
    headers, records = csv_headers_and_records(spark, tables_dir, selected_only)
    cols = header_columns(headers.select("header", F.struct("modified_at", "file_id").alias("o")), "o")
    return project_by_header(records, cols, keep=["data_flow_id", "file_id", "line_no", "modified_at"])
