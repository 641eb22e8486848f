"""Compile control entries into flow specs.

Every function here is a DataFrame transform over the canonical entry layout
of :mod:`layerflow.sources.control_file`. Entries and variables are
configuration (their size is set by the control file, not by the data), yet
everything stays a Spark plan: validation reports every problem of every entry
at once, and no entry is handled in a driver loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.functions.lists import split_list
from layerflow.functions.paths import (
    ancestors,
    has_placeholder,
    is_relative,
    is_under,
    resolve_placeholders,
)

SUPPORTED_FORMATS = ("csv", "json", "parquet")
LAYERS = ("raw", "intg")
DEFAULT_ENVS = ("dev", "prod")

#: Columns of a flow spec, the row type of a control table.
SPEC_COLUMNS = (
    "layer",
    "data_flow_id",
    "data_flow_group",
    "source_format",
    "source_path",
    "source_database",
    "source_table",
    "reader_options",
    "source_schema",
    "source_schema_path",
    "target_format",
    "target_database",
    "target_table",
    "target_path",
    "partition_columns",
    "writer_options",
    "cdc_apply_changes",
    "dq_expectations",
    "quarantine_database",
    "quarantine_table",
    "quarantine_path",
    "quarantine_partitions",
)


def _key(name: str) -> Column:
    return F.element_at(F.col("entry"), F.lit(name))


def env_variables(path_vars: DataFrame) -> DataFrame:
    """Placeholder values per environment: one row per env with a ``vars`` map.

    Repeated (env, var_name) rows are copies; the largest value is kept so the
    map is well defined either way.
    """
    per_name = path_vars.groupBy("env", "var_name").agg(F.max("var_value").alias("var_value"))
    return per_name.groupBy("env").agg(
        F.map_from_entries(F.collect_list(F.struct("var_name", "var_value"))).alias("vars")
    )


def with_env(entries: DataFrame, path_vars: DataFrame, envs: Sequence[str]) -> DataFrame:
    """One row per (entry, env) carrying that env's placeholder map as ``vars``.

    The variables table is configuration with one row per (env, name), so it
    is broadcast; the entries never shuffle.
    """
    per_env = entries.withColumn("env", F.explode(F.array(*[F.lit(e) for e in envs])))
    return per_env.join(F.broadcast(env_variables(path_vars)), "env", "left")


def resolved(entries: DataFrame, path_vars: DataFrame, envs: Sequence[str] = DEFAULT_ENVS) -> DataFrame:
    """Resolve every entry's locations for each environment.

    Table names take no suffix; databases and paths come from the ``_<env>``
    keys, and paths have their placeholders replaced.
    """
    df = with_env(entries, path_vars, envs)
    env = F.col("env")
    v = F.col("vars")

    def env_key(name: str) -> Column:
        return F.element_at(F.col("entry"), F.concat(F.lit(name + "_"), env))

    def path(c: Column) -> Column:
        return resolve_placeholders(c, v)

    return df.select(
        "entry_no",
        "env",
        _key("data_flow_id").alias("data_flow_id"),
        _key("data_flow_group").alias("data_flow_group"),
        _key("source_format").alias("source_format"),
        path(F.element_at(F.col("source_details"), F.concat(F.lit("source_path_"), env))).alias("source_path"),
        F.element_at(F.col("source_details"), F.lit("source_database")).alias("source_database"),
        F.element_at(F.col("source_details"), F.lit("source_table")).alias("source_table"),
        F.element_at(F.col("source_details"), F.lit("source_schema")).alias("source_schema"),
        path(F.nullif(F.trim(F.element_at(F.col("source_details"), F.lit("source_schema_path"))), F.lit(""))).alias("source_schema_path"),
        F.col("reader_options"),
        env_key("raw_database").alias("raw_database"),
        _key("raw_table").alias("raw_table"),
        path(env_key("raw_table_path")).alias("raw_table_path"),
        split_list(_key("raw_partition_columns")).alias("raw_partition_columns"),
        _key("raw_cdc_apply_changes").alias("raw_cdc_apply_changes"),
        env_key("intg_database").alias("intg_database"),
        _key("intg_table").alias("intg_table"),
        path(env_key("intg_table_path")).alias("intg_table_path"),
        split_list(_key("intg_partition_columns")).alias("intg_partition_columns"),
        _key("intg_cdc_apply_changes").alias("intg_cdc_apply_changes"),
        F.coalesce(env_key("raw_dq_expectations"), env_key("raw_data_quality_expectations_json")).alias(
            "dq_expectations"
        ),
        _key("raw_quarantine_table").alias("quarantine_table"),
        F.coalesce(env_key("raw_quarantine_database"), env_key("raw_database_quarantine")).alias(
            "quarantine_database"
        ),
        path(env_key("raw_quarantine_table_path")).alias("quarantine_path"),
        split_list(_key("raw_quarantine_table_partitions")).alias("quarantine_partitions"),
        F.coalesce(
            F.from_json(_key("raw_writer_options"), "map<string,string>"),
            F.create_map().cast("map<string,string>"),
        ).alias("raw_writer_options"),
        F.coalesce(
            F.from_json(_key("intg_writer_options"), "map<string,string>"),
            F.create_map().cast("map<string,string>"),
        ).alias("intg_writer_options"),
    )


def duplicate_ids(entries: DataFrame) -> DataFrame:
    """``data_flow_id`` values used by more than one entry, with their count.

    Ids compare as exact text; nulls form one group, so several entries
    without an id are reported but a single one is not.
    """
    return (
        entries.select(_key("data_flow_id").alias("data_flow_id"))
        .groupBy("data_flow_id")
        .agg(F.count(F.lit(1)).alias("entries"))
        .where(F.col("entries") > 1)
    )


def validate(entries: DataFrame, path_vars: DataFrame, envs: Sequence[str] = DEFAULT_ENVS) -> DataFrame:
    """Every problem of every entry in each environment, as (env, entry_no, data_flow_id, problem).

    Problems: missing_id, duplicate_id, missing_format, unsupported_format,
    missing_source_path, unresolved_placeholder, relative_path, shared_target
    and source_in_target. Entries without problems are absent. An entry that
    lacks a target is no problem here; a refresh skips it and says why.
    """
    r = resolved(entries, path_vars, envs)
    dup = (
        entries.select(_key("data_flow_id").alias("data_flow_id"))
        .where(F.col("data_flow_id").isNotNull())
        .groupBy("data_flow_id")
        .count()
        .where("count > 1")
        .select("data_flow_id", F.lit(True).alias("is_dup"))
    )
    targets = r.select(
        "env",
        "entry_no",
        F.explode(
            F.array(
                F.struct(F.lit("raw").alias("layer"), F.col("raw_table_path").alias("path")),
                F.struct(F.lit("intg").alias("layer"), F.col("intg_table_path").alias("path")),
            )
        ).alias("t"),
    ).select("env", "entry_no", "t.layer", "t.path").where(F.col("path").isNotNull())
    shared = (
        targets.groupBy("env", "path")
        .agg(F.count(F.lit(1)).alias("uses"))
        .where("uses > 1")
        .join(targets, ["env", "path"])
        .select("env", "entry_no", F.lit(True).alias("is_shared"))
        .distinct()
    )
    fmt = F.col("source_format")
    paths = [F.col("source_path"), F.col("raw_table_path"), F.col("intg_table_path")]
    any_placeholder = F.coalesce(F.greatest(*[F.coalesce(has_placeholder(p), F.lit(False)) for p in paths]), F.lit(False))
    any_relative = F.greatest(*[is_relative(p) for p in paths])
    src_in_target = F.coalesce(
        is_under(F.col("source_path"), F.col("raw_table_path")), F.lit(False)
    ) | F.coalesce(is_under(F.col("source_path"), F.col("intg_table_path")), F.lit(False))
    checked = r.join(dup, "data_flow_id", "left").join(shared, ["env", "entry_no"], "left")
    problems = F.array_compact(
        F.array(
            F.when(F.col("data_flow_id").isNull(), F.lit("missing_id")),
            F.when(F.col("is_dup"), F.lit("duplicate_id")),
            F.when(fmt.isNull(), F.lit("missing_format")),
            F.when(fmt.isNotNull() & ~F.lower(fmt).isin(*SUPPORTED_FORMATS), F.lit("unsupported_format")),
            F.when(F.col("source_path").isNull(), F.lit("missing_source_path")),
            F.when(any_placeholder, F.lit("unresolved_placeholder")),
            F.when(any_relative, F.lit("relative_path")),
            F.when(F.col("is_shared"), F.lit("shared_target")),
            F.when(src_in_target, F.lit("source_in_target")),
        )
    )
    return checked.select(
        "env", "entry_no", "data_flow_id", F.explode(problems).alias("problem")
    )


def clean_entries(entries: DataFrame, path_vars: DataFrame, env: str = "dev") -> DataFrame:
    """Entries without any problem in ``env``."""
    bad = validate(entries, path_vars, [env]).select("entry_no").distinct()
    return entries.join(bad, "entry_no", "left_anti")


def flow_specs(entries: DataFrame, path_vars: DataFrame, env: str, layer: str) -> DataFrame:
    """One flow spec per entry for ``layer`` ('raw' or 'intg') in ``env``.

    A raw spec reads the entry's source with its own reader options; an intg
    spec reads the raw target as Parquet. Both write Parquet.
    """
    if layer not in LAYERS:
        raise ValueError(f"layer must be one of {LAYERS}: {layer}")
    r = resolved(entries, path_vars, [env])
    empty_map = F.create_map().cast("map<string,string>")
    if layer == "raw":
        cols = [
            F.col("source_format"),
            F.col("source_path"),
            F.col("source_database"),
            F.col("source_table"),
            F.col("reader_options"),
            F.col("source_schema"),
            F.col("source_schema_path"),
            F.col("raw_database").alias("target_database"),
            F.col("raw_table").alias("target_table"),
            F.col("raw_table_path").alias("target_path"),
            F.col("raw_partition_columns").alias("partition_columns"),
            F.col("raw_writer_options").alias("writer_options"),
            F.col("raw_cdc_apply_changes").alias("cdc_apply_changes"),
            F.col("dq_expectations"),
            F.col("quarantine_database"),
            F.col("quarantine_table"),
            F.col("quarantine_path"),
            F.col("quarantine_partitions"),
        ]
    else:
        cols = [
            F.lit("parquet").alias("source_format"),
            F.col("raw_table_path").alias("source_path"),
            F.col("raw_database").alias("source_database"),
            F.col("raw_table").alias("source_table"),
            empty_map.alias("reader_options"),
            F.lit(None).cast("string").alias("source_schema"),
            F.lit(None).cast("string").alias("source_schema_path"),
            F.col("intg_database").alias("target_database"),
            F.col("intg_table").alias("target_table"),
            F.col("intg_table_path").alias("target_path"),
            F.col("intg_partition_columns").alias("partition_columns"),
            F.col("intg_writer_options").alias("writer_options"),
            F.col("intg_cdc_apply_changes").alias("cdc_apply_changes"),
            F.lit(None).cast("string").alias("dq_expectations"),
            F.lit(None).cast("string").alias("quarantine_database"),
            F.lit(None).cast("string").alias("quarantine_table"),
            F.lit(None).cast("string").alias("quarantine_path"),
            F.array().cast("array<string>").alias("quarantine_partitions"),
        ]
    out = r.select(
        F.lit(layer).alias("layer"),
        "data_flow_id",
        "data_flow_group",
        *cols,
        F.lit("parquet").alias("target_format"),
    )
    return out.select(*SPEC_COLUMNS)


def all_specs(entries: DataFrame, path_vars: DataFrame, env: str) -> DataFrame:
    """Raw and intg specs of all entries, one row per (layer, data_flow_id)."""
    return flow_specs(entries, path_vars, env, "raw").unionByName(flow_specs(entries, path_vars, env, "intg"))


def dependency_edges(specs: DataFrame) -> DataFrame:
    """Edges (layer, data_flow_id) -> (up_layer, up_id): a spec reads inside another's target.

    "Inside" is tested as an equi-join between every '/'-prefix of a source
    path and the target paths, so no pair of specs is compared blindly.
    """
    src = specs.select(
        "layer", "data_flow_id", F.explode(ancestors(F.col("source_path"))).alias("prefix")
    )
    tgt = specs.select(
        F.col("layer").alias("up_layer"),
        F.col("data_flow_id").alias("up_id"),
        F.regexp_replace("target_path", "/+$", "").alias("prefix"),
    ).where(F.col("prefix").isNotNull())
    edges = src.join(tgt, "prefix").where(
        ~((F.col("layer") == F.col("up_layer")) & (F.col("data_flow_id") == F.col("up_id")))
    )
    return edges.select("layer", "data_flow_id", "up_layer", "up_id").distinct()


def dependency_levels(specs: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Order specs into levels: 0 without dependencies, else 1 + the largest upstream level.

    Specs on a cycle, or depending on one, get a null level. Levels are found
    by repeated relaxation, one join per level; the number of rounds is the
    depth of the flow graph. ``upstream`` lists direct dependencies as sorted
    ``layer:data_flow_id`` strings.
    """
    specs = specs.select("layer", "data_flow_id", "source_path", "target_path").cache()
    nodes = specs.select("layer", "data_flow_id").distinct()
    edges = dependency_edges(specs).cache()
    upstream = edges.groupBy("layer", "data_flow_id").agg(
        F.array_sort(F.collect_set(F.concat_ws(":", "up_layer", "up_id"))).alias("upstream"),
        F.count(F.lit(1)).alias("n_up"),
    )
    base = nodes.join(upstream, ["layer", "data_flow_id"], "left").select(
        "layer",
        "data_flow_id",
        F.coalesce("upstream", F.array().cast("array<string>")).alias("upstream"),
        F.coalesce("n_up", F.lit(0)).alias("n_up"),
    ).cache()
    levels = base.where("n_up = 0").select("layer", "data_flow_id", F.lit(0).alias("level")).checkpoint()
    known_count = levels.count()
    limit = max_rounds if max_rounds is not None else base.count()
    for _ in range(int(limit)):
        known = levels.select(
            F.col("layer").alias("up_layer"), F.col("data_flow_id").alias("up_id"), "level"
        )
        cand = (
            edges.join(known, ["up_layer", "up_id"], "left")
            .groupBy("layer", "data_flow_id")
            .agg(
                F.count(F.lit(1)).alias("n_up"),
                F.count("level").alias("n_known"),
                F.max("level").alias("max_up"),
            )
            .where("n_up = n_known")
            .select("layer", "data_flow_id", (F.col("max_up") + 1).alias("level"))
        )
        # Each round is checkpointed: the next round plans over a small
        # materialised relation instead of the whole history of rounds.
        grown = levels.unionByName(cand.join(levels, ["layer", "data_flow_id"], "left_anti")).checkpoint()
        grown_count = grown.count()
        if grown_count == known_count:
            break
        levels, known_count = grown, grown_count
    return base.join(levels, ["layer", "data_flow_id"], "left").select(
        "layer", "data_flow_id", F.col("level").cast("int").alias("level"), "upstream"
    )


def lineage(specs: DataFrame) -> DataFrame:
    """Trace every spec back to the raw specs whose sources no other spec writes.

    One row per spec and origin, with the labels of the origin's source system
    and ``hops``, the fewest specs on a way between them, both counted. Each
    round moves one spec further and keeps only pairs not met before, so a
    cycle ends the search instead of repeating it.
    """
    specs = specs.select("layer", "data_flow_id", "source_path", "source_database", "source_table", "target_database", "target_table", "target_path").checkpoint()
    key = ["layer", "data_flow_id"]
    edges = dependency_edges(specs).checkpoint()
    origins = specs.where("layer = 'raw'").join(edges, key, "left_anti")
    newest = origins.select(*key, F.col("data_flow_id").alias("origin_flow_id"), F.lit(1).alias("hops")).checkpoint()
    found = newest
    while not newest.isEmpty():
        reached = newest.select(F.col("layer").alias("up_layer"), F.col("data_flow_id").alias("up_id"), "origin_flow_id", (F.col("hops") + 1).alias("hops"))
        below = edges.join(reached, ["up_layer", "up_id"]).select(*key, "origin_flow_id", "hops").distinct()
        newest = below.join(found, [*key, "origin_flow_id"], "left_anti").select(*found.columns).checkpoint()
        found = found.unionByName(newest).checkpoint()
    labels = origins.select(F.col("data_flow_id").alias("origin_flow_id"), "source_database", "source_table")
    return (
        found.join(specs.select(*key, "target_database", "target_table"), key)
        .join(labels, "origin_flow_id")
        .select(*key, "target_database", "target_table", "origin_flow_id", "source_database", "source_table", "hops")
    )
