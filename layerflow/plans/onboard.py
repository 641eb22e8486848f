"""Onboarding: validate a control file and store it as two control tables.

The raw control table holds one source-to-raw spec per entry, the intg
control table one raw-to-intg spec. Both are validated before either is
written, replaced on every onboarding (never appended) and registered again,
so a changed location takes effect.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.plans import control as C
from layerflow.sinks.tables import publish, read_table, write_dataset
from layerflow.sources.control_file import read_control_file
from layerflow.sources.files import path_exists, read_text, schema_from_json


@dataclass(frozen=True)
class ControlTables:
    """Where the control tables live: one database, a name and a path per layer."""

    database: str
    raw_table: str
    raw_path: str
    intg_table: str
    intg_path: str

    def table(self, layer: str) -> str:
        return self.raw_table if layer == "raw" else self.intg_table

    def path(self, layer: str) -> str:
        return self.raw_path if layer == "raw" else self.intg_path


class OnboardingError(ValueError):
    """The control file has problems; nothing was written."""

    def __init__(self, problems: list):
        self.problems = problems
        shown = "; ".join(f"entry {p['entry_no']} ({p['data_flow_id']}): {p['problem']}" for p in problems[:20])
        more = f" and {len(problems) - 20} more" if len(problems) > 20 else ""
        super().__init__(f"control file rejected: {shown}{more}")


def check_entries(entries: DataFrame, path_vars: DataFrame, env: str) -> None:
    """Raise :class:`OnboardingError` listing every problem of every entry, if any."""
    problems = C.validate(entries, path_vars, [env])
    if not problems.isEmpty():
        raise OnboardingError([r.asDict() for r in problems.orderBy("entry_no", "problem").collect()])


def onboard(
    spark: SparkSession,
    control_file: str,
    env: str,
    path_vars: DataFrame,
    tables: ControlTables,
) -> DataFrame:
    """Validate ``control_file`` for ``env`` and (re)write both control tables.

    Repeated or missing ids, bad formats and clashing paths stop onboarding
    before anything is written. Returns both control tables read back by name.
    """
    entries = read_control_file(spark, control_file).cache()
    try:
        check_entries(entries, path_vars, env)
        specs = {layer: C.flow_specs(entries, path_vars, env, layer) for layer in C.LAYERS}
        specs["raw"] = attach_schema_files(spark, specs["raw"])
        for layer in C.LAYERS:
            write_dataset(specs[layer], tables.path(layer))
            publish(spark, tables.database, tables.table(layer), tables.path(layer))
    finally:
        entries.unpersist()
    return load_control(spark, tables)


def attach_schema_files(spark: SparkSession, specs: DataFrame) -> DataFrame:
    """Fill ``source_schema`` from the schema file an entry names in ``source_schema_path``.

    A schema file holds a Spark struct schema as JSON and wins over a schema in
    the entry itself. A file that is missing or broken concerns its own flows
    only: their specs keep the path but no schema, and a refresh reports them.
    Only the distinct files that the control file names are read.
    """
    named = specs.where(F.col("source_schema_path").isNotNull()).select("source_schema_path").distinct().collect()
    if not named:
        return specs
    texts = [(row[0], read_text(spark, row[0])) for row in named]
    usable = spark.createDataFrame([(path, text) for path, text in texts if is_schema(text)], "source_schema_path string, schema_text string")
    own = F.when(F.col("source_schema_path").isNull(), F.col("source_schema"))
    joined = specs.join(F.broadcast(usable), "source_schema_path", "left")
    return joined.withColumn("source_schema", F.coalesce("schema_text", own)).select(*C.SPEC_COLUMNS)


def is_schema(text: str | None) -> bool:
    """Whether a text is a Spark struct schema as JSON."""
    try:
        return schema_from_json(text) is not None
    except (ValueError, KeyError, TypeError, AttributeError, PySparkException):
        return False


def load_control(spark: SparkSession, tables: ControlTables, by: str = "name") -> DataFrame:
    """Both control tables as one spec DataFrame, found by catalog name or by path.

    ``by="auto"`` uses the names when the catalog knows them and the paths
    otherwise, as a new session with a fresh catalog needs.
    """
    parts = []
    for layer in C.LAYERS:
        use_name = by == "name" or (
            by == "auto" and spark.catalog.tableExists(f"`{tables.database}`.`{tables.table(layer)}`")
        )
        if use_name:
            df = read_table(spark, tables.database, tables.table(layer))
        else:
            if not path_exists(spark, tables.path(layer)):
                raise FileNotFoundError(f"no control table at {tables.path(layer)}")
            df = spark.read.parquet(tables.path(layer))
        parts.append(df.where(F.col("layer") == layer))
    return parts[0].unionByName(parts[1])
