"""Jobs over an exported landing zone: control checks, landing reports, CDC and profiles.

Each job takes a SparkSession and the folder holding the landing metadata
tables (see :mod:`layerflow.sources.listing`) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.functions.changes import DAY_FIRST
from layerflow.operators import changes as CH
from layerflow.operators import landing as L
from layerflow.operators import profile as P
from layerflow.operators import records as R
from layerflow.operators.cdc import latest_per_key
from layerflow.plans import control as C
from layerflow.sources import listing as S
from layerflow.sources.control_file import entries_from_table
from layerflow.sources.files import DECIMAL_RE, INTEGER_RE

CUSTOMER_COLUMNS = ("cus_id", "cus_first_name", "cus_last_name", "cus_zip", "cus_email")


def _entries(spark: SparkSession, d: str) -> DataFrame:
    return entries_from_table(S.read(spark, d, "flow_entries"))


def _vars(spark: SparkSession, d: str) -> DataFrame:
    return S.read(spark, d, "path_vars")


# ---- control -------------------------------------------------------------------------------


def duplicate_flow_ids(spark: SparkSession, d: str) -> DataFrame:
    """Ids used by more than one control entry; any row blocks onboarding."""
    return C.duplicate_ids(_entries(spark, d))


def validate_flow_entries(spark: SparkSession, d: str) -> DataFrame:
    """Every problem of every entry in dev and prod."""
    return C.validate(_entries(spark, d), _vars(spark, d), ("dev", "prod"))


def resolve_environment(spark: SparkSession, d: str) -> DataFrame:
    """Resolved source and target locations per entry and environment."""
    r = C.resolved(_entries(spark, d), _vars(spark, d), ("dev", "prod"))
    return r.select(
        "entry_no", "env", "data_flow_id", "source_path", "raw_database", "raw_table", "raw_table_path",
        "intg_database", "intg_table", "intg_table_path",
    )


SPEC_OUT = (
    "data_flow_id", "data_flow_group", "source_format", "source_path", "reader_options", "source_schema",
    "target_format", "target_database", "target_table", "target_path", "partition_columns", "cdc_apply_changes",
)


def _clean(spark: SparkSession, d: str, env: str = "dev") -> DataFrame:
    return C.clean_entries(_entries(spark, d), _vars(spark, d), env)


def raw_flow_specs(spark: SparkSession, d: str) -> DataFrame:
    """Source-to-raw specs of the clean control entries for dev."""
    return C.flow_specs(_clean(spark, d), _vars(spark, d), "dev", "raw").select(*SPEC_OUT)


def intg_flow_specs(spark: SparkSession, d: str) -> DataFrame:
    """Raw-to-intg specs of the clean control entries for dev."""
    return C.flow_specs(_clean(spark, d), _vars(spark, d), "dev", "intg").select(*SPEC_OUT)


def flow_dependency_levels(spark: SparkSession, d: str) -> DataFrame:
    """Dependency level of every raw and intg spec of the clean entries for dev."""
    return C.dependency_levels(C.all_specs(_clean(spark, d), _vars(spark, d), "dev"))


def source_lineage(spark: SparkSession, d: str) -> DataFrame:
    """The source systems' tables that feed each published table for dev, directly or through other flows."""
    return C.lineage(C.all_specs(_clean(spark, d), _vars(spark, d), "dev"))


# ---- landing zone --------------------------------------------------------------------------


def landing_file_inventory(spark: SparkSession, d: str) -> DataFrame:
    return L.inventory(S.landed_files(spark, d))


def duplicate_file_deliveries(spark: SparkSession, d: str) -> DataFrame:
    return L.duplicate_deliveries(S.landed_files(spark, d))


def file_freshness_report(spark: SparkSession, d: str, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    ids = S.read(spark, d, "flow_entries").where(F.col("data_flow_id").isNotNull()).select("data_flow_id").distinct()
    return L.freshness(ids, S.landed_files(spark, d), as_of)


def landed_file_integrity(spark: SparkSession, d: str) -> DataFrame:
    """Size and MD5 of every CSV and JSON data file, rebuilt from its lines, against the listing."""
    lines = S.read(spark, d, "csv_lines").unionByName(S.read(spark, d, "change_lines"))
    return L.integrity(S.landed_files(spark, d), lines)


# ---- change feed ---------------------------------------------------------------------------


def _changes(spark: SparkSession, d: str, pattern: str = DAY_FIRST) -> DataFrame:
    return CH.parse_changes(S.change_lines(spark, d), pattern, dedupe=True)


def _all_changes(spark: SparkSession, d: str, pattern: str = DAY_FIRST) -> DataFrame:
    """Valid changes with replays counted each time (no deduplication)."""
    return CH.parse_changes(S.change_lines(spark, d), pattern, dedupe=False)


def apply_changes_current(spark: SparkSession, d: str) -> DataFrame:
    """Current state of every change feed: one row per live key."""
    return CH.live(CH.current_state(_changes(spark, d)))


def deleted_keys_report(spark: SparkSession, d: str) -> DataFrame:
    return CH.deleted_keys(_changes(spark, d))


def cdc_history_scd2(spark: SparkSession, d: str) -> DataFrame:
    return CH.history(_changes(spark, d))


def change_feed_replay_dedup(spark: SparkSession, d: str) -> DataFrame:
    """Lines delivered more than once within a flow, with their first arrival."""
    first = CH.first_arrivals(S.change_lines(spark, d)).where(F.col("copies") > 1)
    return first.select(
        "data_flow_id",
        F.col("line_hash").alias("line_sha256"),
        "copies",
        F.col("arrival.file_id").alias("first_file_id"),
        F.col("arrival.line_no").alias("first_line_no"),
    )


def parse_change_dates(spark: SparkSession, d: str) -> DataFrame:
    return CH.date_profile(S.change_lines(spark, d))


def late_change_records_per_file(spark: SparkSession, d: str, hours: int = 24) -> DataFrame:
    """Per change file with late changes: all changes and those dated over ``hours`` before landing."""
    c = _all_changes(spark, d)
    late = F.col("operation_date") < F.col("arrival.modified_at") - F.expr(f"INTERVAL {hours} HOURS")
    per_file = c.groupBy("data_flow_id", F.col("arrival.file_id").alias("file_id")).agg(
        F.count(F.lit(1)).alias("changes"), F.count_if(late).alias("late")
    )
    return per_file.where("late > 0")


def json_field_types(spark: SparkSession, d: str) -> DataFrame:
    return P.json_field_types(S.change_lines(spark, d))


def approx_line_length_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return P.line_length_quantiles(S.change_lines(spark, d))


def approx_distinct_ids_per_flow(spark: SparkSession, d: str) -> DataFrame:
    return P.distinct_estimate(_all_changes(spark, d), "data_flow_id", "id")


def approx_hot_keys(spark: SparkSession, d: str) -> DataFrame:
    return P.hot_keys(_all_changes(spark, d), "data_flow_id", "id", 0.01)


# ---- purchases -----------------------------------------------------------------------------

PURCHASE_COLUMNS = (
    "purchase_id", "cus_id", "channel", "currency", "amount", "status", "purchased_at", "updated_at",
    "lines", "coupon", "note",
)


def purchases_with_flow(spark: SparkSession, d: str) -> DataFrame:
    files = S.landed_files(spark, d).select("file_id", "data_flow_id", "modified_at")
    return S.read(spark, d, "purchases").join(files, "file_id")


def current_purchases(spark: SparkSession, d: str) -> DataFrame:
    """Latest version per purchase_id by updated_at; deleted purchases are absent."""
    p = purchases_with_flow(spark, d).select("data_flow_id", *PURCHASE_COLUMNS, "is_deleted")
    cur = latest_per_key(p, ["purchase_id"], ["updated_at"], F.col("is_deleted") == F.lit(True))
    return cur.select("data_flow_id", *PURCHASE_COLUMNS)


def column_profile(spark: SparkSession, d: str) -> DataFrame:
    cols = ("purchase_id", "cus_id", "channel", "currency", "amount", "status", "is_deleted", "purchased_at",
            "updated_at", "note")
    return P.column_profile(purchases_with_flow(spark, d), "data_flow_id", cols)


def published_customer_purchases(spark: SparkSession, d: str) -> DataFrame:
    """Current purchases per customer id, with amounts and whether the id is a known customer."""
    cur = current_purchases(spark, d)
    known = S.csv_records(spark, d, selected_only=True).where(F.col("cus_id").isNotNull()).select("cus_id").distinct()
    per = cur.groupBy("cus_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").cast("decimal(22,2)").alias("total_amount")
    )
    return per.join(known.withColumn("known", F.lit(True)), "cus_id", "left").select(
        "cus_id", "purchases", "total_amount", F.coalesce("known", F.lit(False)).alias("known")
    )


# ---- CSV extracts --------------------------------------------------------------------------


def _customer_records(spark: SparkSession, d: str, selected_only: bool = False) -> DataFrame:
    rec = S.csv_records(spark, d, selected_only)
    for c in CUSTOMER_COLUMNS:
        if c not in rec.columns:
            rec = rec.withColumn(c, F.lit(None).cast("string"))
    return rec


def duplicate_record_keys(spark: SparkSession, d: str) -> DataFrame:
    return R.duplicate_record_keys(_customer_records(spark, d), "data_flow_id", "cus_id", CUSTOMER_COLUMNS[1:])


def customer_snapshot_latest(spark: SparkSession, d: str) -> DataFrame:
    return R.latest_records(
        _customer_records(spark, d, selected_only=True), "data_flow_id", "cus_id", ["modified_at", "file_id", "line_no"],
        CUSTOMER_COLUMNS[1:],
    )


def csv_header_drift(spark: SparkSession, d: str) -> DataFrame:
    headers, _ = S.csv_headers_and_records(spark, d)
    return R.header_drift(headers, "data_flow_id", ["modified_at", "file_id"]).select(
        "data_flow_id", "file_id", "header", "drift"
    )


def infer_column_types(spark: SparkSession, d: str) -> DataFrame:
    """Inferred column types of clean CSV flows that request inferSchema, all files together."""
    clean = C.flow_specs(_clean(spark, d), _vars(spark, d), "dev", "raw")
    flows = clean.where(
        (F.lower("source_format") == "csv")
        & (F.lower(F.coalesce(F.element_at("reader_options", F.lit("inferSchema")), F.lit("false"))) == "true")
    ).select("data_flow_id").distinct()
    rec = S.csv_records(spark, d, selected_only=True).join(flows, "data_flow_id", "left_semi")
    cols = [c for c in rec.columns if c not in ("data_flow_id", "file_id", "line_no", "modified_at")]
    headers, _ = S.csv_headers_and_records(spark, d, selected_only=True)
    own = headers.select("data_flow_id", F.explode("header").alias("column_name")).distinct()
    return _per_flow_types(rec, cols).join(own, ["data_flow_id", "column_name"], "left_semi")


def _per_flow_types(rec: DataFrame, cols) -> DataFrame:
    cells = rec.select(
        "data_flow_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in cols])).alias("x"),
    ).select("data_flow_id", "x.column_name", "x.v")
    v = F.col("v")
    present = v.isNotNull()
    is_int = v.rlike(INTEGER_RE)
    agg = cells.groupBy("data_flow_id", "column_name").agg(
        F.count_if(present).alias("n"),
        F.count_if(present & is_int & v.try_cast("int").isNotNull()).alias("i"),
        F.count_if(present & is_int & v.try_cast("bigint").isNotNull()).alias("l"),
        F.count_if(present & v.rlike(DECIMAL_RE)).alias("dd"),
    )
    n = F.col("n")
    t = (
        F.when(n == 0, "string")
        .when(F.col("i") == n, "int")
        .when(F.col("l") == n, "bigint")
        .when(F.col("dd") == n, "double")
        .otherwise("string")
    )
    return agg.select("data_flow_id", "column_name", t.alias("data_type"))


def intg_apply_changes_purchases(spark: SparkSession, d: str, base_path: str | None = None,
                                 database: str = "intg_cdc", table: str = "purchases_current") -> DataFrame:
    """Current purchases written as a new table version and republished; read back by name."""
    from layerflow.session import work_dir
    from layerflow.sinks.tables import publish_version, read_table

    base = base_path or work_dir(spark, "purchases_current")
    publish_version(spark, current_purchases(spark, d), base, database, table, 1)
    return read_table(spark, database, table)


def apply_changes_in_batches(spark: SparkSession, d: str, base_path: str | None = None,
                             database: str = "cdc_state", table: str = "person_current",
                             order: list | None = None) -> DataFrame:
    """Apply the change feed one file at a time, carrying the state from batch to batch.

    Files are applied in order of (modified_at, file_id) unless ``order``
    (a list of file ids) is given. Each new state is written as a new version
    folder and republished; the live keys of the final state are returned.
    """
    from layerflow.session import work_dir
    from layerflow.sinks.tables import publish_version, read_table

    base = base_path or work_dir(spark, "change_state")
    lines = S.change_lines(spark, d)
    files = order
    if files is None:
        files = [r["file_id"] for r in S.landed_files(spark, d).join(
            S.read(spark, d, "change_lines").select("file_id").distinct(), "file_id").orderBy(
            "modified_at", "file_id").select("file_id").collect()]
    state = None
    for i, fid in enumerate(files, start=1):
        batch = CH.as_state_rows(CH.parse_changes(lines.where(F.col("file_id") == F.lit(fid)), dedupe=True))
        new_state = CH.merge_state(state, batch)
        publish_version(spark, new_state, base + "/state", database, table + "_state", i)
        state = read_table(spark, database, table + "_state")
    if state is None:
        return CH.published_state(CH.as_state_rows(CH.parse_changes(lines.limit(0))))
    publish_version(spark, CH.published_state(state), base + "/current", database, table, len(files))
    return read_table(spark, database, table)


def rescued_data_csv(spark: SparkSession, d: str) -> DataFrame:
    """Typed CSV records with a rescue column, for flows that ask for typed columns (inferSchema).

    Column types are inferred once per flow from its earliest file, as a
    schema is fixed when a flow starts; every record is then read with them.
    A value that fails its type is kept as text in ``_rescued_data`` under
    its column name, with the fields beyond the file's header as ``_extra``;
    clean records have a null rescue column. Typed values are shown as text.
    """
    clean = C.flow_specs(_clean(spark, d), _vars(spark, d), "dev", "raw")
    flows = clean.where(
        (F.lower("source_format") == "csv")
        & (F.lower(F.coalesce(F.element_at("reader_options", F.lit("inferSchema")), F.lit("false"))) == "true")
    ).select("data_flow_id").distinct()
    _, records = S.csv_headers_and_records(spark, d)
    records = records.join(flows, "data_flow_id", "left_semi")
    cols = list(CUSTOMER_COLUMNS)
    from layerflow.sources.files import project_by_header

    rec = project_by_header(records, cols, keep=["data_flow_id", "file_id", "line_no", "modified_at", "header", "fields"])
    first_file = rec.groupBy("data_flow_id").agg(F.min(F.struct("modified_at", "file_id")).alias("first"))
    sample = rec.join(first_file, "data_flow_id").where(F.col("file_id") == F.col("first.file_id")).drop("first")
    types = _per_flow_types(sample, cols).groupBy("data_flow_id").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "data_type"))).alias("types"))
    typed = rec.join(types, "data_flow_id")

    def as_type(c):
        t = F.element_at(F.col("types"), F.lit(c))
        v = F.col(c)
        return (
            F.when(t == "int", v.try_cast("int").cast("string"))
            .when(t == "bigint", v.try_cast("bigint").cast("string"))
            .when(t == "double", v.try_cast("double").cast("string"))
            .otherwise(v)
        )

    failed = [F.when(F.col(c).isNotNull() & as_type(c).isNull(), F.col(c)).alias(c) for c in cols]
    extra = F.filter(F.slice(F.col("fields"), F.size(F.col("header")) + 1, F.size("fields")), lambda x: x.isNotNull())
    rescue = F.struct(*failed, F.when(F.size(extra) > 0, extra).alias("_extra"))
    any_bad = F.greatest(*[F.col(c).isNotNull() & as_type(c).isNull() for c in cols], F.size(extra) > 0)
    return typed.select(
        "data_flow_id", "file_id", "line_no", *[as_type(c).alias(c) for c in cols],
        F.when(any_bad, F.to_json(rescue)).alias("_rescued_data"),
    )
