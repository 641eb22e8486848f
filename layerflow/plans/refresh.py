"""Table refresh: run every flow spec of the control tables.

A flow reads its source, overwrites its target directory and publishes the
target by name. Raw flows read landing folders; intg flows read their raw
target by path. A flow whose source lies inside another flow's target runs
after it: specs are grouped into dependency levels and levels run in order.
Flows of one level are independent, so up to ``max_parallel`` of them run as
concurrent Spark jobs; each write is itself a parallel job.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from layerflow.operators import cdc, quality
from layerflow.plans import control as C
from layerflow.sinks.tables import publish, recover_table, schema_ddl_of, write_dataset
from layerflow.sources.files import ARRIVAL, has_data_files, read_source, schema_from_json
from layerflow.sources.rescue import RESCUE_OPTION, read_json_with_rescue


@dataclass(frozen=True)
class Features:
    """Optional stages of a flow, all off by default.

    ``declared_schema`` reads sources with the schema stored in the spec (no
    inference pass, fields outside it dropped); by default the schema is
    inferred from the records, so unknown fields and broken lines are kept.
    """

    partitions: bool = False
    expectations: bool = False
    cdc: bool = False
    declared_schema: bool = False


@dataclass
class FlowResult:
    layer: str
    data_flow_id: str
    database: str | None
    table_name: str | None
    location: str | None
    row_count: int | None
    status: str
    quarantined: int | None = None
    error: str | None = None
    quarantine_table: tuple[str, str] | None = None
    failures: dict[str, int] | None = None
    """Records that failed each quality rule, those of ``warn`` rules included."""


class RefreshError(RuntimeError):
    """A flow failed; the refresh stopped. ``results`` holds what ran."""

    def __init__(self, spec: Row, cause: BaseException, results: list[FlowResult]):
        self.spec = spec
        self.results = results
        super().__init__(f"flow {spec['layer']}:{spec['data_flow_id']} failed: {cause}")


RESULT_SCHEMA = "layer string, database string, table_name string, location string, row_count bigint"


def _under(path: str, root: str) -> bool:
    root = root.rstrip("/")
    return path == root or path.startswith(root + "/")


def run_flow(spark: SparkSession, spec: Row, features: Features = Features()) -> FlowResult:
    """Run one flow spec: read, optional quality and CDC stages, overwrite, publish.

    Records that fail a ``drop`` rule go to the flow's quarantine table if the
    spec names all of it, and are left out otherwise.
    """
    src, tgt = spec["source_path"], spec["target_path"]
    base = dict(
        layer=spec["layer"], data_flow_id=spec["data_flow_id"], database=spec["target_database"],
        table_name=spec["target_table"], location=tgt,
    )
    missing = [k for k in ("source_path", "target_path", "target_database", "target_table") if not spec[k]]
    if missing:
        return FlowResult(row_count=None, status="skipped", error=f"lacks {', '.join(missing)}", **base)
    if _under(src, tgt) or _under(tgt, src):
        raise ValueError(f"source {src} and target {tgt} overlap; overwriting would destroy the source")
    options = dict(spec["reader_options"] or {})
    if not has_data_files(spark, src, options):
        return FlowResult(row_count=None, status="skipped", **base)
    if features.declared_schema and spec["source_schema_path"] and not spec["source_schema"]:
        return FlowResult(row_count=None, status="skipped", error=f"no usable schema in {spec['source_schema_path']}", **base)
    schema = spec["source_schema"] if features.declared_schema else None
    if schema and RESCUE_OPTION in options and spec["source_format"].lower() == "json":
        df = read_json_with_rescue(spark, src, options, schema_from_json(schema), [ARRIVAL] if features.cdc else [])
    else:
        df = read_source(spark, spec["source_format"], src, options, schema, arrival=features.cdc)
    if features.expectations and spec["dq_expectations"]:
        rules = quality.parse_expectations(spec["dq_expectations"])
        base["failures"] = quality.counted_failures(df, rules)
        df, bad = quality.split_quarantine(df, rules)
        name = spec["quarantine_database"], spec["quarantine_table"]
        if all(name) and spec["quarantine_path"]:
            parts = list(spec["quarantine_partitions"] or [])
            columns = schema_ddl_of(bad.drop(ARRIVAL), parts)
            base["quarantined"] = write_dataset(bad.drop(ARRIVAL), spec["quarantine_path"], partition_by=parts, table_schema=columns)
            publish(spark, *name, spec["quarantine_path"], parts, columns)
            base["quarantine_table"] = name
    if features.cdc and spec["cdc_apply_changes"]:
        df = cdc.apply_config(df, spec["cdc_apply_changes"])
    parts = list(spec["partition_columns"] or []) if features.partitions else []
    # A raw table's files keep the arrival of its records for the next layer; the table does not show it.
    columns = schema_ddl_of(df.drop(ARRIVAL), parts)
    rows = write_dataset(df if spec["layer"] == "raw" else df.drop(ARRIVAL), tgt, partition_by=parts,
                         options=dict(spec["writer_options"] or {}), table_schema=columns)
    publish(spark, spec["target_database"], spec["target_table"], tgt, parts, columns)
    return FlowResult(row_count=rows, status="loaded", **base)


def plan_levels(specs: DataFrame) -> list[list[Row]]:
    """Specs grouped by dependency level, lowest first. Specs on a cycle are refused."""
    levels = C.dependency_levels(specs).select("layer", "data_flow_id", "level")
    rows = specs.join(levels, ["layer", "data_flow_id"]).collect()
    cyclic = [r for r in rows if r["level"] is None]
    if cyclic:
        names = ", ".join(sorted(f"{r['layer']}:{r['data_flow_id']}" for r in cyclic))
        raise ValueError(f"flows on a dependency cycle: {names}")
    out: dict[int, list[Row]] = {}
    for r in rows:
        out.setdefault(r["level"], []).append(r)
    return [sorted(out[k], key=lambda r: (r["layer"], r["data_flow_id"])) for k in sorted(out)]


def refresh(
    spark: SparkSession,
    specs: DataFrame,
    group: str | None = None,
    features: Features = Features(),
    max_parallel: int = 8,
    on_flow_done: Callable[[FlowResult], None] | None = None,
) -> list[FlowResult]:
    """Run all flow specs (optionally one ``data_flow_group``) level by level.

    The group filter is applied to the control rows before any source is
    read; a null group never matches. The first failing flow stops the
    refresh: no new flow starts and :class:`RefreshError` is raised. A flow
    whose records break a ``fail`` rule is no such failure: it publishes nothing
    and is reported as ``rejected``, as are the flows that read its target.
    """
    if group is not None:
        specs = specs.where(F.col("data_flow_group") == F.lit(group))
    results: list[FlowResult] = []
    lock = threading.Lock()
    failure: list = []

    def one(spec: Row) -> None:
        if failure:
            return
        rejected = FlowResult(spec["layer"], spec["data_flow_id"], spec["target_database"], spec["target_table"],
                              spec["target_path"], None, "rejected")
        try:
            if any(r.status == "rejected" and _under(spec["source_path"] or "", r.location) for r in list(results)):
                res = replace(rejected, error="its source was rejected")
            else:
                res = run_flow(spark, spec, features)
        except quality.ExpectationFailed as exc:
            res = replace(rejected, error=str(exc))
        except BaseException as exc:
            with lock:
                failure.append((spec, exc))
            return
        with lock:
            results.append(res)
        if on_flow_done is not None:
            try:
                on_flow_done(res)
            except BaseException as exc:
                with lock:
                    failure.append((spec, exc))

    for level in plan_levels(specs):
        if max_parallel <= 1:
            for spec in level:
                one(spec)
                if failure:
                    break
        else:
            with ThreadPoolExecutor(max_workers=max_parallel) as pool:
                list(pool.map(one, level))
        if failure:
            spec, exc = failure[0]
            raise RefreshError(spec, exc, results) from exc
    return results


def recover(spark: SparkSession, specs: DataFrame, max_parallel: int = 8) -> list[tuple[str, str]]:
    """Make every table of ``specs`` whole after a refresh that stopped anywhere; return the tables found.

    No source is read: each table shows its content of before or after the
    stopped write. Running it again changes nothing.
    """
    places = {
        tuple(place)
        for spec in specs.collect()
        for place in (
            (spec["target_database"], spec["target_table"], spec["target_path"]),
            (spec["quarantine_database"], spec["quarantine_table"], spec["quarantine_path"]),
        )
        if all(place)
    }
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        found = pool.map(lambda place: recover_table(spark, *place), sorted(places))
        return [place[:2] for place, is_there in zip(sorted(places), found, strict=True) if is_there]


def published(results: Iterable[FlowResult]) -> list[FlowResult]:
    return [r for r in results if r.status == "loaded"]


def results_frame(spark: SparkSession, results: Iterable[FlowResult]) -> DataFrame:
    """One row per published table: layer, database, table_name, location, row_count."""
    rows = [(r.layer, r.database, r.table_name, r.location, r.row_count) for r in published(results)]
    return spark.createDataFrame(rows, RESULT_SCHEMA)
