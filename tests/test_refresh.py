"""End to end: onboard a small control file, refresh, rerun, refresh one group."""

import json
import os

import pytest
from pyspark.sql import functions as F
from layerflow.plans.onboard import ControlTables, onboard
from layerflow.plans.refresh import RefreshError, published, refresh


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def flow(i, fmt, group, src, opts=None, **extra):
    e = {
        "data_flow_id": i, "data_flow_group": group, "source_format": fmt,
        "source_details": {"source_path_dev": src},
        "raw_database_dev": "e2e_raw", "raw_table": f"t{i}", "raw_table_path_dev": f"{{lake}}/raw/{i}",
        "intg_database_dev": "e2e_intg", "intg_table": f"t{i}", "intg_table_path_dev": f"{{lake}}/intg/{i}",
    }
    if opts:
        e["reader_options"] = opts
    e.update(extra)
    return e


@pytest.fixture()
def setup(spark, tmp):
    land = f"{tmp}/landing"
    write(f"{land}/c/2026/01/01/a.csv", "id,name\n1,x\n2,y")
    write(f"{land}/c/2026/01/02/b.csv", "name,id\nz,3")
    write(f"{land}/c/2026/01/02/_committed", "")
    write(f"{land}/j/2026/01/01/a.json", '{"id": "1", "v": 1}\n{"id": "2"}\nbroken')
    entries = [
        flow("1", "CSV", "G1", f"{land}/c", {"header": "true"}),
        flow("2", "json", "G2", f"{land}/j"),
        flow("3", "parquet", "G1", "{lake}/intg/1"),
        flow("4", "csv", "G2", f"{land}/empty", {"header": "true"}),
    ]
    path = f"{tmp}/flows.json"
    write(path, json.dumps(entries, indent=2))
    pv = spark.createDataFrame([("dev", "lake", f"{tmp}/lake")], "env string, var_name string, var_value string")
    tables = ControlTables("e2e_ctl", "raw", f"{tmp}/ctl/raw", "intg", f"{tmp}/ctl/intg")
    return spark, path, pv, tables


def test_group_filter_runs_only_that_group(setup):
    spark, path, pv, tables = setup
    specs = onboard(spark, path, "dev", pv, tables)
    res = published(refresh(spark, specs, group="G2"))
    assert {r.data_flow_id for r in res} == {"2"}


def test_failing_flow_stops_the_refresh(setup):
    spark, path, pv, tables = setup
    specs = onboard(spark, path, "dev", pv, tables).withColumn(
        "source_format", F.when(F.col("data_flow_id") == "2", F.lit("xml")).otherwise(F.col("source_format")))
    with pytest.raises(RefreshError):
        refresh(spark, specs, max_parallel=1)
