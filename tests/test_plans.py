"""Plan checks: copies do not shuffle, jobs stay in the JVM, filters reach the scan."""

import pytest

from layerflow.plans import reports
from layerflow.sinks.tables import publish, read_table, schema_ddl_of, write_dataset
from layerflow.sources.files import read_source


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_unpartitioned_copy_has_no_exchange(spark, tmp):
    write_dataset(spark.range(1000).selectExpr("id", "id % 7 AS k"), f"{tmp}/src")
    copy = read_source(spark, "PARQUET", f"{tmp}/src")
    assert "Exchange" not in plan(copy)


def test_partition_filter_reaches_the_scan(spark, tmp):
    df = spark.range(100).selectExpr("id", "CASE WHEN id % 2 = 0 THEN 'web' ELSE 'app' END AS channel")
    write_dataset(df, f"{tmp}/p", partition_by=["channel"])
    publish(spark, "plan_db", "p", f"{tmp}/p", ["channel"], schema_ddl_of(df, ["channel"]))
    text = read_table(spark, "plan_db", "p").where("channel = 'web'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(channel" in text and "web" in text.split("PartitionFilters")[1]


@pytest.mark.parametrize("name", ["apply_changes_current", "cdc_history_scd2", "column_profile", "json_field_types",
                                  "landed_file_integrity", "customer_snapshot_latest"])
def test_jobs_have_no_row_at_a_time_python(spark, tables_dir, name):
    text = plan(getattr(reports, name)(spark, tables_dir))
    assert "BatchEvalPython" not in text


def test_projection_prunes_columns(spark, tables_dir):
    text = plan(reports.column_profile(spark, tables_dir))
    assert "lines:" not in text.split("ReadSchema")[1].split("\n")[0]
