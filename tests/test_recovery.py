"""A write that stops at any step leaves the old or the new table, whole; a recovery ends it."""

import os

import pytest

from layerflow.sinks import tables
from layerflow.sinks.tables import publish, recover_table, write_dataset


class Stop(RuntimeError):
    """Stands for the end of the process: from then on no step is done."""


@pytest.mark.parametrize("step", range(6))
def test_stop_at_each_step(spark, tmp, monkeypatch, step):
    path, name = f"{tmp}/lake/t", f"t{step}"
    write_dataset(spark.range(5).selectExpr("id", "'x' AS kind"), path, partition_by=["kind"], table_schema="id bigint, kind string")
    publish(spark, "recovery", name, path, ["kind"], "id bigint, kind string")
    steps = iter(range(100))

    def stopping(do):
        def wrapped(*args, **kwargs):
            if next(steps) >= step:
                raise Stop
            return do(*args, **kwargs)

        return wrapped

    with monkeypatch.context() as patched, pytest.raises(Stop):
        for part in ("write_text", "rename", "publish"):
            patched.setattr(tables, part, stopping(getattr(tables, part)))
        new = spark.range(7).selectExpr("id", "'007' AS kind", "1 AS more")
        write_dataset(new, path, partition_by=["kind"], table_schema="id bigint, more int, kind string")
        tables.publish(spark, "recovery", name, path, ["kind"], "id bigint, more int, kind string")
        raise Stop

    for _ in range(2):
        assert recover_table(spark, "recovery", name, path)
        found = spark.table(f"recovery.{name}")
        assert (found.count(), found.columns) in [(5, ["id", "kind"]), (7, ["id", "more", "kind"])]
        assert {r["kind"] for r in found.collect()} <= {"x", "007"}
        assert {f for _, _, files in os.walk(f"{tmp}/lake/_t.spare") for f in files if f.endswith(".parquet")} == set()
    write_dataset(spark.range(2), path)
    assert spark.read.parquet(path).count() == 2 and not recover_table(spark, "recovery", name, path)


def test_nothing_to_recover(spark, tmp):
    assert not recover_table(spark, "recovery", "none", f"{tmp}/absent")
