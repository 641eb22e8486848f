"""Expectations and quarantine."""

import pytest

from layerflow.operators import quality

RULES = {"drop": {"pos": "x > 0", "small": "x < 10"}, "warn": {"named": "name IS NOT NULL"},
         "fail": {"has_id": "id IS NOT NULL"}}


def frame(spark):
    return spark.createDataFrame(
        [(1, 5, "a"), (2, None, "b"), (3, -1, None), (4, 20, "d"), (5, -20, "e")], "id int, x int, name string")


def test_null_counts_as_failure(spark):
    got = {(r["action"], r["rule"]): (r["records"], r["failed"]) for r in quality.failure_counts(frame(spark), RULES).collect()}
    assert got[("drop", "pos")] == (5, 3)
    assert got[("drop", "small")] == (5, 2)
    assert got[("warn", "named")] == (5, 1)
    assert got[("fail", "has_id")] == (5, 0)


def test_quarantine_splits_every_row_once(spark):
    kept, bad = quality.split_quarantine(frame(spark), RULES)
    assert kept.count() + bad.count() == 5
    rules = {r["id"]: r["failed_rules"] for r in bad.collect()}
    assert rules == {2: ["pos", "small"], 3: ["pos"], 4: ["small"], 5: ["pos"]}


def test_fail_rule_stops(spark):
    df = spark.createDataFrame([(None, 1, "a")], "id int, x int, name string")
    with pytest.raises(quality.ExpectationFailed):
        quality.check_fail_rules(df, RULES)


def test_duplicate_keys_group_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "c"), (2, "d")], "k int, v string")
    got = {r["k"]: r["count"] for r in quality.duplicate_keys(df, ["k"]).collect()}
    assert got == {1: 2, None: 2}
