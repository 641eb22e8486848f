"""Quality operators: duplicate keys, named expectations and quarantine.

Expectations are named SQL predicates grouped by action:

* ``warn``: count failures, keep the rows;
* ``drop``: move failing rows to quarantine (or drop them);
* ``fail``: stop the flow before any write when a row fails.

A row fails a rule when the predicate is false or null. All counts of a
flow come from one aggregation with ``count_if``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTIONS = ("warn", "drop", "fail")


class ExpectationFailed(RuntimeError):
    """A ``fail`` rule matched at least one row."""


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "count") -> DataFrame:
    """Key values that occur more than once, with their count; nulls form one group.

    The count is a hash aggregation that combines map-side, so a hot key
    costs one partial row per task.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def parse_expectations(text: str | Mapping | None) -> dict[str, dict[str, str]]:
    """``{"drop": {name: predicate}, ...}`` from JSON text; unknown actions are refused."""
    if not text:
        return {}
    rules = json.loads(text) if isinstance(text, str) else dict(text)
    bad = [a for a in rules if a not in ACTIONS]
    if bad:
        raise ValueError(f"unknown expectation actions: {bad}")
    return {a: dict(rules[a] or {}) for a in ACTIONS if a in rules}


def passes(predicate: str) -> Column:
    """True only when the predicate is true; false and null fail."""
    return F.coalesce(F.expr(predicate).cast("boolean"), F.lit(False))


def rule_list(rules: Mapping[str, Mapping[str, str]]) -> list[tuple[str, str, str]]:
    return [(a, name, pred) for a in ACTIONS for name, pred in sorted((rules.get(a) or {}).items())]


def failure_counts(df: DataFrame, rules: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """One row per (action, rule): records and failed, in a single pass."""
    items = rule_list(rules)
    if not items:
        return df.sparkSession.createDataFrame([], "action string, rule string, records bigint, failed bigint")
    aggs = [F.count(F.lit(1)).alias("records")] + [
        F.count_if(~passes(pred)).alias(f"f{i}") for i, (_, _, pred) in enumerate(items)
    ]
    counts = df.agg(*aggs)
    per_rule = F.array(
        *[
            F.struct(F.lit(a).alias("action"), F.lit(n).alias("rule"), F.col(f"f{i}").alias("failed"))
            for i, (a, n, _) in enumerate(items)
        ]
    )
    return counts.select("records", F.explode(per_rule).alias("r")).select(
        "r.action", "r.rule", "records", "r.failed"
    )


def failed_rules(rules: Mapping[str, Mapping[str, str]], action: str = "drop") -> Column:
    """Sorted names of the ``action`` rules a row fails (empty when it passes all)."""
    names = sorted((rules.get(action) or {}).items())
    if not names:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(~passes(p), F.lit(n)) for n, p in names]))


def counted_failures(df: DataFrame, rules: Mapping[str, Mapping[str, str]]) -> dict[str, int]:
    """Records that fail each rule, in one pass; raise :class:`ExpectationFailed` if a ``fail`` rule has any."""
    counts = failure_counts(df, rules).collect()
    if failed := sorted(row["rule"] for row in counts if row["action"] == "fail" and row["failed"]):
        raise ExpectationFailed(f"fail rules matched: {failed}")
    return {row["rule"]: row["failed"] for row in counts}


def check_fail_rules(df: DataFrame, rules: Mapping[str, Mapping[str, str]]) -> None:
    """Raise :class:`ExpectationFailed` when any row fails a ``fail`` rule."""
    fail = rules.get("fail") or {}
    if not fail:
        return
    cond = F.lit(False)
    for pred in fail.values():
        cond = cond | ~passes(pred)
    if not df.where(cond).isEmpty():
        raise ExpectationFailed(f"fail rules matched: {sorted(fail)}")


def split_quarantine(df: DataFrame, rules: Mapping[str, Mapping[str, str]]) -> tuple[DataFrame, DataFrame]:
    """Kept rows and quarantined rows (with ``failed_rules``); together they are the input.

    Both outputs come from one labelled DataFrame through complementary
    filters, so every row lands on exactly one side.
    """
    labelled = df.withColumn("failed_rules", failed_rules(rules, "drop"))
    kept = labelled.where(F.size("failed_rules") == 0).drop("failed_rules")
    bad = labelled.where(F.size("failed_rules") > 0)
    return kept, bad


def drop_failing(df: DataFrame, rules: Mapping[str, Mapping[str, str]]) -> DataFrame:
    return split_quarantine(df, rules)[0]
