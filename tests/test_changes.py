"""Change feeds: current state, tombstones, replays, batch order, history."""

import json

from pyspark.sql import functions as F
from layerflow.operators.cdc import latest_per_key


def line(i, op, date, **extra):
    rec = {"id": i, "operation": op, "operation_date": date, "firstname": f"f{i}"}
    rec.update(extra)
    return json.dumps(rec)


# Made-up change lines for the tests: (file_id, modified_at, line_no, line).
LINES = [
    (1, "2026-01-02 00:00:00", 1, line("a", "INSERT", "01-01-2026 10:00:00")),
    (1, "2026-01-02 00:00:00", 2, line("b", "INSERT", "01-01-2026 10:00:00")),
    (1, "2026-01-02 00:00:00", 3, line("c", " update ", "01-01-2026 11:00:00")),
    (2, "2026-01-03 00:00:00", 1, line("a", "DELETE", "02-01-2026 10:00:00")),
    (2, "2026-01-03 00:00:00", 2, line("b", "UPDATE", "02-01-2026 10:00:00", firstname="new")),
    (2, "2026-01-03 00:00:00", 3, '{"id": "d", "operation": "INSERT", "operat'),
    (2, "2026-01-03 00:00:00", 4, ""),
    (3, "2026-01-05 00:00:00", 1, line("a", "UPDATE", "01-01-2026 12:00:00")),
    (3, "2026-01-05 00:00:00", 2, line("b", "INSERT", "01-01-2026 10:00:00")),
    (3, "2026-01-05 00:00:00", 3, json.dumps({"id": 5, "operation": "INSERT", "operation_date": "01-01-2026 10:00:00"})),
    (3, "2026-01-05 00:00:00", 4, line("e", "INSERT", "31-02-2026 10:00:00")),
]


def lines_df(spark, rows=LINES):
    df = spark.createDataFrame(rows, "file_id long, modified_at string, line_no int, line string")
    return df.select(
        F.lit("f").alias("data_flow_id"), "line",
        F.struct(F.col("modified_at").cast("timestamp_ntz").alias("modified_at"), "file_id", "line_no").alias("arrival"),
    )


def test_latest_per_key_drops_deleted(spark):
    df = spark.createDataFrame(
        [(1, 1, False), (1, 2, True), (2, 1, None), (2, 3, None), (3, 5, False)], "k long, seq long, is_deleted boolean")
    got = sorted((r["k"], r["seq"]) for r in latest_per_key(df, ["k"], ["seq"], F.col("is_deleted") == True).collect())
    assert got == [(2, 3), (3, 5)]


def test_flow_cdc_settings_apply_to_raw_records(spark):
    from layerflow.operators.cdc import apply_config

    # Made-up raw change records for the test.
    df = spark.createDataFrame(
        [("a", "INSERT", "01-01-2026 10:00:00", "x"), ("a", "delete ", "02-01-2026 10:00:00", None),
         ("a", "UPDATE", "01-01-2026 12:00:00", "late"), ("b", "INSERT", "01-01-2026 10:00:00", "y"),
         ("b", "UPDATE", "not a date", "bad")],
        "id string, operation string, operation_date string, firstname string",
    )
    config = {"keys": ["id"], "sequence_by": "operation_date", "sequence_format": "dd-MM-yyyy HH:mm:ss",
              "delete_when": "upper(trim(operation)) = 'DELETE'"}
    got = [(r["id"], r["firstname"]) for r in apply_config(df, config).collect()]
    assert got == [("b", "y")]


def test_ties_null_keys_and_invalid_sequences(spark):
    from layerflow.operators.cdc import apply_config

    # Made-up change records: the last number is when each one arrived.
    rows = [
        ("a", "01-01-2026 10:00:00", "first", "INSERT", 1), ("a", "01-01-2026 10:00:00", "second", "UPDATE", 2),
        ("b", "31-02-2026 10:00:00", "never", "DELETE", 9), ("b", "01-01-2020 10:00:00", "old", "INSERT", 3),
        ("c", None, "no date", "INSERT", 4), ("c", "soon", "later without a date", "UPDATE", 5),
        (None, "01-01-2026 10:00:00", "x", "DELETE", 6), (None, "01-01-2026 10:00:00", "x", "DELETE", 7),
        ("A", "01-01-2026 10:00:00", "gone", "DELETE", 8),
    ]
    df = spark.createDataFrame(rows, "id string, operation_date string, note string, operation string, _arrival int").repartition(3)
    config = {"keys": ["id"], "sequence_by": "operation_date", "sequence_format": "dd-MM-yyyy HH:mm:ss", "delete_when": "operation = 'DELETE'"}
    found = sorted((r["id"] or "", r["note"]) for r in apply_config(df, config).collect())
    assert found == [("", "x"), ("", "x"), ("a", "second"), ("b", "old"), ("c", "later without a date")]
    assert apply_config(df.limit(0), config).count() == 0
