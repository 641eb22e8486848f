"""Rescued data: unknown fields, mistyped values and broken lines are kept."""

import json

from pyspark.sql import types as T

from layerflow.sources.rescue import rescue_json

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])


def test_rescue_json_keeps_what_does_not_fit(spark):
    # Made-up change lines for the test, including a truncated one.
    lines = spark.createDataFrame(
        [(1, '{"id": "a", "name": "x"}'), (2, '{"id": 5, "name": null, "phone": "+1"}'), (3, '{"id": "b", "na'),
         (4, '{"id": "c", "tags": [1, 2], "name": {"first": "y"}}')],
        "n int, line string",
    )
    rows = {r["n"]: r for r in rescue_json(lines, SCHEMA).collect()}
    assert (rows[1]["id"], rows[1]["name"], rows[1]["_rescued_data"]) == ("a", "x", None)
    assert rows[2]["id"] is None and rows[2]["name"] is None
    assert json.loads(rows[2]["_rescued_data"]) == {"id": 5, "phone": "+1"}
    assert json.loads(rows[3]["_rescued_data"]) == {"_line": '{"id": "b", "na'}
    assert rows[4]["id"] == "c" and rows[4]["name"] is None
    assert json.loads(rows[4]["_rescued_data"]) == {"tags": [1, 2], "name": {"first": "y"}}


def test_nested_misfits_are_null_alone_and_kept_with_their_field(spark):
    # Made-up records for the test.
    schema = T._parse_datatype_string(
        "id bigint, price decimal(6,2), at timestamp_ntz, ok boolean, part double, items array<struct<sku:string,qty:int>>, `it's` struct<a:int>")
    records = [
        {"id": 1, "price": 12.3, "at": "2024-01-02T03:04:05.678901", "ok": True, "part": 0.1, "items": [{"sku": "a", "qty": 2}, None], "it's": {"a": 1}},
        {"id": "1", "price": 1.234, "at": "soon", "ok": "true", "part": "0.1", "items": [{"sku": "a", "qty": "many"}, {"sku": 5, "qty": 3}], "it's": {"a": 1, "b": 2}},
        {"id": 2**70, "price": 12345.6, "at": None, "items": {}, "it's": {"a": 1.5}, "ID": 7},
        {"items": []},
    ]
    lines = spark.createDataFrame([(n, json.dumps(r)) for n, r in enumerate(records)], "n int, line string")
    found = [r.asDict(recursive=True) for r in rescue_json(lines, schema).orderBy("n").collect()]
    rescued = [json.loads(r["_rescued_data"] or "null") for r in found]
    assert rescued == [None, records[1], {k: records[2][k] for k in ("id", "price", "items", "it's", "ID")}, None]
    assert [str(found[0][c]) for c in ("id", "price", "at", "ok", "part")] == ["1", "12.30", "2024-01-02 03:04:05.678901", "True", "0.1"]
    assert found[0]["items"] == [{"sku": "a", "qty": 2}, None] and found[0]["it's"] == {"a": 1}
    assert found[1]["items"] == [{"sku": "a", "qty": None}, {"sku": None, "qty": 3}] and found[1]["it's"] == {"a": 1}
    assert [found[1][c] for c in ("id", "price", "at", "ok", "part")] == [None] * 5
    assert found[2]["items"] is None and found[2]["it's"] == {"a": None} and found[3]["items"] == []


def test_typed_csv_files_keep_misfits_and_surplus_fields(spark, tmp):
    from layerflow.sources.files import SURPLUS, read_csv_files
    from layerflow.sources.rescue import rescue_text

    # Made-up lines, some damaged on purpose.
    with open(f"{tmp}/a.csv", "w") as f:
        f.write('id,amount,a.b\n1,2.5,x\n 2,1e3,\n99999999999,n/a,"y,z",more,,"and ""more"""\n,,\n')
    with open(f"{tmp}/b.csv", "w") as f:
        f.write("amount,id\n7,8,surplus")
    records = read_csv_files(spark, tmp, {"header": "true"}, [SURPLUS])
    found = rescue_text(records, {"id": "int", "amount": "double", "a.b": "string"})
    assert found.dtypes == [("id", "int"), ("amount", "double"), ("a.b", "string"), ("_rescued_data", "string")]
    rows = {(*r[:3], r[3] and tuple(sorted((k, str(v)) for k, v in json.loads(r[3]).items()))) for r in map(tuple, found.collect())}
    assert rows == {
        (1, 2.5, "x", None), (None, 1000.0, None, (("id", " 2"),)), (None, None, None, None), (8, 7.0, None, (("_extra", "['surplus']"),)),
        (None, None, "y,z", (("_extra", "['more', 'and \"more\"']"), ("amount", "n/a"), ("id", "99999999999"))),
    }
