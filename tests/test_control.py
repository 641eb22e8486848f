"""Control entries: validation, environment resolution, specs and dependency levels."""

import json
import os

import pytest
from layerflow.plans import control as C
from layerflow.plans.onboard import ControlTables, OnboardingError, load_control, onboard
from layerflow.plans.refresh import Features, refresh
from layerflow.sinks.tables import read_table
from layerflow.sources.control_file import ControlFileError, read_control_file, scan_summary

VARS = [("dev", "root", "/d"), ("prod", "root", "/p"), ("dev", "root", "/d")]


def entry(i, **over):
    e = {
        "data_flow_id": str(i),
        "data_flow_group": "G",
        "source_format": "csv",
        "source_details": {"source_path_dev": f"{{root}}/in/{i}", "source_path_prod": f"{{root}}/in/{i}"},
        "reader_options": {"header": "true"},
        "raw_database_dev": "raw_dev", "raw_database_prod": "raw_prod", "raw_table": f"t{i}",
        "raw_table_path_dev": f"{{root}}/raw/{i}", "raw_table_path_prod": f"{{root}}/raw/{i}",
        "raw_partition_columns": " a , ,b",
        "intg_database_dev": "intg_dev", "intg_database_prod": "intg_prod", "intg_table": f"t{i}",
        "intg_table_path_dev": f"{{root}}/intg/{i}", "intg_table_path_prod": f"{{root}}/intg/{i}",
    }
    e.update(over)
    return {k: v for k, v in e.items() if v is not None}


def write_control(tmp, entries, name="flows.json"):
    path = f"{tmp}/{name}"
    with open(path, "w") as f:
        json.dump(entries, f, indent=2)
    return path


def problems(spark, tmp, entries, env="dev"):
    e = read_control_file(spark, write_control(tmp, entries))
    pv = spark.createDataFrame(VARS, "env string, var_name string, var_value string")
    return {(r["entry_no"], r["problem"]) for r in C.validate(e, pv, [env]).collect()}


def test_clean_entries_have_no_problems(spark, tmp):
    assert problems(spark, tmp, [entry(1), entry(2)]) == set()


def test_every_problem_is_reported_at_once(spark, tmp):
    entries = [
        entry(1),
        entry(1, raw_table_path_dev="{root}/raw/x"),
        entry(3, data_flow_id=None),
        entry(4, source_format=None),
        entry(5, source_format=" json"),
        entry(6, source_details={"source_path_prod": "/p"}),
        entry(7, raw_table_path_dev="{nowhere}/raw/7"),
        entry(8, intg_table_path_dev="rel/intg/8"),
        entry(9, raw_table_path_dev="{root}/raw/1"),
        entry(10, source_details={"source_path_dev": "{root}/raw/10/in"}),
    ]
    got = problems(spark, tmp, entries)
    assert (1, "duplicate_id") in got and (2, "duplicate_id") in got
    assert (3, "missing_id") in got
    assert (4, "missing_format") in got
    assert (5, "unsupported_format") in got
    assert (6, "missing_source_path") in got
    assert (7, "unresolved_placeholder") in got and (7, "relative_path") in got
    assert (8, "relative_path") in got
    assert (9, "shared_target") in got and (1, "shared_target") in got
    assert (10, "source_in_target") in got


def test_specs_resolve_env_and_split_lists(spark, tmp):
    e = read_control_file(spark, write_control(tmp, [entry(1, reader_options={"sep": ";"}), entry(2)]))
    pv = spark.createDataFrame(VARS, "env string, var_name string, var_value string")
    raw = {r["data_flow_id"]: r for r in C.flow_specs(e, pv, "prod", "raw").collect()}
    assert raw["1"]["source_path"] == "/p/in/1"
    assert raw["1"]["target_database"] == "raw_prod"
    assert raw["1"]["partition_columns"] == ["a", "b"]
    assert raw["1"]["reader_options"] == {"sep": ";"}
    assert raw["2"]["reader_options"] == {"header": "true"}
    intg = {r["data_flow_id"]: r for r in C.flow_specs(e, pv, "prod", "intg").collect()}
    assert intg["1"]["source_path"] == "/p/raw/1" and intg["1"]["source_format"] == "parquet"
    assert intg["1"]["reader_options"] == {}


def test_control_file_rules(spark, tmp):
    with pytest.raises(ControlFileError):
        read_control_file(spark, write_control(tmp, [entry(1)], "flows.txt"))
    ok = scan_summary(read_control_file(spark, write_control(tmp, [entry(1), entry(2)], "F.JSON"))).collect()
    assert [r["position"] for r in ok] == [0, 1]
    bad = f"{tmp}/bad.json"
    with open(bad, "w") as f:
        f.write('{"data_flow_id": "1"}')
    with pytest.raises(Exception):
        read_control_file(spark, bad).collect()


def test_dependency_levels_follow_paths_and_flag_cycles(spark):
    specs = spark.createDataFrame(
        [
            ("raw", "a", "/in/a", "/lake/raw/a"),
            ("intg", "a", "/lake/raw/a", "/lake/intg/a"),
            ("raw", "b", "/lake/intg/a/part", "/lake/raw/b"),
            ("raw", "c", "/lake/raw/d", "/lake/raw/c"),
            ("raw", "d", "/lake/raw/c", "/lake/raw/d"),
        ],
        "layer string, data_flow_id string, source_path string, target_path string",
    )
    got = {(r["layer"], r["data_flow_id"]): (r["level"], r["upstream"]) for r in C.dependency_levels(specs).collect()}
    assert got[("raw", "a")] == (0, [])
    assert got[("intg", "a")] == (1, ["raw:a"])
    assert got[("raw", "b")] == (2, ["intg:a"])
    assert got[("raw", "c")][0] is None and got[("raw", "d")][0] is None


def test_lineage_takes_the_shortest_way_and_ends_on_cycles(spark):
    specs = spark.createDataFrame(
        [
            ("raw", "a", "/in/a", "/lake/raw/a", "crm", "people"),
            ("intg", "a", "/lake/raw/a", "/lake/intg/a", "raw", "a"),
            ("raw", "b", "/lake/intg/a/part", "/lake/raw/b", None, None),
            ("raw", "c", "/lake/raw/d", "/lake/raw/c", None, None),
            ("raw", "d", "/lake/raw/c", "/lake/raw/d", None, None),
        ],
        "layer string, data_flow_id string, source_path string, target_path string, source_database string, source_table string",
    ).selectExpr("*", "'lake' AS target_database", "data_flow_id AS target_table")
    got = {(r["layer"], r["data_flow_id"], r["origin_flow_id"], r["source_table"], r["hops"]) for r in C.lineage(specs).collect()}
    assert got == {("raw", "a", "a", "people", 1), ("intg", "a", "a", "people", 2), ("raw", "b", "a", "people", 3)}


def test_onboarding_rejects_before_writing(spark, tmp):
    tables = ControlTables("ctl_t", "raw_ctl", f"{tmp}/ctl/raw", "intg_ctl", f"{tmp}/ctl/intg")
    pv = spark.createDataFrame(VARS, "env string, var_name string, var_value string")
    with pytest.raises(OnboardingError):
        onboard(spark, write_control(tmp, [entry(1), entry(1)]), "dev", pv, tables)
    import os

    assert not os.path.exists(f"{tmp}/ctl/raw")
    specs = onboard(spark, write_control(tmp, [entry(1), entry(2)]), "dev", pv, tables)
    assert specs.count() == 4
    again = onboard(spark, write_control(tmp, [entry(3)], "v2.json"), "dev", pv, tables)
    assert sorted(r["data_flow_id"] for r in again.collect()) == ["3", "3"]
    assert load_control(spark, tables, by="path").count() == 2


def test_schema_file_fills_the_spec(spark, tmp):
    schema = {"type": "struct", "fields": [{"name": "id", "type": "string", "nullable": True, "metadata": {}}]}
    with open(f"{tmp}/schema.json", "w") as f:
        json.dump(schema, f)
    e = entry(1, source_details={"source_path_dev": "{root}/in/1", "source_schema_path": f"{tmp}/schema.json"})
    tables = ControlTables("ctl_s", "raw_ctl", f"{tmp}/cs/raw", "intg_ctl", f"{tmp}/cs/intg")
    pv = spark.createDataFrame(VARS, "env string, var_name string, var_value string")
    specs = onboard(spark, write_control(tmp, [e]), "dev", pv, tables)
    raw = specs.where("layer = 'raw'").first()
    assert json.loads(raw["source_schema"]) == schema


def test_missing_target_keys_are_left_to_the_refresh(spark, tmp):
    assert not problems(spark, tmp, [entry(1, raw_table=None), entry(2, intg_table_path_dev=None), entry(3)])


def test_a_schema_file_wins_and_a_bad_one_concerns_its_flow_only(spark, tmp):
    def schema(name):
        return json.dumps({"type": "struct", "fields": [{"name": name, "type": "string", "nullable": True, "metadata": {}}]})

    for name, text in (("good", schema("Id")), ("cut", schema("id")[:40])):
        with open(f"{tmp}/{name}.json", "w") as f:
            f.write(text)
    details = [{"source_schema": schema("inline"), "source_schema_path": path} for path in (f"{tmp}/good.json", f"file:{tmp}/cut.json", f"{tmp}/absent.json", " ")]
    entries = [entry(i, source_format="json", source_details={"source_path_dev": f"{tmp}/in", **d}) for i, d in enumerate(details, start=1)]
    os.makedirs(f"{tmp}/in")
    with open(f"{tmp}/in/a.json", "w") as f:
        f.write('{"Id": 7, "id": "x", "inline": {"a": 1}}\n[{"Id": "8"}]\n[]\n{"Id": "cut')
    tables = ControlTables("ctl_f", "raw_ctl", f"{tmp}/cf/raw", "intg_ctl", f"{tmp}/cf/intg")
    pv = spark.createDataFrame([("dev", "root", f"{tmp}/lake")], "env string, var_name string, var_value string")
    specs = onboard(spark, write_control(tmp, entries), "dev", pv, tables).where("layer = 'raw'")
    found = {r.data_flow_id: r for r in refresh(spark, specs, features=Features(declared_schema=True))}
    assert {i: r.status for i, r in found.items()} == {"1": "loaded", "2": "skipped", "3": "skipped", "4": "loaded"}
    assert "no usable schema" in found["2"].error
    read = {i: [tuple(r) for r in read_table(spark, found[i].database, found[i].table_name).collect()] for i in "14"}
    assert read == {"1": [("7",), (None,), (None,), (None,)], "4": [('{"a":1}',), (None,), (None,), (None,)]}
