"""Report jobs against their reference SQL (DuckDB) on the sf0.01 tables."""

import pytest

from compare import diff, duck
from layerflow.plans import reports

APPROX = {"approx_distinct_ids_per_flow"}


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


def test_line_length_quantiles_are_within_rank_error(spark, tables_dir, con):
    q = {r["data_flow_id"]: r for r in reports.approx_line_length_quantiles(spark, tables_dir).collect()}
    lengths = con.sql(
        "SELECT f.data_flow_id, length(c.line) AS n FROM change_lines c JOIN landed_files f USING (file_id) "
        "WHERE trim(c.line) <> ''").fetchall()
    per = {}
    for fid, n in lengths:
        per.setdefault(fid, []).append(n)
    import math

    for fid, vals in per.items():
        vals.sort()
        row = q[fid]
        assert row["lines"] == len(vals)
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = math.ceil(p * len(vals))
            lo = max(1, rank - math.ceil(0.01 * len(vals)))
            hi = min(len(vals), rank + math.ceil(0.01 * len(vals)))
            assert row[name] in vals[lo - 1: hi], (fid, name)
