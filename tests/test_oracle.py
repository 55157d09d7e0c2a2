"""Jobs against their reference SQL in DuckDB, over the sf0.01 tables."""

import math
import os

import duckdb
import pytest

from mailplan import jobs
from mailplan.oracle import ORACLE_SQL

TABLES = ["send_report", "campaigns", "list_inventory", "send_log", "plan_history", "landed_responses", "plan_runs",
          "run_placements"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


# The odd set, beside the scale folders when present, holds nulls, repeated rows and repeated keys.
FOLDERS = ["sf0.01", "odd"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(os.path.normpath(data_dir)), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, path)
    got = rows_of(df.collect())
    rel = duck(path).sql(ORACLE_SQL[name])
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns]
    want = rows_of(rel.fetchall())
    assert len(got) == len(want)
    assert got == want
