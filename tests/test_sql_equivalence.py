"""Each job that has a SQL statement of its result is compared with DuckDB
running that SQL over the same landed tables, at two scales and on the table
copy with nulls, repeated rows and repeated keys."""

import glob
import math
import os

import duckdb
import pytest

from barsmith.jobs import actions, calendar, contracts, futures, quality, stocks, tables

MODULES = [stocks, calendar, actions, futures, quality, tables, contracts]
CASES = [(m, name[:-4].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and not name.startswith("_")]


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
    return con


def _norm(row):
    return tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in row)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, data_dir, module, name, scale):
    folder = f"{data_dir}/{scale}"
    got = sorted((_norm(r) for r in getattr(module, name)(spark, folder).collect()), key=repr)
    want = sorted((_norm(r) for r in _duck(folder).execute(getattr(module, name.upper() + "_SQL")).fetchall()),
                  key=repr)
    assert got == want
