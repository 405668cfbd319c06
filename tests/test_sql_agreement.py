"""Every job that has a DuckDB SQL statement of its result agrees with it."""

from __future__ import annotations

from pathlib import Path

import pytest

from tallyline.plans import jobs
from tests.compare import assert_rows_match
from tests.conftest import data_root, duck_for

SQL_DIR = Path(jobs.__file__).resolve().parent / "sql"
ORDERED = {"provider_leaderboard", "monthly_average_sale", "top_clients"}
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, folder, name):
    tables = str(data_root() / folder)
    got_df = getattr(jobs, name)(spark, tables)
    got = got_df.collect()
    con = duck_for(tables)
    rel = con.execute((SQL_DIR / f"{name}.sql").read_text())
    want = rel.fetchall()
    want_cols = [d[0] for d in rel.description]
    assert got_df.columns == want_cols, f"{name}: columns {got_df.columns} vs {want_cols}"
    assert_rows_match(got, want, ordered=name in ORDERED, context=name)
