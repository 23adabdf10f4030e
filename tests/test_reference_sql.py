"""Each job with a DuckDB statement of its result must give the same rows."""

from __future__ import annotations

import pytest

from tests.conftest import data_root, duckdb_rows, row_bag
from tripdemand.plans import jobs
from tripdemand.plans.sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder):
    data_dir = str(data_root() / folder)
    df = getattr(jobs, name)(spark, data_dir)
    got = row_bag(df.collect())
    want = row_bag(duckdb_rows(data_dir, SQL[name]))
    assert sum(got.values()) == sum(want.values()), f"{name}: row counts differ"
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"{name}: {list(missing.items())[:3]} vs {list(extra.items())[:3]}"
