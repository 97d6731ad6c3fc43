"""Each query with a DuckDB check statement returns exactly the rows of its statement."""

from __future__ import annotations

import os

import pytest

from stakeledger import queries as Q
from tests.sqlcheck import canonical, duckdb_rows

NAMES = sorted(Q.CHECK_SQL_FILES)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_query_matches_check_sql(spark, data_root, name, folder_name):
    folder = os.path.join(data_root, folder_name)
    df = getattr(Q, name)(spark, folder)
    got = canonical(tuple(r) for r in df.collect())
    want = canonical(duckdb_rows(folder, Q.check_sql()[name]))
    assert len(got) == len(want)
    assert got == want
