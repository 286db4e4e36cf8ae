"""Every report equals its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from frames import compare_with_sql, duckdb_over
from meterline.plans import catalog, reference_sql

NAMES = sorted(name[:-4].lower() for name in vars(reference_sql)
               if name.endswith("_SQL") and name != "STAGES_SQL" and hasattr(catalog, name[:-4].lower()))


def test_every_reference_statement_has_a_query():
    statements = [n for n in vars(reference_sql) if n.endswith("_SQL") and n != "STAGES_SQL"]
    assert len(NAMES) == len(statements)


@pytest.fixture(scope="module")
def connections(small, odd):
    return {"small": (small, duckdb_over(small)), "odd": (odd, duckdb_over(odd))}


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, connections, folder, name):
    path, con = connections[folder]
    compare_with_sql(getattr(catalog, name)(spark, path), con, getattr(reference_sql, name.upper() + "_SQL"))
