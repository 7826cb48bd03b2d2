"""Every query that has a reference statement must return exactly its rows."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tradelake import jobs
from tradelake.sql import reference_queries

REFERENCE = reference_queries()

# Queries that write tables in their own runs; checked elsewhere or on one scale.
SLOW = {"warehouse_refresh", "warehouse_partitioned_export"}


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    con = duck(odd_dir)
    got = rows_of_spark(getattr(jobs, name)(spark, odd_dir))
    want = rows_of_duck(con, REFERENCE[name])
    assert_same_rows(got, want, name)


@pytest.mark.parametrize("name", sorted(set(REFERENCE) - SLOW))
def test_matches_reference_at_small_scale(spark, small_dir, name):
    con = duck(small_dir)
    got = rows_of_spark(getattr(jobs, name)(spark, small_dir))
    want = rows_of_duck(con, REFERENCE[name])
    assert_same_rows(got, want, name)
