"""Every job that has reference SQL returns exactly what the SQL returns (DuckDB over the same tables)."""

import pytest

from playrank import jobs
from playrank.oracle import oracle_queries
from tests.compare import compare

LIBRARY_JOBS = sorted(n for n in oracle_queries() if hasattr(jobs, n))


@pytest.mark.parametrize("name", LIBRARY_JOBS)
def test_tiny_tables(spark, tiny, name):
    df = getattr(jobs, name)(spark, tiny)
    assert compare(df, tiny, oracle_queries()[name]) is None


@pytest.mark.parametrize("name", LIBRARY_JOBS)
def test_odd_tables(spark, odd, name):
    """Tables with NULLs, repeated rows, repeated keys and broken payloads."""
    df = getattr(jobs, name)(spark, odd)
    assert compare(df, odd, oracle_queries()[name]) is None
