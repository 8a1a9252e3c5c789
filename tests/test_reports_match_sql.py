"""Every report with a reference statement returns the same rows as that statement."""

import pytest

from tests.rowcompare import assert_same_rows, duckdb_rows
from vitrine.plans import reports
from vitrine.plans.reference_sql import STATEMENTS


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_reference_sql(spark, sf001, name):
    df = getattr(reports, name)(spark, sf001)
    assert_same_rows(df, duckdb_rows(sf001, STATEMENTS[name]))


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_reference_sql_on_dirty_tables(spark, odd, name):
    """The same on a small copy with NULLs, repeated rows and repeated keys."""
    df = getattr(reports, name)(spark, odd)
    assert_same_rows(df, duckdb_rows(odd, STATEMENTS[name]))
