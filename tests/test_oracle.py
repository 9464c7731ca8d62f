"""Every report with a DuckDB statement returns the same rows as the statement.

The statements run over the sf0.01 tables and over the small copy with
nulls, repeated rows and repeated keys, which exercises the edge cases
(unknown products, missing times, duplicated events) on every report.
"""

import pytest

from compare import diff, rows_of_duckdb, rows_of_spark
from deliverlens import jobs
from deliverlens.plans.oracle import oracle_statements

STATEMENTS = oracle_statements()


def check(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    cols, expected = rows_of_duckdb(STATEMENTS[name], folder)
    assert df.columns == cols
    assert diff(rows_of_spark(df), expected) == []


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_statement(spark, sf001, name):
    check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_statement_on_odd_rows(spark, odd, name):
    check(spark, odd, name)


def test_every_statement_names_a_job():
    assert all(hasattr(jobs, name) for name in STATEMENTS)
