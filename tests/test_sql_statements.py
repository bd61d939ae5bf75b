"""Every query with a SQL statement returns exactly the rows the statement gives."""

from __future__ import annotations

import pytest

from deliverylens import jobs
from deliverylens.operators import result_statement, result_statement_names

from .compare import assert_same_rows

NAMES = result_statement_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_statement_on_small_tables(spark, tables_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, tables_dir), tables_dir, result_statement(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_statement_on_odd_tables(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), odd_dir, result_statement(name))
