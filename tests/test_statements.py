"""Test that every job with a reference SQL statement returns the same result as that statement."""

from __future__ import annotations

import pytest

from routebook.catalog import JOBS
from routebook.sql import list_statement_names
from tests.support.compare import assert_same_table, run_sql_statement


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "name", [name for name in list_statement_names() if name in JOBS]
)
def test_job_matches_reference_sql_on_dirty_tables(spark, dirty_dir, name):
    expected = run_sql_statement(dirty_dir, name)
    assert expected.num_rows > 0
    assert_same_table(JOBS[name](spark, dirty_dir), expected)
