"""Every job that ships a DuckDB statement returns the same rows on the odd tables
(nulls, repeated rows and repeated keys)."""

import os

import pytest

from compare import assert_same_rows, duckdb_frame
from shiftlens.catalog import JOBS
from shiftlens.reference import reference_sql, reference_sql_names

CHECKED = [n for n in reference_sql_names() if n in JOBS]


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_statement(spark, name, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(JOBS[name](spark, tables), duckdb_frame(reference_sql(name), tables))
