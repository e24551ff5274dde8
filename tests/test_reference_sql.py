"""Every job with reference SQL returns exactly the rows its SQL states."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, data_root, duck, rows_of_duck, rows_of_spark
from fillwatch.plans import jobs
from fillwatch.reference_sql import reference_sql_files

JOB_NAMES = {"load_parent_orders": "load_parent_orders_job", "load_fills": "load_fills_job"}


SQL = reference_sql_files()


def job(name):
    return getattr(jobs, JOB_NAMES.get(name, name))


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, scale):
    tables_dir = os.path.join(data_root(), scale)
    df = job(name)(spark, tables_dir)
    expected_sql = SQL[name]
    con = duck(tables_dir)
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, expected_sql), f"{name} at {scale}")
