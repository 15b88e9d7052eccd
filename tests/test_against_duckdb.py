"""Every job that has a DuckDB statement returns the same rows as that statement."""

import os

import pytest
from compare import diff_report, duck, duck_rows, spark_rows

from shelfwatch.plans.catalog import JOBS
from shelfwatch.plans.sql import available, statement

NAMES = available()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, folder, con, name):
    df = JOBS[name](spark, folder)
    got = spark_rows(df)
    want = duck_rows(con, statement(name), df.columns)
    assert got == want, diff_report(got, want)


def test_every_statement_has_a_job():
    for name in NAMES:
        assert name in JOBS
