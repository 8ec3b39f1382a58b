"""Each query against its independently written DuckDB statement, as multisets of rows."""

import pytest

from moraflow import expected_sql
from moraflow.plans import jobs
from tests.compare import diff, duck
from tests.conftest import data_dir

ALL = expected_sql.names()
# The queries collectors and the nightly run depend on most, also checked one scale up.
LEADING = ["work_queue", "ranked_queue", "daily_work_queue",
           "overdue_portfolio", "account_dossier", "import_reports",
           "conform_contracts", "dedupe_last"]


@pytest.fixture(scope="module")
def duck_small():
    return duck(data_dir("sf0.001"))


@pytest.fixture(scope="module")
def duck_mid():
    return duck(data_dir("sf0.01"))


@pytest.mark.parametrize("name", ALL)
def test_small_scale(spark, duck_small, name):
    problems = diff(getattr(jobs, name)(spark, data_dir("sf0.001")), duck_small, expected_sql.load(name))
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", [n for n in LEADING if n in ALL])
def test_mid_scale(spark, duck_mid, name):
    problems = diff(getattr(jobs, name)(spark, data_dir("sf0.01")), duck_mid, expected_sql.load(name))
    assert not problems, "\n".join(problems)
