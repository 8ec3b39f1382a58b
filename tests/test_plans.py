"""Physical plans of every job stay JVM-side and never funnel account-sized data into one task."""

import inspect
import re

import pytest

from moraflow.plans import jobs
from moraflow.sources.tables import Tables
from tests.conftest import data_dir

# Jobs that run streams or write files are checked by their own tests.
SKIP = {"stream_case_state", "stream_portfolio", "stream_upcoming", "stream_work_queue", "stream_daily_goal", "run_live_service",
        "serve_live_views"}


def _is_job(name, fn) -> bool:
    if not inspect.isfunction(fn) or fn.__module__ != jobs.__name__ or name.startswith("_") or name in SKIP:
        return False
    required = [p for p in inspect.signature(fn).parameters.values() if p.default is inspect.Parameter.empty]
    return [p.name for p in required] == ["spark", "tables_dir"]


JOBS = sorted(name for name, fn in vars(jobs).items() if _is_job(name, fn))
# A window over no partition key is allowed only on tables with a fixed bound: the daily snapshot
# series (one row per calendar day), the overdue reports (one row per file), per-partition row counts used to number sorted rows, and
# queue counts per agent (one row per staff name).
BOUNDED_WINDOW = re.compile(r"\[fecha#\d+ ASC NULLS FIRST\]|\[_part#\d+ ASC NULLS FIRST\]|_por_agente_sin_asignar"
                            r"|\[file_seq#\d+ ASC NULLS FIRST, file#\d+ ASC NULLS FIRST\]")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_properties(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text, f"{name} plan has {banned}"
    for line in text.splitlines():
        if "Window [" in line and "], [], [" in line:
            assert BOUNDED_WINDOW.search(line), f"{name} has an unpartitioned window: {line.strip()[:200]}"


# The largest inputs are read once per job: lookups read checkpointed ledgers and row sets instead.
READ_ONCE = ("pagos", "reportes_crudos", "acciones")


@pytest.mark.parametrize("name", JOBS)
def test_large_inputs_read_once(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for table in READ_ONCE:
        assert len(re.findall(rf"{table}\.parquet", text)) <= 1, f"{name} reads {table} more than once"


@pytest.mark.parametrize("name", ["queue_counts", "agent_daily_board"])
def test_counts_read_no_payments(spark, monkeypatch, name):
    read = []
    table = Tables.__getattr__
    monkeypatch.setattr(Tables, "__getattr__", lambda self, asked: read.append(asked) or table(self, asked))
    getattr(jobs, name)(spark, data_dir("sf0.001"))
    assert "compromisos" in read and not {"pagos", "expedientes"} & set(read)


def test_case_table_of_the_log_needs_no_sort_by_range(spark):
    assert "rangepartitioning" not in plan_text(jobs.apply_action_log(spark, data_dir("sf0.001")))
