"""Streams read all files of a table, however it is stored."""

import os

import pytest

from moraflow.plans import jobs, runs
from moraflow.sources.tables import Tables, table_path
from tests.conftest import data_dir
from tests.test_runs import as_set


@pytest.fixture
def in_parts(spark, scratch_dir):
    """The log and the contacts as folders of several part files, over the stored tables."""
    for name in ("acciones", "contactos"):
        getattr(Tables(spark, data_dir("sf0.001")), name).repartition(3).write.parquet(table_path(scratch_dir, name))
    return f"{scratch_dir},{data_dir('sf0.001')}"


@pytest.mark.parametrize("name", ["stream_case_state", "stream_daily_goal", "stream_work_queue"])
def test_part_files_give_the_same_result(spark, in_parts, name):
    job = getattr(jobs, name)
    assert as_set(job(spark, in_parts)) == as_set(job(spark, data_dir("sf0.001")))


def test_streamed_cases_equal_the_batch(spark, in_parts):
    assert as_set(jobs.stream_case_state(spark, in_parts)) == as_set(jobs.merge_case_changes(spark, data_dir("sf0.001")))


def test_missing_table_is_an_error(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        Tables(spark, os.path.join(scratch_dir, "none")).stream_files("acciones")


def test_live_service_resumes(spark, scratch_dir):
    """Two runs over a log that grew between them equal the batch jobs over all of it."""
    stored, state = data_dir("sf0.001"), os.path.join(scratch_dir, "estado")
    log = Tables(spark, stored).acciones.orderBy("ts").repartition(4).cache()
    grown = f"{scratch_dir},{stored}"
    log.where("hash(action_id) % 2 = 0").write.parquet(table_path(scratch_dir, "acciones"))
    runs.run_live(spark, grown, state, pages=())
    log.where("hash(action_id) % 2 != 0").write.mode("append").parquet(table_path(scratch_dir, "acciones"))
    found = runs.run_live(spark, grown, state, files_per_batch=2, pages=()).accounts()
    assert as_set(found) == as_set(jobs.run_live_service(spark, stored))
    cases = jobs.merge_case_changes(spark, stored).select("folio", "estatus", "cobrador", "prox_accion", "prox_fecha", "updated_at")
    assert as_set(found.select(cases.columns).where("estatus is not null")) == as_set(cases)
    pending = jobs.resolve_promises(spark, stored).where("estatus = 'pendiente'")
    assert found.agg({"promesas_pendientes": "sum"}).first()[0] == pending.count()
    assert found.agg({"contactos_nuevos": "sum"}).first()[0] == jobs.log_contacts(spark, stored).count()
