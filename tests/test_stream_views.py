"""Views kept current by the action stream equal the same views computed in batch."""

import os

from pyspark.sql import functions as F

from moraflow.operators import actions as ac
from moraflow.operators import portfolio as pf
from moraflow.operators import worklist as wl
from moraflow.plans import jobs
from moraflow.policy import RunClock
from moraflow.sources.tables import Tables
from moraflow.streaming.case_stream import QUEUE, run_case_stream
from tests.compare import norm
from tests.conftest import data_dir

FOLDER = "sf0.01"


def as_set(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def batch_state(spark):
    t = Tables(spark, data_dir(FOLDER))
    out = ac.apply_action_log(t.gestiones, t.compromisos, t.acciones, t.perfiles)
    return t, out["gestiones"], out["compromisos"]


def test_stream_portfolio(spark):
    t, cases, _ = batch_state(spark)
    want = pf.overdue_portfolio(t.saldos_vencidos, t.expedientes, cases)
    assert as_set(jobs.stream_portfolio(spark, data_dir(FOLDER))) == as_set(want)


def test_stream_upcoming(spark):
    t, cases, promises = batch_state(spark)
    day = RunClock.from_spark(spark).business_date
    acts = wl.upcoming_actions(cases, day).select(
        F.lit("accion"), F.col("folio"), "folio", "prox_fecha", "prox_accion", "cobrador",
        F.lit(None).cast("decimal(18,2)"))
    proms = wl.upcoming_promises(promises, day).select(
        F.lit("compromiso"), "id", "folio", "fecha_compromiso", "notas", "agente", "monto")
    assert as_set(jobs.stream_upcoming(spark, data_dir(FOLDER))) == as_set(acts.union(proms))


def test_stream_queue_equals_rebuild_over_final_state(spark, scratch_dir):
    root = scratch_dir
    clock = RunClock.from_spark(spark)
    handler = run_case_stream(spark, data_dir(FOLDER), data_dir(FOLDER), os.path.join(root, "estado"),
                              os.path.join(root, "ckpt"), clock, pages=(QUEUE,), file_glob="acciones.parquet")
    streamed = handler.current_page(QUEUE)
    final = handler.t.replace(gestiones=handler.current_cases(), compromisos=handler.current_promises(),
                              contactos=handler.current_contacts())
    assert as_set(streamed) == as_set(wl.work_queue(final, clock))
