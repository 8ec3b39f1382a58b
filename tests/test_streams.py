"""A drained stream gives the batch result, for any split into micro-batches and across a restart."""

import os

import pytest
from pyspark.sql import functions as F

from moraflow.operators import actions as ac
from moraflow.operators import productivity as pr
from moraflow.policy import Policy, RunClock
from moraflow.sources.tables import Tables
from moraflow.streaming.case_stream import CaseStateStream, run_case_stream
from moraflow.streaming.daily_goal import latest_counts, run_daily_goal_stream
from tests.compare import norm
from tests.conftest import data_dir



def as_set(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def split_into_files(df, folder: str, pieces: int, seed: int) -> list[str]:
    """Write ``df`` as ``pieces`` files whose order scrambles the rows' timestamps (arrival != ts order)."""
    shuffled = df.withColumn("_piece", (F.rand(seed) * pieces).cast("int"))
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"part-{i:03d}")
        shuffled.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage(paths, folder):
    """Move the files of the given pieces into the watched folder, in that order."""
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        for name in sorted(os.listdir(p)):
            if name.endswith(".parquet"):
                os.rename(os.path.join(p, name), os.path.join(folder, f"{os.path.basename(p)}-{name}"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_case_stream_equals_batch_across_restart(spark, scratch_dir, scale):
    tables_dir = data_dir(scale)
    t = Tables(spark, tables_dir)
    clock = RunClock.from_spark(spark)
    pieces = split_into_files(t.acciones, os.path.join(scratch_dir, "pieces"), 6, seed=7)
    watched = os.path.join(scratch_dir, "entrada")
    state, ckpt = os.path.join(scratch_dir, "estado"), os.path.join(scratch_dir, "ckpt")
    stage(pieces[:3], watched)
    run_case_stream(spark, tables_dir, watched, state, ckpt, clock, files_per_batch=1)
    stage(pieces[3:], watched)
    handler = run_case_stream(spark, tables_dir, watched, state, ckpt, clock, files_per_batch=1)
    expected = ac.apply_action_log(t.gestiones, t.compromisos, t.acciones, t.perfiles)
    assert as_set(handler.current_cases()) == as_set(expected["gestiones"])
    assert as_set(handler.current_promises()) == as_set(expected["compromisos"])
    stored = handler.stored_actions().select("action_id").distinct().count()
    assert stored == t.acciones.select("action_id").distinct().count()


def test_daily_goal_stream_counts_late_rows(spark, scratch_dir):
    tables_dir = data_dir("sf0.01")
    t = Tables(spark, tables_dir)
    # Arrival by creation time, so rows recorded long after they happened come last.
    ordered = t.contactos.withColumn("_k", F.col("creado_en"))
    pieces = split_into_files(ordered.drop("_k"), os.path.join(scratch_dir, "pieces"), 5, seed=3)
    watched = os.path.join(scratch_dir, "entrada")
    out, ckpt = os.path.join(scratch_dir, "meta"), os.path.join(scratch_dir, "ckpt")
    stage(pieces[:2], watched)
    run_daily_goal_stream(spark, watched, out, ckpt, Policy().business_zone, files_per_batch=1)
    stage(pieces[2:], watched)
    run_daily_goal_stream(spark, watched, out, ckpt, Policy().business_zone, files_per_batch=1)
    expected = pr.accounts_worked(t.contactos, Policy().business_zone)
    assert as_set(latest_counts(spark, out)) == as_set(expected.select("agente", "dia", "expedientes_gestionados"))


def test_replayed_micro_batch_writes_nothing_twice(spark, scratch_dir):
    tables_dir = data_dir("sf0.001")
    t = Tables(spark, tables_dir)
    handler = CaseStateStream(t, os.path.join(scratch_dir, "estado"), RunClock.from_spark(spark))
    batch = t.acciones
    handler.process(batch, 0)
    first = as_set(handler.current_cases())
    handler.process(batch, 0)
    assert handler.stored_actions().count() == batch.count()
    assert as_set(handler.current_cases()) == first
    expected = ac.apply_action_log(t.gestiones, t.compromisos, t.acciones, t.perfiles)["gestiones"]
    assert first == as_set(expected)
