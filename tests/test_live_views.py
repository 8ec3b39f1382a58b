"""Collectors' pages kept by the stream equal those of the batch jobs, across stops and days, and batches read few files."""

import datetime as dt
import os
import re
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from moraflow import schemas
from moraflow.operators import actions as ac
from moraflow.operators import portfolio as pf
from moraflow.operators import productivity as pr
from moraflow.operators import reconcile as rc
from moraflow.operators import worklist as wl
from moraflow.plans import jobs, runs
from moraflow.policy import Policy, RunClock
from moraflow.sources.tables import Tables, publish_table, read_stored, table_path
from moraflow.streaming.case_stream import PORTFOLIO, QUEUE, UPCOMING, CaseStateStream, scheduled_items
from moraflow.streaming.versioned import VersionedTable
from tests.conftest import data_dir
from tests.test_runs import as_set


def test_pages_equal_the_batch_jobs_after_a_stop(spark, scratch_dir):
    stored, clock = data_dir("sf0.001"), RunClock.from_spark(spark)
    t = Tables(spark, stored)
    log = t.acciones.cache()
    grown = f"{scratch_dir},{stored}"
    log.where("hash(action_id) % 2 = 0").coalesce(1).write.parquet(table_path(scratch_dir, "acciones"))
    state = os.path.join(scratch_dir, "estado")
    runs.run_live(spark, grown, state, clock)
    log.where("hash(action_id) % 2 != 0").coalesce(1).write.mode("append").parquet(table_path(scratch_dir, "acciones"))
    live = runs.run_live(spark, grown, state, clock)

    done = ac.apply_action_log(t.gestiones, t.compromisos, t.acciones, t.perfiles)
    promises, audit = rc.verify_promises(done["compromisos"], t.pagos, clock)
    contacts = t.contactos.select(*rc.CONTACTOS_COLUMNS).unionByName(done["audit"]).unionByName(audit)
    after = t.replace(gestiones=done["gestiones"], compromisos=promises, contactos=contacts)
    assert as_set(live.current_page(QUEUE)) == as_set(wl.work_queue(after, clock))
    assert as_set(live.current_page(PORTFOLIO)) == as_set(pf.overdue_portfolio(t.saldos_vencidos, t.expedientes, after.gestiones))
    assert as_set(live.current_page(UPCOMING)) == as_set(scheduled_items(after.gestiones, promises, clock.business_date))
    tomorrow = RunClock.at(clock.now + dt.timedelta(days=1))
    later = CaseStateStream(Tables(spark, grown), f"{state}/estado", tomorrow, pages=(QUEUE, PORTFOLIO, UPCOMING))
    assert as_set(later.current_page(UPCOMING)) == as_set(scheduled_items(after.gestiones, promises, tomorrow.business_date))
    pages = read_stored(spark, f"{state}/actual", "paginas")
    worked = pr.accounts_worked_today(contacts, clock.business_date, Policy().business_zone)
    assert as_set(pages.where("vista = 'meta'").select("agente", "cuentas")) == as_set(worked.select("agente", "expedientes_gestionados"))


def test_a_batch_reads_only_the_buckets_it_touches(spark, scratch_dir):
    t = Tables(spark, data_dir("sf0.01"))
    stream = CaseStateStream(t, scratch_dir, RunClock.from_spark(spark), buckets=16)
    every, some = stream.base.rows("gestiones"), stream.base.rows("gestiones", [3, 5])

    def files_read(rows):
        plan = rows._jdf.queryExecution().executedPlan()
        plan.execute()
        return plan.collectLeaves().head().metrics().apply("numFiles").value()

    of_both = [file for file in every.inputFiles() if "/bucket=3/" in file or "/bucket=5/" in file]
    assert files_read(every) == len(every.inputFiles()) > 8
    assert 0 < files_read(some) == len(of_both)
    assert 0 < some.count() < every.count() == t.gestiones.count()


def test_merged_batches_give_the_same_table(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("moraflow.streaming.versioned.MERGED", 2)
    table = VersionedTable(spark, scratch_dir, "t", "k")
    base = spark.createDataFrame([(k, "old") for k in range(6)], "k int, v string")
    for batch, keys in enumerate([[0, 1], [1, 2], [2, 3], [9], [0]]):
        rows = spark.createDataFrame([(k, f"b{batch}") for k in keys if k != 3], "k int, v string")
        for _ in range(2):  # a batch may run again
            table.write(rows, spark.createDataFrame([(k,) for k in keys], "k int"), batch)
    assert {tuple(r) for r in table.current(base).collect()} == {(0, "b4"), (1, "b1"), (2, "b2"), (4, "old"), (5, "old"), (9, "b3")}
    assert {tuple(r) for r in table.current(base, 1).collect()} == {(0, "b0"), (1, "b1"), (2, "b1"), (3, "old"), (4, "old"), (5, "old")}


def test_receipts_are_kept_with_the_payments(spark, scratch_dir):
    payments = Tables(spark, data_dir("sf0.001")).pagos
    publish_table(payments, scratch_dir, "pagos")
    kept = Tables(spark, scratch_dir).receipts
    assert all("/pagos.recibos/" in file for file in kept.inputFiles())
    assert as_set(kept) == as_set(Tables(spark, data_dir("sf0.001")).receipts)
    newer = payments.where(F.col("id") % 2 == 0)
    publish_table(newer, scratch_dir, "pagos")
    assert as_set(Tables(spark, scratch_dir).receipts) == as_set(Tables(spark, "", {"pagos": newer}).receipts)


def _small_tables(spark, clock):
    """A paid promise, one that is due later, and an action, all made up for the tests."""
    day, made = clock.business_date, clock.now - dt.timedelta(days=3)
    promise = {"monto": Decimal(10), "estatus": "pendiente", "creado_en": made, "verificado": False}
    rows = {
        "compromisos": [promise | {"id": "p1", "folio": "F1", "fecha_compromiso": day},
                        promise | {"id": "p2", "folio": "F2", "fecha_compromiso": day + dt.timedelta(days=5)}],
        "pagos": [{"id": 1, "folio": "F1", "fecha_comprobante": day - dt.timedelta(days=1), "monto_pagado": Decimal(10)}],
        "acciones": [{"action_id": "a1", "folio": "F1", "ts": clock.now, "kind": "contact", "actor": "nobody"}],
    }
    kinds = {name: StructType([StructField(f.name, f.dataType) for f in kind]) for name, kind in schemas.TABLES.items()}
    return {name: spark.createDataFrame(rows.get(name, []), kind).coalesce(1) for name, kind in kinds.items()}


def test_payments_are_summed_once_a_batch(spark, scratch_dir, monkeypatch):
    ledgers, build = [], CaseStateStream._ledger
    monkeypatch.setattr(CaseStateStream, "_ledger", lambda *given: ledgers.append(1) or build(*given))
    clock = RunClock.from_spark(spark)
    t = Tables(spark, scratch_dir, _small_tables(spark, clock))
    stream = CaseStateStream(t, scratch_dir, clock, pages=(QUEUE,))
    assert len(ledgers) == 1
    stream.process(t.acciones, 0)
    assert len(ledgers) == 2
    assert sorted(p.estatus for p in stream.current_promises().collect()) == ["cumplido", "pendiente"]
    assert stream.current_contacts().count() == 1


def test_served_pages_are_the_published_ones(spark, scratch_dir):
    for name, rows in _small_tables(spark, RunClock.from_spark(spark)).items():
        rows.write.parquet(table_path(scratch_dir, name))
    pages = jobs.serve_live_views(spark, scratch_dir)
    assert pages.inputFiles() and all("/actual/paginas" in file for file in pages.inputFiles())
    assert [(p.vista, p.folio) for p in pages.where("vista = 'proximas'").collect()] == [(UPCOMING, "F2")]


def test_a_batch_screens_the_action_log_once(spark, scratch_dir, monkeypatch):
    clock, plans, write = RunClock.from_spark(spark), [], VersionedTable.write

    def noted(table, rows, *rest):
        plans.append(rows._jdf.queryExecution().optimizedPlan().collectLeaves().toString())
        write(table, rows, *rest)

    monkeypatch.setattr(VersionedTable, "write", noted)
    t = Tables(spark, scratch_dir, _small_tables(spark, clock))
    CaseStateStream(t, scratch_dir, clock, pages=(QUEUE, PORTFOLIO, UPCOMING)).process(t.acciones, 0)
    assert len(plans) == 6
    assert not [plan for plan in plans if re.search(r"Relation \[[^\]]*promise_id[^\]]*\] parquet", plan)]
