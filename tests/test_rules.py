"""Boundary cases worked out by hand, on small rows built here (names and amounts are made up)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from moraflow import schemas
from moraflow.operators import actions as ac
from moraflow.operators import portfolio as pf
from moraflow.operators import productivity as pr
from moraflow.operators import reconcile as rc
from moraflow.operators import worklist as wl
from moraflow.policy import RunClock
from moraflow.sources.tables import Tables

UTC = dt.timezone.utc
NOW = dt.datetime(2025, 7, 1, 3, 0, tzinfo=UTC)
CLOCK = RunClock.at(NOW)
T = CLOCK.business_date


def frame(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def world(spark, **rows):
    frames = {name: frame(spark, schemas.TABLES[name], rows.get(name, [])) for name in schemas.TABLES}
    return Tables(spark, "unused", frames)


def case(folio, estatus, **kw):
    return dict(folio=folio, estatus=estatus, updated_at=NOW, **kw)


def overdue(folio, n, monto="100.00", **kw):
    return dict(folio=folio, parcialidades_vencidas=n, monto_vencido=Decimal(monto), importado_en=NOW, **kw)


def promise(pid, folio, due, estatus="pendiente", monto="100.00", created=dt.datetime(2025, 6, 1, tzinfo=UTC), **kw):
    return dict(id=pid, folio=folio, fecha_compromiso=due, monto=None if monto is None else Decimal(monto),
                estatus=estatus, creado_en=created, verificado=False, **kw)


def rule_rows(spark, rule, **rows):
    return wl.queue_rules(world(spark, **rows), CLOCK, rules=(rule,)).collect()


def test_risk_tiers(spark):
    sv = frame(spark, schemas.SALDOS_VENCIDOS, [overdue(str(i), n) for i, n in enumerate([None, 0, 1, -1, 2, 3, 4, 9])])
    tiers = [r["nivel_riesgo"] for r in pf.risk_tiers(sv).orderBy(pf.F.col("folio").cast("int")).collect()]
    assert tiers == ["bajo", "bajo", "bajo", "bajo", "medio", "alto", "critico", "critico"]


def test_search_compares_folio_as_stored(spark):
    sv = frame(spark, schemas.SALDOS_VENCIDOS, [overdue("AB1", 5, cliente="Cliente X", unidad="Mz 1"),
                                                 overdue("X2", 5, cliente="Cliente Y", unidad="Lote AB1")])
    port = pf.overdue_portfolio(sv, frame(spark, schemas.EXPEDIENTES, []), frame(spark, schemas.GESTIONES, []))
    assert [r["folio"] for r in pf.search_portfolio(port, "AB1").collect()] == ["X2"]


def test_termination_deadline_and_hidden_action(spark):
    gest = [case("1", "carta_precancelacion", fecha_carta=dt.date(2025, 6, 23), prox_accion="Llamar",
                 prox_fecha=dt.date(2025, 6, 30)),
            case("2", "carta_precancelacion", fecha_carta=dt.date(2025, 6, 24), prox_accion="Llamar",
                 prox_fecha=dt.date(2025, 6, 30))]
    q1 = rule_rows(spark, 1, gestiones=gest)
    assert [(r["folio"], r["fecha"], r["estado"]) for r in q1] == [("1", dt.date(2025, 6, 30), "vencida")]
    assert [r["folio"] for r in rule_rows(spark, 4, gestiones=gest)] == ["2"]


def test_promise_days(spark):
    com = [promise("a", "1", dt.date(2025, 6, 29)), promise("b", "1", dt.date(2025, 6, 30)),
           promise("c", "1", dt.date(2025, 7, 1)), promise("d", "1", dt.date(2025, 7, 2))]
    due = {r["fecha"]: r["estado"] for r in rule_rows(spark, 2, compromisos=com)}
    assert due == {dt.date(2025, 6, 29): "vencida", dt.date(2025, 6, 30): "hoy"}
    assert [r["fecha"] for r in rule_rows(spark, 3, compromisos=com)] == [dt.date(2025, 7, 1)]


def test_warning_candidates(spark):
    sv = [overdue("1", 3), overdue("2", 3), overdue("3", 3), overdue("4", 2)]
    gest = [case("2", "plan_pagos"), case("3", "contactado", fecha_carta=dt.date(2025, 1, 1))]
    assert [r["folio"] for r in rule_rows(spark, 5, saldos_vencidos=sv, gestiones=gest)] == ["1"]


def test_followup_silence_is_counted_in_utc_days(spark):
    sv = [overdue("1", 1), overdue("2", 1), overdue("3", 1), overdue("4", 1)]
    con = [dict(id="c1", folio="1", fecha=dt.datetime(2025, 6, 23, 23, tzinfo=UTC), creado_en=NOW),
           dict(id="c2", folio="2", fecha=dt.datetime(2025, 6, 24, 1, tzinfo=UTC), creado_en=NOW)]
    com = [promise("p", "4", dt.date(2026, 1, 1))]
    rows = {r["folio"]: r["descripcion"] for r in rule_rows(spark, 6, saldos_vencidos=sv, contactos=con, compromisos=com)}
    assert set(rows) == {"1", "3"}
    assert rows["1"] == "Sin contacto desde el 23/06/2025 — dar seguimiento"


def pay(pid, folio, day, amount):
    return dict(id=pid, folio=folio, fecha_comprobante=day, monto_pagado=Decimal(amount), importado_en=NOW)


def test_verification_boundaries(spark):
    d = dt.date(2025, 6, 10)
    pagos = [pay(1, "A", d, "60.00"), pay(2, "A", d, "40.00"), pay(3, "B", d, "99.99"), pay(4, "C", d, "0.01"),
             pay(5, "E", d, "100.00"), pay(6, "F", dt.date(2025, 5, 31), "500.00"), pay(7, "G", d, "100.00"),
             pay(8, "G", d, "-100.00")]
    com = [promise("a", "A", d), promise("b", "B", d), promise("c", "C", d, monto=None),
           promise("d", "D", d, monto=None), promise("e1", "E", d), promise("e2", "E", d), promise("f", "F", d),
           promise("g", "G", d)]
    t = world(spark, pagos=pagos, compromisos=com)
    next_com, audit = rc.verify_promises(t.compromisos, t.pagos, CLOCK)
    status = {r["id"]: r["estatus"] for r in next_com.collect()}
    assert status == {"a": "cumplido", "b": "pendiente", "c": "cumplido", "d": "pendiente", "e1": "cumplido",
                      "e2": "cumplido", "f": "pendiente", "g": "cumplido"}
    assert audit.count() == 5


def test_stale_actions(spark):
    ges = frame(spark, schemas.GESTIONES, [
        case("1", "rescindido", prox_accion="DAR DE BAJA x", prox_fecha=T),
        case("2", "regularizado", prox_accion="Llamar", prox_fecha=T),
        case("3", "rescindido", prox_accion="  dar de baja", prox_fecha=T),
        case("4", "regularizado", prox_fecha=T),
        case("5", "Regularizado", prox_accion="Llamar", prox_fecha=T)])
    out = {r["folio"]: (r["prox_accion"], r["prox_fecha"]) for r in rc.clear_stale_actions(ges, NOW).collect()}
    assert out == {"1": ("DAR DE BAJA x", T), "2": (None, None), "3": (None, None), "4": (None, T),
                   "5": ("Llamar", T)}


def test_first_actor_owns_and_last_actor_updates(spark):
    staff = [dict(id="1", nombre="agent_0", rol="cobrador", activo=True, creado_en=NOW),
             dict(id="2", nombre="agent_1", rol="cobrador", activo=True, creado_en=NOW)]
    acts = [dict(action_id="x1", ts=dt.datetime(2025, 7, 1, 10, tzinfo=UTC), folio="9", actor="agent_0",
                 kind="schedule", texto="Llamar", fecha=dt.date(2025, 7, 5)),
            dict(action_id="x2", ts=dt.datetime(2025, 7, 1, 11, tzinfo=UTC), folio="9", actor="agent_1",
                 kind="status", estatus="regularizado")]
    t = world(spark, perfiles=staff, acciones=acts, gestiones=[case("9", "contactado", cobrador="")])
    out = ac.apply_action_log(t.gestiones, t.compromisos, t.acciones, t.perfiles)["gestiones"].first()
    assert (out["cobrador"], out["updated_by"], out["prox_accion"], out["estatus"]) == (
        "agent_0", "agent_1", None, "regularizado")


def test_utc_and_local_days_of_one_contact(spark):
    con = frame(spark, schemas.CONTACTOS, [dict(id="1", folio="1", fecha=NOW, tipo="morosidad", agente="a",
                                                creado_en=NOW)])
    assert pr.agent_productivity(con).first()["dia"] == dt.date(2025, 7, 1)
    assert pr.accounts_worked_today(con, T, "America/Mexico_City").first()["expedientes_gestionados"] == 1


@pytest.mark.parametrize("tiers,expected", [
    (["critico"] + ["bajo"] * 7, {"critico": (1, 13), "alto": (0, 0), "medio": (0, 0), "bajo": (7, 88)}),
    ([], {"critico": (0, 0), "alto": (0, 0), "medio": (0, 0), "bajo": (0, 0)}),
])
def test_risk_distribution(spark, tiers, expected):
    rows = [dict(folio=str(i), nivel_riesgo=t) for i, t in enumerate(tiers)]
    port = spark.createDataFrame([(r["folio"], r["nivel_riesgo"]) for r in rows], "folio string, nivel_riesgo string")
    got = {r["nivel_riesgo"]: (r["n"], r["pct"]) for r in pf.risk_distribution(port).collect()}
    assert got == expected


def test_mark_by_id_names_the_promise_due_date(spark):
    staff = [dict(id="1", nombre="agent_0", rol="cobrador", activo=True, creado_en=NOW)]
    acts = [dict(action_id="m1", ts=dt.datetime(2025, 7, 2, tzinfo=UTC), folio="5", actor="agent_0", kind="resolve",
                 estatus="cumplido", promise_id="p1")]
    t = world(spark, perfiles=staff, acciones=acts, compromisos=[promise("p1", "5", dt.date(2025, 6, 20))])
    audit = ac.apply_action_log(t.gestiones, t.compromisos, t.acciones, t.perfiles)["audit"]
    notes = [r["descripcion"] for r in audit.filter(F.col("tipo") == "Compromiso").collect()]
    assert notes == ["Compromiso del 20/06/2025 marcado como cumplido"]
