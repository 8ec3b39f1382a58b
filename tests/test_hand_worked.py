"""One small, hand-worked day of collection work: queues, boards, histories and notices (all rows are made up)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from moraflow import schemas
from moraflow.operators import actions as ac
from moraflow.operators import notices as nt
from moraflow.operators import portfolio as pf
from moraflow.operators import productivity as pr
from moraflow.operators import reconcile as rc
from moraflow.operators import worklist as wl
from tests.test_rules import CLOCK, NOW, T, case, frame, overdue, promise, world

DAY = dt.timedelta(days=1)


def contact(cid, folio, when, **kw):
    return dict(id=cid, folio=folio, fecha=when, creado_en=when, **kw)


@pytest.fixture(scope="module")
def day(spark):
    """1: warning ran out; 2: promise due today and one tomorrow; 3: action due; 4: warning candidate; 5: silent; 6: cured."""
    return world(
        spark,
        expedientes=[dict(folio="1", nombre_cliente="Ana Ruiz", mensualidad=Decimal(50), importado_en=NOW)],
        saldos_vencidos=[overdue("1", 4, "900", cliente="A. Ruiz"), overdue("4", 3, "300", cliente="Cruz"), overdue("5", 1, "80"), overdue("6", 2, "10")],
        gestiones=[
            case("1", "carta_precancelacion", fecha_carta=T - 10 * DAY, cobrador="Eva", prox_accion="Llamar", prox_fecha=T),
            case("3", "contactado", prox_accion="Visitar", prox_fecha=T - DAY, cobrador="Leo"),
            case("6", "regularizado", cobrador="Leo"),
        ],
        compromisos=[promise("p1", "2", T, agente="Eva", notas="en caja"), promise("p2", "2", T + DAY, agente="Eva"), promise("p3", "2", T, "cumplido")],
        contactos=[contact("c1", "4", NOW - DAY, tipo="WhatsApp", agente="Eva"), contact("c2", "4", NOW - 2 * DAY, tipo="penalizacion", agente="Eva"),
                   contact("c3", "9", NOW - 2 * DAY, tipo="morosidad", agente="Eva"), contact("c4", "9", NOW - 2 * DAY, tipo="morosidad", agente="Eva")],
        perfiles=[dict(id="e", nombre="Eva", rol="cobrador", activo=True, creado_en=NOW), dict(id="x", nombre="Leo", rol="cobrador", activo=False, creado_en=NOW)],
        pagos=[dict(id=n, folio="2", monto_pagado=Decimal(a), fecha_comprobante=d, importado_en=NOW)
               for n, (a, d) in enumerate([(5, None), (6, T), (-1, T), (0, T), (7, T - DAY), (8, T - 9 * DAY), (9, T - 8 * DAY), (3, T - 7 * DAY)])],
    )


def test_queue_of_the_day(day):
    rows = {(r.tipo_item, r.folio, r.prioridad, r.fecha, r.monto, r.agente, r.cliente) for r in wl.work_queue(day, CLOCK).collect()}
    assert rows == {
        ("enviar_rescision", "1", 1, dt.date(2025, 6, 27), Decimal(900), "Eva", "Ana Ruiz"),
        ("compromiso", "2", 2, T, Decimal(100), "Eva", None), ("recordatorio_compromiso", "2", 3, T + DAY, Decimal(100), "Eva", None),
        ("accion", "3", 4, T - DAY, None, "Leo", None), ("enviar_precarta", "4", 5, None, Decimal(300), None, "Cruz"),
        ("seguimiento", "5", 6, None, Decimal(80), None, None),
    }


def test_counts_and_views_of_the_queue(day):
    queue = wl.work_queue(day, CLOCK)
    assert {tuple(r) for r in wl.queue_counts(wl.queue_items(day, CLOCK)).collect()} == {tuple(r) for r in wl.queue_counts(queue).collect()}
    assert [r.folio for r in wl.ranked_queue(queue).orderBy("posicion").collect()] == ["1", "2", "2", "3", "4", "5"]
    assert {r.folio for r in wl.agent_queue(queue, "Eva").collect()} == {"1", "2", "4", "5"}
    assert {(r.tipo_item, r.prioridad) for r in wl.work_queue_basic(day, CLOCK).collect()} == {
        ("enviar_rescision", 1), ("compromiso", 2), ("accion", 3), ("enviar_precarta", 4), ("seguimiento", 5)}
    assert {(r.tipo_item, r.folio, r.estado) for r in wl.due_today(day.gestiones, day.compromisos, T).collect()} == {
        ("accion", "1", "hoy"), ("accion", "3", "vencida"), ("compromiso", "2", "hoy")}


def test_board_and_productivity(day):
    worked = pr.accounts_worked_today(day.contactos, T - DAY, "America/Mexico_City")
    board = pr.agent_daily_board(day.perfiles, wl.queue_items(day, CLOCK), worked).collect()
    assert [tuple(r) for r in board] == [("e", "Eva", 3, 2, 5, 1, 10)]
    assert {tuple(r) for r in pr.agent_productivity(day.contactos).collect()} == {("Eva", dt.date(2025, 6, 29), 2, 3)}


def test_portfolio_leaves_closed_cases_out(day):
    rows = pf.overdue_portfolio(day.saldos_vencidos, day.expedientes, day.gestiones).collect()
    assert {(r.folio, r.nivel_riesgo, r.mensualidad, r.cobrador) for r in rows} == {
        ("1", "critico", Decimal(50), "Eva"), ("4", "alto", None, None), ("5", "bajo", None, None)}
    assert [r.folio for r in rc.relapse_alerts(day.gestiones, day.saldos_vencidos).collect()] == ["6"]
    assert {tuple(r) for r in rc.last_contact(day.saldos_vencidos, day.contactos).collect()} == {
        ("1", None), ("4", dt.date(2025, 6, 30)), ("5", None), ("6", None)}


def test_history_of_snapshots_skips_missing_days(spark):
    made = [dict(fecha=T - n * DAY, total_vencido=Decimal(v), expedientes_vencidos=k, total_cartera=None, creado_en=NOW) for n, v, k in ((5, 10, 3), (1, 4, 5))]
    rows = rc.portfolio_history(frame(spark, schemas.SNAPSHOTS_CARTERA, made)).orderBy("fecha").collect()
    assert [tuple(r)[1:] for r in rows] == [(None,) * 5, (T - 5 * DAY, 4, Decimal(-6), 2, None)]


def test_notice_paths_and_case_changes(spark, day):
    folios = spark.createDataFrame([("1",)], "folio string")
    paths = nt.notice_paths(folios.limit(0), folios, day.expedientes, day.saldos_vencidos).collect()
    assert [tuple(r) for r in paths] == [("1", "rescision", "1/Rescision_1_Ana_Ruiz")]
    notices = spark.createDataFrame([("4", T + 7 * DAY)], "folio string, fecha_limite date")
    change = nt.issue_warnings(notices, day.gestiones, "Sistema", NOW, T).first()
    assert (change.estatus, change.fecha_carta, change.prox_fecha, change.cobrador) == ("carta_precancelacion", T, T + 7 * DAY, "Sistema")
    ended = nt.issue_terminations(folios, day.gestiones, "Sistema", NOW, T).first()
    assert (ended.estatus, ended.fecha_aviso_final, ended.cobrador) == ("rescindido", T, "Eva")


def test_roster_is_refused_when_an_account_matches_twice(spark, day):
    users = spark.createDataFrame([("e", "eva@x.mx", NOW), ("n", "new@x.mx", NOW)], schemas.USUARIOS)
    roster = [("eva@x.mx", "Eva M", "admin"), ("new@x.mx", "Nia", "cobrador"), ("NEW@x.mx", "No", "admin")]
    merge = lambda rows: ac.merge_staff_roster(day.perfiles, users, spark.createDataFrame(rows, schemas.PLANTILLA), NOW)
    assert {(r.id, r.nombre, r.rol, r.activo) for r in merge(roster).collect()} == {
        ("e", "Eva M", "admin", True), ("x", "Leo", "cobrador", False), ("n", "Nia", "cobrador", True)}
    assert merge([*roster, roster[0]]).where(F.col("id") == "e").first().nombre == "Eva"
