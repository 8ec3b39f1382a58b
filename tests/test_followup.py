"""Outcome reports on a few hand-worked rows, made up for the test."""

import datetime as dt
from decimal import Decimal

from moraflow.operators import followup as fu
from moraflow.sources.workbooks import decode_workbooks, workbook_faults
from tests.xlsx_writer import write_xlsx

ZONE = "America/Mexico_City"


def rows(frame):
    return {tuple(r) for r in frame.collect()}


def test_workload_groups_accounts_without_an_owner(spark):
    portfolio = spark.createDataFrame(
        [("Ana", "10.50"), ("Ana", None), ("Ana ", "1"), ("", "2"), (None, "3")], "cobrador string, monto_vencido string"
    ).selectExpr("cobrador", "cast(monto_vencido as decimal(18,2)) monto_vencido")
    assert rows(fu.collector_workload(portfolio)) == {("Ana", 2, Decimal("10.50")), ("Ana ", 1, Decimal(1)), (None, 2, Decimal(5))}


def test_promise_outcomes_use_the_local_month(spark):
    made = [("Ana", "2025-07-01 03:00:00", "cumplido"), ("Ana", "2025-06-02 12:00:00", "descartado"), ("Ana", "2025-07-01 07:00:00", "pendiente"),
            (None, "2025-07-09 00:00:00", "incumplido")]
    promises = spark.createDataFrame(made, "agente string, creado_en string, estatus string").selectExpr("agente", "timestamp(creado_en) creado_en", "estatus")
    june, july = dt.date(2025, 6, 1), dt.date(2025, 7, 1)
    assert rows(fu.promise_outcomes(promises, ZONE)) == {("Ana", june, 2, 1, 0, 0), ("Ana", july, 1, 0, 0, 1), (None, july, 1, 0, 1, 0)}


def test_collections_count_each_date_in_its_month(spark):
    lines = [("2025-01-31", "100", "2025-02-01", "40"), ("2025-02-10", "50", None, "9"), (None, "7", "2025-02-11", "-5"), (None, None, None, None)]
    payments = spark.createDataFrame(lines, "a string, b string, c string, d string").selectExpr(
        "date(a) fecha_amortizacion", "cast(b as decimal(18,2)) monto_a_pagar", "date(c) fecha_comprobante", "cast(d as decimal(18,2)) monto_pagado")
    assert rows(fu.monthly_collections(payments)) == {
        (dt.date(2025, 1, 1), Decimal(100), Decimal(0), Decimal(0)), (dt.date(2025, 2, 1), Decimal(50), Decimal(40), Decimal(-5))}


def test_warning_outcomes(spark):
    # Tuesday 2025-06-03, 20:00 local time, is already Wednesday in UTC; the period ends on the Tuesday after.
    register = spark.createDataFrame(
        [("w1", "7", "precancelacion", "2025-06-04 02:00:00"), ("w2", "7", "precancelacion", "2025-06-20 18:00:00"),
         ("t1", "7", "rescision", "2025-06-12 18:00:00"), ("w3", "8", "precancelacion", "2025-06-20 18:00:00")],
        "id string, folio string, tipo string, en string").selectExpr("id", "folio", "tipo", "timestamp(en) generada_en")
    payments = spark.createDataFrame(
        [("7", "2025-06-03", 5), ("7", "2025-06-10", 6), ("7", "2025-06-10", 6), ("7", "2025-06-11", 90), ("7", "2025-06-05", -4), ("07", "2025-06-05", 80)],
        "folio string, dia string, monto int").selectExpr("folio", "date(dia) fecha_comprobante", "cast(monto as decimal(18,2)) monto_pagado")
    day = lambda d: dt.date(2025, 6, d)
    assert rows(fu.warning_outcomes(register, payments, ZONE, 5)) == {
        ("w1", "7", day(3), day(10), Decimal(17), day(12)), ("w2", "7", day(20), day(27), Decimal(0), None), ("w3", "8", day(20), day(27), Decimal(0), None)}


def test_contacts_saved_twice(spark):
    one, two = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    saved = [("b", "7", one, None, "x", None, one), ("a", "7", one, None, "x", None, one), ("c", "7", one, "", "x", None, two), ("d", "7", one, None, "x", None, two)]
    contacts = spark.createDataFrame(saved, "id string, folio string, fecha timestamp, tipo string, descripcion string, agente string, creado_en timestamp")
    found = fu.dedupe_contacts(contacts)
    assert rows(found.select("id", "tipo", "copias")) == {("a", None, 3), ("c", "", 1)}
    assert rows(fu.dedupe_contacts(found.drop("copias")).select("copias")) == {(1,)}


def test_workbooks_decode_apart_and_faults_are_told(spark, scratch_dir):
    files = []
    for n in range(12):
        path = f"{scratch_dir}/{n}.xlsx"
        write_xlsx(path, ["Folio ", "Monto"], [[f" {n}", 1234.5], [None, None], ["x", 1e-7]] if n else [])
        with open(path, "rb") as file:
            files.append((f"f{n}", n, file.read()))
    files.append(("bad", 99, b"no workbook"))
    table = spark.createDataFrame(files, "file string, file_seq long, content binary")
    found = decode_workbooks(table)
    assert found.rdd.getNumPartitions() > 1
    assert {(r.file, r.row_no, r.cells["Folio "], r.cells["Monto"]) for r in found.collect()} == {
        x for n in range(1, 12) for x in ((f"f{n}", 2, f" {n}", "1234.5"), (f"f{n}", 4, "x", "0.0000001"))}
    assert rows(workbook_faults(table)) == {("f0", "vacio"), ("bad", "ilegible")}


def test_contacts_followed_by_a_payment(spark):
    # Monday 2025-06-30: contacts up to the 23rd count. Late in the evening local time it is the next day in UTC.
    saved = [("a", "7", "2025-06-11 02:00:00", "Llamada"), ("b", "7", "2025-06-11 02:00:00", "Llamada"), ("c", "7", "2025-06-01 18:00:00", "Llamada"),
             ("d", "8", "2025-06-10 18:00:00", None), ("e", "7", "2025-06-24 18:00:00", "Llamada")]
    contacts = spark.createDataFrame(saved, "id string, folio string, en string, tipo string").selectExpr(
        "id", "folio", "timestamp(en) fecha", "tipo", "string(null) descripcion", "string(null) agente", "timestamp(en) creado_en")
    receipts = spark.createDataFrame([("7", dt.date(2025, 6, 17)), ("7", dt.date(2025, 6, 9)), ("08", dt.date(2025, 6, 10))], "folio string, dia date")
    assert rows(fu.contact_response(contacts, receipts, dt.date(2025, 6, 30), ZONE)) == {("Llamada", 2, 1, 50.0), (None, 1, 0, 0.0)}


def test_each_receipt_answers_few_spans_of_days(spark):
    start = dt.date(1969, 12, 20)  # spans before 1970 have numbers below nought
    paid = {"7": [0, 5, 21, 22, 40], "8": [13], None: [9]}
    day = lambda n: start + dt.timedelta(days=n)
    receipts = spark.createDataFrame([(folio, day(n)) for folio, held in paid.items() for n in held], "folio string, dia date")
    assert fu.receipts_by_span(receipts, 7).count() <= 2 * receipts.count()
    told = [(f"{folio} {n}", folio, dt.datetime.combine(day(n), dt.time(18)), f"{folio} {n}") for folio in ("7", "8", "9", None) for n in range(45)]
    contacts = spark.createDataFrame(told, "id string, folio string, fecha timestamp, tipo string").selectExpr(
        "*", "string(null) descripcion", "string(null) agente", "fecha creado_en")
    found = fu.contact_response(contacts, receipts, day(44), ZONE)
    want = {(f"{folio} {n}", int(folio is not None and any(n <= m <= n + 7 for m in paid.get(folio, [])))) for folio in ("7", "8", "9", None) for n in range(38)}
    assert rows(found.select("tipo", "con_pago")) == want


def test_notices_and_cases_that_disagree(spark):
    day = lambda d: dt.date(2025, 6, d)
    register = spark.createDataFrame(
        [("1", "precancelacion", 3, "p"), ("2", "precancelacion", 3, None), ("2", "precancelacion", 3, "p"), ("3", "precancelacion", 3, "p"),
         ("4", "precancelacion", 3, "p"), ("5", "rescision", 3, None), ("5", "rescision", 2, "p"), ("6", "otra", 3, None), ("9", "rescision", 3, "p")],
        "folio string, tipo string, d int, archivo_path string").selectExpr("folio", "tipo", "timestamp(make_date(2025, 6, d)) + interval 18 hours generada_en", "archivo_path")
    cases = spark.createDataFrame(
        [("1", day(3), None), ("2", day(3), None), ("3", day(4), None), ("4", None, None), ("5", None, day(3)), ("6", None, None), ("7", day(5), day(6))],
        "folio string, fecha_carta date, fecha_aviso_final date")
    assert rows(fu.audit_notices(register, cases, ZONE)) == {
        ("3", "precancelacion", day(3), day(4), "fecha_distinta"), ("4", "precancelacion", day(3), None, "sin_fecha"),
        ("5", "rescision", day(3), day(3), "sin_archivo"), ("7", "precancelacion", None, day(5), "sin_carta"),
        ("7", "rescision", None, day(6), "sin_carta"), ("9", "rescision", day(3), None, "sin_caso")}


def test_movements_between_overdue_reports(spark):
    reports = {("a", 1): {"1": 3, "2": 1, "3": None}, ("b", 2): {"1": 4, "3": 0, "4": 2}, ("c", 2): {"1": 2, "2": 1, "4": 2}}
    accounts = [(file, seq, folio, n, Decimal(10)) for (file, seq), held in reports.items() for folio, n in held.items()]
    table = spark.createDataFrame(accounts, "file string, file_seq int, folio string, parcialidades int, monto decimal(18,2)")
    found = fu.overdue_movements(table)
    assert rows(found.select("reporte", "folio", "parcialidades_antes", "parcialidades", "movimiento")) == {
        ("b", "1", 3, 4, "empeora"), ("b", "2", 1, None, "sale"), ("b", "3", None, 0, "igual"), ("b", "4", None, 2, "entra"),
        ("c", "1", 4, 2, "mejora"), ("c", "2", None, 1, "entra"), ("c", "3", 0, None, "sale"), ("c", "4", 2, 2, "igual")}
    assert rows(found.where("movimiento = 'sale'").select("monto_antes", "monto")) == {(Decimal(10), None)}
