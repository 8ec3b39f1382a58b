"""Payment windows from the day ledger equal a direct sum over every payment line."""

import datetime as dt
import random
from decimal import Decimal

from moraflow.operators import reconcile as rc
from moraflow.operators.payments import PaymentLedger
from moraflow.policy import RunClock

D = dt.date
T = D(2024, 1, 30)


def ts(d, h=12):
    return dt.datetime(d.year, d.month, d.day, h, tzinfo=dt.timezone.utc)


def build(spark, seed=5):
    rnd = random.Random(seed)
    folios = ["7", "07", "10001", "8"]
    pagos, com = [], []
    pid = 0
    for _ in range(400):
        pid += 1
        # Invented lines: repeats, reversals, zero and null amounts, undated receipts, a decade-late year.
        amount = rnd.choice([Decimal("100.00"), Decimal("-100.00"), Decimal("0.00"), None, Decimal("40.50"),
                             Decimal("60.00")])
        day = rnd.choice([None, D(2023, 12, 1) + dt.timedelta(days=rnd.randint(0, 90)), D(2034, 1, 10)])
        folio = "10001" if rnd.random() < 0.4 else rnd.choice(folios)
        pagos.append((pid, folio, day, amount))
    for i in range(120):
        created = D(2023, 12, 1) + dt.timedelta(days=rnd.randint(0, 80))
        due = created + dt.timedelta(days=rnd.randint(-3, 20))
        monto = rnd.choice([Decimal("100.00"), None, Decimal("99.99"), Decimal("5000.00")])
        com.append((f"p{i}", rnd.choice(folios), due, monto, rnd.choice(["pendiente", "incumplido", "cumplido"]),
                    ts(created, rnd.choice([1, 23])), False))
    pag_df = spark.createDataFrame(pagos, "id bigint, folio string, fecha_comprobante date, monto_pagado decimal(18,2)")
    com_df = spark.createDataFrame(com, "id string, folio string, fecha_compromiso date, monto decimal(18,2), "
                                        "estatus string, creado_en timestamp, verificado boolean")
    return pagos, com, pag_df, com_df


def brute(pagos, promise, upper):
    _, folio, due, _, _, created, _ = promise
    start = created.astimezone(dt.timezone.utc).date()
    end = max(due, T) + dt.timedelta(days=5) if upper else None
    hits = [(d, a) for _, f, d, a in pagos if f == folio and a is not None and a > 0 and d is not None
            and d >= start and (end is None or d <= end)]
    return sum((a for _, a in hits), Decimal("0.00")), min((d for d, _ in hits), default=None)


def test_window_totals_match_brute_force(spark):
    pagos, com, pag_df, com_df = build(spark)
    got = {r["id"]: r["pagado"] for r in rc.promise_payment_totals(com_df, pag_df, T).collect()}
    assert got == {p[0]: brute(pagos, p, True)[0] for p in com}


def test_evidence_matches_brute_force(spark):
    pagos, com, pag_df, com_df = build(spark, seed=9)
    got = {r["id"]: (r["total"], r["desde"]) for r in rc.payment_evidence(com_df, pag_df).collect()}
    want = {}
    for p in com:
        total, first = brute(pagos, p, False)
        want[p[0]] = (total, first) if total > 0 else (None, None)
    assert got == want


def test_verification_is_idempotent(spark):
    _, _, pag_df, com_df = build(spark, seed=11)
    full = com_df.selectExpr("*", "cast(null as string) agente", "cast(null as string) notas",
                             "cast(null as timestamp) resuelto_en", "cast(null as decimal(18,2)) monto_verificado")
    clock = RunClock.at(dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc))
    once, audit = rc.verify_promises(full, pag_df, clock)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice, audit2 = rc.verify_promises(once, pag_df, clock)
    assert audit.count() > 0 and audit2.count() == 0
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_a_ledger_holds_only_the_days_asked_for(spark):
    receipts = spark.createDataFrame([("7", D(2014, 1, 5), Decimal(1)), ("7", D(2024, 1, 5), Decimal(2)), ("8", D(2024, 1, 5), Decimal(4))],
                                     "folio string, dia date, importe decimal(28,2)")
    made = ts(D(2014, 1, 6))
    # the same promise twice, one that ends before it starts, and ones without a time or an account
    rows = [("a", "7", D(2024, 2, 1), made), ("a", "7", D(2024, 2, 1), made), ("b", "8", D(2024, 1, 1), ts(D(2024, 3, 1))), ("c", "7", D(2024, 2, 1), None), ("d", None, D(2024, 2, 1), made)]
    promises = spark.createDataFrame(rows, "id string, folio string, fecha_compromiso date, creado_en timestamp")
    assert PaymentLedger(None, rc.promise_days(promises, T), receipts).totals.count() == 1
    paid = rc.promise_payment_totals(promises, None, T, receipts=receipts).collect()
    assert sorted(map(tuple, paid)) == [("a", Decimal(2)), ("a", Decimal(2)), ("b", Decimal(0)), ("c", Decimal(0)), ("d", Decimal(0))]
    seen = rc.payment_evidence(promises, None, receipts).select("id", "total", "desde").collect()
    assert sorted(map(tuple, seen), key=str) == [("a", Decimal(2), D(2024, 1, 5))] * 2 + [(i, None, None) for i in "bcd"]
