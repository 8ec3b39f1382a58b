"""Column helpers against hand-worked cases and brute force."""

import datetime as dt
import decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from moraflow.functions import cleaning as C
from moraflow.functions.dates import add_business_days, local_date, utc_date
from moraflow.functions.labels import file_name_part, long_date, status_label


def one_col(spark, values, typ, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr).collect()]


def test_amounts(spark):
    cases = {"$ 1,234.50": "1234.50", " $ 1,234.50 ": "1234.50", "1e3": "1000.00", "1.005": "1.00",
             "-0.125": "-0.12", "1.234,56": "1.23", "": None, "$": None, "-": None, "N/A": None, "12%": None,
             "(500)": None, "12d": None, "Infinity": None, "NaN": None, "0x1A": None, "﻿ 12\xa0": "12.00",
             "99999999999999999999": None}
    got = one_col(spark, list(cases), "string", C.as_amount("v"))
    assert [None if g is None else str(g) for g in got] == list(cases.values())


def test_counts(spark):
    assert one_col(spark, ["2.999", "2.7", "-2.7", "tres", "-1"], "string", C.as_count("v")) == [3, 2, -2, None, -1]


def test_dates(spark):
    cases = {"2024-03-05": dt.date(2024, 3, 5), "5/3/2024": dt.date(2024, 3, 5), "05/03/2024 ": dt.date(2024, 3, 5),
             "2024-03-05T23:00": dt.date(2024, 3, 5), "2024-3-5": None, "5/3/24": None, "45356": None,
             "31/02/2024": None, "29/02/2024": dt.date(2024, 2, 29)}
    assert one_col(spark, list(cases), "string", C.as_date("v")) == list(cases.values())


def test_folios_and_text(spark):
    assert one_col(spark, ["123.0", "007.0", "123.00", "A1.0", "   ", "\t 10482113 ﻿"], "string",
                   C.as_folio("v")) == ["123", "007", "123.00", "A1.0", None, "10482113"]


def brute_business_days(d: dt.date, n: int) -> dt.date:
    if n <= 0:
        return d
    x, left = d, n
    while left:
        x += dt.timedelta(days=1)
        if x.weekday() < 5:
            left -= 1
    return x


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.dates(dt.date(2020, 1, 1), dt.date(2030, 12, 31)), st.integers(-3, 25)),
                min_size=1, max_size=40))
def test_business_days_match_day_by_day_count(spark, pairs):
    df = spark.createDataFrame(pairs, "d date, n int")
    got = [r[0] for r in df.select(add_business_days("d", df["n"])).collect()]
    assert got == [brute_business_days(d, n) for d, n in pairs]


def test_business_day_examples(spark):
    rows = [(dt.date(2024, 1, 26),), (dt.date(2024, 1, 27),), (dt.date(2024, 1, 28),), (dt.date(2025, 6, 23),)]
    df = spark.createDataFrame(rows, "d date")
    assert [r[0] for r in df.select(add_business_days("d", 5)).collect()] == [
        dt.date(2024, 2, 2), dt.date(2024, 2, 2), dt.date(2024, 2, 2), dt.date(2025, 6, 30)]


def test_utc_and_local_days(spark):
    ts = dt.datetime(2025, 7, 1, 3, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    r = df.select(utc_date("t"), local_date("t", "America/Mexico_City")).first()
    assert (r[0], r[1]) == (dt.date(2025, 7, 1), dt.date(2025, 6, 30))


def test_labels(spark):
    # The client name is made up for the test.
    df = spark.createDataFrame([("Ana  Müller-Peña S.A.", dt.date(2025, 7, 7), "plan_pagos")], "c string, d date, s string")
    r = df.select(file_name_part("c"), long_date("d"), status_label("s"), status_label(df["c"])).first()
    assert tuple(r) == ("Ana_MllerPeña_SA", "7 de julio de 2025", "Plan de pagos", "Ana  Müller-Peña S.A.")


def test_decimal_type(spark):
    got = one_col(spark, ["10"], "string", C.as_amount("v"))
    assert got == [decimal.Decimal("10.00")]
