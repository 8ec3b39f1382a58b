"""Cleaning of raw report cells into typed values, as Spark column expressions.

Report cells arrive as text.  Each rule here is a whole-column expression,
so cleaning a table is one projection that stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode white space plus the byte-order mark, which spreadsheets leave at cell edges.
_WS = r"[\p{IsWhite_Space}\x{FEFF}]"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(_col(c), rf"^{_WS}+|{_WS}+$", "")


def strip_money(c) -> Column:
    """Remove every '$', ',' and white space character."""
    return F.regexp_replace(_col(c), rf"[$,]|{_WS}", "")


def _text_from_trimmed(t: Column) -> Column:
    return F.nullif(t, F.lit(""))


def _folio_from_trimmed(t: Column) -> Column:
    t = _text_from_trimmed(t)
    return F.when(t.rlike(r"^[0-9]+\.0$"), F.regexp_replace(t, r"\.0$", "")).otherwise(t)


def _amount_from_stripped(s: Column) -> Column:
    ok = s.rlike(_NUMBER) & ~s.isin("", "-", "N/A")
    scaled = F.when(ok, s.try_cast("double")) * F.lit(100.0) + F.lit(0.5)
    cents = F.when(F.abs(scaled) < F.lit(1e18), F.floor(scaled))
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def _count_from_stripped(s: Column) -> Column:
    return _amount_from_stripped(s).try_cast("int")


def _date_from_trimmed(t: Column) -> Column:
    t = _text_from_trimmed(t)
    iso = F.regexp_extract(t, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    dmy = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
    day, month, year = (F.regexp_extract(t, dmy, i) for i in (1, 2, 3))
    from_dmy = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    text = F.when(iso != F.lit(""), iso).when(year != F.lit(""), from_dmy)
    return F.try_to_date(text, "yyyy-MM-dd")


# Each rule as (prepare, finish): the prepare step is the one costly pass over
# the raw text, the finish step reads its result as often as it needs.
STAGES = {
    "text": (trim_ws, _text_from_trimmed),
    "folio": (trim_ws, _folio_from_trimmed),
    "amount": (strip_money, _amount_from_stripped),
    "count": (strip_money, _count_from_stripped),
    "date": (trim_ws, _date_from_trimmed),
}


def as_text(c) -> Column:
    """Trim white space at both ends; empty gives null."""
    return _text_from_trimmed(trim_ws(c))


def as_folio(c) -> Column:
    """Text folio; digits followed by exactly '.0' lose the '.0'.  Leading zeros stay."""
    return _folio_from_trimmed(trim_ws(c))


def as_amount(c) -> Column:
    """Money: drop '$', ',' and white space, accept a plain decimal number, round to cents.

    Rounding is floor(x * 100 + 0.5) / 100 on the nearest double, so halves go
    toward positive infinity (1.005 is 1.00499... and gives 1.00).  Values that
    do not fit decimal(18,2) give null.
    """
    return _amount_from_stripped(strip_money(c))


def as_count(c) -> Column:
    """A count: the cleaned amount truncated toward zero (2.999 rounds to 3.00 first, -2.7 gives -2)."""
    return _count_from_stripped(strip_money(c))


def as_date(c) -> Column:
    """A leading yyyy-MM-dd, or a leading day-first d/M/yyyy; impossible dates give null."""
    return _date_from_trimmed(trim_ws(c))


CLEANERS = {"text": as_text, "folio": as_folio, "amount": as_amount, "count": as_count, "date": as_date}


def clean_columns(df: DataFrame, specs: list[tuple[str, Column, str]], keep: list[str]) -> DataFrame:
    """Typed columns ``name`` from raw text ``source`` under ``rule``, in two projections.

    The first projection runs each rule's costly pass once per cell; the
    second finishes from that result.  Keeping them apart keeps generated
    code small for wide reports.
    """
    prepared = df.select(*keep, *[STAGES[rule][0](src).alias(f"_raw_{name}") for name, src, rule in specs])
    return prepared.select(*keep, *[STAGES[rule][1](F.col(f"_raw_{name}")).alias(name) for name, _, rule in specs])
