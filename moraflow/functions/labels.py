"""Display forms of dates, amounts and statuses, and notice file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moraflow.policy import MONTHS_ES, STATUS_LABELS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def short_date(d) -> Column:
    """dd/MM/yyyy, null stays null."""
    return F.date_format(_col(d), "dd/MM/yyyy")


def short_date_or_dash(d) -> Column:
    return F.coalesce(short_date(d), F.lit("—"))


def long_date(d) -> Column:
    """Long Spanish form such as '7 de julio de 2025'."""
    d = _col(d)
    months = F.array(*[F.lit(m) for m in MONTHS_ES])
    return F.concat(F.dayofmonth(d).cast("string"), F.lit(" de "), F.element_at(months, F.month(d)),
                    F.lit(" de "), F.year(d).cast("string"))


def plain_amount(x) -> Column:
    """Comma thousands and two decimals, '1,234.50'."""
    return F.format_number(_col(x), 2)


def notice_amount(x, spaced: bool = False) -> Column:
    """'$1,234.50 MXN' in running text of a notice; '$ 1,234.50 MXN' in a field of its own."""
    sign = "$ " if spaced else "$"
    return F.concat(F.lit(sign), F.coalesce(plain_amount(x), F.lit("0.00")), F.lit(" MXN"))


def status_label(code) -> Column:
    """Readable label of a case status code; unknown codes pass through."""
    code = _col(code)
    mapping = F.create_map(*[F.lit(x) for kv in STATUS_LABELS.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, code), code)


def file_name_part(text) -> Column:
    """Keep ASCII word characters, accented vowels, ñ and spaces; runs of spaces become '_'."""
    kept = F.regexp_replace(_col(text), r"[^A-Za-z0-9_ÁÉÍÓÚÑáéíóúñ ]", "")
    return F.regexp_replace(kept, r" +", "_")


def blank_to_null(c) -> Column:
    """The empty string becomes null; anything else, including spaces, stays."""
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def first_filled(*cols) -> Column:
    """First value that is neither null nor the empty string."""
    return F.coalesce(*[F.nullif(_col(c), F.lit("")) for c in cols])
