"""How collection work turned out: by owner, by collector and month, by notice, and the cleaned contact history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moraflow.functions.dates import add_business_days, lit_date, local_date
from moraflow.operators.notices import FINAL_WARNING, TERMINATION

TOTAL = "decimal(28,2)"
CONTACT_CONTENT = ("folio", "fecha", "tipo", "descripcion", "agente")


def _total(amount) -> F.Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def collector_workload(portfolio: DataFrame) -> DataFrame:
    """Open overdue accounts and their value per case owner; accounts without an owner share one row."""
    owner = F.when(F.col("cobrador") != "", F.col("cobrador")).alias("cobrador")
    return portfolio.groupBy(owner).agg(F.count("*").alias("expedientes"), _total("monto_vencido").alias("monto_vencido"))


def promise_outcomes(promises: DataFrame, zone: str) -> DataFrame:
    """Promises per collector and month of registration, by what became of them."""
    month = F.trunc(local_date("creado_en", zone), "month").alias("mes")
    outcomes = {"cumplidos": "cumplido", "incumplidos": "incumplido", "pendientes": "pendiente"}
    return promises.groupBy("agente", month).agg(
        F.count("*").alias("registrados"), *[F.count_if(F.col("estatus") == status).alias(name) for name, status in outcomes.items()]
    )


def monthly_collections(payments: DataFrame) -> DataFrame:
    """Money that fell due, was received and was reversed in each month.

    A payment line counts in the month it fell due and in the month it was
    received, so each gives up to two rows, summed before they are shuffled.
    """
    paid = F.col("monto_pagado")
    entries = F.array(
        F.struct(F.col("fecha_amortizacion").alias("dia"), F.col("monto_a_pagar").alias("exigible"), F.lit(None).cast("decimal(18,2)").alias("pagado")),
        F.struct(F.col("fecha_comprobante").alias("dia"), F.lit(None).cast("decimal(18,2)").alias("exigible"), paid.alias("pagado")),
    )
    return payments.select(F.inline(entries)).where("dia is not null").groupBy(F.trunc("dia", "month").alias("mes")).agg(
        _total("exigible").alias("exigible"),
        _total(F.when(F.col("pagado") > 0, F.col("pagado"))).alias("cobrado"),
        _total(F.when(F.col("pagado") < 0, F.col("pagado"))).alias("reversado"),
    )


def warning_outcomes(register: DataFrame, payments: DataFrame, zone: str, days: int) -> DataFrame:
    """Per final warning: money received within its period of business days, and the termination that followed.

    Payments are summed per account and day first, so an account with very many
    payments brings one row a day to the join.
    """
    issued = local_date("generada_en", zone)
    warnings = register.where(F.col("tipo") == FINAL_WARNING).select(
        "id", "folio", "generada_en", issued.alias("fecha_emision"), add_business_days(issued, days).alias("fecha_limite")
    )
    daily = payments.where("monto_pagado > 0 and fecha_comprobante is not null").groupBy("folio", "fecha_comprobante").agg(F.sum("monto_pagado").alias("pagado"))
    received = warnings.join(daily, "folio").where(F.col("fecha_comprobante").between(F.col("fecha_emision"), F.col("fecha_limite")))
    received = received.groupBy("id").agg(F.sum("pagado").alias("pagado"))
    ended = register.where(F.col("tipo") == TERMINATION).select("folio", F.col("generada_en").alias("terminada_en"))
    ended = warnings.join(ended, "folio").where("terminada_en > generada_en").groupBy("id").agg(F.min("terminada_en").alias("terminada_en"))
    return warnings.join(received, "id", "left").join(ended, "id", "left").select(
        "id", "folio", "fecha_emision", "fecha_limite", F.coalesce("pagado", F.lit(0)).cast(TOTAL).alias("pagado"),
        local_date("terminada_en", zone).alias("fecha_rescision"),
    )


def dedupe_contacts(contacts: DataFrame) -> DataFrame:
    """One contact of each set saved more than once, the earliest saved, with the number of ``copias``."""
    first = F.min(F.struct("creado_en", "id")).alias("first")
    kept = contacts.groupBy(*CONTACT_CONTENT).agg(first, F.count("*").alias("copias"))
    return kept.select("first.id", *CONTACT_CONTENT, "first.creado_en", "copias")


def _span(day, days: int) -> F.Column:
    """Number of the span of ``days`` + 1 consecutive days that a date lies in."""
    return F.floor(F.unix_date(day) / F.lit(days + 1))


def receipts_by_span(receipts: DataFrame, days: int) -> DataFrame:
    """Per account and span of days, the last receipt day in it (``ultimo``) and the first in the next one (``primero``).

    A day and the ``days`` after it reach into two spans at most, so these two
    dates tell whether a receipt follows any day of the span in time.
    """
    dia, tramo = F.col("dia"), F.col("tramo")
    spread = receipts.select("folio", "dia", F.explode(F.sequence(_span(F.date_sub(dia, days), days), _span(dia, days))).alias("tramo"))
    own = _span(dia, days) == tramo
    return spread.groupBy("folio", "tramo").agg(F.max(F.when(own, dia)).alias("ultimo"), F.min(F.when(~own, dia)).alias("primero"))


def contact_response(contacts: DataFrame, receipts: DataFrame, business_date: dt.date, zone: str, days: int = 7) -> DataFrame:
    """Per type of contact, how many were followed by a payment within ``days`` days.

    Contacts saved twice count once, and those whose days aren't over are left
    out, so no receipt after the business date can answer one.  Contacts meet
    receipts by an equality of account and span of days.
    """
    told = dedupe_contacts(contacts).select("folio", "tipo", local_date("fecha", zone).alias("dia"))
    told = told.where(F.col("dia") <= F.date_sub(lit_date(business_date), days)).withColumn("tramo", _span(F.col("dia"), days))
    answers = receipts_by_span(receipts.where(F.col("dia") <= lit_date(business_date)), days)
    paid = (F.col("ultimo") >= F.col("dia")) | (F.col("primero") <= F.date_add("dia", days))
    found = told.join(answers, ["folio", "tramo"], "left").groupBy("tipo").agg(F.count("*").alias("contactos"), F.count_if(paid).alias("con_pago"))
    return found.withColumn("pct_con_pago", 100 * F.col("con_pago") / F.col("contactos"))


def audit_notices(register: DataFrame, cases: DataFrame, zone: str) -> DataFrame:
    """Accounts whose notices and case dates disagree, one row per kind of notice, with the first problem that holds."""
    latest = F.max("generada_en").alias("ultima")
    dates = {FINAL_WARNING: "fecha_carta", TERMINATION: "fecha_aviso_final"}
    known = register.where(F.col("tipo").isin(*dates)).groupBy("folio", "tipo")
    # the greatest pair has the latest time, and a path if any notice of that time has one
    issued = known.agg(latest, F.max(F.struct("generada_en", F.col("archivo_path").isNotNull().alias("guardada"))).alias("nueva"))
    kinds = F.explode(F.array(*[F.struct(F.lit(kind).alias("tipo"), F.col(date).alias("fecha_caso")) for kind, date in dates.items()]))
    told = cases.select("folio", F.lit(True).alias("hay_caso"), kinds.alias("caso")).select("folio", "hay_caso", "caso.*")
    both = issued.join(told, ["folio", "tipo"], "full").withColumn("ultima_emision", local_date("ultima", zone))
    problem = (F.when(F.col("hay_caso").isNull(), "sin_caso").when(F.col("fecha_caso").isNull(), "sin_fecha")
               .when(F.col("ultima").isNull(), "sin_carta").when(F.col("ultima_emision") != F.col("fecha_caso"), "fecha_distinta")
               .when(~F.col("nueva.guardada"), "sin_archivo"))
    both = both.where("ultima is not null or fecha_caso is not null")
    return both.select("folio", "tipo", "ultima_emision", "fecha_caso", problem.alias("problema")).where("problema is not null")


def overdue_movements(accounts: DataFrame) -> DataFrame:
    """What changed from each overdue report to the next, one row per account in either.

    ``accounts`` holds every report's accounts: ``file``, ``file_seq``,
    ``folio``, ``parcialidades`` and ``monto``.  Each account counts in its own
    report and, as what was before, in the next one, so a single grouping
    compares them.
    """
    order = Window.orderBy("file_seq", "file")  # over one row per report
    reports = accounts.groupBy("file").agg(F.min("file_seq").alias("file_seq"))
    reports = reports.select("file", F.lead("file").over(order).alias("siguiente"), (F.row_number().over(order) == 1).alias("primero"))
    values = F.struct("parcialidades", "monto")
    entries = F.array(
        F.when(~F.col("primero"), F.struct(F.col("file").alias("reporte"), F.lit(None).cast("struct<parcialidades:int,monto:decimal(18,2)>").alias("antes"), values.alias("ahora"))),
        F.when(F.col("siguiente").isNotNull(), F.struct(F.col("siguiente").alias("reporte"), values.alias("antes"), F.lit(None).cast("struct<parcialidades:int,monto:decimal(18,2)>").alias("ahora"))),
    )
    spread = accounts.join(reports, "file").select("folio", F.explode(F.array_compact(entries)).alias("e")).select("folio", "e.*")
    both = spread.groupBy("reporte", "folio").agg(F.first("antes", True).alias("antes"), F.first("ahora", True).alias("ahora"))
    before, now = (F.coalesce(F.col(f"{side}.parcialidades"), F.lit(0)) for side in ("antes", "ahora"))
    movement = (F.when(F.col("antes").isNull(), "entra").when(F.col("ahora").isNull(), "sale")
                .when(now > before, "empeora").when(now < before, "mejora").otherwise("igual"))
    return both.select(
        "reporte", "folio", F.col("antes.parcialidades").alias("parcialidades_antes"), F.col("ahora.parcialidades").alias("parcialidades"),
        F.col("antes.monto").alias("monto_antes"), F.col("ahora.monto").alias("monto"), movement.alias("movimiento"))
