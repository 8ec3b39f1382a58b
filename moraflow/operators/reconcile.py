"""Reconciliation after an import: verify promises, cure accounts, clean cases, snapshot.

Every job returns the next version of a table plus the audit contacts to
append.  All of it is set-based; nothing loops over promises or cases.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moraflow.functions.dates import lit_date, lit_instant, utc_date
from moraflow.functions.labels import plain_amount, short_date
from moraflow.operators.payments import PaymentLedger, received_between, received_since
from moraflow.policy import CLOSED_STATUSES, CURABLE_STATUSES, Policy

GESTIONES_COLUMNS = ("folio", "estatus", "prox_accion", "prox_fecha", "notas", "cobrador", "fecha_contactado",
                     "fecha_carta", "fecha_aviso_final", "updated_at", "updated_by")
COMPROMISOS_COLUMNS = ("id", "folio", "fecha_compromiso", "monto", "estatus", "agente", "notas", "creado_en",
                       "resuelto_en", "verificado", "monto_verificado")
CONTACTOS_COLUMNS = ("id", "folio", "fecha", "tipo", "descripcion", "agente", "creado_en")
SNAPSHOT_COLUMNS = ("fecha", "total_vencido", "expedientes_vencidos", "total_cartera", "datos", "creado_en")


def audit_id(*parts) -> F.Column:
    """Deterministic contact id from the content of an audit row, so reruns add nothing new."""
    return F.sha2(F.concat_ws("|", *[p if isinstance(p, F.Column) else F.lit(str(p)) for p in parts]), 256)


def audit_rows(df: DataFrame, kind: str, tipo: str, descripcion, agente, fecha, key) -> DataFrame:
    """Contact rows for audit notes: id from (kind, key, fecha)."""
    return df.select(
        audit_id(F.lit(kind), key, fecha.cast("string")).alias("id"),
        F.col("folio"),
        fecha.alias("fecha"),
        F.lit(tipo).alias("tipo"),
        descripcion.alias("descripcion"),
        agente.alias("agente"),
        fecha.alias("creado_en"),
    )


def verification_window_end(business_date: dt.date, policy: Policy = Policy()) -> F.Column:
    return F.date_add(F.greatest(F.col("fecha_compromiso"), lit_date(business_date)),
                      policy.verification_grace_days)


def promise_days(com: DataFrame, business_date: dt.date, policy: Policy = Policy()) -> DataFrame:
    """The days from which a ledger must know the receipts of some promises: each one's first day and the day after its window."""
    after = F.date_add(verification_window_end(business_date, policy), 1)
    return com.select("folio", F.explode(F.array(utc_date("creado_en"), after)).alias("dia"))


def promise_payment_totals(com: DataFrame, pag: DataFrame, business_date: dt.date, policy: Policy = Policy(),
                           receipts: DataFrame | None = None) -> DataFrame:
    """Per promise, positive payments of its folio from its UTC creation day to max(due, T) + grace."""
    ledger = PaymentLedger(pag, promise_days(com, business_date, policy), receipts)
    base = com.select("id", "folio", "fecha_compromiso", "creado_en")
    out = received_between(ledger, base, utc_date("creado_en"), verification_window_end(business_date, policy))
    return out.select("id", F.col("_pagado").alias("pagado"))


def payment_evidence(com: DataFrame, pag: DataFrame, receipts: DataFrame | None = None) -> DataFrame:
    """Per promise, every positive payment since its UTC creation day, with no upper bound."""
    ledger = PaymentLedger(pag, com.select("folio", utc_date("creado_en").alias("dia")), receipts)
    out = received_since(ledger, com.select("id", "folio", "creado_en"), utc_date("creado_en"))
    return out.select("id", F.col("_desde_total").alias("total"), F.col("_desde").alias("desde"),
                      evidence_text(F.col("_desde_total"), F.col("_desde")).alias("pago_detectado"))


def evidence_text(total, since) -> F.Column:
    return F.concat(F.lit("Pago(s) por $"), plain_amount(total), F.lit(" registrados desde el "), short_date(since))


def verify_promises(com: DataFrame, pag: DataFrame, clock, policy: Policy = Policy(),
                    ledger: PaymentLedger | None = None, store: bool = False):
    """Mark open promises as kept when payments in their window cover the amount.

    Returns ``(next_compromisos, audit_contacts)``.  Only pending or broken,
    unverified promises are looked at; they keep their whole row through the
    ledger lookups, and every other row passes through untouched.  A ledger
    shared with other steps of the same run may be passed in, if it knows the
    :func:`promise_days` of these promises.  With ``store`` all promises are
    stored once, here, for callers that use both results.
    """
    open_ = F.col("estatus").isin("pendiente", "incumplido") & ~F.col("verificado")
    candidates = com.filter(open_)
    others = com.filter(~open_ | open_.isNull())
    ledger = ledger or PaymentLedger(pag, promise_days(candidates, clock.business_date, policy))
    checked = received_between(ledger, candidates, utc_date("creado_en"),
                               verification_window_end(clock.business_date, policy))
    kept = (F.col("_pagado") > 0) & (F.col("_pagado") >= F.coalesce(F.col("monto"), F.lit(0)))
    now = lit_instant(clock.now)
    checked = checked.withColumn("_kept", kept)
    updated = checked.select(
        "id", "folio", "fecha_compromiso", "monto",
        F.when(F.col("_kept"), F.lit("cumplido")).otherwise(F.col("estatus")).alias("estatus"),
        "agente", "notas", "creado_en",
        F.when(F.col("_kept"), now).otherwise(F.col("resuelto_en")).alias("resuelto_en"),
        (F.col("verificado") | F.col("_kept")).alias("verificado"),
        F.when(F.col("_kept"), F.col("_pagado").cast("decimal(18,2)")).otherwise(F.col("monto_verificado"))
        .alias("monto_verificado"),
        "_kept", "_pagado",
    )
    every = updated.unionByName(others.select(*COMPROMISOS_COLUMNS), allowMissingColumns=True)
    if store:
        every = updated = every.checkpoint()
    next_com = every.drop("_kept", "_pagado")
    verified = updated.filter(F.col("_kept"))
    text = F.concat(F.lit("Compromiso del "), short_date("fecha_compromiso"),
                    F.lit(" verificado con pagos del CRM por $"), plain_amount(F.col("_pagado")))
    audit = audit_rows(verified, "verificacion", policy.system_actor, text, F.lit(policy.system_actor), now,
                       F.col("id"))
    return next_com, audit


def _overdue_folios(sv: DataFrame) -> DataFrame:
    return sv.select("folio").distinct().withColumn("_en_reporte", F.lit(True))


def cured_accounts(ges: DataFrame, sv: DataFrame) -> DataFrame:
    """In-progress cases whose folio is missing from the overdue report."""
    return (ges.filter(F.col("estatus").isin(*CURABLE_STATUSES))
            .join(sv.select("folio"), "folio", "left_anti")
            .select("folio", "estatus", "cobrador"))


def auto_cure(ges: DataFrame, sv: DataFrame, now: dt.datetime, actor: str = "Sistema",
              policy: Policy = Policy()):
    """Cure in-progress cases that left the overdue report.  Returns ``(next_gestiones, audit)``."""
    marked = ges.join(_overdue_folios(sv), "folio", "left").withColumn(
        "_curado", F.col("estatus").isin(*CURABLE_STATUSES) & F.col("_en_reporte").isNull())
    ts = lit_instant(now)
    c = F.col("_curado")
    next_ges = marked.select(
        "folio",
        F.when(c, F.lit("regularizado")).otherwise(F.col("estatus")).alias("estatus"),
        F.when(c, F.lit(None).cast("string")).otherwise(F.col("prox_accion")).alias("prox_accion"),
        F.when(c, F.lit(None).cast("date")).otherwise(F.col("prox_fecha")).alias("prox_fecha"),
        "notas", "cobrador", "fecha_contactado", "fecha_carta", "fecha_aviso_final",
        F.when(c, ts).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(c, F.lit(actor)).otherwise(F.col("updated_by")).alias("updated_by"),
        "_curado",
    )
    text = F.lit("Caso regularizado de forma automática: la cuenta ya no figura en el reporte de saldos vencidos")
    audit = audit_rows(next_ges.filter(c), "regularizacion", policy.system_actor, text,
                       F.lit(policy.system_actor), ts, F.col("folio"))
    return next_ges, audit


def clear_stale_actions(ges: DataFrame, now: dt.datetime) -> DataFrame:
    """Closed cases drop leftover next actions, except close-out actions starting 'dar de baja' (any case)."""
    stale = (F.col("estatus").isin(*CLOSED_STATUSES) & F.col("prox_accion").isNotNull()
             & ~F.lower(F.col("prox_accion")).startswith("dar de baja"))
    ts = lit_instant(now)
    carried = [c for c in ges.columns if c.startswith("_")]
    return ges.withColumn("_limpiada", stale).select(
        "folio", "estatus",
        F.when(F.col("_limpiada"), F.lit(None).cast("string")).otherwise(F.col("prox_accion")).alias("prox_accion"),
        F.when(F.col("_limpiada"), F.lit(None).cast("date")).otherwise(F.col("prox_fecha")).alias("prox_fecha"),
        "notas", "cobrador", "fecha_contactado", "fecha_carta", "fecha_aviso_final",
        F.when(F.col("_limpiada"), ts).otherwise(F.col("updated_at")).alias("updated_at"),
        "updated_by", *carried, "_limpiada",
    )


def portfolio_snapshot(sv: DataFrame, exp: DataFrame, business_date: dt.date) -> DataFrame:
    """Totals over every overdue account (closed cases included) and the balance in collection.

    Both tables feed one global aggregate through a tagged union, so the
    snapshot costs a single pass and no join.
    """
    dec = "decimal(18,2)"
    overdue = sv.select(F.col("monto_vencido").cast(dec).alias("_v"), F.lit(1).alias("_n"),
                        F.lit(None).cast(dec).alias("_c"))
    collection = exp.filter(F.col("status") == F.lit("Cobranza")).select(
        F.lit(None).cast(dec).alias("_v"), F.lit(0).alias("_n"), F.col("saldo_total").cast(dec).alias("_c"))
    both = overdue.unionByName(collection)
    return both.agg(
        F.coalesce(F.sum("_v"), F.lit(0)).cast("decimal(28,2)").alias("total_vencido"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("int").alias("expedientes_vencidos"),
        F.coalesce(F.sum("_c"), F.lit(0)).cast("decimal(28,2)").alias("total_cartera"),
    ).select(lit_date(business_date).alias("fecha"), "total_vencido", "expedientes_vencidos", "total_cartera")


def upsert_snapshot(history: DataFrame, snapshot: DataFrame, now: dt.datetime) -> DataFrame:
    """One row per day: the day's measures replace an existing row's, keeping its datos and creado_en.

    Old and new rows are stacked and grouped by day, so the merge is one
    aggregate over a table with one row per calendar day.
    """
    dec = "decimal(18,2)"
    old = history.select("fecha", F.lit(0).alias("_nuevo"), F.struct(
        F.col("total_vencido").cast(dec).alias("tv"), F.col("expedientes_vencidos").alias("ev"),
        F.col("total_cartera").cast(dec).alias("tc")).alias("_m"), "datos", "creado_en")
    new = snapshot.select("fecha", F.lit(1).alias("_nuevo"), F.struct(
        F.col("total_vencido").cast(dec).alias("tv"), F.col("expedientes_vencidos").cast("int").alias("ev"),
        F.col("total_cartera").cast(dec).alias("tc")).alias("_m"), F.lit(None).cast("string").alias("datos"),
        F.lit(None).cast("timestamp").alias("creado_en"))
    merged = old.unionByName(new).groupBy("fecha").agg(
        F.max_by("_m", "_nuevo").alias("_m"),
        F.max_by("datos", F.when(F.col("_nuevo") == 0, F.lit(1))).alias("datos"),
        F.max_by("creado_en", F.when(F.col("_nuevo") == 0, F.lit(1))).alias("creado_en"))
    return merged.select(
        "fecha", F.col("_m.tv").alias("total_vencido"), F.col("_m.ev").alias("expedientes_vencidos"),
        F.col("_m.tc").alias("total_cartera"), "datos",
        F.coalesce(F.col("creado_en"), lit_instant(now)).alias("creado_en"))


def portfolio_history(snapshots: DataFrame) -> DataFrame:
    """Change against the previous snapshot day.

    The snapshot table holds one row per calendar day, so its size is bounded
    by the calendar and a single ordered window over it is cheap.
    """
    w = Window.orderBy("fecha")

    def prev(c):
        return F.lag(c).over(w)

    return snapshots.select(
        "fecha",
        prev("fecha").alias("fecha_previa"),
        F.datediff("fecha", prev("fecha")).alias("dias"),
        (F.col("total_vencido") - prev("total_vencido")).cast("decimal(19,2)").alias("delta_vencido"),
        (F.col("expedientes_vencidos") - prev("expedientes_vencidos")).cast("int").alias("delta_folios"),
        (F.col("total_cartera") - prev("total_cartera")).cast("decimal(19,2)").alias("delta_cartera"),
    )


def relapse_alerts(ges: DataFrame, sv: DataFrame) -> DataFrame:
    """Cases marked cured whose account is back in the overdue report."""
    cured = ges.filter(F.col("estatus") == F.lit("regularizado")).select(
        "folio", "fecha_carta", "cobrador", "updated_at")
    return cured.join(sv.select("folio", "parcialidades_vencidas", "monto_vencido"), "folio").select(
        "folio", "parcialidades_vencidas", "monto_vencido", "fecha_carta", "cobrador", "updated_at")


def last_contact(sv: DataFrame, con: DataFrame) -> DataFrame:
    """UTC date of each overdue account's latest contact of any type."""
    latest = con.groupBy("folio").agg(F.max("fecha").alias("_max"))
    return sv.select("folio").join(latest, "folio", "left").select("folio", utc_date("_max").alias("ultimo"))


def post_import(ges: DataFrame, sv: DataFrame, com: DataFrame, pag: DataFrame, exp: DataFrame,
                history: DataFrame, clock, actor: str = "Sistema", policy: Policy = Policy()) -> dict:
    """Cure, clean, verify and snapshot.  Returns the next tables, audit rows and the summary row."""
    cured, cure_audit = auto_cure(ges, sv, clock.now, actor, policy)
    cleaned = clear_stale_actions(cured, clock.now)
    next_ges = cleaned.drop("_curado", "_limpiada")
    next_com, verify_audit = verify_promises(com, pag, clock, policy)
    snap = portfolio_snapshot(sv, exp, clock.business_date)
    next_hist = upsert_snapshot(history, snap, clock.now)
    # One aggregate over a tagged union: case flags, verification notes and overdue rows.
    dec = "decimal(18,2)"
    flags = cleaned.select(F.col("_curado").cast("int").alias("_r"),
                           (F.col("_limpiada") & ~F.col("_curado")).cast("int").alias("_l"),
                           F.lit(0).alias("_v"), F.lit(None).cast(dec).alias("_mv"), F.lit(0).alias("_n"))
    notes = verify_audit.select(F.lit(0).alias("_r"), F.lit(0).alias("_l"), F.lit(1).alias("_v"),
                                F.lit(None).cast(dec).alias("_mv"), F.lit(0).alias("_n"))
    overdue = sv.select(F.lit(0).alias("_r"), F.lit(0).alias("_l"), F.lit(0).alias("_v"),
                        F.col("monto_vencido").cast(dec).alias("_mv"), F.lit(1).alias("_n"))
    summary = flags.unionByName(notes).unionByName(overdue).agg(
        F.coalesce(F.sum("_r"), F.lit(0)).cast("int").alias("regularizados"),
        F.coalesce(F.sum("_l"), F.lit(0)).cast("int").alias("acciones_limpiadas"),
        F.coalesce(F.sum("_v"), F.lit(0)).cast("int").alias("compromisos_verificados"),
        F.coalesce(F.sum("_mv"), F.lit(0)).cast(dec).alias("cartera_vencida"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("int").alias("folios_vencidos"),
    )
    return {
        "gestiones": next_ges,
        "compromisos": next_com,
        "snapshots_cartera": next_hist,
        "audit": cure_audit.unionByName(verify_audit),
        "summary": summary,
    }
