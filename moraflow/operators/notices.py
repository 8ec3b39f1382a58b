"""Bulk notices: merged fields of final warnings and terminations, their paths and case changes.

A notice is a row: the merged fields, a text body from our own template,
and a storage path.  Issuing notices for every candidate is one job, not a
click per account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moraflow.functions.dates import add_business_days, lit_date, lit_instant
from moraflow.functions.labels import file_name_part, first_filled, long_date, notice_amount, short_date_or_dash
from moraflow.operators.reconcile import audit_id
from moraflow.policy import Policy

WARNING_NEXT_ACTION = "Verificar pago; si no pagó, enviar carta definitiva de rescisión"
TERMINATION_NEXT_ACTION = "Dar de baja el expediente en el sistema (rescisión enviada)"


def _fields(folios: DataFrame, exp: DataFrame, sv: DataFrame) -> DataFrame:
    e = exp.select("folio", F.col("nombre_cliente").alias("_en"), F.col("unidad").alias("_eu"),
                   F.col("mt2").alias("_mt2"), F.col("fecha_firma_contrato").alias("_firma"))
    s = sv.select("folio", F.col("cliente").alias("_sn"), F.col("unidad").alias("_su"),
                  F.col("superficie_m2").alias("_sup"), "parcialidades_vencidas", "monto_vencido",
                  "fecha_ultimo_pago")
    return folios.join(e, "folio", "left").join(s, "folio", "left").select(
        "*",
        F.coalesce(first_filled("_en", "_sn"), F.lit("—")).alias("cliente"),
        F.coalesce(first_filled("_eu", "_su"), F.lit("")).alias("unidad"),
        F.coalesce(F.col("parcialidades_vencidas"), F.lit(0)).cast("int").alias("_pv"),
        F.coalesce(F.col("monto_vencido"), F.lit(0)).cast("decimal(18,2)").alias("_mv"),
    )


def warning_notices(folios: DataFrame, exp: DataFrame, sv: DataFrame, business_date: dt.date,
                    policy: Policy = Policy()) -> DataFrame:
    """Merged fields of a final-warning notice per folio; the deadline is T plus the warning period."""
    base = _fields(folios.select("folio").distinct(), exp, sv)
    t = lit_date(business_date)
    limit = add_business_days(t, policy.warning_business_days)
    out = base.select(
        "folio", "cliente", "unidad", F.col("_pv").alias("parcialidades_vencidas"),
        F.col("_mv").alias("monto_vencido"), "fecha_ultimo_pago", t.alias("fecha_emision"),
        limit.alias("fecha_limite"))
    out = out.withColumn("fecha_limite_texto", long_date("fecha_limite"))
    body = F.concat(
        F.lit("Estimado(a) "), F.col("cliente"), F.lit(":\n\nSu cuenta de la unidad "), F.col("unidad"),
        F.lit(" registra "), F.col("parcialidades_vencidas").cast("string"),
        F.lit(" parcialidades vencidas por un total de "), notice_amount("monto_vencido"),
        F.lit(". Último pago registrado: "), short_date_or_dash("fecha_ultimo_pago"),
        F.lit(".\n\nLe pedimos regularizar su situación a más tardar el "), F.col("fecha_limite_texto"),
        F.lit(". De no recibir su pago en ese plazo se iniciará la rescisión del contrato.\n\nEmitida el "),
        long_date("fecha_emision"), F.lit("."))
    return out.withColumn("cuerpo", body)


def termination_candidates(folios: DataFrame, exp: DataFrame, sv: DataFrame, ges: DataFrame,
                           business_date: dt.date) -> DataFrame:
    base = _fields(folios.select("folio").distinct(), exp, sv)
    warned = ges.select("folio", F.col("fecha_carta").alias("fecha_precarta"))
    area = F.coalesce(F.nullif(F.col("_mt2"), F.lit(0)), F.nullif(F.col("_sup"), F.lit(0)))
    return base.join(warned, "folio", "left").select(
        "folio", "cliente", "unidad", area.cast("decimal(18,2)").alias("area"),
        F.col("_pv").alias("parcialidades_vencidas"), F.col("_mv").alias("monto_vencido"), "fecha_ultimo_pago",
        F.col("_firma").alias("fecha_contrato"), "fecha_precarta", lit_date(business_date).alias("fecha_emision"))


def termination_notices(folios: DataFrame, exp: DataFrame, sv: DataFrame, ges: DataFrame,
                        business_date: dt.date) -> tuple[DataFrame, DataFrame]:
    """Merged termination fields for folios with both dates, and the rejects lacking either."""
    cands = termination_candidates(folios, exp, sv, ges, business_date)
    complete = F.col("fecha_contrato").isNotNull() & F.col("fecha_precarta").isNotNull()
    body = F.concat(
        F.lit("Estimado(a) "), F.col("cliente"), F.lit(":\n\nPor medio de la presente le notificamos la rescisión "),
        F.lit("del contrato firmado el "), long_date("fecha_contrato"), F.lit(" sobre la unidad "), F.col("unidad"),
        F.coalesce(F.concat(F.lit(" ("), F.col("area").cast("string"), F.lit(" m²)")), F.lit("")),
        F.lit(", al no haberse regularizado el adeudo señalado en la carta del "), long_date("fecha_precarta"),
        F.lit(". Parcialidades vencidas: "), F.col("parcialidades_vencidas").cast("string"),
        F.lit("; monto vencido: "), notice_amount("monto_vencido"), F.lit(".\n\nEmitida el "),
        long_date("fecha_emision"), F.lit("."))
    ok = cands.filter(complete).withColumn("cuerpo", body)
    missing = F.concat_ws(", ", F.when(F.col("fecha_contrato").isNull(), F.lit("fecha_contrato")),
                          F.when(F.col("fecha_precarta").isNull(), F.lit("fecha_precarta")))
    rejects = cands.filter(~complete).select("folio", missing.alias("faltante"))
    return ok, rejects


#: Kinds of notice in the register.
FINAL_WARNING, TERMINATION = "precancelacion", "rescision"


def notice_path(folio: Column, prefix: str, cliente: Column) -> Column:
    """folio/Prefix_folio_Client, the client reduced to safe characters."""
    return F.concat(folio, F.lit("/"), F.lit(prefix), F.lit("_"), folio, F.lit("_"), file_name_part(cliente))


def notice_paths(warn_folios: DataFrame, term_folios: DataFrame, exp: DataFrame, sv: DataFrame) -> DataFrame:
    warn = _fields(warn_folios.select("folio").distinct(), exp, sv).select(
        "folio", F.lit("precancelacion").alias("tipo"), notice_path(F.col("folio"), "Pre-carta", F.col("cliente"))
        .alias("ruta_base"))
    term = _fields(term_folios.select("folio").distinct(), exp, sv).select(
        "folio", F.lit("rescision").alias("tipo"), notice_path(F.col("folio"), "Rescision", F.col("cliente"))
        .alias("ruta_base"))
    return warn.unionByName(term)


def _owner(existing: Column, actor: str) -> Column:
    return F.when(F.coalesce(existing, F.lit("")) == F.lit(""), F.lit(actor)).otherwise(existing)


def issue_warnings(notices: DataFrame, ges: DataFrame, actor: str, now: dt.datetime,
                   business_date: dt.date) -> DataFrame:
    """The case values each issued warning sets; folios without a case get a new one."""
    cases = ges.select("folio", "cobrador")
    return notices.select("folio", "fecha_limite").join(cases, "folio", "left").select(
        "folio", F.lit("carta_precancelacion").alias("estatus"), lit_date(business_date).alias("fecha_carta"),
        F.lit(WARNING_NEXT_ACTION).alias("prox_accion"), F.col("fecha_limite").alias("prox_fecha"),
        _owner(F.col("cobrador"), actor).alias("cobrador"), F.lit(actor).alias("updated_by"),
        lit_instant(now).alias("updated_at"))


def issue_terminations(notices: DataFrame, ges: DataFrame, actor: str, now: dt.datetime,
                       business_date: dt.date, policy: Policy = Policy()) -> DataFrame:
    cases = ges.select("folio", "cobrador")
    t = lit_date(business_date)
    return notices.select("folio").join(cases, "folio", "left").select(
        "folio", F.lit("rescindido").alias("estatus"), t.alias("fecha_aviso_final"),
        F.lit(TERMINATION_NEXT_ACTION).alias("prox_accion"),
        F.date_add(t, policy.closeout_calendar_days).alias("prox_fecha"),
        _owner(F.col("cobrador"), actor).alias("cobrador"), F.lit(actor).alias("updated_by"),
        lit_instant(now).alias("updated_at"))


def merge_issued(ges: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply issued-notice case values to the case table, creating missing cases."""
    touched = [c for c in changes.columns if c != "folio"]
    renamed = changes.select("folio", *[F.col(c).alias("_n_" + c) for c in touched], F.lit(True).alias("_hit"))
    merged = ges.join(renamed, "folio", "full")
    cols = []
    for c in ("estatus", "prox_accion", "prox_fecha", "notas", "cobrador", "fecha_contactado", "fecha_carta",
              "fecha_aviso_final", "updated_at", "updated_by"):
        if c in touched:
            cols.append(F.when(F.col("_hit"), F.col("_n_" + c)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return merged.select("folio", *cols)


def notice_audit(notices: DataFrame, tipo: str, text: Column, actor: str, now: dt.datetime) -> DataFrame:
    ts = lit_instant(now)
    return notices.select(
        audit_id(F.lit(tipo), F.col("folio"), ts.cast("string")).alias("id"), "folio", ts.alias("fecha"),
        F.lit(tipo).alias("tipo"), text.alias("descripcion"), F.lit(actor).alias("agente"), ts.alias("creado_en"))


def archive_register(notices: DataFrame, tipo: str, prefix: str, actor: str, now: dt.datetime) -> DataFrame:
    """One register row per issued notice: id, folio, type, author, time and the body's path."""
    ts = lit_instant(now)
    path = F.concat(notice_path(F.col("folio"), prefix, F.col("cliente")), F.lit(".txt"))
    return notices.select(
        audit_id(F.lit("carta"), F.lit(tipo), F.col("folio"), ts.cast("string")).alias("id"), "folio",
        F.lit(tipo).alias("tipo"), F.lit(actor).alias("generada_por"), ts.alias("generada_en"),
        path.alias("archivo_path"), "cuerpo")


def archive_bodies(store: DataFrame | None, register: DataFrame) -> DataFrame:
    """Notice bodies keyed by path: a new issue under the same path replaces the stored body."""
    new = register.select("archivo_path", "cuerpo", "generada_en")
    both = new if store is None else store.select("archivo_path", "cuerpo", "generada_en").unionByName(new)
    latest = both.groupBy("archivo_path").agg(F.max_by(F.struct("cuerpo", "generada_en"), "generada_en").alias("b"))
    return latest.select("archivo_path", F.col("b.cuerpo").alias("cuerpo"), F.col("b.generada_en").alias("generada_en"))
