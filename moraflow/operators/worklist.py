"""The daily work queue: six rules over cases, promises, arrears and contacts.

Each rule yields rows of the same shape.  The rules are unioned first and
the client name and overdue amount are looked up once for all of them, so
the contract and overdue tables are joined a single time per queue.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moraflow.functions.dates import add_business_days, lit_date, utc_date
from moraflow.functions.labels import short_date
from moraflow.operators.payments import PaymentLedger, day_receipts, received_since
from moraflow.operators.ranking import with_positions
from moraflow.operators.reconcile import evidence_text
from moraflow.policy import NO_FOLLOWUP_STATUSES, WARNING_STATUSES, Policy
from moraflow.schemas import QUEUE_COLUMNS



def _null(typ: str) -> Column:
    return F.lit(None).cast(typ)


# Columns every rule produces before the shared lookup; ``_monto_sv`` asks for the overdue amount.
_RULE_COLUMNS = ("tipo_item", "prioridad", "folio", "descripcion", "fecha", "monto", "agente", "estado",
                 "pago_detectado", "_monto_sv")


def _notes(col: str = "notas") -> Column:
    """': ' + notes, or '' when there are none."""
    return F.coalesce(F.concat(F.lit(": "), F.col(col)), F.lit(""))


def _rule(df: DataFrame, tipo: str, prioridad: int, descripcion: Column, fecha: Column, monto: Column,
          agente: Column, estado: Column, pago: Column | None = None, monto_sv: bool = False) -> DataFrame:
    return df.select(
        F.lit(tipo).alias("tipo_item"), F.lit(prioridad).alias("prioridad"), F.col("folio"),
        descripcion.alias("descripcion"), fecha.alias("fecha"), monto.cast("decimal(18,2)").alias("monto"),
        agente.alias("agente"), estado.alias("estado"),
        (pago if pago is not None else _null("string")).alias("pago_detectado"), F.lit(monto_sv).alias("_monto_sv"),
    )


def _due_state(day: Column, business_date: dt.date) -> Column:
    return F.when(day < lit_date(business_date), F.lit("vencida")).otherwise(F.lit("hoy"))


def _termination_flag(ges: DataFrame, business_date: dt.date, policy: Policy) -> DataFrame:
    """Cases with ``vence`` (warning deadline) and ``_termina``: warned and past the deadline."""
    vence = add_business_days("fecha_carta", policy.warning_business_days)
    due = ((F.col("estatus") == F.lit("carta_precancelacion")) & F.col("fecha_carta").isNotNull()
           & (vence <= lit_date(business_date)))
    return ges.withColumn("vence", vence).withColumn("_termina", F.coalesce(due, F.lit(False)))


def warned_due(ges: DataFrame, business_date: dt.date, policy: Policy = Policy()) -> DataFrame:
    """Cases in 'carta_precancelacion' whose warning period has ended: folio, fecha_carta, vence, cobrador."""
    return (_termination_flag(ges, business_date, policy).filter(F.col("_termina"))
            .select("folio", "fecha_carta", "vence", "cobrador"))


def _overdue_cases(sv: DataFrame, ges: DataFrame, policy: Policy) -> DataFrame:
    """Overdue accounts with their case (one row per folio) and ``_avisar``: eligible for a warning."""
    case = ges.select("folio", "estatus", "fecha_carta", "cobrador")
    joined = sv.select("folio", "parcialidades_vencidas").join(case, "folio", "left")
    warn = ((F.col("parcialidades_vencidas") >= F.lit(policy.warning_threshold))
            & F.coalesce(F.col("estatus"), F.lit("sin_gestion")).isin(*WARNING_STATUSES)
            & F.col("fecha_carta").isNull())
    return joined.withColumn("_avisar", F.coalesce(warn, F.lit(False)))


def warning_folios(sv: DataFrame, ges: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Overdue accounts eligible for a final warning, with the case columns the rule needs."""
    return _overdue_cases(sv, ges, policy).filter(F.col("_avisar")).drop("_avisar")


def rule_terminations(ges: DataFrame, business_date: dt.date, policy: Policy = Policy()) -> DataFrame:
    due = warned_due(ges, business_date, policy)
    text = F.concat(F.lit("Enviar cancelación definitiva — la pre-carta del "), short_date("fecha_carta"),
                    F.lit(" cumplió su plazo"))
    return _rule(due, "enviar_rescision", 1, text, F.col("vence"), _null("decimal(18,2)"), F.col("cobrador"),
                 F.lit("vencida"), monto_sv=True)


def _promises_due_rows(com: DataFrame, pag: DataFrame | None, business_date: dt.date, detailed: bool,
                       ledger: PaymentLedger | None = None) -> DataFrame:
    t = lit_date(business_date)
    due = com.filter((F.col("estatus") == F.lit("pendiente")) & (F.col("fecha_compromiso") <= t))
    due = due.select("id", "folio", "fecha_compromiso", "monto", "agente", "notas", "creado_en")
    if detailed:
        if ledger is None:  # few accounts have a promise due: leave out the others' receipts before they are sorted
            receipts = day_receipts(pag).join(due.select("folio"), "folio", "left_semi")
            ledger = PaymentLedger(None, due.select("folio", utc_date("creado_en").alias("dia")), receipts)
        due = received_since(ledger, due, utc_date("creado_en"))
        pago = evidence_text(F.col("_desde_total"), F.col("_desde"))
        late = F.datediff(t, F.col("fecha_compromiso")).cast("string")
        text = F.when(F.col("fecha_compromiso") == t,
                      F.concat(F.lit("HOY vence el compromiso"), _notes(), F.lit(" — confirmar depósito"))
                      ).otherwise(F.concat(F.lit("Compromiso vencido hace "), late, F.lit(" día(s)"), _notes(),
                                           F.lit(" — verificar o marcar no pagó")))
    else:
        pago = None
        text = F.concat(F.lit("Compromiso de pago"), _notes())
    return _rule(due, "compromiso", 2, text, F.col("fecha_compromiso"), F.col("monto"), F.col("agente"),
                 _due_state(F.col("fecha_compromiso"), business_date), pago)


def rule_promises_due(com: DataFrame, pag: DataFrame, business_date: dt.date,
                      ledger: PaymentLedger | None = None) -> DataFrame:
    return _promises_due_rows(com, pag, business_date, detailed=True, ledger=ledger)


def rule_reminders(com: DataFrame, business_date: dt.date, policy: Policy = Policy()) -> DataFrame:
    tomorrow = F.date_add(lit_date(business_date), policy.reminder_lead_days)
    due = com.filter((F.col("estatus") == F.lit("pendiente")) & (F.col("fecha_compromiso") == tomorrow))
    text = F.concat(F.lit("Recordar al cliente su compromiso de MAÑANA"), _notes())
    return _rule(due, "recordatorio_compromiso", 3, text, F.col("fecha_compromiso"), F.col("monto"),
                 F.col("agente"), F.lit("hoy"))


def rule_actions(ges: DataFrame, business_date: dt.date, policy: Policy = Policy(), prioridad: int = 4) -> DataFrame:
    """Due next actions; a case due for termination (rule 1, same row) shows only there."""
    cases = _termination_flag(ges, business_date, policy)
    due = cases.filter(F.col("prox_accion").isNotNull() & (F.col("prox_fecha") <= lit_date(business_date))
                       & ~F.col("_termina"))
    return _rule(due, "accion", prioridad, F.col("prox_accion"), F.col("prox_fecha"), _null("decimal(18,2)"),
                 F.col("cobrador"), _due_state(F.col("prox_fecha"), business_date))


def rule_warnings(sv: DataFrame, ges: DataFrame, policy: Policy = Policy(), prioridad: int = 5) -> DataFrame:
    cands = warning_folios(sv, ges, policy)
    text = F.concat(F.lit("Enviar carta pre-cancelación — "), F.col("parcialidades_vencidas").cast("string"),
                    F.lit(" parcialidades vencidas"))
    return _rule(cands, "enviar_precarta", prioridad, text, _null("date"), _null("decimal(18,2)"), F.col("cobrador"),
                 F.lit("sugerida"), monto_sv=True)


def rule_followups(sv: DataFrame, ges: DataFrame, con: DataFrame, com: DataFrame, business_date: dt.date,
                   policy: Policy = Policy(), prioridad: int = 6) -> DataFrame:
    """Silent overdue accounts; an account suggested for a warning (rule 5, same row) shows only there."""
    latest = con.groupBy("folio").agg(F.max("fecha").alias("_max"))
    base = _overdue_cases(sv, ges, policy).join(latest, "folio", "left")
    base = base.withColumn("ultimo", utc_date("_max"))
    limit = F.date_sub(lit_date(business_date), policy.followup_silence_days)
    base = base.filter(~F.coalesce(F.col("estatus"), F.lit("sin_gestion")).isin(*NO_FOLLOWUP_STATUSES)
                       & (F.col("ultimo").isNull() | (F.col("ultimo") <= limit)) & ~F.col("_avisar"))
    pending = com.filter(F.col("estatus") == F.lit("pendiente")).select("folio")
    base = base.join(pending, "folio", "left_anti")
    text = F.when(F.col("ultimo").isNull(), F.lit("Sin ningún contacto registrado — dar primer seguimiento")
                  ).otherwise(F.concat(F.lit("Sin contacto desde el "), short_date("ultimo"),
                                       F.lit(" — dar seguimiento")))
    return _rule(base, "seguimiento", prioridad, text, _null("date"), _null("decimal(18,2)"), F.col("cobrador"),
                 F.lit("sugerida"), monto_sv=True)


def _with_clients(rules: DataFrame, exp: DataFrame, sv: DataFrame) -> DataFrame:
    """Fill the client name (contract first, then overdue report) and the overdue amount once."""
    names = exp.select("folio", F.col("nombre_cliente").alias("_nc"))
    arrears = sv.select("folio", F.col("cliente").alias("_sc"), F.col("monto_vencido").alias("_mv"))
    joined = rules.join(names, "folio", "left").join(arrears, "folio", "left")
    return joined.withColumn("cliente", F.coalesce("_nc", "_sc")).withColumn(
        "monto", F.when(F.col("_monto_sv"), F.col("_mv")).otherwise(F.col("monto")))


def _rule_rows(tables, clock, policy: Policy, rules, ledger: PaymentLedger | None, evidence: bool) -> DataFrame:
    """Rows of the selected rules; without ``evidence`` payments are not read."""
    t = clock.business_date
    builders = {
        1: lambda: rule_terminations(tables.gestiones, t, policy),
        2: lambda: _promises_due_rows(tables.compromisos, tables.pagos if evidence else None, t, evidence, ledger),
        3: lambda: rule_reminders(tables.compromisos, t, policy),
        4: lambda: rule_actions(tables.gestiones, t, policy),
        5: lambda: rule_warnings(tables.saldos_vencidos, tables.gestiones, policy),
        6: lambda: rule_followups(tables.saldos_vencidos, tables.gestiones, tables.contactos, tables.compromisos,
                                  t, policy),
    }
    parts = [builders[r]() for r in rules]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union


def queue_rules(tables, clock, policy: Policy = Policy(), rules=(1, 2, 3, 4, 5, 6),
                ledger: PaymentLedger | None = None) -> DataFrame:
    """Rows of the selected rules, with client names; ``tables`` exposes the stored tables."""
    rows = _rule_rows(tables, clock, policy, rules, ledger, evidence=True)
    return _with_clients(rows, tables.expedientes, tables.saldos_vencidos).select(*QUEUE_COLUMNS)


def queue_items(tables, clock, policy: Policy = Policy()) -> DataFrame:
    """Rule, account and agent of every queue item, for counts: reads neither payments nor client names."""
    rows = _rule_rows(tables, clock, policy, (1, 2, 3, 4, 5, 6), None, evidence=False)
    return rows.select("tipo_item", "prioridad", "folio", "agente")


def work_queue(tables, clock, policy: Policy = Policy(), ledger: PaymentLedger | None = None) -> DataFrame:
    """All six rules as one bag of actionable items."""
    return queue_rules(tables, clock, policy, ledger=ledger)


def work_queue_basic(tables, clock, policy: Policy = Policy()) -> DataFrame:
    """The earlier five-rule queue: no reminders, no payment detection, plain promise text."""
    t = clock.business_date
    parts = [
        rule_terminations(tables.gestiones, t, policy),
        _promises_due_rows(tables.compromisos, None, t, detailed=False),
        rule_actions(tables.gestiones, t, policy, prioridad=3),
        rule_warnings(tables.saldos_vencidos, tables.gestiones, policy, prioridad=4),
        rule_followups(tables.saldos_vencidos, tables.gestiones, tables.contactos, tables.compromisos, t, policy,
                       prioridad=5),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    out = _with_clients(union, tables.expedientes, tables.saldos_vencidos)
    return out.select(*[c for c in QUEUE_COLUMNS if c != "pago_detectado"])


def queue_order() -> list[Column]:
    """Priority, date with nulls last, amount largest first with nulls first; then every other column."""
    return [F.col("prioridad").asc(), F.col("fecha").asc_nulls_last(), F.col("monto").desc_nulls_first(),
            F.col("folio").asc(), F.col("tipo_item").asc(), F.col("descripcion").asc_nulls_first(),
            F.col("agente").asc_nulls_first(), F.col("cliente").asc_nulls_first(), F.col("estado").asc(),
            F.col("pago_detectado").asc_nulls_first()]


def ranked_queue(queue: DataFrame) -> DataFrame:
    """The queue with positions: priority, date (nulls last), amount (largest and nulls first)."""
    ranked = with_positions(queue, queue_order())
    return ranked.select("posicion", *QUEUE_COLUMNS)


def agent_queue(queue: DataFrame, agent: str) -> DataFrame:
    """One collector's items plus unassigned ones (null or empty agent)."""
    return queue.filter(F.coalesce(F.col("agente"), F.lit("")).isin("", agent))


def queue_counts(queue: DataFrame) -> DataFrame:
    return queue.groupBy("tipo_item", "prioridad").agg(F.count(F.lit(1)).alias("n"))


def due_today(ges: DataFrame, com: DataFrame, utc_day: dt.date) -> DataFrame:
    """Legacy list of due actions and pending promises against the UTC date."""
    d = lit_date(utc_day)

    def state(c):
        return F.when(c < d, F.lit("vencida")).otherwise(F.lit("hoy"))

    actions = ges.filter(F.col("prox_accion").isNotNull() & (F.col("prox_fecha") <= d)).select(
        F.lit("accion").alias("tipo_item"), "folio", F.col("prox_accion").alias("descripcion"),
        F.col("prox_fecha").alias("fecha"), F.col("cobrador").alias("agente"), _null("decimal(18,2)").alias("monto"),
        state(F.col("prox_fecha")).alias("estado"))
    promises = com.filter((F.col("estatus") == F.lit("pendiente")) & (F.col("fecha_compromiso") <= d)).select(
        F.lit("compromiso").alias("tipo_item"), "folio", F.lit("Compromiso de pago").alias("descripcion"),
        F.col("fecha_compromiso").alias("fecha"), "agente", F.col("monto"), state(F.col("fecha_compromiso"))
        .alias("estado"))
    return actions.unionByName(promises)


def upcoming_actions(ges: DataFrame, business_date: dt.date) -> DataFrame:
    return ges.filter((F.col("prox_fecha") > lit_date(business_date)) & F.col("prox_accion").isNotNull()).select(
        "folio", "prox_accion", "prox_fecha", "cobrador")


def upcoming_promises(com: DataFrame, business_date: dt.date) -> DataFrame:
    return com.filter((F.col("estatus") == F.lit("pendiente"))
                      & (F.col("fecha_compromiso") > lit_date(business_date))).select(
        "id", "folio", "fecha_compromiso", "monto", "agente", "notas")


def upcoming_counts(ges: DataFrame, com: DataFrame, business_date: dt.date) -> DataFrame:
    """Both counts from one pass over a tagged union of the two lists."""
    a = upcoming_actions(ges, business_date).select(F.lit(1).alias("_a"), F.lit(0).alias("_p"))
    p = upcoming_promises(com, business_date).select(F.lit(0).alias("_a"), F.lit(1).alias("_p"))
    return a.unionByName(p).agg(F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("acciones"),
                                F.coalesce(F.sum("_p"), F.lit(0)).cast("bigint").alias("compromisos"))


def early_reminders(com: DataFrame, exp: DataFrame, sv: DataFrame, business_date: dt.date,
                    leads=(2, 3)) -> DataFrame:
    ahead = F.datediff(F.col("fecha_compromiso"), lit_date(business_date))
    due = com.filter((F.col("estatus") == F.lit("pendiente")) & ahead.isin(*leads)).withColumn("dias_antes", ahead)
    names = exp.select("folio", F.col("nombre_cliente").alias("_nc"))
    arrears = sv.select("folio", F.col("cliente").alias("_sc"))
    out = due.join(names, "folio", "left").join(arrears, "folio", "left")
    return out.select("id", "folio", F.coalesce("_nc", "_sc").alias("cliente"), "fecha_compromiso",
                      F.col("dias_antes").cast("int"), "monto", "agente")
