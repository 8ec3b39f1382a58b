"""Collectors' actions applied in bulk: screening, case merge, promises and audit notes.

The action log holds one row per click: ``(action_id, ts, folio, actor, kind,
tipo, texto, fecha, monto, estatus, promise_id)``.  Effects follow the order
``(ts, action_id)`` whatever order the rows arrive in.  A case column ends
with the value of the last action that touches it, which is an aggregate
(``max_by`` over the order) rather than a replay, so any split of the log
into pieces gives the same state and Spark combines it map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moraflow.functions.dates import lit_instant, local_date
from moraflow.functions.labels import blank_to_null, plain_amount, short_date, short_date_or_dash, status_label
from moraflow.operators.ranking import with_positions
from moraflow.operators.reconcile import COMPROMISOS_COLUMNS, audit_id
from moraflow.policy import CLOSED_STATUSES, Policy
from moraflow.session import checkpoint_dir

KNOWN_KINDS = ("contact", "promise", "resolve", "status", "schedule", "dismiss", "remind")
CASE_KINDS = ("contact", "status", "schedule", "dismiss")
CREATING_KINDS = ("contact", "status", "schedule")


def _order() -> Column:
    return F.struct(F.col("ts"), F.col("action_id"))


def distinct_actions(actions: DataFrame) -> DataFrame:
    """Repeated deliveries of one action_id are identical rows; keep one."""
    return actions.dropDuplicates(["action_id"])


def active_staff(perfiles: DataFrame) -> DataFrame:
    """Names of active staff."""
    return perfiles.filter(F.col("activo")).select(F.col("nombre").alias("_staff")).distinct()


def screen_actions(actions: DataFrame, perfiles: DataFrame) -> DataFrame:
    """Every distinct action with ``aceptada``: its actor is the exact name of an active staff member."""
    acts = distinct_actions(actions)
    flagged = acts.join(active_staff(perfiles), F.col("actor") == F.col("_staff"), "left")
    return flagged.select("action_id", "folio", "actor", "kind", F.col("_staff").isNotNull().alias("aceptada"))


def judged_actions(actions: DataFrame, perfiles: DataFrame) -> DataFrame:
    """Every distinct action with all its columns and ``aceptada``: an active actor and a known kind."""
    flagged = distinct_actions(actions).join(active_staff(perfiles), F.col("actor") == F.col("_staff"), "left")
    known = F.coalesce(F.col("kind").isin(*KNOWN_KINDS), F.lit(False))
    return flagged.withColumn("aceptada", F.col("_staff").isNotNull() & known).drop("_staff")


def screen_import(perfiles: DataFrame, actor: str) -> DataFrame:
    """One row: whether ``actor`` may run an import, that is, is an active staff member with role admin."""
    admins = perfiles.filter(F.col("activo") & (F.col("rol") == F.lit("admin")) & (F.col("nombre") == F.lit(actor)))
    return admins.agg((F.count(F.lit(1)) > 0).alias("permitida")).select(F.lit(actor).alias("actor"), "permitida")


def accepted_actions(actions: DataFrame, perfiles: DataFrame) -> DataFrame:
    acts = distinct_actions(actions)
    return acts.join(active_staff(perfiles), F.col("actor") == F.col("_staff"), "left_semi")


def case_events(accepted: DataFrame, ges: DataFrame, zone: str) -> DataFrame:
    """Case-affecting actions that take effect, with what each one touches.

    A dismiss takes effect only on a case that exists at that moment: one in
    the stored table, or created by an earlier contact, status or schedule.
    """
    acts = accepted.filter(F.col("kind").isin(*CASE_KINDS)
                           & ~((F.col("kind") == F.lit("status")) & F.col("estatus").isNull()))
    creators = acts.filter(F.col("kind").isin(*CREATING_KINDS)).groupBy("folio").agg(
        F.min(_order()).alias("_first_create"))
    existing = ges.select("folio", F.lit(True).alias("_existe"))
    tagged = acts.join(creators, "folio", "left").join(existing, "folio", "left")
    takes_effect = (F.col("kind") != F.lit("dismiss")) | F.col("_existe").isNotNull() | (
        F.col("_first_create") < _order())
    events = tagged.filter(F.coalesce(takes_effect, F.lit(False)))
    kind = F.col("kind")
    closing = (kind == F.lit("status")) & F.col("estatus").isin(*CLOSED_STATUSES)
    touches_next = (kind == F.lit("schedule")) | (kind == F.lit("dismiss")) | closing
    next_text = F.when(kind == F.lit("schedule"), blank_to_null("texto"))
    next_date = F.when(kind == F.lit("schedule"), F.col("fecha"))
    return events.select(
        "action_id", "ts", "folio", "actor", "kind", _order().alias("_o"),
        F.when(kind == F.lit("status"), F.col("estatus")).alias("_estatus"),
        touches_next.alias("_toca_prox"), next_text.alias("_prox_accion"), next_date.alias("_prox_fecha"),
        F.when(kind == F.lit("contact"), local_date("ts", zone)).alias("_contactado"),
        kind.isin(*CREATING_KINDS).alias("_crea"),
    )


def merge_case_changes(ges: DataFrame, accepted: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """The next case table after applying every accepted case action in order."""
    ev = case_events(accepted, ges, policy.business_zone)
    o = F.col("_o")

    def last(value: Column, touched: Column) -> Column:
        return F.max_by(F.struct(value.alias("v")), F.when(touched, o))

    changes = ev.groupBy("folio").agg(
        last(F.col("_estatus"), F.col("_estatus").isNotNull()).alias("_e"),
        last(F.struct(F.col("_prox_accion").alias("a"), F.col("_prox_fecha").alias("f")), F.col("_toca_prox"))
        .alias("_p"),
        last(F.col("_contactado"), F.col("_contactado").isNotNull()).alias("_c"),
        F.min_by(F.col("actor"), F.when(F.col("_crea"), o)).alias("_owner"),
        F.max_by(F.col("actor"), o).alias("_by"),
        F.max(F.col("ts")).alias("_at"),
        F.bool_or(F.col("_crea")).alias("_crea"),
    )
    merged = ges.withColumn("_old", F.lit(True)).join(changes, "folio", "full")
    merged = merged.filter(F.col("_old").isNotNull() | F.coalesce(F.col("_crea"), F.lit(False)))
    owner = F.col("cobrador")
    return merged.select(
        "folio",
        F.coalesce(F.when(F.col("_e").isNotNull(), F.col("_e.v")), F.col("estatus"), F.lit("sin_gestion"))
        .alias("estatus"),
        F.when(F.col("_p").isNotNull(), F.col("_p.v.a")).otherwise(F.col("prox_accion")).alias("prox_accion"),
        F.when(F.col("_p").isNotNull(), F.col("_p.v.f")).otherwise(F.col("prox_fecha")).alias("prox_fecha"),
        "notas",
        F.when(F.coalesce(owner, F.lit("")) == F.lit(""), F.coalesce(F.col("_owner"), owner)).otherwise(owner)
        .alias("cobrador"),
        F.when(F.col("_c").isNotNull(), F.col("_c.v")).otherwise(F.col("fecha_contactado")).alias("fecha_contactado"),
        "fecha_carta", "fecha_aviso_final",
        F.coalesce(F.col("_at"), F.col("updated_at")).alias("updated_at"),
        F.coalesce(F.col("_by"), F.col("updated_by")).alias("updated_by"),
    )


def log_contacts(accepted: DataFrame) -> DataFrame:
    """Contact events for contact actions; the empty note becomes null."""
    return accepted.filter(F.col("kind") == F.lit("contact")).select(
        "action_id", "folio", F.col("ts").alias("fecha"), "tipo", blank_to_null("texto").alias("descripcion"),
        F.col("actor").alias("agente"))


def register_promises(accepted: DataFrame) -> DataFrame:
    """New pending promises from promise actions that carry a due date."""
    acts = accepted.filter((F.col("kind") == F.lit("promise")) & F.col("fecha").isNotNull())
    return acts.select(
        F.col("action_id").alias("id"), "folio", F.col("fecha").alias("fecha_compromiso"),
        F.col("monto").cast("decimal(18,2)").alias("monto"), F.lit("pendiente").alias("estatus"),
        F.col("actor").alias("agente"), blank_to_null("texto").alias("notas"), F.col("ts").alias("creado_en"),
        F.lit(None).cast("timestamp").alias("resuelto_en"), F.lit(False).alias("verificado"),
        F.lit(None).cast("decimal(18,2)").alias("monto_verificado"))


def _first_marks_by_date(promises: DataFrame, marks: DataFrame, mark: Column) -> DataFrame:
    """For every pending promise, the first mark of its folio and due date once it existed.

    Promises and marks of a folio and date are read from the latest back, so
    the mark last seen before a promise is the first one after it; they are
    never paired with each other.
    """
    pending = promises.filter((F.col("_st0") == F.lit("pendiente")) & F.col("_ce").isNotNull()).select(
        F.col("_folio").alias("folio"), F.col("_fc").alias("fecha"), F.col("_ce").alias("_at"), "_id")
    seen = marks.select("folio", "fecha", F.col("ts").alias("_at"), mark.alias("_mark"))
    latest_first = Window.partitionBy("folio", "fecha").orderBy(
        F.desc("_at"), F.col("_id").asc_nulls_first(), F.desc("_mark")).rowsBetween(Window.unboundedPreceding, 0)
    both = pending.unionByName(seen, allowMissingColumns=True)
    found = both.withColumn("_first_date", F.last("_mark", ignorenulls=True).over(latest_first))
    return found.filter(F.col("_id").isNotNull() & F.col("_first_date").isNotNull()).select("_id", "_first_date")


def resolve_promises(com: DataFrame, accepted: DataFrame) -> DataFrame:
    """Every promise after the kept/broken marks, one row per id.

    A mark by id applies whenever the promise already existed.  A mark by
    folio and due date applies to promises still pending at that moment,
    which is only until the first mark that reaches them; so per promise the
    result is the later of its last mark by id and, when it came first, its
    first mark by date.  Promises that an earlier run registered stay as they
    are stored, so a log may be applied again.
    """
    com = com.select(*COMPROMISOS_COLUMNS)
    promises = com.unionByName(register_promises(accepted).join(com.select("id"), "id", "left_anti").select(com.columns))
    marks = accepted.filter((F.col("kind") == F.lit("resolve")) & F.col("estatus").isin("cumplido", "incumplido"))
    marks = marks.select("action_id", "ts", "folio", "fecha", "estatus", "promise_id", _order().alias("_o"))
    p = promises.select(F.col("id").alias("_id"), F.col("folio").alias("_folio"),
                        F.col("fecha_compromiso").alias("_fc"), F.col("creado_en").alias("_ce"),
                        F.col("estatus").alias("_st0"))
    by_id = marks.filter(F.col("promise_id").isNotNull()).join(
        p, (F.col("promise_id") == F.col("_id")) & (F.col("_ce") <= F.col("ts")))
    mark = F.struct(F.col("_o").alias("o"), F.col("estatus").alias("e"), F.col("ts").alias("t"))
    ids = by_id.groupBy("_id").agg(F.max(mark).alias("_last_id"), F.min("_o").alias("_first_id"))
    dates = _first_marks_by_date(p, marks.filter(F.col("promise_id").isNull() & F.col("fecha").isNotNull()), mark)
    per = ids.join(dates, "_id", "full")
    date_applies = F.col("_first_date").isNotNull() & (
        F.col("_first_id").isNull() | (F.col("_first_date.o") < F.col("_first_id")))
    final = F.when(date_applies & (F.col("_last_id").isNull() | (F.col("_first_date.o") > F.col("_last_id.o"))),
                   F.col("_first_date")).otherwise(F.col("_last_id"))
    per = per.select(F.col("_id").alias("id"), final.alias("_m"))
    out = promises.join(per, "id", "left")
    return out.select(
        "id", "folio", "fecha_compromiso", "monto",
        F.coalesce(F.col("_m.e"), F.col("estatus")).alias("estatus"), "agente", "notas", "creado_en",
        F.when(F.col("_m").isNotNull(), F.col("_m.t")).otherwise(F.col("resuelto_en")).alias("resuelto_en"),
        "verificado", "monto_verificado")


def change_statuses(accepted: DataFrame) -> DataFrame:
    acts = accepted.filter((F.col("kind") == F.lit("status")) & F.col("estatus").isNotNull())
    return acts.select(
        "action_id", "folio", F.col("ts").alias("fecha"), F.lit("Estatus").alias("tipo"),
        F.col("actor").alias("agente"),
        F.concat(F.lit("Estatus cambiado a: "), status_label("estatus")).alias("descripcion"),
        F.col("estatus").isin(*CLOSED_STATUSES).alias("limpia"))


def schedule_actions(next_ges: DataFrame, accepted: DataFrame) -> DataFrame:
    scheduled = accepted.filter(F.col("kind") == F.lit("schedule")).select("folio").distinct()
    return next_ges.join(scheduled, "folio", "left_semi").select("folio", "prox_accion", "prox_fecha")


def dismiss_actions(ges: DataFrame, accepted: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Audit notes of dismissals that took effect, naming the action they dismissed.

    The dismissed text is the next action as it stood just before: the value
    set by the previous event touching it, else the stored one.  Touch events
    are placed by one global sort on (folio, order), so the previous event of
    a dismissal is the row one position earlier; an equi-join on
    (folio, position) finds it without holding a folio's events in one task.
    """
    ev = case_events(accepted, ges, policy.business_zone).filter(F.col("_toca_prox")).select(
        "action_id", "ts", "folio", "actor", "kind", "_o", "_prox_accion")
    placed = with_positions(ev, [F.col("folio").asc(), F.col("_o").asc()], name="_pos", as_type="bigint")
    before = placed.select("folio", (F.col("_pos") + F.lit(1)).alias("_pos"),
                           F.struct(F.col("_prox_accion").alias("v")).alias("_antes"))
    dismissals = placed.filter(F.col("kind") == F.lit("dismiss")).join(before, ["folio", "_pos"], "left")
    stored = ges.select("folio", F.col("prox_accion").alias("_stored"))
    dismissals = dismissals.join(stored, "folio", "left")
    previous = F.when(F.col("_antes").isNotNull(), F.col("_antes.v")).otherwise(F.col("_stored"))
    return dismissals.select("action_id", "folio", F.col("ts").alias("fecha"), F.lit("Sistema").alias("tipo"),
                             F.col("actor").alias("agente"),
                             F.concat(F.lit("Acción descartada: "), previous).alias("descripcion"))


def log_reminders(accepted: DataFrame) -> DataFrame:
    return accepted.filter(F.col("kind") == F.lit("remind")).select(
        "action_id", "folio", F.col("ts").alias("fecha"), F.lit("Recordatorio").alias("tipo"),
        F.col("actor").alias("agente"),
        F.concat(F.lit("Recordatorio enviado del compromiso del "), short_date_or_dash("fecha")).alias("descripcion"))


def promise_audit(accepted: DataFrame, com: DataFrame | None = None) -> DataFrame:
    """'Compromiso' notes for registered promises and for every kept/broken mark.

    A mark names the due date of the promise it reaches: the promise's own
    date for a mark by id (looked up in ``com`` and the newly registered
    promises), the action's date for a mark by folio and date.
    """
    made = register_promises(accepted)
    known = made.select("id", "fecha_compromiso")
    if com is not None:
        known = com.select("id", "fecha_compromiso").unionByName(known)
    made = made.select(
        F.col("id").alias("action_id"), "folio", F.col("creado_en").alias("fecha"), F.lit("Compromiso").alias("tipo"),
        F.col("agente"),
        F.concat(F.lit("Compromiso de pago registrado para el "), short_date("fecha_compromiso"), F.lit(" por "),
                 F.coalesce(F.concat(F.lit("$"), plain_amount("monto")), F.lit("monto no indicado")))
        .alias("descripcion"))
    marks = accepted.filter((F.col("kind") == F.lit("resolve")) & F.col("estatus").isin("cumplido", "incumplido"))
    marks = marks.join(known.select(F.col("id").alias("promise_id"), F.col("fecha_compromiso").alias("_vence")),
                       "promise_id", "left")
    due = F.coalesce(F.col("_vence"), F.col("fecha"))
    marked = marks.select(
        "action_id", "folio", F.col("ts").alias("fecha"), F.lit("Compromiso").alias("tipo"),
        F.col("actor").alias("agente"),
        F.concat(F.lit("Compromiso del "), short_date_or_dash(due), F.lit(" marcado como "), F.col("estatus"))
        .alias("descripcion"))
    return made.unionByName(marked)


def as_contacts(notes: DataFrame, source: str) -> DataFrame:
    """Audit notes as contactos rows, with ids derived from the action so replays add nothing."""
    return notes.select(audit_id(F.lit(source), F.col("action_id")).alias("id"), "folio", "fecha", "tipo",
                        "descripcion", "agente", F.col("fecha").alias("creado_en"))


def action_audit(ges: DataFrame, accepted: DataFrame, policy: Policy = Policy(),
                 com: DataFrame | None = None) -> DataFrame:
    """Every contact row the action log appends: contacts, statuses, dismissals, reminders, promises."""
    parts = [
        as_contacts(log_contacts(accepted), "contacto"),
        as_contacts(change_statuses(accepted).drop("limpia"), "estatus"),
        as_contacts(dismiss_actions(ges, accepted, policy), "descarte"),
        as_contacts(log_reminders(accepted), "recordatorio"),
        as_contacts(promise_audit(accepted, com), "compromiso"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_action_log(ges: DataFrame, com: DataFrame, actions: DataFrame, perfiles: DataFrame,
                     policy: Policy = Policy()) -> dict:
    """Next cases, next promises, audit contacts and rejects of one action log.

    The accepted actions feed every output, so they are deduplicated and
    screened once and checkpointed in the shared checkpoint folder.
    """
    checkpoint_dir(actions.sparkSession)
    judged = judged_actions(actions, perfiles).checkpoint(eager=True)
    accepted = judged.filter("aceptada").drop("aceptada")
    return {
        "aceptadas": accepted,
        "gestiones": merge_case_changes(ges, accepted, policy),
        "compromisos": resolve_promises(com, accepted),
        "audit": action_audit(ges, accepted, policy, com),
        "rechazadas": judged.filter("not aceptada").drop("aceptada"),
    }


def merge_staff_roster(perfiles: DataFrame, usuarios: DataFrame, roster: DataFrame, now: dt.datetime) -> DataFrame:
    """Roster rows matched to login accounts by exact e-mail update names and roles or add new staff.

    If one account would be matched by two roster rows the merge is refused
    and the staff table comes back unchanged.
    """
    matched = roster.join(usuarios.select(F.col("email").alias("correo"), F.col("id")), "correo")
    per_id = matched.groupBy("id").agg(F.count(F.lit(1)).alias("_n"), F.first("nombre").alias("_nombre"),
                                       F.first("rol").alias("_rol"))
    # The refusal is decided once for the whole roster: a single boolean reaches the Spark driver.
    if per_id.filter(F.col("_n") > 1).limit(1).count() > 0:
        return perfiles.select("id", "nombre", "rol", "activo", "creado_en")
    merged = perfiles.withColumn("_old", F.lit(True)).join(per_id, "id", "full")
    return merged.select(
        "id",
        F.coalesce(F.col("_nombre"), F.col("nombre")).alias("nombre"),
        F.coalesce(F.col("_rol"), F.col("rol")).alias("rol"),
        F.when(F.col("_old").isNull(), F.lit(True)).otherwise(F.col("activo")).alias("activo"),
        F.when(F.col("_old").isNull(), lit_instant(now)).otherwise(F.col("creado_en")).alias("creado_en"),
    )
