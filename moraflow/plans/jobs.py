"""One job per report or transformation, over a folder of stored tables.

Every job has the signature ``job(spark, tables_dir)`` and returns a
DataFrame without writing anything.  The run clock (business date ``T`` and
run instant ``now``) comes from :meth:`RunClock.from_spark`, so a scheduler
sets ``moraflow.run.instant`` for the night it runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.functions.dates import add_business_days, lit_date
from moraflow.operators import actions as ac
from moraflow.operators import assignment as asg
from moraflow.operators import dossier as ds
from moraflow.operators import followup as fu
from moraflow.operators import ingest as ig
from moraflow.operators import notices as nt
from moraflow.operators import portfolio as pf
from moraflow.operators import productivity as pr
from moraflow.operators import reconcile as rc
from moraflow.operators import worklist as wl
from moraflow.operators.payments import PaymentLedger
from moraflow.plans.runs import live_views, run_live, with_new_notices, workbook_outcomes
from moraflow.policy import Policy, RunClock
from moraflow.session import checkpoint_dir
from moraflow.sources.tables import Tables, stored_path
from moraflow.sources.workbooks import decode_files, decode_workbooks
from moraflow.streaming.case_stream import PORTFOLIO, QUEUE, UPCOMING, run_case_stream
from moraflow.streaming.daily_goal import latest_counts, run_daily_goal_stream

POLICY = Policy()


def _ctx(spark: SparkSession, tables_dir: str):
    return Tables(spark, tables_dir), RunClock.from_spark(spark, POLICY.business_zone)


# Portfolio -----------------------------------------------------------------

def risk_tiers(spark, tables_dir) -> DataFrame:
    """Risk tier of every overdue account from its count of overdue instalments."""
    t, _ = _ctx(spark, tables_dir)
    return pf.risk_tiers(t.saldos_vencidos)


def overdue_portfolio(spark, tables_dir) -> DataFrame:
    """Overdue accounts whose case is open, with contract, case and risk tier."""
    t, _ = _ctx(spark, tables_dir)
    return pf.overdue_portfolio(t.saldos_vencidos, t.expedientes, t.gestiones)


def ranked_portfolio(spark, tables_dir) -> DataFrame:
    """The portfolio in working order (most overdue instalments, then largest amount) with positions."""
    return pf.ranked_portfolio(overdue_portfolio(spark, tables_dir))


def search_portfolio(spark, tables_dir, text: str = "Lt 1", tier: str = "critico") -> DataFrame:
    """Portfolio rows of one risk tier whose folio, client or unit contains a text."""
    return pf.search_portfolio(overdue_portfolio(spark, tables_dir), text, tier)


def portfolio_totals(spark, tables_dir) -> DataFrame:
    """Number and overdue value of the open overdue accounts."""
    return pf.portfolio_totals(overdue_portfolio(spark, tables_dir))


def risk_distribution(spark, tables_dir) -> DataFrame:
    """Count and whole-percent share of the open portfolio in each of the four tiers."""
    return pf.risk_distribution(overdue_portfolio(spark, tables_dir))


def expected_instalments(spark, tables_dir) -> DataFrame:
    """Contracts in collection and the monthly amount they are expected to pay."""
    t, _ = _ctx(spark, tables_dir)
    return pf.expected_instalments(t.expedientes)


def promise_kpis(spark, tables_dir) -> DataFrame:
    """Pending promises, how many are already late, and the amount promised."""
    t, clock = _ctx(spark, tables_dir)
    return pf.promise_kpis(t.compromisos, clock.business_date)


def dashboard_summary(spark, tables_dir) -> DataFrame:
    """The management dashboard as one row."""
    t, clock = _ctx(spark, tables_dir)
    return pf.dashboard_summary(t.expedientes, t.saldos_vencidos, t.gestiones, t.compromisos, clock.business_date)


# Work queue ----------------------------------------------------------------

def _single_rule(spark, tables_dir, rule: int) -> DataFrame:
    t, clock = _ctx(spark, tables_dir)
    return wl.queue_rules(t, clock, POLICY, rules=(rule,))


def terminations_due(spark, tables_dir) -> DataFrame:
    """Queue rule 1: warned cases whose warning period has run out."""
    return _single_rule(spark, tables_dir, 1)


def promises_due(spark, tables_dir) -> DataFrame:
    """Queue rule 2: pending promises due today or earlier, with payments seen since each was made."""
    return _single_rule(spark, tables_dir, 2)


def promise_reminders(spark, tables_dir) -> DataFrame:
    """Queue rule 3: pending promises due tomorrow."""
    return _single_rule(spark, tables_dir, 3)


def actions_due(spark, tables_dir) -> DataFrame:
    """Queue rule 4: scheduled next actions due today or earlier, except cases due for termination."""
    return _single_rule(spark, tables_dir, 4)


def warning_candidates(spark, tables_dir) -> DataFrame:
    """Queue rule 5: accounts with three or more overdue instalments and no warning yet."""
    return _single_rule(spark, tables_dir, 5)


def followups_due(spark, tables_dir) -> DataFrame:
    """Queue rule 6: overdue accounts without contact for a week and without a pending promise."""
    return _single_rule(spark, tables_dir, 6)


def work_queue(spark, tables_dir) -> DataFrame:
    """The daily work queue: all six rules as one list."""
    t, clock = _ctx(spark, tables_dir)
    return wl.work_queue(t, clock, POLICY)


def work_queue_basic(spark, tables_dir) -> DataFrame:
    """The earlier five-rule queue, kept to compare against the current one."""
    t, clock = _ctx(spark, tables_dir)
    return wl.work_queue_basic(t, clock, POLICY)


def ranked_queue(spark, tables_dir) -> DataFrame:
    """The work queue in the order collectors work it, with positions."""
    return wl.ranked_queue(work_queue(spark, tables_dir))


def first_staff_name(perfiles: DataFrame) -> DataFrame:
    """Name of the staff member created first (ties by id), as a one-row frame."""
    return perfiles.agg(F.min_by("nombre", F.struct("creado_en", "id")).alias("agent"))


def agent_queue(spark, tables_dir, agent: str | None = None) -> DataFrame:
    """The queue as one collector sees it; by default the longest-serving staff member."""
    t, clock = _ctx(spark, tables_dir)
    queue = wl.work_queue(t, clock, POLICY)
    if agent is not None:
        return wl.agent_queue(queue, agent)
    agent = first_staff_name(t.perfiles).first()["agent"]
    return wl.agent_queue(queue, agent)


def queue_counts(spark, tables_dir) -> DataFrame:
    """Items per queue rule, for the section headers of the daily page."""
    t, clock = _ctx(spark, tables_dir)
    return wl.queue_counts(wl.queue_items(t, clock, POLICY))


def due_today(spark, tables_dir) -> DataFrame:
    """Older list of due actions and pending promises against the UTC date."""
    t, clock = _ctx(spark, tables_dir)
    return wl.due_today(t.gestiones, t.compromisos, clock.utc_date)


def upcoming_actions(spark, tables_dir) -> DataFrame:
    """Next actions scheduled after the business day."""
    t, clock = _ctx(spark, tables_dir)
    return wl.upcoming_actions(t.gestiones, clock.business_date)


def upcoming_promises(spark, tables_dir) -> DataFrame:
    """Pending promises due after the business day."""
    t, clock = _ctx(spark, tables_dir)
    return wl.upcoming_promises(t.compromisos, clock.business_date)


def upcoming_counts(spark, tables_dir) -> DataFrame:
    """How many upcoming actions and promises there are."""
    t, clock = _ctx(spark, tables_dir)
    return wl.upcoming_counts(t.gestiones, t.compromisos, clock.business_date)


def early_reminders(spark, tables_dir) -> DataFrame:
    """Pending promises due in two or three days, for early reminders."""
    t, clock = _ctx(spark, tables_dir)
    return wl.early_reminders(t.compromisos, t.expedientes, t.saldos_vencidos, clock.business_date)


# Reconciliation ------------------------------------------------------------

def promise_payment_totals(spark, tables_dir) -> DataFrame:
    """Per promise, the positive payments inside its verification window."""
    t, clock = _ctx(spark, tables_dir)
    return rc.promise_payment_totals(t.compromisos, None, clock.business_date, POLICY, t.receipts)


def payment_evidence(spark, tables_dir) -> DataFrame:
    """Per promise, every positive payment since it was made, as evidence for collectors."""
    t, _ = _ctx(spark, tables_dir)
    return rc.payment_evidence(t.compromisos, None, t.receipts)


def verify_promises(spark, tables_dir) -> DataFrame:
    """The promise table after marking as kept those whose window payments cover them."""
    t, clock = _ctx(spark, tables_dir)
    next_com, _ = rc.verify_promises(t.compromisos, t.pagos, clock, POLICY)
    return next_com


def cured_accounts(spark, tables_dir) -> DataFrame:
    """In-progress cases whose account left the overdue report."""
    t, _ = _ctx(spark, tables_dir)
    return rc.cured_accounts(t.gestiones, t.saldos_vencidos)


def auto_cure(spark, tables_dir, actor: str = "Sistema") -> DataFrame:
    """The case table after curing the accounts that left the overdue report."""
    t, clock = _ctx(spark, tables_dir)
    next_ges, _ = rc.auto_cure(t.gestiones, t.saldos_vencidos, clock.now, actor, POLICY)
    return next_ges.drop("_curado")


def clear_stale_actions(spark, tables_dir) -> DataFrame:
    """The case table after clearing leftover next actions on closed cases."""
    t, clock = _ctx(spark, tables_dir)
    return rc.clear_stale_actions(t.gestiones, clock.now).drop("_limpiada")


def portfolio_snapshot(spark, tables_dir) -> DataFrame:
    """Today's portfolio snapshot row."""
    t, clock = _ctx(spark, tables_dir)
    return rc.portfolio_snapshot(t.saldos_vencidos, t.expedientes, clock.business_date)


def upsert_snapshot(spark, tables_dir) -> DataFrame:
    """The snapshot history with today's row inserted or refreshed."""
    t, clock = _ctx(spark, tables_dir)
    snap = rc.portfolio_snapshot(t.saldos_vencidos, t.expedientes, clock.business_date)
    return rc.upsert_snapshot(t.snapshots_cartera, snap, clock.now)


def portfolio_history(spark, tables_dir) -> DataFrame:
    """Day-over-day change between stored snapshots."""
    t, _ = _ctx(spark, tables_dir)
    return rc.portfolio_history(t.snapshots_cartera)


def relapse_alerts(spark, tables_dir) -> DataFrame:
    """Cured cases whose account is overdue again."""
    t, _ = _ctx(spark, tables_dir)
    return rc.relapse_alerts(t.gestiones, t.saldos_vencidos)


def last_contact(spark, tables_dir) -> DataFrame:
    """UTC date of the latest contact of every overdue account."""
    t, _ = _ctx(spark, tables_dir)
    return rc.last_contact(t.saldos_vencidos, t.contactos)


def post_import(spark, tables_dir, actor: str = "Sistema") -> DataFrame:
    """Counts of the reconciliation after an import (cures, cleanups, verifications, portfolio)."""
    t, clock = _ctx(spark, tables_dir)
    out = rc.post_import(t.gestiones, t.saldos_vencidos, t.compromisos, t.pagos, t.expedientes,
                         t.snapshots_cartera, clock, actor, POLICY)
    return out["summary"]


def business_deadlines(spark, tables_dir, n: int | None = None) -> DataFrame:
    """Deadline of every sent warning and whether it has passed."""
    t, clock = _ctx(spark, tables_dir)
    days = POLICY.warning_business_days if n is None else n
    sent = t.gestiones.filter(F.col("fecha_carta").isNotNull()).select("folio", "fecha_carta")
    sent = sent.withColumn("vence", add_business_days("fecha_carta", days))
    return sent.withColumn("vencida", F.col("vence") <= lit_date(clock.business_date))


def daily_work_queue(spark, tables_dir) -> DataFrame:
    """Verify promises first (with their audit notes), then rank the queue over the result.

    Verification and the queue's payment evidence share one payment ledger,
    so the payments table is scanned and shuffled once.  The verified promises are
    stored once, as three rules and the audit notes read them.
    """
    t, clock = _ctx(spark, tables_dir)
    ledger = PaymentLedger(None, rc.promise_days(t.compromisos, clock.business_date, POLICY), t.receipts)
    next_com, audit = rc.verify_promises(t.compromisos, t.pagos, clock, POLICY, ledger, store=True)
    after = t.replace(compromisos=next_com, contactos=t.contactos.unionByName(audit))
    return wl.ranked_queue(wl.work_queue(after, clock, POLICY, ledger))


# Histories and productivity -----------------------------------------------

def recent_contacts(spark, tables_dir) -> DataFrame:
    """The latest contacts of every account, for its history panel."""
    t, _ = _ctx(spark, tables_dir)
    return ds.recent_contacts(t.contactos, POLICY.contact_history)


def recent_payments(spark, tables_dir) -> DataFrame:
    """The latest positive payments of every account, undated ones first."""
    t, _ = _ctx(spark, tables_dir)
    return ds.recent_payments(t.pagos, POLICY.payment_history)


def promise_history(spark, tables_dir) -> DataFrame:
    """Every promise of every account with its rank, latest due date first."""
    t, _ = _ctx(spark, tables_dir)
    return ds.promise_history(t.compromisos)


def account_dossier(spark, tables_dir) -> DataFrame:
    """One dossier row per account with its contact, promise and payment histories."""
    t, _ = _ctx(spark, tables_dir)
    return ds.account_dossier(t.expedientes, t.saldos_vencidos, t.gestiones, t.contactos, t.compromisos, t.pagos,
                              POLICY)


def agent_productivity(spark, tables_dir) -> DataFrame:
    """Accounts and formal collection messages per agent and UTC day."""
    t, _ = _ctx(spark, tables_dir)
    return pr.agent_productivity(t.contactos)


def accounts_worked_today(spark, tables_dir) -> DataFrame:
    """Distinct accounts each agent touched on the business day."""
    t, clock = _ctx(spark, tables_dir)
    return pr.accounts_worked_today(t.contactos, clock.business_date, POLICY.business_zone)


def goal_progress(spark, tables_dir) -> DataFrame:
    """Each staff member's progress toward the daily goal."""
    t, clock = _ctx(spark, tables_dir)
    worked = pr.accounts_worked_today(t.contactos, clock.business_date, POLICY.business_zone)
    return pr.goal_progress(t.perfiles, worked, POLICY.daily_goal)


def agent_daily_board(spark, tables_dir) -> DataFrame:
    """Per active collector: queue items, shared unassigned items, accounts worked, goal percent."""
    t, clock = _ctx(spark, tables_dir)
    worked = pr.accounts_worked_today(t.contactos, clock.business_date, POLICY.business_zone)
    return pr.agent_daily_board(t.perfiles, wl.queue_items(t, clock, POLICY), worked, POLICY.daily_goal)


# Report ingest -------------------------------------------------------------

def classify_reports(spark, tables_dir) -> DataFrame:
    """The report kind of every raw file."""
    t, _ = _ctx(spark, tables_dir)
    return ig.classify_reports(t.reportes_crudos, POLICY)


def clean_report_cells(spark, tables_dir) -> DataFrame:
    """Every raw cell read under each of the five cleaning rules."""
    t, _ = _ctx(spark, tables_dir)
    return ig.clean_report_cells(t.reportes_crudos)


def dedupe_last(spark, tables_dir) -> DataFrame:
    """The row kept for every folio of each folio-keyed report file."""
    t, _ = _ctx(spark, tables_dir)
    return ig.dedupe_last(t.reportes_crudos, POLICY)


def _conform(spark, tables_dir, kind: str) -> DataFrame:
    t, clock = _ctx(spark, tables_dir)
    return ig.newest_mirror(t.reportes_crudos, kind, clock.now, POLICY)


def conform_contracts(spark, tables_dir) -> DataFrame:
    """The next contract mirror from the newest contract report."""
    return _conform(spark, tables_dir, "expedientes")


def conform_overdue(spark, tables_dir) -> DataFrame:
    """The next overdue-accounts mirror from the newest overdue report."""
    return _conform(spark, tables_dir, "saldos_vencidos")


def conform_balances(spark, tables_dir) -> DataFrame:
    """The next account-balance mirror from the newest balance report."""
    return _conform(spark, tables_dir, "saldos_expediente")


def conform_payments(spark, tables_dir) -> DataFrame:
    """The next payments mirror from the newest payments report, repeats kept."""
    return _conform(spark, tables_dir, "pagos")


def conform_inventory(spark, tables_dir) -> DataFrame:
    """The next lot-inventory mirror from the newest inventory report."""
    return _conform(spark, tables_dir, "inventario")


def conform_cancellations(spark, tables_dir) -> DataFrame:
    """The next cancelled-contracts mirror from the newest cancellation report."""
    return _conform(spark, tables_dir, "cancelados")


def import_reports(spark, tables_dir) -> DataFrame:
    """Outcome of every raw file of the batch: kind, rows kept, unreadable dates, current or not."""
    t, _ = _ctx(spark, tables_dir)
    return ig.ReportBatch(t.reportes_crudos, POLICY).log()


#: What the reconciliation reads of the mirrors that an import replaces.
RECONCILED = {"expedientes": ("status", "saldo_total"), "saldos_vencidos": ("folio", "monto_vencido"),
              "pagos": ("folio", "fecha_comprobante", "monto_pagado")}


def imported_tables(spark, tables_dir, current: dict[str, str], clock) -> Tables:
    """The stored tables with every supplied mirror replaced by the columns of it that reconciling needs.

    Each new mirror feeds several steps, so it is checkpointed once (in the shared
    checkpoint folder) instead of being cleaned again in every branch.
    """
    t = Tables(spark, tables_dir)
    checkpoint_dir(spark)
    return t.replace(**{
        kind: ig.newest_mirror(t.reportes_crudos, kind, clock.now, POLICY, full=True, newest=current[kind]).select(*columns).checkpoint()
        for kind, columns in RECONCILED.items() if kind in current})


def import_and_reconcile(spark, tables_dir, actor: str = "Sistema") -> DataFrame:
    """Import the raw batch, then reconcile over the new mirrors; no row when nothing loaded."""
    t, clock = _ctx(spark, tables_dir)
    current = ig.newest_files(t.reportes_crudos, policy=POLICY)
    after = imported_tables(spark, tables_dir, current, clock)
    out = rc.post_import(after.gestiones, after.saldos_vencidos, after.compromisos, after.pagos, after.expedientes,
                         after.snapshots_cartera, clock, actor, POLICY)
    return out["summary"] if current else out["summary"].limit(0)


# Action log ------------------------------------------------------------------

def _accepted(t):
    """Accepted actions of known kinds, screened once and checkpointed for the steps that reuse them."""
    checkpoint_dir(t.spark)
    return ac.accepted_actions(t.acciones, t.perfiles).filter(F.col("kind").isin(*ac.KNOWN_KINDS)).checkpoint(
        eager=True)


def screen_actions(spark, tables_dir) -> DataFrame:
    """Every distinct action with whether its actor is active staff."""
    t, _ = _ctx(spark, tables_dir)
    return ac.screen_actions(t.acciones, t.perfiles)


def merge_case_changes(spark, tables_dir) -> DataFrame:
    """The case table after the accepted case actions of the log."""
    t, _ = _ctx(spark, tables_dir)
    return ac.merge_case_changes(t.gestiones, _accepted(t), POLICY)


def apply_action_log(spark, tables_dir) -> DataFrame:
    """The case table after the whole action log (promises and audit notes in the run)."""
    t, _ = _ctx(spark, tables_dir)
    return ac.merge_case_changes(t.gestiones, _accepted(t), POLICY)


def log_contacts(spark, tables_dir) -> DataFrame:
    """Contact events recorded from contact actions."""
    t, _ = _ctx(spark, tables_dir)
    return ac.log_contacts(_accepted(t))


def register_promises(spark, tables_dir) -> DataFrame:
    """Promises created from promise actions that carry a due date."""
    t, _ = _ctx(spark, tables_dir)
    return ac.register_promises(_accepted(t))


def resolve_promises(spark, tables_dir) -> DataFrame:
    """Every promise after collectors' kept and broken marks."""
    t, _ = _ctx(spark, tables_dir)
    return ac.resolve_promises(t.compromisos, _accepted(t))


def change_statuses(spark, tables_dir) -> DataFrame:
    """Audit notes of status changes, with readable labels."""
    t, _ = _ctx(spark, tables_dir)
    return ac.change_statuses(_accepted(t))


def schedule_actions(spark, tables_dir) -> DataFrame:
    """Next action and date of every case collectors scheduled."""
    t, _ = _ctx(spark, tables_dir)
    acc = _accepted(t)
    return ac.schedule_actions(ac.merge_case_changes(t.gestiones, acc, POLICY), acc)


def dismiss_actions(spark, tables_dir) -> DataFrame:
    """Audit notes of dismissed next actions, naming what was dismissed."""
    t, _ = _ctx(spark, tables_dir)
    return ac.dismiss_actions(t.gestiones, _accepted(t), POLICY)


def log_reminders(spark, tables_dir) -> DataFrame:
    """Audit notes of reminders sent for promises due tomorrow."""
    t, _ = _ctx(spark, tables_dir)
    return ac.log_reminders(_accepted(t))


def merge_staff_roster(spark, tables_dir) -> DataFrame:
    """The staff table after loading the roster matched to login accounts."""
    t, clock = _ctx(spark, tables_dir)
    return ac.merge_staff_roster(t.perfiles, t.usuarios, t.plantilla, clock.now)


# Notices -----------------------------------------------------------------------

def _warning_folios(t):
    return wl.warning_folios(t.saldos_vencidos, t.gestiones, POLICY).select("folio")


def _termination_folios(t, clock):
    return wl.warned_due(t.gestiones, clock.business_date, POLICY).select("folio")


def warning_notices(spark, tables_dir) -> DataFrame:
    """Merged fields and text of the final warning for every current candidate."""
    t, clock = _ctx(spark, tables_dir)
    return nt.warning_notices(_warning_folios(t), t.expedientes, t.saldos_vencidos, clock.business_date, POLICY)


def termination_notices(spark, tables_dir) -> DataFrame:
    """Merged fields and text of the termination notice for every case due for one."""
    t, clock = _ctx(spark, tables_dir)
    ok, _ = nt.termination_notices(_termination_folios(t, clock), t.expedientes, t.saldos_vencidos, t.gestiones,
                                   clock.business_date)
    return ok


def notice_paths(spark, tables_dir) -> DataFrame:
    """Storage path of every notice due today."""
    t, clock = _ctx(spark, tables_dir)
    return nt.notice_paths(_warning_folios(t), _termination_folios(t, clock), t.expedientes, t.saldos_vencidos)


def issue_warnings(spark, tables_dir, actor: str = "Sistema") -> DataFrame:
    """Case values set by each issued warning."""
    t, clock = _ctx(spark, tables_dir)
    notices = nt.warning_notices(_warning_folios(t), t.expedientes, t.saldos_vencidos, clock.business_date, POLICY)
    return nt.issue_warnings(notices, t.gestiones, actor, clock.now, clock.business_date)


def issue_terminations(spark, tables_dir, actor: str = "Sistema") -> DataFrame:
    """Case values set by each issued termination."""
    t, clock = _ctx(spark, tables_dir)
    ok, _ = nt.termination_notices(_termination_folios(t, clock), t.expedientes, t.saldos_vencidos, t.gestiones,
                                   clock.business_date)
    return nt.issue_terminations(ok, t.gestiones, actor, clock.now, clock.business_date, POLICY)


def issue_warning_notices(spark, tables_dir) -> DataFrame:
    """Fields of the warnings issued today."""
    return warning_notices(spark, tables_dir).select(
        "folio", "cliente", "unidad", "parcialidades_vencidas", "monto_vencido", "fecha_ultimo_pago",
        "fecha_emision", "fecha_limite")


def issue_termination_notices(spark, tables_dir) -> DataFrame:
    """Fields of the terminations issued today, cases lacking a date left out."""
    return termination_notices(spark, tables_dir).drop("cuerpo")


def archive_notices(spark, tables_dir, actor: str = "Sistema") -> DataFrame:
    """Register rows of every notice due today, warnings and terminations, with their body paths."""
    t, clock = _ctx(spark, tables_dir)
    warn = nt.warning_notices(_warning_folios(t), t.expedientes, t.saldos_vencidos, clock.business_date, POLICY)
    term, _ = nt.termination_notices(_termination_folios(t, clock), t.expedientes, t.saldos_vencidos, t.gestiones,
                                     clock.business_date)
    return nt.archive_register(warn, "precancelacion", "Pre-carta", actor, clock.now).unionByName(
        nt.archive_register(term, "rescision", "Rescision", actor, clock.now))


def issue_daily_notices(spark, tables_dir, actor: str = "Sistema") -> DataFrame:
    """The next notice register: all earlier notices and those issued today."""
    t, _ = _ctx(spark, tables_dir)
    issued = archive_notices(spark, tables_dir, actor).select(t.cartas.columns)
    return with_new_notices(t.cartas, issued)


def ingest_reports(spark, tables_dir) -> DataFrame:
    """Raw rows of the stored report workbooks."""
    return decode_workbooks(Tables(spark, tables_dir).libros_crm)


def import_workbooks(spark, tables_dir) -> DataFrame:
    """What became of every stored report workbook: loaded, replaced by a later one, or left out and why."""
    files = Tables(spark, tables_dir).libros_crm
    checkpoint_dir(spark)
    decoded = decode_files(files).checkpoint()
    return workbook_outcomes(files, decoded, ig.ReportBatch(decoded.where("falta is null").drop("falta"), POLICY))


# Outcomes -------------------------------------------------------------------------

def collector_workload(spark, tables_dir) -> DataFrame:
    """Open overdue accounts and their value per case owner."""
    return fu.collector_workload(overdue_portfolio(spark, tables_dir))


def assign_collectors(spark, tables_dir) -> DataFrame:
    """An active collector for every open overdue account, in even numbers."""
    return asg.assign_collectors(overdue_portfolio(spark, tables_dir), Tables(spark, tables_dir).perfiles)


def promise_outcomes_by_agent(spark, tables_dir) -> DataFrame:
    """Promises registered, kept, broken and pending per collector and month."""
    return fu.promise_outcomes(Tables(spark, tables_dir).compromisos, POLICY.business_zone)


def monthly_collections(spark, tables_dir) -> DataFrame:
    """Money due, received and reversed per month."""
    return fu.monthly_collections(Tables(spark, tables_dir).pagos)


def warning_outcomes(spark, tables_dir) -> DataFrame:
    """Payments within each final warning's period, and the termination that followed."""
    t, _ = _ctx(spark, tables_dir)
    return fu.warning_outcomes(t.cartas, t.pagos, POLICY.business_zone, POLICY.warning_business_days)


def dedupe_contacts(spark, tables_dir) -> DataFrame:
    """The contact history with each contact once."""
    return fu.dedupe_contacts(Tables(spark, tables_dir).contactos)


def contact_response(spark, tables_dir) -> DataFrame:
    """How often each type of contact is followed by a payment within a week."""
    t, clock = _ctx(spark, tables_dir)
    return fu.contact_response(t.contactos, t.receipts, clock.business_date, POLICY.business_zone)


def audit_notices(spark, tables_dir) -> DataFrame:
    """Notices and case dates that disagree."""
    t, _ = _ctx(spark, tables_dir)
    return fu.audit_notices(t.cartas, t.gestiones, POLICY.business_zone)


def overdue_movements(spark, tables_dir) -> DataFrame:
    """Accounts that entered, left, got worse or got better from each overdue report to the next."""
    return fu.overdue_movements(ig.overdue_accounts(Tables(spark, tables_dir).reportes_crudos, POLICY))


# Streams -----------------------------------------------------------------------

def _stream_dirs(spark, name: str) -> tuple[str, str]:
    root = f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"
    return f"{root}/estado", f"{root}/checkpoint"


def _drain_actions(spark, tables_dir, name: str, *pages: str):
    t, clock = _ctx(spark, tables_dir)
    state, ckpt = _stream_dirs(spark, name)
    folder, files = t.stream_files("acciones")
    return run_case_stream(spark, tables_dir, folder, state, ckpt, clock, POLICY, pages, file_glob=files)


def stream_case_state(spark, tables_dir) -> DataFrame:
    """Cases after streaming the whole action log through micro-batches."""
    return _drain_actions(spark, tables_dir, "casos").current_cases()


def run_live_service(spark, tables_dir) -> DataFrame:
    """Every account after streaming the action log: its case, pending promises and new contacts."""
    state, _ = _stream_dirs(spark, "servicio")
    return run_live(spark, tables_dir, state, pages=()).accounts()


def serve_live_views(spark, tables_dir) -> DataFrame:
    """The pages that collectors see after streaming the action log: queue, portfolio, upcoming items and daily goal."""
    state, _ = _stream_dirs(spark, "paginas")
    columns = live_views(run_live(spark, tables_dir, state)).schema
    published = stored_path(spark, f"{state}/actual", "paginas")
    return spark.read.schema(columns).parquet(published).select(*columns.names)


def stream_portfolio(spark, tables_dir) -> DataFrame:
    """The overdue portfolio, kept current in every micro-batch."""
    return _drain_actions(spark, tables_dir, "cartera", PORTFOLIO).current_page(PORTFOLIO)


def stream_upcoming(spark, tables_dir) -> DataFrame:
    """Upcoming actions and promises, kept current in every micro-batch."""
    return _drain_actions(spark, tables_dir, "proximas", UPCOMING).current_page(UPCOMING)


def stream_work_queue(spark, tables_dir) -> DataFrame:
    """The queue after the action stream, promises verified before every rebuild."""
    return _drain_actions(spark, tables_dir, "cola", QUEUE).current_page(QUEUE)


def stream_daily_goal(spark, tables_dir) -> DataFrame:
    """Distinct accounts per agent and local day after streaming every contact, late ones included."""
    state, ckpt = _stream_dirs(spark, "meta")
    folder, files = Tables(spark, tables_dir).stream_files("contactos")
    out = run_daily_goal_stream(spark, folder, state, ckpt, POLICY.business_zone, file_glob=files)
    return latest_counts(spark, out)
