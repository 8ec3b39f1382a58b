"""Scheduled runs that write their results: nightly import, post-import, morning queue, action log, notices.

Every run reads the stored tables from one folder and publishes the next
versions into another, so inputs are never overwritten while being read and a
run that stops while writing leaves the last complete tables in place.
Audit contacts carry ids derived from their content and are appended only
when new, so a rerun after a stop writes the same tables again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow import schemas
from moraflow.functions.labels import long_date
from moraflow.operators import actions as ac
from moraflow.operators import assignment as asg
from moraflow.operators import ingest as ig
from moraflow.operators import notices as nt
from moraflow.operators import portfolio as pf
from moraflow.operators import productivity as pr
from moraflow.operators import reconcile as rc
from moraflow.operators import worklist as wl
from moraflow.operators.payments import PaymentLedger
from moraflow.policy import Policy, RunClock
from moraflow.sources.tables import Tables, publish_table, read_stored
from moraflow.sources.workbooks import decode_files, workbook_files
from moraflow.streaming.case_stream import PORTFOLIO, QUEUE, UPCOMING, CaseStateStream, run_case_stream

POLICY = Policy()


# Large tables are written sorted inside each file so Parquet row-group statistics let readers
# skip data: per-account tables by folio (dossiers, touched folios), the contact log by event
# time (the daily goal reads two days of it).
CLUSTER_BY = {"pagos": "folio", "compromisos": "folio", "gestiones": "folio", "expedientes": "folio",
              "saldos_vencidos": "folio", "contactos": "fecha"}


def write_table(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> str:
    if name in CLUSTER_BY:
        df = df.sortWithinPartitions(CLUSTER_BY[name])
    return publish_table(df, folder, name, partition_by)


def with_new_contacts(stored: DataFrame, audit: DataFrame) -> DataFrame:
    """The contact log plus audit rows whose id it does not hold yet."""
    stored = stored.select(*rc.CONTACTOS_COLUMNS)
    fresh = audit.select(*rc.CONTACTOS_COLUMNS).dropDuplicates(["id"]).join(stored.select("id"), "id", "left_anti")
    return stored.unionByName(fresh)


def run_post_import(spark: SparkSession, tables: Tables, out_dir: str, clock: RunClock,
                    actor: str = "Sistema") -> DataFrame:
    """Cure, clean, verify and snapshot; writes next cases, promises, contacts and snapshots."""
    t = tables
    out = rc.post_import(t.gestiones, t.saldos_vencidos, t.compromisos, t.pagos, t.expedientes,
                         t.snapshots_cartera, clock, actor, POLICY)
    write_table(out["summary"], out_dir, "resumen_post_importacion")
    write_table(out["gestiones"], out_dir, "gestiones")
    write_table(out["compromisos"], out_dir, "compromisos")
    write_table(with_new_contacts(t.contactos, out["audit"]), out_dir, "contactos")
    write_table(out["snapshots_cartera"], out_dir, "snapshots_cartera", partition_by=["fecha"])
    return read_stored(spark, out_dir, "resumen_post_importacion")


def run_nightly(spark: SparkSession, tables_dir: str, out_dir: str, clock: RunClock | None = None,
                actor: str = "Sistema", importer: str | None = None) -> DataFrame | None:
    """Import the raw report batch, replace supplied mirrors, then reconcile if any file loaded.

    With ``importer`` the batch is loaded only when that name is an active admin.
    """
    clock = clock or RunClock.from_spark(spark, POLICY.business_zone)
    stored = Tables(spark, tables_dir)
    _check_importer(stored, importer)
    batch = ig.ReportBatch(stored.reportes_crudos, POLICY)
    write_table(batch.log(), out_dir, "registro_importacion")
    return _replace_mirrors(spark, stored, batch, out_dir, clock, actor)


def _check_importer(stored: Tables, importer: str | None) -> None:
    if importer is not None and not ac.screen_import(stored.perfiles, importer).first()["permitida"]:
        raise PermissionError(f"{importer!r} is not an active admin; the import was not run")


def _replace_mirrors(spark: SparkSession, stored: Tables, batch: ig.ReportBatch, out_dir: str, clock: RunClock,
                     actor: str) -> DataFrame | None:
    """Publish the mirrors that the batch supplies, then reconcile over them; nothing if it supplies none."""
    supplied = batch.supplied_kinds()
    replaced = {}
    for kind in supplied:
        write_table(batch.mirror(kind, clock.now, full=True), out_dir, kind)
        if kind in schemas.TABLES:
            replaced[kind] = read_stored(spark, out_dir, kind)
    if not supplied:
        return None
    return run_post_import(spark, stored.replace(**replaced), out_dir, clock, actor)


def workbook_outcomes(files: DataFrame, decoded: DataFrame, batch: ig.ReportBatch) -> DataFrame:
    """What became of every workbook: its report kind, the rows kept, and ``estado``.

    ``decoded`` holds the files' rows and faults.  A workbook is 'ilegible',
    'vacio' (no data rows), 'desconocido' (no known report), 'sin_folio' (no row
    to keep), 'reemplazado' (a later file of its kind counts) or 'vigente'.
    """
    faults = decoded.where("falta is not null").select("file", "falta")
    log = batch.log().select(F.col("archivo").alias("file"), "tipo", "filas", "vigente")
    told = files.select("file", "file_seq").join(faults, "file", "left").join(log, "file", "left")
    state = (F.when(F.col("falta").isNotNull(), F.col("falta")).when(F.col("tipo").isNull(), "desconocido")
             .when(F.col("filas") == 0, "sin_folio").when(F.col("vigente"), "vigente").otherwise("reemplazado"))
    return told.select(F.col("file").alias("archivo"), F.col("file_seq").cast("long").alias("file_seq"), "tipo",
                       F.coalesce("filas", F.lit(0)).cast("long").alias("filas"), state.alias("estado"))


def run_import(spark: SparkSession, workbooks_dir: str, tables_dir: str, out_dir: str, clock: RunClock | None = None,
               actor: str = "Sistema", importer: str | None = None) -> DataFrame:
    """Import a folder of report workbooks: publish the mirrors they supply, then reconcile.

    The decoded rows are published too, as ``libros_leidos``, and ``registro_libros``
    says what became of every file, those that were not loaded included.
    """
    clock = clock or RunClock.from_spark(spark, POLICY.business_zone)
    stored = Tables(spark, tables_dir)
    _check_importer(stored, importer)
    files = workbook_files(spark, workbooks_dir)
    write_table(decode_files(files), out_dir, "libros_leidos")
    decoded = read_stored(spark, out_dir, "libros_leidos")
    batch = ig.ReportBatch(decoded.where("falta is null").drop("falta"), POLICY)
    write_table(workbook_outcomes(files, decoded, batch), out_dir, "registro_libros")
    _replace_mirrors(spark, stored, batch, out_dir, clock, actor)
    return read_stored(spark, out_dir, "registro_libros")


def run_morning_queue(spark: SparkSession, tables_dir: str, out_dir: str, clock: RunClock | None = None) -> str:
    """Verify promises, append their audit notes, then write the ranked queue for the business day."""
    clock = clock or RunClock.from_spark(spark, POLICY.business_zone)
    t = Tables(spark, tables_dir)
    ledger = PaymentLedger(None, rc.promise_days(t.compromisos, clock.business_date, POLICY), t.receipts)
    next_com, audit = rc.verify_promises(t.compromisos, t.pagos, clock, POLICY, ledger)
    write_table(next_com, out_dir, "compromisos")
    write_table(with_new_contacts(t.contactos, audit), out_dir, "contactos")
    after = t.replace(compromisos=read_stored(spark, out_dir, "compromisos"),
                      contactos=read_stored(spark, out_dir, "contactos"))
    queue = wl.ranked_queue(wl.work_queue(after, clock, POLICY, ledger)).withColumn(
        "dia", F.lit(clock.business_date.isoformat()))
    return write_table(queue, out_dir, "cola_trabajo", partition_by=["dia"])


def run_action_log(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Apply the action log: next cases and promises, appended audit contacts, accepted and rejected actions."""
    t = Tables(spark, tables_dir)
    out = ac.apply_action_log(t.gestiones, t.compromisos, t.acciones, t.perfiles, POLICY)
    write_table(out["aceptadas"], out_dir, "acciones_aceptadas")
    write_table(out["rechazadas"], out_dir, "acciones_rechazadas")
    write_table(out["gestiones"], out_dir, "gestiones")
    write_table(out["compromisos"], out_dir, "compromisos")
    write_table(with_new_contacts(t.contactos, out["audit"]), out_dir, "contactos")


def run_assignment(spark: SparkSession, tables_dir: str, out_dir: str, clock: RunClock | None = None,
                   actor: str = "Sistema") -> DataFrame:
    """Share accounts without an active owner out to collectors; writes who got which and the next cases."""
    clock = clock or RunClock.from_spark(spark, POLICY.business_zone)
    t = Tables(spark, tables_dir)
    portfolio = pf.overdue_portfolio(t.saldos_vencidos, t.expedientes, t.gestiones)
    write_table(asg.assign_collectors(portfolio, t.perfiles), out_dir, "asignaciones")
    assigned = read_stored(spark, out_dir, "asignaciones")
    write_table(asg.with_owners(t.gestiones, assigned, actor, clock.now), out_dir, "gestiones")
    return assigned


def with_new_notices(stored: DataFrame, issued: DataFrame) -> DataFrame:
    """The notice register plus issued notices whose id it does not hold yet."""
    columns = schemas.CARTAS.fieldNames()
    fresh = issued.select(*columns).join(stored.select("id"), "id", "left_anti")
    return stored.select(*columns).unionByName(fresh.select(*columns))


def run_notices(spark: SparkSession, tables_dir: str, out_dir: str, clock: RunClock | None = None,
                actor: str = "Sistema", kinds: tuple[str, ...] = (nt.FINAL_WARNING, nt.TERMINATION)) -> DataFrame:
    """Issue the day's notices and return the next register.

    Both lists come from the stored tables, so a warning issued today leads to
    no termination today.  Writes the register, the notice bodies, the contacts
    and the cases, each with everything it held before, and the accounts that
    lack a date.  To go on from an earlier run, name its folder first in ``tables_dir``.
    """
    clock = clock or RunClock.from_spark(spark, POLICY.business_zone)
    t = Tables(spark, tables_dir)
    cases, contacts, register = t.gestiones, t.contactos, t.cartas
    bodies = t.stored_bodies()
    if nt.FINAL_WARNING in kinds:
        folios = wl.warning_folios(t.saldos_vencidos, t.gestiones, POLICY).select("folio")
        notices = nt.warning_notices(folios, t.expedientes, t.saldos_vencidos, clock.business_date, POLICY)
        write_table(notices, out_dir, "avisos_precancelacion")
        notices = read_stored(spark, out_dir, "avisos_precancelacion")
        text = F.concat(F.lit("Carta pre-cancelación generada. Fecha límite: "), long_date("fecha_limite"))
        cases = nt.merge_issued(cases, nt.issue_warnings(notices, t.gestiones, actor, clock.now, clock.business_date))
        contacts = with_new_contacts(contacts, nt.notice_audit(notices, "pre-cancelacion", text, actor, clock.now))
        issued = nt.archive_register(notices, nt.FINAL_WARNING, "Pre-carta", actor, clock.now)
        register, bodies = with_new_notices(register, issued), nt.archive_bodies(bodies, issued)
    if nt.TERMINATION in kinds:
        folios = wl.warned_due(t.gestiones, clock.business_date, POLICY).select("folio")
        ready, rejects = nt.termination_notices(folios, t.expedientes, t.saldos_vencidos, t.gestiones, clock.business_date)
        write_table(rejects, out_dir, "rescisiones_rechazadas")
        write_table(ready, out_dir, "avisos_rescision")
        notices = read_stored(spark, out_dir, "avisos_rescision")
        text = F.lit("Carta de rescisión definitiva generada y enviada")
        changes = nt.issue_terminations(notices, t.gestiones, actor, clock.now, clock.business_date, POLICY)
        cases = nt.merge_issued(cases, changes)
        contacts = with_new_contacts(contacts, nt.notice_audit(notices, "rescision", text, actor, clock.now))
        issued = nt.archive_register(notices, nt.TERMINATION, "Rescision", actor, clock.now)
        register, bodies = with_new_notices(register, issued), nt.archive_bodies(bodies, issued)
    write_table(bodies, out_dir, "cartas_archivo")
    write_table(register, out_dir, "cartas")
    write_table(contacts, out_dir, "contactos")
    write_table(cases, out_dir, "gestiones")
    return read_stored(spark, out_dir, "cartas")


def live_views(state: CaseStateStream) -> DataFrame:
    """The four pages in one table: ``vista`` names the page; columns that a page lacks are null."""
    nothing = {"tipo_item": "string", "folio": "string", "fecha": "date", "texto": "string", "monto": "decimal(18,2)",
               "agente": "string", "cuentas": "bigint"}

    def page(name: str, rows: DataFrame) -> DataFrame:
        columns = [(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in nothing.items()]
        return rows.select(F.lit(name).alias("vista"), *columns)

    queue = state.current_page(QUEUE).withColumnRenamed("descripcion", "texto")
    portfolio = state.current_page(PORTFOLIO).withColumnsRenamed({"monto_vencido": "monto", "cobrador": "agente"})
    worked = pr.accounts_worked_today(state.current_contacts(), state.clock.business_date, POLICY.business_zone)
    return page(QUEUE, queue).unionByName(page(PORTFOLIO, portfolio)).unionByName(
        page(UPCOMING, state.current_page(UPCOMING))).unionByName(
        page("meta", worked.withColumnRenamed("expedientes_gestionados", "cuentas")))


def run_live(spark: SparkSession, tables_dir: str, state_dir: str, clock: RunClock | None = None,
             files_per_batch: int | None = None, pages: tuple[str, ...] = (QUEUE, PORTFOLIO, UPCOMING)) -> CaseStateStream:
    """Take in the actions that arrived since the last run, and publish current tables and collectors' pages.

    ``state_dir`` holds the stream's progress and state.  A run that stopped
    anywhere goes on from there when started again with the same folder and
    pages; no action is lost or applied twice.  The tables as of the first run
    are part of the state, so an import of new reports calls for a new folder.
    """
    clock = clock or RunClock.from_spark(spark, POLICY.business_zone)
    folder, files = Tables(spark, tables_dir).stream_files("acciones")
    root = state_dir.rstrip("/")
    state = run_case_stream(spark, tables_dir, folder, f"{root}/estado", f"{root}/avance", clock, POLICY, pages,
                            files_per_batch=files_per_batch, file_glob=files)
    write_table(state.current_cases(), f"{root}/actual", "gestiones")
    write_table(state.current_promises(), f"{root}/actual", "compromisos")
    write_table(state.new_contacts(), f"{root}/actual", "contactos_nuevos")
    if {QUEUE, PORTFOLIO, UPCOMING} <= set(pages):
        write_table(live_views(state), f"{root}/actual", "paginas", partition_by=["vista"])
    return state
