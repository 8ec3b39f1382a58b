"""Stream collectors' actions into current cases, promises, audit contacts and the pages built on them.

When it first starts, a stream lays the tables out in buckets by account.  Each
micro-batch stores its actions, then works out the state of the folios it
touched from those tables and every stored action of these folios, and reads
only the buckets they are in.  Effects are decided by (ts, action_id) whatever
the arrival order, so a late older action lands where it belongs, and the state
after the whole stream equals the batch job over the whole log.
"""

from __future__ import annotations

import datetime as dt
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from moraflow import schemas
from moraflow.operators import actions as ac
from moraflow.operators import portfolio as pf
from moraflow.operators import reconcile as rc
from moraflow.operators import worklist as wl
from moraflow.operators.payments import PaymentLedger
from moraflow.policy import Policy, RunClock
from moraflow.session import checkpoint_dir
from moraflow.sources.tables import Tables
from moraflow.streaming.buckets import BucketedTables
from moraflow.streaming.versioned import VersionedTable, with_batch

#: Pages that a stream can keep current: the work queue, the overdue portfolio and the upcoming items.
QUEUE, PORTFOLIO, UPCOMING = "cola", "cartera", "proximas"
#: Before any scheduled item: the stored list holds past ones too, and a reader picks those after its day.
EVER = dt.date(1900, 1, 1)


def read_action_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                       files_per_batch: int | None = None) -> DataFrame:
    """Action files arriving in ``folder`` (those matching ``file_glob``), with the fixed action schema."""
    reader = spark.readStream.schema(schemas.ACCIONES).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _buckets(rows: DataFrame) -> list[int]:
    """The different buckets of some rows: at most as many as there are buckets."""
    return sorted(row.bucket for row in rows.distinct().collect())


def scheduled_items(cases: DataFrame, promises: DataFrame, after: dt.date) -> DataFrame:
    """Scheduled next actions and pending promises that fall after a day."""
    actions = wl.upcoming_actions(cases, after).select(
        F.lit("accion").alias("tipo_item"), F.col("folio").alias("ref"), "folio", F.col("prox_fecha").alias("fecha"),
        F.col("prox_accion").alias("texto"), F.col("cobrador").alias("agente"),
        F.lit(None).cast("decimal(18,2)").alias("monto"))
    pending = wl.upcoming_promises(promises, after).select(
        F.lit("compromiso").alias("tipo_item"), F.col("id").alias("ref"), "folio",
        F.col("fecha_compromiso").alias("fecha"), F.col("notas").alias("texto"), "agente", "monto")
    return actions.unionByName(pending)


class CaseStateStream:
    """foreachBatch handler keeping cases, promises, contacts and the chosen pages current.

    With the queue among ``pages``, promises are verified against payments too.
    """

    def __init__(self, tables: Tables, state_dir: str, clock: RunClock, policy: Policy = Policy(),
                 pages: tuple[str, ...] = (), buckets: int | None = None):
        self.spark = tables.spark
        checkpoint_dir(self.spark)
        self.root = state_dir.rstrip("/")
        self.clock = clock
        self.policy = policy
        self.pages = pages
        self.cases = VersionedTable(self.spark, self.root, "gestiones", "folio")
        self.promises = VersionedTable(self.spark, self.root, "compromisos", "folio")
        self.audit = VersionedTable(self.spark, self.root, "auditoria", "folio")
        self.views = {page: VersionedTable(self.spark, self.root, page, "folio") for page in pages}
        self.staff = tables.perfiles
        self.base = BucketedTables(self.spark, f"{self.root}/base", max(map(tables.bytes_of, ("gestiones", "compromisos", "contactos"))), buckets)
        self.t = self._lay_out(tables)

    def _lay_out(self, tables: Tables) -> Tables:
        """Store the tables by account, and the pages as they are before any action; returns the tables without actions."""
        keep, rows = self.base.store, self.base.rows
        keep("gestiones", lambda: tables.gestiones.select(*rc.GESTIONES_COLUMNS))
        keep("compromisos", lambda: tables.compromisos.select(*rc.COMPROMISOS_COLUMNS))
        keep("promesas", lambda: tables.compromisos.select("id", "folio"), "id")
        start = tables.replace(gestiones=rows("gestiones"), compromisos=rows("compromisos"))
        if self.pages:
            keep("expedientes", lambda: tables.expedientes)
            keep("saldos_vencidos", lambda: tables.saldos_vencidos)
        if QUEUE in self.pages:
            keep("contactos", lambda: tables.contactos.select(*rc.CONTACTOS_COLUMNS))
            keep("recibos", lambda: tables.receipts)
            promises = start.compromisos
            ledger = cache(lambda: self._ledger(promises, rows("recibos")))  # verification changes no folio, so the queue has the same
            verified = cache(lambda: rc.verify_promises(promises, None, self.clock, self.policy, ledger(), store=True))
            keep("verificados", lambda: verified()[0])
            keep("verificaciones", lambda: verified()[1])
            before = start.replace(compromisos=rows("verificados"), contactos=rows("contactos").unionByName(rows("verificaciones")))
            keep(QUEUE, lambda: wl.work_queue(before, self.clock, self.policy, ledger()))
            start = before
        if PORTFOLIO in self.pages:
            keep(PORTFOLIO, lambda: pf.overdue_portfolio(tables.saldos_vencidos, tables.expedientes, start.gestiones))
        if UPCOMING in self.pages:
            keep(UPCOMING, lambda: scheduled_items(start.gestiones, start.compromisos, EVER))
        return start

    def _ledger(self, promises: DataFrame, receipts: DataFrame) -> PaymentLedger:
        return PaymentLedger(None, rc.promise_days(promises, self.clock.business_date, self.policy), receipts)

    # Stored actions, bucketed by folio so a batch reads only the buckets it touches.
    def _store_actions(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("bucket", self.base.bucket("folio")).write.mode("overwrite").partitionBy("bucket").parquet(
            f"{self.root}/acciones/batch={batch_id}")
        made = batch.where("kind = 'promise'").select(F.col("action_id").alias("id"), "folio")
        made.withColumn("bucket", self.base.bucket("id")).write.mode("overwrite").partitionBy("bucket").parquet(
            f"{self.root}/promesas_nuevas/batch={batch_id}")

    def stored_actions(self, upto: int | None = None) -> DataFrame:
        return self._stored("acciones", schemas.ACCIONES, upto)

    def _stored(self, name: str, schema: StructType, upto: int | None) -> DataFrame:
        schema = StructType(list(with_batch(schema).fields) + [StructField("bucket", IntegerType())])
        found = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(f"{self.root}/{name}/batch=*")
        return found if upto is None else found.filter(F.col("batch") <= upto)

    def _touched(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Folios of the batch's actions, and of the promises that its marks name, so marks by id stay exact across folios."""
        touched = batch.select("folio").distinct()
        named = batch.filter(F.col("promise_id").isNotNull()).select(F.col("promise_id").alias("id")).distinct()
        buckets = _buckets(named.select(self.base.bucket("id")))
        if not buckets:
            return touched
        made = self._stored("promesas_nuevas", self.base.rows("promesas").schema, batch_id).where(F.col("bucket").isin(buckets))
        known = self.base.rows("promesas", buckets).unionByName(made.select("id", "folio"))
        return touched.unionByName(known.join(named, "id", "left_semi").select("folio")).distinct()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*schemas.ACCIONES.fieldNames())
        self._store_actions(batch, batch_id)
        touched = self._touched(batch, batch_id).cache()
        buckets = _buckets(touched.select(self.base.bucket("folio")))

        def own(name: str) -> DataFrame:
            return self.base.rows(name, buckets).join(touched, "folio", "left_semi")

        acts = self.stored_actions(batch_id).where(F.col("bucket").isin(buckets)).join(touched, "folio", "left_semi").drop("batch", "bucket")
        # What several steps below read is stored once: whole buckets and the action log hold far more than the touched folios.
        accepted = ac.accepted_actions(acts, self.staff).filter(F.col("kind").isin(*ac.KNOWN_KINDS)).checkpoint()
        cases, promises = own("gestiones").checkpoint(), own("compromisos").checkpoint()
        next_cases = ac.merge_case_changes(cases, accepted, self.policy)
        next_promises = ac.resolve_promises(promises, accepted)
        audit = ac.action_audit(cases, accepted, self.policy, promises)
        ledger = None
        if QUEUE in self.pages:
            next_promises = next_promises.checkpoint()
            ledger = self._ledger(next_promises, own("recibos"))
            next_promises, verify_audit = rc.verify_promises(next_promises, None, self.clock, self.policy, ledger, store=True)
            audit = audit.unionByName(verify_audit)
        self.cases.write(next_cases, touched, batch_id)
        self.promises.write(next_promises, touched, batch_id)
        self.audit.write(audit, touched, batch_id)
        if self.pages:
            self._write_pages(own, touched, batch_id, ledger)
        touched.unpersist()

    def _write_pages(self, own, touched: DataFrame, batch_id: int, ledger: PaymentLedger | None) -> None:
        """Build each page anew for the touched folios, from what the batch has just written."""
        cases = self.cases.written(batch_id, self.t.gestiones.schema)
        promises = self.promises.written(batch_id, self.t.compromisos.schema)
        for page, view in self.views.items():
            if page == QUEUE:
                contacts = own("contactos")
                now = self.t.replace(gestiones=cases, compromisos=promises, expedientes=own("expedientes"), saldos_vencidos=own("saldos_vencidos"),
                                     contactos=contacts.unionByName(self.audit.written(batch_id, contacts.schema)))
                rows = wl.work_queue(now, self.clock, self.policy, ledger)
            elif page == PORTFOLIO:
                rows = pf.overdue_portfolio(own("saldos_vencidos"), own("expedientes"), cases)
            else:
                rows = scheduled_items(cases, promises, EVER)
            view.write(rows, touched, batch_id)

    # Current state ----------------------------------------------------------------
    def current_cases(self, upto: int | None = None) -> DataFrame:
        return self.cases.current(self.t.gestiones, upto)

    def current_promises(self, upto: int | None = None) -> DataFrame:
        return self.promises.current(self.t.compromisos, upto)

    def current_contacts(self, upto: int | None = None) -> DataFrame:
        """Stored contacts and audit notes; the notes of touched folios are those that their actions led to."""
        columns = rc.CONTACTOS_COLUMNS
        if QUEUE not in self.pages:
            return self.t.contactos.select(*columns).unionByName(self.audit.current(self.t.contactos.select(*columns).limit(0), upto))
        return self.base.rows("contactos").unionByName(self.audit.current(self.base.rows("verificaciones"), upto))

    def current_page(self, page: str, upto: int | None = None) -> DataFrame:
        """A page as of the last batch; upcoming items are those after the business day of this run."""
        rows = self.views[page].current(self.base.rows(page), upto)
        return rows.where(F.col("fecha") > F.lit(self.clock.business_date)) if page == UPCOMING else rows

    def new_contacts(self) -> DataFrame:
        """Contact events logged by the streamed actions."""
        return ac.log_contacts(ac.accepted_actions(self.stored_actions().drop("batch", "bucket"), self.staff))

    def accounts(self) -> DataFrame:
        """Every account's case, pending promises and new contacts as of the last batch."""
        pending = F.col("estatus") == F.lit("pendiente")
        promises = self.current_promises().groupBy("folio").agg(
            F.count_if(pending).alias("promesas_pendientes"), F.sum(F.when(pending, F.col("monto"))).alias("monto_pendiente"),
            F.min(F.when(pending, F.col("fecha_compromiso"))).alias("prox_compromiso"))
        contacts = self.new_contacts().groupBy("folio").agg(F.count(F.lit(1)).alias("contactos_nuevos"))
        cases = self.current_cases().select("folio", "estatus", "cobrador", "prox_accion", "prox_fecha", "updated_at")
        both = cases.join(promises, "folio", "full").join(contacts, "folio", "left")
        nought = F.lit(0)
        return both.select(
            *cases.columns, F.coalesce("promesas_pendientes", nought).alias("promesas_pendientes"),
            F.coalesce("monto_pendiente", nought).cast("decimal(28,2)").alias("monto_pendiente"), "prox_compromiso",
            F.coalesce("contactos_nuevos", nought).alias("contactos_nuevos"))


def run_case_stream(spark: SparkSession, tables_dir: str, actions_folder: str, state_dir: str, checkpoint: str,
                    clock: RunClock, policy: Policy = Policy(), pages: tuple[str, ...] = (),
                    files_per_batch: int | None = None, file_glob: str = "*.parquet") -> CaseStateStream:
    """Drain the action stream (available-now trigger) and return the handler holding the state.

    ``pages`` are kept current for the touched folios in every micro-batch.
    The tables are read when the state folder is new; runs that go on from it
    use the copies there.
    """
    handler = CaseStateStream(Tables(spark, tables_dir), state_dir, clock, policy, pages)
    query = (read_action_stream(spark, actions_folder, file_glob, files_per_batch).writeStream
             .foreachBatch(handler.process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return handler
