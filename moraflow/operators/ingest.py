"""Report ingest: classify raw workbook rows, clean cells, keep the last row per folio, conform.

Raw rows are ``(file, file_seq, row_no, cells)`` where ``cells`` maps each
header of the file to its cell text.  Everything here is per file or per
(file, folio); the only data the Spark driver sees is the list of report kinds
present, at most six strings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moraflow.functions.cleaning import CLEANERS, as_date, as_folio, as_text, clean_columns
from moraflow.functions.dates import lit_instant
from moraflow.policy import Policy
from moraflow.session import checkpoint_dir

KINDS = ("expedientes", "saldos_vencidos", "saldos_expediente", "pagos", "inventario", "cancelados")
# Kinds keyed by folio keep one row per folio within a file; the others keep every row.
DEDUPED_KINDS = ("expedientes", "saldos_vencidos", "saldos_expediente", "cancelados")
FOLIO_HEADER = {"expedientes": "FOLIO", "saldos_vencidos": "FOLIO DE LA VENTA", "saldos_expediente": "FOLIO",
                "cancelados": "FOLIO", "pagos": "Folio de la venta", "inventario": "FOLIO DE VENTA"}

# Column, report header and cleaning rule of each mirror, in output order.
MIRRORS = {
    "expedientes": [
        ("folio", "FOLIO", "folio"), ("fecha_crm", "FECHA CRM", "date"), ("proyecto", "PROYECTO", "text"),
        ("fase", "FASE", "text"), ("etapa", "ETAPA", "text"), ("unidad", "UNIDAD", "text"),
        ("mt2", "MT2", "amount"), ("plan", "PLAN", "text"), ("costo", "COSTO", "amount"),
        ("saldo_total", "SALTO TOTAL (ACTUAL)", "amount"), ("importe_pagado", "IMPORTE TOTAL PAGADO", "amount"),
        ("nombre_cliente", "NOMBRE CLIENTE", "text"), ("correo_cliente", "CORREO CLIENTE", "text"),
        ("telefono_cliente", "NÚMERO DE TELÉFONO CLIENTE", "text"), ("pais_cliente", "PAÍS CLIENTE", "text"),
        ("estado_cliente", "ESTADO CLIENTE", "text"), ("status", "STATUS", "text"),
        ("metodo_pago", "MÉTODO DE PAGO", "text"), ("plazo", "PLAZO", "text"),
        ("enganche", "ENGANCHE/ANTICIPO", "amount"), ("meses_enganche", "MESES DE ENGANCHE", "amount"),
        ("fecha_primera_parcialidad", "FECHA DE LA PRIMERA PARCIALIDAD", "date"),
        ("fecha_firma_contrato", "FECHA DE FIRMA DE CONTRATO", "date"),
        ("mensualidad", "MONTO PRIMER ACTUALIZACIÓN", "amount"),
        ("mensualidad_2", "MONTO SEGUNDA ACTUALIZACIÓN", "amount"),
        ("mensualidad_3", "MONTO TERCERA ACTUALIZACIÓN", "amount"), ("nombre_asesor", "NOMBRE ASESOR", "text"),
    ],
    "saldos_vencidos": [
        ("folio", "FOLIO DE LA VENTA", "folio"), ("cliente", "CLIENTE", "text"), ("telefono", "TELÉFONO", "text"),
        ("etapa", "ETAPA", "text"), ("privada", "PRIVADA", "text"), ("unidad", "UNIDAD", "text"),
        ("superficie_m2", "SUPERFICIE M2", "amount"), ("importe_venta", "IMPORTE DE VENTA", "amount"),
        ("num_pagos_realizados", "NUMERO DE PAGOS REALIZADOS", "count"),
        ("fecha_ultimo_pago", "FECHA DE ÚLTIMO PAGO", "date"),
        ("monto_total_pagado", "MONTO TOTAL PAGADO", "amount"),
        ("parcialidades_vencidas", "NUMERO DE PARCIALIDADES VENCIDAS", "count"),
        ("monto_vencido", "MONTO TOTAL VENCIDO", "amount"),
        ("pct_saldo_vencido", "PORCENTAJE DE SALDO VENCIDO", "amount"), ("enganche", "ENGANCHE", "amount"),
        ("parcialidad", "PARCIALIDAD", "amount"), ("dias_vencimiento", "DÍAS DE VENCIMIENTO", "count"),
        ("fecha_primer_pago", "FECHA DEL PRIMER PAGO", "date"),
    ],
    "saldos_expediente": [
        ("folio", "FOLIO", "folio"), ("nombre_cliente", "NOMBRE DEL CLIENTE", "text"), ("etapa", "ETAPA", "text"),
        ("unidad", "UNIDAD", "text"), ("plan", "PLAN", "text"),
        ("costo_precio_venta", "COSTO PRECIO DE VENTA", "amount"),
        ("saldo_total", "SALDO TOTAL (ACTUAL)", "amount"), ("area", "ÁREA", "amount"),
        ("total_apartado", "TOTAL APARTADO", "amount"), ("valor_enganche", "VALOR DEL ENGANCHE", "amount"),
        ("fecha_firma_clientes", "FECHA DE FIRMA DE CLIENTES", "date"),
        ("parcialidades_pendientes", "PARCIALIDADES PENDIENTES", "count"),
        ("telefono_cliente", "NÚMERO DE TELÉFONO CLIENTE", "text"),
        ("fecha_ultima_mensualidad", "FECHA DE ÚLTIMA MENSUALIDAD", "date"),
    ],
    "pagos": [
        ("folio", "Folio de la venta", "folio"), ("cliente", "Cliente", "text"), ("etapa", "Etapa", "text"),
        ("unidad", "Unidad", "text"), ("numero_pago", "Número de pago", "text"),
        ("fecha_amortizacion", "Fecha de amortización", "date"), ("concepto", "Concepto de pago", "text"),
        ("monto_a_pagar", "Monto a pagar", "amount"), ("folio_pago", "Folio de pago", "text"),
        ("fecha_comprobante", "Fecha del comprobante de pago", "date"), ("metodo_pago", "Método de pago", "text"),
        ("tipo_pago", "Tipo de pago", "text"), ("monto_pagado", "Monto pagado", "amount"),
        ("fecha_aplicacion", "Fecha de aplicación de pago* registro en sistema", "date"),
        ("estatus", "Estatus", "text"),
    ],
    "inventario": [
        ("proyecto", "PROYECTO", "text"), ("fase", "FASE", "text"), ("etapa", "ETAPA", "text"),
        ("lote", "# LOTE", "text"), ("empresa_propietaria", "EMPRESA PROPIETARIA", "text"),
        ("clasificador", "CLASIFICADOR", "text"), ("area_m2", "AREA M2", "amount"),
        ("precio_m2", "PRECIO M2", "amount"), ("estado", "ESTADO", "text"), ("valor", "VALOR", "amount"),
        ("folio_venta", "FOLIO DE VENTA", "folio"), ("fecha_venta", "FECHA DE VENTA", "date"),
    ],
    "cancelados": [
        ("folio", "FOLIO", "folio"), ("nombre_cliente", "NOMBRE CLIENTE", "text"), ("unidad", "UNIDAD", "text"),
        ("etapa", "ETAPA", "text"), ("status", "STATUS", "text"),
        ("motivos_cancelacion", "MOTIVOS DE CANCELACIÓN", "text"), ("costo", "COSTO", "amount"),
        ("importe_pagado", "IMPORTE TOTAL PAGADO", "amount"),
    ],
}
KEEPS_RAW = ("expedientes", "cancelados")
KEEPS_ID = ("pagos", "inventario")

# Columns each conform job reports, in order.
CONFORM_COLUMNS = {
    "expedientes": ("folio", "fecha_crm", "proyecto", "fase", "etapa", "unidad", "mt2", "plan", "costo",
                    "saldo_total", "importe_pagado", "nombre_cliente", "telefono_cliente", "status", "enganche",
                    "fecha_firma_contrato", "mensualidad", "nombre_asesor", "raw", "importado_en"),
    "saldos_vencidos": ("folio", "cliente", "telefono", "etapa", "unidad", "fecha_ultimo_pago",
                        "parcialidades_vencidas", "monto_vencido", "pct_saldo_vencido", "dias_vencimiento",
                        "parcialidad", "importado_en"),
    "saldos_expediente": ("folio", "nombre_cliente", "etapa", "unidad", "saldo_total", "area",
                          "parcialidades_pendientes", "fecha_ultima_mensualidad", "importado_en"),
    "pagos": ("id", "folio", "cliente", "numero_pago", "concepto", "monto_a_pagar", "fecha_comprobante",
              "metodo_pago", "monto_pagado", "estatus", "importado_en"),
    "inventario": ("id", "lote", "proyecto", "etapa", "area_m2", "precio_m2", "estado", "valor", "folio_venta",
                   "fecha_venta", "importado_en"),
    "cancelados": ("folio", "nombre_cliente", "unidad", "etapa", "status", "motivos_cancelacion", "costo",
                   "importe_pagado", "raw", "importado_en"),
}


def cell(header: str) -> Column:
    return F.try_element_at(F.col("cells"), F.lit(header))


def classify_reports(raw: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Report kind of every file: the first header rule that holds, by the file's headers and STATUS cells.

    A contract report and a cancellation report share their headers; a file is
    a cancellation report when at least 90% of its non-empty STATUS cells read
    'Cancelado' after trimming.
    """
    def has(h):
        return F.bool_or(F.map_contains_key("cells", F.lit(h)))

    status = cell("STATUS")
    with_status = status.isNotNull() & (status != F.lit(""))
    cancelled = with_status & (as_text(status) == F.lit("Cancelado"))
    per_file = raw.groupBy("file").agg(
        F.min("file_seq").alias("file_seq"),
        F.count(F.lit(1)).alias("filas"),
        has("FOLIO DE LA VENTA").alias("_sv"), has("Folio de la venta").alias("_pg"), has("# LOTE").alias("_inv"),
        has("SALTO TOTAL (ACTUAL)").alias("_salto"), has("SALDO TOTAL (ACTUAL)").alias("_saldo"),
        F.count_if(with_status).alias("_con_status"), F.count_if(cancelled).alias("_cancelados"),
    )
    share = F.try_divide(F.col("_cancelados").cast("double"), F.col("_con_status").cast("double"))
    looks_at_status = ~F.col("_sv") & ~F.col("_pg") & ~F.col("_inv") & F.col("_salto")
    tipo = (F.when(F.col("_sv"), F.lit("saldos_vencidos"))
            .when(F.col("_pg"), F.lit("pagos"))
            .when(F.col("_inv"), F.lit("inventario"))
            .when(F.col("_salto"), F.when(F.coalesce(share >= F.lit(policy.cancellation_share), F.lit(False)),
                                          F.lit("cancelados")).otherwise(F.lit("expedientes")))
            .when(F.col("_saldo"), F.lit("saldos_expediente")))
    pct = F.when(looks_at_status & (F.col("_con_status") > 0), share * F.lit(100.0))
    return per_file.select("file", F.col("file_seq").cast("int"), tipo.alias("tipo"),
                           F.col("filas").cast("bigint"), pct.alias("pct_cancelado"))


def clean_report_cells(raw: DataFrame) -> DataFrame:
    """Every cell under each of the five cleaning rules, one row per (file, row_no, header)."""
    entries = raw.select("file", "row_no", F.explode("cells").alias("header", "v"))
    return entries.select("file", "row_no", "header", *[fn(F.col("v")).alias(f"as_{name}")
                                                         for name, fn in CLEANERS.items()])


def _sent(files: DataFrame, most: int = 500_000) -> DataFrame:
    """A table of one row per report file, sent to all tasks if it is small, so that raw rows stay where they are."""
    return F.broadcast(files) if files.count() <= most else files


def _typed_rows(raw: DataFrame, kinds: DataFrame) -> DataFrame:
    """Raw rows with their file's kind and the folio cleaned under the kind's folio header."""
    tagged = raw.join(_sent(kinds.select("file", "tipo")), "file")
    folio = F.lit(None).cast("string")
    for kind, header in FOLIO_HEADER.items():
        folio = F.when(F.col("tipo") == F.lit(kind), as_folio(cell(header))).otherwise(folio)
    return tagged.withColumn("_folio", folio)


def kept_rows(raw: DataFrame, kinds: DataFrame) -> DataFrame:
    """Rows each kind's conform job keeps: with a folio, and the last row per (file, folio) where deduplicated.

    The last row is picked by an aggregate (``max_by`` over row_no) that Spark
    combines map-side, so a folio repeated many times in a file never piles
    up in one task.  Adds ``repeticiones`` for deduplicated kinds.
    """
    rows = _typed_rows(raw, kinds)
    return _last_per_folio(rows).unionByName(_every_line(rows))


def _last_per_folio(rows: DataFrame) -> DataFrame:
    by_folio = rows.filter(F.col("tipo").isin(*DEDUPED_KINDS) & F.col("_folio").isNotNull()).groupBy("file", "_folio").agg(
        F.max_by(F.struct("file_seq", "row_no", "cells", "tipo"), F.col("row_no")).alias("_r"),
        F.count(F.lit(1)).alias("repeticiones"))
    return by_folio.select("file", F.col("_r.file_seq").alias("file_seq"), F.col("_r.row_no").alias("row_no"),
                           F.col("_r.cells").alias("cells"), F.col("_r.tipo").alias("tipo"), "_folio",
                           "repeticiones")


def _every_line(rows: DataFrame) -> DataFrame:
    every = rows.filter(((F.col("tipo") == F.lit("pagos")) & F.col("_folio").isNotNull())
                        | (F.col("tipo") == F.lit("inventario")))
    return every.select("file", "file_seq", "row_no", "cells", "tipo", "_folio",
                        F.lit(None).cast("bigint").alias("repeticiones"))


def dedupe_last(raw: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """The kept row of every (file, folio) of folio-keyed report files, with how many rows it stood for."""
    kept = ReportBatch(raw, policy).kept
    return kept.filter(F.col("tipo").isin(*DEDUPED_KINDS)).select(
        "file", "row_no", F.col("_folio").alias("folio"), F.col("repeticiones").cast("bigint"))


def current_files(kept: DataFrame) -> DataFrame:
    """Per kind, the file with the highest file_seq that keeps at least one row; of equal ones the greater name."""
    per_file = kept.groupBy("tipo", "file").agg(F.max("file_seq").alias("file_seq"))
    return per_file.groupBy("tipo").agg(F.max(F.struct("file_seq", "file")).alias("last")).select("tipo", "last.file")


def conform(kept: DataFrame, current: DataFrame, kind: str, now: dt.datetime, full: bool = False) -> DataFrame:
    """Typed mirror rows of ``kind`` from its current file; ``full`` keeps every mirror column."""
    # One row per kind: a one-row table, safe to broadcast.
    source = kept.filter(F.col("tipo") == F.lit(kind)).join(
        F.broadcast(current.filter(F.col("tipo") == F.lit(kind)).select("file")), "file", "left_semi")
    specs = [(name, cell(header), rule) for name, header, rule in MIRRORS[kind] if header != FOLIO_HEADER[kind]]
    typed = clean_columns(source, specs, keep=["row_no", "cells", "_folio"])
    cols = []
    if kind in KEEPS_ID:
        cols.append(F.col("row_no").cast("bigint").alias("id"))
    for name, header, _ in MIRRORS[kind]:
        cols.append((F.col("_folio") if header == FOLIO_HEADER[kind] else F.col(name)).alias(name))
    if kind in KEEPS_RAW:
        cols.append(F.col("cells").alias("raw"))
    cols.append(lit_instant(now).alias("importado_en"))
    out = typed.select(*cols)
    return out if full else out.select(*CONFORM_COLUMNS[kind])


def newest_files(raw: DataFrame, wanted: tuple[str, ...] = KINDS, policy: Policy = Policy()) -> dict[str, str]:
    """The current file of every wanted kind that the batch supplies: at most six short strings."""
    kinds = classify_reports(raw, policy).filter(F.col("tipo").isin(*wanted))
    usable = (F.col("tipo") == F.lit("inventario")) | F.col("_folio").isNotNull()
    return {row["tipo"]: row["file"] for row in current_files(_typed_rows(raw, kinds).filter(usable)).collect()}


def newest_mirror(raw: DataFrame, kind: str, now: dt.datetime, policy: Policy = Policy(), full: bool = False,
                  newest: str | None = None) -> DataFrame:
    """Typed mirror rows of one kind, read from its current file alone.

    The current file, unless given as ``newest``, is found first, by an aggregate
    over all files, so the cells of other files are never shuffled or stored.
    """
    newest = newest or newest_files(raw, (kind,), policy).get(kind)
    own = raw.filter(F.col("file") == F.lit(newest))
    current = raw.sparkSession.createDataFrame([(newest, kind)], "file string, tipo string")
    rows = _typed_rows(own, current)
    return conform(_last_per_folio(rows) if kind in DEDUPED_KINDS else _every_line(rows), current, kind, now, full)


def overdue_accounts(raw: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """The accounts of every overdue report: ``file``, ``file_seq``, ``folio``, overdue instalments and amount."""
    kind = "saldos_vencidos"
    kinds = classify_reports(raw, policy).filter(F.col("tipo") == F.lit(kind)).select("file", "tipo")
    headers = {name: (header, rule) for name, header, rule in MIRRORS[kind]}
    specs = [(name, cell(headers[column][0]), headers[column][1])
             for name, column in (("parcialidades", "parcialidades_vencidas"), ("monto", "monto_vencido"))]
    kept = clean_columns(_last_per_folio(_typed_rows(raw, kinds)), specs, keep=["file", "file_seq", "_folio"])
    checkpoint_dir(raw.sparkSession)
    return kept.select("file", "file_seq", F.col("_folio").alias("folio"), "parcialidades", "monto").checkpoint()


def _date_headers(kind: str) -> list[str]:
    return [h for _, h, rule in MIRRORS[kind] if rule == "date"]


def import_log(raw: DataFrame, kinds: DataFrame, kept: DataFrame, current: DataFrame) -> DataFrame:
    """Outcome per file: kind, rows kept, unreadable dates, and whether it becomes the new mirror."""
    headers = F.lit(None).cast("array<string>")
    for kind in KINDS:
        headers = F.when(F.col("tipo") == F.lit(kind), F.array(*[F.lit(h) for h in _date_headers(kind)])
                         ).otherwise(headers)

    def broken(h):
        v = F.try_element_at(F.col("cells"), h)
        return as_text(v).isNotNull() & as_date(v).isNull()

    bad = F.coalesce(F.size(F.filter(headers, broken)), F.lit(0))
    per_file = kept.groupBy("file").agg(F.count(F.lit(1)).alias("_filas"), F.sum(bad).alias("_malas"))
    log = kinds.join(per_file, "file", "left").join(
        current.select("file", F.lit(True).alias("_vig")), "file", "left")
    filas = F.coalesce(F.col("_filas"), F.lit(0)).cast("bigint")
    error = (F.when(F.col("tipo").isNull(), F.lit("Tipo de reporte no reconocido"))
             .when(filas == 0, F.lit("El archivo no tiene filas con folio")))
    return log.select(F.col("file").alias("archivo"), "file_seq", "tipo", filas.alias("filas"),
                      F.coalesce(F.col("_malas"), F.lit(0)).cast("bigint").alias("fechas_invalidas"),
                      F.coalesce(F.col("_vig"), F.lit(False)).alias("vigente"), error.alias("error"))


class ReportBatch:
    """One batch of raw report rows, classified and reduced to the rows each mirror keeps."""

    def __init__(self, raw: DataFrame, policy: Policy = Policy(), materialize: bool = True):
        """With ``materialize`` (the default) the per-file kinds and the kept rows are checkpointed
        once in the shared checkpoint folder, so the raw rows are read a single time however many
        mirrors, logs and lists the run derives from them."""
        self.raw = raw
        self.kinds = classify_reports(raw, policy)
        if materialize:
            checkpoint_dir(raw.sparkSession)
            self.kinds = self.kinds.checkpoint(eager=True)
        recognised = self.kinds.filter(F.col("tipo").isNotNull())
        self.kept = kept_rows(raw, recognised)
        if materialize:
            self.kept = self.kept.checkpoint(eager=True)
        self.current = current_files(self.kept)

    def log(self) -> DataFrame:
        return import_log(self.raw, self.kinds, self.kept, self.current)

    def mirror(self, kind: str, now: dt.datetime, full: bool = False) -> DataFrame:
        return conform(self.kept, self.current, kind, now, full)

    def supplied_kinds(self) -> list[str]:
        """Kinds with a current file: at most six short strings reach the Spark driver."""
        return sorted(r["tipo"] for r in self.current.select("tipo").collect())
