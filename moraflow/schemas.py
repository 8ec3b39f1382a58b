"""Explicit schemas of the stored tables and of the inputs the jobs accept."""

from pyspark.sql.types import (
    BinaryType, BooleanType, DateType, DecimalType, IntegerType, LongType, MapType, StringType,
    StructField, StructType, TimestampType,
)

S, D, TS, B, I, L = StringType(), DateType(), TimestampType(), BooleanType(), IntegerType(), LongType()
MONEY = DecimalType(18, 2)
CELLS = MapType(StringType(), StringType())


def _struct(*cols) -> StructType:
    return StructType([StructField(name, typ, nullable) for name, typ, nullable in cols])


def _cols(spec: str, types: dict) -> list:
    out = []
    for name in spec.split():
        required = name.endswith("!")
        name = name.rstrip("!")
        out.append((name, types.get(name, S), not required))
    return out


EXPEDIENTES = _struct(*_cols(
    "folio! fecha_crm proyecto fase etapa unidad mt2 plan costo saldo_total importe_pagado nombre_cliente "
    "correo_cliente telefono_cliente pais_cliente estado_cliente status metodo_pago plazo enganche "
    "meses_enganche fecha_primera_parcialidad fecha_firma_contrato mensualidad mensualidad_2 mensualidad_3 "
    "nombre_asesor raw importado_en!",
    {"fecha_crm": D, "mt2": MONEY, "costo": MONEY, "saldo_total": MONEY, "importe_pagado": MONEY,
     "enganche": MONEY, "meses_enganche": MONEY, "fecha_primera_parcialidad": D, "fecha_firma_contrato": D,
     "mensualidad": MONEY, "mensualidad_2": MONEY, "mensualidad_3": MONEY, "raw": CELLS, "importado_en": TS},
))

SALDOS_VENCIDOS = _struct(*_cols(
    "folio! cliente telefono etapa privada unidad superficie_m2 importe_venta num_pagos_realizados "
    "fecha_ultimo_pago monto_total_pagado parcialidades_vencidas monto_vencido pct_saldo_vencido enganche "
    "parcialidad dias_vencimiento fecha_primer_pago importado_en!",
    {"superficie_m2": MONEY, "importe_venta": MONEY, "num_pagos_realizados": I, "fecha_ultimo_pago": D,
     "monto_total_pagado": MONEY, "parcialidades_vencidas": I, "monto_vencido": MONEY,
     "pct_saldo_vencido": MONEY, "enganche": MONEY, "parcialidad": MONEY, "dias_vencimiento": I,
     "fecha_primer_pago": D, "importado_en": TS},
))

PAGOS = _struct(*_cols(
    "id! folio! cliente etapa unidad numero_pago fecha_amortizacion concepto monto_a_pagar folio_pago "
    "fecha_comprobante metodo_pago tipo_pago monto_pagado fecha_aplicacion estatus importado_en!",
    {"id": L, "fecha_amortizacion": D, "monto_a_pagar": MONEY, "fecha_comprobante": D, "monto_pagado": MONEY,
     "fecha_aplicacion": D, "importado_en": TS},
))

GESTIONES = _struct(*_cols(
    "folio! estatus! prox_accion prox_fecha notas cobrador fecha_contactado fecha_carta fecha_aviso_final "
    "updated_at! updated_by",
    {"prox_fecha": D, "fecha_contactado": D, "fecha_carta": D, "fecha_aviso_final": D, "updated_at": TS},
))

CONTACTOS = _struct(*_cols(
    "id! folio! fecha! tipo descripcion agente creado_en!",
    {"fecha": TS, "creado_en": TS},
))

COMPROMISOS = _struct(*_cols(
    "id! folio! fecha_compromiso! monto estatus! agente notas creado_en! resuelto_en verificado! monto_verificado",
    {"fecha_compromiso": D, "monto": MONEY, "creado_en": TS, "resuelto_en": TS, "verificado": B,
     "monto_verificado": MONEY},
))

ACCIONES = _struct(*_cols(
    "action_id! ts! folio! actor! kind tipo texto fecha monto estatus promise_id",
    {"ts": TS, "fecha": D, "monto": MONEY},
))

PERFILES = _struct(*_cols("id! nombre! rol! activo! creado_en!", {"activo": B, "creado_en": TS}))
USUARIOS = _struct(*_cols("id! email! creado_en!", {"creado_en": TS}))
PLANTILLA = _struct(*_cols("correo! nombre! rol!", {}))

SNAPSHOTS_CARTERA = _struct(*_cols(
    "fecha! total_vencido expedientes_vencidos total_cartera datos creado_en!",
    {"fecha": D, "total_vencido": MONEY, "expedientes_vencidos": I, "total_cartera": MONEY, "creado_en": TS},
))

REPORTES_CRUDOS = _struct(*_cols("file! file_seq! row_no! cells!", {"file_seq": I, "row_no": L, "cells": CELLS}))

CARTAS = _struct(*_cols(
    "id! folio! tipo! generada_por generada_en! archivo_path", {"generada_en": TS},
))

CARTAS = _struct(*_cols("id! folio! tipo! generada_por generada_en! archivo_path", {"generada_en": TS}))
LIBROS_CRM = StructType([StructField("file", S, False), StructField("file_seq", L, False), StructField("content", BinaryType(), False)])

TABLES = {
    "cartas": CARTAS,
    "libros_crm": LIBROS_CRM,
    "expedientes": EXPEDIENTES,
    "saldos_vencidos": SALDOS_VENCIDOS,
    "pagos": PAGOS,
    "gestiones": GESTIONES,
    "contactos": CONTACTOS,
    "compromisos": COMPROMISOS,
    "acciones": ACCIONES,
    "perfiles": PERFILES,
    "usuarios": USUARIOS,
    "plantilla": PLANTILLA,
    "snapshots_cartera": SNAPSHOTS_CARTERA,
    "reportes_crudos": REPORTES_CRUDOS,
}

# Columns of the work queue, in output order.
QUEUE_COLUMNS = ("tipo_item", "prioridad", "folio", "cliente", "descripcion", "fecha", "monto", "agente",
                 "estado", "pago_detectado")
