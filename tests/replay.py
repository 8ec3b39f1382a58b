"""A plain sequential replay of an action log, one action at a time, used as the test oracle."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

CLOSED = ("regularizado", "rescindido")
KNOWN = ("contact", "promise", "resolve", "status", "schedule", "dismiss", "remind")
CASE_FIELDS = ("folio", "estatus", "prox_accion", "prox_fecha", "notas", "cobrador", "fecha_contactado",
               "fecha_carta", "fecha_aviso_final", "updated_at", "updated_by")


def _utc(ts: dt.datetime) -> dt.datetime:
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts


def replay(gestiones, compromisos, acciones, perfiles, zone="America/Mexico_City"):
    active = {p["nombre"] for p in perfiles if p["activo"]}
    seen, log = set(), []
    for a in acciones:
        if a["action_id"] in seen:
            continue
        seen.add(a["action_id"])
        if a["actor"] in active and a["kind"] in KNOWN:
            log.append(a)
    log.sort(key=lambda a: (_utc(a["ts"]), a["action_id"]))
    cases = {g["folio"]: dict(g) for g in gestiones}
    promises = {c["id"]: dict(c) for c in compromisos}
    dismissed = []
    tz = ZoneInfo(zone)
    for a in log:
        kind, folio, actor, ts = a["kind"], a["folio"], a["actor"], a["ts"]
        if kind in ("contact", "status", "schedule"):
            if kind == "status" and a["estatus"] is None:
                continue
            case = cases.get(folio)
            if case is None:
                case = {f: None for f in CASE_FIELDS}
                case.update(folio=folio, estatus="sin_gestion")
                cases[folio] = case
            if not case["cobrador"]:
                case["cobrador"] = actor
            if kind == "contact":
                case["fecha_contactado"] = _utc(ts).astimezone(tz).date()
            elif kind == "status":
                case["estatus"] = a["estatus"]
                if a["estatus"] in CLOSED:
                    case["prox_accion"] = case["prox_fecha"] = None
            else:
                case["prox_accion"] = None if a["texto"] == "" else a["texto"]
                case["prox_fecha"] = a["fecha"]
            case["updated_by"], case["updated_at"] = actor, ts
        elif kind == "dismiss":
            case = cases.get(folio)
            if case is not None:
                before = case["prox_accion"]
                dismissed.append((a["action_id"], folio, ts, "Sistema", actor,
                                  None if before is None else "Acción descartada: " + before))
                case["prox_accion"] = case["prox_fecha"] = None
                case["updated_by"], case["updated_at"] = actor, ts
        elif kind == "promise" and a["fecha"] is not None:
            promises[a["action_id"]] = dict(
                id=a["action_id"], folio=folio, fecha_compromiso=a["fecha"], monto=a["monto"], estatus="pendiente",
                agente=actor, notas=None if a["texto"] == "" else a["texto"], creado_en=ts, resuelto_en=None,
                verificado=False, monto_verificado=None)
        elif kind == "resolve" and a["estatus"] in ("cumplido", "incumplido"):
            if a["promise_id"] is not None:
                targets = [promises[a["promise_id"]]] if a["promise_id"] in promises else []
                targets = [p for p in targets if _utc(p["creado_en"]) <= _utc(ts)]
            elif a["fecha"] is not None:
                targets = [p for p in promises.values()
                           if p["folio"] == folio and p["fecha_compromiso"] == a["fecha"]
                           and _utc(p["creado_en"]) <= _utc(ts) and p["estatus"] == "pendiente"]
            else:
                targets = []
            for p in targets:
                p["estatus"], p["resuelto_en"] = a["estatus"], ts
    return cases, promises, dismissed
