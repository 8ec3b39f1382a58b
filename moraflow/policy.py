"""Business settings and the run clock.

The settings below are the collection policy the jobs implement.  They are
plain values so that a team can tune them without touching the jobs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

UTC = dt.timezone.utc

# Case statuses that mean the case is closed.
CLOSED_STATUSES = ("regularizado", "rescindido")

# In-progress case statuses that are cured when the account leaves the overdue report.
CURABLE_STATUSES = (
    "contactado",
    "penalidad_verificada",
    "plan_pagos",
    "haciendo_cambio_ajustes",
    "carta_precancelacion",
    "en_firma_rescindir",
)

# Early-stage case statuses that may still receive a final warning.
WARNING_STATUSES = ("sin_gestion", "sin_accion", "contactado", "penalidad_verificada")

# Case statuses that never get a silence follow-up.
NO_FOLLOWUP_STATUSES = ("rescindido", "regularizado", "en_firma_rescindir", "carta_precancelacion")

# Contact types that are formal collection messages.
COLLECTION_MESSAGE_TYPES = ("penalizacion", "morosidad", "pre-cancelacion", "aviso_final", "rescision")

# Display label of each case status code; unknown codes show as themselves.
STATUS_LABELS = {
    "sin_gestion": "Sin gestión",
    "sin_accion": "Sin acción",
    "contactado": "Contactado",
    "plan_pagos": "Plan de pagos",
    "penalidad_verificada": "Penalidad verificada",
    "haciendo_cambio_ajustes": "Haciendo cambio/ajustes",
    "carta_precancelacion": "Carta pre-cancelación",
    "en_firma_rescindir": "En firma para rescindir",
    "regularizado": "Regularizado",
    "rescindido": "Rescindido",
}

# Spanish month names, January to December, for long dates in notices.
MONTHS_ES = (
    "enero", "febrero", "marzo", "abril", "mayo", "junio",
    "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre",
)

# Risk tiers by overdue instalments, highest first; anything below is 'bajo'.
RISK_TIERS = (("critico", 4), ("alto", 3), ("medio", 2))
RISK_TIER_NAMES = ("critico", "alto", "medio", "bajo")

DEFAULT_ZONE = "America/Mexico_City"
# Run instant of the nightly cutoff the stored tables were loaded for.
DEFAULT_RUN_INSTANT = dt.datetime(2025, 7, 1, 3, 0, 0, tzinfo=UTC)

CONF_RUN_INSTANT = "moraflow.run.instant"
CONF_BUSINESS_DATE = "moraflow.run.businessDate"


@dataclass(frozen=True)
class Policy:
    warning_business_days: int = 5
    warning_threshold: int = 3
    followup_silence_days: int = 7
    verification_grace_days: int = 5
    reminder_lead_days: int = 1
    daily_goal: int = 10
    closeout_calendar_days: int = 3
    cancellation_share: float = 0.9
    contact_history: int = 60
    payment_history: int = 5
    business_zone: str = DEFAULT_ZONE
    system_actor: str = "Sistema"


@dataclass(frozen=True)
class RunClock:
    """The instant a job runs for and its local business date ``T``."""

    now: dt.datetime
    business_date: dt.date

    @classmethod
    def at(cls, now: dt.datetime, zone: str = DEFAULT_ZONE) -> "RunClock":
        if now.tzinfo is None:
            now = now.replace(tzinfo=UTC)
        return cls(now=now, business_date=now.astimezone(ZoneInfo(zone)).date())

    @classmethod
    def from_spark(cls, spark, zone: str = DEFAULT_ZONE) -> "RunClock":
        """Clock from the session settings, defaulting to the nightly cutoff."""
        raw_now = spark.conf.get(CONF_RUN_INSTANT, None)
        now = dt.datetime.fromisoformat(raw_now) if raw_now else DEFAULT_RUN_INSTANT
        clock = cls.at(now, zone)
        raw_day = spark.conf.get(CONF_BUSINESS_DATE, None)
        if raw_day:
            clock = cls(now=clock.now, business_date=dt.date.fromisoformat(raw_day))
        return clock

    @property
    def utc_date(self) -> dt.date:
        return self.now.astimezone(UTC).date()
