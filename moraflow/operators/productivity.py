"""Collector productivity: messages per agent and day, accounts worked today, goal progress."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moraflow.functions.dates import lit_date, local_date, utc_date
from moraflow.policy import COLLECTION_MESSAGE_TYPES, Policy


def agent_productivity(con: DataFrame) -> DataFrame:
    """Distinct accounts and message count per agent and UTC day, formal collection messages only."""
    msgs = con.filter(F.col("tipo").isin(*COLLECTION_MESSAGE_TYPES)).withColumn("dia", utc_date("fecha"))
    return msgs.groupBy("agente", "dia").agg(
        F.countDistinct("folio").cast("bigint").alias("expedientes_gestionados"),
        F.count(F.lit(1)).cast("bigint").alias("gestiones_totales"))


def accounts_worked(con: DataFrame, zone: str) -> DataFrame:
    """Distinct accounts per agent and local business day, every contact type included.

    Deduplicating (agente, dia, folio) first keeps the distinct count a plain
    two-step aggregate that Spark combines map-side.
    """
    worked = con.filter(F.col("agente").isNotNull()).select("agente", local_date("fecha", zone).alias("dia"), "folio")
    return worked.distinct().groupBy("agente", "dia").agg(F.count(F.lit(1)).cast("bigint").alias("expedientes_gestionados"))


def accounts_worked_today(con: DataFrame, business_date: dt.date, zone: str) -> DataFrame:
    # UTC offsets stay within -12h..+14h, so every contact of local day T lies in
    # [T-1 00:00 UTC, T+2 00:00 UTC); the range filter lets Parquet statistics skip the rest.
    lo = dt.datetime.combine(business_date - dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    hi = dt.datetime.combine(business_date + dt.timedelta(days=2), dt.time(), dt.timezone.utc)
    near = con.filter((F.col("fecha") >= F.lit(lo)) & (F.col("fecha") < F.lit(hi)))
    day = accounts_worked(near, zone).filter(F.col("dia") == lit_date(business_date))
    return day.select("agente", "expedientes_gestionados")


def goal_percent(count, goal: int):
    return F.least(F.lit(100), F.floor(count.cast("double") / F.lit(float(goal)) * F.lit(100.0) + F.lit(0.5))).cast("int")


def goal_progress(perfiles: DataFrame, worked: DataFrame, goal: int = Policy().daily_goal) -> DataFrame:
    joined = perfiles.select("id", "nombre").join(
        worked.select(F.col("agente").alias("nombre"), "expedientes_gestionados"), "nombre", "left")
    got = F.coalesce(F.col("expedientes_gestionados"), F.lit(0)).cast("bigint")
    return joined.select("id", "nombre", got.alias("gestionados"), goal_percent(got, goal).alias("pct"))


def agent_daily_board(perfiles: DataFrame, queue: DataFrame, worked: DataFrame,
                      goal: int = Policy().daily_goal) -> DataFrame:
    """Per active staff member: own queue items, the shared unassigned items, accounts worked, goal %.

    Queue items are first counted per agent (one row per agent name), so the
    shared unassigned count is summed by a window over that staff-sized table.
    """
    per_agent = queue.groupBy(F.coalesce(F.col("agente"), F.lit("")).alias("nombre")).agg(
        F.count(F.lit(1)).alias("_n"))
    staff = perfiles.filter(F.col("activo")).select("id", "nombre", F.lit(True).alias("_staff"))
    board = staff.join(per_agent, "nombre", "full")
    shared = F.sum(F.when(F.col("nombre") == F.lit(""), F.col("_n"))).over(Window.partitionBy())
    board = board.withColumn("_por_agente_sin_asignar", F.coalesce(shared, F.lit(0))).filter(F.col("_staff"))
    w = worked.select(F.col("agente").alias("nombre"), "expedientes_gestionados")
    board = board.join(w, "nombre", "left")
    got = F.coalesce(F.col("expedientes_gestionados"), F.lit(0)).cast("bigint")
    items = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    unassigned = F.col("_por_agente_sin_asignar").cast("bigint")
    return board.select(
        "id", "nombre", items.alias("items_propios"), unassigned.alias("items_sin_asignar"),
        (items + unassigned).cast("bigint").alias("pendientes"),
        got.alias("gestionados"), goal_percent(got, goal).alias("pct_meta"))
