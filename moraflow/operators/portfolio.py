"""Overdue portfolio: risk tiers, the enriched portfolio and its summaries.

Arrears are imported, not calculated: the overdue report says which accounts
are overdue and by how much.  The portfolio adds the contract and the case
and drops closed cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moraflow.operators.ranking import with_positions
from moraflow.policy import CLOSED_STATUSES, RISK_TIER_NAMES, RISK_TIERS

PORTFOLIO_COLUMNS = (
    "folio", "cliente", "telefono", "unidad", "etapa", "parcialidades_vencidas", "monto_vencido",
    "pct_saldo_vencido", "dias_vencimiento", "fecha_ultimo_pago", "mensualidad", "saldo_total", "status",
    "estatus_gestion", "prox_accion", "prox_fecha", "cobrador", "gestion_actualizada", "nivel_riesgo",
)


def risk_tier(count: Column) -> Column:
    """'critico' from 4 overdue instalments, 'alto' at 3, 'medio' at 2, else 'bajo' (null included)."""
    expr = None
    for name, floor in RISK_TIERS:
        cond = count >= F.lit(floor) if name == RISK_TIERS[0][0] else count == F.lit(floor)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("bajo"))


def risk_tiers(sv: DataFrame) -> DataFrame:
    return sv.select("folio", "parcialidades_vencidas",
                     risk_tier(F.col("parcialidades_vencidas")).alias("nivel_riesgo"))


def overdue_portfolio(sv: DataFrame, exp: DataFrame, ges: DataFrame) -> DataFrame:
    """Overdue accounts whose case is not closed, with contract, case and tier."""
    arrears = sv.select("folio", "cliente", "telefono", "unidad", "etapa", "parcialidades_vencidas",
                        "monto_vencido", "pct_saldo_vencido", "dias_vencimiento", "fecha_ultimo_pago")
    contract = exp.select("folio", "mensualidad", "saldo_total", "status")
    case = ges.select("folio", F.col("estatus").alias("estatus_gestion"), "prox_accion", "prox_fecha",
                      "cobrador", F.col("updated_at").alias("gestion_actualizada"))
    joined = arrears.join(contract, "folio", "left").join(case, "folio", "left")
    active = joined.filter(~F.coalesce(F.col("estatus_gestion"), F.lit("sin_gestion")).isin(*CLOSED_STATUSES))
    return active.withColumn("nivel_riesgo", risk_tier(F.col("parcialidades_vencidas"))).select(*PORTFOLIO_COLUMNS)


def ranked_portfolio(portfolio: DataFrame) -> DataFrame:
    """Most overdue instalments first, then largest overdue amount; ties broken by folio."""
    cols = portfolio.select("folio", "cliente", "parcialidades_vencidas", "monto_vencido", "nivel_riesgo")
    ranked = with_positions(cols, [F.col("parcialidades_vencidas").desc_nulls_first(),
                                   F.col("monto_vencido").desc_nulls_first(), F.col("folio").asc()])
    return ranked.select("posicion", "folio", "cliente", "parcialidades_vencidas", "monto_vencido", "nivel_riesgo")


def search_portfolio(portfolio: DataFrame, text: str | None = None, tier: str | None = None) -> DataFrame:
    """Optional tier equality and a literal, lower-cased substring over folio, client and unit.

    The folio is compared as stored, so a text with capitals never matches it.
    """
    out = portfolio
    if tier:
        out = out.filter(F.col("nivel_riesgo") == F.lit(tier))
    if text:
        needle = F.lower(F.lit(text))
        hit = (F.col("folio").contains(needle) | F.lower(F.col("cliente")).contains(needle)
               | F.lower(F.col("unidad")).contains(needle))
        out = out.filter(F.coalesce(hit, F.lit(False)))
    return out.select("folio", "cliente", "unidad", "nivel_riesgo", "monto_vencido")


def portfolio_totals(portfolio: DataFrame) -> DataFrame:
    return portfolio.agg(
        F.count(F.lit(1)).alias("folios_vencidos"),
        F.coalesce(F.sum("monto_vencido"), F.lit(0)).cast("decimal(28,2)").alias("total_vencido"),
    )


def risk_distribution(portfolio: DataFrame) -> DataFrame:
    """Four rows, one per tier, with counts and whole percentages rounded in double arithmetic.

    A single pass counts every tier with conditional counts; the four rows
    are then unpivoted from that one row, so empty input still gives zeros.
    """
    counts = portfolio.agg(F.count(F.lit(1)).alias("_total"), *[
        F.count_if(F.col("nivel_riesgo") == F.lit(t)).alias(t) for t in RISK_TIER_NAMES])
    stacked = counts.select("_total", F.explode(F.array(*[
        F.struct(F.lit(t).alias("nivel_riesgo"), F.col(t).alias("n")) for t in RISK_TIER_NAMES])).alias("r"))
    total = F.col("_total").cast("double")
    pct = F.when(F.col("_total") == 0, F.lit(0)).otherwise(
        F.floor(F.col("r.n").cast("double") / total * F.lit(100.0) + F.lit(0.5)).cast("int"))
    return stacked.select(F.col("r.nivel_riesgo").alias("nivel_riesgo"), F.col("r.n").cast("bigint").alias("n"),
                          pct.cast("int").alias("pct"))


def expected_instalments(exp: DataFrame) -> DataFrame:
    """Contracts in collection ('Cobranza' exactly) and the sum of their monthly amounts."""
    return exp.filter(F.col("status") == F.lit("Cobranza")).agg(
        F.count(F.lit(1)).cast("bigint").alias("expedientes_cobranza"),
        F.coalesce(F.sum("mensualidad"), F.lit(0)).cast("decimal(28,2)").alias("total_esperado"),
    )


def promise_kpis(com: DataFrame, business_date) -> DataFrame:
    return com.filter(F.col("estatus") == F.lit("pendiente")).agg(
        F.count(F.lit(1)).cast("bigint").alias("pendientes"),
        F.count_if(F.col("fecha_compromiso") < F.lit(business_date)).cast("bigint").alias("vencidos"),
        F.coalesce(F.sum("monto"), F.lit(0)).cast("decimal(28,2)").alias("monto_pendiente"),
    )


def dashboard_summary(exp: DataFrame, sv: DataFrame, ges: DataFrame, com: DataFrame, business_date) -> DataFrame:
    """One row of management figures from a single aggregate.

    Contracts, portfolio rows and promises are stacked into one tagged
    union, so one pass with conditional sums gives every figure and empty
    inputs give zeros.
    """
    dec = "decimal(18,2)"

    def part(df, **cols):
        names = ("cob", "mens", "port", "venc", "tier", "pend", "pend_venc", "pend_monto")
        return df.select(*[(cols[n] if n in cols else F.lit(None)).alias(n) for n in names])

    t = F.lit(business_date)
    pending = F.col("estatus") == F.lit("pendiente")
    stacked = part(exp.filter(F.col("status") == F.lit("Cobranza")), cob=F.lit(1),
                   mens=F.col("mensualidad").cast(dec)).unionByName(
        part(overdue_portfolio(sv, exp, ges), port=F.lit(1), venc=F.col("monto_vencido").cast(dec),
             tier=F.col("nivel_riesgo"))).unionByName(
        part(com.filter(pending), pend=F.lit(1), pend_venc=(F.col("fecha_compromiso") < t).cast("int"),
             pend_monto=F.col("monto").cast(dec)))

    def total(c, typ="bigint"):
        return F.coalesce(F.sum(c), F.lit(0)).cast(typ)

    return stacked.agg(
        total("cob").alias("expedientes_cobranza"),
        total("mens", "decimal(28,2)").alias("total_esperado"),
        total("port").alias("folios_vencidos"),
        total("venc", "decimal(28,2)").alias("total_vencido"),
        total("pend").alias("compromisos_pendientes"),
        total("pend_venc").alias("compromisos_vencidos"),
        total("pend_monto", "decimal(28,2)").alias("monto_pendiente"),
        *[F.count_if(F.col("tier") == F.lit(name)).cast("bigint").alias(name) for name in RISK_TIER_NAMES],
    )
