"""Give every open overdue account to a collector, so that all have about as many."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moraflow.functions.dates import lit_instant
from moraflow.operators.ranking import with_positions


def even_shares(held: dict[str, int], new: int) -> dict[str, int]:
    """How many of ``new`` accounts each collector gets, given how many each holds.

    Those with the fewest are brought up to a common level first.  Who receives
    any ends with at most one more than anybody else.
    """
    order = sorted(held, key=lambda name: (held[name], name))
    total, filled = new, 0
    while filled < len(order) and held[order[filled]] * filled < total:
        total += held[order[filled]]
        filled += 1
    level, extra = divmod(total, filled) if filled else (0, 0)
    return {name: level + (place < extra) - held[name] for place, name in enumerate(order[:filled])}


def assign_collectors(portfolio: DataFrame, staff: DataFrame) -> DataFrame:
    """The collector of every account in ``portfolio``: ``cobrador_anterior``, ``cobrador`` and ``cambia``.

    Accounts stay with an owner who is active staff of any role.  The others
    are dealt in order of their folios to active collectors.  Without
    collectors they stay without an owner.  Only a count per member of staff
    comes to the driver.
    """
    active = staff.where("activo and nombre != ''")
    owners = active.groupBy(F.col("nombre").alias("cobrador")).agg(F.lit(True).alias("activo"))
    accounts = portfolio.select("folio", "cobrador").join(owners, "cobrador", "left")
    loads = {r["cobrador"]: r["cuentas"] for r in accounts.groupBy(F.expr("if(activo, cobrador, null)").alias("cobrador")).agg(F.count("*").alias("cuentas")).collect()}
    collectors = [r["nombre"] for r in active.where("rol = 'cobrador'").select("nombre").distinct().collect()]
    shares = even_shares({name: loads.get(name, 0) for name in collectors}, loads.get(None, 0))

    before = F.col("cobrador").alias("cobrador_anterior")
    kept = accounts.where("activo").select("folio", before, "cobrador", F.lit(False).alias("cambia"))
    free = accounts.where("activo is null").select("folio", before)
    if not collectors:
        return kept.unionByName(free.select("folio", "cobrador_anterior", F.lit(None).cast("string").alias("cobrador"), F.lit(False).alias("cambia")))
    last, ends = 0, []
    for name, share in shares.items():
        last += share
        ends.append(F.struct(F.lit(last).cast("bigint").alias("last"), F.lit(name).alias("name")))
    placed = with_positions(free, [F.col("folio").asc()], "place", "bigint")
    taker = F.get(F.filter(F.array(*ends), lambda end: end["last"] >= F.col("place")), F.lit(0))["name"] if ends else F.lit(None).cast("string")
    return kept.unionByName(placed.select("folio", "cobrador_anterior", taker.alias("cobrador"), F.lit(True).alias("cambia")))


def with_owners(cases: DataFrame, assigned: DataFrame, actor: str, now: dt.datetime) -> DataFrame:
    """The case table after an assignment; accounts without a case get one that nobody has worked on."""
    new = assigned.where("cambia").select("folio", F.col("cobrador").alias("nuevo"))
    return cases.join(new, "folio", "full").withColumns({
        "cobrador": F.coalesce("nuevo", "cobrador"),
        "estatus": F.coalesce("estatus", F.lit("sin_gestion")),
        "updated_at": F.when(F.col("nuevo").isNotNull(), lit_instant(now)).otherwise(F.col("updated_at")),
        "updated_by": F.when(F.col("nuevo").isNotNull(), actor).otherwise(F.col("updated_by")),
    }).select(*cases.columns)
