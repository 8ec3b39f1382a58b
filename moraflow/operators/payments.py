"""Payments received per promise window, without pairing promises with payment lines.

A folio's positive, dated payments are first summed per receipt day (a
map-side partial aggregate, so a folio holding a third of all lines shrinks
to at most one row per calendar day).  The days that promises ask about join
them, each once per folio, and a running total from the latest day back gives
what was received from each such day on.

The sum over any window [a, b] is then ``since(a) - since(b + 1)``: two
lookups by an equality of folio and day instead of a join of promises with
payments.  No folio has more rows in the running total than the calendar has
days, twice.

The totals are checkpointed once when built (in the shared checkpoint
folder): every lookup of a run then reads them, and the payment lines are
scanned and sorted a single time per run instead of once per lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moraflow.session import checkpoint_dir


def day_receipts(pag: DataFrame) -> DataFrame:
    """Positive, dated payments summed per account and day: ``folio``, ``dia``, ``importe``."""
    positive = pag.filter((F.col("monto_pagado") > 0) & F.col("fecha_comprobante").isNotNull())
    return positive.groupBy("folio", F.col("fecha_comprobante").alias("dia")).agg(F.sum("monto_pagado").alias("importe"))


class PaymentLedger:
    def __init__(self, pag: DataFrame | None, asked: DataFrame, receipts: DataFrame | None = None):
        """What was received from each day that ``asked`` names (``folio``, ``dia``) on.

        Reads ``pag``, or ``receipts`` that :func:`day_receipts` summed before.
        Every day that is looked up later must be among those asked for.
        """
        days = day_receipts(pag) if receipts is None else receipts
        asked = asked.select("folio", "dia").dropna().distinct().withColumn("_pedido", F.lit(True))
        # rows of one day count together, as the window's frame goes by the day's value
        latest_first = Window.partitionBy("folio").orderBy(F.desc("dia"))
        received = F.when(F.col("importe").isNotNull(), F.col("dia"))
        totals = days.select("folio", "dia", "importe").unionByName(asked, allowMissingColumns=True).select(
            "folio", "dia", "_pedido", F.sum("importe").over(latest_first).alias("_total"), F.min(received).over(latest_first).alias("_primero"))
        checkpoint_dir(days.sparkSession)
        self.totals = totals.filter(F.col("_pedido") & F.col("_total").isNotNull()).drop("_pedido").checkpoint(eager=True)

    def since(self, df: DataFrame, day: str, total: str, first: str) -> DataFrame:
        """Add what the row's folio received from its ``day`` on, and the first such receipt day; null if nothing."""
        found = self.totals.select("folio", F.col("dia").alias(day), F.col("_total").alias(total), F.col("_primero").alias(first))
        return df.join(found, ["folio", day], "left")


def received_between(ledger: PaymentLedger, df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Add ``_pagado``: positive payments of the folio dated in [start, end], 0 if none.

    Looks up each window once per folio: the many promises of a busy account
    often end on the same day, and would meet in one task.
    """
    staged = df.withColumn("_desde", start).withColumn("_tras", F.date_add(end, 1))
    windows = staged.select("folio", "_desde", "_tras").filter(F.col("_desde") < F.col("_tras")).distinct()
    windows = ledger.since(ledger.since(windows, "_desde", "_total", "_d1"), "_tras", "_luego", "_d2")
    paid = (F.col("_total") - F.coalesce("_luego", F.lit(0))).cast("decimal(28,2)")
    windows = windows.filter(F.col("_total").isNotNull()).select("folio", "_desde", "_tras", paid.alias("_pagado"))
    found = staged.join(windows, ["folio", "_desde", "_tras"], "left")
    return found.select(*df.columns, F.coalesce("_pagado", F.lit(0)).cast("decimal(28,2)").alias("_pagado"))


def received_since(ledger: PaymentLedger, df: DataFrame, start: Column) -> DataFrame:
    """Add ``_desde_total`` and ``_desde``: payments dated on or after ``start`` and the earliest such day."""
    found = ledger.since(df.withColumn("_inicio", start), "_inicio", "_desde_total", "_desde")
    return found.select(*df.columns, F.col("_desde_total").cast("decimal(28,2)").alias("_desde_total"), "_desde")
