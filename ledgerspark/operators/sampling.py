"""Audit samples of ledger lines."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.ledger import is_debit
from ledgerspark.functions.money import as_total
from ledgerspark.sources.sinks import checkpoint_folder


def monetary_unit_sample(lines: DataFrame, first: Decimal = Decimal(50_000), step: Decimal = Decimal(100_000)) -> DataFrame:
    """Debit lines picked at equal steps of their running total, so that large amounts are picked more often.

    Lines are taken by ``line_id``. Sampling points lie at ``first`` (at most
    ``step``) and every ``step`` after it; a line is picked if its amount takes
    the running total to or past a point, and ``points`` tells how many.

    The running total spans the ledger, but no task does: lines are split into
    ranges of their ids and stored, each range adds up its own lines, and the
    total of the ranges before it is added.
    """
    checkpoint_folder(lines.sparkSession)
    debits = lines.where(is_debit(F.col("debit_credit")) & (F.col("amount_local") > 0))
    columns = ["line_id", "document_number", "company_code", "gl_account", "amount_local"]
    # stored, as range bounds come from a sample and both uses below must see the same ones
    ranged = debits.select(columns).repartitionByRange("line_id").withColumn("range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("range").agg(F.sum("amount_local").alias("sum"))
    before = sums.select("range", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    in_range = Window.partitionBy("range").orderBy("line_id").rowsBetween(Window.unboundedPreceding, 0)
    totals = ranged.withColumn("so_far", F.sum("amount_local").over(in_range)).join(before, "range")

    def points_up_to(total: Column) -> Column:
        moved = total + F.lit(step - first)
        return ((moved - moved % F.lit(step)) / F.lit(step)).cast("long")

    running = F.col("running_total")
    totals = totals.withColumn("running_total", as_total(F.col("so_far") + F.col("before")))
    points = points_up_to(running) - points_up_to(as_total(running - F.col("amount_local")))
    return totals.select(*columns, "running_total", points.alias("points")).where("points > 0")
