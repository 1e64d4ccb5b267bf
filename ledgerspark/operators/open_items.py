"""Open receivables and payables: settlements pay the oldest items first.

A running total over all lines of an account would need them in one task.
Instead, daily sums tell which days are paid, and only the day on which the
settlements run out is looked at line by line. That day's lines are summed by
ranges of their ids, and the range in which the settlements run out is split
again, so that no step sees more than RANGES sums of an account at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.money import as_total
from ledgerspark.sources.sinks import checkpoint_folder

RECEIVABLES, PAYABLES = "Receivables", "Payables"

ACCOUNT = ["company_code", "gl_account"]

#: Bits of a line id that each step leaves open; a step splits a range into RANGES.
STEPS = (48, 32, 16, 0)
RANGES = 1 << 16

#: Upper ends of the ages in days.
AGES = [(30, "0-30"), (60, "31-60"), (90, "61-90")]
OLDER, UNAPPLIED = "91+", "unapplied"


def _valued(lines: DataFrame, company_codes: DataFrame, gl_accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """Lines of open-item accounts by value: positive for items, negative for settlements."""
    kinds = gl_accounts.where(F.col("fs_line_item").isin(RECEIVABLES, PAYABLES)).select("gl_account", "fs_line_item")
    item_side = F.when(F.col("fs_line_item") == RECEIVABLES, "D").otherwise("C")
    sided = F.when(F.col("debit_credit") == item_side, F.col("amount_local"))
    sided = sided.when(F.col("debit_credit").isin("D", "C"), -F.col("amount_local"))
    posted = lines.where(F.col("posting_date") <= F.lit(as_of)).join(kinds, "gl_account")
    posted = posted.join(company_codes.select("company_code"), "company_code", "left_semi")
    return posted.select(*ACCOUNT, "posting_date", "line_id", sided.alias("value")).where("value != 0")


def _paid_items(items: DataFrame, running_out: DataFrame) -> DataFrame:
    """Per account, how many items of the day on which its settlements run out are paid in full.

    ``running_out`` has that day and ``rest``, the settlements left for it,
    which are less than the day's items.
    """
    left = items.join(running_out, [*ACCOUNT, "posting_date"]).select(*ACCOUNT, "line_id", "value", "rest", F.lit(0).cast("long").alias("paid"))
    left = left.checkpoint()
    in_order = Window.partitionBy(*ACCOUNT).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    for bits in STEPS:
        place = F.shiftright("line_id", bits)
        ranges = left.groupBy(*ACCOUNT, "rest", "paid", place.alias("place")).agg(F.sum("value").alias("sum"), F.count("*").alias("n"))
        ranges = ranges.withColumn("before", F.sum("sum").over(in_order) - F.col("sum"))
        ranges = ranges.withColumn("n_before", F.sum("n").over(in_order) - F.col("n"))
        found = ranges.where("before <= rest and rest < before + sum").select(
            *ACCOUNT, "place", as_total(F.col("rest") - F.col("before")).alias("rest"), (F.col("paid") + F.col("n_before")).alias("paid")
        )
        found = found.checkpoint()
        left = left.drop("rest", "paid").withColumn("place", place).join(found, [*ACCOUNT, "place"]).drop("place")
    return found.select(*ACCOUNT, "paid")


def age_open_items(
    lines: DataFrame, company_codes: DataFrame, gl_accounts: DataFrame, as_of: dt.date = dt.date(2025, 12, 31)
) -> DataFrame:
    """Unpaid items per entity, account and age in days on ``as_of``: their number and what is open.

    All settlements of an account together pay its items by posting date and
    then line id, each in full before the next. Settlements beyond all items are
    a row UNAPPLIED, with a negative amount.
    """
    checkpoint_folder(lines.sparkSession)
    valued = _valued(lines, company_codes, gl_accounts, as_of)
    item, value = F.col("value") > 0, F.col("value")
    days = valued.groupBy(*ACCOUNT, "posting_date").agg(
        F.coalesce(F.sum(F.when(item, value)), F.lit(0)).alias("owed"),
        F.count(F.when(item, 1)).alias("items"),
        F.coalesce(F.sum(F.when(~item, -value)), F.lit(0)).alias("settled"),
    )
    account = Window.partitionBy(*ACCOUNT)
    to_date = account.orderBy("posting_date").rowsBetween(Window.unboundedPreceding, 0)
    days = (
        days.withColumn("before", F.sum("owed").over(to_date) - F.col("owed"))
        .withColumn("settled", F.sum("settled").over(account))
        .withColumn("all", F.sum("owed").over(account))
        .checkpoint()
    )
    rest = F.col("settled") - F.col("before")
    running_out = days.where((rest > 0) & (rest < F.col("owed"))).select(*ACCOUNT, "posting_date", as_total(rest).alias("rest"))
    paid = _paid_items(valued.where(item), running_out).join(running_out.drop("rest"), ACCOUNT)
    age, bucket = F.datediff(F.lit(as_of), "posting_date"), F
    for last, name in AGES:
        bucket = bucket.when(age <= last, name)
    unpaid = days.where((F.col("owed") > 0) & (rest < F.col("owed"))).join(paid, [*ACCOUNT, "posting_date"], "left").select(
        *ACCOUNT,
        bucket.otherwise(OLDER).alias("bucket"),
        (F.col("items") - F.coalesce("paid", F.lit(0))).alias("open_items"),
        (F.col("owed") - F.greatest(rest, F.lit(0))).alias("open_amount"),
    )
    excess = days.where("settled > all").select(
        *ACCOUNT, F.lit(UNAPPLIED).alias("bucket"), F.lit(0).cast("long").alias("open_items"), (F.col("all") - F.col("settled")).alias("open_amount")
    )
    grouped = unpaid.unionByName(excess.distinct()).groupBy(*ACCOUNT, "bucket")
    return grouped.agg(F.sum("open_items").alias("open_items"), as_total(F.sum("open_amount")).alias("open_amount"))
