"""Profit centers over time: a version for each state, and ledger lines by the version valid at posting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.functions.calendar import FiscalCalendar
from ledgerspark.functions.ledger import REVENUE, is_credit
from ledgerspark.functions.money import as_total, total_where, zero
from ledgerspark.operators.dimensions import PROFIT_CENTER, check_natural_key, ordinal_keys
from ledgerspark.operators.reports import DEFAULT_CALENDAR, in_calendar

#: Validity of a version that nothing came before, and of one that nothing has replaced.
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1), dt.date(9999, 12, 31)

KEY = "profit_center_version_key"
ATTRIBUTES = ["profit_center_name", "segment", "business_area"]


def changed_versions(stored: DataFrame, profit_centers: DataFrame, valid_from: dt.date) -> DataFrame:
    """All versions after the master table took the given state on ``valid_from``.

    A member that changed gets a new version, and its old one ends the day
    before. A new member gets one that is valid from the first day on, as lines
    may be posted to earlier dates. All other versions stay, with their keys, so
    the same state again adds nothing. Changes must come in order of their dates.
    """
    check_natural_key(profit_centers, PROFIT_CENTER)
    latest = stored.where(F.col("valid_to") == F.lit(LAST_DAY))
    latest = latest.select("profit_center", F.struct(*ATTRIBUTES).alias("old"), F.col("valid_from").alias("since"))
    changed = profit_centers.join(latest, "profit_center", "left").where(~F.struct(*ATTRIBUTES).eqNullSafe(F.col("old")))
    if not changed.where(F.col("since") >= F.lit(valid_from)).isEmpty():
        raise ValueError(f"profit centers have changed on or after {valid_from} already")
    start = F.when(F.col("since").isNull(), F.lit(FIRST_DAY)).otherwise(F.lit(valid_from))
    new = changed.select("profit_center", *ATTRIBUTES, start.alias("valid_from"), F.lit(LAST_DAY).alias("valid_to"))
    last = stored.agg(F.coalesce(F.max(KEY), F.lit(0)).alias("last"))
    keyed = ordinal_keys(new, "profit_center", KEY).join(last).withColumn(KEY, F.col(KEY) + F.col("last"))
    replaced = new.select("profit_center", F.lit(True).alias("replaced"))
    ends = F.when(F.col("replaced") & (F.col("valid_to") == F.lit(LAST_DAY)), F.lit(valid_from) - F.expr("INTERVAL 1 DAY"))
    kept = stored.join(replaced, "profit_center", "left").withColumn("valid_to", F.coalesce(ends.cast("date"), "valid_to"))
    columns = schemas.column_names(schemas.PROFIT_CENTER_VERSIONS)
    return kept.select(columns).unionByName(keyed.select(columns))


def with_version_keys(lines: DataFrame, versions: DataFrame, dim_profit_center: DataFrame) -> DataFrame:
    """Loaded lines with the key of their profit center's version on the posting date, NULL without a profit center."""
    keys = dim_profit_center.select("profit_center", "profit_center_key")
    valid = versions.join(keys, "profit_center").select(F.col("profit_center_key").alias("_center"), KEY, "valid_from", "valid_to")
    match = (F.col("profit_center_key") == F.col("_center")) & F.col("posting_date").between(F.col("valid_from"), F.col("valid_to"))
    return lines.join(valid, match, "left").drop("_center", "valid_from", "valid_to")


def revenue_by_segment_then_and_now(
    lines: DataFrame, versions: DataFrame, dim_gl_account: DataFrame, calendar: FiscalCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Quarterly revenue by the segment valid at posting and by the latest one.

    ``lines`` have version keys. They are added up per quarter and version
    first; both views come from these few rows.
    """
    accounts = dim_gl_account.select("gl_account_key", "account_type")
    revenue = total_where((F.col("account_type") == REVENUE) & is_credit(F.col("debit_credit")), F.col("amount_local"))
    quarter = ["fiscal_year", "calendar_quarter"]
    posted = in_calendar(lines.where(F.col(KEY).isNotNull()), calendar).join(accounts, "gl_account_key")
    per_version = posted.groupBy(*quarter, KEY).agg(revenue.alias("revenue"))
    latest = versions.where(F.col("valid_to") == F.lit(LAST_DAY)).select("profit_center", F.col("segment").alias("now"))
    segments = versions.join(latest, "profit_center").select(KEY, "segment", "now")
    then = F.struct(F.col("segment"), F.col("revenue").alias("revenue_then"), zero().alias("revenue_now"))
    now = F.struct(F.col("now").alias("segment"), zero().alias("revenue_then"), F.col("revenue").alias("revenue_now"))
    views = per_version.join(segments, KEY).select(*quarter, F.inline(F.array(then, now)))
    return views.groupBy(*quarter, "segment").agg(*(as_total(F.sum(c)).alias(c) for c in ("revenue_then", "revenue_now")))
