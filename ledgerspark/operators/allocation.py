"""Sharing amounts out by cause: headquarters' costs to cost centers, balance-sheet lines to segments.

Shares are rounded down to whole cents, and the cents left over go one each to
the first receivers in code order, so that shares always add up to the amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.functions.calendar import FiscalCalendar
from ledgerspark.functions.ledger import EXPENSE, REVENUE, is_debit
from ledgerspark.functions.money import CENT, as_total, share_down, zero
from ledgerspark.model import Dimensions
from ledgerspark.operators.reports import DEFAULT_CALENDAR, in_calendar
from ledgerspark.sources.sql import query_scalar

HEADQUARTERS = "Headquarters"
GENERAL_LEDGER = "GL"

MONTH = ["company_code", "fiscal_year", "calendar_month"]


def _debit_minus_credit(amount: str):
    return F.when(is_debit(F.col("debit_credit")), F.col(amount)).otherwise(-F.col(amount))


def allocate_overheads(
    lines: DataFrame, gl_accounts: DataFrame, cost_centers: DataFrame, calendar: FiscalCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Costs per entity, month and cost center, before and after headquarters' costs are charged to the others.

    ``lines`` are loaded ledger lines with their codes. Cost centers with costs
    of their own share those of headquarters in proportion. Nothing moves in
    months in which headquarters has no net cost, or no other center has one.
    """
    expenses = gl_accounts.where(F.col("account_type") == EXPENSE).select("gl_account")
    areas = cost_centers.select("cost_center", F.col("hierarchy_area").eqNullSafe(HEADQUARTERS).alias("sends"))
    own = F.col("own_cost")
    costs = (
        in_calendar(lines.join(expenses, "gl_account", "left_semi"), calendar)
        .groupBy(*MONTH, "cost_center")
        .agg(as_total(F.sum(_debit_minus_credit("amount_local"))).alias("own_cost"))
        .join(areas, "cost_center")
        .withColumn("receives", ~F.col("sends") & (own > 0))
    )
    month = Window.partitionBy(*MONTH)
    pool, base = (F.coalesce(F.sum(F.when(F.col(c), own)).over(month), zero()) for c in ("sends", "receives"))
    costs = costs.withColumn("pool", as_total(pool)).withColumn("base", as_total(base))
    allocates = (F.col("pool") > 0) & (F.col("base") > 0)
    share = F.when(allocates & F.col("receives"), share_down(F.col("pool"), own, F.col("base")))
    costs = costs.withColumn("share", share)
    cents_left = (F.col("pool") - F.sum("share").over(month)) / F.lit(CENT)
    place = F.count("share").over(month.orderBy("cost_center").rowsBetween(Window.unboundedPreceding, 0))
    received = F.col("share") + F.when(place <= cents_left, F.lit(CENT)).otherwise(F.lit(0))
    allocated = F.when(allocates & F.col("sends"), -own).otherwise(F.coalesce(received, zero()))
    costs = costs.withColumn("allocated", as_total(allocated))
    return costs.select(*MONTH, "cost_center", "own_cost", "allocated", as_total(own + F.col("allocated")).alias("full_cost"))


def allocation_documents(allocated: DataFrame, dims: Dimensions) -> DataFrame:
    """The result of ``allocate_overheads`` as postings: one balanced document for each entity and month.

    Postings go to the expense account and the general-ledger document type
    with the lowest codes, on the month's last day, in the entity's own
    currency only.
    """
    account = query_scalar(dims.gl_account.where(F.col("account_type") == EXPENSE).orderBy("gl_account").select("gl_account_key"))
    doc_type = query_scalar(dims.document_type.where(F.col("category") == GENERAL_LEDGER).orderBy("doc_type").select("doc_type_key"))
    amount, day = F.col("allocated"), F.last_day(F.make_date(F.col("fiscal_year").cast("int"), "calendar_month", F.lit(1)))
    line_item = F.row_number().over(Window.partitionBy(*MONTH).orderBy("cost_center"))
    moved = allocated.where(amount != 0).withColumn("line_item", line_item).withColumn("posting_date", day)
    keyed = moved.join(dims.company_code.select("company_code", "company_code_key"), "company_code").join(
        dims.cost_center.select("cost_center", "cost_center_key"), "cost_center"
    )
    values = {
        "document_number": F.format_string("OH-%s-%s-%02d", *MONTH),
        "gl_account_key": F.lit(account),
        "doc_type_key": F.lit(doc_type),
        "fiscal_period_key": dims.calendar.period_key(F.col("posting_date")),
        "amount_local": F.abs(amount),
        "debit_credit": F.when(amount > 0, "D").otherwise("C"),
        "document_header_text": F.lit("Overhead allocation"),
        "created_by": F.lit("ALLOCATION"),
    }
    columns = [(values.get(f.name) if f.name in values else F.col(f.name) if f.name in keyed.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.FACT_GL_POSTING.fields]
    return keyed.select(columns)


def segment_balance_sheet(
    lines: DataFrame, gl_accounts: DataFrame, profit_centers: DataFrame, calendar: FiscalCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Year-end balances of balance-sheet accounts per entity and business segment.

    ``lines`` are loaded ledger lines with their codes. Each line on a
    balance-sheet account is shared among the segments that the revenue and
    expenses of its document belong to, in proportion to their amounts. Lines of
    documents without any stay with their own profit center's segment, or ''.

    A document with a large share of all lines adds up to one row of a few
    segments before its lines meet it, so the join holds no group in memory and
    adaptive execution can split it.
    """
    document = ["company_code", "document_number"]
    items = lines.join(gl_accounts.select("gl_account", "account_type"), "gl_account").join(
        profit_centers.select("profit_center", "segment"), "profit_center", "left"
    )
    is_result = F.col("account_type").isin(REVENUE, EXPENSE)
    weights = items.where(is_result & F.col("segment").isNotNull()).groupBy(*document, "segment").agg(as_total(F.sum("amount_local")).alias("weight"))
    causes = weights.where("weight > 0").groupBy(*document).agg(
        F.sort_array(F.collect_list(F.struct("segment", "weight"))).alias("causes"), as_total(F.sum("weight")).alias("whole")
    )
    one = F.lit(1).cast(schemas.MONEY_SUM)
    own = F.array(F.struct(F.coalesce("segment", F.lit("")).alias("segment"), one.alias("weight")))
    shared = (
        items.where(~is_result)
        .join(causes, document, "left")
        .withColumn("causes", F.coalesce("causes", own))
        .withColumn("whole", F.coalesce("whole", one))
        .withColumn("shares", F.transform("causes", lambda c: share_down(F.col("amount_local"), c["weight"], F.col("whole"))))
    )
    cents_left = (F.col("amount_local") - F.aggregate("shares", zero(), lambda a, b: as_total(a + b))) / F.lit(CENT)
    shared = shared.select(
        "company_code", "gl_account", "debit_credit", F.year("posting_date").alias("year"), cents_left.alias("cents_left"),
        F.posexplode(F.arrays_zip(F.col("causes.segment").alias("segment"), F.col("shares").alias("share"))).alias("place", "part"),
    )
    extra = F.when(F.col("place") < F.col("cents_left"), F.lit(CENT)).otherwise(F.lit(0))
    shared = shared.withColumn("segment", F.col("part.segment")).withColumn("share", as_total(F.col("part.share") + extra))
    keys = ["company_code", "gl_account", "segment"]
    yearly = shared.where("share > 0").groupBy(*keys, "year").agg(as_total(F.sum(_debit_minus_credit("share"))).alias("movement"))
    # a year's movement is part of its own balance and of every later one
    later = yearly.withColumn("year", F.explode(F.sequence("year", F.lit(calendar.last_year))))
    balances = later.groupBy(*keys, "year").agg(as_total(F.sum("movement")).alias("balance"))
    return balances.select("company_code", F.col("year").cast("string").alias("fiscal_year"), "gl_account", "segment", "balance")
