"""Headline figures derived from the reports, as the dashboards show them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.calendar import FiscalCalendar
from ledgerspark.functions.ledger import EXPENSE, REVENUE, is_credit, is_debit, year_month_label
from ledgerspark.functions.money import as_total, margin_percent, share_percent, total_where
from ledgerspark.operators.reports import DEFAULT_CALENDAR, in_calendar
from ledgerspark.schemas import WIDE_MARGIN


def financial_kpis(revenue_by_period: DataFrame) -> DataFrame:
    """Total revenue, total expenses, net income and margin over the monthly P&L.

    Net income is revenue minus expenses, not the sum of net_amount. There is
    no row when the P&L has no month.
    """
    totals = revenue_by_period.agg(
        as_total(F.sum("revenue")).alias("total_revenue"),
        as_total(F.sum("expenses")).alias("total_expenses"),
        F.count(F.lit(1)).alias("months"),
    ).where(F.col("months") > 0)
    net = as_total(F.col("total_revenue") - F.col("total_expenses"))
    return totals.select(
        "total_revenue",
        "total_expenses",
        net.alias("net_income"),
        margin_percent(net, F.col("total_revenue"), WIDE_MARGIN).alias("margin"),
    )


def financial_kpis_by_company(
    lines: DataFrame,
    company_codes: DataFrame,
    gl_accounts: DataFrame,
    calendar: FiscalCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """The headline KPIs per legal entity, on the monthly P&L's definition of revenue."""
    accounts = gl_accounts.select("gl_account", "account_type")
    joined = (
        lines.join(company_codes.select("company_code"), "company_code")
        .join(accounts, "gl_account")
        .where(F.col("account_type").isin(REVENUE, EXPENSE))
    )
    value = F.col("amount_local")
    side = F.col("debit_credit")
    per_company = in_calendar(joined, calendar).groupBy("company_code").agg(
        total_where(is_credit(side), value).alias("total_revenue"),
        total_where(is_debit(side), value).alias("total_expenses"),
    )
    net = as_total(F.col("total_revenue") - F.col("total_expenses"))
    return per_company.select(
        "company_code",
        "total_revenue",
        "total_expenses",
        net.alias("net_income"),
        margin_percent(net, F.col("total_revenue")).alias("margin"),
    ).orderBy("company_code")


def monthly_trend(revenue_by_period: DataFrame) -> DataFrame:
    """Revenue and expenses per month, labelled 'YYYY-MM' so the label sorts in time order."""
    return revenue_by_period.select(
        year_month_label(F.col("fiscal_year"), F.col("calendar_month")).alias("period"),
        "revenue",
        "expenses",
    ).orderBy("period")


def entity_revenue_ranking(revenue_by_company: DataFrame) -> DataFrame:
    """Entities with positive revenue, smallest first, for a horizontal bar chart."""
    return (
        revenue_by_company.where(F.col("revenue") > 0)
        .select("company_code", "company_name", "country", "revenue")
        .orderBy(F.asc("revenue"), "company_code")
    )


def expense_share(expense_by_category: DataFrame) -> DataFrame:
    """Each statement line's share of total expenses, groups sharing a line merged.

    The share divides by the total over all statement lines. The input has one
    row per account group and statement line, bounded by the chart of
    accounts, so the total is a window over a handful of rows.
    """
    per_line = expense_by_category.groupBy("fs_line_item").agg(
        as_total(F.sum("amount")).alias("amount")
    )
    everything = Window.partitionBy()
    return per_line.select(
        "fs_line_item",
        "amount",
        share_percent(F.col("amount"), F.sum("amount").over(everything)).alias("percent"),
    ).orderBy(F.desc("amount"), "fs_line_item")
