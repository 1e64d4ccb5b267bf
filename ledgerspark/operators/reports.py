"""Star-join reports over ledger lines.

Every report takes ledger lines, one row per line (see
``operators.dedup.distinct_lines``), and joins master rows on exact code
equality: a NULL or unmatched code drops the line, and case and blanks
matter. Reports grouped by a member aggregate by its code alone and join the
member's descriptive columns onto the aggregated rows, so the shuffles carry
narrow keys; the codes are unique, so the result is the same. The master tables are small, so Catalyst broadcasts them from their
size statistics and falls back to a shuffle join beyond the threshold; the
fact side is never shuffled for a join.

Conventions shared by all reports:

- Sides compare exactly: only 'D' is a debit and only 'C' a credit.
- Money is summed exactly as decimals, NULLs skipped, and reported as
  DECIMAL(28,2).
- Document counts are exact distinct counts of ``document_number``; a
  document can span groups, so counts of two rows need not add up.
- Reports on a fiscal month keep only dates inside the calendar, a filter
  that reaches the Parquet scan.
- Reports shown as ranked lists sort by their measure and then the group
  columns, so the order is total. Reports whose size grows with the ledger
  (per document, per account and month, per entity and account) are left
  unsorted: a global sort would be one more full shuffle; sort on display.

Two revenue definitions coexist on purpose. The monthly profit and loss
(``revenue_by_period``) counts every credit on a revenue or expense account
as revenue and every debit on them as an expense. Entity, profit-center and
segment reports need type and side to agree: revenue is a credit on a
revenue account, an expense a debit on an expense account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.calendar import FiscalCalendar, fiscal_year, month_name, utc_date
from ledgerspark.functions.ledger import EXPENSE, REVENUE, is_credit, is_debit
from ledgerspark.functions.money import as_total, total, total_where

DEFAULT_CALENDAR = FiscalCalendar()


def in_calendar(lines: DataFrame, calendar: FiscalCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Lines whose posting date falls in a fiscal month, with the month's columns."""
    day = F.col("posting_date")
    return (
        lines.where(calendar.contains(day))
        .withColumn("fiscal_year", fiscal_year(day))
        .withColumn("calendar_month", F.month(day))
        .withColumn("calendar_quarter", F.quarter(day))
        .withColumn("month_name", month_name(day))
    )


def _side() -> Column:
    return F.col("debit_credit")


def _revenue(amount: Column) -> Column:
    """Credits on revenue accounts."""
    return total_where((F.col("account_type") == REVENUE) & is_credit(_side()), amount)


def _expenses(amount: Column) -> Column:
    """Debits on expense accounts."""
    return total_where((F.col("account_type") == EXPENSE) & is_debit(_side()), amount)


def _documents() -> Column:
    return F.count_distinct("document_number").alias("documents")


def revenue_by_period(
    lines: DataFrame,
    gl_accounts: DataFrame,
    calendar: FiscalCalendar = DEFAULT_CALENDAR,
    amount: str = "amount_local",
) -> DataFrame:
    """Monthly profit and loss over revenue and expense accounts.

    revenue sums credits and expenses debits, whatever the account type;
    net_amount adds credits and subtracts every other line, so a line whose
    side is neither 'D' nor 'C' lowers it without entering revenue or
    expenses. ``amount`` chooses the measured column, such as amount_usd.
    """
    accounts = gl_accounts.select("gl_account", "account_type")
    value = F.col(amount)
    joined = lines.join(accounts, "gl_account").where(F.col("account_type").isin(REVENUE, EXPENSE))
    keys = ["fiscal_year", "calendar_month", "month_name", "calendar_quarter"]
    return (
        in_calendar(joined, calendar)
        .groupBy(*keys)
        .agg(
            total_where(is_credit(_side()), value).alias("revenue"),
            total_where(is_debit(_side()), value).alias("expenses"),
            total(F.when(is_credit(_side()), value).otherwise(-value)).alias("net_amount"),
        )
        .orderBy("fiscal_year", "calendar_month")
    )


def revenue_by_company(
    lines: DataFrame, company_codes: DataFrame, gl_accounts: DataFrame
) -> DataFrame:
    """Revenue, expenses and exact document count per legal entity."""
    companies = company_codes.select("company_code", "company_name", "country", "currency")
    accounts = gl_accounts.select("gl_account", "account_type")
    value = F.col("amount_local")
    per_company = (
        lines.join(accounts, "gl_account")
        .groupBy("company_code")
        .agg(_revenue(value).alias("revenue"), _expenses(value).alias("expenses"), _documents())
    )
    return (
        per_company.join(companies, "company_code")
        .select("company_code", "company_name", "country", "currency", "revenue", "expenses", "documents")
        .orderBy(F.desc("revenue"), "company_code")
    )


def expense_by_category(lines: DataFrame, gl_accounts: DataFrame) -> DataFrame:
    """Expense debits per account group and statement line.

    A statement line under two groups gives two rows.
    """
    accounts = gl_accounts.select("gl_account", "account_type", "account_group", "fs_line_item")
    return (
        lines.join(accounts, "gl_account")
        .where((F.col("account_type") == EXPENSE) & is_debit(_side()))
        .groupBy("account_group", "fs_line_item")
        .agg(total(F.col("amount_local")).alias("amount"), _documents())
        .orderBy(F.desc("amount"), "account_group", "fs_line_item")
    )


def cost_center_spend(lines: DataFrame, cost_centers: DataFrame) -> DataFrame:
    """All debits per cost center, whatever the account: receivables and assets included."""
    centers = cost_centers.select("cost_center", "cost_center_name", "department", "hierarchy_area")
    per_center = (
        lines.where(is_debit(_side()))
        .groupBy("cost_center")
        .agg(total(F.col("amount_local")).alias("total_spend"), _documents())
    )
    return (
        per_center.join(centers, "cost_center")
        .select("cost_center", "cost_center_name", "department", "hierarchy_area", "total_spend", "documents")
        .orderBy(F.desc("total_spend"), "cost_center")
    )


def profit_center_performance(
    lines: DataFrame, profit_centers: DataFrame, gl_accounts: DataFrame
) -> DataFrame:
    """Revenue and expenses per profit center; centers without either show 0.00."""
    centers = profit_centers.select("profit_center", "profit_center_name", "segment", "business_area")
    accounts = gl_accounts.select("gl_account", "account_type")
    value = F.col("amount_local")
    per_center = (
        lines.join(accounts, "gl_account")
        .groupBy("profit_center")
        .agg(_revenue(value).alias("revenue"), _expenses(value).alias("expenses"))
    )
    return (
        per_center.join(centers, "profit_center")
        .select("profit_center", "profit_center_name", "segment", "business_area", "revenue", "expenses")
        .orderBy(F.desc("revenue"), "profit_center")
    )


def document_type_summary(lines: DataFrame, document_types: DataFrame) -> DataFrame:
    """Lines, exact documents and amount per document type.

    total_amount adds both sides, so a balanced document counts twice its value.
    """
    types = document_types.select("doc_type", "doc_type_name", "category")
    per_type = lines.groupBy("doc_type").agg(
        F.count(F.lit(1)).alias("line_items"),
        _documents(),
        total(F.col("amount_local")).alias("total_amount"),
    )
    return (
        per_type.join(types, "doc_type")
        .select("doc_type", "doc_type_name", "category", "line_items", "documents", "total_amount")
        .orderBy(F.desc("documents"), "doc_type")
    )


def monthly_balance_check(
    lines: DataFrame, calendar: FiscalCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Debits against credits per fiscal month; no master table is joined."""
    value = F.col("amount_local")
    debits = total_where(is_debit(_side()), value)
    credits = total_where(is_credit(_side()), value)
    return (
        in_calendar(lines, calendar)
        .groupBy("fiscal_year", "calendar_month", "month_name")
        .agg(
            debits.alias("total_debits"),
            credits.alias("total_credits"),
            as_total(debits - credits).alias("variance"),
        )
        .orderBy("fiscal_year", "calendar_month")
    )


def quarterly_revenue_by_segment(
    lines: DataFrame,
    profit_centers: DataFrame,
    gl_accounts: DataFrame,
    calendar: FiscalCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Revenue per fiscal quarter and segment; profit centers sharing a segment merge."""
    centers = profit_centers.select("profit_center", "segment")
    accounts = gl_accounts.select("gl_account", "account_type")
    joined = lines.join(centers, "profit_center").join(accounts, "gl_account")
    return (
        in_calendar(joined, calendar)
        .groupBy("fiscal_year", "calendar_quarter", "segment")
        .agg(_revenue(F.col("amount_local")).alias("revenue"))
        .orderBy("fiscal_year", "calendar_quarter", "segment")
    )


def trial_balance(lines: DataFrame, company_codes: DataFrame, gl_accounts: DataFrame) -> DataFrame:
    """Debit total, credit total and balance per legal entity and account."""
    value = F.col("amount_local")
    debits = total_where(is_debit(_side()), value)
    credits = total_where(is_credit(_side()), value)
    return (
        lines.join(company_codes.select("company_code"), "company_code")
        .join(gl_accounts.select("gl_account", "account_type"), "gl_account")
        .groupBy("company_code", "gl_account", "account_type")
        .agg(
            debits.alias("debit_total"),
            credits.alias("credit_total"),
            as_total(debits - credits).alias("balance"),
        )
    )


def cumulative_account_balance(
    lines: DataFrame, gl_accounts: DataFrame, calendar: FiscalCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Month-end running balance per account: debits minus credits, accumulated by month.

    The running sum runs over the monthly totals, at most one row per account
    and calendar month, so each account's window is bounded by the calendar.
    """
    value = F.col("amount_local")
    monthly = (
        in_calendar(lines.join(gl_accounts.select("gl_account"), "gl_account"), calendar)
        .groupBy("gl_account", "fiscal_year", "calendar_month")
        .agg(
            as_total(
                total_where(is_debit(_side()), value) - total_where(is_credit(_side()), value)
            ).alias("period_net")
        )
    )
    to_date = (
        Window.partitionBy("gl_account")
        .orderBy("fiscal_year", "calendar_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.withColumn("closing_balance", as_total(F.sum("period_net").over(to_date)))


def monthly_balance_by_company(
    lines: DataFrame, company_codes: DataFrame, calendar: FiscalCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Debits against credits per legal entity and fiscal month."""
    value = F.col("amount_local")
    debits = total_where(is_debit(_side()), value)
    credits = total_where(is_credit(_side()), value)
    joined = lines.join(company_codes.select("company_code"), "company_code")
    return (
        in_calendar(joined, calendar)
        .groupBy("company_code", "fiscal_year", "calendar_month")
        .agg(
            debits.alias("total_debits"),
            credits.alias("total_credits"),
            as_total(debits - credits).alias("variance"),
        )
    )


def cost_center_monthly_spend(
    lines: DataFrame, cost_centers: DataFrame, calendar: FiscalCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """All debits per cost center and fiscal month, with exact document counts."""
    joined = lines.where(is_debit(_side())).join(cost_centers.select("cost_center"), "cost_center")
    return (
        in_calendar(joined, calendar)
        .groupBy("cost_center", "fiscal_year", "calendar_month")
        .agg(total(F.col("amount_local")).alias("total_spend"), _documents())
    )


def largest_documents(lines: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents with the largest debit totals, ranked 1..top.

    Per-document totals are combined map-side, so a document holding a large
    share of all lines is summed in the tasks that read it; only the top rows
    of each partition travel to the final ranking.
    """
    value = F.col("amount_local")
    per_document = (
        lines.groupBy("document_number")
        .agg(
            total(F.when(is_debit(_side()), value)).alias("debit_total"),
            F.count(F.lit(1)).alias("line_count"),
        )
        .where(F.col("debit_total").isNotNull())
    )
    ranked = per_document.orderBy(F.desc("debit_total"), "document_number").limit(top)
    order = Window.orderBy(F.desc("debit_total"), F.asc("document_number"))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "document_number",
        "debit_total",
        "line_count",
    ).orderBy("rank")


def approx_documents_by_period(
    journal: DataFrame,
    calendar: FiscalCalendar = DEFAULT_CALENDAR,
    relative_sd: float = 0.01,
) -> DataFrame:
    """Estimated distinct documents per fiscal month, by HyperLogLog++ sketches.

    Repeated deliveries cannot change a distinct count, so this reads the raw
    feed without deduplicating it; each task keeps one small sketch per month.
    """
    return (
        in_calendar(journal.select("document_number", "posting_date"), calendar)
        .groupBy("fiscal_year", "calendar_month")
        .agg(
            F.approx_count_distinct("document_number", relative_sd)
            .cast("bigint")
            .alias("documents_estimate")
        )
        .orderBy("fiscal_year", "calendar_month")
    )


def document_balance_check(lines: DataFrame) -> DataFrame:
    """Documents whose debits and credits differ, or with a line no balance can use.

    A line is unusable when its amount is NULL or its side is neither 'D' nor 'C'.
    Lines of one document delivered separately are summed together.
    """
    value = F.col("amount_local")
    debits = total_where(is_debit(_side()), value)
    credits = total_where(is_credit(_side()), value)
    unusable = value.isNull() | ~F.coalesce(_side().isin("D", "C"), F.lit(False))
    per_document = lines.groupBy("document_number").agg(
        F.count(F.lit(1)).alias("lines"),
        debits.alias("debits"),
        credits.alias("credits"),
        F.max(unusable).alias("unusable"),
    )
    return per_document.where((F.col("debits") != F.col("credits")) | F.col("unusable")).select(
        "document_number",
        "lines",
        "debits",
        "credits",
        as_total(F.col("debits") - F.col("credits")).alias("difference"),
    )


def duplicate_journal_lines(journal: DataFrame) -> DataFrame:
    """Line ids delivered in two or more rows, with their number of deliveries."""
    return (
        journal.groupBy("line_id")
        .agg(
            F.min("document_number").alias("document_number"),
            F.count(F.lit(1)).alias("deliveries"),
        )
        .where(F.col("deliveries") >= 2)
    )


def late_entries_by_period(
    lines: DataFrame, calendar: FiscalCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Per fiscal month, lines and amount entered after the month had closed.

    A line is late when the UTC date of its ``entered_at`` is after the last
    day of its posting month.
    """
    late = utc_date(F.col("entered_at")) > F.last_day("posting_date")
    return (
        in_calendar(lines, calendar)
        .groupBy("fiscal_year", "calendar_month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(late, F.lit(1))).alias("late_lines"),
            total_where(late, F.col("amount_local")).alias("late_amount"),
        )
        .orderBy("fiscal_year", "calendar_month")
    )


def ledger_balance(lines: DataFrame) -> DataFrame:
    """One row: total debits, total credits and whether they differ by less than a cent.

    An empty ledger gives 0.00, 0.00 and balanced.
    """
    value = F.col("amount_local")
    totals = lines.agg(
        total_where(is_debit(_side()), value).alias("debits"),
        total_where(is_credit(_side()), value).alias("credits"),
    )
    return totals.withColumn(
        "balanced", F.abs(F.col("debits") - F.col("credits")) < F.lit(0.01).cast("decimal(3,2)")
    )


def currency_summary(lines: DataFrame, company_codes: DataFrame) -> DataFrame:
    """Per company currency: entities, lines, exact documents, both amount totals and their ratio.

    usd_per_local divides the USD total by the local total over lines that
    carry both amounts, rounded half up to four places; NULL when that local
    total is 0. A currency whose ratio drifts from the expected rate points
    at a conversion problem in the feed.
    """
    both = F.col("amount_local").isNotNull() & F.col("amount_usd").isNotNull()
    local_both = F.sum(F.when(both, F.col("amount_local")))
    usd_both = F.sum(F.when(both, F.col("amount_usd")))
    ratio = F.round(usd_both / local_both, 4).cast("decimal(12,4)")
    return (
        lines.join(company_codes.select("company_code", "currency"), "company_code")
        .groupBy("currency")
        .agg(
            F.count_distinct("company_code").alias("companies"),
            F.count(F.lit(1)).alias("lines"),
            _documents(),
            total(F.col("amount_local")).alias("amount_local"),
            total(F.col("amount_usd")).alias("amount_usd"),
            F.when(local_both != 0, ratio).alias("usd_per_local"),
        )
        .orderBy("currency")
    )
