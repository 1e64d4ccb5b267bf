"""Year-end closing and the financial statements of legal entities and the group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.calendar import FiscalCalendar
from ledgerspark.functions.ledger import EXPENSE, REVENUE, is_credit, is_debit
from ledgerspark.functions.money import as_total, total_where, zero
from ledgerspark.operators.dimensions import MasterDataError
from ledgerspark.operators.reports import DEFAULT_CALENDAR, in_calendar
from ledgerspark.sources.sql import query_scalar

CASH = "Cash"
EQUITY = "Equity"

#: Account columns that the statements add up by, from the widest to the narrowest.
STATEMENT_LEVELS = ["account_type", "account_group", "fs_line_item"]


def _side(is_side, amount: str = "amount_local") -> Column:
    return total_where(is_side(F.col("debit_credit")), F.col(amount))


def cash_flow_statement(
    lines: DataFrame, company_codes: DataFrame, gl_accounts: DataFrame, calendar: FiscalCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Per legal entity and month, the statement lines that cash came from and went to.

    A document that touches a cash account anywhere is a cash document, and its
    other lines tell what the cash was for. Lines are first added up per
    document, entity, month and statement line in the tasks that read them. So
    a document with a large share of all lines is a few rows when documents are
    matched.
    """
    items = lines.join(gl_accounts.select("gl_account", "fs_line_item"), "gl_account")
    cash_documents = items.where(F.col("fs_line_item") == CASH).select("document_number").distinct()
    other = in_calendar(items.where(F.col("fs_line_item") != CASH), calendar)
    keys = ["company_code", "fiscal_year", "calendar_month", "fs_line_item"]
    per_document = (
        other.join(company_codes.select("company_code"), "company_code", "left_semi")
        .groupBy("document_number", *keys)
        .agg(_side(is_credit).alias("cash_in"), _side(is_debit).alias("cash_out"))
    )
    flows = per_document.join(cash_documents, "document_number", "left_semi").groupBy(*keys)
    totals = flows.agg(as_total(F.sum("cash_in")).alias("cash_in"), as_total(F.sum("cash_out")).alias("cash_out"))
    return totals.withColumn("net_cash", as_total(F.col("cash_in") - F.col("cash_out")))


def close_fiscal_year(
    lines: DataFrame, company_codes: DataFrame, gl_accounts: DataFrame, calendar: FiscalCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Balances of every account, entity and year, with the year's result moved to retained earnings.

    Retained earnings is the equity account with the lowest number; without one
    the job raises MasterDataError. Every account of every entity has a row in
    every year, so that balances carry over years without postings.
    """
    retained = query_scalar(gl_accounts.where(F.col("account_type") == EQUITY).agg(F.min("gl_account")))
    if retained is None:
        raise MasterDataError("no equity account to close the year to")
    years = F.explode(F.array(*(F.lit(str(y)) for y in range(calendar.first_year, calendar.last_year + 1))))
    result = F.col("account_type").isin(REVENUE, EXPENSE)
    accounts = gl_accounts.select("gl_account", result.alias("is_result"))
    grid = company_codes.select("company_code").crossJoin(accounts).withColumn("fiscal_year", years)
    keys = ["company_code", "gl_account", "fiscal_year"]
    movements = in_calendar(lines, calendar).groupBy(*keys).agg(as_total(_side(is_debit) - _side(is_credit)).alias("movement"))
    moved = grid.join(movements, keys, "left").withColumn("movement", F.coalesce("movement", zero()))
    year = Window.partitionBy("company_code", "fiscal_year")
    year_result = F.sum(F.when(F.col("is_result"), F.col("movement"))).over(year)
    transfer = F.when(F.col("is_result"), -F.col("movement")).when(F.col("gl_account") == retained, F.coalesce(year_result, zero()))
    moved = moved.withColumn("transfer", as_total(F.coalesce(transfer, zero())))
    to_date = Window.partitionBy("company_code", "gl_account").orderBy("fiscal_year").rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("movement") + F.col("transfer")
    closed = moved.withColumn("closing_balance", as_total(F.sum(change).over(to_date)))
    opening = as_total(F.col("closing_balance") - change).alias("opening_balance")
    return closed.select("company_code", "fiscal_year", "gl_account", opening, "movement", "transfer", "closing_balance")


def financial_statements(closed_years: DataFrame, gl_accounts: DataFrame) -> DataFrame:
    """Income statement and balance sheet per year, for each entity and the group, with subtotals.

    ``closed_years`` is the result of ``close_fiscal_year``. Income is positive
    and cost negative; on the balance sheet debits are positive. Level 0 is the
    whole statement, and each further level splits the one above by the next of
    STATEMENT_LEVELS. All levels of both scopes come from one aggregation.
    """
    accounts = gl_accounts.select("gl_account", *STATEMENT_LEVELS)
    income = F.col("account_type").isin(REVENUE, EXPENSE)
    rows = closed_years.join(accounts, "gl_account").select(
        "company_code",
        "fiscal_year",
        F.when(income, "income").otherwise("balance").alias("statement"),
        *STATEMENT_LEVELS,
        F.when(income, -F.col("movement")).otherwise(F.col("closing_balance")).alias("amount"),
    )
    always = ["fiscal_year", "statement"]
    sets = [[*scope, *always, *STATEMENT_LEVELS[:n]] for scope in ([], ["company_code"]) for n in range(len(STATEMENT_LEVELS) + 1)]
    columns = ["company_code", *always, *STATEMENT_LEVELS]
    left_out = {c: F.grouping(c) for c in ("company_code", *STATEMENT_LEVELS)}
    totals = rows.groupingSets([[F.col(c) for c in s] for s in sets], *columns).agg(
        as_total(F.sum("amount")).alias("total"), *(flag.alias(f"no_{c}") for c, flag in left_out.items())
    )
    level = sum((1 - F.col(f"no_{c}") for c in STATEMENT_LEVELS), F.lit(0))

    def shown(column: str) -> Column:
        return F.when(F.col(f"no_{column}") == 1, "").otherwise(F.col(column)).alias(column)

    return totals.select(
        F.when(F.col("no_company_code") == 1, "group").otherwise("company").alias("scope"),
        shown("company_code"),
        *always,
        level.cast("int").alias("level"),
        *map(shown, STATEMENT_LEVELS),
        F.col("total").alias("amount"),
    )
