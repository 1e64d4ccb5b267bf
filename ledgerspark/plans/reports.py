"""Report jobs over the journal feed.

Each job reads ``journal_lines`` and the master tables it joins from a
source folder, keeps one row per ``line_id`` and runs the report operator.
The SQL constants beside each job state the same result in plain SQL over
views named after the source tables; the test suite runs them in DuckDB
and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import kpis, open_items, reports, statements
from ledgerspark.operators.dedup import distinct_lines
from ledgerspark.sources.tables import SourceTables

# Shared prefix: one row per line id, as copies of a line are identical.
_LINES = "WITH lines AS (SELECT DISTINCT ON (line_id) * FROM journal_lines)\n"
# Fiscal-month columns of a line inside the 2022-2025 calendar.
_IN_CALENDAR = "l.posting_date BETWEEN DATE '2022-01-01' AND DATE '2025-12-31'"
_YEAR = "CAST(year(l.posting_date) AS VARCHAR)"
_MONTH = "CAST(month(l.posting_date) AS INTEGER)"
_QUARTER = "CAST(quarter(l.posting_date) AS INTEGER)"
_MONTH_NAME = "monthname(l.posting_date)"

# Columns of the feed the reports read: the side and amount, and the P&L's account and date.
_MONEY = ("debit_credit", "amount_local")
_PNL = ("gl_account", "posting_date", *_MONEY)


def _lines(src: SourceTables, *columns: str) -> DataFrame:
    """The feed's distinct lines with only the columns a report reads."""
    return distinct_lines(src.journal_lines, list(columns))


REVENUE_BY_PERIOD_SQL = _LINES + f"""
SELECT {_YEAR} AS fiscal_year, {_MONTH} AS calendar_month, {_MONTH_NAME} AS month_name,
       {_QUARTER} AS calendar_quarter,
       CAST(COALESCE(SUM(CASE WHEN l.debit_credit = 'C' THEN l.amount_local END), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(COALESCE(SUM(CASE WHEN l.debit_credit = 'D' THEN l.amount_local END), 0) AS DECIMAL(28,2)) AS expenses,
       CAST(SUM(CASE WHEN l.debit_credit = 'C' THEN l.amount_local ELSE -l.amount_local END) AS DECIMAL(28,2)) AS net_amount
FROM lines l JOIN gl_accounts a ON l.gl_account = a.gl_account
WHERE a.account_type IN ('Revenue', 'Expense') AND {_IN_CALENDAR}
GROUP BY 1, 2, 3, 4
ORDER BY 1, 2
"""


def revenue_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly profit and loss in local amounts."""
    src = SourceTables(spark, source_dir)
    return reports.revenue_by_period(_lines(src, *_PNL), src.gl_accounts)


REVENUE_BY_PERIOD_USD_SQL = REVENUE_BY_PERIOD_SQL.replace("amount_local", "amount_usd")


def revenue_by_period_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly profit and loss measured in US dollars."""
    src = SourceTables(spark, source_dir)
    return reports.revenue_by_period(
        _lines(src, "gl_account", "posting_date", "debit_credit", "amount_usd"),
        src.gl_accounts,
        amount="amount_usd",
    )


REVENUE_BY_COMPANY_SQL = _LINES + """
SELECT c.company_code, c.company_name, c.country, c.currency,
       CAST(COALESCE(SUM(CASE WHEN a.account_type = 'Revenue' AND l.debit_credit = 'C' THEN l.amount_local END), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(COALESCE(SUM(CASE WHEN a.account_type = 'Expense' AND l.debit_credit = 'D' THEN l.amount_local END), 0) AS DECIMAL(28,2)) AS expenses,
       COUNT(DISTINCT l.document_number) AS documents
FROM lines l
JOIN company_codes c ON l.company_code = c.company_code
JOIN gl_accounts a ON l.gl_account = a.gl_account
GROUP BY 1, 2, 3, 4
ORDER BY revenue DESC, company_code
"""


def revenue_by_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, expenses and exact document count per legal entity."""
    src = SourceTables(spark, source_dir)
    return reports.revenue_by_company(
        _lines(src, "company_code", "gl_account", "document_number", *_MONEY), src.company_codes, src.gl_accounts
    )


EXPENSE_BY_CATEGORY_SQL = _LINES + """
SELECT a.account_group, a.fs_line_item,
       CAST(SUM(l.amount_local) AS DECIMAL(28,2)) AS amount,
       COUNT(DISTINCT l.document_number) AS documents
FROM lines l JOIN gl_accounts a ON l.gl_account = a.gl_account
WHERE a.account_type = 'Expense' AND l.debit_credit = 'D'
GROUP BY 1, 2
ORDER BY amount DESC, 1, 2
"""


def expense_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expense debits per account group and statement line."""
    src = SourceTables(spark, source_dir)
    return reports.expense_by_category(_lines(src, "gl_account", "document_number", *_MONEY), src.gl_accounts)


COST_CENTER_SPEND_SQL = _LINES + """
SELECT c.cost_center, c.cost_center_name, c.department, c.hierarchy_area,
       CAST(SUM(l.amount_local) AS DECIMAL(28,2)) AS total_spend,
       COUNT(DISTINCT l.document_number) AS documents
FROM lines l JOIN cost_centers c ON l.cost_center = c.cost_center
WHERE l.debit_credit = 'D'
GROUP BY 1, 2, 3, 4
ORDER BY total_spend DESC, 1
"""


def cost_center_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """All debits per cost center, whatever the account."""
    src = SourceTables(spark, source_dir)
    return reports.cost_center_spend(_lines(src, "cost_center", "document_number", *_MONEY), src.cost_centers)


PROFIT_CENTER_PERFORMANCE_SQL = _LINES + """
SELECT p.profit_center, p.profit_center_name, p.segment, p.business_area,
       CAST(COALESCE(SUM(CASE WHEN a.account_type = 'Revenue' AND l.debit_credit = 'C' THEN l.amount_local END), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(COALESCE(SUM(CASE WHEN a.account_type = 'Expense' AND l.debit_credit = 'D' THEN l.amount_local END), 0) AS DECIMAL(28,2)) AS expenses
FROM lines l
JOIN profit_centers p ON l.profit_center = p.profit_center
JOIN gl_accounts a ON l.gl_account = a.gl_account
GROUP BY 1, 2, 3, 4
ORDER BY revenue DESC, 1
"""


def profit_center_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and expenses per profit center."""
    src = SourceTables(spark, source_dir)
    return reports.profit_center_performance(
        _lines(src, "profit_center", "gl_account", *_MONEY), src.profit_centers, src.gl_accounts
    )


DOCUMENT_TYPE_SUMMARY_SQL = _LINES + """
SELECT t.doc_type, t.doc_type_name, t.category,
       COUNT(*) AS line_items,
       COUNT(DISTINCT l.document_number) AS documents,
       CAST(SUM(l.amount_local) AS DECIMAL(28,2)) AS total_amount
FROM lines l JOIN document_types t ON l.doc_type = t.doc_type
GROUP BY 1, 2, 3
ORDER BY documents DESC, 1
"""


def document_type_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, exact documents and amount per document type."""
    src = SourceTables(spark, source_dir)
    return reports.document_type_summary(
        _lines(src, "doc_type", "document_number", "amount_local"), src.document_types
    )


MONTHLY_BALANCE_CHECK_SQL = _LINES + f"""
SELECT {_YEAR} AS fiscal_year, {_MONTH} AS calendar_month, {_MONTH_NAME} AS month_name,
       CAST(COALESCE(SUM(CASE WHEN l.debit_credit = 'D' THEN l.amount_local END), 0) AS DECIMAL(28,2)) AS total_debits,
       CAST(COALESCE(SUM(CASE WHEN l.debit_credit = 'C' THEN l.amount_local END), 0) AS DECIMAL(28,2)) AS total_credits,
       CAST(COALESCE(SUM(CASE WHEN l.debit_credit = 'D' THEN l.amount_local END), 0)
          - COALESCE(SUM(CASE WHEN l.debit_credit = 'C' THEN l.amount_local END), 0) AS DECIMAL(28,2)) AS variance
FROM lines l
WHERE {_IN_CALENDAR}
GROUP BY 1, 2, 3
ORDER BY 1, 2
"""


def monthly_balance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debits against credits per fiscal month, unknown codes included."""
    src = SourceTables(spark, source_dir)
    return reports.monthly_balance_check(_lines(src, "posting_date", *_MONEY))


QUARTERLY_REVENUE_BY_SEGMENT_SQL = _LINES + f"""
SELECT {_YEAR} AS fiscal_year, {_QUARTER} AS calendar_quarter, p.segment,
       CAST(COALESCE(SUM(CASE WHEN a.account_type = 'Revenue' AND l.debit_credit = 'C' THEN l.amount_local END), 0) AS DECIMAL(28,2)) AS revenue
FROM lines l
JOIN profit_centers p ON l.profit_center = p.profit_center
JOIN gl_accounts a ON l.gl_account = a.gl_account
WHERE {_IN_CALENDAR}
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
"""


def quarterly_revenue_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per fiscal quarter and segment."""
    src = SourceTables(spark, source_dir)
    return reports.quarterly_revenue_by_segment(
        _lines(src, "profit_center", "gl_account", "posting_date", *_MONEY),
        src.profit_centers,
        src.gl_accounts,
    )


TRIAL_BALANCE_SQL = _LINES + """
SELECT l.company_code, l.gl_account, a.account_type,
       CAST(COALESCE(SUM(CASE WHEN l.debit_credit = 'D' THEN l.amount_local END), 0) AS DECIMAL(28,2)) AS debit_total,
       CAST(COALESCE(SUM(CASE WHEN l.debit_credit = 'C' THEN l.amount_local END), 0) AS DECIMAL(28,2)) AS credit_total,
       CAST(COALESCE(SUM(CASE WHEN l.debit_credit = 'D' THEN l.amount_local END), 0)
          - COALESCE(SUM(CASE WHEN l.debit_credit = 'C' THEN l.amount_local END), 0) AS DECIMAL(28,2)) AS balance
FROM lines l
JOIN company_codes c ON l.company_code = c.company_code
JOIN gl_accounts a ON l.gl_account = a.gl_account
GROUP BY 1, 2, 3
ORDER BY 1, 2
"""


def trial_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debit and credit totals and balance per legal entity and account."""
    src = SourceTables(spark, source_dir)
    return reports.trial_balance(
        _lines(src, "company_code", "gl_account", *_MONEY), src.company_codes, src.gl_accounts
    )


CUMULATIVE_ACCOUNT_BALANCE_SQL = _LINES + f""",
monthly AS (
    SELECT l.gl_account, {_YEAR} AS fiscal_year, {_MONTH} AS calendar_month,
           COALESCE(SUM(CASE WHEN l.debit_credit = 'D' THEN l.amount_local END), 0)
         - COALESCE(SUM(CASE WHEN l.debit_credit = 'C' THEN l.amount_local END), 0) AS period_net
    FROM lines l JOIN gl_accounts a ON l.gl_account = a.gl_account
    WHERE {_IN_CALENDAR}
    GROUP BY 1, 2, 3
)
SELECT gl_account, fiscal_year, calendar_month,
       CAST(period_net AS DECIMAL(28,2)) AS period_net,
       CAST(SUM(period_net) OVER (PARTITION BY gl_account ORDER BY fiscal_year, calendar_month
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS closing_balance
FROM monthly
ORDER BY 1, 2, 3
"""


def cumulative_account_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-end running balance per account."""
    src = SourceTables(spark, source_dir)
    return reports.cumulative_account_balance(
        _lines(src, "gl_account", "posting_date", *_MONEY), src.gl_accounts
    )


MONTHLY_BALANCE_BY_COMPANY_SQL = _LINES + f"""
SELECT l.company_code, {_YEAR} AS fiscal_year, {_MONTH} AS calendar_month,
       CAST(COALESCE(SUM(CASE WHEN l.debit_credit = 'D' THEN l.amount_local END), 0) AS DECIMAL(28,2)) AS total_debits,
       CAST(COALESCE(SUM(CASE WHEN l.debit_credit = 'C' THEN l.amount_local END), 0) AS DECIMAL(28,2)) AS total_credits,
       CAST(COALESCE(SUM(CASE WHEN l.debit_credit = 'D' THEN l.amount_local END), 0)
          - COALESCE(SUM(CASE WHEN l.debit_credit = 'C' THEN l.amount_local END), 0) AS DECIMAL(28,2)) AS variance
FROM lines l JOIN company_codes c ON l.company_code = c.company_code
WHERE {_IN_CALENDAR}
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
"""


def monthly_balance_by_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debits against credits per legal entity and fiscal month."""
    src = SourceTables(spark, source_dir)
    return reports.monthly_balance_by_company(
        _lines(src, "company_code", "posting_date", *_MONEY), src.company_codes
    )


COST_CENTER_MONTHLY_SPEND_SQL = _LINES + f"""
SELECT l.cost_center, {_YEAR} AS fiscal_year, {_MONTH} AS calendar_month,
       CAST(SUM(l.amount_local) AS DECIMAL(28,2)) AS total_spend,
       COUNT(DISTINCT l.document_number) AS documents
FROM lines l JOIN cost_centers c ON l.cost_center = c.cost_center
WHERE l.debit_credit = 'D' AND {_IN_CALENDAR}
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
"""


def cost_center_monthly_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """All debits per cost center and fiscal month."""
    src = SourceTables(spark, source_dir)
    return reports.cost_center_monthly_spend(
        _lines(src, "cost_center", "posting_date", "document_number", *_MONEY), src.cost_centers
    )


LARGEST_DOCUMENTS_SQL = _LINES + """,
per_document AS (
    SELECT document_number,
           SUM(CASE WHEN debit_credit = 'D' THEN amount_local END) AS debit_total,
           COUNT(*) AS line_count
    FROM lines GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY debit_total DESC, document_number) AS INTEGER) AS rank,
       document_number, CAST(debit_total AS DECIMAL(28,2)) AS debit_total, line_count
FROM per_document
WHERE debit_total IS NOT NULL
ORDER BY rank
LIMIT 20
"""


def largest_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty documents with the largest debit totals."""
    src = SourceTables(spark, source_dir)
    return reports.largest_documents(_lines(src, "document_number", *_MONEY))


def approx_documents_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct documents per fiscal month, from sketches of the raw feed."""
    src = SourceTables(spark, source_dir)
    return reports.approx_documents_by_period(src.journal_lines)


DOCUMENT_BALANCE_CHECK_SQL = _LINES + """,
per_document AS (
    SELECT document_number, COUNT(*) AS lines,
           COALESCE(SUM(CASE WHEN debit_credit = 'D' THEN amount_local END), 0) AS debits,
           COALESCE(SUM(CASE WHEN debit_credit = 'C' THEN amount_local END), 0) AS credits,
           BOOL_OR(amount_local IS NULL OR debit_credit IS NULL OR debit_credit NOT IN ('D', 'C')) AS unusable
    FROM lines GROUP BY 1
)
SELECT document_number, lines, CAST(debits AS DECIMAL(28,2)) AS debits,
       CAST(credits AS DECIMAL(28,2)) AS credits, CAST(debits - credits AS DECIMAL(28,2)) AS difference
FROM per_document
WHERE debits <> credits OR unusable
ORDER BY 1
"""


def document_balance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents out of balance or carrying unusable lines."""
    src = SourceTables(spark, source_dir)
    return reports.document_balance_check(_lines(src, "document_number", *_MONEY))


DUPLICATE_JOURNAL_LINES_SQL = """
SELECT line_id, MIN(document_number) AS document_number, COUNT(*) AS deliveries
FROM journal_lines
GROUP BY 1
HAVING COUNT(*) >= 2
ORDER BY 1
"""


def duplicate_journal_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line ids the feed delivered more than once."""
    src = SourceTables(spark, source_dir)
    return reports.duplicate_journal_lines(src.journal_lines)


LATE_ENTRIES_BY_PERIOD_SQL = _LINES + f"""
SELECT {_YEAR} AS fiscal_year, {_MONTH} AS calendar_month,
       COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE CAST(timezone('UTC', l.entered_at) AS DATE) > last_day(l.posting_date)) AS late_lines,
       CAST(COALESCE(SUM(l.amount_local) FILTER (WHERE CAST(timezone('UTC', l.entered_at) AS DATE) > last_day(l.posting_date)), 0) AS DECIMAL(28,2)) AS late_amount
FROM lines l
WHERE {_IN_CALENDAR}
GROUP BY 1, 2
ORDER BY 1, 2
"""


def late_entries_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fiscal month, lines and amount entered after the month closed."""
    src = SourceTables(spark, source_dir)
    return reports.late_entries_by_period(_lines(src, "posting_date", "entered_at", "amount_local"))


LEDGER_BALANCE_SQL = _LINES + """
SELECT CAST(COALESCE(SUM(CASE WHEN debit_credit = 'D' THEN amount_local END), 0) AS DECIMAL(28,2)) AS debits,
       CAST(COALESCE(SUM(CASE WHEN debit_credit = 'C' THEN amount_local END), 0) AS DECIMAL(28,2)) AS credits,
       abs(COALESCE(SUM(CASE WHEN debit_credit = 'D' THEN amount_local END), 0)
         - COALESCE(SUM(CASE WHEN debit_credit = 'C' THEN amount_local END), 0)) < 0.01 AS balanced
FROM lines
"""


def ledger_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger-wide debits against credits."""
    src = SourceTables(spark, source_dir)
    return reports.ledger_balance(_lines(src, *_MONEY))


FINANCIAL_KPIS_SQL = f"""
WITH pnl AS ({REVENUE_BY_PERIOD_SQL.replace('ORDER BY 1, 2', '')}),
totals AS (SELECT SUM(revenue) AS r, SUM(expenses) AS e, COUNT(*) AS n FROM pnl)
SELECT CAST(r AS DECIMAL(28,2)) AS total_revenue, CAST(e AS DECIMAL(28,2)) AS total_expenses,
       CAST(r - e AS DECIMAL(28,2)) AS net_income,
       CAST(CASE WHEN r > 0 THEN round((r - e) * 100 / r, 1) ELSE 0 END AS DECIMAL(38,1)) AS margin
FROM totals WHERE n > 0
"""


def financial_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total revenue, expenses, net income and margin over the monthly P&L."""
    return kpis.financial_kpis(revenue_by_period(spark, source_dir))


FINANCIAL_KPIS_BY_COMPANY_SQL = _LINES + f""",
per_company AS (
    SELECT l.company_code,
           COALESCE(SUM(CASE WHEN l.debit_credit = 'C' THEN l.amount_local END), 0) AS r,
           COALESCE(SUM(CASE WHEN l.debit_credit = 'D' THEN l.amount_local END), 0) AS e
    FROM lines l
    JOIN company_codes c ON l.company_code = c.company_code
    JOIN gl_accounts a ON l.gl_account = a.gl_account
    WHERE a.account_type IN ('Revenue', 'Expense') AND {_IN_CALENDAR}
    GROUP BY 1
)
SELECT company_code, CAST(r AS DECIMAL(28,2)) AS total_revenue, CAST(e AS DECIMAL(28,2)) AS total_expenses,
       CAST(r - e AS DECIMAL(28,2)) AS net_income,
       CAST(CASE WHEN r > 0 THEN round((r - e) * 100 / r, 1) ELSE 0 END AS DECIMAL(10,1)) AS margin
FROM per_company
ORDER BY 1
"""


def financial_kpis_by_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """The headline KPIs per legal entity."""
    src = SourceTables(spark, source_dir)
    return kpis.financial_kpis_by_company(
        _lines(src, "company_code", "gl_account", "posting_date", *_MONEY),
        src.company_codes,
        src.gl_accounts,
    )


MONTHLY_TREND_SQL = f"""
WITH pnl AS ({REVENUE_BY_PERIOD_SQL.replace('ORDER BY 1, 2', '')})
SELECT fiscal_year || '-' || lpad(CAST(calendar_month AS VARCHAR), 2, '0') AS period, revenue, expenses
FROM pnl ORDER BY 1
"""


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and expense series labelled year-month."""
    return kpis.monthly_trend(revenue_by_period(spark, source_dir))


ENTITY_REVENUE_RANKING_SQL = f"""
WITH entity AS ({REVENUE_BY_COMPANY_SQL.replace('ORDER BY revenue DESC, company_code', '')})
SELECT company_code, company_name, country, revenue
FROM entity WHERE revenue > 0
ORDER BY revenue, company_code
"""


def entity_revenue_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entities with positive revenue, smallest first."""
    return kpis.entity_revenue_ranking(revenue_by_company(spark, source_dir))


EXPENSE_SHARE_SQL = f"""
WITH categories AS ({EXPENSE_BY_CATEGORY_SQL.replace('ORDER BY amount DESC, 1, 2', '')}),
per_line AS (SELECT fs_line_item, SUM(amount) AS amount FROM categories GROUP BY 1)
SELECT fs_line_item, CAST(amount AS DECIMAL(28,2)) AS amount,
       CAST(CASE WHEN SUM(amount) OVER () <> 0 THEN round(amount * 100 / SUM(amount) OVER (), 2) END AS DECIMAL(10,2)) AS percent
FROM per_line
ORDER BY amount DESC, 1
"""


def expense_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each statement line's share of total expenses."""
    return kpis.expense_share(expense_by_category(spark, source_dir))


CURRENCY_SUMMARY_SQL = _LINES + """,
per_currency AS (
    SELECT c.currency,
           COUNT(DISTINCT l.company_code) AS companies,
           COUNT(*) AS lines,
           COUNT(DISTINCT l.document_number) AS documents,
           SUM(l.amount_local) AS amount_local,
           SUM(l.amount_usd) AS amount_usd,
           SUM(CASE WHEN l.amount_local IS NOT NULL AND l.amount_usd IS NOT NULL THEN l.amount_local END) AS local_both,
           SUM(CASE WHEN l.amount_local IS NOT NULL AND l.amount_usd IS NOT NULL THEN l.amount_usd END) AS usd_both
    FROM lines l JOIN company_codes c ON l.company_code = c.company_code
    GROUP BY 1
)
SELECT currency, companies, lines, documents,
       CAST(amount_local AS DECIMAL(28,2)) AS amount_local,
       CAST(amount_usd AS DECIMAL(28,2)) AS amount_usd,
       CAST(CASE WHEN local_both <> 0
                 THEN round(CAST(usd_both AS DECIMAL(38,10)) / CAST(local_both AS DECIMAL(38,10)), 4) END
            AS DECIMAL(12,4)) AS usd_per_local
FROM per_currency
ORDER BY 1
"""


def currency_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per company currency: entities, lines, documents, local and USD totals, implied rate."""
    src = SourceTables(spark, source_dir)
    lines = _lines(src, "company_code", "document_number", "amount_local", "amount_usd")
    return reports.currency_summary(lines, src.company_codes)


CASH_FLOW_STATEMENT_SQL = _LINES + f""",
items AS (SELECT l.*, a.fs_line_item FROM lines l JOIN gl_accounts a ON l.gl_account = a.gl_account),
flows AS (
  SELECT l.company_code, {_YEAR} AS fiscal_year, {_MONTH} AS calendar_month, l.fs_line_item,
         CAST(COALESCE(SUM(CASE WHEN l.debit_credit = 'C' THEN l.amount_local END), 0) AS DECIMAL(28,2)) AS cash_in,
         CAST(COALESCE(SUM(CASE WHEN l.debit_credit = 'D' THEN l.amount_local END), 0) AS DECIMAL(28,2)) AS cash_out
  FROM items l JOIN company_codes c ON l.company_code = c.company_code
  WHERE l.fs_line_item <> 'Cash' AND {_IN_CALENDAR}
    AND l.document_number IN (SELECT document_number FROM items WHERE fs_line_item = 'Cash')
  GROUP BY 1, 2, 3, 4)
SELECT *, CAST(cash_in - cash_out AS DECIMAL(28,2)) AS net_cash FROM flows
"""


def cash_flow_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where cash came from and went to, per legal entity and month."""
    src = SourceTables(spark, source_dir)
    lines = _lines(src, "document_number", "company_code", *_PNL)
    return statements.cash_flow_statement(lines, src.company_codes, src.gl_accounts)


CLOSE_FISCAL_YEAR_SQL = _LINES + f""",
movements AS (
  SELECT l.company_code, l.gl_account, {_YEAR} AS fiscal_year,
         SUM(CASE l.debit_credit WHEN 'D' THEN l.amount_local WHEN 'C' THEN -l.amount_local END) AS movement
  FROM lines l WHERE {_IN_CALENDAR} GROUP BY 1, 2, 3),
moved AS (
  SELECT c.company_code, y.fiscal_year, a.gl_account, COALESCE(m.movement, 0) AS movement,
         a.account_type IN ('Revenue', 'Expense') AS is_result
  FROM company_codes c CROSS JOIN gl_accounts a CROSS JOIN (VALUES ('2022'), ('2023'), ('2024'), ('2025')) y(fiscal_year)
  LEFT JOIN movements m ON m.company_code = c.company_code AND m.gl_account = a.gl_account AND m.fiscal_year = y.fiscal_year),
transferred AS (
  SELECT *, CASE WHEN is_result THEN -movement
                 WHEN gl_account = (SELECT MIN(gl_account) FROM gl_accounts WHERE account_type = 'Equity')
                 THEN SUM(CASE WHEN is_result THEN movement ELSE 0 END) OVER (PARTITION BY company_code, fiscal_year)
                 ELSE 0 END AS transfer
  FROM moved),
closed AS (
  SELECT *, SUM(movement + transfer) OVER (PARTITION BY company_code, gl_account ORDER BY fiscal_year) AS closing
  FROM transferred)
SELECT company_code, fiscal_year, gl_account, CAST(closing - movement - transfer AS DECIMAL(28,2)) AS opening_balance,
       CAST(movement AS DECIMAL(28,2)) AS movement, CAST(transfer AS DECIMAL(28,2)) AS transfer,
       CAST(closing AS DECIMAL(28,2)) AS closing_balance
FROM closed
"""


def close_fiscal_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every account's balances by legal entity and year, with results moved to retained earnings."""
    src = SourceTables(spark, source_dir)
    return statements.close_fiscal_year(_lines(src, "company_code", *_PNL), src.company_codes, src.gl_accounts)


FINANCIAL_STATEMENTS_SQL = f"""
WITH years AS ({CLOSE_FISCAL_YEAR_SQL}),
amounts AS (
  SELECT y.company_code, y.fiscal_year, a.account_type, a.account_group, a.fs_line_item,
         CASE WHEN a.account_type IN ('Revenue', 'Expense') THEN 'income' ELSE 'balance' END AS statement,
         CASE WHEN a.account_type IN ('Revenue', 'Expense') THEN -y.movement ELSE y.closing_balance END AS amount
  FROM years y JOIN gl_accounts a ON y.gl_account = a.gl_account),
scopes AS (SELECT 'company' AS scope, * FROM amounts UNION ALL SELECT 'group', * REPLACE ('' AS company_code) FROM amounts)
SELECT scope, company_code, fiscal_year, statement, level,
       CASE WHEN level >= 1 THEN account_type ELSE '' END AS account_type,
       CASE WHEN level >= 2 THEN account_group ELSE '' END AS account_group,
       CASE WHEN level >= 3 THEN fs_line_item ELSE '' END AS fs_line_item,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS amount
FROM scopes CROSS JOIN (VALUES (0), (1), (2), (3)) l(level)
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
"""


def financial_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Income statement and balance sheet per year, for each legal entity and the group."""
    return statements.financial_statements(close_fiscal_year(spark, source_dir), SourceTables(spark, source_dir).gl_accounts)


AGE_OPEN_ITEMS_SQL = _LINES + """,
valued AS (
  SELECT l.company_code, l.gl_account, l.posting_date, l.line_id,
         CASE WHEN l.debit_credit = CASE a.fs_line_item WHEN 'Receivables' THEN 'D' ELSE 'C' END THEN l.amount_local
              WHEN l.debit_credit IN ('D', 'C') THEN -l.amount_local END AS value
  FROM lines l JOIN gl_accounts a ON l.gl_account = a.gl_account JOIN company_codes c ON l.company_code = c.company_code
  WHERE a.fs_line_item IN ('Receivables', 'Payables') AND l.posting_date <= DATE '2025-12-31'),
settled AS (
  SELECT company_code, gl_account, COALESCE(-SUM(CASE WHEN value < 0 THEN value END), 0) AS settled,
         COALESCE(SUM(CASE WHEN value > 0 THEN value END), 0) AS owed
  FROM valued GROUP BY 1, 2),
items AS (
  SELECT v.*, s.settled, SUM(value) OVER (PARTITION BY v.company_code, v.gl_account ORDER BY posting_date, line_id) AS so_far
  FROM valued v JOIN settled s ON v.company_code = s.company_code AND v.gl_account = s.gl_account WHERE value > 0)
SELECT company_code, gl_account,
       CASE WHEN DATE '2025-12-31' - posting_date <= 30 THEN '0-30' WHEN DATE '2025-12-31' - posting_date <= 60 THEN '31-60'
            WHEN DATE '2025-12-31' - posting_date <= 90 THEN '61-90' ELSE '91+' END AS bucket,
       COUNT(*) AS open_items, CAST(SUM(LEAST(value, so_far - settled)) AS DECIMAL(28,2)) AS open_amount
FROM items WHERE so_far > settled GROUP BY 1, 2, 3
UNION ALL
SELECT company_code, gl_account, 'unapplied', 0, CAST(owed - settled AS DECIMAL(28,2)) FROM settled WHERE settled > owed
"""


def age_open_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open receivables and payables by age at the end of 2025."""
    src = SourceTables(spark, source_dir)
    return open_items.age_open_items(_lines(src, "company_code", *_PNL), src.company_codes, src.gl_accounts)
