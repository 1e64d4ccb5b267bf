"""Cost accounting and audit jobs over the ledger lines that a load accepts.

As in ``plans.reports``, the SQL beside a job states its result over views named
after the source tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerspark import schemas
from ledgerspark.operators import allocation, history, sampling
from ledgerspark.operators.posting import with_codes
from ledgerspark.plans.stored_reports import stored_lines
from ledgerspark.plans.warehouse import Warehouse, load_ledger, loadable_lines, stored_dimensions
from ledgerspark.sources.sinks import checkpoint_folder, replace_table, table_exists
from ledgerspark.sources.tables import SourceTables

# Shared prefix: the lines that a load accepts, with their account's type and fiscal year.
LOADED_LINES_SQL = """
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM journal_lines),
loaded AS (
  SELECT l.*, a.account_type, CAST(year(l.posting_date) AS VARCHAR) AS fiscal_year
  FROM lines l JOIN gl_accounts a ON l.gl_account = a.gl_account
  WHERE l.company_code IN (SELECT company_code FROM company_codes)
    AND (l.cost_center IS NULL OR l.cost_center IN (SELECT cost_center FROM cost_centers))
    AND (l.profit_center IS NULL OR l.profit_center IN (SELECT profit_center FROM profit_centers))
    AND l.doc_type IN (SELECT doc_type FROM document_types)
    AND l.posting_date BETWEEN DATE '2022-01-01' AND DATE '2025-12-31'
    AND l.debit_credit IN ('D', 'C') AND l.amount_local >= 0 AND l.amount_usd >= 0)"""

DRAW_AUDIT_SAMPLE_SQL = LOADED_LINES_SQL + """,
totals AS (
  SELECT *, SUM(amount_local) OVER (ORDER BY line_id) AS total FROM loaded WHERE debit_credit = 'D' AND amount_local > 0),
picked AS (
  SELECT *, CAST(floor((total + 50000) / 100000) - floor((total - amount_local + 50000) / 100000) AS BIGINT) AS points FROM totals)
SELECT line_id, document_number, company_code, gl_account, amount_local, CAST(total AS DECIMAL(28,2)) AS running_total, points
FROM picked WHERE points > 0
"""


def draw_audit_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debit lines for auditors to look at, picked in proportion to their amounts."""
    return sampling.monetary_unit_sample(loadable_lines(spark, source_dir))


SEGMENT_BALANCE_SHEET_SQL = LOADED_LINES_SQL + """,
weights AS (
  SELECT l.company_code, l.document_number, p.segment, CAST(SUM(l.amount_local) * 100 AS HUGEINT) AS weight
  FROM loaded l JOIN profit_centers p ON l.profit_center = p.profit_center
  WHERE l.account_type IN ('Revenue', 'Expense') GROUP BY 1, 2, 3 HAVING SUM(l.amount_local) > 0),
causes AS (
  SELECT *, SUM(weight) OVER (PARTITION BY company_code, document_number) AS whole,
         ROW_NUMBER() OVER (PARTITION BY company_code, document_number ORDER BY segment) AS place
  FROM weights),
items AS (
  SELECT l.*, CAST(l.amount_local * 100 AS HUGEINT) AS cents, COALESCE(p.segment, '') AS own
  FROM loaded l LEFT JOIN profit_centers p ON l.profit_center = p.profit_center WHERE l.account_type NOT IN ('Revenue', 'Expense')),
shares AS (
  SELECT i.line_id, i.company_code, i.gl_account, i.fiscal_year, i.debit_credit, i.cents, COALESCE(c.segment, i.own) AS segment,
         COALESCE(c.place, 1) AS place, COALESCE(i.cents * c.weight // CAST(c.whole AS HUGEINT), i.cents) AS share
  FROM items i LEFT JOIN causes c ON i.company_code = c.company_code AND i.document_number = c.document_number),
whole_cents AS (
  SELECT *, share + CASE WHEN place <= cents - SUM(share) OVER (PARTITION BY line_id) THEN 1 ELSE 0 END AS part FROM shares)
SELECT w.company_code, y.fiscal_year, w.gl_account, w.segment,
       CAST(CAST(SUM(CASE w.debit_credit WHEN 'D' THEN w.part ELSE -w.part END) AS DECIMAL(28,0)) * 0.01 AS DECIMAL(28,2)) AS balance
FROM whole_cents w JOIN (VALUES ('2022'), ('2023'), ('2024'), ('2025')) y(fiscal_year) ON w.fiscal_year <= y.fiscal_year
WHERE w.part > 0 GROUP BY 1, 2, 3, 4
"""


def segment_balance_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balance sheet per business segment, by the revenue and expenses that caused each line."""
    src = SourceTables(spark, source_dir)
    return allocation.segment_balance_sheet(loadable_lines(spark, source_dir), src.gl_accounts, src.profit_centers)


ALLOCATE_OVERHEADS_SQL = LOADED_LINES_SQL + """,
costs AS (
  SELECT l.company_code, l.fiscal_year, CAST(month(l.posting_date) AS INTEGER) AS calendar_month, l.cost_center,
         c.hierarchy_area IS NOT DISTINCT FROM 'Headquarters' AS sends,
         CAST(SUM(CASE l.debit_credit WHEN 'D' THEN l.amount_local ELSE -l.amount_local END) * 100 AS HUGEINT) AS own
  FROM loaded l JOIN cost_centers c ON l.cost_center = c.cost_center WHERE l.account_type = 'Expense' GROUP BY 1, 2, 3, 4, 5),
pools AS (
  SELECT *, NOT sends AND own > 0 AS receives,
         CAST(SUM(CASE WHEN sends THEN own ELSE 0 END) OVER m AS HUGEINT) AS pool,
         CAST(SUM(CASE WHEN NOT sends AND own > 0 THEN own ELSE 0 END) OVER m AS HUGEINT) AS base
  FROM costs WINDOW m AS (PARTITION BY company_code, fiscal_year, calendar_month)),
shares AS (SELECT *, CASE WHEN receives AND pool > 0 THEN pool * own // base END AS share FROM pools),
placed AS (
  SELECT *, pool - SUM(share) OVER (PARTITION BY company_code, fiscal_year, calendar_month) AS cents_left,
         COUNT(share) OVER (PARTITION BY company_code, fiscal_year, calendar_month ORDER BY cost_center) AS place
  FROM shares),
moved AS (
  SELECT *, CASE WHEN pool <= 0 OR base = 0 THEN 0 WHEN sends THEN -own
                 WHEN receives THEN share + CASE WHEN place <= cents_left THEN 1 ELSE 0 END ELSE 0 END AS allocated
  FROM placed)
SELECT company_code, fiscal_year, calendar_month, cost_center, CAST(CAST(own AS DECIMAL(28,0)) * 0.01 AS DECIMAL(28,2)) AS own_cost,
       CAST(CAST(allocated AS DECIMAL(28,0)) * 0.01 AS DECIMAL(28,2)) AS allocated, CAST(CAST(own + allocated AS DECIMAL(28,0)) * 0.01 AS DECIMAL(28,2)) AS full_cost
FROM moved
"""


def post_overheads(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Allocates headquarters' costs of the stored ledger and posts the result.

    The allocation goes to ``overhead_allocation`` and its documents to
    ``fact_overhead_posting``, which has the columns of the posting fact. Both
    are replaced as a whole, and the ledger itself isn't changed, so another run
    leaves the same documents and allocates no cost twice.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    dims = stored_dimensions(warehouse)
    lines = with_codes(stored_lines(spark, warehouse_dir), dims)
    replace_table(allocation.allocate_overheads(lines, dims.gl_account, dims.cost_center, dims.calendar), warehouse.path("overhead_allocation"))
    allocated = warehouse.read("overhead_allocation", schemas.OVERHEAD_ALLOCATION)
    replace_table(allocation.allocation_documents(allocated, dims), warehouse.path("fact_overhead_posting"), ["fiscal_period_key"])
    return allocated


def allocate_overheads(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Loads the ledger, then charges headquarters' costs to the other cost centers, month by month."""
    warehouse = Warehouse(spark, warehouse_dir)
    src = SourceTables(spark, source_dir)
    load_ledger(src.journal_lines, src.master(), warehouse.root)
    return post_overheads(spark, warehouse.root)


def change_profit_centers(spark: SparkSession, profit_centers: DataFrame, valid_from: dt.date, warehouse_dir: str) -> DataFrame:
    """Applies the master table's state from a date on to ``dim_profit_center_version``; returns all versions."""
    warehouse = Warehouse(spark, warehouse_dir)
    checkpoint_folder(spark)
    table, schema = "dim_profit_center_version", schemas.PROFIT_CENTER_VERSIONS
    known = table_exists(spark, warehouse.path(table))
    stored = warehouse.read(table, schema) if known else spark.createDataFrame([], schema)
    # the table written is read here, so the versions are stored first
    versions = history.changed_versions(stored, profit_centers, valid_from).checkpoint()
    replace_table(versions, warehouse.path(table))
    return warehouse.read(table, schema)


def segment_revenue_then_and_now(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Quarterly revenue by the segment valid at posting and by today's, of a ledger loaded with versions."""
    warehouse = Warehouse(spark, warehouse_dir)
    lines = warehouse.read("fact_journal_line", schemas.FACT_VERSIONED_LINE)
    versions = warehouse.read("dim_profit_center_version", schemas.PROFIT_CENTER_VERSIONS)
    dims = stored_dimensions(warehouse)
    return history.revenue_by_segment_then_and_now(lines, versions, dims.gl_account, dims.calendar)
