"""Dashboard pages as tables, and caller SQL over the source tables.

A page is one long table with a row per figure it shows:

- ``section``: the widget, such as ``kpi`` or ``monthly_trend``;
- ``position``: the figure's place within its widget, from 1;
- ``item`` and ``detail``: what the figure describes, e.g. an entity and
  its country;
- ``metric`` and ``value``: the measure and its exact value;
- ``display``: the value as the page prints it, e.g. ``€1,234``.

A page's widgets share one set of distinct journal lines. Each widget
pushes its own filters below the deduplication, so Spark would plan (and
shuffle) it once per widget; instead the page writes the distinct lines
once as a Parquet table in the session's shared checkpoint folder, which
also cuts the lineage, and every widget scans that table. Once the page's
figures are stored, this copy of the ledger is removed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.functions.ledger import year_month_label
from ledgerspark.operators import kpis, quality, reports
from ledgerspark.operators.dedup import distinct_lines
from ledgerspark.schemas import MONEY_SUM
from ledgerspark.sources.sinks import stored_for_now, table_exists
from ledgerspark.sources.sql import run_query as run_sql
from ledgerspark.sources.tables import SourceTables, table_path

MASTER_TABLES = ["company_codes", "gl_accounts", "cost_centers", "profit_centers", "document_types"]

# Feed columns each page reads; one distinct projection serves all of a page's widgets.
OVERVIEW_COLUMNS = ["company_code", "gl_account", "document_number", "posting_date", "debit_credit", "amount_local"]
SEGMENT_COLUMNS = [
    "cost_center", "profit_center", "gl_account", "document_number", "posting_date",
    "debit_credit", "amount_local",
]
QUALITY_COLUMNS = ["doc_type", "document_number", "posting_date", "debit_credit", "amount_local"]


def _euros(value: Column) -> Column:
    return F.concat(F.lit("€"), F.format_number(value, 0))


def _count(value: Column) -> Column:
    return F.format_number(value, 0)


def _percent(value: Column) -> Column:
    return F.concat(value.cast("string"), F.lit("%"))


def _section(
    name: str,
    df: DataFrame,
    order: list[Column],
    item: Column,
    detail: Column | None,
    metrics: list[tuple[str, Column, Any]],
) -> DataFrame:
    """Unpivots a small report into page rows, one per figure and metric."""
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(metric).alias("metric"),
                    value.cast(MONEY_SUM).alias("value"),
                    display(value).alias("display"),
                )
                for metric, value, display in metrics
            ]
        )
    )
    return df.select(
        F.lit(name).alias("section"),
        position.alias("position"),
        item.cast("string").alias("item"),
        (detail if detail is not None else F.lit(None)).cast("string").alias("detail"),
        rows,
    )


def _gate(has_data: bool, spark: SparkSession) -> DataFrame:
    gate = spark.range(1).select(
        F.lit("data_gate").alias("section"),
        F.lit(1).alias("position"),
        F.lit("journal_lines").alias("item"),
        F.lit(None).cast("string").alias("detail"),
        F.lit("has_data").alias("metric"),
        F.lit(1 if has_data else 0).cast(MONEY_SUM).alias("value"),
        F.lit("yes" if has_data else "no").alias("display"),
    )
    return gate


def _page(
    spark: SparkSession, src: SourceTables, columns: list[str], sections: Callable[[DataFrame], list[DataFrame]]
) -> DataFrame:
    """The gate row, then the page's sections over its distinct lines when the ledger holds one."""
    if not quality.has_data(src.journal_lines).first()["has_data"]:
        return _gate(False, spark)
    with stored_for_now(distinct_lines(src.journal_lines, columns), "page-lines") as lines:
        page = reduce(DataFrame.unionByName, [_gate(True, spark), *sections(lines)])
        return page.orderBy("section", "position", "metric").checkpoint()


def _stats_section(src: SourceTables, tables: list[str]) -> DataFrame:
    stats = quality.table_stats({name: src.read(name) for name in tables})
    return _section(
        "warehouse_statistics", stats, [F.col("table")], F.col("label"), F.col("table"),
        [("row_count", F.col("row_count"), _count)],
    )


def overview_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The financial overview: gate, KPIs, monthly trend, entity revenue, expenses, statistics."""
    src = SourceTables(spark, source_dir)

    def sections(lines: DataFrame) -> list[DataFrame]:
        pnl = reports.revenue_by_period(lines, src.gl_accounts)
        headline = kpis.financial_kpis(pnl)
        trend = kpis.monthly_trend(pnl)
        entities = kpis.entity_revenue_ranking(
            reports.revenue_by_company(lines, src.company_codes, src.gl_accounts)
        )
        expenses = kpis.expense_share(reports.expense_by_category(lines, src.gl_accounts))
        return [
            _section(
                "kpi", headline, [F.lit(1)], F.lit("ledger"), None,
                [
                    ("total_revenue", F.col("total_revenue"), _euros),
                    ("total_expenses", F.col("total_expenses"), _euros),
                    ("net_income", F.col("net_income"), _euros),
                    ("margin", F.col("margin"), _percent),
                ],
            ),
            _section(
                "monthly_trend", trend, [F.col("period")], F.col("period"), None,
                [("revenue", F.col("revenue"), _euros), ("expenses", F.col("expenses"), _euros)],
            ),
            _section(
                "entity_revenue", entities, [F.col("revenue"), F.col("company_code")],
                F.col("company_name"), F.col("country"),
                [("revenue", F.col("revenue"), _euros)],
            ),
            _section(
                "expense_breakdown", expenses, [F.desc("amount"), F.col("fs_line_item")],
                F.col("fs_line_item"), None,
                [("amount", F.col("amount"), _euros), ("percent", F.col("percent"), _percent)],
            ),
            _stats_section(src, MASTER_TABLES + ["journal_lines"]),
        ]

    return _page(spark, src, OVERVIEW_COLUMNS, sections)


def segment_analysis_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The segment page: profit-center P&L, quarterly segment revenue, cost-center spend."""
    src = SourceTables(spark, source_dir)

    def sections(lines: DataFrame) -> list[DataFrame]:
        centers = reports.profit_center_performance(lines, src.profit_centers, src.gl_accounts)
        quarters = reports.quarterly_revenue_by_segment(lines, src.profit_centers, src.gl_accounts)
        spend = reports.cost_center_spend(lines, src.cost_centers)
        quarter = F.format_string("%s Q%d", F.col("fiscal_year"), F.col("calendar_quarter"))
        return [
            _section(
                "profit_center_pnl", centers, [F.desc("revenue"), F.col("profit_center")],
                F.col("profit_center_name"), F.col("segment"),
                [("revenue", F.col("revenue"), _euros), ("expenses", F.col("expenses"), _euros)],
            ),
            _section(
                "quarterly_segment_revenue", quarters,
                [F.col("fiscal_year"), F.col("calendar_quarter"), F.col("segment")],
                quarter, F.col("segment"),
                [("revenue", F.col("revenue"), _euros)],
            ),
            _section(
                "cost_center_spend", spend, [F.desc("total_spend"), F.col("cost_center")],
                F.col("cost_center_name"), F.col("department"),
                [("total_spend", F.col("total_spend"), _euros), ("documents", F.col("documents"), _count)],
            ),
        ]

    return _page(spark, src, SEGMENT_COLUMNS, sections)


def data_quality_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The data-quality page: balance checks, document-type distribution, table statistics."""
    src = SourceTables(spark, source_dir)

    def sections(lines: DataFrame) -> list[DataFrame]:
        balance = reports.ledger_balance(lines)
        months = reports.monthly_balance_check(lines)
        types = reports.document_type_summary(lines, src.document_types)
        label = year_month_label(F.col("fiscal_year"), F.col("calendar_month"))
        flag = F.when(F.col("balanced"), 1).otherwise(0)
        return [
            _section(
                "ledger_balance", balance, [F.lit(1)], F.lit("ledger"), None,
                [
                    ("debits", F.col("debits"), _euros),
                    ("credits", F.col("credits"), _euros),
                    ("balanced", flag, lambda v: F.when(v == 1, "yes").otherwise("no")),
                ],
            ),
            _section(
                "monthly_balance", months, [F.col("fiscal_year"), F.col("calendar_month")],
                label, F.col("month_name"),
                [
                    ("total_debits", F.col("total_debits"), _euros),
                    ("total_credits", F.col("total_credits"), _euros),
                    ("variance", F.col("variance"), _euros),
                ],
            ),
            _section(
                "document_types", types, [F.desc("documents"), F.col("doc_type")],
                F.col("doc_type_name"), F.col("category"),
                [
                    ("line_items", F.col("line_items"), _count),
                    ("documents", F.col("documents"), _count),
                    ("total_amount", F.col("total_amount"), _euros),
                ],
            ),
            _stats_section(src, MASTER_TABLES + ["posting_documents", "journal_lines"]),
        ]

    return _page(spark, src, QUALITY_COLUMNS, sections)


# A sample of caller SQL: per-company totals of one side since a date, with
# mixed-case aliases that come back lower-case.
SIDE_TOTALS_SQL = """
SELECT company_code AS Company_Code,
       COUNT(*) AS Lines,
       SUM(amount_local) AS Side_Total
FROM (SELECT DISTINCT line_id, company_code, posting_date, debit_credit, amount_local FROM journal_lines)
WHERE debit_credit = :side AND posting_date >= :since
GROUP BY company_code
"""


def run_query(
    spark: SparkSession,
    source_dir: str,
    sql: str = SIDE_TOTALS_SQL,
    args: dict[str, Any] | list[Any] | None = None,
) -> DataFrame:
    """Runs caller SQL with bound parameters over views of the source tables.

    Every source table is registered under its own name; column names of the
    result come back lower-case.
    """
    src = SourceTables(spark, source_dir)
    tables = {name: src.read(name) for name in MASTER_TABLES + ["posting_documents", "journal_lines"]}
    if args is None and sql is SIDE_TOTALS_SQL:
        args = {"side": "D", "since": dt.date(2022, 1, 1)}
    return run_sql(spark, sql, args, tables)


def table_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the source tables with their display labels."""
    src = SourceTables(spark, source_dir)
    names = MASTER_TABLES + ["posting_documents", "journal_lines"]
    return quality.table_stats({name: src.read(name) for name in names}).orderBy("table")


def has_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: whether the journal feed exists and holds a line."""
    if not table_exists(spark, table_path(source_dir, "journal_lines")):
        return spark.range(1).select(F.lit(False).alias("has_data"))
    return quality.has_data(SourceTables(spark, source_dir).journal_lines)
