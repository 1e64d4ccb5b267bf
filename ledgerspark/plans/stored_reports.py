"""The standard reports, answered from the stored star schema.

The stored fact joins its dimensions on surrogate keys, and a range of months
reads only those months' partitions.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.functions.calendar import FiscalCalendar
from ledgerspark.model import Dimensions
from ledgerspark.operators import reports
from ledgerspark.plans.warehouse import Warehouse, load_ledger, stored_dimensions
from ledgerspark.sources.tables import SourceTables

#: Code column of each dimension, the key that stands for it in the fact, and the dimension.
CODES = [
    ("company_code", "company_code_key", "company_code"),
    ("gl_account", "gl_account_key", "gl_account"),
    ("cost_center", "cost_center_key", "cost_center"),
    ("profit_center", "profit_center_key", "profit_center"),
    ("doc_type", "doc_type_key", "document_type"),
]

#: Key columns of each report; its other numbers are measures.
REPORT_KEYS = {
    "revenue_by_period": ["fiscal_year", "calendar_month"],
    "revenue_by_company": ["company_code"],
    "expense_by_category": ["account_group", "fs_line_item"],
    "cost_center_spend": ["cost_center"],
    "profit_center_performance": ["profit_center"],
    "document_type_summary": ["doc_type"],
    "monthly_balance_check": ["fiscal_year", "calendar_month"],
    "quarterly_revenue_by_segment": ["fiscal_year", "calendar_quarter", "segment"],
}


def stored_lines(
    spark: SparkSession, warehouse_dir: str, first: tuple[int, int] | None = None, last: tuple[int, int] | None = None,
    calendar: FiscalCalendar | None = None,
) -> DataFrame:
    """The loaded ledger lines, or those of the months (year, month) from ``first`` to ``last``.

    The fact is partitioned by month, so other months' files aren't read.
    """
    calendar = calendar or FiscalCalendar()
    fact = Warehouse(spark, warehouse_dir).read("fact_journal_line", schemas.FACT_JOURNAL_LINE)
    month = F.col("fiscal_period_key")
    if first:
        fact = fact.where(month >= (first[0] - calendar.first_year) * 12 + first[1])
    if last:
        fact = fact.where(month <= (last[0] - calendar.first_year) * 12 + last[1])
    return fact


def _by_key(fact: DataFrame, dims: Dimensions) -> tuple[DataFrame, Dimensions]:
    """Fact and dimensions with surrogate keys in the place of codes, so that reports join on keys."""
    changed = {}
    for code, key, dimension in CODES:
        fact = fact.withColumnRenamed(key, code)
        changed[dimension] = getattr(dims, dimension).drop(code).withColumnRenamed(key, code)
    return fact, replace(dims, **changed)


def standard_reports(fact: DataFrame, dims: Dimensions) -> dict[str, DataFrame]:
    """The eight standard reports over stored ledger lines, by name."""
    lines, keyed = _by_key(fact, dims)
    accounts, calendar = keyed.gl_account, dims.calendar
    found = {
        "revenue_by_period": reports.revenue_by_period(lines, accounts, calendar),
        "revenue_by_company": reports.revenue_by_company(lines, keyed.company_code, accounts),
        "expense_by_category": reports.expense_by_category(lines, accounts),
        "cost_center_spend": reports.cost_center_spend(lines, keyed.cost_center),
        "profit_center_performance": reports.profit_center_performance(lines, keyed.profit_center, accounts),
        "document_type_summary": reports.document_type_summary(lines, keyed.document_type),
        "monthly_balance_check": reports.monthly_balance_check(lines, calendar),
        "quarterly_revenue_by_segment": reports.quarterly_revenue_by_segment(lines, keyed.profit_center, accounts, calendar),
    }
    for code, key, dimension in CODES:
        codes = getattr(dims, dimension).select(F.col(key).alias("_key"), F.col(code).alias("_code"))
        for name, report in found.items():
            if code in report.columns:
                columns = [F.col("_code").alias(c) if c == code else F.col(c) for c in report.columns]
                found[name] = report.join(codes, F.col(code) == F.col("_key")).select(columns)
    return found


def _measures(name: str, report: DataFrame) -> DataFrame:
    """A report as one row for each of its rows and measures, with the keys as text."""
    keys = REPORT_KEYS[name]
    counts_and_sums = [f for f in report.schema.fields if f.name not in keys and f.dataType.typeName() in ("decimal", "long")]
    texts = [F.col(k).cast("string") for k in keys] + [F.lit("")] * (3 - len(keys))
    values = F.array(*(F.struct(F.lit(f.name).alias("measure"), F.col(f.name).cast(schemas.MONEY_SUM).alias("value")) for f in counts_and_sums))
    return report.select(F.lit(name).alias("report"), *(t.alias(f"key_{i}") for i, t in enumerate(texts, 1)), F.inline(values))


def warehouse_reports(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Loads the ledger into the star schema and answers all standard reports from there.

    One row for each report, report row and measure.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    src = SourceTables(spark, source_dir)
    load_ledger(src.journal_lines, src.master(), warehouse.root)
    found = standard_reports(stored_lines(spark, warehouse.root), stored_dimensions(warehouse))
    first, *rest = (_measures(name, report) for name, report in found.items())
    for report in rest:
        first = first.unionByName(report)
    return first
