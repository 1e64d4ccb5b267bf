"""Loading posted ledger lines from the source feed into the fact.

Each distinct ``line_id`` is checked against these rules in order; the
first it fails names its quarantine reason:

1. ``unknown_company``: the company code is not exactly a master code;
2. ``unknown_account``: likewise for the account;
3. ``unknown_cost_center``: the cost center is given and is not a master code;
4. ``unknown_profit_center``: likewise for the profit center;
5. ``unknown_doc_type``: the document type is not a master code;
6. ``date_outside_calendar``: the posting date is outside the fiscal calendar;
7. ``bad_side``: the side is not exactly 'D' or 'C';
8. ``bad_amount``: the local or USD amount is NULL or negative (zero passes).

Matching is exact, so a code with extra blanks or another case is unknown.
Lines load independently: an unbalanced document, or one whose other lines
were rejected, still loads its valid lines. Codes become the dimensions'
surrogate keys; a NULL cost or profit center gives a NULL key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.functions.calendar import FiscalCalendar, utc_date
from ledgerspark.functions.ledger import is_credit, is_debit
from ledgerspark.functions.money import total, total_where
from ledgerspark.model import Dimensions
from ledgerspark.operators.dedup import distinct_within
from ledgerspark.operators.reports import in_calendar

UNKNOWN_COMPANY = "unknown_company"
UNKNOWN_ACCOUNT = "unknown_account"
UNKNOWN_COST_CENTER = "unknown_cost_center"
UNKNOWN_PROFIT_CENTER = "unknown_profit_center"
UNKNOWN_DOC_TYPE = "unknown_doc_type"
DATE_OUTSIDE_CALENDAR = "date_outside_calendar"
BAD_SIDE = "bad_side"
BAD_AMOUNT = "bad_amount"
LOADED = "loaded"

#: Columns of a line that the rules look at.
JUDGED_COLUMNS = [
    "company_code", "gl_account", "cost_center", "profit_center", "doc_type",
    "posting_date", "debit_credit", "amount_local", "amount_usd",
]


def classify_lines(lines: DataFrame, dims: Dimensions) -> DataFrame:
    """Distinct lines with their surrogate keys and quarantine reason (NULL if valid)."""
    lookups = [
        (dims.company_code, "company_code", "company_code_key"),
        (dims.gl_account, "gl_account", "gl_account_key"),
        (dims.cost_center, "cost_center", "cost_center_key"),
        (dims.profit_center, "profit_center", "profit_center_key"),
        (dims.document_type, "doc_type", "doc_type_key"),
    ]
    joined = lines
    for dim, code, key in lookups:
        joined = joined.join(dim.select(code, key), code, "left")
    day = F.col("posting_date")
    side = F.col("debit_credit")
    local = F.col("amount_local")
    usd = F.col("amount_usd")

    def unknown(code: str, key: str):
        return F.col(code).isNotNull() & F.col(key).isNull()

    reason = (
        F.when(F.col("company_code_key").isNull(), UNKNOWN_COMPANY)
        .when(F.col("gl_account_key").isNull(), UNKNOWN_ACCOUNT)
        .when(unknown("cost_center", "cost_center_key"), UNKNOWN_COST_CENTER)
        .when(unknown("profit_center", "profit_center_key"), UNKNOWN_PROFIT_CENTER)
        .when(F.col("doc_type_key").isNull(), UNKNOWN_DOC_TYPE)
        .when(~F.coalesce(dims.calendar.contains(day), F.lit(False)), DATE_OUTSIDE_CALENDAR)
        .when(~F.coalesce(side.isin("D", "C"), F.lit(False)), BAD_SIDE)
        .when(local.isNull() | usd.isNull() | (local < 0) | (usd < 0), BAD_AMOUNT)
    )
    return joined.withColumn("fiscal_period_key", dims.calendar.period_key(day)).withColumn(
        "reason", reason
    )


def loaded_lines(classified: DataFrame) -> DataFrame:
    """The valid lines in the fact's columns."""
    valid = classified.where(F.col("reason").isNull())
    return valid.select(schemas.column_names(schemas.FACT_JOURNAL_LINE))


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """The rejected lines with the first rule each fails."""
    rejected = classified.where(F.col("reason").isNotNull())
    return rejected.select("line_id", "document_number", "reason")


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Rejected lines, whole and once each, with the posting month their quarantine partition is named by.

    Copies of a line are rejected alike, so ``classified`` may still hold them:
    dropping them from the few rejected lines costs less than from all lines.
    The rows come grouped by that month.
    """
    month = F.date_format("posting_date", "yyyy-MM").alias("posting_month")
    rejected = classified.where(F.col("reason").isNotNull())
    rows = rejected.select(*schemas.column_names(schemas.JOURNAL_LINES), "reason", month)
    return distinct_within(rows, "posting_month")


def load_audit(classified: DataFrame) -> DataFrame:
    """Lines and amount per outcome, 'loaded' or a reason; lines add up to the distinct lines."""
    outcome = F.coalesce(F.col("reason"), F.lit(LOADED))
    return (
        classified.groupBy(outcome.alias("outcome"))
        .agg(F.count(F.lit(1)).alias("lines"), total(F.col("amount_local")).alias("amount"))
        .orderBy("outcome")
    )


def period_close_status(classified: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """Per fiscal month, what stands between the ledger and closing the month.

    ``classified`` is distinct lines with their quarantine reason (see
    ``classify_lines``). Per month: lines, documents (exact), documents whose
    lines in the month do not balance ('D' against 'C', NULL amounts
    skipped), lines entered after the month's last day (UTC), and lines the
    load rejects. A month is ready when no document is out of balance and no
    line is rejected. Lines are first combined per month and document in the
    tasks that read them, so a document with a huge share of the lines is
    never gathered in one task.
    """
    value = F.col("amount_local")
    side = F.col("debit_credit")
    late = utc_date(F.col("entered_at")) > F.last_day("posting_date")
    per_document = (
        in_calendar(classified, calendar)
        .groupBy("fiscal_year", "calendar_month", "document_number")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            total_where(is_debit(side), value).alias("debits"),
            total_where(is_credit(side), value).alias("credits"),
            F.count(F.when(late, F.lit(1))).alias("late_lines"),
            F.count(F.col("reason")).alias("rejected_lines"),
        )
    )
    per_month = per_document.groupBy("fiscal_year", "calendar_month").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(F.col("debits") != F.col("credits"), F.lit(1))).alias("unbalanced_documents"),
        F.sum("late_lines").alias("late_lines"),
        F.sum("rejected_lines").alias("rejected_lines"),
    )
    ready = (F.col("unbalanced_documents") == 0) & (F.col("rejected_lines") == 0)
    return per_month.withColumn("ready", ready).orderBy("fiscal_year", "calendar_month")
