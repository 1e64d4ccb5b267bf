"""Ledger conventions: sides, document numbers, display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sides of a ledger line. Only these exact values count; 'd', 'c' or 'X' are neither.
DEBIT = "D"
CREDIT = "C"

# Account types of the chart of accounts.
REVENUE = "Revenue"
EXPENSE = "Expense"
ASSET = "Asset"
LIABILITY = "Liability"


def is_debit(side: Column) -> Column:
    return side == F.lit(DEBIT)


def is_credit(side: Column) -> Column:
    return side == F.lit(CREDIT)


def document_number(doc_id: Column) -> Column:
    """The document id zero-padded to ten digits; longer ids keep all their digits."""
    return F.format_string("%010d", doc_id)


def display_label(name: Column) -> Column:
    """'journal_lines' -> 'Journal Lines': underscores become blanks, words capitalised."""
    return F.initcap(F.regexp_replace(name, "_", " "))


def warehouse_label(name: Column) -> Column:
    """'dim_company_code' -> 'Company Code', 'fact_gl_posting' -> 'Gl Posting'."""
    return display_label(F.regexp_replace(name, "^(dim_|fact_)", ""))


def year_month_label(year: Column, month: Column) -> Column:
    """'2024-03' from the year text and the month number."""
    return F.format_string("%s-%02d", year, month)
