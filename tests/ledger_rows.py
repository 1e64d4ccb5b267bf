"""Builders of small hand-made ledger tables for the tests.

All names, codes and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerspark import schemas
from ledgerspark.model import MasterData

ENTERED = dt.datetime(2024, 6, 1, 12, 0, tzinfo=dt.timezone.utc)


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def rate(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.0001"))


def master(spark: SparkSession, accounts=None, companies=None) -> MasterData:
    companies = companies or [
        ("0417", "Radhaus Linz", "Austria", "EUR", "EMEA"),
        ("0932", "Harbour Cycles", "Jersey", "GBP", None),
    ]
    accounts = accounts or [
        ("101200", "Shop till", "Asset", "Money at hand", "Cash"),
        ("104500", "Unpaid repairs", "Asset", "Owed by riders", "Receivables"),
        ("130700", "Repair stands", "Asset", "Workshop", "PPE"),
        ("331000", "Unpaid parts", "Liability", "Owed to makers", "Payables"),
        ("702000", "Bicycles sold", "Revenue", "Shop", "Bicycles"),
        ("811000", "Frames and tyres", "Expense", "Shop", "Parts used"),
        ("845000", "Mechanics", "Expense", "Workshop", "Wages"),
    ]
    return MasterData(
        company_codes=spark.createDataFrame(companies, schemas.COMPANY_CODES),
        gl_accounts=spark.createDataFrame(accounts, schemas.GL_ACCOUNTS),
        cost_centers=spark.createDataFrame(
            [
                ("CC0031", "Counter", "Shop", "Ada Rim", "Riders"),
                ("CC0058", "Bench", "Workshop", None, "Machines"),
            ],
            schemas.COST_CENTERS,
        ),
        profit_centers=spark.createDataFrame(
            [
                ("PC017", "City bikes", "Commuters", "Everyday"),
                ("PC044", "Race bikes", "Athletes", "Sport"),
            ],
            schemas.PROFIT_CENTERS,
        ),
        document_types=spark.createDataFrame(
            [
                ("BB", "Repair bill", "AR"),
                ("BR", "Refund to a rider", "AR"),
                ("PB", "Bill for parts", "AP"),
                ("WT", "New workshop tool", "Asset"),
                ("HE", "Entry by hand", "GL"),
                ("PY", "Mechanics' pay", "Payroll"),
            ],
            schemas.DOCUMENT_TYPES,
        ),
    )


def journal(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Journal lines from dicts; missing fields take plain defaults."""
    full = []
    for i, row in enumerate(rows, start=1):
        amount = row.get("amount_local", 1)
        full.append(
            (
                row.get("line_id", i),
                row.get("document_number", "0000000001"),
                row.get("line_item", 1),
                row.get("company_code", "0417"),
                row.get("gl_account", "702000"),
                row.get("cost_center", "CC0031"),
                row.get("profit_center", "PC017"),
                row.get("doc_type", "HE"),
                row.get("posting_date", dt.date(2024, 1, 15)),
                money(amount),
                money(row.get("amount_usd", amount)),
                row.get("debit_credit", "D"),
                row.get("tax_code"),
                row.get("reference"),
                row.get("document_header_text"),
                row.get("created_by", "TESTER"),
                row.get("entered_at", ENTERED),
            )
        )
    return spark.createDataFrame(full, schemas.JOURNAL_LINES)


def documents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Posting documents from dicts; missing fields take plain defaults."""
    full = []
    for i, row in enumerate(rows, start=1):
        full.append(
            (
                row.get("doc_id", i),
                row.get("company_code", "0417"),
                row.get("cost_center", "CC0031"),
                row.get("profit_center", "PC017"),
                row.get("doc_type", "HE"),
                row.get("posting_date", dt.date(2024, 1, 15)),
                money(row.get("base_amount", 100)),
                rate(row.get("fx_rate", 1.15)),
                rate(row.get("usd_rate", 1.10)),
                row.get("tax_code"),
                row.get("reference"),
                row.get("document_header_text"),
                row.get("created_by", "TESTER"),
                row.get("entered_at", ENTERED),
            )
        )
    return spark.createDataFrame(full, schemas.POSTING_DOCUMENTS)
