"""Fixed schemas of the source feeds and the warehouse tables.

Every table is read with an explicit schema, never inferred, so a drifting
file fails loudly instead of changing types under the reports. Money is an
exact decimal with two places; exchange rates carry four.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)
RATE = DecimalType(9, 4)
PERCENT = DecimalType(10, 2)
MARGIN = DecimalType(10, 1)
#: Holds the margin of any two money sums.
WIDE_MARGIN = DecimalType(38, 1)

_TYPES: dict[str, DataType] = {
    "STRING": StringType(),
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
    "DECIMAL(18,2)": MONEY,
    "DECIMAL(9,4)": RATE,
}


def _schema(columns: str) -> StructType:
    """Builds a nullable StructType from 'name TYPE, ...' written with the types above."""
    fields = []
    for column in columns.split(", "):
        name, type_name = column.split(" ")
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

# Master data feeds: one row per member, keyed by its code.
COMPANY_CODES = _schema(
    "company_code STRING, company_name STRING, country STRING, currency STRING, region STRING"
)
GL_ACCOUNTS = _schema(
    "gl_account STRING, gl_account_name STRING, account_type STRING, account_group STRING, "
    "fs_line_item STRING"
)
COST_CENTERS = _schema(
    "cost_center STRING, cost_center_name STRING, department STRING, responsible_person STRING, "
    "hierarchy_area STRING"
)
PROFIT_CENTERS = _schema(
    "profit_center STRING, profit_center_name STRING, segment STRING, business_area STRING"
)
DOCUMENT_TYPES = _schema("doc_type STRING, doc_type_name STRING, category STRING")

# Business documents waiting to be posted, one row per delivery.
POSTING_DOCUMENTS = _schema(
    "doc_id BIGINT, company_code STRING, cost_center STRING, profit_center STRING, "
    "doc_type STRING, posting_date DATE, base_amount DECIMAL(18,2), fx_rate DECIMAL(9,4), "
    "usd_rate DECIMAL(9,4), tax_code STRING, reference STRING, document_header_text STRING, "
    "created_by STRING, entered_at TIMESTAMP"
)

# Posted ledger lines from the source ledgers, one row per delivery of a line.
JOURNAL_LINES = _schema(
    "line_id BIGINT, document_number STRING, line_item INT, company_code STRING, "
    "gl_account STRING, cost_center STRING, profit_center STRING, doc_type STRING, "
    "posting_date DATE, amount_local DECIMAL(18,2), amount_usd DECIMAL(18,2), "
    "debit_credit STRING, tax_code STRING, reference STRING, document_header_text STRING, "
    "created_by STRING, entered_at TIMESTAMP"
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "company_codes": COMPANY_CODES,
    "gl_accounts": GL_ACCOUNTS,
    "cost_centers": COST_CENTERS,
    "profit_centers": PROFIT_CENTERS,
    "document_types": DOCUMENT_TYPES,
    "posting_documents": POSTING_DOCUMENTS,
    "journal_lines": JOURNAL_LINES,
}

# Warehouse dimensions: the surrogate key first, then the member's columns.
DIM_COMPANY_CODE = _schema(
    "company_code_key BIGINT, company_code STRING, company_name STRING, country STRING, "
    "currency STRING, region STRING"
)
DIM_GL_ACCOUNT = _schema(
    "gl_account_key BIGINT, gl_account STRING, gl_account_name STRING, account_type STRING, "
    "account_group STRING, fs_line_item STRING"
)
DIM_COST_CENTER = _schema(
    "cost_center_key BIGINT, cost_center STRING, cost_center_name STRING, department STRING, "
    "responsible_person STRING, hierarchy_area STRING"
)
DIM_PROFIT_CENTER = _schema(
    "profit_center_key BIGINT, profit_center STRING, profit_center_name STRING, segment STRING, "
    "business_area STRING"
)
DIM_DOCUMENT_TYPE = _schema(
    "doc_type_key BIGINT, doc_type STRING, doc_type_name STRING, category STRING"
)
DIM_FISCAL_PERIOD = _schema(
    "fiscal_period_key BIGINT, fiscal_year STRING, fiscal_period STRING, posting_date DATE, "
    "calendar_year INT, calendar_month INT, calendar_quarter INT, month_name STRING, "
    "period_start_date DATE, period_end_date DATE"
)

_FACT_BODY = (
    "company_code_key BIGINT, gl_account_key BIGINT, cost_center_key BIGINT, "
    "profit_center_key BIGINT, fiscal_period_key BIGINT, doc_type_key BIGINT, posting_date DATE, "
    "amount_local DECIMAL(18,2), amount_usd DECIMAL(18,2), debit_credit STRING, tax_code STRING, "
    "reference STRING, document_header_text STRING, created_by STRING"
)

# The ledger fact: one row per document line, header fields repeated on each line.
FACT_GL_POSTING = _schema("document_number STRING, line_item INT, " + _FACT_BODY)

# Rejected feed lines are kept whole, so that they can be judged again.
REJECTED_LINES = StructType([*JOURNAL_LINES.fields, StructField("reason", StringType()), StructField("batch_id", IntegerType())])

# The fact loaded from the journal feed keeps the feed's line id in front.
FACT_JOURNAL_LINE = _schema(
    "line_id BIGINT, document_number STRING, line_item INT, " + _FACT_BODY
)

# Profit centers as they were over time: one row per version, valid on both dates and between them.
PROFIT_CENTER_VERSIONS = _schema(
    "profit_center_version_key BIGINT, profit_center STRING, profit_center_name STRING, segment STRING, "
    "business_area STRING, valid_from DATE, valid_to DATE"
)

# The journal fact of a load that keeps the history of profit centers.
FACT_VERSIONED_LINE = StructType([*FACT_JOURNAL_LINE.fields, StructField("profit_center_version_key", LongType())])

OVERHEAD_ALLOCATION = StructType(
    [
        *_schema("company_code STRING, fiscal_year STRING, calendar_month INT, cost_center STRING").fields,
        *(StructField(c, MONEY_SUM) for c in ("own_cost", "allocated", "full_cost")),
    ]
)

# A loaded line as exported, with codes and names in the place of keys.
EXPORTED_LINES = _schema(
    "line_id BIGINT, document_number STRING, line_item INT, fiscal_year STRING, fiscal_period STRING, "
    "posting_date DATE, company_code STRING, company_name STRING, gl_account STRING, gl_account_name STRING, "
    "cost_center STRING, profit_center STRING, doc_type STRING, debit_credit STRING, "
    "amount_local DECIMAL(18,2), amount_usd DECIMAL(18,2), tax_code STRING, reference STRING, "
    "document_header_text STRING, created_by STRING"
)

POSTING_QUARANTINE = _schema("doc_id BIGINT, reason STRING")
JOURNAL_QUARANTINE = _schema(
    "line_id BIGINT, document_number STRING, reason STRING"
)


def column_names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
