"""Turning business documents into balanced double-entry postings.

A document is the earliest-entered delivery of its ``doc_id``. It posts
unless it fails a rule, checked in this order, the first failure naming
its quarantine reason:

1. ``unknown_company``, ``unknown_cost_center``, ``unknown_profit_center``,
   ``unknown_doc_type``: the code, NULL included, is not exactly a code of
   the master table (case and blanks matter);
2. ``date_outside_calendar``: the posting date is NULL or outside the
   fiscal calendar;
3. ``bad_amount``: the base amount is NULL or negative (zero and amounts
   above the cap pass);
4. ``missing_rate``: the USD rate is NULL, or the local rate is NULL for a
   GBP company.

A posted document yields line 1, a debit, and line 2, a credit, identical
but for line number, account and side, so every document balances. The
base is capped before conversion; the local amount is the base times the
local rate for GBP companies and the base itself otherwise; the USD amount
is the base times the USD rate; both round half up to cents.

Accounts follow the document type's category:

======== ============================== ==============================
Category Debit                          Credit
======== ============================== ==============================
AR       lowest Receivables account     any Revenue account
AP       any Expense account            lowest Payables account
Asset    lowest PPE account             lowest Cash account
other    any Expense or Asset account   any Revenue or Liability account
======== ============================== ==============================

"Lowest" is the lowest key, which is the lowest account code. "Any" is a
member of the pool, numbered by key, drawn by a hash of the seed and the
document id, so a document always gets the same account. Credit notes and
reversals take their category's rule and are not reversed.

Every step is a broadcast join against a dimension or a per-row
expression; documents are shuffled once, by ``doc_id``, to pick each
document's earliest delivery.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.functions.draws import pick
from ledgerspark.functions.ledger import (
    ASSET,
    CREDIT,
    DEBIT,
    EXPENSE,
    LIABILITY,
    REVENUE,
    document_number,
)
from ledgerspark.functions.money import to_cents, total
from ledgerspark.model import Dimensions
from ledgerspark.operators.dedup import earliest_deliveries
from ledgerspark.operators.quality import CASH, PAYABLES, PPE, RECEIVABLES

POSTING_CAP = Decimal("5000000.00")
DEFAULT_SEED = 42
LOCAL_RATE_CURRENCY = "GBP"
FALLBACK_RULE = "other"

# Posting quarantine reasons, in the order the rules are checked.
UNKNOWN_COMPANY = "unknown_company"
UNKNOWN_COST_CENTER = "unknown_cost_center"
UNKNOWN_PROFIT_CENTER = "unknown_profit_center"
UNKNOWN_DOC_TYPE = "unknown_doc_type"
DATE_OUTSIDE_CALENDAR = "date_outside_calendar"
BAD_AMOUNT = "bad_amount"
MISSING_RATE = "missing_rate"
POSTED = "posted"

#: Attributes of a document that its postings carry and no rule looks at.
HEADER_COLUMNS = ["tax_code", "reference", "document_header_text", "created_by"]

POOL_COLUMNS = ["rule", "side", "position", "gl_account_key"]


def account_pools(gl_account_dim: DataFrame) -> DataFrame:
    """The accounts each rule may post to: rule, side, position (0-based, by key), gl_account_key.

    "Any" pools hold every account of their types; "lowest" pools hold the
    single lowest-keyed account of a statement line. A document draws a
    position below its pool's size and joins this table on (rule, side,
    position), so no pool is ever gathered into an array; the numbering is a
    window per pool over the chart of accounts.
    """
    kind = F.col("account_type")
    key = F.col("gl_account_key")

    def member(rule: str, side: str, condition: Column) -> Column:
        return F.when(condition, F.struct(F.lit(rule).alias("rule"), F.lit(side).alias("side")))

    memberships = F.array(
        member("AR", CREDIT, kind == REVENUE),
        member("AP", DEBIT, kind == EXPENSE),
        member(FALLBACK_RULE, DEBIT, kind.isin(EXPENSE, ASSET)),
        member(FALLBACK_RULE, CREDIT, kind.isin(REVENUE, LIABILITY)),
    )
    any_of = (
        gl_account_dim.select(key, F.explode(memberships).alias("pool"))
        .where(F.col("pool").isNotNull())
        .select("pool.rule", "pool.side", "gl_account_key")
    )
    lowest = [
        gl_account_dim.where(F.col("fs_line_item") == line)
        .agg(F.min(key).alias("gl_account_key"))
        .where(F.col("gl_account_key").isNotNull())
        .select(F.lit(rule).alias("rule"), F.lit(side).alias("side"), "gl_account_key")
        for rule, side, line in [
            ("AR", DEBIT, RECEIVABLES),
            ("AP", CREDIT, PAYABLES),
            ("Asset", DEBIT, PPE),
            ("Asset", CREDIT, CASH),
        ]
    ]
    members = reduce(DataFrame.unionByName, [any_of] + lowest)
    in_pool = Window.partitionBy("rule", "side").orderBy("gl_account_key")
    return members.withColumn("position", F.row_number().over(in_pool) - 1).select(POOL_COLUMNS)


def document_type_rules(document_type_dim: DataFrame, pools: DataFrame) -> DataFrame:
    """Each document type with its category's rule and the sizes of its debit and credit pools."""
    category = F.col("category")
    rule = F.when(category.isin("AR", "AP", "Asset"), category).otherwise(F.lit(FALLBACK_RULE))
    types = document_type_dim.select("doc_type", "doc_type_key", rule.alias("rule"))
    sizes = pools.groupBy("rule").agg(
        F.count(F.when(F.col("side") == DEBIT, F.lit(1))).alias("debit_pool_size"),
        F.count(F.when(F.col("side") == CREDIT, F.lit(1))).alias("credit_pool_size"),
    )
    return types.join(sizes, "rule", "left")


def posting_rules(dims: Dimensions) -> DataFrame:
    """Every account each document type can post to: one row per type, side and account.

    The rows are the pool table the posting run joins, labelled with the
    document type, its category and rule, and the account's code and name,
    so the account determination can be audited before a load.
    """
    pools = account_pools(dims.gl_account)
    category = F.col("category")
    rule = F.when(category.isin("AR", "AP", "Asset"), category).otherwise(F.lit(FALLBACK_RULE))
    types = dims.document_type.select("doc_type", "doc_type_name", "category", rule.alias("rule"))
    accounts = dims.gl_account.select("gl_account_key", "gl_account", "gl_account_name", "account_type")
    return (
        types.join(pools, "rule")
        .join(accounts, "gl_account_key")
        .select(
            "doc_type", "doc_type_name", "category", "rule",
            F.col("side").alias("debit_credit"), "position",
            "gl_account", "gl_account_name", "account_type",
        )
        .orderBy("doc_type", "debit_credit", "position")
    )


def without_headers(documents: DataFrame) -> DataFrame:
    """The documents with empty header attributes, for jobs that only need keys and amounts.

    The attributes, long texts among them, are then neither read nor shuffled.
    """
    return documents.withColumns({c: F.lit(None).cast(documents.schema[c].dataType) for c in HEADER_COLUMNS})


def classify_documents(
    documents: DataFrame, dims: Dimensions, deduplicate: bool = True, pools: DataFrame | None = None
) -> DataFrame:
    """Documents with their keys, rates, posting rule and quarantine reason (NULL if valid)."""
    calendar = dims.calendar
    docs = earliest_deliveries(documents) if deduplicate else documents
    companies = dims.company_code.select("company_code", "company_code_key", "currency")
    centers = dims.cost_center.select("cost_center", "cost_center_key")
    profits = dims.profit_center.select("profit_center", "profit_center_key")
    pools = pools if pools is not None else account_pools(dims.gl_account)
    types = document_type_rules(dims.document_type, pools)
    joined = (
        docs.join(companies, "company_code", "left")
        .join(centers, "cost_center", "left")
        .join(profits, "profit_center", "left")
        .join(types, "doc_type", "left")
    )
    day = F.col("posting_date")
    amount = F.col("base_amount")
    local_rate = F.col("currency") == LOCAL_RATE_CURRENCY
    reason = (
        F.when(F.col("company_code_key").isNull(), UNKNOWN_COMPANY)
        .when(F.col("cost_center_key").isNull(), UNKNOWN_COST_CENTER)
        .when(F.col("profit_center_key").isNull(), UNKNOWN_PROFIT_CENTER)
        .when(F.col("doc_type_key").isNull(), UNKNOWN_DOC_TYPE)
        .when(~F.coalesce(calendar.contains(day), F.lit(False)), DATE_OUTSIDE_CALENDAR)
        .when(amount.isNull() | (amount < 0), BAD_AMOUNT)
        .when(F.col("usd_rate").isNull() | (local_rate & F.col("fx_rate").isNull()), MISSING_RATE)
    )
    return joined.withColumn("fiscal_period_key", calendar.period_key(day)).withColumn(
        "reason", reason
    )


def double_entry(
    valid: DataFrame, pools: DataFrame, seed: int = DEFAULT_SEED, cap: Decimal = POSTING_CAP
) -> DataFrame:
    """Two fact lines per valid classified document, in the fact's column order.

    Each side draws a position below its pool's size from a hash of the seed
    and the document id; one broadcast join on (rule, side, position) then
    gives both lines their accounts.
    """
    doc_id = F.col("doc_id")
    amount = F.col("base_amount")
    base = F.when(amount > F.lit(cap), F.lit(cap)).otherwise(amount)
    local_rate = F.col("currency") == LOCAL_RATE_CURRENCY
    amount_local = F.when(local_rate, to_cents(base * F.col("fx_rate"))).otherwise(base)
    amount_usd = to_cents(base * F.col("usd_rate"))

    def line(number: int, side: str, size: str, salt: str) -> Column:
        return F.struct(
            F.lit(number).alias("line_item"),
            F.lit(side).alias("side"),
            pick(seed, salt, doc_id, F.col(size)).cast("int").alias("position"),
        )

    sides = F.inline(
        F.array(
            line(1, DEBIT, "debit_pool_size", "debit_account"),
            line(2, CREDIT, "credit_pool_size", "credit_account"),
        )
    )
    lines = valid.select(
        document_number(doc_id).alias("document_number"),
        "rule",
        "company_code_key",
        "cost_center_key",
        "profit_center_key",
        "fiscal_period_key",
        "doc_type_key",
        "posting_date",
        amount_local.cast(schemas.MONEY).alias("amount_local"),
        amount_usd.alias("amount_usd"),
        "tax_code",
        "reference",
        "document_header_text",
        "created_by",
        sides,
    )
    accounts = pools.select("rule", "side", "position", "gl_account_key")
    posted = lines.join(accounts, ["rule", "side", "position"], "left")
    return posted.withColumnRenamed("side", "debit_credit").select(
        schemas.column_names(schemas.FACT_GL_POSTING)
    )


@dataclass(frozen=True)
class PostingRun:
    """The outcome of posting a set of documents: classified rows and their views."""

    classified: DataFrame
    pools: DataFrame
    seed: int = DEFAULT_SEED
    cap: Decimal = POSTING_CAP

    @property
    def fact(self) -> DataFrame:
        valid = self.classified.where(F.col("reason").isNull())
        return double_entry(valid, self.pools, self.seed, self.cap)

    @property
    def quarantine(self) -> DataFrame:
        return self.classified.where(F.col("reason").isNotNull()).select("doc_id", "reason")

    @property
    def audit(self) -> DataFrame:
        """Documents and raw base amount per outcome: 'posted' or the quarantine reason."""
        outcome = F.coalesce(F.col("reason"), F.lit(POSTED))
        return (
            self.classified.groupBy(outcome.alias("outcome"))
            .agg(
                F.count(F.lit(1)).alias("documents"),
                total(F.col("base_amount")).alias("base_amount"),
            )
            .orderBy("outcome")
        )


def post_documents(
    documents: DataFrame,
    dims: Dimensions,
    seed: int = DEFAULT_SEED,
    cap: Decimal = POSTING_CAP,
) -> PostingRun:
    """Classifies the documents' earliest deliveries; ``.fact`` and ``.quarantine`` follow."""
    return posting_run(documents, dims, True, seed, cap)


def posting_run(
    documents: DataFrame,
    dims: Dimensions,
    deduplicate: bool,
    seed: int = DEFAULT_SEED,
    cap: Decimal = POSTING_CAP,
) -> PostingRun:
    """A posting run over ``documents``; without ``deduplicate`` each row is one document."""
    pools = account_pools(dims.gl_account)
    return PostingRun(classify_documents(documents, dims, deduplicate, pools), pools, seed, cap)


def with_codes(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """The fact with each surrogate key's natural code beside it, for code-based reports."""
    lookups = [
        (dims.company_code, "company_code_key", "company_code"),
        (dims.gl_account, "gl_account_key", "gl_account"),
        (dims.cost_center, "cost_center_key", "cost_center"),
        (dims.profit_center, "profit_center_key", "profit_center"),
        (dims.document_type, "doc_type_key", "doc_type"),
    ]
    for dim, key, code in lookups:
        fact = fact.join(dim.select(key, code), key, "left")
    return fact
