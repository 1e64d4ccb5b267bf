"""Seeded stand-in documents for a demonstration or load test of the posting path.

Documents 1..n draw, independently and uniformly, a company, cost center,
profit center, document type and fiscal month, then a posting day uniform
over that month. The base amount is log-normal (log-mean 8, log-sd 2),
rounded to cents and capped. GBP companies get a local rate uniform on
[1.12, 1.18], others 1; every document gets a USD rate uniform on
[1.05, 1.15]. Every draw hashes (seed, purpose, doc_id), so the same n and
seed give the same rows at any partitioning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.functions.draws import choose, lognormal, pick, uniform
from ledgerspark.functions.money import to_cents
from ledgerspark.model import Dimensions
from ledgerspark.operators.posting import LOCAL_RATE_CURRENCY, POSTING_CAP

# Tax codes with their odds: each code 1/7, NULL 2/7.
TAX_CODES = ["V0", "V1", "V7", "A0", "A1", None, None]
# Header texts with their odds: each text and NULL 1/9.
HEADER_TEXTS = [
    "Monthly posting",
    "Invoice payment",
    "Accrual entry",
    "Revenue recognition",
    "Cost allocation",
    "Intercompany",
    "FX revaluation",
    "Depreciation run",
    None,
]
# Creators, 1/5 each.
CREATORS = ["BATCH_JOB", "ETL_USER", "FI_USER01", "FI_USER02", "SYSTEM"]
# A reference 'REF' plus six digits is present 70% of the time.
REFERENCE_SHARE = 0.7


def dimension_sizes(dims: Dimensions) -> dict[str, int]:
    """Member counts of the four drawn dimensions, in one small job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("dim"), "n")
        for name, df in [
            ("company", dims.company_code),
            ("cost_center", dims.cost_center),
            ("profit_center", dims.profit_center),
            ("doc_type", dims.document_type),
        ]
    ]
    return {row["dim"]: row["n"] for row in reduce(DataFrame.unionByName, parts).collect()}


def synthesize_documents(
    spark: SparkSession, dims: Dimensions, n: int, seed: int = 42
) -> DataFrame:
    """n documents in the posting-documents schema, numbered 1..n."""
    sizes = dimension_sizes(dims)
    if min(sizes.values()) == 0:
        raise ValueError(f"cannot draw from an empty dimension: {sizes}")
    calendar = dims.calendar
    doc = F.col("doc_id")
    drawn = spark.range(1, n + 1).select(
        F.col("id").alias("doc_id"),
        (pick(seed, "company", doc, sizes["company"]) + 1).alias("company_code_key"),
        (pick(seed, "cost_center", doc, sizes["cost_center"]) + 1).alias("cost_center_key"),
        (pick(seed, "profit_center", doc, sizes["profit_center"]) + 1).alias("profit_center_key"),
        (pick(seed, "doc_type", doc, sizes["doc_type"]) + 1).alias("doc_type_key"),
        F.add_months(
            F.lit(calendar.start), pick(seed, "period", doc, calendar.months).cast("int")
        ).alias("month_start"),
    )
    coded = (
        drawn.join(dims.company_code.select("company_code_key", "company_code", "currency"), "company_code_key")
        .join(dims.cost_center.select("cost_center_key", "cost_center"), "cost_center_key")
        .join(dims.profit_center.select("profit_center_key", "profit_center"), "profit_center_key")
        .join(dims.document_type.select("doc_type_key", "doc_type"), "doc_type_key")
    )
    month_start = F.col("month_start")
    day_offset = pick(seed, "day", doc, F.dayofmonth(F.last_day(month_start)))
    raw = to_cents(lognormal(seed, "amount", doc, 8.0, 2.0).cast("decimal(28,8)"))
    base = F.when(raw > F.lit(POSTING_CAP), F.lit(POSTING_CAP)).otherwise(raw)
    local_rate = (F.lit(11200) + pick(seed, "fx_rate", doc, 601)).cast("decimal(9,4)") / 10000
    usd_rate = (F.lit(10500) + pick(seed, "usd_rate", doc, 1001)).cast("decimal(9,4)") / 10000
    reference = F.when(
        uniform(seed, "reference_present", doc) < REFERENCE_SHARE,
        F.concat(F.lit("REF"), (F.lit(100000) + pick(seed, "reference", doc, 900000)).cast("string")),
    )
    posting_date = F.date_add(month_start, day_offset.cast("int"))
    documents = coded.select(
        "doc_id",
        "company_code",
        "cost_center",
        "profit_center",
        "doc_type",
        posting_date.alias("posting_date"),
        base.cast(schemas.MONEY).alias("base_amount"),
        F.when(F.col("currency") == LOCAL_RATE_CURRENCY, local_rate)
        .otherwise(F.lit(1))
        .cast(schemas.RATE)
        .alias("fx_rate"),
        usd_rate.cast(schemas.RATE).alias("usd_rate"),
        choose(TAX_CODES, seed, "tax_code", doc).alias("tax_code"),
        reference.alias("reference"),
        choose(HEADER_TEXTS, seed, "header_text", doc).alias("document_header_text"),
        choose(CREATORS, seed, "created_by", doc).alias("created_by"),
        posting_date.cast("timestamp").alias("entered_at"),
    )
    return documents
