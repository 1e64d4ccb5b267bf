"""Warehouse dimensions: master tables conformed to the schema, with surrogate keys.

A member's surrogate key is the 1-based position of its code in ascending
code-point order (Spark compares strings by their UTF-8 bytes, which is the
same order), so keys run 1..n without gaps. A full load numbers all members
anew and reloads the fact with them. Where the fact stays, new members are
added behind the others instead (``extended_dimension``).

Numbering is distributed: the table is range-partitioned by code, each
range counts its rows, the counts become offsets (a running sum over one
row per range), and a row's key is its range's offset plus its rank within
the range. No task ever holds more than one range, however large the
master table grows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark import schemas
from ledgerspark.functions.calendar import FiscalCalendar, fiscal_period, month_name
from ledgerspark.model import Dimensions, MasterData
from ledgerspark.sources.sinks import checkpoint_folder


class MasterDataError(ValueError):
    """Master data that cannot be loaded: a NULL or repeated code, or a missing account."""


@dataclass(frozen=True)
class DimensionSpec:
    table: str
    code: str
    key: str
    schema: StructType


COMPANY_CODE = DimensionSpec("dim_company_code", "company_code", "company_code_key", schemas.DIM_COMPANY_CODE)
GL_ACCOUNT = DimensionSpec("dim_gl_account", "gl_account", "gl_account_key", schemas.DIM_GL_ACCOUNT)
COST_CENTER = DimensionSpec("dim_cost_center", "cost_center", "cost_center_key", schemas.DIM_COST_CENTER)
PROFIT_CENTER = DimensionSpec("dim_profit_center", "profit_center", "profit_center_key", schemas.DIM_PROFIT_CENTER)
DOCUMENT_TYPE = DimensionSpec("dim_document_type", "doc_type", "doc_type_key", schemas.DIM_DOCUMENT_TYPE)


def key_problems(master: DataFrame, code: str) -> DataFrame:
    """One row: ``rows`` in the table and ``offending`` rows whose code is NULL or repeated."""
    per_code = master.groupBy(code).agg(F.count(F.lit(1)).alias("n"))
    bad = F.col(code).isNull() | (F.col("n") > 1)
    return per_code.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(bad, F.col("n"))), F.lit(0)).cast("bigint").alias("offending"),
    )


def check_natural_key(master: DataFrame, spec: DimensionSpec) -> None:
    """Raises MasterDataError unless the code is non-NULL and unique."""
    found = key_problems(master, spec.code).first()
    if found["offending"]:
        raise MasterDataError(
            f"{spec.table}: {found['offending']} rows have a NULL or repeated {spec.code}"
        )


def numbered_codes(tables: dict[str, DataFrame]) -> DataFrame:
    """Every code of several tables, given as one column each: ``table``, ``code`` and ``key``.

    The key is the 1-based position of the code in its table in ascending
    order. All codes are range-partitioned together, into as many ranges as the
    inputs have partitions, and stored with their range: range boundaries come
    from a sample, so counts and ranks must see the same ones. Offsets are a
    running sum over the counts, one row per table and range, and each code
    adds its rank inside its own range.
    """
    codes = reduce(DataFrame.unionByName, (df.select(F.lit(t).alias("table"), F.col(df.columns[0]).alias("code")) for t, df in tables.items()))
    checkpoint_folder(codes.sparkSession)
    parts = max(df.rdd.getNumPartitions() for df in tables.values())
    ranged = codes.repartitionByRange(max(1, parts), "table", "code").withColumn("range", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("table", "range").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("table").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("table", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    rank = F.row_number().over(Window.partitionBy("table", "range").orderBy("code"))
    keys = ranged.withColumn("rank", rank).join(offsets, ["table", "range"])
    # every load joins these keys several times, so they are stored too
    return keys.select("table", "code", (F.col("offset") + F.col("rank")).cast("bigint").alias("key")).checkpoint()


def ordinal_keys(df: DataFrame, code: str, key: str) -> DataFrame:
    """Adds ``key``: the 1-based position of each row's unique ``code`` in ascending order."""
    keys = numbered_codes({code: df.select(code)})
    return df.join(keys.select(F.col("code").alias(code), F.col("key").alias(key)), code)


def with_surrogate_key(master: DataFrame, spec: DimensionSpec, keys: DataFrame | None = None) -> DataFrame:
    """The master rows unchanged, led by their key: by default their 1-based position in code order.

    ``keys`` has keys given before, by ``table`` and ``code``.
    """
    if keys is None:
        keyed = ordinal_keys(master, spec.code, spec.key)
    else:
        own = keys.where(F.col("table") == spec.table).select(F.col("code").alias(spec.code), F.col("key").alias(spec.key))
        keyed = master.join(own, spec.code)
    return keyed.select([f.name for f in spec.schema.fields])


def extended_dimension(stored: DataFrame, master: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The dimension after its master table changed, with every key that was given before.

    New members get the keys after the largest one, in code order. Members that
    both sides have take the master's columns; those that the master lacks stay
    as they are, as ledger lines may refer to them.
    """
    check_natural_key(master, spec)
    columns = [f.name for f in spec.schema.fields]
    last = stored.agg(F.coalesce(F.max(spec.key), F.lit(0)).alias("last"))
    new = ordinal_keys(master.join(stored, spec.code, "left_anti"), spec.code, spec.key).join(last)
    new = new.withColumn(spec.key, F.col(spec.key) + F.col("last")).select(columns)
    known = master.join(stored.select(spec.code, spec.key), spec.code).select(columns)
    return known.unionByName(new).unionByName(stored.join(master, spec.code, "left_anti").select(columns))


def conform_dimension(master: DataFrame, spec: DimensionSpec, validate: bool = True) -> DataFrame:
    if validate:
        check_natural_key(master, spec)
    return with_surrogate_key(master, spec)


def dim_company_code(company_codes: DataFrame, validate: bool = True) -> DataFrame:
    return conform_dimension(company_codes, COMPANY_CODE, validate)


def dim_gl_account(gl_accounts: DataFrame, validate: bool = True) -> DataFrame:
    return conform_dimension(gl_accounts, GL_ACCOUNT, validate)


def dim_cost_center(cost_centers: DataFrame, validate: bool = True) -> DataFrame:
    return conform_dimension(cost_centers, COST_CENTER, validate)


def dim_profit_center(profit_centers: DataFrame, validate: bool = True) -> DataFrame:
    return conform_dimension(profit_centers, PROFIT_CENTER, validate)


def dim_document_type(document_types: DataFrame, validate: bool = True) -> DataFrame:
    return conform_dimension(document_types, DOCUMENT_TYPE, validate)


def dim_fiscal_period(spark: SparkSession, calendar: FiscalCalendar) -> DataFrame:
    """One row per month of the calendar, keyed 1..n in (fiscal_year, fiscal_period) order."""
    months = spark.range(calendar.months)
    start = F.add_months(F.lit(calendar.start), F.col("id").cast("int"))
    periods = months.select((F.col("id") + 1).alias("fiscal_period_key"), start.alias("start"))
    return periods.select(
        "fiscal_period_key",
        F.year("start").cast("string").alias("fiscal_year"),
        fiscal_period(F.col("start")).alias("fiscal_period"),
        F.col("start").alias("posting_date"),
        F.year("start").alias("calendar_year"),
        F.month("start").alias("calendar_month"),
        F.quarter("start").alias("calendar_quarter"),
        month_name(F.col("start")).alias("month_name"),
        F.col("start").alias("period_start_date"),
        F.last_day("start").alias("period_end_date"),
    )


def build_dimensions(
    spark: SparkSession,
    master: MasterData,
    calendar: FiscalCalendar | None = None,
    validate: bool = True,
) -> Dimensions:
    """All six dimensions; raises MasterDataError when a code is NULL or repeated."""
    calendar = calendar or FiscalCalendar()
    tables = master_tables(master)
    if validate:
        for spec, table in tables.items():
            check_natural_key(table, spec)
    keys = numbered_codes({spec.table: table.select(spec.code) for spec, table in tables.items()})
    return dimensions_of({spec: with_surrogate_key(table, spec, keys) for spec, table in tables.items()}, spark, calendar)


def master_tables(master: MasterData) -> dict[DimensionSpec, DataFrame]:
    return {
        COMPANY_CODE: master.company_codes,
        GL_ACCOUNT: master.gl_accounts,
        COST_CENTER: master.cost_centers,
        PROFIT_CENTER: master.profit_centers,
        DOCUMENT_TYPE: master.document_types,
    }


def dimensions_of(tables: dict[DimensionSpec, DataFrame], spark: SparkSession, calendar: FiscalCalendar) -> Dimensions:
    """Dimensions from their five tables, and the calendar's periods."""
    return Dimensions(
        company_code=tables[COMPANY_CODE],
        gl_account=tables[GL_ACCOUNT],
        cost_center=tables[COST_CENTER],
        profit_center=tables[PROFIT_CENTER],
        document_type=tables[DOCUMENT_TYPE],
        fiscal_period=dim_fiscal_period(spark, calendar),
        calendar=calendar,
    )
