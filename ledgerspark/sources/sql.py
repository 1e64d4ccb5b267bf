"""Caller SQL over the ledger tables."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: dict[str, DataFrame]) -> None:
    """Registers each DataFrame as a session temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_query(
    spark: SparkSession,
    sql: str,
    args: dict[str, Any] | list[Any] | None = None,
    tables: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Runs any SQL with bound parameters and lower-cases the result's column names.

    Named markers (``:name``) take a dict, positional markers (``?``) a list.
    ``tables`` are registered as temporary views first.
    """
    if tables:
        register_views(tables)
    df = spark.sql(sql, args=args) if args else spark.sql(sql)
    return df.toDF(*[c.lower() for c in df.columns])


def query_scalar(df: DataFrame) -> Any:
    """The first column of the first row, or None when there is no row."""
    row = df.first()
    return None if row is None else row[0]
