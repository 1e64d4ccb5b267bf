"""Data-quality checks: master-data validation, table statistics, the data gate."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.ledger import ASSET, EXPENSE, LIABILITY, REVENUE, display_label
from ledgerspark.model import MasterData

# Statement lines whose first account the posting rules use.
RECEIVABLES = "Receivables"
PAYABLES = "Payables"
PPE = "PPE"
CASH = "Cash"


CODE_CHECKS = [
    ("company_codes", "company_code"),
    ("gl_accounts", "gl_account"),
    ("cost_centers", "cost_center"),
    ("profit_centers", "profit_center"),
    ("document_types", "doc_type"),
]


def _stack(row: DataFrame, names: list[str]) -> DataFrame:
    """Turns a one-row table of offending counts into one (check_name, offending) row per column."""
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("check_name"), F.col(name).cast("bigint").alias("offending"))
                    for name in names
                ]
            )
        )
    )


def validate_master_data(master: MasterData) -> DataFrame:
    """Thirteen checks, one row each: check_name, passed, offending.

    Per master table, offending counts rows whose code is NULL or shared with
    another row. The pool checks need at least one account of each type the
    posting rules draw from, and the first-account checks one account on each
    statement line they post to; offending is 1 when such a check fails.

    The five code checks share one aggregation over the union of the codes,
    so the whole table costs two small shuffles.
    """
    tables = {
        "company_codes": master.company_codes,
        "gl_accounts": master.gl_accounts,
        "cost_centers": master.cost_centers,
        "profit_centers": master.profit_centers,
        "document_types": master.document_types,
    }
    codes = reduce(
        DataFrame.unionByName,
        [tables[name].select(F.lit(name).alias("table"), F.col(code).alias("code")) for name, code in CODE_CHECKS],
    )
    per_code = codes.groupBy("table", "code").agg(F.count(F.lit(1)).alias("n"))
    bad = F.col("code").isNull() | (F.col("n") > 1)
    offending = per_code.agg(
        *[
            F.coalesce(F.sum(F.when((F.col("table") == name) & bad, F.col("n"))), F.lit(0)).alias(name)
            for name, _ in CODE_CHECKS
        ]
    )
    presence = [
        ("pool_revenue", F.col("account_type") == REVENUE),
        ("pool_expense", F.col("account_type") == EXPENSE),
        ("pool_asset", F.col("account_type") == ASSET),
        ("pool_liability", F.col("account_type") == LIABILITY),
        ("first_receivables", F.col("fs_line_item") == RECEIVABLES),
        ("first_payables", F.col("fs_line_item") == PAYABLES),
        ("first_ppe", F.col("fs_line_item") == PPE),
        ("first_cash", F.col("fs_line_item") == CASH),
    ]
    missing = master.gl_accounts.agg(
        *[F.when(F.coalesce(F.max(cond), F.lit(False)), 0).otherwise(1).alias(name) for name, cond in presence]
    )
    checks = _stack(offending, [name for name, _ in CODE_CHECKS]).unionByName(
        _stack(missing, [name for name, _ in presence])
    )
    return checks.select("check_name", (F.col("offending") == 0).alias("passed"), "offending")


def validate_codes(master: MasterData) -> DataFrame:
    """The checks of the five code columns only: what loading posted lines relies on."""
    return validate_master_data(master).where(F.col("check_name").isin([name for name, _ in CODE_CHECKS]))


def failed_checks(checks: DataFrame) -> list[str]:
    """Names of the checks that failed; the check table is 13 rows, so it is collected."""
    return [row["check_name"] for row in checks.where(~F.col("passed")).collect()]


def table_stats(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table, repeated rows counted, with a display label."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table"), "row_count"
        )
        for name, df in tables.items()
    ]
    stats = reduce(DataFrame.unionByName, counts)
    return stats.withColumn("label", display_label(F.col("table")))


def has_data(table: DataFrame) -> DataFrame:
    """One row: whether the table holds at least one row. Reads at most one row."""
    return table.limit(1).agg((F.count(F.lit(1)) > 0).alias("has_data"))
