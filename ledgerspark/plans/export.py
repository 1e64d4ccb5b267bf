"""Export of the loaded ledger as delimited text files that lose nothing.

Files are tab-separated with a header line, one folder per fiscal year. In
text columns a backslash and a letter stand for characters that would break a
line or a column: ``\\b`` a backslash, ``\\t`` a tab, ``\\n`` and ``\\r`` line
breaks, ``\\z`` a zero character. ``\\N`` is NULL, which an empty text is not. A
record never spans lines, so large files can be split between tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ledgerspark import schemas
from ledgerspark.functions.calendar import fiscal_period, fiscal_year
from ledgerspark.model import Dimensions
from ledgerspark.plans.warehouse import Warehouse, load_ledger
from ledgerspark.sources.sinks import replace_table
from ledgerspark.sources.tables import SourceTables, read_table

#: Escapes of the characters that have one; the backslash comes first when writing and last when reading.
ESCAPES = [("\\", "\\b"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"), ("\0", "\\z")]

CSV_OPTIONS = {
    "header": "true",
    "sep": "\t",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


class ExportError(RuntimeError):
    """The exported files do not hold what the ledger holds."""


def _text_columns(df: DataFrame, change) -> DataFrame:
    return df.select([change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema.fields])


def _escaped(text: Column) -> Column:
    return reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), ESCAPES, text)


def _unescaped(text: Column) -> Column:
    return reduce(lambda t, e: F.replace(t, F.lit(e[1]), F.lit(e[0])), reversed(ESCAPES), text)


def write_delimited(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replaces the text files at ``path``, apart by the columns ``partition_by``.

    Each task writes its own rows, so a stored ledger is not shuffled again.
    """
    replace_table(_text_columns(df, _escaped), path, partition_by, fmt="csv", options=CSV_OPTIONS, grouped=True)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads text files that ``write_delimited`` wrote, with their columns in the order of ``schema``."""
    options = CSV_OPTIONS | {"mode": "FAILFAST", "enforceSchema": "false"}
    return _text_columns(read_table(spark, path, schema, "csv", options).select(schemas.column_names(schema)), _unescaped)


def fingerprint(df: DataFrame) -> tuple:
    """Number of rows and two sums of row hashes: equal for equal rows in any order, whatever their number."""
    sums = [F.sum(F.xxhash64(F.lit(seed), *df.columns).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(df.agg(F.count(F.lit(1)), *sums).first())


def ledger_lines(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Loaded lines in the columns of the export, with codes and names in the place of keys."""
    lookups = [
        (dims.company_code, "company_code_key", ["company_code", "company_name"]),
        (dims.gl_account, "gl_account_key", ["gl_account", "gl_account_name"]),
        (dims.cost_center, "cost_center_key", ["cost_center"]),
        (dims.profit_center, "profit_center_key", ["profit_center"]),
        (dims.document_type, "doc_type_key", ["doc_type"]),
    ]
    for dim, key, names in lookups:
        fact = fact.join(dim.select(key, *names), key, "left")
    day = F.col("posting_date")
    fact = fact.withColumn("fiscal_year", fiscal_year(day)).withColumn("fiscal_period", fiscal_period(day))
    return fact.select(schemas.column_names(schemas.EXPORTED_LINES))


def export_lines(lines: DataFrame, path: str) -> DataFrame:
    """Writes ledger lines as text files per fiscal year and returns them as read back.

    Raises ExportError if the files don't hold exactly the given lines. The
    comparison adds up hashes where the rows are, so no line is moved for it.
    """
    write_delimited(lines, path, ["fiscal_year"])
    found = read_delimited(lines.sparkSession, path, schemas.EXPORTED_LINES)
    if fingerprint(found) != fingerprint(lines):
        raise ExportError(f"the files at {path} differ from the ledger")
    return found


def export_ledger(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Loads the ledger and exports it to ``ledger_export`` in the warehouse, proven to read back unchanged."""
    warehouse = Warehouse(spark, warehouse_dir)
    src = SourceTables(spark, source_dir)
    dims = load_ledger(src.journal_lines, src.master(), warehouse.root)
    fact = warehouse.read("fact_journal_line", schemas.FACT_JOURNAL_LINE)
    return export_lines(ledger_lines(fact, dims), warehouse.path("ledger_export"))
