"""Fixed-schema access to the source feeds.

A source folder holds one Parquet table per feed, named ``<table>.parquet``.
Every read applies the table's declared schema, so column types never
depend on inference and only the columns a query uses are scanned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerspark.model import MasterData
from ledgerspark.schemas import SOURCE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Reads a table in any Spark format with a fixed schema; names come back lower-case.

    Parquet is the default. Any other DataFrameReader format works the same way,
    for example ``fmt="jdbc"`` with ``url``/``dbtable`` and ``partitionColumn``
    options for a parallel database read.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "jdbc":
        df = reader.load()
        df = df.select([df[c].alias(c.lower()) for c in df.columns])
        return df.select([df[f.name].cast(f.dataType) for f in schema.fields])
    return reader.schema(schema).load(path)


@dataclass(frozen=True)
class SourceTables:
    """The source feeds of one folder, each read on demand with its schema."""

    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, table_path(self.root, name), SOURCE_SCHEMAS[name])

    @property
    def company_codes(self) -> DataFrame:
        return self.read("company_codes")

    @property
    def gl_accounts(self) -> DataFrame:
        return self.read("gl_accounts")

    @property
    def cost_centers(self) -> DataFrame:
        return self.read("cost_centers")

    @property
    def profit_centers(self) -> DataFrame:
        return self.read("profit_centers")

    @property
    def document_types(self) -> DataFrame:
        return self.read("document_types")

    @property
    def posting_documents(self) -> DataFrame:
        return self.read("posting_documents")

    @property
    def journal_lines(self) -> DataFrame:
        return self.read("journal_lines")

    def master(self) -> MasterData:
        return MasterData(
            company_codes=self.company_codes,
            gl_accounts=self.gl_accounts,
            cost_centers=self.cost_centers,
            profit_centers=self.profit_centers,
            document_types=self.document_types,
        )
