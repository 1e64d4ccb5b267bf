"""Shared pieces of the streaming loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerspark.sources.sinks import of_batch, read_written, replace_partitions


def read_landing(
    spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """A stream of the Parquet files landing in ``landing_dir``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def write_batch(df: DataFrame, path: str, batch_id: int, within: tuple[str, ...] = (), *, grouped: bool = False) -> None:
    """Writes one micro-batch's rows, replacing whatever an earlier try of it wrote.

    ``within`` names the table's outer partition columns, by which the rows may be ``grouped`` already.
    """
    replace_partitions(of_batch(df, batch_id), path, [*within, "batch_id"], grouped=grouped)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Everything the stream has written to ``path``, in the table's columns."""
    return read_written(spark, path, schema)
