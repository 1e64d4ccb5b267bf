"""Writing warehouse tables.

Tables are folders, of Parquet files unless a format is given. A full refresh replaces a table; a period
reload replaces only the partitions it touches (dynamic partition
overwrite), so a rerun of the same slice leaves the same table.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, StructField, StructType


#: ``batch_id`` of the rows that batch jobs write; those of a stream have its batch's number from 0.
WHOLE_LOAD = -1


def of_batch(df: DataFrame, batch_id: int = WHOLE_LOAD) -> DataFrame:
    """The rows with their ``batch_id``: the innermost partition of tables that jobs and streams share."""
    return df.withColumn("batch_id", F.lit(batch_id))


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Turns NaN in float columns into NULL, so missing values are stored as NULL."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    return df.select(
        [F.nanvl(df[c], F.lit(None)).alias(c) if c in floats else df[c] for c in df.columns]
    )


def _balanced(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Groups rows by their output partition before a partitioned write.

    The rebalance hint lets adaptive execution split a large partition (a busy
    month) over several tasks and merge small ones, so each output partition
    gets a few well-sized files instead of one file per task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def replace_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, *, fmt: str = "parquet", options: dict[str, str] | None = None,
    grouped: bool = False,
) -> None:
    """Replaces the whole table at ``path``, in any format that Spark writes to files.

    Rows that are ``grouped`` by their output partition already are written as they are.
    """
    writer = _balanced(normalize_nulls(df), None if grouped else partition_by).write.mode("overwrite").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], *, grouped: bool = False) -> None:
    """Replaces only the partitions present in ``df``; other partitions stay untouched.

    Rows that are ``grouped`` by their output partition already are written as they are.
    """
    (
        _balanced(normalize_nulls(df), None if grouped else partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def append_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, *, fmt: str = "parquet", options: dict[str, str] | None = None
) -> int:
    """Appends ``df`` and returns the number of rows written, counted during the write."""
    observed = Observation(f"append-{uuid.uuid4().hex}")
    counted = _balanced(normalize_nulls(df), partition_by).observe(
        observed, F.count(F.lit(1)).alias("rows")
    )
    writer = counted.write.mode("append").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(observed.get["rows"])


def _on_file_system(spark: SparkSession, path: str):
    """The path and its file system, which may be remote."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, path: str) -> bool:
    """True if a folder or file exists at ``path`` on its file system."""
    hadoop_path, fs = _on_file_system(spark, path)
    return bool(fs.exists(hadoop_path))


@contextmanager
def stored_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as a table in a fresh shared folder, which is removed again at the end of the block."""
    spark = df.sparkSession
    path = shared_folder(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        hadoop_path, fs = _on_file_system(spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def not_yet_stored(arrived: DataFrame, tables: list[DataFrame | None], key: str) -> Iterator[DataFrame]:
    """The rows of ``arrived`` whose ``key`` is in none of the ``tables``; None stands for one that isn't there yet.

    Only keys are shuffled to find those that are stored already. They are few
    as a rule and are kept in a table for the length of the block, so that Spark
    knows their size and need not shuffle the whole rows to leave them out.
    """
    keys = [table.select(key) for table in tables if table is not None]
    if not keys:
        yield arrived
        return
    repeated = reduce(DataFrame.unionByName, keys).join(arrived.select(key), key, "left_semi")
    with stored_for_now(repeated, "already-stored") as known:
        yield arrived.join(known, key, "left_anti")


def read_written(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Reads back a table written here, with its columns in schema order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select([f.name for f in schema.fields])


def read_earlier_loads(spark: SparkSession, path: str, schema: StructType, batch_id: int) -> DataFrame | None:
    """What batch jobs and a stream's batches before ``batch_id`` wrote to a table, or None if there is no table yet."""
    if not table_exists(spark, path):
        return None
    schema = StructType([*schema.fields, StructField("batch_id", IntegerType())])
    return spark.read.schema(schema).parquet(path).where(F.col("batch_id") < batch_id)


def read_whole_loads(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The rows that batch jobs wrote to a shared table, or None if there is no table yet."""
    return read_earlier_loads(spark, path, schema, WHOLE_LOAD + 1)


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    A cluster points it at storage that every executor can reach. Only a
    local-mode session without one, where driver and executors share a
    machine, gets a new local temporary folder.
    """
    context = spark.sparkContext
    base = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir or pass an explicit output path"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerspark-"))
        base = context.getCheckpointDir()
    elif not context.getCheckpointDir():
        context.setCheckpointDir(base)
    return base.rstrip("/")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the session's shared checkpoint folder."""
    return f"{checkpoint_folder(spark)}/{name}-{uuid.uuid4().hex}"
