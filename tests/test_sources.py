"""Readers, writers and caller SQL."""

import math

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from source_tables import SF0001
from ledgerspark import schemas
from ledgerspark.sources import sinks
from ledgerspark.sources.sql import query_scalar, run_query
from ledgerspark.sources.tables import SourceTables, read_table, table_path


def test_reads_apply_the_fixed_schema(spark):
    df = read_table(spark, table_path(SF0001, "journal_lines"), schemas.JOURNAL_LINES)
    assert df.schema == schemas.JOURNAL_LINES
    assert SourceTables(spark, SF0001).posting_documents.schema == schemas.POSTING_DOCUMENTS


def test_nan_is_stored_as_null(spark, scratch):
    schema = StructType([StructField("name", StringType()), StructField("rate", DoubleType())])
    df = spark.createDataFrame([("a", float("nan")), ("b", 1.5), ("c", None)], schema)
    sinks.replace_table(df, f"{scratch}/t")
    back = {r["name"]: r["rate"] for r in spark.read.parquet(f"{scratch}/t").collect()}
    assert back == {"a": None, "b": 1.5, "c": None}
    assert not any(isinstance(v, float) and math.isnan(v) for v in back.values())


def test_append_counts_what_it_writes(spark, scratch):
    df = spark.range(7).withColumn("part", F.col("id") % 2)
    assert sinks.append_table(df, f"{scratch}/a", ["part"]) == 7
    assert sinks.append_table(df.limit(3), f"{scratch}/a", ["part"]) == 3
    assert spark.read.parquet(f"{scratch}/a").count() == 10


def test_partition_replacement_keeps_other_partitions(spark, scratch):
    path = f"{scratch}/p"
    sinks.replace_table(spark.range(6).withColumn("part", F.col("id") % 3), path, ["part"])
    sinks.replace_partitions(spark.range(100, 102).withColumn("part", F.lit(1)), path, ["part"])
    got = sorted((r["part"], r["id"]) for r in spark.read.parquet(path).collect())
    assert got == [(0, 0), (0, 3), (1, 100), (1, 101), (2, 2), (2, 5)]


def test_query_scalar(spark):
    assert query_scalar(spark.range(3).selectExpr("max(id)")) == 2
    assert query_scalar(spark.range(3).where("id > 5")) is None


def test_run_query_lower_cases_names(spark):
    df = run_query(spark, "SELECT 1 AS One, :x AS Two", {"x": "v"})
    assert df.columns == ["one", "two"] and tuple(df.first()) == (1, "v")


def test_shared_folder_is_fresh_and_under_the_checkpoint_dir(spark):
    a, b = sinks.shared_folder(spark, "x"), sinks.shared_folder(spark, "x")
    assert a != b
    assert a.startswith(spark.sparkContext.getCheckpointDir().rstrip("/"))


def test_table_exists(spark, scratch):
    assert sinks.table_exists(spark, table_path(SF0001, "gl_accounts"))
    assert not sinks.table_exists(spark, f"{scratch}/missing")
