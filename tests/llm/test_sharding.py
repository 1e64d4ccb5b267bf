import pytest
from pyspark.sql import functions as F

from ledgerspark.llm.sharding import shard_evenly


@pytest.mark.parametrize("rows", [1, 23, 1000, 50_001])
def test_shards_differ_by_one_row_and_slots_have_no_gaps(spark, rows):
    sharded = shard_evenly(spark.range(rows), "id", 24)
    sizes = sharded.groupBy("shard").agg(
        F.count("*").alias("n"), F.min("slot").alias("low"), F.max("slot").alias("high"), F.count_distinct("slot").alias("slots")
    ).toPandas()
    assert sharded.select("id").distinct().count() == sizes.n.sum() == rows
    assert (sizes.low == 0).all() and (sizes.high == sizes.n - 1).all() and (sizes.slots == sizes.n).all()
    assert sizes.n.max() - (sizes.n.min() if len(sizes) == 24 else 0) <= 1


def test_another_shard_moves_few_rows(spark):
    before = shard_evenly(spark.range(40_000), "id", 20)
    after = shard_evenly(spark.range(40_000), "id", 21)
    moved = before.join(after.withColumnRenamed("shard", "now"), "id").where("shard != now").count()
    assert moved < 40_000 * 0.3  # a twentieth has to move; random shards would move nearly all


def test_odd_rows(spark):
    rows = [(None, "x", 5), (None, None, 6), (1, "", 7), (1, "", 7), (2, "y", None)]
    df = spark.createDataFrame(rows, "id long, text string, shard int")
    got = shard_evenly(df, "id", 3)
    assert got.columns == ["id", "text", "shard", "slot"]
    assert sorted(r["count"] for r in got.groupBy("shard").count().collect()) == [1, 2, 2]
    assert shard_evenly(df.limit(0), "id", 3).count() == 0
