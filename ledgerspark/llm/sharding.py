"""Sharding by a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The ring's cells: they bound every table below but that of the keys.
CELLS = 1 << 16

#: Points at which each shard stands on the ring.
VIRTUAL_NODES = 128


def _ring(keys: DataFrame, shards: int) -> DataFrame:
    """Each cell with the shard that stands next clockwise."""
    spark = keys.sparkSession
    nodes = spark.range(shards * VIRTUAL_NODES).select(
        F.pmod(F.xxhash64(F.lit("node"), "id"), F.lit(CELLS)).alias("cell"), F.floor(F.col("id") / VIRTUAL_NODES).alias("shard")
    )
    nodes = nodes.groupBy("cell").agg(F.min("shard").alias("shard"))
    clockwise_next = F.last("shard", ignorenulls=True).over(Window.orderBy(F.desc("cell")))
    first = nodes.agg(F.min_by("shard", "cell").alias("first"))
    cells = spark.range(CELLS).withColumnRenamed("id", "cell").join(nodes, "cell", "left")
    # past the last node the ring begins anew
    return cells.join(F.broadcast(first)).select("cell", F.coalesce(clockwise_next, "first").alias("owner"))


def _places(cells: DataFrame, shards: int) -> DataFrame:
    """Where the keys of each cell go, by their rank in it: (cell, low, high, shard, slot).

    A shard takes the keys of its own cells in ring order until it is full. The
    rest go on clockwise to the next free slots; the room of each shard that is
    not full is dealt evenly to its cells. As all slots are taken in the end,
    the k-th overflowing key gets the k-th free slot, counted from the cell
    after which slots never run ahead of keys.
    """
    by_owner = Window.partitionBy("owner")
    so_far = Window.partitionBy("owner").orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)
    all_rows = F.sum("keys").over(Window.partitionBy(F.lit(0)))
    limit = F.floor(all_rows / shards) + (F.col("owner") < all_rows % shards).cast("long")
    filled = (
        cells.withColumn("limit", limit)
        .withColumn("before", F.sum("keys").over(so_far) - F.col("keys"))
        .withColumn("own", F.least(F.sum("keys").over(by_owner), "limit"))
        .withColumn("kept", F.greatest(F.lit(0), F.least("keys", F.col("limit") - F.col("before"))))
        .withColumn("over", F.col("keys") - F.col("kept"))
        .withColumn("nth", F.row_number().over(Window.partitionBy("owner").orderBy("cell")))
        .withColumn("of", F.count("*").over(by_owner))
        .withColumn("free", F.col("limit") - F.col("own"))
        .withColumn("room", F.expr("free * nth div of - free * (nth - 1) div of"))
    )
    turned = filled.withColumn("ahead", F.sum(F.col("over") - F.col("room")).over(Window.orderBy("cell")))
    first = F.min_by("cell", F.struct("ahead", "cell")).over(Window.partitionBy(F.lit(0)))
    turned = turned.withColumn("turn", F.pmod(F.col("cell") - first - 1, F.lit(CELLS)))
    in_turn = Window.orderBy("turn")
    turned = (
        turned.withColumn("over_from", F.sum("over").over(in_turn) - F.col("over"))
        .withColumn("room_from", F.sum("room").over(in_turn) - F.col("room"))
        .withColumn("slot", F.col("own") + F.sum("room").over(Window.partitionBy("owner").orderBy("turn")) - F.col("room"))
    )
    kept = turned.where("kept > 0").select(
        "cell", F.lit(0).cast("long").alias("low"), F.col("kept").alias("high"), F.col("owner").alias("shard"), F.col("before").alias("slot")
    )
    # keys and slots are intervals of one line; cut it wherever either begins
    leaving = turned.where("over > 0").select(
        F.col("over_from").alias("at"), F.struct("cell", "kept", "over_from").alias("key"), F.lit(None).alias("free")
    )
    taking = turned.where("room > 0").select(
        F.col("room_from").alias("at"), F.lit(None).alias("key"), F.struct("owner", "slot", "room_from").alias("free")
    )
    cuts = leaving.unionByName(taking).groupBy("at").agg(F.max("key").alias("key"), F.max("free").alias("free"))
    line = Window.orderBy("at")
    cuts = cuts.select(
        "at",
        F.lead("at").over(line).alias("end"),
        F.last("key", ignorenulls=True).over(line).alias("key"),
        F.last("free", ignorenulls=True).over(line).alias("free"),
    )
    rank = F.col("at") - F.col("key.over_from") + F.col("key.kept")
    moved = cuts.select(
        F.col("key.cell").alias("cell"),
        rank.alias("low"),
        F.coalesce(rank + F.col("end") - F.col("at"), F.lit((1 << 63) - 1)).alias("high"),
        F.col("free.owner").alias("shard"),
        (F.col("free.slot") + F.col("at") - F.col("free.room_from")).alias("slot"),
    )
    return kept.unionByName(moved)


def shard_evenly(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    The numbers of rows of two shards differ by one at most. Rows stay with the
    shard that stands next clockwise on the hash ring unless it is full, so few
    of them move when rows or shards are added. Rows with equal or null keys
    are placed like others; those that share a key follow one another on the
    ring. Columns of the input named ``shard`` or ``slot`` are replaced.
    """
    names = [c for c in df.columns if c not in ("shard", "slot")]
    hashed = df.select(F.struct(*names).alias("row"), F.xxhash64(key).alias("hash"))
    hashed = hashed.withColumn("cell", F.pmod("hash", F.lit(CELLS)))
    counts = df.select(F.pmod(F.xxhash64(key), F.lit(CELLS)).alias("cell")).groupBy("cell").agg(F.count("*").alias("keys"))
    cells = _ring(df, shards).join(counts, "cell", "left").na.fill(0, ["keys"])
    # at most three rows for each of the ring's cells, whatever the input
    places = F.broadcast(_places(cells, shards))
    ranked = hashed.withColumn(
        "rank", (F.row_number().over(Window.partitionBy("cell").orderBy("hash", f"row.{key}")) - 1).cast("long")
    )
    at = (ranked["cell"] == places["cell"]) & (ranked["rank"] >= places["low"]) & (ranked["rank"] < places["high"])
    return ranked.join(places, at).select(
        "row.*", F.col("shard").cast("int").alias("shard"), (F.col("slot") + F.col("rank") - F.col("low")).alias("slot")
    )
