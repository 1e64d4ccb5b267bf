"""Connected components of a graph held as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.sources.sinks import checkpoint_folder


def _to_smallest(links: DataFrame, *, larger: bool) -> DataFrame:
    """Links each node's larger neighbours, or itself and its smaller ones, to the smallest of them."""
    if larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("first")).checkpoint()
    met = links.join(smallest, "a")
    if larger:
        moved = met.where("b > a").select(F.col("b").alias("a"), F.col("first").alias("b"))
    else:
        moved = met.select(F.col("b").alias("a"), F.col("first").alias("b")).unionByName(
            smallest.select("a", F.col("first").alias("b"))
        )
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For each linked node ``a`` but the smallest of its component, that smallest node ``b``.

    ``links`` has pairs of different ids (a, b). Star contraction needs about
    log(n) rounds even for long chains; each round ends in a checkpoint.
    """
    checkpoint_folder(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links
        before = state
        links = _to_smallest(_to_smallest(links, larger=True), larger=False).checkpoint()
