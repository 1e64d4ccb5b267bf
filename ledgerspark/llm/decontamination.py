"""Finds passages of a benchmark in a corpus: SimHash windows, multi-index lookup, exact verification."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.sources.sinks import checkpoint_folder

#: Consecutive words in a shingle.
SHINGLE = 5

#: Least weighted similarity of a window and an item.
SIMILARITY = 0.8

#: First bit and width of the blocks that a 64-bit fingerprint is indexed by.
BLOCKS = [(0, 11), (11, 11), (22, 11), (33, 11), (44, 11), (55, 9)]

#: Bits that may differ in a block. If more differ in each, the distance is beyond RADIUS.
FLIPS = 2
RADIUS = len(BLOCKS) * (FLIPS + 1) - 1

#: Shingles of the benchmark that are broadcast at once.
BROADCAST_ROWS = 1_000_000


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: str) -> Column:
    """A hash for each run of SHINGLE words, in order."""
    starts = F.sequence(F.lit(0), F.size(words) - SHINGLE)
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE))))
    return F.when(F.size(words) >= SHINGLE, hashes)


def _weighted(shingles: str) -> Column:
    """The shingles with a repeated one told apart by its occurrence, so that it weighs as often as it occurs."""
    return F.transform(
        shingles, lambda h, i: F.xxhash64(h, F.size(F.filter(F.slice(shingles, F.lit(1), i), lambda x: x == h)))
    )


def _fingerprints(texts: DataFrame, key: str) -> DataFrame:
    """Adds the SimHash of ``shingles``: each bit is the majority of that bit over the shingles."""
    bits = texts.select(key, F.explode_outer("shingles").alias("h"))
    votes = bits.groupBy(key).agg(*(F.sum(F.getbit("h", F.lit(b)) * 2 - 1).alias(f"v{b}") for b in range(64)))
    joined = reduce(Column.bitwiseOR, (F.when(F.col(f"v{b}") > 0, F.shiftleft(F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long")) for b in range(64)))
    return texts.join(votes.select(key, joined.alias("fingerprint")), key)


def _block(number: int) -> Column:
    first, width = BLOCKS[number]
    return F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1))


def _blocks(texts: DataFrame, *, near: bool) -> DataFrame:
    """A row for each block and its value; if ``near``, also for each value with up to FLIPS other bits."""
    found = []
    for number, (_, width) in enumerate(BLOCKS):
        masks = [m for m in range(1 << width) if m.bit_count() <= FLIPS] if near else [0]
        found.append(F.transform(F.lit(masks).cast("array<long>"), _in_block(number)))
    return texts.withColumn("at", F.explode_outer(F.flatten(F.array(*found)))).select("*", "at.*").drop("at")


def _in_block(number: int) -> Callable[[Column], Column]:
    return lambda mask: F.struct(F.lit(number).alias("block"), _block(number).bitwiseXOR(mask).alias("value"))


def _windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The item-sized windows of the documents that can match an item.

    A window with SIMILARITY to an item of n shingles lacks at most
    n * (1 - SIMILARITY) of them. So one more than that, taken from each item,
    find a shingle of every such window; the place of the shingle in the item
    gives the window's start.
    """
    anchors = items.select(
        F.size("hashes").alias("n"),
        F.slice(
            F.array_sort(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("offset")))),
            F.lit(1),
            F.floor(F.size("hashes") * (1 - SIMILARITY) + 1e-9).cast("int") + 1,
        ).alias("chosen"),
    )
    anchors = anchors.select("n", F.inline("chosen")).distinct().checkpoint()
    parts = anchors.count() // BROADCAST_ROWS + 1
    shingled = docs.select("id", _words("text").alias("words")).select("id", _shingles("words").alias("hashes"))
    # the outer form, as the other one adds a filter that computes the shingles again
    placed = shingled.select("id", "hashes", F.posexplode_outer("hashes").alias("at", "h"))
    start = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
    found = [
        placed.join(F.broadcast(anchors.where(F.pmod("h", F.lit(parts)) == part)), "h").select(
            "id", start.alias("start"), F.slice("hashes", start + 1, F.col("n")).alias("hashes")
        )
        for part in range(parts)
    ]
    return reduce(DataFrame.unionByName, found).withColumn("window", F.xxhash64("hashes"))


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item: str = "text"
) -> DataFrame:
    """A row for each document and benchmark item of which it holds a passage.

    Columns: both ids, the ``similarity`` (weighted share of common shingles, at
    least SIMILARITY) of the best window, and its ``start`` in words. Case,
    punctuation and white space don't count. Null texts, and items of fewer than
    SHINGLE words, match nothing. Windows with the same words are looked up once.
    """
    checkpoint_folder(docs.sparkSession)
    items = benchmark.select(F.col(item_id).alias("item"), _words(item).alias("words"))
    items = items.select("item", _shingles("words").alias("hashes")).where("hashes is not null").checkpoint()
    windows = _windows(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), items).checkpoint()
    texts = windows.select("window", "hashes").dropDuplicates(["window"]).select("window", _weighted("hashes").alias("shingles"))
    known = items.select(F.xxhash64("hashes").alias("same"), "item", _weighted("hashes").alias("shingles"))
    known = _fingerprints(known.dropDuplicates(["same"]), "same").select(
        "same", F.col("fingerprint").alias("of_item"), F.col("shingles").alias("item_shingles"), "fingerprint"
    )
    texts = _fingerprints(texts.checkpoint(), "window").checkpoint()
    near = _blocks(texts.select("window", "fingerprint"), near=False).join(
        _blocks(known.select("same", "fingerprint", "of_item"), near=True).drop("fingerprint"), ["block", "value"]
    )
    near = near.where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("of_item"))) <= RADIUS).select("window", "same").distinct()
    common = F.size(F.array_intersect("shingles", "item_shingles"))
    similarity = common / (F.size("shingles") + F.size("item_shingles") - common)
    matches = (
        near.join(texts.select("window", "shingles"), "window")
        .join(known.select("same", "item_shingles"), "same")
        .select("window", "same", similarity.alias("similarity"))
        .where(F.col("similarity") >= SIMILARITY)
        .join(items.select(F.xxhash64("hashes").alias("same"), "item"), "same")
        .select("window", "item", "similarity")
        .checkpoint()
    )
    best = F.max_by("start", F.struct("similarity", -F.col("start")))
    found = windows.select("id", "start", "window").join(matches, "window").groupBy("id", "item")
    found = found.agg(F.max("similarity").alias("similarity"), best.alias("start"))
    return found.select(F.col("id").alias(doc_id), F.col("item").alias(item_id), "similarity", "start")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no passage of the benchmark."""
    found = find_benchmark_passages(docs, benchmark, doc_id=doc_id, text=text)
    return docs.join(found.select(doc_id).distinct(), doc_id, "left_anti").select(docs.columns)
