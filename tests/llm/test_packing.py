import os
import zlib

import numpy as np
from pyspark.sql import functions as F

from ledgerspark.llm.packing import best_fit_decreasing, pack, token_pieces

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def one_by_one(lengths, capacity):
    """Best-fit decreasing, document by document: the number of bins."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - n)
    return len(rooms)


def test_plan_opens_as_many_bins_as_placing_one_by_one():
    rng = np.random.default_rng(1)
    for capacity in (1, 7, 64, 100):
        lengths = rng.integers(1, capacity + 1, 300)
        counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True))
        used = {}
        plan = best_fit_decreasing(counts, capacity)
        for length, count in counts.items():
            steps = [p for p in plan if p[0] == length]
            for rank in range(count):
                _, start, first, each, offset = max(p for p in steps if p[1] <= rank)
                nth = rank - start
                used.setdefault(first + nth // each, []).append((offset + nth % each * length, length))
        for places in used.values():
            end = 0
            for offset, length in sorted(places):
                assert offset == end
                end += length
            assert end <= capacity
        assert len(used) == one_by_one(lengths.tolist(), capacity)


def test_sequences_hold_each_token_once(spark):
    from tokenizers import Tokenizer

    texts = [None, "", "a", "two  spaces, \n a line\t", "<|endoftext|> as text <|endoftext|>x", " " * 3000 + "y", "it's 12\u00a0%", "naïve 日本語 " * 40, "x" * 500, "same", "same"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    pieces = token_pieces(docs, TOKENIZER, 32).withColumn("offset", F.lit("replaced"))
    packed = pack(pieces, 32).toPandas()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = packed[packed.doc_id == i].sort_values("piece")
        assert pieces.piece.tolist() == list(range(len(pieces)))
        assert (pieces.length[1:] == 32).all()
        assert pieces.length.sum() == len(ids)
        for p in pieces.itertuples():
            assert zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32
    for _, places in packed.sort_values("offset").groupby("sequence_id"):
        assert places.offset.tolist() == [0, *places.length.cumsum()[:-1]]
        assert places.length.sum() <= 32


def test_packs_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(token_pieces(docs, TOKENIZER, 32), 32).count() == 0


def test_many_equal_lengths_share_sequences(spark):
    pieces = spark.range(120_000).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), F.lit(3).cast("long").alias("length"))
    packed = pack(pieces, 10)
    assert packed.select("sequence_id", "offset").distinct().count() == 120_000
    assert packed.agg(F.max("sequence_id"), F.max("offset")).first()[:] == (39_999, 6)
