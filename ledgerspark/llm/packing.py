"""Packing of tokenized documents into training sequences of a fixed length.

Best-fit decreasing treats documents of one length alike. So the plan needs only
the number of pieces of each length: at most ``capacity`` numbers, whatever the
size of the corpus. The pieces then look up their places by length and rank.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tiktoken import Encoding

from ledgerspark.llm.words import batches_of_texts
from ledgerspark.sources.sinks import checkpoint_folder

#: Separates documents in a sequence.
END_OF_DOCUMENT = 0

#: Pieces of one length that are ranked together.
PIECES_PER_BUCKET = 50_000


#: How a byte-level tokenizer cuts a text into parts that share no token.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _bytes_of_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin characters stand for their own code, and all other bytes take
    the characters from 256 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = sorted(set(range(0x100)) - visible)
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def load_tokenizer(path: str) -> Encoding:
    """The byte-level tokenizer in a JSON file of the tokenizers library, as a faster encoder with the same ids.

    Its merges have to be numbered in their order, as is usual.
    """
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    model, plain = described["model"], {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    merged = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
    ids = [model["vocab"][m.replace(" ", "")] for m in merged]
    if described["normalizer"] or not plain.items() <= described["pre_tokenizer"].items() or ids != sorted(ids):
        raise ValueError(f"{path} is no plain byte-level tokenizer")
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    characters = _bytes_of_characters()
    ranks = {bytes(characters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return Encoding(path, pat_str=PARTS, mergeable_ranks=ranks, special_tokens=special)


_tokenizers: dict[str, Encoding] = {}


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, *, doc_id: str = "doc_id", text: str = "text", with_ids: bool = False
) -> DataFrame:
    """One row for each piece of each tokenized document.

    ``tokenizer`` is the path of a tokenizer file; its special tokens count as
    such in a text too. A document is its token ids and END_OF_DOCUMENT, so a null
    or empty text is one token long. Only documents beyond ``capacity`` are cut: all pieces but
    the first then have that length. Columns: the id, ``piece``, ``start``,
    ``length``, ``ids_crc32`` and, ``with_ids``, the token ids themselves as ``ids``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _tokenizers.get(tokenizer) or _tokenizers.setdefault(tokenizer, load_tokenizer(tokenizer))
        for batch in batches:
            for part in batches_of_texts(batch, "text", 2 << 20):
                rows, pieces, tokens = [], [], []
                for row, whole in enumerate(part.column("text").to_pylist()):
                    ids = np.append(encoding.encode_to_numpy(whole or "", allowed_special="all"), END_OF_DOCUMENT).astype("<u4")
                    n = len(ids)
                    if with_ids:
                        tokens.append(ids)
                    first = n % capacity or capacity
                    bounds = [0, *range(first, n + 1, capacity)]
                    for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                        rows.append(row)
                        pieces.append((k, a, b - a, zlib.crc32(ids[a:b])))
                k, start, length, crc = zip(*pieces, strict=True)
                columns = [
                    part.column("id").take(pa.array(rows)),
                    pa.array(k, pa.int32()),
                    *(pa.array(x, pa.int64()) for x in (start, length, crc)),
                ]
                if with_ids:  # pieces follow each other as their documents do
                    ends = np.cumsum([0, *length], dtype=np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(tokens).astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    schema = T.StructType(
        [
            T.StructField(doc_id, docs.schema[doc_id].dataType),
            T.StructField("piece", T.IntegerType()),
            *(T.StructField(x, T.LongType()) for x in ("start", "length", "ids_crc32")),
            *([T.StructField("ids", T.ArrayType(T.IntegerType()))] if with_ids else []),
        ]
    )
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(cut, schema)


class OpenBins:
    """Runs of equally filled bins by the room they have left.

    A segment tree over the possible rooms finds the tightest bin that still
    holds a length in logarithmic time.
    """

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << (capacity + 1).bit_length()
        self.some = [False] * (2 * self.leaves)
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.some[node] = bool(self.runs.get(room))
        while node > 1:
            node //= 2
            self.some[node] = self.some[2 * node] or self.some[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        """Opens ``count`` bins from number ``first`` on, each with this room."""
        if room and count:
            self.runs.setdefault(room, []).append((first, count))
            self._mark(room)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Room, first number and count of a run of the tightest bins that hold ``length``."""
        node = length + self.leaves
        while not self.some[node]:
            while node % 2:  # a right child has nothing further right below its parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.some[2 * node] else 2 * node + 1
        room = node - self.leaves
        first, count = self.runs[room].pop()
        self._mark(room)
        return room, first, count


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places all pieces, longest first, each in the tightest bin that holds it.

    ``counts`` has the number of pieces of each length. A row (length, rank,
    bin, per_bin, offset) places the pieces of that length from this rank on:
    ``per_bin`` of them in each bin from ``bin`` on, side by side from
    ``offset``. Each step leaves a bin less than half its room, so a plan has
    fewer than ``capacity * log2(capacity)`` rows times a small constant.
    """
    bins, plan, opened = OpenBins(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            found = bins.take(length)
            if found is None:
                room, first, count = capacity, opened, -(-left // (capacity // length))
                opened += count
            else:
                room, first, count = found
            each = room // length
            used = min(count, -(-left // each))
            placed = min(left, used * each)
            in_last = placed - (used - 1) * each
            plan.append((length, rank, first, each, capacity - room))
            bins.add(room - each * length, first, used - 1)
            bins.add(room - in_last * length, first + used - 1, 1)
            bins.add(room, first + used, count - used)
            rank, left = rank + placed, left - placed
    return plan


def pack(pieces: DataFrame, capacity: int, *, keys: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces that have a ``length`` up to ``capacity``.

    The sequences are those of best-fit decreasing over all pieces at once, and
    gapless from offset 0. Ties between equally long pieces fall by a hash of
    ``keys``, which tell the pieces apart. An empty input stays empty. Columns of
    these names are replaced.
    """
    checkpoint_folder(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    rows = pieces.count()
    buckets = rows // PIECES_PER_BUCKET + 1
    pieces = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    sizes = pieces.groupBy("length", "_bucket").agg(F.count("*").alias("_rows")).checkpoint()
    counts = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("_rows")).collect()}
    plan = np.array(best_fit_decreasing(counts, capacity), np.int64).reshape(-1, 5)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        "length", "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")
    )
    within = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy(*keys))
    ranked = pieces.withColumn("_rank", within - 1).join(sizes, ["length", "_bucket"])
    ranked = ranked.select(
        *(c for c in pieces.columns if c != "_bucket"), (F.col("_rank") + F.col("_before")).alias("_rank")
    )
    places = [T.StructField(x, T.LongType()) for x in ("sequence_id", "offset")]
    schema = T.StructType([f for f in ranked.schema if f.name != "_rank"] + places)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # ranks stay far below 2**42, so one number orders the rows by length and rank
        starts = (plan[:, 0] << 42) + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(x).to_numpy() for x in ("length", "_rank"))
            step = plan[np.searchsorted(starts, (length << 42) + rank, "right") - 1]
            nth = rank - step[:, 1]
            columns = [c for name, c in zip(batch.schema.names, batch.columns, strict=True) if name != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(step[:, 2] + nth // step[:, 3]), pa.array(step[:, 4] + nth % step[:, 3] * length)],
                names=schema.names,
            )

    return ranked.mapInArrow(placed, schema)
