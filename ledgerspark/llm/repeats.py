"""Removal of passages that occur earlier in the corpus, found by fixed-block anchors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.llm.words import UNSPACED, batches_of_texts, hashed_words, mixed, rolling, utf8, word_bounds

#: Words of a passage that counts as repeated.
WINDOW = 20

#: Words of an indexed block. Every window holds a whole one, wherever it begins.
BLOCK = WINDOW // 2


#: Hashes that one task compares, on average: they bound its memory.
HASHES_PER_RANGE = 1_000_000

#: Bytes of text whose hashes travel together.
TEXT_AT_ONCE = 8 << 20

_PACKED = ["places", "low", "high"]

#: Ranges that hashes are dealt into at least.
LEAST_RANGES = 256

#: Consecutive words by which runs of words are dealt: each goes where its lowest ones belong, often with its neighbours.
DEALT_BY = 5


def _hashes(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(part.column("text"))
    starts, _, hashes = hashed_words(data, offsets, UNSPACED)
    return hashes, word_bounds(starts, offsets)


def _planes(values: np.ndarray) -> bytes:
    """All first bytes of 32-bit values, then all second ones and so on, which compresses small numbers well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _values(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` consecutive values."""
    covered = 1
    while covered < width and len(values):
        step = min(covered, width - covered)
        values, covered = np.minimum(values[:-step], values[step:]), covered + step
    return values


def _dealt(docs: DataFrame, hashed: Callable, ranges: int, width: int) -> DataFrame:
    """Hashes of runs of words dealt into ``ranges``, packed: a row for each range and part of the texts.

    ``hashed`` takes a text's word hashes and hits, and returns the places of
    runs of ``width`` words and their hashes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batches_of_texts(batch, "text", TEXT_AT_ONCE, batch.num_rows):
                words, bounds = _hashes(part)
                hits = part.column("hits") if "hits" in part.schema.names else [None] * part.num_rows
                found = [hashed(words[a:b], h) for a, b, h in zip(bounds, bounds[1:], hits, strict=False)]
                places, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
                lowest = _lowest(rolling(words, DEALT_BY), width - DEALT_BY + 1)
                row = np.repeat(np.arange(part.num_rows), [len(x[0]) for x in found])
                own = mixed(lowest[bounds[row] + places]) % np.uint64(ranges)
                order = np.argsort(own, kind="stable")
                ends = np.searchsorted(own[order], np.arange(ranges + 1))
                rows = []
                for k in np.flatnonzero(np.diff(ends)).tolist():
                    at = order[ends[k] : ends[k + 1]]
                    present, counts = np.unique(row[at], return_counts=True)
                    steps = np.diff(places[at].astype(np.uint32), prepend=np.uint32(0))
                    # blocks only tell where to look, so half of their hashes will do
                    high = (hashes[at] >> np.uint64(32)).astype(np.uint32).tobytes() if width == WINDOW else b""
                    rows.append((k, present, counts, _planes(steps), hashes[at].astype(np.uint32).tobytes(), high))
                if rows:
                    k, present, counts, *packed = zip(*rows, strict=True)
                    offsets = pa.array(np.cumsum([0, *map(len, present)]), pa.int32())
                    ids = part.column("id").take(pa.array(np.concatenate(present)))
                    lists = [pa.ListArray.from_arrays(offsets, x) for x in (ids, pa.array(np.concatenate(counts), pa.int32()))]
                    columns = [pa.array(k, pa.int32()), *lists, *(pa.array(x, pa.binary()) for x in packed)]
                    yield pa.RecordBatch.from_arrays(columns, names=["range", "ids", "counts", *_PACKED])

    lists = [T.StructField("ids", T.ArrayType(docs.schema["id"].dataType)), T.StructField("counts", T.ArrayType(T.IntegerType()))]
    packed = [T.StructField(x, T.BinaryType()) for x in _PACKED]
    return docs.mapInArrow(run, T.StructType([T.StructField("range", T.IntegerType()), *lists, *packed]))


def _chosen(dealt: DataFrame, choose: Callable, key: T.DataType) -> DataFrame:
    """Each document's ``hits``: the places that ``choose`` picks among all runs with equal hashes.

    ``choose`` gets the places in order of hash, document and place, and where
    each hash begins.
    """

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("ids").combine_chunks().flatten()
        ranks = pc.rank(ids, sort_keys="ascending", tiebreaker="dense").to_numpy()
        counts = table.column("counts").combine_chunks().flatten().to_numpy()
        steps, low, high = (table.column(x).to_pylist() for x in _PACKED)
        places = np.concatenate([np.cumsum(_values(p), dtype=np.uint32) for p in steps])
        hashes = np.frombuffer(b"".join(low), np.uint32).astype(np.uint64)
        if any(high):
            hashes |= np.frombuffer(b"".join(high), np.uint32).astype(np.uint64) << np.uint64(32)
        row = np.repeat(np.arange(len(ids)), counts)
        order = np.lexsort((places, ranks[row], hashes))
        ranked = hashes[order]
        begins = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        picked = order[choose(places[order], begins)]
        picked = picked[np.argsort(row[picked], kind="stable")]
        rows, firsts = np.unique(row[picked], return_index=True)
        offsets = pa.array(np.append(firsts, len(picked)), pa.int32())
        hits = pa.ListArray.from_arrays(offsets, pa.array(places[picked].astype(np.int32)))
        return pa.Table.from_arrays([ids.take(pa.array(rows)), hits], names=["id", "hits"])

    schema = T.StructType([T.StructField("id", key), T.StructField("hits", T.ArrayType(T.IntegerType()))])
    found = dealt.groupBy("range").applyInArrow(compare, schema)
    return found.groupBy("id").agg(F.flatten(F.collect_list("hits")).alias("hits"))


def _blocks(words: np.ndarray, hits: None) -> tuple[np.ndarray, np.ndarray]:
    """Every run of BLOCK words. Those at multiples of BLOCK are the index, and all are probes."""
    found = rolling(words, BLOCK)
    return np.arange(len(found)), found


def _anchored(places: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Blocks that occur again and are indexed at one place at least."""
    repeated = np.diff(np.append(begins, len(places))) > 1
    indexed = np.add.reduceat(places % BLOCK == 0, begins) > 0
    return np.flatnonzero(np.repeat(repeated & indexed, np.diff(np.append(begins, len(places)))))


def _extended(words: np.ndarray, hits: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """The windows that hold a hit."""
    windows = rolling(words, WINDOW)
    hit = np.zeros(len(words) + 1, np.int64)
    hit[np.array(hits.as_py() or [], np.int64) + 1] = 1
    so_far = np.cumsum(hit)
    at = np.arange(len(windows))
    at = at[so_far[at + WINDOW - BLOCK + 1] > so_far[at]]
    return at, windows[at]


def _later(places: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """All windows but the first of each hash."""
    return np.delete(np.arange(len(places)), begins)


def drop_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's id, ``n_words``, ``n_removed`` and ``kept``: its text without repeated passages.

    Words are separated by ASCII white space. A word goes if it lies in WINDOW
    consecutive words that also start earlier: in a document with a smaller id,
    or earlier in the same one. All windows are judged on the input. ``kept`` has
    the other words, joined by one space. A null text has no words.

    Hashes of words travel packed, and the texts are shuffled once for both
    steps that need them.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    key = texts.schema["id"].dataType
    # a word and the space after it take two bytes at least, and six are usual
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    ranges = size // (6 * HASHES_PER_RANGE) + LEAST_RANGES
    hits = _chosen(_dealt(texts, _blocks, ranges, BLOCK), _anchored, key)
    windows = _dealt(texts.join(hits, "id", "left"), _extended, ranges, WINDOW)
    later = _chosen(windows, _later, key)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batches_of_texts(batch, "text"):
                rows = []
                for whole, starts in zip(part.column("text").to_pylist(), part.column("hits").to_pylist(), strict=True):
                    words = whole.encode().split()  # for bytes, at ASCII white space only
                    steps = np.zeros(len(words) + 1, np.int64)
                    np.add.at(steps, np.array(starts or [], np.int64), 1)
                    np.add.at(steps, np.array(starts or [], np.int64) + WINDOW, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(steps)[:-1] == 0)] if starts else words
                    rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
                columns = [pa.array(x) for x in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], names=[doc_id, "n_words", "n_removed", "kept"])

    numbers = [T.StructField(x, T.LongType()) for x in ("n_words", "n_removed")]
    schema = T.StructType([T.StructField(doc_id, docs.schema[doc_id].dataType), *numbers, T.StructField("kept", T.StringType())])
    return texts.join(later, "id", "left").mapInArrow(keep, schema)
