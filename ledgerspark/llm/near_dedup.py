"""Near copies by order MinHash, verified by banded alignment.

A sketch keeps several minimal word shingles in the order of the text, so two
texts share one if they agree in words and in their order: it is sensitive to
edit distance, not only to the set of words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.llm.components import connected_components
from ledgerspark.llm.words import ALPHANUMERIC, batches_of_texts, hashed_words, mixed, rolling, utf8, word_bounds
from ledgerspark.sources.sinks import checkpoint_folder

#: Consecutive words in a shingle.
SHINGLE = 5

#: Sketches of a text, and shingles in each. Of two texts that share 80 % (60 %)
#: of their shingles, about 41 % (13 %) of the sketches agree.
SKETCHES, SHINGLES_EACH = 32, 4

#: Rankings that buckets choose a text by; buckets of the same texts that share a ranking choose the same one.
RANKINGS = 3

#: Least share of words that two near copies have in common, in order.
SIMILARITY = 0.8

#: Pairs that one task aligns: they are few bytes for the work that they take.
PAIRS_PER_TASK = 2000

#: Texts in a block, and about how many bytes of their codes, where blocks of texts are compared with each other.
TEXTS_PER_BLOCK, BYTES_PER_BLOCK = 500, 8 << 20

#: Cells that words are counted in, to rule out texts with too few words in common.
CELLS = 2048

#: Tasks that pairs of blocks are dealt into at most.
MOST_TASKS = 10_000

_SEEDS = mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def _numbered(hashes: np.ndarray) -> np.ndarray:
    """Makes repeated shingles different by their number of occurrence."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    nth = np.empty(len(hashes), np.uint64)
    nth[order] = np.arange(len(hashes)) - np.repeat(first, np.diff(np.append(first, len(hashes))))
    return mixed(hashes + nth)


def sketches(words: np.ndarray) -> np.ndarray:
    """The sketches of a text's word hashes; none if it is shorter than a shingle."""
    shingles = rolling(words, SHINGLE)
    if not len(shingles):
        return shingles
    shingles, found = _numbered(shingles), []
    kept = min(SHINGLES_EACH, len(shingles))
    at_once = max(1, (1 << 20) // len(shingles))
    for k in range(0, SKETCHES, at_once):
        ranks = (shingles ^ _SEEDS[k : k + at_once, None]) * _SEEDS[k : k + at_once, None]
        lowest = np.sort(np.argpartition(ranks, kept - 1, axis=1)[:, :kept], axis=1)
        value = np.zeros(len(lowest), np.uint64)
        for column in shingles[lowest].T:
            value = mixed(value * np.uint64(3) + column)
        found.append(value)
    return np.concatenate(found)


def _sketched(docs: DataFrame) -> DataFrame:
    """id, a hash of all words in order, and the sketches."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batches_of_texts(batch, "text"):
                data, offsets = utf8(part.column("text"))
                starts, _, hashes = hashed_words(data, offsets, ALPHANUMERIC)
                bounds = word_bounds(starts, offsets)
                whole, found = [], []
                for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    own = hashes[a:b]
                    nth = mixed(np.arange(len(own), dtype=np.uint64)) | np.uint64(1)
                    wordless = hashlib.blake2b(data[offsets[i] : offsets[i + 1]].tobytes(), digest_size=8)
                    whole.append(int((own * nth).sum()) if len(own) else int.from_bytes(wordless.digest()))
                    found.append(sketches(own).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.array(whole, np.uint64).view(np.int64)), pa.array(found, pa.list_(pa.int64()))],
                    names=["id", "whole", "sketches"],
                )

    schema = T.StructType([docs.schema["id"], T.StructField("whole", T.LongType()), T.StructField("sketches", T.ArrayType(T.LongType()))])
    return docs.mapInArrow(sketch, schema)


def _word_codes(docs: DataFrame) -> DataFrame:
    """id and the text's words as 16-bit codes, enough to align two texts by."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batches_of_texts(batch, "text"):
                data, offsets = utf8(part.column("text"))
                starts, _, hashes = hashed_words(data, offsets, ALPHANUMERIC)
                bounds, codes = word_bounds(starts, offsets), hashes.astype(np.uint16)
                texts = [codes[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(texts, pa.binary())], names=["id", "codes"])

    return docs.mapInArrow(encode, T.StructType([docs.schema["id"], T.StructField("codes", T.BinaryType())]))


def _common(a: bytes, i: int, b: bytes, j: int) -> int:
    """How many codes agree from code i of a and j of b on."""
    i, j, step, n = 2 * i, 2 * j, 16, 0
    most = min(len(a) - i, len(b) - j)
    while n < most and a[i + n : i + n + step] == b[j + n : j + n + step]:
        n, step = n + step, 2 * step
    while step > 2 and n < most:
        step //= 2
        if a[i + n : i + n + step] == b[j + n : j + n + step]:
            n += step
    return min(n, most) // 2


def edit_distance(a: bytes, b: bytes, limit: int) -> int | None:
    """Insertions, deletions and replacements between two code sequences, or None beyond ``limit``.

    Follows the furthest point on each diagonal for 0, 1, ... edits, within the
    band of diagonals from which ``limit`` edits still lead to the end.
    """
    n, m = len(a) // 2, len(b) // 2
    if abs(n - m) > limit:
        return None
    x, y = np.frombuffer(a, np.uint16), np.frombuffer(b, np.uint16)
    # words that only one text has need an edit each; fewer cells only lower the count
    more = np.bincount(x & 4095, minlength=4096) - np.bincount(y & 4095, minlength=4096)
    if max(more[more > 0].sum(), -more[more < 0].sum()) > limit:
        return None
    x, y, end = x.tolist(), y.tolist(), n - m
    last, middle = [-2] * (2 * limit + 5), limit + 2
    for edits in range(limit + 1):
        left, reached = limit - edits, [-2] * (2 * limit + 5)
        for k in range(max(-edits, end - left), min(edits, end + left) + 1):
            at = middle + k
            i = max(last[at] + 1, last[at - 1] + 1, last[at + 1]) if edits else 0
            i = min(i, n, m + k)
            if i < 0 or i < k:
                continue
            if i < n and i - k < m and x[i] == y[i - k]:
                i += _common(a, i, b, i - k)
            reached[at] = i
        if reached[middle + end] >= n:
            return edits
        last = reached
    return None


def _verified(pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose codes (``codes_a``, ``codes_b``) align."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for a, b in zip(batch.column("codes_a"), batch.column("codes_b"), strict=True):
                a, b = a.as_py(), b.as_py()
                kept.append(edit_distance(a, b, int((1 - similarity) * max(len(a), len(b)) / 2 + 1e-9)) is not None)
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return pairs.mapInArrow(align, T.StructType([pairs.schema["a"], pairs.schema["b"]]))


def _compared(pairs: DataFrame, codes: DataFrame, similarity: float) -> DataFrame:
    """The distinct pairs (a, b) of ids whose texts align."""
    pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    tasks = pairs.count() // PAIRS_PER_TASK + 1
    pairs = pairs.join(codes.toDF("a", "codes_a"), "a").join(codes.toDF("b", "codes_b"), "b")
    return _verified(pairs.repartition(tasks, "a", "b"), similarity).checkpoint()


def _root_counts(codes: list[bytes]) -> np.ndarray:
    """For each text the square roots of how many of its words fall into each of CELLS cells."""
    return np.sqrt(np.array([np.bincount(np.frombuffer(x, np.uint16) % CELLS, minlength=CELLS) for x in codes], np.float32))


def _linked(left: list[dict], right: list[dict], similarity: float) -> Iterator[tuple]:
    """Pairs of ids, one of each side, whose texts align: enough of them to join all classes that near copies join.

    The product of two texts' root counts is never below the number of words
    that they have in common, so it rules most pairs out at once.
    """
    sizes = [np.array([len(x["codes"]) // 2 for x in side]) for side in (left, right)]
    longer, shorter = np.maximum.outer(*sizes), np.minimum.outer(*sizes)
    least = longer - np.floor((1 - similarity) * longer + 1e-9)
    common = _root_counts([x["codes"] for x in left]) @ _root_counts([x["codes"] for x in right]).T
    near = (shorter >= least) & (common * 1.001 + 0.5 >= least)
    a, b = np.nonzero(np.triu(near, 1) if left is right else near)
    order = np.argsort(least[a, b] - common[a, b])
    joined: dict = {}

    def first(group: object) -> object:
        while group in joined:
            group = joined[group]
        return group

    for i, j in zip(a[order].tolist(), b[order].tolist(), strict=True):
        x, y = left[i], right[j]
        groups = first(x["class"]), first(y["class"])
        if groups[0] != groups[1] and edit_distance(x["codes"], y["codes"], int(longer[i, j] - least[i, j])) is not None:
            joined[max(groups)] = min(groups)
            yield x["id"], y["id"]


def _compared_in_blocks(texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that join all near copies of different classes among ``texts``: id, class and codes.

    Every text is compared with every other, a block of texts with a block at a
    time. So a task holds two blocks, however many texts there are.
    """
    rows, size = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("codes")), F.lit(0))).first()
    blocks = max(rows // TEXTS_PER_BLOCK, size // BYTES_PER_BLOCK) + 1
    packed = texts.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("id", "class", "codes")).alias("texts"))
    met = packed.select("block", "texts", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    met = met.select(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "texts")
    schema = T.StructType([T.StructField(x, texts.schema["id"].dataType) for x in "ab"])

    def align(both: pa.Table) -> pa.Table:
        sides = both.column("texts").to_pylist()
        if len(sides) == 1 and both.column("low")[0] != both.column("high")[0]:  # the other block is empty
            sides.append([])
        found = list(_linked(sides[0], sides[-1], similarity))
        return pa.table([pa.array([x[k] for x in found], both.schema.field("texts").type.value_type.field("id").type) for k in (0, 1)], names=["a", "b"])

    tasks = min(blocks * (blocks + 1) // 2, MOST_TASKS)
    return met.repartition(tasks, "low", "high").groupBy("low", "high").applyInArrow(align, schema).checkpoint()


def _unsettled(members: DataFrame, classes: DataFrame) -> DataFrame:
    """id and class of the texts in buckets where texts of different classes may not have been compared."""
    classed = members.select("bucket", "id").join(classes.toDF("id", "class"), "id", "left")
    classed = classed.withColumn("class", F.coalesce("class", "id"))
    found = classed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
    unsettled = found.where((F.col("n") > 2) & (F.col("low") != F.col("high")))
    return classed.join(unsettled, "bucket", "left_semi").select("id", "class").distinct()


def group_near_copies(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """Each document's id and ``class_id``: the smallest id among its near copies and itself.

    Case, punctuation and white space don't count. Texts with the same words
    are copies; so are equal texts without any word, a null text counting as
    empty. Other texts are linked if their words align with at most
    1 - ``similarity`` of edits, and links join into groups. A text shorter than
    SHINGLE words has exact copies only.

    Copies are compared once, through one representative. In each bucket of
    equal sketches all texts are compared with a chosen one, which settles most
    buckets at a cost that grows with the number of texts. Where a bucket then
    still holds several classes, as where texts share a common passage only, its
    texts are compared with all others of such buckets. So no two near copies
    that share a bucket end up apart, however large it is.
    """
    checkpoint_folder(docs.sparkSession)
    texts = docs.select(F.col(doc_id).alias("id"), F.lower(F.coalesce(text, F.lit(""))).alias("text"))
    sketched = _sketched(texts).checkpoint()
    first = sketched.groupBy("whole").agg(F.min("id").alias("id")).checkpoint()
    different = sketched.select("id", "sketches").join(first.select("id"), "id")
    members = different.select("id", F.posexplode("sketches").alias("sketch", "value"))
    members = members.select("id", F.xxhash64("sketch", "value").alias("bucket"), (F.col("sketch") % RANKINGS).alias("ranking"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket").checkpoint()
    members = members.join(shared, "bucket").checkpoint()
    codes = _word_codes(texts).join(members.select("id").distinct(), "id").dropDuplicates(["id"]).checkpoint()
    chosen = members.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("id", "ranking"), "id")).getField("id").alias("chosen"))
    pairs = members.join(chosen, "bucket").where("id != chosen").select(F.col("id").alias("a"), F.col("chosen").alias("b"))
    links = connected_components(_compared(pairs, codes, similarity))
    rest = _unsettled(members, links).join(codes, "id").checkpoint()
    links = connected_components(links.unionByName(_compared_in_blocks(rest, similarity)))
    classes = first.join(links.toDF("id", "smallest"), "id", "left")
    classes = classes.select("whole", F.coalesce("smallest", "id").alias("class_id")).checkpoint()
    return sketched.select(F.col("id").alias(doc_id), "whole").join(classes, "whole").select(doc_id, "class_id")


def drop_near_copies(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest id stays."""
    groups = group_near_copies(docs, doc_id=doc_id, text=text)
    return docs.join(groups.where(F.col("class_id") != F.col(doc_id)).select(doc_id), doc_id, "left_anti").select(docs.columns)
