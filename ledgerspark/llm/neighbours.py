"""Approximate nearest neighbours by cosine: probed lists, scanned a few dimensions at a time.

Vectors are turned by one random rotation, so that any of their columns tell as
much about a distance as others. A scan adds up blocks of columns and abandons a
candidate once its partial distance makes a near one unlikely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Numbers in the vectors that the lists' centres are fitted on, at most.
SAMPLE_NUMBERS = 10_000_000

#: Vectors in a list on average at least, and sampled vectors for each list. Lists and
#: sample grow with the table until the sample is full, which also bounds the centres.
LIST_ROWS, SAMPLE_ROWS = 1000, 8

#: Queries and vectors of a list that meet in one task; larger lists are split.
QUERIES_AT_ONCE, VECTORS_AT_ONCE = 8192, 65_536

#: Rows compared with all centres, or sent on, at once.
ROWS_AT_ONCE = 1024

#: Queries whose neighbours are searched among all vectors, to measure recall,
#: and the share of these neighbours that the lists must lead to.
TRIAL_ROWS, RECALL = 256, 0.95

#: Columns added up between two tests.
COLUMNS = 16

#: Standard deviations by which a partial distance must exceed the limit to abandon a candidate.
SURE = 2.1


@dataclass
class Lists:
    """The rotation and the centres of the lists."""

    rotation: np.ndarray
    centres: np.ndarray

    def turned(self, vectors: np.ndarray) -> np.ndarray:
        unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
        return (unit @ self.rotation).astype(np.float32)

    def nearest(self, turned: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` lists nearest to each vector, in no order."""
        found = [np.zeros((0, min(count, len(self.centres))), int)]
        for at in range(0, len(turned), ROWS_AT_ONCE):
            away = -turned[at : at + ROWS_AT_ONCE] @ self.centres.T
            if count == 1:
                found.append(away.argmin(axis=1)[:, None])
            else:
                found.append(np.argpartition(away, min(count, away.shape[1]) - 1, axis=1)[:, :count])
        return np.concatenate(found)


def fit_lists(sample: np.ndarray, count: int, rounds: int = 10) -> Lists:
    """Clusters a sample of vectors into up to ``count`` lists, by cosine."""
    rng = np.random.default_rng(0)
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1], sample.shape[1])))[0]
    lists = Lists(rotation, np.zeros((0, sample.shape[1]), np.float32))
    turned = lists.turned(sample)
    lists.centres = turned[rng.choice(len(turned), min(count, len(turned)), replace=False)]
    for _ in range(rounds):
        sums = np.zeros_like(lists.centres)
        np.add.at(sums, lists.nearest(turned, 1)[:, 0], turned)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        lists.centres = np.where(size > 0, sums / np.maximum(size, 1e-12), lists.centres)
    return lists


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _blocks(vectors: DataFrame, lists: Lists, probes: int, at_once: int) -> np.ndarray:
    """Into how many blocks of about ``at_once`` rows each list is split, if a vector is in ``probes`` lists."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.zeros(len(lists.centres), np.int64)
        for batch in batches:
            if batch.num_rows:
                near = lists.nearest(lists.turned(_matrix(batch.column("vector"))), probes)
                rows += np.bincount(near.ravel(), minlength=len(rows))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), pa.array(rows)], names=["list", "rows"])

    blocks = np.ones(len(lists.centres), np.int64)
    for r in vectors.mapInArrow(count, "list long, rows long").groupBy("list").agg(F.sum("rows").alias("rows")).collect():
        blocks[r.list] += r.rows // at_once
    return blocks


def _dealt(vectors: DataFrame, lists: Lists, probes: int, blocks: np.ndarray, others: np.ndarray, *, asked: bool) -> DataFrame:
    """Deals vectors out to cells, in each of which one block of queries meets one block of vectors of a list.

    A list has a cell for each pair of its ``blocks`` and the ``others``, those of
    the opposite side. So a vector goes to one block, once for each of the others.
    """
    before = np.cumsum(blocks * others) - blocks * others

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            near = lists.nearest(lists.turned(_matrix(batch.column("vector"))), probes)
            row, own = np.repeat(np.arange(len(near)), near.shape[1]), near.ravel()
            block = batch.column("deal").to_numpy()[row] % blocks[own]
            ends = np.cumsum(others[own])
            for start in range(0, ends[-1], ROWS_AT_ONCE):
                copy = np.arange(start, min(start + ROWS_AT_ONCE, ends[-1]))
                at = np.searchsorted(ends, copy, "right")
                other = copy - ends[at] + others[own[at]]
                cell = block[at] * others[own[at]] + other if asked else other * blocks[own[at]] + block[at]
                sent = batch.select(["id", "vector"]).take(pa.array(row[at]))
                columns = [pa.array(before[own[at]] + cell), pa.array(np.full(len(at), asked)), *sent.columns]
                yield pa.RecordBatch.from_arrays(columns, names=["cell", "asked", "id", "vector"])

    # the upper bits, as the lower ones already decide on the partition of a shuffle
    dealt = vectors.select("id", "vector", F.shiftrightunsigned(F.xxhash64("id"), 20).alias("deal"))
    return dealt.mapInArrow(deal, "cell long, asked boolean, id long, vector array<double>")


def near_rows(query: np.ndarray, turned: np.ndarray, k: int, limit: float) -> tuple[np.ndarray, float]:
    """The rows of ``turned`` that may be among the ``k`` nearest to ``query``, and the new limit.

    ``limit`` is a squared distance that k vectors are known to keep.
    """
    rows, size = np.arange(len(turned)), turned.shape[1]
    so_far = np.zeros(len(turned), np.float32)
    for at in range(0, size, COLUMNS):
        end = min(at + COLUMNS, size)
        so_far = so_far + ((turned[rows, at:end] - query[at:end]) ** 2).sum(axis=1)
        if not at and len(rows) > k:  # the most promising ones set a first limit
            first = np.argpartition(so_far, k - 1)[:k]
            limit = min(limit, float(((turned[first] - query) ** 2).sum(axis=1).max()))
        if end < size:
            kept = so_far * size / end <= limit * (1 + SURE / np.sqrt(end)) ** 2
            rows, so_far = rows[kept], so_far[kept]
    if len(rows) > k:
        limit = min(limit, float(np.partition(so_far, k - 1)[k - 1]))
    return rows[so_far <= limit + 1e-5], limit


def _true_neighbours(stored: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest of all vectors to each of a few queries: the query's row and the vector."""
    unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            own, rows = batch.column("id").to_numpy(), _matrix(batch.column("vector"))
            score = unit @ (rows / np.linalg.norm(rows, axis=1, keepdims=True)).T
            score[ids[:, None] == own] = -np.inf
            best = np.argpartition(-score, min(k, len(rows)) - 1, axis=1)[:, :k]
            query, at = np.repeat(np.arange(len(ids)), best.shape[1]), best.ravel()
            query, at = (x[score[query, at] > -np.inf] for x in (query, at))
            found = [pa.array(x) for x in (query, own[at], score[query, at], [x.tobytes() for x in rows[at]])]
            yield pa.RecordBatch.from_arrays(found, names=["query", "id", "score", "vector"])

    found = stored.mapInArrow(scan, "query long, id long, score double, vector binary")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    rows = found.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "vector").collect()
    return np.array([r.query for r in rows], int), np.array([np.frombuffer(r.vector) for r in rows]).reshape(-1, queries.shape[1])


def recall(lists: Lists, probes: int, queries: np.ndarray, query: np.ndarray, near: np.ndarray) -> float:
    """The share of true neighbours (``near``, each of the query in row ``query``) that a search finds."""
    asked, turned = lists.turned(queries), lists.turned(near)
    found = (lists.nearest(asked, probes)[query] == lists.nearest(turned, 1)).any(axis=1)
    for i in np.unique(query):  # even a limit that is as low as it gets must not abandon them
        own = np.flatnonzero(query == i)
        limit = float(((turned[own] - asked[i]) ** 2).sum(axis=1).max())
        found[np.delete(own, near_rows(asked[i], turned[own], len(own), limit)[0])] = False
    return float(found.mean()) if len(found) else 1.0


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, *, k: int = 5, probes: int = 24, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query: query_id, rank (from 1), vec_id, score.

    Both inputs have an integer id and an array of numbers. A query is no
    neighbour of its own id. Ties go to the smaller id. Vectors that are null,
    zero, of another length than most or hold null or non-finite components
    take no part. Each query looks into its ``probes`` nearest lists, so a few
    neighbours may be missed; the scores are exact. The less the vectors cluster,
    the fewer and larger the lists are, up to a search of all vectors: they must
    lead to RECALL of the true neighbours of some of the queries. Copies of a
    vector are searched for once, however many there are.
    """

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    columns = [T.StructField(x, T.LongType()) for x in ("query_id", "vec_id")]
    schema = T.StructType([*columns, T.StructField("score", T.DoubleType())])
    stored, asked = usable(vectors), usable(queries)
    sizes = stored.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").collect()
    if not sizes:
        return vectors.sparkSession.createDataFrame([], schema).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    size, rows = sizes[0]
    stored, asked = (x.where(F.size("vector") == size) for x in (stored, asked))
    most = max(SAMPLE_NUMBERS // size, SAMPLE_ROWS)
    count = min(most // SAMPLE_ROWS, rows // LIST_ROWS + 1)
    sample = stored.orderBy(F.xxhash64("id"), "id").limit(min(most, max(10_000, SAMPLE_ROWS * count)))
    sample = _matrix(sample.toArrow().column("vector").combine_chunks())
    lists = fit_lists(sample, count)
    if count > probes:
        trial = asked.orderBy(F.xxhash64("id"), "id").limit(TRIAL_ROWS).toArrow().combine_chunks()
        if trial.num_rows:
            tried = _matrix(trial.column("vector").combine_chunks())
            true = _true_neighbours(stored, trial.column("id").to_numpy(), tried, k)
            while count > probes and recall(lists, probes, tried, *true) < RECALL:
                count = count * 3 // 4
                lists = fit_lists(sample[: max(10_000, SAMPLE_ROWS * count)], count)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, asking = -1, []
        for batch in batches:
            cells, of_query = (batch.column(x).to_numpy(zero_copy_only=False) for x in ("cell", "asked"))
            cuts = np.flatnonzero((np.diff(cells) != 0) | (of_query[1:] != of_query[:-1])) + 1
            for a, b in pairwise([0, *cuts.tolist(), len(cells)]):
                if a == b:
                    continue
                if cells[a] != cell:
                    cell, asking, limits = cells[a], [], {}
                ids, plain = batch.column("id")[a:b].to_numpy(), _matrix(batch.column("vector")[a:b])
                if of_query[a]:
                    asking.append((ids, plain, lists.turned(plain)))
                    continue
                turned, found = lists.turned(plain), []
                for query, asked_plain, asked_turned in (each for block in asking for each in zip(*block, strict=True)):
                    near, limits[query] = near_rows(asked_turned, turned, k + 1, limits.get(query, np.inf))
                    score = (plain[near] * asked_plain).sum(axis=1)
                    score /= np.sqrt((plain[near] ** 2).sum(axis=1)) * np.sqrt((asked_plain**2).sum())
                    best = np.lexsort((ids[near], -score))[: k + 1]
                    found.append((np.full(len(best), query), ids[near][best], score[best]))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=schema.names)

    # Equal vectors are equally near. So each query vector is searched for once, under its smallest id,
    # and k + 1 copies of a vector are enough: one more than asked for, as the query may be among them.
    same = [F.xxhash64("vector").alias("hash"), "vector"]
    copy = F.dense_rank().over(Window.partitionBy("hash", "vector").orderBy("id"))
    stored = stored.select("id", *same).withColumn("copy", copy).where(F.col("copy") <= k + 1).select("id", "vector")
    asked = asked.select(F.col("id").alias("query_id"), *same)
    searched = asked.groupBy("hash", "vector").agg(F.min("query_id").alias("id"))
    of_queries, of_vectors = _blocks(searched, lists, probes, QUERIES_AT_ONCE), _blocks(stored, lists, 1, VECTORS_AT_ONCE)
    cells = _dealt(searched, lists, probes, of_queries, of_vectors, asked=True).unionByName(
        _dealt(stored, lists, 1, of_vectors, of_queries, asked=False)
    )
    found = cells.repartition("cell").sortWithinPartitions("cell", F.desc("asked")).mapInArrow(search, schema).distinct()

    def nearest(found: DataFrame, count: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= count)

    found = nearest(found, k + 1).select(F.col("query_id").alias("id"), "vec_id", "score")
    members = asked.join(searched, ["hash", "vector"]).select("id", "query_id").distinct()
    found = members.join(found, "id").where("vec_id != query_id")
    return nearest(found, k).select("query_id", "rank", "vec_id", "score")
