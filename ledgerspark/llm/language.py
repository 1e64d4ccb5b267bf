"""Language identification by the nearest centroid of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.llm.words import SLICE_BYTES, batches_of_texts, mixed, utf8

#: Dimensions that three-byte sequences are hashed into.
DIMENSIONS = 2048

#: The label of texts without any letter.
UNDETERMINED = "und"

#: Cells that texts are drawn by: far more than any language has texts for each that is drawn.
DRAWN_BY = 1_000_000_000_039

#: A text further from every centroid than nearly all texts of that language is not accepted.
ACCEPTED_SHARE = 0.995


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """A row of hashed trigram counts for each text."""
    data, offsets = utf8(texts)
    counts = np.zeros(len(texts) * DIMENSIONS)
    for at in range(0, len(data) - 2, SLICE_BYTES):
        part = data[at : at + SLICE_BYTES + 2].astype(np.uint64)
        codes = part[:-2] << np.uint64(16) | part[1:-1] << np.uint64(8) | part[2:]
        starts = np.arange(at, at + len(codes))
        text = np.searchsorted(offsets, starts, "right") - 1
        whole = starts + 3 <= offsets[text + 1]
        cell = text * DIMENSIONS + (mixed(codes) % np.uint64(DIMENSIONS)).astype(np.int64)
        counts += np.bincount(cell[whole], minlength=len(counts))
    return counts.reshape(-1, DIMENSIONS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class Centroids:
    """Several centroids for each language, in a space of weighted trigrams."""

    weights: np.ndarray
    centres: np.ndarray
    languages: list[str]
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.weights)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each text and the cosine to it."""
        cosines = self.vectors(counts) @ self.centres.T
        best = cosines.argmax(axis=1)
        return best, cosines[np.arange(len(best)), best].clip(0, 1)


def fit_centroids(counts: np.ndarray, languages: list[str], per_language: int = 4, rounds: int = 10) -> Centroids:
    """Clusters the texts of each language by cosine, into up to ``per_language`` groups."""
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.1
    model = Centroids(weights, np.zeros((0, DIMENSIONS)), [], np.zeros(0))
    vectors, names = model.vectors(counts), np.array(languages)
    centres, least = [], []
    for name in sorted(set(languages)):
        own = vectors[names == name]
        chosen = own[np.linspace(0, len(own) - 1, min(per_language, len(own))).astype(int)]
        for _ in range(rounds):
            group = (own @ chosen.T).argmax(axis=1)
            chosen = _unit(np.stack([own[group == k].sum(axis=0) if (group == k).any() else c for k, c in enumerate(chosen)]))
        limit = np.quantile((own @ chosen.T).max(axis=1), 1 - ACCEPTED_SHARE)
        for centre in chosen:
            centres.append(centre)
            least.append(limit)
            model.languages.append(name)
    model.centres, model.least = np.array(centres).reshape(-1, DIMENSIONS), np.array(least)
    return model


def _letters(text: str) -> Column:
    """The text's words in lower case, with a space for all that isn't a letter, and at both ends."""
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")), r"\P{L}+", " ")


def learn_languages(docs: DataFrame, *, text: str = "text", lang: str = "lang", per_language: int = 1000) -> Centroids:
    """Fits centroids on about ``per_language`` different texts of each language at most.

    Rows without text or language are left out. Copies of a text count once, so
    a language of much-copied texts is learnt like any other.
    """
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    known = known.withColumn("hash", F.xxhash64("text"))
    different = known.select("lang", "hash").distinct().groupBy("lang").count()
    shares = {r.lang: min(1.0, per_language / r["count"]) for r in different.collect()}
    if not shares:
        return fit_centroids(np.zeros((0, DIMENSIONS)), [])
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
    chosen = known.where(F.pmod("hash", F.lit(DRAWN_BY)) < share * DRAWN_BY).dropDuplicates(["lang", "hash"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batches_of_texts(batch, "text"):
                rows = trigram_counts(part.column("text")).astype(np.float32)
                values = pa.array([x.tobytes() for x in rows], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("lang"), values], names=["lang", "counts"])

    found = chosen.select("lang", _letters("text").alias("text")).mapInArrow(count, "lang string, counts binary")
    rows = sorted((r.lang, bytes(r.counts)) for r in found.collect())
    return fit_centroids(np.array([np.frombuffer(c, np.float32) for _, c in rows]), [name for name, _ in rows])


def identify_languages(docs: DataFrame, model: Centroids, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id, ``language``, ``cosine`` and ``accepted`` of every whole text.

    A null text, or one without a letter, is UNDETERMINED with cosine 0, as is
    every text if the model knows no language. ``accepted`` is false for texts
    further from their centroid than nearly all texts that it stands for.
    """

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for part in batches_of_texts(batch, "text"):
                texts = part.column("text")
                if model.languages:
                    best, cosine = model.nearest(trigram_counts(texts))
                    lettered = pc.not_equal(texts, " ").to_numpy(zero_copy_only=False)
                else:
                    best, cosine, lettered = np.zeros(len(texts), int), np.zeros(len(texts)), np.zeros(len(texts), bool)
                cosine = np.where(lettered, cosine, 0.0)
                accepted = lettered & (cosine >= np.append(model.least, 0.0)[best])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array(names[np.where(lettered, best, len(names) - 1)], pa.string()),
                        pa.array(cosine),
                        pa.array(accepted),
                    ],
                    names=[doc_id, "language", "cosine", "accepted"],
                )

    schema = T.StructType(
        [
            T.StructField(doc_id, docs.schema[doc_id].dataType),
            T.StructField("language", T.StringType()),
            T.StructField("cosine", T.DoubleType()),
            T.StructField("accepted", T.BooleanType()),
        ]
    )
    return docs.select(F.col(doc_id).alias("id"), _letters(text).alias("text")).mapInArrow(classify, schema)
