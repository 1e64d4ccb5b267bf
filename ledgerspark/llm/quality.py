"""Document quality by ordinal regression: one set of weights on hashed text, and a threshold for each grade."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.llm.samples import labelled_sample
from ledgerspark.llm.words import ALPHANUMERIC, UNSPACED, batches_of_texts, hashed_words, utf8, word_bounds

#: Dimensions that words are hashed into, and again those for their shapes.
DIMENSIONS = 2048

#: Steps in which the share of different words, and the number of words, are told apart.
STEPS = 16

#: Upper-case letters, lower-case and non-ASCII ones, and digits look alike in a word's shape.
SHAPES = np.arange(256, dtype=np.uint8)
SHAPES[65:91], SHAPES[97:123], SHAPES[128:], SHAPES[48:58] = ord("A"), ord("a"), ord("a"), ord("0")


def _shares(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text the square roots of its words' shares among the hashed cells."""
    texts, words = len(bounds) - 1, np.diff(bounds)
    cells = np.repeat(np.arange(texts), words) * DIMENSIONS + (hashes % np.uint64(DIMENSIONS)).astype(np.int64)
    counts = np.bincount(cells, minlength=texts * DIMENSIONS).reshape(texts, DIMENSIONS)
    return np.sqrt(counts / np.maximum(words, 1)[:, None]).astype(np.float32)


def text_features(texts: pa.Array) -> np.ndarray:
    """A row for each whole text: its words, their shapes, how many differ, and its length."""
    data, offsets = utf8(texts)
    starts, _, hashes = hashed_words(data, offsets, ALPHANUMERIC)
    bounds = word_bounds(starts, offsets)
    different = [len(np.unique(hashes[a:b])) / max(b - a, 1) for a, b in zip(bounds, bounds[1:], strict=False)]
    shapes = SHAPES[data]
    changes = np.ones(len(data), bool)
    changes[1:] = shapes[1:] != shapes[:-1]
    changes[offsets[:-1][offsets[:-1] < len(data)]] = True
    kept = np.concatenate([[0], np.cumsum(changes)])[offsets]
    starts, _, of_shape = hashed_words(shapes[changes], kept, UNSPACED)
    steps = np.zeros((len(texts), 2 * STEPS), np.float32)
    rows = np.arange(len(texts))
    steps[rows, (np.array(different) * (STEPS - 1)).astype(int)] = 1
    steps[rows, STEPS + np.minimum(np.log2(np.diff(bounds) + 1), STEPS - 1).astype(int)] = 1
    return np.hstack([_shares(hashes, bounds), _shares(of_shape, word_bounds(starts, kept)), steps])


@dataclass
class OrdinalModel:
    """Weights shared by all grades, and the ordered thresholds between them."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: np.ndarray) -> np.ndarray:
        """For each text the probabilities of grade 1 or more, 2 or more, and so on."""
        return _sigmoid((features @ self.weights)[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_ordinal(features: np.ndarray, grades: np.ndarray, *, steps: int = 300, ridge: float = 1e-4) -> OrdinalModel:
    """Fits a cumulative logit model to grades 0, 1, ..., by gradient steps with momentum and scaling (Adam)."""
    top = int(grades.max(initial=0))
    # all that is fitted: weights, first threshold, logs of the gaps to the next
    x, mean, square = (np.zeros(features.shape[1] + top) for _ in range(3))
    size, rows = features.shape[1], np.arange(len(grades))

    def thresholds() -> np.ndarray:
        return x[size] + np.concatenate([[0.0], np.cumsum(np.exp(x[size + 1 :]))])

    for step in range(1, steps + 1 if top else 1):
        tails = _sigmoid((features @ x[:size].astype(features.dtype))[:, None] - thresholds())
        padded = np.hstack([np.ones((len(rows), 1)), tails, np.zeros((len(rows), 1))])
        upper, lower = padded[rows, grades], padded[rows, grades + 1]
        share = np.maximum(upper - lower, 1e-9)
        slope = np.zeros_like(x)
        slope[:size] = -(1 - upper - lower).astype(features.dtype) @ features / len(rows) + ridge * x[:size]
        steep = tails * (1 - tails) / share[:, None]
        at = np.arange(1, top + 1)
        each = ((grades[:, None] == at) * steep - (grades[:, None] == at - 1) * steep).mean(axis=0)
        after = np.cumsum(each[::-1])[::-1]
        slope[size] = after[0]
        slope[size + 1 :] = after[1:] * np.exp(x[size + 1 :])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return OrdinalModel(x[:size].astype(np.float32), thresholds() if top else np.zeros(0))


def learn_quality(
    docs: DataFrame, ratings: DataFrame, grade: Column, *, doc_id: str = "doc_id", text: str = "text", rows: int = 5000
) -> OrdinalModel:
    """Fits a model on up to ``rows`` rated documents; ``grade`` counts from 0, the worst."""
    sample = labelled_sample(ratings, grade.cast("int"), rows, doc_id=doc_id)
    rated = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text")).join(sample, "id")

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batches_of_texts(batch, "text"):
                values = pa.array([x.astype(np.float16).tobytes() for x in text_features(part.column("text"))], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), values], names=["id", "label", "x"])

    schema = T.StructType(
        [
            T.StructField("id", docs.schema[doc_id].dataType),
            T.StructField("label", T.IntegerType()),
            T.StructField("x", T.BinaryType()),
        ]
    )
    found = rated.select("id", "label", "text").mapInArrow(featured, schema).toArrow().sort_by("id")
    features = np.zeros((found.num_rows, 2 * (DIMENSIONS + STEPS)), np.float32)
    for row, x in zip(features, found.column("x"), strict=True):
        row[:] = np.frombuffer(x.as_buffer(), np.float16)
    return fit_ordinal(features, found.column("label").to_numpy().astype(int))


def grade_quality(
    docs: DataFrame, model: OrdinalModel, *, doc_id: str = "doc_id", text: str = "text", least: int = 1, keep: float = 0.5
) -> DataFrame:
    """Adds ``expected_grade``, ``tail_probability`` and ``selected`` to the documents.

    ``tail_probability`` is that of grade ``least`` or more, and documents with
    at least ``keep`` of it are selected. Null texts are graded as empty ones. A
    model fitted on no ratings, or on one grade only, selects everything.
    Columns of the input with these names are replaced.
    """
    added = ("expected_grade", "tail_probability", "selected")
    docs = docs.drop(*added)
    schema = T.StructType(
        [*docs.schema, T.StructField(added[0], T.DoubleType()), T.StructField(added[1], T.DoubleType()), T.StructField(added[2], T.BooleanType())]
    )

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batches_of_texts(batch, text):
                tails = model.tails(text_features(part.column(text)))
                tail = tails[:, least - 1] if tails.shape[1] >= least else np.ones(part.num_rows)
                values = [pa.array(tails.sum(axis=1).astype(float)), pa.array(tail.astype(float)), pa.array(tail >= keep)]
                yield pa.RecordBatch.from_arrays([*part.columns, *values], names=schema.names)

    return docs.mapInArrow(graded, schema)
