"""Toxic passages: the maximal segments of a text by the log-odds of its words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.llm.samples import labelled_sample
from ledgerspark.llm.words import ALPHANUMERIC, batches_of_texts, hashed_words, utf8, word_bounds

#: Cells that words are hashed into.
CELLS = 1 << 20

#: Words of the whole corpus that the prior counts as much as.
PRIOR_WORDS = 20_000

#: Standard errors within which a word's log-odds may count as chance: cross-validation
#: chooses one, and the last serves where there are too few labelled texts for it.
CHANCES = (0.0, 0.5, 1.0, 1.5, 2.0, 2.5, 3.0)

#: Parts that labelled texts are dealt into for cross-validation.
FOLDS = 3

#: What each word costs a segment, so that chance words don't join passages.
WORD_COST = 1.0


def _cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each word, and the bounds of each text among the words."""
    data, offsets = utf8(texts)
    starts, _, hashes = hashed_words(data, offsets, ALPHANUMERIC)
    return (hashes % np.uint64(CELLS)).astype(np.int64), word_bounds(starts, offsets)


def word_log_odds(toxic: np.ndarray, clean: np.ndarray, corpus: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How much likelier a word is in toxic than in clean texts, and the standard error.

    The prior is Dirichlet in proportion to the whole corpus.
    """
    prior = PRIOR_WORDS * (corpus + 1e-3) / (corpus + 1e-3).sum()
    a, b = toxic + prior, clean + prior
    odds = np.log(a / (a.sum() - a)) - np.log(b / (b.sum() - b))
    return odds.astype(np.float32), np.sqrt(1 / a + 1 / b).astype(np.float32)


def word_scores(odds: np.ndarray, errors: np.ndarray, chance: float) -> np.ndarray:
    """What words add to a segment: log-odds within ``chance`` standard errors of zero count as zero."""
    return np.sign(odds) * np.maximum(np.abs(odds) - np.float32(chance) * errors, 0) - np.float32(WORD_COST)


def decay(scores: np.ndarray, weights: np.ndarray) -> float:
    """The positive rate at which chance segments get rarer with their score.

    It makes the mean of exp(rate * score) one, for words drawn by ``weights``.
    """

    def mean(rate: float) -> float:
        return float(np.average(np.exp(np.minimum(rate * scores, 500)), weights=weights))

    low, high = 0.0, 1.0
    while mean(high) < 1 and high < 64:
        low, high = high, 2 * high
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return high


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) in one pass; no two overlap.

    None can be lengthened, shortened or joined with another for a higher score.
    Only words with a positive score are visited. Each segment knows the nearest
    one before it that starts from a lower total, so none is looked at twice.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        start, left, right = at, total[at], total[at + 1]
        back = len(found) - 1
        while True:
            while back >= 0 and found[back][2] >= left:
                back = found[back][4]
            if back < 0 or found[back][3] >= right:
                break
            start, _, left, _, before = found[back]
            del found[back:]
            back = before
        found.append((start, at + 1, left, right, back))
    return [(a, b, right - left) for a, b, left, right, _ in found]


@dataclass
class ToxicityModel:
    """Word scores, and how chance scores and probabilities follow from them."""

    scores: np.ndarray
    rate: float = 1.0
    scale: float = 1.0
    intercept: float = -3.0
    slope: float = 0.0

    def fit_scale(self, best: np.ndarray, words: np.ndarray, label: np.ndarray) -> None:
        """Fits ``scale`` to the best segments of the clean texts (label 0)."""
        # for clean texts scale * words * exp(-rate * best) follows the exponential distribution of mean 1
        chance = words[label == 0] * np.exp(-self.rate * best[label == 0])
        self.scale = float(1 / max(chance.mean(), 1e-12)) if len(chance) else 1.0

    def evidence(self, best: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Minus the log of the chance that a clean text of this length has a segment with this score."""
        expected = self.scale * np.maximum(words, 1) * np.exp(-self.rate * np.minimum(best, 500 / self.rate))
        return np.where(best > 0, -np.log(np.maximum(-np.expm1(-expected), 1e-30)), 0.0)

    def probability(self, best: np.ndarray, words: np.ndarray) -> np.ndarray:
        x = self.intercept + self.slope * np.minimum(self.evidence(best, words), 50)
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _passages(
    docs: DataFrame, model: ToxicityModel, doc_id: str, text: str, extra: list[str] | None = None
) -> DataFrame:
    extra = extra or []
    spans = T.ArrayType(
        T.StructType([*(T.StructField(x, T.LongType()) for x in ("start", "end")), T.StructField("score", T.DoubleType())])
    )
    arrow = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batches_of_texts(batch, "text"):
                cells, bounds = _cells(part.column("text"))
                scores, words = model.scores[cells], np.diff(bounds)
                rows: list[list[dict]] = [[] for _ in words]
                likely = np.unique(np.searchsorted(bounds, np.flatnonzero(scores > 0), "right") - 1)
                for i in likely.tolist():
                    found = maximal_segments(scores[bounds[i] : bounds[i + 1]])
                    rows[i] = [{"start": a, "end": b, "score": s} for a, b, s in found]
                best = np.array([max((s["score"] for s in x), default=0.0) for x in rows])
                significant = [
                    [s for s in x if model.evidence(s["score"], n) > 3] for x, n in zip(rows, words.tolist(), strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        *(part.column(x) for x in extra),
                        pa.array(words, pa.int64()),
                        pa.array(best),
                        pa.array(model.probability(best, words)),
                        pa.array(significant, arrow),
                    ],
                    names=[doc_id, *extra, "words", "best", "probability", "passages"],
                )

    schema = T.StructType(
        [
            T.StructField(doc_id, docs.schema[doc_id].dataType),
            *(docs.schema[x] for x in extra),
            T.StructField("words", T.LongType()),
            T.StructField("best", T.DoubleType()),
            T.StructField("probability", T.DoubleType()),
            T.StructField("passages", spans),
        ]
    )
    chosen = docs.select(F.col(doc_id).alias("id"), F.lower(F.coalesce(text, F.lit(""))).alias("text"), *extra)
    return chosen.mapInArrow(scan, schema)


def _chosen_chance(labelled: DataFrame, clean: np.ndarray, toxic: np.ndarray, corpus: np.ndarray) -> float:
    """The one of CHANCES whose probabilities fit labelled texts best, each text judged by the other folds.

    ``clean`` and ``toxic`` have a row of word counts for each fold.
    """
    others = [(toxic.sum(axis=0) - toxic[k], clean.sum(axis=0) - clean[k]) for k in range(FOLDS)]
    if not all(x.any() for pair in others for x in pair):
        return CHANCES[-1]
    learnt = [word_log_odds(*pair, corpus) for pair in others]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batches_of_texts(batch, "text"):
                cells, bounds = _cells(part.column("text"))
                best = []
                for a, b, fold in zip(bounds, bounds[1:], part.column("fold").to_pylist(), strict=False):
                    odds, errors = (x[cells[a:b]] for x in learnt[fold])
                    totals = (np.cumsum(np.append(0.0, word_scores(odds, errors, x))) for x in CHANCES)
                    best.append([float((x - np.minimum.accumulate(x)).max()) for x in totals])
                columns = [part.column("fold"), part.column("label"), pa.array(np.diff(bounds), pa.int64()), pa.array(best, pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["fold", "label", "words", "best"])

    seen = labelled.mapInArrow(scan, "fold int, label int, words long, best array<double>").collect()
    fold, label, words = np.array([(r.fold, r.label, r.words) for r in seen]).T
    best, losses = np.array([r.best for r in seen]), []
    for i, chance in enumerate(CHANCES):
        evidence = np.zeros(len(seen))
        for k, (_, known) in enumerate(others):
            own, used = fold == k, np.flatnonzero(known)
            model = ToxicityModel(np.zeros(0), rate=decay(word_scores(*(x[used] for x in learnt[k]), chance), known[used]))
            model.fit_scale(best[own, i], words[own], label[own])
            evidence[own] = np.minimum(model.evidence(best[own, i], words[own]), 50)
        intercept, slope = _logistic(evidence, label)
        losses.append(np.logaddexp(0, np.where(label == 1, -1, 1) * (intercept + slope * evidence)).mean())
    return CHANCES[int(np.argmin(losses))]


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, toxic: Column, *, doc_id: str = "doc_id", text: str = "text", rows: int = 20_000
) -> ToxicityModel:
    """Fits a model on up to ``rows`` labelled documents (``toxic`` is 0 or 1) and the words of all documents.

    Of labelled documents with the same text only one counts, so that much-copied
    texts don't make their own words look toxic.
    """
    sample = labelled_sample(labels, toxic.cast("int"), rows, doc_id=doc_id)
    texts = docs.select(F.col(doc_id).alias("id"), F.lower(F.coalesce(text, F.lit(""))).alias("text"))
    once = texts.join(sample, "id").groupBy(F.xxhash64("text")).agg(F.min_by(F.struct("id", "label"), "id").alias("row"))
    fold = F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int").alias("fold")
    sample = F.broadcast(once.select("row.*").select("id", "label", fold))  # no more rows than the sample had
    names = [f"{x}{k}" for k in range(FOLDS) for x in ("clean", "toxic")] + ["corpus"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # for each fold a row of clean and one of toxic texts, then one of all texts
        counts = np.zeros((len(names), CELLS), np.int64)
        for batch in batches:
            for part in batches_of_texts(batch, "text"):
                cells, bounds = _cells(part.column("text"))
                row = part.column("row").fill_null(-1).to_numpy(zero_copy_only=False)
                np.add.at(counts[-1], cells, 1)
                for i in np.flatnonzero(row >= 0):  # a word that a text repeats counts once for it
                    counts[row[i], np.unique(cells[bounds[i] : bounds[i + 1]])] += 1
        some = np.flatnonzero(counts[-1])
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), *(pa.array(c[some]) for c in counts)], names=["cell", *names])

    counted = texts.join(sample, "id", "left").select("text", (2 * F.col("fold") + F.col("label")).alias("row"))
    counted = counted.mapInArrow(count, ", ".join(f"{x} long" for x in ["cell", *names]))
    # a row for each cell at most, whatever the size of the corpus
    found = counted.groupBy("cell").agg(*(F.sum(x) for x in names)).toArrow()
    table = np.zeros((len(names), CELLS))
    table[:, found.column(0).to_numpy()] = [x.to_numpy() for x in found.columns[1:]]
    clean, dirty, corpus = table[:-1:2].sum(axis=0), table[1:-1:2].sum(axis=0), table[-1]
    if not dirty.sum() or not clean.sum():
        return ToxicityModel(np.full(CELLS, -WORD_COST))
    labelled = texts.join(sample, "id").select("id", "text", "label", "fold")
    chance = _chosen_chance(labelled.select("text", "label", "fold"), table[:-1:2], table[1:-1:2], corpus)
    scores = word_scores(*word_log_odds(dirty, clean, corpus), chance)
    used = np.flatnonzero(clean)
    model = ToxicityModel(scores, rate=decay(scores[used], clean[used]))
    seen = _passages(labelled, model, "id", "text", ["label"]).select("label", "words", "best").collect()
    label, words, best = np.array(seen, float).T
    model.fit_scale(best, words, label)
    model.intercept, model.slope = _logistic(np.minimum(model.evidence(best, words), 50), label)
    return model


def _logistic(x: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic regression, by Newton's method with a little damping."""
    columns, w = np.stack([np.ones(len(x)), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(columns @ w, -30, 30)))
        slope = columns.T @ (label - p) - 1e-3 * w
        w = w + np.linalg.solve((columns * (p * (1 - p))[:, None]).T @ columns + 1e-2 * np.eye(2), slope)
    return float(w[0]), float(w[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id, ``words``, ``best`` segment score, ``probability`` and significant ``passages`` of every text.

    Passages are (start, end, score), counted in words, the end exclusive. A null
    or empty text has none, and the probability of a text without toxic words.
    """
    return _passages(docs, model, doc_id, text)
