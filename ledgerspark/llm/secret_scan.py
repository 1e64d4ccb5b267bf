"""Secret scanning: a trigram index finds the texts in which a rule can match at all."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.llm.words import batches_of_texts, utf8

#: Alternative strings that a part of a regular expression is spelt out into, at most.
SPELT_OUT = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    ignore_case: bool = False

    @cached_property
    def regex(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))

    @cached_property
    def query(self) -> list[list[set[bytes]]]:
        """The trigrams that every match holds: all of the clauses, each with one of its sets in full."""
        return trigram_query(self.pattern)


#: In the order in which spans with the same start are listed.
RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
        ignore_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


def _spelt(item: tuple) -> list[str] | None:
    """All strings that this part of a pattern matches, or None if they are many."""
    kind, value = item
    if kind is op.LITERAL:
        return [chr(value)]
    if kind is op.IN and len(value) <= 8 and all(x[0] is op.LITERAL for x in value):
        return [chr(x[1]) for x in value]
    if kind is op.SUBPATTERN:
        return _all_spelt(value[3])
    if kind is op.BRANCH:
        each = [_all_spelt(x) for x in value[1]]
        return None if None in each else [s for x in each for s in x]
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] == 1:
        once = _all_spelt(value[2])
        return None if once is None else [*([] if value[0] else [""]), *once]
    return None


def _all_spelt(items: list[tuple]) -> list[str] | None:
    found = [""]
    for item in items:
        more = _spelt(item)
        if more is None or len(more) * len(found) > SPELT_OUT:
            return None
        found = [a + b for a in found for b in more]
    return found


def trigram_query(pattern: str) -> list[list[set[bytes]]]:
    """Clauses of trigrams, in lower case, that any match of ``pattern`` fulfils.

    Every clause has to hold, and it does if all trigrams of one of its sets
    occur. No clauses: the pattern has no mandatory trigrams.
    """
    clauses, run = [], [""]
    for item in [*parser.parse(pattern), (op.ANY, None)]:
        more = _spelt(item)
        if more is not None and len(more) * len(run) <= SPELT_OUT:
            run = [a + b for a in run for b in more]
            continue
        strings = [s.lower().encode() for s in run]
        if min(map(len, strings)) >= 3:
            clauses.append([{s[i : i + 3] for i in range(len(s) - 2)} for s in strings])
        run = more if more is not None else [""]
    return clauses


class TrigramIndex:
    """Postings of the wanted trigrams over a block of texts."""

    def __init__(self, wanted: set[bytes]) -> None:
        self.codes = {t: t[0] << 16 | t[1] << 8 | t[2] for t in wanted}
        self.known = np.zeros(1 << 24, bool)
        self.known[list(self.codes.values())] = True
        self.lower = np.arange(256, dtype=np.uint32)
        self.lower[65:91] += 32

    def postings(self, texts: pa.Array) -> dict[bytes, np.ndarray]:
        """For each trigram the texts that hold it, whatever its case, in order."""
        data, offsets = utf8(texts)
        low = self.lower[data]
        codes = low[:-2] << np.uint32(16) | low[1:-1] << np.uint32(8) | low[2:]
        at = np.flatnonzero(self.known[codes])
        text = np.searchsorted(offsets, at, "right") - 1
        whole = at + 3 <= offsets[text + 1]
        codes, text = codes[at[whole]], text[whole]
        return {t: np.unique(text[codes == code]) for t, code in self.codes.items()}


def candidates(rule: Rule, postings: dict[bytes, np.ndarray], texts: int) -> np.ndarray:
    """The texts that fulfil the rule's trigram query: all of them if it has none."""
    found = np.arange(texts)
    for clause in rule.query:
        either = [np.zeros(0, np.int64)]
        for trigrams in clause:
            every = None
            for t in trigrams:
                every = postings[t] if every is None else np.intersect1d(every, postings[t], assume_unique=True)
            either.append(every)
        found = np.intersect1d(found, np.concatenate(either))
    return found


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, *, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The id and ``secrets`` of every text: an array of (kind, start, end), in text order.

    Spans are in characters, the end exclusive, and those of one rule don't
    overlap. Spans with the same start follow the order of the rules. A null or
    empty text has an empty array. Texts stay in their partitions, each block
    with an index of its own; nothing is shuffled.
    """
    spans = T.ArrayType(
        T.StructType([T.StructField("kind", T.StringType()), *(T.StructField(x, T.LongType()) for x in ("start", "end"))])
    )
    schema = T.StructType([T.StructField(doc_id, docs.schema[doc_id].dataType), T.StructField("secrets", spans)])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex({t for rule in rules for clause in rule.query for each in clause for t in each})
        for batch in batches:
            for part in batches_of_texts(batch, "text", 2 << 20):
                column = part.column("text")
                texts = [x or "" for x in column.to_pylist()]
                postings = index.postings(column)
                found: list[list[tuple]] = [[] for _ in texts]
                for order, rule in enumerate(rules):
                    for i in candidates(rule, postings, len(texts)).tolist():
                        for m in rule.regex.finditer(texts[i]):
                            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                                found[i].append((m.start(), order, m.end()))
                rows = [[{"kind": rules[o].kind, "start": a, "end": b} for a, o, b in sorted(x)] for x in found]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(rows, arrow)], names=[doc_id, "secrets"])

    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(scan, schema)


def redact_secrets(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The documents with each secret in ``text`` replaced by ``mark``; other columns and texts are unchanged.

    Overlapping secrets become one mark. Rows with a repeated or null id keep
    their own text, as each text is scanned where it is.
    """

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex({t for rule in RULES for clause in rule.query for each in clause for t in each})
        for batch in batches:
            for part in batches_of_texts(batch, text, 2 << 20):
                column = part.column(text)
                texts, postings = column.to_pylist(), index.postings(column)
                spans: dict[int, list[tuple[int, int]]] = {}
                for rule in RULES:
                    for i in candidates(rule, postings, len(texts)).tolist():
                        for m in rule.regex.finditer(texts[i] or ""):
                            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                                spans.setdefault(i, []).append(m.span())
                for i, found in spans.items():
                    kept, at = [], 0
                    for a, b in sorted(found):
                        if a >= at:
                            kept += [texts[i][at:a], mark]
                        at = max(at, b)
                    texts[i] = "".join([*kept, texts[i][at:]])
                columns = [pa.array(texts, column.type) if n == text else part.column(n) for n in part.schema.names]
                yield pa.RecordBatch.from_arrays(columns, names=part.schema.names)

    return docs.mapInArrow(redact, docs.schema)


def digest(docs: DataFrame) -> DataFrame:
    """Counts and spans of ``secrets`` as text: ``kind:start:end``, comma-joined; the base kinds also hashed."""
    base = ("assign", "access", "hex")

    def joined(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s.kind.isin(*kinds))

    return docs.select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in base),
        F.sha2(joined(of(*base)), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
