"""SentencePiece byte-pair encoding of texts and decoding of ids, by vectorised merge rounds.

A batch's new words lie end to end in one array of symbols. Each round merges,
in every word at once, the pair of neighbours that ranks first, until no two
neighbours form a piece of the vocabulary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.llm.words import batches_of_texts

#: Encoded words that a Python worker remembers at most.
REMEMBERED_WORDS = 500_000

#: Rank of two neighbours that form no piece.
NEVER = np.iinfo(np.int32).max

SPACE = "▁"


class PieceModel:
    """The vocabulary of a SentencePiece byte-pair model with byte fallback.

    Ids stand for pieces; a character outside the vocabulary is its code point
    plus the size of the vocabulary until its bytes replace it.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.size, self.end = model.get_piece_size(), model.eos_id()
        names = [model.id_to_piece(i) for i in range(self.size)]
        raw = {i: bytes([int(names[i][3:5], 16)]) for i in range(self.size) if model.is_byte(i)}
        if len(raw) != 256 or model.normalize("ﬁ  x") != f"{SPACE}ﬁ{SPACE * 2}x":
            raise ValueError(f"{path} has no byte fallback, or changes texts before it encodes them")
        kept = [i for i in range(self.size) if i not in raw and not model.is_control(i) and not model.is_unknown(i)]
        self.bytes = np.array(sorted(raw, key=raw.get), np.int32)
        self._learn_pairs({names[i]: i for i in kept}, {i: model.get_score(i) for i in kept})
        meant = {i: names[i].replace(SPACE, " ").encode() for i in kept} | raw | {model.unk_id(): " ⁇ ".encode()}
        texts = [meant.get(i, b"") for i in range(self.size)]
        self.text_lengths = np.array([len(t) for t in texts])
        self.text_starts = np.cumsum(self.text_lengths) - self.text_lengths
        self.texts = np.frombuffer(b"".join(texts), np.uint8)

    def _learn_pairs(self, ids: dict[str, int], scores: dict[int, float]) -> None:
        """All ways to form a piece from two: their key, the piece and its rank. Equal scores rank equally."""
        self.characters = np.arange(0x110000, dtype=np.int64) + self.size
        for name, i in ids.items():
            if len(name) == 1:
                self.characters[ord(name)] = i

        def symbol(part: str) -> int | None:
            return int(self.characters[ord(part)]) if len(part) == 1 else ids.get(part)

        ranks = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = []
        for name, i in ids.items():
            for cut in range(1, len(name)):
                left, right = symbol(name[:cut]), symbol(name[cut:])
                if left is not None and right is not None:
                    pairs.append((left << 32 | right, i, ranks[scores[i]]))
        keys, merged, rank = np.array(sorted(pairs), np.int64).reshape(-1, 3).T
        self.keys, self.merged, self.ranks = np.append(keys, NEVER << 32), np.append(merged, 0), np.append(rank, NEVER)
        self.longest = max(map(len, ids))
        # Pieces of several spaces merge after all others, and from the left. If the first ones of a long run
        # then join into the longest piece, nothing joins that with what follows, and the run can be cut there.
        several = [name for name in ids if name.startswith(SPACE * 2)]
        last = {scores[ids[name]] for name in several} == {min(scores.values())} and not any(n.strip(SPACE) for n in several)
        full = np.array([ids.get(SPACE * self.longest, -1)], "<i4").tobytes()
        alike = last and encode_words(self, [SPACE * (self.longest + 1)])[0].startswith(full)
        first = f"{SPACE}{{{self.longest}}}(?={SPACE})|" if alike else ""
        inside = any(re.search(f"[^{SPACE}]{SPACE}", name) for name in ids)
        self.words = re.compile("(?s:.+)" if inside else f"{first}{SPACE}*[^{SPACE}]+|{SPACE}+").findall

    def pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each two symbols form, and its rank: NEVER if there is none."""
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys)
        return self.merged[at], np.where(self.keys[at] == keys, self.ranks[at], NEVER)


def _lowest(ranks: np.ndarray, width: int) -> np.ndarray:
    """The lowest rank among each pair and the ``width`` - 1 pairs after it."""
    found, covered = np.append(ranks, np.full(width - 1, NEVER, ranks.dtype)), 1
    while covered < width:
        step = min(covered, width - covered)
        found, covered = np.minimum(found[:-step], found[step:]), covered + step
    return found


def _first_pairs(ranks: np.ndarray, starts: np.ndarray, lengths: np.ndarray, reach: int) -> np.ndarray:
    """The pairs that rank first in their word, in order.

    In a long word a pair need only rank first within ``reach`` symbols, as no
    piece is longer. Equal pairs merge from the left, so one waits while any
    before it, each within reach of the next, has to wait.
    """
    best = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
    at = np.flatnonzero((ranks == best) & (ranks < NEVER))
    long = np.repeat(lengths > 8 * reach, lengths)
    if not long.any():
        return at
    behind = _lowest(np.append(np.full(reach, NEVER, ranks.dtype), ranks), reach + 1)
    ahead = behind[reach:]
    near = np.minimum(ahead, behind[: len(ranks)])
    some = np.flatnonzero(long & (ranks == ahead) & (ranks < NEVER))
    waits = np.cumsum(ranks[some] > near[some])
    chain = np.flatnonzero(np.diff(some, prepend=-reach - 1) > reach)
    before = np.append(0, waits)[chain]
    free = waits == np.repeat(before, np.diff(np.append(chain, len(some))))
    return np.sort(np.concatenate([at[~long[at]], some[free]]))


def _merge_round(model: PieceModel, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One round: the symbols left, their words, and whether each word had a pair to merge.

    Of a word's first pairs the leftmost merges first. The others follow in the
    same round, up to one whose piece forms a pair with a neighbour that ranks
    no worse, as that pair has to merge before them.
    """
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    lengths = np.diff(np.append(starts, len(word)))
    merged, ranks = model.pair(symbols, np.append(symbols[1:], 0))
    ranks[starts + lengths - 1] = NEVER
    at = _first_pairs(ranks, starts, lengths, model.longest)
    busy = np.repeat(np.minimum.reduceat(ranks, starts) < NEVER, lengths)
    if not len(at):
        return symbols, word, busy
    # of pairs that overlap, every second one merges
    run = np.flatnonzero(np.diff(at, prepend=-9) != 1)
    at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
    after = np.concatenate([[0, 0], symbols, [0, 0]])
    after[at + 2] = merged[at]
    follows = np.diff(at, prepend=-9) == 2
    _, left = model.pair(after[at + 1 - follows], merged[at])
    _, right = model.pair(merged[at], np.append(symbols, [0, 0])[at + 2])
    edge = np.concatenate([[-1], word, [-1, -1]])
    left[edge[at] != word[at]] = NEVER
    right[edge[at + 3] != word[at]] = NEVER
    early = np.minimum(left, right) <= ranks[at]
    chain = np.flatnonzero((np.diff(word[at], prepend=-1) != 0) | (np.diff(at, prepend=0) > model.longest))
    seen = np.cumsum(early) - early
    at = at[seen == np.repeat(seen[chain], np.diff(np.append(chain, len(at))))]
    symbols[at] = merged[at]
    kept = np.ones(len(symbols), bool)
    kept[at + 1] = False
    return symbols[kept], word[kept], busy[kept]


def encode_words(model: PieceModel, words: list[str]) -> list[bytes]:
    """The ids of each word that isn't empty, as 32-bit numbers."""
    symbols = model.characters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    done = []
    while len(symbols):
        symbols, word, busy = _merge_round(model, symbols, word)
        done.append((symbols[~busy], word[~busy]))
        symbols, word = symbols[busy], word[busy]
    symbols, word = (np.concatenate(x) for x in zip(*done, strict=True))
    order = np.argsort(word, kind="stable")
    symbols, word = symbols[order], word[order]
    unknown = symbols >= model.size
    points = (symbols[unknown] - model.size).astype("<u4")
    lengths = np.ones(len(symbols), np.int64)
    lengths[unknown] += (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
    ids = np.repeat(symbols, lengths).astype("<i4")
    ids[np.repeat(unknown, lengths)] = model.bytes[np.frombuffer(points.tobytes().decode("utf-32-le").encode(), np.uint8)]
    bounds = 4 * np.searchsorted(np.repeat(word, lengths), np.arange(len(words) + 1))
    data = ids.tobytes()
    return [data[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


def decode_ids(model: PieceModel, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The text of each run of ids between two offsets, without the space put before its first word."""
    lengths = model.text_lengths[ids]
    ends = np.cumsum(lengths)
    data = model.texts[np.arange(lengths.sum()) + np.repeat(model.text_starts[ids] - ends + lengths, lengths)].tobytes()
    bounds = np.append(0, ends)[offsets].tolist()
    return [data[a:b].removeprefix(b" ").decode(errors="replace") for a, b in zip(bounds, bounds[1:], strict=False)]


_models: dict[str, PieceModel] = {}
_remembered: dict[str, dict[str, bytes]] = {}


def _model(path: str) -> PieceModel:
    return _models.get(path) or _models.setdefault(path, PieceModel(path))


def encode_texts(model: PieceModel, texts: list[str], known: dict[str, bytes]) -> list[bytes]:
    """Each text's ids and the end id. ``known`` has words encoded before, and gets the new ones."""
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    split = [model.words(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
    new = list({w for words in split for w in words}.difference(known))
    if new:
        known.update(zip(new, encode_words(model, new), strict=True))
    end = np.array([model.end], "<i4").tobytes()
    return [b"".join(map(known.__getitem__, words)) + end for words in split]


def encode(docs: DataFrame, model_path: str, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's id and ``ids``: what the SentencePiece library gives for the whole text, and the end id.

    A null text counts as empty, which is the end id alone. Other columns are
    left out. The model needs byte fallback and no normalisation of its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = _model(model_path), _remembered.setdefault(model_path, {})
        for batch in batches:
            for part in batches_of_texts(batch, "text"):
                found = encode_texts(model, [t or "" for t in part.column("text").to_pylist()], known)
                offsets = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column("id"), ids], names=[doc_id, "ids"])

    schema = T.StructType(
        [T.StructField(doc_id, docs.schema[doc_id].dataType), T.StructField("ids", T.ArrayType(T.IntegerType()))]
    )
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(run, schema)


def decode(encoded: DataFrame, model_path: str, *, ids: str = "ids") -> DataFrame:
    """Adds ``decoded``, the text that the ids stand for, in place of any such column.

    Null ids give an empty text. Bytes that form no character become U+FFFD.
    """
    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                column = part.column(ids)
                lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                texts = decode_ids(model, column.flatten().to_numpy(), np.append(0, np.cumsum(lengths)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))
