import random
import re

from ledgerspark.llm import repeats
from ledgerspark.llm.repeats import drop_repeats


def word_by_word(texts):
    """Removes repeated windows of 20 words by comparing every window with all earlier ones."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts}
    seen, kept = set(), {}
    for i in sorted(words):
        gone = set()
        for start in range(len(words[i]) - 19):
            window = tuple(words[i][start : start + 20])
            if window in seen:
                gone.update(range(start, start + 20))
            seen.add(window)
        kept[i] = (len(words[i]), len(gone), " ".join(w for k, w in enumerate(words[i]) if k not in gone))
    return kept


def test_removes_what_comparing_all_windows_removes(spark):
    rng = random.Random(3)
    passage = [f"p{i}" for i in range(45)]
    texts = [(0, None), (1, ""), (2, "one word \x1c"), (3, "again " * 70), (4, "\t".join(passage[:19])), (5, " ".join(passage[:20]))]
    for i in range(6, 40):
        own = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(60))]
        at, low = rng.randrange(len(own) + 1), rng.randrange(30)
        texts.append((i, " \n".join(own[:at] + passage[low : low + rng.randrange(45)] + own[at:])))
    texts += [(40 + i, t) for i, (_, t) in enumerate(texts[20:30])]
    df = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, hits int").repartition(3)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in drop_repeats(df).collect()}
    assert got == word_by_word(texts)
    assert drop_repeats(df.limit(0)).count() == 0


def test_many_ranges_find_the_same(spark, monkeypatch):
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(60)]
    texts = [(i, " ".join([f"w{rng.randrange(900)}" for _ in range(rng.randrange(90))] + passage[rng.randrange(30) :])) for i in range(80)]
    monkeypatch.setattr(repeats, "HASHES_PER_RANGE", 100)
    df = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in drop_repeats(df).collect()} == word_by_word(texts)
