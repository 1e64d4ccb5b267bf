"""Benchmark passages against a comparison of all windows, and classifiers on texts they were not fitted on."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerspark.llm.decontamination import find_benchmark_passages
from ledgerspark.llm.language import identify_languages, learn_languages
from ledgerspark.llm.quality import grade_quality, learn_quality


def shingles(words):
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def similarity(a, b):
    common = (Counter(a) & Counter(b)).total()
    return common / (len(a) + len(b) - common)


def test_benchmark_passages_are_those_of_comparing_all_windows(spark):
    rng = np.random.default_rng(21)
    items = [[f"w{x}" for x in rng.integers(0, 3000, n)] for n in rng.integers(20, 120, 12)]
    texts = []
    for i in range(150):
        passage = list(items[i % 12])
        for at in rng.integers(0, len(passage), i % 5):  # up to four words are changed
            passage[at] = "changed"
        texts.append([*(f"w{x}" for x in rng.integers(0, 3000, 30)), *passage, *(f"w{x}" for x in rng.integers(0, 3000, 30))])
    true = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            own, of_text = shingles(item), shingles(text)
            best = max(similarity(of_text[s : s + len(own)], own) for s in range(len(of_text)))
            if best >= 0.8:
                true[d, i] = best
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in find_benchmark_passages(docs, benchmark).collect()}
    assert len(true) > 50 and found.keys() <= true.keys()
    assert len(found) >= 0.98 * len(true)
    assert all(abs(found[x] - true[x]) < 1e-9 for x in found)


def test_grades_of_new_texts_follow_those_learnt(spark):
    rng = np.random.default_rng(22)
    grades = rng.integers(0, 3, 900)
    # the better a text, the more of its words are of the good kind
    texts = [" ".join(f"{'good' if rng.random() < 0.1 + 0.4 * g else 'poor'}{rng.integers(50)}" for _ in range(80)) for g in grades]
    docs = spark.createDataFrame([(i, t, int(g)) for i, (t, g) in enumerate(zip(texts, grades, strict=True))], "doc_id long, text string, grade int")
    model = learn_quality(docs, docs.where("doc_id < 600"), F.col("grade"))
    new = grade_quality(docs.where("doc_id >= 600"), model).collect()
    assert np.mean([round(r.expected_grade) == r.grade for r in new]) > 0.9
    assert np.mean([r.selected == (r.grade >= 1) for r in new]) > 0.95


def test_languages_of_new_texts_are_told_apart(spark):
    rng = np.random.default_rng(23)
    syllables = {x: ["".join(rng.choice(list("abcdefghijklmnop"), 3)) for _ in range(40)] for x in ("aa", "bb", "cc")}
    rows = []
    for i in range(600):
        lang = ("aa", "bb", "cc")[i % 3]
        rows.append((i, " ".join("".join(rng.choice(syllables[lang], 2)) for _ in range(25)), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs.where("doc_id >= 300"), learn_languages(docs.where("doc_id < 300"))).collect()
    assert len(found) == 300 and np.mean([r.language == rows[r.doc_id][2] for r in found]) > 0.98
