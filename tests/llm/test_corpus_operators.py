import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import language, near_dedup, neighbours
from ledgerspark.llm.components import connected_components
from ledgerspark.llm.decontamination import find_benchmark_passages
from ledgerspark.llm.language import identify_languages, learn_languages
from ledgerspark.llm.near_dedup import drop_near_copies, edit_distance, group_near_copies
from ledgerspark.llm.neighbours import nearest_neighbours
from ledgerspark.llm.quality import grade_quality, learn_quality
from ledgerspark.llm.toxicity import learn_toxicity, maximal_segments, score_toxicity

WORDS = [f"word{i}" for i in range(60)]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(1, None), (2, ""), (3, "?!"), (4, " ".join(WORDS)), (5, " ".join(WORDS).upper()), (6, " ".join(WORDS[:30] + ["new"] + WORDS[30:])), (7, "x " * 30_000)]
    return spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, label int, hits int")


def test_near_copies_share_a_class(odd):
    got = dict(group_near_copies(odd).collect())
    assert got == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 4, 7: 7}
    assert group_near_copies(odd.limit(0)).count() == 0


def test_near_copies_are_those_of_comparing_all_pairs(spark):
    rng = np.random.default_rng(11)
    common = [f"c{i}" for i in range(60)]
    texts = []
    for _ in range(60):
        own = [f"w{x}" for x in rng.integers(0, 5000, 70)]
        for _ in range(rng.integers(1, 6)):  # a chain: each version is an edit of the one before
            own = [f"n{rng.integers(5000)}" if rng.random() < 0.02 else w for w in own]
            texts.append(own + common)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    found = dict(group_near_copies(docs).collect())
    numbers = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}))}
    codes = [np.array([numbers[w] for w in t], np.uint16).tobytes() for t in texts]
    near = [(a, b) for a in range(len(texts)) for b in range(a) if edit_distance(codes[a], codes[b], 26) is not None]
    assert len(near) > 200 and sum(found[a] == found[b] for a, b in near) >= 0.99 * len(near)
    chains = np.unique([found[i] for i in range(len(texts))])
    assert len(chains) == 60


def test_near_copies_that_share_only_a_common_passage_meet(spark):
    common, texts = [f"c{i}" for i in range(100)], []
    for i in range(100):
        own = [f"t{i}w{j}" for j in range(40)]
        texts += [own + common, ["new" if j % 5 == 2 else w for j, w in enumerate(own)] + common]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert dict(group_near_copies(docs).collect()) == {i: i - i % 2 for i in range(200)}


def test_blocks_of_texts_join_all_classes_with_near_copies(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TEXTS_PER_BLOCK", 7)
    rng, base = np.random.default_rng(3), np.arange(100, dtype=np.uint16)
    # edits of one text, about as far from each other as near copies can be
    texts = [np.where(rng.random(100) < 0.11, rng.integers(1000, 60_000, 100), base).astype(np.uint16).tobytes() for _ in range(60)]
    near = [(a, b) for a in range(60) for b in range(a) if edit_distance(texts[a], texts[b], 20) is not None]
    assert 200 < len(near) < 1500
    docs = spark.createDataFrame([(i, i, bytearray(t)) for i, t in enumerate(texts)], "id long, class long, codes binary")
    links = near_dedup._compared_in_blocks(docs, 0.8)
    found = {tuple(sorted(x, reverse=True)) for x in links.collect()}
    assert found <= set(near) and len(found) < len(near)
    every = spark.createDataFrame(near, "a long, b long")
    assert sorted(connected_components(links).collect()) == sorted(connected_components(every).collect())


def test_dropping_near_copies_keeps_all_columns(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 7), (2, "a b c d e f", 8)], "doc_id long, text string, _copy int")
    assert drop_near_copies(docs).collect() == [(1, "a b c d e f", 7)]


def test_edit_distance_within_a_limit():
    a, b = (np.array(x, np.uint16).tobytes() for x in ([1, 2, 3, 4, 5], [1, 3, 4, 9, 5, 6]))
    assert [edit_distance(a, b, k) for k in (1, 2, 3, 5)] == [None, None, 3, 3]


def test_benchmark_passages(spark, odd):
    items = spark.createDataFrame([(1, " ".join(WORDS[10:40])), (2, None), (3, "word1 word2"), (4, "a b c d e f g")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.start for r in find_benchmark_passages(odd, items).collect()}
    assert got.keys() == {(4, 1), (5, 1), (6, 1)} or got.keys() == {(4, 1), (5, 1)}
    assert got[4, 1] == 10


def test_neighbours_equal_brute_force(spark):
    vectors = np.random.default_rng(5).normal(size=(300, 8))
    vectors[7] = vectors[8] = vectors[9]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [0.0] * 8), (1000, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, table.where("vec_id % 50 = 0 or vec_id = 8")).orderBy("query_id", "rank").collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for q in (0, 8, 250):
        score = (unit @ unit[q]).round(12)
        score[q] = -2
        assert [r.vec_id for r in got if r.query_id == q] == np.lexsort((np.arange(300), -score))[:5].tolist()
    assert {r.query_id for r in got} == {0, 8, 50, 100, 150, 200, 250}


def test_neighbours_are_found_among_many_lists_of_vectors_that_dont_cluster(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_ROWS", 50)  # 121 lists
    vectors = np.random.default_rng(6).normal(size=(6000, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    score = unit[::20] @ unit.T
    score[np.arange(300), np.arange(300) * 20] = -2
    true = {(q * 20, int(v)) for q, row in enumerate(np.argsort(-score, axis=1)[:, :5]) for v in row}
    assert len(got & true) >= 0.9 * len(true)


def test_neighbours_of_split_lists_and_many_copies_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_AT_ONCE", 7)
    monkeypatch.setattr(neighbours, "VECTORS_AT_ONCE", 50)
    vectors = np.random.default_rng(8).normal(size=(900, 6))
    vectors[300:600] = vectors[300]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 5 = 0"), k=3).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert found.keys() == set(range(0, 900, 5))
    for q, got in found.items():
        score = (unit @ unit[q]).round(12)
        score[q] = -2
        assert got == np.lexsort((np.arange(900), -score))[:3].tolist()
    assert nearest_neighbours(table.limit(0), table).count() == nearest_neighbours(table, table.limit(0)).count() == 0


def segments_by_halves(scores, low, high):
    """Maximal segments by definition: the best one, then those to its left and right."""
    sums = {(a, b): int(scores[a:b].sum()) for a in range(low, high) for b in range(a + 1, high + 1)}
    best = max(sums.values(), default=0)
    if best <= 0:
        return []
    a, b = min((k for k, v in sums.items() if v == best), key=lambda k: (k[1] - k[0], k))
    return [*segments_by_halves(scores, low, a), (a, b, float(best)), *segments_by_halves(scores, b, high)]


def test_maximal_segments_are_those_of_the_definition():
    rng = np.random.default_rng(12)
    for _ in range(200):
        # powers of three with signs have no equal sums, so the segments are unique
        scores = rng.choice([-1, 1], 12) * 3 ** rng.permutation(12)
        assert maximal_segments(scores) == segments_by_halves(scores, 0, 12)
    falling = np.tile([2, -3], 200_000)
    assert len(maximal_segments(falling)) == 200_000


def test_maximal_segments():
    assert maximal_segments(np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5])) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def test_classifiers_take_odd_rows_and_empty_tables(spark, odd):
    labels = spark.createDataFrame([(4, 1), (7, 0), (None, 1)], "doc_id long, good int")
    for known in (labels, labels.limit(0)):
        graded = grade_quality(odd, learn_quality(odd, known, F.col("good")))
        assert graded.count() == 7 and graded.where("selected is null").count() == 0
        toxic = score_toxicity(odd, learn_toxicity(odd, known, F.col("good")))
        assert toxic.where("probability between 0 and 1").count() == 7
    texts = odd.withColumn("lang", F.when(F.col("doc_id") > 3, "xx"))
    found = {r.doc_id: r.language for r in identify_languages(odd, learn_languages(texts)).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "xx", 5: "xx", 6: "xx", 7: "xx"}
    assert identify_languages(odd, learn_languages(texts.limit(0))).where("language = 'und'").count() == 7


def test_languages_are_learnt_from_different_texts(spark, monkeypatch):
    rows = [("one two", "xx"), ("three four", "xx")] + [("eins zwei", "yy"), ("drei vier", "yy")] * 500
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.language for r in identify_languages(docs, learn_languages(docs, per_language=2)).collect()}
    assert found == {i: lang for i, (_, lang) in enumerate(rows)}
    monkeypatch.setattr(language, "fit_centroids", lambda counts, languages: languages)
    assert learn_languages(docs, per_language=2) == ["xx", "xx", "yy", "yy"]


def test_words_of_few_toxic_texts_count(spark):
    # made up for the test: "bad0" to "bad5" stand for insults, each in ten labelled texts
    rng = np.random.default_rng(7)
    rows = [(i, " ".join(f"w{x}" for x in rng.choice(400, 100, replace=False)), 0) for i in range(600)]
    rows += [(600 + i, " ".join([*(f"w{x}" for x in rng.choice(400, 20)), f"bad{i % 6}"]), 1) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    new = spark.createDataFrame([(i, f"w1 w2 w3 bad{i} w4 w5") for i in range(6)] + [(6, "w1 w2 w3 w6 w4 w5")], "doc_id long, text string")
    found = {r.doc_id: r.best for r in score_toxicity(new, learn_toxicity(docs, docs, F.col("toxic"))).collect()}
    assert all(found[i] > 0 for i in range(6)) and found[6] == 0
