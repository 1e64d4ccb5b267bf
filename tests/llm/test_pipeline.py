"""Each stage of the corpus pipeline, on small documents whose fate is known."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def passage(seed, words=60):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 10_000, words))


def documents(spark, texts):
    rows = [(i, t, "en", "web", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The other tables: good texts are made of words w..., poor ones of digits, and one benchmark item."""
    path = str(tmp_path_factory.mktemp("tables"))
    labels = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    labels.write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, passage(900, 40))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(spark, folder, stage, docs):
    found = STAGES[stage](spark, docs, folder)
    assert found.columns == docs.columns
    return {r.doc_id: r.text for r in found.collect()}


def test_poor_texts_are_dropped(spark, folder):
    texts = [passage(i) if i % 2 else "77 1234 ## " * 20 for i in range(440)]
    assert set(kept(spark, folder, "quality", documents(spark, texts))) == set(range(1, 440, 2))


def test_one_of_each_group_of_near_copies_stays(spark, folder):
    texts = [passage(1), passage(1) + " more", passage(2), passage(1), passage(3), None, ""]
    assert set(kept(spark, folder, "near copies", documents(spark, texts))) == {0, 2, 4, 5}


def test_near_copies_in_a_large_group_with_a_common_passage_are_dropped(spark, folder):
    texts = []
    for i in range(100):
        own = [f"t{i}w{j}" for j in range(40)]
        changed = ["new" if j % 5 == 2 else w for j, w in enumerate(own)]
        texts += [" ".join(x) + " " + passage(500, 100) for x in (own, changed)]
    assert set(kept(spark, folder, "near copies", documents(spark, texts))) == set(range(0, 200, 2))


def test_texts_with_a_benchmark_item_are_dropped(spark, folder):
    texts = [passage(1), f"{passage(2)} {passage(900, 40)} {passage(3)}", passage(900, 40).upper(), passage(900, 10), None, ""]
    assert set(kept(spark, folder, "benchmark leaks", documents(spark, texts))) == {0, 3, 4, 5}


def test_secrets_are_redacted(spark, folder):
    # the password is made up for the test
    texts = ["login with password = hunter2hunter2 today", "nothing to hide", None]
    docs = documents(spark, texts)
    found = kept(spark, folder, "secrets", docs)
    assert "hunter2" not in found[0] and found[0].startswith("login with") and found[0].endswith("today")
    assert found[1] == texts[1] and not found[2]
    counted = STAGES["secrets"](spark, docs, folder).where("doc_id < 2 and n_chars = length(text)")
    assert counted.count() == 2


def test_sequences_hold_the_token_ids(spark, folder):
    texts = [passage(1, 3000), passage(2), None, ""]
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    found = STAGES["packing"](spark, documents(spark, texts), folder).toPandas().sort_values(["doc_id", "piece"])
    for i, text in enumerate(texts):
        ids = np.concatenate(found.ids[found.doc_id == i].tolist()).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    assert (found.ids.map(len) == found.length).all()


def test_all_stages_take_an_empty_table(spark, folder):
    docs = documents(spark, [passage(1)]).where("doc_id < 0")
    for stage in STAGES.values():
        assert stage(spark, docs, folder).count() == 0
