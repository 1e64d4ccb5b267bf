import os
import random

import numpy as np
from sentencepiece import SentencePieceProcessor

from ledgerspark.llm.pieces import PieceModel, decode, encode, encode_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def test_ids_and_texts_equal_the_library(spark):
    # the control pieces and deliberately odd characters are made up for the test
    texts = [None, "", " ", "  two  spaces ", "\x00\n\t", "▁ as text", "naïve 日本語 🙂 ﬁ", "<s> </s> <0x41>", " " * 70 + "x" + " " * 33, "same", "same"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    library = SentencePieceProcessor(model_file=MODEL)
    rows = decode(encode(docs, MODEL), MODEL).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == library.encode([t or "" for t in texts], add_eos=True)
    assert [r.decoded for r in rows] == [library.decode(r.ids) for r in rows]
    assert decode(encode(docs.limit(0), MODEL), MODEL).count() == 0


def test_random_and_long_words_equal_the_library():
    rng, model = random.Random(4), PieceModel(MODEL)
    library = SentencePieceProcessor(model_file=MODEL)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    texts = ["".join(rng.choices(few, k=rng.randrange(400))) for few in (LETTERS, "etaoins ", "ab", "=-_ .", pieces) for _ in range(200)]
    texts += [few * 20_000 for few in ("x", "=", " ", "ab", "-=")] + ["".join(rng.choices(LETTERS, k=50_000))]
    found = encode_texts(model, texts, {})
    assert [np.frombuffer(ids, "<i4").tolist() for ids in found] == library.encode(texts, add_eos=True)
