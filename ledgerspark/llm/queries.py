"""One job for each operator, over the tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import decontamination, language, near_dedup, neighbours, packing, pieces, quality, repeats, secret_scan, sharding, toxicity, whitening

#: Tokens in a training sequence.
SEQUENCE_TOKENS = 2048

#: Shards that the corpus is dealt into.
SHARDS = 24

#: Most components that embeddings are whitened to.
COMPONENTS = 32

#: Columns of whitened embeddings.
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def packed(docs: DataFrame, *, with_ids: bool = False) -> DataFrame:
    """Packs documents into training sequences of SEQUENCE_TOKENS: one row for each piece of a document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer, SEQUENCE_TOKENS, with_ids=with_ids), SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packs all documents into training sequences."""
    return packed(documents(spark, sf_dir))


def corpus_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deals all documents into SHARDS shards whose numbers of documents differ by one at most."""
    docs = documents(spark, sf_dir)
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shard_evenly(docs, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Finds secrets in every document: counts by kind and the spans."""
    return secret_scan.digest(secret_scan.find_secrets(documents(spark, sf_dir)))


def _remainder(of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicts the language of every document, from those that aren't held out."""
    docs = documents(spark, sf_dir)
    model = language.learn_languages(docs.where(_remainder(5) != 0))
    found = language.identify_languages(docs, model)
    return found.select(
        "doc_id",
        F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("cosine").alias("score"),
        "accepted",
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores every document for toxicity, by the labels of those that aren't held out."""
    docs, labels = documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.learn_toxicity(docs, labels.where(_remainder(4) != 2), F.col("toxic"))
    found = toxicity.score_toxicity(docs, model)
    return found.select(
        "doc_id",
        F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out"),
        F.col("probability").alias("score"),
        (F.col("probability") >= 0.3).cast("int").alias("predicted"),
        "passages",
    )


def rated_grade() -> Column:
    """Grade of a rated document: 0 for poor text, 1 for good but toxic text, 2 for good text."""
    return F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)


def graded_documents(docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their grades, learnt from those that are rated."""
    ratings = docs.sparkSession.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.grade_quality(docs, quality.learn_quality(docs, ratings, rated_grade()))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grades every document: expected grade, probability of good text, and whether it is selected."""
    graded = graded_documents(documents(spark, sf_dir), sf_dir)
    return graded.select("doc_id", "expected_grade", "tail_probability", "selected")


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups near copies among all documents: each document with the smallest id of its group."""
    return near_dedup.group_near_copies(documents(spark, sf_dir))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Finds passages of benchmark items in all documents: one row for each document and item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.find_benchmark_passages(documents(spark, sf_dir), benchmark)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest neighbours, among all embeddings, of each whose id is divisible by 50."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return neighbours.nearest_neighbours(embeddings, embeddings.where("vec_id % 50 = 0"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Removes passages that occur earlier in the corpus: word counts and a hash of what is left."""
    found = repeats.drop_repeats(documents(spark, sf_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def piece_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encodes all documents into pieces and decodes them again: counts of ids and hashes of both."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = pieces.decode(pieces.encode(documents(spark, sf_dir), model), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whitens all embeddings: one row for each vector and component, with the fit's own figures."""
    vectors = whitening.whole_numbers(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    model = whitening.learn_whitening(vectors, COMPONENTS)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    found = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
