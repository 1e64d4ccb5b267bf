"""Posting documents continuously as they arrive.

Each doc_id posts or is quarantined once, on its first arrival, which is
its earliest-entered delivery: a re-delivery is ignored however late it
comes, and documents entered long after their posting date still post.

Every micro-batch runs the batch merge: it keeps the earliest delivery of
each doc_id in the batch, skips doc_ids that earlier batches already
handled, posts the rest, and records their doc_ids in ``posting_keys``.
The fact, the quarantine and the keys of batch N are written into
partitions ``batch_id=N`` (documents that batch jobs handled are skipped) and the skip only looks at keys of batches before
N, so a batch replayed after a failure or a restart produces and replaces
exactly its own rows. The keys table is the stream's memory: one bigint per
document, scanned (never shuffled) after being cut down to the batch's ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerspark import schemas
from ledgerspark.functions.ledger import document_number
from ledgerspark.model import MasterData
from ledgerspark.operators import dimensions as dim_ops
from ledgerspark.operators import posting, quality
from ledgerspark.operators.dedup import earliest_deliveries, not_seen_before
from ledgerspark.sources.sinks import checkpoint_folder, read_whole_loads, table_exists
from ledgerspark.streaming.common import read_batches, read_landing, write_batch


def start_posting_stream(
    spark: SparkSession,
    landing_dir: str,
    master: MasterData,
    warehouse_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts posting the documents landing in ``landing_dir`` into the warehouse.

    Postings go to ``fact_gl_posting``, rejected documents to
    ``posting_quarantine`` and handled doc_ids to ``posting_keys`` under
    ``warehouse_dir``. With ``available_now`` the query processes what has
    landed and stops; otherwise it keeps running. Master data is validated
    once, before the stream starts.
    """
    failed = quality.failed_checks(quality.validate_master_data(master))
    if failed:
        raise dim_ops.MasterDataError("master data failed checks: " + ", ".join(failed))
    dims = dim_ops.build_dimensions(spark, master, validate=False)
    checkpoint_folder(spark)
    root = warehouse_dir.rstrip("/")
    fact_path = f"{root}/fact_gl_posting"
    quarantine_path = f"{root}/posting_quarantine"
    keys_path = f"{root}/posting_keys"

    def post_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = earliest_deliveries(batch)
        if table_exists(spark, keys_path):
            history = spark.read.parquet(keys_path).where(F.col("batch_id") < batch_id)
            fresh = not_seen_before(fresh, history)
        posted = read_whole_loads(spark, fact_path, schemas.FACT_GL_POSTING)
        if posted is not None:
            numbered = fresh.withColumn("document_number", document_number(F.col("doc_id")))
            fresh = not_seen_before(numbered, posted, "document_number").drop("document_number")
        rejected = read_whole_loads(spark, quarantine_path, schemas.POSTING_QUARANTINE)
        if rejected is not None:
            fresh = not_seen_before(fresh, rejected)
        # the tables written below are read above, so what is new is stored first
        run = posting.posting_run(fresh.checkpoint(), dims, deduplicate=False)
        classified = run.classified.persist()
        try:
            write_batch(run.fact, fact_path, batch_id, ("fiscal_period_key",))
            write_batch(run.quarantine, quarantine_path, batch_id)
            write_batch(classified.select("doc_id"), keys_path, batch_id)
        finally:
            classified.unpersist()

    arrivals = read_landing(spark, landing_dir, schemas.POSTING_DOCUMENTS, files_per_batch)
    writer = arrivals.writeStream.foreachBatch(post_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def posted_fact(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The postings the stream has written so far."""
    return read_batches(spark, f"{warehouse_dir.rstrip('/')}/fact_gl_posting", schemas.FACT_GL_POSTING)


def posted_quarantine(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The documents the stream has quarantined so far."""
    return read_batches(
        spark, f"{warehouse_dir.rstrip('/')}/posting_quarantine", schemas.POSTING_QUARANTINE
    )
