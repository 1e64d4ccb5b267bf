"""Loading ledger lines continuously as they arrive.

A line_id is loaded or quarantined once, on its first arrival. The warehouse
is the stream's memory: each micro-batch leaves out the lines that the fact
or the quarantine got from batch jobs or from earlier micro-batches, and drops
copies within itself in the shuffle that groups its lines by month. So the
stream keeps no state of its own, and reads the stored line ids once a batch.
Lines that arrive days or weeks after the rest of their document, or months
after their posting date, still load, because lines load independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerspark import schemas
from ledgerspark.model import MasterData
from ledgerspark.operators import dimensions as dim_ops
from ledgerspark.operators import journal, quality
from ledgerspark.operators.dedup import distinct_within
from ledgerspark.sources.sinks import checkpoint_folder, not_yet_stored, read_earlier_loads
from ledgerspark.streaming.common import read_batches, read_landing, write_batch


def start_journal_stream(
    spark: SparkSession,
    landing_dir: str,
    master: MasterData,
    warehouse_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts loading the lines landing in ``landing_dir`` into ``fact_journal_line``.

    Lines that a batch job loaded or quarantined in the same warehouse are
    skipped. A batch only looks at what batches before it wrote, so one that is
    replayed after a failure or a restart replaces exactly its own rows. The
    stream's progress lives under ``checkpoint_dir``.
    """
    failed = quality.failed_checks(quality.validate_codes(master))
    if failed:
        raise dim_ops.MasterDataError("master data failed checks: " + ", ".join(failed))
    dims = dim_ops.build_dimensions(spark, master, validate=False)
    checkpoint_folder(spark)
    fact_path = f"{warehouse_dir.rstrip('/')}/fact_journal_line"
    quarantine_path = f"{warehouse_dir.rstrip('/')}/journal_quarantine"

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = [
            read_earlier_loads(spark, path, schema, batch_id)
            for path, schema in ((fact_path, schemas.FACT_JOURNAL_LINE), (quarantine_path, schemas.JOURNAL_QUARANTINE))
        ]
        with not_yet_stored(batch, earlier, "line_id") as fresh:
            classified = journal.classify_lines(fresh, dims)
            loaded = distinct_within(journal.loaded_lines(classified), "fiscal_period_key")
            write_batch(loaded, fact_path, batch_id, ("fiscal_period_key",), grouped=True)
            write_batch(journal.quarantine_rows(classified), quarantine_path, batch_id, ("posting_month",), grouped=True)

    arrivals = read_landing(spark, landing_dir, schemas.JOURNAL_LINES, files_per_batch)
    writer = arrivals.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def loaded_fact(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The lines the stream has loaded so far."""
    return read_batches(spark, f"{warehouse_dir.rstrip('/')}/fact_journal_line", schemas.FACT_JOURNAL_LINE)


def loaded_quarantine(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The lines the stream has quarantined so far."""
    return read_batches(
        spark, f"{warehouse_dir.rstrip('/')}/journal_quarantine", schemas.JOURNAL_QUARANTINE
    )
