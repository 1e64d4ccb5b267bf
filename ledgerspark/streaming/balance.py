"""Keeping the monthly debit-credit reconciliation current as lines stream in.

Each line_id counts once, whenever its first copy arrives. The stream's memory
are two tables beside its progress: the line_ids counted so far, and the
monthly totals of each micro-batch, at most one row per fiscal month. Late
lines, even months after their posting date, still update their month: there
is no watermark. Every micro-batch rewrites the whole reconciliation from the
totals. It only looks at what batches before it counted and replaces its own
rows, so a replayed batch leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ledgerspark import schemas
from ledgerspark.functions.calendar import FiscalCalendar
from ledgerspark.functions.money import as_total
from ledgerspark.operators.dedup import distinct_lines
from ledgerspark.operators.reports import monthly_balance_check
from ledgerspark.sources.sinks import checkpoint_folder, not_yet_stored, read_earlier_loads, replace_table
from ledgerspark.streaming.common import read_batches, read_landing, write_batch

BALANCE_COLUMNS = [
    "fiscal_year",
    "calendar_month",
    "month_name",
    "total_debits",
    "total_credits",
    "variance",
]

COUNTED_LINES = StructType([StructField("line_id", LongType())])
MONTHLY_TOTALS = StructType(
    [StructField("fiscal_year", StringType()), StructField("calendar_month", IntegerType()), StructField("month_name", StringType())]
    + [StructField(total, schemas.MONEY_SUM) for total in BALANCE_COLUMNS[3:]]
)


def start_balance_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    calendar: FiscalCalendar | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts maintaining the monthly reconciliation of the lines landing in ``landing_dir``."""
    calendar = calendar or FiscalCalendar()
    checkpoint_folder(spark)
    root = checkpoint_dir.rstrip("/")
    counted_path, totals_path = f"{root}/counted_lines", f"{root}/monthly_totals"

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        counted = read_earlier_loads(spark, counted_path, COUNTED_LINES, batch_id)
        with not_yet_stored(batch, [counted], "line_id") as fresh:
            lines = distinct_lines(fresh, ["posting_date", "debit_credit", "amount_local"])
            write_batch(monthly_balance_check(lines, calendar), totals_path, batch_id)
            write_batch(distinct_lines(fresh, ["line_id"]), counted_path, batch_id, grouped=True)
        totals = read_batches(spark, totals_path, MONTHLY_TOTALS)
        sums = [as_total(F.sum(c)).alias(c) for c in BALANCE_COLUMNS[3:]]
        replace_table(totals.groupBy(BALANCE_COLUMNS[:3]).agg(*sums), output_dir)

    arrivals = read_landing(spark, landing_dir, schemas.JOURNAL_LINES, files_per_batch)
    writer = arrivals.writeStream.foreachBatch(count_batch).option("checkpointLocation", f"{root}/progress")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_balance(spark: SparkSession, output_dir: str) -> DataFrame:
    """The reconciliation as of the stream's last trigger, ordered by month."""
    return spark.read.parquet(output_dir).select(BALANCE_COLUMNS).orderBy(
        "fiscal_year", "calendar_month"
    )
