"""Streams fed in entered_at order, stopped and restarted, end equal to the batch jobs."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from source_tables import ODD, SF0001
from ledgerspark.operators import dimensions, posting
from ledgerspark.operators.dedup import distinct_lines
from ledgerspark.operators import journal as journal_ops
from ledgerspark.operators.reports import monthly_balance_check
from ledgerspark.plans import warehouse as jobs
from ledgerspark.sources.tables import SourceTables
from ledgerspark.streaming.balance import current_balance, start_balance_stream
from ledgerspark.streaming.journal import loaded_fact, start_journal_stream
from ledgerspark.streaming.posting import posted_fact, posted_quarantine, start_posting_stream


def feed(spark, table, landing, run, slices=3):
    """Lands the table slice by slice in entered_at order, restarting the stream after each."""
    ordered = table.withColumn("_slice", F.ntile(slices).over(Window.orderBy("entered_at")))
    for i in range(1, slices + 1):
        ordered.where(F.col("_slice") == i).drop("_slice").write.mode("append").parquet(landing)
        run()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def src(spark):
    return SourceTables(spark, SF0001)


@pytest.mark.parametrize("folder", [SF0001, ODD], ids=["sf0.001", "odd"])
def test_posting_stream_equals_batch(spark, folder, tmp_path):
    src = SourceTables(spark, folder)
    landing, warehouse, checkpoint = (str(tmp_path / p) for p in ["landing", "warehouse", "checkpoint"])
    master = src.master()

    def run():
        start_posting_stream(spark, landing, master, warehouse, checkpoint).awaitTermination()

    feed(spark, src.posting_documents, landing, run)
    run()
    batch = posting.post_documents(src.posting_documents, dimensions.build_dimensions(spark, master))
    assert rows(posted_fact(spark, warehouse)) == rows(batch.fact)
    assert rows(posted_quarantine(spark, warehouse)) == rows(batch.quarantine)


def test_journal_stream_equals_batch(spark, src, tmp_path):
    landing, warehouse, checkpoint = (str(tmp_path / p) for p in ["landing", "warehouse", "checkpoint"])
    master = src.master()

    def run():
        start_journal_stream(spark, landing, master, warehouse, checkpoint).awaitTermination()

    feed(spark, src.journal_lines, landing, run)
    dims = dimensions.build_dimensions(spark, master)
    batch = journal_ops.loaded_lines(journal_ops.classify_lines(distinct_lines(src.journal_lines), dims))
    assert rows(loaded_fact(spark, warehouse)) == rows(batch)


def test_streams_add_to_a_loaded_warehouse(spark, src, tmp_path):
    lines, documents, warehouse = (str(tmp_path / p) for p in ["lines", "documents", "warehouse"])
    source = str(tmp_path / "source")
    for name in ["company_codes", "gl_accounts", "cost_centers", "profit_centers", "document_types"]:
        src.read(name).write.parquet(f"{source}/{name}.parquet")
    arrived, entered = (x.where("posting_date >= '2025-12-01'") for x in (src.journal_lines, src.posting_documents))
    arrived.where("line_id % 2 = 0").write.parquet(f"{source}/journal_lines.parquet")
    entered.where("doc_id % 2 = 0").write.parquet(f"{source}/posting_documents.parquet")
    jobs.load_journal_lines(spark, source, warehouse)
    jobs.post_documents(spark, source, warehouse)
    arrived.write.parquet(lines)
    entered.write.parquet(documents)
    master = src.master()
    start_posting_stream(spark, documents, master, warehouse, str(tmp_path / "posting")).awaitTermination()
    dims = dimensions.build_dimensions(spark, master)
    assert rows(posted_fact(spark, warehouse)) == rows(posting.post_documents(entered, dims).fact)
    loaded = rows(journal_ops.loaded_lines(journal_ops.classify_lines(distinct_lines(arrived), dims)))
    for attempt in ("first", "repeated"):  # a new checkpoint delivers the same batch again
        start_journal_stream(spark, lines, master, warehouse, str(tmp_path / attempt)).awaitTermination()
        assert rows(loaded_fact(spark, warehouse)) == loaded
    jobs.load_period_journal(spark, SF0001, warehouse, 2025, 12)
    assert rows(loaded_fact(spark, warehouse)) == loaded


def test_balance_stream_equals_batch(spark, src, tmp_path):
    landing, output, checkpoint = (str(tmp_path / p) for p in ["landing", "balance", "checkpoint"])

    def run():
        start_balance_stream(spark, landing, output, checkpoint).awaitTermination()

    feed(spark, src.journal_lines, landing, run)
    assert rows(current_balance(spark, output)) == rows(monthly_balance_check(distinct_lines(src.journal_lines)))


def test_a_line_delivered_thousands_of_times_loads_once(spark, tmp_path):
    from ledger_rows import journal, master

    landing, warehouse, checkpoint = (str(tmp_path / p) for p in ["landing", "warehouse", "checkpoint"])
    hot = [dict(line_id=1, gl_account="702000", debit_credit="C", amount_local=10)] * 3000
    rest = [dict(line_id=i, gl_account="845000", amount_local=i) for i in range(2, 40)]
    journal(spark, hot + rest).repartition(4).write.parquet(landing)
    start_journal_stream(spark, landing, master(spark), warehouse, checkpoint).awaitTermination()
    journal(spark, hot[:500]).write.mode("append").parquet(landing)
    start_journal_stream(spark, landing, master(spark), warehouse, checkpoint).awaitTermination()
    loaded = loaded_fact(spark, warehouse)
    assert loaded.count() == 39
    assert loaded.where(F.col("line_id") == 1).count() == 1


@pytest.mark.parametrize("stream", ["journal", "balance"])
def test_streams_of_lines_hold_no_state_in_memory(spark, tmp_path, stream):
    from ledger_rows import journal, master

    landing, output, checkpoint = (str(tmp_path / p) for p in ["landing", "output", "checkpoint"])

    def run():
        if stream == "journal":
            return start_journal_stream(spark, landing, master(spark), output, checkpoint)
        return start_balance_stream(spark, landing, output, checkpoint)

    for ids in (range(1, 5), range(3, 8)):  # lines 3 and 4 arrive again
        journal(spark, [dict(line_id=i, amount_local=i) for i in ids]).write.mode("append").parquet(landing)
        query = run()
        query.awaitTermination()
        assert query.recentProgress and not any(p.stateOperators for p in query.recentProgress)
    if stream == "journal":
        assert rows(loaded_fact(spark, output).select("line_id")) == [(i,) for i in range(1, 8)]
    else:
        assert sum(r["total_debits"] + r["total_credits"] for r in current_balance(spark, output).collect()) == sum(range(1, 8))
