"""Journal-feed loading: rules, keys, audit, and the period reload."""

import datetime as dt

from pyspark.sql import functions as F

from source_tables import SF0001, SF001
from ledger_rows import journal, master
from ledgerspark import schemas
from ledgerspark.operators import dimensions
from ledgerspark.operators import journal as journal_ops
from ledgerspark.operators.dedup import distinct_lines, distinct_within
from ledgerspark.operators.reports import approx_documents_by_period, in_calendar
from ledgerspark.plans import warehouse as jobs
from ledgerspark.sources.tables import SourceTables


def classify(spark, rows):
    dims = dimensions.build_dimensions(spark, master(spark))
    return journal_ops.classify_lines(distinct_lines(journal(spark, rows)), dims)


def test_rules_in_order(spark):
    rows = [
        dict(line_id=1, company_code="ZZ01", gl_account="999999"),
        dict(line_id=2, gl_account="999999", cost_center="CC9999"),
        dict(line_id=3, cost_center="CC9999", profit_center="PC999"),
        dict(line_id=4, profit_center="PC999", doc_type="ZZ"),
        dict(line_id=5, doc_type="ZZ", posting_date=dt.date(2026, 1, 1)),
        dict(line_id=6, posting_date=dt.date(2021, 12, 31), debit_credit="X"),
        dict(line_id=7, debit_credit="d", amount_local=-1),
        dict(line_id=8, amount_local=-1),
        dict(line_id=9, amount_local=5, amount_usd=None),
        dict(line_id=10, amount_local=0),
        dict(line_id=11, cost_center=None, profit_center=None),
        dict(line_id=12, company_code="1000 "),
        dict(line_id=13, doc_type="sa"),
    ]
    got = {r["line_id"]: r["reason"] for r in classify(spark, rows).collect()}
    assert got == {
        1: "unknown_company", 2: "unknown_account", 3: "unknown_cost_center",
        4: "unknown_profit_center", 5: "unknown_doc_type", 6: "date_outside_calendar",
        7: "bad_side", 8: "bad_amount", 9: "bad_amount", 10: None, 11: None,
        12: "unknown_company", 13: "unknown_doc_type",
    }


def test_null_centers_give_null_keys(spark):
    loaded = journal_ops.loaded_lines(classify(spark, [dict(cost_center=None, profit_center=None)])).first()
    assert loaded["cost_center_key"] is None and loaded["profit_center_key"] is None
    assert loaded["company_code_key"] is not None and loaded["fiscal_period_key"] == 25


def test_load_and_quarantine_partition_the_distinct_lines(spark, scratch):
    fact = jobs.load_journal_lines(spark, SF0001, scratch)
    rejected = jobs.Warehouse(spark, scratch).read("journal_quarantine", schemas.JOURNAL_QUARANTINE)
    feed = SourceTables(spark, SF0001).journal_lines
    assert fact.columns == [f.name for f in schemas.FACT_JOURNAL_LINE.fields]
    assert fact.count() + rejected.count() == feed.select("line_id").distinct().count()
    assert fact.join(rejected, "line_id").count() == 0
    audit = {r["outcome"]: r["lines"] for r in jobs.load_audit(spark, SF0001).collect()}
    assert audit["loaded"] == fact.count()
    assert sum(audit.values()) == feed.select("line_id").distinct().count()
    quarantine = jobs.journal_quarantine(spark, SF0001)
    assert sorted(tuple(r) for r in quarantine.collect()) == sorted(tuple(r) for r in rejected.collect())


def test_distinct_lines_are_grouped_for_their_table_by_one_shuffle(spark):
    lines = SourceTables(spark, SF0001).journal_lines
    found = distinct_within(lines.unionByName(lines), "posting_date")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert found.count() == lines.distinct().count() and found.exceptAll(lines.distinct()).isEmpty()


def test_grouped_lines_are_held_once_in_the_order_of_their_table(spark):
    lines = SourceTables(spark, SF0001).journal_lines
    plan = distinct_within(lines, "posting_date")._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan and "SortAggregate" not in plan
    assert plan.count("Sort [") == 1 and "Sort [posting_date" in plan


def test_a_document_stays_in_one_task_unless_it_is_long(spark):
    item = F.col("id") % 5 + 1
    short = spark.range(200).select("id", F.format_string("S%d", F.floor(F.col("id") / 5)).alias("document_number"), item.alias("line_item"))
    long = spark.range(200, 4200).select("id", F.lit("L").alias("document_number"), (F.col("id") - 199).alias("line_item"))
    lines = short.unionByName(long).select(F.col("id").alias("line_id"), "document_number", "line_item", F.lit("2024-03").alias("month"))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        placed = distinct_within(lines, "month").withColumn("task", F.spark_partition_id())
        tasks = {r[0]: r[1] for r in placed.groupBy("document_number").agg(F.count_distinct("task")).collect()}
    finally:
        spark.conf.unset(merging)
    assert tasks.pop("L") > 4
    assert len(tasks) == 40 and set(tasks.values()) == {1}


def test_lines_load_without_the_accounts_that_only_posting_needs(spark, scratch, tmp_path):
    source = str(tmp_path / "source")
    for name in ["company_codes", "cost_centers", "profit_centers", "document_types", "journal_lines"]:
        spark.read.parquet(f"{SF0001}/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    accounts = spark.read.parquet(f"{SF0001}/gl_accounts.parquet")
    accounts.where("fs_line_item != 'PPE'").write.parquet(f"{source}/gl_accounts.parquet")
    fact = jobs.load_journal_lines(spark, source, scratch)
    rejected = jobs.journal_quarantine(spark, source)
    assert fact.count() + rejected.count() == SourceTables(spark, source).journal_lines.select("line_id").distinct().count()
    assert fact.count() > 0


def test_period_reload_replaces_only_its_month(spark, scratch):
    jobs.load_journal_lines(spark, SF0001, scratch)
    warehouse = jobs.Warehouse(spark, scratch)
    before = sorted(tuple(r) for r in warehouse.read("fact_journal_line", schemas.FACT_JOURNAL_LINE).collect())
    december = [r for r in before if r[7] == 48]
    month = jobs.load_period_journal(spark, SF0001, scratch, 2025, 12)
    assert sorted(tuple(r) for r in month.collect()) == december
    again = jobs.load_period_journal(spark, SF0001, scratch, 2025, 12)
    assert sorted(tuple(r) for r in again.collect()) == december
    after = sorted(tuple(r) for r in warehouse.read("fact_journal_line", schemas.FACT_JOURNAL_LINE).collect())
    assert after == before


def test_approximate_counts_stay_within_five_percent(spark):
    feed = SourceTables(spark, SF001).journal_lines
    estimate = {(r[0], r[1]): r[2] for r in approx_documents_by_period(feed).collect()}
    exact = {
        (r[0], r[1]): r[2]
        for r in in_calendar(feed)
        .groupBy("fiscal_year", "calendar_month")
        .agg(F.count_distinct("document_number"))
        .collect()
    }
    assert estimate.keys() == exact.keys()
    assert all(abs(estimate[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_period_reload_empties_a_month_without_valid_lines(spark, scratch, tmp_path):
    jobs.load_journal_lines(spark, SF0001, scratch)
    warehouse = jobs.Warehouse(spark, scratch)
    before = warehouse.read("fact_journal_line", schemas.FACT_JOURNAL_LINE)
    assert before.where(F.col("fiscal_period_key") == 48).count() > 0
    others = sorted(tuple(r) for r in before.where(F.col("fiscal_period_key") != 48).collect())
    source = str(tmp_path / "source")
    for name in ["company_codes", "gl_accounts", "cost_centers", "profit_centers", "document_types"]:
        spark.read.parquet(f"{SF0001}/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    # Made-up feed for the test: December 2025 now holds only lines with an unknown side.
    feed = spark.read.parquet(f"{SF0001}/journal_lines.parquet")
    feed.withColumn("debit_credit", F.lit("X")).write.parquet(f"{source}/journal_lines.parquet")
    month = jobs.load_period_journal(spark, source, scratch, 2025, 12)
    assert month.count() == 0
    after = warehouse.read("fact_journal_line", schemas.FACT_JOURNAL_LINE)
    assert sorted(tuple(r) for r in after.where(F.col("fiscal_period_key") != 48).collect()) == others
    december = feed.where(F.col("posting_date").between("2025-12-01", "2025-12-31"))
    rejected = spark.read.parquet(f"{scratch}/journal_quarantine").where(F.col("posting_month") == "2025-12")
    assert rejected.count() == december.select("line_id").distinct().count()
