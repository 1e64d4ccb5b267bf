"""Physical plans: broadcast star joins, pruned scans, pushed filters, no Python evaluation."""

import pytest

from source_tables import SF0001
from ledgerspark.plans import dashboards
from ledgerspark.plans import reports as jobs
from ledgerspark.plans import warehouse


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [jobs.revenue_by_period, jobs.revenue_by_company, jobs.profit_center_performance,
     jobs.quarterly_revenue_by_segment, jobs.cost_center_spend, jobs.trial_balance],
)
def test_star_joins_broadcast_the_master_tables(spark, job):
    text = plan(job(spark, SF0001))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


@pytest.mark.parametrize("job", [jobs.monthly_balance_check, jobs.revenue_by_period, jobs.late_entries_by_period])
def test_calendar_filter_reaches_the_scan(spark, job):
    text = plan(job(spark, SF0001))
    assert "PushedFilters: [IsNotNull(posting_date), GreaterThanOrEqual(posting_date,2022-01-01)" in text


def test_scans_read_only_used_columns(spark):
    text = plan(jobs.ledger_balance(spark, SF0001))
    assert "ReadSchema: struct<line_id:bigint,amount_local:decimal(18,2),debit_credit:string>" in text


@pytest.mark.parametrize(
    "job",
    [warehouse.posting_quarantine, warehouse.posting_audit, warehouse.posted_ledger_balance,
     warehouse.posted_revenue_by_period, warehouse.posted_trial_balance, warehouse.journal_quarantine,
     warehouse.load_audit, warehouse.period_close_status, dashboards.run_query],
)
def test_audits_read_no_header_text(spark, job):
    scans = [line for line in plan(job(spark, SF0001)).splitlines() if "ReadSchema" in line]
    assert scans and not any("document_header_text" in line for line in scans)


@pytest.mark.parametrize(
    "job",
    [jobs.revenue_by_company, jobs.largest_documents, jobs.document_balance_check,
     warehouse.posting_quarantine, warehouse.journal_quarantine, warehouse.synthesize_postings,
     warehouse.document_amount_percentiles],
)
def test_no_python_evaluation(spark, job):
    text = plan(job(spark, SF0001))
    for node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]:
        assert node not in text
