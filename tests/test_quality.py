"""Master-data validation, table statistics, the data gate and the full refresh."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from source_tables import ODD, SF0001
from ledger_rows import master
from ledgerspark import schemas
from ledgerspark.model import MasterData
from ledgerspark.operators import dimensions, quality
from ledgerspark.plans import dashboards, reports
from ledgerspark.plans import warehouse as jobs
from ledgerspark.sources.sinks import checkpoint_folder


def test_valid_master_data_passes_every_check(spark):
    checks = quality.validate_master_data(master(spark)).collect()
    assert len(checks) == 13 and all(c["passed"] for c in checks)


def test_broken_master_data_is_reported(spark):
    good = master(spark)
    accounts = [
        ("101200", "Shop till", "Asset", "Money at hand", "Cash"),
        ("101200", "Second till", "Asset", "Money at hand", "Cash"),
        (None, "Lost number", "Revenue", "Shop", "Bicycles"),
        ("331000", "Unpaid parts", "Liability", "Owed to makers", "Payables"),
    ]
    broken = MasterData(
        company_codes=good.company_codes,
        gl_accounts=spark.createDataFrame(accounts, schemas.GL_ACCOUNTS),
        cost_centers=good.cost_centers,
        profit_centers=good.profit_centers,
        document_types=good.document_types,
    )
    checks = {c["check_name"]: (c["passed"], c["offending"]) for c in quality.validate_master_data(broken).collect()}
    assert checks["gl_accounts"] == (False, 3)
    assert checks["pool_expense"] == (False, 1)
    assert checks["first_receivables"] == (False, 1) and checks["first_ppe"] == (False, 1)
    assert checks["pool_revenue"] == (True, 0) and checks["first_cash"] == (True, 0)
    assert checks["company_codes"] == (True, 0)


def test_table_stats_labels(spark):
    stats = dashboards.table_stats(spark, SF0001).collect()
    labels = {r["table"]: r["label"] for r in stats}
    assert labels["gl_accounts"] == "Gl Accounts" and labels["journal_lines"] == "Journal Lines"
    rows = {r["table"]: r["row_count"] for r in stats}
    assert rows["journal_lines"] == spark.read.parquet(f"{SF0001}/journal_lines.parquet").count()


def test_has_data(spark, scratch):
    assert dashboards.has_data(spark, SF0001).first()["has_data"] is True
    assert dashboards.has_data(spark, scratch).first()["has_data"] is False
    empty = spark.createDataFrame([], schemas.JOURNAL_LINES)
    assert quality.has_data(empty).first()["has_data"] is False


def test_refresh_counts_and_reruns(spark, scratch):
    first = {r["table"]: r["row_count"] for r in jobs.refresh_warehouse(spark, SF0001, scratch).collect()}
    assert first["dim_fiscal_period"] == 48
    assert first["dim_gl_account"] == spark.read.parquet(f"{SF0001}/gl_accounts.parquet").count()
    audit = {r["outcome"]: r["documents"] for r in jobs.posting_audit(spark, SF0001).collect()}
    assert first["fact_gl_posting"] == 2 * audit["posted"]
    balance = spark.read.parquet(f"{scratch}/ledger_balance").first()
    assert balance["balanced"] is True
    second = {r["table"]: r["row_count"] for r in jobs.refresh_warehouse(spark, SF0001, scratch).collect()}
    assert second == first


def test_refresh_refuses_bad_master_data(spark, scratch, tmp_path):
    jobs.refresh_warehouse(spark, SF0001, scratch)
    before = spark.read.parquet(f"{scratch}/fact_gl_posting").count()
    bad_source = str(tmp_path / "source")
    for name in ["company_codes", "cost_centers", "profit_centers", "document_types", "posting_documents"]:
        spark.read.parquet(f"{SF0001}/{name}.parquet").write.parquet(f"{bad_source}/{name}.parquet")
    accounts = spark.read.parquet(f"{SF0001}/gl_accounts.parquet")
    accounts.unionByName(accounts.limit(1)).write.parquet(f"{bad_source}/gl_accounts.parquet")
    with pytest.raises(dimensions.MasterDataError):
        jobs.refresh_warehouse(spark, bad_source, scratch)
    assert spark.read.parquet(f"{scratch}/fact_gl_posting").count() == before


def test_dashboards_show_the_figures_of_the_reports(spark):
    folder = Path(checkpoint_folder(spark).removeprefix("file:"))
    pages = [dashboards.overview_dashboard, dashboards.segment_analysis_dashboard, dashboards.data_quality_dashboard]
    shown = {(r.section, r.item, r.detail, r.metric): r.value for page in pages for r in page(spark, ODD).collect()}
    assert not list(folder.glob("page-lines-*"))  # no copy of the ledger stays behind
    kpis = reports.financial_kpis(spark, ODD).first().asDict()
    want = {("kpi", "ledger", None, metric): value for metric, value in kpis.items()}
    for r in reports.revenue_by_company(spark, ODD).where("revenue > 0").collect():
        want["entity_revenue", r.company_name, r.country, "revenue"] = r.revenue
    for r in reports.profit_center_performance(spark, ODD).collect():
        want["profit_center_pnl", r.profit_center_name, r.segment, "expenses"] = r.expenses
    for r in reports.document_type_summary(spark, ODD).collect():
        want["document_types", r.doc_type_name, r.category, "documents"] = r.documents
    for r in reports.monthly_balance_check(spark, ODD).collect():
        want["monthly_balance", f"{r.fiscal_year}-{r.calendar_month:02d}", r.month_name, "variance"] = r.variance
    assert {k: shown[k] for k in want} == want


def test_dashboards_render(spark):
    for page in [dashboards.overview_dashboard, dashboards.segment_analysis_dashboard, dashboards.data_quality_dashboard]:
        rows = page(spark, SF0001).collect()
        sections = {r["section"] for r in rows}
        assert "data_gate" in sections and len(sections) > 2
        assert all(r["display"] is not None for r in rows if r["value"] is not None)


def test_run_query_binds_parameters_and_lower_cases(spark):
    df = dashboards.run_query(spark, SF0001)
    assert df.columns == ["company_code", "lines", "side_total"]
    custom = dashboards.run_query(
        spark, SF0001, "SELECT COUNT(*) AS N FROM gl_accounts WHERE account_type = ?", ["Revenue"]
    )
    assert custom.columns == ["n"] and custom.first()["n"] > 0
    assert df.where(F.col("lines") <= 0).count() == 0


def test_warehouse_table_stats_labels(spark, scratch):
    stats = {r["table"]: (r["row_count"], r["label"]) for r in jobs.warehouse_table_stats(spark, SF0001, scratch).collect()}
    assert stats["dim_company_code"][1] == "Company Code"
    assert stats["fact_gl_posting"][1] == "Gl Posting"
    assert stats["dim_fiscal_period"] == (48, "Fiscal Period")
    assert len(stats) == 7


def test_rerun_repairs_an_interrupted_refresh(spark, scratch):
    clean = {r["table"]: r["row_count"] for r in jobs.refresh_warehouse(spark, SF0001, scratch).collect()}
    fact_rows = sorted(tuple(r) for r in jobs.Warehouse(spark, scratch).read("fact_gl_posting", schemas.FACT_GL_POSTING).collect())
    # Made-up interruption for the test: the fact was replaced by an empty table and one dimension is stale.
    spark.createDataFrame([], schemas.FACT_GL_POSTING).write.mode("overwrite").parquet(f"{scratch}/fact_gl_posting")
    spark.createDataFrame([], schemas.DIM_COST_CENTER).write.mode("overwrite").parquet(f"{scratch}/dim_cost_center")
    repaired = {r["table"]: r["row_count"] for r in jobs.refresh_warehouse(spark, SF0001, scratch).collect()}
    assert repaired == clean
    again = sorted(tuple(r) for r in jobs.Warehouse(spark, scratch).read("fact_gl_posting", schemas.FACT_GL_POSTING).collect())
    assert again == fact_rows
