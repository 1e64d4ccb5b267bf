"""Reports, SQL and exports that are answered from the stored star schema."""

import datetime as dt
import re
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from ledger_rows import journal, master
from ledgerspark import schemas
from ledgerspark.operators.dimensions import MasterDataError
from ledgerspark.operators.statements import close_fiscal_year
from ledgerspark.plans import export, reports, stored_reports, warehouse
from ledgerspark.sources.sinks import append_table, replace_table
from ledgerspark.sources.sql import query_scalar, run_query
from ledgerspark.sources.tables import SourceTables
from source_tables import ODD, SF0001

# header texts made up for the test, with every character that delimited files treat specially
ODD_TEXTS = [None, "", " ", "\\N", "\\n", "\\\\b", "a\tb", "line\nbreak\r\n", 'say "hi"', '"', ",;|", " both ends ", "  \x85 \x0b", "a\0b", "Zürich 日本 🙂", "x" * 5000]


@pytest.mark.parametrize("folder", [SF0001, ODD], ids=["sf0.001", "odd"])
def test_stored_reports_equal_reports_over_the_loaded_lines(spark, scratch, folder):
    found = stored_reports.warehouse_reports(spark, folder, scratch)
    fact = warehouse.Warehouse(spark, scratch).read("fact_journal_line", schemas.FACT_JOURNAL_LINE)
    loaded = SourceTables(spark, folder).journal_lines.join(fact.select("line_id"), "line_id", "left_semi").toPandas()
    con = duckdb.connect()
    con.register("journal_lines", loaded.drop(columns="entered_at"))
    for table in ["company_codes", "gl_accounts", "cost_centers", "profit_centers", "document_types"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    want = set()
    for name, keys in stored_reports.REPORT_KEYS.items():
        sql = getattr(reports, f"{name.upper()}_SQL")
        result = con.execute(sql)
        columns = [d[0] for d in result.description]
        for row in result.fetchall():
            row = dict(zip(columns, row, strict=True))
            texts = [str(row[k]) for k in keys] + [""] * (3 - len(keys))
            numbers = {c: v for c, v in row.items() if c not in keys and c != "calendar_quarter" and isinstance(v, (int, Decimal))}
            want |= {(name, *texts, c, Decimal(v).quantize(Decimal("0.01"))) for c, v in numbers.items()}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want


def test_a_range_of_months_reads_only_its_partitions(spark, scratch):
    warehouse.load_ledger(SourceTables(spark, SF0001).journal_lines, SourceTables(spark, SF0001).master(), scratch)
    lines = stored_reports.stored_lines(spark, scratch, (2024, 3), (2024, 4))
    report = stored_reports.standard_reports(lines, warehouse.stored_dimensions(warehouse.Warehouse(spark, scratch)))["revenue_by_period"]
    scan = re.search(r"PartitionFilters: \[([^]]*)\]", report._jdf.queryExecution().executedPlan().toString()).group(1)
    assert re.search(r"fiscal_period_key#\d+L? >= 27", scan) and re.search(r"fiscal_period_key#\d+L? <= 28", scan)
    assert [(r.fiscal_year, r.calendar_month) for r in report.collect()] == [("2024", 3), ("2024", 4)]


def test_caller_sql_over_the_stored_tables(spark, scratch):
    found = warehouse.query_warehouse(spark, SF0001, warehouse_dir=scratch)
    debits = sorted(map(tuple, found.collect()))
    tables = warehouse.stored_tables(spark, scratch)
    assert sorted(map(tuple, run_query(spark, warehouse.POSTED_BY_COUNTRY_SQL, {"side": "C"}, tables).collect())) == debits
    documents = tables["fact_gl_posting"].agg(F.count_distinct("document_number"))
    assert sum(r[3] for r in debits) == query_scalar(documents)
    assert run_query(spark, "SELECT COUNT(*) AS N FROM dim_company_code WHERE country = ?", ["' OR 1 = 1 --"]).collect() == [(0,)]


def test_export_loses_nothing(spark, scratch):
    rows = [{"document_header_text": t, "reference": t, "posting_date": dt.date(2022 + i % 4, 3, 1)} for i, t in enumerate(ODD_TEXTS)]
    lines = journal(spark, rows + [{"cost_center": None, "profit_center": None, "amount_local": "1234567890123456.70"}])
    dims = warehouse.load_ledger(lines, master(spark), scratch)
    fact = warehouse.Warehouse(spark, scratch).read("fact_journal_line", schemas.FACT_JOURNAL_LINE)
    for _ in range(2):
        found = export.export_lines(export.ledger_lines(fact, dims), f"{scratch}/files")
    own = ["line_id", "document_header_text", "reference", "cost_center", "amount_local", "company_code"]
    assert sorted(found.select(own).collect(), key=lambda r: r[0]) == sorted(lines.select(own).collect(), key=lambda r: r[0])
    assert {r.fiscal_period for r in found.collect()} == {"003", "001"}


def test_export_raises_if_files_differ(spark, scratch, monkeypatch):
    dims = warehouse.load_ledger(journal(spark, [{}, {}]), master(spark), scratch)
    fact = warehouse.Warehouse(spark, scratch).read("fact_journal_line", schemas.FACT_JOURNAL_LINE)
    write = export.write_delimited
    monkeypatch.setattr(export, "write_delimited", lambda df, *a: write(df.where("line_id = 1"), *a))
    with pytest.raises(export.ExportError):
        export.export_lines(export.ledger_lines(fact, dims), f"{scratch}/files")


def test_writers_take_other_formats(spark, scratch):
    table = spark.createDataFrame([(1, "a"), (2, None)], "id int, name string")
    replace_table(table, f"{scratch}/t", fmt="json")
    assert append_table(table, f"{scratch}/t", fmt="json") == 2
    assert sorted(spark.read.schema(table.schema).json(f"{scratch}/t").collect(), key=lambda r: r.id)[::2] == table.collect()


def test_closing_needs_an_equity_account(spark):
    tables = master(spark)
    with pytest.raises(MasterDataError, match="equity"):
        close_fiscal_year(journal(spark, [{}]), tables.company_codes, tables.gl_accounts)
