"""Loading jobs: dimensions, postings, the journal fact and the full refresh.

Warehouse layout, one Parquet folder per table under the warehouse root:

- ``dim_company_code``, ``dim_gl_account``, ``dim_cost_center``,
  ``dim_profit_center``, ``dim_document_type``, ``dim_fiscal_period``;
- ``fact_gl_posting``: posted documents, partitioned by ``fiscal_period_key``;
- ``posting_quarantine``: documents not posted, with their reason;
- ``fact_journal_line``: lines loaded from the journal feed, partitioned by
  ``fiscal_period_key`` so one month can be replaced alone;
- ``journal_quarantine``: rejected feed lines, whole, partitioned by posting month;
- ``ledger_balance``: the debit and credit totals recorded after a refresh.

Facts and quarantines are further partitioned by ``batch_id``, so that streams
can add to the tables that batch jobs load and replace a repeated batch.

Every job validates before it writes, so a failed check leaves the existing
tables untouched, and every write is deterministic, so rerunning a job, or
running it again after a stop, leaves the same tables.
"""

from __future__ import annotations

from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.functions.calendar import FiscalCalendar
from ledgerspark.functions.ledger import document_number, is_credit, is_debit, warehouse_label
from ledgerspark.functions.money import total_where
from ledgerspark.model import Dimensions, MasterData
from ledgerspark.operators import dimensions as dim_ops
from ledgerspark.operators import history, journal, posting, quality, reports
from ledgerspark.operators.dedup import distinct_lines, distinct_within, earliest_deliveries, not_seen_before
from ledgerspark.operators.synthetic import synthesize_documents
from ledgerspark.sources.sinks import (
    append_table,
    checkpoint_folder,
    not_yet_stored,
    of_batch,
    read_written,
    replace_table,
    shared_folder,
    table_exists,
)
from ledgerspark.sources.sql import run_query
from ledgerspark.sources.tables import SourceTables

FACT_PARTITIONS = ["fiscal_period_key", "batch_id"]
QUARANTINE_PARTITIONS = ["posting_month", "batch_id"]

DIMENSION_SCHEMAS = {
    "dim_company_code": schemas.DIM_COMPANY_CODE,
    "dim_gl_account": schemas.DIM_GL_ACCOUNT,
    "dim_cost_center": schemas.DIM_COST_CENTER,
    "dim_profit_center": schemas.DIM_PROFIT_CENTER,
    "dim_document_type": schemas.DIM_DOCUMENT_TYPE,
    "dim_fiscal_period": schemas.DIM_FISCAL_PERIOD,
}


class Warehouse:
    """Paths of the warehouse tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or shared_folder(spark, "warehouse")).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str, schema) -> DataFrame:
        return read_written(self.spark, self.path(table), schema)


def _validated_master(master: MasterData, checks=quality.validate_master_data) -> None:
    """Raises MasterDataError naming every failed master-data check."""
    failed = quality.failed_checks(checks(master))
    if failed:
        raise dim_ops.MasterDataError("master data failed checks: " + ", ".join(failed))


def _dimensions(
    spark: SparkSession,
    src: SourceTables,
    calendar: FiscalCalendar | None = None,
    checks=quality.validate_master_data,
) -> Dimensions:
    """Dimensions of validated master data; raises before anything is written."""
    master = src.master()
    _validated_master(master, checks)
    return dim_ops.build_dimensions(spark, master, calendar, validate=False)


def stored_dimensions(warehouse: Warehouse, calendar: FiscalCalendar | None = None) -> Dimensions:
    """The dimensions that the warehouse holds."""
    read = {table: warehouse.read(table, schema) for table, schema in DIMENSION_SCHEMAS.items()}
    return Dimensions(**{table.removeprefix("dim_"): df for table, df in read.items()}, calendar=calendar or FiscalCalendar())


def _store_dimensions(dims: Dimensions, warehouse: Warehouse) -> Dimensions:
    """Replaces the stored dimensions, and returns them as stored."""
    for table, dim in dims.tables().items():
        replace_table(dim, warehouse.path(table))
    return stored_dimensions(warehouse, dims.calendar)


def _write_dimension(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, table: str, build
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    dim = build(SourceTables(spark, source_dir))
    replace_table(dim, warehouse.path(table))
    return warehouse.read(table, DIMENSION_SCHEMAS[table])


def dim_company_code(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Validates and writes the legal-entity dimension, returning it."""
    return _write_dimension(
        spark, source_dir, warehouse_dir, "dim_company_code",
        lambda src: dim_ops.dim_company_code(src.company_codes),
    )


def dim_gl_account(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Validates and writes the chart-of-accounts dimension, returning it."""
    return _write_dimension(
        spark, source_dir, warehouse_dir, "dim_gl_account",
        lambda src: dim_ops.dim_gl_account(src.gl_accounts),
    )


def dim_cost_center(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Validates and writes the cost-center dimension, returning it."""
    return _write_dimension(
        spark, source_dir, warehouse_dir, "dim_cost_center",
        lambda src: dim_ops.dim_cost_center(src.cost_centers),
    )


def dim_profit_center(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Validates and writes the profit-center dimension, returning it."""
    return _write_dimension(
        spark, source_dir, warehouse_dir, "dim_profit_center",
        lambda src: dim_ops.dim_profit_center(src.profit_centers),
    )


def dim_document_type(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Validates and writes the document-type dimension, returning it."""
    return _write_dimension(
        spark, source_dir, warehouse_dir, "dim_document_type",
        lambda src: dim_ops.dim_document_type(src.document_types),
    )


def validate_master_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """The thirteen master-data checks a load needs to pass."""
    return quality.validate_master_data(SourceTables(spark, source_dir).master())


# ---------------------------------------------------------------- postings


def _posting_run(spark: SparkSession, source_dir: str) -> posting.PostingRun:
    """Postings without header attributes, for audits and totals."""
    src = SourceTables(spark, source_dir)
    return posting.post_documents(posting.without_headers(src.posting_documents), _dimensions(spark, src))


def _write_posting(documents: DataFrame, dims: Dimensions, warehouse: Warehouse) -> None:
    """Replaces the fact in one wide pass over the documents, and the quarantine in a narrow one."""
    replace_table(of_batch(posting.post_documents(documents, dims).fact), warehouse.path("fact_gl_posting"), FACT_PARTITIONS)
    rejected = posting.post_documents(posting.without_headers(documents), dims).quarantine
    replace_table(of_batch(rejected), warehouse.path("posting_quarantine"), ["batch_id"])


def post_documents(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Posts every document into ``fact_gl_posting``, rejected ones into the quarantine."""
    warehouse = Warehouse(spark, warehouse_dir)
    src = SourceTables(spark, source_dir)
    _write_posting(src.posting_documents, _dimensions(spark, src), warehouse)
    return warehouse.read("fact_gl_posting", schemas.FACT_GL_POSTING)


def posting_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """The accounts each document type can post to, per side, from validated master data."""
    return posting.posting_rules(_dimensions(spark, SourceTables(spark, source_dir)))


def posting_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that do not post, each with the first rule it fails."""
    return _posting_run(spark, source_dir).quarantine


def posting_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents and raw base amounts per posting outcome."""
    return _posting_run(spark, source_dir).audit


def posted_ledger_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debits against credits of the postings of every document."""
    return reports.ledger_balance(_posting_run(spark, source_dir).fact)


def posted_revenue_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly profit and loss of the postings, joined to the account dimension by key."""
    src = SourceTables(spark, source_dir)
    dims = _dimensions(spark, src)
    fact = posting.post_documents(posting.without_headers(src.posting_documents), dims).fact
    lines = fact.join(dims.gl_account.select("gl_account_key", "gl_account"), "gl_account_key")
    return reports.revenue_by_period(lines, dims.gl_account, dims.calendar)


def posted_trial_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trial balance of the postings of every document, per legal entity and account.

    Every posted document balances, so each entity's balances add up to 0.00.
    """
    src = SourceTables(spark, source_dir)
    dims = _dimensions(spark, src)
    fact = posting.post_documents(posting.without_headers(src.posting_documents), dims).fact
    lines = posting.with_codes(fact, dims)
    return reports.trial_balance(lines, dims.company_code, dims.gl_account)


def redelivered_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents delivered more than once, with their first and last arrival."""
    documents = SourceTables(spark, source_dir).posting_documents
    return (
        documents.groupBy("doc_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("entered_at").alias("first_entered_at"),
            F.max("entered_at").alias("last_entered_at"),
        )
        .where(F.col("deliveries") >= 2)
    )


def document_amount_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of raw base amounts per document type.

    Quantile sketches are merged map-side, so a large document type is never
    gathered in one task; ranks are within a ten-thousandth of the count.
    """
    src = SourceTables(spark, source_dir)
    docs = earliest_deliveries(src.posting_documents, ["doc_type", "base_amount"])
    known = docs.where(F.col("base_amount").isNotNull()).join(
        src.document_types.select("doc_type"), "doc_type", "left_semi"
    )
    quantiles = F.percentile_approx("base_amount", [0.5, 0.9, 0.99], 10000)
    return (
        known.groupBy("doc_type")
        .agg(F.count(F.lit(1)).alias("documents"), quantiles.alias("q"))
        .select(
            "doc_type",
            "documents",
            F.col("q")[0].cast(schemas.MONEY).alias("p50"),
            F.col("q")[1].cast(schemas.MONEY).alias("p90"),
            F.col("q")[2].cast(schemas.MONEY).alias("p99"),
        )
        .orderBy("doc_type")
    )


def synthesize_postings(
    spark: SparkSession, source_dir: str, n: int = 5000, seed: int = 42
) -> DataFrame:
    """n seeded stand-in documents drawn from the master data, posted as two lines each."""
    src = SourceTables(spark, source_dir)
    dims = _dimensions(spark, src)
    documents = synthesize_documents(spark, dims, n, seed)
    run = posting.posting_run(documents, dims, deduplicate=False, seed=seed)
    return run.fact


# ---------------------------------------------------------------- journal feed


def _judged_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed's distinct lines classified, with only the columns that audits need."""
    src = SourceTables(spark, source_dir)
    dims = _dimensions(spark, src, checks=quality.validate_codes)
    return journal.classify_lines(distinct_lines(src.journal_lines, ["document_number", *journal.JUDGED_COLUMNS]), dims)


def loadable_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed's distinct lines that a load accepts, with their codes, side and amounts."""
    return _judged_lines(spark, source_dir).where(F.col("reason").isNull())


def period_close_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fiscal month: lines, documents, unbalanced documents, late and rejected lines, ready."""
    src = SourceTables(spark, source_dir)
    dims = _dimensions(spark, src, checks=quality.validate_codes)
    lines = distinct_lines(src.journal_lines, ["document_number", "entered_at", *journal.JUDGED_COLUMNS])
    classified = journal.classify_lines(lines, dims)
    return journal.period_close_status(classified, dims.calendar)


def journal_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed lines the load rejects, each with the first rule it fails."""
    return journal.quarantined_lines(_judged_lines(spark, source_dir))


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and amount per load outcome, adding up to the feed's distinct lines."""
    return journal.load_audit(_judged_lines(spark, source_dir))


def _write_journal(lines: DataFrame, dims: Dimensions, warehouse: Warehouse, versions: DataFrame | None = None) -> None:
    """Replaces the journal fact and its quarantine by the given deliveries of lines."""
    loaded = journal.loaded_lines(journal.classify_lines(lines, dims))
    if versions is not None:
        loaded = history.with_version_keys(loaded, versions, dims.profit_center)
    loaded = distinct_within(loaded, "fiscal_period_key")
    replace_table(of_batch(loaded), warehouse.path("fact_journal_line"), FACT_PARTITIONS, grouped=True)
    rejected = journal.quarantine_rows(journal.classify_lines(lines, dims))
    replace_table(of_batch(rejected), warehouse.path("journal_quarantine"), QUARANTINE_PARTITIONS, grouped=True)


def load_journal_lines(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Loads every distinct valid feed line into ``fact_journal_line``, replacing it."""
    warehouse = Warehouse(spark, warehouse_dir)
    src = SourceTables(spark, source_dir)
    _write_journal(src.journal_lines, _dimensions(spark, src, checks=quality.validate_codes), warehouse)
    return warehouse.read("fact_journal_line", schemas.FACT_JOURNAL_LINE)


def load_ledger(
    lines: DataFrame, master: MasterData, warehouse_dir: str, calendar: FiscalCalendar | None = None, versions: DataFrame | None = None
) -> Dimensions:
    """Replaces the journal fact, its quarantine and the six dimensions that its keys refer to.

    With ``versions`` of the profit centers, each line also gets the key of the
    version that is valid on its posting date.
    """
    spark = lines.sparkSession
    warehouse = Warehouse(spark, warehouse_dir)
    _validated_master(master, quality.validate_codes)
    dims = _store_dimensions(dim_ops.build_dimensions(spark, master, calendar, validate=False), warehouse)
    _write_journal(lines, dims, warehouse, versions)
    return dims


def reprocess_quarantine(spark: SparkSession, master: MasterData, warehouse_dir: str, calendar: FiscalCalendar | None = None) -> int:
    """Judges the quarantined lines again by newer master data; returns how many were loaded.

    New members join the stored dimensions behind the existing ones, whose keys
    stay, so lines loaded before keep their meaning. Lines now valid enter the
    fact, which skips those that an interrupted run has added already. The rest
    stay in the quarantine with their present reason. Another run changes
    nothing.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    checkpoint_folder(spark)
    tables = {
        spec: dim_ops.extended_dimension(warehouse.read(spec.table, spec.schema), table, spec).checkpoint()
        for spec, table in dim_ops.master_tables(master).items()
    }
    dims = _store_dimensions(dim_ops.dimensions_of(tables, spark, calendar or FiscalCalendar()), warehouse)
    rejected = warehouse.read("journal_quarantine", schemas.REJECTED_LINES).drop("reason")
    judged = journal.classify_lines(rejected, dims)
    present = warehouse.read("fact_journal_line", schemas.FACT_JOURNAL_LINE)
    with not_yet_stored(journal.loaded_lines(judged), [present], "line_id") as fresh:
        added = append_table(of_batch(fresh), warehouse.path("fact_journal_line"), FACT_PARTITIONS)
    month = F.date_format("posting_date", "yyyy-MM").alias("posting_month")
    left = judged.where(F.col("reason").isNotNull()).select(*schemas.column_names(schemas.REJECTED_LINES), month)
    # the quarantine is read here and replaced, so the lines that stay in it are stored first
    replace_table(left.checkpoint(), warehouse.path("journal_quarantine"), QUARANTINE_PARTITIONS)
    return added


def load_period_journal(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    year: int,
    month: int,
    calendar: FiscalCalendar | None = None,
) -> DataFrame:
    """Reloads one fiscal month of the feed, replacing only that month's partitions.

    The feed is filtered to the month before anything else, a filter that
    reaches the Parquet scan. The month's fact and quarantine partition
    folders are overwritten as a whole (so a month that no longer has valid
    lines ends up empty) and every other month stays untouched, so a rerun,
    or a run after a stop, leaves the same table. Returns the month's loaded
    lines.
    """
    calendar = calendar or FiscalCalendar()
    if not calendar.first_year <= year <= calendar.last_year or not 1 <= month <= 12:
        raise ValueError(f"{year}-{month:02d} is not a month of the fiscal calendar")
    warehouse = Warehouse(spark, warehouse_dir)
    key = (year - calendar.first_year) * 12 + month
    fact_slice = f"{warehouse.path('fact_journal_line')}/fiscal_period_key={key}"
    quarantine_slice = f"{warehouse.path('journal_quarantine')}/posting_month={year:04d}-{month:02d}"
    src = SourceTables(spark, source_dir)
    first = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    lines = src.journal_lines.where((F.col("posting_date") >= first) & (F.col("posting_date") <= F.last_day(first)))
    dims = _dimensions(spark, src, calendar, quality.validate_codes)
    loaded = distinct_within(journal.loaded_lines(journal.classify_lines(lines, dims)), "fiscal_period_key")
    rejected = journal.quarantine_rows(journal.classify_lines(lines, dims))
    replace_table(of_batch(loaded.drop("fiscal_period_key")), fact_slice, ["batch_id"], grouped=True)
    replace_table(of_batch(rejected.drop("posting_month")), quarantine_slice, ["batch_id"], grouped=True)
    fact = warehouse.read("fact_journal_line", schemas.FACT_JOURNAL_LINE)
    return fact.where(F.col("fiscal_period_key") == key)


# ---------------------------------------------------------------- full refresh


WAREHOUSE_TABLES = [
    "dim_company_code",
    "dim_gl_account",
    "dim_cost_center",
    "dim_profit_center",
    "dim_fiscal_period",
    "dim_document_type",
    "fact_gl_posting",
]


def refresh_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Validates master data, replaces the seven warehouse tables and reconciles them.

    Master data must pass every check first; otherwise the job raises and the
    existing tables stay untouched. Rejected documents go to the posting
    quarantine. After writing, the fact's debit and credit totals are
    recorded in ``ledger_balance``. Returns each table's row count, read from
    the written tables.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    src = SourceTables(spark, source_dir)
    dims = _dimensions(spark, src)
    dims = _store_dimensions(dims, warehouse)
    _write_posting(src.posting_documents, dims, warehouse)
    written = stored_tables(spark, warehouse.root)
    replace_table(reports.ledger_balance(written["fact_gl_posting"]), warehouse.path("ledger_balance"))
    stats = quality.table_stats({table: written[table] for table in WAREHOUSE_TABLES})
    return stats.select("table", "row_count")


def stored_tables(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """The seven tables that a refresh writes, by name, to answer any number of queries from."""
    warehouse = Warehouse(spark, warehouse_dir)
    table_schemas = DIMENSION_SCHEMAS | {"fact_gl_posting": schemas.FACT_GL_POSTING}
    return {table: warehouse.read(table, table_schemas[table]) for table in WAREHOUSE_TABLES}


POSTED_BY_COUNTRY_SQL = """
SELECT c.country, p.fiscal_year, t.category,
       COUNT(DISTINCT f.document_number) AS documents,
       CAST(SUM(f.amount_usd) AS DECIMAL(28,2)) AS amount_usd
FROM fact_gl_posting f
JOIN dim_company_code c ON f.company_code_key = c.company_code_key
JOIN dim_fiscal_period p ON f.fiscal_period_key = p.fiscal_period_key
JOIN dim_document_type t ON f.doc_type_key = t.doc_type_key
WHERE f.debit_credit = :side
GROUP BY c.country, p.fiscal_year, t.category
"""


def query_warehouse(
    spark: SparkSession,
    source_dir: str,
    sql: str = POSTED_BY_COUNTRY_SQL,
    args: dict[str, Any] | list[Any] | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Refreshes the warehouse and answers SQL with bound parameters from its seven tables.

    The default statement reports one side of the postings, debits, by country,
    year and category. For further statements pass ``stored_tables`` of the
    same warehouse to ``sources.sql.run_query``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    refresh_warehouse(spark, source_dir, warehouse.root)
    if args is None and sql is POSTED_BY_COUNTRY_SQL:
        args = {"side": "D"}
    return run_query(spark, sql, args, stored_tables(spark, warehouse.root))


def monthly_totals(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Lines, debits and credits of both stored facts by fiscal month, to reconcile loads with."""
    warehouse = Warehouse(spark, warehouse_dir)
    periods = warehouse.read("dim_fiscal_period", schemas.DIM_FISCAL_PERIOD).select("fiscal_period_key", "fiscal_year", "calendar_month")
    facts = {"fact_journal_line": schemas.FACT_JOURNAL_LINE, "fact_gl_posting": schemas.FACT_GL_POSTING}
    lines = [
        warehouse.read(fact, schema).select(F.lit(fact).alias("fact"), "fiscal_period_key", "debit_credit", "amount_local")
        for fact, schema in facts.items()
    ]
    value, side = F.col("amount_local"), F.col("debit_credit")
    totals = lines[0].unionByName(lines[1]).groupBy("fact", "fiscal_period_key").agg(
        F.count(F.lit(1)).alias("line_count"),
        total_where(is_debit(side), value).alias("debits"),
        total_where(is_credit(side), value).alias("credits"),
    )
    return totals.join(periods, "fiscal_period_key").select("fact", "fiscal_year", "calendar_month", "line_count", "debits", "credits")


def warehouse_table_stats(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Row counts of the seven stored tables with display labels.

    Tables that are there are counted as they are; a warehouse that lacks one is
    refreshed first. The label drops the dim_ or fact_ prefix: 'Company Code',
    'Gl Posting'.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not all(table_exists(spark, warehouse.path(table)) for table in WAREHOUSE_TABLES):
        refresh_warehouse(spark, source_dir, warehouse.root)
    stats = quality.table_stats(stored_tables(spark, warehouse.root))
    return stats.select("table", "row_count", warehouse_label(F.col("table")).alias("label"))


def append_documents(
    spark: SparkSession,
    documents: DataFrame,
    master: MasterData,
    warehouse_dir: str,
    calendar: FiscalCalendar | None = None,
) -> int:
    """Merges newly arrived documents into the fact; returns the fact lines appended.

    Within the batch the earliest delivery of a doc_id counts. A doc_id that an
    earlier run posted (its document number is in the fact) or quarantined is
    skipped, so repeating a run appends nothing. The first run on an empty
    warehouse is the initial load.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    _validated_master(master)
    dims = dim_ops.build_dimensions(spark, master, calendar, validate=False)
    batch = earliest_deliveries(documents)
    fact_path = warehouse.path("fact_gl_posting")
    quarantine_path = warehouse.path("posting_quarantine")
    if table_exists(spark, fact_path):
        posted = warehouse.read("fact_gl_posting", schemas.FACT_GL_POSTING).select("document_number")
        numbered = batch.withColumn("document_number", document_number(F.col("doc_id")))
        batch = not_seen_before(numbered, posted, "document_number").drop("document_number")
    if table_exists(spark, quarantine_path):
        rejected = warehouse.read("posting_quarantine", schemas.POSTING_QUARANTINE)
        batch = not_seen_before(batch, rejected)
    run = posting.posting_run(batch, dims, deduplicate=False)
    run.classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        appended = append_table(of_batch(run.fact), fact_path, FACT_PARTITIONS)
        append_table(of_batch(run.quarantine), quarantine_path, ["batch_id"])
    finally:
        run.classified.unpersist()
    return appended
