"""Collapsing repeated deliveries of the source feeds.

Both feeds deliver some rows more than once. A journal line's copies share
its ``line_id`` and are identical; a document's deliveries share its
``doc_id`` and the earliest-entered one counts. Unless stated, they are aggregations with
a map-side partial step, so a key delivered many times is combined in the
tasks that read it before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: So many consecutive line items of a document are kept in one task while copies are dropped.
LINES_TOGETHER = 100


def distinct_lines(journal: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``line_id``, keeping ``line_id`` and ``columns`` (default: all).

    Copies of a line id are identical, so the distinct rows of the projection
    are exactly one row per line. Projecting first means the shuffle carries
    only the columns the caller uses, and the distinct runs as a hash
    aggregation that drops copies map-side, in the tasks that read them.
    """
    keep = ["line_id"] + [c for c in (columns or journal.columns) if c != "line_id"]
    return journal.select(keep).distinct()


def distinct_within(lines: DataFrame, partition: str, parts: int = 64) -> DataFrame:
    """One row per ``line_id``, dealt into tasks by ``partition`` and, within it, into ``parts`` by document.

    Copies agree in both, so the shuffle that brings them together also brings
    together what a table partitioned by ``partition`` stores in one folder. A
    document's lines share most of their values, so side by side they take less
    room in the shuffle and in the table, and reports that count documents find
    most of them whole in one file. Every ``LINES_TOGETHER`` line items of a
    longer document are dealt apart, so that no document fills a task.

    A line's copies all travel to one task, which keeps one row of them. Whole
    lines are wide, so copies are found in sorted rows rather than in a hash
    table of them; a table partitioned by ``partition`` needs the same order,
    so each task sorts its rows once and holds them once. Rows are numbered
    rather than aggregated, as an aggregate would copy each of their columns.
    """
    stretch = F.floor(F.col("line_item") / LINES_TOGETHER)
    dealt = lines.withColumn("_part", F.pmod(F.xxhash64("document_number", stretch), F.lit(parts)))
    copies = Window.partitionBy(partition, "_part", "line_id").orderBy("line_id")
    numbered = dealt.repartition(partition, "_part").withColumn("_copy", F.row_number().over(copies))
    return numbered.where(F.col("_copy") == 1).select(lines.columns)


def earliest_deliveries(documents: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``doc_id``: the delivery with the earliest ``entered_at``.

    Deliveries sharing a doc_id and an entered_at are copies, so the minimum
    of a struct led by ``entered_at`` picks one row deterministically.
    """
    keep = [c for c in (columns or documents.columns) if c not in ("doc_id", "entered_at")]
    first = F.min(F.struct("entered_at", *keep)).alias("first")
    picked = documents.groupBy("doc_id").agg(first)
    return picked.select("doc_id", *[F.col(f"first.{c}").alias(c) for c in keep], "first.entered_at")


def not_seen_before(batch: DataFrame, seen: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows of ``batch`` whose ``key`` does not occur in ``seen``.

    The history in ``seen`` only grows, while a batch is usually small: the
    history is first cut down to the batch's keys by a semi-join that
    broadcasts the batch side when it is small, so the history is scanned
    once and never shuffled.
    """
    seen_here = seen.select(key).join(batch.select(key), key, "left_semi")
    return batch.join(seen_here, key, "left_anti")
