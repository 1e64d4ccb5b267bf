"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(labels: DataFrame, label: Column, rows: int, *, doc_id: str = "doc_id") -> DataFrame:
    """Up to ``rows`` documents with a label, one row each: ``id`` and ``label``.

    The choice follows a hash of the id, so it is the same on every run. As its
    size is bounded, the sample may be broadcast.
    """
    known = labels.select(F.col(doc_id).alias("id"), label.alias("label")).where("id is not null and label is not null")
    return F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(rows).dropDuplicates(["id"]))
