"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.scratch import broadcast_if_small, stored


def with_labels(rows: DataFrame, labels: DataFrame, label_column: str, id_column: str = "doc_id") -> DataFrame:
    """The columns of all ``rows`` that have a 0/1 label, and the label.

    Up to a million labels are sent to the rows, so that wide rows stay where they are.
    """
    known = labels.select(id_column, F.col(label_column).cast("int").alias("label"))
    known = known.where(F.col(id_column).isNotNull() & F.col("label").isin(0, 1)).distinct()
    return rows.join(broadcast_if_small(stored(known)), id_column)


def labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(id, text, label)`` of all documents that have a text and a 0/1 label."""
    texts = docs.where(F.col(text_column).isNotNull()).select(id_column, F.col(text_column).alias("text"))
    return with_labels(texts, labels, label_column, id_column).withColumnRenamed(id_column, "id")
