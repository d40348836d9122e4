"""The columns that the text operators read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_and_text(docs: DataFrame) -> DataFrame:
    """``(id, text)`` of ``docs (doc_id, text, ...)``; rows without a doc_id are left out."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
