"""The training-corpus pipeline: five stages from raw documents to a balanced mix.

Each stage takes the documents its predecessor kept and returns those it
keeps, with the same columns; the last one returns the finished mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpulse.llm import decontamination, language_id, mixing, secret_scan, shingle_join
from tillpulse.session import fresh_dir
from tillpulse.sources.tables import load_table


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in a language that others are labelled with.

    Null and empty texts, texts without letters and texts that resemble no
    labelled language go. Repeated rows share one decision.
    """
    return docs.join(language_id.in_known_language(docs), "doc_id", "left_semi")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest doc_id.

    Rows that repeat both doc_id and text count as one document. Null texts
    resemble nothing and stay.
    """
    first = shingle_join.shingle_join(docs).where("doc_id = group_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item; null and empty texts hold none."""
    leaks = decontamination.contaminated_passages(docs, load_table(spark, tables, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti")


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with secrets replaced in the text and its length brought up to date; null texts stay null."""
    clean = secret_scan.redact(docs, secret_scan.scan(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def balanced_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The mix: each document as often as its source's target wants it, numbered from 1.

    The number is in column ``copy``, or in ``copy_number`` if documents have a
    column ``copy`` already. Texts without words add nothing to a source and may stay or go.
    """
    wanted = mixing.mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("_copies")).where("_copies > 0")
    number = "copy_number" if "copy" in (c.lower() for c in docs.columns) else "copy"
    return docs.join(wanted, "doc_id").withColumn(number, F.explode(F.sequence(F.lit(1), "_copies"))).drop("_copies")


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("source mix", balanced_mix),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read back."""
    docs = load_table(spark, tables, "documents")
    target = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
