"""Writing tables: plain files in a new place, or partitions that a repeated write replaces.

Batch jobs write each table once, to a location without data. Jobs that add to
a table again and again write whole partitions with Spark's dynamic partition
overwrite, named after what they hold, such as a day or a micro-batch. A
repeated or resumed write replaces exactly its own partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_new(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (),
              options: dict | None = None) -> None:
    """Write plain files to ``path``, which must not exist or be empty; else ``FileExistsError``."""
    fs, p = _fs(df.sparkSession, path)
    if fs.exists(p) and len(fs.listStatus(p)):
        raise FileExistsError(f"{path} holds data already; choose a new location")
    df.write.mode("append").format(fmt).options(**(options or {})).partitionBy(*(partition_by or [])).save(path)


def stored(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to the new location ``path`` and read it back."""
    write_new(df, path, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, table: str, partition_by: Sequence[str]) -> None:
    """Write the partitions that ``df`` has rows for, in place of those of the same name; others stay."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(table)


def read_partitions(spark: SparkSession, table: str, schema: StructType | str, only: Sequence[str] | None = None) -> DataFrame:
    """A table written by partitions; without rows if nothing has been written yet.

    ``only`` names the top partitions to read, as ``column=value``; the others are not even listed.
    """
    empty = spark.createDataFrame([], schema)
    paths = [table] if only is None else [f"{table}/{name}" for name in only]
    paths = [path for path in paths if (where := _fs(spark, path))[0].exists(where[1])]
    return spark.read.schema(empty.schema).option("basePath", table).parquet(*paths) if paths else empty


def of_batch(df: DataFrame, checkpoint: str, batch_id: int) -> DataFrame:
    """``df`` with the columns ``stream`` and ``batch``, which name the micro-batch it comes from.

    A stream has an id of its own, kept in its checkpoint, so several may write to one table.
    """
    stream = df.sparkSession.read.json(f"{checkpoint}/metadata").first()["id"]
    return df.withColumn("stream", F.lit(stream)).withColumn("batch", F.lit(batch_id).cast("long"))
