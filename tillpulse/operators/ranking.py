"""Ranks and tiles over very large groups without a single-task window.

A window with no or few partition keys sends a whole group to one task. Here
the rows are range-partitioned on (group, order) so each task sorts one slice;
a row's position is its number inside the slice plus the row counts of the
group's earlier slices, taken from a small per-slice count table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillpulse.session import cut_lineage


def positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    slices: int | None = None,
) -> DataFrame:
    """Add ``_pos`` (1-based row position within its group in ``order``) and ``_n`` (group size).

    ``order`` must make rows unique within a group for positions to be repeatable.
    """
    spark = df.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = [F.col(c) for c in group_cols]
    ranged = df.repartitionByRange(slices, *group, *order).withColumn("_slice", F.spark_partition_id())
    in_slice = Window.partitionBy("_slice", *group_cols)
    numbered = ranged.withColumn("_local", F.row_number().over(in_slice.orderBy(*order))) \
        .withColumn("_cnt", F.count(F.lit(1)).over(in_slice))
    # Range bounds come from sampling; materialise the numbering once so the
    # slice counts below describe exactly these rows.
    numbered = cut_lineage(numbered)
    counts = numbered.groupBy("_slice", *group_cols).agg(F.max("_cnt").alias("_cnt"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = counts.select(
        "_slice", *group_cols,
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(whole).alias("_n"),
    )
    joined = numbered.drop("_cnt").join(offsets, on=["_slice", *group_cols], how="inner")
    return joined.withColumn("_pos", (F.col("_offset") + F.col("_local")).cast("long")) \
        .drop("_slice", "_local", "_offset")


def tile(pos: Column, n: Column, buckets: int) -> Column:
    """Spark's ``ntile`` from a 1-based position and group size: sizes differ by at
    most one and the larger tiles come first."""
    q = F.floor(n / buckets)
    r = n - q * buckets
    big = r * (q + 1)
    first = F.floor((pos - 1) / (q + 1)) + 1
    rest = r + F.floor((pos - big - 1) / q) + 1
    return F.when(pos <= big, first).otherwise(rest).cast("int")
