"""Join operators Spark does not offer directly, written as DataFrame plans.

* ``left_join_nullable`` keeps rows with a null key out of the shuffle: they can
  never match, and hashing them all to one partition would create a hot task.
* ``skew_safe_join`` spreads the rows of heavy keys over as many tasks as they
  need by salting the big side and replicating only the heavy keys' rows of the
  other side.
* ``band_join`` joins values to a small table of ``[lo, hi)`` bands.
* ``interval_join`` joins two large sides on overlapping time spans.
* ``asof_join`` attaches the latest right row at or before each left row,
  bucketed by time so no single key lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def left_join_nullable(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None) -> DataFrame:
    """Left outer join on one nullable key without a hot null partition.

    Rows with a null key can never match, but a plain shuffle join would hash
    them all to one task. Here the join is on (key, salt): the salt is 0 on
    the right and for non-null left keys, and a hash of the row for null left
    keys, which spreads them over all partitions; they stay unmatched
    and are padded with nulls. ``right`` must have at most one row per key.
    """
    right_key = right_key or key
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    salted = left.withColumn("_salt", F.when(F.col(key).isNull(), row_hash).otherwise(F.lit(0)))
    r = right.withColumn("_rsalt", F.lit(0).cast("long"))
    cond = (salted[key] == r[right_key]) & (salted["_salt"] == r["_rsalt"])
    return salted.join(r, cond, "left").drop("_salt", "_rsalt").drop(r[right_key])


def skew_safe_join(big: DataFrame, small: DataFrame, keys: str | Sequence[str], how: str = "inner",
                   counts: DataFrame | None = None, heavy_share: float | None = None, few: int = 50_000) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``keys``, splitting heavy keys over several tasks.

    A key is heavy if it holds more than ``heavy_share`` of ``big``'s rows, by
    default a quarter of an even shuffle partition. It is split into as many
    parts as it holds such shares, so parts stay small however the data grow.
    There are at most ``1 / heavy_share`` heavy keys, which bounds the
    broadcast key list. A hash of the whole row picks the part, and the
    matching ``small`` rows are copied once per part. Light keys have one part,
    so the result equals the plain join.

    ``counts`` has the keys and ``count``, their rows in ``big``, if the caller
    knows them already; else they are counted, unless ``small`` has no more than
    ``few`` rows and can go to every task whole.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_safe_join supports inner and left joins")
    keys = [keys] if isinstance(keys, str) else list(keys)
    if counts is None and small.limit(few + 1).count() <= few:
        return big.join(F.broadcast(small), keys, how)
    if heavy_share is None:
        heavy_share = 1 / (4 * int(big.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    if counts is None:
        counts = big.dropna(subset=keys).groupBy(*keys).count()
    share = counts.agg(F.sum("count") * heavy_share).scalar()
    heavy = F.broadcast(counts.where(F.col("count") > share).select(*keys, F.ceil(F.col("count") / share).alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    dealt = big.join(heavy, keys, "left").withColumn("_part", F.pmod(row_hash, parts)).drop("_parts")
    copied = small.join(heavy, keys, "left") \
        .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("_parts")
    return dealt.join(copied, [*keys, "_part"], how).drop("_part")


def band_join(values: DataFrame, bands: DataFrame, value: Column, lo: str = "band_lo", hi: str = "band_hi") -> DataFrame:
    """Inner range join ``lo <= value < hi`` (null ``hi`` is open) to a small band table.

    ``bands`` is broadcast: callers pass a fixed, short list of bands, so each
    value is compared with every band inside its own task.
    """
    cond = (value >= F.col(lo)) & (F.col(hi).isNull() | (value < F.col(hi)))
    return values.join(F.broadcast(bands), cond, "inner")


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_span: tuple[str, str],
                  right_span: tuple[str, str], bin_seconds: int = 86_400) -> DataFrame:
    """Inner join of rows with equal ``keys`` whose time spans overlap, for two large sides.

    A span is named by its first and last column; it ends just before its end,
    which is open if null. The same column twice makes it a moment. Rows with a
    null key or start match nothing, nor do spans that end before they begin.

    Spans are cut into bins of ``bin_seconds`` and rows meet per key and bin, so
    a busy key is split by time. Two long spans share several bins; their pair
    counts in the bin where the later one begins. A bin as long as a usual span
    copies few rows. Other columns of the two sides must have different names.
    """
    micros = bin_seconds * 1_000_000

    def dealt(df: DataFrame, span: tuple[str, str], other: DataFrame, other_start: str) -> DataFrame:
        start, end = (F.unix_micros(c) for c in span)
        if span[0] == span[1]:
            return df.where(start.isNotNull()).withColumn("_bin", F.floor(start / micros))
        # No pair counts in a bin after the last start of the other side.
        horizon = other.agg(F.max(F.unix_micros(other_start))).scalar()
        last = F.least(end - 1, F.greatest(horizon, start))
        return df.where(end.isNull() | (end > start)) \
            .withColumn("_bin", F.explode(F.sequence(F.floor(start / micros), F.floor(last / micros))))

    a = dealt(left, left_span, right, right_span[0]).withColumnsRenamed({k: f"_l_{k}" for k in keys})
    b = dealt(right, right_span, left, left_span[0]).withColumnRenamed("_bin", "_r_bin")

    def ends_after(span: tuple[str, str], moment: str) -> Column:
        if span[0] == span[1]:
            return F.col(span[1]) >= F.col(moment)
        return F.col(span[1]).isNull() | (F.col(span[1]) > F.col(moment))

    same = F.col("_bin") == F.col("_r_bin")
    for k in keys:
        same = same & (F.col(f"_l_{k}") == F.col(k))
    later = F.floor(F.unix_micros(F.greatest(left_span[0], right_span[0])) / micros)
    return a.join(b, same & ends_after(left_span, right_span[0]) & ends_after(right_span, left_span[0])
                  & (F.col("_bin") == later)).drop("_bin", "_r_bin", *[f"_l_{k}" for k in keys])


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: str,
    left_ts: str,
    right_ts: str,
    right_tiebreak: str,
    right_cols: Sequence[str],
    bucket_seconds: int = 86_400,
) -> DataFrame:
    """For each left row, the right row with the same ``by`` value and the greatest
    ``(right_ts, right_tiebreak)`` with ``right_ts <= left_ts``; null when none,
    or if the left row's key or time is null.

    Left and right rows are unioned and ordered inside ``(by, time bucket)``
    partitions, so a hot ``by`` value is split by time; rows without a key are
    spread by their own time, since they find nothing. A left row that finds
    no right row in its own bucket takes the latest right row of an earlier
    bucket, from a small per-bucket summary. Adds ``right_cols`` to ``left``.
    """
    lcols = left.columns
    rstruct = F.struct(F.col(right_ts).alias("_ts"), F.col(right_tiebreak).alias("_tb"),
                       *[F.col(c).alias(c) for c in right_cols])

    def bucket_of(c: str) -> Column:
        micros = F.unix_micros(F.col(c).cast("timestamp"))
        return F.when(F.col("_by").isNull(), micros).otherwise(F.floor(micros / (bucket_seconds * 1_000_000)))

    lpart = left.select(
        F.struct(*[F.col(c) for c in lcols]).alias("_l"), F.col(by).alias("_by"),
        F.col(left_ts).alias("_t"), F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_tb"),
    )
    rpart = right.where(F.col(by).isNotNull() & F.col(right_ts).isNotNull()).select(
        F.col(by).alias("_by"), F.col(right_ts).alias("_t"), F.lit(0).alias("_kind"),
        F.col(right_tiebreak).cast("long").alias("_tb"), rstruct.alias("_r"),
    )
    both = lpart.unionByName(rpart, allowMissingColumns=True).withColumn("_b", bucket_of("_t"))
    rpart = rpart.withColumn("_b", bucket_of("_t"))
    lpart = lpart.withColumn("_b", bucket_of("_t"))
    w = (Window.partitionBy("_by", "_b").orderBy("_t", "_kind", "_tb")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = both.withColumn("_m", F.last("_r", ignorenulls=True).over(w)).where(F.col("_kind") == 1)

    # Latest right row of each earlier bucket, carried forward per key.
    last_per_bucket = rpart.groupBy("_by", "_b").agg(F.max_by("_r", F.struct("_t", "_tb")).alias("_last"))
    left_buckets = lpart.where(F.col("_by").isNotNull()).select("_by", "_b").distinct() \
        .withColumn("_last", F.lit(None).cast(last_per_bucket.schema["_last"].dataType))
    wb = Window.partitionBy("_by").orderBy("_b", F.col("_last").isNotNull().cast("int")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        last_per_bucket.unionByName(left_buckets)
        .withColumn("_carry", F.last("_last", ignorenulls=True).over(wb))
        .groupBy("_by", "_b").agg(F.first("_carry", ignorenulls=True).alias("_carry"))
    )
    resolved = within.join(carry, on=["_by", "_b"], how="left") \
        .withColumn("_match", F.coalesce(F.col("_m"), F.col("_carry")))
    return resolved.select(*[F.col(f"_l.{c}").alias(c) for c in lcols],
                           *[F.col(f"_match.{c}").alias(c) for c in right_cols])
