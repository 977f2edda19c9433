"""Distributed positions and running sums.

A plain ``Window.partitionBy(g).orderBy(k)`` sends every row of group ``g``
through one task. These helpers split each group into ordered buckets, number
or sum rows inside each bucket in parallel, and add per-bucket offsets computed
from a small table of bucket totals.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKETS = 1024


def uniform_hash(*cols, seed: int = 0) -> Column:
    """A deterministic 63-bit hash of ``cols`` and ``seed``, non-negative."""
    return F.xxhash64(F.lit(int(seed)), *cols).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def hash_bucket(h: Column, buckets: int = HASH_BUCKETS) -> Column:
    """Bucket of a non-negative 63-bit hash; monotone in ``h``."""
    width = (1 << 63) // buckets + 1
    return F.floor(h / F.lit(float(width))).cast("long")


def with_quantile_bucket(df: DataFrame, col: str, out: str, buckets: int = HASH_BUCKETS,
                         relative_error: float = 1e-3) -> DataFrame:
    """``df`` plus ``out``: the bucket of ``col`` between approximate quantiles.

    The bucket never decreases as ``col`` grows. The ``buckets - 1`` cut points
    are collected to configure Spark ML's ``Bucketizer`` (a bounded list, found
    by binary search per row); exact positions never depend on how good they are.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted({float(v) for v in df.approxQuantile(col, probs, relative_error)})
    splits = [float("-inf"), *(cuts or [0.0]), float("inf")]
    keyed = df.withColumn("_qb_in", F.col(col).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_qb_in", outputCol=out, handleInvalid="keep").transform(keyed)
    return bucketed.withColumn(out, F.col(out).cast("long")).drop("_qb_in")


def bucketed_row_number(df: DataFrame, group_cols: list[str], order_cols: list[str],
                        bucket: Column, out: str = "position") -> DataFrame:
    """0-based position of each row within ``group_cols`` in ``order_cols`` order.

    ``bucket`` must never decrease as ``order_cols`` increase within a group;
    rows are numbered inside (group, bucket) and shifted by the sizes of the
    earlier buckets of the group.
    """
    keyed = df.withColumn("_bucket", bucket)
    sizes = keyed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group_cols, "_bucket",
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    return (keyed.withColumn("_inner", F.row_number().over(inner) - 1)
            .join(offsets, [*group_cols, "_bucket"])
            .withColumn(out, (F.col("_inner") + F.col("_offset")).cast("long"))
            .drop("_bucket", "_inner", "_offset"))


def bucketed_running_sum(df: DataFrame, group_cols: list[str], order_col: str, value_col: str,
                         bucket: Column, out: str = "total") -> DataFrame:
    """Running sum of ``value_col`` per group in ``order_col`` order (ties summed by row order).

    ``bucket`` must never decrease as ``order_col`` increases within a group.
    """
    keyed = df.withColumn("_bucket", bucket)
    sums = keyed.groupBy(*group_cols, "_bucket").agg(F.sum(value_col).alias("_bsum"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*group_cols, "_bucket",
                          F.coalesce(F.sum("_bsum").over(before), F.lit(0)).alias("_offset"))
    inner = (Window.partitionBy(*group_cols, "_bucket").orderBy(order_col)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (keyed.withColumn("_inner", F.sum(value_col).over(inner))
            .join(offsets, [*group_cols, "_bucket"])
            .withColumn(out, (F.col("_inner") + F.col("_offset")).cast("long"))
            .drop("_bucket", "_inner", "_offset"))
