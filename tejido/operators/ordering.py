"""Gap-free ordinals over a unique order key without a single-partition window.

Surrogate keys of the activity model follow first appearance, and several identifiers
use a row's position.  A ``Window.orderBy`` without partitions would pull every row into
one task.  Instead each row falls into a bucket given by the high bits of its integer
order key (``key >> bucket_bits``).  Keys are unique integers, so a bucket never holds more
than ``2 ** bucket_bits`` rows, and the bucket is a pure function of the value, so every
re-execution agrees without sampling the data.  ``row_number`` runs within buckets; the
per-bucket counts (one row per non-empty bucket) are prefix-summed into offsets, in two levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 20  # at most about a million rows sorted in one window task


def _before(counts: DataFrame, groups: list[str], order_col: str) -> DataFrame:
    """``counts`` with ``__before``: the sum of ``__cnt`` over all earlier rows of the group."""
    earlier = Window.partitionBy(*groups).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("__before", F.coalesce(F.sum("__cnt").over(earlier), F.lit(0)))


def add_ordinal(df: DataFrame, order_col: str, name: str, start: int = 0,
                bucket_bits: int = BUCKET_BITS, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``name``: the rank of ``order_col`` among all rows, counted from ``start``.

    With ``partition_by`` the count restarts for each group value; null is a group of its own.
    ``order_col`` must be a unique, non-null integer within a group (callers pass a row
    number, the smallest row number of a distinct value, or such a number with a rank in
    its high bits).  Every input row and column is kept.
    """
    groups = list(partition_by)
    tmp_b, tmp_rn = f"__{name}_bucket", f"__{name}_rn"
    bucketed = df.withColumn(tmp_b, F.shiftright(F.col(order_col).cast("long"), bucket_bits))
    numbered = bucketed.withColumn(
        tmp_rn, F.row_number().over(Window.partitionBy(*groups, tmp_b).orderBy(order_col)) - 1)
    counts = bucketed.groupBy(*groups, tmp_b).agg(F.count(F.lit(1)).alias("__cnt"))
    # buckets are added up within ranges of buckets, then the ranges: keys may be so sparse that each row has its own bucket
    wide = counts.withColumn("__range", F.shiftright(tmp_b, bucket_bits))
    totals = wide.groupBy(*groups, "__range").agg(F.sum("__cnt").alias("__cnt"))
    keys = [f"__off_{i}" for i in range(len(groups))]
    earlier = _before(totals, groups, "__range").select(*[F.col(g).alias(k) for g, k in zip(groups, keys)],
                                                        F.col("__range").alias("__off_r"), F.col("__before").alias("__earlier"))
    # group values may be null (a group of their own), so they join null-safely
    same = [F.col("__range") == F.col("__off_r")] + [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(groups, keys)]
    offsets = (_before(wide, [*groups, "__range"], tmp_b).join(earlier, same)
               .select(*groups, tmp_b, (F.col("__before") + F.col("__earlier")).alias("__offset")))
    renamed = offsets.select(*[F.col(g).alias(k) for g, k in zip(groups, keys)], F.col(tmp_b).alias("__off_b"),
                             "__offset")
    cond = [F.col(tmp_b) == F.col("__off_b")] + [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(groups, keys)]
    return (numbered.join(renamed, cond, "inner")
            .withColumn(name, (F.col("__offset") + F.col(tmp_rn) + F.lit(start)).cast("long"))
            .drop(tmp_b, tmp_rn, "__offset", "__off_b", *keys))


def first_seen_keys(df: DataFrame, value_cols: list[str], order_col: str, key_name: str,
                    start: int = 1) -> DataFrame:
    """Distinct ``value_cols`` combinations numbered by the smallest ``order_col`` of each.

    Nulls form a group of their own, as in a SQL GROUP BY.  The distinct step aggregates
    partially on each partition first, so a value repeated on a third of the rows costs one
    partial row per partition, not a hot task.
    """
    firsts = df.groupBy(*value_cols).agg(F.min(order_col).alias("__first"))
    keyed = add_ordinal(firsts, "__first", key_name, start=start)
    return keyed.select(key_name, *value_cols, "__first")
