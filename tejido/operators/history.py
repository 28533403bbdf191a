"""Versions of records that are submitted again and again, with the time each was valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def versions(df: DataFrame, id_col: str, time_col: str, order_col: str, content: list[str]) -> DataFrame:
    """One row per version of each ``id_col``: the submission that starts it, with all its columns.

    Submissions go by ``time_col`` (null first), then ``order_col``.  A version starts where any ``content`` column differs from
    the submission before; null and '' are equal.  Adds ``version`` (from 1), ``valid_from``, ``valid_to`` (null for the last),
    ``n_submissions`` and ``changed``, the names of the columns that differ from the version before.
    """
    ordered = Window.partitionBy(id_col).orderBy(F.col(time_col).asc_nulls_first(), order_col)
    whole = Window.partitionBy(id_col)
    now = F.struct(*[F.coalesce(F.col(c), F.lit("")).alias(f"c{i}") for i, c in enumerate(content)])
    compared = df.withColumn("__now", now).withColumn("__before", F.lag("__now").over(ordered)).withColumns(
        {"__at": F.row_number().over(ordered), "__end": F.count("*").over(whole) + 1})
    differing = F.array_compact(F.array(*[F.when(F.col(f"__now.c{i}") != F.col(f"__before.c{i}"), F.lit(c))
                                          for i, c in enumerate(content)]))
    starts = (compared.withColumn("changed", F.when(F.col("__before").isNull(), F.array().cast("array<string>")).otherwise(differing))
              .filter(F.col("__before").isNull() | (F.size("changed") > 0)))
    by_version = Window.partitionBy(id_col).orderBy("__at")
    return (starts.withColumns({"version": F.row_number().over(by_version), "valid_from": F.col(time_col),
                                "valid_to": F.lead(time_col).over(by_version),
                                "n_submissions": F.coalesce(F.lead("__at").over(by_version), F.col("__end")) - F.col("__at")})
            .drop("__now", "__before", "__at", "__end"))


def as_of(history: DataFrame, moment: Column) -> DataFrame:
    """The version of each record that was valid at ``moment``; one without a start counts from the beginning."""
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    return history.filter(started & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
