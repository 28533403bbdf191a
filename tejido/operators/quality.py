"""Data-quality measures returned as DataFrames.

Each measure over many columns is one aggregation pass (all ``count_if`` terms in one
``agg``), then unpivoted to one row per column, so a wide table is scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tejido.functions.text import PLACEHOLDERS, strip
from tejido.operators.ordering import add_ordinal


def _per_column(df: DataFrame, measures: dict[str, dict[str, Column]], value_types: dict[str, str]) -> DataFrame:
    """One ``agg`` over ``{column: {measure: expr}}``, unpivoted to one row per column."""
    aggs, names = [], []
    for i, (col, ms) in enumerate(measures.items()):
        for m, expr in ms.items():
            aggs.append(expr.alias(f"__{i}_{m}"))
        names.append(col)
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(col).alias("column"),
                     *[F.col(f"__{i}_{m}").cast(value_types[m]).alias(m) for m in measures[col]])
            for i, col in enumerate(names)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def count_missing(df: DataFrame, columns: list[str], placeholders=PLACEHOLDERS) -> DataFrame:
    """``column, n_missing``: rows null or, stripped, equal to a placeholder."""
    ms = {c: {"n_missing": F.count_if(F.col(c).isNull() | strip(c).isin(*placeholders))} for c in columns}
    return _per_column(df, ms, {"n_missing": "long"})


def count_multivalued(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column, n_multi``: rows whose cell holds a comma."""
    ms = {c: {"n_multi": F.count_if(F.col(c).contains(","))} for c in columns}
    return _per_column(df, ms, {"n_multi": "long"})


def completeness(df: DataFrame, columns: list[str], validity: dict[str, Column]) -> DataFrame:
    """``column, filled_pct, valid_pct``: shares of all rows; null for an empty table."""
    total = F.count(F.lit(1))
    ms = {}
    for c in columns:
        filled = F.count_if(F.col(c).isNotNull() & (F.col(c) != ""))
        valid = F.count_if(validity[c]) if c in validity else filled
        ms[c] = {"filled_pct": F.try_divide(filled * 100.0, total), "valid_pct": F.try_divide(valid * 100.0, total)}
    return _per_column(df, ms, {"filled_pct": "double", "valid_pct": "double"})


def value_shares(df: DataFrame, col: str, count_name: str = "n") -> DataFrame:
    """``col, n, pct``: count per non-null value as a percentage of all rows (nulls in the total)."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.agg(F.sum(count_name).alias("__total"))  # one row
    return (counts.filter(F.col(col).isNotNull()).crossJoin(F.broadcast(total))
            .select(col, count_name, (F.col(count_name) * 100.0 / F.col("__total")).alias("pct")))


def top_values(df: DataFrame, col: str, k: int = 15) -> DataFrame:
    """``rank, value, n``: the ``k`` most frequent non-null values (ties by value)."""
    top = (df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
           .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc("value")).limit(k))
    # the window runs over at most k rows left by the limit
    return top.select(F.row_number().over(Window.orderBy(F.desc("n"), F.asc("value"))).alias("rank"),
                      "value", "n")


def link_check(child: DataFrame, parent: DataFrame, column: str, null_is_orphan: bool) -> DataFrame:
    """One row ``n_rows, n_orphans, n_repeated`` for a foreign key.

    Counts the child's rows, those whose value no parent row holds, and the values on more than one
    parent row.  Both sides are counted per value before they meet, so a frequent value is one row in the join.
    """
    held = child.groupBy(F.col(column).alias("c")).agg(F.count(F.lit(1)).alias("n"))
    keys = (parent.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("p"))
            .agg(F.count(F.lit(1)).alias("n_parent")))
    orphan = F.col("p").isNull() & (F.lit(null_is_orphan) | F.col("c").isNotNull())
    return held.join(keys, F.col("c") == F.col("p"), "full").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("n_orphans"),
        F.count_if(F.col("n_parent") > 1).alias("n_repeated"))


def late_rows(df: DataFrame, group_col: str, order_col: str, time_col: str, neighbours: int = 5, days: int = 14,
              block: int = 1 << 17) -> DataFrame:
    """Rows whose time is at least ``days`` days older than the median of the rows before and after them.

    Adds ``expected``, the earlier of the two medians, and ``days_late``.  Neighbours are the
    ``neighbours`` rows on each side within the group, in order; rows without a time are left out.  Of an
    even number of neighbours the earlier middle one counts.  A group of any size is cut into blocks of ``block``
    rows, and the rows at a block's edges are copied to the next one, so no task sorts a whole group.
    """
    timed = add_ordinal(df.filter(F.col(time_col).isNotNull()), order_col, "__at", partition_by=(group_col,))
    home = F.floor(F.col("__at") / block)
    reached = F.array_distinct(F.array(home, F.floor((F.col("__at") - neighbours) / block),
                                       F.floor((F.col("__at") + neighbours) / block)))
    spread = timed.withColumn("__home", home).withColumn("__block", F.explode(reached))
    ordered = Window.partitionBy(group_col, "__block").orderBy("__at")

    def median(first: int, last: int) -> Column:
        near = F.array_sort(F.collect_list(time_col).over(ordered.rowsBetween(first, last)))
        return F.get(near, F.floor((F.size(near) - 1) / 2).cast("int"))

    judged = (spread.withColumn("__before", median(-neighbours, -1)).withColumn("__after", median(1, neighbours))
              .filter((F.col("__home") == F.col("__block")) & F.col("__before").isNotNull() & F.col("__after").isNotNull())
              .withColumn("expected", F.least("__before", "__after"))
              .withColumn("days_late", F.extract(F.lit("DAY"), F.col("expected") - F.col(time_col)).cast("int")))
    return judged.filter(F.col("days_late") >= days).select(*df.columns, "expected", "days_late")
