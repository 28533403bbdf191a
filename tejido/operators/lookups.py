"""Size-checked access to dictionary tables.

Dictionaries (aliases, hierarchies, rules, corrections) are inputs, not code.  They are
small by nature but nothing in the data guarantees it, so each use checks the row count
first: within the bound a dictionary is broadcast; past it the caller's plan falls back to an
ordinary shuffle join.  Only the headers of form tabs and their names are collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000
MAX_RULES = 10_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if df.count() <= max_rows else df


def collect_rules(df: DataFrame, order_by: list[str], max_rows: int = MAX_RULES) -> list:
    """Collect rows that name or place columns, and so shape the plan; refuse oversized tables."""
    n = df.count()
    if n > max_rows:
        raise ValueError(f"{n} rows would shape the plan; at most {max_rows} can")
    return df.orderBy(*order_by).collect()


def first_containing(keys: DataFrame, text_col: str, order: Column, values: Column) -> DataFrame:
    """``(part, found)``: for every text inside ``text_col`` of a dictionary, the ``values`` of its first row by ``order``.

    A typed answer finds the entry that contains it by equality with ``part``, so no dictionary of any size meets the answers
    pair by pair.
    """
    length = F.length(text_col)
    parts = F.flatten(F.transform(F.sequence(F.lit(1), length), lambda i: F.transform(
        F.sequence(F.lit(1), length - i + 1), lambda n: F.substring(text_col, i, n))))
    return (keys.filter(length > 0).select(F.explode(F.array_distinct(parts)).alias("part"), order.alias("order"), values.alias("found"))
            .groupBy("part").agg(F.min_by("found", "order").alias("found")))
