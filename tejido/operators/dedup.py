"""Deduplication and duplicate audits of activity rows.

Every survivor choice here is an aggregate, not a full-group window: the winning row is
the min (or max) of a struct whose first fields are the ordering, so Spark combines on
the map side and a key repeated on a third of the rows still ships one partial row per
partition.  Where every member of a group must be listed, group statistics are joined
back and adaptive execution splits a skewed key across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tejido.functions.dates import parse_timestamp
from tejido.functions.text import is_blank
from tejido.operators.ordering import add_ordinal

FIRST_SUBMISSION_KEY = ("Marca_Temporal", "Email_Responsable", "Nombre_Actividad")
LATEST_SUBMISSION_KEY = ("Nombre_Actividad", "Direccion_Actividad", "Fecha_Actividad", "Hora_Inicio")
BUSINESS_KEY = ("Nombre_Actividad", "Responsable_Principal", "Direccion_Actividad", "Fecha_Actividad",
                "Hora_Inicio")
REQUIRED_FOR_COMPLETE = ("Nombre_Actividad", "Fecha_Actividad", "Hora_Inicio")

# Rows ranked after all others (incomplete rows) get this offset added to their row number.
_LATE = 1 << 62


def blank_equal_key(cols) -> list[Column]:
    """Key columns where null and '' are the same value."""
    return [F.coalesce(F.col(c), F.lit("")).alias(f"__k{i}") for i, c in enumerate(cols)]


def keep_first(df: DataFrame, keys, order_col: str = "row_no") -> DataFrame:
    """One row per key (null equal to ''): the row with the smallest ``order_col``, which is unique.

    Only keys held by several rows meet the table again, so whole rows are never sorted or grouped.
    Keys absent from the frame are ignored; with none present the frame is returned as is.
    """
    keys = [k for k in keys if k in df.columns]
    if not keys:
        return df
    repeated = (df.groupBy(*blank_equal_key(keys)).agg(F.min(order_col).alias("__first"), F.count(F.lit(1)).alias("__n"))
                .filter("__n > 1").drop("__n"))
    same = [F.coalesce(F.col(k), F.lit("")) == F.col(f"__k{i}") for i, k in enumerate(keys)]
    return (df.join(repeated, same, "left").filter(F.col("__first").isNull() | (F.col("__first") == F.col(order_col)))
            .select(*df.columns))


def keep_latest(df: DataFrame, keys=LATEST_SUBMISSION_KEY, ts_text: str = "Marca_Temporal",
                order_col: str = "row_no") -> DataFrame:
    """Newest row per key by parsed timestamp; unparseable sorts last; ties to smallest order.

    Returns the survivor's ``row_no`` and timestamp text with ``n_rows``, the group size.
    """
    ts = parse_timestamp(ts_text)
    rank = F.struct(ts.isNotNull().alias("has"), F.coalesce(ts, F.lit(None)).alias("ts"),
                    (-F.col(order_col)).alias("neg"), F.col(order_col).alias("ord"),
                    F.col(ts_text).alias("txt"))
    return (df.groupBy(*blank_equal_key(keys))
            .agg(F.max(rank).alias("__w"), F.count(F.lit(1)).alias("n_rows"))
            .select(F.col("__w.ord").alias(order_col), F.col("__w.txt").alias(ts_text), "n_rows"))


def complete_rows_dedup(df: DataFrame, keys=BUSINESS_KEY, required=REQUIRED_FOR_COMPLETE,
                        order_col: str = "row_no") -> DataFrame:
    """Keep-first among complete rows; all incomplete rows survive and follow them.

    Adds ``complete`` and ``Fila`` (1-based: complete survivors by row, then incomplete).
    Keys absent from the frame skip the deduplication.
    """
    cond = F.lit(True)
    for c in required:
        cond = cond & ~is_blank(c)
    flagged = df.withColumn("complete", cond)
    if all(k in df.columns for k in keys):
        complete = keep_first(flagged.filter("complete"), keys, order_col)
    else:
        complete = flagged.filter("complete")
    survivors = complete.unionByName(flagged.filter(~F.col("complete")))
    ordered = survivors.withColumn(
        "__fila_ord", F.when(F.col("complete"), F.col(order_col)).otherwise(F.col(order_col) + F.lit(_LATE)))
    return add_ordinal(ordered, "__fila_ord", "Fila", start=1).drop("__fila_ord")


def duplicate_audit(df: DataFrame, keys=BUSINESS_KEY, required=REQUIRED_FOR_COMPLETE,
                    order_col: str = "row_no") -> DataFrame:
    """Every complete row whose key is shared by two or more complete rows.

    Adds ``group_size`` and ``survivor`` (the smallest ``order_col`` of its group).
    """
    cond = F.lit(True)
    for c in required:
        cond = cond & ~is_blank(c)
    complete = df.filter(cond).select("*", *blank_equal_key(keys))
    kcols = [f"__k{i}" for i in range(len(keys))]
    groups = (complete.groupBy(*kcols)
              .agg(F.count(F.lit(1)).alias("group_size"), F.min(order_col).alias("__first"))
              .filter(F.col("group_size") > 1))
    return (complete.join(groups, kcols, "inner")
            .withColumn("survivor", F.col(order_col) == F.col("__first"))
            .drop("__first", *kcols))


def whole_row_groups(df: DataFrame, exclude=("row_no",)) -> DataFrame:
    """Groups of rows equal in every column but ``exclude`` (nulls equal; '' differs from null)."""
    cols = [c for c in df.columns if c not in exclude]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))


def count_duplicate_rows(df: DataFrame, exclude=("row_no",)) -> DataFrame:
    g = whole_row_groups(df, exclude).filter(F.col("__n") > 1)
    return g.agg(F.count(F.lit(1)).cast("long").alias("n_groups"),
                 F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long").alias("n_extra"))


def duplicate_sample(df: DataFrame, show: list[str], k: int = 10, order_col: str = "row_no") -> DataFrame:
    """The first ``k`` rows, by ``order_col``, that belong to a group of identical rows."""
    cols = [c for c in df.columns if c != order_col]
    dup_groups = whole_row_groups(df, (order_col,)).filter(F.col("__n") > 1).drop("__n")
    cond = None
    for c in cols:
        e = df[c].eqNullSafe(dup_groups[c])
        cond = e if cond is None else cond & e
    members = df.join(dup_groups, cond, "left_semi")
    return members.orderBy(order_col).limit(k).select(order_col, *show)


def sequence_per_source(df: DataFrame, source_col: str = "Hoja_Origen", order_col: str = "row_no",
                        out: str = "ID_Actividad") -> DataFrame:
    """Readable ids ``H1_n`` / ``H2_n`` numbered from 1 per prefix in row order.

    The prefix is H1 for a source containing 'formulario 1' or equal to 'hoja 1', H2
    likewise, and H1 for anything else; numbering is per prefix, so ids are unique.
    """
    low = F.lower(F.col(source_col))
    prefix = (F.when(low.contains("formulario 1") | (low == "hoja 1"), F.lit("H1"))
              .when(low.contains("formulario 2") | (low == "hoja 2"), F.lit("H2"))
              .otherwise(F.lit("H1")))
    tagged = df.withColumn("__prefix", prefix)
    numbered = add_ordinal(tagged, order_col, "__pos", start=1, partition_by=("__prefix",))
    return (numbered.withColumn(out, F.concat(F.col("__prefix"), F.lit("_"), F.col("__pos").cast("string")))
            .drop("__prefix", "__pos"))
