"""Dimension tables with first-appearance surrogate keys, and key lookups for the fact.

Keys follow the order in which values first appear in the activity rows, not sort order,
so a BI model keeps stable, readable ids.  Distinct values come from a partial
aggregation; numbering uses :func:`tejido.operators.ordering.add_ordinal`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tejido.functions.dates import calendar_columns, parse_date
from tejido.functions.text import strip
from tejido.operators.ordering import add_ordinal, first_seen_keys

OFFICIAL, OBSERVED_BARRIO, OBSERVED_PAIR = "Diccionario Oficial", "Extraído de Actividades", "Actividades"
_LATE = 1 << 62


def _norm(c):
    """Lower-cased, stripped form used to compare barrio names (accents kept)."""
    return F.lower(strip(c))


def simple_dimension(df: DataFrame, col: str, id_col: str, value_name: str, exclude=(),
                     order_col: str = "row_no") -> DataFrame:
    """Distinct stripped values of ``col`` less null, '', 'nan' and ``exclude``, keyed from 1."""
    v = strip(col)
    values = (df.select(v.alias(value_name), order_col)
              .filter(F.col(value_name).isNotNull() & ~F.col(value_name).isin("", "nan", *exclude)))
    return first_seen_keys(values, [value_name], order_col, id_col, start=1).select(id_col, value_name)


def simple_dimensions(df: DataFrame, specs, order_col: str = "row_no") -> DataFrame:
    """Several simple dimensions in one pass: ``dimension, id, value``.

    ``specs`` holds ``(dimension name, source column, excluded values)``.  Each row yields
    one (dimension, stripped value) pair per spec; a single partially combined aggregate
    finds each value's first appearance, and ids restart from 1 per dimension.  Values
    follow the rules of :func:`simple_dimension`.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), strip(col).alias("value"),
                               F.lit(list(exclude) or [""]).alias("excluded"))
                      for name, col, exclude in specs])
    exploded = df.select(F.explode(pairs).alias("p"), order_col).select("p.*", order_col)
    values = exploded.filter(F.col("value").isNotNull() & ~F.col("value").isin("", "nan")
                             & ~F.array_contains("excluded", F.col("value"))).drop("excluded")
    firsts = values.groupBy("dimension", "value").agg(F.min(order_col).alias("__first"))
    return add_ordinal(firsts, "__first", "id", start=1, partition_by=("dimension",)).select("dimension", "id", "value")


def tuple_dimension(df: DataFrame, cols: list[str], id_col: str, start: int = 0,
                    order_col: str = "row_no") -> DataFrame:
    """Distinct raw tuples of ``cols`` (nulls equal to each other) keyed by first appearance."""
    return first_seen_keys(df.select(*cols, order_col), cols, order_col, id_col, start=start).select(id_col, *cols)


def date_dimension(df: DataFrame, col: str = "Fecha_Actividad") -> DataFrame:
    """One row per observed parseable date with its calendar attributes; gaps are not filled."""
    dates = df.select(parse_date(col).alias("Fecha")).filter(F.col("Fecha").isNotNull()).distinct()
    return dates.withColumns(calendar_columns("Fecha")).select(
        "ID_Fecha", "Fecha", "Año", "Mes", "Nombre_Mes", "Día", "Día_Semana")


def attach_key(df: DataFrame, dim: DataFrame, value_col: str, dim_value: str, id_col: str) -> DataFrame:
    """Left-join a dimension key on the stripped value, one output row per input row."""
    d = dim.select(F.col(dim_value).alias("__dv"), F.col(id_col).alias(id_col))
    return df.join(d, strip(value_col) == F.col("__dv"), "left").drop("__dv")


def extend_barrio_dimension(memberships: DataFrame, observed: DataFrame, name_col: str = "Barrio_Extraido",
                            order_col: str = "row_no") -> DataFrame:
    """Official UPZ members (list order, repeats kept), then observed names they lack.

    Names compare lower-cased and stripped, accents kept; a new name enters once, by the
    spelling seen first.  ``ID_Barrio`` numbers all rows from 1.
    """
    official = (memberships.filter(F.col("kind") == "upz")
                .select(F.col("name").alias("Barrio"), F.col("parent").alias("UPZ"),
                        F.lit(OFFICIAL).alias("Fuente"),
                        (F.col("parent_rank").cast("long") * F.lit(1 << 40) + F.col("pos")).alias("__ord")))
    known = official.select(_norm("Barrio").alias("__n")).distinct()
    seen = (observed.select(F.col(name_col).alias("Barrio"), order_col)
            .filter(F.col("Barrio").isNotNull())
            .withColumn("__n", _norm("Barrio"))
            .groupBy("__n").agg(F.min(F.struct(order_col, "Barrio")).alias("__f"))
            .join(known, "__n", "left_anti")
            .select(F.col("__f.Barrio").alias("Barrio"), F.lit(None).cast("string").alias("UPZ"),
                    F.lit(OBSERVED_BARRIO).alias("Fuente"), (F.col(f"__f.{order_col}") + F.lit(_LATE)).alias("__ord")))
    both = official.unionByName(seen)
    return (add_ordinal(both, "__ord", "ID_Barrio", start=1)
            .select("ID_Barrio", "Barrio", _norm("Barrio").alias("Barrio_Normalizado"), "UPZ", "Fuente"))


def extend_barrio_zone_bridge(memberships: DataFrame, observed: DataFrame, barrio_col: str, zone_col: str,
                              order_col: str = "row_no") -> DataFrame:
    """Official (barrio, zone) pairs, then observed pairs not among them, first spelling winning."""
    official = (memberships.filter(F.col("kind") == "zona")
                .select(F.col("name").alias("Barrio"), F.col("parent").alias("Zona"), F.lit(OFFICIAL).alias("Fuente")))
    known = official.select(_norm("Barrio").alias("__b"), _norm("Zona").alias("__z")).distinct()
    seen = (observed.select(F.col(barrio_col).alias("Barrio"), F.col(zone_col).alias("Zona"), order_col)
            .filter(F.col("Barrio").isNotNull() & F.col("Zona").isNotNull())
            .withColumn("__b", _norm("Barrio")).withColumn("__z", _norm("Zona"))
            .groupBy("__b", "__z").agg(F.min(F.struct(order_col, "Barrio", "Zona")).alias("__f"))
            .join(known, ["__b", "__z"], "left_anti")
            .select(F.col("__f.Barrio").alias("Barrio"), F.col("__f.Zona").alias("Zona"),
                    F.lit(OBSERVED_PAIR).alias("Fuente")))
    return official.unionByName(seen)


def attach_barrio_id(df: DataFrame, barrio_dim: DataFrame, name_col: str = "Barrio_Extraido") -> DataFrame:
    """``ID_Barrio`` by lower-cased stripped name; a name listed twice gives its last id."""
    ids = barrio_dim.groupBy(F.col("Barrio_Normalizado").alias("__n")).agg(F.max("ID_Barrio").alias("ID_Barrio"))
    return df.join(ids, F.lower(strip(name_col)) == F.col("__n"), "left").drop("__n")
