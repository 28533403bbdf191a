"""Unpivot and explode the multi-valued strategy and strategic-line cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tejido.functions.text import STRATEGY_RULES, classify_keywords, split_items, strip, title_case
from tejido.operators.ordering import add_ordinal

# Strategic-line columns, their type label and strategy code, in numbering order.
LINE_COLUMNS = (("Linea_Seguridad", "Seguridad", 1), ("Linea_Convivencia", "Convivencia", 2),
                ("Linea_Justicia", "Justicia", 3))
_TYPE_SHIFT = 1 << 61


def unpivot_lines(df: DataFrame, id_col: str = "ID_Actividad", order_col: str = "row_no",
                  drop_values=("", "nan", "No aplica")) -> DataFrame:
    """One row per activity and line type with the whole stripped cell.

    ``linea_id`` numbers all Seguridad rows by row order, then Convivencia, then Justicia.
    """
    present = [(c, t, i) for i, (c, t, _) in enumerate(LINE_COLUMNS) if c in df.columns]
    if not present:
        return df.sparkSession.createDataFrame(
            [], "linea_id bigint, ID_Actividad string, Linea_Estrategica string, Tipo_Linea string")
    arr = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(i).alias("i"), strip(c).alias("v")) for c, t, i in present])
    long = (df.select(id_col, order_col, F.explode(arr).alias("x"))
            .filter(F.col("x.v").isNotNull() & ~F.col("x.v").isin(*drop_values))
            .select(id_col, F.col("x.v").alias("Linea_Estrategica"), F.col("x.t").alias("Tipo_Linea"),
                    (F.col("x.i").cast("long") * F.lit(_TYPE_SHIFT) + F.col(order_col)).alias("__ord")))
    return (add_ordinal(long, "__ord", "linea_id", start=1)
            .select("linea_id", F.col(id_col).alias("ID_Actividad"), "Linea_Estrategica", "Tipo_Linea"))


def explode_strategies(df: DataFrame, col: str = "Estrategia_Impactar", id_col: str = "ID_Actividad",
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per listed strategy: ``row_no, pos, ID_Actividad, Estrategia, ID_Estrategia``
    plus any ``keep`` columns carried from the activity row."""
    return (df.select("row_no", id_col, *keep, F.posexplode(split_items(col)).alias("pos", "item"))
            .select("row_no", F.col("pos").cast("int").alias("pos"), F.col(id_col).alias("ID_Actividad"),
                    title_case(F.col("item")).alias("Estrategia"),
                    classify_keywords(F.col("item"), STRATEGY_RULES).alias("ID_Estrategia"), *keep))


def explode_lines(df: DataFrame, id_col: str = "ID_Actividad", drop_items=("", "N/A")) -> DataFrame:
    """One row per listed line of each line column, typed and coded by its column."""
    parts = []
    for c, t, code in LINE_COLUMNS:
        if c not in df.columns:
            continue
        items = F.filter(F.transform(F.split(F.col(c), ","), lambda x: strip(x)), lambda x: ~x.isin(*drop_items))
        parts.append(df.select("row_no", F.lit(t).alias("Tipo_Estrategia"), id_col,
                               F.posexplode(items).alias("pos", "Linea_Estrategica"))
                     .select("row_no", "Tipo_Estrategia", F.col("pos").cast("int").alias("pos"),
                             F.col(id_col).alias("ID_Actividad"), "Linea_Estrategica",
                             F.lit(code).cast("int").alias("ID_Estrategia")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
