"""Queries over the raw spreadsheet tabs (``sheet_rows``) and their header aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejido.functions.text import strip
from tejido.operators.ordering import first_seen_keys
from tejido.operators.schema import (barrio_from_code, derive_stripped, fill_defaults, ingest_form_tabs, read_layouts,
                                     tab_order)
from tejido.plans.star import FORM_ORDER
from tejido.sources.tables import read_table

SHEET_ORDER = list(FORM_ORDER)

def numbered(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ingested rows with ``__ord``, their place over all tabs."""
    tabs = [layout.sheet for layout in tab_layouts(spark, base_dir)]
    return ingested(spark, base_dir).withColumn("__ord", tab_order(tabs, SHEET_ORDER))


def ingested(spark: SparkSession, base_dir: str, **kwargs) -> DataFrame:
    rows, aliases = read_table(spark, base_dir, "sheet_rows"), read_table(spark, base_dir, "header_aliases")
    return ingest_form_tabs(rows, aliases, sheet_order=SHEET_ORDER, **kwargs)


def ingest_form_tabs_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw tab rows to canonical activity columns (short rows padded, aliases merged)."""
    return ingested(spark, base_dir)


def merge_alias_columns_nonnull(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alias columns merged to the leftmost non-null cell, missing cells left null."""
    return ingested(spark, base_dir, pad_missing=False, skip_empty=False).select(
        "sheet", "row_no", "Nombre_Actividad", "Responsable_Principal")


def filled_form(spark: SparkSession, base_dir: str) -> DataFrame:
    return derive_stripped(fill_defaults(ingested(spark, base_dir)))


def fill_form_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blank cells filled with per-column defaults plus stripped UPZ, zone and strategy."""
    return filled_form(spark, base_dir).select(
        "sheet", "row_no", "Enmarca_En", "Enfoque_Estrategico", "Enfoque_Actividad", "Responsable_Actividad",
        "Barrios_UPZ41", "Articulacion", "Linea_Seguridad", "Linea_Convivencia", "Linea_Justicia", "Estado",
        "Recibir_Correo", "ID_Evento", "UPZ_Enriquecida", "Zona_Enriquecida", "Estrategia")


def barrio_from_upz_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Barrio taken from the per-UPZ column whose code appears in the UPZ answer."""
    return barrio_from_code(ingested(spark, base_dir), out="Barrio").select("sheet", "row_no", "Barrio")


def barrio_upz_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (barrio, UPZ) pairs chosen in the form, keyed by first appearance."""
    df = barrio_from_code(numbered(spark, base_dir), out="__b")
    pairs = (df.select(strip("__b").alias("Barrio_Extraido"), strip("UPZ").alias("UPZ_Enriquecida"), "__ord")
             .filter(~F.col("Barrio_Extraido").isin("", "Sin barrio")))
    return first_seen_keys(pairs, ["Barrio_Extraido", "UPZ_Enriquecida"], "__ord", "barrio_id").select(
        "barrio_id", "Barrio_Extraido", "UPZ_Enriquecida")


def tab_layouts(spark: SparkSession, base_dir: str):
    return read_layouts(read_table(spark, base_dir, "sheet_rows"), read_table(spark, base_dir, "header_aliases"))
