"""Queries over the flat response export: parsing, ids, deduplication and quality checks.

Every function takes a Spark session and the folder holding the input tables and returns
a DataFrame; nothing is collected.  They read ``activity_export`` (plus a dictionary
where named) in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejido.functions.dates import parse_date, parse_timestamp
from tejido.functions.hashing import content_hash_id, row_hash_id
from tejido.functions.text import (
    STRATEGY_RULES,
    canonical_zone_label,
    classify_keywords,
    first_items,
    fold,
    split_items,
    strip,
    title_case,
)
from tejido.operators import dedup, dimensions, quality, reshape
from tejido.operators.ordering import add_ordinal
from tejido.operators.schema import complete_flag, conform_columns
from tejido.sources.tables import published, read_table

EXPORT_TEXT_COLUMNS = [
    "Marca_Temporal", "Email_Responsable", "Nombre_Actividad", "Descripcion_Actividad", "Responsable_Principal",
    "Numero_Responsable", "Direccion_Actividad", "Fecha_Actividad", "Hora_Inicio", "Confirmacion_Email", "Enfoque",
    "Estrategia_Impactar", "Linea_Seguridad", "Linea_Convivencia", "Linea_Justicia", "Responsables_Actividad",
    "Zona", "Nombre_UPZ", "Con_Quien_Articula", "Puntuacion", "Hoja_Origen"]
REQUIRED_COLUMNS = ["Nombre_Actividad", "Fecha_Actividad", "Hora_Inicio", "Direccion_Actividad"]
MULTIVALUED_COLUMNS = ["Zona", "Nombre_UPZ", "Estrategia_Impactar", "Linea_Seguridad", "Linea_Convivencia",
                       "Linea_Justicia"]
EMAIL_PATTERN = r"^[^@]+@[^@]+$"


def export(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "activity_export")


def with_position(df: DataFrame, name: str = "position") -> DataFrame:
    """Add the 0-based position of each row in row_no order."""
    return add_ordinal(df, "row_no", name, start=0)


def with_row_hash(df: DataFrame) -> DataFrame:
    """Add ``ID_Actividad``: the position-and-fields hash id of each row."""
    cols = df.columns
    return with_position(df, "__p").withColumn("ID_Actividad", row_hash_id(F.col("__p"), cols)).drop("__p")


# --------------------------------------------------------------------------- row transforms
def split_complete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag rows that have activity name, date and time (blank = null or ''); writes either kind as a table."""
    flagged = export(spark, base_dir).withColumn("complete", complete_flag(["Nombre_Actividad", "Fecha_Actividad",
                                                                            "Hora_Inicio"]))
    complete = published(flagged.filter("complete").drop("complete"), "complete-rows")
    incomplete = published(flagged.filter("not complete").drop("complete"), "incomplete-rows")
    return (complete.select("row_no", F.lit(True).alias("complete"))
            .unionAll(incomplete.select("row_no", F.lit(False).alias("complete"))))


def parse_activity_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity date and submission timestamp parsed day-first or ISO; null when impossible."""
    return export(spark, base_dir).select("row_no", parse_date("Fecha_Actividad").alias("fecha"),
                                          parse_timestamp("Marca_Temporal").alias("marca"))


def activity_date_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar dimension of every activity date that parses: yyyymmdd key, year, month,
    Spanish month and weekday names, day.  Only observed dates; gaps are not filled."""
    return dimensions.date_dimension(export(spark, base_dir), "Fecha_Actividad")


def fold_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses folded for matching: no accents, lower case, stripped."""
    return export(spark, base_dir).select("row_no", fold("Direccion_Actividad").alias("folded"))


def canonical_zone_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zone answers as one upper-case label form."""
    return export(spark, base_dir).select("row_no", canonical_zone_label("Zona").alias("zone_label"))


def classify_strategy_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strategy code of the first keyword found in the strategy answer."""
    return export(spark, base_dir).select(
        "row_no", classify_keywords("Estrategia_Impactar", STRATEGY_RULES).alias("code"))


def split_list_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strategy answers as clean item lists plus a display form of the first three."""
    items = split_items("Estrategia_Impactar")
    return export(spark, base_dir).select("row_no", items.alias("items"), first_items(items, 3).alias("first_three"))


def extract_address_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phrase after a barrio marker word, and long words, of each folded address."""
    from tejido.functions.text import address_phrase, long_words

    a = fold("Direccion_Actividad")
    return export(spark, base_dir).select("row_no", address_phrase(a).alias("phrase"), long_words(a).alias("long_words"))


# --------------------------------------------------------------------------- identifiers
def activity_row_hash_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """16-hex-digit id from each row's position and seven identifying fields."""
    return with_row_hash(export(spark, base_dir)).select("row_no", "ID_Actividad")


def activity_content_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """12-hex-digit id from content alone, so identical activities share it."""
    return export(spark, base_dir).select("row_no", content_hash_id().alias("ID_Actividad"))


def source_sequence_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids such as H1_1 and H2_7, numbered per source tab prefix."""
    return dedup.sequence_per_source(export(spark, base_dir).select("row_no", "Hoja_Origen")).select(
        "row_no", "ID_Actividad")


# --------------------------------------------------------------------------- deduplication
def dedup_first_submission(spark: SparkSession, base_dir: str) -> DataFrame:
    """First row per (timestamp, submitter, activity name); null and '' are equal."""
    return dedup.keep_first(export(spark, base_dir), dedup.FIRST_SUBMISSION_KEY).select(
        "row_no", "Marca_Temporal", "Email_Responsable", "Nombre_Actividad", "Direccion_Actividad",
        "Fecha_Actividad", "Hoja_Origen")


def dedup_latest_submission(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest submission of each scheduled activity (name, address, date, time)."""
    return dedup.keep_latest(export(spark, base_dir))


def dedup_complete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicate complete rows on the business key, keep incomplete rows, number as Fila.

    The audit of duplicate groups is written alongside.
    """
    published(dedup.duplicate_audit(export(spark, base_dir)), "duplicate-audit")
    return dedup.complete_rows_dedup(export(spark, base_dir)).select("row_no", "Fila", "complete")


def dedup_duplicate_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every complete row in a duplicate group on the business key, survivor included."""
    return published(dedup.duplicate_audit(export(spark, base_dir)), "duplicate-audit").select(
        "row_no", "group_size", "survivor")


def count_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows beyond the first per content id (a uniqueness check of the ids)."""
    ids = export(spark, base_dir).select(content_hash_id().alias("id"))
    return (ids.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_ids"))
            .select("n_rows", "n_ids", (F.col("n_rows") - F.col("n_ids")).alias("n_extra")))


def count_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of rows identical in every column but row_no, and rows beyond the first."""
    return dedup.count_duplicate_rows(export(spark, base_dir))


def duplicate_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten wholly repeated rows by row_no, with three identifying columns."""
    return dedup.duplicate_sample(export(spark, base_dir), ["Marca_Temporal", "Nombre_Actividad",
                                                            "Email_Responsable"], k=10)


# --------------------------------------------------------------------------- dimensions
def first_seen_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """UPZ dimension from the distinct stripped answers, keyed by first appearance."""
    return dimensions.simple_dimension(export(spark, base_dir), "Nombre_UPZ", "upz_id", "UPZ")


def area_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requesting-area dimension without the not-specified placeholder."""
    return dimensions.simple_dimension(export(spark, base_dir), "Responsable_Principal", "area_id", "Area",
                                       exclude=("No especificado",))


def activity_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (name, description, area) tuples keyed from 0 by first appearance."""
    return dimensions.tuple_dimension(export(spark, base_dir),
                                      ["Nombre_Actividad", "Descripcion_Actividad", "Responsable_Principal"],
                                      "id_actividad")


def attach_dimension_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """UPZ, zone, strategy, approach and area keys for every row by equal stripped values."""
    df = export(spark, base_dir)
    spec = [("Nombre_UPZ", "upz_id", ()), ("Zona", "zona_id", ()), ("Estrategia_Impactar", "estrategia_id", ()),
            ("Enfoque", "enfoque_id", ()), ("Responsable_Principal", "area_id", ("No especificado",))]
    out = df.select("row_no", *[c for c, _, _ in spec])
    for col, id_col, exclude in spec:
        dim = dimensions.simple_dimension(df, col, id_col, "__value", exclude=exclude)
        out = dimensions.attach_key(out, dim, col, "__value", id_col)
    return out.select("row_no", *[i for _, i, _ in spec])


# --------------------------------------------------------------------------- lists
def strategic_lines_unpivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per activity and line type, each cell kept whole, numbered by type then row."""
    return reshape.unpivot_lines(with_row_hash(export(spark, base_dir)))


def activity_strategies(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per listed strategy with its title-cased name and code."""
    df = export(spark, base_dir).withColumn("ID_Actividad", content_hash_id())
    return reshape.explode_strategies(df)


def activity_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per listed strategic line, typed and coded by its column."""
    df = export(spark, base_dir).withColumn("ID_Actividad", content_hash_id())
    return reshape.explode_lines(df)


# --------------------------------------------------------------------------- quality
def validate_export_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Presence of each expected column; fails when a required one is missing."""
    return conform_columns(export(spark, base_dir), EXPORT_TEXT_COLUMNS, REQUIRED_COLUMNS)


def column_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of filled and of valid values per export column."""
    df = export(spark, base_dir)
    validity = {"Fecha_Actividad": parse_date("Fecha_Actividad").isNotNull(),
                "Marca_Temporal": parse_timestamp("Marca_Temporal").isNotNull(),
                "Email_Responsable": F.coalesce(F.col("Email_Responsable").rlike(EMAIL_PATTERN), F.lit(False))}
    return quality.completeness(df, [c for c in df.columns if c != "row_no"], validity)


def count_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows missing or holding a placeholder, per column."""
    df = export(spark, base_dir)
    return quality.count_missing(df, [c for c in df.columns if c != "row_no"])


def count_multivalued(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows holding a comma list, per multi-valued column."""
    return quality.count_multivalued(export(spark, base_dir), MULTIVALUED_COLUMNS)


def top_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifteen most frequent raw UPZ answers."""
    return quality.top_values(export(spark, base_dir), "Nombre_UPZ", 15)


def submitter_activity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submissions and distinct activities per normalised submitter address."""
    email = F.lower(strip("Email_Responsable"))
    df = export(spark, base_dir).select(F.when(email != "", email).alias("email"), "row_no",
                                        content_hash_id().alias("id"))
    return df.groupBy("email").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_activities"),
                                   F.min("row_no").alias("first_row"))


def approx_distinct_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct folded addresses per raw UPZ answer (HyperLogLog++, 1% error)."""
    a = fold("Direccion_Actividad")
    df = export(spark, base_dir).select("Nombre_UPZ", F.when(a != "", a).alias("a"))
    return df.groupBy("Nombre_UPZ").agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.approx_count_distinct("a", 0.01).alias("n_addresses"))


def title_case_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary barrio names in title case."""
    m = read_table(spark, base_dir, "memberships")
    return m.select("kind", "parent", "pos", title_case("name").alias("title"))


def late_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows submitted weeks before the rows that arrived around them, per source tab."""
    rows = read_table(spark, base_dir, "activity_export").select(
        "row_no", "Hoja_Origen", parse_timestamp("Marca_Temporal").alias("marca"))
    return quality.late_rows(rows, "Hoja_Origen", "row_no", "marca")
