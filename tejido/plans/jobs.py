"""The three whole jobs of the activity model, plus row-count reconciliation.

* :func:`form_tabs_to_star` - raw tab rows to a deduplicated fact with surrogate keys,
  eight dimensions and a strategic-line table.
* :func:`export_clean_and_audit` - export rows to a clean table with assigned zones,
  duplicate / conflict / error audits and three dimensions.
* :func:`export_enrich_and_model` - barrio matching, zone repair and imputation, then
  the dimensional model and bridges.

Each job writes its fact first and builds the dimensions from the written fact, so the
lineage is cut at a durable table in the shared checkpoint folder and a lost executor
only recomputes from there.  The enrichment job keys its barrios before, from the stored
distinct answers, so that whole rows are written once, with their keys.  Outputs go to a fresh folder per run; the function returns
the fact read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tejido.functions.text import canonical_zone_label, fold
from tejido.operators import dedup, dimensions, hierarchy, imputation, matching, quality, reshape
from tejido.operators.schema import tabs_without_header
from tejido.plans import enrichment_queries as enrich
from tejido.plans import star
from tejido.plans import tab_queries as tabs
from tejido.sources.files import write_table
from tejido.sources.releases import read_release
from tejido.sources.tables import published, read_table, scratch_dir

# Strategy dimension: code, name and description.
STRATEGIES = [(1, "Seguridad", "Prevención del delito y cuidado del espacio público"),
              (2, "Convivencia", "Trato entre vecinos y manejo de conflictos"),
              (3, "Justicia", "Orientación jurídica y rutas de atención")]


def _publish(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` under ``root/name`` (overwrite) and return it read back."""
    return write_table(df, f"{root}/{name}", fmt)


# --------------------------------------------------------------------------- current job
def star_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated, enriched activity rows with ``ID_Actividad`` and an ``__ord`` column."""
    return star.activity_rows(read_table(spark, base_dir, "sheet_rows"), read_table(spark, base_dir, "header_aliases"))


def _published_star(spark: SparkSession, base_dir: str) -> str:
    """Publishes the star of all tabs, with a report of tabs without a header beside it; returns its folder."""
    root = scratch_dir(spark, "star")
    rows, aliases = read_table(spark, base_dir, "sheet_rows"), read_table(spark, base_dir, "header_aliases")
    _publish(tabs_without_header(rows, tabs.tab_layouts(spark, base_dir)), root, "tabs_without_header")
    star.publish_star(spark, rows, aliases, root, run=1)
    return root


def form_tabs_to_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole current job; returns the published fact with typed dates, a date key and seven surrogate keys."""
    return read_release(spark, _published_star(spark, base_dir), "fact")


def star_fact_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates and keys of the published fact, after a check that every key has one row in its dimension."""
    root = _published_star(spark, base_dir)
    broken = star.orphan_keys(spark, root).where("n_orphans > 0 or n_repeated > 0").collect()
    if broken:
        raise ValueError(f"keys without their dimension row: {broken}")
    return read_release(spark, root, "fact").select(
        "sheet", "row_no", "Marca_Temporal", "Fecha_Actividad", "Fecha_Cancelacion", "ID_Fecha",
        *[id_col for _, id_col, _ in star.DIMENSIONS.values()])


def activities_per_upz_strategy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct activities per UPZ and listed strategy after first-submission dedup.

    Runs the current job's alignment, defaults, dedup and ids without writing files, then
    counts distinct activity ids per (UPZ_Enriquecida, strategy item, strategy code).
    """
    fact = star_fact(spark, base_dir)
    links = reshape.explode_strategies(fact.withColumn("row_no", F.col("__ord")), col="Estrategia_Impactar",
                                       keep=("UPZ_Enriquecida",))
    return (links.groupBy("UPZ_Enriquecida", "Estrategia", "ID_Estrategia")
            .agg(F.count_distinct("ID_Actividad").alias("n_activities"), F.count(F.lit(1)).alias("n_links")))


# --------------------------------------------------------------------------- earlier job
def export_clean_and_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole earlier job; returns the published clean table."""
    root = scratch_dir(spark, "clean")
    export = read_table(spark, base_dir, "activity_export")
    _publish(dedup.duplicate_audit(export), root, "duplicados_detectados")
    survivors = dedup.complete_rows_dedup(export)
    checked = hierarchy.validate_hierarchy(survivors, read_table(spark, base_dir, "upz_corrections"),
                                           read_table(spark, base_dir, "upz_zones"))
    clean = (checked.withColumn("Zonas_Asignadas", hierarchy.assigned_zones_text(F.col("zones"), F.col("u")))
             .withColumn("Zona", F.col("Zona_out")).withColumn("Nombre_UPZ", F.col("u")))
    clean = _publish(clean.drop("Zona_out"), root, "activities_clean")
    _publish(hierarchy.conflict_report(clean.withColumn("Zona", F.col("z"))), root, "conflictos_upz_zona")
    _publish(hierarchy.error_report(clean), root, "errores_upz")
    _publish(dimensions.date_dimension(clean), root, "dim_fecha")
    places = dimensions.tuple_dimension(clean, ["Direccion_Actividad", "Nombre_UPZ", "Zona"], "id_ubicacion")
    _publish(places, root, "dim_ubicacion")
    activity_cols = [c for c in ["Nombre_Actividad", "Descripcion_Actividad", "Responsable_Principal",
                                 "Responsables_Actividad", "Enfoque", "Estrategia_Impactar", "Con_Quien_Articula",
                                 "Hoja_Origen"] if c in clean.columns]
    _publish(dimensions.tuple_dimension(clean, activity_cols, "id_actividad"), root, "dim_actividad")
    return clean.drop("zones", "z")


# --------------------------------------------------------------------------- enrichment job
def zone_dimension(memberships: DataFrame) -> DataFrame:
    """Zones of the membership lists: ``ID_Zona, Zona, Nombre_Zona, Numero_Zona``."""
    zones = memberships.filter(F.col("kind") == "zona").select("parent", "parent_rank").distinct()
    return zones.select((F.col("parent_rank") + 1).cast("long").alias("ID_Zona"), F.col("parent").alias("Zona"),
                        F.col("parent").alias("Nombre_Zona"),
                        F.element_at(F.split("parent", " "), -1).cast("int").alias("Numero_Zona"))


def enriched_model(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Whole enrichment job; returns the fact, its link tables and their dimensions as written."""
    root = scratch_dir(spark, "model")

    def t(name: str) -> DataFrame:
        return read_table(spark, base_dir, name)

    export, memberships, upz_zones = t("activity_export"), t("memberships"), t("upz_zones")
    # ids and barrios are found on few columns, so that whole rows are shuffled once
    narrow = export.select("row_no", "Hoja_Origen", "Nombre_UPZ", "Zona", fold("Direccion_Actividad").alias("a"))
    # read several times from here on, so rows are numbered and addresses folded once
    numbered = published(dedup.sequence_per_source(narrow).drop("Hoja_Origen"), "numbered")
    case = F.struct("Nombre_UPZ", "Zona", *matching.MATCH_COLUMNS).alias("case")
    found = published(matching.with_address_matches(numbered, memberships).select("row_no", "ID_Actividad", case), "found")
    # all that follows depends on these answers and the barrio alone: each combination is looked up once
    cases = published(found.groupBy("case").agg(F.min("row_no").alias("row_no")), "cases")  # with its first row, which orders the keys
    df = enrich.backfilled(cases.select("case", "row_no", "case.*"))
    df = hierarchy.with_one_zone(df, t("zone_rules"), t("zone_overrides"))
    df = df.withColumn("Zona_Enriquecida", F.coalesce("zona_resuelta", "Zona")).drop("zona_resuelta")
    df = hierarchy.consistency_flag(df, t("upz_catalog"), upz_zones, "UPZ_Enriquecida", "Zona_Enriquecida")
    df = df.withColumn("__note", F.coalesce("Observaciones", "note")).drop("note", "Observaciones")
    df = imputation.imputation_inputs(df, memberships, upz_zones, "UPZ_Enriquecida", "Zona_Enriquecida")
    df = imputation.impute_cascade(imputation.impute_candidates(df, memberships))
    missing = F.col("key").isNull()
    df = (df.withColumn("Barrio_Extraido", F.when(missing, F.col("Barrio")).otherwise(F.col("Barrio_Extraido")))
          .withColumn("Metodo_Extraccion", F.when(missing, F.col("Metodo")).otherwise(F.col("Metodo_Extraccion")))
          .withColumn("Observaciones", F.coalesce(F.when(missing, F.col("Observaciones")), "__note"))
          .drop("__note", "Barrio", "Metodo", "p", "z", "upz_single", "inter", "zone_single"))
    answers = published(df.drop("Nombre_UPZ", "Zona"), "answers")
    barrios = _publish(dimensions.extend_barrio_dimension(memberships, answers), root, "dim_barrios")
    enriched = found.join(dimensions.attach_barrio_id(answers, barrios).drop("row_no"), "case").drop("case")
    fact = _publish(export.join(enriched, "row_no"), root, "fact_actividades_enriquecido")

    _publish(zone_dimension(memberships), root, "dim_zonas")
    _publish(hierarchy.upz_dimension(t("upz_catalog"), upz_zones), root, "dim_upz")
    strategies = _publish(spark.createDataFrame(STRATEGIES, "ID_Estrategia int, Estrategia string, Descripcion string"),
                          root, "dim_estrategias")
    strategy_links = _publish(reshape.explode_strategies(fact).drop("row_no", "pos"), root, "fact_estrategias")
    line_links = _publish(reshape.explode_lines(fact).drop("row_no", "pos"), root, "fact_lineas")
    _publish(hierarchy.upz_zone_bridge(upz_zones, t("upz_catalog")), root, "bridge_upz_zonas")
    _publish(dimensions.extend_barrio_zone_bridge(memberships, answers.withColumn("__zl", canonical_zone_label("Zona_Enriquecida")),
                                                  "Barrio_Extraido", "__zl"), root, "bridge_barrios_zonas")
    return {"fact_actividades": fact, "fact_estrategias": strategy_links, "fact_lineas": line_links,
            "dim_estrategias": strategies, "dim_barrios": barrios}


def export_enrich_and_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole enrichment job; returns the published enriched fact with ``ID_Barrio``."""
    return enriched_model(spark, base_dir)["fact_actividades"]


# Relations of the enriched model: (child, parent, column, whether a null in the child is an orphan).
MODEL_LINKS = [("fact_estrategias", "fact_actividades", "ID_Actividad", True),
               ("fact_lineas", "fact_actividades", "ID_Actividad", True),
               ("fact_estrategias", "dim_estrategias", "ID_Estrategia", False),
               ("fact_lineas", "dim_estrategias", "ID_Estrategia", False),
               ("fact_actividades", "dim_barrios", "ID_Barrio", False)]


def check_model_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the enrichment job and counts, per relation of the written model, rows without a parent and repeated keys."""
    tables = enriched_model(spark, base_dir)
    checks = [quality.link_check(tables[child], tables[parent], column, null_is_orphan)
              .select(F.lit(child).alias("child"), F.lit(parent).alias("parent"), F.lit(column).alias("column"), "*")
              for child, parent, column, null_is_orphan in MODEL_LINKS]
    return reduce(DataFrame.unionByName, checks)


# --------------------------------------------------------------------------- reconciliation
def reconcile_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts per stage from raw tabs and export through dedup to the audit outputs."""
    rows = read_table(spark, base_dir, "sheet_rows")
    ingested = tabs.numbered(spark, base_dir)
    deduped = dedup.keep_first(ingested, dedup.FIRST_SUBMISSION_KEY, order_col="__ord")
    export = read_table(spark, base_dir, "activity_export")
    stages = [("sheet_rows", rows.filter(F.col("row_no") != 0)), ("ingested", ingested), ("dedup_first", deduped),
              ("export", export), ("export_complete_dedup", dedup.complete_rows_dedup(export)),
              ("export_conflicts", enrich.upz_conflict_report(spark, base_dir)),
              ("export_errors", enrich.upz_error_report(spark, base_dir))]
    counts = None
    for i, (name, df) in enumerate(stages):
        c = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), F.lit(name).alias("stage"), "n")
        counts = c if counts is None else counts.unionByName(c)
    # the window runs over the seven stage rows only
    prev = F.lag("n").over(Window.orderBy("i"))
    removed = F.when(F.col("stage").isin("ingested", "dedup_first", "export_complete_dedup"), prev - F.col("n"))
    return counts.select("stage", F.col("n").cast("long").alias("n"), removed.cast("long").alias("removed"))
