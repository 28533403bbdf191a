"""Queries of the hierarchy check, barrio matching, imputation and their summaries.

All read the export and the dictionaries in full.  Matching is computed once per distinct
folded address; dictionary lookups are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejido.functions.dates import parse_date
from tejido.functions.text import canonical_zone_label, fold, is_blank_or_space, strip, title_case
from tejido.operators import dimensions, hierarchy, imputation, matching, quality, reshape
from tejido.operators.dedup import complete_rows_dedup
from tejido.operators.lookups import first_containing
from tejido.functions.hashing import content_hash_id
from tejido.operators.schema import barrio_from_code
from tejido.plans.tab_queries import ingested
from tejido.sources.dictionaries import publish_dictionary, read_dictionary
from tejido.sources.tables import published, read_table, scratch_dir


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


# --------------------------------------------------------------------------- hierarchy
def apply_upz_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed UPZ upper-cased with known misspellings fixed."""
    return hierarchy.corrected_upz(_t(spark, base_dir, "activity_export"), _t(spark, base_dir, "upz_corrections"),
                                   "Nombre_UPZ", "upz").select("row_no", "upz")


def assign_allowed_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allowed zones of each row's corrected UPZ, or 'SIN ZONA'."""
    df = hierarchy.corrected_upz(_t(spark, base_dir, "activity_export"), _t(spark, base_dir, "upz_corrections"))
    df = hierarchy.attach_allowed(df, _t(spark, base_dir, "upz_zones"), "upz")
    return df.select("row_no", hierarchy.assigned_zones_text(F.col("zones"), F.col("upz")).alias("Zonas_Asignadas"))


def validated(spark: SparkSession, base_dir: str) -> DataFrame:
    return hierarchy.validate_hierarchy(_t(spark, base_dir, "activity_export"),
                                        _t(spark, base_dir, "upz_corrections"), _t(spark, base_dir, "upz_zones"))


def validate_upz_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of each row against the hierarchy; conflicting zones replaced by the allowed list.

    Writes the checked table and the conflict and error reports.
    """
    checked = published(validated(spark, base_dir), "hierarchy-checked")
    survivors = published(_survivors(spark, base_dir, checked), "hierarchy-survivors")
    published(hierarchy.conflict_report(survivors), "upz-conflicts")
    published(hierarchy.error_report(survivors), "upz-errors")
    return checked.select("row_no", "status", F.col("Zona_out").alias("Zona"))


def _survivors(spark: SparkSession, base_dir: str, checked: DataFrame) -> DataFrame:
    """The checked rows that deduplication keeps, numbered."""
    kept = complete_rows_dedup(_t(spark, base_dir, "activity_export")).select("row_no", "Fila")
    return checked.join(kept, "row_no")


def hierarchy_status_per_upz(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per corrected UPZ and validation outcome (ok, conflict, zone_blank, upz_blank,
    both_blank, unknown_upz), to show which planning units need dictionary fixes.

    One partially combined aggregate over the validated rows; a UPZ answered on a third of
    all rows still ships one partial row per task.
    """
    return (validated(spark, base_dir).groupBy(F.col("u").alias("upz"), "status")
            .agg(F.count(F.lit(1)).alias("n")))


def upz_conflict_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated rows whose zone contradicted the UPZ, with original and corrected values."""
    return published(hierarchy.conflict_report(_survivors(spark, base_dir, validated(spark, base_dir))), "upz-conflicts")


def upz_error_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated rows with a blank or unknown UPZ."""
    return published(hierarchy.error_report(_survivors(spark, base_dir, validated(spark, base_dir))), "upz-errors")


def flag_upz_zone_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lenient consistency label of each row's UPZ and zone."""
    return hierarchy.consistency_flag(_t(spark, base_dir, "activity_export"), _t(spark, base_dir, "upz_catalog"),
                                      _t(spark, base_dir, "upz_zones")).select("row_no", "Validacion_Zona_UPZ", "note")


def resolve_partial_upz(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partly typed UPZ resolved to the shortest dictionary key containing it."""
    return hierarchy.partial_upz(_t(spark, base_dir, "activity_export"), _t(spark, base_dir, "upz_zones")).select(
        "row_no", "upz_key")


def upz_zone_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """UPZ spelling to zone bridge with the main-zone flag."""
    return hierarchy.upz_zone_bridge(_t(spark, base_dir, "upz_zones"), _t(spark, base_dir, "upz_catalog"))


def upz_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """UPZ dimension with code, name, main zone and associated zones."""
    return hierarchy.upz_dimension(_t(spark, base_dir, "upz_catalog"), _t(spark, base_dir, "upz_zones"))


# --------------------------------------------------------------------------- matching
def gazetteer(spark: SparkSession, base_dir: str) -> DataFrame:
    return matching.build_gazetteer(_t(spark, base_dir, "memberships"))


def build_gazetteer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered barrio name keys with rank, UPZ and possible zones, written as a dictionary table."""
    return published(gazetteer(spark, base_dir), "gazetteer")


def _addresses(spark: SparkSession, base_dir: str):
    rows = matching.folded_addresses(_t(spark, base_dir, "activity_export"))
    return rows, matching.distinct_addresses(rows)


def match_barrio_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest gazetteer key contained in each folded address."""
    rows, addrs = _addresses(spark, base_dir)
    m = matching.match_exact(addrs, build_gazetteer(spark, base_dir))
    return rows.join(m, "a").select("row_no", "key", "rank")


def match_barrio_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phrase after a barrio marker matched to the most similar key (cutoff 0.80)."""
    rows, addrs = _addresses(spark, base_dir)
    m = matching.match_pattern(addrs, build_gazetteer(spark, base_dir))
    return rows.join(m, "a").select("row_no", "key", "score")


def match_barrio_token(spark: SparkSession, base_dir: str) -> DataFrame:
    """First long word of the address similar to a key (cutoff 0.85)."""
    rows, addrs = _addresses(spark, base_dir)
    m = matching.match_token(addrs, build_gazetteer(spark, base_dir))
    return rows.join(m, "a").select("row_no", "key", F.col("probe").alias("word"), "score")


def match_barrio_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multi-word keys with two of their words inside the address."""
    rows, addrs = _addresses(spark, base_dir)
    m = matching.match_overlap(addrs, build_gazetteer(spark, base_dir))
    return rows.join(m, "a").select("row_no", "key")


def cascade(spark: SparkSession, base_dir: str) -> DataFrame:
    """``row_no, key, Barrio_Extraido, Metodo_Extraccion, UPZ_Gazetteer, Zonas_Posibles``."""
    return matching.barrio_matches(_t(spark, base_dir, "activity_export"), _t(spark, base_dir, "memberships"))


def match_barrio_cascade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Barrio of each address through the four matching stages, with method, UPZ and zones."""
    return cascade(spark, base_dir).select("row_no", "Barrio_Extraido", "Metodo_Extraccion", "UPZ_Gazetteer",
                                           "Zonas_Posibles")


def evaluate_barrio_matching(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often address matching finds the barrio that respondents chose in the form, per matching stage.

    Rows are counted per (chosen barrio, address) first, so each distinct address is matched and joined once.
    """
    form = barrio_from_code(ingested(spark, base_dir), out="Barrio").filter(F.col("Barrio") != "Sin barrio")
    counts = (form.select(fold("Barrio").alias("chosen"), fold("Direccion_Actividad").alias("a"))
              .groupBy("chosen", "a").agg(F.count(F.lit(1)).alias("n")))
    matches = matching.match_cascade(matching.distinct_addresses(counts), gazetteer(spark, base_dir))
    found = matches.select("a", fold(title_case(F.col("key"))).alias("found"), "method")
    return (counts.join(found, "a", "left").groupBy("chosen", "found", "method").agg(F.sum("n").alias("n"))
            .withColumn("agree", F.coalesce(F.col("found") == F.col("chosen"), F.lit(False))))


def matched_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export rows with what the cascade found in their address."""
    return matching.with_matches(_t(spark, base_dir, "activity_export"), _t(spark, base_dir, "memberships"))


def backfilled(matched: DataFrame) -> DataFrame:
    """Matched rows with ``UPZ_Enriquecida`` / ``filled`` (blank UPZ from the barrio)."""
    blank = is_blank_or_space("Nombre_UPZ")
    return (matched.withColumn("UPZ_Enriquecida", F.when(blank, F.col("UPZ_Gazetteer")).otherwise(F.col("Nombre_UPZ")))
            .withColumn("filled", blank & F.col("UPZ_Gazetteer").isNotNull()))


def backfill_upz_from_barrio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing UPZ filled from the matched barrio, never overriding an answer."""
    return backfilled(matched_export(spark, base_dir)).select("row_no", "UPZ_Enriquecida", "filled")


def _resolved_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that list several zones with the one resolved; only these rows are matched."""
    several = _t(spark, base_dir, "activity_export").filter(F.col("Zona").contains(","))
    matched = matching.with_matches(several, _t(spark, base_dir, "memberships"))
    return hierarchy.resolve_multi_zone(matched, _t(spark, base_dir, "zone_rules"), _t(spark, base_dir, "zone_overrides"))


def resolve_multi_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """One zone for rows listing several, from UPZ rules and the matched barrio."""
    return _resolved_zones(spark, base_dir).select("row_no", F.col("zona_resuelta").alias("zona"), "Observaciones")


def location_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (address, UPZ, zone, barrio) tuples keyed from 0 by first appearance."""
    return dimensions.tuple_dimension(backfilled(matched_export(spark, base_dir)),
                                      ["Direccion_Actividad", "UPZ_Enriquecida", "Zona", "Barrio_Extraido"], "id_ubicacion")


def extend_barrio_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Official barrio list extended with names observed in activities."""
    return dimensions.extend_barrio_dimension(_t(spark, base_dir, "memberships"), matched_export(spark, base_dir))


def extend_barrio_zone_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Official barrio-zone pairs extended with unseen observed pairs."""
    df = matched_export(spark, base_dir).withColumn("__zone", canonical_zone_label("Zona"))
    return dimensions.extend_barrio_zone_bridge(_t(spark, base_dir, "memberships"), df, "Barrio_Extraido", "__zone")


def attach_barrio_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Barrio key of each activity from the extended barrio dimension."""
    df = matched_export(spark, base_dir)
    dim = dimensions.extend_barrio_dimension(_t(spark, base_dir, "memberships"), df)
    return dimensions.attach_barrio_id(df.select("row_no", "Barrio_Extraido"), dim).select("row_no", "ID_Barrio")


# --------------------------------------------------------------------------- imputation
def intersect_memberships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Barrios common to each UPZ and zone, in the zone's order."""
    return imputation.intersect_memberships(_t(spark, base_dir, "memberships"))


def imputed(spark: SparkSession, base_dir: str, matched: DataFrame | None = None) -> DataFrame:
    """Unmatched export rows with their candidates and the cascade result."""
    matched = matched if matched is not None else matched_export(spark, base_dir)
    memberships = _t(spark, base_dir, "memberships")
    rows = imputation.imputation_inputs(matched.filter(F.col("key").isNull()), memberships, _t(spark, base_dir, "upz_zones"))
    return imputation.impute_cascade(imputation.impute_candidates(rows, memberships))


def impute_barrio_cascade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Barrio filled for unmatched rows by single-member UPZ, zone-UPZ intersection or single-member zone."""
    return imputed(spark, base_dir).select("row_no", "Barrio", "Metodo", "Observaciones")


def impute_barrio_by_upz(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unmatched rows whose UPZ lists exactly one barrio.

    The answer may be any part of the UPZ's label (``44``, or its name); the first listed UPZ that contains it counts.
    Each distinct answer is looked up once.
    """
    answers = matched_export(spark, base_dir).filter("key is null").select("row_no", F.lower(strip("Nombre_UPZ")).alias("answer"))
    parents = (_t(spark, base_dir, "memberships").filter(F.col("kind") == "upz")
               .groupBy("parent_rank", F.lower("parent").alias("label"))
               .agg(F.count(F.lit(1)).alias("n"), F.min("name").alias("name")))
    first = first_containing(parents, "label", F.struct("parent_rank", "n", "name"), F.struct("n", "name"))
    return (answers.join(first.filter("found.n = 1"), F.col("answer") == F.col("part"))
            .select("row_no", F.col("found.name").alias("Barrio")))


def impute_barrio_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unmatched rows whose zone lists exactly one barrio."""
    return (imputed(spark, base_dir).filter(F.col("zone_single").isNotNull())
            .select("row_no", F.col("zone_single").alias("Barrio")))


def impute_barrio_by_intersection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unmatched rows filled with the first barrio common to their zone and UPZ."""
    df = imputed(spark, base_dir).filter(F.col("inter").isNotNull() & (F.size("inter") > 0))
    n = F.size("inter")
    return df.select(
        "row_no", F.element_at("inter", 1).alias("Barrio"),
        F.when(n == 1, F.lit(imputation.ZONE_UPZ)).otherwise(F.lit(imputation.ZONE_UPZ_MULTI)).alias("Metodo"),
        n.cast("int").alias("n_candidates"),
        F.when(n > 1, F.concat(F.lit("Posibles: "), F.array_join(F.slice("inter", 1, 3), ", "))).alias("Observaciones"))


# --------------------------------------------------------------------------- summaries
def value_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of rows per extraction method (unmatched rows in the total)."""
    return quality.value_shares(cascade(spark, base_dir), "Metodo_Extraccion")


def enrichment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows matched, UPZ filled, zones corrected and inconsistencies, in one row."""
    df = backfilled(matched_export(spark, base_dir))
    df = hierarchy.with_one_zone(df, _t(spark, base_dir, "zone_rules"), _t(spark, base_dir, "zone_overrides"))
    all_rows = hierarchy.consistency_flag(df, _t(spark, base_dir, "upz_catalog"), _t(spark, base_dir, "upz_zones"))
    return (all_rows.agg(F.count(F.lit(1)).alias("n_rows"),
                         F.count_if(F.col("key").isNotNull()).alias("n_matched"),
                         F.count_if(F.col("filled")).alias("n_upz_filled"),
                         F.count_if(F.col("Zona").contains(",")).alias("n_zone_fixed"),
                         F.count_if(F.col("Validacion_Zona_UPZ") == "Inconsistente").alias("n_inconsistent"))
            .withColumn("pct_matched", F.try_divide(F.col("n_matched") * 100.0, F.col("n_rows"))))


def imputation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per imputation strategy, still unassigned and matched, with shares of all rows."""
    matched = published(matched_export(spark, base_dir).select("row_no", "key", "Nombre_UPZ", "Zona"), "matched")
    per_row = (imputed(spark, base_dir, matched).select("key", "Metodo")
               .unionByName(matched.filter("key is not null").select("key"), allowMissingColumns=True))
    label = (F.when(F.col("key").isNotNull(), F.lit("Extraído"))
             .when(F.col("Metodo") == imputation.ZONE_UPZ_MULTI, F.lit(imputation.ZONE_UPZ))
             .when(F.col("Metodo").isNotNull(), F.col("Metodo"))
             .otherwise(F.lit("Sin asignar")))
    labels = [imputation.UNIQUE_UPZ, imputation.ZONE_UPZ, imputation.UNIQUE_ZONE, "Sin asignar", "Extraído"]
    counts = per_row.select(label.alias("strategy")).agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(F.col("strategy") == s).alias(f"__{i}") for i, s in enumerate(labels)])
    rows = [F.struct(F.lit(s).alias("strategy"), F.col(f"__{i}").cast("long").alias("n"),
                     F.try_divide(F.col(f"__{i}") * 100.0, F.col("__total")).alias("pct"))
            for i, s in enumerate(labels)]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def activities_per_zone_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated complete activities per canonical zone and activity month."""
    export = _t(spark, base_dir, "activity_export")
    survivors = complete_rows_dedup(export).filter(F.col("complete"))
    df = (survivors.join(_resolved_zones(spark, base_dir).select("row_no", "zona_resuelta"), "row_no", "left")
          .withColumn("fecha", parse_date("Fecha_Actividad")).filter(F.col("fecha").isNotNull()))
    return (df.select(F.coalesce(F.col("zona_resuelta"), canonical_zone_label("Zona")).alias("zone"),
                      F.trunc("fecha", "month").alias("month"))
            .groupBy("zone", "month").agg(F.count(F.lit(1)).alias("n")))


def activities_per_barrio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activities per barrio and UPZ, matched and imputed counted apart."""
    matched = published(backfilled(matched_export(spark, base_dir)).select(
        "key", "Barrio_Extraido", "UPZ_Enriquecida", "Nombre_UPZ", "Zona"), "matched")
    df = imputed(spark, base_dir, matched).select("UPZ_Enriquecida", "Barrio_Extraido", title_case(F.col("Barrio")).alias("filled"))
    df = df.unionByName(matched.filter("key is not null").select("UPZ_Enriquecida", "Barrio_Extraido"), allowMissingColumns=True)
    return (df.groupBy(F.coalesce("Barrio_Extraido", "filled").alias("barrio"), F.col("UPZ_Enriquecida").alias("upz"))
            .agg(F.count("Barrio_Extraido").alias("n_matched"), F.count("filled").alias("n_imputed")))


def strategy_mix_per_upz(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strategy links per corrected UPZ and strategy code."""
    df = hierarchy.corrected_upz(_t(spark, base_dir, "activity_export"), _t(spark, base_dir, "upz_corrections"))
    links = reshape.explode_strategies(df.withColumn("ID_Actividad", content_hash_id()), keep=("upz",))
    return links.groupBy("upz", "ID_Estrategia").agg(F.count(F.lit(1)).alias("n"),
                                                     F.count_distinct("row_no").alias("n_activities"))


def provenance_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per source tab, per barrio-dimension source and per id prefix."""
    from tejido.operators.dedup import sequence_per_source

    export = _t(spark, base_dir, "activity_export")
    tabs = export.groupBy(F.col("Hoja_Origen").alias("value")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("Hoja_Origen").alias("origin"), "value", "n")
    dim = extend_barrio_dimension(spark, base_dir)
    fuente = dim.groupBy(F.col("Fuente").alias("value")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("Fuente").alias("origin"), "value", "n")
    ids = sequence_per_source(export.select("row_no", "Hoja_Origen"))
    prefix = (ids.groupBy(F.element_at(F.split("ID_Actividad", "_"), 1).alias("value"))
              .agg(F.count(F.lit(1)).alias("n")).select(F.lit("prefix").alias("origin"), "value", "n"))
    return tabs.unionByName(fuente).unionByName(prefix)


def dictionary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries, distinct names, parents and multi-parent names of the barrio dictionary."""
    m = _t(spark, base_dir, "memberships")
    upz, zona = m.filter(F.col("kind") == "upz"), m.filter(F.col("kind") == "zona")

    def multi(df: DataFrame, alias: str) -> DataFrame:
        return (df.groupBy(fold("name").alias("__n")).agg(F.count_distinct("parent").alias("__p"))
                .agg(F.count_if(F.col("__p") >= 2).alias(alias)))

    base = m.agg(F.count_if(F.col("kind") == "upz").alias("n_upz_entries"),
                 F.count_if(F.col("kind") == "zona").alias("n_zone_entries"))
    parts = [base,
             upz.agg(F.count_distinct("parent").alias("n_upz")),
             zona.agg(F.count_distinct("parent").alias("n_zones")),
             upz.agg(F.count_distinct(fold("name")).alias("n_names")),
             multi(upz, "n_multi_upz"), multi(zona, "n_multi_zone"),
             matching.build_gazetteer(m).agg(F.count(F.lit(1)).alias("n_keys"))]
    # each part is a one-row aggregate; join them on a constant key
    out = parts[0].withColumn("__one", F.lit(1))
    for p in parts[1:]:
        out = out.join(p.withColumn("__one", F.lit(1)), "__one")
    return out.select(*[F.col(c).cast("long").alias(c) for c in
                        ["n_upz_entries", "n_zone_entries", "n_upz", "n_zones", "n_names", "n_multi_upz",
                         "n_multi_zone", "n_keys"]])


def publish_barrio_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saves the barrio dictionary as one JSON document and returns what a reader finds in it."""
    path = f"{scratch_dir(spark, 'dictionary')}/barrios.json"
    publish_dictionary(read_table(spark, base_dir, "memberships"), path)
    return read_dictionary(spark, path)
