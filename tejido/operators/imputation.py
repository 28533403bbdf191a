"""Impute a barrio the address matching missed, from the official membership lists.

Membership lists say which barrios belong to each UPZ and each zone.  When an activity
has no matched barrio, a UPZ with a single barrio, the first barrio common to its zone
and UPZ, or a zone with a single barrio fills it, in that order.  All list lookups are
dictionary-sized and broadcast after a size check; activity rows are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tejido.functions.text import canonical_zone_label, fold
from tejido.operators.hierarchy import partial_upz
from tejido.operators.lookups import bounded_broadcast

UNIQUE_UPZ, ZONE_UPZ, ZONE_UPZ_MULTI, UNIQUE_ZONE = "UPZ Único", "Zona-UPZ", "Zona-UPZ (Múltiple)", "Zona Única"


def intersect_memberships(memberships: DataFrame) -> DataFrame:
    """``upz, zona, barrios``: zone members (zone order, repeats kept) also listed under the UPZ."""
    upz_names = (memberships.filter(F.col("kind") == "upz")
                 .select(F.col("parent").alias("upz"), "name").distinct())
    zone_members = (memberships.filter(F.col("kind") == "zona")
                    .select(F.col("parent").alias("zona"), "pos", "name"))
    return (zone_members.join(upz_names, "name")
            .groupBy("upz", "zona")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "name"))), lambda s: s["name"])
                 .alias("barrios")))


def upz_parent_aliases(memberships: DataFrame) -> DataFrame:
    """``alias, parent``: folded whole label, code part and name part of each UPZ parent."""
    parents = memberships.filter(F.col("kind") == "upz").select("parent", "parent_rank").distinct()
    before = F.element_at(F.split("parent", " - "), 1)
    after = F.element_at(F.split("parent", " - "), -1)
    aliases = parents.select("parent", "parent_rank", F.explode(F.array_distinct(
        F.array(fold("parent"), fold(before), fold(after)))).alias("alias"))
    return aliases.groupBy("alias").agg(F.min_by("parent", "parent_rank").alias("parent"))


def _single_member(memberships: DataFrame, kind: str) -> DataFrame:
    return (memberships.filter(F.col("kind") == kind)
            .groupBy("parent").agg(F.count(F.lit(1)).alias("n"), F.first("name").alias("name"))
            .filter(F.col("n") == 1).select("parent", "name"))


def imputation_inputs(unmatched: DataFrame, memberships: DataFrame, upz_zones: DataFrame, upz_col: str = "Nombre_UPZ",
                      zone_col: str = "Zona") -> DataFrame:
    """Add ``p`` (membership UPZ parent of the resolved UPZ) and ``z`` (canonical zone label)."""
    resolved = partial_upz(unmatched, upz_zones, upz_col, "__upz_key")
    aliases = upz_parent_aliases(memberships).withColumnRenamed("parent", "p")
    return (resolved.join(bounded_broadcast(aliases), fold("__upz_key") == F.col("alias"), "left")
            .withColumn("z", canonical_zone_label(zone_col))
            .drop("alias", "__upz_key"))


def impute_candidates(rows: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add the three candidate sources for rows carrying ``p`` and ``z``:
    ``upz_single``, ``inter`` (array) and ``zone_single``."""
    upz_single = _single_member(memberships, "upz").select(F.col("parent").alias("__p1"),
                                                          F.col("name").alias("upz_single"))
    zone_single = _single_member(memberships, "zona").select(F.upper("parent").alias("__z1"),
                                                            F.col("name").alias("zone_single"))
    inter = intersect_memberships(memberships).select(F.col("upz").alias("__p2"), F.upper("zona").alias("__z2"),
                                                      F.col("barrios").alias("inter"))
    return (rows.join(bounded_broadcast(upz_single), F.col("p") == F.col("__p1"), "left")
            .join(bounded_broadcast(inter), (F.col("p") == F.col("__p2")) & (F.col("z") == F.col("__z2")), "left")
            .join(bounded_broadcast(zone_single), F.col("z") == F.col("__z1"), "left")
            .drop("__p1", "__p2", "__z2", "__z1"))


def impute_cascade(rows: DataFrame) -> DataFrame:
    """From candidate columns to ``Barrio, Metodo, Observaciones`` (first strategy that applies)."""
    n_inter = F.size("inter")
    has_inter = F.col("inter").isNotNull() & (n_inter > 0)
    barrio = (F.when(F.col("upz_single").isNotNull(), F.col("upz_single"))
              .when(has_inter, F.element_at("inter", 1))
              .when(F.col("zone_single").isNotNull(), F.col("zone_single")))
    metodo = (F.when(F.col("upz_single").isNotNull(), F.lit(UNIQUE_UPZ))
              .when(has_inter & (n_inter == 1), F.lit(ZONE_UPZ))
              .when(has_inter, F.lit(ZONE_UPZ_MULTI))
              .when(F.col("zone_single").isNotNull(), F.lit(UNIQUE_ZONE)))
    notes = F.when(F.col("upz_single").isNull() & has_inter & (n_inter > 1),
                   F.concat(F.lit("Posibles: "), F.array_join(F.slice("inter", 1, 3), ", ")))
    return rows.withColumn("Barrio", barrio).withColumn("Metodo", metodo).withColumn("Observaciones", notes)
