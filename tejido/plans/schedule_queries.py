"""Questions about the schedule itself: clashes, neglected barrios, earlier states, and where form activities take place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tejido.functions.dates import parse_date, parse_start, parse_timestamp
from tejido.functions.hashing import content_hash_id
from tejido.functions.text import fold, is_blank_or_space, strip
from tejido.operators import dedup, dimensions, hierarchy, history, imputation, matching
from tejido.operators.schema import barrio_from_code
from tejido.plans.tab_queries import numbered
from tejido.sources.tables import published, read_table

CALLED_OFF = ("rechazada", "cancelada")
CHOSEN = "Elegido"


def form_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form responses under canonical names, the first submission of each, with ``__ord``."""
    return dedup.keep_first(numbered(spark, base_dir), dedup.FIRST_SUBMISSION_KEY, order_col="__ord")


def double_booked_staff(spark: SparkSession, base_dir: str) -> DataFrame:
    """People responsible for two or more different activities that start at the same time."""
    rows = form_activities(spark, base_dir).filter(~fold("Estado").isin(*CALLED_OFF))
    booked = (rows.select(fold("Responsable_Actividad").alias("responsable"),
                          parse_start("Fecha_Actividad", "Hora_Inicio").alias("inicio"),
                          fold("Nombre_Actividad").alias("actividad"), fold("Direccion_Actividad").alias("direccion"))
              .filter(F.col("inicio").isNotNull() & ~F.col("responsable").isin("", "no especificado")).distinct())
    at_once = F.count("*").over(Window.partitionBy("responsable", "inicio"))
    return booked.withColumn("n_at_once", at_once).filter("n_at_once > 1")


def activity_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each activity with its period of validity.

    Writes the history with all columns, and the activities as they stood at the end of the middle day of the export.
    """
    export = read_table(spark, base_dir, "activity_export")
    content = [c for c in export.columns if c not in ("row_no", "Marca_Temporal", "Hoja_Origen")]
    rows = export.withColumns({"ID_Actividad": content_hash_id(), "__marca": parse_timestamp("Marca_Temporal")})
    found = published(history.versions(rows, "ID_Actividad", "__marca", "row_no", content).drop("__marca"), "activity-history")
    span = found.agg(F.min("valid_from").alias("first"), F.max("valid_from").alias("last")).first()
    if span["first"] is not None:
        middle = (span["first"] + (span["last"] - span["first"]) / 2).replace(hour=23, minute=59, second=59, microsecond=0)
        published(history.as_of(found, F.lit(middle).cast("timestamp_ntz")), "activities-as-of")
    return found.select("ID_Actividad", "version", "row_no", "valid_from", "valid_to", "n_submissions", "changed")


def barrio_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days with activities and the longest stretch without any, for every official barrio."""
    memberships = read_table(spark, base_dir, "memberships")
    parents = F.array_sort(F.collect_set(F.struct("parent_rank", "parent")))
    barrios = (memberships.filter("kind = 'upz'").groupBy(fold("name").alias("barrio"))
               .agg(F.array_distinct(F.transform(parents, lambda p: p["parent"])).alias("upz")))
    rows = (read_table(spark, base_dir, "activity_export").select("Direccion_Actividad", parse_date("Fecha_Actividad").alias("day"))
            .filter("day is not null"))
    # each address and day once, whatever the number of activities
    held = matching.with_matches(rows.distinct(), memberships).filter("key is not null")
    days = held.groupBy(fold("Barrio_Extraido").alias("barrio")).agg(F.array_sort(F.collect_set("day")).alias("days"))
    period = rows.agg(F.date_sub(F.min("day"), 1).alias("before"), F.date_add(F.max("day"), 1).alias("after"))  # one row
    edges = F.concat(F.array("before"), F.coalesce("days", F.array().cast("array<date>")), F.array("after"))
    gaps = F.transform(F.sequence(F.lit(1), F.size(edges) - 1), lambda i: F.datediff(F.get(edges, i), F.get(edges, i - 1)) - 1)
    return (barrios.join(days, "barrio", "left").crossJoin(F.broadcast(period))
            .select("barrio", "upz", F.coalesce(F.size("days"), F.lit(0)).cast("long").alias("n_days"),
                    F.try_element_at("days", F.lit(-1)).alias("last_day"), F.array_max(gaps).alias("longest_gap")))


def suggest_upz_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """For UPZ answers that the hierarchy lacks, the UPZ in which most of their rows' addresses lie."""
    upz_zones = read_table(spark, base_dir, "upz_zones")
    unknown = hierarchy.validate_hierarchy(read_table(spark, base_dir, "activity_export"),
                                           read_table(spark, base_dir, "upz_corrections"), upz_zones).filter("status = 'unknown_upz'")
    located = matching.with_matches(unknown.select(F.col("u").alias("wrong"), "Direccion_Actividad"),
                                    read_table(spark, base_dir, "memberships"))
    counts = located.groupBy("wrong", F.col("UPZ_Gazetteer").alias("correct")).agg(F.count("*").alias("n"))
    best = F.min(F.when(F.col("correct").isNotNull(), F.struct((-F.col("n")).alias("order"), "correct")))
    found = counts.groupBy("wrong").agg(F.sum("n").alias("n_rows"), best.alias("best"),
                                        F.coalesce(F.sum(F.when(F.col("correct").isNotNull(), F.col("n"))), F.lit(0)).alias("n_located"))
    keys = upz_zones.select(F.col("upz_key").alias("key")).distinct()
    return (found.join(keys, F.col("best.correct") == F.col("key"), "left")
            .select("wrong", "n_rows", "n_located", "best.correct", F.coalesce(-F.col("best.order"), F.lit(0)).alias("n_agree"),
                    F.when(F.col("best").isNotNull(), F.col("key").isNotNull()).alias("in_hierarchy")))


def locate_form_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    """A barrio for every form activity: the one chosen, else one found in the address, else an imputed one.

    Publishes the located activities and the dimension of their barrios.
    """
    memberships, upz_zones = read_table(spark, base_dir, "memberships"), read_table(spark, base_dir, "upz_zones")
    rows = barrio_from_code(form_activities(spark, base_dir), out="chosen")
    chosen = F.col("chosen") != "Sin barrio"
    others = matching.with_matches(rows.filter(~chosen), memberships)
    others = imputation.impute_cascade(imputation.impute_candidates(
        imputation.imputation_inputs(others, memberships, upz_zones, "UPZ", "Zona"), memberships))
    found = F.col("key").isNotNull()
    others = (others.withColumn("barrio_found", F.when(found, F.col("Barrio_Extraido")).otherwise(F.col("Barrio")))
              .withColumn("metodo", F.when(found, F.col("Metodo_Extraccion")).otherwise(F.col("Metodo"))))
    kept = [*rows.columns, "barrio_found", "metodo"]
    located = (rows.filter(chosen).withColumns({"barrio_found": F.col("chosen"), "metodo": F.lit(CHOSEN)}).select(*kept)
               .unionByName(others.select(*kept)))
    place = F.struct("parent_rank", "pos", "name")
    spelled = (memberships.filter("kind = 'upz'").groupBy(fold("name").alias("__key")).agg(F.min(place).alias("__listed")))
    upz_of = matching.build_gazetteer(memberships).select(F.col("name").alias("__name"), F.col("upz").alias("__upz"))
    located = (located.withColumn("__fold", fold("barrio_found")).join(spelled, F.col("__fold") == F.col("__key"), "left")
               .join(upz_of, F.col("__fold") == F.col("__name"), "left")
               .withColumn("barrio", F.coalesce("__listed.name", "barrio_found"))
               .withColumn("upz_found", F.when(is_blank_or_space("UPZ"), F.col("__upz")).otherwise(strip("UPZ"))))
    fact = published(located.drop("__fold", "__key", "__listed", "__name", "__upz", "chosen", "barrio_found"), "located-activities")
    named = fact.filter("barrio is not null").select("barrio", F.col("upz_found").alias("upz"), "__ord")
    published(dimensions.first_seen_keys(named, ["barrio", "upz"], "__ord", "barrio_id").drop("__first"), "located-barrios")
    return fact.select("sheet", "row_no", "barrio", "metodo", F.col("upz_found").alias("upz"))
