"""UPZ and zone hierarchy: corrections, allowed zones, validation and zone repair.

A response names a planning unit (UPZ) and a zone.  The hierarchy table lists, for every
spelling of a UPZ, the zones it allows.  These operators normalise the typed UPZ, attach
the allowed zones, classify each row, and pick one zone when a row lists several.  All
dictionary tables are joined by broadcast after a size check, so activity rows are never
shuffled for a lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tejido.functions.text import fold, is_blank, strip
from tejido.operators.lookups import bounded_broadcast, first_containing
from tejido.sources.tables import published

NO_ZONE = "SIN ZONA"


def corrected_upz(df: DataFrame, corrections: DataFrame, col: str = "Nombre_UPZ", out: str = "upz") -> DataFrame:
    """Add ``out``: the stripped, upper-cased UPZ with known misspellings fixed.

    An exact match of ``wrong`` wins (smallest rank); otherwise a match once spaces are
    removed from both sides (smallest rank); otherwise the value itself.  Null stays null.
    """
    v = F.upper(strip(col))
    exact = (corrections.groupBy(F.col("wrong").alias("__w"))
             .agg(F.min_by("correct", "rank").alias("__exact")))
    loose = (corrections.groupBy(F.regexp_replace("wrong", " ", "").alias("__w2"))
             .agg(F.min_by("correct", "rank").alias("__loose")))
    return (df.withColumn("__v", v)
            .join(bounded_broadcast(exact), F.col("__v") == F.col("__w"), "left")
            .join(bounded_broadcast(loose), F.regexp_replace("__v", " ", "") == F.col("__w2"), "left")
            .withColumn(out, F.coalesce("__exact", "__loose", "__v"))
            .drop("__v", "__w", "__exact", "__w2", "__loose"))


def allowed_zones(upz_zones: DataFrame) -> DataFrame:
    """``upz_key, zones``: the allowed zones of each UPZ spelling in ``pos`` order."""
    return (upz_zones.select("upz_key", "zone", "pos").distinct()
            .groupBy("upz_key")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "zone"))), lambda s: s["zone"])
                 .alias("zones")))


def attach_allowed(df: DataFrame, upz_zones: DataFrame, upz_col: str = "upz") -> DataFrame:
    """Add ``zones`` (array, null when the UPZ has no entry) by exact, case-sensitive key."""
    allowed = allowed_zones(upz_zones).withColumnRenamed("upz_key", "__key")
    return (df.join(bounded_broadcast(allowed), F.col(upz_col) == F.col("__key"), "left").drop("__key"))


def assigned_zones_text(zones: Column, upz: Column) -> Column:
    """Allowed zones joined by ', ', or 'SIN ZONA' for an unknown or blank UPZ."""
    return F.when(upz.isNull() | (upz == "") | zones.isNull(), F.lit(NO_ZONE)).otherwise(F.array_join(zones, ", "))


def validate_hierarchy(df: DataFrame, corrections: DataFrame, upz_zones: DataFrame,
                       upz_col: str = "Nombre_UPZ", zone_col: str = "Zona") -> DataFrame:
    """Classify every row and repair conflicting zones.

    Adds ``u`` (corrected UPZ), ``z`` (stripped zone), ``zones`` (allowed list), ``status``
    (both_blank, upz_blank, unknown_upz, zone_blank, ok, conflict) and ``Zona_out``: the
    allowed zones joined for a conflict, else the input zone unchanged.
    """
    out = corrected_upz(df, corrections, upz_col, "u").withColumn("z", strip(zone_col))
    out = attach_allowed(out, upz_zones, "u")
    u_blank, z_blank = is_blank("u"), is_blank("z")
    status = (F.when(u_blank & z_blank, "both_blank")
              .when(u_blank, "upz_blank")
              .when(F.col("zones").isNull(), "unknown_upz")
              .when(z_blank, "zone_blank")
              .when(F.array_contains("zones", F.col("z")), "ok")
              .otherwise("conflict"))
    return (out.withColumn("status", status)
            .withColumn("Zona_out", F.when(F.col("status") == "conflict", F.array_join("zones", ", "))
                        .otherwise(F.col(zone_col))))


def conflict_report(validated: DataFrame) -> DataFrame:
    """Rows whose zone contradicted their UPZ: ``Fila, UPZ_Original, Zona_Original, Zona_Correcta, Error``."""
    correct = F.array_join("zones", ", ")
    return (validated.filter(F.col("status") == "conflict")
            .select("Fila", F.col("u").alias("UPZ_Original"), F.col("z").alias("Zona_Original"),
                    correct.alias("Zona_Correcta"),
                    F.format_string("CONFLICTO: Zona '%s' no corresponde a UPZ '%s'. Zonas correctas: %s",
                                    F.col("z"), F.col("u"), correct).alias("Error")))


def error_report(validated: DataFrame) -> DataFrame:
    """Rows the check could not repair: ``Fila, UPZ, Zona, Error``."""
    u, z = F.coalesce("u", F.lit("")), F.coalesce("z", F.lit(""))
    msg = (F.when(F.col("status") == "both_blank", F.lit("UPZ y Zona vacías"))
           .when(F.col("status") == "upz_blank", F.lit("UPZ vacía pero tiene Zona"))
           .otherwise(F.format_string("UPZ '%s' no existe en diccionario", u)))
    return (validated.filter(F.col("status").isin("both_blank", "upz_blank", "unknown_upz"))
            .select("Fila", u.alias("UPZ"), z.alias("Zona"), msg.alias("Error")))


def consistency_flag(df: DataFrame, catalog: DataFrame, upz_zones: DataFrame,
                     upz_col: str = "Nombre_UPZ", zone_col: str = "Zona") -> DataFrame:
    """Lenient check: 'Inconsistente' only for a known full UPZ label with a disallowed zone.

    Adds ``Validacion_Zona_UPZ`` and ``note`` ('Inconsistencia: <zona> no corresponde con <upz>').
    """
    labels = (catalog.select(fold("upz").alias("__label"), F.col("upz").alias("__upz"))
              .join(upz_zones.select(F.col("upz_key").alias("__upz"), fold("zone").alias("__zone")),
                    "__upz", "left")
              .groupBy("__label").agg(F.collect_set("__zone").alias("__zones")))
    joined = df.join(bounded_broadcast(labels), fold(upz_col) == F.col("__label"), "left")
    bad = F.col("__label").isNotNull() & ~F.array_contains(F.coalesce("__zones", F.array()), fold(zone_col))
    return (joined.withColumn("Validacion_Zona_UPZ", F.when(bad, "Inconsistente").otherwise("Válido"))
            .withColumn("note", F.when(bad, F.format_string("Inconsistencia: %s no corresponde con %s",
                                                            F.coalesce(zone_col, F.lit("")),
                                                            F.coalesce(upz_col, F.lit("")))))
            .drop("__label", "__zones"))


def first_rules(answers: DataFrame, rules: DataFrame) -> DataFrame:
    """``__answer, __rule, __default``: the first rule (by rank) with a needle inside each distinct answer; others are left out.

    Needles join the parts of the answers that are as long as some needle, so rules may be as many as they like.
    """
    needles = (rules.select(F.explode("needles").alias("__part"), F.struct("rank", "default_zone").alias("rule"))
               .filter(F.col("__part").isNotNull()).groupBy("__part").agg(F.min("rule").alias("rule")))
    lengths = [r["n"] for r in needles.select(F.length("__part").alias("n")).distinct().collect()]  # a number per length
    answer = F.col("__answer")
    fitting = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length(answer))
    parts = F.flatten(F.transform(fitting, lambda n: F.transform(
        F.sequence(F.lit(1), F.length(answer) - n + 1), lambda i: F.substring(answer, i, n))))
    found = (answers.filter(answer.isNotNull()).distinct().select(answer, F.explode(F.array_distinct(parts)).alias("__part"))
             .join(needles, "__part").groupBy("__answer").agg(F.min("rule").alias("rule"))
             .select("__answer", F.col("rule.rank").alias("__rule"), F.col("rule.default_zone").alias("__default")))
    return published(found, "zone-rules")  # its true size is known, so few answers are broadcast


def resolve_multi_zone(df: DataFrame, rules: DataFrame, overrides: DataFrame, barrio_key: str = "key",
                       upz_col: str = "Nombre_UPZ", zone_col: str = "Zona", out: str = "zona_resuelta") -> DataFrame:
    """The rows that list several zones (a comma), with the one that :func:`with_one_zone` picks."""
    return with_one_zone(df.filter(F.col(zone_col).contains(",")), rules, overrides, barrio_key, upz_col, zone_col, out)


def with_one_zone(df: DataFrame, rules: DataFrame, overrides: DataFrame, barrio_key: str = "key",
                  upz_col: str = "Nombre_UPZ", zone_col: str = "Zona", out: str = "zona_resuelta") -> DataFrame:
    """For rows listing several zones (a comma), pick one zone and leave a note; other rows get nulls.

    The first rule (by rank) with a needle inside the folded UPZ decides: the barrio's
    override zone under that rule, else the rule's default.  Without a rule, the first
    listed zone, stripped and upper-cased.  Adds ``out`` and ``Observaciones`` (column names
    are case-insensitive, so ``out`` must differ from the zone column's name).
    """
    over = (overrides.select(F.col("rule_rank").alias("__rr"), fold("name").alias("__name"),
                             F.col("zone").alias("__ozone"))
            .groupBy("__rr", "__name").agg(F.min("__ozone").alias("__ozone")))
    several = F.col(zone_col).contains(",")
    answer = F.when(several, fold(upz_col))
    ruled = df.join(first_rules(df.select(answer.alias("__answer")), rules), answer == F.col("__answer"), "left").drop("__answer")
    joined = ruled.join(bounded_broadcast(over),
                        (F.col("__rr") == F.col("__rule")) & (F.col("__name") == F.col(barrio_key)), "left")
    first_listed = F.upper(strip(F.element_at(F.split(F.col(zone_col), ","), 1)))
    zona = F.when(F.col("__rule").isNull(), first_listed).otherwise(F.coalesce("__ozone", "__default"))
    via = F.when(F.col(barrio_key).isNotNull(), F.lit("barrio")).otherwise(F.lit("UPZ"))
    note = F.format_string("Zona duplicada corregida con %s: %s → %s", via, F.col(zone_col), F.col(out))
    return (joined.withColumn(out, F.when(several, zona)).withColumn("Observaciones", F.when(several, note))
            .drop("__rule", "__default", "__rr", "__name", "__ozone"))


def partial_upz(df: DataFrame, upz_zones: DataFrame, col: str = "Nombre_UPZ", out: str = "upz_key") -> DataFrame:
    """Resolve a partly typed UPZ to the shortest dictionary key containing it (case ignored)."""
    keys = upz_zones.select(F.col("upz_key").alias("__key"), F.upper("upz_key").alias("__text")).distinct()
    index = first_containing(keys, "__text", F.struct(F.length("__key"), "__key"), F.col("__key"))
    index = index.select(F.col("part").alias("__part"), F.col("found").alias(out))
    return df.join(index, F.upper(strip(col)) == F.col("__part"), "left").drop("__part")


def upz_dimension(catalog: DataFrame, upz_zones: DataFrame) -> DataFrame:
    """``ID_UPZ, UPZ, Codigo_UPZ, Nombre_UPZ, Zona_Principal, Zonas_Asociadas`` by ascending code."""
    from tejido.operators.ordering import add_ordinal

    allowed = allowed_zones(upz_zones).withColumnRenamed("upz_key", "upz")
    dim = (catalog.join(allowed, "upz", "left")
           .withColumn("Zonas_Asociadas", F.coalesce(F.array_join("zones", ", "), F.lit(""))))
    return (add_ordinal(dim.withColumn("__ord", F.col("code").cast("long")), "__ord", "ID_UPZ", start=1)
            .select("ID_UPZ", F.col("upz").alias("UPZ"), F.col("code").alias("Codigo_UPZ"),
                    F.col("name").alias("Nombre_UPZ"), F.col("main_zone").alias("Zona_Principal"),
                    "Zonas_Asociadas"))


def upz_zone_bridge(upz_zones: DataFrame, catalog: DataFrame) -> DataFrame:
    """``UPZ, Zona, Es_Zona_Principal``: 'Sí' only for the catalog spelling's main zone."""
    main = catalog.select(F.col("upz").alias("UPZ"), F.col("main_zone").alias("Zona"), F.lit(True).alias("__main"))
    return (upz_zones.select(F.col("upz_key").alias("UPZ"), F.col("zone").alias("Zona"))
            .join(bounded_broadcast(main.distinct()), ["UPZ", "Zona"], "left")
            .select("UPZ", "Zona", F.when(F.col("__main"), "Sí").otherwise("No").alias("Es_Zona_Principal")))
