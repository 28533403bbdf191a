"""The activity star: a fact of form responses and the dimensions that its keys name, published as one release.

Keys given out once stay: each release holds a key table that starts from the one before and only grows, so saved reports
keep their meaning when a form is added or answers disappear.  New values are numbered on, by first appearance.
Every table after the first is built from tables already written, so a lost executor costs a re-read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejido.functions.dates import parse_date, parse_timestamp
from tejido.functions.hashing import row_hash_id
from tejido.functions.text import strip
from tejido.operators import dedup, dimensions, reshape
from tejido.operators.ordering import add_ordinal
from tejido.operators.quality import link_check
from tejido.operators.schema import (barrio_from_code, derive_stripped, fill_defaults, ingest_form_tabs, read_layouts,
                                     tab_order)
from tejido.sources.releases import Read, Tables, current_release, publish_release, read_release

FORM_ORDER = ("Formulario 1", "Formulario 2")

#: Dimension: (source column, key column, values without a key besides '' and 'nan').
DIMENSIONS = {"upz": ("UPZ", "upz_id", ()),
              "zona": ("Zona", "zona_id", ()),
              "estrategia": ("Estrategia_Impactar", "estrategia_id", ()),
              "enfoque": ("Enfoque_Actividad", "enfoque_id", ()),
              "estado": ("Estado", "estado_id", ()),
              "area": ("Responsable_Principal", "area_id", ("No especificado",)),
              "barrio": ("Barrio_Extraido", "barrio_id", ("Sin barrio",))}
#: The one dimension whose values are pairs, and the column of their second part.
PAIRED = {"barrio": "UPZ"}

KEYS = "dimension string, id long, value string, upz string, first_run int, in_use boolean"


def activity_rows(sheet_rows: DataFrame, aliases: DataFrame, form_order: tuple[str, ...] = FORM_ORDER) -> DataFrame:
    """Form responses under canonical names, repeats dropped, defaults filled, with barrio, id and ``__ord``.

    Tabs go in ``form_order``, any others after them by name.
    """
    layouts = read_layouts(sheet_rows, aliases)
    rows = ingest_form_tabs(sheet_rows, aliases, sheet_order=list(form_order), layouts=layouts)
    rows = rows.withColumn("__ord", tab_order([lay.sheet for lay in layouts], form_order))
    rows = derive_stripped(fill_defaults(dedup.keep_first(rows, dedup.FIRST_SUBMISSION_KEY, order_col="__ord")))
    rows = barrio_from_code(rows, out="Barrio_Extraido")
    return (add_ordinal(rows, "__ord", "__p", start=0)
            .withColumn("ID_Actividad", row_hash_id(F.col("__p"), rows.columns)).drop("__p"))


def _stripped(rows: DataFrame, column: str):
    return strip(column) if column in rows.columns else F.lit(None).cast("string")


def _values(rows: DataFrame) -> dict[str, tuple]:
    """Per dimension, the value and second part by which a row finds its key; null without a key."""
    found = {}
    for name, (column, _, excluded) in DIMENSIONS.items():
        value = _stripped(rows, column)
        second = F.coalesce(_stripped(rows, PAIRED[name]), F.lit("")) if name in PAIRED else F.lit("")
        found[name] = F.when(~value.isin("", "nan", *excluded), value), second
    return found


def observed_values(rows: DataFrame) -> DataFrame:
    """``(dimension, value, upz, first)``: every value with a key and the ``__ord`` of its first row, in one pass."""
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("value"), second.alias("upz"))
                      for name, (value, second) in _values(rows).items()])
    return (rows.select(F.explode(pairs).alias("pair"), "__ord").select("pair.*", "__ord").where("value is not null")
            .groupBy("dimension", "value", "upz").agg(F.min("__ord").alias("first")))


def grown_keys(observed: DataFrame, known: DataFrame, run: int) -> DataFrame:
    """``known`` keys with the ``observed`` values they lack, numbered on from each dimension's highest id."""
    pair = ["dimension", "value", "upz"]
    old = known.withColumn("upz", F.coalesce("upz", F.lit("")))
    kept = (old.drop("in_use").join(observed.withColumn("in_use", F.lit(True)).drop("first"), pair, "left")
            .withColumn("in_use", F.coalesce("in_use", F.lit(False))))
    top = old.groupBy("dimension").agg(F.max("id").alias("top"))
    new = add_ordinal(observed.join(old, pair, "left_anti"), "first", "n", start=1, partition_by=("dimension",))
    added = (new.join(top, "dimension", "left")
             .select(*pair, (F.coalesce("top", F.lit(0)) + F.col("n")).alias("id"), F.lit(run).alias("first_run"),
                     F.lit(True).alias("in_use")))
    paired = F.when(F.col("dimension").isin(*PAIRED), F.col("upz"))
    return kept.unionByName(added).select("dimension", "id", "value", paired.alias("upz"), "first_run", "in_use")


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with a key per dimension, typed dates and the date key; one output row per input row."""
    out = rows
    for name, (value, second) in _values(rows).items():
        found = keys.where(F.col("dimension") == name).select(
            F.col("value").alias("__value"), F.coalesce("upz", F.lit("")).alias("__second"), F.col("id").alias(DIMENSIONS[name][1]))
        match = value == F.col("__value")
        out = out.join(found, match & (second == F.col("__second")) if name in PAIRED else match, "left")
        out = out.drop("__value", "__second")
    return (out.withColumn("Marca_Temporal", parse_timestamp("Marca_Temporal"))
            .withColumns({c: parse_date(c) for c in ("Fecha_Actividad", "Fecha_Cancelacion")})
            .withColumn("ID_Fecha", F.date_format("Fecha_Actividad", "yyyyMMdd").cast("int")))


def dimension(keys: DataFrame, name: str) -> DataFrame:
    """The values of one dimension that rows of this release hold, under the column names of the fact."""
    column, id_col, _ = DIMENSIONS[name]
    second = [F.col("upz").alias(PAIRED[name])] if name in PAIRED else []
    return (keys.where((F.col("dimension") == name) & F.col("in_use"))
            .select(F.col("id").alias(id_col), F.col("value").alias(column), *second))


def star_tables(sheet_rows: DataFrame, aliases: DataFrame, known: DataFrame, run: int) -> Tables:
    """All tables of a release: ``fact``, ``lineas``, ``fecha`` and one per dimension, and what they are built from."""

    def tables(read: Read):
        yield {"activities": activity_rows(sheet_rows, aliases)}
        rows = read("activities")
        yield {"observed": observed_values(rows)}
        yield {"keys": grown_keys(read("observed"), known, run)}
        yield {"fact": with_keys(rows, read("keys")).drop("__ord"), "fecha": dimensions.date_dimension(rows),
               "lineas": reshape.unpivot_lines(rows, order_col="__ord"),
               **{name: dimension(read("keys"), name) for name in DIMENSIONS}}
    return tables


def known_keys(spark: SparkSession, root: str) -> DataFrame:
    """The key table of the newest complete release under ``root``; empty before the first."""
    if current_release(spark, root) is None:
        return spark.createDataFrame([], KEYS)
    return read_release(spark, root, "keys")


def publish_star(spark: SparkSession, sheet_rows: DataFrame, aliases: DataFrame, root: str, run: int) -> int:
    """Publishes the star of ``sheet_rows`` under ``root``, keeping all keys given out there; returns the release."""
    return publish_release(spark, root, star_tables(sheet_rows, aliases, known_keys(spark, root), run))


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """``(dimension, n_rows, n_orphans, n_repeated)``: whether each key of the published fact has its one dimension row."""
    fact = read_release(spark, root, "fact")
    links = {name: id_col for name, (_, id_col, _) in DIMENSIONS.items()} | {"fecha": "ID_Fecha"}
    checks = [link_check(fact, read_release(spark, root, name), column, null_is_orphan=False)
              .select(F.lit(name).alias("dimension"), "*") for name, column in links.items()]
    return reduce(DataFrame.unionByName, checks)
