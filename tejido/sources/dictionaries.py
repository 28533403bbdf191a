"""The barrio dictionary as one JSON document: lists per UPZ and zone, both inverted maps and totals.

Sections and keys keep their order.  A new document takes the place of the old one in a single step, so a reader finds
either the old or the new one, whole.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tejido.functions.text import fold

#: Sections of the document in order, and the type of their values.
SECTIONS = {"barrios_por_upz": "array<string>", "barrios_por_zona": "array<string>", "barrio_a_upz": "string",
            "barrio_a_zonas": "array<string>", "metadata": "long"}


def _in_order(place: Column, value: str) -> Column:
    """All values of a group by their place."""
    pairs = F.array_sort(F.collect_list(F.struct(place.alias("place"), F.col(value).alias("value"))))
    return F.transform(pairs, lambda pair: pair["value"])


def _as_map(entries: DataFrame, name: str) -> DataFrame:
    """One row with all ``(key, first, value)`` as a map, by ``first``."""
    ordered = F.array_sort(F.collect_list(F.struct("first", "key", "value")))
    return entries.agg(F.map_from_entries(F.transform(ordered, lambda e: F.struct(e["key"], e["value"]))).alias(name))


def dictionary_document(memberships: DataFrame) -> DataFrame:
    """One row ``value``: the JSON document of ``memberships`` ``(kind, parent, parent_rank, name, pos)``."""
    place = F.struct("parent_rank", "pos")
    upz, zones = (memberships.filter(F.col("kind") == kind) for kind in ("upz", "zona"))
    lists = [rows.groupBy(F.col("parent").alias("key")).agg(F.min(place).alias("first"), _in_order(place, "name").alias("value"))
             for rows in (upz, zones)]
    # a name is found by its folded form and as it is written in lower case; the last UPZ that lists it wins
    spelled = upz.select("parent", "parent_rank", "pos", F.posexplode(F.array(fold("name"), F.lower("name"))).alias("form", "key"))
    place_of_form = F.struct("parent_rank", "pos", "form")
    upz_of = spelled.groupBy("key").agg(F.min(place_of_form).alias("first"), F.max_by("parent", place_of_form).alias("value"))
    zones_of = zones.groupBy(fold("name").alias("key")).agg(F.min(place).alias("first"),
                                                            F.array_distinct(_in_order(place, "parent")).alias("value"))
    of_kind = {kind: F.when(F.col("kind") == kind, F.col("parent")) for kind in ("upz", "zona")}
    totals = memberships.agg(F.struct(F.count(of_kind["upz"]).alias("total_barrios"),
                                      F.count_distinct(of_kind["upz"]).alias("total_upz"),
                                      F.count_distinct(of_kind["zona"]).alias("total_zonas")).alias("metadata"))
    sections = [_as_map(entries, name) for name, entries in zip(SECTIONS, [*lists, upz_of, zones_of])]
    whole = reduce(DataFrame.crossJoin, [*sections, totals])  # one row each
    return whole.select(F.to_json(F.struct(*SECTIONS)).alias("value"))


def publish_dictionary(memberships: DataFrame, path: str) -> None:
    """Saves the dictionary as the file ``path`` in place of an earlier one."""
    spark = memberships.sparkSession
    hadoop = spark._jvm.org.apache.hadoop.fs
    draft = f"{path}.{uuid.uuid4().hex}"
    dictionary_document(memberships).coalesce(1).write.text(draft)
    folder, target = hadoop.Path(draft), hadoop.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    files = folder.getFileSystem(conf)
    (written,) = files.globStatus(hadoop.Path(f"{draft}/part-*"))
    overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    overwrite[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    context = hadoop.FileContext.getFileContext(files.getUri(), conf)
    context.rename(written.getPath(), files.makeQualified(target), overwrite)
    files.delete(folder, True)  # the folder made above


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """``(section, key, pos, vals)``: every entry in its order; single values are lists of one."""
    text = spark.read.text(path, wholetext=True)
    parts = []
    for section, kind in SECTIONS.items():
        one = F.get_json_object("value", f"$.{section}")
        entries = text.select(F.posexplode(F.json_object_keys(one)).alias("pos", "key"),
                              F.from_json(one, f"map<string, {kind}>").alias("entries"))
        value = F.try_element_at("entries", F.col("key"))
        vals = value if kind.startswith("array") else F.array(value.cast("string"))
        parts.append(entries.select(F.lit(section).alias("section"), "key", F.col("pos").cast("long").alias("pos"), vals.alias("vals")))
    return reduce(DataFrame.unionByName, parts)
