"""Invariants: empty input works, results ignore the partition count, dedup is idempotent,
lookups keep one row per input row, and generated keys are unique and gap-free."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tejido.operators import dedup
from tejido.plans import enrichment_queries as enrich
from tejido.plans import export_queries as export
from tests.frames import spark_rows

TABLES = ("activity_export", "sheet_rows", "header_aliases", "memberships", "upz_zones", "upz_catalog",
          "zone_rules", "zone_overrides", "upz_corrections")


@pytest.fixture(scope="module")
def empty_export_dir(spark, sf0001):
    """The small tables with an empty export; the dictionaries are kept."""
    root = tempfile.mkdtemp(prefix="empty-export-")
    for t in TABLES:
        df = spark.read.parquet(os.path.join(sf0001, f"{t}.parquet"))
        (df.limit(0) if t == "activity_export" else df).write.parquet(os.path.join(root, f"{t}.parquet"))
    return root


PER_ROW = ["split_complete_rows", "parse_activity_dates", "fold_text", "activity_row_hash_id",
           "dedup_first_submission", "dedup_complete_rows", "attach_dimension_keys", "first_seen_dimension"]
ENRICH_PER_ROW = ["match_barrio_cascade", "impute_barrio_cascade", "location_dimension", "resolve_multi_zone",
                  "validate_upz_zone", "activities_per_zone_month", "value_shares"]


@pytest.mark.parametrize("name", PER_ROW)
def test_empty_export_gives_no_rows(spark, empty_export_dir, name):
    assert getattr(export, name)(spark, empty_export_dir).count() == 0


@pytest.mark.parametrize("name", ENRICH_PER_ROW)
def test_empty_export_gives_no_rows_after_matching(spark, empty_export_dir, name):
    assert getattr(enrich, name)(spark, empty_export_dir).count() == 0


def test_empty_export_summaries(spark, empty_export_dir):
    row = enrich.enrichment_summary(spark, empty_export_dir).collect()
    assert len(row) == 1 and row[0]["n_rows"] == 0 and row[0]["pct_matched"] is None
    shares = {r["strategy"]: (r["n"], r["pct"]) for r in enrich.imputation_summary(spark, empty_export_dir).collect()}
    assert all(n == 0 and pct is None for n, pct in shares.values())


@pytest.mark.parametrize("name", ["match_barrio_cascade", "dedup_complete_rows", "location_dimension"])
def test_partition_count_does_not_change_results(spark, sf0001, name):
    fn = getattr(enrich, name, None) or getattr(export, name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = spark_rows(fn(spark, sf0001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = spark_rows(fn(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_dedup_is_idempotent(spark, sf0001):
    df = spark.read.parquet(os.path.join(sf0001, "activity_export.parquet"))
    once = dedup.keep_first(df, dedup.FIRST_SUBMISSION_KEY)
    assert spark_rows(dedup.keep_first(once, dedup.FIRST_SUBMISSION_KEY)) == spark_rows(once)
    survivors = dedup.complete_rows_dedup(df).drop("complete", "Fila")
    again = dedup.complete_rows_dedup(survivors).drop("complete", "Fila")
    assert spark_rows(again) == spark_rows(survivors)


@pytest.mark.parametrize("name", ["attach_dimension_keys", "assign_allowed_zones", "match_barrio_cascade",
                                  "attach_barrio_key", "flag_upz_zone_consistency"])
def test_lookups_keep_one_row_per_input_row(spark, sf0001, name):
    fn = getattr(export, name, None) or getattr(enrich, name)
    out = fn(spark, sf0001)
    n = spark.read.parquet(os.path.join(sf0001, "activity_export.parquet")).count()
    stats = out.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("row_no").alias("d")).first()
    assert stats["n"] == n and stats["d"] == n


@pytest.mark.parametrize("name, key", [("location_dimension", "id_ubicacion"), ("activity_dimension", "id_actividad"),
                                       ("dedup_complete_rows", "Fila"), ("first_seen_dimension", "upz_id")])
def test_keys_unique_and_gap_free(spark, sf0001, name, key):
    fn = getattr(export, name, None) or getattr(enrich, name)
    stats = fn(spark, sf0001).agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key).alias("d"),
                                  F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    assert stats["n"] == stats["d"] and stats["hi"] - stats["lo"] + 1 == stats["n"]


def test_simple_dimensions_in_one_pass_equal_one_by_one(spark, sf0001):
    from tejido.operators.dimensions import simple_dimension, simple_dimensions

    df = spark.read.parquet(os.path.join(sf0001, "activity_export.parquet"))
    specs = [("upz", "Nombre_UPZ", ()), ("zona", "Zona", ()), ("area", "Responsable_Principal", ("No especificado",))]
    together = simple_dimensions(df, specs).collect()
    for name, col, exclude in specs:
        alone = spark_rows(simple_dimension(df, col, "id", "value", exclude=exclude))
        assert sorted(((r["id"], r["value"]) for r in together if r["dimension"] == name), key=repr) == alone
