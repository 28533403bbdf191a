"""Gap-free ordinals against a sorted Python list, and plan shape rules for every query."""

from __future__ import annotations

import random

import pytest

from tejido.operators.ordering import add_ordinal, first_seen_keys
from tejido.plans import enrichment_queries, export_queries, jobs, tab_queries


@pytest.mark.parametrize("bucket_bits", [0, 2, 5, 20])
def test_ordinal_equals_sorted_position(spark, bucket_bits):
    rnd = random.Random(7)
    # sparse, unordered keys with a few very large ones, in two groups and a null group
    keys = rnd.sample(range(1, 10_000), 300) + [1 << 40, (1 << 40) + 3]
    rows = [(k, rnd.choice(["a", "b", None])) for k in keys]
    df = spark.createDataFrame(rows, "k long, g string").repartition(5)
    got = {r["k"]: r["n"] for r in add_ordinal(df, "k", "n", start=1, bucket_bits=bucket_bits).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}
    grouped = add_ordinal(df, "k", "n", bucket_bits=bucket_bits, partition_by=("g",)).collect()
    for g in ("a", "b", None):
        members = sorted(k for k, gg in rows if gg == g)
        assert {r["k"]: r["n"] for r in grouped if r["g"] == g} == {k: i for i, k in enumerate(members)}


def test_ordinal_survives_repartitioning(spark):
    df = spark.range(0, 5000, 3).withColumnRenamed("id", "k")
    a = add_ordinal(df.repartition(1), "k", "n", bucket_bits=4).orderBy("k").collect()
    b = add_ordinal(df.repartition(13), "k", "n", bucket_bits=4).orderBy("k").collect()
    assert a == b


def test_first_seen_keys_follow_first_appearance(spark):
    rows = [(5, "x"), (1, "y"), (3, "x"), (2, None), (9, "z"), (4, None), (0, "")]
    df = spark.createDataFrame(rows, "ord long, v string")
    got = sorted((r["id"], r["v"]) for r in first_seen_keys(df, ["v"], "ord", "id").collect())
    # first appearances by ord: '' at 0, y at 1, null at 2, x at 3, z at 9
    assert got == sorted([(1, ""), (2, "y"), (3, None), (4, "x"), (5, "z")], key=repr)


def test_ordinal_on_empty_input(spark):
    df = spark.createDataFrame([], "k long")
    assert add_ordinal(df, "k", "n").count() == 0


SIMILARITY_QUERIES = {
    "match_barrio_pattern", "match_barrio_token", "match_barrio_cascade", "backfill_upz_from_barrio",
    "resolve_multi_zone", "location_dimension", "extend_barrio_dimension", "extend_barrio_zone_bridge",
    "attach_barrio_key", "impute_barrio_cascade", "impute_barrio_by_upz", "impute_barrio_by_zone",
    "impute_barrio_by_intersection", "value_shares", "enrichment_summary", "imputation_summary",
    "activities_per_zone_month", "activities_per_barrio", "provenance_counts",
}
PLAN_QUERIES = {
    **{n: getattr(export_queries, n) for n in (
        "split_complete_rows", "parse_activity_dates", "fold_text", "title_case_names", "canonical_zone_labels",
        "classify_strategy_keywords", "split_list_items", "extract_address_phrases", "first_seen_dimension",
        "area_dimension", "activity_dimension", "attach_dimension_keys", "activity_row_hash_id",
        "activity_content_id", "source_sequence_id", "dedup_first_submission", "dedup_latest_submission",
        "dedup_complete_rows", "dedup_duplicate_audit", "count_duplicate_rows", "strategic_lines_unpivot",
        "activity_strategies", "activity_lines", "column_completeness", "count_missing", "submitter_activity_counts",
        "activity_date_dimension")},
    **{n: getattr(enrichment_queries, n) for n in (
        "apply_upz_corrections", "assign_allowed_zones", "validate_upz_zone", "upz_conflict_report",
        "flag_upz_zone_consistency", "resolve_partial_upz", "match_barrio_exact", "match_barrio_overlap",
        "match_barrio_cascade", "impute_barrio_cascade", "location_dimension", "activities_per_zone_month")},
    "fill_form_defaults": tab_queries.fill_form_defaults,
    "barrio_upz_dimension": tab_queries.barrio_upz_dimension,
    "activities_per_upz_strategy": jobs.activities_per_upz_strategy,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLAN_QUERIES))
def test_python_only_in_similarity(spark, sf0001, name):
    plan = _plan(PLAN_QUERIES[name](spark, sf0001))
    assert "BatchEvalPython" not in plan, "row-at-a-time Python UDF in the plan"
    if name not in SIMILARITY_QUERIES:
        assert "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", ["dedup_complete_rows", "activity_row_hash_id", "location_dimension",
                                  "first_seen_dimension", "source_sequence_id"])
def test_no_single_partition_window_over_rows(spark, sf0001, name):
    """Row-level windows are partitioned (by a bucket of the order key at least)."""
    df = PLAN_QUERIES[name](spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan()
    windows = [n for n in _collect_nodes(plan) if n.nodeName() == "Window"]
    for w in windows:
        if w.partitionSpec().isEmpty():
            # only the per-bucket offset table may be unpartitioned: it holds prefix sums of counts
            assert "__cnt" in w.toString()


def _collect_nodes(plan):
    out, stack = [], [plan]
    while stack:
        node = stack.pop()
        out.append(node)
        children = node.children()
        for i in range(children.size()):
            stack.append(children.apply(i))
        if node.nodeName() in ("AdaptiveSparkPlan",):
            stack.append(node.executedPlan())
    return out


def test_scan_prunes_columns(spark, sf0001):
    plan = _plan(export_queries.fold_text(spark, sf0001))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "Direccion_Actividad" in read_schema and "Descripcion_Actividad" not in read_schema


def test_ordinals_of_sparse_keys(spark):
    """Every key has a bucket of its own, and the buckets fall in several ranges."""
    keys = [i * i * 1_000_003 for i in range(200)]
    rows = spark.createDataFrame([(k, g) for g in ("a", None) for k in keys], "k long, g string")
    got = add_ordinal(rows, "k", "n", start=1, bucket_bits=8, partition_by=("g",)).collect()
    assert sorted((r["g"] or "", r["k"], r["n"]) for r in got) == sorted((g, k, i + 1) for g in ("", "a") for i, k in enumerate(keys))
