"""Foreign-key checks, late rows and matching agreement, on small made-up tables and against plain counts."""

from __future__ import annotations

import datetime as dt

import pytest

from tejido.operators import quality
from tejido.plans import enrichment_queries, tab_queries


def test_link_check_counts_orphans_and_repeats(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (9,), (None,)], "k int")
    parent = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,), (None,)], "k int")
    assert tuple(quality.link_check(child, parent, "k", True).first()) == (5, 2, 1)
    assert tuple(quality.link_check(child, parent, "k", False).first()) == (5, 1, 1)
    assert tuple(quality.link_check(child.limit(0), parent.limit(0), "k", True).first()) == (0, 0, 0)


@pytest.mark.parametrize("block", [7, 1000])
def test_late_rows_do_not_depend_on_blocks(spark, block):
    start = dt.datetime(2025, 3, 1)
    late = {10: 14, 20: 13, 21: 40, 27: 30}  # row number: days behind; the first and last rows lack a side
    rows = [(i, None if i % 13 == 12 else start - dt.timedelta(days=late.get(i, 0)), tab)
            for tab in ("a", None) for i in range(30)]
    df = spark.createDataFrame(rows, "row_no long, t timestamp_ntz, tab string")
    got = quality.late_rows(df, "tab", "row_no", "t", block=block).select("tab", "row_no", "days_late").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(tab, i, late[i]) for tab in ("a", None) for i in (10, 21, 27)], key=repr)


def test_matching_agreement_counts_every_chosen_barrio(spark, sf0001):
    rows = enrichment_queries.evaluate_barrio_matching(spark, sf0001).collect()
    chosen = tab_queries.barrio_from_upz_column(spark, sf0001).filter("Barrio <> 'Sin barrio'").count()
    assert sum(r["n"] for r in rows) == chosen > 0
    assert len({(r["chosen"], r["found"], r["method"]) for r in rows}) == len(rows)
    assert all(r["agree"] == (r["found"] == r["chosen"]) for r in rows)
    assert any(r["agree"] for r in rows)
