"""Column alignment helpers and file reads on small frames built here, odd rows included."""

from __future__ import annotations

import os
import tempfile

import pytest

from tejido.operators.schema import (TabLayout, filter_placeholders, ingest_form_tabs, merge_suffixed,
                                     tab_order, tabs_without_header)


def test_merge_suffixed_fills_nulls_only(spark):
    df = spark.createDataFrame([(1, None, "b"), (2, "a", "z"), (3, "", "c"), (4, None, None)],
                               "id int, `Zona` string, `Zona.1` string")
    got = sorted(tuple(r) for r in merge_suffixed(df).collect())
    # '' is a value, so only real nulls take the copy
    assert got == [(1, "b"), (2, "a"), (3, ""), (4, None)]
    assert merge_suffixed(df).columns == ["id", "Zona"]


def test_merge_suffixed_copy_without_base(spark):
    df = spark.createDataFrame([(1, "x")], "id int, `UPZ.1` string")
    assert merge_suffixed(df).columns == ["id", "UPZ"]


def test_filter_placeholders(spark):
    df = spark.createDataFrame([("41",), (None,), ("",), ("  N/A ",), ("No aplica",), ("nan",), ("Sin barrio",),
                                ("Zona 3",)], "v string")
    assert sorted(r["v"] for r in filter_placeholders(df, "v").collect()) == ["41", "Zona 3"]


def test_tabs_without_header_are_reported(spark):
    rows = spark.createDataFrame(
        [(1, "A", 0, ["Nombre"]), (2, "A", 1, ["x"]), (3, "B", 1, ["y"]), (4, "B", 2, ["z"])],
        "row_id long, sheet string, row_no long, cells array<string>")
    layouts = [TabLayout("A", {"Nombre": [1]})]
    assert sorted(tuple(r) for r in tabs_without_header(rows, layouts).collect()) == [("B", 2)]
    got = ingest_form_tabs(rows, None, layouts=layouts).collect()
    assert [(r["sheet"], r["Nombre"]) for r in got] == [("A", "x")]


def test_ingest_fails_without_any_header(spark):
    rows = spark.createDataFrame([(1, "A", 1, ["x"])], "row_id long, sheet string, row_no long, cells array<string>")
    with pytest.raises(ValueError):
        ingest_form_tabs(rows, None, layouts=[])


def test_first_column_only_keeps_leftmost(spark):
    from tejido.operators.schema import first_column_only

    rows = spark.createDataFrame([(1, "A", 1, ["", "x"]), (2, "A", 2, ["y", "z"])],
                                 "row_id long, sheet string, row_no long, cells array<string>")
    layouts = first_column_only([TabLayout("A", {"Nombre": [1, 2]})])
    got = sorted((r["row_no"], r["Nombre"]) for r in ingest_form_tabs(rows, None, layouts=layouts).collect())
    # only the first column is kept, but row 1 has content and stays
    assert got == [(1, ""), (2, "y")]


def test_rows_are_blank_only_without_any_content(spark):
    rows = spark.createDataFrame([(1, "A", 1, ["", "x"]), (2, "A", 2, ["", "", "y"]), (3, "A", 3, ["", None]), (4, "A", 4, []),
                                  (5, "A", 5, [" "])], "row_id long, sheet string, row_no long, cells array<string>")
    # the second header is blank and the third cell stands past the header's end
    got = ingest_form_tabs(rows, None, layouts=[TabLayout("A", {"Nombre": [1]})]).collect()
    assert sorted((r["row_no"], r["Nombre"]) for r in got) == [(1, ""), (2, ""), (5, " ")]


def test_every_tab_has_its_own_place_in_the_order(spark):
    rows = spark.createDataFrame([("C", 1), ("A", 9), ("B", 5), ("A", 1), ("C", 0), ("D", 3)], "sheet string, row_no long")
    got = rows.orderBy(tab_order(["D", "C", "B", "A"], ("C",))).collect()
    assert [tuple(r) for r in got] == [("C", 0), ("C", 1), ("A", 1), ("A", 9), ("B", 5), ("D", 3)]
