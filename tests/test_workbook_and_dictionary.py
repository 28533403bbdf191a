"""Workbook import and the barrio dictionary on small tables with repeated, blank and odd entries."""

from __future__ import annotations

import json
import os

import pytest

from tejido.operators.workbook import import_workbook
from tejido.sources.dictionaries import publish_dictionary, read_dictionary
from tejido.sources.tables import scratch_dir

CELLS = "sheet string, row_no long, cells array<string>"


@pytest.fixture(scope="module")
def aliases(spark):
    return spark.createDataFrame([("Nombre", "Actividad"), ("Título", "Actividad")], "header string, canonical string")


def test_workbook(spark, aliases):
    rows = spark.createDataFrame([
        # the repeats of "Nombre" fill its first column before "Título" has a say
        ("A", 0, ["Nombre", "Título", " Nombre ", "nombre", "", "Nombre"]), ("A", 1, ["", "t", "second", "low"]), ("A", 2, ["first", "t", "x"]),
        ("A", 3, [None, "t", "", "", "", "third"]), ("A", 4, ["", None]), ("A", 5, ["", "", "", "", "", "", "beyond"]), ("A", 6, []),
        ("A", 7, [" ", "", "x"]), ("B", 0, ["Nombre", "Nombre"]), ("C", 1, ["x"]), ("D", 0, ["Zona"]), ("D", 4, ["1"]), ("other", 1, ["x"])], CELLS)
    combined, report = import_workbook(rows, aliases, ["D", "A", "B", "C", "none"])
    assert sorted(tuple(r) for r in report.collect()) == [
        ("A", "imported", 7, 5, 2, 2), ("B", "empty", 0, 0, 1, 0), ("C", "no_header", 1, 0, 0, 0), ("D", "imported", 1, 1, 0, 0),
        ("none", "empty", 0, 0, 0, 0)]
    assert combined.columns == ["sheet", "row_no", "Zona", "Actividad", "nombre", "Hoja_Origen"]
    found = {(r["sheet"], r["row_no"]): r["Actividad"] for r in combined.select("sheet", "row_no", "Actividad").collect()}
    assert found == {("A", 1): "second", ("A", 2): "first", ("A", 3): "third", ("A", 5): "", ("A", 7): " ", ("D", 4): None}


def test_workbook_without_a_usable_tab(spark, aliases):
    with pytest.raises(ValueError):
        import_workbook(spark.createDataFrame([("A", 0, ["Nombre"]), ("B", 1, ["x"])], CELLS), aliases, ["A", "B"])


MEMBERS = "kind string, parent string, parent_rank int, name string, pos int"


def test_dictionary_keeps_order_spelling_and_repeats(spark):
    path = f"{scratch_dir(spark, 'test-dictionary')}/barrios.json"
    publish_dictionary(spark.createDataFrame([("upz", "old", 0, "old", 0)], MEMBERS), path)
    publish_dictionary(spark.createDataFrame([
        ("upz", "51 - Ñ", 1, "Álamo", 0), ("upz", "51 - Ñ", 1, "BETA", 1), ("upz", "9", 0, "BETA", 1), ("upz", "9", 0, 'Say "x"\\', 0),
        ("upz", "9", 0, "BETA", 2), ("zona", "Zona 2", 1, "beta ", 0), ("zona", "Zona 10", 0, "BETA", 1), ("zona", "Zona 10", 0, "Solo", 0)],
        MEMBERS), path)
    with open(path, encoding="utf-8") as file:
        document = json.load(file)
    assert list(document) == ["barrios_por_upz", "barrios_por_zona", "barrio_a_upz", "barrio_a_zonas", "metadata"]
    assert not [entry for entry in os.scandir(os.path.dirname(path)) if entry.is_dir()]  # drafts are gone
    found = [tuple(r) for r in read_dictionary(spark, path).collect()]
    by_section = {name: [(key, vals) for section, key, _, vals in sorted(found, key=lambda r: r[2]) if section == name] for name in document}
    assert by_section == {
        "barrios_por_upz": [("9", ['Say "x"\\', "BETA", "BETA"]), ("51 - Ñ", ["Álamo", "BETA"])],
        "barrios_por_zona": [("Zona 10", ["Solo", "BETA"]), ("Zona 2", ["beta "])],
        "barrio_a_upz": [('say "x"\\', ["9"]), ("beta", ["51 - Ñ"]), ("alamo", ["51 - Ñ"]), ("álamo", ["51 - Ñ"])],
        "barrio_a_zonas": [("solo", ["Zona 10"]), ("beta", ["Zona 10", "Zona 2"])],
        "metadata": [("total_barrios", ["5"]), ("total_upz", ["2"]), ("total_zonas", ["2"])]}


def test_empty_dictionary(spark):
    path = f"{scratch_dir(spark, 'test-dictionary')}/barrios.json"
    publish_dictionary(spark.createDataFrame([], MEMBERS), path)
    assert sorted(tuple(r)[:2] for r in read_dictionary(spark, path).collect()) == [
        ("metadata", "total_barrios"), ("metadata", "total_upz"), ("metadata", "total_zonas")]
