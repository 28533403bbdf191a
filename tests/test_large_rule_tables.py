"""Rules and aliases by the ten thousand, and odd ones, on small made-up answers."""

from __future__ import annotations

from tejido.operators.hierarchy import with_one_zone
from tejido.operators.schema import ingest_form_tabs

RULES = "rank int, needles array<string>, default_zone string"
OVERRIDES = "rule_rank int, name string, zone string"
ANSWERS = "row_no long, Nombre_UPZ string, Zona string, key string"


def test_first_of_many_zone_rules_decides(spark):
    rules = spark.createDataFrame(
        [(i, [f"code{i:05d}", None], f"ZONA {i}") for i in range(20_000)] + [(20_001, ["prado", "code00007"], "ZONA P"), (20_002, None, "X")], RULES)
    overrides = spark.createDataFrame([(7, "Él Lago", "ZONA LAGO"), (20_001, "el lago", "ZONA 5"), (20_001, "el lago", "ZONA 5")], OVERRIDES)
    rows = [(1, "CODE00007 y code00009", "Zona 1, Zona 2", None), (2, "El Prado", "Zona 1,Zona 2", "el lago"),
            (3, "otra", " zona 4 ,Zona 2", None), (4, None, "Zona 6,Zona 2", "el lago"), (5, "El Prado", "Zona 1", None),
            (6, "code00007", "Zona 1,", "el lago"), (6, "code00007", "Zona 1,", "el lago"), (7, "", ",", None), (8, "prado", None, None)]
    got = with_one_zone(spark.createDataFrame(rows, ANSWERS), rules, overrides)
    assert sorted((r.row_no, r.zona_resuelta) for r in got.collect()) == [
        (1, "ZONA 7"), (2, "ZONA 5"), (3, "ZONA 4"), (4, "ZONA 6"), (5, None), (6, "ZONA LAGO"), (6, "ZONA LAGO"), (7, ""), (8, None)]


def test_no_zone_rules(spark):
    got = with_one_zone(spark.createDataFrame([(1, "41", "Zona 3,Zona 2", None)], ANSWERS), spark.createDataFrame([], RULES),
                        spark.createDataFrame([], OVERRIDES))
    assert [(r.zona_resuelta, r.Observaciones) for r in got.collect()] == [
        ("ZONA 3", "Zona duplicada corregida con UPZ: Zona 3,Zona 2 → ZONA 3")]


def test_many_header_aliases(spark):
    aliases = spark.createDataFrame([(f" Pregunta {i} ", f"Columna_{i}") for i in range(20_000)], "header string, canonical string")
    cells = spark.createDataFrame([("A", 0, ["Pregunta 19999", "Otra", None]), ("A", 1, ["x", "y"])],
                                  "sheet string, row_no long, cells array<string>")
    got = ingest_form_tabs(cells, aliases)
    assert got.columns == ["sheet", "row_no", "Columna_19999", "Otra", "Hoja_Origen"]
    assert [tuple(r) for r in got.collect()] == [("A", 1, "x", "y", "A")]
