"""The published star on two small tabs: keys by first appearance, keys that survive a refresh, releases that break off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tejido.plans import star
from tejido.sources.releases import current_release, publish_release, read_release
from tejido.sources.tables import scratch_dir

HEADER = ["Marca temporal", "Correo", "Nombre", "UPZ", "Zona", "Barrio 41", "Área", "Fecha", "Cancelada", "Seguridad"]
ALIASES = ["Marca_Temporal", "Email_Responsable", "Nombre_Actividad", "UPZ", "Zona", "Barrios_UPZ41", "Responsable_Principal",
           "Fecha_Actividad", "Fecha_Cancelacion", "Linea_Seguridad"]


def _row(second: int, *answers: str) -> list[str]:
    return [f"7/1/2025 8:00:0{second}", "a@example.org", *answers]


@pytest.fixture(scope="module")
def tabs(spark):
    first = [_row(1, "Taller", " 41 ", "Zona 1", "El Pinar ", "Salud", "8/1/2025", "", " Luz "),
             _row(2, "Feria", "41", "nan", "El Pinar", "No especificado", "30/2/2025", "2025-01-09", "No aplica"),
             _row(3, "Cine", "42", "Zona 1", "Otro", "salud"), ["", "", ""]]
    second = [_row(4, "Ronda", "42", "Zona 9", "", "Paz", "2025-01-08"), _row(4, "Ronda", "43", "Zona 8", "", "Obras"),
              _row(1, "Taller", "99", "Zona 7", "", "Repetida")]  # submitted through the first tab, too
    rows = [(tab, i, cells) for tab, data in (("Formulario 1", first), ("Formulario 2", second))
            for i, cells in enumerate([HEADER, *data])]
    return spark.createDataFrame(rows, "sheet string, row_no long, cells array<string>")


@pytest.fixture(scope="module")
def aliases(spark):
    return spark.createDataFrame(list(zip(HEADER, ALIASES)), "header string, canonical string")


def _keys(spark, root: str) -> dict[str, dict[int, tuple]]:
    found: dict[str, dict[int, tuple]] = {}
    for row in read_release(spark, root, "keys").collect():
        assert row["id"] not in found.setdefault(row["dimension"], {})
        found[row["dimension"]][row["id"]] = (row["value"], row["first_run"])
    return found


def test_fact_and_dimensions(spark, tabs, aliases):
    root = scratch_dir(spark, "test-star")
    star.publish_star(spark, tabs, aliases, root, run=1)
    fact = read_release(spark, root, "fact").orderBy("sheet", "row_no").collect()
    assert [(r["Nombre_Actividad"], r["upz_id"], r["zona_id"], r["area_id"], r["barrio_id"], r["ID_Fecha"]) for r in fact] == [
        ("Taller", 1, 1, 1, 1, 20250108), ("Feria", 1, None, None, 1, None), ("Cine", 2, 1, 2, None, None),
        ("Ronda", 2, 2, 3, None, 20250108)]
    assert fact[0]["Marca_Temporal"] == dt.datetime(2025, 1, 7, 8, 0, 1)
    assert [r["Fecha_Cancelacion"] for r in fact] == [None, dt.date(2025, 1, 9), None, None]
    assert [tuple(r) for r in read_release(spark, root, "barrio").collect()] == [(1, "El Pinar", "41")]
    assert sorted(r["zona_id"] for r in read_release(spark, root, "zona").collect()) == [1, 2]
    assert [r["ID_Fecha"] for r in read_release(spark, root, "fecha").collect()] == [20250108]
    assert [tuple(r)[2:] for r in read_release(spark, root, "lineas").collect()] == [("Luz", "Seguridad")]
    assert star.orphan_keys(spark, root).where("n_orphans + n_repeated > 0").isEmpty()


def test_keys_survive_a_refresh(spark, tabs, aliases):
    root = scratch_dir(spark, "test-refresh")
    star.publish_star(spark, tabs.filter("sheet = 'Formulario 2'"), aliases, root, run=1)
    before = _keys(spark, root)
    assert before["upz"] == {1: ("42", 1), 2: ("99", 1)} and "barrio" not in before
    for run in (2, 3):
        star.publish_star(spark, tabs, aliases, root, run=run)
        # 99 and its area keep their ids, though the row that held them now counts as a repeat
        assert _keys(spark, root) == before | {
            "upz": before["upz"] | {3: ("41", 2)}, "zona": before["zona"] | {3: ("Zona 1", 2)},
            "area": before["area"] | {3: ("Salud", 2), 4: ("salud", 2)}, "barrio": {1: ("El Pinar", 2)}}
    assert sorted(r["upz_id"] for r in read_release(spark, root, "upz").collect()) == [1, 3]


def test_a_run_that_breaks_off_leaves_the_earlier_release(spark, tabs, aliases):
    root = scratch_dir(spark, "test-release")
    with pytest.raises(FileNotFoundError):
        read_release(spark, root, "fact")
    star.publish_star(spark, tabs.filter("sheet = 'Formulario 2'"), aliases, root, run=1)

    def breaks_off(read):
        yield {"fact": tabs}
        raise InterruptedError

    with pytest.raises(InterruptedError):
        publish_release(spark, root, breaks_off)
    assert current_release(spark, root) == 1 and read_release(spark, root, "fact").count() == 2
    assert star.publish_star(spark, tabs, aliases, root, run=3) == 3
    assert read_release(spark, root, "fact").count() == 4


def test_no_rows(spark, tabs, aliases):
    root = scratch_dir(spark, "test-empty-star")
    star.publish_star(spark, tabs.filter(F.col("row_no") == 0), aliases, root, run=1)
    assert read_release(spark, root, "fact").isEmpty() and read_release(spark, root, "keys").isEmpty()
