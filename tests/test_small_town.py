"""Whole jobs and schedule queries on the tables of a small made-up town, with the rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tejido.functions.dates import parse_start
from tejido.operators import history
from tejido.plans import enrichment_queries as enrich
from tejido.plans import jobs
from tejido.plans import schedule_queries as schedule
from tejido.sources.tables import scratch_dir

EXPORT = ["row_no", "Marca_Temporal", "Email_Responsable", "Nombre_Actividad", "Descripcion_Actividad", "Responsable_Principal",
          "Direccion_Actividad", "Fecha_Actividad", "Hora_Inicio", "Enfoque", "Estrategia_Impactar", "Linea_Seguridad",
          "Linea_Convivencia", "Linea_Justicia", "Responsables_Actividad", "Con_Quien_Articula", "Nombre_UPZ", "Zona", "Hoja_Origen"]
FORM = ["Marca_Temporal", "Email_Responsable", "Responsable_Actividad", "Fecha_Actividad", "Hora_Inicio", "Nombre_Actividad",
        "Direccion_Actividad", "Estado", "UPZ", "Zona", "Barrios_UPZ41"]


def _response(row_no: int, stamp: str | None, name: str | None, about: str | None, place: str | None, date: str | None,
              hour: str | None, upz: str | None, zone: str | None) -> tuple:
    known = {"row_no": row_no, "Marca_Temporal": stamp, "Nombre_Actividad": name, "Descripcion_Actividad": about,
             "Direccion_Actividad": place, "Fecha_Actividad": date, "Hora_Inicio": hour, "Nombre_UPZ": upz, "Zona": zone,
             "Estrategia_Impactar": "Seguridad, Justicia", "Hoja_Origen": "Hoja 1"}
    return tuple(known.get(c) for c in EXPORT)


@pytest.fixture(scope="module")
def town(spark) -> str:
    folder = scratch_dir(spark, "small-town")
    workshop = ("Calle 1 barrio Pinar", "1/3/2025", "8:00:00", "41 - PRADO", "Zona 1")
    forms = [["1", "a", "Ana Ruiz", "1/3/2025", "3:00 p. m.", "Taller", "Calle 1", "Aprobada", "41 - PRADO ", "Zona 1", "Pinar "],
             ["2", "a", " ANA RUÍZ", "2025-03-01", "15:00:00", "Feria", "Cl 5 Roble"],
             ["3", "a", "Ana Ruiz", "1/3/2025", "15:00:00", "Cine", "", "Rechazada", "44"],
             ["4", "a", "Ana Ruiz", "1/3/2025", "3:00 a. m.", "Ronda"]]
    tables = {
        "activity_export": ([_response(1, "1/2/2025 10:00:00", "Taller", "a", *workshop),
                             _response(2, "2/2/2025 10:00:00", "Taller", "b", *workshop),
                             _response(3, "3/2/2025 10:00:00", "Taller", "b", *workshop),
                             _response(4, "soon", "Feria", None, "Roble", "5/3/2025", "9:00:00", "41 y 99", "Zona 1, Zona 5"),
                             _response(5, "4/2/2025 10:00:00", "Cine", None, None, "10/3/2025", "9:00:00", "44", "Zona 1"),
                             _response(6, None, None, None, "Pinar", None, None, None, None)],
                            ", ".join(f"{c} {'long' if c == 'row_no' else 'string'}" for c in EXPORT)),
        "sheet_rows": ([(i, "Formulario 1", i, cells) for i, cells in enumerate([FORM, *forms])],
                       "row_id long, sheet string, row_no long, cells array<string>"),
        "header_aliases": ([(c, c) for c in FORM], "header string, canonical string"),
        "memberships": ([("upz", "41 - PRADO", 0, "PINAR", 0), ("upz", "41 - PRADO", 0, "ROBLE", 1), ("upz", "44 - SOLO", 1, "UNICO", 0),
                         ("zona", "Zona 1", 0, "PINAR", 0), ("zona", "Zona 1", 0, "ROBLE", 1), ("zona", "Zona 2", 1, "UNICO", 0)],
                        "kind string, parent string, parent_rank int, name string, pos int"),
        "upz_zones": ([("41 - PRADO", "Zona 1", 0), ("41", "Zona 1", 0), ("44 - SOLO", "Zona 2", 0), ("44", "Zona 2", 0)],
                      "upz_key string, zone string, pos int"),
        "upz_catalog": ([("41 - PRADO", 41, "Prado", "Zona 1"), ("44 - SOLO", 44, "Solo", "Zona 2")],
                        "upz string, code int, name string, main_zone string"),
        "zone_rules": ([(1, ["41", "prado"], "ZONA 1")], "rank int, needles array<string>, default_zone string"),
        "zone_overrides": ([(1, "ROBLE", "ZONA 5")], "rule_rank int, name string, zone string"),
        "upz_corrections": ([(1, "PRADOO", "41 - PRADO")], "rank int, wrong string, correct string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def test_history_and_an_earlier_state(spark, town):
    found = [r for r in schedule.activity_history(spark, town).orderBy("row_no").collect()]
    assert [tuple(r)[1:] for r in found] == [
        (1, 1, dt.datetime(2025, 2, 1, 10), dt.datetime(2025, 2, 2, 10), 1, []),
        (2, 2, dt.datetime(2025, 2, 2, 10), None, 2, ["Descripcion_Actividad"]),
        (1, 4, None, None, 1, []), (1, 5, dt.datetime(2025, 2, 4, 10), None, 1, []), (1, 6, None, None, 1, [])]
    assert found[0]["ID_Actividad"] == found[1]["ID_Actividad"]
    whole = spark.createDataFrame(found)
    earlier = history.as_of(whole, F.lit(dt.datetime(2025, 2, 2, 9)).cast("timestamp_ntz"))
    assert _rows(earlier, "row_no") == [(1,), (4,), (6,)]


def test_double_booked_staff(spark, town):
    afternoon = dt.datetime(2025, 3, 1, 15)
    assert _rows(schedule.double_booked_staff(spark, town)) == [
        ("ana ruiz", afternoon, "feria", "cl 5 roble", 2), ("ana ruiz", afternoon, "taller", "calle 1", 2)]


def test_start_times(spark):
    hours = {"12:00 p. m.": 12, "12:30 a. m.": 0, "1:00 p. m.": 13, " 09:05:07 ": 9, "23:59:59": 23, "24:00:00": None, "13:00 p. m.": None,
             "0:10 a. m.": None, "8:60:00": None, "8:00": None, "": None, None: None}
    rows = spark.createDataFrame([(i, "1/3/2025", h) for i, h in enumerate(hours)], "i int, d string, h string")
    assert [r[0] for r in rows.orderBy("i").select(F.hour(parse_start("d", "h"))).collect()] == list(hours.values())
    assert rows.select(parse_start(F.lit("30/2/2025"), "h").alias("t")).filter("t is not null").isEmpty()


def test_barrio_coverage(spark, town):
    assert _rows(schedule.barrio_coverage_gaps(spark, town)) == [
        ("pinar", ["41 - PRADO"], 1, dt.date(2025, 3, 1), 9), ("roble", ["41 - PRADO"], 1, dt.date(2025, 3, 5), 5),
        ("unico", ["44 - SOLO"], 0, None, 10)]


def test_suggested_corrections(spark, town):
    assert _rows(schedule.suggest_upz_corrections(spark, town)) == [("41 Y 99", 1, 1, "41 - PRADO", 1, True)]


def test_located_form_activities(spark, town):
    assert _rows(schedule.locate_form_activities(spark, town), "row_no", "barrio", "metodo", "upz") == [
        (1, "PINAR", "Elegido", "41 - PRADO"), (2, "ROBLE", "Exacto", "41 - PRADO"), (3, "UNICO", "UPZ Único", "44"), (4, None, None, None)]


def test_clean_job(spark, town):
    assert _rows(jobs.export_clean_and_audit(spark, town), "row_no", "Zona") == [
        (1, "Zona 1"), (4, "Zona 1, Zona 5"), (5, "Zona 2"), (6, None)]


def test_enrichment_looks_up_equal_answers_once(spark, town, monkeypatch):
    looked_up, one_zone = [], jobs.hierarchy.with_one_zone

    def counted(df, *rules):
        looked_up.append(df.count())
        return one_zone(df, *rules)

    monkeypatch.setattr(jobs.hierarchy, "with_one_zone", counted)
    fact = jobs.export_enrich_and_model(spark, town)
    assert looked_up == [4]  # three of the six rows have the same answers and barrio
    assert _rows(fact, "row_no", "ID_Actividad", "Barrio_Extraido", "Zona_Enriquecida") == [
        (1, "H1_1", "Pinar", "Zona 1"), (2, "H1_2", "Pinar", "Zona 1"), (3, "H1_3", "Pinar", "Zona 1"),
        (4, "H1_4", "Roble", "ZONA 5"), (5, "H1_5", "UNICO", "Zona 1"), (6, "H1_6", "Pinar", None)]


def test_enrichment_writes_whole_rows_once(spark, town, monkeypatch):
    written, publish = [], jobs._publish

    def noted(df, root, name, *fmt):
        if "Descripcion_Actividad" in df.columns:
            written.append((name, "ID_Barrio" in df.columns))
        return publish(df, root, name, *fmt)

    monkeypatch.setattr(jobs, "_publish", noted)
    jobs.enriched_model(spark, town)
    assert written == [("fact_actividades_enriquecido", True)]


def test_enrichment_job(spark, town):
    tables = jobs.enriched_model(spark, town)
    found = _rows(tables["fact_actividades"], "row_no", "Barrio_Extraido", "Metodo_Extraccion", "UPZ_Enriquecida", "Zona_Enriquecida",
                  "ID_Barrio")
    assert found == [(1, "Pinar", "Exacto", "41 - PRADO", "Zona 1", 1), (2, "Pinar", "Exacto", "41 - PRADO", "Zona 1", 1),
                     (3, "Pinar", "Exacto", "41 - PRADO", "Zona 1", 1), (4, "Roble", "Exacto", "41 y 99", "ZONA 5", 2),
                     (5, "UNICO", "UPZ Único", "44", "Zona 1", 3), (6, "Pinar", "Exacto", "41 - PRADO", None, 1)]
    assert tables["fact_estrategias"].count() == 12
    assert jobs.check_model_links(spark, town).filter("n_orphans > 0 or n_repeated > 0").isEmpty()


def test_summaries(spark, town):
    assert _rows(enrich.enrichment_summary(spark, town)) == [(6, 5, 1, 1, 0, pytest.approx(100 * 5 / 6))]
    assert _rows(enrich.imputation_summary(spark, town), "strategy", "n") == [
        ("Extraído", 5), ("Sin asignar", 0), ("UPZ Único", 1), ("Zona Única", 0), ("Zona-UPZ", 0)]
    assert _rows(enrich.activities_per_barrio(spark, town)) == [
        ("Pinar", "41 - PRADO", 4, 0), ("Roble", "41 y 99", 1, 0), ("Unico", "44", 0, 1)]
    assert _rows(enrich.activities_per_zone_month(spark, town)) == [
        ("ZONA 1", dt.date(2025, 3, 1), 2), ("ZONA 5", dt.date(2025, 3, 1), 1)]


def test_counts_reconcile(spark, town):
    counts = {r["stage"]: (r["n"], r["removed"]) for r in jobs.reconcile_counts(spark, town).collect()}
    assert counts == {"sheet_rows": (4, None), "ingested": (4, 0), "dedup_first": (4, 0), "export": (6, None),
                      "export_complete_dedup": (4, 2), "export_conflicts": (1, None), "export_errors": (2, None)}
