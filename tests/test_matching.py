"""Barrio matching and each of its stages on addresses worked out by hand."""

from __future__ import annotations

import os
import unicodedata

import pandas as pd
import pytest

from tejido.plans import enrichment_queries as enrich
from tests.frames import rows_of, spark_rows


def fold(text) -> str:
    if text is None or (isinstance(text, float) and pd.isna(text)):
        return ""
    decomposed = unicodedata.normalize("NFD", str(text))
    return "".join(c for c in decomposed if unicodedata.category(c) != "Mn").lower().strip()


def gazetteer(memberships: pd.DataFrame):
    upz = memberships[memberships.kind == "upz"].sort_values(["parent_rank", "pos"])
    rank, parent = {}, {}
    for _, r in upz.iterrows():
        for key in (fold(r["name"]), r["name"].lower()):
            if key not in rank:
                rank[key] = len(rank) + 1
            parent[key] = r["parent"]
    zona = memberships[memberships.kind == "zona"].sort_values(["parent_rank", "pos"])
    zones = {}
    for _, r in zona.iterrows():
        lst = zones.setdefault(fold(r["name"]), [])
        if r["parent"] not in lst:
            lst.append(r["parent"])
    keys = sorted(rank, key=rank.get)
    return keys, rank, parent, {k: zones.get(k) for k in keys}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def _load(base_dir):
    export = pd.read_parquet(os.path.join(base_dir, "activity_export.parquet"))
    memberships = pd.read_parquet(os.path.join(base_dir, "memberships.parquet"))
    return export, memberships


def test_gazetteer(spark, base):
    _, memberships = _load(base)
    keys, rank, parent, zones = gazetteer(memberships)
    expected = rows_of([(rank[k], k, parent[k], zones[k]) for k in keys])
    assert spark_rows(enrich.build_gazetteer(spark, base)) == expected


# made-up places and addresses; the expected key and method were worked out by hand
PLACES = ["ALTOS DEL PINAR", "CEDRITOS", "SAN MARTIN", "VILLA ROSA"]
ADDRESSES = [
    ("Calle 5 # 3-20 Cedritos", "cedritos", "Exacto"),
    ("CALLE 9 SAN MARTÍN, casa 2", "san martin", "Exacto"),
    ("barrio cedrittos calle 4", "cedritos", "Patron"),
    ("Barrio\u00a0sam martin", "san martin", "Patron"),
    ("parque cedrito 22", "cedritos", "Aproximado"),
    ("salon rosa de la villa", "villa rosa", "Compuesto"),
    ("Carrera 10 # 20-30", None, None),
    ("   ", None, None),
    (None, None, None),
]


def test_cascade_on_worked_addresses(spark):
    from tejido.operators import matching

    members = spark.createDataFrame([("upz", "41 - NORTE", 0, name, i) for i, name in enumerate(PLACES)],
                                    "kind string, parent string, parent_rank int, name string, pos int")
    export = spark.createDataFrame([(i, a) for i, (a, _, _) in enumerate(ADDRESSES)],
                                   "row_no long, Direccion_Actividad string")
    found = {r["row_no"]: (r["key"], r["Metodo_Extraccion"]) for r in matching.barrio_matches(export, members).collect()}
    assert [found.get(i, (None, None)) for i in range(len(ADDRESSES))] == [(k, m) for _, k, m in ADDRESSES]


@pytest.mark.parametrize("length", [3, 6, 8, 12, 21, 24])
def test_keys_at_the_exact_cutoff_are_found_on_both_paths(spark, length):
    """A key that is a prefix of its probe and scores exactly 0.80 must survive either way of finding candidates."""
    from tejido.operators import matching

    key = ("abcdefghijklmnopqrstuvwx")[:length]
    probe = key + "yz0123456789"[:length // 2]
    probes = spark.createDataFrame([(probe,)], "probe string")
    keys = spark.createDataFrame([(key, 1)], "name string, rank int")
    expected = 2 * length / (len(key) + len(probe)) >= 0.80
    for fits in (True, False):
        assert (matching.best_keys(probes, keys, 0.80, fits=fits).count() == 1) == expected


# made-up addresses with the key found in them and its score: twice the letters in common over all letters of both
WORDS = [
    ("Parque Cedritó 22", "cedritos", "cedrito", 14 / 15),
    ("villarosa", "villa rosa", "villarosa", 18 / 19),
    ("los cedros, no cedritos", "cedritos", "cedros", 12 / 14),  # the first word that is near enough
    ("cedro 12", None, None, None),  # 10 / 13
    ("sanmartin2", None, None, None),  # digits end no word
]
PHRASES = [
    ("barrio cedrittos calle 4", "cedritos", 16 / 17),
    ("Brr. Sam Martín", "san martin", 18 / 20),
    ("b vila rossa carrera 9", "villa rosa", 18 / 20),
    ("barrio altos del pino", "altos del pinar", 26 / 29),
    ("barrio lejano calle 2 brr cedritos", "cedritos", 1.0),  # the next marker has its turn
    ("club san martin", "san martin", 1.0),  # any word that ends like a marker is one
    ("barrio rosales", None, None),
    ("cedritos", None, None),
]


def _stage(spark, stage, addresses: list[str], *columns: str) -> list[tuple]:
    from tejido.operators import matching

    members = spark.createDataFrame([("upz", "41 - NORTE", 0, name, i) for i, name in enumerate(PLACES)],
                                    "kind string, parent string, parent_rank int, name string, pos int")
    rows = matching.folded_addresses(spark.createDataFrame(list(enumerate(addresses)), "row_no long, Direccion_Actividad string"))
    found = stage(matching.distinct_addresses(rows), matching.build_gazetteer(members))
    return [tuple(r) for r in rows.join(found, "a", "left").orderBy("row_no").select(*columns).collect()]


def test_single_words_on_worked_addresses(spark):
    from tejido.operators.matching import match_token

    found = _stage(spark, match_token, [w[0] for w in WORDS], "key", "probe", "score")
    assert found == [(key, word, score and pytest.approx(score)) for _, key, word, score in WORDS]


def test_phrases_on_worked_addresses(spark):
    from tejido.operators.matching import match_pattern

    found = _stage(spark, match_pattern, [p[0] for p in PHRASES], "key", "score")
    assert found == [(key, score and pytest.approx(score)) for _, key, score in PHRASES]


def test_blank_names_match_nothing(spark):
    from tejido.operators import matching

    gaz = spark.createDataFrame([("", 1), ("pinar", 2)], "name string, rank int")
    addresses = spark.createDataFrame([("calle 1",), ("el pinar",)], "a string")
    for fits in (True, False):
        assert [tuple(r) for r in matching.match_exact(addresses, gaz, fits=fits).collect()] == [("el pinar", "pinar", 2)]


def test_paths_past_the_broadcast_bound_agree(spark, base):
    """The equi-join paths used for gazetteers too large to broadcast give the same matches."""

    from tejido.operators import matching

    export = spark.read.parquet(os.path.join(base, "activity_export.parquet"))
    gaz = matching.build_gazetteer(spark.read.parquet(os.path.join(base, "memberships.parquet"))).cache()
    addresses = matching.distinct_addresses(matching.folded_addresses(export)).cache()
    probes = matching.fuzzy_probes(addresses).select("probe")
    for cutoff in (0.80, 0.85):
        small = spark_rows(matching.best_keys(probes, gaz, cutoff, fits=True))
        large = spark_rows(matching.best_keys(probes, gaz, cutoff, fits=False))
        assert small == large and small
    for stage in (matching.match_exact, matching.match_overlap):
        assert spark_rows(stage(addresses, gaz, fits=True)) == spark_rows(stage(addresses, gaz, fits=False))


def test_containment_of_shared_and_repeated_words(spark):
    from tejido.operators import matching

    gaz = spark.createDataFrame([("san san", 1), ("los pinos altos", 2), ("pinos", 3), ("altos  de los pinos", 4), (" ", 5)],
                                "name string, rank int")
    addresses = spark.createDataFrame([("sanatorio",), ("altos los pinos",), ("pinos",), ("calle 1",), ("los pinos altos 3",)], "a string")
    found = {r["a"]: tuple(r)[1:] for r in matching.contained_keys(addresses, gaz).collect()}
    assert found == {"sanatorio": (None, None, "san san", 1), "altos los pinos": ("pinos", 3, "los pinos altos", 2),
                     "pinos": ("pinos", 3, None, None), "calle 1": (" ", 5, None, None),
                     "los pinos altos 3": ("los pinos altos", 2, "los pinos altos", 2)}


def test_matches_are_stored_before_rows_read_them(spark):
    from tejido.operators import matching

    rows = spark.createDataFrame([(1, "barrio el pinar")], "row_no long, Direccion_Actividad string")
    lists = spark.createDataFrame([("upz", "1 - NORTE", 0, "El Pinar", 0)], "kind string, parent string, parent_rank int, name string, pos int")
    matched = matching.with_matches(rows, lists)
    assert [r["key"] for r in matched.collect()] == ["el pinar"]
    assert "NestedLoopJoin" not in matched._jdf.queryExecution().toString()


def test_probes_meet_a_small_gazetteer_in_batches(spark, monkeypatch):
    from tejido.operators import matching

    monkeypatch.setattr(matching, "COMPARED_CELLS", 7)
    keys = spark.createDataFrame([("cedritos", 0), ("san jose", 1), ("san jos", 2), ("ñañá", 3), ("", 4)], "name string, rank int")
    probes = spark.createDataFrame([("cedrito",), ("san josé",), ("ñaña",), ("usme",), ("cedrito",), ("cedros",)], "probe string")
    best = matching.best_keys(probes, keys, 0.75, fits=True)
    assert {(r["probe"], r["key"], round(r["score"], 3)) for r in best.collect()} == {
        ("cedrito", "cedritos", 0.933), ("san josé", "san jos", 0.933), ("ñaña", "ñañá", 0.75), ("cedros", "cedritos", 0.857)}
    # not pair by pair
    assert "NestedLoopJoin" not in best._jdf.queryExecution().toString()
