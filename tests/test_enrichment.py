"""Zone repair, imputation and enrichment summaries checked against brute-force Python.

The brute force reads the tables with pandas and applies each rule row by row, reusing
the row-by-row address matcher of ``test_matching``; the Spark plans must equal it.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from tejido.plans import enrichment_queries as enrich
from tests.frames import rows_of, spark_rows
from tests.test_matching import fold


def title(text: str) -> str:
    return "".join(part.capitalize() for part in re.split(r"([\W\d_]+)", text))


def is_null(v) -> bool:
    return v is None or (isinstance(v, float) and pd.isna(v))


def blank(v) -> bool:
    return is_null(v) or str(v).strip() == ""


def zone_label(v):
    if is_null(v):
        return None
    s = v.strip()
    if s == "":
        return None
    if "zona" in s.lower():
        return s.upper()
    return "ZONA " + s.split()[-1]


@lru_cache(maxsize=4)
def tables(base: str):
    def t(name):
        return pd.read_parquet(os.path.join(base, f"{name}.parquet"))

    return {n: t(n) for n in ("activity_export", "memberships", "upz_zones", "zone_rules", "zone_overrides",
                              "upz_catalog")}


@lru_cache(maxsize=4)
def matched(base: str) -> dict:
    """row_no -> (key, method, UPZ) of the rows that the matching cascade, which has tests of its own, finds."""
    spark = SparkSession.getActiveSession()
    return {r["row_no"]: (r["key"], r["Metodo_Extraccion"], r["UPZ_Gazetteer"])
            for r in enrich.cascade(spark, base).collect() if r["key"] is not None}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_resolve_multi_zone(spark, base):
    tb, m = tables(base), matched(base)
    rules = tb["zone_rules"].sort_values("rank")
    overrides = tb["zone_overrides"]
    expected = []
    for _, r in tb["activity_export"].iterrows():
        zona = r["Zona"]
        if is_null(zona) or "," not in zona:
            continue
        b = m.get(int(r["row_no"]), (None,))[0]
        u = fold(r["Nombre_UPZ"])
        rule = next((x for _, x in rules.iterrows() if any(n in u for n in x["needles"])), None)
        if rule is not None:
            ov = overrides[overrides.rule_rank == rule["rank"]]
            hit = [z for n, z in zip(ov["name"], ov["zone"]) if b is not None and fold(n) == b]
            new = hit[0] if hit else rule["default_zone"]
        else:
            new = zona.split(",")[0].strip().upper()
        how = "barrio" if b is not None else "UPZ"
        expected.append((int(r["row_no"]), new, f"Zona duplicada corregida con {how}: {zona} → {new}"))
    got = spark_rows(enrich.resolve_multi_zone(spark, base))
    assert got == rows_of(expected)
    assert expected, "the data should list several zones in some rows"


def partial_upz(v, keys):
    if blank(v):
        return None
    v = v.strip().upper()
    cands = sorted((k for k in keys if v in k.upper()), key=lambda k: (len(k), k))
    return cands[0] if cands else None


def brute_imputation(base: str) -> list[tuple]:
    tb, m = tables(base), matched(base)
    mem = tb["memberships"].sort_values(["kind", "parent_rank", "pos"])
    upz_lists = {p: list(g["name"]) for p, g in mem[mem.kind == "upz"].groupby("parent", sort=False)}
    zone_lists = {p: list(g["name"]) for p, g in mem[mem.kind == "zona"].groupby("parent", sort=False)}
    upz_keys = set(tb["upz_zones"]["upz_key"])

    def parent_of(u):
        if u is None:
            return None
        f = fold(u)
        for p in upz_lists:
            parts = p.split(" - ", 1)
            forms = {fold(p), fold(parts[0])} | ({fold(parts[1])} if len(parts) > 1 else set())
            if f in forms:
                return p
        return None

    out = []
    for _, r in tb["activity_export"].iterrows():
        row_no = int(r["row_no"])
        if row_no in m:
            continue
        p = parent_of(partial_upz(r["Nombre_UPZ"], upz_keys))
        z = zone_label(r["Zona"])
        zp = next((q for q in zone_lists if z is not None and q.upper() == z.upper()), None)
        result = (None, None, None)
        if p is not None and len(upz_lists[p]) == 1:
            result = (upz_lists[p][0], "UPZ Único", None)
        else:
            inter = [n for n in zone_lists[zp] if n in set(upz_lists[p])] if p is not None and zp else []
            if len(inter) == 1:
                result = (inter[0], "Zona-UPZ", None)
            elif len(inter) > 1:
                result = (inter[0], "Zona-UPZ (Múltiple)", "Posibles: " + ", ".join(inter[:3]))
            elif zp is not None and len(zone_lists[zp]) == 1:
                result = (zone_lists[zp][0], "Zona Única", None)
        out.append((row_no, *result))
    return out


def test_impute_cascade(spark, base):
    expected = brute_imputation(base)
    got = spark_rows(enrich.impute_barrio_cascade(spark, base))
    assert got == rows_of(expected)


def test_impute_by_upz_takes_any_part_of_the_label(spark, base):
    tb, m = tables(base), matched(base)
    members = tb["memberships"]
    upz = members[members.kind == "upz"].sort_values(["parent_rank", "pos"])
    names = {p: list(own["name"]) for p, own in upz.groupby("parent", sort=False)}
    expected = []
    for row_no, answer in zip(tb["activity_export"].row_no, tb["activity_export"].Nombre_UPZ):
        if row_no not in m and not blank(answer):
            parent = next((p for p in names if answer.strip().lower() in p.lower()), None)
            if parent and len(names[parent]) == 1:
                expected.append((int(row_no), names[parent][0]))
    assert spark_rows(enrich.impute_barrio_by_upz(spark, base)) == rows_of(expected)
    assert expected or base.endswith("sf0.001")


def test_backfill_upz(spark, base):
    tb, m = tables(base), matched(base)
    expected = []
    for _, r in tb["activity_export"].iterrows():
        row_no, upz = int(r["row_no"]), r["Nombre_UPZ"]
        if not blank(upz):
            expected.append((row_no, upz, False))
        elif row_no in m:
            expected.append((row_no, m[row_no][2], True))
        else:
            expected.append((row_no, None, False))
    assert spark_rows(enrich.backfill_upz_from_barrio(spark, base)) == rows_of(expected)


def test_value_shares_and_summary(spark, base):
    tb, m = tables(base), matched(base)
    total = len(tb["activity_export"])
    counts = pd.Series([v[1] for v in m.values()]).value_counts()
    expected = [(k, int(n), 100.0 * n / total) for k, n in counts.items()]
    assert spark_rows(enrich.value_shares(spark, base)) == rows_of(expected)

    imputed = brute_imputation(base)
    per = pd.Series(["Zona-UPZ" if h and h.startswith("Zona-UPZ") else h for _, _, h, _ in imputed if h]).value_counts()
    summary = {s: int(per.get(s, 0)) for s in ("UPZ Único", "Zona-UPZ", "Zona Única")}
    summary["Sin asignar"] = sum(1 for _, b, _, _ in imputed if b is None)
    summary["Extraído"] = len(m)
    expected = [(s, n, 100.0 * n / total) for s, n in summary.items()]
    assert spark_rows(enrich.imputation_summary(spark, base)) == rows_of(expected)


def test_location_dimension(spark, base):
    tb, m = tables(base), matched(base)
    export = tb["activity_export"].sort_values("row_no")
    seen, expected = {}, []
    for _, r in export.iterrows():
        row_no = int(r["row_no"])
        upz = r["Nombre_UPZ"]
        if blank(upz):
            upz = m[row_no][2] if row_no in m else None
        barrio = title(m[row_no][0]) if row_no in m else None
        t = tuple(None if is_null(v) else v for v in (r["Direccion_Actividad"], upz, r["Zona"], barrio))
        if t not in seen:
            seen[t] = len(seen)
            expected.append((seen[t], *t))
    assert spark_rows(enrich.location_dimension(spark, base)) == rows_of(expected)


def test_approx_distinct_within_bound(spark, base):
    export = tables(base)["activity_export"]
    exact = {}
    for upz, g in export.groupby(export["Nombre_UPZ"].astype(object).where(export["Nombre_UPZ"].notna(), None),
                                 dropna=False):
        folded = {fold(a) for a in g["Direccion_Actividad"]} - {""}
        exact[None if is_null(upz) else upz] = (len(g), len(folded))
    got = {r["Nombre_UPZ"]: (r["n_rows"], r["n_addresses"]) for r in enrich_approx(spark, base).collect()}
    assert set(got) == set(exact)
    for k, (n_rows, n_exact) in exact.items():
        est = got[k][1]
        assert got[k][0] == n_rows
        assert abs(est - n_exact) <= (2 if n_exact < 40 else 0.05 * n_exact), (k, est, n_exact)


def enrich_approx(spark, base):
    from tejido.plans import export_queries

    return export_queries.approx_distinct_addresses(spark, base)


def brute_barrio_dimension(base: str) -> list[tuple]:
    tb, m = tables(base), matched(base)
    official = tb["memberships"][tb["memberships"].kind == "upz"].sort_values(["parent_rank", "pos"])
    out = [(n, p, "Diccionario Oficial") for n, p in zip(official["name"], official["parent"])]
    known = {n.lower().strip() for n in official["name"]}
    for row_no in sorted(m):
        b = title(m[row_no][0])
        norm = b.lower().strip()
        if norm not in known:
            known.add(norm)
            out.append((b, None, "Extraído de Actividades"))
    return [(i + 1, b, b.lower().strip(), u, f) for i, (b, u, f) in enumerate(out)]


def test_extend_barrio_dimension(spark, base):
    got = spark_rows(enrich.extend_barrio_dimension(spark, base))
    assert got == rows_of(brute_barrio_dimension(base))


def test_attach_barrio_key(spark, base):
    tb, m = tables(base), matched(base)
    last = {}
    for i, _, norm, _, _ in brute_barrio_dimension(base):
        last[norm] = max(i, last.get(norm, 0))
    expected = [(int(r), last.get(title(m[r][0]).lower().strip()) if r in m else None)
                for r in tb["activity_export"]["row_no"]]
    assert spark_rows(enrich.attach_barrio_key(spark, base)) == rows_of(expected)


def test_extend_barrio_zone_bridge(spark, base):
    tb, m = tables(base), matched(base)
    zona = tb["memberships"][tb["memberships"].kind == "zona"]
    out = [(n, p, "Diccionario Oficial") for n, p in zip(zona["name"], zona["parent"])]
    seen = {(n.lower().strip(), p.lower().strip()) for n, p in zip(zona["name"], zona["parent"])}
    for _, r in tb["activity_export"].sort_values("row_no").iterrows():
        row_no = int(r["row_no"])
        b = title(m[row_no][0]) if row_no in m else None
        z = zone_label(r["Zona"])
        if b is None or z is None:
            continue
        key = (b.lower().strip(), z.lower().strip())
        if key not in seen:
            seen.add(key)
            out.append((b, z, "Actividades"))
    assert spark_rows(enrich.extend_barrio_zone_bridge(spark, base)) == rows_of(out)


def test_provenance_counts(spark, base):
    export = tables(base)["activity_export"]
    expected = [("Hoja_Origen", v, int(n)) for v, n in export["Hoja_Origen"].value_counts().items()]
    dim = pd.Series([f for *_, f in brute_barrio_dimension(base)]).value_counts()
    expected += [("Fuente", v, int(n)) for v, n in dim.items()]

    def prefix(source):
        low = source.lower()
        if "formulario 2" in low or low == "hoja 2":
            return "H2" if not ("formulario 1" in low or low == "hoja 1") else "H1"
        return "H1"

    expected += [("prefix", v, int(n)) for v, n in export["Hoja_Origen"].map(prefix).value_counts().items()]
    assert spark_rows(enrich.provenance_counts(spark, base)) == rows_of(expected)
