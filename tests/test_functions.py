"""Text and date column functions against Python's own string, unicodedata and datetime.

Each hypothesis example is a batch of strings evaluated in one Spark job.  The alphabet is
that of Spanish form answers: ASCII, Latin-1 and Latin Extended-A letters, combining
accents, and every kind of whitespace the forms carry.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from tejido.functions.dates import parse_date, parse_timestamp
from tejido.functions.text import canonical_zone_label, fold, split_items, strip, title_case

WHITESPACE = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0 　"
LETTERS = ("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
           "áéíóúüñÁÉÍÓÚÜÑàèçÇâêôãõöäëïÅåØøŁłŚśŹźŻżĆćĘęŃńŒœ")
ALPHABET = LETTERS + "0123456789 .,;:-/()'#" + WHITESPACE + "́̃̈"
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=60)
SETTINGS = settings(max_examples=6, deadline=None)


def py_fold(s):
    if s is None:
        return ""
    decomposed = unicodedata.normalize("NFD", s)
    return "".join(c for c in decomposed if unicodedata.category(c) != "Mn").lower().strip()


def _eval(spark, values, expr_builder):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    out = df.select("i", expr_builder("v").alias("r")).collect()
    return [r["r"] for r in sorted(out, key=lambda r: r["i"])]


@SETTINGS
@given(TEXTS)
def test_strip_equals_python(spark, values):
    assert _eval(spark, values, strip) == [v.strip() for v in values]


@SETTINGS
@given(TEXTS)
def test_fold_equals_nfd_without_marks(spark, values):
    got = _eval(spark, values + [None], fold)
    assert got == [py_fold(v) for v in values] + [""]
    assert _eval(spark, got, fold) == got


def test_fold_covers_every_script(spark):
    values = ["अक़", "אָב", "ガギ", "Ấn Độ", "𑂚", "ﬁ ½"]
    assert _eval(spark, values, fold) == [py_fold(v) for v in values]


@SETTINGS
@given(TEXTS)
def test_title_case_equals_python_title(spark, values):
    assert _eval(spark, values, title_case) == [v.title() for v in values]


def test_title_case_known_values(spark):
    values = ["N/A", "(parcelas)", "san blas ii", "20 de julio", "o'higgins", "VILLA-ÑUÑOA", ""]
    assert _eval(spark, values, title_case) == ["N/A", "(Parcelas)", "San Blas Ii", "20 De Julio", "O'Higgins",
                                                "Villa-Ñuñoa", ""]


def test_canonical_zone_label(spark):
    values = ["Zona 3", " zona 1, Zona 2 ", "Sector 4", "4", "   ", "", None, "Zona\t5"]
    assert _eval(spark, values, canonical_zone_label) == ["ZONA 3", "ZONA 1, ZONA 2", "ZONA 4", "ZONA 4", None,
                                                          None, None, "ZONA\t5"]


def test_split_items(spark):
    values = ["Seguridad, Convivencia", "seguridad,,Justicia, ", " , ", None, "Transversal"]
    assert _eval(spark, values, split_items) == [["Seguridad", "Convivencia"], ["seguridad", "Justicia"], [], None,
                                                 ["Transversal"]]


DAY_FIRST = st.builds(lambda d, m, y, pad, space: (f" {d:02d}/{m:02d}/{y}" if pad else f"{d}/{m}/{y}") +
                      (" " if space else ""),
                      st.integers(0, 32), st.integers(0, 13), st.integers(1999, 2030), st.booleans(), st.booleans())
ISO = st.builds(lambda d, m, y: f"{y}-{m:02d}-{d:02d}", st.integers(0, 32), st.integers(0, 13),
                st.integers(1999, 2030))


def py_date(s):
    s = s.strip()
    for fmt in ("%d/%m/%Y", "%Y-%m-%d"):
        try:
            parsed = dt.datetime.strptime(s, fmt).date()
        except ValueError:
            continue
        if fmt == "%Y-%m-%d" and len(s) != 10:
            return None
        return parsed
    return None


@SETTINGS
@given(st.lists(st.one_of(DAY_FIRST, ISO, st.sampled_from(["", "30/2/2025", "2025/01/02", "1/1/25", "abc"])),
                min_size=1, max_size=80))
def test_parse_date_equals_strptime(spark, values):
    assert _eval(spark, values, parse_date) == [py_date(v) for v in values]


def test_parse_timestamp_known_values(spark):
    values = ["6/1/2025 0:00:00", "2025-01-06 13:05:09", " 31/12/2025 23:59:59 ", "30/2/2025 10:00:00",
              "2025-1-6 10:00:00", "6/1/2025", "", None]
    assert _eval(spark, values, parse_timestamp) == [
        dt.datetime(2025, 1, 6, 0, 0, 0), dt.datetime(2025, 1, 6, 13, 5, 9), dt.datetime(2025, 12, 31, 23, 59, 59),
        None, None, None, None, None]


def test_fold_equals_the_standard_decomposition_for_every_script(spark):
    texts = ["한국어 서울 각", "가", "ÁÑü", "ொ கோ", "ёжик Й", "が が", "ﬁ", "é", " x　", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    expected = ["".join(c for c in unicodedata.normalize("NFD", t or "") if unicodedata.category(c) != "Mn").lower().strip() for t in texts]
    assert [r["f"] for r in rows.orderBy("i").select(fold("t").alias("f")).collect()] == expected
