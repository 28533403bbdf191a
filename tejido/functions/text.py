"""Text transforms used across the activity model, all as JVM-side Column expressions.

Form answers arrive with padding, mixed case, accents and typos.  These helpers give the
rest of the library one definition of "stripped", "folded", "title case" and so on, so
every operator that compares text compares it the same way.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace stripped at both ends: what Python's str.strip removes, so Unicode's white space
# and the four information separators (U+001C..U+001F).
_WHITE_SPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Spanish placeholders that stand for "no value" in one form column or another.
PLACEHOLDERS = ("", "nan", "N/A", "No aplica", "No especificado", "Sin barrio", "SIN ZONA")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove Unicode whitespace at both ends; inner whitespace is kept.  Null stays null."""
    return F.btrim(_col(c), F.lit(_WHITE_SPACE))


def is_blank(c) -> Column:
    """True for null or the empty string (a cell of spaces is not blank)."""
    c = _col(c)
    return c.isNull() | (c == "")


def is_blank_or_space(c) -> Column:
    """True for null, '' or a cell holding only whitespace."""
    c = _col(c)
    return c.isNull() | (strip(c) == "")


@lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str, dict[str, str]]:
    """What is left of each character after decomposition and removal of its marks.

    Characters that become one letter come as two texts for a translation, the few that become several as a map.
    Generated from the Unicode database over all code points, so the table follows the standard instead of a hand list.
    Korean syllables follow a rule of their own, see :func:`_letters_of_syllable`.
    """
    src, dst, several = [], [], {}
    for ch in map(chr, range(0x00C0, 0x110000)):
        if unicodedata.decomposition(ch)[:1] in ("", "<"):  # none, or a compatibility form, which NFD leaves alone
            continue
        base = "".join(x for x in unicodedata.normalize("NFD", ch) if unicodedata.category(x) != "Mn")
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
        elif len(base) > 1:
            several[ch] = base
    return "".join(src), "".join(dst), several


def _letters_of_syllable(syllable: Column) -> Column:
    """The two or three letters of a Korean syllable: 19 initials, 21 vowels and 27 endings in the standard's order."""
    number = F.ascii(syllable) - 0xAC00
    initials, vowels, endings = ("".join(chr(start + i) for i in range(n)) for start, n in ((0x1100, 19), (0x1161, 21), (0x11A8, 27)))
    return F.concat(F.substring(F.lit(initials), F.floor(number / 588).cast("int") + 1, 1),
                    F.substring(F.lit(vowels), F.floor(number % 588 / 28).cast("int") + 1, 1),
                    F.when(number % 28 > 0, F.substring(F.lit(endings), number % 28, 1)).otherwise(""))


def fold(c) -> Column:
    """Matching form of a text: accents removed (NFD minus non-spacing marks), lower case, stripped.

    Null gives ''.  Folding is idempotent.
    """
    src, dst, several = _fold_table()
    text = _col(c)
    letters = F.create_map(*[F.lit(x) for pair in several.items() for x in pair])
    spelled = F.array_join(F.transform(F.split(text, ""), lambda x: F.when(x.between("\uac00", "\ud7a3"), _letters_of_syllable(x))
                                       .otherwise(F.coalesce(F.try_element_at(letters, x), x))), "")
    # no character before U+0370, where Greek begins, becomes several letters
    letters_only = F.when(text.rlike(r"[^\x00-\x{36f}]"), spelled).otherwise(text)
    unmarked = F.regexp_replace(F.translate(letters_only, src, dst), r"\p{Mn}", "")
    # most texts are plain ASCII, a byte per character, and have no marks to remove
    return F.coalesce(strip(F.lower(F.when(F.octet_length(text) == F.length(text), text).otherwise(unmarked))), F.lit(""))


def title_case(c) -> Column:
    """Capitalise every letter that follows a non-letter (or starts the text); lower the rest."""
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(
        F.transform(
            runs,
            lambda r: F.when(
                r.rlike(r"^\p{L}"),
                F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
            ).otherwise(r),
        ),
        "",
    )


def canonical_zone_label(c) -> Column:
    """One upper-case zone label: texts naming a 'zona' are upper-cased, others become
    'ZONA ' plus their last word ('Sector 3' -> 'ZONA 3').  Blank gives null."""
    s = strip(_col(c))
    last_word = F.element_at(F.split(s, r"(?U)\s+"), -1)
    return (
        F.when(s.isNull() | (s == ""), F.lit(None).cast("string"))
        .when(F.lower(s).contains("zona"), F.upper(s))
        .otherwise(F.concat(F.lit("ZONA "), last_word))
    )


def split_items(c, sep: str = ",") -> Column:
    """Comma list to its stripped, non-empty items in order (repeats kept).  Null stays null."""
    items = F.transform(F.split(_col(c), sep), lambda x: strip(x))
    return F.filter(items, lambda x: x != "")


def first_items(items: Column, n: int = 3, sep: str = ", ") -> Column:
    """Join the first ``n`` items of an array for display."""
    return F.array_join(F.slice(items, 1, n), sep)


def classify_keywords(c, rules: list[tuple[str, int]]) -> Column:
    """Code of the first (keyword, code) rule whose keyword occurs in the lower-cased text."""
    low = F.lower(_col(c))
    expr = None
    for keyword, code in rules:
        cond = low.contains(keyword)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(None).cast("int"))


# Strategy keywords and their codes, in the order they are tried.
STRATEGY_RULES = [("seguridad", 1), ("convivencia", 2), ("justicia", 3)]

# Markers that introduce a barrio name in an address, tried in this order, and the
# words that end the captured phrase.  White space includes no-break spaces.
BARRIO_MARKERS = ("barrio", r"brr\.?", r"b\.?")
PHRASE_TAIL = r"(?U)\s+([a-z\s]+?)(?:\s+calle|\s+carrera|\s+diagonal|\s+transversal|$)"


def marker_phrase(folded, marker: str) -> Column:
    """Stripped phrase after the first match of one marker, or null."""
    pattern = marker + PHRASE_TAIL
    folded = _col(folded)
    return F.when(folded.rlike(pattern), strip(F.regexp_extract(folded, pattern, 1)))


def address_phrase(folded) -> Column:
    """Phrase after the first marker (in marker order) that matches the folded address."""
    return F.coalesce(*[marker_phrase(folded, m) for m in BARRIO_MARKERS])


def long_words(folded, min_len: int = 4) -> Column:
    """Whole words of at least ``min_len`` letters a-z, left to right."""
    return F.regexp_extract_all(_col(folded), F.lit(rf"\b([a-z]{{{min_len},}})\b"), 1)
