"""Replaces personal data and secrets with keyed surrogates of the same kind and format.

Found are e-mail addresses, phone numbers, payment cards, national id and account numbers, IP addresses, access keys, tokens and
passwords after their label, and names after a title with all other mentions of them in the text.  Each is put through a keyed permutation of the strings of its own format, so that

- the same value gets the same surrogate in every document (references stay intact),
- different values never share one (a permutation cannot merge them), none is its own surrogate, and
- lengths, letter cases, separators, scripts, check digits and name endings (which carry gender) stay as they were.

A surrogate that happens to occur in the text already, or equals another found value, is permuted again.  Texts
without anything found come back unchanged; a null text stays null.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TITLES = {"Mr", "Mrs", "Ms", "Miss", "Mx", "Dr", "Prof", "Professor", "Doctor", "Sir", "Lady", "Lord", "Rev",
          "Herr", "Herrn", "Frau", "Doktor", "Señor", "Señora", "Señorita", "Sr", "Sra", "Srta", "Dra", "Don", "Doña", "Doctora",
          "Profesor", "Profesora", "Monsieur", "Madame", "Mademoiselle", "Mme", "Mlle", "Docteur", "Professeur", "Signor", "Signora",
          "Г-н", "Г-жа", "Господин", "Госпожа", "Доктор", "Профессор", "Κύριος", "Κυρία", "السيد", "السيدة", "الدكتور", "الدكتورة"}
#: Vowel signs and accents that stand as characters of their own within words.
_MARKS = "".join(c for c in map(chr, range(0x300, 0xFE30)) if unicodedata.category(c) in ("Mn", "Mc"))
_PARTICLES = ("van", "von", "der", "den", "de", "del", "della", "di", "da", "du", "la", "el", "al", "bin", "ben")
#: A word of a name: up to four characters where words are not set apart, else capitalised or of a script without cases.
_NAME = rf"(?:[\u3400-\u9fff\uac00-\ud7a3]{{2,4}}|[^\W\d_a-z](?:['’][^\W\d_a-z])?[\w{_MARKS}]+(?:-[\w{_MARKS}]+)*)"
_KINDS = {
    "email": r"(?<![\w.+%-])[\w.+%-]++@[\w-]+(?:\.[\w-]+)+",
    # between quotes anything, else what no word or piece of code looks like: six characters or more, with a digit
    "secret": r"""(?<=")(?:[^\w"\n]|_)*+[^\W_][^"\n]*+(?=")|(?<=')(?:[^\w'\n]|_)*+[^\W_][^'\n]*+(?=')"""
              r"""|(?<!["'])(?=[^\s\d&;,"'()\[\]{}]*+\d)[^\s&;,"'()\[\]{}]{6,}+(?![(\[])""",
    "key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b|\b(?:ghp|gho|sk|pk)[_-][A-Za-z0-9_-]{20,}",
    "hex": r"\b(?=[a-f]*[0-9])[0-9a-f]{32,}\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\d-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?![\d-])",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)"
             r"|(?<![\d-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d-])|(?<![\d.-])0\d(?:[ .]\d\d){4}(?![\d-])",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "name": rf"{_NAME}(?:(?: [^\W\d_a-z]\.)?(?: (?:{'|'.join(_PARTICLES)}))* {_NAME})?",
}
#: What stands before a value and is not part of it.
_BEFORE = {
    "secret": r"""(?i:password|passwd|passphrase|passcode|pwd|secret|token|(?:api|access|private|secret)[ _-]?key)["'`]?\s*(?:=>|:=|[:=])\s*["'`]?""",
    "name": rf"\b(?:(?:{'|'.join(sorted(TITLES, key=len, reverse=True))})\.? )+",
}
_FIND = re.compile("|".join(f"{_BEFORE.get(k, '')}(?P<{k}>{p.replace(chr(92) + '1', '(?P=gap)').replace('([ -]?)', '(?P<gap>[ -]?)')})"
                            for k, p in _KINDS.items()))
_WORTH_A_LOOK = re.compile(rf"[0-9@:=]|\b(?:{'|'.join(TITLES)})\b")
_WORD = re.compile(rf"[^\W\d_][\w{_MARKS}]+")
#: Letters that stand for each other: vowels and consonants of a script, by case.
_ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "áéíóúàèêôöüä",
              "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "ёйъьіїєґў", "ЁЙЪЫЬІЇЄҐЎ")


def _alphabets() -> dict[str, str]:
    """The alphabet of every letter and digit: one of ``_ALPHABETS``, or all others of its script, case and run of 256 characters."""
    found = {c: a for a in _ALPHABETS for c in a}
    groups: dict[tuple, list[str]] = {}
    for c in map(chr, range(0x32400)):
        kind = unicodedata.category(c)
        if c not in found and (kind[0] == "L" or kind == "Nd"):
            groups.setdefault((unicodedata.name(c, "").split(" ")[0], kind, ord(c) >> 8), []).append(c)
    alone = [c for g in groups.values() if len(g) == 1 for c in g]
    for group in ["".join(alone), *("".join(g) for g in groups.values() if len(g) > 1)]:
        found.update(dict.fromkeys(group, group))
    return found


_ALPHABET_OF = _alphabets()


def _number(key: bytes, *parts: object) -> int:
    data = "\x1f".join(map(str, parts)).encode("utf-8", "surrogatepass")
    return int.from_bytes(hashlib.blake2b(data, key=key, digest_size=16).digest(), "big")


def _shuffle_number(value: int, low: int, high: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of ``0 .. low * high - 1`` that moves every number.

    Six Feistel steps on a quotient and a remainder, a shift that is never zero, and the same steps back.
    """
    a, b = divmod(value, low)
    for step in range(3):
        a = (a + _number(key, tweak, step, "a", b)) % high
        b = (b + _number(key, tweak, step, "b", a)) % low
    size = low * high
    a, b = divmod((a * low + b + 1 + _number(key, tweak, "shift") % (size - 1)) % size, low)
    for step in (2, 1, 0):
        b = (b - _number(key, tweak, step, "b", a)) % low
        a = (a - _number(key, tweak, step, "a", b)) % high
    return a * low + b


def _moved(own: list[int], sign: int, base: int, key: bytes, tweak: str, *parts: object) -> list[int]:
    """``own`` with a keyed number added to each of its numbers, or taken off, modulo ``base``."""
    data = "\x1f".join([tweak, *map(str, parts)]).encode("utf-8", "surrogatepass")
    stream = memoryview(hashlib.shake_256(key + data).digest(4 * len(own))).cast("I")
    return [(x + sign * y) % base for x, y in zip(own, stream)]


def _shuffle_places(value: list[int], base: int, key: bytes, tweak: str) -> list[int]:
    """A keyed permutation of all lists of ``len(value)`` numbers below ``base`` that moves every list.

    Four Feistel steps between two halves, a shift that always moves the first place, and the same steps back.
    """
    half = len(value) // 2
    a, b = value[:half], value[half:]
    for step in range(2):
        a = _moved(a, 1, base, key, tweak, step, "a", b)
        b = _moved(b, 1, base, key, tweak, step, "b", a)
    first, *others = a + b
    (shift,) = _moved([0], 1, base - 1, key, tweak, "first")
    value = [(first + 1 + shift) % base, *_moved(others, 1, base, key, tweak, "others")]
    a, b = value[:half], value[half:]
    for step in (1, 0):
        b = _moved(b, -1, base, key, tweak, step, "b", a)
        a = _moved(a, -1, base, key, tweak, step, "a", b)
    return a + b


def permute(text: str, key: bytes, tweak: str, alphabets: dict[str, str] = _ALPHABET_OF) -> str:
    """``text`` with the letters and digits of each alphabet replaced; everything else and all places stay."""
    own = [alphabets.get(c) for c in text]
    parts = {a: "".join(c for c, of in zip(text, own) if of == a) for a in dict.fromkeys(own) if a}
    number = {a: chr(i) for i, a in enumerate(parts)}
    form = "".join(number[a] if a else c for c, a in zip(text, own))
    for alphabet, part in parts.items():
        place = {c: i for i, c in enumerate(alphabet)}
        others = "\x1f".join(p for a, p in parts.items() if a != alphabet)
        value = _shuffle_places([place[c] for c in part], len(alphabet), key, f"{tweak}\x1f{form}\x1f{others}")
        parts[alphabet] = "".join(map(alphabet.__getitem__, value))
    rest = {a: iter(part) for a, part in parts.items()}
    return "".join(next(rest[a]) if a else c for c, a in zip(text, own))


def _luhn(digits: str) -> int:
    """The check digit that follows ``digits``."""
    total = sum(sum(divmod(int(d) * 2, 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _card(value: str, key: bytes) -> str:
    plain = re.sub(r"\D", "", value)
    if _luhn(plain[:-1]) != int(plain[-1]):
        new = permute(plain, key, "number")
        while _luhn(new[:-1]) == int(new[-1]):
            new = permute(new, key, "number")
    else:
        new = plain[0] + permute(plain[1:-1], key, "card" + plain[0])
        new += str(_luhn(new))
    digits = iter(new)
    return re.sub(r"\d", lambda _: next(digits), value)


def _email(value: str, key: bytes) -> str:
    known, _, top = value.rpartition(".")
    return f"{permute(known, key, 'email' + top)}.{top}"


def _ip(value: str, key: bytes) -> str:
    number = int.from_bytes(bytes(map(int, value.split("."))), "big")
    return ".".join(map(str, _shuffle_number(number, 1 << 16, 1 << 16, key, "ip").to_bytes(4, "big")))


def _phone(value: str, key: bytes) -> str:
    country = re.match(r"(?:\+\d{1,3}(?=[ .(-])|0(?=\d[ .]))?\D*", value)[0]
    return country + permute(value[len(country):], key, "phone" + country)


def _name(word: str, key: bytes) -> str:
    # the last letter carries gender, but not in scripts that write syllables or whole words
    end = word[-1] if len(word) > 2 and word[-1] < "\u3000" else ""
    return permute(word[:len(word) - len(end)], key, "name" + end) + end


_HEX = dict.fromkeys("0123456789abcdef", "0123456789abcdef")
_UPPER_HEX = dict.fromkeys("0123456789ABCDEF", "0123456789ABCDEF")
_SURROGATE: dict[str, Callable[[str, bytes], str]] = {
    "email": _email, "ip": _ip, "card": _card, "phone": _phone, "name": _name,
    "hex": lambda v, key: permute(v, key, "hex", _HEX),
    "secret": lambda v, key: permute(v, key, "secret", next((h for h in (_HEX, _UPPER_HEX) if not v.isdigit() and set(v) <= set(h)), _ALPHABET_OF)),
    "key": lambda v, key: v[:4] + permute(v[4:], key, "key" + v[:4]),
    "iban": lambda v, key: v[:2] + permute(v[2:], key, "iban" + v[:2]),
    "ssn": lambda v, key: permute(v, key, "ssn"),
}


def _kind(match: re.Match) -> str:
    """The kind found; a labelled secret that has a format of its own is of that kind, as it is without its label."""
    kind = "card" if match.lastgroup == "gap" else match.lastgroup
    own = _FIND.fullmatch(match[kind]) if kind == "secret" else None
    return _kind(own) if own and own.start(own.lastgroup) == 0 else kind


def _words(name: str) -> list[str]:
    return [w for w in _WORD.findall(name) if w not in _PARTICLES]


def _found(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all personal data and secrets, in order."""
    found = [(*m.span("card" if m.lastgroup == "gap" else m.lastgroup), _kind(m)) for m in _FIND.finditer(text)]
    again = {w for a, b, kind in found if kind == "name" for w in _words(text[a:b])}
    # a secret that no ordinary word equals
    again |= {text[a:b] for a, b, kind in found if kind == "secret" and b - a > 5 and re.search(r"\d", text[a:b])}
    if not again:
        return found
    one = "|".join(re.escape(w) if w[0] >= "\u3000" else rf"(?<![\w{_MARKS}]){re.escape(w)}(?![\w{_MARKS}])"
                   for w in sorted(again, key=lambda w: (-len(w), w)))
    secrets = again - {w for a, b, kind in found if kind == "name" for w in _words(text[a:b])}
    mention, out, at = re.compile(one), [], 0
    for a, b, kind in [*found, (len(text), len(text), "")]:
        out += [(*m.span(), "secret" if m[0] in secrets else "name") for m in mention.finditer(text, at, a)]
        out.append((a, b, kind))
        at = b
    return out[:-1]


def replace_private(text: str | None, key: bytes) -> tuple[str | None, list[str]]:
    """``text`` with surrogates, and the kind of each thing replaced, in order."""
    if not text or not _WORTH_A_LOOK.search(text):
        return text, []
    found = _found(text)
    if not found:
        return text, []
    values = {(kind, v) for a, b, kind in found for v in (_words(text[a:b]) if kind == "name" else [text[a:b]])}
    new: dict[tuple[str, str], str] = {}
    for kind, value in sorted(values):
        first = other = _SURROGATE[kind](value, key)
        for _ in range(100):
            if other not in text and other not in new.values():
                break
            other = _SURROGATE[kind](other, key)
        else:
            other = first  # short strings may have no free surrogate
        new[kind, value] = other
    parts, at = [], 0
    for a, b, kind in found:
        own = text[a:b]
        # each word of a name has its own surrogate, so that it can be mentioned alone
        parts += (text[at:a], _WORD.sub(lambda m: new.get(("name", m[0]), m[0]), own) if kind == "name" else new[kind, own])
        at = b
    return "".join([*parts, text[at:]]), [kind for *_, kind in found]


def with_surrogates(docs: DataFrame, key: str, text_col: str = "text", kinds_col: str | None = None) -> DataFrame:
    """``docs`` with ``text_col`` replaced; with ``kinds_col``, also the kinds of what was replaced in each text."""
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()

    @F.pandas_udf("text string, kinds array<string>")
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([replace_private(t, secret) for t in texts], columns=["text", "kinds"])

    # one struct column, so that both fields come from one call
    changed = docs.select(*(F.col(c) for c in docs.columns), run(F.col(text_col).cast("string")).alias("__changed"))
    names = [F.col("__changed.text").alias(c) if c == text_col else F.col(c) for c in docs.columns]
    return changed.select(*names, *([F.col("__changed.kinds").alias(kinds_col)] if kinds_col else []))
