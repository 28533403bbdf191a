"""Gestalt (Ratcliff-Obershelp) similarity as an Arrow-batched pandas UDF.

The score is ``2M / (len(a) + len(b))`` where M counts characters in matching blocks
found by taking the longest common block (leftmost in ``a`` on ties) and recursing on
both sides.  Python's ``difflib.SequenceMatcher`` computes exactly this, so the UDF wraps
it.  Pairs are pruned before the full match with the two bounds difflib itself uses, both
computed in the JVM: a length bound (:func:`length_bound`), then a shared-character bound
(:func:`shared_char_bound`) over per-string character counts (:func:`char_counts`) that
are computed once per distinct string, not per pair.  Neither bound can fall below the
score, so pruning loses no match; on address words it leaves about 2% of the pairs for
Python.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def _make_udf():
    # defined inside a function so it is shipped to executors by value, needing no package there
    def ratios(a: pd.Series, b: pd.Series, cutoff: pd.Series) -> pd.Series:
        from difflib import SequenceMatcher

        import pandas

        matcher = SequenceMatcher(autojunk=False)  # else frequent characters of long texts are ignored
        out, last = [], None
        for x, y, c in zip(a, b, cutoff):
            if y != last:
                # the index of the second sequence is reused while consecutive pairs share it
                matcher.set_seq2(y)
                last = y
            matcher.set_seq1(x)
            out.append(matcher.ratio() if matcher.quick_ratio() >= c else 0.0)
        return pandas.Series(out, dtype="float64")

    # marked nondeterministic only so the optimizer never pushes a filter on the score below
    # the cheap length bound, which would run the UDF on every pair
    return pandas_udf(ratios, "double").asNondeterministic()


_UDF = []


def gestalt_ratio(a: Column, b: Column, cutoff: float = 0.0) -> Column:
    """Similarity of ``a`` (first sequence) and ``b`` per row, computed in Arrow batches.

    Pairs whose shared-character bound is below ``cutoff`` score 0 without the full match.
    """
    if not _UDF:
        _UDF.append(_make_udf())
    return _UDF[0](a, b, F.lit(float(cutoff)))


def length_bound(a: Column, b: Column) -> Column:
    """Upper bound of the score from lengths alone: 2 * min / (len a + len b)."""
    la, lb = F.length(a), F.length(b)
    return F.when(la + lb > 0, F.least(la, lb) * 2.0 / (la + lb)).otherwise(F.lit(0.0))


# Characters counted one by one in :func:`char_counts`; every other character shares one
# last slot, which can only overstate the shared count and so keeps the bound valid.
COUNTED_CHARS = "abcdefghijklmnopqrstuvwxyz0123456789 "


def char_counts(s: Column) -> Column:
    """Array of occurrence counts of each :data:`COUNTED_CHARS` character, then of all others."""
    counts = F.transform(F.array(*[F.lit(ch) for ch in COUNTED_CHARS]),
                         lambda ch: F.length(s) - F.length(F.replace(s, ch, F.lit(""))))
    counted = F.aggregate(counts, F.lit(0), lambda acc, x: acc + x)
    return F.concat(counts, F.array(F.length(s) - counted))


def shared_char_bound(counts_a: Column, counts_b: Column, a: Column, b: Column) -> Column:
    """Upper bound of the score from shared characters: 2 * sum(min counts) / (len a + len b).

    This is difflib's ``quick_ratio``, evaluated on the JVM from :func:`char_counts` arrays.
    """
    shared = F.aggregate(F.zip_with(counts_a, counts_b, lambda x, y: F.least(x, y)), F.lit(0),
                         lambda acc, x: acc + x)
    total = F.length(a) + F.length(b)
    return F.when(total > 0, shared * 2.0 / total).otherwise(F.lit(0.0))
