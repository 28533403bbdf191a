"""Document fingerprints from spot signatures.

Common words (short ones, and the longer ones in ``COMMON``) mark spots in a text: the common word and the two
content words that follow make one signature.  Prose is full of such spots while menus and tables have few, and an
edit changes only the signatures around it.  The fingerprint is the set of a text's signatures; two fingerprints are as like as
their sets overlap (Jaccard).

Where no common word marked any of the last ``GAP`` content words, as in lists of long words, each content word starts a signature of
its own, so that no part of a text goes unseen.  A text without content words gets a single signature of all its
words, so that empty and null texts share a fingerprint.  Only DataFrame functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tejido.llm.shared import stored

SHORT = 3  # words of up to this many letters are common in alphabetic scripts
GAP = 5
COMMON = ("with", "that", "this", "from", "have", "were", "they", "their", "which", "when",
          "dans", "pour", "avec", "sont", "cette", "nous", "para", "como", "pero", "esta", "este",
          "nicht", "eine", "einer", "einem", "einen", "auch", "sich", "wird", "sind")
PUNCTUATION = "\t\n\v\f\r.,;:!?\"()"


def _is_common(word: Column) -> Column:
    # letters of alphabets take one or two bytes; three-byte characters are often words or syllables
    size, letters = F.octet_length(word), F.char_length(word)
    return (size <= SHORT) | ((letters <= SHORT) & (size <= 2 * letters)) | word.isin(*COMMON)


def with_signatures(df: DataFrame, text: str, out: str) -> DataFrame:
    """``df`` with ``out``: the sorted distinct signatures (32-bit hashes) of column ``text``."""
    plain = F.lower(F.coalesce(F.col(text).cast("string"), F.lit("")))
    for char in PUNCTUATION:
        plain = F.replace(plain, F.lit(char), F.lit(" "))
    # runs of spaces become one: see how tab and line feed pair up around each
    single = F.replace(F.replace(F.trim(plain), F.lit(" "), F.lit("\t\n")), F.lit("\n\t"), F.lit(""))
    words, content, marked = f"__{out}_words", f"__{out}_content", f"__{out}_marked"
    df = df.withColumn(words, F.split(F.replace(single, F.lit("\t\n"), F.lit(" ")), " "))
    before = F.transform(F.col(words), lambda w, i: F.struct(
        w.alias("word"), F.coalesce(F.get(F.col(words), i - 1), F.lit("")).alias("mark")))
    df = df.withColumn(content, F.filter(before, lambda s: ~_is_common(s["word"])))
    df = df.withColumn(marked, F.transform(F.col(content), lambda s: (s["mark"] != "") & _is_common(s["mark"])))

    def last(i: Column) -> Column:
        return F.slice(F.col(marked), F.greatest(i - GAP + 1, F.lit(1)), F.least(i, F.lit(GAP)))

    found = F.transform(F.col(content), lambda s, i: F.when(
        F.get(F.col(marked), i) | ~F.exists(last(i), lambda m: m),
        F.hash(F.when(F.get(F.col(marked), i), s["mark"]), s["word"], F.get(F.col(content), i + 1)["word"])))
    found = F.array_sort(F.array_distinct(F.array_compact(found)))
    return (df.withColumn(out, F.when(F.size(content) > 0, found).otherwise(F.array(F.hash(words))))
            .drop(words, content, marked))


def as_text(signatures: str) -> Column:
    """A fingerprint as a string: its signatures in hexadecimal, in order."""
    return F.array_join(F.transform(signatures, lambda s: F.hex(s.cast("long").bitwiseAND(0xFFFFFFFF))), " ")


def likeness(a: str, b: str) -> Column:
    """Jaccard similarity of two signature sets, 0 to 1."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def near_pairs(prints: DataFrame, signatures: str = "signatures", id_col: str = "doc_id",
               least: float = 0.8) -> DataFrame:
    """``(a, b, likeness)``: ids of different fingerprints that are at least ``least`` alike; ``a`` names the smaller id.

    Equal fingerprints are one class, named by its smallest id.  Sets are partitioned by length so that near sets
    lie in the same or the next partition, and within one they must share one of their rarest signatures (as many as
    ``1 - least`` of the set, and one more).  Pairs whose lengths rule the likeness out are pruned before the exact comparison.
    """
    classes = stored(prints.groupBy(F.col(signatures).alias("set")).agg(F.min(id_col).alias("id")), "classes")
    spots = classes.select("id", F.size("set").alias("n"), F.explode("set").alias("spot"))
    often = spots.groupBy("spot").agg(F.count("*").alias("often"))
    ranked = (spots.join(often, "spot").groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("often", "spot"))).alias("by"))
              .withColumn("part", F.floor(F.log("n") / -math.log(least) + 1e-9)))
    keep = F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1
    rare = stored(ranked.select("id", "n", "part", F.explode(F.slice("by", 1, keep.cast("int"))["spot"]).alias("spot")), "rare")
    left = rare.select(F.col("id").alias("a"), F.col("n").alias("na"), "spot",
                       F.explode(F.array(F.col("part"), F.col("part") + 1)).alias("part"), F.col("part").alias("own"))
    right = rare.select(F.col("id").alias("b"), F.col("n").alias("nb"), "spot", "part")
    found = (left.join(right, ["spot", "part"])
             .where((F.col("own") < F.col("part")) | (F.col("a") < F.col("b")))
             .where((F.least("na", "nb") >= F.greatest("na", "nb") * least - 1e-9) & (F.col("a") != F.col("b")))
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    one, two = (classes.select(F.col("id").alias(k), F.col("set").alias(f"set_{k}")) for k in "ab")
    return (found.join(one, "a").join(two, "b").withColumn("likeness", likeness("set_a", "set_b"))
            .where(F.col("likeness") >= least).select("a", "b", "likeness"))
