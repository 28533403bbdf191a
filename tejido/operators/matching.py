"""Barrio gazetteer and the four-stage address matching cascade.

Addresses are free text; the gazetteer is the ordered list of known barrio name keys.
Every stage works on *distinct* folded addresses, so an address repeated on a third of
the rows is matched once, and results are joined back to rows at the end.

Join strategy.  The gazetteer is a dictionary input.  Its size is counted before it is
broadcast; within ``max_broadcast_keys`` the containment stages search each batch of distinct
addresses for every word of the keys at once (:func:`contained_keys`).  Beyond it, the same
stages run as equi-joins on an index of address substrings whose lengths equal some key
length, so no side needs to fit in memory.  The fuzzy stages score distinct probe words
only, after length and shared-character bounds remove pairs that cannot reach
the cutoff; past the broadcast bound their candidate pairs come from an equi-join on rare
character tokens (prefix filtering), which keeps every pair the bounds admit.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tejido.functions.similarity import COUNTED_CHARS, char_counts, gestalt_ratio, length_bound, shared_char_bound
from tejido.functions.text import BARRIO_MARKERS, PHRASE_TAIL, fold, long_words, strip, title_case
from tejido.operators.lookups import bounded_broadcast
from tejido.operators.ordering import add_ordinal
from tejido.sources.tables import published

MAX_BROADCAST_KEYS = 50_000
SEARCH_CELLS = 20_000_000  # words times addresses that a task searches at once; a byte each
COMPARED_CELLS = 500_000  # probes times keys whose characters a task compares at once
PATTERN_CUTOFF = 0.80
TOKEN_CUTOFF = 0.85
METHOD_EXACT, METHOD_PATTERN, METHOD_TOKEN, METHOD_OVERLAP = "Exacto", "Patron", "Aproximado", "Compuesto"


# --------------------------------------------------------------------------- gazetteer
def build_gazetteer(memberships: DataFrame) -> DataFrame:
    """Ordered name keys: ``rank, name, upz, zones``.

    UPZ lists are walked in (parent_rank, pos) order; each entry yields its folded name and
    its plain lower-case name, in that order, and equal keys are one entry.  A key keeps
    the rank of its first appearance and the UPZ of its last.  Zones are the distinct zone
    parents whose folded member name equals the key, in list order (null when none).
    """
    upz = memberships.filter(F.col("kind") == "upz")
    order = (F.col("parent_rank").cast("long") * F.lit(1 << 40) + F.col("pos").cast("long") * 2)
    keys = upz.select(F.explode(F.array(
        F.struct(fold("name").alias("name"), order.alias("ord"), F.col("parent").alias("parent")),
        F.struct(F.lower("name").alias("name"), (order + 1).alias("ord"), F.col("parent").alias("parent")),
    )).alias("k")).select("k.*")
    per_key = keys.groupBy("name").agg(
        F.min("ord").alias("__first"),
        F.max_by("parent", "ord").alias("upz"))
    ranked = add_ordinal(per_key, "__first", "rank", start=1)

    zona = memberships.filter(F.col("kind") == "zona")
    zone_first = (zona.select(fold("name").alias("name"), "parent",
                              (F.col("parent_rank").cast("long") * F.lit(1 << 40) + F.col("pos")).alias("ord"))
                  .groupBy("name", "parent").agg(F.min("ord").alias("ord")))
    zones = zone_first.groupBy("name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ord", "parent"))), lambda s: s["parent"]).alias("zones"))
    return ranked.join(zones, "name", "left").select("rank", "name", "upz", "zones")


def _gazetteer_fits(gazetteer: DataFrame, max_keys: int, fits: bool | None = None) -> bool:
    """Whether the gazetteer may be broadcast: counted here unless the caller already knows."""
    return fits if fits is not None else gazetteer.count() <= max_keys


def spread(df: DataFrame, col: str) -> DataFrame:
    """``df`` hash-spread over the session's shuffle partition count.

    Matching joins every distinct address or probe with every gazetteer key: little data,
    much CPU.  Adaptive execution sizes partitions by bytes and would coalesce such an
    input into one task, so it is spread explicitly.  The hash of a derived expression
    keeps Spark from treating this as a repeat of the aggregate's own partitioning.
    """
    spark = df.sparkSession
    try:
        n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except ValueError:
        n = spark.sparkContext.defaultParallelism
    return df.repartition(n, F.xxhash64(col))


# --------------------------------------------------------------------------- addresses
def folded_addresses(df: DataFrame, address_col: str = "Direccion_Actividad") -> DataFrame:
    """``row_no, a``: the folded address of every row ('' for null or blank)."""
    return df.select("row_no", fold(address_col).alias("a"))


def distinct_addresses(folded: DataFrame) -> DataFrame:
    return folded.filter(F.col("a") != "").select("a").distinct()


def _substring_index(addresses: DataFrame, lengths: list[int]) -> DataFrame:
    """All substrings of each address whose length is one of ``lengths``: ``a, sub``."""
    def of_length(n: int):
        # a one-argument function: transform() would pass the array index as a second one
        return lambda i: F.substring(F.col("a"), i, n)

    arrays = [F.transform(F.sequence(F.lit(1), F.greatest(F.length("a") - L + 1, F.lit(0))), of_length(L))
              for L in lengths]
    subs = F.filter(F.flatten(F.array(*arrays)), lambda s: s != "")
    return addresses.select("a", F.explode(F.array_distinct(subs)).alias("sub"))


def _key_lengths(keys: DataFrame, col: str) -> list[int]:
    return [r[0] for r in keys.select(F.length(col)).distinct().collect()]


# --------------------------------------------------------------------------- stages 1 and 4
def contained_keys(addresses: DataFrame, gazetteer: DataFrame, min_hits: int = 2) -> DataFrame:
    """``a, exact, exact_rank, overlap, overlap_rank``: the smallest-rank keys of both containment stages, for addresses with any.

    Keys share most of their words, so each distinct word is searched for once per batch of addresses.  Only addresses
    that hold all words of a key are searched for the key itself.  The gazetteer goes to every task, as in a broadcast join.
    """
    words = F.filter(F.split("name", r"\s+"), lambda w: w != "")
    keys = gazetteer.filter("name <> ''").select("name", "rank", words.alias("words")).orderBy(F.desc("rank")).collect()
    numbers = {w: i for i, w in enumerate(dict.fromkeys(w for key in keys for w in key["words"]))}
    names, ranks = [key["name"] for key in keys], np.array([key["rank"] for key in keys], np.int64)
    parts = [[numbers[w] for w in key["words"]] for key in keys]
    distinct = list(numbers)

    def search(a: pa.Array) -> pa.RecordBatch:
        held = [pc.match_substring(a, w).to_numpy(zero_copy_only=False).view(np.uint8) for w in distinct]
        exact, overlap = np.full(len(a), -1), np.full(len(a), -1)
        for i, own in enumerate(parts):  # the smallest rank comes last and stays
            hits = np.zeros(len(a), np.int32)
            for word in own:
                hits += held[word]
            if len(own) > 1:
                overlap[hits >= min_hits] = i
            whole = np.flatnonzero(hits == len(own))
            if len(whole):
                exact[whole[pc.match_substring(a.take(pa.array(whole)), names[i]).to_numpy(zero_copy_only=False)]] = i
        found = np.flatnonzero((exact >= 0) | (overlap >= 0))
        columns = [a.take(pa.array(found))]
        for best in (exact[found], overlap[found]):
            at = pa.array(best, mask=best < 0)
            columns += [pa.array(names, pa.string()).take(at), pa.array(ranks).take(at)]
        return pa.RecordBatch.from_arrays(columns, ["a", "exact", "exact_rank", "overlap", "overlap_rank"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(1, SEARCH_CELLS // max(1, len(distinct)))
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                yield search(batch.column(0).slice(start, size))

    return addresses.select("a").mapInArrow(run, "a string, exact string, exact_rank long, overlap string, overlap_rank long")


def exact_pairs(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``a, key, rank``: every gazetteer key contained in the address (plain substring), for gazetteers of any size."""
    g = gazetteer.filter("name <> ''").select(F.col("name").alias("key"), "rank")  # a blank name says nothing
    index = _substring_index(addresses, _key_lengths(g, "key"))
    return index.join(g, index["sub"] == g["key"]).select("a", "key", "rank")


def overlap_pairs(addresses: DataFrame, gazetteer: DataFrame, min_hits: int = 2) -> DataFrame:
    """``a, key, rank``: multi-word keys with ``min_hits`` of their words inside the address, for gazetteers of any size.

    Words are the key split on whitespace; a repeated word counts each time.
    """
    words = F.split(F.col("name"), r"\s+")
    multi = (gazetteer.select(F.col("name").alias("key"), "rank",
                              F.filter(words, lambda w: w != "").alias("words"))
             .filter(F.size("words") >= 2))
    # one row per distinct word of a key, with how often the key repeats it
    kw = (multi.select("key", "rank", F.explode("words").alias("word"))
          .groupBy("key", "rank", "word").agg(F.count(F.lit(1)).alias("times")))
    index = _substring_index(addresses, _key_lengths(kw, "word"))
    found = index.join(kw, index["sub"] == kw["word"])
    return (found.groupBy("a", "key", "rank").agg(F.sum("times").alias("hits"))
            .filter(F.col("hits") >= min_hits).select("a", "key", "rank"))


def match_exact(addresses: DataFrame, gazetteer: DataFrame, max_keys: int = MAX_BROADCAST_KEYS,
                fits: bool | None = None) -> DataFrame:
    """``a, key, rank``: the smallest-rank key contained in the address (plain substring)."""
    if _gazetteer_fits(gazetteer, max_keys, fits):
        return (contained_keys(spread(addresses, "a"), gazetteer).filter("exact is not null")
                .select("a", F.col("exact").alias("key"), F.col("exact_rank").cast(gazetteer.schema["rank"].dataType).alias("rank")))
    return (exact_pairs(addresses, gazetteer)
            .groupBy("a").agg(F.min(F.struct("rank", "key")).alias("m"))
            .select("a", F.col("m.key").alias("key"), F.col("m.rank").alias("rank")))


def match_overlap(addresses: DataFrame, gazetteer: DataFrame, min_hits: int = 2,
                  max_keys: int = MAX_BROADCAST_KEYS, fits: bool | None = None) -> DataFrame:
    """``a, key``: the smallest-rank multi-word key with ``min_hits`` of its words in the address."""
    if _gazetteer_fits(gazetteer, max_keys, fits):
        return (contained_keys(spread(addresses, "a"), gazetteer, min_hits).filter("overlap is not null")
                .select("a", F.col("overlap").alias("key")))
    return (overlap_pairs(addresses, gazetteer, min_hits)
            .groupBy("a").agg(F.min(F.struct("rank", "key")).alias("m"))
            .select("a", F.col("m.key").alias("key")))


# --------------------------------------------------------------------------- stages 2 and 3
def similar_keys(probes: DataFrame, gazetteer: DataFrame, cutoff: float) -> DataFrame:
    """``probe, key, score``: the most similar key per row of ``probes``, if it reaches ``cutoff``.

    The characters that a probe shares with each key are counted for a batch of probes and all keys at once.  Only pairs that
    can reach ``cutoff`` by this count are compared in full.  The gazetteer goes to every task, as in a broadcast join.
    """
    names = [row["name"] for row in gazetteer.select("name").distinct().collect()]
    slots = np.full(128, len(COUNTED_CHARS))  # all other characters share the last one
    slots[[ord(c) for c in COUNTED_CHARS]] = range(len(COUNTED_CHARS))
    width = len(COUNTED_CHARS) + 1

    def counts(texts: list[str]) -> np.ndarray:
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
        text = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
        slot = np.where(codes < 128, slots[np.minimum(codes, 127)], width - 1)
        return np.bincount(text * width + slot, minlength=len(texts) * width).reshape(-1, width).astype(np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, of_keys = SequenceMatcher(autojunk=False), np.ascontiguousarray(counts(names).T)
        key_lengths, size = of_keys.sum(0), max(1, COMPARED_CELLS // max(1, len(names)))
        for batch in batches:
            found = []
            for start in range(0, batch.num_rows, size):
                texts = batch.column(0).slice(start, size).to_pylist()
                own = counts(texts)
                shared = np.zeros((len(texts), len(names)), np.int32)
                for i in np.flatnonzero(own.any(0)):
                    shared += np.minimum(own[:, i, None], of_keys[i])
                near = shared * 2.0 / np.maximum(own.sum(1)[:, None] + key_lengths, 1) >= cutoff
                for at in np.flatnonzero(near.any(1)):
                    matcher.set_seq2(texts[at])
                    best = (0.0, "")
                    for i in np.flatnonzero(near[at]):
                        matcher.set_seq1(names[i])
                        if matcher.quick_ratio() >= cutoff:
                            best = max(best, (matcher.ratio(), names[i]))
                    if best[0] >= cutoff:
                        found.append((texts[at], best[1], best[0]))
            columns = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.float64()))],
                                             ["probe", "key", "score"])

    return probes.select("probe").mapInArrow(run, "probe string, key string, score double")


def best_keys(probes: DataFrame, gazetteer: DataFrame, cutoff: float,
              max_keys: int = MAX_BROADCAST_KEYS, fits: bool | None = None) -> DataFrame:
    """``probe, key, score``: the most similar key per distinct probe, if it reaches ``cutoff``.

    The key is the first sequence of the score.  Ties go to the greatest key.
    """
    distinct = spread(probes.select("probe").distinct(), "probe")
    if _gazetteer_fits(gazetteer, max_keys, fits):
        return similar_keys(distinct, gazetteer, cutoff)
    g = gazetteer.select(F.col("name").alias("key"), char_counts(F.col("name")).alias("kc"))
    # the length bound is checked first; the shared-character bound only for pairs it admits
    bound = F.when(length_bound(F.col("key"), F.col("probe")) >= cutoff,
                   shared_char_bound(F.col("kc"), F.col("pc"), F.col("key"), F.col("probe"))) >= cutoff
    pairs = _prefix_candidates(distinct.withColumn("pc", char_counts(F.col("probe"))), g, cutoff).filter(bound).select("probe", "key")
    scored = pairs.withColumn("score", gestalt_ratio(F.col("key"), F.col("probe"), cutoff))
    return (scored.filter(F.col("score") >= cutoff)
            .groupBy("probe").agg(F.max(F.struct("score", "key")).alias("b"))
            .select("probe", F.col("b.key").alias("key"), F.col("b.score").alias("score")))


def _char_tokens(s: Column) -> Column:
    """The characters of ``s`` as distinct tokens ``c#k`` (k-th occurrence of c), so that the
    multiset of shared characters of two strings is the set intersection of their tokens."""
    chars = F.transform(F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))), lambda i: F.substring(s, i, 1))
    tokens = F.transform(chars, lambda c, i: F.concat(
        c, F.lit("#"), F.size(F.filter(F.slice(chars, 1, i + 1), lambda x: x == c)).cast("string")))
    return F.when(F.length(s) > 0, tokens).otherwise(F.array().cast("array<string>"))


def _prefix_tokens(df: DataFrame, col: str, freq: DataFrame, cutoff: float) -> DataFrame:
    """``col, token`` for the rarest tokens of each string, as many as prefix filtering needs.

    Two strings reach the shared-character bound only if they share at least
    t = cutoff * (la + lb) / 2 tokens; with every string's tokens in one global order
    (rarest first), two such strings share a token within their first len - t + 1.  Each
    side uses the smallest t over the partner lengths the length bound admits, which only
    lengthens its prefix, so no qualifying pair is lost.
    """
    length = F.length(col)
    shortest_partner = F.ceil(length * cutoff / (2 - cutoff) - F.lit(1e-9))
    need = F.ceil((length + shortest_partner) * cutoff / 2 - F.lit(1e-9))
    keep = (length - need + 1).cast("int")
    tokens = df.select(col, keep.alias("__keep"), F.explode(_char_tokens(F.col(col))).alias("token"))
    ranked = tokens.join(bounded_broadcast(freq), "token", "left").withColumn("__f", F.coalesce("n", F.lit(0)))
    order = F.row_number().over(Window.partitionBy(col).orderBy("__f", "token"))
    return ranked.filter(F.col("__keep") > 0).withColumn("__r", order).filter(F.col("__r") <= F.col("__keep")).select(
        col, "token")


def _prefix_candidates(probes: DataFrame, keys: DataFrame, cutoff: float) -> DataFrame:
    """``probe, pc, key, kc`` pairs that share a token of their filtering prefixes.

    An equi-join on rare character tokens, used when the gazetteer is too large to broadcast;
    every pair that can reach ``cutoff`` under the shared-character bound is among them.
    """
    freq = (keys.select(F.explode(_char_tokens(F.col("key"))).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("n")))
    pp = _prefix_tokens(probes.select("probe"), "probe", freq, cutoff)
    kp = _prefix_tokens(keys.select("key"), "key", freq, cutoff)
    pairs = pp.join(kp, "token").select("probe", "key").distinct()
    return pairs.join(probes, "probe").join(keys, "key").select("probe", "pc", "key", "kc")


def pattern_probes(addresses: DataFrame) -> DataFrame:
    """``a, ord, probe``: the phrase after each marker that matches, in marker order.

    A marker whose phrase strips to '' cannot reach any cutoff, so it yields no probe; one
    ``regexp_extract`` per marker decides both whether it matched and what it captured.
    """
    arr = F.array(*[F.struct(F.lit(i).alias("ord"), strip(F.regexp_extract(F.col("a"), m + PHRASE_TAIL, 1)).alias("probe"))
                    for i, m in enumerate(BARRIO_MARKERS)])
    return addresses.select("a", F.explode(arr).alias("p")).select("a", "p.ord", "p.probe").filter("probe <> ''")


def token_probes(addresses: DataFrame) -> DataFrame:
    """``a, ord, probe``: long words of the address with their position."""
    return (addresses.select("a", F.posexplode(long_words(F.col("a"))).alias("ord", "probe")))


def fuzzy_probes(addresses: DataFrame, pattern_stage: int = 1, token_stage: int = 2) -> DataFrame:
    """``a, stage, ord, probe``: pattern phrases and long words of each address in one pass."""
    phrases = [F.struct(F.lit(pattern_stage).alias("stage"), F.lit(i).alias("ord"),
                        strip(F.regexp_extract(F.col("a"), m + PHRASE_TAIL, 1)).alias("probe"))
               for i, m in enumerate(BARRIO_MARKERS)]
    words = F.transform(long_words(F.col("a")), lambda w, i: F.struct(
        F.lit(token_stage).alias("stage"), i.alias("ord"), w.alias("probe")))
    return (addresses.select("a", F.explode(F.concat(F.array(*phrases), words)).alias("p"))
            .select("a", "p.stage", "p.ord", "p.probe").filter("probe <> ''"))


def first_probe_match(probes: DataFrame, gazetteer: DataFrame, cutoff: float,
                      max_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """``a, key, probe, score``: the match of the first probe (by ``ord``) that reaches ``cutoff``."""
    best = best_keys(probes, gazetteer, cutoff, max_keys)
    return (probes.join(best, "probe")
            .groupBy("a").agg(F.min(F.struct("ord", "key", "probe", "score")).alias("m"))
            .select("a", F.col("m.key").alias("key"), F.col("m.probe").alias("probe"),
                    F.col("m.score").alias("score")))


def match_pattern(addresses: DataFrame, gazetteer: DataFrame, cutoff: float = PATTERN_CUTOFF,
                  max_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    return first_probe_match(pattern_probes(addresses), gazetteer, cutoff, max_keys)


def match_token(addresses: DataFrame, gazetteer: DataFrame, cutoff: float = TOKEN_CUTOFF,
                max_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    return first_probe_match(token_probes(addresses), gazetteer, cutoff, max_keys)


# --------------------------------------------------------------------------- cascade
STAGES = (METHOD_EXACT, METHOD_PATTERN, METHOD_TOKEN, METHOD_OVERLAP)


def match_cascade(addresses: DataFrame, gazetteer: DataFrame, max_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """``a, key, method``: the first stage, in order, that matches each address.

    Every stage runs once over all distinct addresses and emits candidate hits tagged
    ``(stage, order within the stage, key)``; one aggregate per address keeps the smallest,
    which is the earliest stage with a hit and, within it, the hit that stage prefers.
    Pattern phrases and long words are scored against the keys in a single pass, each
    distinct probe once, and each stage applies its own cutoff.  Per-address candidates
    are combined map-side before the one shuffle on the address.
    """
    addresses = spread(addresses.select("a"), "a")
    fits = _gazetteer_fits(gazetteer, max_keys)
    probes = published(fuzzy_probes(addresses, pattern_stage=1, token_stage=2), "probes")
    # few probes resemble a key: once these are stored and counted, the probes of all addresses need no shuffle to meet them
    best = bounded_broadcast(published(best_keys(probes.select("probe"), gazetteer, min(PATTERN_CUTOFF, TOKEN_CUTOFF), max_keys, fits),
                                       "similar"))
    cutoff = F.when(F.col("stage") == 1, F.lit(PATTERN_CUTOFF)).otherwise(F.lit(TOKEN_CUTOFF))
    fuzzy = (probes.join(best, "probe").filter(F.col("score") >= cutoff)
             .select("a", F.struct("stage", F.col("ord").cast("long").alias("ord"), "key").alias("h")))

    def hit(stage: int, rank: str, key: str) -> Column:
        return F.struct(F.lit(stage).alias("stage"), F.col(rank).cast("long").alias("ord"), F.col(key).alias("key")).alias("h")

    if fits:  # exact hits are the earlier stage
        contained = contained_keys(addresses, gazetteer).select("a", F.when(
            F.col("exact").isNotNull(), hit(0, "exact_rank", "exact")).otherwise(hit(3, "overlap_rank", "overlap")).alias("h"))
    else:
        contained = (exact_pairs(addresses, gazetteer).select("a", hit(0, "rank", "key"))
                     .unionByName(overlap_pairs(addresses, gazetteer).select("a", hit(3, "rank", "key"))))
    hits = contained.unionByName(fuzzy)
    methods = F.array(*[F.lit(m) for m in STAGES])
    return (hits.groupBy("a").agg(F.min("h").alias("h"))
            .select("a", F.col("h.key").alias("key"), F.element_at(methods, F.col("h.stage") + 1).alias("method")))


MATCH_COLUMNS = ("key", "Barrio_Extraido", "Metodo_Extraccion", "UPZ_Gazetteer", "Zonas_Posibles")


def attach_matches(rows: DataFrame, matches: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``rows`` with ``MATCH_COLUMNS`` in place of their folded address ``a``; unmatched rows carry nulls.

    Blank addresses (null, '' or spaces fold to '') never match and are often the most
    frequent value, so they bypass the join instead of landing in one task.  Any other
    frequent address is one row on the match side; adaptive execution splits its rows
    on the row side across tasks (skew join).
    """
    g = gazetteer.select(F.col("name").alias("key"), F.col("upz").alias("UPZ_Gazetteer"),
                         F.array_join("zones", ", ").alias("Zonas_Posibles"))
    found = matches.join(bounded_broadcast(g, MAX_BROADCAST_KEYS), "key", "left").select(
        "a", "key", title_case(F.col("key")).alias("Barrio_Extraido"), F.col("method").alias("Metodo_Extraccion"),
        "UPZ_Gazetteer", "Zonas_Posibles")
    blank = rows.filter(F.col("a") == "").withColumns({c: F.lit(None).cast("string") for c in MATCH_COLUMNS})
    joined = rows.filter(F.col("a") != "").join(found, "a", "left")
    return joined.unionByName(blank).drop("a")


def with_matches(df: DataFrame, memberships: DataFrame, address_col: str = "Direccion_Actividad",
                 max_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """``df`` with the ``MATCH_COLUMNS`` of its addresses: each distinct address is matched once and joined once.

    Matches are stored before they are joined, so a caller that reads the result several times does not match again.
    """
    return with_address_matches(df.withColumn("a", fold(address_col)), memberships, max_keys)


def with_address_matches(rows: DataFrame, memberships: DataFrame, max_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """:func:`with_matches` for rows that carry their folded address ``a``, which is dropped."""
    gaz = published(build_gazetteer(memberships), "gazetteer")
    return attach_matches(rows, published(match_cascade(distinct_addresses(rows), gaz, max_keys), "matches"), gaz)


def barrio_matches(df: DataFrame, memberships: DataFrame, address_col: str = "Direccion_Actividad",
                   max_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Whole cascade from activity rows and membership lists to one match row per row_no."""
    return with_matches(df.select("row_no", address_col), memberships, address_col, max_keys).drop(address_col)
