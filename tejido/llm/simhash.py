"""SimHash near-duplicates: fingerprints of word shingles, linked at a few differing bits.

Fingerprint: ASCII capitals lower-cased, words split at ASCII white space, runs of ``shingle`` words
joined by a space and hashed (XXH64, seed 42); a bit is set when more than half of the hashes set it.
A text with fewer words is one shingle; a text without words, or a null one, has fingerprint zero and links
like any other.

Links: equal fingerprints are one class from the start, so copies never meet in a join.  A fingerprint is
cut into ``max_bits + 3`` blocks.  Two that differ in at most ``max_bits`` bits agree on at least three whole blocks,
so classes are grouped by every choice of three blocks (32 of 64 bits for three differing bits) and compared
by exact Hamming distance within a group.  A group above ``GROUP`` members is cut again by blocks of its
free bits, by the same argument without losing a pair, until groups are small.  Each group passes on a
spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tejido.llm.shared import connected_components, local_forest, stored

GROUP = 4096  # members compared with each other in one task
COMPARED = 20_000_000  # comparisons held in memory at once
PIECE = 100_000  # shingles whose bits are counted at once


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of one text, as an unsigned 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), PIECE):
        ones += np.unpackbits(hashes[at:at + PIECE].view(np.uint8)).reshape(-1, 64).sum(0, np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fp)``: the fingerprint of every row as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    plain = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return plain.mapInArrow(run, f"doc_id {plain.schema['doc_id'].dataType.simpleString()}, fp long")


def _blocks(free: int, parts: int) -> list[int]:
    """The set bits of ``free`` dealt into ``parts`` masks of nearly equal size."""
    bits = [1 << i for i in range(64) if free >> i & 1]
    return [sum(bits[len(bits) * i // parts:len(bits) * (i + 1) // parts]) for i in range(parts)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _forests(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            sizes = np.diff(lists.offsets.to_numpy()).astype(np.int64)
            work = np.cumsum(sizes**2) // COMPARED
            cuts = [0, *(np.flatnonzero(np.diff(work)) + 1).tolist(), len(sizes)]
            for a, b in zip(cuts, cuts[1:]):
                if b == a:
                    continue
                fp = lists[a:b].flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                group = np.repeat(np.arange(b - a), sizes[a:b])
                left, right = [], []
                for step in range(1, int(sizes[a:b].max())):
                    near = np.flatnonzero((group[step:] == group[:-step])
                                          & (np.bitwise_count(fp[step:] ^ fp[:-step]) <= max_bits))
                    left.append(near)
                    right.append(near + step)
                label = local_forest(len(fp), np.concatenate(left), np.concatenate(right))
                own = np.flatnonzero(label != np.arange(len(fp)))
                signed = fp.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(signed[label[own]]), pa.array(signed[own])], ["a", "b"])
    return run


def close_links(classes: DataFrame, max_bits: int, group: int = GROUP) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the distinct ``fp`` connected by pairs within ``max_bits`` bits."""
    whole = (1 << 64) - 1
    masks = [sum(m) for m in combinations(_blocks(whole, max_bits + 3), 3)]
    rows = classes.select("fp", F.explode(F.array([F.lit(_signed(m)) for m in masks])).alias("mask"))
    links = None
    while True:
        keyed = rows.withColumn("value", F.col("fp").bitwiseAND(F.col("mask")))
        large = stored(keyed.groupBy("mask", "value").count().where(F.col("count") > group)
                       .select("mask", "value"), "large-groups")
        done = large.isEmpty()
        small = keyed if done else keyed.join(large, ["mask", "value"], "left_anti")
        found = (small.groupBy("mask", "value").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
                 .select("fps").mapInArrow(_forests(max_bits), "a long, b long"))
        links = found if links is None else links.union(found)
        if done:
            return links
        finer = {m: [m | part for part in _blocks(whole & ~m, max_bits + 1)] for m in masks}
        masks = sorted({m for parts in finer.values() for m in parts})
        choice = F.create_map([x for m, parts in finer.items()
                               for x in (F.lit(_signed(m)), F.array([F.lit(_signed(p)) for p in parts]))])
        rows = keyed.join(large, ["mask", "value"], "left_semi").select("fp", F.explode(choice[F.col("mask")]).alias("mask"))


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(doc_id, fp, component_id)`` per row: ``component_id`` is the smallest id reachable over links.

    Repeated ids keep a row each; null ids take part but never name a group unless it has no other.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    classes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "classes")
    members = stored(connected_components(close_links(classes, max_bits)), "members")
    placed = stored(classes.join(members, classes["fp"] == members["node"], "left")
                    .select("fp", "first_id", F.coalesce("component", "fp").alias("component")), "placed")
    names = stored(placed.groupBy("component").agg(F.min("first_id").alias("component_id")), "names")
    named = stored(placed.join(names, "component").select("fp", "component_id"), "named")
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def one_per_group(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose group is named by another document's id; ids are unique in ``docs``."""
    others = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("__other"))
    return docs.join(others, F.col(id_col) == F.col("__other"), "left_anti")
