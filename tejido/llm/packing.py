"""Packing tokenized documents into training sequences by cutting-stock column generation.

Documents are cut every ``size`` tokens; full pieces fill a sequence each.  The pieces that remain are
counted by length class (lengths rounded up to a multiple of ``width``).  How to fill sequences with
them is the cutting-stock problem: a linear program over patterns (which classes share a sequence),
where a knapsack dynamic program over the classes' prices finds the next pattern worth adding.  The
program sees the length histogram only, at most ``size / width`` numbers, so its cost does not grow with
the corpus.  Its solution is rounded down, the few pieces left over are packed best-fit, and each
pattern's places are given to the documents of a class by their rank.

Every task numbers the pieces it cuts; small per-task counts turn these into ranks, so no class, however
common its length, meets in one task.  A sequence is at most ``size`` short pieces, the only group that
is ever sorted.  Null texts are empty documents (the end id alone).  Repeated ids stay separate documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tejido.llm.shared import offsets_by_part, stored
from tejido.llm.tokens import in_slices, word_encoder

SIZE = 4096
WIDTH = 16
GAP = 1e-3  # how far above the best possible number of sequences the linear program may stop


def best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Knapsack: the classes (class ``i`` is ``i + 1`` wide) of highest total price within ``capacity``."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        n = min(room, len(prices))
        values = prices[:n] + best[room - 1::-1][:n]
        i = int(values.argmax())
        if values[i] > best[room - 1]:
            best[room], last[room] = values[i], i + 1
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(len(prices)), capacity
    while room > 0:
        if last[room]:
            pattern[last[room] - 1] += 1
            room -= last[room]
        else:
            room -= 1
    return float(best[capacity]), pattern


def solve_patterns(counts: np.ndarray, capacity: int, gap: float = GAP) -> tuple[np.ndarray, np.ndarray]:
    """Column generation by the revised simplex method: ``(patterns, uses)`` that cover ``counts`` exactly.

    Starts from patterns of one class each.  Stops when no pattern prices above ``1 + gap``; by
    then the total is within that share of the linear optimum.
    """
    rows = np.flatnonzero(counts)
    m = len(rows)
    basis = np.diag([float(capacity // (r + 1)) for r in rows])
    inverse = np.diag(1 / np.diag(basis)) if m else basis
    uses = inverse @ counts[rows]
    for step in range(40 * m):
        prices = np.zeros(len(counts))
        prices[rows] = inverse.sum(0)
        value, pattern = best_pattern(prices, capacity)
        if value <= 1 + gap:
            break
        change = inverse @ pattern[rows]
        ratios = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        basis[:, out] = pattern[rows]
        if step % 100 == 99:  # afresh, before rounding errors add up
            inverse = np.linalg.inv(basis)
            uses = np.maximum(inverse @ counts[rows], 0)
        else:
            uses = np.maximum(uses - change * ratios[out], 0)
            uses[out] = ratios[out]
            pivot = inverse[out] / change[out]
            inverse -= np.outer(change, pivot)
            inverse[out] = pivot
    patterns = np.zeros((m, len(counts)), int)
    patterns[:, rows] = np.rint(basis.T)
    return patterns, uses


def plan(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Whole patterns and how often each is used; together they hold at least every piece."""
    patterns, uses = solve_patterns(counts, capacity)
    whole = np.floor(uses + 1e-9).astype(int)
    left = counts - whole @ patterns if len(patterns) else counts.copy()
    bins: list[np.ndarray] = []
    room = np.zeros(0, int)
    for i in np.flatnonzero(left > 0)[::-1]:
        for _ in range(int(left[i])):
            fits = np.flatnonzero(room >= i + 1)
            if len(fits):
                at = int(fits[room[fits].argmin()])
            else:
                at, room = len(bins), np.append(room, capacity)
                bins.append(np.zeros(len(counts), int))
            bins[at][i] += 1
            room[at] -= i + 1
    used = whole > 0
    return (np.concatenate([patterns[used], np.array(bins, int).reshape(-1, len(counts))]),
            np.concatenate([whole[used], np.ones(len(bins), int)]))


class Places:
    """The sequence of the piece of a given rank within its class."""

    def __init__(self, patterns: np.ndarray, uses: np.ndarray):
        first = np.cumsum(uses) - uses
        self.by_class = []
        for i in range(patterns.shape[1]):
            own = np.flatnonzero(patterns[:, i])
            slots = patterns[own, i] * uses[own]
            self.by_class.append((np.cumsum(slots) - slots, patterns[own, i], first[own]))

    def sequence(self, cls: np.ndarray, rank: np.ndarray) -> np.ndarray:
        out = np.zeros(len(cls), np.int64)
        for i in np.unique(cls):
            at = cls == i
            starts, each, first = self.by_class[i]
            which = np.searchsorted(starts, rank[at], "right") - 1
            out[at] = first[which] + (rank[at] - starts[which]) // each[which]
        return out


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int = SIZE, width: int = WIDTH,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every document, cut it every ``size`` tokens and number the pieces of each length class per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(-(-size // width), np.int64)
        for batch in in_slices(batches, 1):
            ids, tokens = encoder.encode(batch.column(1), end_id)
            data = memoryview(ids.tobytes())
            per_doc = -(-tokens // size)
            doc = np.repeat(np.arange(len(tokens)), per_doc)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)) * size
            length = np.minimum(tokens[doc] - start, size)
            at = (np.cumsum(tokens) - tokens)[doc] + start
            crc = np.fromiter((zlib.crc32(data[4 * a:4 * b]) for a, b in zip(at, at + length)), np.int64, len(at))
            cls = (length - 1) // width
            order = np.argsort(cls, kind="stable")
            found, first, counts = np.unique(cls[order], return_index=True, return_counts=True)
            rank = np.empty(len(cls), np.int64)
            rank[order] = np.arange(len(cls)) - np.repeat(first - seen[found], counts)
            seen[found] += counts
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), *map(pa.array, (start, length, crc, tokens[doc], cls, rank)),
                 pa.array(np.full(len(doc), part))],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "cls", "rank", "part"])

    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return plain.mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                 "cls long, rank long, part long")


def pack(docs: DataFrame, tokenizer: str, end_id: int = 2, size: int = SIZE, width: int = WIDTH,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: which ids of which document lie where in which sequence.

    ``start`` and ``length`` give the piece's place in its document of ``doc_tokens`` ids, ``ids_crc32`` its
    content; ``offset`` is its place in the sequence, without gaps from 0.
    """
    pieces = stored(cut_pieces(docs, tokenizer, end_id, size, width, id_col, text_col), "pieces")
    counts = np.zeros(-(-size // width), int)
    for row in pieces.groupBy("cls").count().collect():  # at most size / width rows
        counts[row["cls"]] = row["count"]
    places = Places(*plan(counts, size // width))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence = places.sequence(batch["cls"].to_numpy(), batch["rank"].to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence)],
                                             [*batch.schema.names[:5], "sequence_id"])

    earlier = offsets_by_part(pieces.withColumn("one", F.lit(1)), "one", "earlier", within=("cls",))
    placed = (pieces.join(earlier, ["cls", "part"])
              .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "cls",
                      (F.col("rank") + F.col("earlier")).alias("rank"))
              .mapInArrow(assign, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                  "sequence_id long"))
    before = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "ids_crc32")
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long"))
