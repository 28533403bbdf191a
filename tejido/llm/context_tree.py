"""Context-tree weighting: a byte-level language model that mixes all context depths.

A text is scored as its words (ASCII capitals lower-cased, split at ASCII white space) joined by
one space and closed by a line feed, so the model gives a probability to a sequence of words and
its end.  Each byte is predicted from the ``DEPTH`` bytes before it.  The byte is split into eight
binary decisions; at each decision every context on the path (no context, one byte, two
bytes, ...) gives a Krichevsky-Trofimov estimate, and the context-tree recursion weighs them by
how well each context's split explained the training text.  A context that never met a decision in
training takes over the estimate of the next shorter one.

Every context of the training texts takes part, however rare, so the model grows with the corpus and stays a stored
table: one row per distinct run of ``DEPTH + 1`` bytes in all texts, with its log-probability.  A run is written as a number with
the latest context byte first and the predicted byte last, so contexts with the same latest bytes are neighbours.  Each
task weighs whole subtrees below contexts of ``CUT`` bytes; what lies above has at most ``256 ** (CUT - 1)`` contexts and is
weighed in one place.  ``FrequentRuns`` holds the commonest runs in memory, so that scoring looks up only the others by a join.

Null texts count as empty; an empty text is its end alone.  Without any training text, every bit
has probability one half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEPTH = 5
CUT = 3  # context bytes that name a subtree
CHUNK = 4_000_000  # bytes counted at once in a task
SCORED = 1_000_000  # bytes scored at once in a task
FLUSH = 3_000_000  # distinct runs a task holds before it passes them on
WEIGHED = 500_000  # runs weighed at once in a task, and the rest of the last subtree
FREQUENT = 2_000_000  # runs held in memory while scoring
END = b"\n"


def canonical(text: str | None) -> bytes:
    """The byte sequence that is scored for ``text``."""
    return b" ".join((text or "").encode().lower().split()) + END


def _windows(data: bytes) -> np.ndarray:
    """For each byte of the padded texts in ``data``, the ``DEPTH`` bytes before it, latest first, and itself as one number."""
    raw = np.frombuffer(data, np.uint8)
    size = len(raw) - DEPTH
    code = np.zeros(size, np.int64)
    for at in (*range(DEPTH - 1, -1, -1), DEPTH):
        code <<= 8
        code |= raw[at:at + size]
    return code


def _padded(texts: list[str | None]) -> tuple[bytes, np.ndarray]:
    """All texts, each after ``DEPTH`` end marks, and where each text's own bytes begin and end."""
    parts = [END * DEPTH + canonical(t) for t in texts]
    ends = np.cumsum([len(p) for p in parts])
    starts = np.concatenate([[0], ends[:-1]]) + DEPTH
    return b"".join(parts), np.stack([starts, ends], 1)


def _runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The run that ends at each byte of ``texts``, and where each text's runs end."""
    data, spans = _padded(texts)
    own = np.ones(len(data), bool)
    for i in range(DEPTH):
        own[spans[:, 0] - 1 - i] = False  # the marks before a text are context only
    return _windows(data)[own[DEPTH:]], np.cumsum(spans[:, 1] - spans[:, 0])


def _merge(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    codes, *counts = map(np.concatenate, zip(*parts))
    code, where = np.unique(codes, return_inverse=True)
    return code, *(np.bincount(where, c, len(code)).astype(np.int64) for c in counts)


def batches_of_texts(column: pa.Array, chunk: int = CHUNK) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of texts of about ``chunk`` bytes, with the index of the first."""
    at, held, size = 0, [], 0
    for text in column.to_pylist():
        held.append(text)
        size += len(text or "")
        if size >= chunk:
            yield at, held
            at, held, size = at + len(held), [], 0
    if held:
        yield at, held


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts: list[tuple[np.ndarray, ...]] = []

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(list(map(pa.array, _merge(parts))), ["run", "n", "known"])

    for batch in batches:
        for train in (True, False):
            for _, texts in batches_of_texts(batch.filter(pc.equal(batch.column(1), train)).column(0)):
                code, n = np.unique(_runs(texts)[0], return_counts=True)
                parts.append((code, n, n * train))
        if sum(len(p[0]) for p in parts) > FLUSH:
            parts = [_merge(parts)]
            if len(parts[0][0]) > FLUSH:
                yield out()
                parts = []
    if parts:
        yield out()


def count_runs(docs: DataFrame) -> DataFrame:
    """``(run, n, known)``: how often each run of ``DEPTH + 1`` bytes occurs in every ``text``, and where ``train`` is true."""
    counted = docs.select("text", "train").mapInArrow(_count_runs, "run long, n long, known long")
    return counted.groupBy("run").agg(F.sum("n").alias("n"), F.sum("known").alias("known"))


def _lgamma(x: np.ndarray) -> np.ndarray:
    """log of the gamma function for x > 0, by Stirling's series after eight steps up."""
    y = x + 8.0
    down = np.log(x * (x + 1) * (x + 2) * (x + 3)) + np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) - down


_FEW = _lgamma(np.arange(1, 8193) / 2)  # at 1/2, 1, 3/2, ...


def _log_gamma_of(n: np.ndarray, plus: float) -> np.ndarray:
    """log gamma of whole numbers ``n`` and ``plus`` (1/2 or 1)."""
    at = (2 * (n + plus)).astype(np.int64) - 1
    out = _FEW[np.minimum(at, len(_FEW) - 1)]
    many = np.flatnonzero(at >= len(_FEW))
    out[many] = _lgamma(n[many] + plus)
    return out


def _log_kt(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _log_gamma_of(a, 0.5) + _log_gamma_of(b, 0.5) - _log_gamma_of(a + b, 1.0) - 1.1447298858494002


def _shorter(key: np.ndarray) -> np.ndarray:
    """Keys (context, decision) without the oldest context byte."""
    return key >> 16 << 8 | key & 255


def _weigh(key: np.ndarray, a: np.ndarray, b: np.ndarray, below: np.ndarray | None, up: int):
    """Weighs contexts and the ``up`` levels of shorter ones above them.

    ``a`` and ``b`` count zeros and ones at each key, ``below`` is the log-probability that longer contexts give them.  Returns the keys,
    counts and log-probabilities of the shortest level, and all levels for ``_predict``.
    """
    levels = []
    while True:
        mixed = here = _log_kt(a, b)
        own = np.ones(len(key))  # how far a context's own estimate is trusted
        if below is not None:
            mixed = np.logaddexp(here, below) - np.log(2)
            own = np.exp(here - np.log(2) - mixed)
        if len(levels) == up:
            return (key, a, b, mixed), [*levels, (a, b, own, None)]
        key, parent = np.unique(_shorter(key), return_inverse=True)
        levels.append((a, b, own, parent))
        a, b, below = (np.bincount(parent, x, len(key)) for x in (a, b, mixed))


def _predict(levels: list, left: np.ndarray, mean: np.ndarray, guess: np.ndarray) -> tuple[np.ndarray, ...]:
    """Follows the weights down to the longest contexts: weight left, chance of a one so far, last estimate."""
    for a, b, own, parent in reversed(levels):
        if parent is not None:
            left, mean, guess = left[parent], mean[parent], guess[parent]
        guess = np.where(a + b > 0, (b + 0.5) / (a + b + 1), guess)
        left, mean = left * (1 - own), mean + left * own * guess
    return left, mean, guess


def _decisions(code: np.ndarray, known: np.ndarray) -> Iterator[tuple[np.ndarray, tuple, list, np.ndarray]]:
    """For each of the eight decisions: every run's bit and place among the longest contexts, and what ``_weigh`` gives up to ``CUT``."""
    symbol = code & 255
    for at in range(8):
        bit = symbol >> (7 - at) & 1
        key, place = np.unique(code >> 8 << 8 | 1 << at | symbol >> (8 - at), return_inverse=True)
        a, b = np.bincount(place, known * (1 - bit), len(key)), np.bincount(place, known * bit, len(key))
        top, levels = _weigh(key, a, b, None, DEPTH - CUT)
        yield bit, top, levels, place


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted runs in pieces of about ``WEIGHED``, cut only between subtrees."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= WEIGHED:
            table = pa.Table.from_batches(held)
            tree = table["run"].to_numpy() >> 8 * (DEPTH + 1 - CUT)
            cut = int(np.searchsorted(tree, tree[-1]))
            if cut:
                yield table.slice(0, cut)
            held, size = table.slice(cut).combine_chunks().to_batches(), len(table) - cut
    if size:
        yield pa.Table.from_batches(held)


def _weigh_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _subtrees(batches):
        for _, (key, a, b, mixed), *_ in _decisions(table["run"].to_numpy(), table["known"].to_numpy()):
            above, place = np.unique(_shorter(key), return_inverse=True)
            sums = (np.bincount(place, x, len(above)) for x in (a, b, mixed))
            yield pa.RecordBatch.from_arrays([pa.array(above), *map(pa.array, sums)], ["key", "a", "b", "below"])


def log_probabilities(runs: DataFrame) -> DataFrame:
    """``(run, n, log10)``: the log-probability of each run's last byte after the others, learned from ``known``."""
    dealt = runs.repartition(F.shiftright("run", 8 * (DEPTH + 1 - CUT))).sortWithinPartitions("run")
    sums = (dealt.select("run", "known").mapInArrow(_weigh_subtrees, "key long, a double, b double, below double")
            .groupBy("key").agg(F.sum("a").alias("a"), F.sum("b").alias("b"), F.sum("below").alias("below"))).toArrow()
    order = np.argsort(sums["key"].to_numpy())
    key, a, b, below = (sums[c].to_numpy()[order] for c in ("key", "a", "b", "below"))
    (roots, *_), levels = _weigh(key, a, b, below, CUT - 1)
    start = np.ones(len(roots))
    upper = runs.sparkSession.sparkContext.broadcast((key, *_predict(levels, start, 0 * start, start / 2)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above, *state = upper.value
        for table in _subtrees(batches):
            code, logs = table["run"].to_numpy(), np.zeros(len(table))
            for bit, (top, *_), own, place in _decisions(code, table["known"].to_numpy()):
                at = np.searchsorted(above, _shorter(top))
                one = np.clip(_predict(own, *(s[at] for s in state))[1][place], 1e-12, 1 - 1e-12)
                logs += np.log10(np.where(bit, one, 1 - one))
            yield from table.select(["run", "n"]).append_column("log10", pa.array(logs)).combine_chunks().to_batches()

    return dealt.mapInArrow(run, "run long, n long, log10 double")


class FrequentRuns:
    """Log-probabilities of the commonest runs in a table with one place per hash; of runs that share one, the commonest stays."""

    def __init__(self, code: np.ndarray, n: np.ndarray, log10: np.ndarray):
        self.bits = max(1, (2 * len(code)).bit_length())
        order = np.argsort(n, kind="stable")
        at = self._place(code[order])
        self.code, self.log10 = np.full(1 << self.bits, -1), np.zeros(1 << self.bits)
        self.code[at], self.log10[at] = code[order], log10[order]

    def _place(self, code: np.ndarray) -> np.ndarray:
        return (code.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).view(np.int64)

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's log10 probability over the runs held here, all other runs, and how many of those each text has."""
        code, ends = _runs(texts)
        at = self._place(code)
        held = self.code[at] == code
        logs = np.concatenate([[0], np.cumsum(np.where(held, self.log10[at], 0))])[ends]
        others = np.concatenate([[0], np.cumsum(~held)])[ends]
        return np.diff(logs, prepend=0), code[~held], np.diff(others, prepend=0)


def frequent_runs(logs: DataFrame, most: int = FREQUENT) -> FrequentRuns:
    """At most ``most`` of the commonest runs of ``logs``."""
    size = F.floor(4 * F.log2("n"))
    least, room = float("inf"), most
    for row in sorted(logs.groupBy(size.alias("size")).count().collect(), reverse=True):  # a few rows per doubling
        room -= row["count"]
        if room < 0:
            break
        least = row["size"]
    found = logs.where(size >= least).toArrow()
    return FrequentRuns(*(found[c].to_numpy() for c in ("run", "n", "log10")))
