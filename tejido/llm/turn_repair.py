"""Repair of conversations whose turns are blank, repeated, cut off, missing or given to the wrong role.

A repaired conversation alternates user and assistant, ends with the assistant, and may open with a system turn; it may
also be empty.  Rows are kept, given another role, or deleted, and empty turns may be inserted, each at a price
(``PRICES``).  The cheapest edits win; among equals, those whose letters come first in the alphabet.

**Search.**  What a row can do depends on its role and fault alone, so a conversation is a string of few symbols.  Equal
neighbours form a run.  One symbol's effect is a table of the lowest price from each state to each other state (what the
last turn was); tables combine by adding prices and taking minima.  A run of any length is crossed by the symbol's
tables for 1, 2, 4, 8 ... rows, which are built once per process.  A table also ranks the edits that lead from a state to
each other state by their letters, which settles equal prices, and remembers the state in the middle, so that the edits
of a run can be unrolled afterwards.

**Scale.**  Rows are ordered and checked for repeats without their texts: by role, turn and a digest.  Symbols travel as
two letters a row, joined per task first, so a conversation that holds a third of all rows costs no task more
than a string of that length.  Texts move once, to meet their edits in the order of turns, and are read as a stream.

Null roles and texts count as one space.  Rows go by turn, null turns first, then by role and digest; exact copies are
repeats of each other.  An empty table gives an empty result.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tejido.llm.shared import stored

KEEP, REROLE, DELETE, INSERT = "KRDI"
PRICES = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_OFF = 5  # for leaving a truncated row in place

FINE, BLANK, TRUNCATED, DUPLICATE = ".btx"  # of equal rows the first is no duplicate, and sorts first
# States: what the last turn was.  A conversation may end in START or ASSISTANT.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ENDINGS = {START: "", ASSISTANT: "", USER: INSERT, SYSTEM: 2 * INSERT}
FAR = float("inf")


def _answer(state: int) -> tuple[str, int]:
    """The initial of the only role that may be added after ``state``, and the state it leads to."""
    return ("a", ASSISTANT) if state == USER else ("u", USER)


class Table:
    """Lowest price from each state to each other state, the rank of its edits among those from the same state, and
    what a caller needs to find the edits again."""

    def __init__(self, options: dict[tuple[int, int], list[tuple]]):
        """``options``: for each pair of states the possible ``(price, letters or ranks, how)``."""
        best = {pair: min(found, key=lambda o: o[:2]) for pair, found in options.items() if found}
        self.price = {pair: o[0] for pair, o in best.items()}
        self.how = {pair: o[2] for pair, o in best.items()}
        self.rank = {}
        for start in STATES:
            ends = sorted((pair for pair in best if pair[0] == start), key=lambda pair: best[pair][1])
            self.rank |= {pair: i for i, pair in enumerate(ends)}

    def then(self, other: Table) -> Table:
        """Both tables in turn.  Letters from one state to two others always differ before either ends, so the ranks of
        the first part decide, then those of the second."""
        return Table({(a, c): [(self.price[a, b] + other.price[b, c], (self.rank[a, b], other.rank[b, c]), b)
                               for b in STATES if (a, b) in self.price and (b, c) in other.price]
                      for a in STATES for c in STATES})


def _one_row(role: str, fault: str) -> Table:
    options: dict[tuple[int, int], list[tuple]] = {(a, b): [] for a in STATES for b in STATES}

    def add(start: int, end: int, letters: str, extra: int = 0) -> None:
        options[start, end].append((sum(PRICES[c] for c in letters) + extra, letters, letters))

    for start in STATES:
        state, inserted = start, ""
        for _ in range(3):  # more empty turns would only lead back
            wanted, after = _answer(state)
            add(start, state, inserted + DELETE)
            if fault not in (BLANK, DUPLICATE):
                extra = CUT_OFF if fault == TRUNCATED else 0
                add(start, after, inserted + (KEEP if role == wanted else REROLE), extra)
                if role == "s" and state == START:
                    add(start, SYSTEM, inserted + KEEP, extra)
            state, inserted = after, inserted + INSERT
    return Table(options)


@lru_cache(maxsize=None)  # at most a few dozen symbols times the binary digits of a run's length
def _power(role: str, fault: str, k: int) -> Table:
    """The table of ``2 ** k`` equal rows."""
    if k == 0:
        return _one_row(role, fault)
    half = _power(role, fault, k - 1)
    return half.then(half)


def _unroll(role: str, fault: str, k: int, start: int, end: int) -> str:
    middle = _power(role, fault, k).how[start, end]
    if k == 0:
        return middle
    return _unroll(role, fault, k - 1, start, middle) + _unroll(role, fault, k - 1, middle, end)


def _symbols(rows: str) -> Iterator[tuple[str, str]]:
    for role, fault in zip(rows[::2], rows[1::2]):
        # a row that must go has no role to speak of
        yield ("", BLANK) if fault in (BLANK, DUPLICATE) else (role if role in "sua" else "", fault)


@lru_cache(maxsize=100_000)
def _cheapest(rows: str) -> tuple[int, str]:
    """Price and letters of the cheapest edits; ``rows`` holds each row's role initial and fault."""
    price, rank, steps = {START: 0}, {START: 0}, []
    for symbol, run in groupby(_symbols(rows)):
        length = sum(1 for _ in run)
        for k in range(length.bit_length()):
            if length >> k & 1:
                table = _power(*symbol, k)
                found = {b: min((price[a] + table.price[a, b], rank[a], a) for a in price if (a, b) in table.price)
                         for b in STATES if any((a, b) in table.price for a in price)}
                letters = {b: (rank[a], table.rank[a, b]) for b, (_, _, a) in found.items()}
                order = sorted(found, key=letters.get)
                price, rank = {b: found[b][0] for b in found}, {b: i for i, b in enumerate(order)}
                steps.append((symbol, k, {b: a for b, (_, _, a) in found.items()}))
    total, _, end = min((price[b] + PRICES[INSERT] * len(ENDINGS[b]), rank[b], b) for b in price)
    parts, state = [ENDINGS[end]], end
    for symbol, k, before in reversed(steps):
        parts.append(_unroll(*symbol, k, before[state], state))
        state = before[state]
    return total, "".join(reversed(parts))


def cheapest_edits(rows: str) -> tuple[int, str]:
    """As :func:`_cheapest`, which remembers short conversations: many share their roles and faults."""
    return _cheapest(rows) if len(rows) <= 64 else _cheapest.__wrapped__(rows)


# What settles the order of a conversation's rows; the digest stands for the text.
ORDER = ("turn", "role", "digest")


def _filled(rows: DataFrame) -> DataFrame:
    filled = rows.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    return filled.withColumn("digest", F.unhex(F.sha2("text", 256)))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One string of symbols per conversation and batch of rows, which arrive in order."""
    for batch in batches:
        keys, starts, parts = [], [], []
        for key, run in groupby(zip(*(column.to_pylist() for column in batch.columns)), key=lambda row: row[0]):
            rows = list(run)
            keys.append(key)
            starts.append(rows[0][1])
            parts.append("".join(symbol for _, _, symbol in rows))
        yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.types[0]), pa.array(starts, pa.int64()),
                                          pa.array(parts, pa.string())], ["conv_id", "at", "symbols"])


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    for batch in batches:
        found = []
        for rows in batch["symbols"].to_pylist():
            roles, faults = rows[::2], rows[1::2]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
            found.append((*map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), illegal, *cheapest_edits(rows)))
        columns = zip(*found) if found else [[]] * 6
        yield pa.RecordBatch.from_arrays([batch["conv_id"], *(pa.array(c, pa.string() if n == "audit" else pa.int64())
                                                              for n, c in zip(names[1:], columns))], names)


def find_edits(rows: DataFrame) -> DataFrame:
    """``(conv_id, blank, duplicate, truncated, illegal, cost, audit)`` per conversation of ``rows``
    ``(conv_id, turn, role, text)``.

    A row's first fault counts: blank (white space only), duplicate (its role and text came before), truncated (its last
    character is no full stop, exclamation or question mark).  ``illegal`` counts neighbours that may not follow
    each other.  ``audit`` holds the letters of the cheapest edits in order, ``cost`` their price.
    """
    text = F.col("text")
    fault = (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), BLANK)
             .when(text.rlike(r"[.!?][\x20\x09-\x0D]*+\z"), FINE).otherwise(TRUNCATED))
    slim = _filled(rows).select("conv_id", *ORDER, fault.alias("fault"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn"))
    fault = F.when((F.col("fault") != BLANK) & (copy > 1), DUPLICATE).otherwise(F.col("fault"))
    slim = slim.withColumn("symbol", F.concat(F.substring(F.concat("role", F.lit(" ")), 1, 1), fault))
    order = ["conv_id", *ORDER, "symbol"]
    placed = (slim.repartitionByRange(*order).sortWithinPartitions(*order)
              .select("conv_id", F.monotonically_increasing_id().alias("at"), "symbol"))
    parts = F.array_sort(F.collect_list(F.struct("at", "symbols")))
    whole = (placed.mapInArrow(_joined, "conv_id long, at long, symbols string").groupBy("conv_id")
             .agg(F.array_join(F.transform(parts, lambda part: part["symbols"]), "").alias("symbols")))
    return whole.mapInArrow(_audited, "conv_id long, blank long, duplicate long, truncated long, illegal long, "
                                      "cost long, audit string")


def _with_edits(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """Each conversation's audit, then its rows in order, all in one partition."""
    turns = _filled(rows).withColumn("audit", F.lit(None).cast("string"))
    heads = edits.select("conv_id", "audit")
    order = ["conv_id", F.col("audit").desc_nulls_last(), *ORDER]
    return (turns.unionByName(heads, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", "role", "text", "audit"))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """``(conv_id, position, role, text)`` of the repaired conversations, one list per batch."""
    key, letters, at, state, position = None, "", 0, START, 0

    def added(role: str | None, text: str) -> tuple:
        nonlocal state, position
        if role is None:
            role = "assistant" if state == USER else "user"
        state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
        position += 1
        return key, position - 1, role, text

    for batch in batches:
        out = []
        for conv_id, role, text, audit in zip(*(column.to_pylist() for column in batch.columns)):
            if audit is not None:
                key, letters, at, state, position = conv_id, audit, 0, START, 0
            else:
                if letters[at] != DELETE:
                    out.append(added(role if letters[at] == KEEP else None, text))
                at += 1
            while letters[at:at + 1] == INSERT:
                out.append(added(None, ""))
                at += 1
        yield out


def repaired_turns(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """``(conv_id, position, role, text)``: the conversations of ``rows`` after the ``edits`` found for them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())]
        for found in _repaired(batches):
            columns = zip(*found) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, kinds)],
                                             [name for name, _ in kinds])
    return _with_edits(rows, edits).mapInArrow(run, "conv_id long, position long, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, hashes, digest = [], [], None
    for found in _repaired(batches):
        for key, position, role, text in found:
            if position == 0:
                if digest:
                    hashes.append(digest.hexdigest())
                keys.append(key)
                digest = hashlib.sha256()
            digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
    if digest:
        hashes.append(digest.hexdigest())
    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(hashes, pa.string())], ["conv_id", "sha256"])


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and the digest of the repaired text for every ``conv_id`` of ``conversations``, with rows or not.

    ``gaps`` counts the missing numbers between a conversation's first and last turn.  ``repaired_sha256`` covers
    ``role:text`` of the repaired turns, joined by line breaks.
    """
    edits = stored(find_edits(rows), "turn-edits")
    hashes = _with_edits(rows, edits).mapInArrow(_digests, "conv_id long, sha256 string")
    gaps = rows.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (conversations.select("conv_id").distinct().join(edits, "conv_id", "left").join(gaps, "conv_id", "left")
            .join(hashes, "conv_id", "left")
            .select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
