"""Records of large CSV files whose quoted fields hold line breaks.

Only the text before a line break tells whether it ends a record, so Spark reads such a file in one task.  Here a file
is read as lines, in blocks, by many tasks.  A first pass finds how each block ends, once for a block that begins between two
records and once for one that begins inside a quoted field, and the text that would complete a record begun earlier.  One small
row per block is enough to tell which case holds.  A second pass then puts the lines of each block together to records; the
block in which a record begins gets the whole of it.

A quote opens a field only at its start, as in Spark's own reader.  The encoding must have single bytes for quotes, separators
and line breaks, as UTF-8 and Latin-1 do.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _opens(sep: str) -> Callable[[bytes, bool], bool]:
    """Whether a line ends inside a quoted field, given whether it begins inside one."""
    s, quoted = re.escape(sep.encode()), rb'"[^"]*+(?:""[^"]*+)*+'
    found = re.compile(rb'(?:(?:%b"[^%b]*+|[^"%b][^%b]*+|)%b)*+%b\Z' % (quoted, s, s, s, s, quoted)).match
    return lambda line, inside: found(b'"' + line if inside else line) is not None


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The parts of ``batch`` that lie in one block each."""
    changes = [pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False) for c in (batch["file"], batch["start"])]
    bounds = [0, *(np.flatnonzero(changes[0] | changes[1]) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(bounds, bounds[1:]) if b > a)


def _quoted_lines(lines: pa.Array) -> list[int]:
    """Only these lines can change whether the text is inside a quoted field."""
    return np.flatnonzero(pc.match_substring(lines, '"').to_numpy(zero_copy_only=False)).tolist()


def _block_ends(lines: DataFrame, sep: str) -> DataFrame:
    """``file, start, outside, inside, head, closed``: whether a block ends inside a field if it begins outside or inside one,
    the text up to the end of a record begun earlier, and whether that end lies in the block."""
    columns = ["file", "start", "outside", "inside", "head", "closed"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opens, block = _opens(sep), None
        for part in (part for batch in batches for part in _runs(batch)):
            if block is None or block[:2] != [part["file"][0].as_py(), part["start"][0].as_py()]:
                if block:
                    yield pa.RecordBatch.from_arrays([pa.array([x]) for x in [*block[:4], b"\n".join(block[4]), block[5]]], columns)
                block = [part["file"][0].as_py(), part["start"][0].as_py(), False, True, [], False]
            values, taken = part["value"], 0
            for at in _quoted_lines(values):
                line = values[at].as_py()
                same = block[2] == block[3]
                block[2] = opens(line, block[2])
                block[3] = block[2] if same else opens(line, block[3])
                if not block[5] and not block[3]:
                    block[4] += values[:at + 1].to_pylist()
                    block[5], taken = True, at + 1
            if not block[5]:
                block[4] += values[taken:].to_pylist()
        if block:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in [*block[:4], b"\n".join(block[4]), block[5]]], columns)

    return lines.mapInArrow(run, "file string, start long, outside boolean, inside boolean, head binary, closed boolean")


def _begun_before(ends: DataFrame) -> DataFrame:
    """``file, start, begun, rest`` of blocks at whose edges a record goes on: whether one does at the start, and what completes the last."""
    def resolve(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks, begun, rest, rests = blocks.sort_values("start"), [False], None, []
        for outside, inside in zip(blocks["outside"], blocks["inside"]):
            begun.append(inside if begun[-1] else outside)
        for goes_on, head, closed in zip(begun[-2::-1], blocks["head"][::-1], blocks["closed"][::-1]):
            rests.append(rest)
            rest = None if not goes_on else head if closed or rest is None else head + b"\n" + rest
        out = blocks[["file", "start"]].assign(begun=begun[:-1], rest=rests[::-1])
        return out[out["begun"] | out["rest"].notna()]

    return ends.groupBy("file").applyInPandas(resolve, "file string, start long, begun boolean, rest binary")


def read_records(spark: SparkSession, path, sep: str = ";") -> DataFrame:
    """``file, record``: the raw bytes of every record below the header of the CSV files under ``path``."""
    # \r may stand in a value, so only \n parts lines
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
             .select(F.input_file_name().alias("file"), F.col("_metadata.file_block_start").alias("start"),
                     F.col("value").cast("binary").alias("value")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opens, block, state, skip, kept, rest = _opens(sep), None, False, False, [], None

        def batch_of(file: str, records: list[bytes]) -> pa.RecordBatch:
            records = [r.removesuffix(b"\r") for r in records]
            records = [r for r in records if r]
            return pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(file), len(records)), pa.array(records, pa.binary())], ["file", "record"])

        for part in (part for batch in batches for part in _runs(batch)):
            here = part["file"][0].as_py(), part["start"][0].as_py()
            if here != block:
                if kept and not skip:
                    yield batch_of(block[0], [b"\n".join(kept if rest is None else [*kept, rest])])
                block, state, kept, rest = here, bool(part["begun"][0].as_py()), [], part["rest"][0].as_py()
                skip = state or here[1] == 0  # the first record is the header, or belongs to an earlier block
            inside = np.zeros(len(part["value"]), bool)
            last = 0
            for at in _quoted_lines(part["value"]):
                inside[last:at] = state
                state, last = opens(part["value"][at].as_py(), state), at
            inside[last:] = state
            values, records, begin = part["value"].to_pylist(), [], 0
            for end in (np.flatnonzero(~inside) + 1).tolist():
                if kept or end > begin + 1:
                    records.append(b"\n".join([*kept, *values[begin:end]]))
                    kept = []
                else:
                    records.append(values[begin])
                begin = end
            kept += values[begin:]
            if skip and records:
                records, skip = records[1:], False
            yield batch_of(block[0], records)
        if kept and not skip:
            yield batch_of(block[0], [b"\n".join(kept if rest is None else [*kept, rest])])

    # blocks of one file each: few rows, of which only those with a record across an edge are left
    begun = F.broadcast(_begun_before(_block_ends(lines, sep)))
    return lines.join(begun, ["file", "start"], "left").select("file", "start", "begun", "rest", "value").mapInArrow(
        run, "file string, record binary")
