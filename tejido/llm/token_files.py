"""Token-id files with fixed-width bit packing.

Each id takes the fewest bits that hold the vocabulary (16 for 49,408 ids), so the place of any
id follows from its number and numpy unpacks whole blocks at once.  A file row is a block: the
documents it holds, how many ids each has, and the packed ids.  Rows are in ascending document
order; a second small table gives the number of ids before each file part, which turns a block's
own start into its place in the whole sequence.

Blocks hold whole documents and about ``BLOCK_IDS`` ids; a longer document is a block of its own.
The container is Parquet with the packing as a binary column, so that the files lie in any store that
Spark reaches.  Null texts are empty: their document is its end id alone.  Null document ids come first.
Repeated ids stay separate documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejido.llm.shared import in_order, offsets_by_part
from tejido.llm.tokens import in_slices, vocabulary_size, word_encoder

BLOCK_IDS = 65_536
BLOCKS = ("part int, start long, n_ids long, bits int, doc_ids array<long>, doc_tokens array<long>, "
          "packed binary")


def bits_for(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def _steps(bits: int) -> Iterator[tuple[int, int, int]]:
    """Eight ids fill ``bits`` bytes: (id, byte, shift) of each overlap."""
    for k in range(8):
        for byte in range(k * bits // 8, ((k + 1) * bits - 1) // 8 + 1):
            yield k, byte, 8 * byte - k * bits


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` with ``bits`` bits each, lowest first, padded to eight ids."""
    rows = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    rows.ravel()[:len(ids)] = ids
    out = np.zeros((len(rows), bits), np.uint8)
    for k, byte, shift in _steps(bits):
        x = rows[:, k]
        out[:, byte] |= ((x >> np.uint64(shift)) if shift >= 0 else (x << np.uint64(-shift))).astype(np.uint8)
    return out.tobytes()


def unpack(packed: bytes, bits: int, start: int, length: int) -> np.ndarray:
    """``length`` ids from number ``start`` on; reads only the bytes that hold them."""
    first, last = start // 8, -(-(start + length) // 8)
    rows = np.frombuffer(packed, np.uint8, (last - first) * bits, first * bits).reshape(-1, bits)
    out = np.zeros((len(rows), 8), np.uint64)
    for k, byte, shift in _steps(bits):
        x = rows[:, byte].astype(np.uint64)
        out[:, k] |= (x << np.uint64(shift)) if shift >= 0 else (x >> np.uint64(-shift))
    return (out & np.uint64((1 << bits) - 1)).astype("<u4").ravel()[start - 8 * first:start - 8 * first + length]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text of ``docs`` and write ``path/blocks`` and ``path/offsets``."""
    bits = bits_for(vocabulary_size(tokenizer))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, at = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in in_slices(batches, 1):
            ids, lengths = encoder.encode(batch.column(1), end_id)
            ends = np.cumsum(lengths)
            cuts = [0, *(np.flatnonzero(np.diff(ends // BLOCK_IDS)) + 1).tolist(), len(ends)]
            rows = []
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    low = int(ends[a] - lengths[a])
                    own = ids[low:int(ends[b - 1])]
                    rows.append((part, at, len(own), bits, batch.column(0)[a:b].to_pylist(),
                                 lengths[a:b].tolist(), pack(own, bits)))
                    at += len(own)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()),
                        pa.list_(pa.int64()), pa.binary()))],
                    ["part", "start", "n_ids", "bits", "doc_ids", "doc_tokens", "packed"])

    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    in_order(plain, "doc_id").mapInArrow(blocks, BLOCKS).write.parquet(f"{path}/blocks")
    written = docs.sparkSession.read.schema(BLOCKS).parquet(f"{path}/blocks")
    offsets_by_part(written, "n_ids", "before").coalesce(1).write.parquet(f"{path}/offsets")


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    offsets = spark.read.schema("part int, before long").parquet(f"{path}/offsets")
    return blocks.join(offsets, "part").withColumn("start", F.col("start") + F.col("before"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)``: each document's ids as little-endian unsigned 32-bit numbers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = unpack(row["packed"], row["bits"], 0, row["n_ids"]).tobytes()
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]),
                     pa.array(row["doc_tokens"], pa.int64()),
                     pa.array([data[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (_blocks(spark, path).select("start", "n_ids", "bits", "doc_ids", "doc_tokens", "packed")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary"))


def read_range(spark: SparkSession, path: str, start: int, length: int) -> np.ndarray:
    """The ids at places ``start .. start + length`` of the whole sequence; unpacks only these."""
    hit = _blocks(spark, path).where((F.col("start") < start + length) & (F.col("start") + F.col("n_ids") > start))
    parts = []
    for row in hit.select("start", "n_ids", "bits", "packed").orderBy("start").toLocalIterator():
        low, high = max(start, row.start), min(start + length, row.start + row.n_ids)
        parts.append(unpack(row.packed, row.bits, low - row.start, high - low))
    return np.concatenate(parts) if parts else np.zeros(0, "<u4")
