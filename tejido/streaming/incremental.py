"""Incremental processing: streamed tab ingest, streamed barrio matching and batch upserts.

Streams use Structured Streaming over a folder of landed Parquet files.  Each micro-batch
is written by ``foreachBatch`` to a folder named after its batch id with overwrite, so a
batch replayed after a restart replaces its own output instead of adding to it; the
checkpoint records which files were consumed.  Together this gives exactly-once output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejido.functions.dates import parse_timestamp
from tejido.functions.hashing import content_hash_id
from tejido.operators import dedup, matching
from tejido.operators.schema import ingest_form_tabs, read_layouts, tab_order
from tejido.sources.tables import published

PARTS = 64  # of the upserted table
_DONE = "COMPLETE"
VERSION = "id string, v struct<has: boolean, ts: timestamp_ntz, row_no: bigint, Marca_Temporal: string>, n_versions bigint"

SHEET_ROWS_SCHEMA = "row_id bigint, sheet string, row_no bigint, cells array<string>"


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


# --------------------------------------------------------------------------- tab ingest
def run_form_ingest(spark: SparkSession, landing: str, state_dir: str, aliases: DataFrame,
                    sheet_order: list[str], files_per_batch: int = 1) -> None:
    """Process every file landed so far, then stop; a later call resumes where it left off.

    Header rows (row 0) are stored per batch under ``state_dir/headers``; data rows are
    mapped with every header seen so far and written to ``state_dir/rows``.  A data row
    whose tab header has not arrived yet fails the batch rather than being dropped.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        batch_spark = batch.sparkSession
        headers = batch.filter(F.col("row_no") == 0).select("sheet", "cells")
        headers.write.mode("overwrite").parquet(_batch_path(f"{state_dir}/headers", batch_id))
        known = batch_spark.read.parquet(f"{state_dir}/headers").withColumn("row_no", F.lit(0))
        layouts = read_layouts(known, aliases)
        data = batch.filter(F.col("row_no") != 0)
        sheets = {lay.sheet for lay in layouts}
        orphans = data.filter(~F.col("sheet").isin(*sheets)).limit(1).count() if sheets else data.limit(1).count()
        if orphans:
            raise RuntimeError(f"batch {batch_id} holds rows of a tab whose header has not arrived")
        if not layouts:
            return
        rows = ingest_form_tabs(data, None, sheet_order=sheet_order, layouts=layouts)
        rows.write.mode("overwrite").parquet(_batch_path(f"{state_dir}/rows", batch_id))

    stream = (spark.readStream.schema(SHEET_ROWS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))
    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_form_table(spark: SparkSession, state_dir: str, sheet_order: list[str]) -> DataFrame:
    """The ingested rows so far, first submission per (timestamp, submitter, activity)."""
    rows = spark.read.option("mergeSchema", "true").parquet(f"{state_dir}/rows").drop("batch_id")
    tabs = [row["sheet"] for row in rows.select("sheet").distinct().collect()]
    ordered = rows.withColumn("__ord", tab_order(tabs, sheet_order))
    return dedup.keep_first(ordered, dedup.FIRST_SUBMISSION_KEY, order_col="__ord").drop("__ord")


# --------------------------------------------------------------------------- barrio matching
def run_barrio_matching(spark: SparkSession, landing: str, state_dir: str, memberships: DataFrame,
                        export_schema, files_per_batch: int = 1) -> None:
    """Match the barrio of every landed export row, batch by batch, then stop."""
    gazetteer = published(matching.build_gazetteer(memberships), "gazetteer")

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = matching.folded_addresses(batch)
        found = matching.match_cascade(matching.distinct_addresses(rows), gazetteer)
        out = matching.attach_matches(rows, found, gazetteer).drop("key")
        out.write.mode("overwrite").parquet(_batch_path(f"{state_dir}/matches", batch_id))

    stream = (spark.readStream.schema(export_schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))
    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_matches(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/matches").drop("batch_id")


# --------------------------------------------------------------------------- upserts
def upsert_versions(batch: DataFrame) -> DataFrame:
    """One row per content id of a batch: its latest version and how many versions it had.

    Latest = greatest parsed timestamp (unparseable earliest), then greatest row_no.
    """
    ts = parse_timestamp("Marca_Temporal")
    version = F.struct(ts.isNotNull().alias("has"), ts.alias("ts"), F.col("row_no").alias("row_no"),
                       F.col("Marca_Temporal").alias("Marca_Temporal"))
    return (batch.withColumn("id", content_hash_id())
            .groupBy("id").agg(F.max(version).alias("v"), F.count(F.lit(1)).alias("n_versions")))


def _versions(spark: SparkSession, target: str) -> dict[int, dict[int, str]]:
    """Numbers of the completed batches of ``target``, each with the folder of every part it wrote."""
    files, path = _hadoop(spark, target)
    found = {}
    for batch in files.listStatus(path(target)) if files.exists(path(target)) else []:
        name = batch.getPath().getName()
        if name.startswith("batch=") and files.exists(path(f"{target}/{name}/{_DONE}")):
            parts = [part.getPath().getName() for part in files.listStatus(batch.getPath())]
            found[int(name[6:].split(".")[0])] = {int(part[5:]): f"{target}/{name}/{part}" for part in parts if part.startswith("part=")}
    return found


def _hadoop(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path
    return path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def read_target(spark: SparkSession, target: str, parts: list[int] | None = None) -> DataFrame:
    """The merged table, or some of its parts: each part as the last completed batch that touched it left it."""
    latest = {part: folder for _, written in sorted(_versions(spark, target).items()) for part, folder in written.items()
              if parts is None or part in parts}
    return spark.read.schema(VERSION).parquet(*latest.values()) if latest else spark.createDataFrame([], VERSION)


def merge_batch(spark: SparkSession, rows: DataFrame, target: str, batch: int, n_parts: int = PARTS) -> list[int]:
    """Merges export ``rows`` into ``target`` as number ``batch``: new ids are added, known ones keep the later version.

    The table is split into ``n_parts`` by a hash of the id.  Only parts that the batch touches are read and written, into a
    folder of the batch, which counts once it is complete.  A batch merged before is skipped, so a restart
    repeats at most the one that broke off.  Returns the parts written.  ``n_parts`` must stay the same for a table.
    """
    if batch in _versions(spark, target):
        return []
    folder = f"{target}/batch={batch}.{uuid.uuid4().hex}"
    part = F.pmod(F.crc32("id"), F.lit(n_parts)).cast("int")
    incoming = published(upsert_versions(rows).withColumn("part", part), "incoming")
    touched = [row["part"] for row in incoming.select("part").distinct().collect()]  # at most n_parts
    if touched:
        known = read_target(spark, target, touched)
        merged = (known.unionByName(incoming.drop("part")).groupBy("id")
                  .agg(F.max("v").alias("v"), F.sum("n_versions").alias("n_versions")))
        merged.withColumn("part", part).repartition("part").write.partitionBy("part").parquet(folder)
    files, path = _hadoop(spark, target)
    files.create(path(f"{folder}/{_DONE}")).close()
    return sorted(touched)


def apply_batches(spark: SparkSession, batch_paths: list[str], target: str, n_parts: int = PARTS) -> DataFrame:
    """Merges export batches in order and returns the final table."""
    for i, folder in enumerate(batch_paths):
        merge_batch(spark, spark.read.parquet(folder), target, i, n_parts)
    return read_target(spark, target).select("id", "v.row_no", "v.Marca_Temporal", "n_versions")
