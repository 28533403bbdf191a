"""Readers for the landed input tables and a shared scratch location for file outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Input tables of the activity workload: two that grow with the data and seven dictionaries.
ACTIVITY_TABLES = ("activity_export", "sheet_rows")
DICTIONARY_TABLES = ("header_aliases", "memberships", "upz_zones", "upz_catalog", "zone_rules",
                     "zone_overrides", "upz_corrections")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for this run's file outputs, under the cluster's checkpoint folder.

    The shared folder comes from ``spark.checkpoint.dir``.  Only a local session without
    that setting gets one made here, so a cluster never writes to a machine-local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tejido-")
        sc.setCheckpointDir(root)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = f"{root.rstrip('/')}/tejido/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path and sc.master.startswith("local"):
        os.makedirs(path, exist_ok=True)
    return path


def published(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder ``label-...`` of the shared folder, also when it is empty, and read it back."""
    path = f"{scratch_dir(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
