"""Releases: sets of tables that readers see change together.

Each release is a folder of its own under one root, written table by table.  Only when the last table is complete does
the folder get a marker, and readers take the newest folder that has one.  A run that breaks off leaves a
folder without a marker, which nobody reads and the next run does not reuse, so the earlier release stays readable in
full.  One run at a time may publish to a root.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MARKER = "COMPLETE"
AT_ONCE = 4  # tables
Read = Callable[[str], DataFrame]
#: Yields the tables of a release in groups, by name; it may read back those already written.
Tables = Callable[[Read], Iterator[dict[str, DataFrame]]]


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _numbers(spark: SparkSession, root: str) -> dict[int, bool]:
    """Number of each release folder under ``root``, and whether it is complete."""
    path, files = _file_system(spark, root)
    if not files.exists(path):
        return {}
    names = [status.getPath().getName() for status in files.listStatus(path)]
    return {int(name[8:]): files.exists(_file_system(spark, f"{root}/{name}/{_MARKER}")[0])
            for name in names if name.startswith("release=")}


def current_release(spark: SparkSession, root: str) -> int | None:
    """Number of the newest complete release, or None."""
    return max((number for number, complete in _numbers(spark, root).items() if complete), default=None)


def read_release(spark: SparkSession, root: str, name: str, release: int | None = None) -> DataFrame:
    """Table ``name`` of a release, by default the newest complete one."""
    number = current_release(spark, root) if release is None else release
    if number is None:
        raise FileNotFoundError(f"{root} holds no complete release")
    return spark.read.parquet(f"{root}/release={number}/{name}")


def publish_release(spark: SparkSession, root: str, tables: Tables) -> int:
    """Writes all ``tables`` as a new release and returns its number.

    The tables of a group are written side by side: most are small, and alone would leave a cluster idle.
    """
    number = max(_numbers(spark, root), default=0) + 1
    folder = f"{root}/release={number}"

    def write(table: tuple[str, DataFrame]) -> None:
        table[1].write.parquet(f"{folder}/{table[0]}")

    with ThreadPoolExecutor(AT_ONCE) as pool:
        for group in tables(lambda written: spark.read.parquet(f"{folder}/{written}")):
            list(pool.map(inheritable_thread_target(spark)(write), group.items()))
    marker, files = _file_system(spark, f"{folder}/{_MARKER}")
    files.create(marker).close()
    return number
