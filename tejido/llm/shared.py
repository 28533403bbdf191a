"""Helpers that several corpus operators share: stored intermediate tables, order-preserving
partitions with running totals, and connected components of a link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tejido.sources.tables import scratch_dir

SPACES = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation, and every later
    use sees the same rows.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def in_order(df: DataFrame, key: str) -> DataFrame:
    """Rows ranged over partitions by ``key`` (nulls first) and sorted within each.

    The partition count is the session's shuffle partition count; partition ``i`` holds lower keys
    than partition ``i + 1``.
    """
    return df.repartitionByRange(shuffle_partitions(df.sparkSession), F.col(key)).sortWithinPartitions(key)


def offsets_by_part(sizes: DataFrame, size: str, name: str, part: str = "part",
                    within: tuple[str, ...] = ()) -> DataFrame:
    """Per partition number ``part``: the sum of ``size`` over all earlier partitions, as ``name``.

    One row per partition (and value of ``within``) is summed first, so the window that adds them up
    sees as many rows as there are partitions, not rows.
    """
    totals = sizes.groupBy(*within, part).agg(F.sum(size).alias("__size"))
    before = Window.partitionBy(*within).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(*within, part, F.coalesce(F.sum("__size").over(before), F.lit(0)).cast("long").alias(name))


def _mixed(node: Column, salt: int) -> Column:
    """A pseudo-random order of nodes; the node itself settles equal hashes."""
    return F.struct(F.xxhash64(node, F.lit(salt)).alias("h"), node.alias("v"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``links``; ``component`` is the smallest node reachable.

    Every round each node moves to its neighbour (or itself) that comes first in a random order of that
    round, and links are rewritten between the places moved to.  Links that became loops or repeats go,
    so chains shrink by a constant share per round, and a hub of any size is absorbed in one.  Every
    grouping is a minimum or a distinct, which combine before the shuffle, and every join reads
    two stored tables, so adaptive execution can split a hot node's rows.  Nothing but an
    emptiness test reaches the driver.
    """
    edges = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), "links")
    places = stored(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                    .withColumn("at", F.col("node")), "places")
    salt = 0
    while not edges.isEmpty():
        salt += 1
        both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
        moves = stored(both.groupBy("a").agg(F.min(_mixed(F.col("b"), salt)).alias("m"))
                       .select(F.col("a").alias("from"), F.least("m", _mixed(F.col("a"), salt))["v"].alias("to")),
                       "moves")
        places = stored(places.join(moves, places["at"] == moves["from"], "left")
                        .select("node", F.coalesce("to", "at").alias("at")), "places")
        left = edges.join(moves, edges["a"] == moves["from"]).select(F.col("to").alias("a"), "b")
        left = stored(left, "half-links")
        edges = stored(left.join(moves, left["b"] == moves["from"])
                       .select(F.least("a", "to").alias("a"), F.greatest("a", "to").alias("b"))
                       .where("a <> b").distinct(), "links")
    smallest = stored(places.groupBy("at").agg(F.min("node").alias("component")), "smallest")
    return places.join(smallest, "at").select("node", "component")


def local_forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Lowest index that each of ``n`` items reaches over the links ``left[i] - right[i]``."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if (label == before).all():
            return label
