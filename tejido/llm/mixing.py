"""Mixing sources to target weights by entropy balancing.

Every source gets a target in words.  Each document gets a rate between 0 and 2, and the rates are the
least change from 1 (in relative entropy with a cap of two copies) that meets the targets.  The dual of
that convex problem has one multiplier per source, and Newton steps find it: each step sums gradient and curvature
over all documents.  The solution tilts the odds of a document exponentially in the logarithm of its size, so that a
source that is cut keeps long and short documents in nearly equal parts.

Rates become whole copies: a document gets the whole part, and the remaining parts decide by sequential Poisson sampling,
in the order of a hash of the document over its part, until the source's target is reached.  A few documents that fit
the last gap are added.  The whole plan is a row per source (multiplier, hash threshold, added documents), so
documents are counted and copied in one pass, and a source with a third of all rows is only ever summed.

Null texts have size 0.  Null is a source of its own, after all others.  Documents of size 0 are taken once.  Rows
with equal id and size are taken alike.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tejido.llm.shared import stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
STEPS = 6  # Newton steps; they start from the closed form for documents of one size
CELLS = 65_536  # hash ranges that are summed before the one with the threshold is sorted
FILLS = 3  # documents added to close a source's last gap
CAP = 2


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space, counted by plain replacements, which beat a pattern tenfold.

    Once all white space is a space, tab and line feed are free to mark runs: each space becomes tab and line
    feed, and what one space's end and the next one's start make up goes.  One tab per run of spaces is left.
    """
    spaced = F.coalesce(text.cast("string"), F.lit(""))
    for char in "\t\n\v\f\r":
        spaced = F.replace(spaced, F.lit(char), F.lit(" "))
    inner = F.trim(spaced)
    runs = F.replace(F.replace(inner, F.lit(" "), F.lit("\t\n")), F.lit("\n\t"), F.lit(""))
    gaps = F.octet_length(runs) - F.octet_length(F.replace(runs, F.lit("\t"), F.lit("")))
    return (gaps + (F.octet_length(inner) > 0).cast("int")).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``(source, source_size, target)``: ``share`` times all words dealt out by weight, at most twice a source's own.

    ``weights`` repeat over the sources in code point order.  What a full source cannot take goes to the others by
    weight: there is one level per weight at which all is dealt, and sources below their level are full.  The windows see one row
    per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everyone = Window.partitionBy(F.lit(0))
    cycle = F.array([F.lit(float(w)) for w in weights])
    rows = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("w", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
            .withColumn("cap", F.col("source_size") * float(CAP))
            .withColumn("goal", F.sum("source_size").over(everyone) * share)
            .withColumn("all_w", F.sum("w").over(everyone)))
    sooner = Window.orderBy(F.col("cap") / F.col("w"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    filled = F.coalesce(F.sum("cap").over(sooner), F.lit(0.0))
    weight = F.col("all_w") - F.coalesce(F.sum("w").over(sooner), F.lit(0.0))
    rows = rows.withColumn("full", (F.col("goal") - filled) * F.col("w") >= F.col("cap") * weight)
    open_w = F.sum(F.when(~F.col("full"), F.col("w"))).over(everyone)
    to_deal = F.col("goal") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everyone), F.lit(0.0))
    return rows.select("source", "source_size",
                       F.when(F.col("full"), F.col("cap")).otherwise(to_deal * F.col("w") / open_w).alias("target"))


def _rate(tilt: Column, size: Column) -> Column:
    """Copies expected of a document; a null tilt marks a source that is taken in full twice."""
    odds = F.exp(tilt * F.log1p(size.cast("double")))
    return F.when(tilt.isNull(), F.lit(float(CAP))).otherwise(CAP * odds / (1 + odds))


def balance(sized: DataFrame, targets: DataFrame, steps: int = STEPS) -> DataFrame:
    """``targets`` with the multiplier ``tilt`` of each source, by Newton steps on the dual."""
    lengths = stored(sized.where("size > 0").groupBy(F.col("source").alias("of"), "size").count(), "lengths")
    log_size = F.log1p(F.col("size").cast("double"))
    words = F.col("size") * F.col("count")
    mean = lengths.groupBy("of").agg((F.sum(words * log_size) / F.sum(words)).alias("mean"))
    part = F.col("target") / (CAP * F.col("source_size"))
    found = (targets.join(mean, targets["source"].eqNullSafe(mean["of"]), "left").drop("of")
             .withColumn("tilt", F.when((F.col("source_size") > 0) & (part < 1 - 1e-9),
                                        F.log(part / (1 - part)) / F.col("mean"))).drop("mean"))
    found = stored(found, "start")
    rate = _rate(F.col("tilt"), F.col("size"))
    sums = [F.sum(words * rate) - F.first("target"), F.sum(words * log_size * rate * (1 - rate / CAP))]
    now = found.where("tilt is not null").select(F.col("source").alias("at"), "target", "tilt")
    for _ in range(steps):
        move = F.greatest(F.lit(-0.5), F.least(F.lit(0.5), F.coalesce(sums[0] / sums[1], F.lit(0.0))))
        now = (lengths.join(now, lengths["of"].eqNullSafe(now["at"])).groupBy(F.col("of").alias("at"))
               .agg(F.first("target").alias("target"), (F.first("tilt") - move).alias("tilt")))
    return (found.drop("tilt").join(now.drop("target"), found["source"].eqNullSafe(now["at"]), "left").drop("at"))


def _with_rates(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Each document with its source's row, ``base`` whole copies and ``turn``, its place in the order of the rest."""
    renamed = plan.withColumnRenamed("source", "__source")
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", "size"), 11) + F.lit(0.5)
    rate = _rate(F.col("tilt"), F.col("size"))
    return (sized.join(renamed, sized["source"].eqNullSafe(renamed["__source"])).drop("__source")
            .withColumn("rate", F.when(F.col("size") == 0, F.lit(1.0)).otherwise(rate))
            .withColumn("base", F.floor("rate"))
            .withColumn("turn", F.when(F.col("rate") > F.col("base"),
                                       hashed / float(1 << 53) / (F.col("rate") - F.col("base")))))


def mixing_plan(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """One row per source: size, target, ``tilt``, hash ``threshold`` and the ``turn`` of each document ``added``."""
    balanced = stored(balance(sized, stored(source_targets(sized, weights, share), "targets")), "balanced")
    rated = _with_rates(sized, balanced)
    # turns lie mostly in 0 to 1; the arctangent squeezes the rest into the last cells
    cell = F.floor(F.atan("turn") * (2 / 3.141592653589793) * CELLS)
    cells = stored(rated.groupBy("source", cell.alias("cell"))
                   .agg(F.sum(F.col("size") * F.col("base")).alias("sure"),
                        F.sum(F.when(F.col("turn").isNotNull(), F.col("size"))).alias("open")), "cells")
    sure = cells.groupBy(F.col("source").alias("of")).agg(F.sum("sure").alias("sure"))
    wanted = (balanced.join(sure, balanced["source"].eqNullSafe(sure["of"]), "left").drop("of")
              .withColumn("wanted", F.col("target") - F.coalesce("sure", F.lit(0))))
    upto = Window.partitionBy("of").orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = (cells.where("cell is not null").select(F.col("source").alias("of"), "cell", "open")
            .withColumn("sum", F.sum("open").over(upto)))
    last = (wanted.join(sums, wanted["source"].eqNullSafe(sums["of"])).where("sum > wanted")
            .groupBy("of").agg(F.min(F.struct("cell", (F.col("sum") - F.col("open")).alias("before"))).alias("edge")))
    edges = stored(wanted.join(last, wanted["source"].eqNullSafe(last["of"]), "left")
                   .select("source", "source_size", "target", "tilt", "wanted", F.col("edge.cell").alias("edge"),
                           F.col("edge.before").alias("before")), "edges")
    inside = (_with_rates(sized, edges).where(cell == F.col("edge"))
              .withColumn("sum", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("turn")))
              .where("sum <= wanted").groupBy(F.col("source").alias("of"))
              .agg(F.max("turn").alias("inner"), F.max("sum").alias("sum")))
    start_of_edge = F.tan(F.col("edge") / CELLS * (3.141592653589793 / 2)) * (1 - 1e-12)
    plan = stored(edges.join(inside, edges["source"].eqNullSafe(inside["of"]), "left")
                  .select("source", "source_size", "target", "tilt",
                          F.when(F.col("edge").isNull(), F.lit(float("inf")))
                          .otherwise(F.coalesce("inner", start_of_edge)).alias("threshold"),
                          F.when(F.col("edge").isNull(), F.lit(0.0))
                          .otherwise(F.col("wanted") - F.coalesce("sum", "before")).alias("gap"),
                          F.array().cast("array<double>").alias("added")), "plan")
    for _ in range(FILLS):
        fits = (_with_rates(sized, plan)
                .where((F.col("turn") > F.col("threshold")) & (F.col("size") > 0) & (F.col("size") <= F.col("gap"))
                       & ~F.array_contains("added", F.col("turn")))
                .groupBy(F.col("source").alias("of")).agg(F.max(F.struct("size", "turn")).alias("best")))
        plan = stored(plan.join(fits, plan["source"].eqNullSafe(fits["of"]), "left")
                      .select("source", "source_size", "target", "tilt", "threshold",
                              (F.col("gap") - F.coalesce("best.size", F.lit(0))).alias("gap"),
                              F.when(F.col("best").isNull(), F.col("added"))
                              .otherwise(F.array_append("added", F.col("best.turn"))).alias("added")), "plan")
    return plan


def with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``sized`` (any columns beside ``doc_id``, ``source``, ``size``) with ``source_size``, ``target`` and ``copies``."""
    more = F.coalesce((F.col("turn") <= F.col("threshold")) | F.array_contains("added", F.col("turn")), F.lit(False))
    return (_with_rates(sized, plan).withColumn("copies", (F.col("base") + more.cast("long")).cast("long"))
            .drop("tilt", "threshold", "gap", "added", "rate", "base", "turn"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``docs`` with each row as often as the mix takes it: not at all, once or twice."""
    names = [F.col(c) for c in docs.columns]
    keyed = docs.select(F.struct(*names).alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    plan = mixing_plan(stored(keyed.select("doc_id", "source", "size"), "sizes"), weights, share)
    return (with_copies(keyed, plan).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
