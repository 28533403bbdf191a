"""Scores every document with the context-tree language model, beside a word-frequency baseline.

The baseline needs each word's count in the training texts.  Words that make up at least ``1 / HOT_WORDS`` of all
words are at most ``HOT_WORDS``, so their counts are sent to every task; only the rarer ones are joined
through a shuffle.  So common words never move, and no join key is hot.  The model's table of byte runs is used in the same way.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tejido.llm import context_tree
from tejido.llm.shared import stored

HOT_WORDS = 100_000
FLUSH = 500_000  # distinct words a task holds before it passes them on


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n, known)``: occurrences in all of ``docs`` and in the rows whose ``train`` is true."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, known = Counter(), Counter()

        def out() -> pa.RecordBatch:
            words = list(seen | known)
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), pa.array([seen[w] + known[w] for w in words], pa.int64()),
                 pa.array([known[w] for w in words], pa.int64())], ["word", "n", "known"])

        for batch in batches:
            for text, train in zip(batch.column(0), batch.column(1)):
                (known if train.as_py() else seen).update((text.as_py() or "").encode().lower().split())
            if len(seen) + len(known) > FLUSH:
                yield out()
                seen.clear()
                known.clear()
        yield out()

    return (docs.select("text", "train").mapInArrow(run, "word binary, n long, known long")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("known").alias("known")))


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                    frequent: int = context_tree.FREQUENT) -> DataFrame:
    """Train on the rows where ``held_out`` is not true and score all rows.

    Returns ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)``.  Tokens are the words and one
    end per text; both scores are log10 probabilities.  Null texts are empty.  Repeated ids keep a row each.
    ``frequent`` byte runs are looked up in memory and all others by a join; it does not change the scores.
    """
    plain = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"))
    split = plain.withColumn("train", ~F.col("held_out"))
    runs = stored(context_tree.log_probabilities(stored(context_tree.count_runs(split), "runs")), "log-probabilities")
    words = stored(count_words(split), "words")
    total, known_words, all_words = words.agg(
        F.coalesce(F.sum("known"), F.lit(0)), F.count(F.when(F.col("known") > 0, 1)),
        F.coalesce(F.sum("n"), F.lit(0))).first()
    n_train = split.where("train").count()
    tokens, distinct = total + n_train, known_words + (n_train > 0)
    hot = words.where(F.col("n") * HOT_WORDS >= all_words).select("word", "known").toArrow()
    scale = tokens + 0.5 * (distinct + 1)
    model = docs.sparkSession.sparkContext.broadcast(
        (context_tree.frequent_runs(runs, frequent), dict(zip(hot["word"].to_pylist(), hot["known"].to_pylist(), strict=True))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, hot_counts = model.value
        logs = {w: float(np.log10((c + 0.5) / scale)) for w, c in hot_counts.items()}
        hot_known = {w for w, c in hot_counts.items() if c}
        end, row = float(np.log10((n_train + 0.5) / scale)), TaskContext.get().partitionId() << 33
        for batch in batches:
            out = []
            score, cuts, others = np.zeros(len(batch)), np.zeros(len(batch) + 1, np.int32), [np.zeros(0, np.int64)]
            for at, texts in context_tree.batches_of_texts(batch.column(1), context_tree.SCORED):
                score[at:at + len(texts)], more, cuts[at + 1:at + 1 + len(texts)] = fitted.score(texts)
                others.append(more)
                for text in texts:
                    own = (text or "").encode().lower().split()
                    found = list(map(logs.get, own))
                    rare = [w for w, x in zip(own, found) if x is None]
                    out.append((row, len(own) + 1, sum(map(hot_known.__contains__, own)) + (n_train > 0),
                                end + sum(filter(None, found)), rare))
                    row += 1
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(score),
                 pa.ListArray.from_arrays(pa.array(np.cumsum(cuts, dtype=np.int32)), pa.array(np.concatenate(others))),
                 *(pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, kinds))],
                ["doc_id", "held_out", "hot_runs", "runs", "row", "n_tokens", "n_hot", "hot_score", "rare"])

    kind = plain.schema["doc_id"].dataType.simpleString()
    scored = stored(plain.select("doc_id", "text", "held_out").mapInArrow(
        run, f"doc_id {kind}, held_out boolean, hot_runs double, runs array<long>, row long, n_tokens long, n_hot long, hot_score double, "
             "rare array<binary>"), "scored")
    rare = (scored.select("row", F.explode("rare").alias("own")).join(words, F.col("own") == F.col("word"))
            .groupBy(F.col("row").alias("of")).agg(
                F.sum(F.log10((F.col("known") + 0.5) / F.lit(scale))).alias("rare_score"),
                F.count(F.when(F.col("known") > 0, 1)).alias("n_rare")))
    rest = (scored.select(F.col("row").alias("in"), F.explode("runs").alias("own")).join(runs, F.col("own") == F.col("run"))
            .groupBy("in").agg(F.sum("log10").alias("rest")))
    return scored.join(rare, scored["row"] == rare["of"], "left").join(rest, scored["row"] == rest["in"], "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_hot") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("hot_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        (F.col("hot_runs") + F.coalesce("rest", F.lit(0.0))).alias("score"))
