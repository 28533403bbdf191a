"""Quality classifier: gradient-boosted trees over document statistics.

Each text becomes about two dozen numbers: shares of letter cases, digits and symbols, word lengths, repetition
of words and lines.  Trees are grown on histograms of these numbers, one level at a time, and stored as flat
arrays, so that a batch of documents walks all of them with numpy lookups.

Training reads a sample of labelled documents of at most ``SAMPLE`` rows, chosen by a hash of the id; the
sample is broadcast to find its texts.  Scoring covers every document.  Null texts count as empty and get a score
like any other.  Labels that are null are not used; a repeated label counts once each.
"""

from __future__ import annotations

from collections import Counter
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 20_000
BINS = 64
TREES = 120
LEVELS = 4
RATE = 0.12
SMOOTH = 2.0  # keeps leaves with few rows near zero
CUTOFF = 0.3

_LOWER, _UPPER, _DIGIT = range(97, 123), range(65, 91), range(48, 58)
_MARKS = b".,!|#*%&$?;:-\"'()"


def statistics(text: str | None) -> list[float]:
    """The numbers that describe one text.  Shares of an empty text are 0."""
    raw = (text or "").encode()
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = raw.split(), raw.split(b"\n")
    size, n = max(len(raw), 1), max(len(words), 1)
    counts = Counter(words)
    share = seen / size
    used = share[share > 0]
    letters = max(int(seen[97:123].sum() + seen[65:91].sum() + seen[128:].sum()), 1)
    return [
        np.log1p(len(words)), len(raw) / n, seen[65:91].sum() / letters, share[48:58].sum(), share[128:].sum(),
        *(seen[c] / n for c in _MARKS), len(counts) / n, max(counts.values(), default=0) / n,
        sum(map(eq, words, words[1:])) / n, 1 - len(set(lines)) / len(lines), len(lines) / n,
        float(-(used * np.log2(used)).sum()), sum(map(bytes.isupper, words)) / n,
    ]


class Trees:
    """Boosted trees of equal depth as flat arrays: split feature and value per node, value per leaf."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        rate = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
        self.start = float(np.log(rate / (1 - rate)))
        width = x.shape[1]
        edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS)[1:-1])) if len(x) else np.zeros(0)
                 for f in range(width)]
        binned = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)], 1) if width else x.astype(int)
        cells = binned + np.arange(width) * BINS
        inner = (1 << LEVELS) - 1
        self.feature = np.zeros((TREES, inner), int)
        self.value = np.full((TREES, inner), np.inf)  # infinite: all rows go left
        self.leaf = np.zeros((TREES, 1 << LEVELS))
        margin = np.full(len(y), self.start)
        for t in range(TREES if len(y) else 0):
            p = 1 / (1 + np.exp(-margin))
            grad, curve = y - p, p * (1 - p)
            node = np.zeros(len(y), int)
            for level in range(LEVELS):
                size = (1 << level) * width * BINS
                at = (node[:, None] * (width * BINS) + cells).ravel()
                g, h = (np.bincount(at, np.repeat(v, width), size).reshape(-1, width, BINS).cumsum(2)
                        for v in (grad, curve))
                all_g, all_h = g[:, :, -1:], h[:, :, -1:]
                gain = g**2 / (h + SMOOTH) + (all_g - g) ** 2 / (all_h - h + SMOOTH) - all_g**2 / (all_h + SMOOTH)
                gain[:, :, -1] = 0
                best = gain.reshape(len(gain), -1).argmax(1)
                feature, cut = best // BINS, best % BINS
                useful = gain.reshape(len(gain), -1).max(1) > 1e-6
                first = (1 << level) - 1
                for i in np.flatnonzero(useful):
                    if cut[i] < len(edges[feature[i]]):
                        self.feature[t, first + i] = feature[i]
                        self.value[t, first + i] = edges[feature[i]][cut[i]]
                now = first + node
                node = 2 * node + (x[np.arange(len(y)), self.feature[t, now]] > self.value[t, now])
            g, h = np.bincount(node, grad, 1 << LEVELS), np.bincount(node, curve, 1 << LEVELS)
            self.leaf[t] = RATE * g / (h + SMOOTH)
            margin += self.leaf[t][node]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        rows, trees = np.arange(len(x))[:, None], np.arange(TREES)[None, :]
        node = np.zeros((len(x), TREES), int)
        for level in range(LEVELS):
            now = (1 << level) - 1 + node
            node = 2 * node + (x[rows, self.feature[trees, now]] > self.value[trees, now])
        return 1 / (1 + np.exp(-(self.start + self.leaf[trees, node].sum(1))))


def _matrix(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(t) for t in texts], float).reshape(len(texts), -1)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE,
          id_col: str = "doc_id", text_col: str = "text") -> Trees:
    """Fit the trees on at most ``sample`` labelled documents of ``docs``."""
    chosen = (labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("__id"), F.col(label).cast("double").alias("__label"))
              .orderBy(F.xxhash64("__id"), "__id").limit(sample))

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    rows = (docs.join(F.broadcast(chosen), F.col(id_col) == F.col("__id"))
            .select(described(F.col(text_col)).alias("x"), "__label", "__id").toPandas())
    rows = rows.sort_values("__id", kind="stable")
    width = len(statistics(""))
    return Trees(np.array(rows["x"].tolist(), float).reshape(-1, width), rows["__label"].to_numpy())


def scorer(trees: Trees):
    """A column function: the quality score, 0 to 1, of a text column."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(trees.score(_matrix(texts)))

    return lambda text: score(text.cast("string"))


def is_good(score: Column, cutoff: float = CUTOFF) -> Column:
    return score >= cutoff
