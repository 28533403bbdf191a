"""Which pages a crawl keeps, judged by their URL: explicit rules first, then words found in host and path.

**Words.**  Names in hosts are often several words written as one.  The likeliest split is found by dynamic programming
(Viterbi) over a unigram model: how often each word stands in the text of the pages.  Every part of a name is
looked up by a join, once per distinct name, so the model may grow with the crawl.

**Verdict.**  Multinomial naive Bayes weighs the words of host and path.  URLs that hold a flagged word are its bad
examples and all others its good ones, so words that keep bad company count against a URL too.  Words are hashed to
``BUCKETS`` numbers; the counts, and the weights each task receives, are at most that many.  Counts of both
kinds lean towards a word's share of all URLs, so a rare word decides nothing.

**Rules** ``(rule, verdict)`` name a host and the start of a path, such as ``example.org/news/``.  They hold for the host and
all its subdomains; the longest that fits decides, before any word does.

A null URL, or one without ``://``, has an empty host and path and is allowed.  Rows are judged one by one, so repeated
ids and rows stay.  An empty table gives an empty result.  Of other columns only the page's text is read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tejido.llm.shared import stored

# Words that mark gambling, drug sales, adult, advertising and spam sites.
FLAGGED = ("ads", "adult", "bet", "bets", "betting", "bingo", "blackjack", "casino", "casinos", "cialis", "escort", "escorts",
           "gambling", "jackpot", "lottery", "payday", "pharmacy", "pills", "poker", "porn", "roulette", "sex", "slots", "spam",
           "torrent", "viagra", "warez", "xxx")
LONGEST_WORD = 24
LONGEST_NAME = 63  # of a valid host; longer names are not split
FLAGGED_SHARE = 1e-4  # a flagged word counts as at least this share of all words, whether pages use it or not
BUCKETS = 1 << 18
LEANING = 10.0  # words' worth of belief in a word's share of all URLs


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def count_words(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``(word, n)``: how often each word of a-z stands in the pages' text, tags left out."""
    text = F.lower(F.regexp_replace(html_col, "<[^<>]*>", " "))
    counts = pages.select(F.explode(F.split(text, r"\P{L}+")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("word").rlike(f"^[a-z]{{1,{LONGEST_WORD}}}$"))


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest words that make up ``name``; letters that form no word get less likely with each letter."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(max((best[start][0] + math.log10((counts.get(name[start:end]) or 10.0 ** (1 + start - end)) / total), start)
                        for start in range(max(0, end - LONGEST_WORD), end)))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def split_names(names: DataFrame, words: DataFrame, flagged: tuple[str, ...] = FLAGGED) -> DataFrame:
    """``(name, words)`` for distinct names of a-z, by the counts ``words`` ``(word, n)``."""
    total = max(words.agg(F.sum("n")).first()[0] or 0, round(1 / FLAGGED_SHARE))
    known = words.sparkSession.createDataFrame([(word, round(total * FLAGGED_SHARE)) for word in flagged], "word string, n long")
    words = words.union(known).groupBy("word").agg(F.max("n").alias("n"))
    length = F.length("name")
    parts = F.flatten(F.transform(F.sequence(F.lit(1), length), lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), length - i + 1)), lambda n: F.substring("name", i, n))))
    parts = F.when(length <= LONGEST_NAME, F.array_distinct(parts)).otherwise(F.array(F.lit(None).cast("string")))
    found = (names.where("name <> ''").select("name", F.explode(parts).alias("part"))
             .join(words, F.col("part") == F.col("word"), "left").groupBy("name")
             .agg(F.map_from_entries(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n")))).alias("counts")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = [split_name(name, dict(counts), total) if len(name) <= LONGEST_NAME else [name]
                     for name, counts in zip(batch["name"].to_pylist(), batch["counts"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["name"], pa.array(split, pa.list_(pa.string()))], ["name", "words"])
    return found.mapInArrow(run, "name string, words array<string>")


def host_words(hosts: DataFrame, words: DataFrame, flagged: tuple[str, ...] = FLAGGED) -> DataFrame:
    """``(host, words)`` for distinct hosts: the words of all their names in order."""
    names = stored(hosts.select("host", F.posexplode_outer(F.regexp_extract_all("host", F.lit("([a-z]+)"), 1)).alias("at", "name")),
                   "host-names")
    split = split_names(names.select("name").distinct(), words, flagged)
    ordered = F.array_sort(F.collect_list(F.when(F.col("words").isNotNull(), F.struct("at", "words"))))
    return names.join(split, "name", "left").groupBy("host").agg(F.flatten(F.transform(ordered, lambda p: p["words"])).alias("words"))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, rules)``: the rules of each distinct host and of the domains above it, longest first."""
    domain = F.regexp_extract("rule", "^[^/]*", 0)
    parts = rules.select(domain.alias("domain"), F.regexp_extract("rule", "/.*$", 0).alias("start"), "rule", "verdict")
    depth = parts.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 0  # no rule names more of a host
    names = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(max(depth, 1)))),
                        lambda n: F.array_join(F.slice(names, F.size(names) - n + 1, n), "."))
    found = F.collect_list(F.struct((-F.length("rule")).alias("order"), "rule", "start", "verdict"))
    return (hosts.select("host", F.explode(above).alias("domain")).join(parts, "domain")
            .groupBy("host").agg(F.array_sort(found).alias("rules")))


def learn_weights(tokens: DataFrame, flagged: tuple[str, ...] = FLAGGED) -> tuple[np.ndarray, float]:
    """Log-odds of each bucket, and those of a URL without words, from ``tokens`` (an array column)."""
    bad = F.arrays_overlap("tokens", F.array(*map(F.lit, flagged))).cast("long")
    urls, bad_urls = tokens.agg(F.count("*"), F.sum(bad)).first()
    counts = np.zeros((2, BUCKETS))
    for row in (tokens.select(F.explode(buckets(F.col("tokens"))).alias("bucket"), bad.alias("bad")).groupBy("bucket")
                .agg(F.count("*").alias("n"), F.sum("bad").alias("bad")).collect()):  # at most BUCKETS rows
        counts[:, row["bucket"]] = row["n"] - row["bad"], row["bad"]
    if not bad_urls or bad_urls == urls:
        return np.zeros(BUCKETS), math.inf if bad_urls else -math.inf
    share = counts.sum(0) / counts.sum()
    chance = (counts + LEANING * share) / (counts.sum(1, keepdims=True) + LEANING)
    weights = np.zeros(BUCKETS)
    np.log(chance[1], out=weights, where=share > 0)
    weights[share > 0] -= np.log(chance[0][share > 0])
    return weights, math.log(bad_urls / (urls - bad_urls))


def buckets(tokens: Column) -> Column:
    return F.transform(tokens, lambda t: F.pmod(F.xxhash64(t), F.lit(BUCKETS)).cast("int"))


def _scores(weights: np.ndarray, start: float):
    @F.arrow_udf("double")
    def score(found: pa.Array) -> pa.Array:
        sums = np.concatenate([[0.0], np.cumsum(weights[found.flatten().to_numpy(zero_copy_only=False)])])
        ends = np.cumsum(found.value_lengths().to_numpy(zero_copy_only=False))
        return pa.array(start + sums[ends] - sums[np.concatenate([[0], ends[:-1]]).astype(int)])
    return score


def judge_urls(pages: DataFrame, rules: DataFrame, flagged: tuple[str, ...] = FLAGGED, id_col: str = "page_id") -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)`` per row of ``pages``; a positive ``score`` speaks for blocking."""
    url = F.col("url")
    urls = stored(pages.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
                  .fillna("", ["host", "path"]), "urls")
    hosts = stored(urls.select("host").distinct(), "hosts")
    words = stored(count_words(pages), "words")
    about = stored(host_words(hosts, words, flagged).join(host_rules(hosts, rules), "host", "left"), "about-hosts")
    in_path = F.filter(F.split(F.regexp_replace(F.lower("path"), "[0-9]+", "0"), r"[^\p{L}0]+"), lambda t: t != "")
    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"]))
    judged = stored(urls.join(about, "host", "left").select(
        "page_id", "host", "path", F.concat(F.coalesce("words", F.array().cast("array<string>")), in_path).alias("tokens"),
        F.try_element_at(fitting, F.lit(1)).alias("rule")), "url-words")
    weights, start = learn_weights(judged, flagged)
    return (judged.withColumn("score", _scores(weights, start)(buckets(F.col("tokens"))))
            .select("page_id", "host", "path", "rule.rule",
                    F.coalesce("rule.verdict", F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score"))
