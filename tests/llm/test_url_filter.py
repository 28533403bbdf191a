"""URL parts and rules against worked examples, and the word model on held-out hosts.  All URLs are made up."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from tejido.llm import url_filter

SCHEMA = "page_id long, url string, html string, host string, words string"
RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/es/good", "allow")]


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, "rule string, verdict string")


def _pages(spark, urls, html="<p>free bets and lucky spins are a green garden of old books</p>"):
    return spark.createDataFrame([(i, url, html, "x", "x") for i, url in enumerate(urls)], SCHEMA)


def test_parts_and_rules(spark, rules):
    urls = {"https://Blog.Example.ORG/es/1?q=/a": ("blog.example.org", "/es/1", "example.org/es/", "block"),
            "https://example.org/es/good#x": ("example.org", "/es/good", "example.org/es/good", "allow"),
            "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/", "allow"),
            "http://example.org": ("example.org", "", None, "allow"),
            "http://a.net?u=http://b.org/": ("a.net", "", None, "allow"),
            "http://É.net/É": ("É.net", "/É", None, "allow"),
            "example.org/es/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
            "x://" + "a." * 3000 + "org/1": ("a." * 3000 + "org", "/1", "org/", "allow")}
    found = url_filter.judge_urls(_pages(spark, [*urls, None]), rules).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in found] == [*urls.values(), ("", "", None, "allow")]


def test_empty_tables(spark, rules):
    assert url_filter.judge_urls(_pages(spark, []), rules).isEmpty()
    assert url_filter.judge_urls(_pages(spark, ["http://a.org/"], None), rules.limit(0)).first()["verdict"] == "allow"


def _best_split(name: str, counts: dict[str, int], total: int) -> float:
    """Highest chance of any of all ways to cut ``name``."""
    best = 0.0
    for cuts in itertools.product((False, True), repeat=len(name) - 1):
        chance, word = 1.0, name[0]
        for letter, cut in zip([*name[1:], ""], [*cuts, True]):
            if cut:
                chance *= (counts.get(word) or 10.0 ** (1 - len(word))) / total
                word = ""
            word += letter
        best = max(best, chance)
    return best


def test_split_is_the_likeliest_of_all():
    counts = {"free": 90, "bets": 20, "be": 300, "ts": 1, "freeb": 1, "a": 500, "old": 40}
    assert url_filter.split_name("freebets", counts, 1000) == ["free", "bets"]
    for name in ("freebets", "abeold", "oldxfree", "zzz", "a"):
        words = url_filter.split_name(name, counts, 1000)
        chance = 1.0
        for word in words:
            chance *= (counts.get(word) or 10.0 ** (1 - len(word))) / 1000
        assert "".join(words) == name and chance == pytest.approx(_best_split(name, counts, 1000))


def test_counts_words_outside_tags(spark):
    pages = _pages(spark, ["u"], "<a href='x'>The</a> café the <<b>end")
    assert {r["word"]: r["n"] for r in url_filter.count_words(pages).collect()} == {"the": 2, "end": 1}


def test_words_in_bad_company_count_on_hosts_without_flagged_words(spark, rules):
    bad = [f"http://{a}{b}.net/spins/{i}" for i, (a, b) in enumerate(itertools.product(["free", "lucky"], ["bets", "casino"]))] * 10
    good = [f"http://{a}{b}.net/shelf/{i}" for i, (a, b) in enumerate(itertools.product(["green", "old"], ["garden", "books"]))] * 30
    held_out = ["http://luckyfree.net/spins/77", "http://oldgreen.net/shelf/77"]
    found = url_filter.judge_urls(_pages(spark, bad + good + held_out), rules)
    assert [r["verdict"] for r in found.where(F.col("page_id") >= 160).orderBy("page_id").collect()] == ["block", "allow"]
    assert found.where("page_id < 40 and verdict <> 'block' or page_id between 40 and 159 and verdict <> 'allow'").isEmpty()
