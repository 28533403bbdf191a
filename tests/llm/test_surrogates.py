"""Surrogates of long values, and text that only looks like a secret.  All secrets and numbers are made up for the tests."""

from __future__ import annotations

import random
import string
import time

import pytest

from tejido.llm import surrogates

KEY = b"k" * 32


def _longest_shared_run(a: str, b: str) -> int:
    longest = run = 0
    for x, y in zip(a, b, strict=True):
        run = run + 1 if x == y else 0
        longest = max(longest, run)
    return longest


@pytest.mark.parametrize("letters", [string.digits + "abcdef", string.ascii_letters + string.digits])
@pytest.mark.parametrize("length", [10, 31, 128, 600, 7200, 20_000, 1_000_000])
def test_secrets_of_any_length_leave_no_run_of_their_source(letters, length):
    value = "".join(random.Random(length).choices(letters, k=length))
    new, kinds = surrogates.replace_private(f'token = "{value}" end', KEY)
    assert kinds in (["secret"], ["hex"]) and new.startswith('token = "') and new.endswith('" end')
    assert _longest_shared_run(new[9:-5], value) <= 7


@pytest.mark.parametrize("part", ["a", "a1b2", "1", "ab.", "+1 ", "0 1 2 3 ", "Mr ", "password = '", "_"])
def test_long_unbroken_texts_take_time_in_proportion(part):
    def seconds(n: int) -> float:
        start = time.perf_counter()
        surrogates.replace_private("@1 " + part * (n // len(part)), KEY)
        return time.perf_counter() - start

    seconds(10_000)
    assert seconds(400_000) < 40 * max(seconds(40_000), 0.01)


@pytest.mark.parametrize("text", ["password = None", "token = tokens[i]", "token = tokens[0]", "api_key = read_key1(2)",
                                  "The secret: patience is everything", "password: ", 'token = ""'])
def test_code_and_prose_stay(text):
    assert surrogates.replace_private(text, KEY) == (text, [])


@pytest.mark.parametrize("text, kind", [("password=hunter2x", "secret"), ("Token: 123456", "secret"), ("06 12 34 56 78", "phone")])
def test_formats_stay(text, kind):
    new, kinds = surrogates.replace_private(text, KEY)
    assert kinds == [kind] and new != text
    assert [(c.isdigit(), c.isalpha()) for c in new] == [(c.isdigit(), c.isalpha()) for c in text]


def test_different_values_stay_different():
    values = [f"{a}{b}{i}" for i in range(10) for a in "aeiouxyz" for b in "aBcdE"]
    assert len({surrogates.permute(v, KEY, "x") for v in values}) == len(values)
    assert all(surrogates.permute(v, KEY, "x") != v for v in values)
