"""Conversation repair against a search over all edits, and worked conversations.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tejido.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string, digest string"
LEGAL = re.compile(r"(s?(ua)+)?")


def _all_edits(rows: str) -> tuple[int, str]:
    """Tries every edit of every row, with up to two inserted turns before each and at the end."""
    found = []

    def go(i: int, roles: str, letters: str, price: int) -> None:
        if not re.fullmatch(r"s?(ua)*u?", roles):
            return
        if i == len(rows) // 2:
            for end in ("", "a", "ua"):
                if LEGAL.fullmatch(roles + end):
                    found.append((price + 5 * len(end), letters + "I" * len(end)))
            return
        role, fault = rows[2 * i:2 * i + 2]
        for added in ("", "u", "a", "ua", "au"):
            spent, so_far = price + 5 * len(added), letters + "I" * len(added)
            go(i + 1, roles + added, so_far + "D", spent + 2)
            if fault in ".t":
                left = 5 * (fault == "t")
                if role in "sua":
                    go(i + 1, roles + added + role, so_far + "K", spent + left)
                for new in "ua":
                    go(i + 1, roles + added + new, so_far + "R", spent + left + 1)

    go(0, "", "", 0)
    return min(found)


def test_cheapest_edits_equal_an_exhaustive_search():
    draw = random.Random(3)
    for _ in range(300):
        rows = "".join(draw.choice("suuaa?") + draw.choice("....btx") for _ in range(draw.randint(0, 4)))
        assert turn_repair.cheapest_edits(rows) == _all_edits(rows), rows


def test_long_runs():
    assert turn_repair.cheapest_edits("u." * 100_001) == (50_002, "D" + "KR" * 50_000)
    assert turn_repair.cheapest_edits("ub" * 5000) == (10_000, "D" * 5000)
    assert turn_repair.cheapest_edits("s." + "u.a." * 3000) == (0, "K" * 6001)


@pytest.fixture(scope="module")
def talks(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
            (2, None, "user", "First."), (2, 1, "user", "Again."), (2, 1, "user", "Again."), (2, 5, "assistant", " \n"),
            (3, 0, None, "No role."), (3, 1, "assistant", None), (4, 0, "assistant", "cut off "),
            (5, 2, "user", "Same."), (5, 1, "user", "Same."), (5, 3, "assistant", "Done. \n")]
    return spark.createDataFrame([(*row, "extra", "extra") for row in rows], SCHEMA)


def test_worked_conversations(spark, talks):
    found = {row["conv_id"]: row for row in turn_repair.repair_report(talks, talks.union(
        spark.createDataFrame([(9, 0, "user", "gone", None, None)], SCHEMA))).collect()}

    def figures(i: int) -> tuple:
        return tuple(found[i][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))

    def digest(*turns: str) -> str:
        return hashlib.sha256("\n".join(turns).encode()).hexdigest()

    assert figures(1) == (0, 0, 0, 0, 0, 0, "KKK")
    assert found[1]["repaired_sha256"] == digest("system:Be kind.", "user:Hello?", "assistant:Hi!")
    assert figures(2) == (3, 1, 1, 0, 2, 5, "KRDD")
    assert found[2]["repaired_sha256"] == digest("user:First.", "assistant:Again.")
    assert figures(3) == (0, 1, 0, 0, 1, 4, "DD")
    assert figures(4) == (0, 0, 0, 1, 0, 2, "D")
    assert figures(5) == (0, 0, 1, 0, 1, 2, "KDK")
    assert figures(9) == (0, 0, 0, 0, 0, 0, "") and found[9]["repaired_sha256"] == digest()


def test_repaired_turns_and_empty_table(spark, talks):
    turns = turn_repair.repaired_turns(talks, turn_repair.find_edits(talks)).orderBy("conv_id", "position").collect()
    for i in range(1, 6):
        assert LEGAL.fullmatch("".join(row["role"][0] for row in turns if row["conv_id"] == i))
    empty = spark.createDataFrame([], SCHEMA)
    assert turn_repair.repair_report(empty, empty).isEmpty()
    assert turn_repair.repaired_turns(empty, turn_repair.find_edits(empty)).isEmpty()


def test_inserted_turns_are_empty(spark):
    rows = spark.createDataFrame([(1, 0, "assistant", "Hi.", None, None), (1, 1, "user", "Bye.", None, None)], SCHEMA)
    edits = spark.createDataFrame([(1, "IKKI")], "conv_id long, audit string")
    found = turn_repair.repaired_turns(rows, edits).orderBy("position").collect()
    assert [(r["role"], r["text"]) for r in found] == [("user", ""), ("assistant", "Hi."), ("user", "Bye."), ("assistant", "")]
