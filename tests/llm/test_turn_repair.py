"""Conversation repair: the search against all possible edits, and unusual turns."""

from __future__ import annotations

import random

from wattcast.llm.repair import COMPLETE, cheapest_edits, options, repair


def every_repair(codes: str, most: int) -> list[tuple[int, str]]:
    found = []

    def go(at: int, state: int, cost: int, letters: str) -> None:
        if cost > most:
            return
        if at == len(codes) and state in COMPLETE:
            found.append((cost, letters))
        for letter, _, price, used, to in options(codes[at:at + 1], state):
            go(at + used, to, cost + price, letters + letter)

    go(0, 0, 0, "")
    return found


def test_search_finds_the_best_of_all_repairs():
    draw = random.Random(5)
    for _ in range(300):
        codes = "".join(draw.choice("suaSUA-?!uaua") for _ in range(draw.randint(0, 6)))
        cost, edits = cheapest_edits(codes)
        assert (cost, "".join(letter for letter, _ in edits)) == min(every_repair(codes, cost))


def test_unusual_turns(spark):
    # Made-up turns.
    rows = [(1, None, "user", "Hi."), (1, 3, "assistant", "Hello!"), (1, 3, "assistant", "Hello!"),
            (2, 0, None, None), (3, 5, "tool", "Ran."), (3, 5, "assistant", "x" * 300_000 + ". \n"),
            (None, 1, "user", "Lost.")]
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows],
                                  "conv_id long, turn long, role string, text string, pos string, cost int")
    report, repaired = repair(turns)
    assert {row.conv_id: tuple(row)[1:] for row in report.collect()} == {
        1: (0, 0, 1, 0, 1, 2, "KKD"), 2: (0, 1, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 0, 1, 2, "RR")}
    texts = {(row.conv_id, row.place): (row.role, row.text[:5]) for row in repaired.collect()}
    assert texts == {(1, 0): ("user", "Hi."), (1, 1): ("assistant", "Hello"),
                     (3, 0): ("user", "xxxxx"), (3, 1): ("assistant", "Ran.")}


def test_no_turns(spark):
    report, repaired = repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == repaired.count() == 0
