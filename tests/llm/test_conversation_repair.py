"""Repairs against a shortest-path search. All conversations are made up for the tests."""

import heapq
import random

import pytest

from ratewise.llm import conversation_repair
from ratewise.llm.conversation_repair import FINAL, FOLLOWING, MUST_GO, due, repair_plan, repair_turns, report_repairs


def shortest_path(rows):
    """Cost and initials of the cheapest edits, first in the alphabet."""
    done, heap = set(), [(0, "", 0, 0)]
    while True:
        cost, edits, at, state = heapq.heappop(heap)
        if at == len(rows) and state in FINAL:
            return cost, edits
        if (at, state) in done:
            continue
        done.add((at, state))
        heapq.heappush(heap, (cost + 2, edits + "I", at, due(state)))
        if at < len(rows):
            row = rows[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, state))
            if row != MUST_GO:
                heapq.heappush(heap, (cost + 2 + row.isupper(), edits + "R", at + 1, due(state)))
                if (state, row.lower()) in FOLLOWING:
                    heapq.heappush(heap, (cost + row.isupper(), edits + "K", at + 1, FOLLOWING[state, row.lower()]))


@pytest.mark.parametrize("piece", [3, conversation_repair.PIECE])
def test_edits_against_shortest_path(monkeypatch, piece):
    monkeypatch.setattr(conversation_repair, "PIECE", piece)
    draw = random.Random(piece)
    for _ in range(1500):
        letters = draw.choice(["suaSUAx-", "uaua-U", "ua", "uuaaSx"])
        rows = "".join(draw.choices(letters, k=draw.randint(0, 25)))
        assert repair_plan(rows) == shortest_path(rows), rows


TURNS = [
    (1, 0, "system", "Be kind."),
    (1, 1, "user", "Hello?"),
    (1, 2, "assistant", "Hello!"),
    (2, 3, "user", "One."),
    (2, 3, "user", "One."),
    (2, 7, "user", "Two"),
    (3, None, None, None),
    (4, None, "assistant", "First. \n"),
    (4, 1, "tool", "Second."),
    (5, 1, "user", "Long. " * 100_000),
    (5, 2, "assistant", "Yes."),
    (None, 1, "user", "Who?"),
]


def test_repaired_turns(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as fault", "2 as digest")
    found = {}
    for r in repair_turns(turns).orderBy("conv_id", "position").collect():
        found.setdefault(r.conv_id, []).append((r.role, r.text))
    assert found == {
        None: [("user", "Who?"), ("assistant", "")],
        1: [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hello!")],
        2: [("user", "One."), ("assistant", "Two")],
        4: [("user", "First. \n"), ("assistant", "Second.")],
        5: [("user", "Long. " * 100_000), ("assistant", "Yes.")],
    }
    reports = {r.conv_id: tuple(r)[1:8] for r in report_repairs(turns).collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, edits
    assert reports == {
        None: (0, 0, 0, 0, 0, 2, "KI"),
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 0, 1, 1, 2, 6, "KDR"),
        3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 0, 0, 1, 4, "RR"),
        5: (0, 0, 0, 0, 0, 0, "KK"),
    }


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_turns(turns).collect() == report_repairs(turns).collect() == []
