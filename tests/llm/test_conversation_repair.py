"""Repairs of conversations against a search through all states. All turns are made up for the test."""

import hashlib
import heapq
import random

import pytest

from pitchside.llm.conversation_repair import BLOCK, FOLLOWS, GONE, find_faults, mend, repair, steps_of, sum_up
from pitchside.llm.session import prepare

SCHEMA = "conv_id long, turn long, role string, text string, fault int, place string"


def cheapest_by_queue(turns):
    """Least cost and, among equals, the first letters, by trying states in order of both."""
    waiting, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, i, state = heapq.heappop(waiting)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(turns) and state in ("", "a"):
            return cost, letters
        role = FOLLOWS[state]
        found = [("I", 5, i, role)]
        if i < len(turns):
            found.append(("D", 2, i + 1, state))
            if turns[i] != GONE:
                own, extra = turns[i].lower(), 5 * turns[i].isupper()
                found.append(("R", 1 + extra, i + 1, role))
                if own == role or (own == "s" and not state):
                    found.append(("K", extra, i + 1, own))
        for letter, more, to, then in found:
            heapq.heappush(waiting, (cost + more, letters + letter, to, then))


@pytest.mark.parametrize("size", [0, 1, 2, 3, 5, 8, BLOCK - 1, BLOCK, BLOCK + 1, 3 * BLOCK + 5])
def test_edits_are_the_cheapest_and_first(size):
    pick = random.Random(size)
    for kinds in ("ua", "suaSUAx-", "-", "s", "xX", "uuuuua", "-sU"):
        for _ in range(2):
            turns = "".join(pick.choices(kinds, k=size))
            cost, letters = mend(turns)
            assert (cost, letters) == cheapest_by_queue(turns), turns
            assert sum(step[3] for step in steps_of(turns, letters)) == cost


def repaired(spark, rows):
    prepare(spark)
    return repair(spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA))


def test_faults_and_repairs(spark):
    rows = [
        (1, 0, "user", "Hi?"), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", " \t\n"),
        (2, 0, "system", "Be kind."), (2, 1, "user", "And now"), (2, 2, "assistant", "Wait. \n"),
        (3, 0, "user", "One."), (3, 1, "user", "Two."),
        (4, None, None, None), (4, None, "tool", "Five!"),
        (None, 0, "user", "Lost."),
    ]
    found = {r["conversation"]: r for r in sum_up(repaired(spark, rows)).collect()}
    assert set(found) == {1, 2, 3, 4}
    counts = {i: tuple(r)[1:8] for i, r in found.items()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert counts == {1: (2, 1, 1, 0, 1, 4, "KKDD"), 2: (0, 0, 0, 1, 0, 3, "RDK"), 3: (0, 0, 0, 0, 1, 1, "KR"),
                      4: (0, 1, 0, 0, 1, 4, "DD")}
    assert found[1]["repaired_sha256"] == hashlib.sha256(b"user:Hi?\nassistant:Yes.").hexdigest()
    assert found[3]["repaired_sha256"] == hashlib.sha256(b"user:One.\nassistant:Two.").hexdigest()
    assert found[4]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()


def test_long_conversation_and_inserted_turns(spark):
    rows = [(7, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(1, 2500)]
    steps = repaired(spark, rows).orderBy("step").collect()
    # The last of the users gets an answer only if that is cheaper than to delete them.
    assert len(steps) == 2499 and sum(s["cost"] for s in steps) == 2
    assert [s["turn"] for s in steps if s["edit"] == "D"] == [2499]
    added = repaired(spark, [(7, 0, "user", "Hi."), (7, 1, "user", "Oh")]).orderBy("step").collect()
    assert [(s["edit"], s["role"], s["place"]) for s in added] == [("D", "user", 0), ("D", "user", 1)]


def test_no_conversations(spark):
    steps = repaired(spark, [])
    assert steps.count() == 0 and sum_up(steps).count() == 0


def test_repeated_rows_stand_together(spark):
    prepare(spark)
    rows = [(1, 0, "user", "A."), (1, 1, "assistant", "B.")] * 3
    places = find_faults(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [(r["text"], r["fault"]) for r in places.orderBy("place").collect()] == [
        ("A.", None), ("A.", "duplicate"), ("A.", "duplicate"), ("B.", None), ("B.", "duplicate"), ("B.", "duplicate")]
