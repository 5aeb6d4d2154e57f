"""Find broken turns in conversations and the cheapest edits that mend them.

A sound conversation has an optional system turn and then pairs of a user and
an assistant turn, or no turns at all. Edits, by their letters:

- D delete a turn (cost 2); blank turns and copies of earlier ones have to go
- I insert an empty turn of the user or assistant (5)
- K keep a turn (0)
- R give a turn the role of user or assistant (1)

A truncated turn that isn't deleted costs 5 more.

The search is iterative-deepening A*: depth first, edits in the order of their
letters, under a bound on the cost that rises until a path fits. A table of
failed states keeps it from searching twice. So the first path found is the
cheapest, and the first of those in the order of letters.

Long conversations are cut into blocks of turns. The search runs for each pair
of states that a block can begin and end in, and the cheapest chain of blocks
wins. Its time grows in proportion to the number of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Turns that are searched at once.
BLOCK = 32
NEVER, FOUND = 1 << 40, -1
#: The state of a conversation is the initial of its last role; none at the start.
STATES = ("", "s", "u", "a")
#: The role that has to follow each state; only at the start may a system turn stand instead.
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
SOUND_ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: How the search sees a turn: the initial of its role (x for unknown ones), upper case if truncated, or this if it has to go.
GONE = "-"


class Search:
    """Cheapest edits of a run of turns, from any state to one of some ends.

    Empty turns are inserted after the last turn only if the conversation ends
    there.
    """

    def __init__(self, turns: str, ends: tuple[str, ...] = SOUND_ENDS, last: bool = True) -> None:
        self.turns, self.ends, self.last = turns, ends, last
        self.ahead = [0]
        for turn in reversed(turns):
            self.ahead.append(self.ahead[-1] + 2 * (turn == GONE or turn.isupper()))
        self.ahead.reverse()
        #: Failed states: what each costs at least from there on.
        self.least: dict[tuple[int, str], int] = {}
        self.edits: list[str] = []

    def _in_reach(self, i: int, state: str) -> bool:
        """Users and assistants can be inserted; a system turn has to be there already."""
        return (state in self.ends or "u" in self.ends or "a" in self.ends
                or "s" in self.ends and not state and "s" in self.turns[i:].lower())

    def _steps(self, i: int, state: str) -> Iterator[tuple[str, int, str, int]]:
        role, turn = FOLLOWS[state], self.turns[i:i + 1]
        if turn:
            yield "D", i + 1, state, 2
        if turn or self.last:
            yield "I", i, role, 5
        if turn and turn != GONE:
            own, extra = turn.lower(), 5 * turn.isupper()
            if own == role or own == "s" and not state:
                yield "K", i + 1, own, extra
            yield "R", i + 1, role, 1 + extra

    def _search(self, i: int, state: str, left: int) -> int:
        """FOUND if an end can be had for what is left; self.edits then leads there. Otherwise the least that it costs."""
        least = self.least.get((i, state), self.ahead[i])
        if left < least:
            return least
        if i == len(self.turns) and state in self.ends:
            return FOUND
        least = NEVER
        if self._in_reach(i, state):
            for letter, to, then, cost in self._steps(i, state):
                self.edits.append(letter)
                more = self._search(to, then, left - cost)
                if more == FOUND:
                    return FOUND
                self.edits.pop()
                least = min(least, cost + more)
        self.least[i, state] = least
        return least

    def cheapest(self, state: str = "") -> tuple[int, str]:
        """Cost and letters of the edits; the cost is NEVER if no end can be reached."""
        bound = self.least.get((0, state), self.ahead[0])
        while bound < NEVER:
            self.edits = []
            more = self._search(0, state, bound)
            if more == FOUND:
                self.least[0, state] = bound
                return bound, "".join(self.edits)
            bound = more
        return NEVER, ""


def mend(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a whole conversation."""
    cut = range(0, max(len(turns) - 1, 0) // BLOCK * BLOCK, BLOCK)
    blocks = [{end: Search(turns[i:i + BLOCK], (end,), last=False) for end in STATES} for i in cut]
    last = Search(turns[len(cut) * BLOCK:])
    # Least cost from each state at the beginning of a block to a sound end, from the last block back.
    rest = [{state: last.cheapest(state)[0] for state in (STATES if blocks else STATES[:1])}]
    for block in reversed(blocks):
        rest.append({state: min(block[end].cheapest(state)[0] + cost for end, cost in rest[-1].items())
                     for state in STATES})
    total, state, edits = rest.pop()[""], "", []
    left = total
    for block in blocks:
        after = rest.pop()
        # All of these end with the block's last turn, so that none is the beginning of another.
        found = [(*reversed(search.cheapest(state)), end) for end, search in block.items()]
        letters, cost, state = min(x for x in found if x[1] + after[x[2]] == left)
        edits.append(letters)
        left -= cost
    return total, "".join(edits) + last.cheapest(state)[1]


def steps_of(turns: str, edits: str) -> Iterator[tuple[int | None, str, str | None, int]]:
    """(place of the turn or None, letter, new role or None, cost) of each edit."""
    i, state = 0, ""
    for letter in edits:
        cut = letter in "KR" and turns[i].isupper()
        state = {"D": state, "K": turns[i].lower() if letter == "K" else ""}.get(letter, FOLLOWS[state])
        yield (None if letter == "I" else i, letter, ROLES[state] if letter in "IR" else None,
               {"D": 2, "I": 5, "K": 0, "R": 1}[letter] + 5 * cut)
        i += letter != "I"


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    """Sorted rows by conversation, however many batches one fills."""
    return groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["conversation"])


def _batches(rows: Iterable[tuple], schema: StructType) -> Iterator[pa.RecordBatch]:
    shape = to_arrow_schema(schema)
    for part in batched(rows, 10_000):
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*part, strict=True), shape.types, strict=True)], shape)


def _plan(schema: StructType, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def steps() -> Iterator[tuple]:
        for conversation, rows in _conversations(batches):
            turns = "".join(row["turns"] for row in rows)
            for n, step in enumerate(steps_of(turns, mend(turns)[1])):
                yield conversation, n, *step

    yield from _batches(steps(), schema)


def find_faults(conversations: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The turns of each conversation in order, with what is wrong with them.

    Columns: conversation, place (from 0), turn, role, text, fault, illegal
    (the role can't follow the one before) and gap (turn numbers left out since
    the turn before). fault is the first that holds of blank (no visible
    character), duplicate (role and text stood earlier) and truncated (no
    closing mark at the end), else null.

    Turns stand in order of their number, those without one first; equal numbers
    in order of role and text. A null role or text counts as one space. Rows
    without a conversation take no part, and other columns are ignored.
    """
    line = Window.partitionBy("conversation").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn"))
    initial = F.substring("role", 1, 1)
    seen = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    pair = F.concat(F.lag(initial).over(line), initial)
    return (conversations.where(F.col(id_column).isNotNull())
            .select(F.col(id_column).alias("conversation"), F.col("turn").cast("long").alias("turn"),
                    F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
            .repartition("conversation")
            .withColumn("copy", F.row_number().over(same))
            .select("conversation", (F.row_number().over(line) - 1).cast("long").alias("place"), "turn", "role", "text",
                    F.when(seen == "", "blank").when(F.col("copy") > 1, "duplicate")
                    .when(~F.substring(seen, -1, 1).isin(".", "!", "?"), "truncated").alias("fault"),
                    F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
                    F.greatest(F.col("turn") - F.lag("turn").over(line) - 1, F.lit(0)).alias("gap")))


def _as_searched() -> Column:
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return (F.when(F.col("fault").isin("blank", "duplicate"), GONE)
            .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))


def repair(conversations: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Every edit of every conversation, in order, with the turn that it leaves.

    The columns of find_faults, and step (from 0), edit (D, I, K or R) and its
    cost. role and text are those after the edit; rows with D hold the turn that
    goes. Without these rows, the result is the repaired conversations. An
    inserted turn has no place, and its text is empty. See find_faults for
    nulls, ties and repeated rows; a conversation without rows has none here.
    """
    faults = find_faults(conversations, id_column)
    shape = (StructType().add(faults.schema["conversation"]).add("step", "long").add("place", "long")
             .add("edit", "string").add("new_role", "string").add("cost", "long"))
    blocks = (faults.groupBy("conversation", F.floor(F.col("place") / BLOCK).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("place", _as_searched().alias("as")))).alias("turns"))
              .select("conversation", "block", F.array_join("turns.as", "").alias("turns")))
    plan = (blocks.repartition("conversation").sortWithinPartitions("conversation", "block")
            .mapInArrow(partial(_plan, shape), shape))
    return (plan.join(faults, ["conversation", "place"], "left")
            .select("conversation", "step", "edit", "cost", "place", "turn",
                    F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                    "fault", "illegal", "gap"))


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _sum_up(schema: StructType, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def sums() -> Iterator[tuple]:
        for conversation, steps in _conversations(batches):
            found, audit, text, between = dict.fromkeys(COUNTS, 0), [], hashlib.sha256(), ""
            for step in steps:
                audit.append(step["edit"])
                found["cost"] += step["cost"]
                found["gaps"] += step["gap"] or 0
                found["illegal"] += step["illegal"] or False
                if step["fault"]:
                    found[step["fault"]] += 1
                if step["edit"] != "D":
                    text.update(f"{between}{step['role']}:{step['text']}".encode())
                    between = "\n"
            yield conversation, *found.values(), "".join(audit), text.hexdigest()

    yield from _batches(sums(), schema)


def sum_up(repaired: DataFrame) -> DataFrame:
    """One row for each conversation that repair edited.

    Counts of gaps, faults and illegal neighbours before the repair, the cost and
    letters of the edits (audit), and the SHA-256 of the repaired turns (role:text,
    joined by line feeds). Turns are read one after the other, so a long
    conversation doesn't have to fit into memory.
    """
    shape = StructType().add(repaired.schema["conversation"])
    for name in COUNTS:
        shape = shape.add(name, "long")
    shape = shape.add("audit", "string").add("repaired_sha256", "string")
    return (repaired.repartition("conversation").sortWithinPartitions("conversation", "step")
            .mapInArrow(partial(_sum_up, shape), shape))
