"""Finding faults in conversations and mending their order with the fewest edits.

A sound conversation has turns of user and assistant in alternation, the user
first and the assistant last, after at most one system turn. Rows are kept, given
the role that is due, or deleted, and turns with empty text are inserted. Blank and
duplicate rows must go; a truncated row may stay at a small cost.

The cheapest edits are found by iterative-deepening A*: a depth-first search that
tries edits in the order of their initials (Delete, Insert, Keep, Rerole) within a
cost bound that grows until it succeeds, with a table of states known to fail. So
the first way found is the cheapest, and of equally cheap ones the first in the
alphabet. A conversation of more than ``PIECE`` rows is searched in pieces, for each
state of the dialogue at their borders, and the best pieces are joined.

Each conversation's rows come to one task in order, twice: first without their
texts, for the search, then with them, so that no conversation is held as a whole.

Defined results: a null role or text counts as one space; rows go by turn, nulls
first, then by role and by the digest of the text; a repeated row is a duplicate;
rows without a conversation id are one conversation; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
PIECE = 10
CACHED_SEARCHES = 50_000
ROWS_OUT = 2_000
TEXT_OUT = 4_000_000

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FINAL = frozenset((NOTHING, ASSISTANT))
#: The state of a dialogue after a turn with this initial.
FOLLOWING = {
    (NOTHING, "s"): SYSTEM,
    (NOTHING, "u"): USER,
    (SYSTEM, "u"): USER,
    (ASSISTANT, "u"): USER,
    (USER, "a"): ASSISTANT,
}
SOUND_NEIGHBOURS = ("su", "ua", "au")
MUST_GO = "-"


def due(state: int) -> int:
    """The state after the turn of user or assistant that is due next."""
    return ASSISTANT if state == USER else USER


def least_costs(rows: str) -> list[int]:
    """A lower bound of what the edits from each row on cost.

    Of two neighbours that can't follow each other, at least one must change.
    """
    forced, pairs = [0] * (len(rows) + 1), [0] * (len(rows) + 2)
    after = len(rows)  # the next row that may stay
    for i in range(len(rows) - 1, -1, -1):
        if rows[i] == MUST_GO:
            forced[i], pairs[i] = forced[i + 1] + DELETE_COST, pairs[i + 1]
            continue
        forced[i] = forced[i + 1] + TRUNCATED_COST * rows[i].isupper()
        wrong = after < len(rows) and (rows[i] + rows[after]).lower() not in SOUND_NEIGHBOURS
        pairs[i] = max(pairs[i + 1], pairs[after + 1] + REROLE_COST if wrong else 0)
        after = i
    return [f + p for f, p in zip(forced, pairs)]


@lru_cache(CACHED_SEARCHES)
def cheapest_edits(rows: str, state: int = NOTHING, goals: frozenset[int] = FINAL) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits that lead from ``state`` to a goal.

    ``rows`` has one letter per row: the role's initial, as a capital if the row is
    truncated, or ``MUST_GO``. None if no edits lead there.
    """
    least = least_costs(rows)
    failed: dict[tuple[int, int], int] = {}

    def search(at: int, state: int, budget: int) -> str | None:
        if at == len(rows) and state in goals:
            return ""
        if least[at] > budget or failed.get((at, state), -1) >= budget:
            return None
        row = rows[at] if at < len(rows) else None
        stays = 0 if row is None else TRUNCATED_COST * row.isupper()
        ways = []
        if row is not None:
            ways.append(("D", DELETE_COST, at + 1, state))
        ways.append(("I", INSERT_COST, at, due(state)))
        if row is not None and row != MUST_GO:
            kept = FOLLOWING.get((state, row.lower()))
            if kept is not None:
                ways.append(("K", stays, at + 1, kept))
            ways.append(("R", REROLE_COST + stays, at + 1, due(state)))
        for initial, cost, following, reached in ways:
            if cost <= budget:
                found = search(following, reached, budget - cost)
                if found is not None:
                    return initial + found
        failed[at, state] = budget
        return None

    # Deleting all rows and inserting two turns reaches whatever can be reached
    # by any edits, but for the state after a kept system turn, which is cheaper.
    for bound in range(least[0], DELETE_COST * len(rows) + 2 * INSERT_COST + 1):
        found = search(0, state, bound)
        if found is not None:
            return bound, found
    return None


def repair_plan(rows: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a conversation of any length."""
    if len(rows) <= PIECE:
        return cheapest_edits(rows)
    last = (len(rows) - 1) // PIECE * PIECE
    best = {state: cheapest_edits(rows[last:], state) for state in range(4)}
    for start in range(last - PIECE, -1, -PIECE):
        piece, joined = rows[start : start + PIECE], {}
        for state in range(4) if start else (NOTHING,):
            ways = []
            for reached, rest in best.items():
                # Only deleting keeps a dialogue from having begun.
                if reached < USER and state > reached:
                    continue
                own = cheapest_edits(piece, state, frozenset((reached,)))
                if own and rest:
                    ways.append((own[0] + rest[0], own[1] + rest[1]))
            joined[state] = min(ways, default=None)
        best = joined
    return best[NOTHING]


class Conversation:
    """What is known of one conversation while its rows pass."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.rows: list[str] = []
        self.first = self.turn = None
        self.turns = self.illegal = 0
        self.before = ""
        self.cost, self.audit = 0, ""
        self.at = self.state = 0
        self.searched = False

    def look_at(self, turn: int | None, role: str, fault: str | None) -> None:
        """Take a row's turn, role and fault into account for the search."""
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.turns = turn, self.turns + 1
        initial = role[:1]
        if self.rows and self.before + initial not in SOUND_NEIGHBOURS:
            self.illegal += 1
        self.before = initial
        if fault:
            self.faults[fault] += 1
        # Other roles can't stay as they are, whatever their initial.
        known = initial if initial in ("s", "u", "a") else "x"
        self.rows.append(MUST_GO if fault in ("blank", "duplicate") else known.upper() if fault else known)

    def gaps(self) -> int:
        return self.turn - self.first + 1 - self.turns if self.turns else 0

    def search(self) -> None:
        self.cost, self.audit = repair_plan("".join(self.rows))
        self.rows, self.searched = [], True

    def inserted(self) -> Iterator[tuple[str, str]]:
        """Turns to insert before the next row."""
        while self.audit[self.at : self.at + 1] == "I":
            self.at, self.state = self.at + 1, due(self.state)
            yield "assistant" if self.state == ASSISTANT else "user", ""

    def mend(self, role: str, text: str) -> Iterator[tuple[str, str]]:
        """The turns that stand for the next row after the repair."""
        if not self.searched:
            self.search()
        yield from self.inserted()
        edit, self.at = self.audit[self.at], self.at + 1
        if edit == "K":
            self.state = FOLLOWING[self.state, role[:1]]
            yield role, text
        elif edit == "R":
            self.state = due(self.state)
            yield "assistant" if self.state == ASSISTANT else "user", text


def mended(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, str | None, str | None]]:
    """Every repaired turn with its conversation, and after a conversation's last
    turn the conversation alone."""
    now = None
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "searched", "turn", "role", "fault", "text"))):
            conv_id, searched, turn, role, fault, text = row
            if now is None or conv_id != now.conv_id:
                if now is not None:
                    yield from ((now, *turn_) for turn_ in now.inserted())
                    yield now, None, None
                now = Conversation(conv_id)
            if searched:
                yield from ((now, *turn_) for turn_ in now.mend(role, text))
            else:
                now.look_at(turn, role, fault)
    if now is not None:
        yield from ((now, *turn_) for turn_ in now.inserted())
        yield now, None, None


def in_order(turns: DataFrame) -> DataFrame:
    """Rows of each conversation in order and in one partition: all without their
    texts, marked with their first fault, and then all with them."""
    rows = turns.select(
        "conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    ).withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    marked = rows.select(
        "conv_id",
        "turn",
        "role",
        "digest",
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"),
    ).withColumn("copy", F.row_number().over(same))
    fault = F.when(F.col("blank"), "blank").when(F.col("copy") > 1, "duplicate").when(F.col("truncated"), "truncated")
    bare = marked.select("conv_id", F.lit(False).alias("searched"), "turn", "role", "digest", fault.alias("fault"), F.lit(None).cast("string").alias("text"))
    whole = rows.select("conv_id", F.lit(True).alias("searched"), "turn", "role", "digest", F.lit(None).cast("string").alias("fault"), "text")
    return (
        bare.unionByName(whole)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "searched", F.col("turn").asc_nulls_first(), "role", "digest")
        .drop("digest")
    )


def repair_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position (from 1), role and text."""

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, position, held = [], 0, 0

        def batch() -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)], ["conv_id", "position", "role", "text"]
            )

        for conversation, role, text in mended(batches):
            if role is None:
                position = 0
                continue
            position += 1
            out.append((conversation.conv_id, position, role, text))
            held += len(text)
            if len(out) >= ROWS_OUT or held >= TEXT_OUT:
                yield batch()
                out, held = [], 0
        yield batch()

    return in_order(turns).mapInArrow(repair, "conv_id LONG, position LONG, role STRING, text STRING")


REPORT = {
    "conv_id": pa.int64(),
    "gaps": pa.int64(),
    "blank": pa.int64(),
    "duplicate": pa.int64(),
    "truncated": pa.int64(),
    "illegal": pa.int64(),
    "cost": pa.int64(),
    "audit": pa.string(),
    "repaired_sha256": pa.string(),
}


def report_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, rows by first fault, pairs of
    neighbours that can't follow each other, cost and initials of the edits, and the
    SHA-256 of the repaired turns as lines ``role:text``."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, digest, between = [], hashlib.sha256(), b""

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in out], kind) for i, kind in enumerate(REPORT.values())], list(REPORT)
            )

        for conversation, role, text in mended(batches):
            if role is not None:
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
                continue
            c = conversation
            out.append((c.conv_id, c.gaps(), *c.faults.values(), c.illegal, c.cost, c.audit, digest.hexdigest()))
            digest, between = hashlib.sha256(), b""
            if len(out) >= ROWS_OUT:
                yield batch()
                out = []
        yield batch()

    types = {pa.int64(): "LONG", pa.string(): "STRING"}
    return in_order(turns).mapInArrow(report, ", ".join(f"{name} {types[kind]}" for name, kind in REPORT.items()))
