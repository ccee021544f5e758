"""Repair of turn order in conversations, and their rendering for training.

A legal conversation may open with a system turn, then user and assistant take
turns, and the assistant has the last word.  Where a conversation breaks this,
the cheapest repair is found by dynamic programming over the roles reached so
far: turns are merged with the one before, relabelled, or preceded by an empty
turn.  Every source turn gives one row with its piece of the rendered text; the
pieces of a conversation, joined in order, are its whole rendering.

Markers such as ``<|user|>`` stand only where the rendering puts them: a text that
holds ``<|`` gets a backslash in between, and one more where it has some already, so
that no text can pose as a turn and ``unescaped`` gives back what was written.

Turns are ordered by number, null numbers last, then by text; repeated turns stay.
Unknown and null roles take whatever role is cheapest; null texts are empty.  A
conversation may be longer than a task can hold: its sections are summed up as
the costs from each role to each other, and joined by those.  An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import table
from tessera.session import shared_dir

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = (None, "system", "user", "assistant")
MERGE, RELABEL, UNKNOWN, INSERT = 1, 2, 1, 3
END = "<|end|>\n"
_NEVER = 10**9

#: Turns to put in between, by the role before and the next; pairs that are not here can't follow each other.
_BETWEEN = {
    (START, SYSTEM): (), (START, USER): (), (START, ASSISTANT): (USER,), (SYSTEM, USER): (), (SYSTEM, ASSISTANT): (USER,),
    (USER, ASSISTANT): (), (USER, USER): (ASSISTANT,), (ASSISTANT, USER): (), (ASSISTANT, ASSISTANT): (USER,),
}
_CLOSING = {START: (), SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}


def _steps(role: int) -> list[list[tuple[int, str]]]:
    """For a turn of this role (0: unknown), the cost and the action from each role before to each after."""
    steps = [[(_NEVER, "")] * 4 for _ in range(4)]
    for before in range(4):
        for after in (SYSTEM, USER, ASSISTANT):
            label = 0 if role == after else UNKNOWN if role == 0 else RELABEL
            ways = []
            if (between := _BETWEEN.get((before, after))) is not None:
                ways.append((label + INSERT * len(between), "insert" if between else "relabel" if label else "keep"))
            if before == after:
                ways.append((MERGE + label, "merge"))
            steps[before][after] = min(ways, default=(_NEVER, ""))
    return steps


STEPS = [_steps(role) for role in range(4)]


def costs(roles: list[int]) -> list[list[int]]:
    """The least cost of a section from each role before it to each role at its end."""
    total = [[0 if a == b else _NEVER for b in range(4)] for a in range(4)]
    for role in roles:
        step = STEPS[role]
        total = [[min(row[m] + step[m][b][0] for m in range(4)) for b in range(4)] for row in total]
    return total


def repair(roles: list[int], first: int = START, last: int | None = None) -> tuple[int, list[tuple[int, int, str]]]:
    """The least cost and, for each turn, the role before, its new role and the action.

    ``last`` fixes the role at the end; else the cost of closing counts.
    """
    best, back = [0 if s == first else _NEVER for s in range(4)], []
    for role in roles:
        ways = [min((best[m] + STEPS[role][m][b][0], m) for m in range(4)) for b in range(4)]
        back.append([m for _, m in ways])
        best = [cost for cost, _ in ways]
    ends = [(best[s] + INSERT * len(_CLOSING[s]), s) for s in range(4)] if last is None else [(best[last], last)]
    cost, state = min(ends)
    turns = []
    for role, came in zip(reversed(roles), reversed(back), strict=True):
        before = came[state]
        turns.append((before, state, STEPS[role][before][state][1]))
        state = before
    return cost, turns[::-1]


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(text: str, before: int, role: int, action: str, closes: bool) -> str:
    """A turn's piece of the conversation: what it ends and inserts before it, and its text."""
    text = escaped(text)
    if action == "merge":
        piece = "\n" + text
    else:
        empty = "".join(f"<|{ROLES[r]}|>\n{END}" for r in _BETWEEN[before, role])
        piece = (END if before != START else "") + empty + f"<|{ROLES[role]}|>\n{text}"
    return piece + END + "".join(f"<|{ROLES[r]}|>\n{END}" for r in _CLOSING[role]) if closes else piece


def _sections(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[dict]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return ((key, list(own)) for key, own in groupby(rows, key=lambda row: row["conv_id"]))


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """Each turn of each conversation with its new role, what was done and its piece of the rendering."""
    spark = conversations.sparkSession
    shared_dir(spark)
    role = F.coalesce(*[F.when(F.lower(F.trim("role")) == name, F.lit(i)) for i, name in enumerate(ROLES) if name], F.lit(0))
    order = [F.col("conv_id").asc_nulls_last(), F.col("turn").asc_nulls_last(), F.col("text").asc_nulls_last(), F.col("role").asc()]
    turns = conversations.select("conv_id", "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # A checkpoint fixes which rows are in which partition, since sections are told apart by it.
    turns = turns.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cost tables of the first and last conversation of a partition, which may go on in others."""
        first = last = None
        for key, rows in _sections(batches):
            last = (key, [row["role"] for row in rows])
            first = first or last
        if first:
            own = [first] if first is last else [first, last]
            yield pa.record_batch([pa.array([TaskContext.get().partitionId()] * len(own)), pa.array([k for k, _ in own], type=key_type), pa.array([sum(costs(r), []) for _, r in own], type=pa.list_(pa.int64()))], ["part", "conv_id", "costs"])

    kind = conversations.schema["conv_id"].dataType
    key_type = pa.int64() if kind.simpleString() == "bigint" else pa.int32() if kind.simpleString() == "int" else pa.string()
    found = sorted(turns.select("conv_id", "role").mapInArrow(edges, f"part long, conv_id {kind.simpleString()}, costs array<long>").collect(), key=lambda row: row["part"])
    ends: dict[tuple[int, object], tuple[int, int, bool]] = {}
    for key, rows in groupby(found, key=lambda row: row["conv_id"]):
        rows = list(rows)
        if len(rows) > 1:
            ends.update(_through([(row["part"], row["costs"]) for row in rows], key))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for key, rows in _sections(batches):
            first, last, closes = ends.get((part, key), (START, None, True))
            _, done = repair([row["role"] for row in rows], first, last)
            texts = [render(row["text"], *turn, closes and i == len(rows) - 1) for i, (row, turn) in enumerate(zip(rows, done, strict=True))]
            yield pa.record_batch(
                [pa.array([key] * len(rows), type=key_type), pa.array([row["turn"] for row in rows], type=pa.int64()), pa.array([ROLES[turn[1]] for turn in done]), pa.array([turn[2] for turn in done]), pa.array(texts)],
                ["conv_id", "turn", "role", "action", "rendered"],
            )

    return turns.select("conv_id", F.col("turn").cast("long"), "role", "text").mapInArrow(pieces, f"conv_id {kind.simpleString()}, turn long, role string, action string, rendered string")


def _through(sections: list[tuple[int, list[int]]], key: object) -> dict[tuple[int, object], tuple[int, int, bool]]:
    """The roles at both ends of each section of one conversation on its cheapest way through."""
    best, back = [0, _NEVER, _NEVER, _NEVER], []
    for _, table_ in sections:
        ways = [min((best[m] + table_[4 * m + b], m) for m in range(4)) for b in range(4)]
        back.append([m for _, m in ways])
        best = [cost for cost, _ in ways]
    state = min((best[s] + INSERT * len(_CLOSING[s]), s) for s in range(4))[1]
    found = {}
    for i in range(len(sections) - 1, -1, -1):
        found[sections[i][0], key] = (back[i][state], state, i == len(sections) - 1)
        state = back[i][state]
    return found


def chat_turns(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations, repaired and rendered."""
    return repaired_turns(table(spark, folder, "conversations"))
