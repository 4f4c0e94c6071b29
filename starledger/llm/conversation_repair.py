"""Cheapest repair of damaged conversations, with the least of the cheapest edit lists.

A sound conversation is empty, or an optional system turn followed by pairs of
user and assistant turns. Turns may be kept (free), given another role (2),
deleted (3; blank and repeated turns must go), or inserted without text (2);
a turn cut short adds 1 unless it is deleted. An edit list is written as the
initials of its edits (``K``, ``R``, ``D``, ``I``), and of the cheapest ones the
least by ASCII is taken.

A node is a place between two turns together with the role of the last turn
written. First the cost from every node to the end is found, from the last turn
to the first. Then the nodes are ranked by the least edit lists that start at
them over arcs of least cost, for lists of 1, 2, 4, 8 ... edits: the rank for
twice the length comes from the node's own rank and that of the node the same
number of edits on. Conversations whose first nodes have equal ranks have equal
lists, so one list for each rank is read off, through the same doubled pointers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("", "system", "user", "assistant")
# Which role (column) may follow which (row); the first row is the start of a conversation.
MAY_FOLLOW = np.array([[0, 1, 1, 0], [0, 0, 1, 0], [0, 0, 0, 1], [0, 0, 1, 0]], bool)
# The role that an edit writes after each role.
WRITTEN = np.array([2, 2, 3, 2])
MAY_END = np.array([True, False, False, True])
REROLE, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1
NEVER = 1 << 40
# Edits by ASCII; 0 marks the end.
EDITS = np.frombuffer(b"\0DIKR", np.uint8)

SOUND_PAIRS = ("su", "ua", "au")
MEANING = re.compile(r"[^\x20\x09-\x0D]")
# Turns repaired in one numpy run; a longer conversation is a run of its own.
RUN_TURNS = 1 << 15


def _with_inserts(cost: np.ndarray) -> np.ndarray:
    """Least cost when turns may also be inserted here; three in a row reach every role."""
    for _ in range(3):
        cost = np.minimum(cost, cost[:, WRITTEN] + INSERT)
    return cost


def _turn_edits(after: np.ndarray, role: np.ndarray, must_go: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cost of deleting, keeping and re-labelling a turn, for every role before it."""
    stays = np.where(must_go, NEVER, cut * CUT_SHORT)[:, None]
    kept = np.where(MAY_FOLLOW[:, role].T, np.take_along_axis(after, role[:, None], 1) + stays, NEVER)
    return after + DELETE, kept, after[:, WRITTEN] + REROLE + stays


def least_edits(sizes: np.ndarray, role: np.ndarray, must_go: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """(cost, edit list) of every conversation. ``sizes`` counts its turns; the others describe all turns in order.

    ``role`` is a place in ``ROLES`` (0: none of them).
    """
    turn_end = np.cumsum(sizes)
    end = turn_end + np.arange(len(sizes))
    cost = np.full((int(turn_end[-1]) + len(sizes), 4), NEVER)
    cost[end] = _with_inserts(np.where(MAY_END, 0, NEVER)[None])
    order = np.argsort(-sizes, kind="stable")
    longer = np.searchsorted(-sizes[order], -np.arange(sizes.max() + 1), side="right")
    for back in range(1, int(sizes.max()) + 1):
        some = order[:longer[back]]
        at, turn = end[some] - back, turn_end[some] - back
        cost[at] = _with_inserts(np.minimum.reduce(_turn_edits(cost[at + 1], role[turn], must_go[turn], cut[turn])))

    place = np.ones(len(cost), bool)
    place[end] = False
    before = np.flatnonzero(place)
    edit = np.zeros(cost.shape, np.int64)
    following = np.arange(cost.size).reshape(cost.shape)
    deleted, kept, relabelled = _turn_edits(cost[before + 1], role, must_go, cut)
    onward = (before[:, None] + 1) * 4
    every = np.arange(len(cost))[:, None] * 4
    # From the last to the first by ASCII: the least edit of least cost stays. Each leads to one node.
    for number, rows, price, head in ((4, before, relabelled, onward + WRITTEN), (3, before, kept, onward + role[:, None]),
                                      (2, slice(None), cost[:, WRITTEN] + INSERT, every + WRITTEN),
                                      (1, before, deleted, onward + np.arange(4))):
        best = price == cost[rows]
        edit[rows] = np.where(best, number, edit[rows])
        following[rows] = np.where(best, head, following[rows])

    edit, jump = edit.ravel(), following.ravel()
    rank, jumps = edit, []
    while edit[jump].any():
        rank = np.unique(rank * (int(rank.max()) + 1) + rank[jump], return_inverse=True)[1]
        jumps.append(jump)
        jump = jump[jump]
    start = (end - sizes) * 4
    _, first, same = np.unique(rank[start], return_index=True, return_inverse=True)
    node, owner, offset = start[first], np.arange(len(first)), np.zeros(len(first), np.int64)
    for level in reversed(range(len(jumps))):
        further = jumps[level][node]
        more = edit[further] > 0
        node, owner = np.append(node, further[more]), np.append(owner, owner[more])
        offset = np.append(offset, offset[more] + (1 << level))
    real = edit[node] > 0
    node, owner, offset = node[real], owner[real], offset[real]
    letters = EDITS[edit[node[np.lexsort((offset, owner))]]].tobytes().decode()
    borders = np.append(0, np.cumsum(np.bincount(owner, minlength=len(first)))).tolist()
    lists = [letters[a:b] for a, b in zip(borders, borders[1:], strict=False)]
    return cost.ravel()[start], [lists[k] for k in same.tolist()]


def _edited(turns: list[tuple], edits: str) -> list[dict]:
    """The turns after their edits."""
    out, rest, last = [], iter(turns), 0
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)[1:]
        if edit == "D":
            continue
        last = _role(role) if edit == "K" else int(WRITTEN[last])
        out.append({"role": role if edit == "K" else ROLES[last], "text": text})
    return out


def _role(role: str) -> int:
    return "sua".find(role[:1]) + 1 if role else 0


def _reports(conversations: list[tuple[object, list[tuple]]], kind: pa.DataType) -> pa.RecordBatch:
    sizes, role, must_go, cut, counts = [], [], [], [], []
    for _, turns in conversations:
        seen, n = set(), [0, 0, 0]
        for _, who, text in turns:
            last = text.rstrip(" \t\n\v\f\r")[-1:]
            fault = 0 if not last else 1 if (who, text) in seen else 2 if last not in ".!?" else 3
            seen.add((who, text))
            if fault < 3:
                n[fault] += 1
            role.append(_role(who))
            must_go.append(fault < 2)
            cut.append(fault == 2)
        sizes.append(len(turns))
        numbers = [t for t, _, _ in turns if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in SOUND_PAIRS for a, b in zip(turns, turns[1:], strict=False))
        counts.append((gaps, *n, illegal))
    cost, edits = least_edits(np.array(sizes), np.array(role), np.array(must_go), np.array(cut))
    repaired = [_edited(turns, e) for (_, turns), e in zip(conversations, edits, strict=True)]
    return pa.RecordBatch.from_arrays(
        [pa.array([k for k, _ in conversations], kind), *[pa.array(c, pa.int64()) for c in zip(*counts, strict=True)],
         pa.array(cost), pa.array(edits), pa.array(repaired, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))],
        names=["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"])


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by conversation; each is repaired once its last turn has been read."""
    waiting: list[tuple[object, list[tuple]]] = []
    turns, kind = 0, None
    for batch in batches:
        kind = batch.column(0).type
        for key, *turn in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if not waiting or waiting[-1][0] != key:
                if turns >= RUN_TURNS:
                    yield _reports(waiting, kind)
                    waiting, turns = [], 0
                waiting.append((key, []))
            waiting[-1][1].append(tuple(turn))
            turns += 1
    if waiting:
        yield _reports(waiting, kind)


def repaired_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                           role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cost and list of its edits, and its repaired turns.

    * ``gaps``: turn numbers missing between the first and the last
    * ``blank``, ``duplicate``, ``truncated``: turns without text, repeated (role
      and text), and not ending in ``.``, ``!`` or ``?``; each turn counts once,
      for the first that holds
    * ``illegal``: neighbours other than system-user, user-assistant, assistant-user
    * ``cost``, ``audit``: of the edits; ``repaired``: array of (role, text)

    Turns are taken by number, those without one first; equal numbers by role and
    text. A null role or text counts as empty, and rows without an id are one
    conversation. Roles are told apart by their first letter. Other columns are
    ignored, and no rows give no rows. The turns of a conversation meet in one
    task, as its least edits depend on all of them.
    """
    turns = rows.select(F.col(id_col).alias("id"), F.col(turn_col).cast("bigint").alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = turns.schema["id"].dataType.simpleString()
    counts = ", ".join(f"{c} bigint" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return (turns.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
            .mapInArrow(_repaired, f"id {kind}, {counts}, audit string, repaired array<struct<role: string, text: string>>")
            .withColumnRenamed("id", id_col))
