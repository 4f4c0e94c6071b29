"""Conversation repair against a search through all edit lists. All turns are made up for the test."""

from __future__ import annotations

import heapq
import random
import re

from starledger.llm.conversation_repair import repaired_conversations

SOUND = re.compile(r"(s?(ua)+)?")
BLANK = " \t\n\v\f\r"


def cheapest(turns):
    """(cost, edits, written turns) by best-first search over (cost, edits)."""
    seen, faults = set(), []
    for role, text in turns:
        rest = text.strip(BLANK)
        faults.append("blank" if not rest else "duplicate" if (role, text) in seen else "" if rest[-1] in ".!?" else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, roles, written = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, edits, written, faults
        if (at, roles) in done or not any(SOUND.fullmatch(roles + more) for more in ("", "a", "ua")):
            continue
        done.add((at, roles))
        if len(roles) <= 2 * len(turns) + 2:
            for new in ("user", "assistant"):
                heapq.heappush(queue, (cost + 2, edits + "I", at, roles + new[0], (*written, (new, ""))))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, roles, written))
            if faults[at] not in ("blank", "duplicate"):
                cost += faults[at] == "truncated"
                if role:
                    heapq.heappush(queue, (cost, edits + "K", at + 1, roles + role[0], (*written, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 2, edits + "R", at + 1, roles + new[0], (*written, (new, text))))


def test_least_edits_match_a_full_search(spark):
    rng = random.Random(7)
    rows, want = [], {}
    for conv in range(250):
        turns = [(rng.choice(["user", "assistant", "assistant", "user", "system", "tool", ""]), rng.choice(["Yes.", "No!", "why", " ", "So? ", f"{k}."]))
                 for k in range(rng.randint(1, 7))]
        rows += [(conv, k, *t, "x") for k, t in enumerate(turns)]
        want[conv] = cheapest(turns)
    got = repaired_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, id string")).collect()
    assert len(got) == len(want)
    for r in got:
        cost, edits, written, faults = want[r.conv_id]
        assert (r.cost, r.audit, [tuple(t) for t in r.repaired]) == (cost, edits, list(written))
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))


def test_long_conversation_and_odd_rows(spark):
    long = [(1, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(20_000) if k != 10_001]
    odd = [(2, None, None, None), (None, 5, "user", "Hi."), (None, 9, "assistant", "Yes."), (3, 4, "user", "a. "), (3, 4, "user", "a. "),
           (4, 0, "system", "S.")]
    got = {r.conv_id: r for r in repaired_conversations(spark.createDataFrame(long + odd, "conv_id int, turn int, role string, text string")).collect()}
    assert got[1].audit == "K" * 10_001 + "I" + "K" * 9_998
    assert (got[1].gaps, got[1].illegal, got[1].cost) == (1, 1, 2)
    assert (got[2].gaps, got[2].blank, got[2].audit, got[2].repaired) == (0, 1, "D", [])
    assert (got[None].gaps, got[None].cost, got[None].audit) == (3, 0, "KK")
    assert (got[3].duplicate, got[3].audit, got[3].cost) == (1, "KDI", 5)
    assert (got[4].audit, got[4].cost) == ("D", 3)


def test_no_turns_give_no_rows(spark):
    assert repaired_conversations(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).count() == 0
