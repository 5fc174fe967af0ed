"""Conversations get the cheapest edits that a full search finds, however they are dealt out. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from panelq.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, part int, `after` string"
WORDS = ["Hi.", "Why?", "Well", " ", "", None, "Yes.\n", "no! ", "é", "Hi. And on", "\t\n"]
ROLES = ["user", "assistant", "system", "tool", None, "user", "assistant"]


def search(rows):
    """Cheapest edits by trying all of them in order of cost, then of their initials."""
    waiting = [(0, "", 0, "", ())]
    done = set()
    while waiting:
        cost, audit, at, roles, left = heapq.heappop(waiting)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, left
        state = (at, roles[-1:], roles == "s")
        if state in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(waiting, (cost + 2, audit + "I", at, roles + role[0], (*left, f"{role}:")))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(waiting, (cost + 3, audit + "D", at + 1, roles, left))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                for new, edit, price in ((role, "K", 0), ("user", "R", 2), ("assistant", "R", 2)):
                    heapq.heappush(waiting, (cost + price + extra, audit + edit, at + 1, roles + (new[0] or "-"), (*left, f"{new}:{text}")))
    raise AssertionError("no repair")


def plain(rows):
    """Figures of one conversation from (turn, role, text) rows."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, found, count = set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, text in rows:
        words = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        found.append((role, text, fault))
        if fault:
            count[fault] += 1
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(found, found[1:]))
    cost, audit, left = search(found)
    return gaps, *count.values(), illegal, cost, audit, hashlib.sha256("\n".join(left).encode()).hexdigest()


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(3)
    made = {None: [(1, "user", "Hi.")], 0: [(None, "user", "x")] * 3, 1: [(5, "system", "Be kind.")], 2: [(9, "assistant", "a" * 200_000)]}
    for number in range(3, 120):
        made[number] = [(rng.choice([None, *range(8)]), rng.choice(ROLES), rng.choice(WORDS)) for _ in range(rng.randint(1, 9))]
    made[200] = [(i // 2, rng.choice(ROLES), rng.choice([*WORDS, f"{i}.", f"{i}"])) for i in range(400)]  # most rows
    made[201] = [(1, "user", "Again.")] * 150
    return made


@pytest.mark.parametrize("most_turns", [4096, 7])
def test_repairs_match_a_full_search(spark, talks, most_turns):
    rows = [(number, *row, 1, "x") for number, own in talks.items() for row in own]
    random.Random(5).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    every = spark.createDataFrame([(n,) for n in [*talks, *talks, 999]], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(table, every, most_turns=most_turns).collect()}
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {number: plain(own) for number, own in talks.items()} | {999: empty}


def test_turns_that_are_left_give_the_digest(spark, talks):
    table = spark.createDataFrame([(number, *row, 1, "x") for number, own in talks.items() for row in own], SCHEMA)
    figures = {r.conv_id: r for r in repair_conversations(table).collect()}
    left = {}
    for r in sorted(repair_conversations(table, turns=True, most_turns=5).collect(), key=lambda r: r.position):
        left.setdefault(r.conv_id, []).append(r)
    for number, row in figures.items():
        own = left.get(number, [])
        assert [r.position for r in own] == list(range(1, len(own) + 1))
        assert "".join(r.edit for r in own) == row.audit.replace("D", "")
        assert hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in own).encode()).hexdigest() == row.repaired_sha256


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
