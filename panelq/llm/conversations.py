"""Repair of conversations: the cheapest edits after which roles alternate and no turn is blank or repeated.

The least cost of repairing the rest of a conversation depends on the last role kept so far, so it is a vector
with one entry for each of four states, computed from the last turn backwards. Only some of these vectors are
stored; walking forward, the ones between two stored vectors are computed again, for about as many turns as
there are stored vectors, and the edits that keep to the least cost are written down.

Turns are sorted across the cluster and gathered into blocks. Nearly every conversation lies in one block and is
repaired where it is. The blocks of a longer one are reduced to their costs between states in as many tasks as
needed; a pass over these small rows gives each block the vector at its end, from which it is repaired.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from math import isqrt

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType
from pyspark.sql.window import Window

from panelq.functions.frames import join_on_key
from panelq.llm.storage import stored

# States: nothing kept yet, after a system turn, after a user's, after the assistant's. A conversation may end in the
# first and the last. `NEXT` is the state after the only turn of a user or the assistant that may follow.
NEXT, ROLE_LEFT = (2, 2, 3, 2), {2: "user", 3: "assistant"}
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
PRICE = {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}
NEVER = 1 << 60
END = (0, 2 * INSERT, INSERT, 0)
LEGAL = {"su", "ua", "au"}
BLANKS = "\t\n\v\f\r "

Kind = tuple[str, int] | None  # initial of the role and the cost of a truncated text; None if the turn has to go
Costs = tuple[int, int, int, int]


def cost_before(kind: Kind, after: Costs) -> Costs:
    """Least cost from before a turn to the end in each state, given the costs from after it."""
    best = [DELETE + cost for cost in after]
    if kind:
        initial, extra = kind
        for state in range(4):
            best[state] = min(best[state], REROLE + extra + after[NEXT[state]])
            if (state, initial) in KEPT:
                best[state] = min(best[state], extra + after[KEPT[state, initial]])
    user, assistant = min(best[2], INSERT + best[3]), min(best[3], INSERT + best[2])
    return min(best[0], INSERT + user), min(best[1], INSERT + user), user, assistant


def cheapest_edits(kinds: list[Kind], after: Costs, state: int) -> Iterator[tuple[str, int, int]]:
    """Initial of each edit, the turn it stands at and the state that it leads to; of equally cheap ones the ASCII-least."""
    step = isqrt(len(kinds)) + 1
    costs, marks = after, [after]
    for at in reversed(range(len(kinds))):
        costs = cost_before(kinds[at], costs)
        if at % step == 0:
            marks.append(costs)
    marks.reverse()
    for number, start in enumerate(range(0, len(kinds), step)):
        block = [marks[number + 1]]
        for kind in reversed(kinds[start:start + step]):
            block.append(cost_before(kind, block[-1]))
        for at, kind in enumerate(kinds[start:start + step], start):
            here, then = block.pop(), block[-1]
            while here[state] != DELETE + then[state] and here[state] == INSERT + here[NEXT[state]]:
                state = NEXT[state]
                yield "I", at, state
            if here[state] == DELETE + then[state]:
                yield "D", at, state
                continue
            kept = KEPT.get((state, kind[0]))
            if kept is not None and here[state] == kind[1] + then[kept]:
                state = kept
                yield "K", at, state
            else:
                state = NEXT[state]
                yield "R", at, state


def fault(text: str, seen: bool) -> str | None:
    """The first fault of a turn."""
    words = text.strip(BLANKS)
    return "blank" if not words else "duplicate" if seen else "truncated" if words[-1] not in ".!?" else None


def turn_faults(block: dict) -> list[str | None]:
    """Faults of a block's turns; `earlier` holds the lines that earlier blocks of the conversation have too."""
    seen, found = set(block.get("earlier") or ()), []
    for text, line in zip(block["texts"], block["lines"], strict=True):
        found.append(fault(text, line in seen))
        seen.add(line)
    return found


def turn_kinds(block: dict, faults: list[str | None]) -> list[Kind]:
    return [
        None if f in ("blank", "duplicate") else (role[:1], TRUNCATED if f else 0)
        for role, f in zip(block["roles"], faults, strict=True)
    ]


class Repair:
    """Figures, edits and digest of one conversation, block after block."""

    def __init__(self) -> None:
        self.count = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.first_turn = self.last_turn = self.role = None
        self.turns = self.state = self.kept = 0
        self.audit, self.digest = [], sha256()

    def add(self, block: dict) -> list[tuple[int, str, str, str]]:
        """Take in the next block; returns position, edit, role and text of every turn that it leaves."""
        for turn in block["turns"]:
            if turn is not None and turn != self.last_turn:
                self.turns += 1
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.last_turn = turn
        for role in block["roles"]:
            self.count["illegal"] += self.role is not None and self.role + role[:1] not in LEGAL
            self.role = role[:1]
        faults = turn_faults(block)
        for name in filter(None, faults):
            self.count[name] += 1
        kinds, left = turn_kinds(block, faults), []
        for edit, at, self.state in cheapest_edits(kinds, tuple(block.get("after") or END), self.state):
            self.audit.append(edit)
            self.count["cost"] += PRICE[edit]
            if edit == "I":
                left.append(self.leave(edit, ROLE_LEFT[self.state], ""))
            elif edit != "D":
                self.count["cost"] += kinds[at][1]
                role = block["roles"][at] if edit == "K" else ROLE_LEFT[self.state]
                left.append(self.leave(edit, role, block["texts"][at]))
        return left

    def finish(self) -> list[tuple[int, str, str, str]]:
        """Insert the turns that are missing at the end."""
        left = []
        while END[self.state]:
            self.state = NEXT[self.state]
            self.audit.append("I")
            self.count["cost"] += PRICE["I"]
            left.append(self.leave("I", ROLE_LEFT[self.state], ""))
        return left

    def leave(self, edit: str, role: str, text: str) -> tuple[int, str, str, str]:
        self.digest.update((b"\n" if self.kept else b"") + f"{role}:{text}".encode())
        self.kept += 1
        return self.kept, edit, role, text

    def figures(self) -> dict:
        gaps = 0 if self.last_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        return {"gaps": gaps, **self.count, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def in_batches(rows: Iterator[dict], schema: pa.Schema, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about `most` characters of text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(t) for t in row.get("texts", (row.get("text") or row.get("audit") or "",)))
        if size > most:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def gather_blocks(rows: Iterator[dict], most_turns: int, most_text: int) -> Iterator[dict]:
    """Blocks of sorted turns of one conversation each.

    A block is `closed` if no other task and no other block can hold turns of its conversation.
    """
    part = TaskContext.get().partitionId()
    block, size, number, first = None, 0, 0, True
    for row in rows:
        other = block is not None and row["id"] != block["id"]
        if block is None or other or len(block["turns"]) >= most_turns or size >= most_text:
            if block:
                yield block | {"closed": other and not first}
                # What follows in the same conversation is not closed either.
                first = not other
            block, size = {"id": row["id"], "part": part, "number": number, "turns": [], "roles": [], "texts": [], "lines": []}, 0
            number += 1
        role, text = row["role"], row["text"]
        block["turns"].append(row["turn"])
        block["roles"].append(role)
        block["texts"].append(text)
        block["lines"].append(blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest())
        size += len(text)
    if block:
        yield block | {"closed": False}


def costs_between(block: dict) -> list[int]:
    """Least cost through a block from each state to each state, row by row."""
    kinds, columns = turn_kinds(block, turn_faults(block)), []
    for to in range(4):
        costs = tuple(0 if state == to else NEVER for state in range(4))
        for kind in reversed(kinds):
            costs = cost_before(kind, costs)
        columns.append(costs)
    return [min(columns[to][state], NEVER) for state in range(4) for to in range(4)]


def costs_after(blocks: Iterator[dict]) -> Iterator[dict]:
    """The vector at the end of each block, for blocks that come last to first."""
    previous, costs = None, END
    for block in blocks:
        if previous is None or block["id"] != previous["id"]:
            costs = END
        yield {"part": block["part"], "number": block["number"], "after": list(costs)}
        between, previous = block["between"], block
        costs = tuple(min(between[4 * state + to] + costs[to] for to in range(4)) for state in range(4))


def repaired(blocks: Iterator[dict], turns: bool) -> Iterator[dict]:
    """Figures of each conversation, or all turns that are left, from blocks in order."""
    repair, current = None, None

    def ended() -> Iterator[dict]:
        left = repair.finish()
        yield from described(left) if turns else [{"id": current} | repair.figures()]

    def described(left: list[tuple[int, str, str, str]]) -> Iterator[dict]:
        for position, edit, role, text in left:
            yield {"id": current, "position": position, "edit": edit, "role": role, "text": text}

    for block in blocks:
        if repair is None or block["id"] != current:
            if repair:
                yield from ended()
            repair, current = Repair(), block["id"]
        left = repair.add(block)
        if turns:
            yield from described(left)
    if repair:
        yield from ended()


FIGURES = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
TURNS = "position long, edit string, role string, text string"


def streamed(df: DataFrame, function, schema: str) -> DataFrame:
    """`df` through a function of an iterator of rows to an iterator of rows, partition by partition."""
    arrow = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(function(row for batch in batches for row in batch.to_pylist()), arrow)

    return df.mapInArrow(run, schema)


def repair_conversations(
    conversations: DataFrame, every: DataFrame | None = None, turns: bool = False, id_column: str = "conv_id",
    turn_column: str = "turn", role_column: str = "role", text_column: str = "text", most_turns: int = 4096,
    most_text: int = 1 << 20,
) -> DataFrame:
    """One row per conversation with its faults, the cheapest edits that mend it and a digest of the result.

    Roles are told by their first letter and have to be one system turn at most, at the start, then user and assistant in
    turn, the assistant last. Turns without text or equal to an earlier one in role and text have to be deleted (cost 3).
    Others may be kept (0), given the role that fits (2) or deleted (3); empty turns of user or assistant may be inserted
    (2). A truncated text, one that ends without `.`, `!` or `?`, costs 1 unless it is deleted. `audit` holds the initials of
    the cheapest edits (keep, rerole, delete, insert), of equally cheap ones the ASCII-least; `gaps` counts the numbers
    that are missing between the first and the last turn, `illegal` the neighbours whose roles cannot follow each other.

    Null roles and texts count as one space. Turns without a number come first; those with the same number go by role, then
    by text (by its first 32 characters and then its hash). Rows that repeat are faults. A conversation of `every`, a table
    with the id column, that has no row gets zeros, an empty audit and the digest of nothing.

    With `turns`, the turns that are left are returned instead: position from 1, edit, role and text.
    """
    id_type = conversations.schema[id_column].dataType.simpleString()
    or_space = lambda column: F.coalesce(F.col(column), F.lit(" "))
    rows = conversations.select(
        F.col(id_column).alias("id"), F.col(turn_column).cast("long").alias("turn"), or_space(role_column).alias("role"),
        or_space(text_column).alias("text"), F.monotonically_increasing_id().alias("copy"),
    )
    # The last key deals out even the copies of one turn; ranges follow the order within each task.
    order = ["id", "turn", "role", F.left("text", F.lit(32)), F.xxhash64("text"), "copy"]
    block = f"id {id_type}, part int, number long, turns array<long>, roles array<string>, texts array<string>, " \
        "lines array<binary>, closed boolean"
    blocks = stored(streamed(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("copy"),
        lambda found: gather_blocks(found, most_turns, most_text), block,
    ), "conversation-blocks")

    open_blocks = blocks.filter("not closed")
    places = Window.partitionBy("id", "line").orderBy("part", "number")
    earlier = open_blocks.select("id", "part", "number", F.explode(F.array_distinct("lines")).alias("line")).withColumn(
        "before", F.row_number().over(places) - 1
    ).filter("before > 0").groupBy("part", "number").agg(F.collect_list("line").alias("earlier"))
    earlier = stored(earlier, "earlier-lines")
    open_blocks = join_on_key(open_blocks, earlier, ["part", "number"], "left")
    between = streamed(
        open_blocks, lambda found: (b | {"between": costs_between(b)} for b in found),
        f"id {id_type}, part int, number long, between array<long>",
    )
    last_first = ["id", F.desc("part"), F.desc("number")]
    after = streamed(
        between.repartition("id").sortWithinPartitions(*last_first), costs_after, "part int, number long, after array<long>"
    )
    open_blocks = join_on_key(open_blocks, after, ["part", "number"], "left")
    in_order = open_blocks.repartition("id").sortWithinPartitions("id", "part", "number")
    schema = f"id {id_type}, {TURNS if turns else FIGURES}"
    found = [streamed(df, lambda rows: repaired(rows, turns), schema) for df in (blocks.filter("closed"), in_order)]
    found = found[0].unionByName(found[1])
    if every is not None and not turns:
        missing = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
        ids = every.select(F.col(id_column).alias("id")).distinct()
        joined = join_on_key(ids, found, ["id"], "left")
        found = joined.select("id", *[F.coalesce(c, missing.get(c, F.lit(0).cast("long"))).alias(c) for c in found.columns[1:]])
    return found.withColumnRenamed("id", id_column)
