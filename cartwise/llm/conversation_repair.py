"""Repair of broken conversations by the cheapest edits, with an audit trail.

A sound conversation is an optional system turn and then user and assistant
turns by turns, ending with the assistant.  Every turn is kept, given another
role or deleted, and empty turns may be inserted anywhere.  A dynamic programme
over the turns finds the cheapest edits, and among equally cheap ones the
alphabetically first trail of edit letters (D, I, K, R).

The trails compared on the way share their prefixes: each edit is a node linked
to the one before it.  A rolling hash of the trail finds an equal one that
exists already, and a look at its parent and letter rules out a collision, so
equal trails are always the same node.  Each node also knows its ancestors at
distances 1, 2, 4 and so on, so the first difference of two trails is found in
a logarithmic number of steps.

A long conversation is cut into parts.  Each part is solved for every state in
which it can begin, the parts' costs are chained, and then each part is
repaired on its own between the two states that the chain settled on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cartwise.llm.stored import stored

PART_BITS = 12  # a part has at most 4,096 turns
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SPACE = " \t\n\x0b\x0c\r"
NOT_SPACE = r"[^\x20\x09-\x0D]"

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # state after the one role that may be inserted or assigned
KEEP = {"s": {BEGIN: SYSTEM}, "u": {BEGIN: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
MISSING = (0, 2, 1, 0)  # turns to insert at the end of the conversation
ROLES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWS = frozenset(["su", "ua", "au"])

HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1


class Trails:
    """Sequences of edits that share their prefixes; node 0 is the empty one."""

    def __init__(self) -> None:
        self.edit, self.depth, self.hash = [""], [0], [0]
        self.up: list[tuple[int, ...]] = [()]  # ancestors at distances 1, 2, 4, ...
        self.by_hash: dict[int, list[int]] = {}

    def add(self, node: int, edit: str) -> int:
        """The trail of ``node`` with one more edit."""
        value = (self.hash[node] * HASH_BASE + ord(edit)) % HASH_PRIME
        same = self.by_hash.setdefault(value, [])
        for other in same:
            if self.up[other][0] == node and self.edit[other] == edit:
                return other
        up = [node]
        while len(self.up[up[-1]]) >= len(up):
            up.append(self.up[up[-1]][len(up) - 1])
        same.append(len(self.edit))
        self.edit.append(edit)
        self.depth.append(self.depth[node] + 1)
        self.hash.append(value)
        self.up.append(tuple(up))
        return same[-1]

    def _ancestor(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.up[node][(self.depth[node] - depth).bit_length() - 1]
        return node

    def less(self, a: int, b: int) -> bool:
        """Whether trail ``a`` sorts before trail ``b``."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self._ancestor(a, depth), self._ancestor(b, depth)
        if x == y:
            return self.depth[a] < self.depth[b]
        for k in range(len(self.up[x]) - 1, -1, -1):
            if k < len(self.up[x]) and self.up[x][k] != self.up[y][k]:
                x, y = self.up[x][k], self.up[y][k]
        return self.edit[x] < self.edit[y]

    def letters(self, node: int) -> str:
        found = []
        while node:
            found.append(self.edit[node])
            node = self.up[node][0]
        return "".join(reversed(found))


class _Best:
    """Cheapest trail to each state."""

    def __init__(self, trails: Trails) -> None:
        self.trails = trails
        self.cost: list[int | None] = [None] * 4
        self.node = [0] * 4

    def offer(self, state: int, cost: int, node: int, edit: str) -> None:
        if self.cost[state] is not None and cost > self.cost[state]:
            return
        new = self.trails.add(node, edit)
        if self.cost[state] is None or cost < self.cost[state] or self.trails.less(new, self.node[state]):
            self.cost[state], self.node[state] = cost, new

    def insert(self) -> None:
        """Allow inserted turns after the edits so far; an insertion never leads back to a cheaper state."""
        for state, after in enumerate(NEXT):
            if self.cost[state] is not None:
                self.offer(after, self.cost[state] + INSERT, self.node[state], "I")

    def states(self) -> list[int]:
        return [state for state in range(4) if self.cost[state] is not None]


def _solve(turns: list[dict], begin: int) -> _Best:
    """Cheapest trails from state ``begin`` over all ``turns`` to each state, ending with the last turn's edit."""
    best = _Best(Trails())
    best.cost[begin] = 0
    for turn in turns:
        best.insert()
        after = _Best(best.trails)
        extra = TRUNCATED if turn["fault"] == "truncated" else 0
        keep = KEEP.get(turn["role"][:1], {})
        for state in best.states():
            cost, node = best.cost[state], best.node[state]
            after.offer(state, cost + DELETE, node, "D")
            if turn["fault"] not in ("blank", "duplicate"):
                if state in keep:
                    after.offer(keep[state], cost + extra, node, "K")
                after.offer(NEXT[state], cost + REROLE + extra, node, "R")
        best = after
    return best


def _last_state(best: _Best) -> int:
    """State after the last turn from which the conversation is completed most cheaply."""
    chosen = None
    for state in best.states():
        cost = best.cost[state] + INSERT * MISSING[state]
        if chosen is None or cost < chosen[0] or cost == chosen[0] and best.trails.less(best.node[state], best.node[chosen[1]]):
            chosen = cost, state
    return chosen[1]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Turns of each part, from rows in order of conversation and part."""
    rows = (row for batch in batches for at in range(0, batch.num_rows, 1000) for row in batch.slice(at, 1000).to_pylist())
    for _, run in groupby(rows, itemgetter("conversation", "part")):
        yield list(run)


def _tables(rows: Iterator[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _price(turns: list[dict]) -> dict:
    """Costs of a part between all pairs of states, and the order of the trails from each state."""
    costs, order = [], []
    for begin in range(4):
        best = _solve(turns, begin)
        place = [sum(best.trails.less(best.node[o], best.node[s]) for o in best.states()) for s in range(4)]
        costs += [-1 if cost is None else cost for cost in best.cost]
        order += place
    return {**{k: turns[0][k] for k in ("conversation", "part")}, "costs": costs, "order": order, "last": turns[-1]["role"][:1]}


def _chain(parts: pa.Table) -> pa.Table:
    """States in which each part of one conversation begins and ends along the cheapest trail."""
    parts = parts.sort_by("part")
    costs, order, last = (parts.column(c).to_pylist() for c in ("costs", "order", "last"))
    total: list[int | None] = [0, None, None, None]
    place, back = [0] * 4, []
    for cost, own in zip(costs, order):
        came, sums = [0] * 4, [None] * 4
        for end in range(4):
            ways = [(total[s] + cost[4 * s + end], place[s], s) for s in range(4) if total[s] is not None and cost[4 * s + end] >= 0]
            if ways:
                sums[end], _, came[end] = min(ways)
        keys = [(place[came[end]], own[4 * came[end] + end]) for end in range(4)]
        total, place = sums, [sorted(keys).index(key) for key in keys]
        back.append(came)
    end = min((total[s] + INSERT * MISSING[s], place[s], s) for s in range(4) if total[s] is not None)[2]
    ends = []
    for came in reversed(back):
        ends.append((came[end], end))
        end = came[end]
    ends.reverse()
    return pa.table({
        "conversation": parts.column("conversation"), "part": parts.column("part"),
        "begin": pa.array([b for b, _ in ends], pa.int32()), "end": pa.array([e for _, e in ends], pa.int32()),
        "before": pa.array([None, *last[:-1]], pa.string()),
        "closing": pa.array([i == len(ends) - 1 for i in range(len(ends))]),
    })


def _repair(turns: list[dict]) -> Iterator[dict]:
    """The edits of one part, in order."""
    head = turns[0]
    best = _solve(turns, head["begin"] or BEGIN)
    end = _last_state(best) if head["end"] is None else head["end"]
    letters = best.trails.letters(best.node[end]) + "I" * (MISSING[end] if head["closing"] in (None, True) else 0)
    state, before, rest = head["begin"] or BEGIN, head["before"], iter(turns)
    for step, edit in enumerate(letters):
        row = {"conversation": head["conversation"], "part": head["part"], "step": step, "edit": edit}
        if edit == "I":
            state = NEXT[state]
            yield {**row, "cost": INSERT, "misplaced": False, "role": ROLES[state], "text": ""}
            continue
        turn = next(rest)
        initial = turn["role"][:1]
        row |= {"turn": turn["turn"], "fault": turn["fault"], "misplaced": before is not None and before + initial not in FOLLOWS}
        before = initial
        if edit == "D":
            yield {**row, "cost": DELETE}
            continue
        state = KEEP[initial][state] if edit == "K" else NEXT[state]
        cost = (REROLE if edit == "R" else 0) + (TRUNCATED if turn["fault"] == "truncated" else 0)
        yield {**row, "cost": cost, "role": turn["role"] if edit == "K" else ROLES[state], "text": turn["text"]}


def _arrow(kind: pa.DataType, *fields: tuple[str, pa.DataType]) -> pa.Schema:
    return pa.schema([("conversation", kind), *fields])


def repair_conversations(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    part_bits: int = PART_BITS,
) -> DataFrame:
    """The cheapest edits that turn every conversation into a sound one.

    Turns follow their number; those without one come first, and turns that
    share a number follow their role and text.  A turn's first fault is
    recorded: ``blank`` (white space at most), ``duplicate`` (role and text
    occur earlier in the conversation) or ``truncated`` (its text doesn't end
    in a full stop, exclamation or question mark).  Deleting a turn costs 4,
    a new role 3, an inserted turn 3, and a truncated turn that stays 3.
    Blank and duplicate turns are always deleted.

    Returns one row per edit: the conversation column, ``part`` and ``step``
    (which give the order), ``edit`` (D, I, K for keep, or R), ``cost``,
    ``turn``, ``fault`` and ``misplaced`` (its role can't follow the turn
    before, as they came) of the original turn, and ``role`` and ``text`` of
    the repaired one, null if deleted.  The rows with a role are the repaired
    conversation.

    A null role or text counts as empty; a role that begins with none of the
    letters s, u and a can't be kept.  Rows without a conversation are left out.
    An empty table gives an empty one.  A part has at most 2**``part_bits`` turns.
    """
    kept = turns.select(
        F.col(conversation_column).alias("conversation"),
        F.col(turn_column).cast("long").alias("turn"),
        F.coalesce(F.col(role_column).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
        F.monotonically_increasing_id().alias("tie"),
    ).filter("conversation is not null")
    order = ["conversation", "turn", "role", "text", "tie"]
    rows = stored(
        kept.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie")
        .withColumn("place", F.monotonically_increasing_id())
    )

    rows = rows.withColumn("digest", F.sha2(F.col("text").cast("binary"), 256))
    same = ["conversation", "role", "digest"]
    repeated = rows.groupBy(*same).agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    long = rows.groupBy("conversation").count().filter(F.col("count") > 2**part_bits).select("conversation", F.lit(True).alias("long"))
    last = F.substring(F.rtrim(F.translate("text", SPACE, " " * len(SPACE))), -1, 1)
    marked = rows.join(repeated, same, "left").join(long, "conversation", "left").select(
        "conversation", "turn", "role", "text", "place", "long",
        F.when(F.col("long"), F.shiftright("place", part_bits)).otherwise(0).cast("long").alias("part"),
        F.when(~F.col("text").rlike(NOT_SPACE), "blank")
        .when(F.col("place") > F.col("first"), "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated").alias("fault"),
    )

    kind = rows.schema["conversation"].dataType.simpleString()
    arrow_kind = to_arrow_type(rows.schema["conversation"].dataType)
    in_order = lambda df: df.repartition("conversation", "part").sortWithinPartitions("conversation", "part", "place")
    prices = in_order(marked.filter("long")).mapInArrow(
        lambda batches: _tables(map(_price, _runs(batches)), _arrow(
            arrow_kind, ("part", pa.int64()), ("costs", pa.list_(pa.int64())), ("order", pa.list_(pa.int64())), ("last", pa.string())
        )),
        f"conversation {kind}, part long, costs array<long>, order array<long>, last string",
    )
    ends = prices.groupBy("conversation").applyInArrow(
        _chain, f"conversation {kind}, part long, begin int, end int, before string, closing boolean"
    )
    edits = in_order(marked.join(ends, ["conversation", "part"], "left")).mapInArrow(
        lambda batches: _tables((edit for run in _runs(batches) for edit in _repair(run)), _arrow(
            arrow_kind, ("part", pa.int64()), ("step", pa.int32()), ("edit", pa.string()), ("cost", pa.int64()), ("turn", pa.int64()),
            ("fault", pa.string()), ("misplaced", pa.bool_()), ("role", pa.string()), ("text", pa.string())
        )),
        f"conversation {kind}, part long, step int, edit string, cost long, turn long, fault string, misplaced boolean, role string, text string",
    )
    return edits.withColumnRenamed("conversation", conversation_column)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    rows = (row for batch in batches for at in range(0, batch.num_rows, 1000) for row in batch.slice(at, 1000).to_pylist())
    for conversation, edits in groupby(rows, itemgetter("conversation")):
        row = dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], 0)
        audit, digest, first, turn, line_feed = [], hashlib.sha256(), None, None, b""
        for edit in edits:
            audit.append(edit["edit"])
            row["cost"] += edit["cost"]
            row["illegal"] += edit["misplaced"]
            if edit["fault"]:
                row[edit["fault"]] += 1
            if edit["turn"] is not None and edit["turn"] != turn:
                row["gaps"] += 0 if turn is None else edit["turn"] - turn - 1
                turn = edit["turn"]
            if edit["role"] is not None:
                digest.update(line_feed + f"{edit['role']}:{edit['text']}".encode())
                line_feed = b"\n"
        yield {"conversation": conversation, **row, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def repair_report(edits: DataFrame, conversation_column: str = "conv_id") -> DataFrame:
    """One row per conversation that :func:`repair_conversations` has edited.

    ``gaps`` counts the turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` the turns with that fault;
    ``illegal`` the neighbours whose roles can't follow each other.  ``cost`` is
    that of all edits, ``audit`` their letters in order, and
    ``repaired_sha256`` the digest of the repaired conversation, one line
    ``role:text`` per turn.  A digest is computed in sequence, so a conversation
    streams through one task, which holds none of its texts.
    """
    rows = edits.withColumnRenamed(conversation_column, "conversation")
    arrow_kind = to_arrow_type(rows.schema["conversation"].dataType)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = _arrow(arrow_kind, *((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired_sha256", pa.string()))
    return (
        rows.repartition("conversation").sortWithinPartitions("conversation", "part", "step")
        .mapInArrow(
            lambda batches: _tables(_report(batches), schema),
            f"conversation {rows.schema['conversation'].dataType.simpleString()}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string",
        )
        .withColumnRenamed("conversation", conversation_column)
    )
