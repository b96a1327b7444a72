"""Repairing the turn structure of conversations at the lowest cost.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn. Iterative-deepening A* finds the cheapest edits that get there:
a depth-first search tries the edits of each turn in ASCII order of their
initials, under a cost bound that grows until a path is accepted, and remembers
which states failed with which budget. The first accepted path is the answer.

Texts stay in blocks of turns spread over the cluster. The search sees two
characters for each turn, in segments that it joins by their costs, so its time
grows with the length of a conversation and not with its square.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellspark.session import fresh_path, ship_package

SPACES = " \t\n\x0b\f\r"
SOUND, BLANK, DUPLICATE, TRUNCATED = "0", "1", "2", "3"
DELETE, INSERT, REROLE, TRUNCATION = 3, 2, 2, 1    # costs; keeping a turn is free
BLOCK_TURNS = 256     # turn numbers that one stored row covers
SEGMENT_TURNS = 32    # turns that one search covers

# The state is the initial of the last role kept, "" at the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
FINAL = {"": 0, "a": 0}
ROLES = {"u": "user", "a": "assistant"}

COUNTS = ["blank", "duplicate", "truncated", "illegal", "cost"]
PIECES = pa.list_(pa.struct([("block", pa.int64()), ("audit", pa.string()),
                             ("turns", pa.list_(pa.struct([("at", pa.int32()), ("role", pa.string())])))]))


class Segment:
    """Searches some consecutive turns, given what the rest costs from each state (``ends``)."""

    def __init__(self, turns: str, ends: dict[str, int], last: bool):
        self.turns = [turns[i:i + 2] for i in range(0, len(turns), 2)]
        self.ends, self.last = ends, last
        # No path from turn i on can cost less than bound[i].
        self.bound = [min(ends.values())]
        for initial, fault in reversed(self.turns):
            least = DELETE if fault in (BLANK, DUPLICATE) else TRUNCATION * (fault == TRUNCATED) + (initial == "-") * REROLE
            self.bound.append(self.bound[-1] + min(DELETE, least))
        self.bound.reverse()
        self.failed = {}

    def _search(self, at: int, state: str, budget: int) -> str | None:
        if self.bound[at] > budget or self.failed.get((at, state), -1) >= budget:
            return None
        if at == len(self.turns):
            if self.ends.get(state, budget + 1) <= budget:
                return ""
            edits = [("I", at, INSERT, None)] if self.last else []
        else:
            initial, fault = self.turns[at]
            edits = [("D", at + 1, DELETE, state), ("I", at, INSERT, None)]
            if fault not in (BLANK, DUPLICATE):
                extra = TRUNCATION * (fault == TRUNCATED)
                if initial in FOLLOWS[state]:
                    edits.append(("K", at + 1, extra, initial))
                edits.append(("R", at + 1, REROLE + extra, None))
        for edit, then, cost, role in edits:
            rest = self._search(then, FOLLOWS[state][-1] if role is None else role, budget - cost)
            if rest is not None:
                return edit + rest
        self.failed[at, state] = budget
        return None

    def cheapest(self, state: str) -> tuple[int, str]:
        budget = self.bound[0]
        while (path := self._search(0, state, budget)) is None:
            budget += 1
        return budget, path


@lru_cache(maxsize=20_000)
def _solve(turns: str, ends: tuple, last: bool, states: str) -> dict[str, tuple[int, str]]:
    segment = Segment(turns, dict(ends), last)
    return {state: segment.cheapest(state) for state in ("", *states)}


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Lowest cost of a repair and, of the cheapest ones, the ASCII-least initials of its edits.

    ``turns`` has two characters for each turn: the initial of its role (``-`` if
    no role of a sound conversation) and its fault. Segments are solved from the
    last to the first, each for every state that it can start in; an insertion
    belongs to the turn after it, so the segments' answers join to the least one.
    """
    width = 2 * SEGMENT_TURNS
    starts = range(0, max(len(turns), 1), width)
    ends, base, solved = FINAL, 0, []
    for start in reversed(starts):
        found = _solve(turns[start:start + width], tuple(sorted(ends.items())), start == starts[-1], "sua" if start else "")
        solved.append({state: path for state, (_, path) in found.items()})
        least = min(cost for cost, _ in found.values())
        total = base + found[""][0]
        base, ends = base + least, {state: cost - least for state, (cost, _) in found.items()}
    state, audit = "", []
    for start, paths in zip(starts, reversed(solved)):
        audit.append(paths[state])
        for edit, role, _ in _steps(paths[state], turns[start:start + width], state):
            state = role
    return total, "".join(audit)


def _steps(audit: str, turns: str, state: str):
    """(edit, state after it, turn it consumes) for each edit."""
    at = 0
    for edit in audit:
        if edit == "K":
            state = turns[2 * at]
        elif edit != "D":
            state = FOLLOWS[state][-1]
        yield edit, state, None if edit == "I" else at
        at += edit != "I"


def plan(blocks: list[dict]) -> dict:
    """Faults and repair of one conversation, given its blocks' turns in order."""
    turns = "".join(b["codes"] for b in blocks)
    faults, initials = turns[1::2], turns[::2]
    cost, audit = cheapest_edits(turns)
    pieces = [{"block": b["block"], "audit": [], "turns": []} for b in blocks]
    lengths = [len(b["codes"]) // 2 for b in blocks]
    piece, first = 0, 0
    for edit, state, at in _steps(audit, turns, ""):
        own = pieces[piece]
        own["audit"].append(edit)
        if edit != "D":
            own["turns"].append({"at": -1 if at is None else at - first, "role": None if edit == "K" else ROLES[state]})
        if at is not None and at + 1 == first + lengths[piece] and piece + 1 < len(pieces):
            first += lengths[piece]
            piece += 1
    for own in pieces:
        own["audit"] = "".join(own["audit"])
    illegal = sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))
    return {"blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
            "illegal": illegal, "cost": cost, "pieces": pieces}


def _plans(batches):
    for batch in batches:
        found = [plan(blocks) for blocks in batch.column("blocks").to_pylist()]
        columns = [pa.array([f[name] for f in found], PIECES if name == "pieces" else pa.int64()) for name in [*COUNTS, "pieces"]]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("gaps"), *columns], names=["id", "gaps", *COUNTS, "pieces"])


def repair(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Cheapest edits of every conversation, and its turns after them.

    A turn is blank without a visible character, else duplicate if an earlier one
    has its role and text, else truncated if its last visible character is none of
    ``.!?``. Blank and duplicate turns are deleted. Keeping a turn is free, another
    role or a new empty turn costs 2, deleting 3, and a truncated turn that stays 1.

    Returns one row for each block of a conversation's turn numbers (one for most),
    in order of ``block``: ``audit`` has the edits' initials (Delete, Insert, Keep,
    Rerole) and ``turns`` the repaired roles and texts. ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbours that do not follow each other), ``cost``
    and ``gaps`` (numbers missing between the first and last turn) are those of the
    whole conversation, the same in each of its rows.

    Turns are taken by number, nulls first, and those that share one by role and
    text. A null role or text counts as a single space; rows without a key form a
    conversation of their own. Other columns are ignored, whatever their names. An
    empty table gives an empty one.
    """
    spark = turns.sparkSession
    ship_package(spark)
    rows = turns.select(F.col(key).alias("id"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"),
                        F.coalesce(text, F.lit(" ")).alias("text"))
    seen = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    visible = F.btrim("text", F.lit(SPACES))
    fault = (F.when(visible == "", BLANK).when(F.col("seen"), DUPLICATE)
             .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    initial = F.substring("role", 1, 1)
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), fault)
    turn_row = F.struct("turn", "role", "text", "seen", code.alias("code"))
    path = fresh_path(spark, "conversations")
    (rows.withColumn("seen", seen).groupBy("id", F.floor(F.col("turn") / BLOCK_TURNS).alias("block"))
     .agg(F.sort_array(F.collect_list(turn_row)).alias("rows"), F.min("turn").alias("low"), F.max("turn").alias("high"))
     .withColumn("numbers", F.size(F.array_distinct(F.array_compact("rows.turn")))).write.parquet(path))
    blocks = spark.read.parquet(path)

    codes = F.array_join(F.transform("rows", lambda r: r["code"]), "").alias("codes")
    whole = blocks.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("block", codes))).alias("blocks"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"))
    schema = StructType([whole.schema["id"], *StructType.fromDDL(
        f"gaps bigint, {', '.join(f'{c} bigint' for c in COUNTS)}, "
        "pieces array<struct<block: bigint, audit: string, turns: array<struct<at: int, role: string>>>>")])
    plans = whole.select("id", "gaps", "blocks").mapInArrow(_plans, schema).select(
        F.col("id").alias("plan_id"), "gaps", *COUNTS, F.inline("pieces").alias("plan_block", "audit", "plan"))
    repaired = F.transform("plan", lambda t: F.struct(
        F.coalesce(t["role"], F.get("rows", t["at"])["role"]).alias("role"),
        F.coalesce(F.get("rows", t["at"])["text"], F.lit("")).alias("text")))
    return (blocks.join(plans, F.col("id").eqNullSafe(F.col("plan_id")) & F.col("block").eqNullSafe(F.col("plan_block")))
            .select(F.col("id").alias(key), "block", "audit", repaired.alias("turns"), "gaps", *COUNTS))
