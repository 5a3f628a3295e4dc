"""Repair of conversations whose turns are missing, repeated, cut off or given to the wrong side.

A sound conversation has an optional system turn, then user and assistant turns
in alternation, and ends with the assistant. The cheapest edits that make a
conversation sound are found by dynamic programming from its end to its start.
Costs are kept only at checkpoints, about as many as the square root of the
number of turns; the walk from the start works out the costs between two
checkpoints again when it gets there.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwood.llm.storage import stored

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# After which turn the conversation stands: nothing yet, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
STATES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# Which of user and assistant has to come next.
NEXT = (USER, USER, ASSISTANT, USER)
NEVER = 1 << 60
SOUND, BLANK, DUPLICATE, TRUNCATED = "-", "b", "d", "t"
FAULTS = (BLANK, DUPLICATE, TRUNCATED)
# Any byte but space and the ASCII controls 9 to 13.
VISIBLE = r"[^\x20\x09-\x0D]"


def _keeps(state: int, initial: str) -> bool:
    return STATES.get(initial) == NEXT[state] or (state == START and initial == "s")


def _with_inserts(costs: list[int]) -> list[int]:
    """Costs from each state when turns may be inserted before going on."""
    for _ in range(3):
        costs = [min(cost, INSERT_COST + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return costs


def _before(turn: tuple[str, str], after: list[int]) -> list[int]:
    """Costs from each state before a turn (role initial, fault), given those after it."""
    initial, fault = turn
    costs = [DELETE_COST + cost for cost in after]
    if fault not in (BLANK, DUPLICATE):
        stays = TRUNCATED_COST if fault == TRUNCATED else 0
        for state in range(4):
            change = after[STATES[initial]] if _keeps(state, initial) else REROLE_COST + after[NEXT[state]]
            costs[state] = min(costs[state], stays + change)
    return _with_inserts(costs)


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The least cost to make a conversation sound, and the edits in order.

    ``K`` keeps a turn, ``R`` gives it to the other side, ``D`` deletes it and
    ``I`` inserts an empty one. Of equally cheap edits, those that come first in
    ASCII order are taken.
    """
    span = isqrt(len(turns)) + 1
    end = _with_inserts([0, NEVER, NEVER, 0])
    costs, checkpoints = end, {}
    for at in reversed(range(len(turns))):
        if (at + 1) % span == 0:
            checkpoints[at + 1] = costs
        costs = _before(turns[at], costs)
    total, state, edits = costs[START], START, []
    for start in range(0, len(turns), span):
        stop = min(start + span, len(turns))
        block = [checkpoints.get(stop, end)]
        for at in reversed(range(start, stop)):
            block.append(_before(turns[at], block[-1]))
        for at in range(start, stop):
            after = block[stop - at - 1]
            left = block[stop - at][state]
            while True:
                initial, fault = turns[at]
                if left == DELETE_COST + after[state]:
                    edits.append("D")
                    break
                if left == INSERT_COST + block[stop - at][NEXT[state]]:
                    edits.append("I")
                    state = NEXT[state]
                    left = block[stop - at][state]
                    continue
                kept = _keeps(state, initial)
                edits.append("K" if kept else "R")
                state = STATES[initial] if kept else NEXT[state]
                break
    while end[state]:
        edits.append("I")
        state = NEXT[state]
    return total, "".join(edits)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults, cost and edits of each conversation; its turns arrive together and in order."""
    for conv_id, turns in groupby(_rows(batches), key=lambda row: row["conv_id"]):
        codes, numbers, lowest, last = [], 0, None, None
        for row in turns:
            codes.append((row["initial"], row["fault"]))
            if row["turn"] is not None and row["turn"] != last:
                numbers, last = numbers + 1, row["turn"]
                lowest = last if lowest is None else lowest
        cost, audit = cheapest_edits(codes)
        faults = [sum(fault == kind for _, fault in codes) for kind in FAULTS]
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(codes, codes[1:]))
        gaps = last - lowest + 1 - numbers if numbers else 0
        yield pa.RecordBatch.from_pylist([dict(zip(_PLAN.names, [conv_id, gaps, *faults, illegal, cost, audit]))], _PLAN)


_PLAN = pa.schema([("conv_id", pa.int64()), *[(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string())])


def repaired_lines(edits: str, turns: Iterator[dict]) -> Iterator[str]:
    """The lines ``role:text`` of a conversation after its edits."""
    state = START
    for kind in edits:
        turn = {"role": None, "text": ""} if kind == "I" else next(turns)
        if kind != "D":
            state = STATES[turn["role"][0]] if kind == "K" else NEXT[state]
            yield f"{turn['role'] if kind == 'K' else ROLES[state]}:{turn['text']}"


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each repaired conversation line by line; its edits arrive in a row before its turns."""
    for conv_id, rows in groupby(_rows(batches), key=lambda row: row["conv_id"]):
        digest = sha256()
        for place, line in enumerate(repaired_lines(next(rows)["text"], rows)):
            digest.update(("\n" * (place > 0) + line).encode())
        yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "repaired_sha256": digest.hexdigest()}], _DIGEST)


_DIGEST = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])


def repair_conversations(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Find each conversation's faults, the cheapest edits that repair it, and a digest of the result.

    ``turns`` has conv_id, turn, role and text. The result has conv_id, gaps
    (numbers missing between the first and the last turn), the turns whose first
    fault is to be blank, duplicate or truncated, illegal (neighbours that can't
    follow each other), cost, audit (see ``cheapest_edits``) and repaired_sha256 of
    the lines ``role:text``.

    Turns without a number come first; turns with equal numbers are ordered by role
    and text. A null role or text counts as one space. Null ids make one
    conversation. ``expected`` (conv_id) lists conversations that appear in the
    result even if they have no turns: with zeros, no edits and the digest of an
    empty text. Repeated rows are duplicates, an empty table gives an empty
    result, and other columns are ignored. Texts of any length pass through a task
    one after another; only a code for each turn of a conversation is held at once.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).repartition("conv_id")
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    place = F.row_number().over(Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy(F.col("turn").asc_nulls_first()))
    fault = (
        F.when(~F.col("text").rlike(VISIBLE), BLANK).when(F.col("place") > 1, DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND)
    )
    coded = rows.withColumn("place", place).withColumn("fault", fault).sortWithinPartitions("conv_id", *order, "place")
    coded = coded.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
    plans = stored(coded.mapInArrow(_plan, ", ".join(f"{f.name} {'string' if f.name == 'audit' else 'long'}" for f in _PLAN)), "conversation-edits")
    edits = plans.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    lines = edits.union(rows.select("conv_id", F.lit(1).alias("kind"), "turn", "role", "text")).repartition("conv_id")
    digests = lines.sortWithinPartitions("conv_id", "kind", *order).select("conv_id", "role", "text").mapInArrow(_digest, "conv_id long, repaired_sha256 string")
    repaired = plans.join(digests.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")
    if expected is None:
        return repaired
    listed = expected.select(F.col("conv_id").cast("long").alias("_id")).distinct()
    repaired = listed.join(repaired, F.col("_id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id").withColumnRenamed("_id", "conv_id")
    return repaired.fillna(0).fillna({"audit": "", "repaired_sha256": sha256().hexdigest()})
