"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns by turns, ending with the assistant. Turns can be kept, given
another role, deleted or inserted, each at a cost. The cheapest repair is found
by depth-first branch-and-bound over the edits of one conversation.

That search sees two characters a turn. Texts are read in order and one at a
time, so a task's memory doesn't grow with the text of a conversation.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stratus.llm.tables import written

DELETE, INSERT, KEEP, REROLE = "DIKR"  # alphabetical, which settles ties
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt "
ROLES = {"u": "user", "a": "assistant"}
#: What came before a turn. Only these places can end a conversation, and each
#: has one role, besides system at the start, that may follow.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = PLACES = range(4)
MAY_END = (True, False, False, True)
NEXT_ROLE = ("u", "u", "a", "u")
AFTER = {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}


@dataclass(frozen=True)
class Costs:
    """Whole numbers. Inserting costs something; keeping a sound turn doesn't."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5  # for each truncated turn that stays


def edits(turns: str, at: int, before: int, costs: Costs) -> list[tuple[str, int, int, int]]:
    """``edit, cost, next turn, what came before that`` for all edits that can
    come next, in alphabetical order."""
    needed = NEXT_ROLE[before]
    insert = (INSERT, costs.insert, at, AFTER[needed])
    if at == len(turns):
        return [insert]
    found = [(DELETE, costs.delete, at + 2, before), insert]
    role, fault = turns[at:at + 2]
    if fault not in (BLANK, DUPLICATE):
        stays = costs.truncated if fault == TRUNCATED else 0
        if role == needed or before == START and role == "s":
            found.append((KEEP, stays, at + 2, AFTER[role]))
        found.append((REROLE, stays + costs.rerole, at + 2, AFTER[needed]))
    return found


def suffix_bounds(turns: str, costs: Costs) -> list[float]:
    """By turn, the least that repairing it and all later ones can cost, if what
    came before it may be anything."""
    rest = [0 if end else math.inf for end in MAY_END]
    bounds: list[float] = [0] * (len(turns) + 1)
    for at in range(len(turns), -1, -2):
        if at < len(turns):
            rest = [min(cost + rest[then] for _, cost, on, then in edits(turns, at, before, costs) if on > at)
                    for before in PLACES]
        for _ in ROLES:  # up to two turns are worth inserting at one place
            rest = [min(rest[before], costs.insert + rest[AFTER[NEXT_ROLE[before]]]) for before in PLACES]
        bounds[at] = min(rest)
    return bounds


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str, costs: Costs = Costs()) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of equally cheap ones, the edits
    that come first in alphabetical order.

    ``turns`` holds two characters a turn: its role's initial and its fault.
    Edits are tried in alphabetical order, so the first way to a place beats
    later ones that cost the same, and so does the first complete repair. The
    cost to beat starts at the lowest bound and rises until a repair is found:
    the search never follows prefixes far above the optimum.
    """
    bounds = suffix_bounds(turns, costs)
    to_beat, best = int(bounds[0]), None
    while best is None:
        to_beat += 1
        cheapest: dict[tuple[int, int], int] = {}  # prefixes by next turn and what came before it
        path: list[str] = []
        stack = [(0, 0, START, 0, "")]
        while stack:
            depth, at, before, cost, edit = stack.pop()
            if cost + bounds[at] >= to_beat or cost >= cheapest.get((at, before), to_beat):
                continue
            cheapest[at, before] = cost
            path[max(depth - 1, 0):] = edit
            if at == len(turns) and MAY_END[before]:
                to_beat, best = cost, "".join(path)
            stack += [(depth + 1, on, then, cost + price, letter)
                      for letter, price, on, then in reversed(edits(turns, at, before, costs))]
    return to_beat, best


def marked(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with ``digest`` of the text, which orders
    turns of the same number and role."""
    return turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).withColumn(
        "digest", F.sha2("text", 256))


def with_faults(turns: DataFrame) -> DataFrame:
    """Each turn's ``fault`` in place of its text: blank, duplicate (role and
    text seen earlier in the conversation), truncated (ends no sentence) or sound."""
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    last = F.substring(F.rtrim(F.translate("text", "\t\n\x0b\f\r", " " * 5)), -1, 1)
    return turns.withColumn("last", last).drop("text").withColumn("fault", F.when(F.col("last") == "", BLANK).when(
        F.row_number().over(seen) > 1, DUPLICATE).when(~F.col("last").isin(*".!?"), TRUNCATED).otherwise(SOUND))


def repair_plans(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row per conversation: ``conv_id, gaps, blank, duplicate, truncated,
    illegal, cost, audit``.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``illegal`` neighbours whose roles may not follow each other, ``audit`` has
    the initials of the cheapest edits.
    """
    schema = T.StructType([turns.schema["conv_id"], *(T.StructField(name, T.LongType()) for name in (
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), T.StructField("audit", T.StringType())])
    fields = to_arrow_schema(schema)

    def plan(conversation: object, codes: list[str], first: int | None, last: int | None, distinct: int) -> tuple:
        code = "".join(codes)
        roles, faults = code[::2], code[1::2]
        illegal = len(roles) - 1 - sum(a + b in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        gaps = 0 if first is None else last - first + 1 - distinct
        return conversation, gaps, *map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), illegal, *cheapest_edits(code, costs)

    def plan_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, codes, first, last, distinct = None, [], None, None, 0
        for batch in batches:
            done = []
            for conversation, turn, code in zip(*(column.to_pylist() for column in batch.columns)):
                if conversation != current and codes:
                    done.append(plan(current, codes, first, last, distinct))
                    codes, first, last, distinct = [], None, None, 0
                current = conversation
                codes.append(code)
                if turn is not None:
                    first, last, distinct = turn if first is None else first, turn, distinct + (turn != last)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(
                zip(*done) if done else [()] * len(fields), fields)], schema=fields)
        if codes:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(
                plan(current, codes, first, last, distinct), fields)], schema=fields)

    # a role without initial can't stay; a space stands for it
    code = F.concat(F.rpad(F.substring("role", 1, 1), 1, " "), "fault")
    repeated = F.col("fault") == DUPLICATE  # after the turn that it repeats
    return (with_faults(marked(turns)).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest", repeated)
            .select("conv_id", "turn", code).mapInArrow(plan_all, schema))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, position, role, text``.

    Rows of a conversation follow each other in order. Inserted turns have an
    empty text; a conversation without turns left has no rows.
    """
    schema = T.StructType([turns.schema["conv_id"], T.StructField("position", T.LongType()),
                           T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    fields = to_arrow_schema(schema)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, audit, at, before, position = None, "", 0, START, 0
        out: list[tuple] = []

        def add(role: str, text: str) -> None:
            nonlocal before, position
            out.append((conversation, position, role, text))
            before, position = AFTER[role[0]], position + 1

        def insert() -> None:
            nonlocal at
            while audit[at:at + 1] == INSERT:
                add(ROLES[NEXT_ROLE[before]], "")
                at += 1

        for batch in batches:
            for key, plan, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                insert()
                if plan is not None:
                    conversation, audit, at, before, position = key, plan, 0, START, 0
                    continue
                edit, at = audit[at], at + 1
                if edit != DELETE:
                    add(role if edit == KEEP else ROLES[NEXT_ROLE[before]], text)
            yield table(out)
            out.clear()
        insert()
        yield table(out)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(
            zip(*rows) if rows else [()] * len(fields), fields)], schema=fields)

    # each conversation's plan comes before its turns
    both = marked(turns).unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    return (both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest")
            .select("conv_id", "audit", "role", "text").mapInArrow(repair, schema))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` of the lines ``role:text`` of each
    conversation, whose rows must lie together and in order."""
    schema = T.StructType([repaired.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])
    fields = to_arrow_schema(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, None
        for batch in batches:
            done = []
            for conversation, position, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if position == 0:
                    if total:
                        done.append((current, total.hexdigest()))
                    current, total = conversation, hashlib.sha256()
                total.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield table(done)
        if total:
            yield table([(current, total.hexdigest())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(
            zip(*rows) if rows else [()] * len(fields), fields)], schema=fields)

    return repaired.mapInArrow(digest, schema)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, costs: Costs = Costs()) -> DataFrame:
    """``repair_plans`` with ``repaired_sha256`` of each repaired conversation.

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored.
    Null roles and texts are empty, null turns come first, a null conv_id is a
    conversation of its own, and repeated rows are duplicate turns. Ids in
    ``conversations`` that have no turns get zeros and an empty audit.
    """
    plans = written(repair_plans(turns, costs), "repair-plans")
    digests = conversation_digests(repaired_turns(turns, plans)).withColumnRenamed("conv_id", "repaired_id")
    report = plans.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").drop("repaired_id")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").alias("known_id")).distinct()
        report = ids.join(report, F.col("conv_id").eqNullSafe(F.col("known_id")), "left").drop(
            "conv_id").withColumnRenamed("known_id", "conv_id")
    return report.fillna(0, plans.columns[1:-1]).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}).select(
        *plans.columns, "repaired_sha256")
