"""Repairs the structure of conversations: after an optional system turn, user and assistant take turns.

The faults of each turn are found by windows over the conversation. Its turns then shrink to one letter each, and the cheapest edits
come from a dynamic programme over those letters and the four states that a valid conversation can be in. Going backward, it keeps
the costs of the states only at every square-root-th turn; going forward, it computes one block of costs anew at a time and takes
the first in ASCII order of the edits that cost least. The repaired text is digested as a stream in the order of the turns, so a task
holds a letter per turn and one batch of texts, however long the conversation is.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.text import ship_package
from claimscope.sources.tables import materialize, new_run_dir

#: Costs of the edits. A truncated turn that stays costs more.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: What a conversation can be in: before any turn, after the system's, a user's or an assistant's.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
COMPLETE = (START, ASSISTANT)
#: The state after a user's or assistant's turn that is inserted or renamed, by the state before.
ANSWER = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Letter of a turn that can't stay; others have their role's initial, a capital if the turn is truncated.
REMOVE = "x"
#: Plans remembered by a worker; most conversations are short and alike.
PLANS, SHORT = 50_000, 40

#: White space that doesn't count at the end of a turn.
SPACE = " \t\n\x0b\x0c\r"


def after(state: int, letter: str) -> int | None:
    """The state after a turn stays, or none if it can't stay there."""
    if letter in "sS":
        return SYSTEM if state == START else None
    wanted = ANSWER[state]
    return wanted if letter in ("uU" if wanted == USER else "aA") else None


def with_inserts(costs: list[float]) -> list[float]:
    """Costs if turns may be inserted first; more than two never help."""
    return [min(costs[q], INSERT + costs[ANSWER[q]], 2 * INSERT + costs[ANSWER[ANSWER[q]]]) for q in STATES]


def before(letter: str, costs: list[float]) -> list[float]:
    """The least costs from each state to the end, before a turn, given those after it."""
    out = []
    for q in STATES:
        best = DELETE + costs[q]
        if letter != REMOVE:
            extra = TRUNCATED * letter.isupper()
            best = min(best, extra + REROLE + costs[ANSWER[q]])
            if (stays := after(q, letter)) is not None:
                best = min(best, extra + costs[stays])
        out.append(best)
    return with_inserts(out)


def plan_repair(letters: str) -> tuple[int, str]:
    """The least cost, and of the cheapest sequences of edits (Delete, Insert, Keep, Rerole) the first in ASCII order."""
    n = len(letters)
    block = math.isqrt(n) + 1
    costs = with_inserts([0 if q in COMPLETE else math.inf for q in STATES])
    checkpoints = {n: costs}
    for i in range(n - 1, -1, -1):
        costs = before(letters[i], costs)
        if i % block == 0:
            checkpoints[i] = costs
    edits, state, total = [], START, costs[START]
    for first in range(0, n, block):
        last = min(n, first + block)
        known = [checkpoints[last]]
        for i in range(last - 1, first, -1):
            known.append(before(letters[i], known[-1]))
        known.append(checkpoints[first])
        for i in range(first, last):
            here, following, letter = known.pop(), known[-1], letters[i]
            extra = TRUNCATED * letter.isupper()
            while True:
                left = here[state]
                if left == DELETE + following[state]:
                    edits.append("D")
                elif left == INSERT + here[ANSWER[state]]:
                    edits.append("I")
                    state = ANSWER[state]
                    continue
                elif letter != REMOVE and (stays := after(state, letter)) is not None and left == extra + following[stays]:
                    edits.append("K")
                    state = stays
                else:
                    edits.append("R")
                    state = ANSWER[state]
                break
    while state not in COMPLETE:
        edits.append("I")
        state = ANSWER[state]
    return int(total), "".join(edits)


short_plan = lru_cache(PLANS)(plan_repair)


def repaired_roles(letters: str, edits: str) -> Iterator[tuple[str, str | None]]:
    """Each edit with the role that it gives; none if the turn keeps its own."""
    state, turn = START, iter(letters)
    for edit in edits:
        letter = next(turn) if edit != "I" else ""
        if edit == "K":
            state = after(state, letter)
        elif edit in "IR":
            state = ANSWER[state]
        yield edit, ROLES[state] if edit in "IR" else None


class Repaired:
    """The digest of a repaired conversation, fed with its turns in order."""

    def __init__(self, conversation, letters: str):
        self.conversation, self.digest, self.first = conversation, hashlib.sha256(), True
        self.cost, self.audit = (short_plan if len(letters) <= SHORT else plan_repair)(letters)
        self.edits = repaired_roles(letters, self.audit)

    def write(self, role: str, text: str) -> None:
        self.digest.update(f"{'' if self.first else chr(10)}{role}:{text}".encode())
        self.first = False

    def take(self, role: str, text: str) -> None:
        """One more original turn, after what is inserted before it."""
        for edit, given in self.edits:
            if edit == "I":
                self.write(given, "")
                continue
            if edit != "D":
                self.write(given or role, text)
            return

    def row(self) -> tuple:
        for _, given in self.edits:
            self.write(given, "")
        return self.conversation, self.cost, self.audit, self.digest.hexdigest()


def repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (conversation, place, role, text) in order; the text at place 0 holds the letters of all turns."""
    current, names = None, ["conv_id", "cost", "audit", "repaired_sha256"]

    def put_out(rows: list[tuple]) -> pa.RecordBatch:
        ids, *others = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), *map(pa.array, others)], names)

    for batch in batches:
        kind, rows = batch.column(0).type, []
        for conversation, place, role, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if place == 0:
                rows += [current.row()] if current else []
                current = Repaired(conversation, text)
            else:
                current.take(role, text)
        if rows:
            yield put_out(rows)
    if current:
        yield put_out([current.row()])


def marked_turns(turns: DataFrame) -> DataFrame:
    """Turns in order, with ``place`` (from 1), ``fault`` (blank, duplicate, truncated or null), ``illegal`` and their ``letter``.

    ``turns`` has conv_id, turn, role and text. Rows of one turn follow by role and text.
    """
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy("place")
    words = F.rtrim("text", F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    fault = (F.when(words == "", "blank").when(F.row_number().over(seen) > 1, "duplicate")
             .when(~F.right(words, F.lit(1)).isin(".", "!", "?"), "truncated"))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (
        turns.withColumns({
            "place": F.row_number().over(in_order), "pair": F.concat(F.lag(initial).over(in_order), initial),
            "digest": F.sha2(F.col("text").cast("binary"), 256)})
        .withColumn("fault", fault)
        .withColumn("illegal", F.coalesce(~F.col("pair").isin("su", "ua", "au"), F.lit(False)))
        .withColumn("letter", F.when(F.col("fault").isin("blank", "duplicate"), REMOVE)
                    .when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter))
    )


def in_order(letter: Column) -> Column:
    """The letters of a group's turns as one text."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", letter.alias("letter")))), lambda t: t["letter"]), "")


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults, cheapest repair and digest of the repaired turns of each conversation.

    Returns ``conv_id``; ``gaps`` (turn numbers missing between the least and the greatest); how many turns are ``blank``, ``duplicate``
    (role and text seen before) or ``truncated`` (no end mark), by the first that holds; ``illegal`` successions of roles; ``cost`` and
    ``audit`` of the edits; ``repaired_sha256`` of the lines ``role:text``. A null role or text counts as empty. Turns without a
    number come first; those with the same number follow by role and text. Roles count by their initial: other
    roles than system, user and assistant are renamed or deleted. An empty table has no conversations. Other columns are ignored.
    """
    ship_package(turns.sparkSession)
    named = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                         F.coalesce(text, F.lit("")).alias("text"))
    # Read three times. Both sides of the union below must not seem dealt out alike, or Spark leaves out the exchange after it.
    marked = materialize(marked_turns(named), f"{new_run_dir(turns.sparkSession, 'conversation-repair')}/turns")
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    faults = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        count("blank"), count("duplicate"), count("truncated"), F.count_if("illegal").alias("illegal"))
    letters = marked.groupBy("conv_id").agg(in_order(F.col("letter")).alias("text")).select(
        "conv_id", F.lit(0).alias("place"), F.lit("").alias("role"), "text")
    rows = letters.union(marked.select("conv_id", "place", "role", "text"))
    kind = turns.schema[conv_id].dataType.simpleString()
    repaired = rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        repair_batches, f"conv_id {kind}, cost long, audit string, repaired_sha256 string")
    return faults.join(repaired, faults["conv_id"].eqNullSafe(repaired["conv_id"])).drop(repaired["conv_id"])
