"""Cheapest repair of conversations whose turns are lost, repeated, cut short or given to the wrong role.

A whole conversation is empty, or has user and assistant take turns after at most one system turn. The cheapest
edits that lead there are a shortest path (Viterbi) over its turns, whose costs are computed from the end. Long conversations
are cut into chunks that are computed at the same time: each takes a guess for the costs behind it. Where two
cost vectors differ only by a constant, so do all before them. So a chunk whose guess was wrong is run again only
until that happens, and only chunks whose begin changed otherwise make the one before them run again. From the stitched
costs, each chunk is then traced from its first turn on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.scratch import Scratch

#: Turns and characters after which a chunk ends.
CHUNK_TURNS, CHUNK_CHARS = 2000, 1 << 20
#: Short conversations that a task takes or puts out together.
TOGETHER = 64
#: Costs of edits: delete a turn, give it another role, insert an empty one; a kept text that breaks off costs CUT_SHORT.
DELETE, REROLE, INSERT, CUT_SHORT = 3, 2, 2, 1

# What the turns so far end with: nothing, the system's turn, a user's or an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a kept turn leads from each of them, by the role's initial, and where a turn that is inserted or given another role leads.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
MADE = (USER, USER, ASSISTANT, USER)
#: What is missing to a whole conversation.
END = (0, 2 * INSERT, INSERT, 0)

BLANK, REPEATED, BROKEN = 1, 2, 3
LONGS = pa.list_(pa.int64())

CHUNK = "conv_id long, part int, chunk int, roles array<string>, texts array<string>, faults array<int>, copies array<long>, behind array<long>, begin array<long>, costs binary"
CHUNK_KINDS = [pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.string()), pa.list_(pa.string()), pa.list_(pa.int32()), *[LONGS] * 3, pa.binary()]
DIGEST = "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
DIGEST_KINDS = [pa.int64()] * 6 + [pa.string()] * 2
REPAIRED = "conv_id long, part int, chunk int, edits string, cost long, roles array<string>, texts array<string>, blank long, duplicate long, truncated long, illegal long, first string, last string"


@lru_cache(100_000)
def _before(after: tuple[int, ...], initial: str, fault: int) -> tuple[int, ...]:
    """Costs from a turn on, from those behind it."""
    cut, new = CUT_SHORT * (fault == BROKEN), []
    for state in range(4):
        ways = [DELETE + after[state]]
        if fault not in (BLANK, REPEATED):
            ways.append(REROLE + cut + after[MADE[state]])
            if (state, initial) in KEPT:
                ways.append(cut + after[KEPT[state, initial]])
        new.append(min(ways))
    new[USER], new[ASSISTANT] = min(new[USER], INSERT + new[ASSISTANT]), min(new[ASSISTANT], INSERT + new[USER])
    return min(new[START], INSERT + new[USER]), min(new[SYSTEM], INSERT + new[USER]), new[USER], new[ASSISTANT]


def backward(roles: list[str], faults: list[int], copies: list[int], behind: list[int], known: np.ndarray | None = None) -> np.ndarray:
    """Costs before each turn and behind the last, by state. ``known`` are those of another guess for what lies behind."""
    out = np.empty((len(roles) + 1, 4), np.int64)
    out[-1] = behind
    least, after = min(behind), tuple(x - min(behind) for x in behind)
    for i in range(len(roles) - 1, -1, -1):
        new = _before(after, roles[i][:1], faults[i])
        least += min(new) + DELETE * (copies[i] - 1)
        after = tuple(x - min(new) for x in new)
        out[i] = np.array(after) + least
        if known is not None and len(set((out[i] - known[i]).tolist())) == 1:
            out[:i] = known[:i] + (out[i] - known[i])
            break
    return out


def trace(roles: list[str], faults: list[int], copies: list[int], costs: list[list[int]], state: int, last: bool) -> Iterator[tuple[str, int, int]]:
    """The cheapest edits from ``state`` on, least initials first: initial, place of the turn, state behind it.

    From each state an initial leads to one other state only, so taking the least that is cheapest gives the least string.
    """
    for i, (role, fault, n) in enumerate(zip(roles, faults, copies)):
        after, cut = [x + DELETE * (n - 1) for x in costs[i + 1]], CUT_SHORT * (fault == BROKEN)
        while DELETE + after[state] != costs[i][state] == INSERT + costs[i][MADE[state]]:
            state = MADE[state]
            yield "I", i, state
        kept = KEPT.get((state, role[:1]))
        if DELETE + after[state] == costs[i][state]:
            yield "D", i, state
        elif fault not in (BLANK, REPEATED) and kept is not None and cut + after[kept] == costs[i][state]:
            state = kept
            yield "K", i, state
        else:
            state = MADE[state]
            yield "R", i, state
        for _ in range(n - 1):
            yield "D", i, state
    while last and END[state]:
        state = MADE[state]
        yield "I", len(roles), state


def _batch(rows: list[tuple], schema: str, kinds: list[pa.DataType]) -> pa.RecordBatch:
    """Rows with the column names of ``schema``."""
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], names=[x.split()[0] for x in schema.split(", ")])


def _turns(rows: DataFrame) -> DataFrame:
    """Distinct turns with their copies and first fault; of equal texts in one role, all but the first are repeated."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    turns = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(earlier, REPEATED)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), BROKEN).otherwise(0))
    return turns.withColumn("fault", fault)


def _chunks(turns: DataFrame, chunk_turns: int) -> DataFrame:
    """Chunks of consecutive turns (see ``CHUNK``) with their costs, if nothing came behind them.

    All turns are dealt out in order, so a long conversation spans several tasks.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, chars, held, conversation, ready = TaskContext.get().partitionId(), 0, 0, [], None, []

        def done() -> tuple:
            roles, texts, copies, faults = map(list, zip(*held))
            costs = backward(roles, faults, copies, END)
            return conversation, part, number, roles, texts, faults, copies, END, costs[0].tolist(), costs.tobytes()

        for batch in batches:
            for conv, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "copies", "fault"))):
                if held and (conv != conversation or len(held) >= chunk_turns or chars > CHUNK_CHARS):
                    ready.append(done())
                    number, held = number + 1, []
                    if len(ready) >= TOGETHER or chars > CHUNK_CHARS:
                        yield _batch(ready, CHUNK, CHUNK_KINDS)
                        ready = []
                    chars = 0
                conversation = conv
                held.append(turn)
                chars += len(turn[1])
        if held:
            yield _batch([*ready, done()], CHUNK, CHUNK_KINDS)

    order = ["conv_id", "turn", "role", "text"]
    return turns.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, CHUNK)


def _mapped(function, columns: list[str], kinds: dict[str, pa.DataType]):
    """A function of one row's values, returning the values of new columns, for all rows of a task. ``columns`` pass through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                part = batch.slice(at, TOGETHER)
                new = zip(*(function(row) for row in part.to_pylist()))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), *(pa.array(v, k) for v, k in zip(new, kinds.values()))], names=[*columns, *kinds])
    return run


def _matrix(costs: bytes) -> np.ndarray:
    return np.frombuffer(costs, np.int64).reshape(-1, 4)


def _stitched(chunks: DataFrame, scratch: Scratch) -> DataFrame:
    """``(part, chunk, right, state, final)`` for the chunks of conversations that have several: their costs with what really
    lies behind them, up to a constant, the state before them, and whether they are the last."""
    order = Window.partitionBy("conv_id").orderBy("part", "chunk")
    several = F.count(F.lit(1)).over(Window.partitionBy("conv_id"))
    keys = chunks.select("conv_id", "part", "chunk").withColumn("several", several).where("several > 1").select("part", "chunk")
    left = scratch.keep(chunks.drop("texts").join(keys, ["part", "chunk"], "left_semi"))
    shape = lambda v: F.transform(v, lambda x: x - v[0])
    while True:
        true = left.withColumn("next", F.lead("begin").over(order))
        wrong = (F.col("next").isNotNull()) & (shape(F.col("next")) != shape(F.col("behind")))
        true = scratch.keep(true.withColumn("wrong", F.coalesce(wrong, F.lit(False))))
        if true.where("wrong").isEmpty():
            break
        kept = ["conv_id", "part", "chunk", "roles", "faults", "copies"]
        new_schema = ", ".join(f"{name} {dict(left.dtypes)[name]}" for name in [*kept, "behind", "costs", "begin"])

        def again(row: dict) -> tuple:
            costs = backward(row["roles"], row["faults"], row["copies"], row["next"], _matrix(row["costs"]))
            return row["next"], costs.tobytes(), costs[0].tolist()

        new = true.where("wrong").mapInArrow(_mapped(again, kept, {"behind": LONGS, "costs": pa.binary(), "begin": LONGS}), new_schema)
        left = scratch.keep(true.where("not wrong").select(*left.columns).unionByName(new))

    def leads(row: dict) -> tuple:
        """The state behind a chunk for each one before it."""
        ends = []
        for state in range(4):
            for _, _, state in trace(row["roles"], row["faults"], row["copies"], _matrix(row["costs"]).tolist(), state, False):
                pass
            ends.append(state)
        return ends,

    ends = true.mapInArrow(_mapped(leads, ["conv_id", "part", "chunk"], {"ends": LONGS}), "conv_id long, part int, chunk int, ends array<long>")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = (), START  # equal to no conversation
        for batch in batches:
            states = []
            for row in batch.to_pylist():
                if row["conv_id"] != conversation:
                    conversation, state = row["conv_id"], START
                states.append(state)
                state = row["ends"][state]
            yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("chunk"), pa.array(states, pa.int32())], names=["part", "chunk", "state"])

    # One short row for each chunk goes to the task that walks along a conversation.
    states = ends.repartition("conv_id").sortWithinPartitions("conv_id", "part", "chunk").mapInArrow(walk, "part int, chunk int, state int")
    return scratch.keep(true.select("part", "chunk", F.col("costs").alias("right"), F.col("next").isNull().alias("final")).join(states, ["part", "chunk"]))


def repair_conversations(rows: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Repair rows ``(conv_id, turn, role, text)``; see ``REPAIRED`` for the result, one row for each chunk of a conversation.

    ``edits`` has the initials of keep, delete, rerole and insert, ``roles`` and ``texts`` the turns as repaired; ``part`` and ``chunk``
    put the chunks in order. ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault, ``illegal`` neighbours
    inside the chunk whose roles may not follow each other; ``first`` and ``last`` are the initials at its ends.

    Turns go by ``turn``, a null one first, then by role and text; null roles and texts are empty. Every row is a turn, so repeated
    ones are faults. Rows without ``conv_id`` are one conversation. Other columns are left out.
    """
    scratch = Scratch(rows.sparkSession, "repaired")
    chunks = scratch.keep(_chunks(_turns(rows), chunk_turns))
    legal = {"su", "ua", "au"}

    def edit(row: dict) -> tuple:
        roles, texts, faults, copies = row["roles"], row["texts"], row["faults"], row["copies"]
        state, final = (START, True) if row["right"] is None else (row["state"], row["final"])
        edits, cost, new = [], 0, []
        for kind, i, state in trace(roles, faults, copies, _matrix(row["right"] or row["costs"]).tolist(), state, final):
            edits.append(kind)
            cost += {"D": DELETE, "I": INSERT, "R": REROLE, "K": 0}[kind] + CUT_SHORT * (kind in "KR" and faults[i] == BROKEN)
            if kind != "D":
                new.append((roles[i] if kind == "K" else "user" if state == USER else "assistant", "" if kind == "I" else texts[i]))
        count = lambda fault: sum(n for n, f in zip(copies, faults) if f == fault)
        initials = [r[:1] for r in roles]
        repeated = count(REPEATED) + sum(n - 1 for n, f in zip(copies, faults) if f not in (BLANK, REPEATED))
        illegal = sum(n - 1 for n in copies) + sum(a + b not in legal for a, b in zip(initials, initials[1:]))
        return "".join(edits), cost, [r for r, _ in new], [t for _, t in new], count(BLANK), repeated, faults.count(BROKEN), illegal, initials[0], initials[-1]

    strings, long = pa.list_(pa.string()), pa.int64()
    kinds = pa.string(), long, strings, strings, long, long, long, long, pa.string(), pa.string()
    names = [x.split()[0] for x in REPAIRED.split(", ")]
    edited = chunks.join(_stitched(chunks, scratch), ["part", "chunk"], "left").mapInArrow(_mapped(edit, names[:3], dict(zip(names[3:], kinds))), REPAIRED)
    return scratch.finish(edited)


def repair_digests(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns for each ``conv_id`` in ``conversations``.

    ``gaps`` counts the numbers missing between a conversation's turns. One without rows needs no repair. A conversation's chunks pass
    through a task one after the other, so that its text is never held whole.
    """
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict = {}
        ready: list[tuple] = []
        done = lambda: (total["conv_id"], *(total[c] for c in counts), "".join(total["edits"]), total["said"].hexdigest())
        rows = (row for batch in batches for at in range(0, len(batch), TOGETHER) for row in batch.slice(at, TOGETHER).to_pylist())
        for row in rows:
            if total and row["conv_id"] != total["conv_id"]:
                ready.append(done())
                total = {}
                if len(ready) >= TOGETHER:
                    yield _batch(ready, DIGEST, DIGEST_KINDS)
                    ready = []
            if not total:
                total = {"conv_id": row["conv_id"], "edits": [], "said": hashlib.sha256(), "turns": 0, "last": None, **dict.fromkeys(counts, 0)}
            for name in counts:
                total[name] += row[name]
            total["illegal"] += total["last"] is not None and total["last"] + row["first"] not in {"su", "ua", "au"}
            total["last"] = row["last"]
            total["edits"].append(row["edits"])
            for role, text in zip(row["roles"], row["texts"]):
                total["said"].update(f"{chr(10) * (total['turns'] > 0)}{role}:{text}".encode())
                total["turns"] += 1
        if total:
            yield _batch([*ready, done()], DIGEST, DIGEST_KINDS)

    order = ["conv_id", "part", "chunk"]
    repaired = repair_conversations(rows).repartition("conv_id").sortWithinPartitions(*order)
    found = repaired.mapInArrow(digest, DIGEST)
    gaps = rows.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    joined = ids.join(found, F.col("id").eqNullSafe(found["conv_id"]), "left").drop("conv_id").join(gaps, F.col("id").eqNullSafe(gaps["conv_id"]), "left").drop("conv_id")
    zero = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    return joined.select(F.col("id").alias("conv_id"), zero("gaps"), *map(zero, counts), F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("repaired_sha256"))
