"""Repair of conversations whose turns are lost, empty, repeated, cut off or given to the wrong speaker.

A sound conversation may start with a system turn and then alternates between
user and assistant, ending with the assistant.  Every turn is kept, given to another
speaker or deleted, and empty turns are inserted, at the least total cost; of
equally cheap repairs, the one whose list of edits comes first in ASCII order.

What came before a place matters only through four states (nothing, system,
user, assistant), so forward and backward vectors of four costs meet in the middle
of a conversation.  The cheapest crossing, and among equal ones the one whose edits
so far come first, splits it into two halves that are repaired alike.  No table of
all turns is needed.

Long conversations are cut into segments.  A segment is summed up by its costs from
each state to each other, so the states at the cuts are chosen from those sums, and
then the segments are repaired independently by different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from homemart.llm.text import BLANKS, stored

SEGMENT_TURNS = 4096
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = "sua"  # of the speakers; any other initial has the number after theirs
SOUND, CUT_OFF, BLANK, DUPLICATE = range(4)
INSERT_COST, REROLE_COST, DELETE_COST, CUT_OFF_COST = 2, 2, 3, 1
NEVER = 1 << 60
_SPEAKERS = {USER: "user", ASSISTANT: "assistant"}
_AFTER = {NOTHING: {0: SYSTEM, 1: USER}, SYSTEM: {1: USER}, USER: {2: ASSISTANT}, ASSISTANT: {1: USER}}
_INSERTED = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ENDING = {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}  # turns to insert after the last one

# For each start state the (cost, rank) of reaching every state; ranks order the edits leading there.
Transfer = list[list[tuple[int, int]]]


def turn_code(initial: str, fault: int) -> str:
    """One letter for all that matters about a turn."""
    return chr(97 + 4 * (INITIALS.find(initial) if initial and initial in INITIALS else len(INITIALS)) + fault)


def _read(code: str) -> tuple[int, int]:
    return divmod(ord(code) - 97, 4)


@lru_cache(maxsize=None)
def turn_edits(code: str, enter: int, leave: int) -> tuple[int, str]:
    """The cheapest edits at one turn between two states: insertions before it, then its own edit."""
    speaker, fault = _read(code)
    found, state = [], enter
    for inserted in range(3):  # two insertions reach every state that any number does
        kept = CUT_OFF_COST * (fault == CUT_OFF) + INSERT_COST * inserted
        if state == leave:
            found.append((DELETE_COST + INSERT_COST * inserted, "I" * inserted + "D"))
        if fault in (SOUND, CUT_OFF):
            if _AFTER[state].get(speaker) == leave:
                found.append((kept, "I" * inserted + "K"))
            if _INSERTED[state] == leave:
                found.append((kept + REROLE_COST, "I" * inserted + "R"))
        state = _INSERTED[state]
    return min(found, default=(NEVER, ""))


@lru_cache(maxsize=None)
def turn_transfer(code: str) -> Transfer:
    table = []
    for enter in range(4):
        ways = [turn_edits(code, enter, leave) for leave in range(4)]
        order = sorted(range(4), key=lambda leave: ways[leave][1])
        table.append([(ways[leave][0], order.index(leave)) for leave in range(4)])
    return table


def forward(start: list[tuple[int, int]], steps: Iterator[Transfer]) -> list[tuple[int, int]]:
    """Costs of the four states after all steps, each with the rank of its edits so far among the four.

    The edits of one turn never begin with those of another way through it, so of two
    ways the first difference decides, whatever follows.
    """
    costs = start
    for step in steps:
        best = []
        for leave in range(4):
            best.append(min((min(costs[enter][0] + step[enter][leave][0], NEVER), costs[enter][1], step[enter][leave][1])
                            for enter in range(4)))
        order = sorted(range(4), key=lambda leave: best[leave][1:])
        costs = [(best[leave][0], order.index(leave)) for leave in range(4)]
    return costs


def backward(costs: list[int], steps: Iterator[Transfer]) -> list[int]:
    """Costs from each of the four states to the end, for steps given last to first."""
    for step in steps:
        costs = [min(min(step[enter][leave][0] + costs[leave] for leave in range(4)), NEVER) for enter in range(4)]
    return costs


def _at(state: int) -> list[tuple[int, int]]:
    return [(0 if s == state else NEVER, s) for s in range(4)]


def crossing(before: list[tuple[int, int]], after: list[int]) -> int:
    """The state in which the cheapest way crosses; of equally cheap ones, that of the first edits in ASCII order."""
    return min(range(4), key=lambda s: (before[s][0] + after[s], before[s][1]))


def states_between(steps: list[Transfer], enter: int, leave: int) -> list[int]:
    """The states between successive steps on the best way from ``enter`` to ``leave``."""
    if len(steps) < 2:
        return []
    middle = len(steps) // 2
    met = crossing(forward(_at(enter), steps[:middle]), backward([c for c, _ in _at(leave)], reversed(steps[middle:])))
    return [*states_between(steps[:middle], enter, met), met, *states_between(steps[middle:], met, leave)]


def last_state(steps: list[Transfer]) -> tuple[int, int]:
    """The best state after the last turn, and the cost of the whole repair."""
    ends = forward(_at(NOTHING), steps)
    state = crossing(ends, [INSERT_COST * _ENDING[s] for s in range(4)])
    return state, ends[state][0] + INSERT_COST * _ENDING[state]


def segment_edits(codes: str, enter: int, leave: int) -> list[str]:
    """The edits of every turn of a segment between two states."""
    between = _short_states(codes, enter, leave) if len(codes) <= 16 else states_between([turn_transfer(c) for c in codes], enter, leave)
    return [turn_edits(c, a, b)[1] for c, a, b in zip(codes, [enter, *between], [*between, leave])]


@lru_cache(maxsize=1 << 16)
def _short_states(codes: str, enter: int, leave: int) -> list[int]:
    return states_between([turn_transfer(c) for c in codes], enter, leave)


@lru_cache(maxsize=1 << 12)
def _sums(codes: str) -> Transfer:
    return [forward(_at(enter), [turn_transfer(c) for c in codes]) for enter in range(4)]


def illegal_pairs(codes: str) -> int:
    """Neighbours other than system-user, user-assistant and assistant-user."""
    speakers = [_read(c)[0] for c in codes]
    return sum(pair not in ((0, 1), (1, 2), (2, 1)) for pair in zip(speakers, speakers[1:]))


# ---------------------------------------------------------------- on Spark

def _with_id(turns: DataFrame, columns: str) -> tuple[str, pa.Schema]:
    """The schema of rows that start with the conversation id, for Spark and for Arrow."""
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {columns}"
    return schema, to_arrow_schema(DataType.fromDDL(schema))


def _row_id(seed: int) -> Column:
    """A hash of a whole turn; a null is written as one blank, like everywhere here."""
    text = [F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("conv_id", "turn", "role", "text")]
    return F.xxhash64(F.lit(seed), *text)


def _segments(turns: DataFrame) -> DataFrame:
    """The turns of every conversation in order, as segments of letters and row ids.

    Only hashes are moved.  The first turn with a certain speaker and text is added
    once more as a mark, which sorts right before the turn itself and tells it from duplicates.
    """
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    filled = F.rtrim(text, F.lit(BLANKS))
    fault = F.when(filled == "", BLANK).when(F.right(filled, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(CUT_OFF)
    rows = turns.select("conv_id", "turn", role.alias("role"), _row_id(0).alias("id1"), _row_id(1).alias("id2"), fault.alias("fault"),
                        F.xxhash64(role, F.lit(0), text).alias("said1"), F.xxhash64(role, F.lit(1), text).alias("said2"))
    first = (rows.groupBy("conv_id", "role", "said1", "said2").agg(F.min(F.struct("turn", "id1", "id2", "fault")).alias("first"))
             .select("conv_id", "first.turn", "role", "first.id1", "first.id2", "first.fault", F.lit(0).alias("kind")))
    order = ["conv_id", "turn", "role", "id1", "id2"]
    every = (rows.select(*order, "fault", F.lit(1).alias("kind")).unionByName(first)
             .repartitionByRange(*order).sortWithinPartitions(*order, "kind")
             .select("conv_id", F.substring("role", 1, 1).alias("initial"), "id1", "id2", "fault", "kind", F.spark_partition_id().alias("part")))
    schema, arrow = _with_id(turns, "segment bigint, codes string, ids array<struct<id1: bigint, id2: bigint>>, sums array<bigint>")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, ids, number, conversation, marked = [], [], 0, None, None

        def segment():
            sums = _sums("".join(codes)) if len(codes) <= 16 else _sums.__wrapped__("".join(codes))
            return {"conv_id": conversation, "segment": (part << 33) + number, "codes": "".join(codes), "ids": ids,
                    "sums": [n for row in sums for way in row for n in way]}

        for batch in batches:
            done = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                conv_id, initial, id1, id2, fault, kind, part = row
                if codes and (conv_id != conversation or len(codes) == SEGMENT_TURNS):
                    done.append(segment())
                    codes, ids, number = [], [], number + 1
                conversation = conv_id
                if not kind:
                    marked = (id1, id2)
                    continue
                repeated = fault != BLANK and marked != (id1, id2)
                marked = None
                codes.append(turn_code(initial, DUPLICATE if repeated else fault))
                ids.append({"id1": id1, "id2": id2})
            if done:
                yield pa.RecordBatch.from_pylist(done, arrow)
        if codes:
            yield pa.RecordBatch.from_pylist([segment()], arrow)

    return every.mapInArrow(cut, schema)


def _joints(segments: DataFrame) -> DataFrame:
    """For every segment the states in which the best repair of its conversation enters and leaves it."""
    joint = F.struct("segment", F.left("codes", F.lit(1)).alias("first"), F.right("codes", F.lit(1)).alias("last"), "sums")
    chains = segments.groupBy("conv_id").agg(F.sort_array(F.collect_list(joint)).alias("chain")).select("chain")
    fields = ("segment", "enter", "leave", "ending", "cost", "illegal")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for chain in batch.column(0).to_pylist():
                steps = [[[(s["sums"][8 * a + 2 * b], s["sums"][8 * a + 2 * b + 1]) for b in range(4)] for a in range(4)] for s in chain]
                last, cost = last_state(steps)
                states = [NOTHING, *states_between(steps, NOTHING, last), last]
                for i, s in enumerate(chain):
                    end = i + 1 == len(chain)
                    out.append((s["segment"], states[i], states[i + 1], _ENDING[last] if end else 0, cost if end else 0,
                                0 if end else illegal_pairs(s["last"] + chain[i + 1]["first"])))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=fields)

    return chains.mapInArrow(join, ", ".join(f"{name} bigint" for name in fields))


def repair_plan(turns: DataFrame) -> DataFrame:
    """What to do with every turn of ``turns`` (conv_id, turn, role, text), a row per segment of a conversation.

    Turns are taken in the order of ``turn``, nulls first; those with equal numbers by
    role and then in an arbitrary but fixed order.  Null texts and roles count as one blank.
    Rows: conv_id, segment (in order), audit (K keep, R give to the other speaker, D delete, I insert), the
    numbers of blank, duplicate, truncated and illegally following turns, cost, and
    the repaired turns as ``kept`` (row ids, and the new role where it changes).
    """
    segments = stored(_segments(turns), "conversation-segments")
    planned = segments.drop("sums").join(_joints(segments), "segment")
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    schema, arrow = _with_id(turns, f"segment bigint, audit string, {', '.join(f'{c} bigint' for c in counts)}, "
                                    "kept array<struct<id1: bigint, id2: bigint, role: string>>")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                codes, state, kept = row["codes"], row["enter"], []
                edits = segment_edits(codes, row["enter"], row["leave"])
                for code, ids, edit in [*zip(codes, row["ids"], edits), (None, None, "I" * row["ending"])]:
                    for letter in edit:
                        if letter == "K":
                            state = _AFTER[state][_read(code)[0]]
                            kept.append({**ids, "role": None})
                        elif letter != "D":
                            state = _INSERTED[state]
                            kept.append({**(ids if letter == "R" else {"id1": None, "id2": None}), "role": _SPEAKERS[state]})
                faults = [_read(code)[1] for code in codes]
                out.append({"conv_id": row["conv_id"], "segment": row["segment"], "audit": "".join(edits) + "I" * row["ending"],
                            "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(CUT_OFF),
                            "illegal": row["illegal"] + illegal_pairs(codes), "cost": row["cost"], "kept": kept})
            yield pa.RecordBatch.from_pylist(out, arrow)

    return stored(planned.mapInArrow(repair, schema), "conversation-repairs")


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, segment and place (their order), role and text.

    Inserted turns have an empty text.
    """
    wanted = plan.select("conv_id", "segment", F.posexplode("kept").alias("place", "turn")).select("conv_id", "segment", "place", "turn.*")
    said = turns.select(_row_id(0).alias("id1"), _row_id(1).alias("id2"), F.col("role").alias("old_role"), "text").dropDuplicates(["id1", "id2"])
    place = ["conv_id", "segment", "place"]
    inserted = wanted.where("id1 IS NULL").select(*place, "role", F.lit("").alias("text"))
    return wanted.where("id1 IS NOT NULL").join(said, ["id1", "id2"]).select(
        *place, F.coalesce("role", "old_role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")).unionByName(inserted)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every repaired conversation, written as ``role:text`` lines.

    Each conversation is read in order as a stream, so its length does not matter for memory.
    """
    lines = (repaired.select("conv_id", "segment", "place", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
             .repartition("conv_id").sortWithinPartitions("conv_id", "segment", "place").select("conv_id", "line"))
    schema, arrow = _with_id(repaired, "repaired_sha256 string")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, so_far = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1)):
                if so_far is None or conv_id != conversation:
                    if so_far is not None:
                        done.append({"conv_id": conversation, "repaired_sha256": so_far.hexdigest()})
                    conversation, so_far = conv_id, sha256()
                else:
                    so_far.update(b"\n")
                so_far.update(line.as_py())
            if done:
                yield pa.RecordBatch.from_pylist(done, arrow)
        if so_far is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": conversation, "repaired_sha256": so_far.hexdigest()}], arrow)

    return lines.mapInArrow(digest, schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and result of every conversation in ``conversations`` (conv_id).

    ``turns`` holds conv_id, turn, role and text.  Rows: conv_id, gaps (missing turn
    numbers), blank, duplicate, truncated, illegal, cost, audit and repaired_sha256.
    A conversation without turns has zeros, no edits and the hash of an empty text.
    """
    plan = repair_plan(turns)
    audit = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("segment", "audit"))), lambda part: part["audit"]), "")
    faults = ("blank", "duplicate", "truncated", "illegal", "cost")
    edits = plan.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in faults], audit.alias("audit"))
    numbers = (turns.where("turn IS NOT NULL").select("conv_id", "turn").distinct().groupBy("conv_id")
               .agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps")))
    report = conversations.select("conv_id").distinct().alias("all")
    for name, part in (("n", numbers), ("e", edits), ("d", conversation_digests(repaired_turns(turns, plan)))):
        report = report.join(part.alias(name), F.col("all.conv_id").eqNullSafe(F.col(f"{name}.conv_id")), "left")
    return report.select("all.conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", *faults)],
                         F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
