"""Repair of conversations: the cheapest edits that leave an optional system turn and then user and assistant in turns.

Turns are kept, given another role or deleted, and empty ones are inserted. What has been
said so far puts a conversation into one of four states, so a span of turns is a table:
for every two states, the cheapest cost that leads from one to the other. Dynamic programming
joins neighbouring spans, whose lengths double: 1, 2, 4, 8, ... turns. Among the cheapest
paths the one with the least audit is wanted, the string of its edits' initials. In spans of equal
length, audits are compared by the ranks of their halves, found a step earlier; each table
also points at the state between the halves, and from the whole conversation these pointers
lead back down to every turn's edits.

A conversation of any length is cut into blocks of bounded size. Blocks are reduced to
their tables in parallel, and only those meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transloom.session import new_run_dir
from transloom.sources.sinks import write_table

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: Cost of a truncated turn that stays.
TRUNCATED_COST = 1
BLOCK_TURNS = 4096

WHITE = " \t\n\x0b\x0c\r"
_FAULTS = ["blank", "duplicate", "truncated"]
_INITIALS = "sua"

# States: nothing said yet, a system turn, a user's turn last, an assistant's turn last.
_STATES = 4
_AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_INSERTED = {0: "u", 1: "u", 2: "a", 3: "u"}
_COMPLETE = (0, 3)
_NEVER = 1 << 40


def _steps(initial: str, deleted: bool, extra: int) -> dict[tuple[int, int], tuple[int, str, str]]:
    """Cheapest edits for one turn between every two states: cost, initials of the edits, and roles given by them ('-' for none)."""
    best: dict[tuple[int, int], tuple[int, str, str]] = {}
    for start in range(_STATES):
        cost, edits, roles, state = 0, "", "", start
        for _ in range(_STATES):
            found = [(state, (cost + COSTS[DELETE], edits + DELETE, roles + "-"))]
            if not deleted:
                found += [(_AFTER.get((state, initial)), (cost + COSTS[KEEP] + extra, edits + KEEP, roles + "-"))]
                found += [(_AFTER.get((state, role)), (cost + COSTS[REROLE] + extra, edits + REROLE, roles + role)) for role in "ua"]
            for end, way in found:
                if end is not None:
                    best[start, end] = min(best.get((start, end), way), way)
            added = _INSERTED[state]
            cost, edits, roles, state = cost + COSTS[INSERT], edits + INSERT, roles + added, _AFTER[state, added]
    return best


def _endings() -> list[tuple[int, str, str]]:
    """What completes a conversation from each state."""
    out = []
    for state in range(_STATES):
        cost, edits, roles = 0, "", ""
        while state not in _COMPLETE:
            added = _INSERTED[state]
            cost, edits, roles, state = cost + COSTS[INSERT], edits + INSERT, roles + added, _AFTER[state, added]
        out.append((cost, edits, roles))
    return out


#: Steps for each kind of turn, numbered 3 * (place of the initial in "sua", or 3) + (0 fine, 1 to be deleted, 2 truncated).
_KINDS = [_steps(initial, fault == 1, TRUNCATED_COST * (fault == 2)) for initial in (*_INITIALS, "") for fault in range(3)]
_ENDINGS = _endings()


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Costs and ranks of the steps, by kind and states. The last table changes nothing and fills up odd spans."""
    costs = np.full((len(_KINDS) + 1, _STATES, _STATES), _NEVER)
    ranks = np.zeros(costs.shape, np.int64)
    for kind, steps in enumerate(_KINDS):
        order = sorted({edits for _, edits, _ in steps.values()})
        for states, (cost, edits, _) in steps.items():
            costs[kind][states], ranks[kind][states] = cost, order.index(edits)
    costs[-1][np.arange(_STATES), np.arange(_STATES)] = 0
    return costs, ranks


def _joined(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables of neighbouring spans as one: costs, ranks of audits, and the state between the two."""
    cost = left[0][:, :, :, None] + right[0][:, None]
    key = np.minimum(cost, _NEVER) << 8 | left[1][:, :, :, None] << 4 | right[1][:, None]
    middle = key.argmin(axis=2)
    best = key.min(axis=2)
    audits = (best & 255).reshape(-1, _STATES ** 2)
    order = audits.argsort(axis=1)
    ascending = np.take_along_axis(audits, order, 1)
    places = np.concatenate([np.zeros((len(audits), 1), np.int64), np.cumsum(ascending[:, 1:] != ascending[:, :-1], axis=1)], axis=1)
    ranks = np.empty_like(audits)
    np.put_along_axis(ranks, order, places, 1)
    return best >> 8, ranks.reshape(best.shape), middle


class Spans:
    """Tables of spans of doubling length over several sequences of tables at once."""

    def __init__(self, costs: np.ndarray, ranks: np.ndarray, lengths: np.ndarray):
        """``lengths`` says how many of the tables belong to each sequence: one at least."""
        neutral = _tables()
        self.middles, self.lengths = [], [lengths]
        while (lengths > 1).any():
            starts = np.cumsum(lengths) - lengths
            lengths = (lengths + 1) // 2
            left = np.repeat(starts - 2 * (np.cumsum(lengths) - lengths), lengths) + 2 * np.arange(lengths.sum())
            right = np.where(left + 1 < np.repeat(starts + self.lengths[-1], lengths), left + 1, len(costs))
            costs, ranks = np.concatenate([costs, neutral[0][-1:]]), np.concatenate([ranks, neutral[1][-1:]])
            costs, ranks, middle = _joined((costs[left], ranks[left]), (costs[right], ranks[right]))
            self.middles.append(middle)
            self.lengths.append(lengths)
        self.costs, self.ranks = costs, ranks

    def states(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """States before and after every table on the least path between the given states of each sequence."""
        for middle, lengths in zip(self.middles[::-1], self.lengths[-2::-1]):
            between = middle[np.arange(len(first)), first, last]
            first, last = np.stack([first, between], 1).ravel(), np.stack([between, last], 1).ravel()
            halves = (lengths + 1) // 2
            real = np.ones(len(first), bool)
            real[2 * np.cumsum(halves)[lengths % 2 == 1] - 1] = False
            first, last = first[real], last[real]
        return first, last


def _lists(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    return np.diff(column.offsets.to_numpy()), column.flatten()


def _reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Table of every block of turns."""
    costs, ranks = _tables()
    for batch in batches:
        lengths, kinds = _lists(batch.column("kinds"))
        spans = Spans(costs[kinds.to_numpy()], ranks[kinds.to_numpy()], lengths)
        table = np.concatenate([spans.costs.reshape(-1, 16), spans.ranks.reshape(-1, 16)], axis=1)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("block"), pa.array(list(table), pa.list_(pa.int64()))], ["conv_id", "block", "table"])


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """States at the ends of every block on a conversation's least path, and how its last block goes on to complete it."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths, blocks = _lists(batch.column("blocks"))
        table = blocks.field("table").flatten().to_numpy().reshape(-1, 2, _STATES, _STATES)
        spans = Spans(table[:, 0], table[:, 1], lengths)
        ending = np.array([cost << 8 | len(edits) for cost, edits, _ in _ENDINGS])
        last = ((spans.costs[:, 0] << 8 | spans.ranks[:, 0] << 4) + ending).argmin(axis=1)
        first, after = spans.states(np.zeros_like(last), last)
        closing = np.full(len(first), -1)
        closing[np.cumsum(lengths) - 1] = last
        conv = batch.column("conv_id").take(pa.array(np.repeat(np.arange(len(lengths)), lengths)))
        yield pa.RecordBatch.from_arrays([conv, blocks.field("block"), pa.array(first), pa.array(after), pa.array(closing)], ["conv_id", "block", "first", "last", "closing"])


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of every turn: initials, and the roles that they give."""
    costs, ranks = _tables()
    for batch in batches:
        lengths, kinds = _lists(batch.column("kinds"))
        spans = Spans(costs[kinds.to_numpy()], ranks[kinds.to_numpy()], lengths)
        before, after = spans.states(batch.column("first").to_numpy(), batch.column("last").to_numpy())
        steps = [_KINDS[kind][states][1:] for kind, *states in zip(kinds.to_pylist(), before.tolist(), after.tolist()) for states in [tuple(states)]]
        for end, state in zip(np.cumsum(lengths) - 1, batch.column("closing").to_pylist()):
            if state >= 0:
                steps[end] = (steps[end][0] + _ENDINGS[state][1], steps[end][1] + _ENDINGS[state][2])
        yield pa.RecordBatch.from_arrays([_lists(batch.column("places"))[1], *(pa.array(c, pa.string()) for c in zip(*steps))] if steps else
                                         [pa.array([], pa.int64()), pa.array([], pa.string()), pa.array([], pa.string())], ["place", "edits", "roles"])


def _kind(fault: Column, role: Column) -> Column:
    initial = F.instr(F.lit(_INITIALS), F.left(role, F.lit(1)))
    of_role = F.when((role == "") | (initial == 0), F.lit(len(_INITIALS))).otherwise(initial - 1)
    return (3 * of_role + F.when(fault.isin("blank", "duplicate"), 1).when(fault == "truncated", 2).otherwise(0)).cast("int")


def repair_conversations(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Every turn with its fault and edit, and the turns inserted: ``conv_id, place, step, turn, edit, fault, role, text, said_by``.

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored. A conversation's rows are taken by
    ``turn``, nulls first, and rows of equal turn by role and text. A null role or text counts as empty, and rows
    without ``conv_id`` form one conversation. ``fault`` is the first that applies: 'blank' (only white space),
    'duplicate' (role and text stood before) or 'truncated' (no ``. ! ?`` at the end), else null.

    ``edit`` is K (kept), R (another role), D (deleted) or I (inserted, with null ``turn`` and ``said_by``). The rows
    but those deleted, by ``place`` and ``step``, are the repaired conversation, with their ``role``; ``said_by`` is the role
    before. Of the cheapest repairs, that whose edits read in order come first in ASCII is taken.
    """
    spark = turns.sparkSession
    order = ["conv_id", "turn", "said_by", "said"]
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("said_by"), F.coalesce("text", F.lit("")).alias("text"))
    # Ranges split even a single conversation, and row numbers of the sorted ranges give each row its place.
    # What the faults depend on is noted here, so that texts needn't move to find them.
    rows = rows.withColumns({"said": F.sha2("text", 256), "ending": F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))})
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = write_table(ordered.withColumn("place", F.monotonically_increasing_id()), new_run_dir(spark, "turns") + "/t")
    firsts = ordered.groupBy("conv_id", "said_by", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    ending = F.col("ending")
    fault = F.when(ending == "", "blank").when(F.col("new").isNull(), "duplicate").when(~ending.isin(".", "!", "?"), "truncated")
    marked = ordered.join(firsts, "place", "left").select("conv_id", "place", fault.alias("fault"), _kind(fault, F.col("said_by")).alias("kind"))
    marked = write_table(marked, new_run_dir(spark, "faults") + "/t")
    held = F.array_sort(F.collect_list(F.struct("place", "kind")))
    blocks = (marked.groupBy("conv_id", F.floor(F.col("place") / block_turns).alias("block")).agg(held.alias("held"))
              .select("conv_id", "block", F.col("held.place").alias("places"), F.col("held.kind").alias("kinds")))
    blocks = write_table(blocks, new_run_dir(spark, "blocks") + "/t")
    id_type = blocks.schema["conv_id"].dataType.simpleString()
    whole = (blocks.select("conv_id", "block", "kinds").mapInArrow(_reduce, f"conv_id {id_type}, block long, table array<long>")
             .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "table"))).alias("blocks")))
    ends = whole.mapInArrow(_choose, f"conv_id {id_type}, block long, first long, last long, closing long").withColumnRenamed("conv_id", "of")
    chosen = blocks.join(ends.withColumnRenamed("block", "part"), F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("part")))
    edits = chosen.select("places", "kinds", "first", "last", "closing").mapInArrow(_edit, "place long, edits string, roles string")
    found = ordered.drop("said", "ending").join(marked.select("place", "fault"), "place").join(edits, "place")
    found = found.select("*", F.posexplode(F.split("edits", "")).alias("step", "edit"))
    given = F.substring("roles", F.col("step") + 1, F.lit(1))
    own = F.col("edit") != INSERT
    return found.select("conv_id", "place", "step", F.when(own, F.col("turn")).alias("turn"), "edit", F.when(own, F.col("fault")).alias("fault"),
                        F.when(given == "u", "user").when(given == "a", "assistant").otherwise(F.col("said_by")).alias("role"),
                        F.when(own, F.col("text")).otherwise("").alias("text"), F.when(own, F.col("said_by")).alias("said_by"))


_SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class _Summary:
    """Running summary of one conversation."""

    def __init__(self) -> None:
        self.turns, self.first, self.last, self.before = 0, None, None, None
        self.faults = dict.fromkeys(_FAULTS, 0)
        self.illegal = self.cost = 0
        self.audit, self.digest, self.lines = bytearray(), hashlib.sha256(), 0

    def add(self, turn: int | None, edit: str, fault: str | None, role: str, text: str, said_by: str | None) -> None:
        self.audit += edit.encode()
        self.cost += COSTS[edit] + TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
        if edit != DELETE:
            self.digest.update(f"{chr(10) * (self.lines > 0)}{role}:{text}".encode())
            self.lines += 1
        if edit == INSERT:
            return
        if fault:
            self.faults[fault] += 1
        self.illegal += self.before is not None and self.before + said_by[:1] not in ("su", "ua", "au")
        self.before = said_by[:1]
        if turn is not None and turn != self.last:
            self.turns, self.first, self.last = self.turns + 1, turn if self.first is None else self.first, turn

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest())


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", *(f.split()[0] for f in _SUMMARY.split(", "))]
    current, summary, id_type = None, None, None
    for batch in batches:
        done = []
        id_type = batch.schema.field("conv_id").type
        for conv, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "edit", "fault", "role", "text", "said_by"))):
            if summary is None or conv != current:
                if summary:
                    done.append((current, *summary.row()))
                current, summary = conv, _Summary()
            summary.add(*turn)
        if done:
            columns = list(zip(*done))
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], id_type), *map(pa.array, columns[1:])], names)
    if summary:
        yield pa.RecordBatch.from_arrays([pa.array([current], id_type), *(pa.array([v]) for v in summary.row())], names)


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: faults, cost, audit and a digest of the repaired turns.

    ``gaps`` counts the turn numbers missing between the smallest and the largest, ``illegal`` the neighbouring turns
    whose roles can't follow each other, ``audit`` holds the initials of the edits in order, and ``repaired_sha256`` is that
    of the lines ``role:text``. Rows are read in order, so that no conversation is held as a whole.
    """
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return ordered.mapInArrow(_summarise, f"conv_id {id_type}, {_SUMMARY}")
