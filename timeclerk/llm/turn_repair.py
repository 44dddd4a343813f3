"""Repair of conversations whose turns are damaged or out of order, at the least cost.

A repaired conversation is an optional system turn and then pairs of a user's and an
assistant's turn.  Every turn is kept, given another role, or deleted, and empty turns
may be inserted.  A Viterbi search finds the cheapest edits.  It goes through the turns
once and keeps the best way to reach each state.  These ways form a tree of
backpointers, whose nodes count what refers to them.  As soon as all ways share their
first edits, those are settled: they are handed on and forgotten, so memory holds only
the turns still open, however long a conversation is.  Ways of equal cost are compared
by all their open edits, and the first in the order of the letters D, I, K, R wins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# What has been written so far: nothing, a system turn, an unanswered user turn, or whole pairs.
NOTHING, SYSTEM, ASKED, PAIRS = range(4)
# Where a turn by a role with this initial leads from each state that admits it.
STEPS = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: ASKED, SYSTEM: ASKED, PAIRS: ASKED}, "a": {ASKED: PAIRS}}
NEW_ROLES = {"u": "user", "a": "assistant"}

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE_SPACE = " \t\n\v\f\r"

EDITS = "conv_id long, step long, edit string, cost long, turn long, old_role string, fault string, role string, text string"
DIGESTS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
# Rows are handed on in batches of about this many characters of text.
BATCH_CHARS = 4 << 20


def repair_edits(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per edit that repairs the conversations of `turns` (conv_id, turn, role, text).

    Returns conv_id, step (from 0, in the order of the repaired conversation), edit (K, R, D or
    I), cost, the edited turn's number, old role and fault, and the role and text it has now
    (null if deleted).  A turn's first fault counts: blank, duplicate (role and text occurred
    before) or truncated (no full stop, question or exclamation mark at the end).

    A null role or text counts as empty.  Turns go by number, those without one first; equal
    numbers go by role and text.  Repeated rows are duplicates.  Rows without a conv_id form one
    conversation.  Every conv_id of `conversations` without turns gives a row without an edit,
    as does a null one.  Other columns are ignored.

    One task goes through a conversation, but holds only its open turns and, for output, a batch.
    """
    return _in_order(turns, conversations).mapInArrow(_edits, EDITS)


def repair_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation that sums up `repair_edits`.

    gaps counts the turn numbers missing between the lowest and the highest; blank, duplicate
    and truncated count faults; illegal counts neighbours before the repair that don't
    alternate; cost and audit are the edits' total and letters; repaired_sha256 is the digest
    of the repaired turns as lines of role:text.
    """
    return _in_order(turns, conversations).mapInArrow(_digests_of_edits, DIGESTS)


def _in_order(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """All turns, conversation after conversation within a partition; `again` marks repeated texts of a role."""
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    text = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    rows = turns.select(conv_id, F.lit(True).alias("present"), F.col("turn").cast("long").alias("turn"), *text)
    if conversations is not None:
        rows = rows.unionByName(conversations.select(conv_id, F.lit(False).alias("present")), allowMissingColumns=True)
    rows = rows.withColumn("content", F.when(F.col("present"), F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)))
    # Dealt by conversation once: both sorts below happen inside the partitions.
    alike = Window.partitionBy("conv_id", "content").orderBy("turn")
    marked = rows.repartition("conv_id").withColumn("again", F.row_number().over(alike) > 1).drop("content")
    return marked.sortWithinPartitions("conv_id", "present", "turn", "role", "text", "again")


class _Edit:
    """A node of the backpointer tree. `users` counts the edits after it and the states whose way ends with it."""

    __slots__ = ("before", "after", "users", "length", "edit", "cost", "role", "row")

    def __init__(self, before: _Edit | None, edit: str = "", cost: int = 0, role: str | None = None, row: tuple | None = None):
        self.before, self.edit, self.cost, self.role, self.row = before, edit, cost, role, row
        self.after, self.users = [], 0
        self.length = before.length + 1 if before else 0


def _open_edits(one: _Edit, other: _Edit) -> tuple[list[str], list[str]]:
    """The letters of two ways after the last edit they share."""
    ones, others = [], []
    while one is not other:
        if one.length >= other.length:
            ones.append(one.edit)
            one = one.before
        else:
            others.append(other.edit)
            other = other.before
    return ones[::-1], others[::-1]


class Repair:
    """The search through one conversation. `add` and `finish` return the edits that are settled by then."""

    def __init__(self):
        self.settled = _Edit(None)  # the last settled edit
        self.ways = {NOTHING: (0, self.settled)}  # the cheapest way to each state: its cost and last edit
        self.settled.users = 1
        self._choose(dict(self.ways))

    def add(self, row: tuple) -> list[_Edit]:
        """`row` is (turn, role, text, fault)."""
        _, role, _, fault = row
        best = {}
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for state, (cost, last) in self.ways.items():
            self._offer(best, state, cost, last, DELETE, DELETE_COST, None, row)
            if fault in (BLANK, DUPLICATE):
                continue
            for initial, steps in STEPS.items():
                if state not in steps:
                    continue
                if role[:1] == initial:
                    self._offer(best, steps[state], cost, last, KEEP, extra, role, row)
                elif initial in NEW_ROLES:
                    self._offer(best, steps[state], cost, last, REROLE, REROLE_COST + extra, NEW_ROLES[initial], row)
        self._choose({state: (cost, self._grow(*step)) for state, (cost, *step) in best.items()})
        return self._settle()

    def finish(self) -> list[_Edit]:
        """The remaining edits; the search is over then."""
        _, last = self.ways[PAIRS]
        if NOTHING in self.ways and self._is_better(*self.ways[NOTHING], "", *self.ways[PAIRS], ""):
            _, last = self.ways[NOTHING]
        edits = []
        while last is not self.settled:
            edits.append(last)
            last = last.before
        return edits[::-1]

    @staticmethod
    def _is_better(cost: int, last: _Edit, edit: str, other_cost: int, other_last: _Edit, other_edit: str) -> bool:
        """Whether the way over `last` with `edit` beats the other one."""
        if cost != other_cost:
            return cost < other_cost
        letters, other_letters = _open_edits(last, other_last)
        return letters + [edit] < other_letters + [other_edit]

    def _offer(self, best: dict, state: int, so_far: int, last: _Edit, edit: str, cost: int, role: str | None, row: tuple | None) -> None:
        found = best.get(state)
        if found is None or self._is_better(so_far + cost, last, edit, found[0], found[1], found[2]):
            best[state] = (so_far + cost, last, edit, cost, role, row)

    @staticmethod
    def _grow(last: _Edit, edit: str, cost: int, role: str | None, row: tuple | None) -> _Edit:
        grown = _Edit(last, edit, cost, role, row)
        last.after.append(grown)
        last.users += 1
        return grown

    def _choose(self, ways: dict) -> None:
        """Make `ways`, and those that inserted turns add to them, the current ones."""
        for target, sources, role in ((ASKED, (NOTHING, SYSTEM, PAIRS), "user"), (PAIRS, (ASKED,), "assistant")):
            best = {}
            for source in sources:
                if source in ways:
                    self._offer(best, target, *ways[source], INSERT, INSERT_COST, role, None)
            if target in best and (target not in ways or self._is_better(*best[target][:3], *ways[target], "")):
                cost, *step = best[target]
                replaced = ways.get(target)
                ways[target] = (cost, self._grow(*step))
                if replaced:
                    self._release(replaced[1])
        # A way that can't win any more, whatever follows, would only keep edits open: from whole pairs
        # everything is possible that is after a system turn, and for one deletion more all that is from nothing.
        for state, lead in ((SYSTEM, 0), (NOTHING, DELETE_COST)):
            if state in ways and ways[state][0] > ways[PAIRS][0] + lead:
                self._release(ways.pop(state)[1])
        for _, last in ways.values():
            last.users += 1
        for _, last in self.ways.values():
            last.users -= 1
            self._release(last)
        self.ways = ways

    def _release(self, edit: _Edit) -> None:
        """Remove an edit that nothing refers to, and those before it that this leaves unused."""
        while not edit.users and edit is not self.settled:
            edit.before.after.remove(edit)
            edit.before.users -= 1
            edit = edit.before

    def _settle(self) -> list[_Edit]:
        """Move on over all edits that every way shares."""
        edits = []
        while self.settled.users == 1 and self.settled.after:
            self.settled = self.settled.after[0]
            self.settled.before = None
            edits.append(self.settled)
        return edits


def _fault(text: str, again: bool) -> str | None:
    text = text.rstrip(WHITE_SPACE)
    if not text:
        return BLANK
    if again:
        return DUPLICATE
    return None if text.endswith((".", "!", "?")) else TRUNCATED


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of every conversation, in order."""
    out, chars, step = [], 0, 0
    current, repair = (), None  # the current conversation's id, in a tuple, and its search

    def put(edits: list[_Edit]) -> None:
        nonlocal chars, step
        for edit in edits:
            turn, old_role, text, fault = edit.row or (None, None, "", None)
            text = None if edit.edit == DELETE else text
            out.append((*current, step, edit.edit, edit.cost, turn, old_role, fault, edit.role, text))
            step += 1
            chars += len(text or "") + 50

    def end() -> None:
        if repair:
            put(repair.finish())
        if current and not step:
            out.append((*current, 0, *[None] * 7))

    for batch in batches:
        for conv_id, present, turn, role, text, again in zip(*(batch[name].to_pylist() for name in ("conv_id", "present", "turn", "role", "text", "again"))):
            if current != (conv_id,):
                end()
                current, repair, step = (conv_id,), None, 0
            if present:
                repair = repair or Repair()
                put(repair.add((turn, role, text, _fault(text, again))))
            if chars > BATCH_CHARS:
                yield _batch(out, EDITS)
                out, chars = [], 0
    end()
    yield _batch(out, EDITS)


def _digests_of_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation's edits."""
    summary = None
    for batch in _edits(batches):
        done = []
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if summary is None or summary.conv_id != row[0]:
                done += [summary.row()] if summary else []
                summary = _Summary(row[0])
            if row[2] is not None:
                summary.add(*row[2:])
        yield _batch(done, DIGESTS)
    if summary:
        yield _batch([summary.row()], DIGESTS)


class _Summary:
    """Running figures of one conversation's edits."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.first, self.last, self.distinct = conv_id, None, None, 0
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.illegal, self.cost, self.audit, self.initial = 0, 0, [], None
        self.lines, self.digest = 0, hashlib.sha256()

    def add(self, edit: str, cost: int, turn: int | None, old_role: str | None, fault: str | None, role: str | None, text: str | None) -> None:
        self.cost += cost
        self.audit.append(edit)
        if edit != INSERT:
            if turn is not None and turn != self.last:
                self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
            if fault:
                self.faults[fault] += 1
            self.illegal += self.initial is not None and self.initial + old_role[:1] not in ("su", "ua", "au")
            self.initial = old_role[:1]
        if edit != DELETE:
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows in the order of the columns of `schema`, whose types are long and string."""
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    arrays = [pa.array(list(column), pa.int64() if kind == "long" else pa.string()) for column, (_, kind) in zip(columns, fields)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])
