"""Repair of broken conversations by alignment with the alternating turn order.

A conversation should read ``(s?(ua)+)?``: maybe a system turn, then user and
assistant in turns, ending with the assistant. Its turns are aligned with the
string of each feasible length by the Wagner-Fischer recurrence. The cheapest
alignment so far bounds both the lengths that are tried and the band of cells
that is filled. The edits of each alignment make up its audit; of equally cheap
ones the first in ASCII order counts.

Edits are D (delete, 4), I (insert an empty user or assistant turn, 3), K (keep,
0) and R (change the role to user or assistant, 3). Blank and repeated turns must
go; a truncated turn that stays costs 3 more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A long conversation is aligned in stretches of so many turns.
STRETCH = 24
#: No later edit can make up for a lead of more than an insertion and a deletion.
LEAD = 7
NAMES = {"u": "user", "a": "assistant"}
#: Role initials that may follow each other.
LEGAL = {"su", "ua", "au"}
VISIBLE = r"[^\x20\x09-\x0D]"

_NEVER = 1 << 30
_EDITS = (
    "conv_id string, edit string, fault string, turn string, old_role string, role string, "
    "text string"
)


def _following(state: str) -> str:
    return "a" if state == "u" else "u"


def _orders(start: str, end: str, size: int) -> list[str]:
    """Role initials of ``size`` turns that may lie between the turns ``start`` and ``end``.

    ``end`` is the last of them; an empty string stands for the conversation's start.
    """
    if not size or not end:
        return [""] if start == end and not size else []
    if end == "s":
        return ["s"] if not start and size == 1 else []
    turns = ("ua" * size + end * (end == "u"))[-size:]
    found = [turns] if turns[0] == _following(start) else []
    if not start and size > 1 and turns[1] == "u":
        found.append("s" + turns[1:])
    return found


def _least_cost(turns: str, size: int) -> int:
    """What any alignment with ``size`` turns costs at least."""
    cut, extra = sum(map(str.isupper, turns)), size - len(turns)
    # Deleting a truncated turn costs 1 more than keeping it.
    return 3 * cut + (3 * extra if extra >= 0 else min(cut, -extra) + 4 * max(0, -extra - cut))


def align_with(turns: str, order: str, limit: int) -> tuple[int, str] | None:
    """Cost and audit of the best alignment with ``order``, if it costs at most ``limit``.

    ``turns`` has a role initial for each turn, a capital for a truncated one.
    """
    free = limit - 3 * sum(map(str.isupper, turns))
    low, high = -(free // (1 if turns.lower() != turns else 4)), free // 3
    if not low <= len(order) - len(turns) <= high:
        return None

    def choices(i: int, j: int) -> Iterator[tuple[str, int, int, int]]:
        fixed = order[j : j + 1] in ("", "s")
        if i < len(turns):
            yield "D", 4, i + 1, j
        if not fixed:
            yield "I", 3, i, j + 1
        if i < len(turns) and j < len(order):
            cut = 3 * turns[i].isupper()
            if turns[i].lower() == order[j]:
                yield "K", cut, i + 1, j + 1
            elif not fixed:
                yield "R", cut + 3, i + 1, j + 1

    rest = {(len(turns), len(order)): 0}  # costs from a cell to the end
    for i in range(len(turns), -1, -1):
        for j in range(min(len(order), i + high), max(0, i + low) - 1, -1):
            if (i, j) not in rest:
                rest[i, j] = min(
                    (c + rest.get((x, y), _NEVER) for _, c, x, y in choices(i, j)), default=_NEVER)
    if rest[0, 0] > limit:
        return None
    audit, i, j = "", 0, 0
    while (i, j) != (len(turns), len(order)):
        audit_step = next(
            s for s in choices(i, j) if s[1] + rest.get(s[2:], _NEVER) == rest[i, j])
        audit, (i, j) = audit + audit_step[0], audit_step[2:]
    return rest[0, 0], audit


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str, start: str, end: str) -> tuple[int, str] | None:
    """Cost and audit of the cheapest way from ``start`` to ``end`` through ``turns``.

    As in :func:`align_with`; an ``x`` is a turn that must go.
    """
    stay, forced = turns.replace("x", ""), turns.count("x")
    best = (_NEVER, "")
    for size in sorted(range(2 * len(stay) + 3), key=lambda size: _least_cost(stay, size)):
        if _least_cost(stay, size) > best[0]:
            break
        for order in _orders(start, end, size):
            limit = best[0] if best[0] < _NEVER else 4 * len(stay) + 3 * size
            best = min(best, align_with(stay, order, limit) or best)
    if best[0] == _NEVER:
        return None
    audit, edits = [], iter(best[1])
    for turn in turns:
        edit = "D" if turn == "x" else next(edits)
        audit.append(edit)
        while edit == "I":
            edit = next(edits)
            audit.append(edit)
    return best[0] + 4 * forced, "".join(chain(audit, edits))


def _code(role: str, fault: str | None) -> str:
    """A turn's character for :func:`cheapest_edits`; ``o`` is a role of another kind."""
    initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return "x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial


def _joined(path: list[tuple[str, str]]) -> str:
    return "".join(audit for _, audit in path)


class _Repair:
    """Edits the turns of one conversation as they come.

    For each role that the conversation may have reached, the cheapest edits so
    far are known. Where all of these agree about a stretch, its turns are given
    out, so that only a few stretches are held.
    """

    def __init__(self):
        self.open: list[tuple] = []
        self.stretches: list[list[tuple]] = []
        self.paths: dict[str, tuple[int, list[tuple[str, str]]]] = {"": (0, [])}

    def add(self, turn: tuple) -> Iterator[tuple]:
        """``turn`` is (turn, role, text, fault)."""
        self.open.append(turn)
        if len(self.open) == STRETCH:
            self._align("", "s", "u", "a")
            while self.stretches and len({path[0] for _, path in self.paths.values()}) == 1:
                yield from self._settle()

    def finish(self) -> Iterator[tuple]:
        self._align("", "a")
        self.paths = {"": min(self.paths.values(), key=lambda p: (p[0], _joined(p[1])))}
        while self.stretches:
            yield from self._settle()

    def _align(self, *ends: str) -> None:
        codes = "".join(_code(role, fault) for _, role, _, fault in self.open)
        found = {}
        for end in ends:
            ways = []
            for start, (cost, path) in self.paths.items():
                edits = cheapest_edits(codes, start, end)
                if edits:
                    path = [*path, (start, edits[1])]
                    ways.append((cost + edits[0], _joined(path), path))
            if ways:
                cost, _, path = min(ways)
                found[end] = (cost, path)
        least = min(cost for cost, _ in found.values())
        self.paths = {end: p for end, p in found.items() if p[0] <= least + LEAD}
        self.stretches.append(self.open)
        self.open = []

    def _settle(self) -> Iterator[tuple]:
        """Edit the first stretch as all paths do."""
        state, audit = next(iter(self.paths.values()))[1][0]
        for _, path in self.paths.values():
            del path[:1]
        turns = iter(self.stretches.pop(0))
        for edit in audit:
            if edit == "I":
                state = _following(state)
                yield edit, None, None, None, NAMES[state], ""
                continue
            turn, role, text, fault = next(turns)
            if edit == "D":
                yield edit, fault, turn, role, None, text
                continue
            state = role[:1] if edit == "K" else _following(state)
            yield edit, fault, turn, role, role if edit == "K" else NAMES[state], text


def _conversations(batches: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[tuple]:
    """Rows as tuples, and after each conversation a tuple of its id alone."""
    last = ()
    for batch in batches:
        for row in zip(*[batch[column] for column in columns]):
            if last and last[0] != row[0]:
                yield last
            last = (row[0],)
            yield row
    if last:
        yield last


def repair_conversations(turns: DataFrame) -> DataFrame:
    """All edits that repair the conversations in ``turns`` (conv_id, turn, role, text).

    One row per edit with the turn's fault, its old and new role (null for a
    deleted or inserted one) and its text. A conversation's rows follow each
    other in one partition, in order. Turns are taken by number, null ones first,
    then by role and text. A null role or text counts as one space, and rows with
    a null conv_id are one conversation. An empty table gives no rows.

    A conversation is read as a stream in one task, which holds a few stretches
    of its turns whatever its length.
    """
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    last = F.substring(F.rtrim("text", F.lit(" \t\n\v\f\r")), -1, 1)
    fault = (
        F.when(~F.col("text").rlike(VISIBLE), "blank")
        .when(F.row_number().over(seen) > 1, "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")
    )
    ordered = (
        # One shuffle serves the search for repeated turns and the repair.
        rows.repartition("conv_id").withColumn("fault", fault)
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
        .select(F.col("conv_id").cast("string"), F.col("turn").cast("long").cast("string"),
                "role", "text", "fault")
    )

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, work = [], _Repair()
        columns = ["conv_id", "turn", "role", "text", "fault"]
        for row in _conversations(batches, columns):
            found = work.add(row[1:]) if len(row) > 1 else work.finish()
            out.extend((row[0], *edit) for edit in found)
            if len(row) == 1:
                work = _Repair()
            if len(out) >= 4096:
                yield pd.DataFrame(out, columns=_names(_EDITS))
                out = []
        yield pd.DataFrame(out, columns=_names(_EDITS))

    return ordered.mapInPandas(repair, _EDITS).withColumns({
        "conv_id": F.col("conv_id").cast(turns.schema["conv_id"].dataType),
        "turn": F.col("turn").cast(turns.schema["turn"].dataType)})


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


class _Summary:
    """Counts over the edits of one conversation, and a digest of what stays."""

    def __init__(self):
        self.faults = dict.fromkeys(["blank", "duplicate", "truncated"], 0)
        self.illegal = self.cost = self.numbers = 0
        self.first = self.last = self.before = None
        self.audit, self.digest, self.joint = [], hashlib.sha256(), b""

    def add(self, edit, fault, turn, old_role, role, text) -> None:
        self.audit.append(edit)
        self.cost += {"D": 4, "I": 3, "K": 0, "R": 3}[edit]
        if fault:
            self.faults[fault] += 1
            self.cost += 3 * (edit != "D")
        if edit != "I":
            if self.before is not None and self.before + old_role[:1] not in LEGAL:
                self.illegal += 1
            self.before = old_role[:1]
            if turn is not None:
                self.numbers += turn != self.last
                self.first, self.last = turn if self.first is None else self.first, turn
        if role is not None:
            self.digest.update(self.joint + f"{role}:{text}".encode())
            self.joint = b"\n"

    def row(self, conv_id) -> tuple:
        gaps = 0 if self.first is None else int(self.last) - int(self.first) + 1 - self.numbers
        return (conv_id, gaps, *self.faults.values(), self.illegal, self.cost,
                "".join(self.audit), self.digest.hexdigest())


_REPORT = (
    "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)


def repair_report(edits: DataFrame) -> DataFrame:
    """Faults, cost, audit and a digest of the repaired text per conversation.

    ``edits`` must come straight from :func:`repair_conversations`, whose row
    order it relies on. ``gaps`` counts the turn numbers that are missing between
    the first and the last one.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, work = [], _Summary()
        for row in _conversations(batches, _names(_EDITS)):
            if len(row) > 1:
                work.add(*row[1:])
            else:
                out.append(work.row(row[0]))
                work = _Summary()
        yield pd.DataFrame(out, columns=_names(_REPORT))

    texts = edits.withColumns({x: F.col(x).cast("string") for x in ("conv_id", "turn")})
    return texts.mapInPandas(summarise, _REPORT).withColumn(
        "conv_id", F.col("conv_id").cast(edits.schema["conv_id"].dataType))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report for every conv_id in ``conversations``, also those without turns.

    These have no faults, an empty audit and the digest of an empty text.
    """
    report = repair_report(repair_conversations(turns))
    ids = conversations.select("conv_id").distinct().withColumnRenamed("conv_id", "_id")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return ids.join(report, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"),
        *[F.coalesce(x, F.lit(0).cast("long")).alias(x) for x in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias(
            "repaired_sha256"))
