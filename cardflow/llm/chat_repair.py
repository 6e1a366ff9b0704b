"""Repair of conversations whose turns were lost, emptied, repeated, cut short or mislabelled.

The roles of a sound conversation are an optional system turn and then user and assistant in
turn. Edit distances (Wagner and Fischer) to all such role strings lie in one table, for they
share their endings: an entry holds the cost of turning the turns from some place on into the
last ``r`` roles. Only a band of the table is filled, as wide as the cheapest repair allows
(Ukkonen): the band is doubled until a repair costs no more than it was made for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
WHITE_SPACE = " \t\n\v\f\r"
LEGAL = {"su", "ua", "au"}
NEVER = 1 << 40

REPAIRED = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "turns array<struct<role:string,text:string>>")
_ARROW = pa.schema([("conv_id", pa.int64()), *[(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                    ("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def find_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate, truncated or none ("")."""
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].strip(WHITE_SPACE)
        faults.append("blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in ".!?" else "")
        seen.add(turn)
    return faults


class _Band:
    """Costs of the turns from ``i`` on against the last ``r`` roles, for ``r`` near the number of turns left.

    ``plain[i]`` is for roles that start with user or assistant. ``system[i]`` is for ``r``
    roles with a system turn, still to come, before them. Each row is (lowest r, costs).
    """

    def __init__(self, initials: str, faults: list[str], limit: int):
        n = len(initials)
        self.initials, self.plain, self.system = initials, [None] * (n + 1), [None] * (n + 1)
        self.gone = [f in ("blank", "duplicate") for f in faults]
        self.extra = [CUT_SHORT * (f == "truncated") for f in faults]
        for i in range(n, -1, -1):
            # One place more at the lower end, since a system turn to come is not among the r roles.
            low, high = max(0, n - i - limit // DELETE - 1), n - i + limit // INSERT
            r = np.arange(low, high + 1)
            if i == n:
                costs, system = INSERT * r, np.full(len(r), NEVER)
            else:
                costs = np.minimum(self.at(self.plain, i + 1, r) + DELETE, self.at(self.plain, i + 1, r - 1) + self.change(i, r))
                costs = np.minimum.accumulate(costs - INSERT * r) + INSERT * r
                system = np.minimum(self.at(self.system, i + 1, r) + DELETE, self.at(self.plain, i + 1, r) + self.keep_system(i, r))
            self.plain[i], self.system[i] = (low, costs), (low, system)

    def at(self, layer: list, i: int, r: np.ndarray) -> np.ndarray:
        low, costs = layer[i]
        inside = (r >= low) & (r < low + len(costs))
        return np.where(inside, costs[np.where(inside, r - low, 0)], NEVER)

    def change(self, i: int, r: np.ndarray) -> np.ndarray:
        """Cost of making turn ``i`` the first of the last ``r`` roles: assistant for an odd ``r``."""
        if self.gone[i]:
            return np.full(len(r), NEVER)
        return self.extra[i] + REROLE * (self.initials[i] != np.where(r % 2, "a", "u"))

    def keep_system(self, i: int, r: np.ndarray) -> np.ndarray:
        fits = self.initials[i] == "s" and not self.gone[i]
        return np.where((r >= 2) & fits, self.extra[i], NEVER)

    def cheapest(self) -> tuple[int, np.ndarray, np.ndarray]:
        """The lowest cost over all role strings, and how many roles those with that cost have."""
        (low, plain), (_, system) = self.plain[0], self.system[0]
        r = low + np.arange(len(plain))
        plain, system = np.where(r % 2, NEVER, plain), np.where(r % 2, NEVER, system)
        cost = min(plain.min(), system.min())
        return int(cost), r[plain == cost], r[system == cost]

    def audit(self, plain: np.ndarray, system: np.ndarray) -> str:
        """The least edit string among the cheapest repairs of all lengths, traced side by side.

        ``plain`` and ``system`` hold the places in the table that share the letters so far.
        """
        letters, i, n = [], 0, len(self.initials)
        while not (i == n and 0 in plain):
            now = self.at(self.plain, i, plain)
            if i < n:
                deleted = plain[now == self.at(self.plain, i + 1, plain) + DELETE]
                later = system[self.at(self.system, i, system) == self.at(self.system, i + 1, system) + DELETE]
                if len(deleted) or len(later):
                    letters.append("D")
                    plain, system, i = deleted, later, i + 1
                    continue
            inserted = plain[now == self.at(self.plain, i, plain - 1) + INSERT]
            if len(inserted):
                letters.append("I")
                plain, system = inserted - 1, system[:0]
                continue
            change = self.change(i, plain)
            fits = now == self.at(self.plain, i + 1, plain - 1) + change
            kept = plain[fits & (change == self.extra[i])] - 1
            opened = system[self.at(self.system, i, system) == self.at(self.plain, i + 1, system) + self.keep_system(i, system)]
            letters.append("K" if len(kept) or len(opened) else "R")
            plain = np.union1d(kept, opened) if letters[-1] == "K" else plain[fits] - 1
            system, i = system[:0], i + 1
        return "".join(letters)


def plan_repair(roles: list[str], faults: list[str]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair: Keep, Rerole, Delete, Insert by their initials.

    Blank and duplicate turns must go; a truncated one that stays costs extra. Among equally
    cheap repairs the edit string that sorts first is taken.
    """
    initials = [role[:1] or " " for role in roles]
    limit = 8
    while True:
        band = _Band(initials, faults, limit)
        cost, plain, system = band.cheapest()
        if cost <= limit:
            return cost, band.audit(plain, system)
        limit *= 2


def apply_repair(turns: list[tuple[str, str]], audit: str) -> list[dict]:
    """The repaired turns. Inserted ones have an empty text."""
    out, rest, spoken = [], iter(turns), 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = ("user", "assistant")[spoken % 2]
        spoken += not (edit == "K" and role.startswith("s"))
        out.append({"role": role, "text": text})
    return out


def _repair(conv_id: int | None, numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    faults, roles = find_faults(turns), [role for role, _ in turns]
    cost, audit = plan_repair(roles, faults)
    known = {n for n in numbers if n is not None}
    return {"conv_id": conv_id, "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a[:1] + b[:1] not in LEGAL for a, b in zip(roles, roles[1:])),
            "cost": cost, "audit": audit, "turns": apply_repair(turns, audit)}


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest edits that repair it, and the repaired turns.

    Turns are taken by number, those without one first, then by role and text. ``gaps`` counts
    missing numbers, ``blank``, ``duplicate`` and ``truncated`` the turns with that fault first,
    ``illegal`` neighbours whose roles may not follow each other. ``audit`` has one letter per
    edit. A null role or text is empty. Rows without a conversation id form one conversation.
    An empty table gives no rows; other columns are ignored.

    Edits depend on all turns, so a conversation is held by one task. Its table takes about as
    many entries as it has turns, times the cost of its repair.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, numbers, held = None, [], []
        for batch in batches:
            done = []
            for conv_id, number, role, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if held and conv_id != last:
                    done.append(_repair(last, numbers, held))
                    numbers, held = [], []
                last = conv_id
                numbers.append(number)
                held.append((role or "", text or ""))
            yield pa.RecordBatch.from_pylist(done, _ARROW)
        if held:
            yield pa.RecordBatch.from_pylist([_repair(last, numbers, held)], _ARROW)

    return (turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                         F.col(role_col).cast("string").alias("role"), F.col(text_col).cast("string").alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
            .mapInArrow(run, REPAIRED))
