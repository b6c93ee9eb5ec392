"""Find faults in conversations and the cheapest edits that mend them.

A sound conversation is an optional system turn, then user and assistant in
turn, ending with the assistant; an empty one is sound as well. A turn can be
kept, given another role, or deleted, and an empty turn can be inserted. Blank
and repeated turns have to go; a turn that breaks off in mid-sentence may stay
at a price.

The alternating form has exactly one string of roles for each length. So the
turns are aligned with the string of every length that can still win, by the
Wagner-Fischer recurrence. The best cost so far bounds how far an alignment can
stray from the diagonal (Ukkonen's band), which leaves few lengths and few cells.

Conversations are ``conv_id, turn, role, text``; other columns are ignored. Turns
are ordered by ``turn`` (null first), then role and text. Null roles and texts
count as empty; rows without ``conv_id`` belong to no conversation and are left
out. Only one letter per turn is gathered for the alignment, so the texts of long
conversations stay spread out; the time grows with a conversation's turns times
its edits squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronlens.llm.tables import stored
from patronlens.session import ship_package

RELABEL, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
_NEVER = 1 << 40


def grammar(length: int) -> str:
    """The one sound string of role initials of this length."""
    return "s" * (length % 2) + "ua" * (length // 2)


def _alignment(roles: np.ndarray, faults: np.ndarray, length: int, limit: int) -> tuple[int, str]:
    """Least cost of turning ``roles`` into ``grammar(length)`` and its first audit, if within ``limit``.

    ``faults``: 0 none, 1 broken off, 2 to be deleted.
    """
    n, target = len(roles), np.frombuffer(grammar(length).encode(), np.uint8)
    bad, gone = np.r_[0, np.cumsum(faults > 0)], np.r_[0, np.cumsum(faults == 2)]
    spare = limit - DELETE * bad[n]
    at = np.arange(n + 1)
    # Cells outside cannot lie on an alignment within the limit: too many turns
    # would be deleted or inserted before or after them.
    low = np.maximum(at - bad - spare // DELETE, length - (n - at) + gone[n] - gone - spare // INSERT).clip(0)
    high = np.minimum(at - gone + spare // INSERT, length - (n - at) + bad[n] - bad + spare // DELETE).clip(max=length)
    if (low > high).any() or low[0] > 0 or high[n] < length:
        return _NEVER, ""
    width = int((high - low).max()) + 2
    costs = np.full((n + 1, width), _NEVER)  # costs[i, j - low[i]]: from turn i and place j to the end

    def cells(i: int, start: int, end: int) -> np.ndarray:
        """Costs of places ``start`` to ``end`` (excluded) at turn ``i``; out of the band never."""
        out = np.full(end - start, _NEVER)
        a, b = max(start, low[i]), min(end, high[i] + 1)
        if a < b:
            out[a - start: b - start] = costs[i, a - low[i]: b - low[i]]
        return out

    def step(i: int, start: int, end: int) -> np.ndarray:
        """Cost of putting turn ``i`` at each place."""
        if faults[i] == 2:
            return np.full(end - start, _NEVER)
        there = target[start:end]
        change = np.where(there == roles[i], 0, np.where(there == ord("s"), _NEVER, RELABEL))
        return change + BROKEN_OFF * int(faults[i])

    for i in range(n, -1, -1):
        start, end = int(low[i]), int(high[i]) + 1
        if i == n:
            here = np.where(np.arange(start, end) == length, 0, _NEVER)
        else:
            here = DELETE + cells(i + 1, start, end)
            put = min(end, length)
            here[: put - start] = np.minimum(here[: put - start], step(i, start, put) + cells(i + 1, start + 1, put + 1))
        # Inserting k turns costs k times as much; the system turn cannot be inserted.
        places = INSERT * np.arange(start, end)
        first = here[0]
        here = np.minimum.accumulate((here + places)[::-1])[::-1] - places
        if start == 0 and length % 2:
            here[0] = first
        costs[i, : end - start] = np.minimum(here, _NEVER)

    total = int(costs[0, 0])
    if total > limit:
        return _NEVER, ""
    i = j = 0
    audit = []
    while i < n or j < length:
        left = int(cells(i, j, j + 1)[0])
        if i < n and DELETE + cells(i + 1, j, j + 1)[0] == left:
            audit.append("D")
            i += 1
        elif j < length and target[j] != ord("s") and INSERT + cells(i, j + 1, j + 2)[0] == left:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if target[j] == roles[i] else "R")
            i, j = i + 1, j + 1
    return total, "".join(audit)


@lru_cache(maxsize=100_000)
def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Least cost and audit of mending turns with these role initials and faults.

    ``faults`` has one digit per turn: 0 none, 1 broken off, 2 blank or repeated.
    The audit has one letter per edit: Keep, Relabel, Delete, Insert. Among equal
    costs the audit that sorts first wins.
    """
    initials = np.frombuffer(roles.encode("ascii", "replace"), np.uint8)
    fault = np.frombuffer(faults.encode(), np.uint8) - ord("0")
    n, bad = len(roles), int((fault > 0).sum())
    best = (DELETE * n, "D" * n)
    for length in sorted(range(2, n + DELETE * n // INSERT + 2), key=lambda m: abs(m - (n - bad))):
        best = min(best, _alignment(initials, fault, length, best[0]))
    return best


def judged(turns: DataFrame) -> DataFrame:
    """Every turn with its ``position`` in the conversation and its first fault.

    ``fault``: blank, duplicate (role and text came before), truncated (doesn't end
    a sentence) or null.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = F.btrim("text", F.lit(" \t\n\v\f\r"))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    inside = Window.partitionBy("conv_id").orderBy(*order)
    again = Window.partitionBy("conv_id", "role", F.xxhash64("text")).orderBy(*order)
    return rows.select(
        "conv_id", F.row_number().over(inside).alias("position"), "turn", "role", "text",
        F.lag(F.substring("role", 1, 1)).over(inside).alias("before"), F.lag("turn").over(inside).alias("turn_before"),
        F.when(said == "", "blank").when(F.row_number().over(again) > 1, "duplicate")
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"))


def audits(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``judged`` turns: its faults, and cost and audit of the cheapest edits."""
    ship_package(rows.sparkSession)
    initial = F.substring("role", 1, 1)
    count = lambda condition: F.count(F.when(condition, 1))
    digit = F.when(F.col("fault").isNull(), "0").when(F.col("fault") == "truncated", "1").otherwise("2")
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    marks = F.sort_array(F.collect_list(F.struct("position", letter.alias("role"), digit.alias("fault"))))
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))
    found = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - count(new_turn), F.lit(0)).cast("long").alias("gaps"),
        *[count(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        count(F.col("before").isNotNull() & ~F.concat("before", initial).isin("su", "ua", "au")).alias("illegal"),
        marks.alias("marks"))

    @F.pandas_udf("cost long, audit string")
    def edits(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for roles, faults in batches:
            yield pd.DataFrame([cheapest_edits(r, f) for r, f in zip(roles, faults)], columns=["cost", "audit"])

    edited = edits(F.array_join("marks.role", ""), F.array_join("marks.fault", ""))
    return found.withColumn("edits", edited).select("*", "edits.*").drop("marks", "edits")


def repaired(rows: DataFrame, audited: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``: the conversations of ``judged`` turns after the edits of their ``audits``."""
    length = F.length(F.translate("audit", "D", ""))
    inside = Window.partitionBy("conv_id").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    steps = (audited.select("conv_id", length.alias("length"), F.posexplode(F.split("audit", "")).alias("step", "edit"))
             .withColumn("position", F.sum(F.when(F.col("edit") != "I", 1).otherwise(0)).over(inside))
             .withColumn("place", F.sum(F.when(F.col("edit") != "D", 1).otherwise(0)).over(inside))
             .where("edit in ('K', 'R', 'I')")
             .withColumn("position", F.when(F.col("edit") != "I", F.col("position"))))
    role = F.when(F.col("edit") == "K", F.col("role")).when((F.col("length") - F.col("place")) % 2 == 0, "assistant").otherwise("user")
    return (steps.join(rows.select("conv_id", "position", "role", "text"), ["conv_id", "position"], "left")
            .select("conv_id", "place", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")))
