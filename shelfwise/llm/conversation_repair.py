"""Least-cost repair of the turn structure of chat transcripts.

A well-formed conversation is an optional system turn followed by pairs of a
user and an assistant turn.  Every turn is reduced to two characters, the
initial of its role and its fault, and the cheapest edits that give a
well-formed conversation are found by a run-length dynamic program: equal
consecutive turns form a run, each kind of turn has a 4 x 4 min-plus matrix of
costs between the states of the role pattern, and a run of n turns is crossed
with the cached binary powers of its matrix.  The choices inside the runs are
then unrolled into the audit, one letter an edit.

Texts are never gathered.  A conversation of any length comes together only as
two characters a turn, about the size of its audit; its repaired turns are
joined back by position.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import rank_within
from .frames import null_safe_key, whole_text

#: What an edit costs, and what a truncated turn adds when it stays.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5
#: Turns whose characters are joined before they go to their conversation.
SLICE_TURNS = 4096

#: White space for the purpose of finding a text's last character.
_SPACE = r"\x20\x09-\x0D"
_FAR = 1 << 40
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_AFTER_ROLE = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
# Where the one role that may be inserted or assigned in a state leads, and what ending in a state costs.
_AFTER_NEEDED = (2, 2, 3, 2)
_END = np.array([[0], [2 * COSTS["I"]], [COSTS["I"]], [0]])


class Repair(NamedTuple):
    """``report`` has one row per conversation, ``turns`` the repaired turns."""

    report: DataFrame
    turns: DataFrame


def _row_edits(role: str, fault: str, state: int) -> list[tuple[str, int, int]]:
    """Edits that use up a turn in ``state``, in letter order: letter, cost and next state."""
    edits = [("D", COSTS["D"], state)]
    if fault in "bd":
        return edits
    extra = TRUNCATED_COST if fault == "t" else 0
    kept = _AFTER_ROLE.get(role, (None,) * 4)[state]
    if kept is not None:
        edits.append(("K", COSTS["K"] + extra, kept))
    return edits + [("R", COSTS["R"] + extra, _AFTER_NEEDED[state])]


def _chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Min-plus product."""
    return (first[:, :, None] + second[None]).min(axis=1)


@lru_cache(maxsize=None)
def _power(symbol: tuple[str, str], exponent: int) -> np.ndarray:
    """Costs from state to state over 2 ** ``exponent`` turns of one kind, insertions before them included."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return _chain(half, half)
    costs = np.full((4, 4), _FAR)
    for state in range(4):
        here, inserted = state, 0
        for _ in range(3):
            for _, cost, after in _row_edits(*symbol, here):
                costs[state, after] = min(costs[state, after], cost + inserted)
            here, inserted = _AFTER_NEEDED[here], inserted + COSTS["I"]
    return costs


@lru_cache(maxsize=20_000)
def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, the least in letter order where several are.

    ``roles`` and ``faults`` hold one character a turn: the role's initial, and
    b(lank), d(uplicate), t(runcated) or another for a sound turn.  The letters
    are K(eep), R(erole), D(elete) and I(nsert).
    """
    runs = [(symbol, sum(1 for _ in turns)) for symbol, turns in groupby(zip(roles, faults))]
    ends = [_END]
    for symbol, length in reversed(runs):
        after = ends[-1]
        for exponent in range(length.bit_length()):
            if length >> exponent & 1:
                after = _chain(_power(symbol, exponent), after)
        ends.append(after)
    cost = int(ends.pop()[0, 0])
    letters, state = [], 0
    for symbol, length in runs:
        steps = [ends.pop()]
        for _ in range(length):
            steps.append(_chain(_power(symbol, 0), steps[-1]))
        steps = [tuple(s[:, 0].tolist()) for s in steps]
        while len(steps) > 1:
            here, after = steps[-1], steps[-2]
            choices = [(letter, c + after[to], to) for letter, c, to in _row_edits(*symbol, state)]
            choices.append(("I", COSTS["I"] + here[_AFTER_NEEDED[state]], _AFTER_NEEDED[state]))
            letter, _, state = min(c for c in choices if c[1] == here[state])
            letters.append(letter)
            if letter != "I":
                steps.pop()
    return cost, "".join(letters) + "I" * int(_END[state, 0] // COSTS["I"])


def number_turns(turns: DataFrame) -> DataFrame:
    """Turns in order with their first fault: conversation, conv_id, rank, turn, role, text and fault.

    The order is by turn, null first, then by role and text.  ``fault`` is
    "b" for a text without any visible character, "d" for a role and text seen
    earlier in the conversation, "t" when the last visible character ends no
    sentence, else "-".
    """
    text = whole_text("text")
    rows = turns.select(
        null_safe_key("conv_id").alias("conversation"), "conv_id", "turn", whole_text("role").alias("role"), text.alias("text")
    ).withColumn("said", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    order = [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("said").asc()]
    ranked = rank_within(rows, ["conversation"], order).checkpoint()
    first = ranked.groupBy("conversation", "said").agg(F.min("rank").alias("rank")).drop("said").withColumn("new", F.lit(True))
    fault = (
        F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "b")
        .when(F.col("new").isNull(), "d")
        .when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), "t")
        .otherwise("-")
    )
    return ranked.drop("said").join(first, ["conversation", "rank"], "left").withColumn("fault", fault).drop("new").checkpoint()


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> Repair:
    """Find and mend the faults of every conversation.

    ``turns`` has conv_id, turn, role and text; null roles and texts are read as
    empty, and rows whose conv_id is null are one conversation.  ``conversations``
    may name (in conv_id) more conversations, which have no turns.

    ``report``: conv_id, gaps (turn numbers missing between the least and the
    greatest), blank, duplicate, truncated, illegal (neighbours other than system-user,
    user-assistant and assistant-user), cost, and audit (the edits' initials).
    ``turns``: conv_id, position, role and text of what the edits leave; inserted
    turns have an empty text.
    """
    rows = number_turns(turns)
    initial = F.when(F.col("role").rlike("^[sua]"), F.substring("role", 1, 1)).otherwise("-")
    ordered = F.array_sort(F.collect_list(F.struct("rank", initial.alias("role"), "fault")))
    slices = rows.groupBy("conversation", F.floor(F.col("rank") / SLICE_TURNS).alias("slice")).agg(ordered.alias("marks"))
    slices = slices.select(
        "conversation",
        F.struct(
            "slice",
            F.array_join(F.col("marks.role"), "").alias("roles"),
            F.array_join(F.col("marks.fault"), "").alias("faults"),
        ).alias("part"),
    )
    marks = slices.groupBy("conversation").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    marks = marks.select(
        "conversation",
        F.array_join("parts.roles", "").alias("roles"),
        F.array_join("parts.faults", "").alias("faults"),
    )

    @F.pandas_udf("cost long, audit string")
    def mend(roles: pd.Series, faults: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cheapest_edits(r, f) for r, f in zip(roles, faults)], columns=["cost", "audit"])

    mended = marks.withColumn("mended", mend("roles", "faults")).select("*", "mended.*").drop("mended").checkpoint()

    def count(text: str, part: str):
        return ((F.length(text) - F.length(F.replace(F.col(text), F.lit(part), F.lit("")))) / len(part)).cast("long")

    legal = count("roles", "su") + count("roles", "ua") + count("roles", "au")
    numbers = rows.groupBy("conversation", "conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps")
    )
    report = numbers.join(mended, "conversation").select(
        "conv_id",
        F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
        count("faults", "b").alias("blank"),
        count("faults", "d").alias("duplicate"),
        count("faults", "t").alias("truncated"),
        (F.length("roles") - 1 - legal).cast("long").alias("illegal"),
        "cost",
        "audit",
    )
    if conversations is not None:
        silent = conversations.select("conv_id").distinct().withColumn("conversation", null_safe_key("conv_id"))
        silent = silent.join(marks.select("conversation"), "conversation", "left_anti")
        zeros = [F.lit(0).cast("long").alias(c) for c in report.columns[1:-1]]
        report = report.unionByName(silent.select("conv_id", *zeros, F.lit("").alias("audit")))
    edits = mended.select("conversation", "roles", "audit").mapInPandas(
        _edit_rows, "conversation string, position long, rank long, role string"
    )
    kept = rows.select("conversation", "rank", "text", F.col("role").alias("own"))
    repaired = edits.join(kept, ["conversation", "rank"], "left").select(
        "conversation", "position", F.coalesce("role", "own").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    names = numbers.select("conversation", "conv_id")
    return Repair(report, repaired.join(names, "conversation").select("conv_id", "position", "role", "text"))


def _edit_rows(frames: Iterator[pd.DataFrame], rows_at_once: int = 100_000) -> Iterator[pd.DataFrame]:
    """The turns that each audit leaves: where they come from, and the role they get if it isn't their own.

    Inserted turns have a negative rank, which no turn has.
    """
    for frame in frames:
        ready, size = [], 0
        for conversation, roles, audit in zip(frame["conversation"], frame["roles"], frame["audit"]):
            letters = np.frombuffer(audit.encode(), "S1")
            rank = np.cumsum(letters != b"I")
            stays = letters != b"D"
            letters, rank = letters[stays], rank[stays]
            position = np.arange(1, len(letters) + 1)
            system = len(letters) > 0 and letters[0] == b"K" and roles[rank[0] - 1] == "s"
            role = np.where((position - system) % 2 == 1, "user", "assistant").astype(object)
            role[letters == b"K"] = None
            rank = np.where(letters == b"I", -position, rank)
            ready.append(pd.DataFrame({"conversation": conversation, "position": position, "rank": rank, "role": role}))
            size += len(letters)
            if size >= rows_at_once:
                yield pd.concat(ready)
                ready, size = [], 0
        if ready:
            yield pd.concat(ready)
