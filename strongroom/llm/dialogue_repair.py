"""Cheapest repair of damaged dialogues into turns that alternate between user and assistant.

A repaired dialogue is empty or begins with at most one system turn and then alternates, user first
and assistant last. Dynamic programming finds the cost of finishing from every turn and state.
Edits on cheapest repairs form a graph whose nodes are ranked by the least audit (one letter per
edit) that begins there: audits of 1, 2, 4, ... letters, while the nodes' pointers double. Of
equally cheap repairs the ranks pick the one whose audit comes first in alphabetical order.

Choosing the edits takes a few bytes per turn. They are applied while the turns stream past in
order, so that no task holds the texts of a dialogue.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Costs of the edits, and of keeping a turn that breaks off.
INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1

EDITS = {"D": "Delete", "I": "Insert", "K": "Keep", "R": "Rerole"}
FAULTS = {" ": None, "b": "blank", "d": "duplicate", "t": "truncated"}

START, SYSTEM, USER, ASSISTANT = range(4)
"""States of a repaired dialogue: empty, or the role of its last turn."""

_ADDED = (USER, USER, ASSISTANT, USER)
"""By state, the one that a user or assistant turn leads to."""

_KEPT = ({START: SYSTEM}, {START: USER, SYSTEM: USER, ASSISTANT: USER}, {USER: ASSISTANT}, {})
"""By role (system, user, assistant, other) the states in which its turn fits, and those it leads to."""

_END = 16
"""Stands after the last turn; turns are 4 * role + fault."""

SECTION = 50_000
"""Turns whose edits are ranked at once."""


@cache
def _cheapest(turn: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], list[tuple[int, int, int, int, int]]]:
    """Costs of finishing from before a turn, less the smallest one, given those from after it.

    With them come all edits on cheapest repairs: state, letter, cost, next state and turns used.
    In every repair they follow one another in the order of this list.
    """
    role, fault = divmod(turn, 4)
    steps: list[list[tuple]] = [[] for _ in range(4)]
    for state in range(4) if turn != _END else ():
        steps[state].append((state, ord("D"), DELETE, state, 1))
        if fault < 2:
            steps[state].append((state, ord("R"), REROLE + fault * TRUNCATED, _ADDED[state], 1))
            if state in _KEPT[role]:
                steps[state].append((state, ord("K"), fault * TRUNCATED, _KEPT[role][state], 1))
    costs = [min((cost + after[to] for _, _, cost, to, _ in own), default=0 if state in (START, ASSISTANT) else 99)
             for state, own in enumerate(steps)]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[_ADDED[state]]) for state, cost in enumerate(costs)]
    best = []
    for state in sorted(range(4), key=lambda state: -costs[state]):
        best += [step for step in steps[state] if step[2] + after[step[3]] == costs[state]]
        if INSERT + costs[_ADDED[state]] == costs[state]:
            best.append((state, ord("I"), INSERT, _ADDED[state], 0))
    return tuple(cost - min(costs) for cost in costs), best


def _least_paths(letters: np.ndarray, options: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All nodes on the paths whose letters come first, one path for each row of ``starts``.

    A row of ``starts`` lists where its path may begin, a row of ``options`` where it may go on
    after a node; the number of nodes stands for none.
    """
    n = len(letters)
    rank = np.append(letters.astype(np.int64), 0)

    def least(choices: np.ndarray) -> np.ndarray:
        return np.take_along_axis(choices, np.where(choices < n, rank[choices], n + 256).argmin(axis=1)[:, None], 1)[:, 0]

    jumps = [np.append(least(options), n)]
    while (jumps[-1] < n).any():
        rank = np.unique(rank * (n + 256) + rank[jumps[-1]], return_inverse=True)[1]
        jumps.append(jumps[-1][jumps[-1]])
    path = least(starts)
    for jump in jumps:
        path = np.concatenate([path, jump[path]])
        path = path[path < n]
    return np.sort(path)


def cheapest_edits(turns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Edits that repair dialogues, each of which ends with ``_END``: place of the turn, letter, cost
    and next state of each edit."""
    tables, known, edits, after = np.empty(len(turns), np.int32), {}, [], (0,) * 4
    for at in range(len(turns) - 1, -1, -1):
        key = (turn, after) if (turn := int(turns[at])) != _END else (turn, (0,) * 4)
        if key not in known:
            known[key] = len(edits), *_cheapest(*key)
            edits.append(known[key][2])
        tables[at], after = known[key][:2]
    sizes, every = np.array(list(map(len, edits))), np.array([edit for own in edits for edit in own], np.int64).reshape(-1, 5)
    begins, out, state = np.cumsum(sizes) - sizes, [], START
    first = np.full((len(edits), 4, 4), -1)  # by table and state, its edits
    for table, own in enumerate(edits):
        for place, edit in enumerate(own):
            first[table, edit[0], np.flatnonzero(first[table, edit[0]] < 0)[0]] = place
    for low in range(0, len(turns), SECTION):
        own = tables[low:low + SECTION]
        n = sizes[own]
        base = np.cumsum(n) - n
        at = np.repeat(np.arange(len(own)), n)
        _, letters, costs, to, used = every[np.arange(n.sum()) - np.repeat(base, n) + np.repeat(begins[own], n)].T

        def leaving(place: np.ndarray, state: np.ndarray) -> np.ndarray:
            inside = np.minimum(place, len(own) - 1)
            found = first[own[inside], state]
            return np.where((found >= 0) & (place < len(own))[:, None], found + base[inside][:, None], len(letters))

        begin = np.append(0, np.flatnonzero(turns[low:low + SECTION] == _END) + 1)
        states = np.append(state, np.zeros(len(begin) - 1, int))
        path = _least_paths(letters, leaving(at + used, to), leaving(begin, states))
        out.append((at[path] + low, letters[path], costs[path], to[path]))
        ended = turns[min(low + SECTION, len(turns)) - 1] == _END
        state = START if ended else int(to[path[-1]])
    return tuple(np.concatenate(column) for column in zip(*out)) if out else (np.zeros(0, int),) * 4


def _turns(conversations: DataFrame) -> DataFrame:
    """The turns with null as one space, and what puts them in order."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text"))
    return conversations.select("conv_id", F.col("turn").cast("long"), role, text).withColumns(
        {"head": F.left("text", F.lit(40)), "digest": F.md5("text")})


def _order() -> list:
    return [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "head", "digest"]


def _summaries(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """What ``plan_repairs`` returns for whole dialogues, given their turns in order."""
    turns = pa.Table.from_batches(batches).combine_chunks()
    ids = turns["conv_id"].combine_chunks()
    codes = ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
    starts = np.flatnonzero(np.diff(codes, prepend=-1))
    n, owner = len(starts), np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(codes))))
    turn, coded = turns["turn"].combine_chunks(), turns["code"].to_numpy().astype(np.int64)
    known = turn.is_valid().to_numpy(zero_copy_only=False)
    number, whose = turn.fill_null(0).to_numpy()[known], owner[known]
    new = np.append(True, (np.diff(whose) != 0) | (np.diff(number) != 0))[:len(whose)]
    low, high = np.full(n, np.iinfo(np.int64).max), np.full(n, np.iinfo(np.int64).min)
    np.minimum.at(low, whose, number)
    np.maximum.at(high, whose, number)
    gaps = np.where(high < low, 0, high - low + 1 - np.bincount(whose[new], minlength=n))
    role, fault = coded // 4, coded % 4
    legal = (np.stack([role[:-1], role[1:]]).T[:, None] == np.array([[0, 1], [1, 2], [2, 1]])).all(axis=2).any(axis=1)
    illegal = np.bincount(owner[1:][(owner[1:] == owner[:-1]) & ~legal], minlength=n)
    at, letters, costs, states = cheapest_edits(np.insert(coded, np.append(starts[1:], len(coded)), _END))
    edited = np.insert(owner, np.append(starts[1:], len(coded)), np.arange(n))[at]
    ends = np.cumsum(np.bincount(edited, minlength=n)).tolist()

    def texts(letters: np.ndarray, ends: list[int]) -> pa.Array:
        whole = letters.astype(np.uint8).tobytes().decode()
        return pa.array([whole[start:end] for start, end in zip([0, *ends], ends)], pa.string())

    roles = np.where(letters == ord("D"), ord("-"), np.frombuffer(b"-sua", np.uint8)[states])
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(starts)), pa.array(gaps), *(pa.array(np.bincount(owner[fault == kind], minlength=n)) for kind in (3, 2, 1)),
         pa.array(illegal), pa.array(np.bincount(edited, costs, n).astype(np.int64)), texts(letters, ends), texts(roles, ends),
         texts(np.frombuffer(b" tdb", np.uint8)[fault], np.append(starts[1:], len(coded)).tolist())],
        ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "roles", "faults"])


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """One row per dialogue of ``conversations`` (conv_id, turn, role, text): its faults and its cheapest repair.

    Turns go by number, those without one first, and where numbers repeat by role, the text's first
    40 characters and its digest; null roles and texts count as one space. A turn is blank, or repeats the role and text of an earlier
    one, or breaks off before a ``.``, ``!`` or ``?``; only its first fault counts. Blank and repeated
    turns must be deleted. ``gaps`` are turn numbers missing between the first and the last,
    ``illegal`` counts neighbours that may not follow one another, by the first letters of their
    roles. ``audit`` has the first letter of every edit, ``roles`` that of the role each leaves
    behind (``-`` if none) and ``faults`` that of every turn's fault (a space for none).
    """
    content = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    role = F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1).when(F.col("role").startswith("a"), 2).otherwise(3)
    turns = _turns(conversations).withColumns({
        "code": role * 4, "fault": F.when(content == "", 3).when(F.right(content, F.lit(1)).isin(*".!?"), 0).otherwise(1)}).drop("text")
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    coded = turns.repartition("conv_id").withColumn("seen", F.row_number().over(same) > 1).withColumn(
        "code", F.col("code") + F.when((F.col("fault") < 3) & F.col("seen"), 2).otherwise(F.col("fault")))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            both = pa.concat_arrays([*(held[-1]["conv_id"][-1:] for _ in held[:1]), batch["conv_id"]])
            starts = np.flatnonzero(np.diff(both.dictionary_encode(null_encoding="encode").indices.to_numpy())) + 1 - len(held[:1])
            if len(starts):
                yield _summaries([*held, batch.slice(0, starts[-1])])
                held, batch = [], batch.slice(starts[-1])
            held.append(batch)
        if held:
            yield _summaries(held)

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return coded.sortWithinPartitions(*_order(), "seen").select("conv_id", "turn", "code").mapInArrow(
        plan, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
              "audit string, roles string, faults string")


def apply_repairs(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """One row per edit: conv_id, place, edit, fault, turn, role, text.

    The repaired dialogue is all rows but those whose edit is Delete, by place. Inserted turns have
    no number and an empty text. The rows of a dialogue lie in one partition, in order.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    rows = _turns(conversations).withColumn("is_turn", F.lit(True)).unionByName(
        plans.select("conv_id", "audit", "roles", "faults", F.lit(False).alias("is_turn")), allowMissingColumns=True)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit = roles = faults = np.zeros(0, np.uint8)
        turns, done, n_turns = np.zeros(0, int), 0, 0
        for batch in batches:
            plan_at = np.flatnonzero(batch["audit"].is_valid().to_numpy(zero_copy_only=False)).tolist()
            parts = []
            for start, end in zip([-1, *plan_at], [*plan_at, batch.num_rows]):
                if start >= 0:
                    audit, roles, faults = (np.frombuffer(batch[name][start].as_py().encode(), np.uint8) for name in ("audit", "roles", "faults"))
                    turns, done, n_turns = np.flatnonzero(audit != ord("I")), 0, 0
                if (n := end - start - 1) == 0:
                    continue
                stop = len(audit) if n_turns + n == len(turns) else turns[n_turns + n]
                place = np.arange(done, stop)
                uses = audit[place] != ord("I")
                source = np.where(uses, start + np.cumsum(uses), -1)
                fault = np.where(uses, faults[np.minimum(n_turns + np.cumsum(uses) - 1, len(faults) - 1)], ord(" "))
                parts.append((np.full(len(place), start + 1), place + 1, audit[place], roles[place], source, fault))
                done, n_turns = stop, n_turns + n
            if parts:
                owner, place, letter, role, source, fault = (np.concatenate(column) for column in zip(*parts))
                taken = pa.array(source, mask=source < 0)
                given = pc.case_when(pc.make_struct(pa.array(np.isin(letter, [ord("K"), ord("D")])), pa.array(role == ord("u"))),
                                     batch["role"].take(taken), "user", "assistant")
                edits, found = (pa.array(list(names.values())).take(pa.array(np.searchsorted(list(map(ord, names)), column)))
                                for names, column in ((EDITS, letter), (FAULTS, fault)))
                yield pa.RecordBatch.from_arrays(
                    [batch["conv_id"].take(pa.array(owner)), pa.array(place), edits, found, batch["turn"].take(taken), given,
                     batch["text"].take(taken).fill_null("")], ["conv_id", "place", "edit", "fault", "turn", "role", "text"])

    return rows.repartition("conv_id").sortWithinPartitions(_order()[0], "is_turn", *_order()[1:]).select(
        "conv_id", "turn", "role", "text", "audit", "roles", "faults").mapInArrow(
        edit, f"conv_id {kind}, place long, edit string, fault string, turn long, role string, text string")
