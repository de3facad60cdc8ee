"""Dialogue repair against a search over all repairs. The dialogues are made up."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import md5
from itertools import groupby

import pytest

from strongroom.llm import dialogue_repair as module
from strongroom.llm.dialogue_repair import apply_repairs, plan_repairs


def plain(turns: list[tuple]) -> tuple:
    """The cheapest repair of one dialogue, first by cost and then by audit, from a search without tables."""
    turns = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns),
                   key=lambda turn: (turn[0] is not None, turn[0] or 0, turn[1], turn[2][:40], md5(turn[2].encode()).hexdigest()))
    faults = []
    for i, (_, role, text) in enumerate(turns):
        content = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        seen = any((role, text) == other[1:] for other in turns[:i])
        faults.append("b" if not content else "d" if seen else " " if content[-1] in ".!?" else "t")
    queue, settled = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, roles, out = heapq.heappop(queue)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if (i, roles[-2:]) in settled:
            continue
        settled.add((i, roles[-2:]))
        steps = [(2, "I", i, role, "") for role in ("user", "assistant")]
        if i < len(turns):
            steps.append((3, "D", i + 1, None, None))
            if faults[i] in " t":
                extra = faults[i] == "t"
                steps += [(extra, "K", i + 1, *turns[i][1:])] + [(2 + extra, "R", i + 1, role, turns[i][2]) for role in ("user", "assistant")]
        for more, letter, at, role, text in steps:
            now = roles + (role[:1] or "?" if role is not None else "")
            if re.fullmatch("s?(ua)*u?", now):
                heapq.heappush(queue, (cost + more, audit + letter, at, now, out if role is None else (*out, f"{role}:{text}")))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return gaps, *(faults.count(fault) for fault in "bdt"), illegal, cost, audit, "".join(faults), list(out)


def made_up_dialogues() -> list[tuple]:
    draw = random.Random(4)
    rows = [(conv, draw.choice([None, *range(-1, 9), *range(9)]), draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]),
             draw.choice([None, "", "Yes.", "No", "Well!\n ", "\t", "What?", "é", "Why " * 20 + draw.choice("ab") + "."]))
            for conv in [None, *range(120)] for _ in range(draw.choice([1, 2, 3, 5, 9, 14]))]
    return rows + rows[:9]


@pytest.mark.parametrize("section", [50_000, 7])
def test_equals_a_search_over_all_repairs(spark, monkeypatch, section):
    monkeypatch.setattr(module, "SECTION", section)
    rows = made_up_dialogues()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 13)
    try:
        conversations = spark.createDataFrame([(*row, 1) for row in rows], "conv_id long, turn long, role string, text string, cost int")
        plans = plan_repairs(conversations).collect()
        edits = apply_repairs(conversations, spark.createDataFrame(plans, plan_repairs(conversations).schema)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    repaired = {}
    for row in sorted(edits, key=lambda row: (str(row.conv_id), row.place)):
        repaired.setdefault(row.conv_id, []).append(row)
    key = lambda row: str(row[0])
    expected = {group[0][0]: plain([row[1:] for row in group]) for group in (list(g) for _, g in groupby(sorted(rows, key=key), key))}
    assert len(plans) == len(expected)
    for plan in plans:
        own = repaired[plan.conv_id]
        found = (*plan[1:8], plan.faults, [f"{row.role}:{row.text}" for row in own if row.edit != "Delete"])
        assert found == expected[plan.conv_id]
        assert "".join(row.edit[0] for row in own) == plan.audit
        assert [row.fault for row in own if row.edit != "Insert"] == [module.FAULTS[fault] for fault in plan.faults]


def test_an_empty_table_gives_no_rows(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert plan_repairs(empty).count() == apply_repairs(empty, plan_repairs(empty)).count() == 0
