"""Repeated passages that do not fill three lines. All texts here are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from strongroom.llm import line_dedup
from strongroom.llm.line_dedup import remove_repeated_lines


def words(name: str, n: int) -> str:
    return " ".join(f"{name}{i}" for i in range(n))


def cut(spark, texts: dict[int, str]) -> dict[int, tuple[str, int]]:
    rows = remove_repeated_lines(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    return {row.doc_id: (row.text, row.n_removed_lines) for row in rows}


def test_repeated_long_lines_go_whole(spark):
    line = words("same", 51)
    found = cut(spark, {1: line, 2: line, 3: f"own\n\n{line}\nmore", 4: f"{line}\n{words('other', 60)}"})
    assert found == {1: (line, 0), 2: ("", 1), 3: ("own\n\nmore", 1), 4: (words("other", 60), 1)}


def test_passages_inside_lines_are_found_wherever_they_stand(spark):
    texts = {0: f"{words('first', 7)} {words('same', 400)} {words('end', 3)}"}
    for i in range(1, 60):
        passage = " ".join(f"same{k}" for k in range(5 * i, 5 * i + 51))
        texts[i] = f"{words(f'a{i}x', i)} {passage.replace(' ', chr(10), i % 3)} {words(f'b{i}x', 70 - i)}"
    found = cut(spark, texts)
    assert found[0] == (texts[0], 0)
    for i in range(1, 60):
        left = found[i][0].split()
        assert sum(word.startswith("same") for word in left) <= 19
        assert [word for word in left if not word.startswith("same")] == f"{words(f'a{i}x', i)} {words(f'b{i}x', 70 - i)}".split()


def test_short_repeats_inside_lines_stay(spark):
    texts = {i: f"{words(f'a{i}x', 40)} {words('same', 31)} {words(f'b{i}x', 40)}" for i in range(5)}
    assert cut(spark, texts) == {i: (text, 0) for i, text in texts.items()}


def plain(rows: list[tuple]) -> dict[tuple, str]:
    """Texts without the three-line windows that stood before; a later one loses what the first does not cover."""
    lines = {row: [line for line in (row[1] or "").split("\n") if line] for row in set(rows)}
    found = defaultdict(list)
    for row in sorted(lines, key=lambda row: (row[0] is not None, row[0] or 0)):
        for i in range(len(lines[row]) - 2):
            found[tuple(lines[row][i:i + 3])].append((row, i))
    gone = defaultdict(set)
    for first, *later in found.values():
        for row, i in later:
            gone[row] |= set(range(max(i, first[1] + 3) if row == first[0] else i, i + 3))
    return {row: "\n".join(line for i, line in enumerate(own) if i not in gone[row]) for row, own in lines.items()}


@pytest.mark.parametrize("chunk", [3_000_000, 40])
def test_three_line_windows_equal_a_plain_search(spark, monkeypatch, chunk):
    monkeypatch.setattr(line_dedup, "CHUNK_BYTES", chunk)
    draw = random.Random(5)
    rows = [(None, "a\na\nb\nc"), (7, None), (8, "")] + [(i, "\n".join(draw.choices("aabbcdef", k=draw.randint(1, 9)))) for i in range(60, 0, -1)]
    rows += rows[:20]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert len(found) == len(rows)
    expected = plain(rows)
    got = {(r.doc_id, r.text or "") for r in found}
    assert got == {(row[0], text) for row, text in expected.items()}
