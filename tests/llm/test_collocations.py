"""Phrases against a plain count over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from strongroom.llm import collocations as module
from strongroom.llm.collocations import collocations


def plain(rows: list[tuple], best: int) -> list[tuple]:
    counts, sizes, out = {}, Counter(), []
    for text, lang in rows:
        lang, count = lang or "und", counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            count.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        found = []
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= 10}
        for phrase, a in frequent.items():
            if len(phrase) == 2 and any(phrase in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in frequent.items() if len(q) == 3):
                continue
            score, _, left, right = min((10**6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]])
                                        for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1)]
    return sorted(out)


def made_up_rows() -> list[tuple]:
    draw = random.Random(3)
    words = ["a", "B", "ça", "Zu", "\x1c", "x.y", "漢字", "-", "tail end"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(300)) for _ in range(12)]
    return [(text, draw.choice(["en", "de", None])) for text in texts + texts[:2]] + [(None, "en"), ("", "fr"), (" . ,", None), ("a " * 50, "xx")]


def test_equals_a_plain_count(spark, monkeypatch):
    rows = made_up_rows()
    documents = spark.createDataFrame([(*row, 7) for row in rows], "text string, lang string, n int")
    for best in (2000, 4):
        assert sorted(map(tuple, collocations(documents, best).collect())) == plain(rows, best)
    assert collocations(documents.limit(0), 5).count() == 0


def test_union_is_the_same_in_steps_and_with_very_many_words(monkeypatch):
    draw = np.random.default_rng(1)
    paths = np.concatenate([draw.integers(0, 4, (3, 500)), np.ones((1, 500), np.int64)])
    expected = Counter(map(tuple, paths[:3].T.tolist()))
    far = paths.copy()
    far[:3] += (far[:3] > 0) * (1 << 30)
    for given, offset in ((paths, 0), (far, 1 << 30)):
        united = module._united(given)
        assert [tuple(p[:3]) for p in united.T.tolist()] == sorted(tuple(x + offset * (x > 0) for x in p) for p in expected)
        assert sorted(united[3]) == sorted(expected.values())
    words, packed = module.zstandard.compress(b"p q r"), module._packed(paths)
    monkeypatch.setattr(module, "UNITED_AT_ONCE", 600)
    union = module._Union()
    for _ in range(5):
        union.add(words, packed)
    assert union.settle()[1][3].sum() == 2500 and union.settle()[1].shape[1] == len(expected)
