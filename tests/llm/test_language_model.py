"""The backoff model against a plain one, and word pairs that training holds once. All texts here are made up."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from zlib import crc32

from strongroom.llm import language_model


def test_pairs_seen_once_are_part_of_the_model(spark):
    texts = [(None, f"left{i} right{i} common") for i in range(30)]
    model = language_model.train(language_model.number_words(spark.createDataFrame(texts, "doc_id long, text string")))
    assert model.pairs.count() == len({pair for _, text in texts for pair in zip(["", *text.split()], [*text.split(), ""])})


def discounts(counts: Counter) -> dict[int, float]:
    """What remains of the counts 1 to 5 by Katz's formula; half a count less where that has no sense."""
    of = Counter(counts.values())
    common = 6 * of[6] / of[1]
    out = {}
    for r in range(1, 6):
        turing = (r + 1) * of[r + 1] / (r * of[r]) if of[r] else 0
        share = (turing - common) / (1 - common) if common < 1 else 0
        out[r] = share * r if 0 < share < 1 else r - 0.5
    return out


def test_scores_equal_a_plain_katz_model(spark):
    draw = random.Random(9)
    words = [f"w{int(draw.paretovariate(0.7))}" for _ in range(4000)]
    texts = {i: " ".join(draw.choices(words, k=draw.randint(0, 60))) for i in range(150)}
    tokens = {i: [*text.split(), ""] for i, text in texts.items()}
    trained = [own for i, own in tokens.items() if crc32(str(i).encode()) % 7 != 2]
    single, pairs = Counter(w for own in trained for w in own), Counter(p for own in trained for p in zip(["", *own], own))
    d1, d2, total = discounts(single), discounts(pairs), sum(single.values()) + 1
    alone = {w: d1.get(c, c) / total for w, c in single.items()}
    unknown = 1 - sum(alone.values())
    after = defaultdict(dict)
    for (first, word), c in pairs.items():
        after[first][word] = d2.get(c, c) / (single[first] + 1)

    def probability(first: str, word: str) -> float:
        seen = after[first]
        weight = (1 - sum(seen.values())) / (1 - sum(alone[w] for w in seen))
        return seen.get(word) or weight * alone.get(word, unknown)

    rows = language_model.score_documents(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    assert len(rows) == 150 and any(row.n_known < row.n_tokens for row in rows)
    for row in rows:
        own = tokens[row.doc_id]
        assert math.isclose(row.score, sum(math.log10(probability(*pair)) for pair in zip(["", *own], own)), rel_tol=1e-9)
