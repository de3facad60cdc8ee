"""The corpus operators against plain versions on small rows. All texts here are made up."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter

import numpy as np
import tiktoken
import xxhash

import corpus_pipeline
from strongroom.llm import bpe, chat, html_text, language_model, near_duplicates, quality, search
from strongroom.llm.decontamination import contamination
from strongroom.llm.line_dedup import remove_repeated_lines
from strongroom.llm.personal_data import find_personal_data
from strongroom.llm.queries import tokenizer_ranks

WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll larch maple north ocean pearl quartz river stone tower".split()


def documents(spark, texts, schema="doc_id long, text string, n_removed_lines int"):
    """Rows with an extra column whose name an operator also uses."""
    return spark.createDataFrame([(i, text, 5) for i, text in texts], schema)


def prose(start: int, n: int) -> list[str]:
    return [WORDS[(start * 7 + i * i + i * start) % 20] + str((start + i) % 9) for i in range(n)]


ODD = [(1, None), (2, ""), (None, "one two three"), (4, "x" * 30000), (4, "x" * 30000)]


def test_tokens_equal_the_reference_library_and_decode_to_the_text(spark):
    ranks = tokenizer_ranks()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("known", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = [*ODD, (5, "It's 12½ naïve  \n\t 漢字 😀 <|endoftext|>   end  "), (6, "ab" * 700)]
    rows = bpe.encode_documents(documents(spark, texts), ranks).collect()
    for (doc_id, text), row in zip(texts, rows):
        ids = known.encode_ordinary(text or "")
        assert (row.doc_id, row.n_tokens, bytes(row.decoded)) == (doc_id, len(ids), (text or "").encode())
        assert bytes(row.token_ids) == b"".join(i.to_bytes(4, "little") for i in ids)


def test_contamination_marks_every_window_and_short_items(spark):
    item = prose(3, 14)
    texts = [*ODD, (7, " ".join(prose(1, 30) + item[1:13] + prose(2, 9))), (8, " ".join(item[:9])), (9, "A Short, item! twice a short ITEM")]
    items = spark.createDataFrame([(10, " ".join(item)), (11, "a short item"), (2, None), (3, "")], "item_id long, text string")
    found = {row.doc_id: (row.n_words, row.n_hit, row["items"]) for row in contamination(documents(spark, texts), items).collect()}
    assert found[7] == (51, 12, ["10"]) and found[8] == (9, 0, []) and found[9] == (7, 6, ["11"])
    assert found[1] == found[2] == (0, 0, []) and found[None] == (3, 0, [])
    assert contamination(documents(spark, texts).limit(0), items).count() == 0


def test_line_dedup_keeps_the_first_passage(spark):
    texts = [*ODD, (5, "a\nb\n\nc\nown"), (6, "x\na\nb\nc\ny"), (7, "a\nb\nc"), (8, "z\nz\nz\nz\nz")]
    rows = remove_repeated_lines(documents(spark, texts)).collect()
    found = {row.doc_id: row.text for row in rows}
    assert (found[5], found[6], found[7], found[8]) == ("a\nb\n\nc\nown", "x\ny", "", "z\nz\nz")
    assert len(rows) == len(texts) and found[1] is None and found[4] == "x" * 30000


def test_near_duplicates_group_close_copies_only(spark):
    base = prose(5, 200)
    close = base[:100] + ["changed"] + base[101:]
    far = base[:100] + prose(6, 100)
    texts = [*ODD, (10, " ".join(base)), (11, " ".join(close)), (12, " ".join(far)), (13, " ".join(base).upper())]
    found = {row.doc_id: row.class_id for row in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert [found[i] for i in (10, 11, 12, 13, 1, 2, 4, None)] == [10, 10, 12, 10, 1, 2, 4, None]


def test_quality_keeps_what_resembles_good_documents(spark):
    good = [(i, " ".join(prose(i, 120))) for i in range(200)]
    bad = [(i, " %%% ".join(prose(i, 120))) for i in range(200, 260)]
    labels = spark.createDataFrame([(i, 1) for i in range(100)] + [(250, 0), (None, 1)], "doc_id long, quality int")
    rows = quality.select_by_quality(documents(spark, good + bad + [(300, None)]), labels).collect()
    assert {row.doc_id for row in rows if not row.accepted} == {i for i, _ in bad}


def test_language_model_adds_up_to_one_and_beats_single_words(spark):
    texts = documents(spark, [(i, " ".join(prose(i % 5, 80))) for i in range(60)] + ODD)
    model = language_model.train(language_model.number_words(texts))
    alone = {row.word: row.p for row in model.words.collect()}
    after = {}
    for row in model.pairs.collect():
        after.setdefault(row["first"], {})[row.word] = row.p
    weight = {row["first"]: row.weight for row in model.backoff.collect()}
    assert math.isclose(sum(alone.values()) + model.unknown, 1)
    for first, seen in after.items():
        assert weight[first] > 0
        assert math.isclose(sum(seen.values()) + weight[first] * (1 - sum(alone[word] for word in seen)), 1)
    held = [row for row in language_model.score_documents(texts).collect() if row.held_out]
    assert held and sum(row.score for row in held) > sum(row.base_score for row in held)


def test_language_model_scores_equal_a_plain_version(spark):
    texts = [(i, " ".join(prose(i % 9, 40 + i))) for i in range(60)] + ODD + [(70, "Never seen\twords"), (71, "AMBER1 amber1")]
    rows = language_model.score_documents(documents(spark, texts)).collect()
    held = {row.doc_id for row in rows if row.held_out}
    assert held == {i for i, _ in texts if i is not None and zlib.crc32(str(i).encode()) % 7 == 2}
    model = language_model.train(language_model.number_words(documents(spark, texts)))
    tokens = [(i, [*(text or "").lower().split(), ""]) for i, text in texts]
    counts = Counter(word for i, own in tokens if i not in held for word in own)
    hashed = {word: int(np.uint64(xxhash.xxh3_64_intdigest(word)).astype(np.int64)) for _, own in tokens for word in own}
    alone = {row.word: row.p for row in model.words.collect()}
    pairs = {(row["first"], row.word): row.p for row in model.pairs.collect()}
    weight = {row["first"]: row.weight for row in model.backoff.collect()}

    def score(own):
        pairs_of_text = zip(["", *own], own)
        return sum(math.log10(pairs.get((hashed[a], hashed[b])) or weight.get(hashed[a], 1) * alone.get(hashed[b], model.unknown))
                   for a, b in pairs_of_text)

    total = sum(counts.values())
    expected = sorted((str(i), len(own), sum(word in counts for word in own), total, round(score(own), 6), round(
        sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in own), 6)) for i, own in tokens)
    assert expected == sorted((str(row.doc_id), row.n_tokens, row.n_known, row.train_tokens, round(row.score, 6),
                               round(row.base_score, 6)) for row in rows)
    assert language_model.score_documents(documents(spark, texts).limit(0)).count() == 0


def test_search_equals_scoring_every_document(spark):
    texts = {i: " ".join(prose(i, 20 + i % 40)) for i in range(150)}
    frame = documents(spark, [*texts.items(), (400, None)])
    rows = search.top_documents(frame, frame.where("doc_id % 20 = 0").selectExpr("doc_id AS query_id", "text"), 5).collect()
    counts = {i: Counter(text.split()) for i, text in texts.items()}
    holding = Counter(word for own in counts.values() for word in own)
    n, mean = len(texts) + 1, sum(sum(own.values()) for own in counts.values()) / (len(texts) + 1)

    def score(query, doc):
        return sum(times * math.log(1 + (n - holding[w] + 0.5) / (holding[w] + 0.5)) * doc[w] * 2.2
                   / (doc[w] + 1.2 * (0.25 + 0.75 * sum(doc.values()) / mean)) for w, times in query.items() if w in doc)

    for query in range(0, 150, 20):
        best = sorted((-round(score(counts[query], own), 9), i) for i, own in counts.items())[:5]
        assert [i for _, i in best] == [row.doc_id for row in sorted(rows, key=lambda r: r["rank"]) if row.query_id == query]


def test_personal_data_positions_count_code_points(spark):
    text = "😀 a.b@mail.example.com, 10.0.0.256 10.0.0.7, 4532 0151 1283 0366 +1 (555) 555-0100 token = \"0123456789abcdef0123\""
    rows = find_personal_data(documents(spark, [*ODD, (9, text)])).collect()
    found = {row.doc_id: [(span.kind, text[span.start:span.end]) for span in row.base] for row in rows}
    assert found[9] == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.7"), ("card", "4532 0151 1283 0366"),
                        ("phone", "+1 (555) 555-0100")]
    assert found[1] == found[2] == found[4] == []


def test_every_participant_gets_its_own_perspective(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bo", "Hello"), (1, 3, "cy", None), (2, 0, None, "?")]
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(row.assistant for row in rows) == ["ann", "bo", "cy"]
    bo = next(row for row in rows if row.assistant == "bo")
    assert [bo.text[a:b] for a, b in bo.loss_spans] == ["Hello<|im_end|>"]
    assert "<|im_start|>user name=ann\nHi<|im_end|>" in bo.text and bo.text.startswith("<|im_start|>system\nBe kind.")


def test_main_text_is_told_from_menus(spark):
    page = "<body><nav><a href=x>{0}</a></nav><article><h1>{1}</h1><p>{2} &amp;<br> more</p></article><footer>{3}</footer>"
    labelled = [(page.format(*(" ".join(prose(i + k, 3 + k)) for k in range(4))),
                 "\n\n".join([" ".join(prose(i + 1, 4)), " ".join(prose(i + 2, 5)) + " & more"])) for i in range(30)]
    pages = spark.createDataFrame([(1, "u", page.format("menu", "Title", "Body\n text", "end")), (2, None, None), (None, "v", "")],
                                  "page_id long, url string, html string")
    found = html_text.extract_main_text(pages, spark.createDataFrame(labelled, "html string, text string")).collect()
    assert [tuple(row) for row in found] == [(1, "u", "Title\n\nBody text & more"), (2, None, ""), (None, "v", "")]


def test_the_pipeline_keeps_columns_and_handles_an_odd_table(spark, odd_dir):
    tokens = corpus_pipeline.run(spark, odd_dir)
    n = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).count()
    assert n * 0.7 < tokens.count() < n
