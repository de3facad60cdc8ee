"""Main text of web pages by a linear-chain conditional random field.

A page is read as the sequence of its leaf blocks, the runs of text between block-level tags.
Each block is described by the tags, classes and ids of its ancestors and by its text; the field
adds how likely main text follows main text. It is trained on labelled pages and the best
labelling of a page is decoded by Viterbi's algorithm.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from difflib import SequenceMatcher
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.text import chunks

MAX_LABELLED_PAGES = 2000
"""Labelled pages that the model is trained on, at most."""

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary "
    "table tbody td textarea tfoot th thead tr ul".split())
_SILENT_TAGS = frozenset("script style template title noscript iframe object svg".split())
_CLOSED_BY_SIBLING = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",),
                      "th": ("tr",), "option": ("select",)}
_REGIONS = frozenset("article main nav header footer aside form".split())
_WORD = re.compile("[a-z]+")
_BUCKETS = 1 << 14


class _Blocks(HTMLParser):
    """Collects (text, ancestors, share of linked text) of the leaf blocks."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, tuple, float]] = []
        self.ancestors: list[tuple[str, str]] = []
        self.parts: list[str] = []
        self.silent, self.links, self.linked = "", 0, 0

    def finish(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, tuple(self.ancestors), min(1.0, self.linked / len(text))))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if self.silent:
            if tag != "body":
                return
            self.silent = ""
        if tag in _SILENT_TAGS:
            self.silent = tag
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.parts.append(" ")
        elif tag in _BLOCK_TAGS:
            self.finish()
            if self.ancestors and self.ancestors[-1][0] == "p":
                self.ancestors.pop()
            for depth in range(len(self.ancestors) - 1, -1, -1):
                name = self.ancestors[depth][0]
                if name in _CLOSED_BY_SIBLING.get(tag, (name,)):
                    break
                if name == tag:
                    del self.ancestors[depth:]
                    break
            if tag != "hr":
                self.ancestors.append((tag, " ".join(
                    value for name, value in attrs if name in ("class", "id", "role") and value)
                    + " hidden" * any(name == "hidden" for name, _ in attrs)))

    def handle_endtag(self, tag):
        if self.silent:
            if tag == self.silent:
                self.silent = ""
        elif tag == "a":
            self.links = 0
        elif tag in _BLOCK_TAGS:
            self.finish()
            for depth in range(len(self.ancestors) - 1, -1, -1):
                if self.ancestors[depth][0] == tag:
                    del self.ancestors[depth:]
                    break

    def handle_data(self, data):
        if not self.silent:
            self.parts.append(data)
            self.linked += len(data) * self.links


def leaf_blocks(html: str) -> list[tuple[str, tuple, float]]:
    """The leaf blocks of a page in order: text, ancestors from the root, share of linked text."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.finish()
    return parser.blocks


def _number(feature: str) -> int:
    return zlib.crc32(feature.encode()) % _BUCKETS


def _ancestor_features(ancestors: tuple) -> set[int]:
    names = [tag for tag, _ in ancestors]
    found = {f"tag {names[-1] if names else ''}", f"region {next((n for n in reversed(names) if n in _REGIONS), '')}"}
    found.update(f"in {name}" for name in names)
    found.update(f"class {word}" for _, classes in ancestors for word in _WORD.findall(classes.lower()))
    return {_number(feature) for feature in found}


def _text_features(text: str, linked: float) -> set[int]:
    return {_number("any"), _number(f"length {min(6, len(text).bit_length() // 2)}"),
            _number(f"linked {round(linked * 2)}"), _number(f"stop {text[-1] in '.!?:'}")}


class BlockField:
    """The trained model: a weight per feature for main text, and scores of label pairs."""

    def __init__(self, weights: np.ndarray, pairs: np.ndarray):
        self.weights, self.pairs = weights, pairs

    def main_text(self, html: str) -> str:
        """The blocks labelled as main text, joined by empty lines."""
        blocks = leaf_blocks(html)
        known: dict[tuple, float] = {}
        scores = []
        for text, ancestors, linked in blocks:
            if ancestors not in known:
                known[ancestors] = float(self.weights[list(_ancestor_features(ancestors))].sum())
            scores.append(known[ancestors] + float(self.weights[list(_text_features(text, linked))].sum()))
        return "\n\n".join(text for (text, _, _), main in zip(blocks, self._decode(scores)) if main)

    def _decode(self, scores: list[float]) -> list[int]:
        (stay_out, enter), (leave, stay_in) = self.pairs.tolist()
        out, main, steps = 0.0, 0.0, []
        for i, score in enumerate(scores):
            from_main = (main + leave > out + stay_out, main + stay_in > out + enter) if i else (False, False)
            out, main = ((max(out + stay_out, main + leave), max(out + enter, main + stay_in) + score) if i
                         else (0.0, score))
            steps.append(from_main)
        labels, label = [], int(main > out)
        for step in reversed(steps):
            labels.append(label)
            label = int(step[label])
        return labels[::-1]


def train_block_field(pages: list[tuple[str, str]], rounds: int = 200) -> BlockField:
    """Fits the field to (html, main text) pairs by gradient steps on the penalised likelihood.

    A block counts as main text if it is matched when the page's blocks are aligned with those of
    the main text, which are separated by empty lines.
    """
    features, owner, truth, sizes = [], [], [], []
    for html, text in pages:
        blocks = leaf_blocks(html)
        labels = np.zeros(len(blocks))
        wanted = [" ".join(block.split()) for block in text.split("\n\n")]
        for match in SequenceMatcher(None, [b[0] for b in blocks], wanted, autojunk=False).get_matching_blocks():
            labels[match.a:match.a + match.size] = 1
        for block, ancestors, linked in blocks:
            own = _ancestor_features(ancestors) | _text_features(block, linked)
            features += own
            owner += [len(truth)] * len(own)
            truth.append(labels[len(truth) - sum(sizes)])
        sizes.append(len(blocks))
    features, owner, truth = np.array(features, np.int64), np.array(owner, np.int64), np.array(truth)
    longest, n = max(sizes, default=0), len(sizes)
    inside = np.arange(longest) < np.array(sizes, np.int64).reshape(-1, 1)
    gold = np.zeros((n, longest))
    gold[inside] = truth
    follows = inside[:, 1:]
    gold_pairs = np.array([[((gold[:, :-1] == a) & (gold[:, 1:] == b) & follows).sum() for b in (0, 1)] for a in (0, 1)])
    weights = np.zeros(_BUCKETS + 4)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for turn in range(1, rounds + 1 if len(truth) else 1):
        score = np.zeros((n, longest, 2))
        score[inside, 1] = np.bincount(owner, weights[features], len(truth))
        pairs = weights[_BUCKETS:].reshape(2, 2)
        ahead, back = score.copy(), np.zeros_like(score)
        for i in range(1, longest):
            ahead[:, i] = np.where(inside[:, i, None], score[:, i] + np.logaddexp(
                ahead[:, i - 1, :1] + pairs[0], ahead[:, i - 1, 1:] + pairs[1]), ahead[:, i - 1])
        for i in range(longest - 2, -1, -1):
            after = score[:, i + 1] + back[:, i + 1]
            back[:, i] = np.where(inside[:, i + 1, None], np.logaddexp(
                after[:, :1] + pairs[:, 0], after[:, 1:] + pairs[:, 1]), 0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        chance = np.exp(ahead[:, :, 1] + back[:, :, 1] - total[:, None])[inside]
        joint = np.exp(ahead[:, :-1, :, None] + pairs + (score + back)[:, 1:, None, :] - total[:, None, None, None])
        slope = 0.01 * weights
        slope[:_BUCKETS] += np.bincount(features, (chance - truth)[owner], _BUCKETS)
        slope[_BUCKETS:] += (joint[follows].sum(axis=0) - gold_pairs).ravel()
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= 0.1 * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
    return BlockField(weights[:_BUCKETS], weights[_BUCKETS:].reshape(2, 2))


def extract_main_text(pages: DataFrame, labelled_pages: DataFrame, max_labelled: int = MAX_LABELLED_PAGES) -> DataFrame:
    """Main text of every page: page_id, url, text.

    ``labelled_pages`` has the columns html and text (the page's main text, blocks separated by
    empty lines); a repeatable sample is used beyond ``max_labelled``. White space inside a block
    becomes one space. A null or empty page has an empty text. Repeated rows and null ids come
    back as they are; other columns are not read.
    """
    sample = labelled_pages.where("html IS NOT NULL").select("html", F.coalesce("text", F.lit("")).alias("text")) \
        .orderBy(F.xxhash64("html"), "html").limit(max_labelled).collect()
    model = pages.sparkSession.sparkContext.broadcast(train_block_field([tuple(row) for row in sample]))
    kinds = [f"{name} {pages.schema[name].dataType.simpleString()}" for name in ("page_id", "url")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "html"):
            texts = [model.value.main_text(html or "") for html in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.select("page_id", "url", F.col("html").cast("string").alias("html")).mapInArrow(
        extract, ", ".join([*kinds, "text string"]))
