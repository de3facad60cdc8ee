"""Personal data in texts: fixed patterns, and further spans learned by weak supervision.

Emails, IP addresses, card and phone numbers are found by pattern. Beyond them there are
candidates, such as keys, passwords and phone numbers in other forms, on which three labelers
vote: one by shape, one by the words before, one by a list of technical terms. Expectation-
maximisation estimates how reliable each labeler is and from that how likely each combination of
votes marks personal data. A logistic span classifier learns from these odds and decides, also
where no labeler has an opinion.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.session import staged

# What each kind looks like. "\G" lets a match begin where the one before ended; otherwise a match
# begins at the start of a run, so that long runs are scanned once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?+[0-9]){13}", "phone": r"\+[0-9]"}
"""A quick test that every text with a match of the kind passes."""

CANDIDATES = (r"(?<![A-Za-z0-9_+@.-])(?:(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{12,}+"
              r"|\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-]))")

CONTEXT = r"(?i)(?:token|password|passwd|secret|key|pin|login|phone|tel|mobile|call)\W{0,6}$"
"""Words that announce personal data."""

TECHNICAL = r"(?i)(?:commit|sha|md5|checksum|version|build|isbn|issn|doi|utf|iso|part|model|uuid)\W{0,6}$"
"""Terms before strings that only look like personal data."""

_LABELERS = ("shape", "context", "technical")
_FEATURES = ("spaced", "long", "lower", "assigned", "mostly_digits")


def _located(text: Column, pattern: str) -> Column:
    """All matches from left to right: start, end (code points), found, before (up to 24 characters)."""
    pairs = F.arrays_zip(F.split(text, pattern).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    kind = "array<struct<start:int,end:int,found:string,before:string>>"
    return F.aggregate(
        F.filter(pairs, lambda pair: pair["found"].isNotNull()), F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("all")),
        lambda seen, pair: F.struct(
            (seen["at"] + F.length(pair["before"]) + F.length(pair["found"])).alias("at"),
            F.concat(seen["all"], F.array(F.struct(
                (seen["at"] + F.length(pair["before"])).alias("start"),
                (seen["at"] + F.length(pair["before"]) + F.length(pair["found"])).alias("end"),
                pair["found"].alias("found"), F.right(pair["before"], F.lit(24)).alias("before")))).alias("all")))["all"]


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(found: Column) -> Column:
    """Whether the digits pass the checksum of card numbers."""
    digits = F.transform(F.split(F.reverse(_digits(found)), ""), lambda digit, i: F.when(
        i % 2 == 0, digit.cast("int")).otherwise((digit.cast("int") * 2) % 10 + F.floor(digit.cast("int") / 5).cast("int")))
    return F.aggregate(digits, F.lit(0), lambda total, digit: total + F.coalesce(digit, F.lit(0))) % 10 == 0


_VALID = {
    "email": lambda found: F.lit(True),
    "ip": lambda found: F.forall(F.split(found, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
    "card": lambda found: F.when(F.length(_digits(found)).between(14, 19), _luhn(found)).otherwise(False),
    "phone": lambda found: F.length(_digits(found)).between(10, 15),
}


def _base_spans(text: Column) -> Column:
    """Spans of the fixed kinds, by start, then by kind in the order of PATTERNS."""
    def of_kind(order: int, kind: str) -> Column:
        valid = F.filter(_located(text, PATTERNS[kind]), lambda span: _VALID[kind](span["found"]))
        spans = F.transform(valid, lambda span: F.struct(
            span["start"].alias("start"), F.lit(order).alias("order"), span["end"].alias("end"), F.lit(kind).alias("kind")))
        return F.when(text.rlike(NEEDED[kind]), spans).otherwise(F.array().cast(
            "array<struct<start:int,order:int,end:int,kind:string>>"))

    return F.array_sort(F.concat(*(of_kind(order, kind) for order, kind in enumerate(PATTERNS))))


def _votes(span: Column) -> dict[str, Column]:
    """Each labeler's vote: 1 personal, 0 not, -1 no opinion."""
    found, before = span["found"], span["before"]
    return {
        "shape": F.when(found.rlike(r"^(?:[0-9a-f]{16,}|\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4})$"), 1)
        .when(found.rlike("[_-]"), 0).otherwise(-1),
        "context": F.when(before.rlike(CONTEXT), 1).when(before.rlike(r"\w\s$"), 0).otherwise(-1),
        "technical": F.when(before.rlike(TECHNICAL), 0).otherwise(-1),
    }


def _features(span: Column) -> dict[str, Column]:
    found, before = span["found"], span["before"]
    return {
        "spaced": found.rlike("[ .()]"), "long": F.length(found) >= 18, "lower": ~found.rlike("[A-Z]"),
        "assigned": before.rlike("[=:]\\s*[\"']?$"), "mostly_digits": F.length(_digits(found)) * 2 > F.length(found),
    }


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def reliabilities(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """Expectation-maximisation over combinations of votes and their counts: the chance that each
    combination marks personal data, labelers being independent given the truth."""
    n_labelers = len(patterns[0][0]) if patterns else 0
    hit = {(k, truth): 0.8 if truth else 0.2 for k in range(n_labelers) for truth in (0, 1)}  # chance to vote 1
    prior, odds = 0.5, {}
    for _ in range(rounds):
        for votes, _n in patterns:
            log_odds = math.log(prior / (1 - prior))
            for k, vote in enumerate(votes):
                if vote >= 0:
                    yes, no = hit[k, 1], hit[k, 0]
                    log_odds += math.log(yes / no) if vote else math.log((1 - yes) / (1 - no))
            odds[votes] = _sigmoid(log_odds)
        total = sum(n for _, n in patterns)
        prior = (1 + sum(n * odds[v] for v, n in patterns)) / (2 + total)
        for k, truth in hit:
            weight = [(n * (odds[v] if truth else 1 - odds[v]), v[k]) for v, n in patterns if v[k] >= 0]
            start = 4.0 if truth else 1.0  # labelers are right in 4 of 5 cases until the votes say otherwise
            hit[k, truth] = (start + sum(w for w, vote in weight if vote)) / (5 + sum(w for w, _ in weight))
    return odds


def train_span_classifier(samples: list[tuple[tuple[int, ...], float, float]], rounds: int = 300) -> list[float]:
    """Logistic regression by gradient steps on (features, chance, count); the bias comes last."""
    total = sum(n for _, _, n in samples) or 1
    weights = [0.0] * (len(_FEATURES) + 1)
    for _ in range(rounds):
        slope = [0.001 * w for w in weights]
        for features, chance, n in samples:
            x = (*features, 1)
            error = (_sigmoid(sum(w * v for w, v in zip(weights, x))) - chance) * n / total
            slope = [s + error * v for s, v in zip(slope, x)]
        weights = [w - 2 * s for w, s in zip(weights, slope)]
    return weights


def find_personal_data(documents: DataFrame) -> DataFrame:
    """One row per document row: doc_id, base and spans, arrays of (start, order, end, kind).

    ``base`` holds the matches of the fixed patterns; ``spans`` holds these and the candidates
    that the classifier accepts, of the kind "secret" or "phone", none of which overlaps a base
    span. Positions count code points, ends are exclusive. A null text counts as empty and has
    no spans. Repeated rows are read each on its own; other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    kind = "array<struct<start:int,end:int,found:string,before:string>>"
    found = staged(documents.select(
        "doc_id", _base_spans(text).alias("base"),
        F.when(text.rlike("[0-9]"), _located(text, CANDIDATES)).otherwise(F.array().cast(kind)).alias("candidates")), "spans")
    free = F.filter("candidates", lambda span: ~F.exists("base", lambda known: (
        known["start"] < span["end"]) & (span["start"] < known["end"])))

    span = F.col("span")
    seen = found.select(F.explode(free).alias("span")).select(
        *(vote.alias(name) for name, vote in _votes(span).items()),
        *(feature.cast("int").alias(name) for name, feature in _features(span).items()))
    counts = [(tuple(row[name] for name in _LABELERS), tuple(row[name] for name in _FEATURES), row["count"])
              for row in seen.groupBy(*_LABELERS, *_FEATURES).count().collect()]
    chances = reliabilities([(votes, n) for votes, _, n in counts])
    weights = train_span_classifier([(features, chances[votes], n) for votes, features, n in counts])

    def accepted(candidate: Column) -> Column:
        score = F.lit(weights[-1])
        for weight, feature in zip(weights, _features(candidate).values()):
            score = score + weight * feature.cast("int")
        return score > 0

    extra = F.transform(F.filter(free, accepted), lambda candidate: F.struct(
        candidate["start"].alias("start"), F.lit(len(PATTERNS)).alias("order"), candidate["end"].alias("end"),
        F.when(candidate["found"].rlike("[A-Za-z]"), "secret").otherwise("phone").alias("kind")))
    return found.select("doc_id", "base", F.array_sort(F.concat("base", extra)).alias("spans"))
