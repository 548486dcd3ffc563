"""Find personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns find the plain cases. A skip-chain conditional random field then labels all
number phrases and tokens with an @ sign: neighbours in the text share potentials, and so do
distant mentions of the same number or address, however they are written. A number that a pattern
misses, because it stands beside another one or lacks its country code, is thus found through its
shape, its context and its other mentions. The field is fitted to the patterns' own finds by
pseudo-likelihood, partly with the telling features hidden, and labels by loopy belief propagation.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which spans are listed. As a label, a kind is its place here plus one; 0 is none.
KINDS = ["email", "ip", "card", "phone"]
LABELS = len(KINDS) + 1

#: The field is fitted to about this many documents, chosen by hash, and to no more mentions than this.
TRAINING_DOCUMENTS, TRAINING_MENTIONS = 40_000, 30_000
#: Least probability of a kind for a span to be added.
SURE = 0.8

LOCAL, DOMAIN = "[A-Za-z0-9._%+-]", r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
#: An address starts where no local part runs on, or right where the last one ended.
EMAIL, EMAIL_HERE = re.compile(f"(?<!{LOCAL}){LOCAL}++@{DOMAIN}"), re.compile(f"{LOCAL}++@{DOMAIN}")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

WITH_AT = re.compile(r"(?<![^\s])[^\s@]*+@[^\s]*+")
NUMBER = re.compile(r"(?<![\w.()+-])[+(]*+[0-9]++(?:[().-]++[0-9]++)*+\)?(?!\w)")
NOT_DIGIT = re.compile(r"[^0-9]+")
WORD = re.compile(r"\w+")
#: Numbers with fewer digits are no mentions; phrases of short numbers grow to the longest card number.
FEWEST_DIGITS, MOST_DIGITS, ALONE = 7, 19, 12

CONTEXT = 64
SHAPES = 40


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    match = EMAIL.search(text) if "@" in text else None
    while match:
        yield match.span()
        match = EMAIL_HERE.match(text, match.end()) or EMAIL.search(text, match.end())


def _matches(text: str) -> Iterator[tuple[int, int, int, bool]]:
    """Label, start and end of all pattern matches, and whether their numbers are valid."""
    for span in _emails(text):
        yield 1, *span, True
    for match in IP.finditer(text):
        yield 2, *match.span(), all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in match[0].split("."))
    for match in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", match[0])
        yield 3, *match.span(), 16 <= len(digits) <= 19 and passes_luhn(digits)
    for match in PHONE.finditer(text):
        yield 4, *match.span(), 8 <= len(NOT_DIGIT.sub("", match[0])) <= 15


def find_patterns(text: str | None) -> list[tuple[int, int, int]]:
    """Label, start and end (in code points, end exclusive) of all pattern matches that are valid.

    Matches of one kind do not overlap; the leftmost wins, also when it then proves invalid.
    """
    return [(label, start, end) for label, start, end, valid in _matches(text or "") if valid]


@dataclass
class Mention:
    start: int
    end: int
    #: Equal for mentions of one number or address, whatever their form.
    key: str
    features: list[int]


def _context(text: str, start: int, end: int) -> list[int]:
    """Features of the words beside a mention."""
    hashed = lambda word: zlib.crc32(word.lower().encode()) % CONTEXT
    before, after = WORD.findall(text[max(0, start - 24) : start]), WORD.search(text[end : end + 24])
    return [SHAPES + hashed(word) for word in before[-1:]] + ([SHAPES + CONTEXT + hashed(after[0])] if after else [])


def find_mentions(text: str | None) -> list[Mention]:
    """Everything in a text that might be personal data, in text order."""
    if not text:
        return []
    found = []
    for match in WITH_AT.finditer(text) if "@" in text else ():
        local, _, domain = match[0].partition("@")
        if local and domain:
            shape = [1, 2 + ("." in domain.strip(".,;:!?")), 4 + bool(EMAIL.search(match[0]))]
            end = match.end() - len(match[0]) + len(match[0].rstrip(".,;:!?)>\"'"))
            found.append(Mention(match.start(), end, "@" + local.lower(), shape + _context(text, *match.span())))
    phrases: list[list[int]] = []  # start, end, digits, may grow
    for match in NUMBER.finditer(text):
        digits = len(NOT_DIGIT.sub("", match[0]))
        open_ = digits < ALONE and match[0].count(".") < 2
        last = phrases[-1] if phrases else None
        if (
            last and last[3] and open_ and match[0][0] != "+" and last[2] + digits <= MOST_DIGITS
            and match.start() == last[1] + 1 and text[last[1]] == " "
        ):
            last[1], last[2] = match.end(), last[2] + digits
        else:
            phrases.append([match.start(), match.end(), digits, open_])
    for start, end, count, _ in phrases:
        if count >= FEWEST_DIGITS:
            phrase = text[start:end]
            digits, parts = NOT_DIGIT.sub("", phrase), phrase.split(".")
            address = len(parts) == 4 and all(p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts)
            shape = [
                6 + min(count, 20) - FEWEST_DIGITS,  # up to 19
                20 + ("+" in phrase), 22 + ("(" in phrase), 24 + ("-" in phrase), 26 + min(phrase.count("."), 4),
                31 + address, 33 + (16 <= count <= 19 and passes_luhn(digits)),
            ]
            key = phrase if address else digits[-9:]
            found.append(Mention(start, end, key, shape + _context(text, start, end)))
    return sorted(found, key=lambda mention: mention.start)


#: Features that a pattern all but decides by; they are hidden in half of the training rows.
TELLING = [*range(4, 6), *range(20, 22), *range(31, 35)]
NODE = SHAPES + 2 * CONTEXT + 1


@dataclass
class Field:
    """Weights of the random field: features by label, then two symmetric tables of label pairs."""

    node: np.ndarray
    near: np.ndarray
    same: np.ndarray


def link_mentions(mentions: list[Mention], labels: list[int]) -> list[tuple[int, int, bool]]:
    """Pairs of mentions that share potentials: neighbours (False) and mentions of the same thing (True).

    A mention is tied to the last one with its key and to the first that a pattern found, so the
    number of ties stays below three for each mention.
    """
    pairs = [(i, i + 1, False) for i in range(len(mentions) - 1)]
    last: dict[str, int] = {}
    known = {m.key: i for i, m in reversed(list(enumerate(mentions))) if labels[i]}
    for i, mention in enumerate(mentions):
        ends = {last.get(mention.key, i), known.get(mention.key, i)} - {i}
        pairs += [(other, i, True) for other in ends]
        last[mention.key] = i
    return pairs


def marginals(scores: np.ndarray, pairs: np.ndarray, tables: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Label probabilities of each node by loopy belief propagation; exact where the pairs form no loop.

    ``scores`` holds the log potentials of nodes by label, ``tables`` those of each pair.
    """
    into = np.concatenate([pairs[:, 1], pairs[:, 0]])
    out = np.concatenate([pairs[:, 0], pairs[:, 1]])
    back = np.roll(np.arange(len(into)), len(pairs))
    potentials = np.concatenate([tables, tables.transpose(0, 2, 1)])
    messages = np.zeros((len(into), scores.shape[1]))
    for _ in range(rounds):
        beliefs = scores.copy()
        np.add.at(beliefs, into, messages)
        sent = (beliefs[out] - messages[back])[:, :, None] + potentials
        top = sent.max(axis=1, keepdims=True)
        fresh = np.log(np.exp(sent - top).sum(axis=1)) + top[:, 0]
        fresh -= fresh.max(axis=1, keepdims=True)
        change = np.abs(fresh - messages).max(initial=0)
        messages = (messages + fresh) / 2 if _ > 10 else fresh  # damped where loops keep it swinging
        if change < 1e-6:
            break
    beliefs = scores.copy()
    np.add.at(beliefs, into, messages)
    beliefs = np.exp(beliefs - beliefs.max(axis=1, keepdims=True))
    return beliefs / beliefs.sum(axis=1, keepdims=True)


def _known_labels(mentions: list[Mention], patterns: list[tuple[int, int, int]], longer: bool = False) -> list[int]:
    """The label of the first pattern match that overlaps each mention, or 0; ``longer``: and reaches beyond it."""
    labels, live, waiting = [], [], sorted(((start, end, label) for label, start, end in patterns), reverse=True)
    for mention in mentions:
        while waiting and waiting[-1][0] < mention.end:
            live.append(waiting.pop())
        live = [span for span in live if span[1] > mention.start]
        over = (
            label for start, end, label in live
            if start < mention.end and not (longer and mention.start <= start and end <= mention.end)
        )
        labels.append(next(over, 0))
    return labels


def _training_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each mention: label, features, labels of neighbours and of other mentions.

    What lies within a longer match that proved invalid may still be personal data, so such mentions
    teach nothing.
    """
    for batch in batches:
        rows = []
        for text in batch["text"]:
            mentions = find_mentions(text)
            matches = list(_matches(text or ""))
            labels = _known_labels(mentions, [match[:3] for match in matches if match[3]])
            unsure = _known_labels(mentions, [match[:3] for match in matches if not match[3]], longer=True)
            near, same = [[] for _ in mentions], [[] for _ in mentions]
            for a, b, repeated in link_mentions(mentions, labels):
                (same if repeated else near)[a].append(labels[b])
                (same if repeated else near)[b].append(labels[a])
            rows += [
                (labels[i], m.features, near[i], same[i][:8]) for i, m in enumerate(mentions) if labels[i] or not unsure[i]
            ]
        yield pd.DataFrame(rows, columns=["label", "features", "near", "same"])


def fit_field(documents: DataFrame) -> Field:
    """Fit the field to what the patterns find in a bounded sample of the documents.

    TRAINING_DOCUMENTS and TRAINING_MENTIONS bound the sample. Without any mention, the field gives
    every label the same probability and so adds nothing.
    """
    share = min(1.0, TRAINING_DOCUMENTS / max(documents.count(), 1))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < int(share * (1 << 40))
    sample = documents.select("text").where(chosen & F.col("text").rlike("@|[0-9][0-9 ().-]{5}"))
    schema = "label int, features array<int>, near array<int>, same array<int>"
    rows = sample.mapInPandas(_training_rows, schema).limit(TRAINING_MENTIONS).toPandas()
    width = NODE + 2 * LABELS
    x, y = np.zeros((2 * len(rows), width), np.float32), np.tile(rows["label"].to_numpy(int), 2)
    for i, (features, near, same) in enumerate(zip(rows["features"], rows["near"], rows["same"])):
        x[i, [*features, NODE - 1]] = 1
        np.add.at(x[i], NODE + np.asarray(near, int), 1)
        np.add.at(x[i], NODE + LABELS + np.asarray(same, int), 1)
    x[len(rows) :] = x[: len(rows)]
    x[len(rows) :, TELLING] = 0
    weights, speed = np.zeros((width, LABELS)), np.zeros((width, LABELS))
    truth = np.eye(LABELS)[y]
    for _ in range(300 if len(rows) else 0):  # gradient steps with momentum; the penalty keeps weights finite
        scores = x @ weights
        guess = np.exp(scores - scores.max(axis=1, keepdims=True))
        slope = x.T @ (guess / guess.sum(axis=1, keepdims=True) - truth) / len(y) + 1e-4 * weights
        speed = 0.9 * speed - 0.2 * slope
        weights += speed
    symmetric = lambda table: (table + table.T) / 2
    return Field(weights[:NODE], symmetric(weights[NODE:-LABELS]), symmetric(weights[-LABELS:]))


def find_personal_data(texts: list[str | None], field: Field) -> list[list[tuple[int, int, int, bool]]]:
    """For each text the spans of personal data: label, start, end and whether a pattern found them.

    Pattern matches always stay. Other mentions are added where the field is sure of a kind; they
    never overlap a pattern match. Null and empty texts have no spans.
    """
    found, scores, pairs, tables, open_ = [], [], [], [], []
    for number, text in enumerate(texts):
        patterns = find_patterns(text)
        found.append([(*span, True) for span in patterns])
        mentions = find_mentions(text)
        labels = _known_labels(mentions, patterns)
        if all(labels):
            continue
        first = len(scores)
        for mention, label in zip(mentions, labels):
            own = field.node[[*mention.features, NODE - 1]].sum(axis=0)
            scores.append(np.where(np.arange(LABELS) == label, 0, -1e3) if label else own)
            if not label:
                open_.append((number, len(scores) - 1, mention))
        for a, b, repeated in link_mentions(mentions, labels):
            pairs.append((first + a, first + b))
            tables.append(field.same if repeated else field.near)
    if open_:
        shape = (len(pairs), LABELS, LABELS)
        likely = marginals(np.array(scores), np.array(pairs, int).reshape(-1, 2), np.array(tables).reshape(shape))
        for number, node, mention in open_:
            label = int(likely[node].argmax())
            if label and likely[node, label] >= SURE:
                found[number].append((label, mention.start, mention.end, False))
    return [sorted(spans) for spans in found]


def personal_spans(text: Column, field: Field) -> Column:
    """The personal data of a text column as an array of kind, start, end and pattern."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,pattern:boolean>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([
                [{"kind": KINDS[label - 1], "start": start, "end": end, "pattern": pattern} for label, start, end, pattern in spans]
                for spans in find_personal_data(list(texts), field)
            ], dtype=object)

    return scan(text)


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` replaced by its kind in brackets.

    Null texts stay null, and all other columns are kept as they are.
    """
    field = fit_field(documents)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([_masked(t, s) for t, s in zip(texts, find_personal_data(list(texts), field))], dtype=object)

    return documents.withColumn("text", masked("text"))


def _masked(text: str | None, spans: list[tuple[int, int, int, bool]]) -> str | None:
    kept, done = [], 0
    for label, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= done:
            kept += [text[done:start], f"[{KINDS[label - 1]}]"]
        done = max(done, end)
    return "".join([*kept, text[done:]]) if done else text


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: pattern matches of each kind, a digest of them, and all personal data found."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    scanned = documents.select("doc_id", personal_spans(F.col("text"), fit_field(documents)).alias("found"))
    plain = F.filter("found", lambda s: s["pattern"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    return scanned.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
