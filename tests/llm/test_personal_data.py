"""Personal data is found as plain patterns find it, and beyond. All data here is made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstar.llm import personal_data

DOCS = "doc_id long, text string, found string, kind long"
CARD, OTHER_CARD = "4845168114407329", "4111111111111111"


def plain_patterns(text: str) -> list[tuple[int, int, int]]:
    kinds = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
    ]
    found = []
    for label, pattern in enumerate(kinds, 1):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            valid = {
                1: lambda: True,
                2: lambda: all(int(part) < 256 for part in match[0].split(".")),
                3: lambda: 16 <= len(digits) <= 19 and personal_data.passes_luhn(digits),
                4: lambda: 8 <= len(digits) <= 15,
            }
            if valid[label]():
                found.append((label, *match.span()))
    return found


def test_patterns_match_plain_expressions():
    rng = random.Random(1)
    pieces = ["a", "b", "@", ".", "-", "_", "1", "4", "25", "0", "+", " ", "(", ")", "é", CARD, "@b.c", "9999"]
    for _ in range(5000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 24)))
        assert personal_data.find_patterns(text) == plain_patterns(text), text


def test_messages_give_exact_probabilities_on_a_tree():
    rng = np.random.default_rng(2)
    scores, pairs = rng.normal(size=(5, 3)), np.array([(0, 1), (1, 2), (1, 3), (0, 4)])
    tables = rng.normal(size=(4, 3, 3))
    expected = np.zeros((5, 3))
    for labels in itertools.product(range(3), repeat=5):
        score = sum(scores[i, x] for i, x in enumerate(labels)) + sum(t[labels[a], labels[b]] for (a, b), t in zip(pairs, tables))
        expected[range(5), labels] += np.exp(score)
    got = personal_data.marginals(scores, pairs, tables)
    np.testing.assert_allclose(got, expected / expected.sum(axis=1, keepdims=True), atol=1e-6)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts = []
    for _ in range(300):
        body = lambda: rng.choice("23456789") + "".join(rng.choices("0123456789", k=14))
        card = next(c for b in [body()] for c in (b + str(d) for d in range(10)) if personal_data.passes_luhn(c))
        phone = f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
        piece = rng.choice([card, phone, f"{word()}.7@{word()}.org", f"10.0.{rng.randint(0, 255)}.7", str(rng.randint(10**7, 10**9)), card])
        texts.append(f"{word()} {piece} {word()} {word()} {piece} {word()}")
    texts += [f"first {CARD} then {OTHER_CARD} {CARD} end", "no data at all", None, "", "x" * 300_000 + "1" * 300_000]
    return spark.createDataFrame([(i, t, "kept", i) for i, t in enumerate(texts)], DOCS).cache()


def test_numbers_beside_each_other_are_found_by_their_other_mentions(docs):
    field = personal_data.fit_field(docs)
    spans = docs.select("doc_id", "text", personal_data.personal_spans(F.col("text"), field).alias("s")).collect()
    added = {r.doc_id: [(s.kind, r.text[s.start : s.end]) for s in r.s if not s.pattern] for r in spans}
    assert [x for x in added.pop(300)] == [("card", OTHER_CARD), ("card", CARD)]
    assert not any(added.values())
    for row in spans:
        assert [(personal_data.KINDS.index(s.kind) + 1, s.start, s.end) for s in row.s if s.pattern] == plain_patterns(
            row.text or "" if len(row.text or "") < 1000 else ""
        )


def test_masking_keeps_other_columns_and_null_texts(spark, docs):
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    rows = {r.doc_id: r for r in masked.collect()}
    assert rows[300].text == "first [card] then [card] [card] end" and rows[300].found == "kept"
    assert rows[302].text is None and rows[303].text == "" and rows[301].text == "no data at all"
    assert personal_data.mask_personal_data(docs.limit(0)).count() == 0


def test_report_lists_spans_by_kind(spark, tmp_path):
    rows = [(1, f"b +1 (425) 555-9684 a.b@c.org {CARD}"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    first, second = personal_data.personal_data_report(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert (first.n_email, first.n_ip, first.n_card, first.n_phone) == (1, 0, 1, 1)
    assert first.spans == "email:20:29,card:30:46,phone:2:19"
    assert second.spans == "" and second.n_card == 0
