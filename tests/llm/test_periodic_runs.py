"""Runs of repeated words against a plain search. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from reelstar.llm import periodic_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        place = 0
        while place + period < len(words):
            start = place
            while place + period < len(words) and words[place] == words[place + period]:
                place += 1
            length = place - start + period
            if place > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            place += place == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def looping(rng: random.Random) -> list[int]:
    words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.choice([0, 1, 5, 12, 40, 90, 300]))]
    if words and rng.random() < 0.5:
        period = rng.randint(1, len(words))
        for place in range(rng.randrange(len(words)) + period, len(words)):
            words[place] = words[place - period]
    return words


def test_runs_match_a_plain_search():
    rng = random.Random(4)
    for _ in range(500):
        texts = [looping(rng) for _ in range(rng.randint(1, 6))]
        found = periodic_runs.find_runs([np.array(words, int) for words in texts])
        assert [list(map(tuple, runs.tolist())) for runs in found] == [plain_runs(words) for words in texts]


def test_common_extensions_match_direct_comparison():
    rng = np.random.default_rng(6)
    passage = rng.integers(0, 3, 400)
    words = np.concatenate([passage, rng.integers(0, 3, 50), passage, passage[:200]])
    left, right = rng.integers(0, len(words), (2, 3000))
    left, right = left[left != right], right[left != right]
    plain = lambda a, b: next((k for k in range(len(words) - max(a, b)) if words[a + k] != words[b + k]), len(words) - max(a, b))
    assert periodic_runs.CommonExtensions(words)(left, right).tolist() == [plain(a, b) for a, b in zip(left, right)]


def test_report_and_collapsed_texts(spark):
    rng = random.Random(8)
    texts = [" ".join(f"w{x}" for x in looping(rng)) for _ in range(60)]
    texts += [None, "", " \t ", "a b " * 7, "yes " * 50_000, "ha ha ha ha ha ha\nho ho ho ho ho ho"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r.doc_id: r for r in periodic_runs.repetition_report(docs).collect()}
    short = {r.doc_id: r for r in periodic_runs.collapse_repetition(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 10_000 else [(0, len(words), 1)]
        dropped = {place for s, n, p in runs for place in range(s + p, s + n)}
        kept = b" ".join(w for place, w in enumerate(words) if place not in dropped)
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2])) if runs else (None,) * 3
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(rows[i]) == (
            i, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept).hexdigest(),
        )
        assert short[i].text == (kept.decode() if runs else text) and short[i].runs == "kept"
    assert periodic_runs.repetition_report(docs.where(F.lit(False))).count() == 0
