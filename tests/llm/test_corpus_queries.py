"""The corpus queries as they are called on a folder, every column against a brute-force version.

All texts, credentials and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from reelstar.llm import (
    decontamination, embeddings, main_text, quality, repeated_text, secrets, sharding, simhash, source_mixing,
    token_counts,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ITEMS = "item_id long, text string"
VECTORS = "vec_id long, embedding array<float>, label int"


def made_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(words))


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def components(nodes: list[int], linked) -> dict[int, int]:
    """Smallest node reachable from each node."""
    found = {}
    for start in sorted(nodes):
        waiting = [] if start in found else [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += [other for other in nodes if other not in found and linked(node, other)]
    return found


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> tuple[str, dict[int, str | None], dict[int, str | None]]:
    """A folder with small tables, and the texts of its documents and benchmark items."""
    rng = random.Random(11)
    passage, question = made_text(rng, 60), made_text(rng, 25)
    texts = [made_text(rng, rng.choice([1, 2, 3, 60, 300])) for _ in range(40)]
    texts += [f"{made_text(rng, 20)} {passage}\n{made_text(rng, 20)}" for _ in range(5)]
    texts += [f"{made_text(rng, 12)} {question.upper()} {made_text(rng, 5)}", "Abé dca", "-" * 450, "zyx" * 150]
    texts += [texts[3], texts[3], texts[39] + " end", None, None, "", " \t\n", made_text(rng, 30_000)]
    texts += [
        f'api_key: "{"k" * 9}" token=abc PASSWORD = hunter22 AKIA{"Z" * 16} AKIA{"Y" * 4} {"0a" * 13} é {"ab" * 5}',
        f'secret=token=abcdefg "passwd":\'{"p" * 6}\' AKIAAKIA{"B" * 20} {"f" * 23} {"e" * 24}g',
    ]
    items = [question, " ".join(passage.split()[5:16]), "abé DCA", "dca", None, "", made_text(rng, 40)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents = {3 * i + 1: text for i, text in enumerate(texts)}
    rows = [(i, text, "en", f"s{i % 3}" if i % 4 else None, None) for i, text in documents.items()]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    benchmark = dict(enumerate(items, 8))
    spark.createDataFrame(list(benchmark.items()), ITEMS).write.parquet(f"{folder}/benchmark.parquet")
    return folder, documents, benchmark


def found(query, spark, folder: str) -> dict[int, tuple]:
    rows = query(spark, folder).collect()
    by_id = {row[0]: tuple(row)[1:] for row in rows}
    assert len(by_id) == len(rows)
    return by_id


def test_contamination(spark, corpus):
    folder, documents, benchmark = corpus
    lower = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
    expected = {}
    for doc, text in documents.items():
        own, hit, items = words(text), set(), []
        for item, wanted in ((i, words(t)) for i, t in benchmark.items()):
            size = min(10, len(wanted))
            windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
            starts = [i for i in range(len(own) - size + 1) if tuple(own[i : i + size]) in windows]
            hit |= {i + step for i in starts for step in range(size)}
            items += [str(item)] if starts else []
        expected[doc] = (len(own), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    assert found(decontamination.contamination_report, spark, folder) == expected
    assert sum(row[-1] for row in expected.values()) >= 7 and max(row[2] for row in expected.values()) == 2


def test_token_counts(spark, corpus):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), token_counts.VOCABULARY)
    if not os.path.exists(path):
        pytest.skip("no vocabulary files")
    library = tokenizers.Tokenizer.from_file(path)
    folder, documents, _ = corpus
    expected = {}
    for doc, text in documents.items():
        count = len(library.encode(text or "", add_special_tokens=False).ids)
        expected[doc] = (len((text or "").encode()), count, count > 2048)
    assert found(token_counts.document_token_counts, spark, folder) == expected


def test_repeated_passages(spark, corpus):
    folder, documents, _ = corpus
    data = {doc: (text or "").encode() for doc, text in documents.items()}
    strings = lambda text: [text[i : i + 200] for i in range(len(text) - 199)]
    counts = Counter(string for text in data.values() for string in strings(text))
    expected = {}
    for doc, text in data.items():
        gone = np.zeros(len(text) + 1, bool)
        for start, string in enumerate(strings(text)):
            if counts[string] > 1:
                gone[start : start + 200] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone[:-1]])
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[doc] = (len(text), len(text) - len(kept), runs, sha(kept))
    assert found(repeated_text.document_repeats, spark, folder) == expected
    assert sum(row[1] > 0 for row in expected.values()) >= 9


def test_near_duplicate_groups(spark, corpus):
    folder, documents, _ = corpus
    lower = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    prints = {}
    for doc, text in documents.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        prints[doc] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    groups = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert found(simhash.document_groups, spark, folder) == {doc: (f"{prints[doc]:016x}", groups[doc]) for doc in prints}
    assert len(set(groups.values())) < len(groups) - 3


def test_shards(spark, corpus):
    folder, documents, _ = corpus
    got = found(sharding.document_shards, spark, folder)
    slots = {}
    for doc, text in documents.items():
        size, crc, law, shard, slot, grown = got.pop(doc)
        data = (text or "").encode()
        assert (size, crc, law) == (len(data) + 1, zlib.crc32(data), "key")
        assert 0 <= shard < 8 and grown in (shard, 8)
        slots.setdefault(shard, []).append(slot)
    assert not got and all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_secrets(spark, corpus):
    folder, documents, _ = corpus
    patterns = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    expected = {}
    for doc, text in documents.items():
        spans = [
            (match.start(), place, kind, match.end())
            for place, (kind, (pattern, part, least)) in enumerate(patterns.items())
            for match in re.finditer(pattern, text or "", re.ASCII) if len(match[part]) >= least
        ]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        expected[doc] = (*(sum(span[2] == kind for span in spans) for kind in patterns), sha(listed), listed)
    assert found(secrets.secret_report, spark, folder) == expected
    assert sum(sum(row[:3]) for row in expected.values()) >= 8


def test_equal_mix(spark, corpus):
    folder, documents, _ = corpus
    rows = source_mixing.equal_source_mix(spark, folder).collect()
    copies = {}
    for row in rows:
        assert row.text == documents[row.doc_id]
        copies.setdefault(row.doc_id, []).append(row.copy)
    assert copies and all(sorted(own) == list(range(1, len(own) + 1)) for own in copies.values())


def test_embedding_groups(spark, tmp_path):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(90, 8))
    chain = [base[0] + 0.12 * step * base[1] for step in range(12)]
    vectors = [*base, *chain, *(base[5:25] + rng.normal(size=(20, 8)) * 0.03), base[7], base[7] * 2]
    rows = [(2 * i + 5, [float(np.float32(x)) for x in v], i % 2 if 90 > i > 30 else 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 8, [None, *[1.0] * 7], [float("nan"), *[1.0] * 7], [float("inf"), *[1.0] * 7]]
    rows += [(900 + i, v, 0) for i, v in enumerate(odd + odd)] + [(990, rows[0][1], None), (991, rows[0][1], None)]
    spark.createDataFrame(rows, VECTORS).write.parquet(f"{tmp_path}/embeddings.parquet")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows[: len(vectors)]}
    label = {i: own for i, _, own in rows}
    linked = lambda a, b: a != b and a in unit and b in unit and label[a] == label[b] and unit[a] @ unit[b] >= 0.98
    groups = components(list(label), linked)
    expected = {a: (sum(linked(a, b) for b in label), groups[a], a == groups[a]) for a in label}
    assert found(embeddings.embedding_groups, spark, str(tmp_path)) == expected
    assert max(Counter(groups.values()).values()) >= 12  # a chain whose ends do not link


def test_page_texts(spark, tmp_path):
    page = "<html><head><title>t</title></head><body><nav>Menu</nav><article><h1>A &lt; B</h1><p>one\n  two</p></article><footer>f</footer></body></html>"
    rows = [(1, "https://a.example/x/1", page), (2, None, None), (3, "https://a.example/x/2", ""), (4, None, f"<p>{'é ' * 90_000}</p>")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    texts = {1: "A < B\none two", 2: "", 3: "", 4: ("é " * 90_000).strip()}
    assert found(main_text.page_texts, spark, str(tmp_path)) == {i: (url, texts[i], len(texts[i])) for i, url, _ in rows}


def test_quality_scores_never_use_held_out_labels(spark, tmp_path):
    rng = random.Random(8)
    good = lambda: " ".join(made_text(rng, rng.randint(5, 12)).capitalize() + "." for _ in range(9))
    junk = lambda: " ".join("".join(rng.choices("$#@!0123456789", k=rng.randint(1, 14))) for _ in range(70))
    rows = [(i, good() if i % 2 else junk(), "en", "s", None) for i in range(300)] + [(300, None, None, None, None), (301, "", "", "", 0)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    held_out = {row[0]: zlib.crc32(str(row[0]).encode()) % 5 == 0 for row in rows}
    results = []
    for flipped in (False, True):
        labels = [(i, int(i % 2 != (flipped and held_out[i])), 0) for i in range(300)]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.mode("overwrite").parquet(f"{tmp_path}/labels.parquet")
        results.append(found(quality.quality_scores, spark, str(tmp_path)))
    assert results[0] == results[1]
    for doc, (fold, score, predicted) in results[0].items():
        assert fold == held_out[doc] and 0 <= score <= 1 and predicted == int(score >= 0.3)
        assert doc >= 300 or predicted == doc % 2


@pytest.mark.parametrize("query", [
    decontamination.contamination_report, repeated_text.document_repeats, simhash.document_groups, sharding.document_shards,
    secrets.secret_report, source_mixing.equal_source_mix,
])
def test_empty_tables(spark, tmp_path, query):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], ITEMS).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert query(spark, str(tmp_path)).count() == 0
