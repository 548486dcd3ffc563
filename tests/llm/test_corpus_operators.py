"""Corpus operators against brute-force versions, on small rows with odd ones among them.

All texts, credentials and pages here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelstar.llm import (
    decontamination, embeddings, main_text, quality, repeated_text, secrets, sharding, simhash, source_mixing,
    token_counts,
)
from reelstar.llm.links import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = [made_text(rng, rng.choice([1, 3, 40, 90, 400])) for _ in range(60)]
    passage = made_text(rng, 60)
    texts += [f"{made_text(rng, 20)} {passage} {made_text(rng, 20)}" for _ in range(6)]
    texts += [texts[2], texts[2], None, "", "   ", "x" * 900, texts[5] + " end", made_text(rng, 9000)]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).cache()


def test_overlaps_match_brute_force(spark, docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    long_words, short = texts[60].split(), texts[61].split()
    items = [(1, " ".join(long_words[25:60]).upper()), (2, " ".join(short[30:41])), (3, " ".join(short[3:7])), (4, None), (5, "zz")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    words = {i: r.w for i, r in enumerate(docs.orderBy("doc_id").select(decontamination.words(F.col("text")).alias("w")).collect())}
    wanted = {r.item_id: r.w for r in bench.select("item_id", decontamination.words(F.col("text")).alias("w")).collect()}
    expected = {}
    for doc, own in words.items():
        hit, found = set(), set()
        for item, w in wanted.items():
            size = min(len(w), 10)
            windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(item)
        expected[doc] = (len(own), len(hit), found)
    got = decontamination.find_overlaps(docs, bench).withColumn("hit", decontamination.covered(F.col("spans")))
    assert {r.doc_id: (r.n_words, r.hit, set(r["items"])) for r in got.collect()} == expected
    assert sum(bool(hit) for _, hit, _ in expected.values()) >= 6
    clean = decontamination.without_benchmark_passages(docs, bench)
    assert {r.doc_id for r in clean.collect()} == {d for d, (_, hit, _) in expected.items() if not hit}
    assert clean.columns == docs.columns


def test_token_counts_match_the_tokenizer_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), token_counts.VOCABULARY)
    if not os.path.exists(path):
        pytest.skip("no vocabulary files")
    library = tokenizers.Tokenizer.from_file(path)
    texts = ["", "  ", "I'll don't", "a<|endoftext|>b", "ΟΔΟΣ İx", "x\x1cy\x85z", "漢字 😀👍🏽", "A" * 3000, "ﬁ Ⅷ ½ é", "a_b 'S"]
    own = token_counts.counter(path)
    assert [own.count(t) for t in texts] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert own.count(None) == 0


def test_mixing_reaches_target_weights(spark):
    rows = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("same size").alias("text"),
        F.when(F.col("id") % 4 > 0, "big").when(F.col("id") % 8 == 0, "small").alias("source"),
    )
    sizes = {r.source: r["count"] for r in source_mixing.mix_sources(rows).groupBy("source").count().collect()}
    assert all(abs(n - 2000) < 250 for n in sizes.values()) and set(sizes) == {"big", "small", None}
    weights = spark.createDataFrame([("big", 1.0)], "source string, weight double")
    assert {r.source for r in source_mixing.mix_sources(rows, weights).select("source").distinct().collect()} == {"big"}
    draws = spark.range(5000).select(source_mixing.poisson(F.lit(450.0), 1, F.col("id")).alias("n")).agg(F.avg("n"), F.variance("n")).first()
    assert abs(draws[0] - 450) < 2 and abs(draws[1] - 450) < 45


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 16))
    vectors = np.vstack([base, base[:40] + rng.normal(size=(40, 16)) * 0.02, np.repeat(base[:1], 30, axis=0)])
    rows = [(i, v.tolist(), i % 2 if i < 300 else i % 2) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, []]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, vectors[0].tolist(), None)]
    got = {r.vec_id: r for r in embeddings.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    parity = np.arange(len(units)) % 2
    linked = (units @ units.T >= embeddings.COSINE) & (parity[:, None] == parity)
    assert [got[i].n_links for i in range(len(units))] == (linked.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in [*range(1000, 1005), 2000])


@pytest.mark.parametrize(("part", "overlap", "spread"), [(4000, 4, 0.012), (150, 4, 0.012), (4000, 1, 0.035)])
def test_links_of_a_dense_group_are_found(spark, monkeypatch, part, overlap, spread):
    monkeypatch.setattr(embeddings, "VECTORS_PER_CENTRE", 20)
    monkeypatch.setattr(embeddings, "PART", part)
    monkeypatch.setattr(embeddings, "OVERLAP", overlap)
    rng = np.random.default_rng(5)
    near = rng.normal(size=16) / 4 + rng.normal(size=(600, 16)) * spread * np.where(np.arange(16) < 5, 3, 1)
    vectors = np.vstack([near, rng.normal(size=(300, 16))])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    got = {r.vec_id: r.n_links for r in embeddings.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = (units @ units.T >= embeddings.COSINE).sum(axis=1) - 1
    found = np.array([got[i] for i in range(len(vectors))])
    assert true.sum() > 5000 and (found <= true).all() and found.sum() >= embeddings.RECALL * true.sum()


@pytest.mark.parametrize("busy", [repeated_text.BUSY, 1])
def test_repeats_match_brute_force(docs, monkeypatch, busy):
    monkeypatch.setattr(repeated_text, "BUSY", busy)
    data = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    seen = Counter(d[i : i + 200] for d in data.values() for i in range(len(d) - 199))
    for row in repeated_text.find_repeats(docs).collect():
        own = data[row.doc_id]
        gone = {b for i in range(len(own) - 199) if seen[own[i : i + 200]] > 1 for b in range(i, i + 200)}
        kept, _ = repeated_text.cut(row.text, row.repeats)
        assert kept == bytes(b for i, b in enumerate(own) if i not in gone), row.doc_id


def test_quality_model_separates_noise(spark):
    rng = random.Random(5)
    rows = [(i, made_text(rng, 80) if i % 3 else made_text(rng, 80).replace(" ", "### "), int(i % 3 > 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    measured = quality.measure(table)
    model = quality.learn(measured, table.select("doc_id", "quality"))
    scores = {r.doc_id: r.s for r in measured.select("doc_id", model.score(F.col("measured")).alias("s")).collect()}
    held_out = {r.doc_id for r in table.where(quality.fold_of(F.col("doc_id")) == 0).collect()}
    assert all((scores[i] >= quality.ACCEPTED) == bool(good) for i, _, good in rows if i in held_out)
    assert all(0 <= s <= 1 for s in scores.values())
    assert quality.isotonic(np.array([1.0, 0.0, 3.0]), np.ones(3)).tolist() == [0.5, 0.5, 3.0]


def test_simhash_groups_match_brute_force(docs):
    prints = {r.doc_id: simhash.simhash(r.text) for r in docs.collect()}
    ids, roots = sorted(prints), dict.fromkeys(prints)
    for i in ids:
        if roots[i] is None:
            waiting, roots[i] = [i], i
            while waiting:
                here = waiting.pop()
                near = [j for j in ids if roots[j] is None and (prints[j] ^ prints[here]).bit_count() <= simhash.DISTANCE]
                roots.update(dict.fromkeys(near, i))
                waiting += near
    assert {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()} == roots
    assert {r.doc_id for r in simhash.one_per_group(docs).collect()} == set(roots.values())


def test_one_row_stays_of_repeated_and_missing_ids(spark):
    rng = random.Random(8)
    a, b, c, d = (made_text(rng, 50) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (5, c), (5, a), (6, c), (7, d), (None, None), (None, "")]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.text or "") for r in kept) == Counter([(1, a), (None, b), (5, c), (7, d), (None, "")])


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (41, 40), (-5, 130)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(42), 0), **dict.fromkeys([-5, *range(100, 140)], -5)}


def test_shards_are_stable_and_gapless(docs):
    rows = sharding.assign_shards(docs.unionByName(docs.limit(3))).collect()
    slots: dict[int, list[int]] = {}
    for row in rows:
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == docs.count() + 3
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 20000)
    before, after = sharding.jump_hash(keys, 8), sharding.jump_hash(keys, 9)
    assert set(after[before != after]) == {8} and abs((before != after).mean() - 1 / 9) < 0.01


def test_secrets():
    body = "a1B2c3D4e5" * 3
    token = f"ghp_{body}{secrets.token_checksum(body)}"
    text = f'é PassWord = "hunter22" token:abc {token} AKIA{"Q" * 16} AKIAshort {"0f" * 12} ghp_{"x" * 36}'
    found = [(kind, text[start:end]) for kind, start, end in secrets.find_secrets(text)]
    assert found == [("assign", 'PassWord = "hunter22'), ("github", token), ("access", "AKIA" + "Q" * 16), ("hex", "0f" * 12)]
    assert secrets.find_secrets(None) == secrets.find_secrets("") == []


def test_main_text(spark):
    shell = '<body><div class="site-menu">m</div><p>Top &amp; all</p><p>own {0}</p>{1}<aside>s</aside><p>Below</p></body>'
    rows = [(i, f"https://h.example/a/{i}?q", shell.format(i, "<p>" + f"long {i} text " * 9 + "</p>")) for i in range(4)]
    marked = "<nav>n</nav><article><h1>T&eacute;</h1><p>a\n b<br>c<script>'</p>'</script></p><div id=comments>x</div></article><p>no</p>"
    rows += [(10, None, marked), (11, "http://alone.example", "<p>one<p>two"), (12, "http://h.example/z", None)]
    got = {r.page_id: r.main_text for r in main_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[2] == "own 2\n" + ("long 2 text " * 9).strip()
    assert (got[10], got[11], got[12]) == ("Té\na b c", "one\ntwo", "")


def test_templates_go_from_copied_pages_and_short_articles(spark):
    menu = "".join(f"<p>menu line {i}</p>" for i in range(9))
    article = "".join(f"<p>long article line {i}</p>" for i in range(20))
    rows = [(i, f"http://copies.example/a?v={i}", menu + article) for i in range(6)]
    rows += [(6, "http://copies.example/a?print", menu + article + "<p>print</p>"), (7, "http://copies.example/b", menu + "<p>other</p>" * 9)]
    rows += [(10 + i, f"http://short.example/{i}", f"{menu}<p>short {i}</p>") for i in range(3)]
    rows += [(20 + i, f"http://same.example/a?{i}", f"{article}<p>{i}</p>") for i in range(2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.main_text for r in main_text.extract_text(pages).collect()}
    lines = "\n".join(f"long article line {i}" for i in range(20))
    assert [got[i] for i in range(7)] == [lines] * 6 + [lines + "\nprint"]
    assert [got[10 + i] for i in range(3)] == [f"short {i}" for i in range(3)]
    assert [got[20 + i] for i in range(2)] == [f"{lines}\n{i}" for i in range(2)]


def test_shared_boxes_go_from_articles_and_shared_lines_stay(spark):
    # Made-up pages: all have the same tip and the same licence line.
    tip, licence = "<div class=tip><p>Get the app</p><p>It is free</p></div>", "<p>Free to copy.</p>"
    page = "<article><div class=top><h1>News</h1></div><div class=body><p>{0}</p>{1}<p>end {0}</p>{2}</div></article>"
    rows = [(i, f"http://tips.example/{i}", page.format(f"long text {i} " * 9, tip, licence)) for i in range(3)]
    rows += [(3 + i, f"http://copy.example/{i}", page.format("same text " * 9, tip, licence + f"<p>{i}</p>")) for i in range(2)]
    got = {r.page_id: r.main_text for r in main_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(3):
        text = ("long text %d " % i * 9).strip()
        assert got[i] == f"News\n{text}\nend {text}\nFree to copy."
    assert got[3].startswith("News\nsame text") and got[3].endswith("Free to copy.\n0")


@pytest.mark.parametrize("page", [
    "<p>x</p><article class='post category-social'>{}</article>", "<main class='no-sidebar'>{}</main><p>x</p>",
    "<div class='layout with-sidebar'><p>x</p><article>{}</article></div>", "<form><nav>n</nav><main>{}</main></form>",
    "<div class=sidebar><div>x</div><article class=social>{}</article></div>", "<header>x<article>{}</article></header>",
    "<nav>x<article>{}<aside>left open</article><article></article>",
])
def test_articles_stay_whatever_is_around_them(page):
    assert main_text.blocks(page.format("<p>a</p><div class='cookie-notice'>c</div><p>b</p>")) == (["a", "b"], True)


@pytest.mark.parametrize("rest", [
    "<section class=comments><article class=comment>c</article><article>d</article></section>", "<article class='comment'>c</article>",
    "<aside><article>teaser</article><article>another</article></aside>", "<div class='related-posts'><article>r</article></div>",
    "<div class='comment-list'>c</div><div id=ad-slot>ad</div>", "<form><article>poll</article></form>",
])
def test_other_articles_go(rest):
    own = "<article class=post><p>a</p><p>b</p></article>"
    assert main_text.blocks(own + rest) == main_text.blocks(rest + own) == (["a", "b"], True)
    assert main_text.blocks(f"<main><p>a</p><p>b</p>{rest}</main>") == (["a", "b"], True)
    # An article that is not marked is not mistaken for its comments.
    assert main_text.blocks("<p>a</p><div>b</div><article class=comment>c</article>") == (["a", "b"], False)


def test_operators_take_empty_tables(spark, docs):
    none = docs.limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert decontamination.find_overlaps(none, bench).count() == 0
    assert decontamination.without_benchmark_passages(docs, bench).count() == docs.count()
    assert source_mixing.mix_sources(none).count() == simhash.one_per_group(none).count() == 0
    assert sharding.assign_shards(none).count() == repeated_text.find_repeats(none).count() == 0
    assert quality.good_documents(docs, labels).count() == docs.count()
    assert embeddings.near_duplicates(vectors).count() == 0


def test_pipeline_stages_keep_the_columns(spark, sf_small):
    result = corpus_pipeline.run(spark, sf_small)
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    assert result.count() > 0


def test_anchors_are_smaller_than_their_successors():
    rng = random.Random(6)
    texts = ["".join(rng.choices(letters, k=2000)).encode() for letters in ("ab", "abcdefgh", "aaaaaaaaaaaaaaaab")]
    for text in texts:
        first, windows, at, _ = repeated_text.anchored_runs(text)
        assert sum(windows) == len(text) - repeated_text.LENGTH + 1
        assert all(text[i:] < text[i + 1 :] for i in at)
        assert all((first <= at) & (at <= first + repeated_text.REACH))
    assert repeated_text.anchored_runs(b"-" * 500)[1].sum() == 301  # never rises, yet every window has an anchor
