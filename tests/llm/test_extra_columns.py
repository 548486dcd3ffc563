"""Columns that an operator does not know come back as they were, whatever their names."""

from __future__ import annotations

import pytest

from reelstar.llm import main_text, repeated_text, sharding, simhash, source_mixing

NAMES = [
    "row", "key", "part", "number", "first_slot", "rate", "copies", "first", "place", "rated_source", "text_hash",
    "fingerprint", "own_print", "row_id", "row_print", "doc", "a.b", "size", "count", "template", "wanted", "template_page",
]


def pages_text(documents):
    """Main text of the documents, taken as pages."""
    pages = documents.withColumnsRenamed({"doc_id": "page_id", "text": "html", "source": "url"})
    return main_text.extract_text(pages).withColumnsRenamed({"page_id": "doc_id", "html": "text", "url": "source"})


@pytest.mark.parametrize("operator", [
    sharding.assign_shards, source_mixing.mix_sources, simhash.one_per_group, repeated_text.find_repeats, pages_text,
])
def test_all_columns_are_kept(spark, operator):
    rows = [(i, f"text number {i} of its own {i * i}", "s", *[f"{name} {i}" for name in NAMES]) for i in range(30)]
    rows += [(None, None, None, *[None] * len(NAMES))]
    schema = "doc_id long, text string, source string, " + ", ".join(f"`{name}` string" for name in NAMES)
    found = operator(spark.createDataFrame(rows, schema))
    assert found.columns[: len(NAMES) + 3] == ["doc_id", "text", "source", *NAMES]
    got = {row[0]: tuple(row)[: len(NAMES) + 3] for row in found.collect()}
    assert len(got) > 5 and all(row == rows[-1 if key is None else key] for key, row in got.items())


def test_results_of_an_earlier_run_are_replaced(spark):
    docs = spark.createDataFrame([(i, "x", "s", 99, 99) for i in range(9)], "doc_id long, text string, source string, shard int, slot int")
    sharded = sharding.assign_shards(docs)
    assert sharded.columns == ["doc_id", "text", "source", "shard", "slot"]
    assert sharded.where("shard > 7 or slot > 8").isEmpty()
    narrow = sharding.assign_shards(docs.withColumn("doc_id", docs.doc_id.cast("int")))
    assert sorted(r[:4] for r in narrow.collect()) == sorted(r[:4] for r in sharded.collect())


def test_a_source_with_one_short_document_is_repeated_very_often(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "COPIES_LISTED", 7)
    docs = spark.createDataFrame([(1, "a", "tiny"), (2, "b" * 20_000, "large")], "doc_id long, text string, source string")
    copies = [r.copy for r in source_mixing.mix_sources(docs).where("doc_id = 1").collect()]
    assert sorted(copies) == list(range(1, len(copies) + 1)) and 4000 < len(copies) < 6000
