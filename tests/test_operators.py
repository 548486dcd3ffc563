"""Operators and functions on small rows built by the tests, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelstar.functions.calendar import OPEN_END
from reelstar.functions.hashing import record_hash
from reelstar.functions.keys import dense_keys
from reelstar.functions.text import capitalize_first, group_concat
from reelstar.operators import maintenance
from reelstar.operators.scd2 import close_and_open, initial_versions
from reelstar.plans.film_text import film_terms


def test_dense_keys_ranged_path_matches_brute_force(spark):
    ids = [7, 3, 100, 42, -5, 8, 9, 1000, 11] + list(range(200, 260))
    df = spark.createDataFrame([(i, f"r{i}") for i in ids], "id long, v string").repartition(5)
    keyed = dense_keys(df, ["id"], "sk", start=10, num_ranges=4)
    got = {r.id: r.sk for r in keyed.collect()}
    want = {i: 10 + n for n, i in enumerate(sorted(ids))}
    assert got == want


def test_dense_keys_single_task_path_matches(spark):
    df = spark.createDataFrame([(i,) for i in (5, 1, 3)], "id long")
    keyed = dense_keys(df, ["id"], "sk", rows_bound=3)
    assert sorted((r.id, r.sk) for r in keyed.collect()) == [(1, 1), (3, 2), (5, 3)]


def test_group_concat_nulls_and_order(spark):
    df = spark.createDataFrame(
        [(1, "b"), (1, None), (1, "a"), (1, "a"), (2, None), (3, "Z"), (3, "a")], "g int, v string"
    )
    got = {r.g: r.s for r in df.groupBy("g").agg(group_concat("v").alias("s")).collect()}
    assert got == {1: "a, a, b", 2: None, 3: "Z, a"}


def test_capitalize_first(spark):
    df = spark.createDataFrame([("MARY ANN",), ("lee",), ("",), ("éLODIE",)], "n string")
    got = [r.c for r in df.select(capitalize_first("n").alias("c")).collect()]
    assert got == ["Mary ann", "Lee", "", "Élodie"]


def test_record_hash_skips_nulls_keeps_empty(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, "", "x")], "a long, b string, c string")
    got = [r.h for r in df.select(record_hash("a", "b", "c").alias("h")).collect()]
    import hashlib

    assert got == [hashlib.md5(b"1|x").hexdigest(), hashlib.md5(b"1||x").hexdigest()]


def test_film_terms_positions_and_stop_words(spark):
    # Made-up film text for the test.
    film = spark.createDataFrame(
        [(1, "THE ÉTÉ of 2 Cats", "A cat and THE cat, über-fast!"), (2, "SOLO", None)],
        "film_id long, title string, description string",
    )
    got = {(r.film_id, r.term): list(r.positions) for r in film_terms(film).collect()}
    assert got == {
        (1, "été"): [2], (1, "2"): [4], (1, "cats"): [5], (1, "cat"): [7, 10],
        (1, "über"): [11], (1, "fast"): [12], (2, "solo"): [1],
    }


def test_fill_defaults_only_missing_columns(spark):
    now = dt.datetime(2022, 8, 1, tzinfo=dt.timezone.utc)
    batch = spark.createDataFrame([(1, None), (2, 0)], "customer_id long, active int")
    out = maintenance.fill_defaults(batch, {**maintenance.renter_defaults(now), "active": F.lit(1)})
    rows = sorted(out.collect())
    assert [r.active for r in rows] == [None, 0]
    assert all(r.activebool and r.create_date == dt.date(2022, 8, 1) for r in rows)


def test_stamp_updates_marks_matched_rows_even_unchanged(spark):
    now = dt.datetime(2022, 8, 1, tzinfo=dt.timezone.utc)
    old = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
    target = spark.createDataFrame([(1, 1, old), (2, None, None), (3, 0, old)], "id long, active int, last_update timestamp")
    updates = spark.createDataFrame([(1, 1), (2, 0)], "id long, active int")
    got = {r.id: (r.active, r.last_update) for r in maintenance.stamp_updates(target, updates, "id", now).collect()}
    assert got[1][0] == 1 and got[2][0] == 0 and got[3] == (0, got[3][1])
    assert got[1][1] == got[2][1] != got[3][1]


def test_cascade_and_restrict(spark):
    parent = spark.createDataFrame([(1,), (2,), (3,)], "film_id long")
    child = spark.createDataFrame([(10, 1), (11, 1), (12, None)], "row_id long, film_id long")
    key_map = spark.createDataFrame([(1, 101), (2, 102)], "old_key long, new_key long")
    moved = {r.row_id: r.film_id for r in maintenance.cascade_keys(child, "film_id", key_map).collect()}
    assert moved == {10: 101, 11: 101, 12: None}

    request = spark.createDataFrame([(2,), (3,)], "film_id long")
    blockers = maintenance.delete_blockers(request, "film_id", {"child": (child, "film_id")})
    assert {r.film_id: r.blocked for r in blockers.collect()} == {2: False, 3: False}
    left = maintenance.restrict_delete(parent, request, "film_id", blockers)
    assert [r.film_id for r in left.collect()] == [1]

    request = spark.createDataFrame([(1,), (3,)], "film_id long")
    blockers = maintenance.delete_blockers(request, "film_id", {"child": (child, "film_id")})
    with pytest.raises(maintenance.DeleteRestrictedError):
        maintenance.restrict_delete(parent, request, "film_id", blockers)


def test_close_and_open_versions(spark, tmp_path):
    start = dt.date(2022, 1, 1)
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "store_id long, record_hash string")
    current = dense_keys(initial_versions(rows, start), ["store_id"], "store_sk", rows_bound=2)
    incoming = spark.createDataFrame([(1, "a"), (2, "B"), (3, "c")], "store_id long, record_hash string")
    merged = close_and_open(current, incoming, "store_id", dt.date(2022, 6, 1), "store_sk")
    got = sorted((r.store_sk, r.store_id, r.effective_from, r.effective_to, r.is_current) for r in merged.collect())
    assert got == [
        (1, 1, start, OPEN_END, True),
        (2, 2, start, dt.date(2022, 5, 31), False),
        (3, 2, dt.date(2022, 6, 1), OPEN_END, True),
        (4, 3, dt.date(2022, 6, 1), OPEN_END, True),
    ]
    # Another change on the day a version began replaces that version.
    again = spark.createDataFrame([(1, "a"), (2, "b2"), (3, "c")], "store_id long, record_hash string")
    twice = close_and_open(merged, again, "store_id", dt.date(2022, 6, 1), "store_sk").where("store_id = 2")
    assert sorted((r.record_hash, r.effective_from, r.effective_to) for r in twice.collect()) == [
        ("b", start, dt.date(2022, 5, 31)), ("b2", dt.date(2022, 6, 1), OPEN_END),
    ]
    with pytest.raises(ValueError):
        close_and_open(merged, again, "store_id", dt.date(2022, 5, 1), "store_sk")


def test_dense_keys_on_empty_input(spark):
    empty = spark.createDataFrame([], "id long, v string")
    assert dense_keys(empty, ["id"], "sk", num_ranges=3).count() == 0
    assert dense_keys(empty, ["id"], "sk", rows_bound=0).count() == 0


def test_dense_keys_with_merged_ranges_match_brute_force(spark):
    """With many shuffle partitions adaptive execution merges small ranges; keys stay exact."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        ids = list(range(1000, 0, -7)) + [5000, 2, 3]
        df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(6)
        got = {r.id: r.sk for r in dense_keys(df, ["id"], "sk").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == {i: n + 1 for n, i in enumerate(sorted(ids))}


def test_fact_resolves_store_versions_at_the_payment_date(spark, sf_small):
    """After a change merge the store dimension holds two versions of changed stores; each
    payment takes the version valid on its date, and no payment is lost or doubled."""
    from reelstar.functions.hashing import record_hash as digest
    from reelstar.plans import fact
    from reelstar.plans.dimensions import store_places
    from reelstar.plans.warehouse import Star, Warehouse

    wh = Warehouse(spark, sf_small)
    s = wh.sources
    change = dt.date(2022, 4, 1)
    new_manager = s.table("staff").groupBy("store_id").agg(F.max("staff_id").alias("manager_staff_id"))
    snapshot = store_places(s.table("store").drop("manager_staff_id").join(new_manager, "store_id"), s.table("address"))
    snapshot = snapshot.withColumn("record_hash", digest("manager_staff_id", "address_id", "city", "country"))
    merged = close_and_open(wh.dim_store, snapshot, "store_id", change, "store_sk").cache()
    assert merged.where("NOT is_current").count() > 0

    class Versioned(Star):
        spark = wh.spark
        sources = wh.sources
        dim_date = wh.dim_date
        dim_category = wh.dim_category
        dim_geography = wh.dim_geography
        dim_store = merged

        def dim_rows(self, name):
            return getattr(self, name).count()

    versioned = fact.resolve_fact(Versioned().candidates())
    checked = versioned.join(merged.select("store_sk", "effective_from", "effective_to"), "store_sk")
    assert checked.where(~F.col("date_id").between(F.col("effective_from"), F.col("effective_to"))).count() == 0
    assert versioned.count() == wh.fact.count()
    total = lambda df: df.agg(F.sum("revenue_amount")).first()[0]
    assert total(versioned) == total(wh.fact)
    late = checked.where(F.col("date_id") >= F.lit(change)).select("store_sk").distinct()
    assert late.join(merged.where("NOT is_current"), "store_sk").count() == 0
