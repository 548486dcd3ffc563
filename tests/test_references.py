"""Key changes and purges keep every reference whole. Small tables are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstar import jobs
from reelstar.operators import references
from reelstar.operators.references import KeyChangeRefused, change_all_keys, change_keys, purge_catalogue
from reelstar.plans import catalog_sql
from reelstar.sources.tables import TableStore
from tests.conftest import assert_matches_sql, duck


@pytest.fixture
def store(spark, tmp_path):
    tables = TableStore(spark, str(tmp_path))
    rows = lambda made, schema: spark.createDataFrame(made, schema)
    tables.replace_many({
        "film": rows([(1, 5, None), (2, 5, 6), (3, 6, 5)], "film_id long, language_id long, original_language_id long"),
        "language": rows([(5, "x"), (6, "y")], "language_id long, name string"),
        # Copy 13 is of an unknown film, copy 12 was never rented.
        "inventory": rows([(11, 1, 1), (12, 2, 1), (13, 9, 1)], "inventory_id long, film_id long, store_id long"),
        "rental": rows([(21, 11, 4, 8), (22, 13, 4, 8)], "rental_id long, inventory_id long, customer_id long, staff_id long"),
        "payment": rows([(31, 4, 8, 21)], "payment_id long, customer_id long, staff_id long, rental_id long"),
        "film_category": rows([(1, 41), (2, 42), (9, 43)], "film_id long, category_id long"),
        "category": rows([(41, "a"), (42, "b"), (43, "c"), (44, "d")], "category_id long, name string"),
        "film_actor": rows([(51, 1), (51, 2), (52, 2)], "actor_id long, film_id long"),
        "actor": rows([(51, "a"), (52, "b")], "actor_id long, first_name string"),
        "renter": rows([(4, 1, 1)], "customer_id long, store_id long, address_id long"),
    })
    return tables


def contents(store: TableStore, *names: str) -> dict:
    return {name: sorted(map(tuple, store.read(name).collect()), key=repr) for name in names or
            ("film", "language", "inventory", "rental", "payment", "film_category", "category", "film_actor", "actor", "renter")}


def key_map(spark, pairs):
    return spark.createDataFrame(pairs, "old_key long, new_key long")


def test_new_keys_reach_every_reference(spark, store):
    change_keys(store, "language", key_map(spark, [(5, 6), (6, 5), (99, 98)]))  # two languages trade keys
    assert contents(store, "language", "film") == {
        "language": [(5, "y"), (6, "x")], "film": [(1, 6, None), (2, 6, 5), (3, 5, 6)],
    }
    change_keys(store, "film", key_map(spark, [(1, 100), (2, 200)]))
    assert contents(store, "inventory", "film_category", "film_actor") == {
        "inventory": [(11, 100, 1), (12, 200, 1), (13, 9, 1)],
        "film_category": [(100, 41), (200, 42), (9, 43)], "film_actor": [(51, 100), (51, 200), (52, 200)],
    }


def test_refused_changes_leave_all_tables(spark, store):
    before = contents(store)
    with pytest.raises(KeyChangeRefused) as refused:
        change_keys(store, "rental", key_map(spark, [(21, 500), (22, 501)]))
    assert refused.value.references == ["payment.rental_id"]
    with pytest.raises(KeyChangeRefused, match="share one film.film_id"):
        change_keys(store, "film", key_map(spark, [(1, 2)]))
    assert contents(store) == before
    refused = change_all_keys(store, {"renter": key_map(spark, [(4, 7)]), "rental": key_map(spark, [(22, 501)])})
    assert [tuple(r) for r in refused.collect()] == [("renter", "payment.customer_id")]
    assert contents(store, "rental", "renter")["rental"] == [(21, 11, 4, 8), (501, 13, 4, 8)]


def test_purge_keeps_what_is_still_referred_to(store):
    removed = purge_catalogue(store)
    assert sorted(map(tuple, removed.collect())) == [
        ("actor", 52), ("category", 42), ("category", 44), ("film", 2), ("film", 3), ("inventory", 12),
    ]
    assert contents(store, "film_category", "film_actor", "actor") == {
        "film_category": [(1, 41), (9, 43)], "film_actor": [(51, 1)], "actor": [(51, "a")],
    }
    assert purge_catalogue(store).count() == 0


def test_stopped_purge_changes_nothing(store, monkeypatch):
    before = contents(store)

    def failing(table, rows, *rest, write=store.stage):
        if table == "film_actor":
            raise OSError("disk full")
        return write(table, rows, *rest)

    monkeypatch.setattr(store, "stage", failing)
    with pytest.raises(OSError):
        purge_catalogue(store)
    assert contents(store) == before


def test_purge_matches_sql(spark, sf_small, warehouse_dir):
    assert_matches_sql(jobs.catalogue_purge(spark, sf_small), duck(sf_small), catalog_sql.CATALOGUE_PURGE)
