"""Dated versions and the fact resolved against them, held against a day-by-day replay of the changes."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile
from collections import defaultdict

import pytest

from reelstar import jobs
from reelstar.plans.history import HistoryWarehouse, dated_states, merge_equal_runs
from reelstar.schemas import RAW_SCHEMAS, SIDE_SCHEMAS
from tests.conftest import normalized

FIRST = dt.date(2022, 1, 1)
END = dt.date(9999, 12, 31)


def _day(month: int, day: int) -> dt.date:
    return dt.date(2022, month, day)


def test_versions_follow_the_changes(spark):
    present = spark.createDataFrame([(1, "Oslo"), (2, "Rome"), (3, "Bern")], "id long, name string")
    at = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
    later = at + dt.timedelta(days=1)
    changes = spark.createDataFrame(
        [
            (1, "Kristiania", dt.date(2021, 1, 1), at, 1),
            (1, "Kristiania", dt.date(2021, 6, 1), at, 2),  # no change of value
            (1, "Oslo", _day(3, 1), later, 3),
            (1, "Olso", _day(3, 1), at, 4),  # corrected on the same day
            (1, "Oslo", _day(3, 1), later, 3),  # delivered twice
            (1, "Kristiania", _day(4, 1), at, 5),
            (1, "Oslo", _day(5, 1), at, 6),  # back to an earlier value
            (2, "Roma", _day(2, 1), at, 7),  # also holds before its date
            (9, "Nowhere", _day(2, 1), at, 8),  # not among the present rows
        ],
        "id long, name string, effective_date date, recorded_at timestamp, change_id long",
    )
    versions = merge_equal_runs(dated_states(changes, present, "id", ["name"], FIRST), "id", ["name"])
    got = sorted((r.id, r.name, r.effective_from, r.effective_to, r.is_current) for r in versions.collect())
    assert got == sorted([
        (1, "Kristiania", FIRST, _day(2, 28), False),
        (1, "Oslo", _day(3, 1), _day(3, 31), False),
        (1, "Kristiania", _day(4, 1), _day(4, 30), False),
        (1, "Oslo", _day(5, 1), END, True),
        (2, "Roma", FIRST, END, True),
        (3, "Bern", FIRST, END, True),
    ])
    assert dated_states(changes, present, "id", ["name"], None).count() == 0


def _state_on(changes: list, day: dt.date):
    """The change that holds on ``day``, straight from the rule."""
    known = [c for c in changes if c.effective_date <= day]
    if not known:
        first = min(c.effective_date for c in changes)
        known = [c for c in changes if c.effective_date == first]
    return max(known, key=lambda c: (c.effective_date, c.recorded_at, c.change_id))


@pytest.fixture(scope="module")
def replay(spark, sf_small):
    read = lambda t: spark.read.parquet(f"{sf_small}/{t}.parquet").collect()
    changes = {}
    for table, key in (("store_change", "store_id"), ("staff_change", "staff_id"), ("city_change", "city_id")):
        changes[key] = defaultdict(list)
        for row in read(table):
            changes[key][row[key]].append(row)
    return changes, {r.address_id: r.city_id for r in read("address")}


def test_stores_and_cities_match_a_replay_of_every_day(spark, sf_small, replay):
    changes, city_of = replay
    stores = jobs.dim_store_history(spark, sf_small).collect()
    towns = jobs.dim_geography_history(spark, sf_small).collect()
    for rows, order in ((stores, "store_id"), (towns, "city_id")):
        in_order = sorted(rows, key=lambda r: (r[order], r.effective_from))
        assert [r[0] for r in in_order] == list(range(1, len(rows) + 1))
    for offset in range(0, 230):
        day = FIRST + dt.timedelta(days=offset)
        named = {r.city_id: (r.city, r.country) for r in towns if r.effective_from <= day <= r.effective_to}
        for city in named.keys() & changes["city_id"].keys():
            state = _state_on(changes["city_id"][city], day)
            assert named[city] == (state.city, state.country)
        assert named.keys() == set(city_of.values())
        valid = {r.store_id: r for r in stores if r.effective_from <= day <= r.effective_to}
        for store, rows in changes["store_id"].items():
            state, found = _state_on(rows, day), valid[store]
            assert (found.manager_staff_id, found.address_id) == (state.manager_staff_id, state.address_id)
            assert (found.city, found.country) == named[city_of[state.address_id]]


def test_fact_credits_the_store_of_the_day(spark, warehouse_dir, sf_small, replay):
    changes, city_of = replay
    fact = jobs.warehouse_history_build(spark, sf_small).collect()
    plain = {r.payment_id: r for r in jobs.fact_revenue(spark, sf_small).collect()}
    assert {r.payment_id for r in fact} == set(plain)
    stores = {r.store_sk: r for r in jobs.dim_store_history(spark, sf_small).collect()}
    towns = {r.geography_sk: r for r in jobs.dim_geography_history(spark, sf_small).collect()}
    takers = {
        (r.payment_id, r.payment_date.astimezone(dt.timezone.utc).replace(tzinfo=None)): r.staff_id
        for r in spark.read.parquet(f"{sf_small}/payment.parquet").collect()
    }
    for row in fact:
        staff = takers[row.payment_id, row.payment_ts]
        store = _state_on(changes["staff_id"][staff], row.date_id).store_id
        address = _state_on(changes["store_id"][store], row.date_id).address_id
        for version in (stores[row.store_sk], towns[row.geography_sk]):
            assert version.effective_from <= row.date_id <= version.effective_to
        assert stores[row.store_sk].store_id == store
        assert towns[row.geography_sk].city_id == city_of[address]
        assert row.revenue_amount == plain[row.payment_id].revenue_amount


def test_without_changes_the_fact_is_the_plain_one(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="reelstar-test-unchanged-")
    for table in RAW_SCHEMAS:
        shutil.copy(f"{sf_small}/{table}.parquet", folder)
    for table in ("store_change", "staff_change", "city_change"):
        spark.createDataFrame([], SIDE_SCHEMAS[table]).write.parquet(f"{folder}/{table}.parquet")
    with_history = HistoryWarehouse(spark, folder).fact_revenue
    assert normalized(with_history.collect()) == normalized(jobs.fact_revenue(spark, folder).collect())


def test_merge_closes_changed_stores_and_cities(spark, sf_small):
    rows = jobs.scd2_change_merge(spark, sf_small).collect()
    last = max(r.effective_from for r in rows) - dt.timedelta(days=1)
    changed = 0
    for name, job, key in (("dim_store", jobs.dim_store, "store_id"), ("dim_geography", jobs.dim_geography, "city_id")):
        versions = [r for r in rows if r.dimension == name]
        assert sorted(r.version_sk for r in versions) == list(range(1, len(versions) + 1))
        today = {r[key]: r.record_hash for r in job(spark, sf_small).collect()}
        assert {r.natural_id: r.record_hash for r in versions if r.is_current} == today
        closed = [r for r in versions if not r.is_current]
        assert all(r.effective_to == last and r.record_hash != today[r.natural_id] for r in closed)
        assert len(versions) == len(today) + len(closed)
        changed += len(closed)
    assert changed


def test_no_payments_give_no_versions_and_no_revenue(spark, sf_small, warehouse_dir):
    folder = tempfile.mkdtemp(prefix="reelstar-test-unpaid-")
    for table in (*RAW_SCHEMAS, *SIDE_SCHEMAS):
        if table != "payment":
            shutil.copy(f"{sf_small}/{table}.parquet", folder)
    spark.createDataFrame([], RAW_SCHEMAS["payment"]).write.parquet(f"{folder}/payment.parquet")
    for job in (
        jobs.dim_store_history, jobs.dim_geography_history, jobs.warehouse_history_build, jobs.scd2_change_merge,
        jobs.payment_quarantine, jobs.store_staff_performance, jobs.revenue_by_language, jobs.extended_warehouse_build,
    ):
        assert job(spark, folder).count() == 0, job.__name__
