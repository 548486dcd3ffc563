"""The revenue fact and the sales reports on a few made-up payments, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile
from decimal import Decimal

import pytest

from reelstar import jobs
from reelstar.schemas import RAW_SCHEMAS


def _at(day: int) -> dt.datetime:
    return dt.datetime(2022, 3, day, 12, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def worked(spark, sf_small):
    """Two copies of store 1 and 2; film 1 is in two categories, film 2 in one."""
    folder = tempfile.mkdtemp(prefix="reelstar-test-worked-")
    for path in glob.glob(f"{sf_small}/*.parquet"):
        shutil.copy(path, folder)
    staff = {r.store_id: r.staff_id for r in spark.read.parquet(f"{sf_small}/staff.parquet").orderBy("staff_id").collect()}
    rows = {
        "inventory": [(1, 1, 1, _at(1)), (2, 2, 2, _at(1))],
        "film_category": [(1, 3, _at(1)), (1, 5, _at(1)), (2, 5, _at(1))],
        "rental": [(10, _at(1), 1, 1, _at(2), staff[1], _at(1)), (20, _at(1), 2, 1, None, staff[2], _at(1))],
        "payment": [
            (1, 1, staff[1], 10, Decimal("4.00"), _at(2)),
            (1, 1, staff[1], 10, Decimal("4.00"), _at(2)),  # replayed
            (1, 1, staff[1], 10, Decimal("4.00"), _at(5)),  # posted again later
            (2, 1, staff[1], 20, Decimal("2.50"), _at(3)),  # taken by staff of the other store
            (3, 1, staff[2], 20, Decimal("-1.00"), _at(4)),  # refund
            (4, 1, staff[1], 99, Decimal("9.00"), _at(4)),  # unknown rental
        ],
    }
    for table, values in rows.items():
        os.unlink(f"{folder}/{table}.parquet")
        spark.createDataFrame(values, RAW_SCHEMAS[table]).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_fact_takes_one_row_per_payment(spark, worked):
    stores = {r.store_sk: r.store_id for r in jobs.dim_store(spark, worked).collect()}
    categories = {r.category_sk: r.category_id for r in jobs.dim_category(spark, worked).collect()}
    got = [
        (r.revenue_id, r.payment_id, r.date_id.day, categories[r.category_sk], stores[r.store_sk], str(r.revenue_amount))
        for r in jobs.fact_revenue(spark, worked).orderBy("revenue_id").collect()
    ]
    assert got == [(1, 1, 2, 3, 1, "4.00"), (2, 2, 3, 5, 1, "2.50"), (3, 3, 4, 5, 2, "-1.00")]


def test_left_out_payments_carry_their_reason(spark, worked):
    got = [(r.payment_id, r.payment_date.day, str(r.amount), r.reason) for r in jobs.payment_quarantine(spark, worked).collect()]
    assert sorted(got) == [(1, 5, "4.00", "reposted"), (4, 4, "9.00", "unknown rental")]


def test_staff_performance_counts_work_for_other_stores(spark, worked):
    rows = jobs.store_staff_performance(spark, worked).collect()
    got = {(r.store_id, r.year, r.month): (r.payments, str(r.revenue), r.refunds, r.zero_payments, r.other_store_payments)
           for r in rows}
    assert got == {(1, 2022, 3): (4, "19.50", 0, 0, 1), (2, 2022, 3): (1, "-1.00", 1, 0, 0)}
    assert all(" " in r.name for r in rows)


def test_fact_linked_to_customers_films_and_staff(spark, warehouse_dir, worked):
    rows = jobs.extended_warehouse_build(spark, worked).orderBy("payment_id").collect()
    assert [(r.payment_id, r.customer_id, r.film_id, str(r.revenue_amount)) for r in rows] == [
        (1, 1, 1, "4.00"), (2, 1, 2, "2.50"), (3, 1, 2, "-1.00")
    ]
    films = {r.film_sk: r.film_id for r in jobs.dim_film(spark, worked).collect()}
    assert all(films[r.film_sk] == r.film_id and r.customer_sk and r.staff_sk for r in rows)


def test_revenue_by_language_sums_to_the_fact(spark, worked):
    film = {r.film_id: r for r in spark.read.parquet(f"{worked}/film.parquet").collect()}
    translated = sum(
        Decimal(amount) for number, amount in ((1, "4.00"), (2, "1.50"))
        if film[number].original_language_id not in (None, film[number].language_id)
    )
    rows = jobs.revenue_by_language(spark, worked).collect()
    assert sum(r.revenue for r in rows) == Decimal("5.50") and sum(r.payments for r in rows) == 3
    assert sum(r.translated_revenue for r in rows) == translated
    assert {r.language_id for r in rows} == {film[1].language_id, film[2].language_id}


def test_sales_count_every_category_and_the_owning_store(spark, worked):
    names = {r.category_id: r.name for r in spark.read.parquet(f"{worked}/category.parquet").collect()}
    sales = {r.category: str(r.total_sales) for r in jobs.sales_by_film_category(spark, worked).collect()}
    assert sales == {names[3]: "8.00", names[5]: "9.50"}
    assert sorted(str(r.total_sales) for r in jobs.sales_by_store(spark, worked).collect()) == ["1.50", "8.00"]


def test_profit_of_films_with_and_without_copies(spark, worked):
    price = {r.film_id: r.replacement_cost for r in spark.read.parquet(f"{worked}/film.parquet").collect()}
    got = {r.film_id: r for r in jobs.film_profitability(spark, worked).collect()}
    assert set(got) == set(price)
    # Film 1 has one copy with 4.00 posted on two dates, film 2 one with 2.50 and a refund of 1.00.
    for film, revenue in ((1, Decimal("8.00")), (2, Decimal("1.50"))):
        row = got[film]
        assert (row.copies, row.cost, row.revenue, row.profit) == (1, price[film], revenue, revenue - price[film])
        assert row.copies_paid_back == int(revenue >= price[film])
        assert row.return_on_cost == pytest.approx(float((revenue - price[film]) / price[film]))
    assert (got[3].copies, got[3].cost, got[3].revenue, got[3].return_on_cost) == (0, 0, 0, None)
