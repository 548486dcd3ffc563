"""Each check fails on input built to break it, and passes on input built to satisfy it."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from reelstar.plans import quality
from reelstar.plans.warehouse import Star
from reelstar.schemas import DIM_CATEGORY, DIM_DATE, DIM_STORE


class TinyStar(Star):
    """A star schema held in small DataFrames built by the test."""

    def __init__(self, spark, fact, dims):
        self.spark = spark
        self.fact = fact
        for name, df in dims.items():
            setattr(self, name, df)

    def dim_rows(self, name):
        return getattr(self, name).count()


FACT = "payment_id long, date_id date, category_sk long, store_sk long, geography_sk long, revenue_amount decimal(10,2)"
D1 = dt.date(2022, 1, 1)


def _dims(spark, store_rows):
    dim_date = spark.createDataFrame([(D1, 2022, 1, 1, "January", 52, 1, "Saturday", True)], DIM_DATE)
    dim_category = spark.createDataFrame([(1, 10, "Drama", None)], DIM_CATEGORY)
    dim_store = spark.createDataFrame(store_rows, DIM_STORE)
    return {"dim_date": dim_date, "dim_category": dim_category, "dim_store": dim_store}


STORE = (1, 7, 70, 700, 3, "Alpha", 1, "Aland", D1, dt.date(9999, 12, 31), True, "h")


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_not_empty(spark):
    empty = spark.createDataFrame([], FACT)
    assert _one(quality.check_not_empty(empty)).violations == 1
    full = spark.createDataFrame([(1, D1, 1, 1, 1, Decimal("1.00"))], FACT)
    assert _one(quality.check_not_empty(full)).passed


def test_fact_orphans_count_each_missing_key(spark):
    fact = spark.createDataFrame(
        [
            (1, D1, 1, 1, 1, Decimal("1.00")),                  # all keys found
            (2, dt.date(2022, 1, 2), 9, 1, 1, Decimal("1.00")),  # date and category missing
            (3, D1, 1, 5, 1, Decimal("1.00")),                  # store missing
        ],
        FACT,
    )
    star = TinyStar(spark, fact, _dims(spark, [STORE]))
    row = _one(quality.check_fact_orphans(star))
    assert row.violations == 3 and not row.passed


@pytest.mark.parametrize("fact_amount,fails", [("10.00", False), ("10.01", False), ("10.02", True)])
def test_reconciliation_tolerance(spark, fact_amount, fails):
    payment = spark.createDataFrame([(Decimal("4.00"),), (Decimal("6.00"),)], "amount decimal(10,2)")
    fact = spark.createDataFrame([(1, D1, 1, 1, 1, Decimal(fact_amount))], FACT)
    row = _one(quality.reconciliation(payment, fact))
    assert row.violations == (1 if fails else 0) and row.passed == (not fails)


def test_one_current_per_key(spark):
    second = (2, 7, 70, 700, 3, "Alpha", 1, "Aland", D1, dt.date(9999, 12, 31), True, "h2")
    closed = (3, 8, 80, 800, 3, "Beta", 1, "Aland", D1, dt.date(2022, 6, 1), False, "h3")
    dims = _dims(spark, [STORE, second, closed])
    geo = spark.createDataFrame(
        [(1, 3, "Alpha", 1, "Aland", D1, dt.date(9999, 12, 31), True, "g")],
        "geography_sk long, city_id long, city string, country_id long, country string, "
        "effective_from date, effective_to date, is_current boolean, record_hash string",
    )
    star = TinyStar(spark, spark.createDataFrame([], FACT), {**dims, "dim_geography": geo})
    got = {r.check: r.violations for r in quality.check_one_current(star).collect()}
    assert got == {"dim_store(store_id)": 1, "dim_geography(city_id)": 0}


class TinySources:
    """Raw tables built by the test, served like ``Sources``."""

    def __init__(self, tables):
        self.tables = tables

    def raw(self, name):
        return self.tables[name]

    table = raw


def test_domains_case_and_space_matter(spark):
    film = spark.createDataFrame(
        [(1900, "PG"), (1901, "pg-13"), (2155, " R"), (2156, "NC-17"), (None, None), (2000, "G")],
        "release_year int, rating string",
    )
    payment = spark.createDataFrame([(Decimal("999.99"),), (Decimal("-1000.00"),)], "amount decimal(10,2)")
    got = {r.check: r.violations for r in quality.check_domains(TinySources({"film": film, "payment": payment})).collect()}
    assert got == {"film.release_year": 2, "film.rating": 2, "payment.amount": 1}


def test_orphans_count_child_rows_not_keys(spark):
    child = spark.createDataFrame(
        [(1, D1), (1, D1), (2, dt.date(2022, 1, 2)), (None, None)], "k long, d date"
    )
    parent = spark.createDataFrame([(2, D1), (2, D1)], "k long, d date")
    refs = [("child.k->parent.k", child, "k", parent, "k"), ("child.d->parent.d", child, "d", parent, "d"),
            ("parent.k->child.k", parent, "k", child, "k")]
    got = {r.check: (r.violations, r.passed) for r in quality.reference_orphans(spark, refs).collect()}
    assert got == {"child.k->parent.k": (2, False), "child.d->parent.d": (1, False), "parent.k->child.k": (0, True)}
