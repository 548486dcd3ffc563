"""The fact stored by place: slices are right and open few files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelstar import jobs
from reelstar.plans import place_slices
from reelstar.plans.warehouse import Warehouse
from reelstar.schemas import FACT_REVENUE
from reelstar.sources.tables import TableStore
from tests.conftest import normalized


@pytest.fixture(scope="module")
def stored(spark, sf_medium, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("places")))
    fact = Warehouse(spark, sf_medium).fact_revenue.cache()
    place_slices.store_by_place(store, fact)
    return store, fact


def test_slices_open_few_files(stored):
    store, fact = stored
    everything = place_slices.read_place(store)
    assert normalized(everything.collect()) == normalized(fact.collect())
    total = len(everything.inputFiles())
    for key in place_slices.KEYS:
        sizes = fact.groupBy(key).count().orderBy("count").collect()
        for row in (sizes[0], sizes[len(sizes) // 2], sizes[-1]):
            rows = place_slices.read_place(store, **{key: row[key]})
            assert normalized(rows.collect()) == normalized(fact.where(F.col(key) == row[key]).collect())
            # No more than the slice's share of the rows, and two files for each of seven months.
            assert len(rows.inputFiles()) <= total * row["count"] / fact.count() + 14 < total / 2


def test_month_slice_reads_only_that_month(stored):
    store, fact = stored
    rows = place_slices.read_place(store, month=dt.date(2022, 3, 1))
    assert rows.count() == fact.where(F.trunc("date_id", "month") == F.lit(dt.date(2022, 3, 1))).count() > 0
    assert all("/payment_month=2022-03-01/" in file for file in rows.inputFiles())


def test_slices_of_an_empty_fact(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    place_slices.store_by_place(store, spark.createDataFrame([], FACT_REVENUE))
    assert place_slices.read_place(store, store_sk=1).count() == 0


def test_job_returns_one_store_and_one_city(spark, sf_small, warehouse_dir):
    fact = Warehouse(spark, sf_small).fact
    last, first = fact.agg(F.max("store_sk"), F.min("geography_sk")).first()
    got = jobs.fact_slices(spark, sf_small)
    want = fact.where(F.col("store_sk") == last).select(F.lit("store").alias("slice"), *got.columns[1:]).unionByName(
        fact.where(F.col("geography_sk") == first).select(F.lit("city").alias("slice"), *got.columns[1:])
    )
    assert normalized(got.collect()) == normalized(want.collect())
