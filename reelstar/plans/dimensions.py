"""Dimension builds of the star schema.

* ``dim_date``: every calendar day from the first to the last payment date, gap-free.
* ``dim_category``: film categories, Type 1 (no history).
* ``dim_geography``: cities with their country, Type 2 columns, initial single version.
* ``dim_store``: stores denormalised with their city and country, Type 2 columns.

Surrogate keys number rows densely in natural-key order (``reelstar.functions.keys``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.functions.calendar import (
    day_name,
    is_weekend,
    iso_week,
    month_name,
    utc_date,
    utc_wall_time,
)
from reelstar.functions.hashing import record_hash
from reelstar.functions.keys import dense_keys
from reelstar.operators.scd2 import initial_versions
from reelstar.schemas import DIM_DATE


def calendar_rows(d) -> dict:
    return {
        "date_id": d,
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "month_name": month_name(d),
        "week": iso_week(d),
        "day": F.dayofmonth(d),
        "day_name": day_name(d),
        "is_weekend": is_weekend(d),
    }


def build_dim_date(spark: SparkSession, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """One row per day from ``first`` to ``last`` inclusive; empty when there are no payments.

    The days are generated by ``spark.range`` so they are spread over tasks rather than
    exploded from one row.
    """
    if first is None or last is None:
        return spark.createDataFrame([], DIM_DATE)
    days = (last - first).days + 1
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    return spark.range(days).select(*[c.alias(n) for n, c in calendar_rows(d).items()])


def build_dim_category(category: DataFrame, rows_bound: int | None = None) -> DataFrame:
    """Categories keyed densely by ``category_id``; names exactly as stored."""
    rows = category.select(
        "category_id",
        F.col("name").alias("category_name"),
        utc_wall_time("last_update").alias("last_update"),
    )
    keyed = dense_keys(rows, ["category_id"], "category_sk", rows_bound=rows_bound)
    return keyed.select("category_sk", "category_id", "category_name", "last_update")


def cities(address: DataFrame) -> DataFrame:
    """One row per ``city_id`` in address with its city and country.

    These are the same on every address row of a city; the aggregate has a map-side
    partial step, so a city with very many addresses costs one row per task in the shuffle.
    """
    return address.groupBy("city_id").agg(
        F.max("city").alias("city"),
        F.max("country_id").alias("country_id"),
        F.max("country").alias("country"),
    )


def build_dim_geography(
    address: DataFrame, first_payment: dt.date | None, rows_bound: int | None = None
) -> DataFrame:
    rows = initial_versions(cities(address), first_payment).withColumn(
        "record_hash", record_hash("city", "country")
    )
    keyed = dense_keys(rows, ["city_id"], "geography_sk", rows_bound=rows_bound)
    return keyed.select(
        "geography_sk", "city_id", "city", "country_id", "country", "effective_from",
        "effective_to", "is_current", "record_hash",
    )


def store_places(store: DataFrame, address: DataFrame) -> DataFrame:
    """Stores with their address's city and country; stores without a found address drop out."""
    return store.select("store_id", "manager_staff_id", "address_id").join(
        address.select("address_id", "city_id", "city", "country_id", "country"),
        "address_id",
    )


def build_dim_store(
    store: DataFrame,
    address: DataFrame,
    first_payment: dt.date | None,
    rows_bound: int | None = None,
) -> DataFrame:
    rows = initial_versions(store_places(store, address), first_payment).withColumn(
        "record_hash", record_hash("manager_staff_id", "address_id", "city", "country")
    )
    keyed = dense_keys(rows, ["store_id"], "store_sk", rows_bound=rows_bound)
    return keyed.select(
        "store_sk", "store_id", "manager_staff_id", "address_id", "city_id", "city",
        "country_id", "country", "effective_from", "effective_to", "is_current", "record_hash",
    )
