"""The payment-level revenue fact.

A *candidate* ties one payment row to one category of its rented film, the valid version
of the store of the staff member who took the payment, the valid version of that store's
city, and the payment's date. The fact keeps, per ``payment_id``, the candidate with the
smallest (``payment_ts``, ``category_sk``, ``store_sk``, ``geography_sk``), so replayed rows,
re-posted ids and films in several categories each give exactly one fact row. Payments
without a full candidate drop out; only the reconciliation check sees that loss.

Plan shape, for a payment table far larger than everything else:

* rentals are resolved to categories first (rental -> copy -> film -> category), so the
  payment table is shuffled once, on ``rental_id``, to meet them;
* staff, store and city versions form one small table per staff member, broadcast after a
  size check and matched on the date with a residual range condition;
* the per-payment choice is an aggregate (min of a struct) with a map-side partial step,
  not a window, so many copies of one payment never land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions.calendar import utc_date, utc_wall_time
from reelstar.functions.keys import dense_keys
from reelstar.operators.joins import join_small
from reelstar.operators.scd2 import valid_on
from reelstar.schemas import FACT_COLUMNS, MONEY

CHOICE_ORDER = ("payment_ts", "category_sk", "store_sk", "geography_sk")


def rental_categories(
    rental: DataFrame, inventory: DataFrame, film_category: DataFrame, dim_category: DataFrame
) -> DataFrame:
    """(rental_id, category_sk) for every category of every rental's film."""
    return (
        rental.select("rental_id", "inventory_id")
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(film_category.select("film_id", "category_id"), "film_id")
        .join(dim_category.select("category_id", "category_sk"), "category_id")
        .select("rental_id", "category_sk")
    )


def staff_places(
    staff: DataFrame,
    store: DataFrame,
    address: DataFrame,
    dim_store: DataFrame,
    dim_geography: DataFrame,
) -> DataFrame:
    """Every (store version, city version) pair that can apply to a staff member's payments.

    The store version is that of the staff member's own store; the city is the one of that
    store's address in the source tables. One row per staff member while each dimension
    holds a single version.
    """
    return (
        staff.select("staff_id", "store_id")
        .join(
            dim_store.select(
                "store_id", "store_sk",
                F.col("effective_from").alias("store_from"),
                F.col("effective_to").alias("store_to"),
            ),
            "store_id",
        )
        .join(store.select("store_id", "address_id"), "store_id")
        .join(address.select("address_id", "city_id"), "address_id")
        .join(
            dim_geography.select(
                "city_id", "geography_sk",
                F.col("effective_from").alias("geo_from"),
                F.col("effective_to").alias("geo_to"),
            ),
            "city_id",
        )
        .select("staff_id", "store_sk", "store_from", "store_to", "geography_sk", "geo_from", "geo_to")
    )


def staff_places_from_versions(
    staff: DataFrame, dim_store: DataFrame, dim_geography: DataFrame
) -> DataFrame:
    """``staff_places`` when the store versions were built from the same store and address
    rows the fact is built from: each store version then carries its address's city_id, so
    the store and address tables need not be read again."""
    return (
        staff.select("staff_id", "store_id")
        .join(
            dim_store.select(
                "store_id", "store_sk", "city_id",
                F.col("effective_from").alias("store_from"),
                F.col("effective_to").alias("store_to"),
            ),
            "store_id",
        )
        .join(
            dim_geography.select(
                "city_id", "geography_sk",
                F.col("effective_from").alias("geo_from"),
                F.col("effective_to").alias("geo_to"),
            ),
            "city_id",
        )
        .select("staff_id", "store_sk", "store_from", "store_to", "geography_sk", "geo_from", "geo_to")
    )


def fact_candidates(
    payment: DataFrame,
    rental_category: DataFrame,
    staff_place: DataFrame,
    dim_date: DataFrame,
    dim_date_rows: int | None = None,
) -> DataFrame:
    """One row per resolvable payment row and film category, with the fact's columns."""
    pay = payment.select(
        "payment_id",
        "rental_id",
        "staff_id",
        utc_wall_time("payment_date").alias("payment_ts"),
        utc_date("payment_date").alias("date_id"),
        F.col("amount").cast(MONEY).alias("revenue_amount"),
    )
    places = staff_place
    located = pay.join(
        places,
        (pay["staff_id"] == places["staff_id"])
        & valid_on(pay["date_id"], places["store_from"], places["store_to"])
        & valid_on(pay["date_id"], places["geo_from"], places["geo_to"]),
    ).select("payment_id", "rental_id", "payment_ts", "date_id", "revenue_amount", "store_sk", "geography_sk")
    dated = join_small(located, dim_date.select("date_id"), "date_id", rows=dim_date_rows)
    return dated.join(rental_category, "rental_id").select(
        "payment_id", "payment_ts", "date_id", "category_sk", "store_sk", "geography_sk",
        "revenue_amount",
    )


def resolve_fact(candidates: DataFrame) -> DataFrame:
    """One row per payment_id: its earliest candidate in ``CHOICE_ORDER``."""
    choice = F.min(F.struct(*CHOICE_ORDER, "date_id", "revenue_amount")).alias("c")
    return candidates.groupBy("payment_id").agg(choice).select(
        "payment_id",
        "c.payment_ts",
        "c.date_id",
        "c.category_sk",
        "c.store_sk",
        "c.geography_sk",
        "c.revenue_amount",
    )


def number_fact(fact: DataFrame, start: int = 1) -> DataFrame:
    """Add ``revenue_id``, dense from ``start`` in ``payment_id`` order, in the stored column order."""
    return dense_keys(fact, ["payment_id"], "revenue_id", start=start).select(*FACT_COLUMNS)
