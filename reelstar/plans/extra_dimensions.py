"""Customer, film and staff dimensions, for linking revenue to who paid, what was rented and
who took the payment.

Each has a dense surrogate key in natural-key order, the Type 2 columns of the star schema's
versioned dimensions (a first version valid from the earliest payment date) and a change
hash over its tracked attributes, so ``operators.scd2.close_and_open`` can version them.
Per-key activity (payments per customer, copies per film) is aggregated with a map-side
partial step before joining, so the walk-in account's many payments cost one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions.calendar import utc_date
from reelstar.functions.hashing import record_hash
from reelstar.functions.keys import dense_keys
from reelstar.functions.text import group_concat
from reelstar.operators.scd2 import initial_versions
from reelstar.plans.warehouse import Star

VERSION_COLUMNS = ("effective_from", "effective_to", "is_current", "record_hash")


def dim_customer(star: Star) -> DataFrame:
    """One row per renter: name, contact, home store, status, place and payment activity."""
    s = star.sources
    activity = s.table("payment").groupBy("customer_id").agg(
        utc_date(F.min("payment_date")).alias("first_payment_date"),
        utc_date(F.max("payment_date")).alias("last_payment_date"),
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").alias("total_paid"),
    )
    place = s.table("address").select("address_id", "city_id", "city", "country_id", "country")
    rows = (
        s.table("renter")
        .select(
            "customer_id", "first_name", "last_name", "email", "store_id", "address_id",
            F.col("activebool").alias("is_active"), "create_date",
        )
        .join(place, "address_id", "left")
        .join(activity, "customer_id", "left")
        .withColumn("payments", F.coalesce("payments", F.lit(0)).cast("long"))
    )
    versioned = initial_versions(rows, star.first_payment_date).withColumn(
        "record_hash",
        record_hash("first_name", "last_name", "email", "store_id", "address_id", "is_active", "city", "country"),
    )
    bound = s.row_counts("renter")["renter"]
    keyed = dense_keys(versioned, ["customer_id"], "customer_sk", rows_bound=bound)
    return keyed.select(
        "customer_sk", "customer_id", "first_name", "last_name", "email", "store_id", "is_active",
        "create_date", "address_id", "city_id", "city", "country_id", "country",
        "first_payment_date", "last_payment_date", "payments", "total_paid", *VERSION_COLUMNS,
    )


def dim_film(star: Star) -> DataFrame:
    """One row per film: attributes, main category (lowest id, as the fact chooses), all
    category names, and copies owned."""
    s = star.sources
    categories = (
        s.table("film_category").select("film_id", "category_id")
        .join(s.table("category").select("category_id", "name"), "category_id")
        .groupBy("film_id")
        .agg(
            F.min_by("category_id", "category_id").alias("category_id"),
            F.min_by("name", "category_id").alias("category_name"),
            group_concat("name").alias("category_names"),
            F.count(F.lit(1)).alias("categories"),
        )
    )
    copies = s.table("inventory").groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    rows = (
        s.table("film")
        .select(
            "film_id", "title", "release_year", "language_id", "original_language_id",
            "rental_duration", "rental_rate", "length", "replacement_cost", "rating",
        )
        .join(categories, "film_id", "left")
        .join(copies, "film_id", "left")
        .withColumn("categories", F.coalesce("categories", F.lit(0)).cast("long"))
        .withColumn("copies", F.coalesce("copies", F.lit(0)).cast("long"))
    )
    versioned = initial_versions(rows, star.first_payment_date).withColumn(
        "record_hash",
        record_hash("title", "release_year", "rental_duration", "rental_rate", "length",
                    "replacement_cost", "rating", "category_names"),
    )
    bound = s.row_counts("film")["film"]
    keyed = dense_keys(versioned, ["film_id"], "film_sk", rows_bound=bound)
    return keyed.select(
        "film_sk", "film_id", "title", "release_year", "language_id", "original_language_id",
        "rental_duration", "rental_rate", "length", "replacement_cost", "rating", "category_id",
        "category_name", "category_names", "categories", "copies", *VERSION_COLUMNS,
    )


def dim_staff(star: Star) -> DataFrame:
    """One row per staff member: name, store, whether they manage it, and the store's place."""
    s = star.sources
    stores = (
        s.table("store").select("store_id", "manager_staff_id", "address_id")
        .join(s.table("address").select("address_id", "city_id", "city", "country_id", "country"),
              "address_id", "left")
        .drop("address_id")
    )
    rows = (
        s.table("staff")
        .select("staff_id", "first_name", "last_name", "username", "email", "active", "store_id")
        .join(stores, "store_id", "left")
        .withColumn("is_manager", F.coalesce(F.col("manager_staff_id") == F.col("staff_id"), F.lit(False)))
        .drop("manager_staff_id")
    )
    versioned = initial_versions(rows, star.first_payment_date).withColumn(
        "record_hash",
        record_hash("first_name", "last_name", "username", "active", "store_id", "is_manager", "city", "country"),
    )
    bound = s.row_counts("staff")["staff"]
    keyed = dense_keys(versioned, ["staff_id"], "staff_sk", rows_bound=bound)
    return keyed.select(
        "staff_sk", "staff_id", "first_name", "last_name", "username", "email", "active",
        "store_id", "is_manager", "city_id", "city", "country_id", "country", *VERSION_COLUMNS,
    )
