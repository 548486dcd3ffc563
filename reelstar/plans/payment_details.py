"""The revenue fact with who paid, what was rented and who took the payment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions.calendar import utc_wall_time
from reelstar.operators.joins import join_small
from reelstar.plans.warehouse import Star

PEOPLE_AND_FILMS = {
    "dim_customer": ("customer_id", "customer_sk"),
    "dim_film": ("film_id", "film_sk"),
    "dim_staff": ("staff_id", "staff_sk"),
}


def detailed_fact(star: Star) -> DataFrame:
    """Every fact row with the customer and staff member of its payment and the film of its copy.

    The payment behind a fact row has its id and its instant, as re-posted ids stay out of the fact.
    """
    s = star.sources
    payment = s.table("payment").select(
        "payment_id", utc_wall_time("payment_date").alias("payment_ts"), "customer_id", "staff_id", "rental_id"
    )
    films = (
        s.table("rental").select("rental_id", "inventory_id")
        .join(s.table("inventory").select("inventory_id", "film_id"), "inventory_id")
        .select("rental_id", "film_id")
    )
    return star.fact.join(payment, ["payment_id", "payment_ts"]).join(films, "rental_id", "left")


def extended_fact(star: Star, dimensions: dict[str, DataFrame]) -> DataFrame:
    """The detailed fact with the surrogate keys of ``dimensions`` (see ``PEOPLE_AND_FILMS``).

    An id without a dimension row keeps its fact row, with a null key.
    """
    rows = detailed_fact(star)
    for name, (natural, key) in PEOPLE_AND_FILMS.items():
        rows = join_small(rows, dimensions[name].select(natural, key), natural, "left")
    return rows.select(
        "payment_id", "date_id", "category_sk", "store_sk", "geography_sk", "customer_sk", "film_sk",
        "staff_sk", "customer_id", "film_id", "staff_id", "revenue_amount",
    )


def revenue_by_language(star: Star) -> DataFrame:
    """Revenue per store country and film language, and the part that translated films earned.

    The fact is summed per place and film before it meets any label. Fact rows of unknown films
    count under a null language.
    """
    s = star.sources
    per_film = (
        detailed_fact(star).groupBy("geography_sk", "film_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("revenue_amount").alias("revenue"))
        .join(star.star_dim("dim_geography").select("geography_sk", "country"), "geography_sk")
        .groupBy("country", "film_id")
        .agg(F.sum("payments").alias("payments"), F.sum("revenue").alias("revenue"))
    )
    translated = F.col("original_language_id") != F.col("language_id")
    money = "decimal(20,2)"
    totals = (
        per_film.join(s.table("film").select("film_id", "language_id", "original_language_id"), "film_id", "left")
        .groupBy("country", "language_id")
        .agg(
            F.count("film_id").alias("films"),
            F.sum("payments").alias("payments"),
            F.sum("revenue").cast(money).alias("revenue"),
            F.sum(F.when(translated, F.col("revenue")).otherwise(0)).cast(money).alias("translated_revenue"),
        )
    )
    languages = s.table("language").select("language_id", F.col("name").alias("language"))
    return totals.join(languages, "language_id", "left").select(
        "country", "language_id", "language", "films", "payments", "revenue", "translated_revenue"
    )
