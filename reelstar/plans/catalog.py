"""Reports on the source tables: actor and film catalogues, contact lists and sales.

These read the operational tables directly, not the star schema. Sales reports aggregate
payments to the smallest useful key first (film, or the store owning the copy) and only then
join the labels, so the large payment table meets the small lookup tables after a map-side
partial aggregate rather than before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.functions.text import capitalize_first, group_concat
from reelstar.sources.raw import Sources


def actor_info(s: Sources) -> DataFrame:
    """Each actor with ``Category: title, title`` entries for every category of their films.

    Entries are distinct and sorted in byte order; an actor without a categorised film keeps
    a null ``film_info``.
    """
    per_category = (
        s.table("film_actor").select("actor_id", "film_id")
        .join(s.table("film_category").select("film_id", "category_id"), "film_id")
        .join(s.table("film").select("film_id", "title"), "film_id")
        .groupBy("actor_id", "category_id")
        .agg(group_concat("title").alias("titles"))
        .join(s.table("category").select("category_id", "name"), "category_id")
        .select("actor_id", F.concat(F.col("name"), F.lit(": "), F.col("titles")).alias("entry"))
    )
    info = per_category.groupBy("actor_id").agg(group_concat("entry", distinct=True).alias("film_info"))
    return (
        s.table("actor").select("actor_id", "first_name", "last_name")
        .join(info, "actor_id", "left")
        .select("actor_id", "first_name", "last_name", "film_info")
    )


def _contact_list(people: DataFrame, address: DataFrame, id_col: str) -> DataFrame:
    return people.join(
        address.select("address_id", "address", "postal_code", "phone", "city", "country"),
        "address_id",
    ).select(
        F.col(id_col).alias("id"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
        "address",
        F.col("postal_code").alias("zip_code"),
        "phone",
        "city",
        "country",
        *([F.when(F.col("activebool"), F.lit("active")).otherwise(F.lit("")).alias("notes")]
          if id_col == "customer_id" else []),
        F.col("store_id").alias("sid"),
    )


def customer_list(s: Sources) -> DataFrame:
    """Customer contact list; renters whose address is not found drop out."""
    return _contact_list(s.table("renter"), s.table("address"), "customer_id")


def staff_list(s: Sources) -> DataFrame:
    """Staff contact list, inactive staff included."""
    return _contact_list(s.table("staff"), s.table("address"), "staff_id")


def _film_rows(s: Sources, cast_name) -> DataFrame:
    """One row per film and category name, with the sorted cast names."""
    cast = (
        s.table("film_actor").select("film_id", "actor_id")
        .join(s.table("actor").select("actor_id", cast_name.alias("actor_name")), "actor_id")
    )
    film_categories = s.table("film_category").select("film_id", "category_id").join(
        s.table("category").select("category_id", F.col("name").alias("category")), "category_id"
    )
    actors = (
        film_categories.join(cast, "film_id")
        .groupBy("film_id", "category")
        .agg(group_concat("actor_name").alias("actors"))
    )
    return (
        s.table("film")
        .select(
            "film_id", "title", "description",
            F.col("rental_rate").cast("decimal(4,2)").alias("price"), "length", "rating",
        )
        .join(actors, "film_id")
        .select(
            F.col("film_id").alias("fid"), "title", "description", "category", "price", "length",
            "rating", "actors",
        )
    )


def film_list(s: Sources) -> DataFrame:
    """Film catalogue: one row per film and category name with its cast (``first last``)."""
    return _film_rows(s, F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")))


def nicer_but_slower_film_list(s: Sources) -> DataFrame:
    """The film catalogue with cast names re-cased and run together (``Mary annLee``)."""
    return _film_rows(s, F.concat(capitalize_first("first_name"), capitalize_first("last_name")))


def paid_rentals(s: Sources, *by: Column) -> DataFrame:
    """Number and total of the payments for every paid rental, with the rented copy.

    Payments count once per source key. They are summed per rental (and ``by``) before they meet
    the rentals, so a rental that holds a large share of all payments is one row in the join.
    """
    return (
        s.table("payment").groupBy("rental_id", *by)
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))
        .join(s.table("rental").select("rental_id", "inventory_id"), "rental_id")
    )


def paid_copies(s: Sources) -> DataFrame:
    """Number and total of the payments for every copy with a paid rental."""
    return paid_rentals(s).groupBy("inventory_id").agg(
        F.sum("payments").alias("payments"), F.sum("amount").alias("amount")
    )


def sales_by_film_category(s: Sources) -> DataFrame:
    """Payment totals per category name; a payment counts in full for every category of its film."""
    per_film = (
        paid_copies(s)
        .join(s.table("inventory").select("inventory_id", "film_id"), "inventory_id")
        .join(s.table("film").select("film_id"), "film_id")
        .groupBy("film_id")
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        per_film.join(s.table("film_category").select("film_id", "category_id"), "film_id")
        .join(s.table("category").select("category_id", F.col("name").alias("category")), "category_id")
        .groupBy("category")
        .agg(F.sum("amount").cast("decimal(20,2)").alias("total_sales"))
        .orderBy(F.desc("total_sales"), F.col("category").asc_nulls_last())
    )


def sales_by_store(s: Sources) -> DataFrame:
    """Payment totals per store owning the rented copy, labelled ``city,country`` and by manager."""
    per_store = (
        paid_copies(s)
        .join(s.table("inventory").select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id")
        .agg(F.sum("amount").alias("amount"))
    )
    labels = (
        s.table("store").select("store_id", "address_id", "manager_staff_id")
        .join(s.table("address").select("address_id", "city", "country"), "address_id")
        .join(
            s.table("staff").select(
                F.col("staff_id").alias("manager_staff_id"),
                F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("manager"),
            ),
            "manager_staff_id",
        )
    )
    return (
        per_store.join(labels, "store_id")
        .orderBy(F.col("country").asc_nulls_last(), F.col("city").asc_nulls_last(), "store_id")
        .select(
            F.concat(F.col("city"), F.lit(","), F.col("country")).alias("store"),
            "manager",
            F.col("amount").cast("decimal(20,2)").alias("total_sales"),
        )
    )


def category_titles(s: Sources) -> DataFrame:
    """The ``group_concat`` aggregate at work: each category's film titles, sorted, comma-joined."""
    return (
        s.table("film_category").select("film_id", "category_id")
        .join(s.table("film").select("film_id", "title"), "film_id")
        .groupBy("category_id")
        .agg(group_concat("title").alias("titles"))
    )


def revenue_by_film(s: Sources) -> DataFrame:
    """Per film: copies owned, rentals and payments of those copies, revenue, and revenue per
    copy, lowest earners first (films without copies last).

    Payments count once per source key; a film's category is its lowest-id category, as in
    the fact. Payments and rentals are aggregated per copy before meeting the film table.
    """
    per_copy_rentals = s.table("rental").groupBy("inventory_id").agg(F.count(F.lit(1)).alias("rentals"))
    per_film = (
        s.table("inventory").select("inventory_id", "film_id")
        .join(per_copy_rentals, "inventory_id", "left")
        .join(paid_copies(s), "inventory_id", "left")
        .groupBy("film_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.coalesce(F.sum("rentals"), F.lit(0)).cast("long").alias("rentals"),
            F.coalesce(F.sum("payments"), F.lit(0)).cast("long").alias("payments"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        )
    )
    main_category = (
        s.table("film_category").select("film_id", "category_id")
        .join(s.table("category").select("category_id", "name"), "category_id")
        .groupBy("film_id")
        .agg(F.min_by("name", "category_id").alias("category_name"))
    )
    zero = F.lit(0).cast("long")
    return (
        s.table("film").select("film_id", "title")
        .join(main_category, "film_id", "left")
        .join(per_film, "film_id", "left")
        .select(
            "film_id", "title", "category_name",
            F.coalesce("copies", zero).alias("copies"),
            F.coalesce("rentals", zero).alias("rentals"),
            F.coalesce("payments", zero).alias("payments"),
            F.coalesce("revenue", F.lit(0).cast("decimal(20,2)")).alias("revenue"),
            F.when(F.col("copies") > 0, (F.col("revenue") / F.col("copies")).cast("decimal(20,2)"))
            .alias("revenue_per_copy"),
        )
        .orderBy(F.col("revenue_per_copy").asc_nulls_last(), "film_id")
    )


def film_profitability(s: Sources) -> DataFrame:
    """Per film: what its copies earned against what they cost to replace.

    A copy has paid for itself when its own revenue reaches the film's replacement cost. Films
    without copies have no cost, and so no return on it.
    """
    money = lambda column: column.cast("decimal(20,2)")
    copies = (
        s.table("inventory").select("inventory_id", "film_id")
        .join(paid_copies(s), "inventory_id", "left")
        .withColumn("amount", F.coalesce("amount", F.lit(0)))
    )
    price = s.table("film").select("film_id", "title", "replacement_cost")
    per_film = (
        copies.join(price.select("film_id", "replacement_cost"), "film_id")
        .groupBy("film_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            money(F.sum("amount")).alias("revenue"),
            F.count_if(F.col("amount") >= F.col("replacement_cost")).alias("copies_paid_back"),
        )
    )
    none = F.lit(0).cast("long")
    return (
        price.join(per_film, "film_id", "left")
        .select(
            "film_id", "title", F.coalesce("copies", none).alias("copies"),
            money(F.coalesce("copies", none) * F.col("replacement_cost")).alias("cost"),
            money(F.coalesce("revenue", F.lit(0))).alias("revenue"),
            F.coalesce("copies_paid_back", none).alias("copies_paid_back"),
        )
        .withColumn("profit", money(F.col("revenue") - F.col("cost")))
        .select(
            "film_id", "title", "copies", "cost", "revenue", "profit", "copies_paid_back",
            F.when(F.col("cost") != 0, F.col("profit").cast("double") / F.col("cost").cast("double"))
            .alias("return_on_cost"),
        )
    )


def film_category_trend(s: Sources) -> DataFrame:
    """Per film category name and UTC month of rental start: rentals, distinct copies rented,
    copies owned and the payments (one per source key) for those rentals, to spot categories
    whose stock sits idle. Categories with copies have a row for every month from the first
    rental to the last, also without rentals. A film in two categories counts in both.

    Rentals and payments are aggregated per copy and month first, so the category fan-out
    joins see one row per copy and month rather than one per rental.
    """
    month = F.trunc(F.to_date("rental_date"), "month").alias("month")
    per_copy = (
        s.table("rental").select("rental_id", "inventory_id", month)
        .join(paid_rentals(s).select("rental_id", "amount"), "rental_id", "left")
        .groupBy("inventory_id", "month")
        .agg(F.count(F.lit(1)).alias("rentals"), F.sum("amount").alias("revenue"))
        .join(s.table("inventory").select("inventory_id", "film_id"), "inventory_id")
    )
    categories = s.table("film_category").select("film_id", "category_id").join(
        s.table("category").select("category_id", F.col("name").alias("category")), "category_id"
    )
    owned = (
        s.table("inventory").select("film_id")
        .join(categories, "film_id")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    span = s.table("rental").agg(F.min(month).alias("first"), F.max(month).alias("last")).first()
    months = F.sequence(F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date"), F.expr("interval 1 month"))
    every_month = owned.withColumn("month", F.explode(months))
    rented = (
        per_copy.join(categories, "film_id")
        .groupBy("category", "month")
        .agg(
            F.sum("rentals").alias("rentals"),
            F.count(F.lit(1)).alias("copies_rented"),
            F.sum("revenue").alias("revenue"),
        )
    )
    none = F.lit(0).cast("long")
    return (
        every_month.join(rented, ["category", "month"], "left")
        .select("category", "month", F.coalesce("rentals", none).alias("rentals"),
                F.coalesce("copies_rented", none).alias("copies_rented"), "copies",
                F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"))
        .orderBy(F.col("category").asc_nulls_last(), "month")
    )
