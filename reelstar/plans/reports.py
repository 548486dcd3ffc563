"""Revenue reports on the star schema.

Every report takes a ``Star`` (built or stored warehouse): the fact plus dimensions that are
already marked for broadcast when measured small. A report is then one scan of the fact, a sum
by surrogate keys, dimension lookups for the few rows left and a sum by name; only the
outermost step sorts. Sums of ``decimal(10,2)`` are exact ``decimal(20,2)``.

Moving sums run over an unpartitioned window, which is sound only because they run after
the aggregation to one row per calendar day: a bounded, small input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.functions.keys import dense_keys
from reelstar.operators.joins import join_small, spread
from reelstar.plans.catalog import paid_rentals
from reelstar.plans.warehouse import Star
from reelstar.sources.raw import Sources


DIMENSION_KEYS = {
    "dim_date": "date_id", "dim_category": "category_sk", "dim_store": "store_sk", "dim_geography": "geography_sk",
}
#: Payments that one task compares and sums, and those in one share of their keys: a task takes several shares.
PAYMENTS_PER_TASK, SHARE_ROWS = 250_000, 10_000


def _fact_with(star: Star, *dims: str) -> DataFrame:
    """Revenue and fact rows per combination of the dimensions' keys, with their columns.

    The fact is summed by its keys first, so labels are looked up for few rows.
    """
    df = star.fact.groupBy(*[DIMENSION_KEYS[name] for name in dims]).agg(
        F.sum("revenue_amount").alias("revenue_amount"), F.count(F.lit(1)).alias("fact_rows")
    )
    for name in dims:
        df = df.join(star.star_dim(name), DIMENSION_KEYS[name])
    return df


def _revenue(name: str = "total_revenue"):
    return F.sum("revenue_amount").cast("decimal(20,2)").alias(name)


def revenue_daily_basic(star: Star) -> DataFrame:
    """Revenue and payment count per day with payments, sorted by date."""
    return (
        star.fact.groupBy("date_id")
        .agg(_revenue(), F.count(F.lit(1)).alias("payments_count"))
        .orderBy("date_id")
    )


def revenue_rolling(star: Star) -> DataFrame:
    """Daily revenue with sums over the last 7 and 30 day rows (rows, not calendar days)."""
    daily = star.fact.groupBy("date_id").agg(_revenue(), F.count(F.lit(1)).alias("payments_count"))
    by_day = Window.orderBy("date_id")
    return daily.select(
        "date_id", "total_revenue", "payments_count",
        F.sum("total_revenue").over(by_day.rowsBetween(-6, 0)).alias("revenue_7d"),
        F.sum("total_revenue").over(by_day.rowsBetween(-29, 0)).alias("revenue_30d"),
    ).orderBy("date_id")


STAR_DAILY_KEYS = (
    "date_id", "year", "quarter", "month", "month_name", "week", "category_name", "store_id",
    "manager_staff_id", "city", "country",
)


def revenue_star_daily_unsorted(star: Star) -> DataFrame:
    return (
        _fact_with(star, "dim_date", "dim_category", "dim_store")
        .groupBy(*STAR_DAILY_KEYS)
        .agg(_revenue("revenue"))
    )


def revenue_star_daily(star: Star) -> DataFrame:
    """Daily revenue by calendar, category and store location (the store version's place)."""
    return revenue_star_daily_unsorted(star).orderBy("date_id")


def revenue_monthly_category(star: Star, measure: str = "revenue") -> DataFrame:
    """Monthly revenue per category, sorted by year, month and category name."""
    return (
        _fact_with(star, "dim_date", "dim_category")
        .groupBy("year", "month", "month_name", "category_name")
        .agg(_revenue(measure))
        .orderBy("year", "month", F.col("category_name").asc_nulls_last())
    )


def top_categories_by_city(star: Star) -> DataFrame:
    """Categories ranked by revenue (dense rank, highest first) within each store city."""
    per_city = (
        _fact_with(star, "dim_store", "dim_category")
        .groupBy("country", "city", "category_name")
        .agg(_revenue("revenue"))
    )
    rank = Window.partitionBy("country", "city").orderBy(F.desc("revenue"))
    return per_city.withColumn("rnk", F.dense_rank().over(rank))


def top_three_categories_by_city(star: Star, k: int = 3) -> DataFrame:
    """The ``k`` best-ranked categories of each city, ties kept."""
    return top_categories_by_city(star).where(F.col("rnk") <= k)


def revenue_daily(star: Star) -> DataFrame:
    """Daily revenue with calendar attributes and fact row counts, sorted by date."""
    return (
        _fact_with(star, "dim_date")
        .groupBy("date_id", "year", "quarter", "month", "month_name", "week", "day_name")
        .agg(_revenue(), F.sum("fact_rows").alias("fact_rows"))
        .orderBy("date_id")
    )


def revenue_monthly(star: Star) -> DataFrame:
    """Monthly revenue totals, sorted by year and month."""
    return (
        _fact_with(star, "dim_date")
        .groupBy("year", "month", "month_name")
        .agg(_revenue())
        .orderBy("year", "month")
    )


def revenue_by_category(star: Star) -> DataFrame:
    """Revenue and fact rows per category, highest revenue first."""
    return (
        _fact_with(star, "dim_category")
        .groupBy("category_id", "category_name")
        .agg(_revenue(), F.sum("fact_rows").alias("fact_rows"))
        .orderBy(F.desc("total_revenue"), "category_id")
    )


def revenue_by_store(star: Star) -> DataFrame:
    """Revenue and fact rows per store, all versions merged, sorted by store."""
    return (
        _fact_with(star, "dim_store")
        .groupBy("store_id")
        .agg(_revenue(), F.sum("fact_rows").alias("fact_rows"))
        .orderBy("store_id")
    )


def revenue_store_category(star: Star) -> DataFrame:
    """Revenue per store and category, long format, by store then revenue descending."""
    return (
        _fact_with(star, "dim_store", "dim_category")
        .groupBy("store_id", "category_name")
        .agg(_revenue())
        .orderBy("store_id", F.desc("total_revenue"), F.col("category_name").asc_nulls_last())
    )


def revenue_by_geography(star: Star) -> DataFrame:
    """Revenue per country and city of the store's live source address, highest first."""
    s = star.sources
    store_city = (
        s.table("store").select("store_id", "address_id")
        .join(s.table("address").select("address_id", "city", "country"), "address_id")
        .select("store_id", "city", "country")
    )
    return (
        _fact_with(star, "dim_store")
        .select("store_id", "revenue_amount")
        .join(store_city, "store_id")
        .groupBy("country", "city")
        .agg(_revenue())
        .orderBy(F.desc("total_revenue"), "country", "city")
    )


def revenue_category_monthly(star: Star) -> DataFrame:
    """Monthly revenue per category with the measure named ``total_revenue``."""
    return revenue_monthly_category(star, "total_revenue")


def revenue_rolling_7d(star: Star) -> DataFrame:
    """Daily revenue with the sum over this and the six previous day rows."""
    daily = _fact_with(star, "dim_date").groupBy("date_id").agg(_revenue())
    week = Window.orderBy("date_id").rowsBetween(-6, 0)
    return daily.select(
        "date_id", "total_revenue", F.sum("total_revenue").over(week).alias("rolling_7d_revenue")
    ).orderBy("date_id")


def monthly_country_category(star: Star) -> DataFrame:
    """Monthly revenue per geography-version country and category: the flagship report."""
    return (
        _fact_with(star, "dim_date", "dim_geography", "dim_category")
        .groupBy("year", "month", "month_name", "country", "category_name")
        .agg(_revenue())
        .orderBy("year", "month", F.col("country").asc_nulls_last(), F.desc("total_revenue"),
                 F.col("category_name").asc_nulls_last())
    )


def monthly_category_trend(star: Star) -> DataFrame:
    """Monthly category revenue with each month's leading categories first."""
    return revenue_monthly_category(star, "total_revenue").orderBy(
        "year", "month", F.desc("total_revenue"), F.col("category_name").asc_nulls_last()
    )


def country_category(star: Star) -> DataFrame:
    """Revenue per geography-version country and category."""
    return (
        _fact_with(star, "dim_geography", "dim_category")
        .groupBy("country", "category_name")
        .agg(_revenue())
        .orderBy(F.col("country").asc_nulls_last(), F.desc("total_revenue"),
                 F.col("category_name").asc_nulls_last())
    )


def star_daily_preview(star: Star, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the star daily view, ordered by every column (nulls last)."""
    order = [F.col(c).asc_nulls_last() for c in (*STAR_DAILY_KEYS, "revenue")]
    return revenue_star_daily_unsorted(star).orderBy(*order).limit(n)


def top_categories(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` categories with the highest revenue, ties broken by name."""
    return (
        _fact_with(star, "dim_category")
        .groupBy("category_name")
        .agg(F.sum("revenue_amount").alias("revenue"))
        .orderBy(F.desc("revenue"), F.col("category_name").asc_nulls_last())
        .limit(n)
    )


def top_countries(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` store countries with the highest revenue, ties broken by name."""
    return (
        _fact_with(star, "dim_store")
        .groupBy("country")
        .agg(F.sum("revenue_amount").alias("revenue"))
        .orderBy(F.desc("revenue"), F.col("country").asc_nulls_last())
        .limit(n)
    )


def revenue_by_country(star: Star) -> DataFrame:
    """Revenue, fact rows and stores per country of the store version that took the payment."""
    return (
        _fact_with(star, "dim_store")
        .groupBy("country")
        .agg(_revenue(), F.sum("fact_rows").alias("fact_rows"),
             F.countDistinct("store_id").alias("stores"))
        .orderBy(F.desc("total_revenue"), F.col("country").asc_nulls_last())
    )


def top_stores(star: Star) -> DataFrame:
    """Stores ranked by revenue, best first (ties by store_id), with their current place.

    The rank is a dense key over the per-store totals, so no step gathers all stores into
    one task.
    """
    per_store = (
        _fact_with(star, "dim_store")
        .groupBy("store_id")
        .agg(_revenue(), F.sum("fact_rows").alias("fact_rows"))
        .withColumn("_neg_revenue", -F.col("total_revenue"))
    )
    place = star.star_dim("dim_store").where("is_current").select(
        "store_id", "manager_staff_id", "city", "country"
    )
    # One row per store: at most as many rows as the store dimension holds.
    ranked = dense_keys(
        per_store, ["_neg_revenue", "store_id"], "store_rank", rows_bound=star.dim_rows("dim_store")
    )
    return (
        ranked.join(place, "store_id", "left")
        .select("store_rank", "store_id", "manager_staff_id", "city", "country",
                "total_revenue", "fact_rows")
        .orderBy("store_rank")
    )


def store_month_summary(star: Star) -> DataFrame:
    """Per store and UTC month with any activity: fact revenue taken by the store's staff,
    payments for rentals of the store's own copies, rentals of its copies started that month
    and the distinct renters behind them. Missing measures are zero.

    Each measure is aggregated on its own (partial steps first, so the walk-in account's
    many rentals cost one row per task) and the per-(store, month) results are joined.
    """
    s = star.sources
    staff_side = (
        _fact_with(star, "dim_date", "dim_store")
        .groupBy("store_id", F.trunc("date_id", "month").alias("month"))
        .agg(_revenue("staff_revenue"))
    )
    copy_store = s.table("inventory").select("inventory_id", "store_id")
    copy_side = (
        paid_rentals(s, F.trunc(F.to_date("payment_date"), "month").alias("month"))
        .join(copy_store, "inventory_id")
        .groupBy("store_id", "month")
        .agg(F.sum("amount").alias("copy_revenue"))
    )
    rental_side = (
        s.table("rental").select("inventory_id", "customer_id", F.trunc(F.to_date("rental_date"), "month").alias("month"))
        .join(copy_store, "inventory_id")
        .groupBy("store_id", "month")
        .agg(F.count(F.lit(1)).alias("rentals"), F.countDistinct("customer_id").alias("renters"))
    )
    zero = F.lit(0).cast("decimal(20,2)")
    return (
        staff_side.join(copy_side, ["store_id", "month"], "full")
        .join(rental_side, ["store_id", "month"], "full")
        .select(
            "store_id", "month",
            F.coalesce("staff_revenue", zero).cast("decimal(20,2)").alias("staff_revenue"),
            F.coalesce("copy_revenue", zero).cast("decimal(20,2)").alias("copy_revenue"),
            F.coalesce("rentals", F.lit(0)).cast("long").alias("rentals"),
            F.coalesce("renters", F.lit(0)).cast("long").alias("renters"),
        )
        .orderBy("store_id", "month")
    )


def store_staff_performance(s: Sources) -> DataFrame:
    """Per staff member and UTC month: payments taken, their revenue, refunds and zero payments,
    and how many were for copies of another store.

    Payments are dealt out by shares of their keys. Each share drops repeated payments and sums the
    rest per staff member, month and rental before they meet the rented copy, so a rental with very
    many payments is a few rows there. The number of tasks grows with the tables, not their memory.
    Staff members not on file keep their payments, without a name or store.
    """
    rows = s.row_counts("payment", "rental", "staff")
    share = F.pmod(F.xxhash64("payment_id", "payment_date"), F.lit(1 + rows["payment"] // SHARE_ROWS))
    payments = s.raw("payment").select("payment_id", "payment_date", "staff_id", "rental_id", "amount", share.alias("share"))
    taken = spread(payments, rows["payment"], "share", per_task=PAYMENTS_PER_TASK).dropDuplicates(
        ["share", "payment_id", "payment_date"]
    ).groupBy(
        "share", "staff_id", F.year("payment_date").alias("year"), F.month("payment_date").alias("month"), "rental_id"
    ).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").alias("revenue"),
        F.count_if(F.col("amount") < 0).alias("refunds"),
        F.count_if(F.col("amount") == 0).alias("zero_payments"),
    )
    owners = (
        spread(s.table("rental").select("rental_id", "inventory_id"), rows["rental"], "inventory_id")
        .join(s.table("inventory").select("inventory_id", F.col("store_id").alias("owner_id")), "inventory_id")
        .select("rental_id", "owner_id")
    )
    taken, owners = spread(taken, rows["payment"], "rental_id"), spread(owners, rows["rental"], "rental_id")
    staff = s.table("staff").select(
        "staff_id", F.concat("first_name", F.lit(" "), "last_name").alias("name"), "store_id"
    )
    known = join_small(
        taken.join(owners, "rental_id", "left"), staff, "staff_id", "left", rows=rows["staff"]
    )
    elsewhere = F.when(F.col("owner_id") != F.col("store_id"), F.col("payments")).otherwise(0)
    return known.groupBy("staff_id", "year", "month", "name", "store_id").agg(
        F.sum("payments").alias("payments"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("refunds").alias("refunds"),
        F.sum("zero_payments").alias("zero_payments"),
        F.sum(elsewhere).alias("other_store_payments"),
    )


def revenue_cube(star: Star) -> DataFrame:
    """Revenue and payments at every level of time, place and film category, subtotals included.

    Time is everything, year, quarter or month; place is everywhere, country, city or store; and
    category is all or each one. Columns below a row's level are null. The fact is summed by its keys
    and then by labels first, so the 32 levels are spread out from few rows.
    """
    place = star.dim_store.select("store_sk", "country", "city", "store_id")
    keyed = star.fact.groupBy("date_id", "category_sk", "store_sk").agg(
        F.sum("revenue_amount").alias("revenue"), F.count("*").alias("payments")
    )
    labelled = (
        join_small(keyed, place, "store_sk", rows=star.dim_rows("dim_store"))
        .join(star.star_dim("dim_category").select("category_sk", "category_name"), "category_sk")
        .groupBy(
            F.year("date_id").alias("year"), F.quarter("date_id").alias("quarter"), F.month("date_id").alias("month"),
            "country", "city", "store_id", "category_name",
        )
        .agg(F.sum("revenue").alias("revenue"), F.sum("payments").alias("payments"))
    )
    levels = ["year", "quarter", "month"], ["country", "city", "store_id"], ["category_name"]
    sets = [
        [F.col(c) for c in levels[0][:time] + levels[1][:place] + levels[2][:category]]
        for time in range(4) for place in range(4) for category in range(2)
    ]
    columns = [c for level in levels for c in level]
    return labelled.groupingSets(sets, *columns).agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"), F.sum("payments").alias("payments")
    ).select(*columns, "revenue", "payments")
