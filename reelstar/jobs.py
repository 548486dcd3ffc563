"""Runnable jobs: each takes a SparkSession and the folder of raw source files.

These are the entry points a scheduler or a notebook calls. Each derives the star schema
from the raw files (see ``reelstar.plans.warehouse``) and returns a lazy DataFrame, except
where the job's purpose is a side effect (storing tables, raising on a failed check).
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.functions.hashing import record_hash as digest
from reelstar.functions.keys import dense_keys, discarding_copies
from reelstar.operators import references
from reelstar.operators.scd2 import initial_versions
from reelstar.plans import (
    build, catalog, extra_dimensions, forecast, payment_details, place_slices, quality, recommendations, rentals, reports,
    views,
)
from reelstar.plans.dimensions import store_places
from reelstar.plans.film_text import film_terms as term_index
from reelstar.plans.history import HistoryWarehouse, merge_present_state
from reelstar.plans.quarantine import payments_left_out
from reelstar.plans.warehouse import Warehouse
from reelstar.session import use_utc, warehouse_root
from reelstar.sources.raw import Sources, scan_payment, source_path
from reelstar.sources.tables import TableStore
from reelstar.streaming import fact_stream


# Reports on the star schema.

def v_revenue_daily_basic(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_daily_basic(Warehouse(spark, folder))


def v_revenue_rolling(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_rolling(Warehouse(spark, folder))


def v_revenue_star_daily(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_star_daily(Warehouse(spark, folder))


def v_revenue_monthly_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_monthly_category(Warehouse(spark, folder))


def v_top_categories_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_categories_by_city(Warehouse(spark, folder))


def top_three_categories_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_three_categories_by_city(Warehouse(spark, folder))


def v_revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_daily(Warehouse(spark, folder))


def v_revenue_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_monthly(Warehouse(spark, folder))


def v_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_category(Warehouse(spark, folder))


def v_revenue_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_store(Warehouse(spark, folder))


def v_revenue_store_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_store_category(Warehouse(spark, folder))


def v_revenue_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_geography(Warehouse(spark, folder))


def v_revenue_category_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_category_monthly(Warehouse(spark, folder))


def v_revenue_rolling_7d(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_rolling_7d(Warehouse(spark, folder))


def monthly_country_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_country_category(Warehouse(spark, folder))


def monthly_category_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_category_trend(Warehouse(spark, folder))


def country_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_category(Warehouse(spark, folder))


def star_daily_preview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.star_daily_preview(Warehouse(spark, folder))


def top_five_categories(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_categories(Warehouse(spark, folder), 5)


def top_five_countries(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_countries(Warehouse(spark, folder), 5)


def v_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_country(Warehouse(spark, folder))


def v_top_stores(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_stores(Warehouse(spark, folder))


# Warehouse tables.

def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).dim_date


def dim_category(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).dim_category


def dim_geography(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).dim_geography


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).dim_store


def dim_geography_history(spark: SparkSession, folder: str) -> DataFrame:
    return HistoryWarehouse(spark, folder).dim_geography


def dim_store_history(spark: SparkSession, folder: str) -> DataFrame:
    return HistoryWarehouse(spark, folder).dim_store


def fact_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).fact_revenue


# Jobs that store tables. Each writes under the warehouse root of the session
# (``reelstar.warehouse.dir``, else a folder in the shared checkpoint folder).

def _store(spark: SparkSession, name: str):
    return TableStore(spark, f"{warehouse_root(spark)}/{name}")


def source_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The payment file row for row in its declared schema, money widened."""
    use_utc(spark)
    return scan_payment(spark, folder)


def source_load(spark: SparkSession, folder: str) -> DataFrame:
    """Store every raw file as a typed source table; report rows read and stored per table."""
    use_utc(spark)
    return build.load_sources(spark, folder, _store(spark, "sources"))


def payment_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Store payments by UTC month and read back March to May 2022 as one table."""
    payment = _sources(spark, folder).table("payment")
    store = _store(spark, "payment_months")
    build.store_payment_months(store, payment)
    return build.read_payment_months(store, dt.date(2022, 3, 1), dt.date(2022, 6, 1)).select(
        *payment.columns, "payment_month"
    )


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the stored category dimension from its query and read it back."""
    return build.refresh(_store(spark, "refresh"), "dim_category", Warehouse(spark, folder).dim_category)


def rental_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored copy of sales by film category and read it back."""
    sales = catalog.sales_by_film_category(_sources(spark, folder))
    return build.refresh(_store(spark, "snapshots"), "rental_by_category", sales)


def fact_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact laid out by month, date and category; read March 2022, category_sk 5."""
    store = _store(spark, "layout")
    with discarding_copies(spark):
        build.store_fact(store, Warehouse(spark, folder).fact_revenue)
    return build.read_fact_slice(store, dt.date(2022, 3, 1), dt.date(2022, 4, 1), category_sk=5)


def fact_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact by place; read the store with the last key and the city with the first one."""
    store = _store(spark, "places")
    place_slices.store_by_place(store, Warehouse(spark, folder).fact_revenue)
    ends = place_slices.stored_files(store).agg(F.max("greatest_store_sk"), F.min("least_geography_sk")).first()
    slices = (("store", place_slices.read_place(store, store_sk=ends[0])), ("city", place_slices.read_place(store, geography_sk=ends[1])))
    of_store, of_city = (rows.drop("revenue_id").select(F.lit(name).alias("slice"), "*") for name, rows in slices)
    return of_store.unionByName(of_city)


def catalogue_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Store the catalogue without never-rented copies and what then has no use; list the removed rows."""
    use_utc(spark)
    store = _store(spark, "purged")
    store.adopt({t: source_path(folder, t) for t in ("inventory", "rental", "film", "film_category", "film_actor", "actor", "category")})
    return references.purge_catalogue(store)


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build, store, check and publish the star schema; return the stored fact."""
    return build.build_warehouse(spark, folder, _store(spark, "warehouse")).fact_revenue


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every report as a SQL view over the export; list the published names."""
    names = views.publish_views(spark, folder)
    return spark.sql("SHOW VIEWS").where(F.col("viewName").isin(names)).select(
        F.col("viewName").alias("view_name")
    )


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load-time checks on the built fact and store them; raise naming any failed check."""
    wh = Warehouse(spark, folder)
    return quality.quality_gate(wh, payments_left_out(wh.sources), _store(spark, "gate"))


def payment_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Payments that the fact leaves out, with the reason."""
    return payments_left_out(_sources(spark, folder))


def warehouse_history_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the star schema with dated store and city versions; return the stored fact."""
    return build.build_history(spark, folder, _store(spark, "warehouse_history"))


def extended_warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact linked to customers, films and staff, with those dimensions; return that fact."""
    return build.build_extended(spark, folder, _store(spark, "warehouse_extended"))


# Data-quality checks.

def check_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_empty(Warehouse(spark, folder).fact)


def check_fact_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_fact_orphans(Warehouse(spark, folder))


def check_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return quality.reconciliation(wh.sources.table("payment"), wh.fact)


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique_keys(Warehouse(spark, folder).sources)


def check_one_current(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_one_current(Warehouse(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(Warehouse(spark, folder))


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_domains(Warehouse(spark, folder).sources)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(Warehouse(spark, folder))


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_counts(Warehouse(spark, folder))


# Reports on the source tables.

def _sources(spark: SparkSession, folder: str):
    use_utc(spark)
    return Sources(spark, folder)


def actor_info(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.actor_info(_sources(spark, folder))


def customer_list(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.customer_list(_sources(spark, folder))


def film_list(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.film_list(_sources(spark, folder))


def nicer_but_slower_film_list(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.nicer_but_slower_film_list(_sources(spark, folder))


def sales_by_film_category(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.sales_by_film_category(_sources(spark, folder))


def sales_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.sales_by_store(_sources(spark, folder))


def staff_list(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.staff_list(_sources(spark, folder))


def group_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's film titles, sorted and joined with comma and space."""
    return catalog.category_titles(_sources(spark, folder))


# Stock, balances and rewards.

def inventory_in_stock(spark: SparkSession, folder: str) -> DataFrame:
    return rentals.inventory_in_stock(_sources(spark, folder))


def film_in_stock(spark: SparkSession, folder: str) -> DataFrame:
    return rentals.film_in_stock(_sources(spark, folder))


def film_not_in_stock(spark: SparkSession, folder: str) -> DataFrame:
    return rentals.film_not_in_stock(_sources(spark, folder))


def inventory_held_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return rentals.inventory_held_by_customer(_sources(spark, folder))


# Balances are taken at the close of the first half of 2022 (2022-07-01 00:00 UTC).
BALANCE_AT = (2022, 7, 1)


def customer_balance(spark: SparkSession, folder: str) -> DataFrame:
    at = dt.datetime(*BALANCE_AT, tzinfo=dt.timezone.utc)
    return rentals.customer_balance(_sources(spark, folder), at)


# Rewards: more than 5 payments and more than 25.00 in the month three months before 2022-06-15.
REWARDS_LIMITS = (5, "25.00", (2022, 6, 15))


def rewards_report(spark: SparkSession, folder: str) -> DataFrame:
    n, amount, as_of = REWARDS_LIMITS
    return rentals.rewards_report(_sources(spark, folder), n, amount, dt.date(*as_of))


# Keys, versions, hashes and the term index.

def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rental keys in rental_id order, computed without a single-task window."""
    rental = _sources(spark, folder).table("rental").select("rental_id")
    return dense_keys(rental, ["rental_id"], "rental_sk").select("rental_id", "rental_sk")


def scd2_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    stores = wh.sources.table("store").select("store_id")
    return initial_versions(stores, wh.first_payment_date)


def scd2_change_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge today's stores and cities into their versions of the first payment day."""
    return merge_present_state(HistoryWarehouse(spark, folder), Warehouse(spark, folder))


def record_hash(spark: SparkSession, folder: str) -> DataFrame:
    s = _sources(spark, folder)
    places = store_places(s.table("store"), s.table("address"))
    return places.select(
        "store_id", digest("manager_staff_id", "address_id", "city", "country").alias("record_hash")
    )


def film_terms(spark: SparkSession, folder: str) -> DataFrame:
    return term_index(_sources(spark, folder).table("film"))


def films_rented_together(spark: SparkSession, folder: str) -> DataFrame:
    return recommendations.films_rented_together(_sources(spark, folder))


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Store revenue at every level of time, place and category, and read it back."""
    return build.refresh(_store(spark, "cube"), "revenue_cube", reports.revenue_cube(Warehouse(spark, folder)))


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue expected of each film category in July 2022."""
    return forecast.category_demand_forecast(Warehouse(spark, folder), dt.date(2022, 7, 1))


# Streaming: the fact and daily totals kept current from the payment stream.

def _stream_store(spark: SparkSession, folder: str) -> TableStore:
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return _store(spark, f"stream-{tag}")


def _run_fact_stream(spark: SparkSession, folder: str) -> TableStore:
    store = _stream_store(spark, folder)
    query = fact_stream.start_fact_stream(
        spark,
        Warehouse(spark, folder),
        fact_stream.payment_stream(spark, folder),
        store,
        f"{store.root}/_checkpoints/fact",
    )
    query.awaitTermination()
    return TableStore(spark, store.root)


def fact_revenue_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the payment stream to the end of the available files; return the streamed fact."""
    return fact_stream.read_stream_fact(_run_fact_stream(spark, folder))


def v_revenue_daily_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the payment stream to the end of the available files; return its daily totals."""
    return fact_stream.read_daily_totals(_run_fact_stream(spark, folder))


# Dimensions beyond the star schema's four.

def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return extra_dimensions.dim_customer(Warehouse(spark, folder))


def dim_film(spark: SparkSession, folder: str) -> DataFrame:
    return extra_dimensions.dim_film(Warehouse(spark, folder))


def dim_staff(spark: SparkSession, folder: str) -> DataFrame:
    return extra_dimensions.dim_staff(Warehouse(spark, folder))


# Reports added for film and return management.

def revenue_by_film(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.revenue_by_film(_sources(spark, folder))


def film_profitability(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.film_profitability(_sources(spark, folder))


def late_returns(spark: SparkSession, folder: str) -> DataFrame:
    return rentals.late_returns(_sources(spark, folder))


def store_month_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_month_summary(Warehouse(spark, folder))


# Lifetime figures are taken at the end of the export window (2022-08-01 00:00 UTC).
LIFETIME_AT = (2022, 8, 1)


def customer_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    at = dt.datetime(*LIFETIME_AT, tzinfo=dt.timezone.utc)
    return rentals.customer_lifetime(_sources(spark, folder), at)


def store_staff_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_staff_performance(_sources(spark, folder))


def revenue_by_language(spark: SparkSession, folder: str) -> DataFrame:
    return payment_details.revenue_by_language(Warehouse(spark, folder))


def film_category_trend(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.film_category_trend(_sources(spark, folder))
