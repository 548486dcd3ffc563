"""Keeping the stored warehouse up to date from deliveries of payments.

Each delivery is applied once and as a whole. Its fact rows, new calendar days and payments set
aside are appended, and its sales are added to the stored totals by film category; payments of
earlier deliveries are not read again. Everything is written and checked before one commit makes it
visible, so a delivery that fails a check, or a run that stops, leaves the warehouse as it was.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.functions.keys import discarding_copies, written_copy
from reelstar.operators.joins import matching
from reelstar.plans import fact
from reelstar.plans.build import (
    FACT_MONTH, FACT_STORED_SCHEMA, FACT_TABLE, LEFT_OUT_TABLE, SCHEMAS, StoredWarehouse, dimension_tables, laid_out_fact,
)
from reelstar.plans.catalog import sales_by_film_category
from reelstar.plans.dimensions import build_dim_date
from reelstar.plans.quality import CHECK_SCHEMA, QualityGateError, load_checks
from reelstar.plans.quarantine import payments_left_out
from reelstar.plans.warehouse import Warehouse
from reelstar.session import shared_dir
from reelstar.sources.raw import Sources, collapse_replays, widen_money
from reelstar.sources.tables import TableStore

SALES_TABLE, DELIVERIES, CHECKS = "rental_by_category", "deliveries", "quality_checks"
LEFT_OUT = "payment_id long, payment_date timestamp, amount decimal(10,2), reason string"
SALES = "category string, total_sales decimal(20,2)"
DELIVERY = "delivery string, delivered long, added long, set_aside long, revenue decimal(20,2), category_sales decimal(20,2)"


def _begin(spark: SparkSession, sources: Sources, store: TableStore) -> None:
    """Store the dimensions, valid from the first delivered payment on, and all other tables empty."""
    built = Warehouse(spark, sources.folder)
    built.sources = sources
    tables = dimension_tables(built)
    staged = [store.stage(name, df.limit(0) if name == "dim_date" else df) for name, df in tables.items()]
    staged.append(store.stage(FACT_TABLE, spark.createDataFrame([], FACT_STORED_SCHEMA), partition_by=(FACT_MONTH,)))
    empty = {LEFT_OUT_TABLE: LEFT_OUT, SALES_TABLE: SALES, DELIVERIES: DELIVERY, CHECKS: CHECK_SCHEMA}
    staged += [store.stage(name, spark.createDataFrame([], schema)) for name, schema in empty.items()]
    store.commit_staged(staged)


def _delivered(sources: Sources, payments: DataFrame) -> Sources:
    """``sources`` with the payments of one delivery and only the rentals that they are for, both written once.

    All later steps read these copies, so that their cost follows the delivery and not the source tables.
    """
    landed = written_copy(collapse_replays(widen_money(payments), "payment"))
    rental = sources.table("rental").select("rental_id", "inventory_id")
    return sources.with_payments(landed, written_copy(matching(rental, landed.select("rental_id"), landed.count())))


def _new_days(spark: SparkSession, known: DataFrame, sources: Sources) -> DataFrame:
    """Calendar days that the delivery adds, so that the calendar stays without gaps."""
    dates = [*known.agg(F.min("date_id"), F.max("date_id")).first(), *sources.payment_dates()]
    dates = [date for date in dates if date is not None]
    return build_dim_date(spark, min(dates, default=None), max(dates, default=None)).join(known, "date_id", "left_anti")


def apply_delivery(spark: SparkSession, folder: str, store: TableStore, payments: DataFrame, delivery: str) -> None:
    """Add the payments of one delivery to the warehouse in ``store``; a delivery already applied changes nothing.

    Deliveries come in the order of their payment dates. ``folder`` holds the other source tables. A
    payment whose id is already in the fact is set aside as re-posted. Raises ``QualityGateError``
    naming the failed checks, with no table changed.
    """
    shared_dir(spark)
    if store.exists(DELIVERIES) and store.has_segment(DELIVERIES, delivery):
        return
    with discarding_copies(spark):
        _apply(spark, store, _delivered(Sources(spark, folder), payments), delivery)


def _apply(spark: SparkSession, store: TableStore, sources: Sources, delivery: str) -> None:
    if not store.exists(DELIVERIES):
        _begin(spark, sources, store)
    star = StoredWarehouse(spark, sources.folder, store)
    star.sources = sources
    stored = star.fact_revenue
    days = _new_days(spark, star.dim_date, sources)
    star.dim_date = star.dim_date.unionByName(days)

    delivered = sources.row_counts("payment")["payment"]
    known = written_copy(matching(stored.select("payment_id"), sources.payment.select("payment_id"), delivered))
    top = stored.agg(F.max("revenue_id")).first()[0] or 0
    fresh = fact.number_fact(fact.resolve_fact(star.candidates()).join(known, "payment_id", "left_anti"), start=top + 1)
    faulty = written_copy(payments_left_out(sources))
    reposted = (
        sources.payment.join(known, "payment_id", "left_semi")
        .join(faulty, ["payment_id", "payment_date"], "left_anti")
        .select("payment_id", "payment_date", "amount", F.lit("reposted").alias("reason"))
    )
    appended = [
        store.stage_append(FACT_TABLE, laid_out_fact(fresh), delivery, (FACT_MONTH,)),
        store.stage_append(LEFT_OUT_TABLE, faulty.unionByName(reposted), delivery),
        store.stage_append("dim_date", days.select(*SCHEMAS["dim_date"].fieldNames()).coalesce(1), delivery),
    ]
    added = store.read_path(appended[0][3], FACT_STORED_SCHEMA)
    set_aside = store.read_path(appended[1][3], spark.createDataFrame([], LEFT_OUT).schema)
    star.fact_revenue = added
    outcomes = [
        # A delivery may consist of known payments only, as long as the fact itself has rows.
        (check, 0, True) if check == "check_not_empty" and top else (check, violations, passed)
        for check, violations, passed in load_checks(star, set_aside)
    ]
    checks = spark.createDataFrame(outcomes, CHECK_SCHEMA).coalesce(1)
    if not all(passed for *_, passed in outcomes):
        store.replace(CHECKS, checks)
        raise QualityGateError(checks.collect())

    sales = store.stage(SALES_TABLE, (
        store.read(SALES_TABLE).unionByName(sales_by_film_category(sources))
        .groupBy("category").agg(F.sum("total_sales").cast("decimal(20,2)").alias("total_sales")).coalesce(1)
    ))
    zero = Decimal("0.00")
    rows, revenue = added.agg(F.count("*"), F.sum("revenue_amount")).first()
    total = store.read_path(sales[2]).agg(F.sum("total_sales")).first()[0]
    aside = set_aside.count()
    line = (delivery, delivered, rows, aside, revenue or zero, total or zero)
    appended.append(store.stage_append(DELIVERIES, spark.createDataFrame([line], DELIVERY).coalesce(1), delivery))
    store.commit_appends(appended, [sales, store.stage(CHECKS, checks)])


def delivery_report(store: TableStore) -> DataFrame:
    """One row for each applied delivery, with the fact's revenue and the category sales after it.

    ``delivered`` counts payments, exact repeats once; each was either ``added`` or ``set_aside``.
    """
    lines = store.read(DELIVERIES)
    earlier = lines.select(F.col("delivery").alias("earlier"), F.col("revenue").alias("gained"))
    totals = lines.join(F.broadcast(earlier), F.col("earlier") <= F.col("delivery")).groupBy("delivery").agg(
        F.sum("gained").cast("decimal(20,2)").alias("total_revenue")
    )
    return lines.join(totals, "delivery").select("delivery", "delivered", "added", "set_aside", "total_revenue", "category_sales")
