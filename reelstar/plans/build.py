"""Building, storing and publishing the warehouse.

``build_warehouse`` is the nightly job: it writes the four dimensions, then the fact derived
from the dimensions *as written* (so surrogate keys in the fact are exactly those readers
see) and the payments that the fact leaves out, makes all six current with one commit, runs
the load-time checks on the stored tables, and only when they pass publishes the report views. A rerun, or a rerun after a
stop, leaves one consistent set of tables and no duplicated rows.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstar.functions.keys import discarding_copies, single_task_rows
from reelstar.operators.joins import broadcast_limit
from reelstar.plans import extra_dimensions, fact
from reelstar.plans.history import HistoryWarehouse
from reelstar.plans.payment_details import extended_fact
from reelstar.plans.quality import QualityGateError, check_one_current, quality_gate
from reelstar.plans.quarantine import payments_left_out
from reelstar.plans.views import publish_views
from reelstar.plans.warehouse import DIMENSIONS, Star, Warehouse
from reelstar.schemas import (
    DIM_CATEGORY,
    DIM_DATE,
    DIM_GEOGRAPHY,
    DIM_STORE,
    FACT_COLUMNS,
    FACT_REVENUE,
    MONEY,
    RAW_SCHEMAS,
    SOURCE_KEYS,
    SOURCE_TABLES,
)
from reelstar.session import use_utc
from reelstar.sources.raw import Sources, read_raw, widen_money
from reelstar.sources.tables import TableStore, with_month

SCHEMAS = {
    "dim_date": DIM_DATE,
    "dim_category": DIM_CATEGORY,
    "dim_geography": DIM_GEOGRAPHY,
    "dim_store": DIM_STORE,
}
FACT_TABLE = "fact_revenue"
FACT_MONTH = "payment_month"
LEFT_OUT_TABLE = "payment_quarantine"
FACT_STORED_SCHEMA = T.StructType(FACT_REVENUE.fields + [T.StructField(FACT_MONTH, T.DateType())])


class StoredWarehouse(Star):
    """The warehouse as stored by ``build_warehouse``, with the raw sources beside it."""

    def __init__(
        self, spark: SparkSession, folder: str, store: TableStore, staged: dict[str, str] | None = None
    ):
        use_utc(spark)
        self.spark = spark
        self.sources = Sources(spark, folder)
        self.store = store
        self.staged = staged or {}

    def _read(self, name: str) -> DataFrame:
        """The committed table, or the staged version of it while a build is in progress."""
        if name in self.staged:
            return self.store.read_path(self.staged[name], SCHEMAS[name])
        return self.store.read(name, SCHEMAS[name])

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._read("dim_date")

    @cached_property
    def dim_category(self) -> DataFrame:
        return self._read("dim_category")

    @cached_property
    def dim_geography(self) -> DataFrame:
        return self._read("dim_geography")

    @cached_property
    def dim_store(self) -> DataFrame:
        return self._read("dim_store")

    @cached_property
    def _rows(self) -> dict[str, int]:
        parts = [getattr(self, n).select(F.lit(n).alias("t")) for n in DIMENSIONS]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionAll(p)
        found = {r["t"]: r["n"] for r in union.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
        return {n: found.get(n, 0) for n in DIMENSIONS}

    def dim_rows(self, name: str) -> int:
        return self._rows[name]

    @cached_property
    def fact_revenue(self) -> DataFrame:
        return self.store.read(FACT_TABLE, FACT_STORED_SCHEMA).select(*FACT_COLUMNS)

    @property
    def fact(self) -> DataFrame:
        return self.fact_revenue

    @cached_property
    def left_out(self) -> DataFrame:
        """Payments without a fact row, with the reason."""
        return self.store.read(LEFT_OUT_TABLE)


def laid_out_fact(fact_revenue: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """The fact with its month column, range-partitioned and sorted by month, date and category.

    Range partitioning samples the keys, so a busy month is split over several tasks instead
    of landing in one; ``payment_id`` closes the range key so that even one crowded day and
    category can be split. Each task then writes sorted files for (mostly) one month, which
    keeps Parquet min/max statistics on ``date_id`` and ``category_sk`` tight for slice reads.
    """
    order = [FACT_MONTH, "date_id", "category_sk", "payment_id"]
    dated = with_month(fact_revenue, "date_id", FACT_MONTH)
    # Without an explicit count adaptive execution may merge small neighbouring ranges, so
    # small loads do not write one tiny file per shuffle partition.
    if num_ranges is None:
        spread = dated.repartitionByRange(*order)
    else:
        spread = dated.repartitionByRange(num_ranges, *order)
    return spread.sortWithinPartitions(*order)


def store_fact(store: TableStore, fact_revenue: DataFrame) -> None:
    """Replace the stored fact, partitioned by UTC payment month and sorted for slicing."""
    store.replace(FACT_TABLE, laid_out_fact(fact_revenue), partition_by=(FACT_MONTH,))


def read_fact_slice(
    store: TableStore,
    start: dt.date,
    end: dt.date,
    category_sk: int | None = None,
    store_sk: int | None = None,
    geography_sk: int | None = None,
) -> DataFrame:
    """Stored fact rows with ``start <= date_id < end``, of one category, store or city version if given.

    Only the folders of the months in range are listed and read; the other conditions are
    pushed into the Parquet scan.
    """
    last_month = (end - dt.timedelta(days=1)).replace(day=1)
    rows = (
        store.read(FACT_TABLE, FACT_STORED_SCHEMA)
        .where(F.col(FACT_MONTH).between(F.lit(start.replace(day=1)), F.lit(last_month)))
        .where((F.col("date_id") >= F.lit(start)) & (F.col("date_id") < F.lit(end)))
    )
    for key, value in (("category_sk", category_sk), ("store_sk", store_sk), ("geography_sk", geography_sk)):
        if value is not None:
            rows = rows.where(F.col(key) == F.lit(value))
    return rows.select(*FACT_COLUMNS)


def dimension_tables(built: Warehouse) -> dict[str, DataFrame]:
    """The four dimensions as stored. A dimension whose row bound fits one task is written
    as one file rather than one small file per shuffle partition."""
    limit = single_task_rows(built.spark)
    tables = {}
    for name in DIMENSIONS:
        df = getattr(built, name).select(*SCHEMAS[name].fieldNames())
        tables[name] = df.coalesce(1) if built.dim_rows(name) <= limit else df
    return tables


def build_warehouse(
    spark: SparkSession, folder: str, store: TableStore, publish: bool = True
) -> StoredWarehouse:
    """Build, store, check and publish the star schema of the export in ``folder``.

    Raises ``QualityGateError`` naming the failed checks, after all six tables are written
    and before any view is published.
    """
    with discarding_copies(spark):
        staged = [store.stage(name, df) for name, df in dimension_tables(Warehouse(spark, folder)).items()]
        # The fact is resolved against the dimensions exactly as written.
        pending = StoredWarehouse(spark, folder, store, {name: path for name, _, path in staged})
        numbered = fact.number_fact(fact.resolve_fact(pending.candidates()))
        staged.append(store.stage(FACT_TABLE, laid_out_fact(numbered), partition_by=(FACT_MONTH,)))
        staged.append(store.stage(LEFT_OUT_TABLE, payments_left_out(pending.sources)))
        # One commit record makes all six tables current together: a build that stops before
        # this line leaves the previous tables in place, never a mix.
        store.commit_staged(staged)
    stored = StoredWarehouse(spark, folder, store)
    quality_gate(stored, stored.left_out, store)
    if publish:
        publish_views(spark, folder, store)
    return stored


def build_history(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Build and store the star schema with dated store and city versions; return the stored fact.

    Raises ``QualityGateError``, with no table replaced, if a store or city has two current versions.
    """
    with discarding_copies(spark):
        built = HistoryWarehouse(spark, folder)
        staged = []
        for name in ("dim_date", "dim_category", "dim_geography", "dim_store"):
            table = f"{name}_history" if name in ("dim_geography", "dim_store") else name
            staged.append(store.stage(table, getattr(built, name)))
            # Later steps read the dimension as written instead of deriving it again.
            setattr(built, name, store.read_path(staged[-1][2], SCHEMAS[name]))
        outcomes = check_one_current(built).collect()
        if not all(r["passed"] for r in outcomes):
            raise QualityGateError(outcomes)
        staged.append(store.stage(FACT_TABLE, laid_out_fact(built.fact_revenue), partition_by=(FACT_MONTH,)))
        store.commit_staged(staged)
    return store.read(FACT_TABLE, FACT_STORED_SCHEMA).select(*FACT_COLUMNS)


def build_extended(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Store the customer, film and staff dimensions and the fact linked to them; return that fact."""
    with discarding_copies(spark):
        built = Warehouse(spark, folder)
        staged, dimensions = [], {}
        for name in ("dim_customer", "dim_film", "dim_staff"):
            derived = getattr(extra_dimensions, name)(built)
            staged.append(store.stage(name, derived))
            dimensions[name] = store.read_path(staged[-1][2], derived.schema)
        linked = extended_fact(built, dimensions)
        staged.append(store.stage("extended_fact", linked))
        store.commit_staged(staged)
    return store.read("extended_fact", linked.schema)


def load_sources(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Store each raw file as a typed source table, one row per source key.

    Returns (table_name, rows_read, rows_stored). Values are kept as delivered, except that
    money is widened to ``decimal(10,2)``; only exact replays are dropped.
    """
    sources = Sources(spark, folder)
    read = sources.row_counts(*SOURCE_TABLES)
    for table in SOURCE_TABLES:
        typed = widen_money(read_raw(spark, folder, table))
        store.replace(table, typed.dropDuplicates(list(SOURCE_KEYS[table])))
    parts = [store.read(t).select(F.lit(t).alias("table_name")) for t in SOURCE_TABLES]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionAll(p)
    stored = union.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_stored"))
    counts = spark.createDataFrame(
        [(t, read[t]) for t in SOURCE_TABLES], "table_name string, rows_read bigint"
    )
    return counts.join(stored, "table_name", "left").select(
        "table_name", "rows_read", F.coalesce("rows_stored", F.lit(0)).cast("long").alias("rows_stored")
    )


PAYMENT_MONTHS_SCHEMA = T.StructType(
    [T.StructField(f.name, MONEY if f.name == "amount" else f.dataType) for f in RAW_SCHEMAS["payment"].fields]
    + [T.StructField("payment_month", T.DateType())]
)


def store_payment_months(store: TableStore, payment: DataFrame) -> None:
    """Store payments (one per source key) partitioned by the first day of their UTC month.

    Tasks hold ranges of month and id, so each writes one or two months, and a month that is too
    large for one task is spread over several.
    """
    rows = payment.withColumn("payment_month", F.trunc(F.to_date("payment_date"), "month"))
    store.replace("payment", rows.repartitionByRange("payment_month", "payment_id"), partition_by=("payment_month",))


def read_payment_months(store: TableStore, start: dt.date, end: dt.date) -> DataFrame:
    """Stored payments with ``start <= payment_date < end`` (UTC), reading only months in range."""
    lo = dt.datetime.combine(start, dt.time(), tzinfo=dt.timezone.utc)
    hi = dt.datetime.combine(end, dt.time(), tzinfo=dt.timezone.utc)
    last_month = (end - dt.timedelta(days=1)).replace(day=1)
    return (
        store.read("payment", PAYMENT_MONTHS_SCHEMA)
        .where(F.col("payment_month").between(F.lit(start.replace(day=1)), F.lit(last_month)))
        .where((F.col("payment_date") >= F.lit(lo)) & (F.col("payment_date") < F.lit(hi)))
    )


def append_new_facts(store: TableStore, candidates: DataFrame) -> DataFrame:
    """Append the fact rows of payments not yet stored, then return the stored fact.

    A candidate is added only if its payment_id is not in the stored fact; among a batch's
    candidates of one payment_id the earliest (``fact.CHOICE_ORDER``) wins. New rows are
    numbered after the stored maximum ``revenue_id`` in payment_id order. Stored rows never
    change, and a rerun (also after a stop) adds nothing.
    """
    spark = candidates.sparkSession
    target = store.read(FACT_TABLE, FACT_STORED_SCHEMA)
    top = target.agg(F.max("revenue_id").alias("m")).first()["m"] or 0
    # Resolved first, the batch is shuffled once, by payment_id: later steps find it dealt out that way.
    batch = fact.resolve_fact(candidates).persist()
    try:
        rows, known = batch.count(), target.select("payment_id")
        if rows <= broadcast_limit(spark):
            # A small batch's ids are broadcast to the stored fact, which is then scanned but not shuffled.
            known = known.join(F.broadcast(batch.select("payment_id")), "payment_id", "left_semi")
        fresh = batch.join(known, "payment_id", "left_anti")
        with discarding_copies(spark):
            new_rows = fact.number_fact(fresh, start=top + 1)
            store.append(FACT_TABLE, laid_out_fact(new_rows), partition_by=(FACT_MONTH,))
    finally:
        batch.unpersist()
    return store.read(FACT_TABLE, FACT_STORED_SCHEMA).select(*FACT_COLUMNS)


def refresh(store: TableStore, table: str, df: DataFrame) -> DataFrame:
    """Full refresh: replace ``table`` with ``df`` atomically and read it back."""
    store.replace(table, df)
    return store.read(table, df.schema)
