"""Store and place versions from the recorded changes, and the fact resolved against them.

The plain star schema knows only today's stores and cities. Here every change on record opens
a version, so a payment stays credited to the store and city as they were on its day.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.functions.calendar import OPEN_END
from reelstar.functions.hashing import record_hash
from reelstar.functions.keys import dense_keys
from reelstar.operators.joins import small
from reelstar.operators.scd2 import close_and_open, initial_versions
from reelstar.plans.dimensions import cities
from reelstar.plans.warehouse import Warehouse
from reelstar.schemas import DIM_GEOGRAPHY, DIM_STORE


def dated_states(
    changes: DataFrame, present: DataFrame, key: str, columns: list[str], first_day: dt.date | None
) -> DataFrame:
    """The state of every ``key`` in ``present`` from ``first_day`` on, one row per dated change.

    Of several changes on one day the one recorded last counts. The first known state also holds
    before its date; a key without changes keeps its present values throughout. Without a
    ``first_day`` (no payments) there are no days, and no rows.
    """
    last_recorded = F.max_by(F.struct(*columns), F.struct("recorded_at", "change_id")).alias("state")
    changed = (
        changes.join(present.select(key), key, "left_semi")
        .groupBy(key, "effective_date").agg(last_recorded)
    )
    start = F.lit(first_day).cast("date")
    unchanged = present.join(changes.select(key), key, "left_anti").select(
        key, start.alias("effective_date"), F.struct(*columns).alias("state")
    )
    in_order = Window.partitionBy(key).orderBy("effective_date")
    until = F.date_sub(F.lead("effective_date").over(in_order), 1)
    is_first = F.row_number().over(in_order) == 1
    return (
        changed.unionByName(unchanged)
        .select(
            key, "state.*",
            F.when(is_first, start).otherwise(F.greatest("effective_date", start)).alias("effective_from"),
            F.coalesce(until, F.lit(OPEN_END).cast("date")).alias("effective_to"),
        )
        .where(F.col("effective_to") >= start)
    )


def merge_equal_runs(spells: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """Join adjoining spells of a key that agree in ``tracked`` into one version.

    Other columns keep their value on the version's first day. A gap between two spells, or a
    different spell between them, separates versions.
    """
    in_order = Window.partitionBy(key).orderBy("effective_from")
    same = F.lit(True)
    for column in tracked:
        same = same & F.col(column).eqNullSafe(F.lag(column).over(in_order))
    adjoining = F.date_add(F.lag("effective_to").over(in_order), 1) == F.col("effective_from")
    opens = F.when(F.coalesce(same & adjoining, F.lit(False)), 0).otherwise(1)
    attributes = [c for c in spells.columns if c not in (key, "effective_from", "effective_to")]
    return (
        spells.withColumn("_opens", opens)
        .withColumn("_run", F.sum("_opens").over(in_order))
        .groupBy(key, "_run")
        .agg(
            F.min_by(F.struct(*attributes), "effective_from").alias("state"),
            F.min("effective_from").alias("effective_from"),
            F.max("effective_to").alias("effective_to"),
        )
        .select(
            key, "state.*", "effective_from", "effective_to",
            (F.col("effective_to") == F.lit(OPEN_END).cast("date")).alias("is_current"),
            record_hash(*[f"state.{c}" for c in tracked]).alias("record_hash"),
        )
    )


def overlapping(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Pairs of spells of one ``key`` that share days, with the days they share.

    Both sides hold ``effective_from`` and ``effective_to``.
    """
    other = right.withColumnsRenamed({"effective_from": "_from", "effective_to": "_to"})
    return (
        left.join(other, key)
        .where((F.col("effective_from") <= F.col("_to")) & (F.col("_from") <= F.col("effective_to")))
        .withColumns(
            {
                "effective_from": F.greatest("effective_from", "_from"),
                "effective_to": F.least("effective_to", "_to"),
            }
        )
        .drop("_from", "_to")
    )


class HistoryWarehouse(Warehouse):
    """The star schema with every dated version of stores and cities.

    The number of versions is bounded by the recorded changes; the dimensions are counted before
    they are broadcast.
    """

    def dim_rows(self, name: str) -> int:
        if name not in ("dim_geography", "dim_store"):
            return super().dim_rows(name)
        if name not in self._exact_rows:
            self._exact_rows[name] = getattr(self, name).count()
        return self._exact_rows[name]

    def _version_bound(self, *tables: str) -> int:
        """Upper bound on the versions that rows and changes of ``tables`` can open."""
        return sum(self.sources.row_counts(*tables).values())

    @cached_property
    def dim_geography(self) -> DataFrame:
        """Cities by name and country, numbered by city, then date."""
        s = self.sources
        names = ["city", "country_id", "country"]
        states = dated_states(s.table("city_change"), cities(s.table("address")), "city_id", names, self.first_payment_date)
        keyed = dense_keys(
            merge_equal_runs(states, "city_id", ["city", "country"]), ["city_id", "effective_from"],
            "geography_sk", rows_bound=self._version_bound("address", "city_change"),
        )
        return keyed.select(*DIM_GEOGRAPHY.fieldNames())

    @cached_property
    def dim_store(self) -> DataFrame:
        """Stores by manager, address and place; a renamed city opens a version of its stores."""
        s = self.sources
        states = dated_states(
            s.table("store_change"), s.table("store"), "store_id", ["manager_staff_id", "address_id"],
            self.first_payment_date,
        ).join(s.table("address").select("address_id", "city_id"), "address_id")
        places = self.dim_geography.select(
            "city_id", "city", "country_id", "country", "effective_from", "effective_to"
        )
        versions = merge_equal_runs(
            overlapping(states, places, "city_id"), "store_id",
            ["manager_staff_id", "address_id", "city", "country"],
        )
        # Numbered without a row bound: a change of a city can open a version of many stores.
        keyed = dense_keys(versions, ["store_id", "effective_from"], "store_sk")
        return keyed.select(*DIM_STORE.fieldNames())

    def staff_place(self) -> DataFrame:
        """The store and city version of every staff member's store, by the days they hold."""
        s = self.sources
        posts = dated_states(
            s.table("staff_change"), s.table("staff"), "staff_id", ["store_id"], self.first_payment_date
        )
        stores = self.dim_store.select("store_id", "store_sk", "city_id", "effective_from", "effective_to")
        towns = self.dim_geography.select("city_id", "geography_sk", "effective_from", "effective_to")
        placed = overlapping(overlapping(posts, stores, "store_id"), towns, "city_id")
        return small(
            placed.select(
                "staff_id", "store_sk", "geography_sk",
                F.col("effective_from").alias("store_from"), F.col("effective_to").alias("store_to"),
                F.col("effective_from").alias("geo_from"), F.col("effective_to").alias("geo_to"),
            )
        )


def merge_present_state(history: HistoryWarehouse, present: Warehouse) -> DataFrame:
    """Store and city versions after merging today's sources into the state of the first payment day.

    Changed stores and cities get their old version closed on the last payment day and a new one
    from the day after. Both dimensions are returned in one table: ``dimension``, ``version_sk``,
    ``natural_id``, the place, the manager (null for cities) and the validity columns. Without
    payments there are no versions to merge into, and no rows.
    """
    first, last = present.payment_range
    merged = []
    for name, natural, key in (("dim_geography", "city_id", "geography_sk"), ("dim_store", "store_id", "store_sk")):
        versions = getattr(history, name)
        if first is None:
            merged.append(versions.withColumns({"dimension": F.lit(name), "natural_id": F.col(natural)}))
            continue
        bound = present.source_bound(name)
        opening = initial_versions(versions.where(F.col("effective_from") == F.lit(first)).drop(key), first)
        today = getattr(present, name).drop(key, "effective_from", "effective_to", "is_current")
        merged.append(
            close_and_open(
                dense_keys(opening, [natural], key, rows_bound=bound), today, natural,
                last + dt.timedelta(days=1), key, rows_bound=bound,
            ).withColumns({"dimension": F.lit(name), "natural_id": F.col(natural)})
        )
    places, stores = merged
    shared = ["natural_id", "city", "country"]
    validity = ["effective_from", "effective_to", "is_current", "record_hash"]
    return places.select(
        "dimension", F.col("geography_sk").alias("version_sk"), *shared,
        F.lit(None).cast("long").alias("manager_staff_id"), *validity,
    ).unionByName(
        stores.select("dimension", F.col("store_sk").alias("version_sk"), *shared, "manager_staff_id", *validity)
    )
