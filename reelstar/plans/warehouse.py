"""The star schema of one export, built lazily on first use.

``Warehouse`` derives the four dimensions and the fact from a folder of raw source files.
Every dimension comes with a proven upper bound on its rows (the delivered row count of the
source it is derived from, all counted in one metadata-only job), which decides both how its
surrogate keys are numbered and whether reports broadcast it. ``StoredWarehouse``
(``reelstar.plans.build``) offers the same attributes over tables a build has stored.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelstar.operators.joins import broadcast_limit, small
from reelstar.plans import dimensions, fact
from reelstar.session import use_utc
from reelstar.sources.raw import Sources

DIMENSIONS = ("dim_date", "dim_category", "dim_geography", "dim_store")


class Star:
    """Fact and dimension accessors shared by the built and the stored warehouse."""

    spark: SparkSession
    sources: Sources

    def dim_rows(self, name: str) -> int:
        """An upper bound on the rows of dimension ``name``."""
        raise NotImplementedError

    def star_dim(self, name: str) -> DataFrame:
        """A dimension marked for broadcast when its row bound allows it."""
        return small(getattr(self, name), self.dim_rows(name))

    def staff_place(self) -> DataFrame:
        """Store and city versions per staff member, marked for broadcast when bounded small."""
        s = self.sources
        places = fact.staff_places(
            s.table("staff"), s.table("store"), s.table("address"),
            self.star_dim("dim_store"), self.star_dim("dim_geography"),
        )
        # With several versions per key a staff member can match several (store, city)
        # pairs, so the pairs are counted rather than bounded by the staff count.
        return small(places)

    def rental_category(self) -> DataFrame:
        s = self.sources
        return fact.rental_categories(
            s.table("rental"), s.table("inventory"), s.table("film_category"),
            self.star_dim("dim_category"),
        )

    def candidates(self, payment: DataFrame | None = None) -> DataFrame:
        """Fact candidates of ``payment`` rows (all delivered rows by default)."""
        pay = self.sources.raw("payment") if payment is None else payment
        return fact.fact_candidates(
            pay, self.rental_category(), self.staff_place(), self.dim_date,
            self.dim_rows("dim_date"),
        )


class Warehouse(Star):
    """Dimensions and fact derived from the raw files in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        self.spark = spark
        self.folder = folder
        self.sources = Sources(spark, folder)

    @cached_property
    def source_rows(self) -> dict[str, int]:
        return self.sources.row_counts("category", "address", "store", "staff", "payment")

    @cached_property
    def payment_range(self):
        """Earliest and latest UTC payment date, from the same job as the row counts."""
        self.source_rows
        return self.sources.payment_dates()

    @property
    def first_payment_date(self):
        return self.payment_range[0]

    def source_bound(self, name: str) -> int:
        """Upper bound on a dimension's rows from its source's delivered row count."""
        if name == "dim_date":
            lo, hi = self.payment_range
            return 0 if lo is None else (hi - lo).days + 1
        source = {"dim_category": "category", "dim_geography": "address", "dim_store": "store"}[name]
        return self.source_rows[source]

    @cached_property
    def _exact_rows(self) -> dict[str, int]:
        return {}

    def dim_rows(self, name: str) -> int:
        """The source bound when it already proves the dimension broadcastable, otherwise the
        dimension's exact row count (cities, for one, are far fewer than addresses)."""
        bound = self.source_bound(name)
        if bound <= broadcast_limit(self.spark):
            return bound
        if name not in self._exact_rows:
            self._exact_rows[name] = getattr(self, name).count()
        return self._exact_rows[name]

    def staff_place(self) -> DataFrame:
        """Store and city versions per staff member. The store dimension built here comes
        from the same store and address rows, so its city_id is the store's address city."""
        places = fact.staff_places_from_versions(
            self.sources.table("staff"), self.star_dim("dim_store"), self.star_dim("dim_geography")
        )
        # One version per key here, so each staff member matches at most one pair.
        return small(places, self.source_rows["staff"])

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.build_dim_date(self.spark, *self.payment_range)

    @cached_property
    def dim_category(self) -> DataFrame:
        return dimensions.build_dim_category(
            self.sources.table("category"), self.source_bound("dim_category")
        )

    @cached_property
    def dim_geography(self) -> DataFrame:
        return dimensions.build_dim_geography(
            self.sources.table("address"), self.first_payment_date, self.source_bound("dim_geography")
        )

    @cached_property
    def dim_store(self) -> DataFrame:
        return dimensions.build_dim_store(
            self.sources.table("store"), self.sources.table("address"), self.first_payment_date,
            self.source_bound("dim_store"),
        )

    @cached_property
    def fact(self) -> DataFrame:
        """The fact without ``revenue_id``: what every report reads."""
        return fact.resolve_fact(self.candidates())

    @cached_property
    def fact_revenue(self) -> DataFrame:
        """The fact with ``revenue_id`` numbered in ``payment_id`` order."""
        return fact.number_fact(self.fact)
