"""Reading the raw export files.

Each table is one Parquet file (or folder) named after the table inside a source folder.
Reads always pass the declared schema; Catalyst then prunes columns and pushes filters
into the Parquet scan, so a job that needs two payment columns reads only those two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstar.schemas import MONEY, RAW_SCHEMAS, SIDE_SCHEMAS, SOURCE_KEYS


def source_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Every row of a delivered file, repeats included, in its declared schema."""
    schema = RAW_SCHEMAS[table] if table in RAW_SCHEMAS else SIDE_SCHEMAS[table]
    return spark.read.schema(schema).parquet(source_path(folder, table))


def widen_money(df: DataFrame) -> DataFrame:
    """Cast every two-place decimal narrower than ``decimal(10,2)`` up to it; values are unchanged."""
    cols = []
    for field in df.schema.fields:
        dtype = field.dataType
        if isinstance(dtype, T.DecimalType) and dtype.scale == 2 and dtype.precision < 10:
            cols.append(F.col(field.name).cast(MONEY).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def scan_payment(spark: SparkSession, folder: str) -> DataFrame:
    """The payment file row for row, with ``amount`` widened to ``decimal(10,2)``."""
    return widen_money(read_raw(spark, folder, "payment"))


def collapse_replays(df: DataFrame, table: str) -> DataFrame:
    """One row per source key.

    Rows that agree on the source key agree on every column (replayed deliveries), so keeping
    any one of them is exact. ``dropDuplicates`` plans as a hash aggregate with a map-side
    partial step: copies collapse before the shuffle, so a key delivered many times costs one
    row of shuffle per task.
    """
    return df.dropDuplicates(list(SOURCE_KEYS[table]))


class Sources:
    """Lazy, typed access to the twelve source tables of one export folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._counts: dict[str, int] = {}
        self._payment_range = None
        self._raw: dict[str, DataFrame] = {}
        self._tables: dict[str, DataFrame] = {}

    def row_counts(self, *tables: str) -> dict[str, int]:
        """Delivered row counts of ``tables``, from one job.

        Only Parquet metadata is read, except that when ``payment`` is among the tables the
        same job also finds the earliest and latest payment date in the session time zone
        (one column scanned), which ``payment_dates`` then returns without another job.
        """
        missing = [t for t in tables if t not in self._counts]
        if missing:
            parts = []
            for t in missing:
                stamp = F.col("payment_date") if t == "payment" else F.lit(None).cast("timestamp")
                parts.append(read_raw(self.spark, self.folder, t).select(F.lit(t).alias("t"), stamp.alias("ts")))
            union = parts[0]
            for part in parts[1:]:
                union = union.unionAll(part)
            rows = union.groupBy("t").agg(
                F.count(F.lit(1)).alias("n"),
                F.to_date(F.min("ts")).alias("lo"),
                F.to_date(F.max("ts")).alias("hi"),
            ).collect()
            found = {r["t"]: r for r in rows}
            for t in missing:
                self._counts[t] = found[t]["n"] if t in found else 0
            if "payment" in missing:
                row = found.get("payment")
                self._payment_range = (row["lo"], row["hi"]) if row is not None else (None, None)
        return {t: self._counts[t] for t in tables}

    def with_payments(self, payments: DataFrame, rental: DataFrame) -> Sources:
        """The same tables with other payments, one row per source key, and the rentals that these are for."""
        other = Sources(self.spark, self.folder)
        for table, df in (("payment", payments), ("rental", rental)):
            other._raw[table] = other._tables[table] = df
        found = payments.agg(F.count("*"), F.to_date(F.min("payment_date")), F.to_date(F.max("payment_date"))).first()
        other._counts["payment"], other._payment_range = found[0], tuple(found[1:])
        return other

    def payment_dates(self):
        """Earliest and latest delivered payment date (None for an empty table)."""
        if self._payment_range is None:
            self.row_counts("payment")
        return self._payment_range

    def raw(self, table: str) -> DataFrame:
        """Rows as delivered, repeats included. One DataFrame per table and instance, so
        the file is listed once however many joins use it."""
        if table not in self._raw:
            df = read_raw(self.spark, self.folder, table)
            self._raw[table] = widen_money(df) if table == "payment" else df
        return self._raw[table]

    def table(self, table: str) -> DataFrame:
        """Rows with replays collapsed to one per source key (only payment is delivered with
        replays; the other tables hold each source key once)."""
        if table not in self._tables:
            df = self.raw(table)
            self._tables[table] = collapse_replays(df, table) if table == "payment" else df
        return self._tables[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table in RAW_SCHEMAS:
            return self.table(table)
        raise AttributeError(table)
