"""The fact stored so that one store or one city can be read without the rest.

Within each month, rows are ordered along a Z-curve over their store and city: both keys are first
turned into shares of all rows, then the bits of both shares are interleaved. Every file so covers a
small range of stores and of cities, whichever of the two a reader asks for, and a large store fills
files of its own. A second, small table holds the least and greatest keys of every file. A slice is
looked up there, and only the files that can hold its rows are opened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstar.operators.joins import join_small
from reelstar.schemas import FACT_COLUMNS, FACT_REVENUE
from reelstar.session import shared_dir
from reelstar.sources.tables import TableStore, with_month

TABLE, FILES = "fact_by_place", "fact_by_place_files"
MONTH = "payment_month"
KEYS = ("store_sk", "geography_sk")
STORED = T.StructType([*FACT_REVENUE.fields, T.StructField(MONTH, T.DateType())])
#: Bits of each key's share of the rows: shares are told apart to 1/1024.
BITS = 10
#: Fewest ranges that the rows are dealt to; a session with more shuffle partitions uses those.
FEWEST_RANGES = 128


def _interleaved(first: Column, second: Column) -> Column:
    """The bits of two shares, taken in turn, highest first."""
    bit = lambda share, place: F.shiftright(share, place).bitwiseAND(1)
    value = F.lit(0)
    for place in range(BITS):
        value += F.shiftleft(bit(first, place), 2 * place + 1) + F.shiftleft(bit(second, place), 2 * place)
    return value


def along_curve(fact: DataFrame) -> DataFrame:
    """The fact with its month, dealt to ranges of month and place on the curve."""
    shared_dir(fact.sparkSession)
    counts = fact.groupBy(*KEYS).count().checkpoint()  # a row for each store version and city
    placed = with_month(fact, "date_id", MONTH)
    for key in KEYS:
        rows = counts.groupBy(key).agg(F.sum("count").alias("rows"))
        before = F.sum("rows").over(Window.orderBy(key)) - F.col("rows")
        share = F.floor(before * ((1 << BITS) - 1) / F.sum("rows").over(Window.partitionBy())).cast("int")
        placed = join_small(placed, rows.select(key, share.alias(f"{key}_share")), key)
    order = [MONTH, "place", *KEYS, "payment_id"]
    ranges = max(FEWEST_RANGES, int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = placed.withColumn("place", _interleaved(*[F.col(f"{key}_share") for key in KEYS]))
    return placed.repartitionByRange(ranges, *order).sortWithinPartitions(*order).select(*FACT_COLUMNS, MONTH)


def store_by_place(store: TableStore, fact: DataFrame) -> None:
    """Replace the stored fact and its table of files together."""
    staged = store.stage(TABLE, along_curve(fact), partition_by=(MONTH,))
    ranges = [edge(key).alias(f"{name}_{key}") for key in KEYS for name, edge in (("least", F.min), ("greatest", F.max))]
    files = store.read_path(staged[2], STORED).groupBy(MONTH, F.col("_metadata.file_name").alias("file")).agg(*ranges)
    store.commit_staged([staged, store.stage(FILES, files.coalesce(1))])


def stored_files(store: TableStore) -> DataFrame:
    """Every file of the stored fact: its month, name, and least and greatest keys."""
    return store.read(FILES)


def read_place(
    store: TableStore, store_sk: int | None = None, geography_sk: int | None = None, month: dt.date | None = None
) -> DataFrame:
    """Stored fact rows of one store version, city version or month, or of any combination of them."""
    files, wanted = stored_files(store), F.lit(True)
    for key, value in zip(KEYS, (store_sk, geography_sk)):
        if value is not None:
            files = files.where(F.lit(value).between(F.col(f"least_{key}"), F.col(f"greatest_{key}")))
            wanted &= F.col(key) == value
    if month is not None:
        files = files.where(F.col(MONTH) == F.lit(month))
    (root,) = store.current(TABLE)[1]
    paths = [f"{root}/{MONTH}={row[MONTH]}/{row.file}" for row in files.select(MONTH, "file").collect()]
    if not paths:
        return store.spark.createDataFrame([], FACT_REVENUE)
    reader = store.spark.read.schema(STORED).option("basePath", root)
    return reader.parquet(*paths).where(wanted).select(*FACT_COLUMNS)
