"""Dense surrogate keys that scale with the table.

A key numbered by ``row_number()`` over an unpartitioned window moves the whole table into
one task. Instead the rows are range-partitioned on the natural key (Spark samples the key
to pick balanced bounds, so a crowded key range is split across tasks), sorted within each
range, and given their position inside the range. The ranged rows are written once as
Parquet to the shared checkpoint folder, so positions are fixed and lineage is cut; the
per-range row counts (read from that one column), one small row per range, give each range
its offset. Key = offset + position + 1.

The result depends only on the key order: neither the input's split, order nor a rerun
changes it.

When the caller can prove the table small (an upper bound on its rows, such as the row
count of the source it was derived from, at most ``reelstar.denseKeys.singleTaskMaxRows``,
default 500,000), the keys come from ``row_number()`` over one sorted window instead: one
task over a bounded input, no checkpoint.

Jobs that store keyed rows wrap the work in ``discarding_copies``, so that nothing but the stored
table stays behind. ``written_copy`` keeps other intermediate rows the same way.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstar.session import shared_dir

DEFAULT_SINGLE_TASK_ROWS = 500_000

_copies: ContextVar[list[str] | None] = ContextVar("dense_key_copies", default=None)

_PART = "_range_part"
_POS = "_range_pos"


def single_task_rows(spark) -> int:
    """Largest proven row count handled in one task (``reelstar.denseKeys.singleTaskMaxRows``)."""
    return int(spark.conf.get("reelstar.denseKeys.singleTaskMaxRows", str(DEFAULT_SINGLE_TASK_ROWS)))


@contextmanager
def discarding_copies(spark: SparkSession) -> Iterator[None]:
    """Remove the copies that ``written_copy`` and ``dense_keys`` write inside the block when the block ends.

    DataFrames that read them must have been stored by then.
    """
    written: list[str] = []
    outer = _copies.set(written)
    try:
        yield
    finally:
        _copies.reset(outer)
        for folder in written:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def written_copy(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read from there: its rows are fixed and its lineage is cut."""
    spark = df.sparkSession
    folder = f"{shared_dir(spark).rstrip('/')}/reelstar-copy-{uuid.uuid4().hex}"
    if (written := _copies.get()) is not None:
        written.append(folder)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def dense_keys(
    df: DataFrame,
    order_by: list[str] | tuple[str, ...],
    key_name: str,
    start: int = 1,
    num_ranges: int | None = None,
    rows_bound: int | None = None,
) -> DataFrame:
    """Add ``key_name`` numbering rows densely from ``start`` in ascending ``order_by`` order.

    ``order_by`` must identify rows uniquely for the numbering to be deterministic.
    ``rows_bound`` is an optional proven upper bound on the number of rows.
    """
    spark = df.sparkSession
    if rows_bound is not None and rows_bound <= single_task_rows(spark):
        order = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
        return df.withColumn(key_name, (F.row_number().over(order) + F.lit(start - 1)).cast("long"))
    order_cols = [F.col(c).asc_nulls_first() for c in order_by]
    # Without an explicit count the range exchange has shuffle.partitions ranges, and adaptive
    # execution may merge neighbouring small ones; merged ranges stay in key order, so the
    # partition index still orders the ranges.
    if num_ranges is None:
        spread = df.repartitionByRange(*order_cols)
    else:
        spread = df.repartitionByRange(num_ranges, *order_cols)
    ranged = (
        spread
        .sortWithinPartitions(*order_cols)
        .withColumn(_PART, F.spark_partition_id())
        # monotonically_increasing_id puts the partition index in the upper 31 bits and the
        # row's position inside the partition in the lower 33 bits.
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33))
    )
    # Positions are fixed from here on, and the offset pass below reads only the one-int range column.
    ranged = written_copy(ranged)
    # One row per range: bounded by the number of ranges, so the running sum and the
    # broadcast are small.
    offsets = (
        ranged.groupBy(_PART)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select(_PART, F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    )
    keyed = ranged.join(F.broadcast(offsets), _PART).withColumn(
        key_name, (F.col("_offset") + F.col(_POS) + F.lit(start)).cast("long")
    )
    return keyed.drop(_PART, _POS, "_offset")
