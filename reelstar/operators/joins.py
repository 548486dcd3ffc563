"""Join helpers: broadcast only what has been measured to be small.

A dimension is broadcast to every task only after its row count has been checked against
``reelstar.broadcast.maxRows`` (default 2,000,000 rows) and its size, estimated from the row
count and the column types, against 256 MB. Above either the join stays a
shuffle join, which Spark's adaptive execution may still turn into a broadcast at run time
from measured shuffle sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 256 * 1024 * 1024
#: Rows that one task groups or sorts at a time when a large table is dealt out by ``spread``.
ROWS_PER_TASK = 1_000_000
#: Neighbouring ids that agree but for this many low bits form one block.
BLOCK_BITS = 6


def broadcast_limit(source: DataFrame | SparkSession) -> int:
    """Largest row count broadcast to every task (``reelstar.broadcast.maxRows``)."""
    spark = source.sparkSession if isinstance(source, DataFrame) else source
    value = spark.conf.get("reelstar.broadcast.maxRows", None)
    return int(value) if value else DEFAULT_BROADCAST_ROWS


def small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint if it holds at most the broadcast limit of rows.

    ``rows`` is the caller's known row count; without it the rows are counted, which is
    cheap for the checkpointed or stored dimensions this is meant for.
    """
    n = df.count() if rows is None else rows
    row_bytes = df._jdf.schema().defaultSize()
    return F.broadcast(df) if n <= broadcast_limit(df) and n * row_bytes <= BROADCAST_BYTES else df


def join_small(
    big: DataFrame,
    dim: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    rows: int | None = None,
) -> DataFrame:
    """Join a large table to a dimension, broadcasting the dimension when it is measured small."""
    return big.join(small(dim, rows), on, how)


def matching(big: DataFrame, keys: DataFrame, rows: int) -> DataFrame:
    """Rows of ``big`` whose id is among ``keys``, a table of one id column with ``rows`` rows.

    Ids too many to broadcast are joined by a shuffle. As ids are mostly given out in sequence, only rows
    of ``big`` in a block of neighbouring ids that holds one of the keys are shuffled.
    """
    (key,) = keys.columns
    if rows > broadcast_limit(big):
        blocks = keys.select(F.shiftright(key, BLOCK_BITS).alias("_block")).distinct()
        found = blocks.count()
        if found <= broadcast_limit(big):
            near = F.shiftright(big[key], BLOCK_BITS) == F.col("_block")
            big = big.join(F.broadcast(blocks), near, "left_semi")
    return big.join(small(keys, rows), key, "left_semi")


def spread(df: DataFrame, rows: int, *keys: str, per_task: int | None = None) -> DataFrame:
    """``df`` dealt out by ``keys`` over as many tasks as its ``rows`` need, by default ``ROWS_PER_TASK`` for each.

    Spark's own number of shuffle partitions is fixed, so what one task holds grows with the table.
    Tables that fit one task are left as they are.
    """
    tasks = -(-rows // (per_task or ROWS_PER_TASK))
    return df.repartition(tasks, *keys) if tasks > 1 else df
