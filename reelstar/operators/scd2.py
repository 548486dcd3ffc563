"""Type 2 (versioned) dimension operators.

A version is valid on every date from ``effective_from`` to ``effective_to``, both included;
the open end is 9999-12-31. A closed version ends the day before its successor starts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.functions.calendar import OPEN_END
from reelstar.functions.keys import dense_keys


def initial_versions(df: DataFrame, effective_from: dt.date | None) -> DataFrame:
    """Give every row its first version: valid from ``effective_from`` on, current.

    ``effective_from`` is the warehouse's first business date (the earliest payment date);
    with no payments it is null, which the not-null check reports.
    """
    return df.withColumns(
        {
            "effective_from": F.lit(effective_from).cast("date"),
            "effective_to": F.lit(OPEN_END).cast("date"),
            "is_current": F.lit(True),
        }
    )


def valid_on(day: Column, effective_from: Column, effective_to: Column) -> Column:
    """Point-in-time condition: the version covers ``day``, both ends included."""
    return day.between(effective_from, effective_to)


def close_and_open(
    current: DataFrame,
    incoming: DataFrame,
    natural_key: str,
    change_date: dt.date,
    key_name: str,
    hash_col: str = "record_hash",
    rows_bound: int | None = None,
) -> DataFrame:
    """Merge a new snapshot into a versioned dimension.

    ``current`` holds every version with its surrogate key; ``incoming`` holds one row per
    natural key with the tracked attributes and their ``record_hash``. A current version
    whose hash differs from the snapshot's is closed on the day before ``change_date`` and a
    new current version opens on ``change_date``; keys new to the dimension open a version
    on ``change_date``; unchanged and vanished keys keep their versions. A version that itself
    began on ``change_date`` is replaced, so that no version ends before it starts; a change
    date before the start of a current version is an error. New versions get surrogate keys
    after the largest existing one, in natural-key order. ``rows_bound`` is an optional proven
    upper bound on the rows of ``incoming``.
    """
    newest = current.agg(
        F.max(key_name).alias("key"), F.max(F.when(F.col("is_current"), F.col("effective_from"))).alias("start")
    ).first()
    if newest["start"] is not None and newest["start"] > change_date:
        raise ValueError(f"changes of {change_date} come before a current version of {newest['start']}")
    live = current.where(F.col("is_current")).select(
        natural_key, F.col(hash_col).alias("_old_hash")
    )
    changes = (
        incoming.join(live, natural_key, "left")
        .where(F.col("_old_hash").isNull() | (F.col("_old_hash") != F.col(hash_col)))
        .drop("_old_hash")
    )
    changed_keys = changes.select(natural_key)
    close_day = F.date_sub(F.lit(change_date), 1)
    closed = (
        current.join(changed_keys.withColumn("_changed", F.lit(True)), natural_key, "left")
        .withColumn("_closing", F.col("is_current") & F.col("_changed").isNotNull())
        .where(~F.col("_closing") | (F.col("effective_from") < F.lit(change_date)))
        .withColumn(
            "effective_to",
            F.when(F.col("_closing"), close_day).otherwise(F.col("effective_to")),
        )
        .withColumn("is_current", F.col("is_current") & ~F.col("_closing"))
        .drop("_changed", "_closing")
    )
    opened = dense_keys(
        initial_versions(changes, change_date), [natural_key], key_name, start=(newest["key"] or 0) + 1,
        rows_bound=rows_bound,
    )
    return closed.unionByName(opened.select(*closed.columns))
