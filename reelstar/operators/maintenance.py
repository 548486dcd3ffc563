"""Table maintenance as DataFrame jobs: defaults, update stamps, key cascades, guarded deletes.

Parquet tables take no row-level writes, so each operator returns the table's new contents
(to be stored as a new version) rather than changing rows in place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DeleteRestrictedError(RuntimeError):
    """Raised when a delete would leave child rows pointing at removed parents."""


def fill_defaults(batch: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add each defaulted column the batch does not carry; columns it carries stay as they are.

    An explicit null in a carried column is a value, not an omission, so it stays null.
    """
    missing = {name: value for name, value in defaults.items() if name not in batch.columns}
    return batch.withColumns(missing)


def renter_defaults(now: dt.datetime) -> dict[str, Column]:
    """Declared defaults of the renter table: active, created today, updated now."""
    instant = F.lit(now).cast("timestamp")
    return {
        "activebool": F.lit(True),
        "create_date": F.to_date(instant),
        "last_update": instant,
    }


def stamp_updates(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    now: dt.datetime,
    stamp_col: str = "last_update",
) -> DataFrame:
    """Apply ``updates`` (one row per ``key``) to ``target`` and stamp matched rows with ``now``.

    Every matched row takes the update's values and ``stamp_col = now``, even where no value
    changed; unmatched rows keep everything as stored. The row count is the target's.
    """
    changed = [c for c in updates.columns if c != key]
    marked = updates.select(key, *[F.col(c).alias(f"_new_{c}") for c in changed], F.lit(True).alias("_hit"))
    joined = target.join(marked, key, "left")
    hit = F.col("_hit").isNotNull()
    out = joined.withColumns(
        {c: F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in changed}
    ).withColumn(
        stamp_col, F.when(hit, F.lit(now).cast("timestamp")).otherwise(F.col(stamp_col))
    )
    return out.select(*target.columns)


def cascade_keys(child: DataFrame, column: str, key_map: DataFrame) -> DataFrame:
    """Rewrite ``column`` through ``key_map`` (``old_key``, ``new_key``); unmapped keys stay.

    ``key_map`` holds one row per old key, so the left join adds no rows.
    """
    mapped = child.join(
        key_map.select(F.col("old_key").alias("_old"), F.col("new_key").alias("_new")),
        F.col(column) == F.col("_old"),
        "left",
    )
    return mapped.withColumn(column, F.coalesce(F.col("_new"), F.col(column))).select(*child.columns)


def delete_blockers(
    requested: DataFrame, key: str, children: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Each requested key with ``blocked``: true if any child row still references it.

    Child keys are reduced to distinct values before the join, so a key with very many child
    rows costs one row per task.
    """
    refs = None
    for _, (child, column) in children.items():
        keys = child.select(F.col(column).alias(key)).where(F.col(key).isNotNull())
        refs = keys if refs is None else refs.unionByName(keys)
    referenced = refs.distinct().withColumn("_ref", F.lit(True))
    return (
        requested.select(key).distinct()
        .join(referenced, key, "left")
        .select(key, F.coalesce(F.col("_ref"), F.lit(False)).alias("blocked"))
    )


def restrict_delete(parent: DataFrame, requested: DataFrame, key: str, blockers: DataFrame) -> DataFrame:
    """``parent`` without the requested rows, or ``DeleteRestrictedError`` if any is referenced.

    The whole delete fails when one requested key is blocked: nothing is removed then.
    """
    blocked = blockers.where(F.col("blocked")).limit(5).collect()
    if blocked:
        shown = ", ".join(str(r[key]) for r in blocked)
        raise DeleteRestrictedError(f"delete refused: {key} still referenced ({shown}, ...)")
    return parent.join(requested.select(key), key, "left_anti")
