"""Carrying whole rows through an operator, so that no column of theirs can clash with its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(rows: DataFrame, without: tuple[str, ...] = (), **columns: Column) -> DataFrame:
    """The given columns beside ``row``, which holds all columns of the rows except those in ``without``."""
    kept = [F.col(f"`{name}`") for name in rows.columns if name not in without]
    return rows.select(F.struct(*kept).alias("row"), *[value.alias(name) for name, value in columns.items()])
