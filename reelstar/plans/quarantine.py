"""Payments that the revenue fact leaves out, each with its reason.

The reasons are read off the source tables alone, never off the fact, so the two can be held
against each other: fact rows and left-out payments together must add up to all payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.operators.joins import join_small
from reelstar.schemas import MONEY
from reelstar.sources.raw import Sources

SOUND = ""


def _rental_faults(s: Sources) -> DataFrame:
    """(rental_id, rental_fault): why payments for a rental have no category, or ``SOUND``."""
    filed = (
        s.table("film_category").select("film_id", "category_id")
        .join(s.table("category").select("category_id"), "category_id", "left_semi")
        .select("film_id").distinct()
        .withColumn("copy_fault", F.lit(SOUND))
    )
    copies = (
        s.table("inventory").select("inventory_id", "film_id")
        .join(filed, "film_id", "left")
        .select("inventory_id", F.coalesce("copy_fault", F.lit("no category")).alias("copy_fault"))
    )
    return (
        s.table("rental").select("rental_id", "inventory_id")
        .join(copies, "inventory_id", "left")
        .select("rental_id", F.coalesce("copy_fault", F.lit("unknown copy")).alias("rental_fault"))
    )


def _staff_faults(s: Sources) -> DataFrame:
    """(staff_id, staff_fault): why payments taken by a staff member have no place, or ``SOUND``."""
    placed = (
        s.table("store").select("store_id", "address_id")
        .join(s.table("address").select("address_id"), "address_id", "left_semi")
        .select("store_id", F.lit(SOUND).alias("staff_fault"))
    )
    return (
        s.table("staff").select("staff_id", "store_id")
        .join(placed, "store_id", "left")
        .select("staff_id", F.coalesce("staff_fault", F.lit("unknown store")).alias("staff_fault"))
    )


def _judged(s: Sources, payments: DataFrame) -> DataFrame:
    """``payments`` with their own ``fault``, null for a sound one."""
    return join_small(
        payments.select("payment_id", "payment_date", "amount", "rental_id", "staff_id")
        .join(_rental_faults(s), "rental_id", "left"),
        _staff_faults(s), "staff_id", "left", rows=s.row_counts("staff")["staff"],
    ).select(
        "payment_id", "payment_date", "amount",
        F.when(F.col("rental_fault").isNull(), "unknown rental")
        .when(F.col("rental_fault") != SOUND, F.col("rental_fault"))
        .when(F.col("staff_fault").isNull(), "unknown staff")
        .when(F.col("staff_fault") != SOUND, F.col("staff_fault"))
        .alias("fault"),
    )


def payments_left_out(s: Sources) -> DataFrame:
    """One row per payment source key without a fact row, with its amount and first reason.

    A payment that has no fault of its own is left out when an earlier, equally sound one holds
    its ``payment_id``. Only ids delivered with several dates, a small share, are looked at for that.
    """
    payment = s.table("payment")
    repeated = (
        s.raw("payment").groupBy("payment_id")
        .agg(F.min("payment_date").alias("first"), F.max("payment_date").alias("last"))
        .where(F.col("first") < F.col("last")).select("payment_id")
    )
    first_sound = (
        _judged(s, payment.join(repeated, "payment_id", "left_semi"))
        .where(F.col("fault").isNull())
        .groupBy("payment_id").agg(F.min("payment_date").alias("first_sound"))
    )
    late = F.when(F.col("payment_date") > F.col("first_sound"), "reposted")
    return (
        _judged(s, payment).join(first_sound, "payment_id", "left")
        .select("payment_id", "payment_date", F.col("amount").cast(MONEY).alias("amount"),
                F.coalesce("fault", late).alias("reason"))
        .where(F.col("reason").isNotNull())
    )
