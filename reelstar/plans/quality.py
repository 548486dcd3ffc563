"""Data-quality checks on the sources and the built warehouse, and the load-time gate.

Every check returns rows of ``(check, violations, passed)``. The checks themselves never
raise; ``quality_gate`` runs the three load-time checks and raises naming every failed one.

Reference checks look keys up in parents measured small. For a large parent they count the child's
key values first (an aggregate with a map-side partial step) and anti-join the distinct values, so a
hot key such as the walk-in customer costs one row per task, and the join sees each key value once.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from decimal import Decimal
from functools import reduce
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstar.operators.joins import broadcast_limit
from reelstar.plans.warehouse import DIMENSIONS, Star
from reelstar.schemas import (
    MPAA_RATINGS,
    NULLABLE_COLUMNS,
    RAW_SCHEMAS,
    REFERENCES,
    SOURCE_TABLES,
    UNIQUE_KEYS,
    YEAR_RANGE,
)
from reelstar.sources.raw import Sources
from reelstar.sources.tables import TableStore

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType(), False),
        T.StructField("violations", T.LongType(), False),
        T.StructField("passed", T.BooleanType(), False),
    ]
)
RECONCILIATION_TOLERANCE = Decimal("0.01")


class QualityGateError(RuntimeError):
    """A load-time check failed; ``rows`` holds the outcome of every check."""

    def __init__(self, rows: list):
        self.rows = rows
        super().__init__("quality checks failed: " + ", ".join(r["check"] for r in rows if not r["passed"]))


def _result(name: str, violations) -> DataFrame:
    """One check row from a one-row DataFrame holding column ``v``."""
    return violations.select(
        F.lit(name).alias("check"),
        F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations"),
    ).withColumn("passed", F.col("violations") == 0)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def check_not_empty(fact: DataFrame) -> DataFrame:
    """Fails when the fact has no rows."""
    v = fact.agg(F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).alias("v"))
    return _result("check_not_empty", v)


def _with_orphan_count(star: Star) -> DataFrame:
    """Fact rows with ``orphans``, how many of their date, category and store keys have no dimension row."""
    marks = star.fact.select("date_id", "category_sk", "store_sk", "revenue_amount")
    for name, key in (("dim_date", "date_id"), ("dim_category", "category_sk"), ("dim_store", "store_sk")):
        # Dimension keys are unique, so the left join adds no rows.
        dim = star.star_dim(name).select(key, F.lit(1).alias(f"_{name}"))
        marks = marks.join(dim, key, "left")
    missing = [F.col(f"_{n}").isNull().cast("int") for n in ("dim_date", "dim_category", "dim_store")]
    return marks.withColumn("orphans", sum(missing[1:], missing[0]))


def check_fact_orphans(star: Star) -> DataFrame:
    """Fact rows whose date, category or store key has no dimension row (each miss counts)."""
    return _result("check_fact_orphans", _with_orphan_count(star).agg(F.sum("orphans").alias("v")))


def reconciliation(payment: DataFrame, fact: DataFrame) -> DataFrame:
    """Payment total (one row per source key) against the fact total, both ``decimal(18,2)``."""
    money = T.DecimalType(18, 2)
    none = F.lit(None).cast(money)
    # One global aggregate over both inputs: each side fills its own column.
    both = payment.select(F.col("amount").cast(money).alias("p"), none.alias("f")).unionByName(
        fact.select(none.alias("p"), F.col("revenue_amount").cast(money).alias("f"))
    )
    totals = both.agg(F.sum("p").alias("payment_total"), F.sum("f").alias("fact_total")).select(
        F.coalesce(F.col("payment_total"), F.lit(Decimal("0"))).cast(money).alias("payment_total"),
        F.coalesce(F.col("fact_total"), F.lit(Decimal("0"))).cast(money).alias("fact_total"),
    )
    over = F.abs(F.col("payment_total") - F.col("fact_total")) > F.lit(RECONCILIATION_TOLERANCE)
    return totals.select(
        F.lit("check_reconciliation").alias("check"),
        F.when(over, 1).otherwise(0).cast("long").alias("violations"),
        (~over).alias("passed"),
        "payment_total",
        "fact_total",
    )


def check_unique_keys(s: Sources) -> DataFrame:
    """Key values held by more than one delivered row, per declared key."""
    parts = []
    for table, key in UNIQUE_KEYS:
        dup = (
            s.raw(table).groupBy(*key).count().where(F.col("count") > 1)
            .agg(F.count(F.lit(1)).alias("v"))
        )
        parts.append(_result(f"{table}({','.join(key)})", dup))
    return _union(parts)


def check_one_current(star: Star) -> DataFrame:
    """Natural keys with more than one current version, per versioned dimension."""
    parts = []
    for name, key in (("dim_store", "store_id"), ("dim_geography", "city_id")):
        dup = (
            getattr(star, name).where(F.col("is_current")).groupBy(key).count()
            .where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("v"))
        )
        parts.append(_result(f"{name}({key})", dup))
    return _union(parts)


def required_columns(table: str) -> list[str]:
    optional = NULLABLE_COLUMNS.get(table, frozenset())
    return [c for c in RAW_SCHEMAS[table].fieldNames() if c not in optional]


def _null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One pass over ``df`` counting nulls of every listed column, unpivoted to check rows."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(f"{table}.{c}").alias("check"), F.col(c).alias("v")) for c in columns])
        ).alias("r")
    )
    return stacked.select(
        "r.check", F.col("r.v").cast("long").alias("violations")
    ).withColumn("passed", F.col("violations") == 0)


def check_not_null(star: Star) -> DataFrame:
    """Nulls in required source columns (rows as delivered) and in dimension validity starts."""
    s = star.sources
    parts = [_null_counts(s.raw(t), t, required_columns(t)) for t in SOURCE_TABLES]
    parts.append(_null_counts(star.dim_store, "dim_store", ["effective_from"]))
    parts.append(_null_counts(star.dim_geography, "dim_geography", ["effective_from"]))
    return _union(parts)


def check_domains(s: Sources) -> DataFrame:
    """Values outside their declared domain; null passes every rule."""
    lo, hi = YEAR_RANGE
    film = s.raw("film").agg(
        F.count_if(~F.col("release_year").between(lo, hi)).alias("year"),
        F.count_if(~F.col("rating").isin(*MPAA_RATINGS)).alias("rating"),
    )
    amount = s.raw("payment").agg(
        F.count_if(F.abs(F.col("amount")) >= F.lit(Decimal("1000"))).alias("v")
    )
    return _union(
        [
            _result("film.release_year", film.select(F.col("year").alias("v"))),
            _result("film.rating", film.select(F.col("rating").alias("v"))),
            _result("payment.amount", amount),
        ]
    )


def _key(df: DataFrame, col: str) -> Column:
    """A reference key of ``df`` as bigint; dates become days since 1970-01-01."""
    if isinstance(df.schema[col].dataType, T.DateType):
        return F.unix_date(F.col(col)).cast("long")
    return F.col(col).cast("long")


def _orphans_by_lookup(child: DataFrame, refs: list[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """Orphan counts of references to parents measured small: the child is read once and not shuffled."""
    counts = []
    for place, (name, column, parent, parent_column) in enumerate(refs):
        found = f"_found_{place}"
        keys = parent.select(F.col(parent_column).alias(f"_key_{place}")).distinct().withColumn(found, F.lit(True))
        child = child.join(F.broadcast(keys), F.col(column) == F.col(f"_key_{place}"), "left")
        orphans = F.count_if(F.col(column).isNotNull() & F.col(found).isNull())
        counts.append(F.struct(F.lit(name).alias("_ref"), orphans.alias("v")))
    return child.agg(F.array(*counts).alias("c")).select(F.explode("c").alias("c")).select("c.*")


def _orphans_by_key(refs: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Orphan counts of references to large parents.

    Each child table is scanned once for all of its references (its key columns exploded into
    (reference, key) pairs); one aggregate with a map-side partial step counts rows per pair;
    one anti join against the parents' keys, tagged by reference, keeps the orphans.
    """
    by_child: dict[int, tuple[DataFrame, list[tuple[str, str]]]] = {}
    for name, child, column, _, _ in refs:
        by_child.setdefault(id(child), (child, []))[1].append((name, column))
    pairs = [
        child.select(
            F.explode(F.array(*[F.struct(F.lit(n).alias("_ref"), _key(child, c).alias("_k")) for n, c in cols])).alias("p")
        ).select("p._ref", "p._k")
        for child, cols in by_child.values()
    ]
    counts = _union(pairs).where(F.col("_k").isNotNull()).groupBy("_ref", "_k").count()
    parents = _union(
        [parent.select(F.lit(name).alias("_ref"), _key(parent, pcol).alias("_k")) for name, _, _, parent, pcol in refs]
    )
    return counts.join(parents, ["_ref", "_k"], "left_anti").groupBy("_ref").agg(F.sum("count").alias("v"))


def reference_orphans(
    spark: SparkSession, refs: list[tuple[str, DataFrame, str, DataFrame, str]], rows: Mapping[int, int] = MappingProxyType({})
) -> DataFrame:
    """Orphan counts of many references at once: ``refs`` holds (check name, child,
    column, parent, parent column).

    ``rows`` gives known row counts of parents by ``id``. Children look their keys up in parents
    that these prove small; only keys of the other references are shuffled.
    """
    looked_up: dict[int, tuple[DataFrame, list]] = {}
    shuffled = []
    for ref in refs:
        name, child, column, parent, parent_column = ref
        if rows.get(id(parent), math.inf) <= broadcast_limit(spark):
            looked_up.setdefault(id(child), (child, []))[1].append((name, column, parent, parent_column))
        else:
            shuffled.append(ref)
    parts = [_orphans_by_lookup(*group) for group in looked_up.values()] + ([_orphans_by_key(shuffled)] if shuffled else [])
    names = spark.createDataFrame([(name,) for name, *_ in refs], "_ref string")
    return names.join(_union(parts), "_ref", "left").select(
        F.col("_ref").alias("check"), F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations")
    ).withColumn("passed", F.col("violations") == 0)


def check_foreign_keys(star: Star) -> DataFrame:
    """Child rows whose non-null reference finds no parent, over the sources and the fact."""
    s = star.sources
    refs = [(f"{c}.{col}->{p}.{pcol}", s.raw(c), col, s.raw(p), pcol) for c, col, p, pcol in REFERENCES]
    fact = star.fact
    for key, dim in (("date_id", "dim_date"), ("category_sk", "dim_category"),
                     ("store_sk", "dim_store"), ("geography_sk", "dim_geography")):
        refs.append((f"fact_revenue.{key}->{dim}.{key}", fact, key, getattr(star, dim), key))
    parents = dict.fromkeys(parent for _, _, parent, _ in REFERENCES)
    rows = {id(s.raw(table)): count for table, count in s.row_counts(*parents).items()}
    rows |= {id(getattr(star, dim)): star.dim_rows(dim) for dim in DIMENSIONS}
    return reference_orphans(star.spark, refs, rows)


def table_counts(star: Star) -> DataFrame:
    """Row counts of the fact and the date, category and store dimensions."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in (("fact_revenue", star.fact), ("dim_date", star.dim_date),
                         ("dim_category", star.dim_category), ("dim_store", star.dim_store))
    ]
    return _union(parts)


def load_checks(star: Star, left_out: DataFrame) -> list[tuple[str, int, bool]]:
    """Outcomes of the three load-time checks: fact not empty, no orphan keys, revenue reconciled.

    ``left_out`` holds the payments that the fact leaves out for a stated reason. All others must
    be in the fact to the cent. The fact is read once for all three checks.
    """
    facts = _with_orphan_count(star).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("orphans").alias("orphans"), F.sum("revenue_amount").alias("revenue")
    ).first()
    # One job for both payment tables: what the fact leaves out is taken off as a negative amount.
    expected = (
        star.sources.table("payment").select("amount")
        .unionByName(left_out.select((-F.col("amount")).alias("amount")))
        .agg(F.sum("amount").alias("amount")).first()["amount"]
    )
    gap = abs((facts["revenue"] or Decimal(0)) - (expected or Decimal(0)))
    found = {
        "check_not_empty": int(facts["rows"] == 0),
        "check_fact_orphans": facts["orphans"] or 0,
        "check_reconciliation": int(gap > RECONCILIATION_TOLERANCE),
    }
    return [(check, violations, violations == 0) for check, violations in found.items()]


def quality_gate(star: Star, left_out: DataFrame, store: TableStore) -> DataFrame:
    """Run the load-time checks and store their outcomes; raise ``QualityGateError`` if any fails.

    The stored table is ``quality_checks``. It is written before the error is raised, so the
    outcome of a failed load can be looked up later.
    """
    outcomes = star.spark.createDataFrame(load_checks(star, left_out), CHECK_SCHEMA).coalesce(1)
    store.replace("quality_checks", outcomes)
    stored = store.read("quality_checks", CHECK_SCHEMA)
    rows = stored.collect()
    if not all(r["passed"] for r in rows):
        raise QualityGateError(rows)
    return stored
