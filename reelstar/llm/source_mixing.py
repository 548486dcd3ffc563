"""Mix document sources to target weights by repeating documents.

Each source gets a mean repetition rate that brings it to its target share. A document is
then repeated a Poisson-distributed number of times with that mean, drawn by inverting the
distribution at a uniform number hashed from the document and a seed. Reruns draw the same
numbers, and no source has to be counted again to hit its share on average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm.rows import packed
from reelstar.session import shared_dir

SEED = 17
#: Larger rates are drawn as the sum of several Poisson numbers of at most this mean, as exp(-rate) would vanish.
LARGEST_MEAN = 200.0
#: Sources of up to this many are broadcast with their rates.
BROADCAST_SOURCES = 100_000
#: Copies of a document that are listed at a time.
COPIES_LISTED = 10_000


def uniform(seed: int, *parts: Column) -> Column:
    """A number in [0, 1) that depends on the parts and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 11) / F.lit(float(1 << 53))


def poisson(rate: Column, seed: int, *parts: Column) -> Column:
    """Draw a Poisson number with the given mean by inverting its distribution function."""
    draws = F.greatest(F.ceil(rate / LARGEST_MEAN), F.lit(1)).cast("int")
    mean = rate / draws

    def draw(total: Column, number: Column) -> Column:
        level = uniform(seed, number, *parts)
        # Beyond this count the remaining probability is below the resolution of the level.
        steps = F.sequence(F.lit(1), F.ceil(mean + 12 * F.sqrt(mean) + 30).cast("int"))
        start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("below"), F.lit(0).alias("n"))
        advance = lambda s, k: F.struct(
            (s["p"] * mean / k).alias("p"),
            (s["below"] + s["p"] * mean / k).alias("below"),
            F.when(level >= s["below"], k).otherwise(s["n"]).alias("n"),
        )
        return total + F.aggregate(steps, start, advance)["n"]

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), draws), F.lit(0), draw)).otherwise(0)


def repetition_rates(documents: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Mean repetitions per source that bring its UTF-8 bytes to its target share of the whole.

    ``weights`` has the columns ``source`` and ``weight``; a source that it lacks gets none.
    Without it all sources weigh the same. A null source is a source of its own.
    """
    sizes = documents.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.lit(1.0))
    else:
        wanted = weights.select(F.col("source").alias("wanted"), F.col("weight").cast("double").alias("weight"))
        weighted = sizes.join(wanted, F.col("source").eqNullSafe(F.col("wanted"))).drop("wanted")
    whole = weighted.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    share = F.col("weight") / F.col("all_weight") * F.col("all_size")
    return weighted.crossJoin(F.broadcast(whole)).select("source", (share / F.col("size")).alias("rate"))


def mix_sources(documents: DataFrame, weights: DataFrame | None = None, seed: int = SEED) -> DataFrame:
    """Documents repeated towards their source's target weight, in a random global order.

    All columns are kept and ``copy`` (1, 2, ...) is added, in place of an earlier one. Rows that are
    equal in id and text are repeated alike. Expects ``doc_id``, ``text`` and ``source``; any may be null.
    """
    shared_dir(documents.sparkSession)
    rates = repetition_rates(documents, weights).checkpoint()
    few = rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    rates = rates.select(F.col("source").alias("rated_source"), "rate")
    rows = packed(documents, without=("copy",), source=F.col("source"), text_hash=F.xxhash64("text"), doc_id=F.col("doc_id"))
    rated = rows.join(F.broadcast(rates) if few else rates, F.col("source").eqNullSafe(F.col("rated_source")))
    identity = F.col("text_hash"), F.col("doc_id")
    repeated = rated.withColumn("copies", poisson(F.col("rate"), seed, *identity)).where("copies > 0")
    # Copies are listed in blocks, as a short source may need more than one array can hold.
    blocks = repeated.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("copies"), F.lit(COPIES_LISTED))))
    last = F.least(F.col("first") + F.lit(COPIES_LISTED - 1), F.col("copies"))
    placed = blocks.withColumn("copy", F.explode(F.sequence(F.col("first"), last))).withColumn(
        "place", F.xxhash64(F.lit(seed + 1), *identity, "copy")
    )
    # Random partitions, each in random order: a shuffle of the whole without sampling it first.
    return placed.select("row", "copy", "place").repartition("place").sortWithinPartitions("place").select("row.*", "copy")


def equal_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed so that every source has the same share of the bytes."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
