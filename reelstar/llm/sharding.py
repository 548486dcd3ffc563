"""Assign documents to shards by jump consistent hashing.

A document's shard depends on its id and the number of shards alone. When shards are added,
documents move only into the new ones. Slots number the documents of a shard from 0 without
gaps, so readers can address any document of a shard directly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstar.llm.rows import packed

SHARDS = 8
#: Documents are numbered in this many independent parts, whose sizes then give each part its first slot.
PARTS = 2048


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key: follow its pseudo-random jumps until one passes the last shard."""
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard, target = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = target[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        spread = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1)
        target[moving] = ((shard[moving] + 1) * spread).astype(np.int64)
        moving = moving[target[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard number, from 0, of a stable key; a null key has a fixed shard too."""

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(), shards), dtype="int32")

    return jump(F.xxhash64(key))


def assign_shards(documents: DataFrame, key: str = "doc_id", shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` to the documents; repeated and null keys get slots of their own.

    Slots follow a hash of the key, so they stay put on a rerun except among equal keys. All other
    columns are kept as they are; an earlier ``shard`` or ``slot`` is replaced.
    """
    part = lambda value: F.pmod(F.xxhash64(F.lit("slot"), value), F.lit(PARTS)).cast("int")
    own = F.col(f"`{key}`")
    if documents.schema[key].dataType.typeName() in ("byte", "short", "integer"):
        own = own.cast("long")  # the same number has the same shard in any width
    sizes = documents.select(shard_of(own, shards).alias("shard"), part(own).alias("part")).groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_slot"))
    placed = packed(documents, without=("shard", "slot"), key=own, shard=shard_of(own, shards), part=part(own))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key")) - 1
    return (
        placed.withColumn("number", number)
        .join(F.broadcast(starts), ["shard", "part"])  # at most shards x PARTS rows
        .select("row.*", "shard", (F.col("first_slot") + F.col("number")).alias("slot"))
    )


def write_shards(documents: DataFrame, folder: str, key: str = "doc_id", shards: int = SHARDS) -> None:
    """Store the documents as Parquet, one folder ``shard=N`` for each shard."""
    assign_shards(documents, key, shards).write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: size, checksum, shard, slot, and its shard if one more were added."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign_shards(documents).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )
