"""Near-duplicate documents by SimHash fingerprints.

A fingerprint takes the majority of each bit over the hashes of a text's word shingles, so
similar texts differ in few bits. Close fingerprints meet half-way: each one emits every
variant within one flipped bit, and two that are up to two bits apart emit a common variant.
For the third bit the variants are emitted once for each quarter of the fingerprint with that
quarter blanked: of three differing bits at least one falls into some quarter. Variants are
shuffled, and the fingerprints that meet are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm.links import connected_components
from reelstar.llm.rows import packed
from reelstar.session import shared_dir

SHINGLE = 3
#: Most differing bits of linked fingerprints; the variants emitted cover no more than this.
DISTANCE = 3
HASH_SEED = 42
QUARTER = 16
#: For each blanked quarter: the fingerprint itself and one flip of each remaining bit.
VARIANTS_PER_QUARTER = 64 - QUARTER + 1


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit fingerprint of a text; 0 for null and for texts without words.

    Words are separated by ASCII white space and A-Z is lower-cased. A text of fewer words than
    a shingle is hashed as a whole.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(word) + 1 for word in words)]
    ends = starts[min(shingle, len(words)):]
    pieces = [joined[start : end - 1] for start, end in zip(starts, ends, strict=False)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(HASH_SEED)), np.uint64, len(pieces))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(pieces)
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """SimHash of a text column as a 64-bit integer (the sign is the highest bit)."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return hashed(text)


def close_links(fingerprints: np.ndarray, distance: int = DISTANCE) -> Iterator[tuple[int, int]]:
    """Links that connect fingerprints exactly as all pairs within the distance would."""
    rest = np.unique(fingerprints)
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            current = reached.pop()
            near = np.bitwise_count((rest ^ current).view(np.uint64)) <= distance
            for other in rest[near]:
                yield int(current), int(other)
            reached.extend(rest[near])
            rest = rest[~near]


def _variants(prints: DataFrame) -> DataFrame:
    number = F.explode(F.sequence(F.lit(0), F.lit(64 // QUARTER * VARIANTS_PER_QUARTER - 1)))
    numbered = prints.select("fingerprint", number.alias("number"))
    first = (F.col("number") / VARIANTS_PER_QUARTER).cast("int") * QUARTER
    flip = F.col("number") % VARIANTS_PER_QUARTER
    numbered = numbered.select("fingerprint", first.alias("first"), flip.alias("flip"))
    bit = F.col("flip") + F.when(F.col("flip") >= F.col("first"), QUARTER).otherwise(0)
    flipped = F.when(F.col("flip") == 64 - QUARTER, F.lit(0).cast("long")).otherwise(F.expr("shiftleft(1L, bit)"))
    blank = F.bitwise_not(F.expr(f"shiftleft({(1 << QUARTER) - 1}L, first)"))
    # The blanked quarter holds a mark of which one it is.
    mark = F.expr(f"shiftleft(cast(first / {QUARTER} + 1 as bigint), first)")
    return numbered.withColumn("bit", bit).select(
        "fingerprint", F.col("fingerprint").bitwiseAND(blank).bitwiseXOR(flipped).bitwiseOR(mark).alias("variant")
    )


def _meeting(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints that share a variant; rows come sorted by variant."""
    held = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([held, np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)])])
        last = np.searchsorted(rows[1], rows[1, -1])  # its group may go on in the next batch
        held = rows[:, last:]
        yield _links(rows[:, :last])
    yield _links(held)


def _links(rows: np.ndarray) -> pa.RecordBatch:
    prints, variants = rows
    starts = np.flatnonzero(np.diff(variants, prepend=variants[:1] - 1)) if len(variants) else np.empty(0, np.int64)
    sizes = np.diff(starts, append=len(variants))
    two = starts[sizes == 2]
    two = two[np.bitwise_count((prints[two] ^ prints[two + 1]).view(np.uint64)) <= DISTANCE]
    groups = [prints[s : s + n] for s, n in zip(starts[sizes > 2], sizes[sizes > 2], strict=True)]
    more = np.array([link for group in groups for link in close_links(group)], np.int64).reshape(-1, 2)
    found = np.unique(np.vstack([np.stack([prints[two], prints[two + 1]], axis=1), more]), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])


def near_duplicate_groups(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    The component is the smallest doc_id reachable over fingerprints that differ in at most
    DISTANCE bits. Texts without words, null ones included, share the fingerprint 0. Rows
    without id take part, but never name a component. Copies are grouped before any comparison.
    """
    return _grouped(_prints(documents, shingle).checkpoint()).select("doc_id", "fingerprint", "component_id")


def _prints(documents: DataFrame, shingle: int) -> DataFrame:
    shared_dir(documents.sparkSession)
    return documents.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint"))


def _grouped(prints: DataFrame) -> DataFrame:
    """The groups, and as ``first_print`` a fingerprint that the group's smallest doc_id has in it."""
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")).checkpoint()
    links = _variants(distinct).repartition("variant").sortWithinPartitions("variant").mapInArrow(_meeting, "a long, b long")
    roots = connected_components(links)
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("root")
    ).checkpoint()
    first = F.min(F.struct(F.col("first_doc").isNull().alias("unnamed"), "first_doc", "fingerprint")).alias("first")
    smallest = rooted.groupBy("root").agg(first).select(
        "root", F.col("first.first_doc").alias("component_id"), F.col("first.fingerprint").alias("first_print")
    ).hint("rebalance")
    named = rooted.join(smallest, "root").select("fingerprint", "component_id", "first_print").hint("rebalance")
    return prints.join(named, "fingerprint").select(*prints.columns, "component_id", "first_print")


def one_per_group(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """The documents, all columns kept, with one row of each near-duplicate group.

    It is a row with the group's smallest doc_id, or one without id if the group has no other.
    """
    # Counted before the groups are joined, so that a join may split a fingerprint with very many documents.
    groups = _grouped(_prints(documents, shingle).groupBy("doc_id", "fingerprint").agg(F.count("*").alias("copies")).checkpoint())
    first = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("fingerprint") == F.col("first_print"))
    rows = groups.withColumn("first", first).where("copies > 1 OR NOT first").select(
        F.col("doc_id").alias("row_id"), F.col("fingerprint").alias("row_print"), "first"
    ).checkpoint()
    keyed = packed(documents, doc_id=F.col("doc_id"), fingerprint=fingerprint(F.col("text"), shingle))
    same = F.col("doc_id").eqNullSafe(F.col("row_id")) & (F.col("fingerprint") == F.col("row_print"))
    kept = keyed.join(rows, same, "left_anti")
    repeated = rows.where("first")
    if not repeated.isEmpty():
        kept = kept.unionByName(keyed.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "fingerprint"]))
    return kept.select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal digits and its near-duplicate group."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
