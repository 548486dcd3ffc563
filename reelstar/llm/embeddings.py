"""Near-duplicate embeddings by search on a graph index.

Vectors of a label are dealt to overlapping shards around sampled centres, which are kept so far
apart that a dense group has only one. Each shard builds a graph of pruned neighbour lists, the
lists of a vector are united over its shards, and every vector is then searched in the shard of
its nearest centre: greedily from medoids of the shard and on through everything within
range. Vectors with very many others in range, and shards too large for one task, are compared
directly. All this runs in single precision; cosines too near to the limit to tell are verified in
double precision. Where an audit against brute force misses links, the vectors are dealt again with more overlap and searched more widely, in the end until
every pair that can link was compared. Equal vectors of a label are searched once, as one vector
with a number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count as count_up

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm.links import connected_components
from reelstar.session import shared_dir

COSINE = 0.98
#: Cosines in single precision that are this near to COSINE are computed again in double precision.
ROUNDING = 1e-4
#: Twice the angle of a link: the most between two vectors that link with the same third one.
TWO_LINKS = 2 * np.arccos(COSINE)
#: Each vector joins the shards of this many nearest centres; doubled until the audit is content.
OVERLAP = 4
#: Vectors for each centre, and the most centres, which every task holds in memory.
VECTORS_PER_CENTRE = 2000
MOST_CENTRES = 4096
#: Shards of more vectors are compared in parts of this size, each pair of parts in its own task.
PART = 4000
#: Neighbour lists: nearest and random candidates, and how much closer another neighbour must be to replace one.
NEAREST, RANDOM, PRUNING = 24, 16, 1.2
#: Medoids of a shard that its searches start from.
MEDOIDS = 16
#: Found vectors that a search keeps expanding; doubled until the audit is content.
BEAM = 32
#: The audit compares this many vectors with all others and asks for this share of their links.
AUDITED, RECALL = 1000, 0.97

MEMBER = "vec_id long, copies long, label string, unit array<double>, centre int, home boolean"


def _with_copy_key(embeddings: DataFrame) -> DataFrame:
    """Adds ``size``, ``values`` and ``copy_key``, equal for equal vectors of a label.

    The key is null for rows that link with nothing: no label, a component that is missing or
    not finite, or length zero.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = (
        F.col("vec_id").isNotNull() & F.col("label").isNotNull()
        & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    )
    label = F.col("label").cast("string")
    return embeddings.select(
        "vec_id", label.alias("label"), F.size("embedding").alias("size"),
        F.transform("embedding", lambda x: x.cast("double")).alias("values"),
        F.when(usable, F.sha2(F.concat(label, F.col("embedding").cast("string")), 256)).alias("copy_key"),
    )


def _units(values: pd.Series) -> np.ndarray:
    rows = np.array(values.tolist(), dtype=float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _centres(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Sampled unit vectors for each vector size, more than TWO_LINKS apart."""
    wanted = min(MOST_CENTRES, -(-vectors.count() // VECTORS_PER_CENTRE))
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(wanted).select("size", "values").toPandas()
    centres = {}
    for size, group in sample.groupby("size"):
        units, kept = _units(group["values"]), np.ones(len(group), bool)
        for place in range(len(units)):
            if kept[place]:
                kept[place + 1 :] &= units[place + 1 :] @ units[place] < np.cos(TWO_LINKS)
        centres[size] = units[kept]
    return centres


def _shards(vectors: DataFrame, centres: dict[int, np.ndarray], overlap: int) -> DataFrame:
    """Each vector once for each of its shards; ``home`` marks the nearest centre."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, group in batch.groupby("size"):
                units = _units(group["values"])
                likeness = np.clip(units @ centres.get(size, np.ones((1, size))).T, -1, 1)
                near = np.argsort(-likeness, axis=1, kind="stable")[:, :overlap]
                angles = np.arccos(np.take_along_axis(likeness, near, axis=1))
                # By the triangle inequality, no vector at home with a centre farther than this links with the vector.
                joined = angles <= angles[:, :1] + TWO_LINKS + 1e-6
                for rank in np.flatnonzero(joined.any(axis=0)):
                    here = joined[:, rank]
                    rows = group[here]
                    yield pd.DataFrame({
                        "vec_id": rows["vec_id"], "copies": rows["copies"], "label": rows["label"] + f":{size}",
                        "unit": list(units[here]), "centre": near[here, rank], "home": rank == 0,
                    })

    dealt = vectors.mapInPandas(deal, MEMBER).checkpoint()
    sizes = dealt.groupBy("label", "centre").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts")).hint("rebalance")
    own = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    parted = dealt.join(sizes, ["label", "centre"]).withColumn("own", own)
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return parted.withColumn("other", other).withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
    ).drop("other")


SHARD = ["label", "centre", "low", "high"]


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    """Neighbour lists of one shard: near and random candidates, robustly pruned, and their reverse."""
    units, ids = np.array(rows["unit"].tolist(), np.float32), rows["vec_id"].to_numpy()
    count = len(ids)
    if count < 2:
        return pd.DataFrame({"vec_id": ids, "neighbours": [[] for _ in ids]})
    rng = np.random.default_rng(count)
    pairs = []
    for first in range(0, count, 512):
        block = np.arange(first, min(first + 512, count))
        likeness = units[block] @ units.T
        likeness[np.arange(len(block)), block] = -2
        nearest = min(NEAREST, count - 1)
        near = np.argpartition(-likeness, nearest - 1, axis=1)[:, :nearest]
        candidates = np.hstack([near, rng.integers(0, count, (len(block), RANDOM))])
        far = 1 - np.take_along_axis(likeness, candidates, axis=1)
        order = np.argsort(far, axis=1)
        candidates, far = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(far, order, axis=1)
        found = units[candidates]
        between = 1 - found @ found.transpose(0, 2, 1)
        kept = candidates != block[:, None]
        for place in range(candidates.shape[1]):  # a kept neighbour replaces those much closer to it than to the vector
            replaced = (PRUNING * between[:, place] <= far) & kept[:, [place]]
            replaced[:, : place + 1] = False
            kept &= ~replaced
        pairs.append(np.stack([np.repeat(block, kept.sum(axis=1)), candidates[kept]]))
    forward = np.hstack(pairs)
    source, target = np.unique(np.hstack([forward, forward[::-1]]), axis=1)
    lists = np.split(ids[target], np.searchsorted(source, np.arange(1, count)))
    return pd.DataFrame({"vec_id": ids, "neighbours": [x.tolist() for x in lists]})


def _table(rows: pd.DataFrame) -> np.ndarray:
    """United neighbour lists as row numbers of this shard, padded with the row itself."""
    ids = rows["vec_id"].to_numpy()
    order = np.argsort(ids)
    lists = [np.asarray(x, dtype=np.int64) for x in rows["neighbours"]]
    flat, source = np.concatenate(lists), np.repeat(np.arange(len(ids)), [len(x) for x in lists])
    place = order[np.minimum(np.searchsorted(ids, flat, sorter=order), len(ids) - 1)]
    here = ids[place] == flat
    place, source = place[here], source[here]
    counts = np.bincount(source, minlength=len(ids))
    table = np.repeat(np.arange(len(ids))[:, None], max(counts.max(), 1), axis=1)
    table[source, np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts)] = place
    return table


def medoids(units: np.ndarray) -> np.ndarray:
    """Rows that are each most like all rows of their cluster, the rows being clustered around evenly spaced ones."""
    seeds = np.unique(np.linspace(0, len(units) - 1, MEDOIDS).astype(int))
    cluster = np.argmax(units @ units[seeds].T, axis=1)
    members = [np.flatnonzero(cluster == number) for number in np.unique(cluster)]
    return np.array([rows[np.argmax(units[rows] @ units[rows].sum(axis=0))] for rows in members])


def search(units: np.ndarray, table: np.ndarray | None, entries: np.ndarray, queries: np.ndarray, beam: float) -> np.ndarray:
    """Likeness of each query row to the rows that its search from the entries met; -2 where it never came."""
    count, lines = len(units), np.arange(len(queries))[:, None]
    if beam >= count:
        return units[queries] @ units.T
    met = np.full((len(queries), count), -2, units.dtype)
    met[:, entries] = units[queries] @ units[entries].T
    open_ = met > -2
    for step in count_up():
        if step % 4 == 0:  # it only rises, so an older value merely lets a search look further
            worst = np.partition(met, -beam, axis=1)[:, -beam]
        # With a beam full of rows in range, comparing all rows takes less time than following those.
        crowded = (worst >= COSINE) & open_.any(axis=1)
        if crowded.any():
            met[crowded], open_[crowded] = units[queries[crowded]] @ units.T, False
        # The beam holds the best so far; whatever is in range is followed without limit.
        waiting = np.where(open_ & ((met >= worst[:, None]) | (met >= COSINE)), met, -2)
        best = np.argpartition(-waiting, min(4, count - 1), axis=1)[:, :4]
        live = np.take_along_axis(waiting, best, axis=1) > -2
        if not live.any():
            return met
        open_[np.broadcast_to(lines, best.shape)[live], best[live]] = False
        query, node = np.broadcast_to(lines, best.shape)[live], best[live]
        reached = np.unique((query[:, None] * count + table[node]).ravel())
        query, node = np.divmod(reached, count)
        fresh = met[query, node] == -2
        query, node = query[fresh], node[fresh]
        met[query, node] = np.einsum("nd,nd->n", units[queries[query]], units[node])
        open_[query, node] = True


def _links(units: np.ndarray, queries: np.ndarray, likeness: np.ndarray) -> np.ndarray:
    """Which rows each query row links with, given their likeness in single precision."""
    linked, close = likeness >= COSINE, np.abs(likeness - COSINE) < ROUNDING
    for line in np.flatnonzero(close.any(axis=1)):
        rows = np.flatnonzero(close[line])
        linked[line, rows] = units[rows] @ units[queries[line]] >= COSINE
    return linked


def _searcher(beam: float):
    def find(rows: pd.DataFrame) -> pd.DataFrame:
        """Link counts of the shard's home vectors, and a root for every vector that got linked."""
        units, ids, own = np.array(rows["unit"].tolist()), rows["vec_id"].to_numpy(), rows["own"].to_numpy()
        copies = rows["copies"].to_numpy()
        short, by_graph = units.astype(np.float32), beam < len(ids)
        table, entries = (_table(rows), medoids(short)) if by_graph else (None, None)
        roots, counts = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        same_part = rows["low"].iloc[0] == rows["high"].iloc[0]
        home = np.flatnonzero(rows["home"])
        for queries in np.array_split(home, -(-len(home) // 256) or 1):
            if not len(queries):
                continue
            linked = _links(units, queries, search(short, table, entries, queries, beam))
            linked[np.arange(len(queries)), queries] = False
            if not same_part:
                linked &= own[queries][:, None] != own[None, :]
            counts[queries] = linked @ copies
            query, other = np.nonzero(linked)
            _unite(roots, queries[query], other)
        smallest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(smallest, roots, ids)
        return pd.DataFrame({"vec_id": ids, "n_links": counts, "root": smallest[roots]})

    return find


def _unite(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give the ends of every link the same, smallest root."""
    while len(left):
        low, high = np.minimum(roots[left], roots[right]), np.maximum(roots[left], roots[right])
        apart = low != high
        left, right = left[apart], right[apart]
        np.minimum.at(roots, high[apart], low[apart])
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _search_shards(shards: DataFrame, beam: int) -> DataFrame:
    """Link counts and roots from all shards: by graph where a task holds the shard, else by comparing its parts."""
    found = "vec_id long, n_links long, root long"
    whole = shards.where("parts = 1")
    lists = whole.groupBy(*SHARD).applyInPandas(_build, "vec_id long, neighbours array<long>")
    united = lists.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
    searched = whole.join(united.hint("rebalance"), "vec_id").groupBy(*SHARD).applyInPandas(_searcher(beam), found)
    compared = shards.where("parts > 1").groupBy(*SHARD).applyInPandas(_searcher(float("inf")), found)
    return searched.unionByName(compared)


def exact_link_counts(vectors: DataFrame, queries: pd.DataFrame) -> DataFrame:
    """True number of links of each query vector (vec_id, label, size, values) to the copies of others."""
    groups = {key: (group["vec_id"].to_numpy(), _units(group["values"])) for key, group in queries.groupby(["label", "size"])}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, group in batch.groupby(["label", "size"]):
                if key in groups:
                    ids, units = groups[key]
                    linked = (units @ _units(group["values"]).T >= COSINE) & (ids[:, None] != group["vec_id"].to_numpy())
                    yield pd.DataFrame({"vec_id": ids, "n_true": linked @ group["copies"].to_numpy()})

    found = vectors.mapInPandas(compare, "vec_id long, n_true long")
    return found.groupBy("vec_id").agg(F.sum("n_true").alias("n_true"))


def near_duplicates(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row.

    Rows link when their labels are equal and their cosine is at least COSINE. Rows without
    label, and vectors that are null, zero, or hold null or non-finite components, have no
    links. Equal vectors link, so a repeated row links with its repetition.
    """
    shared_dir(embeddings.sparkSession)
    keyed = _with_copy_key(embeddings)
    copies = keyed.where("copy_key IS NOT NULL").groupBy("copy_key").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
    ).checkpoint()
    # One row stands for all copies, so that a vector with very many of them costs no more than another.
    vectors = keyed.join(copies, ["vec_id", "copy_key"]).dropDuplicates(["vec_id", "copy_key"]).checkpoint()
    centres = _centres(vectors)
    audited = vectors.orderBy(F.xxhash64(F.lit("audit"), "vec_id")).limit(AUDITED).toPandas()
    truth = exact_link_counts(vectors, audited).toPandas().set_index("vec_id")["n_true"]
    overlap, beam, most = OVERLAP, BEAM, max(map(len, centres.values()), default=1)
    while True:
        found = _search_shards(_shards(vectors, centres, overlap).checkpoint(), beam).checkpoint()
        counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
        known = counts.where(F.col("vec_id").isin([int(i) for i in truth.index])).toPandas().set_index("vec_id")["n_links"]
        missed = (truth - known.reindex(truth.index, fill_value=0)).clip(lower=0).sum()
        everything = overlap >= most and beam >= PART  # all pairs that can link were compared
        if missed <= (1 - RECALL) * truth.sum() or everything:
            break
        overlap, beam = 2 * overlap, 2 * beam
    roots = connected_components(found.where("root != vec_id").select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    groups = copies.join(counts, "vec_id").join(roots, F.col("vec_id") == F.col("node"), "left").select(
        "copy_key", (F.col("n_links") + F.col("copies") - 1).alias("links"), F.coalesce("component", "vec_id").alias("component")
    )
    return keyed.select("vec_id", "copy_key").join(groups.hint("rebalance"), "copy_key", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: number of near duplicates, its group, and whether it is the one to keep."""
    groups = near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
