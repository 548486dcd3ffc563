"""Mine hard negatives for contrastive training: other-label vectors that score close to a positive.

Vectors are searched through a tree of split points. Each vector belongs to its nearest split point,
and each split point keeps the least and greatest angle to the members of every group. A query that
asks for scores within a window looks for vectors within an annulus of angles around it; a group
whose angles to any split point rule that annulus out is never visited. Leaves are compared exactly,
so the results are those of a full scan. The top level of the tree deals the vectors to tasks, and
each task grows the tree further for its own vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstar.session import shared_dir

#: Components are whole steps of 1/256, up to this many, so that scores are exact integers.
STEPS, MOST_STEPS = 256, 1 << 26
#: Groups that a node is split into, vectors that a leaf holds, and vectors and queries that one task compares.
FAN_OUT, LEAF, VECTORS, QUERIES = 16, 256, 10_000, 2_000
LEAST, MOST = -(1 << 62), 1 << 62
#: Angles are widened by this much against rounding.
SLACK = 1e-6


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows."""
    largest = a.shape[1] * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
    if largest < 1 << 53:  # then floating point is exact too, and faster
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


@dataclass
class Split:
    """Split points of a node and the least and greatest angle from each to the members of each group.

    Vectors get one more component that brings all of them to the length ``reach``; their angle to a
    query then falls exactly as their score rises.
    """

    points: np.ndarray
    reach: float
    least: np.ndarray
    greatest: np.ndarray

    def angles(self, vectors: np.ndarray) -> np.ndarray:
        """Angle of each vector to each split point."""
        missing = lambda rows: np.sqrt(np.maximum(self.reach**2 - (rows.astype(float) ** 2).sum(axis=1), 0))
        products = vectors.astype(float) @ self.points.astype(float).T + np.outer(missing(vectors), missing(self.points))
        return np.arccos(np.clip(products / max(self.reach, 1) ** 2, -1, 1))

    def score_range(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score that each query can have with a member of each group."""
        length = (np.sqrt((queries.astype(float) ** 2).sum(axis=1)) * self.reach)[:, None]
        own = np.arccos(np.clip(queries.astype(float) @ self.points.astype(float).T / np.maximum(length, 1), -1, 1))[:, :, None]
        nearest = np.maximum(own - self.greatest, self.least - own).max(axis=1) - SLACK
        farthest = np.minimum(own + self.greatest, 2 * np.pi - own - self.least).min(axis=1) + SLACK
        return length * np.cos(np.minimum(farthest, np.pi)), length * np.cos(np.maximum(nearest, 0))


def _spread(candidates: np.ndarray, reach: float) -> np.ndarray:
    """Up to FAN_OUT of the candidates, each as far as possible from those before."""
    everything = Split(candidates, reach, *np.zeros((2, 1, 1)))
    chosen, nearest = [0], everything.angles(candidates[:1])[0]
    while len(chosen) < FAN_OUT and nearest.max() > SLACK:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, everything.angles(candidates[chosen[-1:]])[0])
    return candidates[chosen]


class Best:
    """The best vectors that each query has met in each of its windows."""

    def __init__(self, queries: pd.DataFrame, wanted: int, same_label: bool):
        self.ids, self.labels = queries["anchor_id"].to_numpy(), queries["label"].to_numpy()
        self.values = np.array(queries["values"].tolist(), np.int64).reshape(len(queries), -1)
        self.low, self.high = (np.array(queries[side].tolist(), np.int64) for side in ("low", "high"))
        self.wanted, self.same_label, self.met = wanted, same_label, []

    def compare(self, some: np.ndarray, ids: np.ndarray, labels: np.ndarray, values: np.ndarray) -> None:
        """Compare some queries with all vectors of a leaf."""
        scores = _scores(self.values[some], values)
        fits = ((self.labels[some, None] == labels) == self.same_label) & (self.ids[some, None] != ids)
        for window in range(self.low.shape[1]):
            low, high = self.low[some, window, None], self.high[some, window, None]
            held = np.where(fits & (scores >= low) & (scores <= high), scores, LEAST - 1)
            if len(ids) > self.wanted:  # with enough in this leaf, what is worse can't be among the best
                last = np.partition(held, -self.wanted, axis=1)[:, -self.wanted]
                self.low[some, window] = np.maximum(self.low[some, window], last)
                held[held < last[:, None]] = LEAST - 1
            query, row = np.nonzero(held >= LEAST)
            self.met.append((some[query], np.full(len(query), window), held[query, row], ids[row]))

    def result(self) -> pd.DataFrame:
        query, window, score, ids = (np.concatenate(part) for part in zip(*self.met)) if self.met else np.zeros((4, 0), np.int64)
        order = np.lexsort((ids, -score, window, query))
        query, window, score, ids = query[order], window[order], score[order], ids[order]
        fresh = np.r_[True, (np.diff(query) != 0) | (np.diff(window) != 0)][: len(query)]
        place = np.arange(len(query)) - np.maximum.accumulate(np.where(fresh, np.arange(len(query)), 0))
        kept = place < self.wanted
        return pd.DataFrame({
            "anchor_id": self.ids[query[kept]], "place": window[kept].astype(np.int32), "vec_id": ids[kept], "score": score[kept],
        })


def search(best: Best, some: np.ndarray, ids: np.ndarray, labels: np.ndarray, values: np.ndarray) -> None:
    """Search the vectors for some of the queries, splitting them further as long as that is of use."""
    if len(ids) > LEAF:
        reach = float(np.sqrt((values.astype(float) ** 2).sum(axis=1).max()))
        sample = values[np.linspace(0, len(ids) - 1, 4 * FAN_OUT).astype(int)]
        split = Split(_spread(sample, reach), reach, *np.zeros((2, 1, 1)))
        angles = split.angles(values)
        group = angles.argmin(axis=1)
        members = [np.flatnonzero(group == g) for g in range(len(split.points))]
        if max(map(len, members)) < len(ids):
            members = [rows for rows in members if len(rows)]
            split.least = np.stack([angles[rows].min(axis=0) for rows in members], axis=1)
            split.greatest = np.stack([angles[rows].max(axis=0) for rows in members], axis=1)
            least, greatest = split.score_range(best.values[some])
            for number, rows in enumerate(members):
                low, high = best.low[some].min(axis=1), best.high[some].max(axis=1)
                open_ = (greatest[:, number] >= low) & (least[:, number] <= high)
                if open_.any():
                    search(best, some[open_], ids[rows], labels[rows], values[rows])
            return
    for first in range(0, len(ids), 4 * LEAF):  # equal vectors may fill more than a leaf
        part = slice(first, first + 4 * LEAF)
        best.compare(some, ids[part], labels[part], values[part])


@dataclass
class Root:
    """The top level of the tree for vectors of one size; ``parts``: tasks that share each group."""

    split: Split
    parts: np.ndarray


def _usable(embeddings: DataFrame) -> DataFrame:
    """Integer vectors with an id, a label and finite components only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    steps = lambda x: F.greatest(F.least(F.floor(x.cast("double") * STEPS), F.lit(MOST_STEPS)), F.lit(-MOST_STEPS))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", finite)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", steps).alias("values"), F.size("embedding").alias("size"),
    )


def _rows(values: pd.Series, size: int) -> np.ndarray:
    return np.array(values.tolist(), np.int64).reshape(len(values), size)


def plant(vectors: DataFrame) -> dict[int, Root]:
    """Choose the top split points for each size of vector, and measure their groups over all vectors."""
    squares = F.aggregate("values", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    reaches = {size: reach**0.5 for size, reach in vectors.groupBy("size").agg(F.max(squares)).collect()}
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(64 * FAN_OUT).select("size", "values").toPandas()
    points = {size: np.zeros((1, size), np.int64) for size in reaches}
    points |= {size: _spread(_rows(rows["values"], size), reaches[size]) for size, rows in sample.groupby("size")}
    splits = {size: Split(points[size], reaches[size], *np.zeros((2, 1, 1))) for size in reaches}

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby("size"):
                angles = splits[size].angles(_rows(rows["values"], size))
                group = angles.argmin(axis=1)
                for g in np.unique(group):
                    own = angles[group == g]
                    yield pd.DataFrame({
                        "size": size, "grp": g, "point": range(own.shape[1]),
                        "least": own.min(axis=0), "greatest": own.max(axis=0), "rows": len(own),
                    })

    measured = (
        vectors.select("size", "values")
        .mapInPandas(measure, "size int, grp int, point int, least double, greatest double, rows long")
        .groupBy("size", "grp", "point").agg(F.min("least").alias("least"), F.max("greatest").alias("greatest"), F.sum("rows").alias("rows"))
        .toPandas()
    )
    roots = {}
    for size, split in splits.items():
        shape, own = (len(split.points),) * 2, measured[measured["size"] == size]
        split.least, split.greatest, rows = *np.zeros((2, *shape)), np.zeros(shape)
        for side, column in ((split.least, "least"), (split.greatest, "greatest"), (rows, "rows")):
            side[own["point"], own["grp"]] = own[column]
        roots[size] = Root(split, -(-rows[0] // VECTORS).astype(int))
    return roots


MET = "anchor_id long, place int, vec_id long, score long"


def best_in_windows(vectors: DataFrame, queries: DataFrame, roots: dict[int, Root], wanted: int, same_label: bool) -> DataFrame:
    """For each query and each of its windows, the best vectors: ``anchor_id``, ``place`` of the window, ``vec_id``, ``score``.

    ``queries`` holds ``anchor_id``, ``label``, ``values``, ``size`` and the windows' bounds ``low``
    and ``high``. Higher scores come first, then smaller ids.
    """
    blocks = max(1, -(-queries.count() // QUERIES))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby("size"):
                root = roots[size]
                group = root.split.angles(_rows(rows["values"], size)).argmin(axis=1)
                yield rows.assign(grp=group, part=pd.util.hash_array(rows["vec_id"].to_numpy()) % root.parts[group])

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby("size"):
                low, high = rows["low"].map(min).to_numpy()[:, None], rows["high"].map(max).to_numpy()[:, None]
                least, greatest = roots[size].split.score_range(_rows(rows["values"], size))
                open_ = (greatest >= low) & (least <= high) & (roots[size].parts > 0)
                for group in np.flatnonzero(open_.any(axis=0)):
                    for part in range(roots[size].parts[group]):
                        yield rows[open_[:, group]].assign(grp=group, part=part)

    def compare(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asked.empty:
            return pd.DataFrame(columns=["anchor_id", "place", "vec_id", "score"])
        best = Best(asked, wanted, same_label)
        values = _rows(rows["values"], best.values.shape[1])
        search(best, np.arange(len(asked)), rows["vec_id"].to_numpy(), rows["label"].to_numpy(), values)
        return best.result()

    kind = "label long, values array<long>, size int"
    dealt = vectors.mapInPandas(deal, f"vec_id long, {kind}, grp int, part int").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    routed = queries.select("anchor_id", "label", "values", "size", "low", "high").mapInPandas(
        route, f"anchor_id long, {kind}, low array<long>, high array<long>, grp int, part int"
    ).withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int"))
    key = ["size", "grp", "part", "block"]
    met = dealt.groupBy(*key).cogroup(routed.groupBy(*key)).applyInPandas(compare, MET)
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)
) -> DataFrame:
    """The best-scoring vectors of other labels whose score lies within a window below that of a positive.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on it. An
    anchor's positives are the other vectors of its label with the highest inner products. For each
    anchor and positive, the result holds up to ``negatives`` rows whose score is between the two
    percentages of the positive's score. Ties go to the smaller id.

    Rows with a null id, label, vector or component, or a component that is not finite, take no part,
    and vectors of different sizes are never compared. Components are rounded down to 1/256 and held
    within 2^18. An anchor id that repeats counts once, with its smallest label and vector; repeated
    rows of other ids are candidates of their own.
    """
    shared_dir(embeddings.sparkSession)
    vectors = _usable(embeddings)
    roots = plant(vectors)
    anchors = (
        _usable(embeddings.where(is_anchor)).groupBy(F.col("vec_id").alias("anchor_id"))
        .agg(F.min(F.struct("label", "values", "size")).alias("own")).select("anchor_id", "own.*")
    )
    everything = anchors.withColumns({"low": F.array(F.lit(LEAST)), "high": F.array(F.lit(MOST))})
    found = best_in_windows(vectors, everything, roots, positives, same_label=True).checkpoint()
    # With a positive below zero no score fits. Missing windows are filled up with impossible ones.
    bounds = found.where(F.col("score") >= 0).groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct(
        "rank", F.expr(f"({window[0]} * score + 99) div 100").alias("low"), F.expr(f"{window[1]} * score div 100").alias("high"),
    ))).alias("asked"))
    filled = lambda side, rest: F.slice(F.concat(F.col(f"asked.{side}"), F.array_repeat(F.lit(rest), positives)), 1, positives)
    asked = anchors.join(bounds, "anchor_id").withColumns({"low": filled("low", MOST), "high": filled("high", LEAST)})
    chosen = found.select(
        "anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return best_in_windows(vectors, asked, roots, negatives, same_label=False).join(chosen, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
