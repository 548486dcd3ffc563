"""Score document quality from simple text statistics.

Random Fourier features of the statistics approximate a Gaussian kernel, so a linear model on
them draws curved boundaries. Its ridge solution needs only the sums of products of features,
which are added up over partitions. Isotonic calibration on labels kept out of the fit turns
the raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.session import shared_dir

#: Documents are rejected below this probability of good quality.
ACCEPTED = 0.3
#: Of five label folds the first is never learned from, the last calibrates and the others fit.
FOLDS = 5
FEATURES = 384
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
CALIBRATION_BINS = 400

PUNCTUATION = b".,;:!?'\"()-"
STATISTICS = [
    "log_bytes", "log_words", "upper", "lower", "digits", "non_ascii", "punctuation", "exclamations",
    "other_symbols", "line_breaks", "word_length", "distinct_words", "distinct_lines", "commonest_word",
    "words_ending_in_symbol", "capitalised_words",
]


def _byte_classes() -> np.ndarray:
    """Which bytes belong to the classes upper, lower, digits, non-ASCII, punctuation, ! and other symbols."""
    codes = np.arange(256)
    between = lambda low, high: (codes >= ord(low)) & (codes <= ord(high))
    letters = between("A", "Z"), between("a", "z"), between("0", "9"), codes >= 128
    marks = np.isin(codes, list(PUNCTUATION)), codes == ord("!")
    other = (codes > 32) & (codes < 127) & ~np.any([*letters, *marks], axis=0)
    return np.array([*letters, *marks, other, codes == 10], dtype=float)


BYTE_CLASSES = _byte_classes()


def text_statistics(text: str | None) -> list[float]:
    """The STATISTICS of a whole text; all zero for null and empty texts."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    lines = [line for line in data.split(b"\n") if line]
    shares = BYTE_CLASSES @ np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data)
    endings = np.frombuffer(b"".join(word[-1:] for word in words), np.uint8)
    starts = np.frombuffer(b"".join(word[:1] for word in words), np.uint8)
    names, counts = np.unique(np.array([hash(word) for word in words]), return_counts=True)
    return [
        np.log1p(len(data)), np.log1p(len(words)), *shares, len(data) / len(words), len(names) / len(words),
        len(set(lines)) / len(lines), counts.max() / len(words), BYTE_CLASSES[6][endings].mean(),
        BYTE_CLASSES[0][starts].mean(),
    ]


def statistics(text: Column) -> Column:
    """The statistics of a text column as an array of floats."""

    @F.pandas_udf("array<float>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts], dtype=object)

    return measured(text)


@dataclass
class QualityModel:
    """A fitted scorer; small enough to travel with every task."""

    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    levels: np.ndarray
    chances: np.ndarray

    def raw(self, measured: pd.Series) -> np.ndarray:
        return self.kernel_features(measured) @ self.weights

    def kernel_features(self, measured: pd.Series) -> np.ndarray:
        rows = np.array(measured.tolist(), dtype=float).reshape(-1, len(self.centre))
        waves = np.cos((rows - self.centre) / self.spread @ self.directions + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(rows), 1))])

    def score(self, measured: Column) -> Column:
        """Probability of good quality, 0 to 1, from a statistics column."""

        @F.pandas_udf("double")
        def calibrated(values: pd.Series) -> pd.Series:
            return pd.Series(np.interp(self.raw(values), self.levels, self.chances))

        return calibrated(measured)


def fit(labelled: DataFrame, seed: int = 7) -> QualityModel:
    """Fit to rows of ``measured`` (statistics), ``good`` (0 or 1) and ``fold``, all rows used.

    Rows of fold FOLDS - 1 calibrate, the others fit. Without any rows every score is 0.5.
    """
    size = len(STATISTICS)
    values = [F.col("measured")[i].cast("double") for i in range(size)]
    summary = labelled.agg(F.count("*"), *map(F.avg, values), *map(F.stddev_pop, values)).first()
    rng = np.random.default_rng(seed)
    model = QualityModel(
        np.array(summary[1 : size + 1], float), np.maximum(np.array(summary[size + 1 :], float), 1e-6),
        rng.normal(size=(size, FEATURES)) / KERNEL_WIDTH, rng.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]),
    )
    if not summary[0]:
        return model

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            waves = model.kernel_features(batch["measured"])
            total += waves.T @ np.hstack([waves, batch[["good"]].to_numpy(float)])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    fitted = labelled.where(F.col("fold") != FOLDS - 1).select("measured", "good")
    sums = fitted.mapInPandas(products, "sums binary").rdd.map(lambda row: np.frombuffer(row[0])).treeReduce(np.add)
    sums = sums.reshape(FEATURES + 1, FEATURES + 2)
    rows = max(sums[-1, -2], 1.0)  # the constant feature counts the rows
    model.weights = np.linalg.solve(sums[:, :-1] / rows + RIDGE * np.eye(FEATURES + 1) / FEATURES, sums[:, -1] / rows)

    @F.pandas_udf("double")
    def raw(values: pd.Series) -> pd.Series:
        return pd.Series(model.raw(values))

    kept_out = labelled.where(F.col("fold") == FOLDS - 1)
    level = F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), raw("measured"))) * CALIBRATION_BINS / 3)
    bins = kept_out.groupBy(level.alias("level")).agg(F.avg("good").alias("good"), F.count("*").alias("n")).toPandas()
    if len(bins):
        bins = bins.sort_values("level")
        model.levels = bins["level"].to_numpy() * 3 / CALIBRATION_BINS
        model.chances = isotonic(bins["good"].to_numpy(), bins["n"].to_numpy(float))
    return model


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Closest never-falling sequence: neighbours out of order are pooled to their mean."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, weight, size = pools.pop()
            held = pools[-1]
            held[0] = (held[0] * held[1] + value * weight) / (held[1] + weight)
            held[1] += weight
            held[2] += size
    return np.concatenate([np.full(int(size), value) for value, _, size in pools])


def fold_of(doc_id: Column) -> Column:
    """Label fold of a document, from its id alone."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % FOLDS).cast("int")


def learn(measured: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit to documents with ``measured`` statistics and the ``quality`` labels of some of them.

    Labels of fold 0 are never looked at, nor are rows without id or label.
    """
    rated = labels.where("quality is not null").select("doc_id", F.col("quality").alias("good")).where(fold_of(F.col("doc_id")) != 0)
    joined = measured.select("doc_id", "measured").join(rated, "doc_id")
    return fit(joined.withColumn("fold", fold_of(F.col("doc_id"))).checkpoint())


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``measured`` of each document, stored in the shared folder for reuse."""
    shared_dir(documents.sparkSession)
    return documents.select("doc_id", statistics(F.col("text")).alias("measured")).checkpoint()


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, all columns kept, that a model learned from the labels accepts."""
    model = learn(measure(documents), labels)
    return documents.where(model.score(statistics(F.col("text"))) >= ACCEPTED)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: probability of good quality and whether it is accepted."""
    measured = measure(spark.read.parquet(f"{folder}/documents.parquet"))
    model = learn(measured, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = measured.select("doc_id", (fold_of(F.col("doc_id")) == 0).alias("held_out"), model.score(F.col("measured")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
