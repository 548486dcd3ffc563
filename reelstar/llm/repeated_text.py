"""Remove passages that occur more than once in a corpus.

Every string of LENGTH bytes that also starts anywhere else is found by two-stage suffix
sorting. To spread the work, each such window has an anchor: of the places inside it where a
larger byte follows, so that the suffix is smaller than the next one, that with the smallest
hashed gram. Equal windows have equal anchors, so only texts around a common anchor are
compared. There the suffixes at the anchors are sorted directly, the order of all others is
induced from it by passes over byte buckets, and common prefixes of neighbours in that order
tell which windows repeat. A window whose bytes never rise, such as a ruled line, has no such
place and takes any gram.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.session import shared_dir

LENGTH = 200
GRAM_BITS = 5
GRAM = 1 << GRAM_BITS
#: Gram positions in a window, and the farthest that a window starts before its anchor.
PLACES = LENGTH - GRAM + 1
REACH = PLACES - 1
#: Texts that are sorted together at most.
BATCH = 20_000
#: An anchor with more different texts than this would not fit a batch; its windows are counted one by one.
BUSY = BATCH

_random = np.random.default_rng(5)
BYTE_CODES = _random.integers(0, 2**64, 256, dtype=np.uint64)
FACTORS = _random.integers(0, 2**64, GRAM_BITS, dtype=np.uint64) | np.uint64(1)
LOW = np.uint64(0xFFFFFFFF)
TOP = np.uint64(1 << 63)


def anchored_runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, position and hash of the anchor, for runs of windows with one anchor."""
    if len(data) < LENGTH:
        return tuple(np.empty((4, 0), np.int64))
    values = np.frombuffer(data, np.uint8)
    grams = BYTE_CODES[values]
    for power in range(GRAM_BITS):
        step = 1 << power
        grams = grams[:-step] * FACTORS[power] + grams[step:]
    grams ^= grams >> np.uint64(29)
    rises = values[: len(grams)] < values[1 : len(grams) + 1]  # so the suffix here is smaller than the next one
    rank = np.where(rises, grams & ~TOP, grams | TOP)
    lowest, width = (rank & ~LOW) | np.arange(len(grams), dtype=np.uint64), 1
    while 2 * width <= PLACES:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[: len(lowest) - (PLACES - width)], lowest[PLACES - width :])
    anchor = (lowest & LOW).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    return first, np.diff(first, append=len(anchor)), anchor[first], grams[anchor[first]].view(np.int64)


RUN = "doc struct<a:long,b:long>, first int, windows int, anchor long, content long"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list[np.ndarray]] = [[], [], [], [], []]
        for row, text in enumerate(batch.column(1).to_pylist()):
            data = (text or "").encode()
            first, windows, _, anchor = anchored_runs(data)
            ends = first + windows + LENGTH - 1
            content = [xxhash.xxh64_intdigest(data[s:e]) for s, e in zip(first.tolist(), ends.tolist(), strict=True)]
            found = np.full(len(first), row), first, windows, anchor, np.array(content, np.uint64).view(np.int64)
            for column, values in zip(columns, found, strict=True):
                column.append(values)
        if columns[0]:
            rows, *others = map(np.concatenate, columns)
            types = pa.int32(), pa.int32(), pa.int64(), pa.int64()
            arrays = [batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, others, types)]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc", "first", "windows", "anchor", "content"])


def repeated_windows(texts: np.ndarray, anchors: np.ndarray, before: np.ndarray, rights: np.ndarray) -> np.ndarray:
    """Which windows repeat in another row, by row and distance (0 to REACH) before the anchor.

    Row i of ``texts`` has its anchor at column REACH, ``before[i]`` bytes in front of it and
    ``rights[i]`` bytes from it on; only rows with equal ``anchors`` are compared.
    """
    count = len(texts)
    marks = np.zeros((count, PLACES), bool)
    right = np.ascontiguousarray(texts[:, REACH:])
    keys = right.view(">u8").T[::-1]
    order = np.lexsort([*keys, anchors])  # the suffixes at the anchors, sorted directly
    group = np.unique(anchors, return_inverse=True)[1]
    one, two = order[:-1], order[1:]
    unequal = right[one] != right[two]
    common = np.where(unequal.any(axis=1), unequal.argmax(axis=1), LENGTH)
    common = np.minimum(common, np.minimum(rights[one], rights[two]))
    common = np.concatenate([[0], np.where(group[one] == group[two], common, 0)])
    for distance in range(PLACES):
        if distance:  # the suffixes one byte further left, induced from the order so far
            old = np.flatnonzero(before[order] >= distance)
            if len(old) < 2:
                break
            bucket = group[order[old]] * 256 + texts[order[old], REACH - distance]
            moved = np.argsort(bucket, kind="stable")
            bucket, old = bucket[moved], old[moved]
            same = np.flatnonzero(bucket[1:] == bucket[:-1]) + 1
            spans = np.stack([old[same - 1] + 1, old[same] + 1], axis=1).ravel()
            lengths = np.minimum.reduceat(np.append(common, 0), spans)[::2] if len(spans) else spans
            order, common = order[old], np.zeros(len(old), np.int64)
            common[same] = lengths + 1
        long = np.flatnonzero(common >= LENGTH)
        marks[order[long], distance] = marks[order[long - 1], distance] = True
    return marks


def _sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated windows of the texts around each anchor; rows come sorted by anchor."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BATCH:
            rows = pd.concat(held, ignore_index=True)
            last = rows["anchor"] == rows["anchor"].iloc[-1]  # may go on in the next batch
            held = [rows[last]]
            yield from _repeats(rows[~last])
    if held:
        yield from _repeats(pd.concat(held, ignore_index=True))


def _repeats(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    if not len(rows):
        return
    before, sizes = rows["before"].to_numpy(), rows["text"].map(len).to_numpy()
    texts = np.zeros((len(rows), REACH + LENGTH), np.uint8)
    for line, text, start in zip(texts, rows["text"], REACH - before, strict=True):
        line[start : start + len(text)] = np.frombuffer(text, np.uint8)
    marks = repeated_windows(texts, rows["anchor"].to_numpy(), before, sizes - before)
    edges = np.diff(np.pad(marks[:, ::-1], ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, start = np.nonzero(edges == 1)
    stop = np.nonzero(edges == -1)[1]
    offset = before[row] - REACH
    found = rows[["anchor", "content"]].iloc[row].reset_index(drop=True)
    yield found.assign(**{"from": start + offset, "to": stop + offset})


def _wanted_runs(batch: pd.DataFrame) -> Iterator[tuple[int, int, int, bytes]]:
    """Anchor, content hash, bytes before the anchor, and text of the wanted runs."""
    for text, wanted in zip(batch["text"], batch["wanted"], strict=True):
        data = text.encode()
        first, windows, at, anchor = anchored_runs(data)
        for i in np.searchsorted(first, np.sort(np.asarray(wanted, dtype=np.int64))):
            part = data[first[i] : first[i] + windows[i] + LENGTH - 1]
            content = np.uint64(xxhash.xxh64_intdigest(part)).astype(np.int64)
            yield anchor[i], content, at[i] - first[i], part


def _wanted_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame(_wanted_runs(batch), columns=["anchor", "content", "before", "text"])


def _single_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distance to the anchor and hash of each window, for anchors too common to sort their texts in one task."""
    for batch in batches:
        for anchor, content, before, text in _wanted_runs(batch):
            hashes = [xxhash.xxh64_intdigest(text[i : i + LENGTH]) for i in range(len(text) - LENGTH + 1)]
            windows = np.array(hashes, np.uint64).view(np.int64)
            start = np.arange(len(windows))
            yield pd.DataFrame(
                {"anchor": anchor, "content": content, "from": start, "distance": before - start, "window": windows}
            )


def find_repeats(documents: DataFrame) -> DataFrame:
    """The documents with ``repeats``: byte ranges (start, end exclusive) covered by repeated strings.

    Ranges may touch or overlap, and are null where nothing repeats. Null texts count as empty;
    rows that are equal in all columns are separate documents, so they repeat each other. All other
    columns are kept, except an earlier ``repeats``.
    """
    shared_dir(documents.sparkSession)
    documents = documents.drop("repeats")
    doc = "doc" + "_" * max(map(len, documents.columns))  # a name that no column has
    # 128 bits each tell documents apart, and texts around an anchor (by its own hash and theirs).
    halves = F.xxhash64("doc_id", "text").alias("a"), F.xxhash64(F.lit("b"), "doc_id", "text").alias("b")
    keyed = documents.withColumn(doc, F.struct(*halves))
    text_key = ["anchor", "content"]
    runs = keyed.select(doc, "text").mapInArrow(_runs, RUN)
    met = runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
    met = met.where("n > 1").select(F.col("anchor").alias("met"), (F.col("low") != F.col("high")).alias("mixed"))
    places = runs.join(met.hint("rebalance"), F.col("anchor") == F.col("met")).drop("met").checkpoint()

    # Equal texts around an anchor repeat as a whole; one of them is enough to sort against others.
    texts = places.groupBy(text_key).agg(
        F.count("*").alias("n"), F.max("mixed").alias("mixed"), F.min(F.struct("doc", "first")).alias("example")
    ).checkpoint()
    # Same columns as in the last join below, so that the documents are shuffled only once.
    wanted_docs = lambda runs: keyed.select("doc_id", "text", doc).join(
        runs.groupBy(F.col("example.doc").alias(doc)).agg(F.collect_set("example.first").alias("wanted")), doc
    ).select("doc_id", "text", "wanted")
    busy = texts.where("mixed").groupBy(F.col("anchor").alias("busy")).count().where(F.col("count") > BUSY).select("busy")
    compared = texts.where("mixed").join(busy.hint("rebalance"), F.col("anchor") == F.col("busy"), "left").checkpoint()
    sorted_texts = (
        wanted_docs(compared.where("busy is null")).mapInPandas(_wanted_texts, "anchor long, content long, before int, text binary")
        .repartition("anchor").sortWithinPartitions("anchor")
    )
    partly = sorted_texts.mapInPandas(_sort, "anchor long, content long, from int, to int")
    single = wanted_docs(compared.where("busy is not null")).mapInPandas(
        _single_windows, "anchor long, content long, from int, distance int, window long"
    )
    window_key = ["anchor", "distance", "window"]
    again = single.groupBy(window_key).count().where("count > 1").select(window_key).hint("rebalance")
    partly = partly.unionByName(single.join(again, window_key).select(*text_key, "from", (F.col("from") + 1).alias("to")))
    wholly = texts.where("n > 1").select(*text_key, F.lit(0).alias("from"), F.lit(None).cast("int").alias("to"))
    found = wholly.unionByName(partly.join(wholly.select(text_key), text_key, "left_anti")).hint("rebalance")
    start = F.col("first") + F.col("from")
    end = F.col("first") + F.coalesce("to", "windows") + LENGTH - 1
    ranges = places.join(found, text_key).groupBy(F.col("doc").alias(doc)).agg(
        F.collect_set(F.struct(start.alias("start"), end.alias("end"))).alias("repeats")
    )
    return keyed.join(ranges, doc, "left").drop(doc)


def cut(text: str | None, repeats: object) -> tuple[bytes, int]:
    """What is left of a text's bytes without the ranges, and the number of separate runs removed."""
    data, kept, done, runs = (text or "").encode(), [], 0, 0
    for start, end in sorted((r["start"], r["end"]) for r in (repeats if repeats is not None else ())):
        if start > done or not runs:
            kept.append(data[done:start])
            runs += 1
        done = max(done, end)
    return b"".join([*kept, data[done:]]), runs


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed as repeated, and a digest of what is kept."""

    @F.pandas_udf("struct<n_kept:long,n_spans:long,kept_sha256:string>")
    def summary(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        cuts = [cut(t, r) for t, r in zip(texts, repeats, strict=True)]
        return pd.DataFrame(
            [(len(kept), runs, hashlib.sha256(kept).hexdigest()) for kept, runs in cuts],
            columns=["n_kept", "n_spans", "kept_sha256"],
        )

    found = find_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select("doc_id", size.alias("n_bytes"), summary("text", "repeats").alias("kept")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.col("kept.n_kept")).alias("n_removed"), "kept.n_spans", "kept.kept_sha256"
    )
