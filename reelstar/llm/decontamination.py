"""Find training documents that repeat benchmark passages.

Both sides are cut into lower-case words and fingerprinted by winnowing: of every
``WINDOW - GRAM + 1`` consecutive word grams the smallest hash is kept. Two texts that share
``WINDOW`` consecutive words keep the same gram inside the shared run, so joining fingerprints
finds every such run; each joined gram is then extended word by word and only runs of at least
``WINDOW`` words count. Items shorter than ``WINDOW`` words count when they occur whole.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 10
GRAM = 5
#: Grams in one full window; the smallest hash among them is kept.
SPREAD = WINDOW - GRAM + 1
#: Words on either side of a gram that one window around it can reach.
REACH = WINDOW - GRAM
#: Benchmarks of up to this many words are broadcast (about 60 bytes a word once fingerprinted).
BROADCAST_WORDS = 500_000

WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased: runs of ASCII letters, digits and non-ASCII characters."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), WORD_BREAK), "")


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id"
) -> DataFrame:
    """Word runs that documents share with benchmark items.

    Returns a row per document: its id, ``n_words``, ``spans`` (array of start and end word
    positions, end exclusive; they may overlap) and ``items`` (ids of the items found, each
    once). Null and empty texts have no words. Items with equal ids count as one; an item
    without id marks words but is not listed. Rows equal in id and text come back as one.
    """
    items = _hashed(benchmark.select(F.col(item_id).alias("item"), "text"), ["item"])
    sizes = items.agg(
        F.sum(F.size("hashes")).alias("words"),
        F.collect_set(F.when(F.size("hashes") < WINDOW, F.size("hashes"))).alias("short"),
    ).first()
    small = (sizes["words"] or 0) <= BROADCAST_WORDS
    keyed = documents.select(
        F.col(doc_id).alias("doc"), F.xxhash64("text").alias("text_hash"), "text"
    )
    docs = _hashed(keyed, ["doc", "text_hash"])

    found = _long_matches(docs, items.where(F.size("hashes") >= WINDOW), small)
    for length in sorted(n for n in sizes["short"] if n > 0):
        found = found.unionByName(_short_matches(docs, items, length, small))
    return (
        found.groupBy("doc", "text_hash")
        .agg(
            F.max("n_words").alias("n_words"),
            F.collect_set("span").alias("spans"),
            F.collect_set("item").alias("items"),
        )
        .select(F.col("doc").alias(doc_id), "n_words", "spans", "items")
    )


def _hashed(rows: DataFrame, keep: list[str]) -> DataFrame:
    return rows.select(*keep, F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"))


def _fingerprints(rows: DataFrame, keep: list[str]) -> DataFrame:
    """The winnowed grams of each row, with their position and the row's word hashes.

    A row without grams, and the first window of any other, yields a row in any case.
    """
    grams = F.transform(
        F.slice("hashes", 1, F.greatest(F.size("hashes") - (GRAM - 1), F.lit(0))),
        lambda _, i: F.xxhash64(*[F.get("hashes", i + step) for step in range(GRAM)]),
    )
    # The outer form keeps rows without grams and keeps the optimizer from computing the array twice.
    windows = rows.select(*keep, "hashes", grams.alias("grams")).select(
        *keep, "hashes", "grams", F.posexplode_outer("grams").alias("start", "first")
    )
    gram = [F.get("grams", F.col("start") + step) for step in range(SPREAD)]
    last = F.least(F.size("grams") - 1, F.col("start") + SPREAD - 1)
    lowest = windows.select(
        *keep, "hashes", "grams", "start", F.least(*gram).alias("gram"),
        F.least(F.get("grams", F.col("start") - 1), *gram[:-1]).alias("before"),
        F.get("grams", last).alias("newest"),
    )
    position = F.coalesce(
        *[F.when(F.get("grams", F.col("start") + s) == F.col("gram"), F.col("start") + s) for s in reversed(range(SPREAD))]
    )
    # A window picks a new gram when its minimum changed or its newest gram is the minimum.
    fresh = (F.coalesce(F.col("start"), F.lit(0)) == 0) | (F.col("gram") != F.col("before")) | (
        F.col("gram") == F.col("newest")
    )
    return lowest.where(fresh).select(*keep, "hashes", "start", "gram", position.alias("at"))


def _with_surroundings(prints: DataFrame) -> DataFrame:
    """Replace the word hashes of the whole row by its word count and the hashes around the gram."""
    around = F.array(*[F.get("hashes", F.col("at") + step) for step in range(-REACH, GRAM + REACH)])
    return prints.withColumns({"n_words": F.size("hashes"), "around": around}).drop("hashes")


def _run(side: range) -> Column:
    """Equal words in a row on one side of a joined gram, nearest first."""
    steps = F.array(*[F.lit(i) for i in side])
    count = lambda done, i: F.when(
        (done["open"]) & (F.get("around", i) == F.get("item_around", i)),
        F.struct(F.lit(True).alias("open"), (done["n"] + 1).alias("n")),
    ).otherwise(F.struct(F.lit(False).alias("open"), done["n"].alias("n")))
    return F.aggregate(steps, F.struct(F.lit(True).alias("open"), F.lit(0).alias("n")), count)["n"]


def _long_matches(docs: DataFrame, items: DataFrame, small: bool) -> DataFrame:
    """Runs shared with items of at least WINDOW words, and a row without span for each document."""
    wanted = _with_surroundings(_fingerprints(items, ["item"])).select(
        "item", F.col("gram").alias("item_gram"), F.col("around").alias("item_around")
    )
    prints = _fingerprints(docs, ["doc", "text_hash"])
    same_gram = F.col("gram") == F.col("item_gram")
    useful = F.col("item_gram").isNotNull() | (F.coalesce(F.col("start"), F.lit(0)) == 0)
    if small:  # surroundings are cut out for the few joined grams only
        matched = _with_surroundings(prints.join(F.broadcast(wanted), same_gram, "left").where(useful))
    else:  # a shuffle must not carry whole documents
        matched = _with_surroundings(prints).join(wanted, same_gram, "left").where(useful)
    left, right = _run(range(REACH - 1, -1, -1)), _run(range(REACH + GRAM, 2 * REACH + GRAM))
    runs = matched.select(
        "doc", "text_hash", "n_words", "item", "at", left.alias("left"), right.alias("right"),
        F.col("item_gram").isNotNull().alias("joined"),
    )
    real = F.col("joined") & (F.col("left") + F.col("right") + GRAM >= WINDOW)
    span = F.struct(
        (F.col("at") - F.col("left")).alias("start"), (F.col("at") + GRAM + F.col("right")).alias("end")
    )
    return runs.select(
        "doc", "text_hash", "n_words", F.when(real, F.col("item")).alias("item"), F.when(real, span).alias("span")
    )


def _short_matches(docs: DataFrame, items: DataFrame, length: int, small: bool) -> DataFrame:
    """Whole occurrences of the items that have exactly ``length`` words, fewer than WINDOW."""
    whole = items.where(F.size("hashes") == length).select("item", F.xxhash64(*_words_from(F.lit(0), length)).alias("key"))
    places = docs.select("doc", "text_hash", "hashes", F.posexplode_outer("hashes").alias("at", "word")).where(
        F.col("at") <= F.size("hashes") - length
    )
    keyed = places.select(
        "doc", "text_hash", F.size("hashes").alias("n_words"), "at", F.xxhash64(*_words_from(F.col("at"), length)).alias("key")
    )
    span = F.struct(F.col("at").alias("start"), (F.col("at") + length).alias("end"))
    return keyed.join(F.broadcast(whole) if small else whole, "key").select(
        "doc", "text_hash", "n_words", "item", span.alias("span")
    )


def _words_from(start: Column, length: int) -> list[Column]:
    return [F.get("hashes", start + step) for step in range(length)]


def covered(spans: Column) -> Column:
    """Number of positions that lie in at least one of the spans."""
    add = lambda done, s: F.struct(
        (done["n"] + F.greatest(s["end"] - F.greatest(s["start"], done["end"]), F.lit(0))).alias("n"),
        F.greatest(s["end"], done["end"]).alias("end"),
    )
    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), add)["n"]


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the benchmark items found."""
    found = find_overlaps(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    n_hit = covered(F.col("spans")).cast("long")
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns kept, that share no benchmark passage."""
    found = find_overlaps(documents, benchmark)
    dirty = found.where(F.size("spans") > 0).select(F.col("doc_id").alias("dirty_id")).distinct()
    return documents.join(dirty, documents["doc_id"].eqNullSafe(dirty["dirty_id"]), "left_anti")
