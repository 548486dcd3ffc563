"""The searchable term index of films.

A film's text is its title, one space, and its description. Terms are the maximal runs of
Unicode letters or digits, lower-cased, numbered from 1 in order before stop words are
dropped; there is no stemming. The index holds one row per film and distinct term with the
ascending list of the term's positions. Long descriptions are indexed in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.functions.text import STOP_WORDS, terms


def film_terms(film: DataFrame) -> DataFrame:
    text = F.when(
        F.col("description").isNull(), F.col("title")
    ).otherwise(F.concat(F.col("title"), F.lit(" "), F.col("description")))
    exploded = film.select("film_id", F.posexplode(terms(text)).alias("pos", "term"))
    return (
        exploded.where(~F.col("term").isin(*STOP_WORDS))
        .groupBy("film_id", "term")
        .agg(F.array_sort(F.collect_list((F.col("pos") + 1).cast("int"))).alias("positions"))
    )


def search_films(index: DataFrame, queries: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` films of each search, most hits first, ties by smaller film id.

    ``index`` is a stored term index and ``queries`` holds ``query`` and ``kind``. 'words' finds films
    that hold all terms of the query anywhere, and hits are all their positions; 'phrase' finds films
    where the terms follow each other, and hits are the places where they do. Stop words in a query
    are passed over. Each search starts from the films of its rarest term, so common terms cost little.
    """
    asked = queries.select("query", "kind").distinct().withColumn(
        "wanted", F.filter(terms("query"), lambda term: ~term.isin(*STOP_WORDS))
    ).where(F.size("wanted") > 0)
    films = index.groupBy("term").agg(F.count("*").alias("films"))
    rarest = (
        asked.select("query", "kind", "wanted", F.explode("wanted").alias("term")).join(films, "term", "left")
        .groupBy("query", "kind", "wanted").agg(F.min_by("term", F.coalesce("films", F.lit(0))).alias("term"))
    )
    entries = (
        rarest.join(index.select("term", "film_id"), "term")
        .select("query", "kind", "wanted", "film_id", F.explode(F.array_distinct("wanted")).alias("term"))
        .join(index, ["film_id", "term"])
    )
    held = entries.groupBy("query", "kind", "wanted", "film_id").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "positions"))).alias("places")
    ).where(F.size("places") == F.size(F.array_distinct("wanted")))
    anywhere = F.aggregate(F.map_values("places"), F.lit(0), lambda total, places: total + F.size(places))
    starts = F.transform("wanted", lambda term, after: F.transform(F.col("places")[term], lambda place: place - after))
    in_order = F.size(F.aggregate(starts, starts[0], F.array_intersect))
    hits = F.when(F.col("kind") == "phrase", in_order).otherwise(anywhere).cast("long")
    order = Window.partitionBy("query", "kind").orderBy(F.desc("hits"), "film_id")
    return held.withColumn("hits", hits).where("hits > 0").withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= best
    ).select("query", "kind", "place", "film_id", "hits")
