"""Films that the same customers rent, for recommendations and joint promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.operators.joins import join_small, spread
from reelstar.session import shared_dir
from reelstar.sources.raw import Sources

#: Tasks that share the pairs of one film.
FILM_PARTS = 16


def films_rented_together(s: Sources, best: int = 10) -> DataFrame:
    """For each rented film the ``best`` others with the largest share of common customers.

    The similarity of two films is the number of customers who rented both over the number who
    rented either; ties go to the smaller film id.

    Pairs are counted customer by customer, which the films of one person bound. The customer with
    most films may be a counter account that rents nearly everything, so its pairs are not listed.
    Among films that a film shares with this customer only, those with the fewest customers are the
    most similar, and they are the same few for every film.

    Pairs are far more than rentals, so their number is found first. It decides over how many tasks the
    customers are dealt out, as each task holds the pairs that it lists until they are sent on, and then
    the pairs. Those of one film go to up to ``FILM_PARTS`` tasks, as nearly everyone may have rented it;
    each task counts its pairs and passes on only the best.
    """
    shared_dir(s.spark)
    rented = (
        s.table("rental").select("customer_id", "inventory_id")
        .join(s.table("inventory").select("inventory_id", "film_id"), "inventory_id")
        .select("customer_id", "film_id").distinct().checkpoint()
    )
    busiest = rented.groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").first()
    of_busiest = F.col("customer_id") == F.lit(busiest.customer_id if busiest else None).cast("long")
    films = rented.groupBy("film_id").agg(F.count("*").alias("customers"), F.max(of_busiest).alias("shelf")).checkpoint()
    rarest = [r.film_id for r in films.where("shelf").orderBy("customers", "film_id").limit(best + 1).collect()]

    others = rented.where(~of_busiest)
    baskets = others.groupBy("customer_id").agg(F.count("*").alias("films"))
    listed = baskets.agg(F.sum(F.col("films") * F.col("films"))).first()[0]
    others = spread(others, listed or 0, "customer_id")
    pairs = others.join(others.withColumnRenamed("film_id", "other_film_id"), "customer_id").select(
        "film_id", "other_film_id", F.lit(1).cast("long").alias("shared")
    )
    through_busiest = films.where("shelf").select(
        "film_id", F.explode(F.array(*map(F.lit, rarest)).cast("array<long>")).alias("other_film_id"), F.lit(0).cast("long").alias("shared")
    )
    met = pairs.unionByName(through_busiest).where("film_id != other_film_id")
    dealt = spread(met.withColumn("part", F.pmod("other_film_id", F.lit(FILM_PARTS))), listed or 0, "film_id", "part")
    counted = dealt.groupBy("film_id", "part", "other_film_id").agg(F.sum("shared").alias("shared"))
    other = films.select(
        F.col("film_id").alias("other_film_id"), F.col("customers").alias("other_customers"), F.col("shelf").alias("other_shelf")
    )
    both = F.col("shared") + (F.col("shelf") & F.col("other_shelf")).cast("long")
    scored = join_small(join_small(counted, films, "film_id"), other, "other_film_id").withColumn("shared_customers", both)
    similarity = F.col("shared_customers") / (F.col("customers") + F.col("other_customers") - F.col("shared_customers"))
    order = Window.partitionBy("film_id").orderBy(F.desc("similarity"), "other_film_id")
    return scored.withColumn("similarity", similarity).withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= best
    ).select("film_id", "place", "other_film_id", "shared_customers", "similarity")
