"""Film search, common customers, the revenue cube and forecasts against plain versions."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelstar import jobs
from reelstar.functions.text import STOP_WORDS
from reelstar.plans.film_text import film_terms, search_films
from reelstar.plans.forecast import category_demand_forecast
from reelstar.plans.warehouse import Warehouse
from reelstar.sources.tables import TableStore
from tests.conftest import assert_matches_sql, duck_with_fact


def plain_search(texts: dict[int, str], query: str, kind: str) -> list[tuple]:
    split = lambda text: re.findall(r"[^\W_]+", text.lower())
    wanted = [term for term in split(query) if term not in STOP_WORDS]
    found = []
    for film, text in texts.items():
        words = split(text)
        if not wanted or not set(wanted) <= set(words):
            continue
        if kind == "words":
            hits = sum(word in wanted for word in words)
        else:
            hits = sum(words[i : i + len(wanted)] == wanted for i in range(len(words)))
        found += [(-hits, film)] if hits else []
    return [(query, kind, place, film, -hits) for place, (hits, film) in enumerate(sorted(found)[:10], 1)]


def test_searches_match_a_scan_of_all_texts(spark, sf_small, tmp_path):
    film = Warehouse(spark, sf_small).sources.film
    texts = {r.film_id: " ".join(filter(None, [r.title, r.description])) for r in film.collect()}
    store = TableStore(spark, str(tmp_path))
    store.replace("terms", film_terms(film))
    said = sorted({" ".join(t.split()[i : i + 3]) for t in texts.values() for i in (0, 4)})[::5]
    said += ["the", "", "no such words", texts[min(texts)].split()[0].lower() * 2, "a of " + texts[max(texts)].split()[0]]
    queries = [(query, kind) for query in said for kind in ("phrase", "words")]
    got = search_films(store.read("terms"), spark.createDataFrame(queries * 2, "query string, kind string"))
    assert sorted(map(tuple, got.collect())) == sorted(row for query in queries for row in plain_search(texts, *query))


def test_common_customers_match_a_plain_count(spark, sf_small):
    s = Warehouse(spark, sf_small).sources
    film_of = {r.inventory_id: r.film_id for r in s.inventory.collect()}
    renters = defaultdict(set)
    for r in s.rental.collect():
        if r.inventory_id in film_of:
            renters[film_of[r.inventory_id]].add(r.customer_id)
    expected = []
    for film, own in renters.items():
        likeness = [(-len(own & them) / len(own | them), other, len(own & them)) for other, them in renters.items() if other != film and own & them]
        expected += [(film, place, other, shared, -score) for place, (score, other, shared) in enumerate(sorted(likeness)[:10], 1)]
    got = jobs.films_rented_together(spark, sf_small)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_cube_matches_sql(spark, sf_small, warehouse_dir):
    con = duck_with_fact(spark, sf_small)
    wh = Warehouse(spark, sf_small)
    for name in ("dim_store", "dim_category"):
        con.register(name, getattr(wh, name).toArrow())
    assert_matches_sql(jobs.revenue_cube(spark, sf_small), con, """
        SELECT year(date_id) AS year, quarter(date_id) AS quarter, month(date_id) AS month, country, city, store_id, category_name,
               CAST(sum(revenue_amount) AS DECIMAL(20, 2)) AS revenue, count(*) AS payments
        FROM fact JOIN dim_store USING (store_sk) JOIN dim_category USING (category_sk)
        GROUP BY ROLLUP (year(date_id), quarter(date_id), month(date_id)), ROLLUP (country, city, store_id), CUBE (category_name)
    """)


@pytest.mark.parametrize("size", ["sf_small", "sf_medium"])
def test_forecast_beats_the_mean_of_recent_weekdays(spark, request, size):
    star, first = Warehouse(spark, request.getfixturevalue(size)), dt.date(2022, 7, 1)
    daily = defaultdict(float)
    names = {r.category_sk: r.category_name for r in star.dim_category.collect()}
    for r in star.fact.groupBy("category_sk", "date_id").agg(F.sum("revenue_amount").alias("r")).collect():
        daily[names[r.category_sk], r.date_id] += float(r.r)
    rows = category_demand_forecast(star, first).collect()
    assert {(r.category_name, r.date_id) for r in rows} == {
        (name, first + dt.timedelta(days=d)) for name, day in daily if day < first for d in range(31)
    }
    weeks = lambda day: [first - dt.timedelta(days=7 * w - (day - first).days % 7) for w in (1, 2, 3, 4)]
    simple = sum(abs(sum(daily[r.category_name, d] for d in weeks(r.date_id)) / 4 - daily[r.category_name, r.date_id]) for r in rows)
    assert sum(abs(r.forecast - daily[r.category_name, r.date_id]) for r in rows) < simple


def test_forecast_ignores_later_payments(spark, sf_small):
    star, first = Warehouse(spark, sf_small), dt.date(2022, 6, 1)
    before = sorted(map(tuple, category_demand_forecast(star, first, 3).collect()))
    star.fact = star.fact.where(F.col("date_id") < F.lit(first)).unionByName(
        star.fact.where(F.col("date_id") >= F.lit(first)).withColumn("revenue_amount", F.lit(Decimal("9.00")).cast("decimal(10,2)"))
    )
    assert sorted(map(tuple, category_demand_forecast(star, first, 3).collect())) == before
