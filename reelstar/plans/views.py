"""The reports as SQL views that stay in the catalog.

Each view is stored as text and evaluated when it is read, so it sees files that arrived after
it was published, and with a persistent metastore every later session finds it. The revenue
views read either the source files or, once a build has stored them, the fact and its dimensions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelstar.schemas import SOURCE_TABLES
from reelstar.session import use_utc
from reelstar.sources.raw import source_path
from reelstar.sources.tables import TableStore

#: Revenue by day, category and store, resolved from the source files: a payment counts once, by
#: its earliest row and lowest category, for the store of the staff member who took it.
FROM_SOURCES = """
sellers AS (
    SELECT staff_id, store_id FROM {staff}
    WHERE store_id IN (SELECT store_id FROM {store} WHERE address_id IN (SELECT address_id FROM {address}))
),
rented AS (
    SELECT rental_id, category_id
    FROM {rental} JOIN {inventory} USING (inventory_id) JOIN {film_category} USING (film_id)
    WHERE category_id IN (SELECT category_id FROM {category})
),
chosen AS (
    SELECT min(struct(payment_date, category_id, store_id, amount)) AS line
    FROM (SELECT payment_id, payment_date, staff_id, rental_id, amount FROM {payment})
    JOIN sellers USING (staff_id) JOIN rented USING (rental_id)
    GROUP BY payment_id
),
daily AS (
    SELECT to_date(line.payment_date) AS date_id, line.category_id AS category_key, line.store_id AS store_key,
           sum(line.amount) AS revenue, count(*) AS fact_rows
    FROM chosen GROUP BY ALL
),
categories AS (SELECT category_id AS category_key, category_id, name AS category_name FROM {category}),
stores AS (
    SELECT store_id AS store_key, store_id, manager_staff_id, city, country
    FROM {store} JOIN {address} USING (address_id)
)"""

FROM_WAREHOUSE = """
daily AS (
    SELECT date_id, category_sk AS category_key, store_sk AS store_key,
           sum(revenue_amount) AS revenue, count(*) AS fact_rows
    FROM {fact_revenue} GROUP BY ALL
),
categories AS (SELECT category_sk AS category_key, category_id, category_name FROM {dim_category}),
stores AS (SELECT store_sk AS store_key, store_id, manager_staff_id, city, country FROM {dim_store})"""

STAR = """,
star AS (
    SELECT date_id, year(date_id) AS year, quarter(date_id) AS quarter, month(date_id) AS month,
           date_format(date_id, 'MMMM') AS month_name, weekofyear(date_id) AS week,
           date_format(date_id, 'EEEE') AS day_name, category_id, category_name,
           store_id, manager_staff_id, city, country, revenue, fact_rows
    FROM daily JOIN categories USING (category_key) JOIN stores USING (store_key)
)
"""

TOTAL = "CAST(sum(revenue) AS DECIMAL(20, 2))"

REVENUE_VIEWS = {
    "v_revenue_daily_basic": f"""
        SELECT date_id, {TOTAL} AS total_revenue, sum(fact_rows) AS payments_count
        FROM star GROUP BY date_id ORDER BY date_id""",
    "v_revenue_rolling": f"""
        SELECT *, sum(total_revenue) OVER (ORDER BY date_id ROWS 6 PRECEDING) AS revenue_7d,
               sum(total_revenue) OVER (ORDER BY date_id ROWS 29 PRECEDING) AS revenue_30d
        FROM (SELECT date_id, {TOTAL} AS total_revenue, sum(fact_rows) AS payments_count FROM star GROUP BY date_id)
        ORDER BY date_id""",
    "v_revenue_star_daily": f"""
        SELECT date_id, year, quarter, month, month_name, week, category_name, store_id, manager_staff_id,
               city, country, {TOTAL} AS revenue
        FROM star GROUP BY ALL ORDER BY date_id""",
    "v_revenue_monthly_category": f"""
        SELECT year, month, month_name, category_name, {TOTAL} AS revenue
        FROM star GROUP BY ALL ORDER BY year, month, category_name NULLS LAST""",
    "v_top_categories_by_city": f"""
        SELECT *, dense_rank() OVER (PARTITION BY country, city ORDER BY revenue DESC) AS rnk
        FROM (SELECT country, city, category_name, {TOTAL} AS revenue FROM star GROUP BY ALL)""",
    "v_revenue_daily": f"""
        SELECT date_id, year, quarter, month, month_name, week, day_name, {TOTAL} AS total_revenue,
               sum(fact_rows) AS fact_rows
        FROM star GROUP BY ALL ORDER BY date_id""",
    "v_revenue_monthly": f"""
        SELECT year, month, month_name, {TOTAL} AS total_revenue FROM star GROUP BY ALL ORDER BY year, month""",
    "v_revenue_by_category": f"""
        SELECT category_id, category_name, {TOTAL} AS total_revenue, sum(fact_rows) AS fact_rows
        FROM star GROUP BY ALL ORDER BY total_revenue DESC, category_id""",
    "v_revenue_by_store": f"""
        SELECT store_id, {TOTAL} AS total_revenue, sum(fact_rows) AS fact_rows
        FROM star GROUP BY store_id ORDER BY store_id""",
    "v_revenue_store_category": f"""
        SELECT store_id, category_name, {TOTAL} AS total_revenue
        FROM star GROUP BY ALL ORDER BY store_id, total_revenue DESC, category_name NULLS LAST""",
    "v_revenue_by_geography": f"""
        SELECT place.country, place.city, {TOTAL} AS total_revenue
        FROM (SELECT store_id, revenue FROM star)
        JOIN (SELECT store_id, city, country FROM {{store}} JOIN {{address}} USING (address_id)) place USING (store_id)
        GROUP BY ALL ORDER BY total_revenue DESC, country, city""",
    "v_revenue_category_monthly": f"""
        SELECT year, month, month_name, category_name, {TOTAL} AS total_revenue
        FROM star GROUP BY ALL ORDER BY year, month, category_name NULLS LAST""",
    "v_revenue_rolling_7d": f"""
        SELECT *, sum(total_revenue) OVER (ORDER BY date_id ROWS 6 PRECEDING) AS rolling_7d_revenue
        FROM (SELECT date_id, {TOTAL} AS total_revenue FROM star GROUP BY date_id) ORDER BY date_id""",
}

#: Published on request only.
FURTHER_REVENUE_VIEWS = {
    "v_revenue_by_country": f"""
        SELECT country, {TOTAL} AS total_revenue, sum(fact_rows) AS fact_rows, count(DISTINCT store_id) AS stores
        FROM star GROUP BY country ORDER BY total_revenue DESC, country NULLS LAST""",
    "v_top_stores": f"""
        SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, store_id) AS BIGINT) AS store_rank, *
        FROM (SELECT store_id, place.manager_staff_id, place.city, place.country, {TOTAL} AS total_revenue,
                     sum(fact_rows) AS fact_rows
              FROM (SELECT store_id, revenue, fact_rows FROM star)
              JOIN (SELECT store_id, manager_staff_id, city, country
                    FROM {{store}} JOIN {{address}} USING (address_id)) place USING (store_id)
              GROUP BY ALL)
        ORDER BY store_rank""",
}

CONTACTS = """a.address, a.postal_code AS zip_code, a.phone, a.city, a.country"""

FILMS = """
    WITH casts AS (
        SELECT film_id, category, array_join(array_sort(collect_list({name})), ', ') AS actors
        FROM {{film_actor}} JOIN {{actor}} USING (actor_id)
        JOIN (SELECT film_id, name AS category FROM {{film_category}} JOIN {{category}} USING (category_id)) USING (film_id)
        GROUP BY film_id, category
    )
    SELECT film_id AS fid, title, description, category, CAST(rental_rate AS DECIMAL(4, 2)) AS price, length, rating, actors
    FROM {{film}} JOIN casts USING (film_id)"""

COPY_REVENUE = """
    WITH copies AS (
        SELECT inventory_id, sum(paid) AS paid
        FROM (SELECT rental_id, sum(amount) AS paid
              FROM (SELECT DISTINCT payment_id, payment_date, rental_id, amount FROM {payment}) GROUP BY rental_id)
        JOIN {rental} USING (rental_id) GROUP BY inventory_id
    )"""

SOURCE_VIEWS = {
    "actor_info": """
        WITH entries AS (
            SELECT actor_id, concat(any_value(name), ': ', array_join(array_sort(collect_list(title)), ', ')) AS entry
            FROM {film_actor} JOIN {film_category} USING (film_id) JOIN {film} USING (film_id)
            JOIN (SELECT category_id, name FROM {category}) USING (category_id)
            GROUP BY actor_id, category_id
        )
        SELECT actor_id, first_name, last_name, film_info
        FROM {actor} LEFT JOIN (
            SELECT actor_id, array_join(array_sort(collect_set(entry)), ', ') AS film_info FROM entries GROUP BY actor_id
        ) USING (actor_id)""",
    "customer_list": f"""
        SELECT r.customer_id AS id, concat(r.first_name, ' ', r.last_name) AS name, {CONTACTS},
               if(r.activebool, 'active', '') AS notes, r.store_id AS sid
        FROM {{renter}} r JOIN {{address}} a USING (address_id)""",
    "film_list": FILMS.format(name="concat(first_name, ' ', last_name)"),
    "nicer_but_slower_film_list": FILMS.format(
        name="concat(upper(left(first_name, 1)), lower(substring(first_name, 2)), "
        "upper(left(last_name, 1)), lower(substring(last_name, 2)))"
    ),
    "sales_by_film_category": COPY_REVENUE + """
        SELECT name AS category, CAST(sum(paid) AS DECIMAL(20, 2)) AS total_sales
        FROM copies JOIN {inventory} USING (inventory_id) JOIN {film_category} USING (film_id)
        JOIN (SELECT category_id, name FROM {category}) USING (category_id)
        WHERE film_id IN (SELECT film_id FROM {film})
        GROUP BY name ORDER BY total_sales DESC, category NULLS LAST""",
    "sales_by_store": COPY_REVENUE + """,
        owners AS (
            SELECT store_id, sum(paid) AS paid FROM copies JOIN {inventory} USING (inventory_id) GROUP BY store_id
        )
        SELECT concat(city, ',', country) AS store, manager, CAST(paid AS DECIMAL(20, 2)) AS total_sales
        FROM owners JOIN {store} USING (store_id)
        JOIN (SELECT address_id, city, country FROM {address}) USING (address_id)
        JOIN (SELECT staff_id AS manager_staff_id, concat(first_name, ' ', last_name) AS manager FROM {staff})
        USING (manager_staff_id)
        ORDER BY country NULLS LAST, city NULLS LAST, store_id""",
    "staff_list": f"""
        SELECT s.staff_id AS id, concat(s.first_name, ' ', s.last_name) AS name, {CONTACTS}, s.store_id AS sid
        FROM {{staff}} s JOIN {{address}} a USING (address_id)""",
}


def publish_views(
    spark: SparkSession, folder: str, store: TableStore | None = None, further: bool = False
) -> list[str]:
    """Create or replace the report views over the export in ``folder``; returns their names.

    With ``store``, revenue views read the tables that the last build stored there. ``further``
    publishes the country and store rankings instead.
    """
    use_utc(spark)
    tables = {name: f"parquet.`{source_path(folder, name)}`" for name in SOURCE_TABLES}
    lines = FROM_SOURCES
    if store is not None:
        lines = FROM_WAREHOUSE
        for name in ("fact_revenue", "dim_category", "dim_store"):
            parts = [f"SELECT * FROM parquet.`{path}`" for path in store.current(name)[1]]
            tables[name] = f"({' UNION ALL '.join(parts)})"
    revenue = FURTHER_REVENUE_VIEWS if further else REVENUE_VIEWS
    views = {name: f"WITH {lines}{STAR}{select}" for name, select in revenue.items()}
    if not further:
        views |= SOURCE_VIEWS
    for name, text in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {text.format(**tables)}")
    return list(views)
