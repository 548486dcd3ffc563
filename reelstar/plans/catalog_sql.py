"""Plain SQL statements of the source-table reports and helpers, used by the tests as an
independent check. Each runs on any SQL engine that has the source tables as views."""

from __future__ import annotations

from reelstar.functions.text import STOP_WORDS

SOURCE_SCAN = """
SELECT payment_id, customer_id, staff_id, rental_id, CAST(amount AS DECIMAL(10, 2)) AS amount,
       payment_date
FROM payment
"""

PAYMENT_PARTITIONS = """
SELECT DISTINCT payment_id, customer_id, staff_id, rental_id, CAST(amount AS DECIMAL(10, 2)) AS amount,
       payment_date,
       CAST(date_trunc('month', timezone('UTC', payment_date)) AS DATE) AS payment_month
FROM payment
WHERE payment_date >= TIMESTAMPTZ '2022-03-01 00:00:00+00'
  AND payment_date < TIMESTAMPTZ '2022-06-01 00:00:00+00'
"""

RECORD_HASH = """
SELECT s.store_id, md5(concat_ws('|', s.manager_staff_id, s.address_id, a.city, a.country)) AS record_hash
FROM store s JOIN address a ON a.address_id = s.address_id
"""

SURROGATE_KEYS = """
SELECT rental_id, row_number() OVER (ORDER BY rental_id) AS rental_sk
FROM (SELECT DISTINCT rental_id FROM rental) r
"""

ACTOR_INFO = """
WITH entries AS (
    SELECT fa.actor_id, c.name || ': ' || string_agg(f.title, ', ' ORDER BY f.title) AS entry
    FROM film_actor fa
    JOIN film_category fc ON fc.film_id = fa.film_id
    JOIN film f ON f.film_id = fa.film_id
    JOIN category c ON c.category_id = fc.category_id
    GROUP BY fa.actor_id, fc.category_id, c.name
),
info AS (
    SELECT actor_id, string_agg(entry, ', ' ORDER BY entry) AS film_info
    FROM (SELECT DISTINCT actor_id, entry FROM entries) d
    GROUP BY actor_id
)
SELECT a.actor_id, a.first_name, a.last_name, i.film_info
FROM actor a LEFT JOIN info i ON i.actor_id = a.actor_id
"""

CUSTOMER_LIST = """
SELECT c.customer_id AS id, c.first_name || ' ' || c.last_name AS name, a.address,
       a.postal_code AS zip_code, a.phone, a.city, a.country,
       CASE WHEN c.activebool THEN 'active' ELSE '' END AS notes, c.store_id AS sid
FROM renter c JOIN address a ON a.address_id = c.address_id
"""

STAFF_LIST = """
SELECT s.staff_id AS id, s.first_name || ' ' || s.last_name AS name, a.address,
       a.postal_code AS zip_code, a.phone, a.city, a.country, s.store_id AS sid
FROM staff s JOIN address a ON a.address_id = s.address_id
"""

_FILM_LIST = """
SELECT f.film_id AS fid, f.title, f.description, c.name AS category,
       CAST(f.rental_rate AS DECIMAL(4, 2)) AS price, f.length, f.rating,
       string_agg({name}, ', ' ORDER BY {name}) AS actors
FROM film f
JOIN film_category fc ON fc.film_id = f.film_id
JOIN category c ON c.category_id = fc.category_id
JOIN film_actor fa ON fa.film_id = f.film_id
JOIN actor ac ON ac.actor_id = fa.actor_id
GROUP BY f.film_id, f.title, f.description, c.name, f.rental_rate, f.length, f.rating
"""

FILM_LIST = _FILM_LIST.format(name="ac.first_name || ' ' || ac.last_name")

NICER_BUT_SLOWER_FILM_LIST = _FILM_LIST.format(
    name="upper(substring(ac.first_name, 1, 1)) || lower(substring(ac.first_name, 2)) "
    "|| upper(substring(ac.last_name, 1, 1)) || lower(substring(ac.last_name, 2))"
)

CATEGORY_TITLES = """
SELECT fc.category_id, string_agg(f.title, ', ' ORDER BY f.title) AS titles
FROM film_category fc JOIN film f ON f.film_id = fc.film_id
GROUP BY fc.category_id
"""

_STOP_LIST = ", ".join(f"'{w}'" for w in STOP_WORDS)

FILM_TERMS = f"""
WITH texts AS (
    SELECT film_id,
           CASE WHEN description IS NULL THEN title ELSE title || ' ' || description END AS body
    FROM film
),
words AS (
    SELECT film_id, lower(w.term) AS term, CAST(w.pos AS INTEGER) AS pos
    FROM texts,
         LATERAL (SELECT unnest(regexp_extract_all(body, '[\\p{{L}}\\p{{Nd}}]+')) AS term,
                         generate_subscripts(regexp_extract_all(body, '[\\p{{L}}\\p{{Nd}}]+'), 1) AS pos) w
)
SELECT film_id, term, list_sort(list(pos)) AS positions
FROM words
WHERE term NOT IN ({_STOP_LIST})
GROUP BY film_id, term
"""

REVENUE_BY_FILM = """
WITH pay AS (SELECT DISTINCT payment_id, payment_date, rental_id, amount FROM payment),
copy_rentals AS (SELECT inventory_id, count(*) AS rentals FROM rental GROUP BY inventory_id),
copy_payments AS (
    SELECT r.inventory_id, count(*) AS payments, sum(p.amount) AS amount
    FROM pay p JOIN rental r ON r.rental_id = p.rental_id GROUP BY r.inventory_id
),
per_film AS (
    SELECT i.film_id, count(*) AS copies, coalesce(sum(cr.rentals), 0) AS rentals,
           coalesce(sum(cp.payments), 0) AS payments, coalesce(sum(cp.amount), 0) AS revenue
    FROM inventory i
    LEFT JOIN copy_rentals cr ON cr.inventory_id = i.inventory_id
    LEFT JOIN copy_payments cp ON cp.inventory_id = i.inventory_id
    GROUP BY i.film_id
),
main_category AS (
    SELECT fc.film_id, arg_min(c.name, c.category_id) AS category_name
    FROM film_category fc JOIN category c ON c.category_id = fc.category_id
    GROUP BY fc.film_id
)
SELECT f.film_id, f.title, m.category_name,
       coalesce(p.copies, 0) AS copies, coalesce(p.rentals, 0) AS rentals,
       coalesce(p.payments, 0) AS payments, CAST(coalesce(p.revenue, 0) AS DECIMAL(20, 2)) AS revenue,
       -- exact decimal division rounded half away from zero, in integer cents
       CASE WHEN p.copies > 0 THEN CAST(
           sign(CAST(p.revenue * 100 AS BIGINT))
           * ((abs(CAST(p.revenue * 100 AS BIGINT)) * 2 + p.copies) // (2 * p.copies)) AS DECIMAL(20, 0)
       ) / 100 END AS revenue_per_copy
FROM film f
LEFT JOIN main_category m ON m.film_id = f.film_id
LEFT JOIN per_film p ON p.film_id = f.film_id
ORDER BY revenue_per_copy NULLS LAST, f.film_id
"""

FILM_CATEGORY_TREND = """
WITH pay AS (SELECT DISTINCT payment_id, payment_date, rental_id, amount FROM payment),
rental_paid AS (SELECT rental_id, sum(amount) AS amount FROM pay GROUP BY rental_id),
per_copy AS (
    SELECT r.inventory_id, CAST(date_trunc('month', timezone('UTC', r.rental_date)) AS DATE) AS month,
           count(*) AS rentals, sum(rp.amount) AS revenue
    FROM rental r LEFT JOIN rental_paid rp ON rp.rental_id = r.rental_id
    GROUP BY 1, 2
),
cats AS (
    SELECT fc.film_id, c.name AS category
    FROM film_category fc JOIN category c ON c.category_id = fc.category_id
),
owned AS (
    SELECT ca.category, count(*) AS copies
    FROM inventory i JOIN cats ca ON ca.film_id = i.film_id
    GROUP BY ca.category
),
months AS (
    SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM per_copy
),
rented AS (
    SELECT ca.category, pc.month, sum(pc.rentals) AS rentals, count(*) AS copies_rented, sum(pc.revenue) AS revenue
    FROM per_copy pc
    JOIN inventory i ON i.inventory_id = pc.inventory_id
    JOIN cats ca ON ca.film_id = i.film_id
    GROUP BY ca.category, pc.month
)
SELECT o.category, m.month, coalesce(r.rentals, 0) AS rentals, coalesce(r.copies_rented, 0) AS copies_rented,
       o.copies, CAST(coalesce(r.revenue, 0) AS DECIMAL(20, 2)) AS revenue
FROM owned o CROSS JOIN months m
LEFT JOIN rented r ON r.category = o.category AND r.month = m.month
ORDER BY o.category, m.month
"""

# Never-rented copies, and the films, actors and categories that then have no use.
CATALOGUE_PURGE = """
WITH copies AS (SELECT * FROM inventory WHERE inventory_id IN (SELECT inventory_id FROM rental)),
gone AS (SELECT film_id FROM film WHERE film_id NOT IN (SELECT film_id FROM copies))
SELECT 'inventory' AS table_name, inventory_id AS row_id FROM inventory WHERE inventory_id NOT IN (SELECT inventory_id FROM copies)
UNION ALL
SELECT 'film', film_id FROM gone
UNION ALL
SELECT 'actor', actor_id FROM actor
WHERE actor_id NOT IN (SELECT actor_id FROM film_actor WHERE film_id NOT IN (SELECT film_id FROM gone))
UNION ALL
SELECT 'category', category_id FROM category
WHERE category_id NOT IN (SELECT category_id FROM film_category WHERE film_id NOT IN (SELECT film_id FROM gone))
"""
