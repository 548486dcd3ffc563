"""Plain SQL statements of the customer, film and staff dimensions, used by the tests as an
independent check. Each runs on any SQL engine that has the source tables as views."""

from __future__ import annotations

_FIRST_PAYMENT = "(SELECT CAST(min(timezone('UTC', payment_date)) AS DATE) FROM payment)"
_VERSION = f"""{_FIRST_PAYMENT} AS effective_from, DATE '9999-12-31' AS effective_to, TRUE AS is_current"""


def _bool(col: str) -> str:
    return f"CASE WHEN {col} IS NULL THEN NULL WHEN {col} THEN 'true' ELSE 'false' END"


DIM_CUSTOMER = f"""
WITH activity AS (
    SELECT customer_id,
           CAST(min(timezone('UTC', payment_date)) AS DATE) AS first_payment_date,
           CAST(max(timezone('UTC', payment_date)) AS DATE) AS last_payment_date,
           count(*) AS payments, sum(CAST(amount AS DECIMAL(10, 2))) AS total_paid
    FROM (SELECT DISTINCT * FROM payment) p
    GROUP BY customer_id
)
SELECT row_number() OVER (ORDER BY r.customer_id) AS customer_sk,
       r.customer_id, r.first_name, r.last_name, r.email, r.store_id, r.activebool AS is_active,
       r.create_date, r.address_id, a.city_id, a.city, a.country_id, a.country,
       act.first_payment_date, act.last_payment_date, coalesce(act.payments, 0) AS payments,
       act.total_paid, {_VERSION},
       md5(concat_ws('|', r.first_name, r.last_name, r.email, r.store_id, r.address_id,
                     {_bool('r.activebool')}, a.city, a.country)) AS record_hash
FROM renter r
LEFT JOIN address a ON a.address_id = r.address_id
LEFT JOIN activity act ON act.customer_id = r.customer_id
"""

DIM_FILM = f"""
WITH cats AS (
    SELECT fc.film_id, min(fc.category_id) AS category_id,
           arg_min(c.name, c.category_id) AS category_name,
           string_agg(c.name, ', ' ORDER BY c.name) AS category_names, count(*) AS categories
    FROM film_category fc JOIN category c ON c.category_id = fc.category_id
    GROUP BY fc.film_id
),
copies AS (SELECT film_id, count(*) AS copies FROM inventory GROUP BY film_id)
SELECT row_number() OVER (ORDER BY f.film_id) AS film_sk,
       f.film_id, f.title, f.release_year, f.language_id, f.original_language_id,
       f.rental_duration, f.rental_rate, f.length, f.replacement_cost, f.rating,
       c.category_id, c.category_name, c.category_names, coalesce(c.categories, 0) AS categories,
       coalesce(k.copies, 0) AS copies, {_VERSION},
       md5(concat_ws('|', f.title, f.release_year, f.rental_duration, f.rental_rate, f.length,
                     f.replacement_cost, f.rating, c.category_names)) AS record_hash
FROM film f
LEFT JOIN cats c ON c.film_id = f.film_id
LEFT JOIN copies k ON k.film_id = f.film_id
"""

DIM_STAFF = f"""
SELECT row_number() OVER (ORDER BY s.staff_id) AS staff_sk,
       s.staff_id, s.first_name, s.last_name, s.username, s.email, s.active, s.store_id,
       coalesce(st.manager_staff_id = s.staff_id, FALSE) AS is_manager,
       a.city_id, a.city, a.country_id, a.country, {_VERSION},
       md5(concat_ws('|', s.first_name, s.last_name, s.username, {_bool('s.active')}, s.store_id,
                     {_bool('coalesce(st.manager_staff_id = s.staff_id, FALSE)')}, a.city, a.country)) AS record_hash
FROM staff s
LEFT JOIN store st ON st.store_id = s.store_id
LEFT JOIN address a ON a.address_id = st.address_id
"""
