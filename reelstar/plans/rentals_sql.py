"""Plain SQL statements of the stock, balance and rewards jobs, used by the tests as an
independent check. Each runs on any SQL engine that has the source tables as views."""

from __future__ import annotations

INVENTORY_IN_STOCK = """
SELECT i.inventory_id,
       NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL) AS in_stock
FROM inventory i
"""

FILM_IN_STOCK = """
SELECT i.film_id, i.store_id, i.inventory_id
FROM inventory i
WHERE NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL)
"""

FILM_NOT_IN_STOCK = """
SELECT i.film_id, i.store_id, i.inventory_id
FROM inventory i
WHERE EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL)
"""

INVENTORY_HELD_BY_CUSTOMER = """
SELECT i.inventory_id,
       (SELECT r.customer_id FROM rental r
        WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL
        ORDER BY r.rental_id LIMIT 1) AS customer_id
FROM inventory i
"""

CUSTOMER_BALANCE = """
WITH held AS (
    SELECT r.customer_id, f.rental_rate,
           CASE WHEN r.return_date IS NOT NULL
                 AND epoch_us(r.return_date) - epoch_us(r.rental_date) > f.rental_duration * 86400000000
                THEN (epoch_us(r.return_date) - epoch_us(r.rental_date) - f.rental_duration * 86400000000) // 86400000000
                ELSE 0 END AS late_days
    FROM rental r
    JOIN inventory i ON i.inventory_id = r.inventory_id
    JOIN film f ON f.film_id = i.film_id
    WHERE r.rental_date <= TIMESTAMPTZ '2022-07-01 00:00:00+00'
),
fees AS (
    SELECT customer_id, sum(rental_rate) AS fees, sum(late_days) AS late_days FROM held GROUP BY customer_id
),
paid AS (
    SELECT customer_id, sum(amount) AS paid
    FROM (SELECT DISTINCT payment_id, payment_date, customer_id, amount FROM payment) p
    WHERE payment_date <= TIMESTAMPTZ '2022-07-01 00:00:00+00'
    GROUP BY customer_id
)
SELECT c.customer_id,
       CAST(coalesce(fe.fees, 0) + coalesce(fe.late_days, 0) * 1.00 - coalesce(pa.paid, 0) AS DECIMAL(38, 2)) AS balance
FROM renter c
LEFT JOIN fees fe ON fe.customer_id = c.customer_id
LEFT JOIN paid pa ON pa.customer_id = c.customer_id
"""

REWARDS_REPORT = """
SELECT c.*
FROM renter c
WHERE c.customer_id IN (
    SELECT customer_id
    FROM (SELECT DISTINCT payment_id, payment_date, customer_id, amount FROM payment) p
    WHERE CAST(timezone('UTC', payment_date) AS DATE) BETWEEN DATE '2022-03-01' AND DATE '2022-03-31'
    GROUP BY customer_id
    HAVING count(*) > 5 AND sum(amount) > 25.00
)
"""

LATE_RETURNS = """
WITH returned AS (
    SELECT i.store_id,
           CAST(date_trunc('month', timezone('UTC', r.return_date)) AS DATE) AS return_month,
           epoch_us(r.return_date) - epoch_us(r.rental_date) - f.rental_duration * 86400000000 AS overdue
    FROM rental r
    JOIN inventory i ON i.inventory_id = r.inventory_id
    JOIN film f ON f.film_id = i.film_id
    WHERE r.return_date IS NOT NULL
)
SELECT store_id, return_month, count(*) AS returned,
       count(*) FILTER (WHERE overdue > 0) AS late_returns,
       CAST(sum(CASE WHEN overdue > 0 THEN overdue // 86400000000 ELSE 0 END) AS BIGINT) AS late_days,
       CAST(sum(CASE WHEN overdue > 0 THEN overdue // 86400000000 ELSE 0 END) * 1.00 AS DECIMAL(22, 2)) AS late_fees
FROM returned
GROUP BY store_id, return_month
ORDER BY store_id, return_month
"""

CUSTOMER_LIFETIME = """
WITH pay AS (
    SELECT customer_id,
           CAST(min(timezone('UTC', payment_date)) AS DATE) AS first_payment_date,
           CAST(max(timezone('UTC', payment_date)) AS DATE) AS last_payment_date,
           count(*) AS payments, sum(amount) AS paid
    FROM (SELECT DISTINCT payment_id, payment_date, customer_id, amount FROM payment) p
    GROUP BY customer_id
),
rent AS (
    SELECT r.customer_id, count(*) AS rentals,
           count(*) FILTER (WHERE epoch_us(r.return_date) - epoch_us(r.rental_date) > f.rental_duration * 86400000000) AS late_returns,
           count(*) FILTER (WHERE r.return_date IS NULL) AS open_rentals
    FROM rental r
    LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
    LEFT JOIN film f ON f.film_id = i.film_id
    GROUP BY r.customer_id
),
held AS (
    SELECT r.customer_id, f.rental_rate,
           CASE WHEN r.return_date IS NOT NULL
                 AND epoch_us(r.return_date) - epoch_us(r.rental_date) > f.rental_duration * 86400000000
                THEN (epoch_us(r.return_date) - epoch_us(r.rental_date) - f.rental_duration * 86400000000) // 86400000000
                ELSE 0 END AS late_days
    FROM rental r
    JOIN inventory i ON i.inventory_id = r.inventory_id
    JOIN film f ON f.film_id = i.film_id
    WHERE r.rental_date <= TIMESTAMPTZ '2022-08-01 00:00:00+00'
),
fees AS (SELECT customer_id, sum(rental_rate) AS fees, sum(late_days) AS late_days FROM held GROUP BY customer_id),
paid_at AS (
    SELECT customer_id, sum(amount) AS paid
    FROM (SELECT DISTINCT payment_id, payment_date, customer_id, amount FROM payment) p
    WHERE payment_date <= TIMESTAMPTZ '2022-08-01 00:00:00+00'
    GROUP BY customer_id
)
SELECT c.customer_id, p.first_payment_date, p.last_payment_date,
       coalesce(p.payments, 0) AS payments, CAST(coalesce(p.paid, 0) AS DECIMAL(20, 2)) AS paid,
       coalesce(r.rentals, 0) AS rentals, coalesce(r.late_returns, 0) AS late_returns,
       coalesce(r.open_rentals, 0) AS open_rentals,
       CAST(coalesce(fe.fees, 0) + coalesce(fe.late_days, 0) * 1.00 - coalesce(pa.paid, 0) AS DECIMAL(38, 2)) AS balance
FROM renter c
LEFT JOIN pay p ON p.customer_id = c.customer_id
LEFT JOIN rent r ON r.customer_id = c.customer_id
LEFT JOIN fees fe ON fe.customer_id = c.customer_id
LEFT JOIN paid_at pa ON pa.customer_id = c.customer_id
"""
