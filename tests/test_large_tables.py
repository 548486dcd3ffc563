"""Large tables are dealt out over more tasks, so that no task holds more than its share."""

from __future__ import annotations

import re

from reelstar import jobs
from reelstar.operators import joins
from reelstar.plans import reports
from tests.conftest import normalized


def dealt_out(df) -> int:
    """Shuffles whose number of tasks follows the number of rows."""
    return df._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM")


def test_film_pairs(spark, sf_small, monkeypatch):
    expected = normalized(jobs.films_rented_together(spark, sf_small).collect())
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 2_000)
    got = jobs.films_rented_together(spark, sf_small)
    assert dealt_out(got) and normalized(got.collect()) == expected
    # A task that lists the pairs of its customers sends out no more of them than a task that counts pairs takes in.
    plan = got._jdf.queryExecution().executedPlan().toString()
    tasks = {key: int(number) for key, number in re.findall(r"hashpartitioning\((\w+)#\d+L?, .*?(\d+)\), REPARTITION_BY_NUM", plan)}
    assert tasks["customer_id"] == tasks["film_id"] > 1


def test_payments_of_staff(spark, sf_small, monkeypatch):
    expected = normalized(jobs.store_staff_performance(spark, sf_small).collect())
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(reports, "PAYMENTS_PER_TASK", 400)
    monkeypatch.setattr(reports, "SHARE_ROWS", 20)
    got = jobs.store_staff_performance(spark, sf_small)
    assert dealt_out(got) >= 3 and normalized(got.collect()) == expected


def test_matching_ids_too_many_to_broadcast(spark):
    big = spark.createDataFrame([(i, 1) for i in [*range(-300, 3000), 70, None]], "id long, n int")
    keys = spark.createDataFrame([(i,) for i in [*range(-10, 90), 2500, 2500, 9000, None]], "id long")
    expected = normalized(big.join(keys, "id", "left_semi").collect())
    limit = spark.conf.get("reelstar.broadcast.maxRows", None)
    try:
        for rows in (1_000, 20, 1):  # all keys, only their blocks, and nothing may be broadcast
            spark.conf.set("reelstar.broadcast.maxRows", rows)
            assert normalized(joins.matching(big, keys, 104).collect()) == expected
    finally:
        spark.conf.unset("reelstar.broadcast.maxRows") if limit is None else spark.conf.set("reelstar.broadcast.maxRows", limit)
