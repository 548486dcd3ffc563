"""Physical plans: no Python evaluation, pruned scans, hash joins for point-in-time lookups,
partition filters on month slices."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import tempfile

import pytest

from reelstar import jobs
from reelstar.plans import build
from reelstar.plans.warehouse import Warehouse
from reelstar.sources.tables import TableStore


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


LAZY_JOBS = [
    jobs.monthly_country_category, jobs.v_revenue_star_daily, jobs.v_revenue_rolling,
    jobs.v_top_categories_by_city, jobs.v_revenue_by_geography, jobs.actor_info, jobs.film_list,
    jobs.nicer_but_slower_film_list, jobs.sales_by_film_category, jobs.sales_by_store,
    jobs.customer_balance, jobs.rewards_report, jobs.inventory_held_by_customer, jobs.film_terms,
    jobs.check_foreign_keys, jobs.check_not_null, jobs.dim_customer, jobs.dim_film, jobs.dim_staff,
]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_evaluation(spark, sf_small, job):
    text = plan_text(job(spark, sf_small))
    assert "EvalPython" not in text and "PythonUDF" not in text and "MapInPandas" not in text


def test_fact_scan_reads_only_needed_payment_columns(spark, sf_small):
    text = plan_text(jobs.monthly_country_category(spark, sf_small))
    assert "ReadSchema: struct<payment_id:bigint,staff_id:bigint,rental_id:bigint,amount:decimal(5,2),payment_date:timestamp>" in text


def test_point_in_time_lookup_is_a_hash_join(spark, sf_small):
    wh = Warehouse(spark, sf_small)
    text = plan_text(wh.candidates())
    # Store and city versions are matched by a hash join on staff_id, never a nested loop.
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    assert any(
        line.startswith("Left keys [1]: [staff_id") for line in text.splitlines()
    ), "the staff lookup should be an equi-join on staff_id"
    # With single-version dimensions the validity bounds are constants, so Catalyst turns the
    # range condition into a filter pushed into the payment scan.
    assert "GreaterThanOrEqual(payment_date," in text


def test_rewards_scan_pushes_instant_range(spark, sf_small):
    text = plan_text(jobs.rewards_report(spark, sf_small))
    assert "GreaterThanOrEqual(payment_date,2022-03-01" in text and "LessThan(payment_date,2022-04-01" in text


def test_fact_slice_prunes_months(spark, sf_small):
    store = TableStore(spark, tempfile.mkdtemp(prefix="reelstar-test-plan-"))
    build.store_fact(store, Warehouse(spark, sf_small).fact_revenue)
    text = plan_text(build.read_fact_slice(store, dt.date(2022, 3, 1), dt.date(2022, 4, 1), category_sk=5))
    assert "PartitionFilters: [isnotnull(payment_month" in text and "2022-03-01" in text
    assert "EqualTo(category_sk,5)" in text


def test_small_broadcast_limit_falls_back_to_exact_counts(spark, sf_small):
    """With a tiny broadcast limit the address-based bound no longer proves the city
    dimension small, so its exact row count decides; results are unchanged."""
    from tests.conftest import normalized

    baseline = normalized(jobs.monthly_country_category(spark, sf_small).collect())
    spark.conf.set("reelstar.broadcast.maxRows", "25")
    try:
        wh = Warehouse(spark, sf_small)
        assert wh.dim_rows("dim_geography") == wh.dim_geography.count()
        from reelstar.plans import reports

        assert normalized(reports.monthly_country_category(wh).collect()) == baseline
    finally:
        spark.conf.unset("reelstar.broadcast.maxRows")
