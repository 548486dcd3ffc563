"""Deliveries applied one by one leave the same warehouse as a full build."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelstar.plans import update
from reelstar.plans.build import FACT_TABLE, LEFT_OUT_TABLE
from reelstar.plans.catalog import sales_by_film_category
from reelstar.plans.quality import QualityGateError
from reelstar.plans.quarantine import payments_left_out
from reelstar.plans.warehouse import Warehouse
from reelstar.sources.tables import TableStore
from tests.conftest import normalized


def test_deliveries_add_up_to_a_full_build(spark, sf_small, tmp_path, monkeypatch):
    full = Warehouse(spark, sf_small)
    payment = full.sources.raw("payment")
    cut = F.lit(dt.datetime(2022, 4, 10, tzinfo=dt.timezone.utc))
    store = TableStore(spark, str(tmp_path))
    first, second = payment.where(F.col("payment_date") < cut), payment.where(F.col("payment_date") >= cut)
    update.apply_delivery(spark, sf_small, store, first, "1")
    before = {name: store.current(name) for name in (FACT_TABLE, LEFT_OUT_TABLE, "dim_date", update.SALES_TABLE)}

    # A delivery that fails a check changes nothing but the stored outcomes.
    with monkeypatch.context() as patched:
        patched.setattr(update, "payments_left_out", lambda s: payments_left_out(s).where("reason = 'reposted'"))
        with pytest.raises(QualityGateError, match="check_reconciliation"):
            update.apply_delivery(spark, sf_small, store, second, "2")
    assert before == {name: store.current(name) for name in before}

    for _ in range(2):  # the repeated delivery is passed over
        update.apply_delivery(spark, sf_small, store, second, "2")
    stored = store.read(FACT_TABLE)
    columns = [c for c in full.fact.columns if c != "revenue_id"]
    assert normalized(stored.select(*columns).collect()) == normalized(full.fact.select(*columns).collect())
    assert sorted(r.revenue_id for r in stored.collect()) == list(range(1, stored.count() + 1))
    assert normalized(store.read(LEFT_OUT_TABLE).collect()) == normalized(payments_left_out(full.sources).collect())
    assert normalized(store.read(update.SALES_TABLE).collect()) == normalized(sales_by_film_category(full.sources).collect())
    assert normalized(store.read("dim_date").collect()) == normalized(full.dim_date.select(*store.read("dim_date").columns).collect())
    lines = update.delivery_report(store).orderBy("delivery").collect()
    assert [r.delivery for r in lines] == ["1", "2"]
    assert all(r.delivered == r.added + r.set_aside for r in lines)
    assert lines[-1].total_revenue == stored.agg(F.sum("revenue_amount")).first()[0] > lines[0].total_revenue > Decimal(0)


def test_delivery_work_follows_the_delivery(spark, sf_small, tmp_path, monkeypatch):
    """What a delivery is judged by holds its own payments and their rentals, not all rentals ever made."""
    full = Warehouse(spark, sf_small).sources
    day = F.lit(dt.datetime(2022, 1, 4, tzinfo=dt.timezone.utc))
    delivered = full.raw("payment").where(F.col("payment_date") < day)
    paid = full.table("rental").join(delivered, "rental_id", "left_semi").select("rental_id")
    seen = {}

    def judged(sources):
        seen["rentals"] = sorted(r.rental_id for r in sources.table("rental").collect())
        return payments_left_out(sources)

    monkeypatch.setattr(update, "payments_left_out", judged)
    update.apply_delivery(spark, sf_small, TableStore(spark, str(tmp_path)), delivered, "1")
    assert 0 < len(seen["rentals"]) < full.table("rental").count()
    assert seen["rentals"] == sorted(r.rental_id for r in paid.collect())
