"""Edge cases on folders the tests build: no payments at all."""

from __future__ import annotations

import tempfile

import pytest

from reelstar import jobs
from reelstar.schemas import RAW_SCHEMAS, SOURCE_TABLES


@pytest.fixture(scope="module")
def no_payments(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="reelstar-test-nopay-")
    for table in SOURCE_TABLES:
        df = spark.read.schema(RAW_SCHEMAS[table]).parquet(f"{sf_small}/{table}.parquet")
        if table == "payment":
            df = df.limit(0)
        df.write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_empty_payments_give_empty_calendar_and_fact(spark, no_payments):
    assert jobs.dim_date(spark, no_payments).count() == 0
    assert jobs.fact_revenue(spark, no_payments).count() == 0
    assert jobs.monthly_country_category(spark, no_payments).count() == 0


def test_empty_payments_fail_the_right_checks(spark, no_payments):
    assert jobs.check_not_empty(spark, no_payments).first().violations == 1
    starts = jobs.scd2_initial_load(spark, no_payments).collect()
    assert starts and all(r.effective_from is None for r in starts)
    nulls = {r.check: r.violations for r in jobs.check_not_null(spark, no_payments).collect()}
    assert nulls["dim_store.effective_from"] == len(starts)
    recon = jobs.check_reconciliation(spark, no_payments).first()
    assert recon.passed and recon.payment_total == 0 and recon.fact_total == 0


def test_wrong_column_type_is_an_error(spark, sf_small):
    from pyspark.sql import functions as F

    from reelstar.sources.raw import scan_payment

    folder = tempfile.mkdtemp(prefix="reelstar-test-badtype-")
    bad = spark.read.parquet(f"{sf_small}/payment.parquet").withColumn("amount", F.col("amount").cast("string"))
    bad.write.parquet(f"{folder}/payment.parquet")
    with pytest.raises(Exception) as err:
        scan_payment(spark, folder).collect()
    assert "amount" in str(err.value) or "Parquet column" in str(err.value) or "convert" in str(err.value).lower()
