"""The streamed fact equals the batch fact, survives a restart, and moves replaced rows."""

from __future__ import annotations

import datetime as dt
import glob
import shutil
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reelstar.plans.warehouse import Warehouse
from reelstar.schemas import RAW_SCHEMAS
from reelstar.sources.tables import TableStore
from reelstar.streaming import fact_stream
from tests.conftest import normalized


def _split_payments(spark, source: str, parts: int) -> str:
    """Copy the payment table into ``parts`` files, latest payments first, so that earlier
    dated rows of re-posted payment ids arrive in later files."""
    out = tempfile.mkdtemp(prefix="reelstar-test-stream-in-")
    pay = spark.read.schema(RAW_SCHEMAS["payment"]).parquet(f"{source}/payment.parquet")
    ranked = pay.withColumn("_part", (F.abs(F.hash("payment_id", "payment_date")) % parts))
    for i in range(parts):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{out}/part{i}")
    # Flatten into one folder of files named in arrival order.
    for i in range(parts):
        (f,) = glob.glob(f"{out}/part{i}/*.parquet")
        shutil.copy(f, f"{out}/payment-{i:03d}.parquet")
    return out


def _run(spark, star, folder, store, checkpoint):
    q = fact_stream.start_fact_stream(
        spark, star, fact_stream.payment_stream(spark, folder, "payment-*.parquet"), store, checkpoint
    )
    q.awaitTermination()


def test_stream_matches_batch_fact_across_restart(spark, sf_small):
    star = Warehouse(spark, sf_small)
    files = _split_payments(spark, sf_small, 4)
    store = TableStore(spark, tempfile.mkdtemp(prefix="reelstar-test-stream-"))
    checkpoint = f"{store.root}/_ck"
    # First run sees only two files; the restart resumes from the checkpoint with the rest.
    staged = tempfile.mkdtemp(prefix="reelstar-test-stream-stage-")
    for i in range(2):
        shutil.copy(f"{files}/payment-{i:03d}.parquet", staged)
    _run(spark, star, staged, store, checkpoint)
    for i in range(2, 4):
        shutil.copy(f"{files}/payment-{i:03d}.parquet", staged)
    _run(spark, star, staged, store, checkpoint)
    _run(spark, star, staged, store, checkpoint)

    streamed = fact_stream.read_stream_fact(TableStore(spark, store.root))
    batch = star.fact.select(F.col("payment_id").alias("revenue_id"), *star.fact.columns)
    assert normalized(streamed.collect()) == normalized(batch.collect())

    daily = fact_stream.read_daily_totals(TableStore(spark, store.root))
    want = star.fact.groupBy("date_id").agg(F.sum("revenue_amount").alias("t"), F.count(F.lit(1)).alias("n"))
    assert normalized(daily.collect()) == normalized(want.collect())


def test_late_earlier_row_replaces_and_moves_its_day(spark, sf_small):
    star = Warehouse(spark, sf_small)
    one = star.sources.raw("payment").orderBy("payment_id").limit(1).collect()[0]
    later = one.payment_date + dt.timedelta(days=3)
    folder = tempfile.mkdtemp(prefix="reelstar-test-late-")
    schema = RAW_SCHEMAS["payment"]
    # Made-up arrival order for the test: the re-posted (later) row comes first, the original later.
    first = (one.payment_id, one.customer_id, one.staff_id, one.rental_id, Decimal(str(one.amount)), later)
    second = (one.payment_id, one.customer_id, one.staff_id, one.rental_id, Decimal(str(one.amount)), one.payment_date)
    spark.createDataFrame([first], schema).coalesce(1).write.parquet(f"{folder}/a")
    spark.createDataFrame([second], schema).coalesce(1).write.parquet(f"{folder}/b")
    staged = tempfile.mkdtemp(prefix="reelstar-test-late-stage-")
    store = TableStore(spark, tempfile.mkdtemp(prefix="reelstar-test-late-store-"))
    shutil.copy(glob.glob(f"{folder}/a/*.parquet")[0], f"{staged}/payment-000.parquet")
    _run(spark, star, staged, store, f"{store.root}/_ck")
    shutil.copy(glob.glob(f"{folder}/b/*.parquet")[0], f"{staged}/payment-001.parquet")
    _run(spark, star, staged, store, f"{store.root}/_ck")

    rows = fact_stream.read_stream_fact(TableStore(spark, store.root)).collect()
    assert len(rows) == 1 and rows[0].date_id == one.payment_date.date()
    daily = fact_stream.read_daily_totals(TableStore(spark, store.root)).collect()
    assert [(r.date_id, r.payments_count) for r in daily] == [(one.payment_date.date(), 1)]


def test_compaction_keeps_results_and_blocks_replays(spark, sf_small):
    star = Warehouse(spark, sf_small)
    files = _split_payments(spark, sf_small, 3)
    store = TableStore(spark, tempfile.mkdtemp(prefix="reelstar-test-compact-"))
    _run(spark, star, files, store, f"{store.root}/_ck")
    before_fact = normalized(fact_stream.read_stream_fact(TableStore(spark, store.root)).collect())
    before_daily = normalized(fact_stream.read_daily_totals(TableStore(spark, store.root)).collect())
    fact_stream.compact(spark, TableStore(spark, store.root))
    fresh = TableStore(spark, store.root)
    assert len(fresh.current(fact_stream.STREAM_FACT)[1]) == 1
    assert normalized(fact_stream.read_stream_fact(fresh).collect()) == before_fact
    assert normalized(fact_stream.read_daily_totals(fresh).collect()) == before_daily
    # A replay of an already compacted batch changes nothing.
    replay = spark.createDataFrame([], fact_stream._FACT_ROWS).drop(fact_stream.BATCH, fact_stream.BUCKET)
    fact_stream.FactStreamSink(fresh)(replay, 0)
    assert normalized(fact_stream.read_daily_totals(TableStore(spark, store.root)).collect()) == before_daily


def test_payment_folder_is_streamed_whole(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="reelstar-test-folder-")
    for path in glob.glob(f"{sf_small}/*.parquet"):
        if not path.endswith("/payment.parquet"):
            shutil.copy(path, folder)
    with pytest.raises(AnalysisException):
        fact_stream.payment_stream(spark, folder)
    spark.read.parquet(f"{sf_small}/payment.parquet").repartition(3).write.parquet(f"{folder}/payment.parquet")
    star = Warehouse(spark, folder)
    store = TableStore(spark, tempfile.mkdtemp(prefix="reelstar-test-folder-store-"))
    fact_stream.start_fact_stream(
        spark, star, fact_stream.payment_stream(spark, folder), store, f"{store.root}/_ck"
    ).awaitTermination()
    streamed = fact_stream.read_stream_fact(TableStore(spark, store.root)).drop("revenue_id")
    assert normalized(streamed.collect()) == normalized(star.fact.drop("revenue_id").collect())
