"""The revenue fact and its daily totals, kept current from the payment table read as a stream.

Payment files are read as a Structured Streaming file source with the declared schema. Each
micro-batch is joined to the fixed rental, copy, category, staff and place tables (stream-
static joins), and a streaming aggregate keeps, per ``payment_id``, the earliest candidate
seen so far (``fact.CHOICE_ORDER``) in the state store. In update mode every micro-batch
emits only the payment ids whose chosen row changed: new payments, and payments for which an
earlier-dated row arrived late. Nothing is dropped for lateness: there is no watermark,
because a payment may arrive months after its date and still has to count.

The ``foreachBatch`` sink stores each micro-batch exactly once (segments are named after the
batch id, so a replayed batch after a restart writes nothing twice):

* the changed fact rows, tagged with the batch id; the current fact is, per payment id, the
  row of the latest batch;
* the daily deltas: the new row's amount and count added to its day, the replaced row's
  subtracted from its old day. Daily totals are the sums of the deltas, so a replaced row
  moves its amount to its new day instead of counting twice.

Restarting from the checkpoint resumes after the last committed batch. The state is split
into ``spark.sql.shuffle.partitions`` parts when the stream first starts, and that number is
fixed by the checkpoint from then on, so set it for the expected number of payment ids. On a
large cluster, use the RocksDB state store provider so the per-payment state lives on disk. The stored
change rows are partitioned by a hash bucket of the payment id, so finding the replaced rows
of a micro-batch reads only the buckets its payment ids fall in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelstar.plans import fact
from reelstar.plans.warehouse import Star
from reelstar.schemas import FACT_COLUMNS, FACT_REVENUE, RAW_SCHEMAS
from reelstar.sources.raw import source_path
from reelstar.sources.tables import TableStore

STREAM_FACT = "fact_revenue_stream"
STREAM_DAILY = "daily_revenue_stream"
BATCH = "batch_id"
BUCKET = "bucket"
#: Part of the stored layout: with another number, earlier rows would be looked up in the wrong bucket.
BUCKETS = 64

_FACT_COLUMNS = [f.name for f in FACT_REVENUE.fields if f.name != "revenue_id"]
_FACT_ROWS = T.StructType(
    [f for f in FACT_REVENUE.fields if f.name != "revenue_id"]
    + [T.StructField(BATCH, T.LongType()), T.StructField(BUCKET, T.IntegerType())]
)
_DAILY_DELTAS = T.StructType(
    [
        T.StructField("date_id", T.DateType()),
        T.StructField("amount", T.DecimalType(20, 2)),
        T.StructField("payments", T.LongType()),
        T.StructField(BATCH, T.LongType()),
    ]
)


def payment_stream(
    spark: SparkSession, folder: str, file_pattern: str | None = None, files_per_trigger: int = 1000
) -> DataFrame:
    """The payment table of ``folder``, one file or a folder of files, as a stream in file order.

    With ``file_pattern`` the files of ``folder`` that match it are read instead. A missing
    payment table is an error.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["payment"]).option("maxFilesPerTrigger", files_per_trigger)
    path = spark._jvm.org.apache.hadoop.fs.Path(source_path(folder, "payment"))
    if file_pattern is None and path.getFileSystem(spark._jsc.hadoopConfiguration()).isFile(path):
        file_pattern = path.getName()  # only folders can be streamed
    if file_pattern is None:
        return reader.parquet(source_path(folder, "payment"))
    return reader.option("pathGlobFilter", file_pattern).parquet(folder)


def fact_changes(payments: DataFrame, star: Star) -> DataFrame:
    """Streaming aggregate: per payment id, the earliest candidate seen so far."""
    return fact.resolve_fact(star.candidates(payments))


def bucket_of(payment_id: Column) -> Column:
    return F.pmod(F.xxhash64(payment_id), F.lit(BUCKETS)).cast("int")


def stream_fact_rows(store: TableStore) -> DataFrame:
    """Every stored change row, with its batch id (one segment per micro-batch), partitioned
    by payment-id bucket so a lookup of some payment ids reads only their buckets."""
    return store.read(STREAM_FACT, _FACT_ROWS)


def read_stream_fact(store: TableStore) -> DataFrame:
    """The streamed fact: per payment id, the row of the latest batch that changed it.

    ``revenue_id`` is the payment id, which is unique and stable across replacements.
    """
    cols = [c for c in FACT_COLUMNS if c not in ("revenue_id", "payment_id")]
    latest = stream_fact_rows(store).groupBy("payment_id").agg(
        F.max_by(F.struct(*cols), BATCH).alias("r")
    )
    return latest.select(
        F.col("payment_id").alias("revenue_id"), "payment_id", *[F.col(f"r.{c}").alias(c) for c in cols]
    )


def read_daily_totals(store: TableStore) -> DataFrame:
    """Daily revenue and payment count of the streamed fact, from the stored deltas."""
    return (
        store.read(STREAM_DAILY, _DAILY_DELTAS)
        .groupBy("date_id")
        .agg(
            F.sum("amount").cast("decimal(20,2)").alias("total_revenue"),
            F.sum("payments").alias("payments_count"),
        )
        .where(F.col("payments_count") > 0)
        .orderBy("date_id")
    )


def _compacted_through(store: TableStore, table: str) -> int:
    """Highest batch id folded into the current version by ``compact``; -1 if none."""
    version, _ = store.current(table)
    marks = [
        int(r["segment"].split("-")[-1])
        for r in store._commits()
        if r["table"] == table and r["version"] == version and r["segment"].startswith("through-")
    ]
    return max(marks, default=-1)


def compact(spark: SparkSession, store: TableStore) -> None:
    """Fold the per-batch segments of both stream tables into one segment each.

    Every micro-batch adds a segment, so reads (and the sink's lookup of replaced rows) would
    touch ever more small files. Compaction keeps, per payment id, only its latest row and,
    per day, the summed deltas, as a new version; batches up to the last compacted one are
    never applied again. Run it while the stream is stopped.
    """
    rows = stream_fact_rows(store)
    top = rows.agg(F.max(BATCH).alias("m")).first()["m"]
    if top is None:
        return
    latest = rows.groupBy("payment_id").agg(
        F.max_by(F.struct(*[c for c in _FACT_ROWS.fieldNames() if c != "payment_id"]), BATCH).alias("r")
    ).select("payment_id", "r.*")
    daily = (
        store.read(STREAM_DAILY, _DAILY_DELTAS)
        .groupBy("date_id")
        .agg(F.sum("amount").cast("decimal(20,2)").alias("amount"), F.sum("payments").alias("payments"))
        .withColumn(BATCH, F.lit(top).cast("long"))
    )
    mark = f"through-{top:012d}"
    staged = [
        store.stage(STREAM_FACT, latest.repartition(BUCKET), partition_by=(BUCKET,)),
        store.stage(STREAM_DAILY, daily),
    ]
    store.commit_staged(staged, segment=mark)


class FactStreamSink:
    """``foreachBatch`` sink storing each micro-batch's fact changes and daily deltas once."""

    def __init__(self, store: TableStore):
        self.store = store

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        store = TableStore(changes.sparkSession, self.store.root)
        segment = f"batch-{batch_id:012d}"
        if batch_id <= _compacted_through(store, STREAM_FACT):
            return
        # The batch is read several times below; keep it rather than recompute the stateful
        # aggregate that produced it.
        rows = changes.select(*_FACT_COLUMNS).withColumns(
            {BATCH: F.lit(batch_id).cast("long"), BUCKET: bucket_of(F.col("payment_id"))}
        ).persist()
        try:
            self._store_batch(store, rows, batch_id, segment)
        finally:
            rows.unpersist()

    def _store_batch(self, store: TableStore, rows: DataFrame, batch_id: int, segment: str) -> None:
        if not store.has_segment(STREAM_DAILY, segment):
            # At most BUCKETS values reach the driver; only those partitions are read.
            touched = [r[BUCKET] for r in rows.select(BUCKET).distinct().collect()]
            earlier = stream_fact_rows(store).where(
                F.col(BUCKET).isin(touched) & (F.col(BATCH) < batch_id)
            )
            before = (
                earlier.join(rows.select("payment_id"), "payment_id", "left_semi")
                .groupBy("payment_id")
                .agg(F.max_by(F.struct("date_id", "revenue_amount"), BATCH).alias("r"))
                .select(
                    F.col("r.date_id").alias("date_id"),
                    (-F.col("r.revenue_amount")).alias("amount"),
                    F.lit(-1).cast("long").alias("payments"),
                )
            )
            after = rows.select(
                "date_id", F.col("revenue_amount").alias("amount"), F.lit(1).cast("long").alias("payments")
            )
            deltas = (
                after.unionByName(before)
                .groupBy("date_id")
                .agg(
                    F.sum("amount").cast("decimal(20,2)").alias("amount"),
                    F.sum("payments").alias("payments"),
                )
                .withColumn(BATCH, F.lit(batch_id).cast("long"))
            )
            # One task per bucket writes the rows, so a batch adds one file per bucket it touches.
            # One record commits both parts: a stop before it leaves neither.
            store.append_together(
                {STREAM_DAILY: (deltas, ()), STREAM_FACT: (rows.repartition(BUCKET), (BUCKET,))}, segment
            )


def ensure_tables(spark: SparkSession, store: TableStore) -> None:
    """Create the empty stream tables on first use."""
    if not store.exists(STREAM_FACT):
        store.replace(STREAM_FACT, spark.createDataFrame([], _FACT_ROWS), partition_by=(BUCKET,))
    if not store.exists(STREAM_DAILY):
        store.replace(STREAM_DAILY, spark.createDataFrame([], _DAILY_DELTAS))


def start_fact_stream(
    spark: SparkSession,
    star: Star,
    payments: DataFrame,
    store: TableStore,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what is there, then stops."""
    ensure_tables(spark, store)
    writer = (
        fact_changes(payments, star)
        .writeStream.outputMode("update")
        .foreachBatch(FactStreamSink(store))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
