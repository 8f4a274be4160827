"""Streaming jobs over landed Parquet files.

Every job reads a folder with a declared schema (never inferred), keeps its
progress and state in a checkpoint folder, and writes either with the file
sink (exactly once through its commit log) or through ``foreachBatch`` into
one folder per batch id, overwritten if a batch is replayed after a failure.
Stopping and restarting with the same checkpoint therefore loses and
repeats nothing.  ``run_available`` processes what has landed and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators.shares import with_share
from marketlens.plans import staging
from marketlens.sources import schemas

BATCH = "batch_id"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``path``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query started with ``availableNow`` has processed
    everything that had landed, and re-raise its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def _per_batch_writer(path: str):
    """foreachBatch function writing each batch to ``path/batch_id=<id>``;
    a replayed batch overwrites its own folder and nothing else."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")
    return write


# Exactly-once ingest

def ingest_orders(orders: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Append the order stream, unchanged, to the raw orders table."""
    return (orders.select(*schemas.SHOP_ORDERS.names).writeStream
            .format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(table_path))


def clean_reviews_stream(raw: DataFrame, table_path: str, counts_path: str,
                         checkpoint: str) -> StreamingQuery:
    """Clean the review stream batch by batch: kept rows are appended to the
    reviews table and each batch's kept and dropped counts recorded."""
    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        staging.clean_reviews(batch).write.mode("overwrite").parquet(f"{table_path}/{BATCH}={batch_id}")
        staging.cleaning_counts(batch).write.mode("overwrite").parquet(f"{counts_path}/{BATCH}={batch_id}")
        batch.unpersist()
    return (raw.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


# Running aggregates

def _running(grouped: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Writes all current values with each batch, so that readers need only
    the latest one however long the stream has run."""
    return (grouped.writeStream.outputMode("complete")
            .foreachBatch(_per_batch_writer(out_path))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def current_values(spark: SparkSession, out_path: str) -> DataFrame:
    """Current value of each key of a running aggregate."""
    written = spark.read.parquet(out_path)
    latest = written.agg(F.max(BATCH)).first()[0]
    return written.where(F.col(BATCH) == F.lit(latest)).drop(BATCH)


def order_status_counts(orders: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Running count of orders per exact status text (NULL a group)."""
    grouped = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    return _running(grouped, out_path, checkpoint)


def payment_totals(payments: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Running payment rows and value per payment type."""
    grouped = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("payment_value").cast("decimal(20,2)").alias("total_value"))
    return _running(grouped, out_path, checkpoint)


def payment_mix_view(spark: SparkSession, out_path: str) -> DataFrame:
    """The payment mix of everything processed so far."""
    return with_share(current_values(spark, out_path), "transactions").select(
        "payment_type", "transactions", "total_value", "pct")


def seller_revenue(items: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Running lines and item revenue per seller."""
    grouped = items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"))
    return _running(grouped, out_path, checkpoint)


# Event time

def wall_clock_instant(ts: F.Column) -> F.Column:
    """The instant whose UTC wall clock equals the zone-less ``ts``.

    Watermarks need zoned timestamps; mapping through microseconds since
    the epoch keeps day boundaries on the stored wall clock whatever the
    session time zone is.
    """
    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ts))


def daily_orders(orders: DataFrame, out_path: str, checkpoint: str,
                 lateness: str = "3 days") -> StreamingQuery:
    """Orders per purchase day, each day written once the event-time
    watermark (latest purchase seen minus ``lateness``) has passed its end;
    rows arriving after that are dropped."""
    days = (orders.where(F.col("order_purchase_timestamp").isNotNull())
            .select(wall_clock_instant(F.col("order_purchase_timestamp")).alias("event_time"))
            .withWatermark("event_time", lateness)
            .groupBy(F.window("event_time", "1 day"))
            .agg(F.count(F.lit(1)).alias("orders"))
            .select(F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window.start")) / 86400)
                                          .cast("int")).alias("purchase_day"), "orders"))
    return (days.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(out_path))


# Deduplication with state

def dedup_reviews(raw: DataFrame, out_path: str, checkpoint: str,
                  order_column: str = "row_seq") -> StreamingQuery:
    """Pass each (review_id, order_id) pair through once: the first row in
    ``order_column`` order wins, later repeats are dropped.  Seen pairs are
    kept with their first row, without expiry, in the checkpointed state
    store; for very many pairs run the session with the RocksDB state store
    provider."""
    # The time of a batch is the same for all its rows, also when it is replayed.
    pairs = (raw.withColumn("_batch_time", F.current_timestamp())
             .groupBy("review_id", "order_id")
             .agg(F.min_by(F.struct(*schemas.REVIEWS_RAW.names), order_column).alias("first"),
                  F.min("_batch_time").alias("first_seen"), F.max("_batch_time").alias("last_seen")))
    return (pairs.where("first_seen = last_seen").select("first.*")
            .writeStream.outputMode("update")
            .foreachBatch(_per_batch_writer(out_path))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
