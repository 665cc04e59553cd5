"""Structured Streaming jobs over the billing feed and the invoice log.

The jobs that maintain a table keep one row per key in hash buckets. Each
micro-batch merges its rows into the buckets it touches and then commits them
together with its number (see ``cohortlens.sources.versions``). A batch that fails
before the commit leaves the table as it was, and one that Spark replays after the
commit is skipped, so every row is applied exactly once across stops and restarts.
The cleaning job appends: it writes a folder per batch, which a replay overwrites.
No watermark is set: late rows of any age are applied. Without an explicit
checkpoint location, a job checkpoints under the session's checkpoint folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.columns import month_start
from cohortlens.operators.transactions import clean_lines, drop_reason
from cohortlens.session import stream_checkpoint
from cohortlens.sources.schemas import BILLING_MONTHS, INVOICE_LINES
from cohortlens.sources.versions import BucketedTables

#: Hash buckets of a new table; more for larger ones, so that a bucket fits one task.
BUCKETS = 64


def _batch_path(root: str, batch_id: int) -> str:
    return posixpath.join(root, f"batch_id={batch_id}")


def _run(stream_writer, checkpoint: str, max_batches: int | None):
    """Start the query, process what is available (or up to ``max_batches`` triggers), and stop."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    if max_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] + 1 < max_batches):
            query.awaitTermination(0.5)
        query.stop()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))
    return query


def merge_batch(
    batch: DataFrame, batch_id: int, table_dir: str, name: str, merge: Callable[..., DataFrame], stream: str, buckets: int
) -> None:
    """Merge one batch into the stored rows of the buckets it touches.

    ``merge`` reduces stored and new rows, which have the same columns, to one row
    per key. It is also given the column by which the rows are dealt over the tasks, to
    group by and keep, so that the stored rows are shuffled and sorted only once. ``stream`` names the stream by its checkpoint: batch numbers only count
    within one, so a table refuses a second stream.
    """
    store = BucketedTables(batch.sparkSession, table_dir, buckets=buckets)
    if store.last.info.get("stream", stream) != stream:
        raise ValueError(f"{table_dir} is maintained from {store.last.info['stream']}, not {stream}")
    if store.last.info.get("batch", -1) >= batch_id:
        return
    incoming = merge(batch).persist()
    touched = store.touched(incoming)
    stored = store.read(name, touched)
    merged = merge(store.dealt(stored.unionByName(incoming)), "bucket") if stored is not None else incoming
    store.replace({name: merged}, touched, stream=stream, batch=batch_id)
    incoming.unpersist()


def _latest_arrival(rows: DataFrame, *dealt_by: str) -> DataFrame:
    """One row per customer and month: the latest arrival, then the larger amount, a null amount last."""
    key = [*dealt_by, "customer_id", "month"]
    # Two steps over plain columns, which Spark aggregates by hash; the maximum of a struct needs two sorts.
    largest = rows.groupBy(*key, "loaded_at").agg(F.max("mrr").alias("mrr"))
    latest = F.max("loaded_at")
    # An unknown arrival time counts as the earliest.
    mrr = F.when(latest.isNull(), F.max("mrr")).otherwise(F.max_by("mrr", "loaded_at"))
    return largest.groupBy(*key).agg(mrr.alias("mrr"), latest.alias("loaded_at"))


def upsert_revenue_events(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint: str | None = None,
    files_per_batch: int = 1,
    max_batches: int | None = None,
    buckets: int = BUCKETS,
):
    """Keep the events table current from billing files arriving in ``source_dir``.

    An incoming row replaces the stored one of its (customer_id, month) only if it
    arrived later, or at the same time with a larger amount, so the result does not
    depend on batch boundaries.
    """
    feed = spark.readStream.schema(BILLING_MONTHS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    keyed = feed.filter(F.col("customer_id").isNotNull() & F.col("billing_date").isNotNull())
    events = keyed.select("customer_id", month_start("billing_date").alias("month"), "mrr", "loaded_at")
    ckpt = checkpoint or stream_checkpoint(spark, "revenue_upsert")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, table_dir, "events", _latest_arrival, ckpt, buckets)

    return _run(events.writeStream.foreachBatch(upsert), ckpt, max_batches)


def revenue_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """The events table: one row per (customer_id, month)."""
    return BucketedTables(spark, table_dir).read("events")


def clean_invoice_stream(
    spark: SparkSession,
    source_dir: str,
    lines_dir: str,
    quarantine_dir: str,
    checkpoint: str | None = None,
    files_per_batch: int = 1,
    max_batches: int | None = None,
):
    """Append cleaned invoice lines to ``lines_dir`` and dropped ones, with a reason, to ``quarantine_dir``.

    Lines are cleaned as ``clean_lines`` does; nothing is de-duplicated and
    late lines of any age are kept.
    """
    feed = spark.readStream.schema(INVOICE_LINES).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        clean_lines(batch).write.mode("overwrite").parquet(_batch_path(lines_dir, batch_id))
        dropped = batch.withColumn("reason", drop_reason()).filter(F.col("reason").isNotNull())
        dropped.write.mode("overwrite").parquet(_batch_path(quarantine_dir, batch_id))

    ckpt = checkpoint or stream_checkpoint(spark, "invoice_cleaning")
    return _run(feed.writeStream.foreachBatch(write), ckpt, max_batches)


def cleaned_lines(spark: SparkSession, lines_dir: str) -> DataFrame:
    """The append-only cleaned-lines table written by ``clean_invoice_stream``."""
    return spark.read.parquet(lines_dir).drop("batch_id")


def _net_revenue(rows: DataFrame, *dealt_by: str) -> DataFrame:
    """Exact net amount per customer and month."""
    return rows.groupBy(*dealt_by, "customer_id", "month").agg(F.sum("net").cast("decimal(38,6)").alias("net"))


def running_monthly_revenue(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint: str | None = None,
    files_per_batch: int = 1,
    max_batches: int | None = None,
    buckets: int = BUCKETS,
):
    """Maintain net revenue per (customer_id, month) from invoice files arriving in ``source_dir``.

    Each micro-batch adds its sums to the stored ones, however late its lines are.
    Sums are exact decimals and the table is the only state, so no state store grows
    with the customers.
    """
    feed = spark.readStream.schema(INVOICE_LINES).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    amount = F.col("quantity").cast("decimal(12,0)") * F.col("price").cast("decimal(20,6)")
    lines = clean_lines(feed).select("customer_id", "month", amount.cast("decimal(38,6)").alias("net"))
    ckpt = checkpoint or stream_checkpoint(spark, "invoice_monthly_revenue")

    def add(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, table_dir, "revenue", _net_revenue, ckpt, buckets)

    return _run(lines.writeStream.foreachBatch(add), ckpt, max_batches)


def monthly_revenue_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running total of each (customer_id, month), rounded half to even to cents."""
    table = BucketedTables(spark, table_dir).read("revenue")
    return table.select("customer_id", "month", F.bround("net", 2).cast("double").alias("mrr"))
