"""Sliding-window summaries over a replayed stream with its own event time.

The watermark a transaction meets on arrival is the greatest event time of
all earlier arrivals minus 5 seconds.  A transaction counts in each of its
windows that ends after that watermark and is left out of the others; a
window is final, and emitted once, when the watermark passes its end.

Spark's built-in watermark moves once per micro-batch, so a row arriving in
the same batch as a later-stamped row would not be late there.  To make the
result independent of how arrivals are cut into batches, this job computes
the watermark per row inside ``foreachBatch``:

* state between batches is one small table per batch id (greatest event
  time and seq so far, last watermark) plus the rows of windows not yet
  emitted, which is bounded by the window length, not by the stream;
* every batch writes its outputs and its state under its own batch id, so a
  replayed batch rewrites the same files: exactly-once with the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch import config
from cardwatch.operators.runs import counted_window_summaries
from cardwatch.operators.sequences import with_prior_max
from cardwatch.operators.time_units import MICROS
from cardwatch.plans.shipped import alerting_windows, build_alerts, ALERT_COLUMNS
from cardwatch.schemas import TRANSACTION
from cardwatch.streaming.common import read_stream, run_until_done, stream_location

PENDING = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("card_id", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("transaction_value", T.LongType()),
    T.StructField("_wm", T.LongType()),
])
MARKS = T.StructType([
    T.StructField("max_us", T.LongType()), T.StructField("max_seq", T.LongType()),
    T.StructField("wm", T.LongType()),
])
SUMMARY_COLUMNS = ["window_start", "window_end", "n", "total", "mean", "ssd", "sigma",
                   "last_seq", "last_card_id", "last_amount", "last_transaction_value"]


def _summaries(pending: DataFrame, size_us: int, slide_us: int, lo: int | None, hi: int | None) -> DataFrame:
    """The windows ending in (lo, hi], of the rows that met them open."""
    s = counted_window_summaries(pending, size_us, slide_us, F.col("_wm"), lo, hi)
    return s.select(
        "window_start", "window_end", "n", "total", (F.col("total") / F.col("n")).alias("mean"), "ssd",
        F.sqrt(F.col("ssd") / F.col("n")).alias("sigma"),
        F.col("last_row.seq").alias("last_seq"), F.col("last_row.card_id").alias("last_card_id"),
        F.col("last_row.amount").alias("last_amount"),
        F.col("last_row.transaction_value").alias("last_transaction_value"),
    )


class WindowStream:
    """foreachBatch body of the event-time window job."""

    def __init__(self, out: str, size_s: int, slide_s: int, delay_s: int):
        self.out, self.size_us, self.slide_us = out, size_s * MICROS, slide_s * MICROS
        self.delay_us = delay_s * MICROS

    def _state(self, spark, batch_id):
        if batch_id == 0:
            return None, spark.createDataFrame([], PENDING)
        marks = spark.read.schema(MARKS).parquet(f"{self.out}/marks/batch={batch_id - 1}").first()
        pending = spark.read.schema(PENDING).parquet(f"{self.out}/pending/batch={batch_id - 1}")
        return marks, pending

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marks, pending = self._state(spark, batch_id)
        prev_max, prev_seq, prev_wm = (marks.max_us, marks.max_seq, marks.wm) if marks else (None, None, None)
        rows = batch.select("seq", "card_id", "ts", "transaction_value").dropDuplicates(["seq"])
        if prev_seq is not None:
            rows = rows.filter(F.col("seq") > F.lit(prev_seq))
        # Greatest event time of the earlier arrivals: within the batch a
        # blocked running max in seq order, before it the carried maximum.
        rows = with_prior_max(rows.withColumn("_us", F.unix_micros("ts")), "seq", "_us", "_prior").drop("_us")
        prior = F.col("_prior")
        if prev_max is not None:
            prior = F.greatest(F.coalesce(prior, F.lit(prev_max)), F.lit(prev_max))
        rows = rows.withColumn("_wm", prior - F.lit(self.delay_us)).drop("_prior")
        rows.write.mode("overwrite").parquet(f"{self.out}/arrivals/batch={batch_id}")
        rows = spark.read.schema(PENDING).parquet(f"{self.out}/arrivals/batch={batch_id}")
        agg = rows.agg(F.max(F.unix_micros("ts")).alias("m"), F.max("seq").alias("s")).first()
        new_max = max([v for v in (prev_max, agg.m) if v is not None], default=None)
        new_seq = max([v for v in (prev_seq, agg.s) if v is not None], default=None)
        new_wm = new_max - self.delay_us if new_max is not None else None
        pending = pending.unionByName(rows)
        if new_wm is not None and new_wm != prev_wm:
            done = _summaries(pending, self.size_us, self.slide_us, prev_wm, new_wm)
        else:
            done = spark.createDataFrame([], _summaries(pending, self.size_us, self.slide_us, 0, 0).schema)
        done.write.mode("overwrite").parquet(f"{self.out}/windows/batch={batch_id}")
        # Keep the rows that can still count in a window not yet emitted.
        t = F.unix_micros("ts")
        last_end = t - F.pmod(t, F.lit(self.slide_us)) + F.lit(self.size_us)
        keep = pending if new_wm is None else pending.filter(last_end > F.lit(new_wm))
        keep.write.mode("overwrite").parquet(f"{self.out}/pending/batch={batch_id}")
        spark.createDataFrame([(new_max, new_seq, new_wm)], MARKS).write.mode("overwrite").parquet(
            f"{self.out}/marks/batch={batch_id}")

    def flush(self, spark, last_batch_id: int) -> None:
        """End of input: emit every window still open (under batch -1)."""
        marks = spark.read.schema(MARKS).parquet(f"{self.out}/marks/batch={last_batch_id}").first()
        pending = spark.read.schema(PENDING).parquet(f"{self.out}/pending/batch={last_batch_id}")
        done = _summaries(pending, self.size_us, self.slide_us, marks.wm, None)
        done.write.mode("overwrite").parquet(f"{self.out}/windows/batch=-1")

    def windows(self, spark) -> DataFrame:
        return spark.read.option("basePath", f"{self.out}/windows").parquet(f"{self.out}/windows").drop("batch")


def run_window_stream(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str,
                      size_s: int = config.WINDOW_SECONDS, slide_s: int = config.SLIDE_SECONDS,
                      delay_s: int = config.WATERMARK_SECONDS, flush: bool = True) -> DataFrame:
    job = WindowStream(out, size_s, slide_s, delay_s)
    q = (stream.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_until_done(q)
    progress = q.lastProgress
    last = progress["batchId"] if progress else None
    if flush and last is not None:
        # The final batch id with output is the last committed one.
        committed = spark.read.parquet(f"{out}/marks").agg(F.max("batch")).first()[0]
        job.flush(spark, committed)
    return job.windows(spark)


def window_summaries_stream(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    out, ckpt = stream_location(spark, "window-summaries-stream", tables_dir)
    s = read_stream(spark, tables_dir, "card_txns", TRANSACTION, files_per_trigger)
    w = run_window_stream(spark, s, out, ckpt)
    return w.select(*SUMMARY_COLUMNS[:-1])


def detect_alerts_stream_event_time(spark: SparkSession, tables_dir: str,
                                    files_per_trigger: int | None = None) -> DataFrame:
    out, ckpt = stream_location(spark, "event-time-alerts-stream", tables_dir)
    s = read_stream(spark, tables_dir, "card_txns", TRANSACTION, files_per_trigger)
    w = run_window_stream(spark, s, out, ckpt)
    return build_alerts(alerting_windows(w)).select(*ALERT_COLUMNS)


def window_summaries_with_lateness(txns: DataFrame, size_s: int = config.WINDOW_SECONDS,
                                   slide_s: int = config.SLIDE_SECONDS,
                                   delay_s: int = config.WATERMARK_SECONDS) -> DataFrame:
    """Batch form of the stream's final result over a stored table: every
    row with its arrival watermark, counted in the windows that end after it."""
    rows = txns.select("seq", "card_id", "ts", "transaction_value").dropDuplicates(["seq"])
    rows = with_prior_max(rows.withColumn("_us", F.unix_micros("ts")), "seq", "_us", "_prior")
    rows = rows.withColumn("_wm", F.col("_prior") - F.lit(delay_s * MICROS)).drop("_us", "_prior")
    return _summaries(rows, size_s * MICROS, slide_s * MICROS, None, None).select(*SUMMARY_COLUMNS[:-1])


def window_summaries_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill of the event-time window stream from the stored table, with
    the same late-row treatment as the live stream."""
    from cardwatch.sources.tables import card_txns
    return window_summaries_with_lateness(card_txns(spark, tables_dir))
