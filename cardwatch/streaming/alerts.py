"""The continuous detector: transaction messages in, JSON alerts out.

One Structured Streaming query runs ``AlertJob`` on each micro-batch:

1. The messages are landed: accepted ones as typed transactions, others in
   quarantine with a reason.  However late a message comes, it is neither
   lost nor landed twice.
2. The watermark moves to the greatest event time seen minus 5 seconds, and
   the windows it has passed are computed from the landed rows, by the same
   distributed plan as over stored tables.  A late row thus counts in all of
   its windows that are still open, and in no other.
3. Their alerts are added to the alert table and published.

The landed messages are all the state there is, besides their listing and one
row per batch with the watermark.  A batch reads the landed folders that reach
into its windows, however long the stream has run.  Every output lies under its batch id, so a batch that is run
again after a failure rewrites the same files.  A message broker has no such
files: there a repeated batch publishes its alerts again, with equal ids.

The end of the input closes all windows.  This is kept with the watermark:
running the job again without new messages adds nothing, and messages that
come later are late for the closed windows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch import config
from cardwatch.operators.time_units import MICROS, to_ts
from cardwatch.plans.ingest import MESSAGE_KEY
from cardwatch.plans.shipped import ALERT_COLUMNS, detect_alerts_between
from cardwatch.schemas import MESSAGE
from cardwatch.sinks.writers import publish_alerts
from cardwatch.streaming.common import read_stream, run_until_done, stream_location
from cardwatch.streaming.ingest import Clock, MessageLanding, message_time, replayed_clock

# The watermark in microseconds; windows ending at or before it are closed.
MARKS = T.StructType([T.StructField("watermark", T.LongType())])
ALERTS = ("alert_id string, card_id bigint, fraud_type string, fraud_details string, alert_ts timestamp, "
          "window_start timestamp, window_end timestamp, transaction_value bigint, amount float, n bigint, "
          "mean double, sigma double")


def text_folder(out: str) -> Callable[[DataFrame, str], None]:
    """Publishes alerts as JSON text under ``out``, one folder per batch."""
    return lambda alerts, step: publish_alerts(alerts, f"{out}/{step}")


def kafka_topic(topic: str, options: dict) -> Callable[[DataFrame, str], None]:
    """Publishes alerts as messages of a Kafka topic."""
    return lambda alerts, step: publish_alerts(alerts, topic, "kafka", options)


class AlertJob:
    """Lands a micro-batch of messages and writes the alerts it completes."""

    def __init__(self, out: str, keys: list[str], publish: Callable[[DataFrame, str], None],
                 clock: Clock = message_time, size_s: int = config.WINDOW_SECONDS,
                 slide_s: int = config.SLIDE_SECONDS, delay_s: int = config.WATERMARK_SECONDS):
        self.out, self.keys, self.publish = out, keys, publish
        self.landing = MessageLanding(f"{out}/messages", clock)
        self.size_s, self.slide_s, self.delay_us = size_s, slide_s, delay_s * MICROS

    def prepare(self, spark: SparkSession) -> None:
        """Writes an empty batch before the first, for the first to build on."""
        place = "batch=-1/step=passed"
        spark.createDataFrame([], ALERTS).write.mode("overwrite").parquet(f"{self.out}/alerts/{place}")
        self._mark(spark, place, None)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.landing(batch, batch_id)
        before = self._watermark(spark, batch_id - 1)
        newest = self.landing.newest_transaction(spark, batch_id)
        reached = [before] if newest is None else [before, newest - self.delay_us]
        after = max((w for w in reached if w is not None), default=None)
        self._emit(spark, batch_id, "passed", before, after)

    def close(self, spark: SparkSession) -> None:
        """End of input: completes every window that is still open."""
        last = spark.read.parquet(f"{self.out}/marks").agg(F.max("batch")).first()[0]
        before = self._watermark(spark, last)
        if before is None:
            return
        # No message is newer than the watermark by more than the delay.
        end = before + self.delay_us + self.size_s * MICROS
        if not self._is_closed(spark, last):
            self._emit(spark, last, "closed", before, end)

    def alerts(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.out}/alerts").select(*ALERT_COLUMNS)

    def _is_closed(self, spark: SparkSession, batch_id: int) -> bool:
        steps = spark.read.parquet(f"{self.out}/marks").filter(F.col("batch") == batch_id)
        return not steps.filter("step = 'closed'").isEmpty()

    def _watermark(self, spark: SparkSession, batch_id: int) -> int | None:
        marks = spark.read.schema(MARKS).option("recursiveFileLookup", "true").parquet(
            f"{self.out}/marks/batch={batch_id}")
        return marks.agg(F.max("watermark")).first()[0]

    def _emit(self, spark: SparkSession, batch_id: int, step: str, before: int | None, after: int | None) -> None:
        """Alerts of the windows ending after ``before`` and up to ``after``."""
        place = f"batch={batch_id}/step={step}"
        if after is not None and after != before:
            bound = lambda us: None if us is None else to_ts(F.lit(us))
            since = None if before is None else before - self.size_s * MICROS
            # Messages of equal time are in order of topic, partition and offset.
            rows = self.landing.transactions(spark, batch_id, since).withColumn("seq", F.struct(*MESSAGE_KEY))
            alerts = detect_alerts_between(rows, bound(before), bound(after), self.keys, self.size_s, self.slide_s)
            alerts.select(*ALERT_COLUMNS).write.mode("overwrite").parquet(f"{self.out}/alerts/{place}")
            self.publish(spark.read.parquet(f"{self.out}/alerts/{place}"), place)
        self._mark(spark, place, after)

    def _mark(self, spark: SparkSession, place: str, watermark: int | None) -> None:
        spark.createDataFrame([(watermark,)], MARKS).coalesce(1).write.mode("overwrite").parquet(
            f"{self.out}/marks/{place}")


def run_alert_stream(messages: DataFrame, job: AlertJob, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Run the job over a stream of messages, from any source with the columns
    of a topic, until the stream ends.

    With the default trigger that is when all present messages are read, and
    every window is closed.  With another, such as ``{"processingTime": "1
    minute"}``, it runs until it is stopped, and open windows stay open.
    """
    job.prepare(messages.sparkSession)
    query = (messages.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    run_until_done(query)
    if trigger is None:
        job.close(messages.sparkSession)
    return job.alerts(messages.sparkSession)


def _alerts_of_topic_files(spark: SparkSession, folder: str, keys: list[str], name: str,
                           files_per_trigger: int | None, clock: Clock = message_time) -> DataFrame:
    out, checkpoint = stream_location(spark, name, folder)
    messages = read_stream(spark, folder, "tx_messages", MESSAGE, files_per_trigger)
    return run_alert_stream(messages, AlertJob(out, keys, text_folder(f"{out}/published"), clock), checkpoint)


def detect_alerts_stream(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    return _alerts_of_topic_files(spark, tables_dir, [], "alert-job", files_per_trigger)


def detect_alerts_by_card_stream(spark: SparkSession, tables_dir: str,
                                 files_per_trigger: int | None = None) -> DataFrame:
    return _alerts_of_topic_files(spark, tables_dir, ["card_id"], "card-alert-job", files_per_trigger)


def detect_alerts_arrival_stream(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Alerts by the time at which each message arrived, replayed from the
    order of the stored topic."""
    return _alerts_of_topic_files(spark, tables_dir, [], "arrival-alert-job", files_per_trigger, replayed_clock)
