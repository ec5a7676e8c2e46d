"""Continuous roll-up of a collector's pane summaries into card windows.

Pane summaries arrive in ``emitted_at`` order and can be re-sent with later
figures.  Per micro-batch (in ``foreachBatch``, outputs and state written
under the batch id so a replay rewrites the same files):

* invalid rows go to the quarantine with their reason;
* a window is final once the greatest ``emitted_at`` seen passes its end by
  the allowed delay (5 minutes); rows for panes of a final window are
  quarantined as ``late`` and change nothing;
* the other rows replace the stored emission of their pane when later;
* windows that became final in this batch are merged from the current panes
  and emitted once.

State holds only panes of windows that are still open, so it is bounded by
the window length.  At end of input the open windows are emitted too.

``PaneAlertJob`` tests each window as it becomes final and publishes its alert.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch import config
from cardwatch.functions.alerts import fraud_details, replay_safe_id
from cardwatch.operators.time_units import MICROS
from cardwatch.plans.panes import PANE_COLUMNS, alerts_from_windows, merge_panes, pane_problem
from cardwatch.schemas import PANE_SUMMARY
from cardwatch.sinks.writers import publish_alerts
from cardwatch.streaming.common import read_stream, run_until_done, stream_location

FINAL_DELAY_SECONDS = 300
MARKS = T.StructType([T.StructField("max_emitted", T.LongType()), T.StructField("final_until", T.LongType())])
CLOSINGS = "batch bigint, max_emitted bigint, final_until bigint, closed_until bigint"
ALERT_COLUMNS = ["alert_id", "card_id", "fraud_type", "fraud_details", "alert_ts", "window_start", "window_end", "n",
                 "mean", "sigma", "last_amount"]


class PaneRollup:
    def __init__(self, out: str, size_s: int, slide_s: int, delay_s: int):
        self.out, self.size_s, self.slide_s = out, size_s, slide_s
        self.size_us, self.pane_us, self.delay_us = size_s * MICROS, slide_s * MICROS, delay_s * MICROS

    def _state(self, spark, batch_id):
        if batch_id == 0:
            return (None, None), spark.createDataFrame([], PANE_SUMMARY)
        m = spark.read.schema(MARKS).parquet(f"{self.out}/marks/batch={batch_id - 1}").first()
        panes = spark.read.schema(PANE_SUMMARY).parquet(f"{self.out}/panes/batch={batch_id - 1}")
        return (m.max_emitted, m.final_until), panes

    def _windows(self, panes: DataFrame, lo, hi) -> DataFrame:
        w = merge_panes(panes, self.size_s, self.slide_s)
        if lo is not None:
            w = w.filter(F.unix_micros("window_end") > F.lit(lo))
        if hi is not None:
            w = w.filter(F.unix_micros("window_end") <= F.lit(hi))
        return w

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (prev_max, prev_final), panes = self._state(spark, batch_id)
        rows = batch.select(*PANE_COLUMNS).withColumn("reason", pane_problem(self.slide_s))
        if prev_final is not None:
            late = F.unix_micros("pane_start") + F.lit(self.pane_us) <= F.lit(prev_final)
            rows = rows.withColumn("reason", F.coalesce(F.col("reason"), F.when(late, F.lit("late"))))
        rows.write.mode("overwrite").parquet(f"{self.out}/staged/batch={batch_id}")
        rows = spark.read.parquet(f"{self.out}/staged/batch={batch_id}")
        rows.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            f"{self.out}/quarantine/batch={batch_id}")
        fresh = rows.filter(F.col("reason").isNull()).drop("reason")
        both = panes.unionByName(fresh)
        current = both.groupBy("card_id", "pane_start").agg(
            F.max_by(F.struct(*[c for c in PANE_COLUMNS if c not in ("card_id", "pane_start")]), "emitted_at").alias("p")
        ).select("card_id", "pane_start", "p.*").select(*PANE_COLUMNS)
        seen = rows.agg(F.max(F.unix_micros("emitted_at"))).first()[0]
        new_max = max([v for v in (prev_max, seen) if v is not None], default=None)
        # Windows that were closed at the end of an earlier input stay closed.
        new_final = max((v for v in (prev_final, new_max and new_max - self.delay_us) if v is not None), default=None)
        if new_final is not None and new_final != prev_final:
            done = self._windows(current, prev_final, new_final)
        else:
            done = self._windows(current, 0, 0)
        done.write.mode("overwrite").parquet(f"{self.out}/windows/batch={batch_id}")
        keep = current if new_final is None else current.filter(
            F.unix_micros("pane_start") + F.lit(self.size_us) > F.lit(new_final))
        keep.write.mode("overwrite").parquet(f"{self.out}/panes/batch={batch_id}")
        spark.createDataFrame([(new_max, new_final)], MARKS).write.mode("overwrite").parquet(
            f"{self.out}/marks/batch={batch_id}")

    def flush(self, spark, batch_id: int) -> None:
        m = spark.read.schema(MARKS).parquet(f"{self.out}/marks/batch={batch_id}").first()
        panes = spark.read.schema(PANE_SUMMARY).parquet(f"{self.out}/panes/batch={batch_id}")
        self._windows(panes, m.final_until, None).write.mode("overwrite").parquet(f"{self.out}/windows/batch=-1")


def merge_window_summaries_stream(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None,
                                  size_s: int = config.WINDOW_SECONDS, slide_s: int = config.SLIDE_SECONDS,
                                  delay_s: int = FINAL_DELAY_SECONDS) -> DataFrame:
    out, ckpt = stream_location(spark, "pane-rollup-stream", tables_dir)
    job = PaneRollup(out, size_s, slide_s, delay_s)
    s = read_stream(spark, tables_dir, "pane_summaries", PANE_SUMMARY, files_per_trigger)
    q = s.writeStream.foreachBatch(job).option("checkpointLocation", ckpt).trigger(availableNow=True).start()
    run_until_done(q)
    last = spark.read.parquet(f"{out}/marks").agg(F.max("batch")).first()[0]
    job.flush(spark, last)
    return spark.read.option("basePath", f"{out}/windows").parquet(f"{out}/windows").drop("batch")


class PaneAlertJob:
    """Tests every window once, when it has become final.

    The end of the input closes all open windows.  That is written down before
    their alerts are, and completed at the next start if a failure came between.
    Panes that arrive later are late for the closed windows.  ``publish`` gets
    the alerts and the name of the step they belong to.
    """

    def __init__(self, out: str, publish: Callable[[DataFrame, str], None], size_s: int = config.WINDOW_SECONDS,
                 slide_s: int = config.SLIDE_SECONDS, delay_s: int = FINAL_DELAY_SECONDS):
        self.out, self.publish = out, publish
        self.rollup = PaneRollup(f"{out}/rollup", size_s, slide_s, delay_s)

    def prepare(self, spark: SparkSession) -> None:
        """Makes the list of closings, and completes one that was cut off."""
        spark.createDataFrame([], CLOSINGS).write.mode("append").parquet(f"{self.out}/closings")
        closing = self._closings(spark).orderBy(F.desc("batch")).first()
        if closing and self.rollup._state(spark, closing.batch + 1)[0][1] != closing.closed_until:
            self._complete(spark, closing)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.rollup(batch, batch_id)
        spark = batch.sparkSession
        self._emit(spark, spark.read.parquet(f"{self.rollup.out}/windows/batch={batch_id}"), f"batch-{batch_id}")

    def close(self, spark: SparkSession) -> None:
        """End of input: completes every window that is still open."""
        last = spark.read.parquet(f"{self.rollup.out}/marks").agg(F.max("batch")).first()[0]
        if not self._closings(spark).filter(F.col("batch") == last).isEmpty():
            return
        (newest, final), panes = self.rollup._state(spark, last + 1)
        end = self.rollup._windows(panes, final, None).agg(F.max(F.unix_micros("window_end"))).first()[0]
        if end is not None:
            closing = spark.createDataFrame([(last, newest, final, end)], CLOSINGS).coalesce(1)
            closing.write.mode("append").parquet(f"{self.out}/closings")
            self._complete(spark, closing.first())

    def alerts(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.out}/alerts").select(*ALERT_COLUMNS)

    def _closings(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(CLOSINGS).parquet(f"{self.out}/closings")

    def _complete(self, spark: SparkSession, closing) -> None:
        _, panes = self.rollup._state(spark, closing.batch + 1)
        self._emit(spark, self.rollup._windows(panes, closing.final_until, None), f"closed-{closing.batch}")
        spark.createDataFrame([(closing.max_emitted, closing.closed_until)], MARKS).write.mode("overwrite").parquet(
            f"{self.rollup.out}/marks/batch={closing.batch}")

    def _emit(self, spark: SparkSession, windows: DataFrame, step: str) -> None:
        alerts = alerts_from_windows(windows).withColumn(
            "alert_id", replay_safe_id("card_id", F.unix_micros("window_start"), F.unix_micros("window_end"))).withColumn(
            "fraud_details", fraud_details("card_id", "last_amount", "mean"))
        place = f"{self.out}/alerts/step={step}"
        alerts.select(*ALERT_COLUMNS).write.mode("overwrite").parquet(place)
        self.publish(spark.read.parquet(place), step)


def run_pane_alerts(panes: DataFrame, job: PaneAlertJob, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Runs the job over a stream of pane summaries.  With the default trigger
    it reads all present ones and closes every window; with another it runs
    until it is stopped, and open windows stay open."""
    spark = panes.sparkSession
    job.prepare(spark)
    run_until_done(panes.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint)
                   .trigger(**(trigger or {"availableNow": True})).start())
    if trigger is None:
        job.close(spark)
    return job.alerts(spark)


def detect_alerts_pane_stream(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    out, checkpoint = stream_location(spark, "pane-alert-job", tables_dir)
    job = PaneAlertJob(out, lambda alerts, step: publish_alerts(alerts, f"{out}/published/{step}"))
    return run_pane_alerts(read_stream(spark, tables_dir, "pane_summaries", PANE_SUMMARY, files_per_trigger), job, checkpoint)
