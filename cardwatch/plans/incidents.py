"""What analysts make of alerts: incidents to work as one case, and the
differences between live alerts and those of a complete backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions.scoring import outside_band
from cardwatch.operators.time_units import MICROS, pane_width, to_ts, unit_start
from cardwatch.plans.labels import confirmed_frauds
from cardwatch.plans.shipped import alerting_windows, window_summaries
from cardwatch.sources.tables import card_txns, dispute_reports, unique_by_seq
from cardwatch.streaming.event_time import window_summaries_with_lateness


def incidents(txns: DataFrame, disputes: DataFrame, size_s: int = config.WINDOW_SECONDS,
              slide_s: int = config.SLIDE_SECONDS) -> DataFrame:
    """Merges a card's alerting windows that overlap or touch, and sums up all
    transactions in between.  ``txns`` may hold copies, which count once.

    Windows consist of whole panes, so transactions are summed per card and
    pane and meet their incident by equality.
    """
    flagged = alerting_windows(window_summaries(txns, ["card_id"], size_s, slide_s))
    order = Window.partitionBy("card_id").orderBy("window_start")
    reached = F.max("window_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    flagged = flagged.withColumn("_new", F.coalesce((F.col("window_start") > reached).cast("int"), F.lit(0)))
    cases = flagged.withColumn("_case", F.sum("_new").over(order)).groupBy("card_id", "_case").agg(
        F.min(F.unix_micros("window_start")).alias("_start"), F.max(F.unix_micros("window_end")).alias("_end"),
        F.count("*").alias("alerts"), F.count_distinct("last_seq").alias("alerting_txns"))

    pane = pane_width(size_s * MICROS, slide_s * MICROS)
    unit = unit_start("ts", pane).alias("_unit")
    sums = unique_by_seq(txns).groupBy("card_id", unit).agg(F.count("*").alias("txns"), F.sum("transaction_value").alias("total"),
                                             F.max("transaction_value").alias("max_value"))
    frauds = confirmed_frauds(txns, disputes).groupBy("card_id", unit).agg(F.count("*").alias("frauds"))
    covered = cases.withColumn("_unit", F.explode(F.sequence("_start", F.col("_end") - pane, F.lit(pane))))
    key = ["card_id", "_unit"]
    return covered.join(sums, key).join(frauds, key, "left").groupBy("card_id", "_start", "_end", "alerts", "alerting_txns").agg(
        F.sum("txns").alias("txns"), F.sum("total").alias("total"), F.max("max_value").alias("max_value"),
        F.coalesce(F.sum("frauds"), F.lit(0)).alias("confirmed_frauds"),
    ).select("card_id", to_ts("_start").alias("incident_start"), to_ts("_end").alias("incident_end"), "alerts",
             "alerting_txns", "txns", "total", "max_value", "confirmed_frauds")


def reconciled_alerts(txns: DataFrame) -> DataFrame:
    """Windows that alert live or in a backfill, and what each had counted.

    Live windows lack the transactions that came after they fired; they are
    computed from the stored table as the event-time stream gives them.
    """
    def side(windows: DataFrame, name: str) -> DataFrame:
        return windows.select("window_start", "window_end", F.col("n").alias(f"{name}_n"), F.col("last_seq").alias(f"{name}_seq"),
                              outside_band("last_amount", "mean", "sigma", config.BAND_SIGMAS).alias(name))

    both = side(window_summaries(txns), "backfill").join(
        side(window_summaries_with_lateness(txns), "live"), ["window_start", "window_end"], "left")
    live = F.coalesce("live", F.lit(False))
    status = F.when(F.col("backfill") & live, "both").when(F.col("backfill"), "backfill_only").otherwise("live_only")
    return both.filter(F.col("backfill") | live).select(
        "window_start", "window_end", status.alias("status"), "backfill_n", F.coalesce("live_n", F.lit(0)).alias("live_n"),
        "backfill_seq", "live_seq")


def alert_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents(card_txns(spark, tables_dir), dispute_reports(spark, tables_dir))


def live_alert_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciled_alerts(card_txns(spark, tables_dir))
