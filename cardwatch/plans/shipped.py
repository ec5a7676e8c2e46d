"""The shipped detector: sliding windows, mean and successive-difference sigma.

For the amounts v1..vn of a window in ``(ts, seq)`` order, with v0 = 0:

    mean  = (v1 + ... + vn) / n
    ssd   = sum over i of (vi - v(i-1))^2   difference in 32-bit float, sum in double
    sigma = sqrt(ssd / n)

A window alerts when its last amount lies strictly outside ``mean -/+ k*sigma``
(``k = 1`` by default).  Only the last transaction of a window is tested, and
a window of fewer than 3 transactions can never alert.  Windows are shared by
all cards unless keys are given (``["card_id"]`` gives each card its own).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions.alerts import fraud_details, fraud_type, replay_safe_id
from cardwatch.functions.scoring import outside_band
from cardwatch.operators.runs import sliding_summaries
from cardwatch.operators.time_units import MICROS, pane_width, unit_start, to_ts
from cardwatch.sources.events import event_transactions
from cardwatch.sources.tables import card_txns


def window_summaries(txns: DataFrame, keys: list[str] | None = None,
                     size_s: int = config.WINDOW_SECONDS, slide_s: int = config.SLIDE_SECONDS,
                     unique: bool = False) -> DataFrame:
    """One row per window holding transactions (per key if keys are given)."""
    keys = list(keys or [])
    s = sliding_summaries(txns, keys, size_s, slide_s, unique=unique)
    return s.select(
        *keys, "window_start", "window_end", "n", "total", "mean", "ssd", "sigma",
        F.col("last_row.seq").alias("last_seq"),
        F.col("last_row.card_id").alias("last_card_id"),
        F.col("last_row.transaction_value").alias("last_transaction_value"),
        F.col("last_row.amount").alias("last_amount"),
    )


def alerting_windows(summaries: DataFrame, k: float = config.BAND_SIGMAS) -> DataFrame:
    """Windows whose last amount lies strictly outside mean -/+ k*sigma."""
    return summaries.filter(outside_band("last_amount", "mean", "sigma", k))


def build_alerts(flagged: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Alert rows for flagged windows.

    The alert id hashes the window key and bounds, so a rerun over the same
    data yields the same ids; the alert time is the window end.
    """
    keys = list(keys or [])
    id_parts = [*keys, F.unix_micros("window_start"), F.unix_micros("window_end")]
    return flagged.select(
        replay_safe_id(*id_parts).alias("alert_id"),
        F.col("last_card_id").alias("card_id"),
        fraud_type().alias("fraud_type"),
        fraud_details("last_card_id", "last_amount", "mean").alias("fraud_details"),
        F.col("window_end").alias("alert_ts"),
        "window_start", "window_end",
        F.col("last_transaction_value").alias("transaction_value"),
        F.col("last_amount").alias("amount"),
        "n", "mean", "sigma",
    )


def detect_alerts(txns: DataFrame, keys: list[str] | None = None,
                  size_s: int = config.WINDOW_SECONDS, slide_s: int = config.SLIDE_SECONDS,
                  k: float = config.BAND_SIGMAS, unique: bool = False) -> DataFrame:
    """The shipped detector over stored transactions: one alert per flagged window."""
    keys = list(keys or [])
    summaries = window_summaries(txns, keys, size_s, slide_s, unique=unique)
    return build_alerts(alerting_windows(summaries, k), keys)


def detect_alerts_between(txns: DataFrame, first_end, last_end, keys: list[str] | None = None,
                          size_s: int = config.WINDOW_SECONDS, slide_s: int = config.SLIDE_SECONDS,
                          k: float = config.BAND_SIGMAS) -> DataFrame:
    """Alerts of the windows ending in ``(first_end, last_end]``; None as
    ``first_end`` stands for the beginning.

    Only transactions that can fall in those windows are read: from
    ``first_end - size`` up to ``last_end``; the filter reaches the Parquet
    scan.  The result equals a full run restricted to these windows.
    """
    hi = F.lit(last_end).cast("timestamp")
    part, ends_in = txns.filter(F.col("ts") < hi), F.col("window_end") <= hi
    if first_end is not None:
        lo = F.lit(first_end).cast("timestamp")
        part = part.filter(F.col("ts") >= lo - F.expr(f"INTERVAL {size_s} SECONDS"))
        ends_in &= F.col("window_end") > lo
    return detect_alerts(part, keys, size_s, slide_s, k).filter(ends_in)


# ---- jobs over stored tables -------------------------------------------------

ALERT_COLUMNS = [
    "alert_id", "card_id", "fraud_type", "fraud_details", "alert_ts",
    "window_start", "window_end", "transaction_value", "amount", "n", "mean", "sigma",
]

DAILY_COLUMNS = [
    "card_id", "window_start", "window_end", "n", "mean", "sigma",
    "transaction_value", "amount", "fraud_type", "alert_ts",
]


def window_summaries_all_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = window_summaries(card_txns(spark, tables_dir))
    return s.select("window_start", "window_end", "n", "total", "mean", "ssd", "sigma",
                    "last_seq", "last_card_id", "last_amount")


def window_summaries_per_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = window_summaries(card_txns(spark, tables_dir), ["card_id"])
    return s.select("card_id", "window_start", "window_end", "n", "total", "mean", "ssd", "sigma",
                    "last_seq", "last_amount")


def alerts_all_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect_alerts(card_txns(spark, tables_dir)).select(*ALERT_COLUMNS)


def alerts_per_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect_alerts(card_txns(spark, tables_dir), ["card_id"]).select(*ALERT_COLUMNS)


def alerts_per_card_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = detect_alerts(card_txns(spark, tables_dir), ["card_id"], size_s=10 * 86400, slide_s=12 * 3600)
    return a.select(*DAILY_COLUMNS)


def alerts_all_cards_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect_alerts(event_transactions(spark, tables_dir)).select(*ALERT_COLUMNS)


def alerts_per_card_daily_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = detect_alerts(event_transactions(spark, tables_dir), ["card_id"], size_s=10 * 86400, slide_s=12 * 3600)
    return a.select(*DAILY_COLUMNS)
