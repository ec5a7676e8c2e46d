"""Late arrivals under a bounded-disorder watermark, and data-quality counts.

The watermark a transaction meets on arrival is the greatest event time of
all transactions that arrived before it (smaller ``seq``) minus the allowed
disorder (5 s by default).  A transaction stamped before that watermark is
late: it is left out of every window that has already closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.operators.sequences import with_prior_max
from cardwatch.operators.time_units import MICROS
from cardwatch.sources.tables import card_txns, transactions, unique_by_seq, utc_day


def with_arrival_watermark(txns: DataFrame, delay_s: int = config.WATERMARK_SECONDS) -> DataFrame:
    """Add ``watermark``: greatest earlier-arrived ``ts`` minus the delay
    (null for the first arrival)."""
    d = txns.withColumn("_us", F.unix_micros("ts"))
    d = with_prior_max(d, "seq", "_us", "_prior_us")
    return d.withColumn("watermark", F.timestamp_micros(F.col("_prior_us") - F.lit(delay_s * MICROS))).drop(
        "_us", "_prior_us")


def windows_closed(ts: str, watermark: str, size_s: int, slide_s: int):
    """How many of the windows holding ``ts`` end at or before
    ``watermark``."""
    t = F.unix_micros(ts)
    into = F.pmod(t, F.lit(slide_s * MICROS))
    first_start = t - into
    per = F.ceil((F.lit(size_s * MICROS) - into) / F.lit(slide_s * MICROS))
    latest_end = first_start + F.lit(size_s * MICROS)
    gap = latest_end - F.unix_micros(watermark)
    open_ = F.least(F.greatest(F.ceil(gap / F.lit(slide_s * MICROS)), F.lit(0)), per)
    return (per - open_).cast("int")


def late_transactions(spark: SparkSession, tables_dir: str,
                      size_s: int = config.WINDOW_SECONDS, slide_s: int = config.SLIDE_SECONDS) -> DataFrame:
    t = transactions(spark, tables_dir).select("seq", "card_id", "ts")
    w = with_arrival_watermark(t)
    late = w.filter(F.col("ts") < F.col("watermark"))
    return late.select(
        "seq", "card_id", "ts", "watermark",
        ((F.unix_micros("watermark") - F.unix_micros("ts")) / F.lit(float(MICROS))).alias("behind_seconds"),
        windows_closed("ts", "watermark", size_s, slide_s).alias("windows_missed"),
    )


def transactions_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily data-quality counts of the landed transactions."""
    raw = card_txns(spark, tables_dir)
    rows = raw.groupBy(utc_day("ts").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    t = with_arrival_watermark(unique_by_seq(raw)).withColumn("day", utc_day("ts"))
    v = F.col("transaction_value")
    c = lambda cond: F.count(F.when(cond, 1))
    g = t.groupBy("day").agg(
        F.count(F.lit(1)).alias("txns"),
        c(F.col("latitude").isNull()).alias("null_latitude"),
        c(F.col("longitude").isNull()).alias("null_longitude"),
        c((F.col("latitude") == 0) & (F.col("longitude") == 0)).alias("zero_point"),
        c(v == 0).alias("zero_value"),
        c(v < 0).alias("negative_value"),
        c(F.abs(v) > 16777216).alias("above_float32"),
        c(F.col("user_id") == 0).alias("no_user"),
        c(F.col("spend_limit") == 0).alias("no_limit"),
        c(F.col("ts") < F.col("watermark")).alias("late"),
        F.countDistinct("card_id").alias("cards"),
    )
    j = rows.join(g, "day")
    return j.select("day", "rows", "txns", (F.col("rows") - F.col("txns")).alias("repeats"),
                    "null_latitude", "null_longitude", "zero_point", "zero_value", "negative_value",
                    "above_float32", "no_user", "no_limit", "late", "cards")
