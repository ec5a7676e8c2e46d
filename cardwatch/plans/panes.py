"""Two-stage detection: 30-second pane summaries, rolled up into windows.

A collector (ours or an upstream one) summarises each card's transactions
into panes of ``gcd(size, slide)`` seconds; windows are then merged from the
panes alone.  Upstream summaries can be re-sent after a late row, so only the
latest valid emission of each pane counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions.alerts import fraud_type
from cardwatch.functions.scoring import outside_band
from cardwatch.operators.runs import pane_summaries as run_pane_summaries
from cardwatch.operators.runs import windows_from_panes
from cardwatch.operators.time_units import MICROS, pane_width, to_ts
from cardwatch.sources.tables import card_txns, pane_summaries as read_panes

PANE_COLUMNS = ["card_id", "pane_start", "pane_end", "n", "total", "first_amount",
                "last_amount", "inner_ssd", "emitted_at"]


def build_pane_summaries(txns: DataFrame, pane_s: int = config.SLIDE_SECONDS) -> DataFrame:
    """Per (card, pane): n, total, first and last amount, inner ssd, last seq."""
    pane_us = pane_s * MICROS
    p = run_pane_summaries(txns, ["card_id"], pane_us)
    return p.select(
        "card_id", to_ts("_unit").alias("pane_start"), to_ts(F.col("_unit") + F.lit(pane_us)).alias("pane_end"),
        "n", "total", F.col("first").alias("first_amount"), F.col("last").alias("last_amount"),
        F.col("inner").alias("inner_ssd"), F.col("last_row.seq").alias("last_seq"),
    )


def pane_summaries_of_card_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_pane_summaries(card_txns(spark, tables_dir))


def pane_problem(pane_s: int = config.SLIDE_SECONDS):
    """Why a pane summary row is invalid, or null when it is valid."""
    pane_us = pane_s * MICROS
    start = F.unix_micros("pane_start")
    return (
        F.when(F.col("n") < 1, "empty_pane")
        .when(F.col("total").isNull() | F.col("first_amount").isNull() | F.col("last_amount").isNull()
              | F.col("inner_ssd").isNull(), "missing_figures")
        .when(F.col("inner_ssd") < 0, "negative_ssd")
        .when(F.pmod(start, F.lit(pane_us)) != 0, "unaligned_start")
        .when(F.unix_micros("pane_end") != start + F.lit(pane_us), "wrong_length")
    )


def quarantined_panes(panes: DataFrame, pane_s: int = config.SLIDE_SECONDS) -> DataFrame:
    return panes.withColumn("reason", pane_problem(pane_s)).filter(F.col("reason").isNotNull())


def current_panes(panes: DataFrame, pane_s: int = config.SLIDE_SECONDS) -> DataFrame:
    """The latest valid emission of each (card_id, pane_start)."""
    valid = panes.filter(pane_problem(pane_s).isNull())
    latest = valid.groupBy("card_id", "pane_start").agg(
        F.max_by(F.struct(*[c for c in PANE_COLUMNS if c not in ("card_id", "pane_start")]), "emitted_at").alias("p")
    )
    return latest.select("card_id", "pane_start", "p.*").select(*PANE_COLUMNS)


def validate_pane_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_panes(read_panes(spark, tables_dir))


def merge_panes(panes: DataFrame, size_s: int = config.WINDOW_SECONDS,
                slide_s: int = config.SLIDE_SECONDS) -> DataFrame:
    """Roll current pane summaries up into each card's sliding windows."""
    size_us, slide_us = size_s * MICROS, slide_s * MICROS
    pane_us = pane_width(size_us, slide_us)
    runs = panes.select(
        "card_id", F.unix_micros("pane_start").alias("_unit"), "n", "total",
        F.col("first_amount").alias("first"), F.col("last_amount").alias("last"),
        F.col("inner_ssd").alias("inner"),
    )
    w = windows_from_panes(runs, ["card_id"], size_us, slide_us, pane_us, extra_last=False)
    return w.select(
        "card_id", "window_start", "window_end", F.col("panes").cast("bigint").alias("panes"),
        F.col("n").cast("bigint").alias("n"), "total",
        (F.col("total") / F.col("n")).alias("mean"), "ssd",
        F.sqrt(F.col("ssd") / F.col("n")).alias("sigma"),
        F.col("last").alias("last_amount"),
    )


def merge_window_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_panes(current_panes(read_panes(spark, tables_dir)))


def alerts_from_windows(windows: DataFrame, k: float = config.BAND_SIGMAS) -> DataFrame:
    flagged = windows.filter(outside_band("last_amount", "mean", "sigma", k))
    return flagged.select("card_id", "window_start", "window_end", "n", "mean", "sigma", "last_amount",
                          fraud_type().alias("fraud_type"), F.col("window_end").alias("alert_ts"))


def detect_alerts_from_panes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts_from_windows(merge_window_summaries(spark, tables_dir))
