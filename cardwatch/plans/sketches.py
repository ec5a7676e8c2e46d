"""Approximate summaries that merge: quantiles, distinct counts, heavy hitters.

Sketches are built once per small unit (a card, a 30-second pane, an hour)
and merged upward, so the raw rows are read and shuffled once whatever the
window overlap.  KLL quantile sketches are exact while a sketch holds at most
``k`` values; HLL sketches count exactly while they are in list mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.operators.runs import window_starts
from cardwatch.operators.time_units import MICROS, pane_width, unit_start
from cardwatch.sources.tables import card_txns, transactions, utc_day, utc_hour

# KLL accuracy parameter: normalised rank error well under 1 %, and exact
# for groups of up to this many values.
KLL_K = 2000
# HLL precision (2^12 buckets): about 1.6 % standard error, exact for small sets.
HLL_LG_K = 14


def approx_amount_quantiles_by_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1st, 50th and 99th percentile of each card's amounts from a KLL sketch."""
    t = transactions(spark, tables_dir)
    g = t.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("txns"),
        F.kll_sketch_agg_bigint("transaction_value", F.lit(KLL_K)).alias("_s"),
    )
    q = lambda p: F.kll_sketch_get_quantile_bigint("_s", F.lit(p)).cast("bigint")
    return g.select("card_id", "txns", q(0.01).alias("p01"), q(0.5).alias("p50"), q(0.99).alias("p99"))


def approx_window_quantiles(spark: SparkSession, tables_dir: str,
                            size_s: int = config.WINDOW_SECONDS,
                            slide_s: int = config.SLIDE_SECONDS) -> DataFrame:
    """Median and 99th percentile of the amounts in every sliding window.

    One KLL sketch per 30-second pane, merged into the windows that contain
    the pane: raw rows are not copied into the 20 overlapping windows.
    """
    size_us, slide_us = size_s * MICROS, slide_s * MICROS
    pane_us = pane_width(size_us, slide_us)
    t = transactions(spark, tables_dir).withColumn("_unit", unit_start("ts", pane_us))
    panes = t.groupBy("_unit").agg(
        F.count(F.lit(1)).alias("n"),
        F.kll_sketch_agg_bigint("transaction_value", F.lit(KLL_K)).alias("_s"),
    )
    w = panes.withColumn("_ws", F.explode(window_starts(F.col("_unit"), pane_us, size_us, slide_us)))
    g = w.groupBy("_ws").agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("_s", F.lit(KLL_K)).alias("_s"))
    q = lambda p: F.kll_sketch_get_quantile_bigint("_s", F.lit(p)).cast("bigint")
    return g.select(
        F.timestamp_micros("_ws").alias("window_start"),
        F.timestamp_micros(F.col("_ws") + F.lit(size_us)).alias("window_end"),
        "n", q(0.5).alias("p50"), q(0.99).alias("p99"),
    )


def approx_distinct_cards_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active cards per (day, hour) and per day from HLL sketches.

    Hourly sketches are unioned into the daily figure, so the rows are read
    once.  Row counts are exact.
    """
    t = card_txns(spark, tables_dir).select("card_id", "ts")
    hours = t.groupBy(utc_day("ts").alias("day"), utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg("card_id", F.lit(HLL_LG_K)).alias("_s"),
    )
    days = hours.groupBy("day").agg(
        F.sum("rows").alias("rows"), F.hll_union_agg("_s").alias("_s")
    ).select("day", F.lit(None).cast("int").alias("hour"), "rows", "_s")
    both = hours.unionByName(days)
    return both.select("day", "hour", F.col("rows").cast("bigint").alias("rows"),
                       F.hll_sketch_estimate("_s").cast("bigint").alias("cards_est"))


# A card is reported as a window's busiest candidate only if it holds at
# least this share of some pane; a card above it in the window must be above
# it in at least one pane, and the counts it loses in other panes cost at
# most this share of the window.
PANE_SHARE_FLOOR = 0.004


def active_cards_per_window_approx(spark: SparkSession, tables_dir: str,
                                   size_s: int = config.WINDOW_SECONDS,
                                   slide_s: int = config.SLIDE_SECONDS) -> DataFrame:
    """Per sliding window: exact count, estimated distinct cards and the share
    of the busiest card, all from per-pane summaries."""
    size_us, slide_us = size_s * MICROS, slide_s * MICROS
    pane_us = pane_width(size_us, slide_us)
    t = transactions(spark, tables_dir).select("card_id", unit_start("ts", pane_us).alias("_unit"))
    per_card = t.groupBy("_unit", "card_id").agg(F.count(F.lit(1)).alias("c"))
    panes = t.groupBy("_unit").agg(
        F.count(F.lit(1)).alias("n"),
        F.hll_sketch_agg("card_id", F.lit(HLL_LG_K)).alias("_s"),
    )
    # Candidates: at most 1 / PANE_SHARE_FLOOR cards per pane.
    cand = per_card.join(panes.select("_unit", "n"), "_unit").filter(
        F.col("c") >= F.lit(PANE_SHARE_FLOOR) * F.col("n")).select("_unit", "card_id", "c")
    starts = window_starts(F.col("_unit"), pane_us, size_us, slide_us)
    wc = cand.withColumn("_ws", F.explode(starts)).groupBy("_ws", "card_id").agg(F.sum("c").alias("c"))
    top = wc.groupBy("_ws").agg(F.max("c").alias("top"))
    wp = panes.withColumn("_ws", F.explode(starts)).groupBy("_ws").agg(
        F.sum("n").alias("n"), F.hll_union_agg("_s").alias("_s"))
    j = wp.join(top, "_ws", "left")
    return j.select(
        F.timestamp_micros("_ws").alias("window_start"),
        F.timestamp_micros(F.col("_ws") + F.lit(size_us)).alias("window_end"),
        F.col("n").cast("bigint").alias("n"),
        F.hll_sketch_estimate("_s").cast("bigint").alias("cards_est"),
        (F.coalesce(F.col("top"), F.lit(0)) / F.col("n")).alias("top_card_share"),
    )


def heavy_hitter_cards_daily(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Per UTC day, the cards holding at least ``share`` of the day's transactions.

    Exact per-(day, card) counts with map-side partial aggregation: a hot
    card is pre-aggregated in every task before the shuffle, so it does not
    weigh on one reducer.
    """
    t = transactions(spark, tables_dir).select("card_id", utc_day("ts").alias("day"))
    per = t.groupBy("day", "card_id").agg(F.count(F.lit(1)).alias("txns_est"))
    days = t.groupBy("day").agg(F.count(F.lit(1)).alias("day_txns"))
    j = per.join(days, "day").filter(F.col("txns_est") >= F.lit(share) * F.col("day_txns"))
    return j.select("day", "card_id", "day_txns", "txns_est",
                    (F.col("txns_est") / F.col("day_txns")).alias("share_est"))
