"""Bursts and silences: a card measured against its own busiest windows so
far, and all cards together against the same time on the days before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions.scoring import population_sigma_from_sums
from cardwatch.operators.runs import windows_of
from cardwatch.operators.sequences import DEC
from cardwatch.operators.time_units import MICROS, pane_width, to_ts, unit_start
from cardwatch.sources.tables import transactions

BAND = 2
MIN_DAYS = 3
DAY = 86400 * MICROS
VOLUME_BAND = 3
VOLUME_DAYS = 7


def _above(value: Column, days: Column, s1: Column, s2: Column, k: int, side: int = 1) -> Column:
    """Whether a value exceeds mean + ``k`` sigma, or with side -1 falls below
    mean - ``k`` sigma, decided on whole numbers."""
    excess = (value.cast(DEC) * days - s1) * side
    return (excess > 0) & (excess * excess > k * k * (days * s2 - s1 * s1))


def velocity_alerts(txns: DataFrame, k: int = BAND, min_days: int = MIN_DAYS, size_s: int = config.WINDOW_SECONDS,
                    slide_s: int = config.SLIDE_SECONDS) -> DataFrame:
    """Windows of a card with more transactions, or more money, than the peaks
    of its earlier days suggest.  ``txns`` holds each transaction once.

    Rows are summed per pane first, and windows are merged from the panes.
    """
    size, slide = size_s * MICROS, slide_s * MICROS
    pane = pane_width(size, slide)
    value = F.col("transaction_value")
    panes = txns.groupBy("card_id", unit_start("ts", pane).alias("_unit")).agg(
        F.count("*").alias("n"), F.sum(value).alias("total"))
    none = F.lit(0).cast("bigint")
    add = lambda a, p: F.struct((a["n"] + p["n"]).alias("n"), (a["total"] + p["total"]).alias("total"))
    windows = windows_of(panes, ["card_id"], size, slide, pane, F.struct(none.alias("n"), none.alias("total")), add).select(
        "card_id", "_ws", "merged.*")
    # A window that ends at midnight belongs to the day before.
    windows = windows.withColumn("day", F.floor((F.col("_ws") + size - 1) / DAY))
    peaks = windows.groupBy("card_id", "day").agg(F.max("n").alias("n"), F.max("total").alias("total"))
    earlier = Window.partitionBy("card_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    whole = lambda c: F.col(c).cast(DEC)
    sums = {f"{c}{p}": F.sum(v).over(earlier).cast(DEC) for c in ("n", "total") for p, v in (("_s1", whole(c)), ("_s2", whole(c) * whole(c)))}
    base = peaks.select("card_id", "day", F.count("*").over(earlier).alias("base_days"),
                        *[v.alias(name) for name, v in sums.items()]).filter(F.col("base_days") >= min_days)
    rows = windows.filter("n >= 2").join(base, ["card_id", "day"])
    days = F.col("base_days").cast(DEC)
    for c, name in (("n", "count_alert"), ("total", "total_alert")):
        s1, s2 = F.col(f"{c}_s1"), F.col(f"{c}_s2")
        rows = (rows.withColumn(name, _above(F.col(c), days, s1, s2, k))
                .withColumn(f"peak_{c}_mean", s1.cast("double") / F.col("base_days"))
                .withColumn(f"peak_{c}_sigma", population_sigma_from_sums("base_days", s1, s2)))
    return rows.filter("count_alert or total_alert").select(
        "card_id", to_ts("_ws").alias("window_start"), to_ts(F.col("_ws") + size).alias("window_end"), "n", "total", "base_days",
        "peak_n_mean", "peak_n_sigma", "peak_total_mean", "peak_total_sigma", "count_alert", "total_alert")


def card_velocity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return velocity_alerts(transactions(spark, tables_dir))


def volume_anomalies(txns: DataFrame, k: int = VOLUME_BAND, days: int = VOLUME_DAYS,
                     interval_s: int = config.WINDOW_SECONDS) -> DataFrame:
    """Intervals with far more or fewer transactions than at the same time on
    each of the ``days`` days before.  ``txns`` holds each transaction once.

    Silent intervals count as 0.  Rows are counted per interval first, so what
    follows grows with the time covered alone.
    """
    width = interval_s * MICROS
    counts = txns.groupBy(unit_start("ts", width).alias("at")).agg(F.count("*").alias("n"))
    ends = counts.agg(F.min("at").alias("first"), F.max("at").alias("last")).filter("first is not null")
    every = ends.select(F.explode(F.sequence("first", "last", F.lit(width))).alias("at"))
    series = every.join(counts, "at", "left").select("at", F.coalesce("n", F.lit(0)).alias("n"))
    later = F.explode(F.array(*[F.col("at") + F.lit(d * DAY) for d in range(1, days + 1)]))
    n = F.col("n").cast(DEC)
    base = series.select(later.alias("at"), "n").groupBy("at").agg(
        F.count("*").alias("days"), F.sum(n).cast(DEC).alias("s1"), F.sum(n * n).cast(DEC).alias("s2")).filter(F.col("days") == days)
    facts = (F.lit(days).cast(DEC), F.col("s1"), F.col("s2"), k)
    direction = F.when(_above(F.col("n"), *facts), "high").when(_above(F.col("n"), *facts, side=-1), "low")
    return series.join(base, "at").withColumn("direction", direction).filter("direction is not null").select(
        to_ts("at").alias("interval_start"), to_ts(F.col("at") + width).alias("interval_end"), "direction", "n",
        (F.col("s1").cast("double") / days).alias("base_mean"), population_sigma_from_sums("days", "s1", "s2").alias("base_sigma"))


def transaction_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume_anomalies(transactions(spark, tables_dir))
