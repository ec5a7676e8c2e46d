"""Per-card baselines: daily cumulative statistics, sigma clipping, and the
daily incremental runs of both detectors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions.scoring import m2_from_sums, population_sigma_from_sums
from cardwatch.operators.sequences import DEC
from cardwatch.plans.documented import trailing_alarms
from cardwatch.plans.shipped import ALERT_COLUMNS, detect_alerts_between
from cardwatch.sources.tables import card_txns, transactions, utc_day

DEFAULT_DAY = "2024-05-10"


def _day_sums(txns: DataFrame) -> DataFrame:
    v = F.col("transaction_value").cast(DEC)
    return txns.groupBy("card_id", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("day_n"), F.sum(v).alias("day_s1"), F.sum(v * v).alias("day_s2"))


def _baseline_columns(d: DataFrame) -> DataFrame:
    return d.select(
        "card_id", "day", "day_n",
        (F.col("day_s1").cast("double") / F.col("day_n")).alias("day_mean"),
        m2_from_sums("day_n", "day_s1", "day_s2").alias("day_m2"),
        "n",
        (F.col("s1").cast("double") / F.col("n")).alias("mean"),
        m2_from_sums("n", "s1", "s2").alias("m2"),
        (m2_from_sums("n", "s1", "s2") / F.col("n")).alias("var_pop"),
    )


def card_baseline_daily_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's daily statistics and its cumulative baseline at day end,
    in one pass: per-day exact sums, then running sums over each card's days."""
    d = _day_sums(transactions(spark, tables_dir))
    w = Window.partitionBy("card_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    d = d.select("*", F.sum("day_n").over(w).alias("n"), F.sum("day_s1").over(w).alias("s1"),
                 F.sum("day_s2").over(w).alias("s2"))
    return _baseline_columns(d)


def update_card_baseline(state: DataFrame | None, day_txns: DataFrame, day) -> DataFrame:
    """Merge one day's transactions into the cumulative state.

    ``state`` holds one row per card (card_id, n, s1, s2) as of the previous
    day, or is None on the first day.  Returns the day's baseline rows plus
    the new exact sums, so the next day can start from them.  Exact sums make
    the merge order-free: any split into days gives the one-pass result.
    """
    d = _day_sums(day_txns).filter(F.col("day") == F.lit(day).cast("date"))
    if state is None:
        j = d.select("*", F.col("day_n").alias("n"), F.col("day_s1").alias("s1"), F.col("day_s2").alias("s2"))
    else:
        s = state.select("card_id", F.col("n").alias("_pn"), F.col("s1").alias("_ps1"), F.col("s2").alias("_ps2"))
        j = d.join(s, "card_id", "left").select(
            "card_id", "day", "day_n", "day_s1", "day_s2",
            (F.col("day_n") + F.coalesce("_pn", F.lit(0))).alias("n"),
            (F.col("day_s1") + F.coalesce("_ps1", F.lit(0).cast(DEC))).cast(DEC).alias("s1"),
            (F.col("day_s2") + F.coalesce("_ps2", F.lit(0).cast(DEC))).cast(DEC).alias("s2"),
        )
    return j


def next_state(state: DataFrame | None, merged: DataFrame) -> DataFrame:
    """Cards untouched on the day keep their previous sums."""
    cur = merged.select("card_id", "n", "s1", "s2")
    if state is None:
        return cur
    return cur.unionByName(state.select("card_id", "n", "s1", "s2").join(cur.select("card_id"), "card_id", "left_anti"))


def sigma_clipped(txns: DataFrame, k: float = 2.0) -> DataFrame:
    """Per card, drop values strictly outside mean -/+ k*sigma until a round
    drops nothing.

    Works on the multiset of (card, value, count), so repeated amounts cost
    one row.  Each round is one aggregate and one join over the cards still
    changing; the Python loop counts rounds, not rows, and every round
    is checkpointed so the plan stays short.
    """
    vals = txns.groupBy("card_id", "transaction_value").agg(F.count(F.lit(1)).alias("c"))
    vals = vals.withColumn("kept", F.lit(True)).checkpoint(eager=True)
    totals = vals.groupBy("card_id").agg(F.sum("c").alias("txns"))
    results = []
    active = vals
    rounds = 0
    while True:
        rounds += 1
        v = F.col("transaction_value").cast(DEC)
        stats = active.filter("kept").groupBy("card_id").agg(
            F.sum("c").alias("_n"), F.sum(v * F.col("c")).alias("_s1"), F.sum(v * v * F.col("c")).alias("_s2"))
        stats = stats.select("card_id", "_n", (F.col("_s1").cast("double") / F.col("_n")).alias("mean"),
                             population_sigma_from_sums("_n", "_s1", "_s2").alias("sigma"))
        j = active.join(stats, "card_id")
        x = F.col("transaction_value").cast("double")
        out = (x < F.col("mean") - F.lit(k) * F.col("sigma")) | (x > F.col("mean") + F.lit(k) * F.col("sigma"))
        j = j.withColumn("_drop", F.col("kept") & out).checkpoint(eager=True)
        per = j.groupBy("card_id").agg(F.max(F.col("_drop").cast("int")).alias("_changed"),
                                       F.first("mean").alias("mean"), F.first("sigma").alias("sigma"),
                                       F.first("_n").alias("kept"))
        done = per.filter(F.col("_changed") == 0).select("card_id", "kept", "mean", "sigma",
                                                         F.lit(rounds).alias("rounds"))
        results.append(done.checkpoint(eager=True))
        still = per.filter(F.col("_changed") == 1).select("card_id")
        active = j.join(still, "card_id", "left_semi").select(
            "card_id", "transaction_value", "c", (F.col("kept") & ~F.col("_drop")).alias("kept"))
        active = active.checkpoint(eager=True)
        if active.isEmpty():
            break
    allr = results[0]
    for r in results[1:]:
        allr = allr.unionByName(r)
    return allr.join(totals, "card_id").select(
        "card_id", F.col("txns").cast("bigint").alias("txns"), F.col("kept").cast("bigint").alias("kept"),
        F.col("rounds").cast("int").alias("rounds"), "mean", "sigma",
        (F.col("mean") - F.lit(k) * F.col("sigma")).alias("lower"),
        (F.col("mean") + F.lit(k) * F.col("sigma")).alias("upper"),
    )


def sigma_clipped_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sigma_clipped(transactions(spark, tables_dir))


def _day_bounds(day):
    d = dt.date.fromisoformat(str(day))
    return (dt.datetime.combine(d, dt.time()), dt.datetime.combine(d + dt.timedelta(days=1), dt.time()))


def detect_alerts_range(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Alerts of the all-cards detector for the windows ending on one UTC day."""
    lo, hi = _day_bounds(day)
    a = detect_alerts_between(card_txns(spark, tables_dir), lo.isoformat() + "+00:00", hi.isoformat() + "+00:00")
    return a.select(*ALERT_COLUMNS)


def detect_alarms_range(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Documented-detector flags for one UTC day's transactions.

    Later transactions are filtered out at the scan; earlier days feed each
    card's trailing baseline however far back it reaches.
    """
    lo, hi = _day_bounds(day)
    t = card_txns(spark, tables_dir).filter(F.col("ts") < F.lit(hi.isoformat() + "+00:00").cast("timestamp"))
    a = trailing_alarms(t, ["card_id"])
    return a.filter(F.col("ts") >= F.lit(lo.isoformat() + "+00:00").cast("timestamp"))
