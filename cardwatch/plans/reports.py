"""Reports over transactions and detector output, for reviewers and tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions.scoring import population_sigma_from_sums, to_float32
from cardwatch.operators.sequences import DEC
from cardwatch.operators.time_units import MICROS, pane_width, unit_start
from cardwatch.plans.documented import alarms_per_card
from cardwatch.plans.shipped import alerting_windows, window_summaries
from cardwatch.sources.tables import card_txns, transactions, utc_day, utc_hour


def _stats(value: str = "transaction_value"):
    v = F.col(value)
    return [
        F.count(F.lit(1)).alias("txns"),
        F.sum(v.cast(DEC)).alias("_s1"),
        F.sum(v.cast(DEC) * v.cast(DEC)).alias("_s2"),
    ]


def card_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card and UTC day: count, total, extremes, mean, population sd, refunds."""
    t = transactions(spark, tables_dir).withColumn("day", utc_day("ts"))
    g = t.groupBy("card_id", "day").agg(
        *_stats(),
        F.min("transaction_value").alias("min_value"),
        F.max("transaction_value").alias("max_value"),
        F.count(F.when(F.col("transaction_value") < 0, 1)).alias("refunds"),
    )
    return g.select(
        "card_id", "day", "txns",
        F.col("_s1").cast("bigint").alias("total"),
        "min_value", "max_value",
        (F.col("_s1").cast("double") / F.col("txns")).alias("mean_value"),
        population_sigma_from_sums("txns", "_s1", "_s2").alias("sd_value"),
        "refunds",
    )


def busiest_card(txns: DataFrame) -> DataFrame:
    """One row: the card with most transactions (ties: smaller card_id)."""
    counts = txns.groupBy("card_id").agg(F.count(F.lit(1)).alias("c"))
    return counts.agg(
        F.max_by("card_id", F.struct(F.col("c"), -F.col("card_id"))).alias("hot_card")
    )


def hourly_amount_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour of day: volume, active cards, amount mean/sd/max and the
    share of the single busiest card."""
    t = transactions(spark, tables_dir).select("card_id", "ts", "transaction_value")
    hot = busiest_card(t)
    # ``hot`` is one row by construction, so broadcasting it is bounded.
    t = t.join(F.broadcast(hot), t.card_id == hot.hot_card, "left").withColumn("hour", utc_hour("ts"))
    g = t.groupBy("hour").agg(
        *_stats(),
        F.countDistinct("card_id").alias("cards"),
        F.max("transaction_value").alias("max_value"),
        F.count("hot_card").alias("_hot"),
    )
    return g.select(
        "hour", "txns", "cards",
        (F.col("_s1").cast("double") / F.col("txns")).alias("mean_value"),
        population_sigma_from_sums("txns", "_s1", "_s2").alias("sd_value"),
        "max_value",
        (F.col("_hot") / F.col("txns")).alias("hot_share"),
    )


def float32_precision_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose amount changes when read as a 32-bit float."""
    t = transactions(spark, tables_dir)
    amount = to_float32("transaction_value")
    exact = amount.cast("double").cast("decimal(38,0)")
    err = exact - F.col("transaction_value").cast("decimal(38,0)")
    # Every long up to 2^24 in size is exact in float; only larger ones can move.
    return (
        t.filter(F.abs(F.col("transaction_value")) > 16777216)
        .select("seq", "card_id", "transaction_value", amount.alias("amount"), err.alias("_err"))
        .filter(F.col("_err") != 0)
        .select("seq", "card_id", "transaction_value", "amount", F.col("_err").cast("bigint").alias("error"))
    )


# ---- shipped-detector reports ------------------------------------------------

def _flagged(txns: DataFrame, keys: list[str]) -> DataFrame:
    return alerting_windows(window_summaries(txns, keys))


def alerts_per_card_top(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The cards with most alerting windows under the per-card detector."""
    f = _flagged(card_txns(spark, tables_dir), ["card_id"])
    per = f.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("last_seq").alias("distinct_txns"),
        F.min("window_end").alias("first_alert"),
        F.max("window_end").alias("last_alert"),
    )
    best = per.orderBy(F.col("alerts").desc(), F.col("card_id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("alerts").desc(), F.col("card_id").asc()))
    return best.select(rank.cast("int").alias("rank"), "card_id", "alerts", "distinct_txns",
                       "first_alert", "last_alert")


def alert_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily alert volume of the all-cards detector and how many distinct
    transactions raised the alerts, against all windows of the day."""
    s = window_summaries(card_txns(spark, tables_dir)).withColumn("day", utc_day("window_end"))
    flagged = alerting_windows(s)
    alerts = flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("last_seq").alias("distinct_txns"),
        F.countDistinct("last_card_id").alias("cards"),
    )
    windows = s.groupBy("day").agg(F.count(F.lit(1)).alias("windows"))
    return alerts.join(windows, "day").select(
        "day", "alerts", "distinct_txns", "cards", "windows",
        (F.col("alerts") / F.col("windows")).alias("alert_rate"),
    )


def alert_direction_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per day split into high and low outliers, for both scopes."""
    txns = card_txns(spark, tables_dir)

    def scoped(keys, name):
        f = _flagged(txns, keys)
        return f.select(
            F.lit(name).alias("scope"),
            utc_day("window_end").alias("day"),
            F.when(F.col("last_amount").cast("double") > F.col("mean") + F.col("sigma"), "high")
            .otherwise("low").alias("direction"),
            F.col("last_card_id").alias("card_id"),
            "last_amount",
        )

    both = scoped([], "all_cards").unionByName(scoped(["card_id"], "by_card"))
    return both.groupBy("scope", "day", "direction").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("card_id").alias("cards"),
        F.max("last_amount").alias("max_amount"),
        F.min("last_amount").alias("min_amount"),
    )


def alert_window_transactions(spark: SparkSession, tables_dir: str,
                              size_s: int = config.WINDOW_SECONDS,
                              slide_s: int = config.SLIDE_SECONDS) -> DataFrame:
    """The ordered transactions behind every per-card alert.

    Windows consist of whole panes, so an alert meets the transactions of each
    of its panes by equality; no range join.
    """
    txns = transactions(spark, tables_dir).select("card_id", "seq", "ts", "transaction_value")
    alerts = _flagged(txns, ["card_id"]).select("card_id", "window_start", "window_end")
    pane = pane_width(size_s * MICROS, slide_s * MICROS)
    start, end = F.unix_micros("window_start"), F.unix_micros("window_end")
    covered = alerts.withColumn("_unit", F.explode(F.sequence(start, end - pane, F.lit(pane))))
    joined = txns.withColumn("_unit", unit_start("ts", pane)).join(covered, ["card_id", "_unit"])
    g = joined.groupBy("card_id", "window_start", "window_end").agg(
        F.array_sort(F.collect_list(F.struct("ts", "seq", "transaction_value"))).alias("_rows")
    )
    return g.select(
        "card_id", "window_start", "window_end",
        F.col("_rows.seq").alias("seqs"),
        F.col("_rows.transaction_value").alias("values"),
        F.col("_rows.ts").alias("times"),
    )


# ---- documented-detector reports ---------------------------------------------

def first_alarm_per_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = alarms_per_card(spark, tables_dir).filter(F.col("alarm") == 1)
    order = F.struct("ts", "seq")
    g = a.groupBy("card_id").agg(
        F.min_by(F.struct("seq", "ts", "transaction_value", "trailing_mean", "trailing_sigma"), order).alias("f"),
        F.count(F.lit(1)).alias("alarms"),
    )
    return g.select("card_id", "f.seq", "f.ts", "f.transaction_value", "f.trailing_mean",
                    "f.trailing_sigma", "alarms")


def card_risk_ranking(spark: SparkSession, tables_dir: str, top: int = 100,
                      min_txns: int = 30) -> DataFrame:
    a = alarms_per_card(spark, tables_dir)
    per = a.groupBy("card_id").agg(F.count(F.lit(1)).alias("txns"), F.sum("alarm").cast("bigint").alias("alarms"))
    per = per.filter((F.col("txns") >= min_txns) & (F.col("alarms") >= 1)).withColumn(
        "alarm_rate", F.col("alarms") / F.col("txns"))
    order = [F.col("alarm_rate").desc(), F.col("alarms").desc(), F.col("card_id").asc()]
    best = per.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "card_id", "txns", "alarms", "alarm_rate")
