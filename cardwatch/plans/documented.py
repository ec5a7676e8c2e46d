"""The documented detector: every transaction scored against a trailing band.

For each transaction, in ``(ts, seq)`` order within its card (or over all
cards when no key is given):

    trailing_mean  = mean of the m preceding transaction values
    trailing_sigma = their population standard deviation
    band           = [trailing_mean - k*sigma, trailing_mean + k*sigma]
    esf            = 0.2 inside the band (edges included), else 0.8
    alarm          = 1 when esf >= 0.5

Until ``m`` earlier rows exist the statistics are null and the alarm is 0.
A running variant uses all earlier rows (count, mean and population sigma
from exact running sums) instead of the last ``m``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions.scoring import (
    alarm_flag, esf_score, m2_from_sums, normal_band, population_sigma_from_sums,
)
from cardwatch.operators.sequences import array_sums, last_n, with_preceding_values, with_running_sums
from cardwatch.sources.events import event_transactions
from cardwatch.sources.tables import card_txns

ALARM_COLUMNS = ["seq", "card_id", "ts", "transaction_value", "trailing_mean", "trailing_sigma",
                 "lower", "upper", "esf", "alarm"]
RUNNING_ALARM_COLUMNS = ["seq", "card_id", "ts", "transaction_value", "prior_n", "prior_mean",
                         "prior_sigma", "lower", "upper", "esf", "alarm"]


def chunk_seconds(keys: list[str]) -> int:
    return config.KEYED_CHUNK_SECONDS if keys else config.GLOBAL_CHUNK_SECONDS


def trailing_stats(prev, m: int):
    """Mean and population sigma of the last ``m`` values of ``prev``; null
    while fewer than ``m`` exist."""
    window = last_n(prev, m)
    n, s1, s2 = array_sums(window)
    full = F.size(prev) >= m
    mean = F.when(full, s1.cast("double") / F.lit(float(m)))
    sigma = F.when(full, population_sigma_from_sums(F.lit(m), s1, s2))
    return mean, sigma


def score_band(df: DataFrame, mean: str, sigma: str, k: float, value: str = "transaction_value") -> DataFrame:
    lower, upper = normal_band(mean, sigma, k)
    return (
        df.withColumn("lower", lower)
        .withColumn("upper", upper)
        .withColumn("esf", esf_score(F.col(value).cast("double"), "lower", "upper"))
        .withColumn("alarm", alarm_flag("esf"))
    )


def trailing_scores(rows: DataFrame, m: int, k: float, preceding: str = "_prev") -> DataFrame:
    """Alarms of rows that carry the values before them."""
    mean, sigma = trailing_stats(F.col(preceding), m)
    rows = rows.withColumn("trailing_mean", mean).withColumn("trailing_sigma", sigma)
    return score_band(rows, "trailing_mean", "trailing_sigma", k).select(*ALARM_COLUMNS)


def trailing_alarms(txns: DataFrame, keys: list[str] | None = ("card_id",), m: int = config.TRAILING_ROWS,
                    k: float = config.TRAILING_SIGMAS, unique: bool = False) -> DataFrame:
    """Score each transaction against the band of its key's ``m`` preceding ones."""
    keys = list(keys or [])
    rows = txns.select("seq", "card_id", "ts", "transaction_value")
    rows = with_preceding_values(rows, keys, "transaction_value", m, chunk_seconds(keys), out="_prev", unique=unique)
    return trailing_scores(rows, m, k)


def trailing_means_literal(txns: DataFrame, keys=("card_id",), m: int = config.TRAILING_ROWS) -> DataFrame:
    """The moving average that leaves out its oldest value, beside the corrected one.

    literal_mean = (sum of the m - 1 preceding values) / m;
    corrected_mean = mean of the m preceding values.
    """
    keys = list(keys or [])
    rows = txns.select("seq", "card_id", "ts", "transaction_value")
    rows = with_preceding_values(rows, keys, "transaction_value", m, chunk_seconds(keys), out="_prev", unique=False)
    _, lit_s1, _ = array_sums(last_n(F.col("_prev"), m - 1))
    literal = F.when(F.size("_prev") >= m - 1, lit_s1.cast("double") / F.lit(float(m)))
    corrected, _ = trailing_stats(F.col("_prev"), m)
    return rows.select("seq", "card_id", "ts", "transaction_value",
                       literal.alias("literal_mean"), corrected.alias("corrected_mean"))


def running_stats(txns: DataFrame, keys=("card_id",), unique: bool = False) -> DataFrame:
    """Count, mean, Welford m2 and population variance over each key's rows so far."""
    keys = list(keys or [])
    rows = txns.select("seq", "card_id", "ts", "transaction_value")
    rows = with_running_sums(rows, keys, "transaction_value", chunk_seconds(keys), unique=unique)
    m2 = m2_from_sums("run_n", "run_s1", "run_s2")
    return rows.select(
        "seq", "card_id", "ts", "transaction_value",
        F.col("run_n").alias("n"),
        (F.col("run_s1").cast("double") / F.col("run_n")).alias("running_mean"),
        m2.alias("running_m2"),
        (m2 / F.col("run_n")).alias("running_var"),
    )


def running_scores(rows: DataFrame, k: float, warmup: int) -> DataFrame:
    """Alarms of rows that carry the running sums up to and including them."""
    v = F.col("transaction_value").cast("decimal(38,0)")
    pn = F.col("run_n") - 1
    ps1 = F.col("run_s1") - v
    ps2 = F.col("run_s2") - v * v
    warm = pn >= warmup
    rows = rows.select(
        "seq", "card_id", "ts", "transaction_value",
        pn.cast("bigint").alias("prior_n"),
        F.when(warm, ps1.cast("double") / pn).alias("prior_mean"),
        F.when(warm, population_sigma_from_sums(pn, ps1, ps2)).alias("prior_sigma"),
    )
    return score_band(rows, "prior_mean", "prior_sigma", k).select(*RUNNING_ALARM_COLUMNS)


def running_alarms(txns: DataFrame, keys=("card_id",), k: float = config.TRAILING_SIGMAS,
                   warmup: int = config.TRAILING_ROWS, unique: bool = False) -> DataFrame:
    """Score each transaction against the running mean and sigma of all the
    key's earlier transactions; no alarm before ``warmup`` earlier rows."""
    keys = list(keys or [])
    rows = txns.select("seq", "card_id", "ts", "transaction_value")
    return running_scores(with_running_sums(
        rows, keys, "transaction_value", chunk_seconds(keys), unique=unique), k, warmup)


# ---- jobs over stored tables -------------------------------------------------

def alarms_per_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailing_alarms(card_txns(spark, tables_dir), ["card_id"])


def alarms_all_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailing_alarms(card_txns(spark, tables_dir), [])


def alarms_per_card_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailing_alarms(event_transactions(spark, tables_dir), ["card_id"])


def literal_trailing_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailing_means_literal(card_txns(spark, tables_dir))


def running_stats_per_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_stats(card_txns(spark, tables_dir), ["card_id"])


def running_stats_all_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_stats(card_txns(spark, tables_dir), []).drop("card_id")


def running_alarms_per_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_alarms(card_txns(spark, tables_dir), ["card_id"])
