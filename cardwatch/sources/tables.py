"""Read the stored tables the detector works on.

Every reader takes the folder that holds the tables, so the same code runs on
any copy of them.  Only the named columns are selected, so Parquet scans read
just what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


TRANSACTION_COLUMNS = [
    "card_id", "user_id", "latitude", "longitude",
    "transaction_value", "spend_limit", "ts", "seq",
]


def card_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed transactions, copies included (rows equal in ``seq`` are copies)."""
    return table(spark, tables_dir, "card_txns").select(*TRANSACTION_COLUMNS)


def unique_by_seq(df: DataFrame) -> DataFrame:
    """One row per transaction.

    Copies delivered at-least-once share ``seq`` and are equal, so any of them
    may stand for the transaction.  A hash aggregate on ``seq``: no key can be
    hot, because ``seq`` identifies a single transaction.
    """
    return df.dropDuplicates(["seq"])


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed transaction once."""
    return unique_by_seq(card_txns(spark, tables_dir))


def tx_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "tx_messages").select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType"
    )


def pane_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "pane_summaries").select(
        "card_id", "pane_start", "pane_end", "n", "total",
        "first_amount", "last_amount", "inner_ssd", "emitted_at",
    )


def alert_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "alert_log").select(
        "alert_id", "card_id", "fraud_type", "fraud_details",
        "alert_ts", "window_start", "window_end",
    )


def dispute_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "dispute_reports").select(
        "dispute_id", "card_id", "seq", "reported_at", "reason_code", "confirmed_fraud", "note"
    )


def utc_day(col: str = "ts"):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / 86_400_000_000).cast("int"))


def utc_hour(col: str = "ts"):
    """UTC hour of day (0..23) of a timestamp, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_micros(F.col(col)) / 3_600_000_000), 24).cast("int")
