"""The alert store: collapse at-least-once writes, merge fresh runs, publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.alerts import iso_local_text
from cardwatch.plans.shipped import detect_alerts
from cardwatch.sources.tables import alert_log, card_txns

STORE_COLUMNS = ["alert_id", "card_id", "fraud_type", "fraud_details", "alert_ts",
                 "window_start", "window_end"]
WINDOW_KEY = ["card_id", "window_start", "window_end"]


def normalised_fraud_type(c="fraud_type"):
    return F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def dedupe_alerts(alerts: DataFrame) -> DataFrame:
    """One current row per alert_id: the latest ``alert_ts`` (null counts as
    oldest), with the fraud type trimmed and upper-cased."""
    order = F.coalesce(F.unix_micros("alert_ts"), F.lit(-(2 ** 63)).cast("bigint"))
    rest = [c for c in STORE_COLUMNS if c != "alert_id"]
    g = alerts.groupBy("alert_id").agg(
        F.max_by(F.struct(*rest), order).alias("r"),
        F.count(F.lit(1)).alias("copies"),
    )
    return g.select("alert_id", "r.*", "copies").withColumn("fraud_type", normalised_fraud_type())


def alert_store_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_alerts(alert_log(spark, tables_dir)).select(*STORE_COLUMNS, "copies")


def upsert_alerts(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh alerts replace stored alerts of the same card and window.

    Stored rows without a window never match and always stay.  Running the
    merge again with the same fresh alerts gives the same store.
    """
    s = dedupe_alerts(stored).select(*STORE_COLUMNS)
    kept = s.join(fresh.select(*WINDOW_KEY), WINDOW_KEY, "left_anti").withColumn("source", F.lit("stored"))
    new = fresh.select(*STORE_COLUMNS).withColumn("source", F.lit("new"))
    return new.unionByName(kept)


def alert_store_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    fresh = detect_alerts(card_txns(spark, tables_dir), ["card_id"])
    return upsert_alerts(alert_log(spark, tables_dir), fresh)


def replace_table(df: DataFrame, path: str) -> None:
    """Overwrite a table with a result that may have been computed from it.

    The result is first checkpointed to the cluster's checkpoint folder, which
    cuts its lineage to the old files before they are replaced.
    """
    df.checkpoint(eager=True).write.mode("overwrite").parquet(path)


def alert_message(alerts: DataFrame) -> DataFrame:
    """The JSON message of the alert topic: no key, five fields in the value."""
    body = F.struct(
        F.col("alert_id").alias("alertId"),
        F.col("card_id").alias("cardId"),
        F.col("fraud_type").alias("fraudType"),
        F.col("fraud_details").alias("fraudDetails"),
        iso_local_text("alert_ts").alias("timestamp"),
    )
    return alerts.select(
        "alert_id",
        F.lit(None).cast("binary").alias("key"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"),
    )


def publish_alerts_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_message(alert_log(spark, tables_dir))


def _text(c):
    return F.coalesce(F.col(c).cast("string"), F.lit("null"))


def alert_log_line(alerts: DataFrame) -> DataFrame:
    """One ``key=value`` text line per alert, as the log sink writes it."""
    line = F.concat(
        F.lit("{AnomalyAlert=alertId="), _text("alert_id"),
        F.lit(",cardId="), _text("card_id"),
        F.lit(",fraudType="), _text("fraud_type"),
        F.lit(",fraudDetails="), _text("fraud_details"),
        F.lit(",timestamp="), F.coalesce(iso_local_text("alert_ts"), F.lit("null")),
        F.lit("}"),
    )
    return alerts.select(line.alias("line"))


def sink_alerts_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_log_line(alert_log(spark, tables_dir))
