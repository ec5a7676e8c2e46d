"""Write alerts and landed tables.

The alert topic takes one JSON message per alert with no message key; a
folder of JSON text stands in for it where no broker is reachable.  Tables
partitioned by day are written with dynamic partition overwrite, so a rerun
replaces exactly the days it writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.plans.store import alert_log_line, alert_message


def publish_alerts(alerts: DataFrame, target: str, fmt: str = "text", options: dict | None = None) -> None:
    """Publish alerts as messages: to Kafka (``fmt="kafka"``, ``target`` is the
    topic) or as text files of JSON values in a folder."""
    _publish(alert_message(alerts), target, fmt, options)


def publish_rows(rows: DataFrame, target: str, fmt: str = "text", options: dict | None = None) -> None:
    """Publish each row as one JSON message of all its columns, without a key."""
    value = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    _publish(rows.select(F.lit(None).cast("binary").alias("key"), value.alias("value")), target, fmt, options)


def _publish(msgs: DataFrame, target: str, fmt: str, options: dict | None) -> None:
    if fmt == "kafka":
        w = msgs.select("key", "value").write.format("kafka").option("topic", target)
        for k, v in (options or {}).items():
            w = w.option(k, v)
        w.save()
    else:
        msgs.select("value").write.mode("overwrite").text(target)


def write_alert_log(alerts: DataFrame, folder: str) -> None:
    """The log sink: one ``key=value`` line per alert, as text files."""
    alert_log_line(alerts).write.mode("overwrite").text(folder)


def write_by_day(df: DataFrame, path: str) -> None:
    """Write a table partitioned by ``day``; a rerun replaces only the days it
    writes, so rows are never duplicated."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def append_alerts(alerts: DataFrame, path: str) -> None:
    """Add alerts to an alert table partitioned by the day of their window end,
    replacing the days written (reruns of a day change nothing)."""
    from cardwatch.sources.tables import utc_day
    write_by_day(alerts.withColumn("day", utc_day("window_end")), path)
