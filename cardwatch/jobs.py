"""Jobs that keep stored tables up to date.

    python -m cardwatch.jobs store_alerts /data/tables /data/alerts

Each job reads the tables of one folder and writes to another.  A job that is
run again over the same tables leaves the same rows behind.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.plans import baselines, ingest, panes, review, shipped, store
from cardwatch.session import build_session
from cardwatch.sinks.writers import append_alerts, publish_alerts, write_alert_log, write_by_day
from cardwatch.sources.tables import alert_log, pane_summaries, tx_messages, utc_day


def store_alerts(spark: SparkSession, tables: str, out: str) -> None:
    """Alerts over all cards, by the day of their window end."""
    append_alerts(shipped.alerts_all_cards(spark, tables), out)


def store_card_alerts(spark: SparkSession, tables: str, out: str) -> None:
    """Alerts per card, by the day of their window end."""
    append_alerts(shipped.alerts_per_card(spark, tables), out)


def store_pane_alerts(spark: SparkSession, tables: str, out: str) -> None:
    """Alerts from the collector's pane summaries, by the day of their window end."""
    append_alerts(panes.detect_alerts_from_panes(spark, tables), out)


def replace_alerts_of_day(spark: SparkSession, tables: str, out: str, day: str = baselines.DEFAULT_DAY) -> None:
    """One day's alerts; other days stay as they are."""
    _replace_day(baselines.detect_alerts_range(spark, tables, day), out, day)


def replace_alarms_of_day(spark: SparkSession, tables: str, out: str, day: str = baselines.DEFAULT_DAY) -> None:
    """One day's flags of the trailing detector; other days stay as they are."""
    _replace_day(baselines.detect_alarms_range(spark, tables, day), out, day)


def store_review_queue(spark: SparkSession, tables: str, out: str) -> None:
    """The cards to review on each day."""
    write_by_day(review.daily_review_queue(spark, tables), out)


def replace_review_queue_of_day(spark: SparkSession, tables: str, out: str, day: str = baselines.DEFAULT_DAY) -> None:
    """The cards to review on one day; other days stay as they are."""
    _replace_day(review.daily_review_queue(spark, tables, day).drop("day"), out, day)


def _replace_day(rows: DataFrame, out: str, day: str) -> None:
    # The day's own folder is replaced, also by an empty one.
    rows.write.mode("overwrite").parquet(f"{out}/day={day}")


def merge_alert_store(spark: SparkSession, tables: str, out: str) -> None:
    """The alert log with fresh alerts in place of those of the same window."""
    store.replace_table(store.alert_store_upsert(spark, tables), out)


def build_panes(spark: SparkSession, tables: str, out: str) -> None:
    """Pane summaries of the stored transactions, by the day of their start."""
    built = panes.pane_summaries_of_card_txns(spark, tables)
    write_by_day(built.withColumn("day", utc_day("pane_start")), out)


def check_panes(spark: SparkSession, tables: str, out: str) -> None:
    """The collector's valid, current panes and, apart, the others with a reason."""
    panes.validate_pane_summaries(spark, tables).write.mode("overwrite").parquet(f"{out}/current")
    panes.quarantined_panes(pane_summaries(spark, tables)).write.mode("overwrite").parquet(f"{out}/quarantine")


def update_baselines(spark: SparkSession, tables: str, out: str) -> None:
    """Daily and cumulative baselines per card."""
    write_by_day(baselines.card_baseline_daily_update(spark, tables), out)


def load_transactions(spark: SparkSession, tables: str, out: str) -> None:
    """Appends the transactions of a topic dump that are not in the table yet."""
    rows = ingest.card_txns_from_messages(spark, tables)
    # An empty append makes the table on the first load.
    rows.limit(0).write.mode("append").parquet(out)
    held = spark.read.schema(rows.schema).parquet(out).select("seq")
    rows.join(held, "seq", "left_anti").select(*rows.columns).write.mode("append").parquet(out)


def land_messages(spark: SparkSession, tables: str, out: str, strict: bool = False) -> None:
    """Typed transactions and, apart, rejected messages with their reason; in
    strict mode the first reject ends the job."""
    ingest.land_transactions(spark, tx_messages(spark, tables), f"{out}/transactions", f"{out}/rejects", strict)


def store_transactions(spark: SparkSession, tables: str, out: str) -> None:
    """Each stored transaction once, by its day."""
    write_by_day(ingest.dedupe_transactions(spark, tables), out)


def publish_alert_log(spark: SparkSession, tables: str, out: str) -> None:
    """The alert log as JSON messages in text files."""
    publish_alerts(alert_log(spark, tables), out)


def log_alerts(spark: SparkSession, tables: str, out: str) -> None:
    """The alert log as lines of text."""
    write_alert_log(alert_log(spark, tables), out)


JOBS: dict[str, Callable[[SparkSession, str, str], None]] = {job.__name__: job for job in (
    store_alerts, store_card_alerts, store_pane_alerts, replace_alerts_of_day, replace_alarms_of_day,
    store_review_queue, replace_review_queue_of_day,
    merge_alert_store, build_panes, check_panes, update_baselines, load_transactions, land_messages,
    store_transactions, publish_alert_log, log_alerts)}


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("tables", help="folder with the stored tables")
    parser.add_argument("out", help="folder to write to")
    args = parser.parse_args()
    JOBS[args.job](build_session(), args.tables, args.out)


if __name__ == "__main__":
    main()
