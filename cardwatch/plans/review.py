"""The cards that analysts should look at each day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.plans.documented import trailing_alarms
from cardwatch.plans.labels import shipped_flags
from cardwatch.plans.places import impossible_travel
from cardwatch.sources.tables import card_txns, dispute_reports, unique_by_seq, utc_day
from cardwatch.streaming.probes import probe_alerts

CARDS_PER_DAY = 100


def review_queue(txns: DataFrame, disputes: DataFrame, per_day: int = CARDS_PER_DAY, day: str | None = None) -> DataFrame:
    """Each day's cards that most detectors flag, without those that had been
    disputed by its end.

    A transaction counts once, however many detectors flag it.  ``txns`` may hold
    copies, which each detector drops as it sorts; ``day`` limits the queue to one
    date.
    """
    past = txns
    if day is not None:
        # The day's last windows reach into the next.  Probes are taken in order
        # of arrival, so transactions of any time can come between them.
        end = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp") + F.make_dt_interval(secs=F.lit(config.WINDOW_SECONDS))
        past = txns.filter(F.col("ts") < end)
    found = [shipped_flags(past, ["card_id"]), trailing_alarms(past, ["card_id"]).filter("alarm = 1"),
             impossible_travel(past), probe_alerts(txns.select("seq", "card_id", "ts", "transaction_value"), unique=False)]
    flags = reduce(DataFrame.unionByName, [f.select("seq", F.lit(1 << i).alias("by")) for i, f in enumerate(found)])
    once = unique_by_seq(txns.select("seq", "card_id", "ts", "transaction_value"))
    flags = flags.groupBy("seq").agg(F.bit_or("by").alias("by")).join(once, "seq").withColumn("day", utc_day())
    if day is not None:
        flags = flags.filter(F.col("day") == F.lit(day).cast("date"))
    cards = flags.groupBy("day", "card_id").agg(
        F.bit_count(F.bit_or("by")).alias("detectors"), F.count("*").alias("flagged"),
        F.sum("transaction_value").alias("flagged_value"))
    reported = disputes.groupBy("card_id").agg(F.min("reported_at").alias("reported_at"))
    cards = cards.join(reported, "card_id", "left").withColumn("reported_on", utc_day("reported_at")).filter(
        "reported_on is null or reported_on > day")
    # Spark keeps only the first rows of a day in each task before it sorts them.
    order = Window.partitionBy("day").orderBy(F.desc("detectors"), F.desc("flagged_value"), "card_id")
    return cards.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= per_day).select(
        "day", "position", "card_id", "detectors", "flagged", "flagged_value")


def daily_review_queue(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    return review_queue(card_txns(spark, tables_dir), dispute_reports(spark, tables_dir), day=day)
