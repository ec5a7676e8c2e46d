"""Sliding windows whose slide does not divide their size."""
from pyspark.sql import functions as F

from cardwatch.operators.runs import sliding_summaries
from cardwatch.streaming import alerts as alert_streams


def test_windows_equal_those_of_spark(spark):
    txns = spark.range(100).select(
        F.col("id").alias("seq"), (F.col("id") % 3).alias("card_id"), (F.col("id") * 7 % 50).alias("transaction_value"),
        F.timestamp_micros(F.lit(1_715_000_000_000_000) + F.col("id") * 950_000).alias("ts"))
    txns = txns.withColumn("amount", F.col("transaction_value").cast("float"))
    got = sliding_summaries(txns, [], 10, 4).select("window_start", "n", "total")
    want = txns.groupBy(F.window("ts", "10 seconds", "4 seconds").alias("w")).agg(
        F.count("*").alias("n"), F.sum("transaction_value").cast("double").alias("total")).select("w.start", "n", "total")
    assert sorted(got.collect()) == sorted(want.collect())


def test_second_run_of_an_alert_stream_adds_nothing(spark, sf001):
    first = alert_streams.detect_alerts_stream(spark, sf001).select("alert_id").collect()
    second = alert_streams.detect_alerts_stream(spark, sf001).select("alert_id").collect()
    assert first and sorted(first) == sorted(second)
