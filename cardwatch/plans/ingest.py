"""Landing jobs: raw topic messages to typed, de-duplicated transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.operators.time_units import MICROS, unit_start
from cardwatch.sources.payloads import RejectedPayload, parse_payloads
from cardwatch.sources.tables import card_txns, tx_messages, utc_day

MESSAGE_KEY = ["topic", "partition", "offset"]
TXN_FROM_MESSAGE = ["topic", "partition", "offset", "ts", "card_id", "user_id", "latitude",
                    "longitude", "transaction_value", "spend_limit"]


def unique_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): redeliveries are exact copies."""
    return messages.dropDuplicates(MESSAGE_KEY)


def dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = unique_messages(tx_messages(spark, tables_dir))
    return m.select("topic", "partition", "offset", "key", "value", "timestamp", "timestampType")


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages with payload fields and reject reason."""
    return parse_payloads(unique_messages(messages))


def accepted_transactions(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(
        *MESSAGE_KEY, F.col("timestamp").alias("ts"),
        "card_id", "user_id", "latitude", "longitude", "transaction_value", "spend_limit",
    )


def rejected_messages(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(
        *MESSAGE_KEY, "timestamp", F.col("value").alias("raw_value"), "reason"
    )


def ingest_transactions_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted, typed transactions of the topic dump."""
    return accepted_transactions(parsed_messages(tx_messages(spark, tables_dir)))


def land_transactions(spark: SparkSession, messages: DataFrame, accepted_path: str,
                      rejected_path: str, strict: bool = False) -> None:
    """Write accepted rows and rejects (with their reason) as two tables.

    In strict mode the job fails on the first rejected message instead.
    The parsed messages are written once and both tables are read from that
    output, so the JSON is parsed once.
    """
    parsed = parsed_messages(messages)
    if strict:
        bad = rejected_messages(parsed).select(*MESSAGE_KEY, "reason").limit(1).collect()
        if bad:
            r = bad[0]
            raise RejectedPayload(f"{r.topic}/{r.partition}/{r.offset}: {r.reason}")
    staged = config.fresh_path(spark, "parsed-messages")
    parsed.write.mode("overwrite").parquet(staged)
    p = spark.read.parquet(staged)
    accepted_transactions(p).write.mode("overwrite").partitionBy("topic").parquet(accepted_path)
    rejected_messages(p).write.mode("overwrite").parquet(rejected_path)


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected payloads per UTC day and reason, with their share of the day."""
    p = parsed_messages(tx_messages(spark, tables_dir)).withColumn("day", utc_day("timestamp"))
    totals = p.groupBy("day").agg(F.count(F.lit(1)).alias("_all"))
    rej = p.filter(F.col("reason").isNotNull()).groupBy("day", "reason").agg(
        F.count(F.lit(1)).alias("rejected"))
    return rej.join(totals, "day").select("day", "reason", "rejected",
                                          (F.col("rejected") / F.col("_all")).alias("share"))


# Arrival position of a message: partition in the high bits, offset below.
OFFSET_BITS = 40


def arrival_seq(partition="partition", offset="offset"):
    """A 64-bit position unique per message of a topic that rises with offset
    within a partition: partition number in the top bits, offset in the low 40
    bits."""
    return F.shiftleft(F.col(partition).cast("bigint"), OFFSET_BITS) + F.col(offset)


def card_txns_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed transaction table in the landed layout, one row per message.

    Positions of two topics would collide, so a dump of several is refused."""
    first, last = tx_messages(spark, tables_dir).agg(F.min("topic"), F.max("topic")).first()
    if first != last:
        raise ValueError(f"messages of one topic expected, found {first} and {last}")
    a = ingest_transactions_json(spark, tables_dir)
    return a.select("card_id", "user_id", "latitude", "longitude", "transaction_value", "spend_limit",
                    "ts", arrival_seq().alias("seq"), "partition", "offset")


def topic_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset range, gaps, redeliveries, tombstones and
    messages stamped earlier than the offset before them."""
    raw = tx_messages(spark, tables_dir)
    rows = raw.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("_rows"))
    m = unique_messages(raw)
    # Previous present offset's timestamp: a lag within (topic, partition,
    # offset block); block heads look up the last row of the blocks before.
    block = F.col("offset") - F.pmod(F.col("offset"), F.lit(1 << 20))
    m = m.withColumn("_block", block)
    w = Window.partitionBy("topic", "partition", "_block").orderBy("offset")
    m = m.withColumn("_prev_ts", F.lag("timestamp").over(w)).withColumn("_pos", F.row_number().over(w))
    last = m.groupBy("topic", "partition", "_block").agg(F.max_by("timestamp", "offset").alias("_last_ts"))
    wb = Window.partitionBy("topic", "partition").orderBy("_block")
    carry = last.select("topic", "partition", "_block", F.lag("_last_ts").over(wb).alias("_carry_ts"))
    heads = m.filter(F.col("_pos") == 1).join(carry, ["topic", "partition", "_block"], "left").withColumn(
        "_prev_ts", F.col("_carry_ts")).drop("_carry_ts")
    m = heads.unionByName(m.filter(F.col("_pos") > 1))
    g = m.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("tombstones"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
        F.count(F.when(F.col("timestamp") < F.col("_prev_ts"), 1)).alias("out_of_order"),
    )
    g = g.join(rows, ["topic", "partition"])
    return g.select(
        "topic", "partition", "min_offset", "max_offset", "messages",
        (F.col("_rows") - F.col("messages")).alias("copies"),
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
        "tombstones", "min_ts", "max_ts", "out_of_order",
    )


def dedupe_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed transaction once, with its UTC event day."""
    t = card_txns(spark, tables_dir).dropDuplicates(["seq"])
    return t.select("seq", "card_id", "user_id", "latitude", "longitude", "transaction_value",
                    "spend_limit", "ts", utc_day("ts").alias("day"))
