"""Catches card testing as it happens: a payment after several far smaller ones.

Transactions arrive in order of ``seq``.  What a micro-batch needs of the past
are the latest transactions of each card that can still count as probes of a
later one: those after the last that is not a payment or lies too far in time
from the card's newest.  They are kept as a table under the batch id, so a batch
that is run again after a failure starts from the same rows and rewrites its files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.operators.sequences import with_preceding_values
from cardwatch.operators.time_units import MICROS, unit_start
from cardwatch.schemas import TRANSACTION
from cardwatch.sinks.writers import publish_rows
from cardwatch.streaming.common import read_stream, run_until_done, stream_location

TIMES_SMALLER = 20
WITHIN_SECONDS = 600
MIN_PROBES = 2
CHUNK_POSITIONS = 1 << 20
ROWS = "seq bigint, card_id bigint, ts timestamp, transaction_value bigint"
COLUMNS = ["seq", "card_id", "ts", "transaction_value"]


def _is_probe(value: Column, ts: Column) -> Column:
    """Whether a payment of ``value`` at ``ts`` can be a probe of the row's own."""
    gap = F.abs(F.unix_micros(ts) - F.unix_micros("ts"))
    return (value > 0) & (value <= F.expr(f"transaction_value div {TIMES_SMALLER}")) & (gap <= WITHIN_SECONDS * MICROS)


def probe_alerts(rows: DataFrame, new: Column | None = None, unique: bool = True) -> DataFrame:
    """Payments with at least two probes directly before them on their card.

    ``rows`` holds each transaction once unless ``unique`` is false; only those for
    which ``new`` holds are tested.  The last two transactions rule out nearly all payments.  The others
    meet the small payments of their card near their time, and the unbroken run
    of these that ends at the payment is counted.
    """
    here = F.struct("seq", "ts", F.col("transaction_value").alias("value"))
    rows = with_preceding_values(rows.withColumn("here", here), ["card_id"], "here", MIN_PROBES, CHUNK_POSITIONS, "last",
                                 ["seq"], unique)
    rows = rows.withColumn("prev_seq", F.try_element_at("last.seq", F.lit(-1)))
    likely = F.size("last") == MIN_PROBES
    for i in range(MIN_PROBES):
        one = F.get("last", F.lit(i))
        likely &= _is_probe(one["value"], one["ts"])
    tested = rows.filter(likely if new is None else likely & new)

    width = WITHIN_SECONDS * MICROS
    near = F.explode(F.array(*[unit_start("ts", width) + F.lit(i * width) for i in (-1, 0, 1)]))
    small = rows.filter("transaction_value > 0").select(
        "card_id", unit_start("ts", width).alias("unit"), F.col("seq").alias("p_seq"), F.col("ts").alias("p_ts"),
        F.col("transaction_value").alias("p_value"), F.col("prev_seq").alias("p_prev"))
    pairs = tested.select(*COLUMNS, "prev_seq", near.alias("unit")).join(small, ["card_id", "unit"]).filter(
        (F.col("p_seq") < F.col("seq")) & _is_probe(F.col("p_value"), F.col("p_ts")))
    back = Window.partitionBy("seq").orderBy(F.desc("p_seq"))
    follows = F.col("p_seq") == F.coalesce(F.lag("p_prev").over(back), "prev_seq")
    pairs = pairs.withColumn("follows", follows).withColumn(
        "unbroken", F.min("follows").over(back.rowsBetween(Window.unboundedPreceding, 0)))
    return pairs.filter("unbroken").groupBy(*COLUMNS).agg(
        F.count("*").alias("probes"), F.sum("p_value").alias("probe_total"), F.min("p_seq").alias("first_probe_seq"))


def open_runs(rows: DataFrame) -> DataFrame:
    """Each card's newest transaction, and those before it that can be probes of
    the same later payment."""
    newest = rows.groupBy("card_id").agg(F.max_by("ts", "seq").alias("last_ts"), F.max("seq").alias("last_seq"))
    apart = F.abs(F.unix_micros("ts") - F.unix_micros("last_ts")) > 2 * WITHIN_SECONDS * MICROS
    rows = rows.join(newest, "card_id").withColumn("ends", apart | (F.col("transaction_value") <= 0))
    ends = rows.filter("ends").groupBy("card_id").agg(F.max("seq").alias("end_seq"))
    return rows.join(ends, "card_id", "left").filter(
        "end_seq is null or seq > end_seq or seq = last_seq").select(*COLUMNS)


class ProbeJob:
    """Tests a micro-batch of transactions and publishes its alerts.

    ``publish`` gets the alerts and the name of the batch.
    """

    def __init__(self, out: str, publish: Callable[[DataFrame, str], None]):
        self.out, self.publish = out, publish

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = spark.createDataFrame([], ROWS) if batch_id == 0 else spark.read.schema(ROWS).parquet(
            f"{self.out}/open/{batch_id - 1}")
        last = known.agg(F.max("seq")).first()[0]
        fresh = batch.select(*COLUMNS).dropDuplicates(["seq"])
        if last is not None:
            fresh = fresh.filter(F.col("seq") > last)  # others are redelivered copies
        cards = fresh.select("card_id").distinct()
        rows = known.join(cards, "card_id", "left_semi").withColumn("new", F.lit(False)).unionByName(
            fresh.withColumn("new", F.lit(True))).persist()
        alerts = f"{self.out}/alerts/{batch_id}"
        probe_alerts(rows, F.col("new")).write.mode("overwrite").parquet(alerts)
        self.publish(spark.read.parquet(alerts), str(batch_id))
        unchanged = known.join(cards, "card_id", "left_anti")
        open_runs(rows).unionByName(unchanged).write.mode("overwrite").parquet(f"{self.out}/open/{batch_id}")
        rows.unpersist()

    def alerts(self, spark: SparkSession) -> DataFrame:
        return spark.read.option("recursiveFileLookup", "true").parquet(f"{self.out}/alerts")


def run_probe_stream(transactions: DataFrame, job: ProbeJob, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Runs the job over a stream of transactions until it ends; by default
    that is when all present ones are read."""
    query = (transactions.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    run_until_done(query)
    return job.alerts(transactions.sparkSession)


def card_probe_alerts_stream(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    out, checkpoint = stream_location(spark, "card-probes", tables_dir)
    job = ProbeJob(out, lambda alerts, batch: publish_rows(alerts, f"{out}/published/{batch}"))
    return run_probe_stream(read_stream(spark, tables_dir, "card_txns", TRANSACTION, files_per_trigger), job, checkpoint)
