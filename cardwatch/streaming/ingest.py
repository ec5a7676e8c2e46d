"""Land the transaction topic continuously: typed rows and rejects.

Each micro-batch is parsed once and written under its batch id, accepted
transactions apart from rejected messages, so a batch that is run again after
a failure rewrites the same files.  Redelivered copies are found by message key
in what is already landed: none is written twice, however late it comes.

A listing written with every batch names the landed folders, with the offsets
of each topic partition and the newest times in them.  A batch reads only the
folders that its own offsets reach into, and detectors only those that reach
their windows.  Folders of small batches are merged into larger ones in order
of event time, so their number grows with the logarithm of the stream's age.
Merged folders stay on disk for readers of an older listing; remove them with
the same care as any old table version.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.sequences import with_prior_max
from cardwatch.operators.time_units import to_ts
from cardwatch.plans.ingest import MESSAGE_KEY, accepted_transactions, rejected_messages
from cardwatch.schemas import MESSAGE
from cardwatch.sources.payloads import parse_payloads
from cardwatch.streaming.common import read_stream, run_until_done, stream_location

LANDED = ("value binary, topic string, partition int, offset bigint, timestamp timestamp, reason string, "
          "card_id bigint, user_id bigint, latitude double, longitude double, transaction_value bigint, "
          "spend_limit bigint, accepted boolean")
# Offsets and, in microseconds, the newest message and transaction of each
# topic partition in a landed folder.
LISTING = ("path string, level int, topic string, partition int, low bigint, high bigint, newest bigint, "
           "newest_transaction bigint")
MERGED_AT_ONCE = 16
# Offsets of a batch are compared with landed folders by blocks of this size.
OFFSET_BLOCK = 1 << 16

# Times the messages of a batch, given the listing of all earlier ones.
Clock = Callable[[DataFrame, list[Row]], DataFrame]


def message_time(messages: DataFrame, landed: list[Row]) -> DataFrame:
    """Event time is the time that the message carries."""
    return messages


def wall_clock(messages: DataFrame, landed: list[Row]) -> DataFrame:
    """Event time is when the message is read."""
    return messages.withColumn("timestamp", F.current_timestamp())


def replayed_clock(messages: DataFrame, landed: list[Row]) -> DataFrame:
    """Event time is when a stored message once arrived: the greatest time of
    any message up to it in its topic partition, rejected ones included."""
    newest: dict[tuple, int] = {}
    for r in landed:
        newest[r.topic, r.partition] = max(r.newest, newest.get((r.topic, r.partition), r.newest))
    key = ["topic", "partition"]
    # One row per partition of the topics.
    carried = messages.sparkSession.createDataFrame(
        [(*k, us) for k, us in newest.items()], "topic string, partition int, _carried bigint")
    rows = with_prior_max(messages.withColumn("_us", F.unix_micros("timestamp")), "offset", "_us", "_prior", keys=key)
    return (rows.join(F.broadcast(carried), key, "left")
            .withColumn("timestamp", to_ts(F.greatest("_us", "_prior", "_carried"))).select(*messages.columns))


class MessageLanding:
    """Lands micro-batches of messages in a folder, each message once."""

    def __init__(self, folder: str, clock: Clock = message_time, merged_at_once: int = MERGED_AT_ONCE):
        self.folder, self.clock, self.merged_at_once = folder, clock, merged_at_once

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = self.listing(spark, batch_id - 1) if batch_id else []
        new = batch.dropDuplicates(MESSAGE_KEY)
        reached = self._reached(batch, landed)
        if reached:
            new = new.join(self._read(spark, reached).select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")
        parsed = parse_payloads(self.clock(new, landed).drop("key", "timestampType"))
        accepted = F.col("reason").isNull()
        parsed = parsed.withColumn("value", F.when(~accepted, F.col("value"))).withColumn("accepted", accepted)
        landed = landed + self._write(parsed, batch_id, 0)
        landed = self._merged(spark, landed, batch_id)
        spark.createDataFrame(landed, LISTING).coalesce(1).write.mode("overwrite").parquet(
            f"{self.folder}/listing/batch={batch_id}")

    def listing(self, spark: SparkSession, batch_id: int | None = None) -> list[Row]:
        """What is landed up to a batch, or up to the latest."""
        if batch_id is None:
            batch_id = spark.read.parquet(f"{self.folder}/listing").agg(F.max("batch")).first()[0]
        return [] if batch_id is None else spark.read.schema(LISTING).parquet(
            f"{self.folder}/listing/batch={batch_id}").collect()

    def transactions(self, spark: SparkSession, batch_id: int | None = None, since_us: int | None = None) -> DataFrame:
        """Accepted transactions landed up to a batch; with ``since_us`` at
        least those from that time on."""
        paths = {r.path for r in self.listing(spark, batch_id) if r.newest_transaction is not None
                 and (since_us is None or r.newest_transaction >= since_us)}
        return accepted_transactions(self._read(spark, paths).filter("accepted"))

    def newest_transaction(self, spark: SparkSession, batch_id: int) -> int | None:
        """The greatest event time up to a batch, in microseconds."""
        times = [r.newest_transaction for r in self.listing(spark, batch_id)]
        return max((t for t in times if t is not None), default=None)

    def rejects(self, spark: SparkSession) -> DataFrame:
        """Rejected messages with their raw value and reason."""
        return rejected_messages(self._read(spark, {r.path for r in self.listing(spark)}).filter("not accepted"))

    def _reached(self, batch: DataFrame, landed: list[Row]) -> set[str]:
        """The landed folders that may hold messages of the batch."""
        if not landed:
            return set()
        block = F.floor(F.col("offset") / OFFSET_BLOCK)
        blocks = batch.groupBy("topic", "partition", block.alias("block")).agg(
            F.min("offset").alias("low"), F.max("offset").alias("high")).collect()
        return {r.path for r in landed for b in blocks
                if (r.topic, r.partition) == (b.topic, b.partition) and r.low <= b.high and b.low <= r.high}

    def _merged(self, spark: SparkSession, landed: list[Row], batch_id: int) -> list[Row]:
        """The listing after merging the folders of each level that is full."""
        level = 0
        while True:
            paths = {r.path for r in landed if r.level == level}
            if len(paths) < self.merged_at_once:
                return landed
            level += 1
            rows = self._read(spark, paths).repartitionByRange("timestamp").sortWithinPartitions("timestamp")
            landed = [r for r in landed if r.path not in paths] + self._write(rows, batch_id, level)

    def _write(self, rows: DataFrame, batch_id: int, level: int) -> list[Row]:
        path = f"{self.folder}/landed/level={level}/batch={batch_id}"
        rows.write.mode("overwrite").partitionBy("accepted").parquet(path)
        time = F.unix_micros("timestamp")
        return self._read(rows.sparkSession, [path]).groupBy("topic", "partition").agg(
            F.min("offset").alias("low"), F.max("offset").alias("high"), F.max(time).alias("newest"),
            F.max(F.when(F.col("accepted"), time)).alias("newest_transaction"),
        ).select(F.lit(path).alias("path"), F.lit(level).alias("level"), "*").collect()

    def _read(self, spark: SparkSession, paths: Iterable[str]) -> DataFrame:
        paths = sorted(paths)
        empty = spark.createDataFrame([], LANDED)
        if not paths:
            return empty
        return spark.read.schema(LANDED).option("basePath", f"{self.folder}/landed").parquet(*paths).select(*empty.columns)


def ingest_transactions_stream(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    out, checkpoint = stream_location(spark, "landed-messages", tables_dir)
    landing = MessageLanding(out)
    query = (read_stream(spark, tables_dir, "tx_messages", MESSAGE, files_per_trigger).writeStream
             .foreachBatch(landing).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_done(query)
    return landing.transactions(spark)
