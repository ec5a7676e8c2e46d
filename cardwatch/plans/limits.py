"""Spend limits applied as a daily cap.

Whether a payment fits depends on every payment before it, refused ones left
out, so a card's day is one ordered pass.  The rows are sorted by Spark and read
as a stream: a task holds one running sum, however long the day is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.shipping import ship_package
from cardwatch.sources.tables import card_txns, utc_day

DAY_KEY = ("card_id", "day")


def limit_refusals(txns: DataFrame) -> DataFrame:
    """Payments that exceed what is left of the card's limit on their UTC day.

    Refunds give money back, a limit of 0 or less is unknown, and a refused
    payment spends nothing.  Copies of a row (equal ``seq``) count once.
    """
    rows = (txns.select("seq", "card_id", "ts", "transaction_value", "spend_limit", utc_day("ts").alias("day"))
            .repartition(*DAY_KEY).sortWithinPartitions(*DAY_KEY, "ts", "seq"))

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, last, spent = None, None, 0
        for batch in batches:
            refused, before = [], []
            columns = [batch.column(c).to_pylist() for c in (*DAY_KEY, "seq", "transaction_value", "spend_limit")]
            for k, (card, day, seq, value, limit) in enumerate(zip(*columns)):
                if (card, day) != current:
                    current, last, spent = (card, day), None, 0
                if seq == last:
                    continue
                last = seq
                if value > 0 and 0 < limit < spent + value:
                    refused.append(k)
                    before.append(spent)
                else:
                    spent += value
            found = batch.select(["seq", "card_id", "ts", "transaction_value", "spend_limit"]).take(pa.array(refused, pa.int64()))
            yield pa.RecordBatch.from_arrays([*found.columns, pa.array(np.array(before, np.int64))],
                                             names=[*found.schema.names, "spent_before"])

    ship_package(txns.sparkSession)
    return rows.mapInArrow(replay, "seq bigint, card_id bigint, ts timestamp, transaction_value bigint, spend_limit bigint, "
                                   "spent_before bigint")


def spend_limit_refusals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return limit_refusals(card_txns(spark, tables_dir))
