"""What automatic blocking of cards would have stopped, and at what price."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.operators.sequences import with_prior_maxima
from cardwatch.operators.time_units import MICROS
from cardwatch.plans.documented import running_alarms, trailing_alarms
from cardwatch.plans.labels import with_labels
from cardwatch.plans.shipped import alerting_windows, window_summaries
from cardwatch.sources.tables import card_txns, dispute_reports, unique_by_seq

BLOCK_SECONDS = 86400
DETECTORS = ("shipped_by_card", "shipped_all_cards", "documented", "running")


def _blocks(txns: DataFrame) -> dict[str, DataFrame]:
    """When each detector starts to block a card, and after which transaction.

    Windows are known at their end, before any transaction of that time; the
    other detectors flag a transaction as it comes, which itself still passes.
    """
    def of_windows(keys: list[str]) -> DataFrame:
        flagged = alerting_windows(window_summaries(txns, keys))
        return flagged.select(F.col("last_card_id").alias("card_id"), F.col("window_end").alias("ts"),
                              F.lit(None).cast("bigint").alias("seq")).distinct()

    def of_alarms(alarms: DataFrame) -> DataFrame:
        return alarms.filter("alarm = 1").select("card_id", "ts", "seq")

    return dict(zip(DETECTORS, (
        of_windows(["card_id"]), of_windows([]), of_alarms(trailing_alarms(txns, ["card_id"])),
        of_alarms(running_alarms(txns, ["card_id"])))))


def simulated_blocks(txns: DataFrame, disputes: DataFrame, block_s: int = BLOCK_SECONDS) -> DataFrame:
    """Per detector, the transactions refused while its flags block their card.

    The blocks of all detectors are put among the card's transactions in order
    of time.  As all last equally long, a transaction is refused if the latest
    one before it still lasts.  ``txns`` may hold copies: each detector drops
    them as it sorts.
    """
    # Place in the order of equal times: blocks of windows (a null seq comes
    # first), then each transaction with the blocks it starts after it.
    once = unique_by_seq(txns.select("seq", "card_id", "ts", "transaction_value"))
    rows = with_labels(once, disputes).select("card_id", "ts", "seq", F.lit(0).alias("after"), "label", "transaction_value")
    blocks = [b.select("card_id", "ts", "seq", F.lit(1 + DETECTORS.index(name)).alias("after"))
              for name, b in _blocks(txns).items()]
    line = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), blocks, rows).checkpoint()
    line = line.withColumns({d: F.when(F.col("after") == 1 + i, F.unix_micros("ts")) for i, d in enumerate(DETECTORS)})
    line = with_prior_maxima(line, ["card_id"], DETECTORS, config.KEYED_CHUNK_SECONDS, ["ts", "seq", "after"])

    sums = []
    for d in DETECTORS:
        refused = F.coalesce(F.unix_micros("ts") < F.col(f"prior_{d}") + block_s * MICROS, F.lit(False))
        fraud, genuine = F.col("label") == 1, F.col("label") == 0
        cases = {"frauds_stopped": refused & fraud, "frauds_missed": ~refused & fraud, "genuine_refused": refused & genuine}
        figures = [f for name, case in cases.items() for f in (
            F.count(F.when(case, 1)).alias(name),
            F.coalesce(F.sum(F.when(case, F.col("transaction_value"))), F.lit(0)).alias(f"{name}_value"))]
        sums.append(F.struct(F.lit(d).alias("detector"), *figures))
    return line.filter("after = 0").agg(F.array(*sums).alias("detectors")).select(F.inline("detectors"))


def card_block_simulation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return simulated_blocks(card_txns(spark, tables_dir), dispute_reports(spark, tables_dir))
