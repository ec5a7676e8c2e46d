"""How closely cards are tied to confirmed fraud through the places they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.plans.labels import confirmed_frauds
from cardwatch.plans.places import grid_cell, has_place
from cardwatch.sources.tables import card_txns, dispute_reports, unique_by_seq

PASSED_ON = 0.5
TOLERANCE = 1e-4
CELL = ["cell_latitude", "cell_longitude"]


def fraud_exposure(txns: DataFrame, disputes: DataFrame, passed_on: float = PASSED_ON,
                   tolerance: float = TOLERANCE) -> DataFrame:
    """Scores cards by a random walk between cards and places that starts anew
    at a card with confirmed fraud (personalised PageRank).

    Each round sends what the last one brought from cards to places and back,
    ``passed_on`` squared of it in all, and adds it to the scores.  Per
    transaction of a card, a round never brings more than the one before it
    brought to any card.  That bounds what all further rounds can add, and they
    end once it is below ``tolerance`` of the smallest score and no new card is
    reached.  ``txns`` holds each transaction once.
    """
    links = txns.filter(has_place()).groupBy("card_id", *[grid_cell(c) for c in ("latitude", "longitude")]).agg(
        F.count("*").alias("uses")).checkpoint()
    cards = links.groupBy("card_id").agg(F.sum("uses").alias("txns"))
    cells = links.groupBy(*CELL).agg(F.sum("uses").alias("cell_uses"))
    links = links.join(cards, "card_id").join(cells, CELL).select(
        "card_id", *CELL, (F.col("uses") / F.col("txns")).alias("to_cell"),
        (F.col("uses") / F.col("cell_uses")).alias("to_card")).checkpoint()

    hit = confirmed_frauds(txns, disputes).select("card_id", F.lit(True).alias("is_fraud")).distinct()
    cards = cards.join(hit, "card_id", "left").withColumn("is_fraud", F.coalesce("is_fraud", F.lit(False))).checkpoint()
    start = (1 - passed_on) / max(cards.filter("is_fraud").count(), 1)
    brought = F.when(F.col("is_fraud"), F.lit(start)).otherwise(0.0)
    scores = cards.withColumn("brought", brought).withColumn("score", F.col("brought"))

    back, reached = passed_on ** 2, -1
    while True:
        most, least, now_reached = scores.agg(
            F.max(F.col("brought") / F.col("txns")), F.min(F.when(F.col("score") > 0, F.col("score") / F.col("txns"))),
            F.count(F.when(F.col("score") > 0, 1))).first()
        if not now_reached or (now_reached == reached and most * back / (1 - back) <= tolerance * least):
            break
        reached = now_reached
        at_cells = links.join(scores.filter("brought > 0").select("card_id", "brought"), "card_id").groupBy(*CELL).agg(
            F.sum(F.col("brought") * F.col("to_cell")).alias("held"))
        returned = links.join(at_cells, CELL).groupBy("card_id").agg(
            (F.sum(F.col("held") * F.col("to_card")) * back).alias("returned"))
        scores = scores.join(returned, "card_id", "left").select(
            "card_id", "txns", "is_fraud", F.coalesce("returned", F.lit(0.0)).alias("brought"),
            (F.col("score") + F.coalesce("returned", F.lit(0.0))).alias("score")).checkpoint()
    return scores.select("card_id", "is_fraud", "txns", "score", (F.col("score") / F.col("txns")).alias("exposure"))


def card_fraud_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns = unique_by_seq(card_txns(spark, tables_dir).select("seq", "card_id", "ts", "latitude", "longitude"))
    return fraud_exposure(txns, dispute_reports(spark, tables_dir))
