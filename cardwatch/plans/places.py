"""Where transactions took place: cards that travel too fast, and places that
later victims of fraud have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.operators.sequences import with_preceding_values
from cardwatch.plans.labels import confirmed_frauds
from cardwatch.sources.tables import card_txns, dispute_reports

EARTH_RADIUS_KM = 6371.0
MIN_DISTANCE_KM = 100.0
MAX_SPEED_KMH = 900.0
CELLS_PER_DEGREE = 8


def has_place() -> Column:
    """Whether a transaction names a point on earth; (0, 0) is a default."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere, by the haversine formula."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def impossible_travel(txns: DataFrame, min_km: float = MIN_DISTANCE_KM, max_kmh: float = MAX_SPEED_KMH) -> DataFrame:
    """Transactions farther from their user's one before than anyone travels.

    Transactions without a place are passed over, as are unknown users (0).
    A user's history is cut into chunks, each of which knows the last place
    before it, so a busy user is spread over tasks.
    """
    here = F.struct("seq", "card_id", "ts", "latitude", "longitude")
    rows = txns.filter(has_place() & (F.col("user_id") != 0)).select("seq", "user_id", "ts", here.alias("here"))
    rows = with_preceding_values(rows, ["user_id"], "here", 1, config.KEYED_CHUNK_SECONDS, "before", unique=False)
    rows = rows.withColumn("last", F.get("before", F.lit(0))).filter("last is not null")
    point = lambda c: (F.col(f"{c}.latitude"), F.col(f"{c}.longitude"))
    rows = rows.withColumn("distance_km", great_circle_km(*point("last"), *point("here"))).withColumn(
        "hours", (F.unix_micros("ts") - F.unix_micros("last.ts")) / 3.6e9)
    far = (F.col("distance_km") > min_km) & (F.col("distance_km") > max_kmh * F.col("hours"))
    return rows.filter(far).select(
        "seq", "user_id", "here.card_id", "ts", F.col("last.seq").alias("prev_seq"),
        F.col("last.card_id").alias("prev_card_id"), F.col("last.ts").alias("prev_ts"), "distance_km", "hours",
        F.when(F.col("hours") > 0, F.col("distance_km") / F.col("hours")).alias("speed_kmh"))


def grid_cell(coordinate: str, per_degree: int = CELLS_PER_DEGREE) -> Column:
    """Lower edge of the grid cell that holds a latitude or longitude."""
    return (F.floor(F.col(coordinate) * per_degree) / per_degree).alias(f"cell_{coordinate}")


def common_places(txns: DataFrame, disputes: DataFrame, per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """Cells of a grid in which cards were used before their first confirmed
    fraud, with the share of the cell's cards that this befell."""
    order = F.struct("ts", "seq")
    used = txns.filter(has_place()).select("card_id", "ts", order.alias("at"),
                                         *[grid_cell(c, per_degree) for c in ("latitude", "longitude")])
    first = confirmed_frauds(txns, disputes).groupBy("card_id").agg(F.min(order).alias("first_fraud"))
    key = ["cell_latitude", "cell_longitude"]
    # Reduced to one row per card and cell before cards are counted.
    cards = used.groupBy(*key, "card_id").agg(F.lit(1).alias("one")).groupBy(*key).agg(F.count("*").alias("cards"))
    before = (used.join(first, "card_id").filter("at < first_fraud")
              .groupBy(*key, "card_id").agg(F.min("ts").alias("first_use"), F.max("ts").alias("last_use"))
              .groupBy(*key).agg(F.count("*").alias("compromised_cards"), F.min("first_use").alias("first_use"),
                                 F.max("last_use").alias("last_use")))
    return before.join(cards, key).select(
        *key, "cards", "compromised_cards", (F.col("compromised_cards") / F.col("cards")).alias("share"), "first_use", "last_use")


def impossible_travel_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impossible_travel(card_txns(spark, tables_dir))


def fraud_common_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common_places(card_txns(spark, tables_dir), dispute_reports(spark, tables_dir))
