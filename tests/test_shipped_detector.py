import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cardwatch.plans import shipped

T0 = dt.datetime(2024, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

# (amounts in order, mean, ssd, sigma, alerts)
CASES = [
    ([100], 100, 10000, 100, False),
    ([1, 1000], 500.5, 998002, 706.4000, False),
    ([10, 10, 100], 40, 8200, 52.2813, True),
    ([10, 100, 10], 40, 16300, 73.7111, False),
    ([100, 10, 10], 40, 18100, 77.6745, False),
    ([50, 50, 50, 50], 50, 2500, 25, False),
    ([0, 0, 0], 0, 0, 0, False),
    ([10, 20, 30], 20, 300, 10, False),
    ([10, 20, 30, 40, 50], 30, 500, 10, True),
    ([100, 100, 100, 0], 75, 20000, 70.7107, True),
    ([16777217], 16777216, 281474976710656, 16777216, False),
]


def _rows(cases):
    rows, seq = [], 0
    for card, (amounts, *_rest) in enumerate(cases):
        for i, a in enumerate(amounts):
            seq += 1
            rows.append((card, 0, None, None, a, 0, T0 + dt.timedelta(seconds=i), seq))
    return rows


SCHEMA = ("card_id bigint, user_id bigint, latitude double, longitude double, "
          "transaction_value bigint, spend_limit bigint, ts timestamp, seq bigint")


def test_worked_cases(spark):
    df = spark.createDataFrame(_rows(CASES), SCHEMA)
    s = shipped.window_summaries(df, ["card_id"]).toPandas()
    flagged = {r.card_id for r in shipped.alerting_windows(shipped.window_summaries(df, ["card_id"])).collect()}
    for card, (amounts, mean, ssd, sigma, alerts) in enumerate(CASES):
        w = s[(s.card_id == card) & (s.n == len(amounts))]
        assert len(w) == 20, card
        assert w["mean"].tolist() == [pytest.approx(mean)] * 20
        assert w["ssd"].tolist() == [pytest.approx(ssd)] * 20
        assert w["sigma"].round(4).tolist() == [pytest.approx(sigma, abs=1e-4)] * 20
        assert (card in flagged) == alerts, card


def test_copies_and_order_do_not_matter(spark):
    rows = _rows(CASES)
    base = spark.createDataFrame(rows, SCHEMA)
    # Copies of every third row, and the rows shuffled across partitions.
    noisy = spark.createDataFrame(rows + rows[::3], SCHEMA).repartition(7, "seq").orderBy(F.rand(3))
    a = shipped.window_summaries(base, ["card_id"]).drop("last_row").toPandas()
    b = shipped.window_summaries(noisy, ["card_id"]).drop("last_row").toPandas()
    key = ["card_id", "window_start"]
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))


def test_every_row_in_twenty_windows(spark):
    df = spark.createDataFrame(_rows(CASES), SCHEMA)
    s = shipped.window_summaries(df, ["card_id"])
    assert s.agg(F.sum("n")).first()[0] == 20 * df.count()


def test_short_windows_never_alert(spark, sf01):
    from cardwatch.sources.tables import card_txns
    f = shipped.alerting_windows(shipped.window_summaries(card_txns(spark, sf01), ["card_id"]))
    assert f.filter("n < 3").count() == 0
    assert f.count() > 0


@pytest.mark.parametrize("sf,alerts,low", [("sf0.001", 29, None), ("sf0.01", 5432, 163)])
def test_event_table_counts(spark, data_root, sf, alerts, low):
    a = shipped.alerts_all_cards_events(spark, f"{data_root}/{sf}")
    assert a.count() == alerts
    if low is not None:
        assert a.filter(F.col("amount") < F.col("mean")).count() == low
    assert a.select("alert_id").distinct().count() == alerts


def test_per_card_long_windows_on_events(spark, sf01):
    assert shipped.alerts_per_card_daily_events(spark, sf01).count() == 1266


def test_alert_ids_stable_across_runs(spark, sf001):
    a = {r.alert_id for r in shipped.alerts_all_cards(spark, sf001).collect()}
    b = {r.alert_id for r in shipped.alerts_all_cards(spark, sf001).collect()}
    assert a == b and all(len(x) == 32 for x in a)


def test_float32_amounts_survive_the_optimizer(spark):
    df = spark.createDataFrame([(1, 0, None, None, 16777217, 0, T0, 1)], SCHEMA)
    s = shipped.window_summaries(df).first()
    assert s.total == 16777216.0
    assert math.isclose(s.ssd, 16777216.0 ** 2)
