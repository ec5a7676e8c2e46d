import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import sequences
from cardwatch.plans import documented

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "seq bigint, card_id bigint, ts timestamp, transaction_value bigint"


def _series(spark, values, card=1, start_seq=1):
    return spark.createDataFrame(
        [(start_seq + i, card, T0 + dt.timedelta(days=i), v) for i, v in enumerate(values)], SCHEMA)


def test_worked_series(spark):
    df = _series(spark, [10, 12, 14, 100, 12])
    a = documented.trailing_alarms(df, ["card_id"], m=3, k=2).orderBy("seq").collect()
    assert [r.trailing_mean for r in a[:3]] == [None, None, None]
    assert [r.alarm for r in a] == [0, 0, 0, 1, 0]
    assert a[3].trailing_mean == pytest.approx(12)
    assert a[3].trailing_sigma == pytest.approx(1.6330, abs=1e-4)
    assert a[4].trailing_mean == pytest.approx(42)
    assert a[4].trailing_sigma == pytest.approx(41.0203, abs=1e-4)
    assert [r.esf for r in a[3:]] == [0.8, 0.2]
    r = documented.running_stats(df, ["card_id"]).orderBy("seq").collect()
    assert [x.running_mean for x in r] == pytest.approx([10, 11, 12, 34, 29.6])
    assert [x.running_m2 for x in r] == pytest.approx([0, 2, 8, 5816, 6203.2])


def test_chunks_carry_across_days(spark):
    # One row per day: every row's baseline comes from earlier chunks only.
    values = [5, 7, 9, 11, 13, 400, 15, 17, 19, 21, 23, 25]
    df = _series(spark, values)
    a = documented.trailing_alarms(df, ["card_id"], m=4, k=2).orderBy("seq").collect()
    for i, row in enumerate(a):
        prev = values[max(0, i - 4):i]
        if len(prev) < 4:
            assert row.trailing_mean is None and row.alarm == 0
        else:
            assert row.trailing_mean == pytest.approx(sum(prev) / 4)


def test_oracle_matches(spark, sf01):
    import duckdb
    from cardwatch.plans.sql import reference_sql
    con = duckdb.connect()
    con.execute(f"CREATE VIEW card_txns AS SELECT * FROM '{sf01}/card_txns.parquet'")
    ref = con.execute(reference_sql("trailing_alarms")).df().sort_values("seq").reset_index(drop=True)
    got = documented.alarms_per_card(spark, sf01).toPandas().sort_values("seq").reset_index(drop=True)
    assert len(got) == len(ref)
    assert (got["alarm"].values == ref["alarm"].values).all()
    assert got["trailing_mean"].fillna(-1).values == pytest.approx(ref["trailing_mean"].fillna(-1).values)


def test_event_table_alarm_counts(spark, sf01):
    a = documented.alarms_per_card_events(spark, sf01)
    assert a.filter("trailing_mean is not null").count() == 8500
    assert a.filter("alarm = 1").count() == 800


def test_all_cards_series_matches_brute_force(spark, sf001):
    import duckdb
    got = documented.alarms_all_cards(spark, sf001).toPandas().sort_values("seq").reset_index(drop=True)
    ref = duckdb.connect().execute(f"""
        with t as (select distinct seq, ts, transaction_value from '{sf001}/card_txns.parquet')
        select seq, case when count(*) over w = 10 then avg(transaction_value) over w end as m
        from t window w as (order by ts, seq rows between 10 preceding and 1 preceding) order by seq""").df()
    assert got["trailing_mean"].fillna(-1).values == pytest.approx(ref["m"].fillna(-1).values)


@pytest.mark.parametrize("keys", [["card_id"], []])
def test_busy_days_are_split(spark, monkeypatch, keys):
    """A card with most rows on one day, ties in time and copies."""
    monkeypatch.setattr(sequences, "CHUNK_ROWS", 10)
    pick = random.Random(4)
    rows = [(i, pick.choice([1, 1, 1, 2]), T0 + dt.timedelta(minutes=pick.randrange(1400 if i % 9 else 9000)), pick.randrange(500))
            for i in range(400)]
    table = spark.createDataFrame(rows + rows[::7], SCHEMA)
    day = 86400
    chunks = sequences.in_chunks(table, keys, day).groupBy(*keys, "_chunk").count().agg(F.max("count"), F.count("*")).first()
    assert chunks[0] < 40 and chunks[1] > 40
    got = {r.seq: (r.trailing_mean, r.trailing_sigma) for r in documented.trailing_alarms(table, keys, m=5).collect()}
    sums = {r.seq: (r.n, r.running_mean) for r in documented.running_stats(table, keys).collect()}
    seen = {}
    for seq, card, ts, value in sorted(rows, key=lambda r: (r[2], r[0])):
        before = seen.setdefault(card if keys else 0, [])
        last = before[-5:]
        mean = sum(last) / 5 if len(last) == 5 else None
        assert got[seq][0] == mean
        assert mean is None or got[seq][1] == pytest.approx((sum((x - mean) ** 2 for x in last) / 5) ** 0.5)
        before.append(value)
        assert sums[seq] == (len(before), pytest.approx(sum(before) / len(before)))
    assert len(got) == len(sums) == len(rows)


@pytest.mark.parametrize("detector", [documented.trailing_alarms, documented.running_alarms])
def test_cards_with_few_rows_are_shuffled_once(spark, detector):
    table = spark.createDataFrame([(i, i % 3, T0 + dt.timedelta(days=i), i) for i in range(30)], SCHEMA)
    plan = detector(table)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
