"""Incidents, travel, places and bursts against plain Python over small tables."""
import datetime as dt
import math
from collections import defaultdict

import pandas as pd
import pytest

from cardwatch.plans import incidents, limits, places, shipped, velocity
from cardwatch.sources.tables import card_txns
from cardwatch.streaming import event_time

SECOND = dt.timedelta(seconds=1)
DAY = dt.timedelta(days=1)
EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(scope="module")
def rows(spark, sf01):
    """Each transaction once, in order of time."""
    table = spark.read.parquet(f"{sf01}/card_txns.parquet").dropDuplicates(["seq"]).collect()
    return sorted(table, key=lambda r: (r.ts, r.seq))


@pytest.fixture(scope="module")
def frauds(spark, sf01):
    found = spark.read.parquet(f"{sf01}/dispute_reports.parquet").filter("confirmed_fraud").collect()
    return {r.seq for r in found}


def has_place(r):
    a, b = r.latitude, r.longitude
    return None not in (a, b) and -90 <= a <= 90 and -180 <= b <= 180 and (a, b) != (0, 0)


def kilometres(a, b):
    p, q, gap = math.radians(a.latitude), math.radians(b.latitude), math.radians(b.longitude - a.longitude)
    x = math.cos(q) * math.sin(gap)
    y = math.cos(p) * math.sin(q) - math.sin(p) * math.cos(q) * math.cos(gap)
    return 6371 * math.atan2(math.hypot(x, y), math.sin(p) * math.sin(q) + math.cos(p) * math.cos(q) * math.cos(gap))


def test_impossible_travel(spark, sf01, rows):
    last, want = {}, {}
    for r in filter(lambda r: r.user_id and has_place(r), rows):
        before = last.get(r.user_id)
        last[r.user_id] = r
        if before:
            km, hours = kilometres(before, r), (r.ts - before.ts) / dt.timedelta(hours=1)
            if km > 100 and km > 900 * hours:
                want[r.seq] = (before.seq, before.card_id, pytest.approx(km), pytest.approx(hours))
    got = places.impossible_travel_alerts(spark, sf01).collect()
    assert want and {r.seq: (r.prev_seq, r.prev_card_id, r.distance_km, r.hours) for r in got} == want
    assert all((r.speed_kmh is None) == (r.hours == 0) for r in got)


def test_common_places(spark, sf01, rows, frauds):
    first = {}
    for r in rows:
        if r.seq in frauds:
            first.setdefault(r.card_id, (r.ts, r.seq))
    cards, before = defaultdict(set), defaultdict(list)
    for r in filter(has_place, rows):
        cell = math.floor(r.latitude * 8) / 8, math.floor(r.longitude * 8) / 8
        cards[cell].add(r.card_id)
        if r.card_id in first and (r.ts, r.seq) < first[r.card_id]:
            before[cell].append(r)
    want = {c: (len(cards[c]), len({r.card_id for r in v}), v[0].ts, v[-1].ts) for c, v in before.items()}
    got = {(r.cell_latitude, r.cell_longitude): (r.cards, r.compromised_cards, r.first_use, r.last_use)
           for r in places.fraud_common_places(spark, sf01).collect()}
    assert want and got == want


def test_velocity_alerts(spark, sf01, rows):
    windows = defaultdict(list)
    for r in rows:
        latest = int((r.ts - EPOCH) / SECOND) // 30 * 30
        for start in range(latest, latest - 600, -30):
            windows[r.card_id, start].append(r.transaction_value)
    day = lambda start: (start + 599) // 86400
    peaks = defaultdict(dict)
    for (card, start), values in windows.items():
        n, total = peaks[card].get(day(start), (0, -math.inf))
        peaks[card][day(start)] = max(n, len(values)), max(total, sum(values))
    want = {}
    for (card, start), values in windows.items():
        earlier = [p for d, p in peaks[card].items() if d < day(start)]
        if len(values) < 2 or len(earlier) < 3:
            continue
        above = []
        for value, base in zip((len(values), sum(values)), zip(*earlier)):
            excess = value * len(base) - sum(base)
            above.append(excess > 0 and excess ** 2 > 4 * (len(base) * sum(x * x for x in base) - sum(base) ** 2))
        if any(above):
            want[card, start] = (len(values), sum(values), len(earlier), *above)
    got = {(r.card_id, int((r.window_start - EPOCH) / SECOND)): (r.n, r.total, r.base_days, r.count_alert, r.total_alert)
           for r in velocity.card_velocity_alerts(spark, sf01).collect()}
    assert want and got == want


def test_incidents(spark, sf01, rows, frauds):
    cases = defaultdict(list)
    for a in sorted(shipped.alerts_per_card(spark, sf01).collect(), key=lambda a: a.window_start):
        held = cases[a.card_id]
        if held and a.window_start <= held[-1][1]:
            held[-1][1:] = [a.window_end, held[-1][2] + 1]
        else:
            held.append([a.window_start, a.window_end, 1])
    want = set()
    for card, held in cases.items():
        own = [r for r in rows if r.card_id == card]
        for start, end, n in held:
            inside = [r for r in own if start <= r.ts < end]
            values = [r.transaction_value for r in inside]
            want.add((card, start, end, n, len(values), sum(values), max(values), sum(r.seq in frauds for r in inside)))
    got = incidents.alert_incidents(spark, sf01).collect()
    assert want and {(r.card_id, r.incident_start, r.incident_end, r.alerts, r.txns, r.total, r.max_value, r.confirmed_frauds)
                     for r in got} == want and len(got) == len(want)
    assert all(1 <= r.alerting_txns <= r.alerts for r in got)


def test_reconciled_alerts(spark, sf01):
    def by_window(windows):
        return {r.window_start: r for r in windows.collect()}
    backfill, live = by_window(shipped.window_summaries(card_txns(spark, sf01))), by_window(
        event_time.window_summaries_backfill(spark, sf01))
    stored = {r.window_start for r in shipped.alerts_all_cards(spark, sf01).collect()}
    fired = {s for s, r in live.items() if not r["mean"] - r.sigma <= r.last_amount <= r["mean"] + r.sigma}
    got = by_window(incidents.live_alert_reconciliation(spark, sf01))
    assert set(got) == stored | fired
    for start, r in got.items():
        assert r.status == ("both" if start in stored & fired else "backfill_only" if start in stored else "live_only")
        assert (r.backfill_n, r.live_n) == (backfill[start].n, live[start].n if start in live else 0)
        assert r.live_n <= r.backfill_n and (r.live_n < r.backfill_n or (r.status, r.live_seq) == ("both", r.backfill_seq))
    assert pd.Series([r.status for r in got.values()]).nunique() > 1


def test_spend_limit_refusals(spark, sf01, rows):
    spent, want = defaultdict(int), {}
    for r in rows:
        key = r.card_id, r.ts.date()
        if r.transaction_value > 0 and r.spend_limit > 0 and spent[key] + r.transaction_value > r.spend_limit:
            want[r.seq] = spent[key]
        else:
            spent[key] += r.transaction_value
    got = limits.spend_limit_refusals(spark, sf01).collect()
    assert want and {r.seq: r.spent_before for r in got} == want and len(got) == len(want)


def test_volume_anomalies(spark, sf01, rows):
    at = lambda r: int((r.ts - EPOCH) / SECOND) // 600
    counts = defaultdict(int)
    for r in rows:
        counts[at(r)] += 1
    want = {}
    for k in range(at(rows[0]) + 7 * 144, at(rows[-1]) + 1):
        base = [counts.get(k - 144 * d, 0) for d in range(1, 8)]
        excess = 7 * counts.get(k, 0) - sum(base)
        if excess ** 2 > 9 * (7 * sum(x * x for x in base) - sum(base) ** 2):
            want[k * 600] = (counts.get(k, 0), "high" if excess > 0 else "low")
    got = {int((r.interval_start - EPOCH) / SECOND): (r.n, r.direction)
           for r in velocity.transaction_volume_anomalies(spark, sf01).collect()}
    assert want and got == want
