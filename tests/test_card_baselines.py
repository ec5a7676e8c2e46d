"""Baselines, labels and quality counts against plain Python over the same rows."""

import math
import os
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from cardwatch.plans import baselines, documented, lateness, reports, shipped


def _rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def txns(sf001):
    """Each transaction once, in order of arrival."""
    return [row for _, row in sorted({r["seq"]: r for r in _rows(sf001, "card_txns")}.items())]


@pytest.fixture(scope="module")
def by_card(txns):
    cards = defaultdict(list)
    for row in sorted(txns, key=lambda r: (r["ts"], r["seq"])):
        cards[row["card_id"]].append(row)
    return cards


def _moments(values):
    """Count, mean and sum of squared deviations, without rounding on the way."""
    mean = Fraction(sum(values), len(values))
    return len(values), float(mean), float(sum((v - mean) ** 2 for v in values))


def test_daily_baseline_counts_all_days_so_far(spark, sf001, by_card):
    want = {}
    for card, rows in by_card.items():
        for day in {r["ts"].date() for r in rows}:
            today = [r["transaction_value"] for r in rows if r["ts"].date() == day]
            so_far = [r["transaction_value"] for r in rows if r["ts"].date() <= day]
            want[card, day] = [*_moments(today), *_moments(so_far)]
    got = {(r.card_id, r.day): r for r in baselines.card_baseline_daily_update(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for key, row in got.items():
        assert [row.day_n, row.day_mean, row.day_m2, row.n, row.mean, row.m2] == pytest.approx(want[key])
        assert row.var_pop == pytest.approx(row.m2 / row.n)


def test_clipping_stops_after_a_round_without_drops(spark, sf001, by_card):
    got = {r.card_id: r for r in baselines.sigma_clipped_baseline(spark, sf001).collect()}
    assert got.keys() == by_card.keys()
    for card, rows in by_card.items():
        kept, rounds, dropped = [r["transaction_value"] for r in rows], 0, True
        while dropped:
            n, mean, m2 = _moments(kept)
            sigma, rounds = math.sqrt(m2 / n), rounds + 1
            inside = [v for v in kept if mean - 2 * sigma <= v <= mean + 2 * sigma]
            dropped, kept = len(inside) < n, inside
        row = got[card]
        assert (row.txns, row.kept, row.rounds) == (len(rows), len(kept), rounds)
        assert [row.mean, row.sigma, row.lower, row.upper] == pytest.approx(
            [mean, sigma, mean - 2 * sigma, mean + 2 * sigma])


def test_quality_counts(spark, sf001, txns):
    rows = Counter(r["ts"].date() for r in _rows(sf001, "card_txns"))
    want, cards, latest = defaultdict(Counter), defaultdict(set), None
    for r in txns:
        day, value = r["ts"].date(), r["transaction_value"]
        cards[day].add(r["card_id"])
        want[day].update({
            "txns": 1, "null_latitude": r["latitude"] is None, "null_longitude": r["longitude"] is None,
            "zero_point": r["latitude"] == 0 and r["longitude"] == 0, "zero_value": value == 0,
            "negative_value": value < 0, "above_float32": abs(value) > 1 << 24, "no_user": r["user_id"] == 0,
            "no_limit": r["spend_limit"] == 0,
            "late": latest is not None and r["ts"] < latest - timedelta(seconds=5)})
        latest = r["ts"] if latest is None else max(latest, r["ts"])
    got = {r.day: r.asDict() for r in lateness.transactions_quality_report(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for day, row in got.items():
        assert (row["rows"], row["cards"]) == (rows[day], len(cards[day]))
        assert row["repeats"] == rows[day] - want[day]["txns"]
        for name, n in want[day].items():
            assert row[name] == n, name


def test_alerts_list_the_transactions_of_their_window(spark, sf001, by_card):
    alerts = {(r.card_id, r.window_start): r.n for r in shipped.alerts_per_card(spark, sf001).collect()}
    got = reports.alert_window_transactions(spark, sf001).collect()
    assert {(r.card_id, r.window_start): len(r.seqs) for r in got} == alerts
    for r in got:
        inside = [t for t in by_card[r.card_id]
                  if r.window_start <= t["ts"].replace(tzinfo=None) < r.window_end]
        assert r.seqs == [t["seq"] for t in inside]
        assert r["values"] == [t["transaction_value"] for t in inside]


def test_one_day_of_alarms_equals_the_full_run(spark, sf001, by_card):
    full = {r.seq: r for r in documented.alarms_per_card(spark, sf001).collect()}
    days = Counter(r.ts.date() for r in full.values())
    day = max(days, key=lambda d: (days[d], d))
    got = {r.seq: r for r in baselines.detect_alarms_range(spark, sf001, str(day)).collect()}
    assert got == {seq: r for seq, r in full.items() if r.ts.date() == day}
    # The trailing means themselves, from each card's ten transactions before.
    before = {row["seq"]: [t["transaction_value"] for t in rows[i - 10:i]]
              for rows in by_card.values() for i, row in enumerate(rows) if i >= 10}
    for seq, r in got.items():
        if r.trailing_mean is not None:
            assert r.trailing_mean == pytest.approx(fmean(before[seq]))


def test_ranking_by_alarm_rate(spark, sf001):
    flags = defaultdict(list)
    for r in documented.alarms_per_card(spark, sf001).collect():
        flags[r.card_id].append(r.alarm)
    best = sorted((-sum(f) / len(f), -sum(f), card) for card, f in flags.items() if len(f) >= 30 and sum(f))[:100]
    got = sorted(reports.card_risk_ranking(spark, sf001).collect(), key=lambda r: r.rank)
    assert [(r.rank, r.card_id, r.alarms) for r in got] == [(i + 1, c, -n) for i, (_, n, c) in enumerate(best)]
