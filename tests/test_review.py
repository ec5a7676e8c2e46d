"""Blocks, exposure, card testing and the review queue against plain Python."""
import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from cardwatch.plans import  exposure, panes, review
from cardwatch.sources.tables import card_txns
from cardwatch.streaming import panes as pane_stream
from cardwatch.streaming import probes

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2024, 5, 6)


@pytest.fixture(scope="module")
def rows(spark, sf01):
    """Each transaction once, in order of time."""
    table = spark.read.parquet(f"{sf01}/card_txns.parquet").dropDuplicates(["seq"]).collect()
    return sorted(table, key=lambda r: (r.ts, r.seq))


def in_files(source, folder, table, order):
    """Three functions, each of which adds the next third of a table to a folder."""
    rows = pq.read_table(f"{source}/{table}.parquet").sort_by(order)
    step = -(-len(rows) // 3)
    folder.mkdir()
    return [lambda i=i: pq.write_table(rows.slice(i * step, step), folder / f"{table}-{i}.parquet") for i in range(3)]


def probe_runs(rows):
    """Alerts of transactions in order of arrival, each looked back from."""
    cards, found = defaultdict(list), {}
    for r in sorted(rows, key=lambda r: r.seq):
        run = []
        for p in reversed(cards[r.card_id]):
            if not 0 < 20 * p.transaction_value <= r.transaction_value or abs(p.ts - r.ts) > dt.timedelta(minutes=10):
                break
            run.append(p)
        if len(run) >= 2:
            found[r.seq] = len(run), sum(p.transaction_value for p in run), run[-1].seq
        cards[r.card_id].append(r)
    return found


def probe_results(df):
    got = df.collect()
    assert len({r.seq for r in got}) == len(got)
    return {r.seq: (r.probes, r.probe_total, r.first_probe_seq) for r in got}


def test_probes_of_small_table(spark):
    at = lambda s: T0 + dt.timedelta(seconds=s)
    values = [(1, 0, 5), (2, 600, 5), (3, 600, 100), (4, 601, 2000), (5, 602, 100), (6, 603, 99), (7, 604, 2000),
              (8, 605, 0), (9, 606, 1), (10, 607, 2000), (11, 608, 1), (12, 609, 1), (13, 5, 1000), (14, 10, -3)]
    df = spark.createDataFrame([(s, 1, at(t), v) for s, t, v in values], probes.ROWS)
    want = {3: (2, 10, 1), 4: (2, 105, 2), 7: (2, 199, 5)}
    assert probe_runs(df.collect()) == want
    assert probe_results(probes.probe_alerts(df)) == want
    assert probes.probe_alerts(df.limit(0)).count() == 0


def test_probe_stream_in_batches_with_a_restart(spark, sf01, tmp_path, rows):
    folder = tmp_path / "tables"
    first, second, third = in_files(sf01, folder, "card_txns", "seq")
    first(), second()
    probes.card_probe_alerts_stream(spark, str(folder), files_per_trigger=1)
    third()
    got = probes.card_probe_alerts_stream(spark, str(folder), files_per_trigger=1)
    want = probe_runs(rows)
    assert want and probe_results(got) == want


def test_pane_alerts_equal_the_batch_plan(spark, sf01):
    got = pane_stream.detect_alerts_pane_stream(spark, sf01)
    want = panes.detect_alerts_from_panes(spark, sf01)
    assert got.select("alert_id").distinct().count() == got.count() > 0
    assert Counter(got.select(*want.columns).collect()) == Counter(want.collect())


def test_exposure_solves_the_equations(spark, sf01, rows):
    disputes = spark.read.parquet(f"{sf01}/dispute_reports.parquet").filter("confirmed_fraud").collect()
    confirmed = {d.seq for d in disputes}
    hit = {r.card_id for r in rows if r.seq in confirmed}
    uses = Counter()
    for r in rows:
        a, b = r.latitude, r.longitude
        if None not in (a, b) and -90 <= a <= 90 and -180 <= b <= 180 and (a, b) != (0, 0):
            uses[r.card_id, (math.floor(a * 8), math.floor(b * 8))] += 1
    cards, cells = sorted({c for c, _ in uses}), sorted({p for _, p in uses})
    index = {x: i for i, x in enumerate(cards + cells)}
    weight = np.zeros((len(index), len(index)))
    for (c, p), n in uses.items():
        weight[index[c], index[p]] = weight[index[p], index[c]] = n
    start = np.array([x in hit for x in cards] + [False] * len(cells), float)
    score = np.linalg.solve(np.eye(len(index)) - 0.5 * weight / weight.sum(axis=0), 0.5 * start / start.sum())
    got = {r.card_id: r for r in exposure.card_fraud_exposure(spark, sf01).collect()}
    assert sorted(got) == cards and 0 < len(hit & set(cards)) < len(cards)
    for c in cards:
        r, want = got[c], score[index[c]]
        assert r.is_fraud == (c in hit) and r.txns == weight[index[c]].sum()
        assert r.score == pytest.approx(want, rel=1e-3, abs=1e-15) and r.exposure == pytest.approx(r.score / r.txns)


def test_exposure_without_fraud(spark, sf001):
    txns = card_txns(spark, sf001).dropDuplicates(["seq"])
    none = spark.read.parquet(f"{sf001}/dispute_reports.parquet").limit(0)
    assert {r.score for r in exposure.fraud_exposure(txns, none).collect()} == {0.0}
    assert exposure.fraud_exposure(txns.limit(0), none).count() == 0
