"""Streams over tables that are stored as folders of parts."""

import datetime as dt
import random
import re

import pytest
from cardwatch.streaming import event_time, probes
from cardwatch.streaming import ingest as landing
from stored import T0


def test_only_ticks_with_late_rows_repeat_them(spark):
    """Late rows count from different windows on; the rows are made up."""
    pick = random.Random(3)
    rows = [(i, 1, T0 + dt.timedelta(seconds=i / 4 - pick.choice([0] * 9 + [20, 200, 900])), pick.randrange(99)) for i in range(1500)]
    table = spark.createDataFrame(rows, "seq long, card_id long, ts timestamp, transaction_value long")
    result = event_time.window_summaries_with_lateness(table)
    want, newest = {}, None
    for seq, _, ts, value in rows:
        at = ts.timestamp()
        for start in range(int(at // 30) * 30 - 570, int(at) + 1, 30):
            if newest is None or start + 600 > newest - 5:
                want.setdefault(start, []).append((at, seq, value))
        newest = max(at, newest or at)
    got = {r.window_start.timestamp(): (r.n, r.total, r.ssd, r.last_seq) for r in result.collect()}
    figures = lambda v: (len(v), sum(v), sum((b - a) ** 2 for a, b in zip([0, *v], v)))
    assert got == {s: (*figures([x[2] for x in sorted(w)]), max(w)[1]) for s, w in want.items()}
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(_ws#\w+, _unit#", plan)
