import duckdb
import pytest

from cardwatch.plans import ingest, lateness, panes, reports, shipped, sketches, store
from cardwatch.plans.sql import reference_sql


def _duck(path):
    con = duckdb.connect()
    for t in ("card_txns", "tx_messages", "pane_summaries", "alert_log", "dispute_reports"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    con.execute("SET TimeZone='UTC'")
    return con


def test_window_summaries_oracle(spark, sf01):
    ref = _duck(sf01).execute(reference_sql("window_summaries")).df()
    got = shipped.window_summaries_all_cards(spark, sf01).toPandas()
    ref = ref.sort_values("window_start").reset_index(drop=True)
    got = got.sort_values("window_start").reset_index(drop=True)
    assert len(got) == len(ref)
    for c in ("n", "last_seq", "last_card_id"):
        assert (got[c].values == ref[c].values).all(), c
    for c in ("total", "mean", "ssd", "sigma", "last_amount"):
        assert got[c].values == pytest.approx(ref[c].values), c


def test_card_daily_stats_oracle(spark, sf01):
    ref = _duck(sf01).execute(reference_sql("card_daily_stats")).df()
    got = reports.card_daily_stats(spark, sf01).toPandas()
    key = ["card_id", "day"]
    ref = ref.sort_values(key).reset_index(drop=True)
    got = got.sort_values(key).reset_index(drop=True)
    assert len(got) == len(ref)
    for c in ("txns", "total", "min_value", "max_value", "refunds"):
        assert (got[c].values == ref[c].values).all(), c
    assert got["sd_value"].values == pytest.approx(ref["sd_value"].values)


def test_pane_rollup_equals_direct_windows(spark, sf01):
    # Panes built from the transactions, rolled up, give the direct per-card windows.
    from cardwatch.sources.tables import card_txns
    from pyspark.sql import functions as F
    p = panes.build_pane_summaries(card_txns(spark, sf01)).withColumn("emitted_at", F.col("pane_end"))
    merged = panes.merge_panes(panes.current_panes(p)).toPandas()
    direct = shipped.window_summaries(card_txns(spark, sf01), ["card_id"]).toPandas()
    key = ["card_id", "window_start"]
    merged = merged.sort_values(key).reset_index(drop=True)
    direct = direct.sort_values(key).reset_index(drop=True)
    assert len(merged) == len(direct)
    assert (merged["n"].values == direct["n"].values).all()
    assert merged["ssd"].values == pytest.approx(direct["ssd"].values)


def test_late_transactions_brute_force(spark, sf001):
    got = lateness.late_transactions(spark, sf001).toPandas().set_index("seq")
    t = _duck(sf001).execute(
        "select distinct seq, ts from card_txns order by seq").df()
    best, late = None, {}
    for r in t.itertuples():
        if best is not None and r.ts < best - __import__("pandas").Timedelta(seconds=5):
            late[r.seq] = best - __import__("pandas").Timedelta(seconds=5)
        best = r.ts if best is None or r.ts > best else best
    assert set(got.index) == set(late)


def test_quantiles_within_rank_error(spark, sf001):
    import numpy as np
    got = sketches.approx_amount_quantiles_by_card(spark, sf001).toPandas().set_index("card_id")
    vals = _duck(sf001).execute("select distinct seq, card_id, transaction_value from card_txns").df()
    for card, g in vals.groupby("card_id"):
        v = np.sort(g["transaction_value"].values)
        n = len(v)
        for q, col in ((0.01, "p01"), (0.5, "p50"), (0.99, "p99")):
            x = got.loc[card, col]
            if n <= 100:
                exact = v[int(np.ceil(q * n)) - 1] if q * n >= 1 else v[0]
                assert x == exact, (card, q)
            assert (v < x).sum() <= (q + 0.01) * n
            assert (v <= x).sum() >= (q - 0.01) * n


def test_distinct_cards_exact_when_small(spark, sf001):
    got = sketches.approx_distinct_cards_daily(spark, sf001).toPandas()
    ref = _duck(sf001).execute(
        "select cast(timezone('UTC', ts) as date) d, count(distinct card_id) c from card_txns group by 1").df()
    days = got[got.hour.isna()].copy()
    days.index = days["day"].astype(str).str[:10]
    for r in ref.itertuples():
        exact = r.c
        est = days.loc[str(r.d)[:10], "cards_est"]
        assert est == exact if exact <= 100 else abs(est - exact) <= 0.05 * exact


def test_store_upsert_idempotent(spark, sf001):
    from cardwatch.sources.tables import alert_log, card_txns
    fresh = shipped.detect_alerts(card_txns(spark, sf001), ["card_id"])
    once = store.upsert_alerts(alert_log(spark, sf001), fresh)
    twice = store.upsert_alerts(once.drop("source"), fresh)
    cols = [c for c in once.columns if c != "source"]
    a = once.select(*cols).toPandas().sort_values("alert_id").reset_index(drop=True)
    b = twice.select(*cols).toPandas().sort_values("alert_id").reset_index(drop=True)
    assert a.equals(b)


def test_publish_has_five_keys(spark, sf001):
    import json
    for r in store.publish_alerts_json(spark, sf001).collect():
        assert r.key is None
        assert set(json.loads(r.value)) == {"alertId", "cardId", "fraudType", "fraudDetails", "timestamp"}


def test_offset_audit_counts(spark, sf001):
    a = ingest.topic_offset_audit(spark, sf001).toPandas()
    m = _duck(sf001).execute(
        "select topic, \"partition\", count(*) r, count(distinct \"offset\") d from tx_messages group by 1, 2").df()
    j = a.merge(m, on=["topic", "partition"])
    assert (j["messages"] == j["d"]).all() and (j["copies"] == j["r"] - j["d"]).all()
