"""Overlapping windows are merged where their panes are, and never shuffled."""

import re

import pytest

from cardwatch.plans import blocking, incidents, reports, review, shipped, store, velocity
from cardwatch.sources.tables import card_txns, dispute_reports, transactions
from stored import write_tables


def _window_blocks(spark, folder):
    return blocking._blocks(transactions(spark, folder))["shipped_by_card"]


QUERIES = [
    store.alert_store_upsert,
    reports.alert_window_transactions,
    _window_blocks,
    review.daily_review_queue,
    shipped.window_summaries_per_card,
    incidents.alert_incidents,
    shipped.alerts_per_card,
    reports.alerts_per_card_top,
    reports.alert_direction_breakdown,
    velocity.card_velocity_alerts,
    shipped.alerts_per_card_daily,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_windows_are_not_shuffled(spark, tmp_path, query):
    plan = query(spark, write_tables(spark, tmp_path / "tables"))._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    assert any("_span#" in k for k in keys)
    assert not any("_ws#" in k for k in keys)


def test_short_windows_of_cards_take_one_shuffle(spark, tmp_path):
    plan = shipped.window_summaries_per_card(spark, write_tables(spark, tmp_path / "tables"))._jdf.queryExecution().executedPlan()
    assert plan.toString().count("Exchange ") == 1


def test_copies_do_not_change_simulated_blocks(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "tables")
    txns, disputes = card_txns(spark, folder), dispute_reports(spark, folder)
    once = blocking.simulated_blocks(txns, disputes).collect()
    assert blocking.simulated_blocks(txns.unionByName(txns), disputes).collect() == once
