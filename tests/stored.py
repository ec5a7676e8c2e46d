"""Small tables made up for the tests, stored as folders of parts."""

import datetime as dt
import json

from cardwatch.schemas import ALERT_LOG, DISPUTE, MESSAGE, PANE_SUMMARY, TRANSACTION

T0 = dt.datetime(2024, 5, 6, 12, tzinfo=dt.timezone.utc)
AMOUNTS = (10, 10, 300)


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def write_tables(spark, folder):
    """One card pays twice a little and then a lot, which is disputed."""
    pay = lambda v: json.dumps({"card_id": 1, "user_id": 1, "latitude": 0.5, "longitude": 0.5, "transaction_value": v, "spend_limit": 9})
    rows = {
        "card_txns": (TRANSACTION, [(1, 1, 0.5, 0.5, v, 9, _at(i), i + 1) for i, v in enumerate(AMOUNTS)]),
        "tx_messages": (MESSAGE, [(None, pay(v).encode(), "t", 0, i, _at(i), 0) for i, v in enumerate(AMOUNTS)]),
        "pane_summaries": (PANE_SUMMARY, [(1, _at(0), _at(30), 2, 20.0, 10.0, 10.0, 0.0, _at(31)),
                                          (1, _at(30), _at(60), 1, 300.0, 300.0, 300.0, 0.0, _at(61))]),
        "dispute_reports": (DISPUTE, [(1, 1, 3, _at(9999), "stolen", True, None)]),
        "alert_log": (ALERT_LOG, [("a", 1, "x", "y", _at(600), _at(0), _at(600))]),
    }
    for name, (schema, data) in rows.items():
        spark.createDataFrame(data, schema).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
