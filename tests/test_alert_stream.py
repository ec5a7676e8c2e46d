"""The message-driven alert stream over several micro-batches and restarts."""

import datetime as dt
import json
import os
import random
import shutil
import subprocess
import sys

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cardwatch.plans.ingest import accepted_transactions, arrival_seq, parsed_messages
from cardwatch.plans.shipped import ALERT_COLUMNS, detect_alerts
from cardwatch.schemas import MESSAGE
from cardwatch.sources.tables import tx_messages
from cardwatch.streaming import alerts

T0 = dt.datetime(2024, 5, 6, 12, tzinfo=dt.timezone.utc)


def _add(folder, name, messages, partition=0, topic="t"):
    """Writes messages made up for the test, given as (offset, second, payload), as one file."""
    rows = [(None, p.encode(), topic, partition, o, T0 + dt.timedelta(seconds=s), 0) for o, s, p in messages]
    table = pa.table(dict(zip(MESSAGE.names, zip(*rows))), schema=to_arrow_schema(MESSAGE))
    pq.write_table(table, f"{folder}/tx_messages-{name}.parquet")


def _pay(value):
    return json.dumps({"card_id": 1, "transaction_value": value})


# Runs that leave open windows open: the trigger is named, so no end of input.
OPEN = {"availableNow": True}


@pytest.mark.parametrize("job, keys", [(alerts.detect_alerts_stream, []), (alerts.detect_alerts_by_card_stream, ["card_id"])])
def test_one_batch_gives_the_alerts_of_the_stored_table(spark, sf01, tmp_path, job, keys):
    # A stream resumes where it stopped over the same folder, so it gets a new one.
    shutil.copy(f"{sf01}/tx_messages.parquet", tmp_path)
    accepted = accepted_transactions(parsed_messages(tx_messages(spark, sf01))).withColumn("seq", arrival_seq())
    order = ["window_start", "card_id"]
    want = detect_alerts(accepted, keys).select(*ALERT_COLUMNS).toPandas().sort_values(order, ignore_index=True)
    got = job(spark, str(tmp_path)).toPandas().sort_values(order, ignore_index=True)
    assert len(got)
    pd.testing.assert_frame_equal(got, want)


def _arrival_times(messages):
    """The running greatest time of each topic partition, in plain Python."""
    newest, times = {}, {}
    for topic, partition, offset, second, _ in sorted(messages):
        newest[topic, partition] = max(second, newest.get((topic, partition), second))
        times[topic, partition, offset] = newest[topic, partition]
    return times


def test_arrival_alerts_of_the_stored_topic(spark, sf01, tmp_path):
    shutil.copy(f"{sf01}/tx_messages.parquet", tmp_path)
    raw = tx_messages(spark, sf01)
    stored = raw.select("topic", "partition", "offset", F.unix_micros("timestamp"), F.lit("")).distinct().collect()
    times = spark.createDataFrame([(*k, us) for k, us in _arrival_times(map(tuple, stored)).items()],
                                  "topic string, partition int, offset bigint, us bigint")
    rows = accepted_transactions(parsed_messages(raw)).join(times, ["topic", "partition", "offset"])
    rows = rows.withColumn("ts", F.timestamp_micros("us")).withColumn("seq", arrival_seq())
    want = detect_alerts(rows).select(*ALERT_COLUMNS).toPandas().sort_values("window_start", ignore_index=True)
    got = alerts.detect_alerts_arrival_stream(spark, str(tmp_path)).toPandas().sort_values("window_start", ignore_index=True)
    assert len(got)
    pd.testing.assert_frame_equal(got, want)


RESUME = """
import sys
from cardwatch.session import build_session
from cardwatch.streaming.alerts import detect_alerts_stream
spark = build_session(master="local[2]", shuffle_partitions=2, checkpoint_dir=sys.argv[1])
print("alerts", detect_alerts_stream(spark, sys.argv[2]).count())
"""


def test_resumes_in_another_application(spark, tmp_path):
    folder = str(tmp_path / "in")
    os.makedirs(folder)
    _add(folder, 0, [(i, i * 10, _pay(10)) for i in range(30)] + [(30, 300, _pay(900))])
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
    said = [subprocess.run([sys.executable, "-c", RESUME, str(tmp_path / "shared"), folder], env=env, check=True,
                           capture_output=True, text=True).stdout.split()[-1] for _ in range(2)]
    assert said[0] == said[1] != "0"
