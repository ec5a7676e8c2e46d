import os
import random

import numpy as np
import pandas as pd
import pytest
from cardwatch.plans import ingest
from cardwatch.sources.tables import card_txns
from cardwatch.streaming import event_time
from cardwatch.streaming import ingest as ingest_stream


def _split(spark, src_dir, table, folder, parts=4):
    """Copy a table into several files, one per micro-batch, in seq order."""
    os.makedirs(folder)
    pdf = spark.read.parquet(f"{src_dir}/{table}.parquet").toPandas()
    order = "seq" if "seq" in pdf.columns else "offset"
    pdf = pdf.sort_values(order)
    for i, part in enumerate(np.array_split(pdf, parts)):
        path = os.path.join(folder, f"{table}-{i}.parquet")
        part.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (1e9 + i, 1e9 + i))
    return folder


def _frame(df, key):
    return df.toPandas().sort_values(key).reset_index(drop=True)


def test_event_time_windows_independent_of_batches(spark, sf001, tmp_path):
    folder = _split(spark, sf001, "card_txns", str(tmp_path / "in"))
    streamed = _frame(event_time.window_summaries_stream(spark, folder, files_per_trigger=1), "window_start")
    batch = _frame(event_time.window_summaries_with_lateness(card_txns(spark, sf001)), "window_start")
    pd.testing.assert_frame_equal(streamed, batch[streamed.columns], check_dtype=False)
    # Running again over the same source resumes and repeats nothing.
    again = _frame(event_time.window_summaries_stream(spark, folder, files_per_trigger=1), "window_start")
    pd.testing.assert_frame_equal(streamed, again)


def _arrival_order_running(pdf, k=2.0, warmup=10):
    out = {}
    for card, g in pdf.drop_duplicates("seq").sort_values("seq").groupby("card_id"):
        seen = []
        for r in g.itertuples():
            n = len(seen)
            alarm = 0
            if n >= warmup:
                mean = sum(seen) / n
                sigma = (n * sum(x * x for x in seen) - sum(seen) ** 2) ** 0.5 / n
                alarm = int(not (mean - k * sigma <= r.transaction_value <= mean + k * sigma))
            out[r.seq] = alarm
            seen.append(r.transaction_value)
    return out


def test_landing_stream_equals_batch(spark, sf001, tmp_path):
    folder = _split(spark, sf001, "tx_messages", str(tmp_path / "in"))
    got = _frame(ingest_stream.ingest_transactions_stream(spark, folder, files_per_trigger=1), ["partition", "offset"])
    ref = _frame(ingest.ingest_transactions_json(spark, sf001), ["partition", "offset"])
    pd.testing.assert_frame_equal(got, ref[got.columns], check_dtype=False)


def test_pane_rollup_stream_equals_batch(spark, sf001):
    from cardwatch.plans import panes
    from cardwatch.streaming import panes as pane_stream
    got = _frame(pane_stream.merge_window_summaries_stream(spark, sf001), ["card_id", "window_start"])
    ref = _frame(panes.merge_window_summaries(spark, sf001), ["card_id", "window_start"])
    pd.testing.assert_frame_equal(got, ref[got.columns], check_dtype=False)
