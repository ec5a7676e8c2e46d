"""Every job leaves the same rows when it is run again."""

import pytest

from cardwatch import jobs
from cardwatch.plans import ingest
from cardwatch.sources.payloads import RejectedPayload

TEXT = {"publish_alert_log", "log_alerts"}
PARTS = {"check_panes": ["current", "quarantine"], "land_messages": ["transactions", "rejects"]}


def _rows(spark, name, out):
    read = spark.read.text if name in TEXT else spark.read.parquet
    return [sorted(map(str, read(f"{out}/{part}").collect())) for part in PARTS.get(name, [""])]


@pytest.mark.parametrize("name", jobs.JOBS)
def test_rerun_changes_nothing(spark, sf001, tmp_path, name):
    out = str(tmp_path / "out")
    jobs.JOBS[name](spark, sf001, out)
    first = _rows(spark, name, out)
    jobs.JOBS[name](spark, sf001, out)
    assert _rows(spark, name, out) == first


def test_loads_only_new_transactions(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    rows = ingest.card_txns_from_messages(spark, sf001)
    rows.filter("offset % 2 = 0").write.parquet(out)
    jobs.load_transactions(spark, sf001, out)
    assert sorted(spark.read.parquet(out).collect(), key=str) == sorted(rows.collect(), key=str)


def test_strict_landing_stops_at_a_reject(spark, sf001, tmp_path):
    with pytest.raises(RejectedPayload):
        jobs.land_messages(spark, sf001, str(tmp_path / "out"), strict=True)
