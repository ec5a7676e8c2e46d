"""What is asked of a message broker.  None is reachable here, so the calls to
Spark's reader and writer are recorded instead."""
from unittest.mock import MagicMock, call
from cardwatch.sinks import writers
from cardwatch.streaming.alerts import kafka_topic


def test_alerts_are_sent_without_a_key(spark, monkeypatch):
    sent = MagicMock()
    monkeypatch.setattr(writers, "alert_message", lambda alerts: sent)
    writer = sent.select.return_value.write.format.return_value
    writer.option.return_value = writer
    kafka_topic("alerts", {"kafka.bootstrap.servers": "broker:9092"})(MagicMock(), "batch=0")
    assert sent.select.return_value.write.format.call_args == call("kafka")
    assert writer.option.call_args_list == [call("topic", "alerts"), call("kafka.bootstrap.servers", "broker:9092")]
    assert writer.save.called
