import datetime as dt

import pytest

from cardwatch.plans.ingest import accepted_transactions, parsed_messages

T0 = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)
SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
          "timestamp timestamp, timestampType int")

# Payloads made up for the test: (text, bytes or None, expected reason, expected card_id)
CASES = [
    ('{"card_id": 12}', None, 12),
    ('{"user_id": 3}', None, 0),
    ('{"card_id": null}', None, 0),
    ('{"card_id": 12.9}', None, 12),
    ('{"card_id": -12.9}', None, -12),
    ('{"card_id": 1.5e2}', None, 150),
    ('{"card_id": "12"}', None, 12),
    ('{"card_id": "-7"}', None, -7),
    ('{"card\\u005fid": 5}', None, 5),
    ('   {"card_id": 8}\n\t ', None, 8),
    ('{"card_id": "abc"}', "bad_value", None),
    ('{"card_id": "12.5"}', "bad_value", None),
    ('{"card_id": true}', "bad_value", None),
    ('{"card_id": [1]}', "bad_value", None),
    ('{"card_id": {"a": 1}}', "bad_value", None),
    ('{"card_id": 99999999999999999999}', "bad_value", None),
    ('{"latitude": "52.1"}', "bad_value", None),
    ('{"card_id": 1, "memo": "x"}', "unknown_key", None),
    ('{"Card_id": 1}', "unknown_key", None),
    ('{bad', "malformed", None),
    ('[1]', "malformed", None),
    ('', "malformed", None),
    ('null', "malformed", None),
    ('{"card_id": 1} x', "malformed", None),
    ('{"card_id": 1}}', "malformed", None),
    (None, "malformed", None),
    ('{"card_id": 1}] [{"card_id": 2}', "malformed", None),
    ('{"card_id": 1},1] [{"card_id": 2}', "malformed", None),
    ("{'card_id': 1}", "malformed", None),
    ("{'card_id': [1]}", "malformed", None),
    ('{"card_id": 01}', "malformed", None),
    ('{"card_id": [1]} x', "malformed", None),
    ('{"card_id": [1}', "malformed", None),
    ('{"memo": [1]}', "unknown_key", None),
    ('{}', None, 0),
    ('{"card_id": 1, "card_id": 2}', None, 2),
    ('{"card_id": "12\\n"}', "bad_value", None),
    ('{"card_id": "\\u0031\\u0032"}', None, 12),
    ('{"card_id": ""}', "bad_value", None),
    ('{"card_id": 12.9999999999999999999999}', None, 12),
    ('{"card_id": -0.5}', None, 0),
    ('{"card_id": 0.00012345e6}', None, 123),
    ('{"card_id": 9223372036854775807}', None, 2 ** 63 - 1),
    ('{"card_id": -9223372036854775808}', None, -2 ** 63),
    ('{"card_id": 9223372036854775808}', "bad_value", None),
    ('{"card_id": 1e99999999999}', "bad_value", None),
    ('{"card_id": 1e-99999999999}', None, 0),
    ('{"card_id": "' + "\\\\" * 50000 + '"}', "bad_value", None),
    (b'{"card_id": 1, "memo": "\xff"}', "malformed", None),
    (b'\xff', "malformed", None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(None, v.encode() if isinstance(v, str) else v, "t", 0, i, T0, 0) for i, (v, _, _) in enumerate(CASES)]
    # A redelivered copy of the first message must count once.
    rows.append(rows[0])
    return parsed_messages(spark.createDataFrame(rows, SCHEMA)).orderBy("offset").collect()


def test_reasons(parsed):
    assert len(parsed) == len(CASES)
    for row, (text, reason, _) in zip(parsed, CASES):
        assert row.reason == reason, text


def test_values(parsed):
    for row, (text, reason, card) in zip(parsed, CASES):
        if reason is None:
            assert row.card_id == card, text
            assert row.transaction_value == 0


def test_coordinates(spark):
    rows = [(None, b'{"latitude": 52.25, "longitude": 21}', "t", 0, 1, T0, 0),
            (None, b'{"card_id": 1}', "t", 0, 2, T0, 0)]
    a = accepted_transactions(parsed_messages(spark.createDataFrame(rows, SCHEMA))).orderBy("offset").collect()
    assert (a[0].latitude, a[0].longitude) == (52.25, 21.0)
    assert (a[1].latitude, a[1].longitude) == (None, None)
