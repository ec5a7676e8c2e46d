"""Schemas of the records the detector reads and writes."""

from pyspark.sql import types as T

PAYLOAD_FIELDS = ["card_id", "user_id", "latitude", "longitude", "transaction_value", "spend_limit"]
INTEGER_FIELDS = ["card_id", "user_id", "transaction_value", "spend_limit"]
COORDINATE_FIELDS = ["latitude", "longitude"]

TRANSACTION = T.StructType(
    [
        T.StructField("card_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("transaction_value", T.LongType()),
        T.StructField("spend_limit", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)

MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

PANE_SUMMARY = T.StructType(
    [
        T.StructField("card_id", T.LongType()),
        T.StructField("pane_start", T.TimestampType()),
        T.StructField("pane_end", T.TimestampType()),
        T.StructField("n", T.LongType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("first_amount", T.FloatType()),
        T.StructField("last_amount", T.FloatType()),
        T.StructField("inner_ssd", T.DoubleType()),
        T.StructField("emitted_at", T.TimestampType()),
    ]
)

ALERT_LOG = T.StructType(
    [
        T.StructField("alert_id", T.StringType()),
        T.StructField("card_id", T.LongType()),
        T.StructField("fraud_type", T.StringType()),
        T.StructField("fraud_details", T.StringType()),
        T.StructField("alert_ts", T.TimestampType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
    ]
)

DISPUTE = T.StructType(
    [
        T.StructField("dispute_id", T.LongType()),
        T.StructField("card_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("reason_code", T.StringType()),
        T.StructField("confirmed_fraud", T.BooleanType()),
        T.StructField("note", T.StringType()),
    ]
)

ALERT_COLUMNS = [
    "alert_id", "card_id", "fraud_type", "fraud_details", "alert_ts",
    "window_start", "window_end", "transaction_value", "amount", "n", "mean", "sigma",
]
