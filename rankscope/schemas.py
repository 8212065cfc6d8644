"""Declared schemas of the inputs.  Nothing is inferred from the data."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One row per message-topic record, as the topic export stores it.
MESSAGES = StructType(
    [
        StructField("topic", StringType()),
        StructField("topic_partition", IntegerType()),
        StructField("record_offset", LongType()),
        StructField("record_ts", TimestampType()),
        StructField("ts_type", IntegerType()),
        StructField("msg_key", BinaryType()),
        StructField("msg_value", BinaryType()),
    ]
)

# Recorded replies of the search service, one row per answered or failed call.
SEARCH_REPLIES = StructType(
    [
        StructField("request", StringType()),
        StructField("answered_at", TimestampType()),
        StructField("body", StringType()),
        StructField("error_kind", StringType()),
    ]
)

RECORD_KEY = ["topic", "topic_partition", "record_offset"]
