"""Decode raw bus signals into one row per path and value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwake.functions import json_text

SINGLE_PATH_SIGNAL = "PropertiesChanged"
MULTI_PATH_SIGNAL = "ItemsChanged"
ROOT_PATH = "/"
# The bus has no null type, so devices send an empty list for an invalid value.
_EMPTY_LIST = r"\A\[\s*\]\z"
_INVALID_TEXT = "None"


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode messages into one row per entry with a `Value`, dropping malformed payloads and other signal types.

    A single-path signal holds one entry, and a multi-path signal maps paths to entries. `value` is set only
    for numbers. `shown_text` is the text that was sent, falling back to the value's string representation.
    """
    signal = F.col("signal_name")
    is_single = signal == SINGLE_PATH_SIGNAL
    is_supported = is_single | (
        (signal == MULTI_PATH_SIGNAL) & (F.col("path") == ROOT_PATH)
    )
    parsed = messages.where(is_supported).withColumn(
        "payload", json_text.parse_object(F.col("payload"))
    )

    single_entry = F.array(F.struct("path", F.col("payload").alias("members")))
    multi_entries = F.transform(
        json_text.deduplicate_keys(F.col("payload")),
        lambda item: F.struct(
            json_text.as_string(item["key"]).alias("path"),
            json_text.get_members(item["value"]).alias("members"),
        ),
    )
    envelope_columns = ["vessel_id", "event_time", "sender"]
    entries = (
        parsed.select(
            "message_id",
            *envelope_columns,
            F.inline(F.when(is_single, single_entry).otherwise(multi_entries)),
        )
        .withColumn("content", json_text.get_member(F.col("members"), "Value"))
        .withColumn(
            "sent_text",
            json_text.as_string(
                json_text.get_member(F.col("members"), "Text")["value"]
            ),
        )
        .where(F.col("content").isNotNull())
    )
    raw = F.col("content.value")
    is_invalid = raw.isNull() | raw.rlike(_EMPTY_LIST)
    fallback_text = F.coalesce(
        F.when(is_invalid, _INVALID_TEXT),
        json_text.as_string(raw),
        json_text.as_json(raw),
    )
    return entries.select(
        "message_id",
        "path",
        *envelope_columns,
        json_text.as_number(raw).alias("value"),
        is_invalid.alias("is_invalid"),
        "sent_text",
        F.coalesce("sent_text", fallback_text).alias("shown_text"),
    )
