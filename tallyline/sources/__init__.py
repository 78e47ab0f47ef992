"""Readers for the inputs the jobs work on."""

from tallyline.sources.tables import read_table
from tallyline.sources.messages import (
    decoded_messages,
    distinct_messages,
    message_lines,
    offset_span,
    parse_topic_list,
    subscribed_messages,
)

__all__ = [
    "read_table",
    "decoded_messages",
    "distinct_messages",
    "message_lines",
    "offset_span",
    "parse_topic_list",
    "subscribed_messages",
]
