"""Readers: landed log lines, captured topics (batch and stream), JSON files and JDBC."""

from edupulse.sources.landing import landed_lines, read_table, table_path
from edupulse.sources.topics import messages, read_topic, read_topic_stream

__all__ = ["landed_lines", "read_table", "table_path", "messages", "read_topic",
           "read_topic_stream"]
