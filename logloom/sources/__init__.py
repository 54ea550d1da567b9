"""Readers and writers: tables, text files, delimited and compressed reports."""

from logloom.sources.sinks import (
    delimited_sink,
    epoch_millis_stamp,
    local_time_stamp,
    read_sequence_file,
    sequence_file_sink,
    snappy_text_sink,
)
from logloom.sources.tables import read_table, table_path
from logloom.sources.text import text_scan

__all__ = [
    "delimited_sink",
    "epoch_millis_stamp",
    "local_time_stamp",
    "read_sequence_file",
    "read_table",
    "sequence_file_sink",
    "snappy_text_sink",
    "table_path",
    "text_scan",
]
