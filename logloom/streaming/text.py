"""Structured Streaming word and number counts over arriving text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logloom.operators import text
from logloom.streaming.logs import keyed_table_writer

WORD_TABLE = "word string, occurrences bigint"
NUMBER_TABLE = "number string, occurrences bigint"


def word_count_updates(lines: DataFrame, col: str = "value") -> DataFrame:
    """Running occurrences per word; emits the changed words of each batch."""
    return text.word_count(lines.select(col), col)


def number_count_updates(lines: DataFrame, col: str = "value") -> DataFrame:
    """Running occurrences per number text."""
    return text.number_count(lines.select(col), col)


def _start(updates: DataFrame, schema: str, path: str, checkpoint: str,
           trigger: dict | None) -> StreamingQuery:
    return (
        updates.writeStream.outputMode("update").foreachBatch(keyed_table_writer(path, schema))
        .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    )


def start_word_count(lines: DataFrame, path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Keeps the word frequency table current after every micro-batch."""
    return _start(word_count_updates(lines), WORD_TABLE, path, checkpoint, trigger)


def start_number_count(lines: DataFrame, path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keeps the number frequency table current after every micro-batch."""
    return _start(number_count_updates(lines), NUMBER_TABLE, path, checkpoint, trigger)
