"""Streaming word counts."""

from pyspark.sql import DataFrame

from millrace.operators.words import count_words_and_lines
from millrace.sources.stored_table import StoredTable
from millrace.streaming.runner import StreamJob


def word_counts(lines: DataFrame, location: str, text_col: str = "text") -> StreamJob:
    """Maintain each word's total count and the number of lines containing it in ``counts``."""
    schema = "word string, occurrences bigint, line_count bigint"
    table = StoredTable(lines.sparkSession, f"{location}/counts", schema, ["word"])
    return StreamJob.upserting(count_words_and_lines(lines, text_col), table, location)
