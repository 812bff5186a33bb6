"""Sinks: ordered text reports."""

from reelstats.sinks.reports import (
    id_count_title_lines,
    id_count_title_lines_sql,
    numbered_lines,
    read_report,
    sentence_lines,
    sentence_lines_sql,
    title_average_lines,
    title_average_lines_sql,
    title_lines,
    title_lines_sql,
    write_report,
    write_reports,
)

__all__ = [
    "id_count_title_lines",
    "id_count_title_lines_sql",
    "numbered_lines",
    "read_report",
    "sentence_lines",
    "sentence_lines_sql",
    "title_average_lines",
    "title_average_lines_sql",
    "title_lines",
    "title_lines_sql",
    "write_report",
    "write_reports",
]
