"""Readers for the engine's inputs: saved search pages, raw wire lines and
landed tables."""

from pulseline.sources.tables import (
    read_catalog_table,
    read_search_responses,
    read_table,
    stream_table,
    stream_text_lines,
)
from pulseline.sources.wire import parse_json_records, split_concatenated_json

__all__ = [
    "parse_json_records",
    "read_catalog_table",
    "read_search_responses",
    "read_table",
    "split_concatenated_json",
    "stream_table",
    "stream_text_lines",
]
