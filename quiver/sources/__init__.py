"""Readers: the typed tables and the raw text edge lists."""

from quiver.sources.tables import read_table, follows_table, events_table, accounts_table, lines_table
from quiver.sources.text import (
    read_lines,
    parse_edge_lines,
    edge_line_quarantine,
    split_tokens,
    parse_edge_tokens,
    followee_tokens,
)

__all__ = [
    "read_table",
    "follows_table",
    "events_table",
    "accounts_table",
    "lines_table",
    "read_lines",
    "parse_edge_lines",
    "edge_line_quarantine",
    "split_tokens",
    "parse_edge_tokens",
    "followee_tokens",
]
