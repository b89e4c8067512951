"""Column expressions shared by the operators."""

from quiver.functions.ids import parse_id, is_valid_id_text
from quiver.functions.text import strip_whitespace, normalize_action, normalize_handle, tuple_line
from quiver.functions.timeparts import utc_day, utc_hour

__all__ = [
    "parse_id",
    "is_valid_id_text",
    "strip_whitespace",
    "normalize_action",
    "normalize_handle",
    "tuple_line",
    "utc_day",
    "utc_hour",
]
