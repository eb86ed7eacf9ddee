"""Column expressions: text cleaning, number parsing and exact money measures."""

from retailstar.functions.measures import (
    MONEY,
    MONEY_SUM,
    div_round,
    mean_of,
    money_sum,
    percent,
    ratio,
    revenue,
)
from retailstar.functions.text import (
    NULL_MARKERS,
    null_markers_to_null,
    number_from_text,
    strip,
    title,
    whole_number,
    whole_number_from_text,
)

__all__ = [
    "MONEY", "MONEY_SUM", "NULL_MARKERS", "div_round", "mean_of", "money_sum",
    "null_markers_to_null", "number_from_text", "percent", "ratio", "revenue",
    "strip", "title", "whole_number", "whole_number_from_text",
]
