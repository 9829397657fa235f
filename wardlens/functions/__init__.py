"""Column helpers shared by the reports."""

from wardlens.functions.numeric import (
    exact_mean,
    month_start,
    percent,
    round_half_up,
    to_money,
)
from wardlens.functions.text import label_text, strip_white_space

__all__ = [
    "exact_mean",
    "label_text",
    "month_start",
    "percent",
    "round_half_up",
    "strip_white_space",
    "to_money",
]
