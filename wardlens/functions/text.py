"""Text helpers: labels for charts and white-space handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a string (covers U+3000, the
# ideographic space, and the no-break spaces).
_EDGE_WHITE_SPACE = r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c) -> Column:
    """Remove Unicode white space at both ends; inner characters stay."""
    return F.regexp_replace(_col(c), _EDGE_WHITE_SPACE, "")


def label_text(c, width: int | None = None) -> Column:
    """A value as chart label text: NULL becomes 'None'; optionally cut to ``width`` characters."""
    text = F.coalesce(_col(c).cast("string"), F.lit("None"))
    return F.substring(text, 1, width) if width else text
