"""Text helpers shared by the parsers and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end: ASCII white space and every Unicode separator,
# such as the no-break space U+00A0.
_ENDS = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"


def strip_white_space(c: Column) -> Column:
    """``c`` without leading and trailing white space; null stays null."""
    return F.regexp_replace(c, _ENDS, "")
