"""Text and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of non-whitespace characters.
TOKEN_PATTERN = r"\S+"
# Characters U+0000..U+0020 (space, tab, CR and other controls) at either end.
EDGE_CONTROLS_PATTERN = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def tokens_of(gram: Column | str) -> Column:
    """Tokens of a gram: leading, trailing and doubled whitespace do not matter."""
    return F.regexp_extract_all(F.col(gram) if isinstance(gram, str) else gram,
                                F.lit(TOKEN_PATTERN), 0)


def strip_controls(text: Column | str) -> Column:
    """Remove every character from U+0000 to U+0020 at both ends."""
    return F.regexp_replace(F.col(text) if isinstance(text, str) else text,
                            EDGE_CONTROLS_PATTERN, "")


def decade_of(year: Column | str) -> Column:
    """Integer decade of a year: 1993 gives 199, 2008 gives 200, 7 gives 0."""
    y = F.col(year) if isinstance(year, str) else year
    # Casting the quotient to int truncates toward zero: integer division.
    return (y / F.lit(10)).cast("int")
