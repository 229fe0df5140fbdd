"""Strict text-to-number parsing.

A value that is not a well-formed number becomes NULL instead of failing the
job (ANSI casts raise) or being half-read (plain casts trim white space).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: str | Column) -> Column:
    """Int when the text is an optional sign and digits within int range, else NULL.

    ``c`` is named once: it is often a field of a line, and a filter on the result splits the line each time.
    """
    return F.regexp_extract(_col(c), INTEGER_TEXT, 0).try_cast("int")


def parse_long(c: str | Column) -> Column:
    """Long when the text is an optional sign and digits within long range, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("long"))


def parse_double(c: str | Column) -> Column:
    """Double when the text is an optional sign, digits and at most one decimal point, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def epoch_key_time(row_key: str | Column, prefix_digits: int = 2, epoch_digits: int = 10) -> Column:
    """Event time from a row key made of ``prefix_digits`` digits and the epoch seconds of the event.

    NULL unless the key is exactly ``prefix_digits + epoch_digits`` ASCII digits. The key is named once, as in
    ``parse_int``.
    """
    seconds = F.regexp_extract(_col(row_key), rf"^[0-9]{{{prefix_digits}}}([0-9]{{{epoch_digits}}})\z", 1)
    return F.timestamp_seconds(seconds.try_cast("long"))
