"""Lenient conversion of text to numbers.

Catalog columns arrive as text and hold things like ``n/a``, padded digits, ``1.5E+07``
and, in misparsed records, prose. A value counts as a number only when, after trimming
spaces, it is plain decimal or scientific notation; everything else becomes null. The
conversion never fails, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal or scientific notation, optional sign: 12, -3.5, .5, 5., 1.5E+07.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A film number: 1 to 18 ASCII digits, so that it always fits a 64-bit integer.
FILM_NUMBER_PATTERN = r"^[0-9]{1,18}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Text to double by the rule above; null for anything that is not a number."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_truncated_int(c: Column | str) -> Column:
    """Text to int: the parsed number truncated toward zero, null outside the int range."""
    return parse_number(c).try_cast("int")


def film_number(c: Column | str) -> Column:
    """A catalog id as a number: the trimmed text when it is 1 to 18 digits, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(FILM_NUMBER_PATTERN), t.try_cast("long"))


def to_float32(c: Column | str) -> Column:
    """Round to 32-bit float, as the manifest job stores age and fare."""
    return _col(c).cast("float")
