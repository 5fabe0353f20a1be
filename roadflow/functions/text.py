"""Text column expressions for positional tab-separated records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's "$" also matches before a final line break, so patterns end with \z.
_DIGITS = r"^[0-9]+\z"
_SIGNED_DIGITS = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tabs(line: Column | str) -> Column:
    """Split on every tab, keeping empty fields, trailing ones included."""
    return F.split(_col(line), "\t", -1)


def field(parts: Column, i: int) -> Column:
    """Field ``i`` of a split line, null when the line is shorter."""
    return F.get(parts, i)


def is_blank(s: Column | str) -> Column:
    """Null or of length zero; a space counts as content."""
    c = _col(s)
    return c.isNull() | (F.length(c) == 0)


def digits_int(s: Column | str) -> Column:
    """An int when the text is ASCII digits only and fits an int, else null.

    ``try_cast`` alone would accept surrounding spaces and a sign.
    """
    c = _col(s)
    return F.when(c.rlike(_DIGITS), c.try_cast("int"))


def signed_int(s: Column | str) -> Column:
    """An int for an optional minus sign then ASCII digits within int range, else null."""
    c = _col(s)
    return F.when(c.rlike(_SIGNED_DIGITS), c.try_cast("int"))


def zero_pad(s: Column | str, width: int) -> Column:
    """Left-pad with '0' to ``width`` characters, never truncating longer text."""
    c = _col(s)
    return F.lpad(c, F.greatest(F.lit(width), F.length(c)), "0")
