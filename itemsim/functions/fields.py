"""Column expressions for splitting raw ``::`` lines and validating fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separator of the raw catalog and rating logs.
FIELD_SEPARATOR = "::"

# A whole field holding a signed decimal integer.  ``\z`` anchors at the very
# end of the text, so a trailing carriage return or newline does not match
# (``$`` in Java regexes would accept one before the end).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# An even run of colons closing the line: trailing empty fields only.
TRAILING_EMPTY_FIELDS = r"(?<!:)(?:::)+\z"

# A whole field made only of decimal digits (stored counts, numeric ids).
DIGITS_TEXT = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(value: Column | str) -> Column:
    """Split a line on ``::`` and drop trailing empty fields.

    Inner empty fields are kept (``a::::G`` gives ``[a, "", G]``); trailing ones
    are removed (``a::b::`` gives ``[a, b]``).  Separators match left to right,
    so a closing run of colons holds only empty fields when its length is
    even (``a:::`` ends in the field ``:``); such a run is cut before
    splitting, because Spark's ``split`` keeps trailing empty fields.
    """
    trimmed = F.regexp_replace(_col(value), TRAILING_EMPTY_FIELDS, "")
    return F.split(trimmed, FIELD_SEPARATOR, -1)


def field(fields: Column, position: int) -> Column:
    """The 1-based ``position``-th field, or NULL when the line is shorter."""
    return F.get(fields, position - 1)


def int32_or_null(text: Column | str) -> Column:
    """Text as a 32-bit int when it is a whole signed decimal integer that fits.

    Blanks, decimals, ``NaN``, trailing carriage returns and values beyond the
    32-bit range all give NULL.
    """
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def is_int32_text(text: Column | str) -> Column:
    """True when :func:`int32_or_null` yields a value (NULL text gives false)."""
    return F.coalesce(int32_or_null(text).isNotNull(), F.lit(False))


def count_text_or_null(text: Column | str) -> Column:
    """A stored count cell as a long: only all-digit text, else NULL."""
    t = _col(text)
    return F.when(t.rlike(DIGITS_TEXT), t.try_cast("bigint"))
