"""Cell-level parsing: numbers and series codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cell is a number only if its whole text is a plain decimal, optionally signed, optionally with
# an exponent, possibly padded with white space.  Everything else (``-``, ``n/a``, ``NaN``, ``inf``,
# ``1,5``, ``5%``, ``1d``, hex floats) is not a number.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(cell: Column | str) -> Column:
    """True when the cell text is a number by ``NUMBER_PATTERN``; null for a null cell."""
    return _col(cell).rlike(NUMBER_PATTERN)


def to_number(cell: Column | str) -> Column:
    """The cell as a double, never rounded; null for blanks and anything that is not a number.

    The pattern guard comes first because a bare cast accepts ``NaN``, ``1d`` and ``Infinity``;
    the cast itself ignores the surrounding white space the pattern allows.
    """
    c = _col(cell)
    return F.when(is_number(c), c.try_cast("double"))


def normalize_code(cell: Column | str) -> Column:
    """Series code as text with one trailing ``.0`` removed (``12.0`` is ``12``).

    Nothing else changes: no trimming, padding or case folding, so ``0111`` and ``12+13`` stay.
    """
    return F.regexp_replace(_col(cell).cast("string"), r"\.0$", "")
