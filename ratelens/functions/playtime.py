"""Parsing of the playtime text into minutes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional surrounding white space: optional sign, digits
# with an optional fraction (or a bare fraction), optional exponent. Words such as NaN
# or inf, unit suffixes and type suffixes (12d, 3f) do not match.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

_INF = float("inf")


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def looks_numeric(c) -> Column:
    """True when the text is a plain decimal number, surrounding white space allowed."""
    return F.coalesce(_col(c).rlike(DECIMAL_PATTERN), F.lit(False))


def finite_minutes(value: Column, allow_negative: bool = False) -> Column:
    """The value when finite (and not negative unless ``allow_negative``), else null."""
    ok = (value > F.lit(-_INF)) & (value < F.lit(_INF))
    if not allow_negative:
        ok = ok & (value >= F.lit(0.0))
    return F.when(ok, value)


def minutes_expr(c, allow_negative: bool = False) -> Column:
    """Minutes as a finite double, or null when the text is missing, unparsable or infinite.

    One regex decides whether the text is a number; the cast, which trims surrounding
    white space itself, gives its value. ``try_cast`` keeps bad text from failing tasks
    under ANSI mode. Negative values are null unless ``allow_negative``.
    """
    text = _col(c)
    return finite_minutes(F.when(looks_numeric(text), text.try_cast("double")), allow_negative)
