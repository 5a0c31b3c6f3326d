"""Boolean flags as the export writes them: the exact texts ``True`` and ``False``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only two valid flag spellings; case counts and nothing is trimmed.
FLAG_VALUES = ("True", "False")


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def is_flag(c) -> Column:
    """True when the value is exactly one of FLAG_VALUES; null and other text give False.

    Flags are compared as strings on purpose: a boolean cast would accept ``true``,
    ``1`` and ``yes``.
    """
    return F.coalesce(_col(c).isin(*FLAG_VALUES), F.lit(False))


def flag_filter(c) -> Column:
    """Filter condition for a valid flag. A null flag gives null, which a filter drops,
    and the plain ``IN`` reaches the Parquet scan as a pushed-down filter."""
    return _col(c).isin(*FLAG_VALUES)


def flag_indicator_expr(c) -> Column:
    """1 for ``True``, 0 for ``False``, null for anything else."""
    col = _col(c)
    return F.when(col == "True", F.lit(1)).when(col == "False", F.lit(0)).cast("int")
