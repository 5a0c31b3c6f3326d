"""2x2 test statistics, exact rate rounding and report formatting as column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def rate_half_up(pos, n, places: int = 4) -> Column:
    """pos / n rounded half up to ``places`` decimals, computed on exact integers.

    The quotient is formed as an exact multiple before dividing, so halves such as
    1/32 round up (0.0313) no matter how the double nearest to pos / n falls.
    """
    pos, n = _col(pos).cast("long"), _col(n).cast("long")
    scale = 10 ** places
    num = pos * F.lit(2 * scale) + n
    den = n * F.lit(2)
    whole = (num - F.pmod(num, den)) / den
    return F.when(n > 0, whole / F.lit(float(scale)))


def sign_expr(x) -> Column:
    """-1, 0 or +1 as an int; null for null."""
    return F.signum(_col(x)).cast("int")


def chi_square_expr(a, b, c, d) -> Column:
    """Pearson chi-square of a 2x2 table, no continuity correction.

    ``a*d - b*c`` is formed in decimal(38, 0) so that totals in the billions do not
    overflow 64-bit integers; the rest is double arithmetic. Null when a margin is 0.
    """
    a, b, c, d = (_col(x) for x in (a, b, c, d))
    dec = "decimal(20,0)"
    cross = (a.cast(dec) * d.cast(dec) - b.cast(dec) * c.cast(dec)).cast("double")
    ad, bd, cd, dd = (x.cast("double") for x in (a, b, c, d))
    n = ad + bd + cd + dd
    rows1, rows2, cols1, cols2 = ad + bd, cd + dd, ad + cd, bd + dd
    ok = (rows1 > 0) & (rows2 > 0) & (cols1 > 0) & (cols2 > 0)
    return F.when(ok, n * (cross / (rows1 * rows2)) * (cross / (cols1 * cols2)))


def phi_expr(chi2, n) -> Column:
    """sqrt(chi2 / n), clipped to [0, 1] against rounding; null when chi2 is null."""
    value = F.sqrt(_col(chi2) / _col(n).cast("double"))
    return F.when(_col(chi2).isNotNull() & (_col(n) > 0), F.least(value, F.lit(1.0)))


def erfc_expr(z) -> Column:
    """Complementary error function for z >= 0, built from exp and a fold.

    Below 2 it uses the series of Abramowitz and Stegun 7.1.6, from 2 up the continued
    fraction of 7.1.14, which keeps its relative accuracy far into the tail (1e-250).
    """
    z = _col(z).cast("double")
    z2 = z * z
    series = F.aggregate(
        F.sequence(F.lit(60), F.lit(1), F.lit(-1)),
        F.lit(1.0),
        lambda acc, k: F.lit(1.0) + acc * F.lit(2.0) * z2 / (k * 2 + 1),
    )
    small = F.lit(1.0) - F.lit(2.0 / math.sqrt(math.pi)) * z * F.exp(-z2) * series
    fraction = F.aggregate(
        F.sequence(F.lit(100), F.lit(1), F.lit(-1)),
        z,
        lambda acc, k: z + (k / F.lit(2.0)) / acc,
    )
    large = F.exp(-z2) / (F.lit(math.sqrt(math.pi)) * fraction)
    return F.when(z < 2.0, small).otherwise(large)


def p_value_expr(chi2) -> Column:
    """Upper tail of chi-square with one degree of freedom: erfc(sqrt(chi2 / 2))."""
    chi2 = _col(chi2)
    return F.when(chi2.isNotNull(), erfc_expr(F.sqrt(F.greatest(chi2, F.lit(0.0)) / 2.0)))


def fixed_text(x, places: int) -> Column:
    """Fixed-point text with ``places`` decimals; null for null."""
    x = _col(x)
    return F.when(x.isNotNull(), F.format_string(f"%.{places}f", x))


def signed_pp_text(x) -> Column:
    """Signed percentage-point text such as ``+1.38 pp``; null for null."""
    x = _col(x)
    return F.when(x.isNotNull(), F.format_string("%+.2f pp", x))


def p_value_text(p) -> Column:
    """``< 1e-300`` below 1e-300, else three-digit scientific text (5.551e-254)."""
    p = _col(p)
    return F.when(p.isNotNull(), F.when(p < 1e-300, F.lit("< 1e-300")).otherwise(F.format_string("%.3e", p)))
