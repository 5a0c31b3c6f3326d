"""Order-free comparison of query results with tolerance for doubles."""

import math


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        # Relative rounding keeps tiny p-values comparable.
        exp = math.floor(math.log10(abs(v)))
        return round(v, places - 1 - exp)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def normalise(rows, places=9):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(actual, expected, places=9):
    a, e = normalise(actual, places), normalise(expected, places)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"
