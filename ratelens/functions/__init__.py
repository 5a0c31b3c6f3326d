"""Column expressions shared by the operators; every one stays inside the JVM."""

from ratelens.functions.bands import (
    BAND_LABELS,
    LEFT_CLOSED_EDGES,
    RIGHT_CLOSED_BINS,
    band_left,
    band_right,
)
from ratelens.functions.flags import FLAG_VALUES, flag_filter, flag_indicator_expr, is_flag
from ratelens.functions.playtime import minutes_expr
from ratelens.functions.stats import (
    chi_square_expr,
    erfc_expr,
    fixed_text,
    p_value_expr,
    p_value_text,
    phi_expr,
    rate_half_up,
    sign_expr,
    signed_pp_text,
)

__all__ = [
    "BAND_LABELS",
    "FLAG_VALUES",
    "LEFT_CLOSED_EDGES",
    "RIGHT_CLOSED_BINS",
    "band_left",
    "band_right",
    "chi_square_expr",
    "erfc_expr",
    "fixed_text",
    "flag_filter",
    "flag_indicator_expr",
    "is_flag",
    "minutes_expr",
    "p_value_expr",
    "p_value_text",
    "phi_expr",
    "rate_half_up",
    "sign_expr",
    "signed_pp_text",
]
