"""Column expressions shared by the jobs.  All run inside the JVM."""

from breachlens.functions.numeric import (
    finite_non_negative,
    format_grouped,
    log1p_feature,
    loss_per_user_usd,
    round_half_even,
    served_hours,
)
from breachlens.functions.text import canonical_key, nfc, strip_category, strip_whitespace

__all__ = [
    "canonical_key",
    "finite_non_negative",
    "format_grouped",
    "log1p_feature",
    "loss_per_user_usd",
    "nfc",
    "round_half_even",
    "served_hours",
    "strip_category",
    "strip_whitespace",
]
