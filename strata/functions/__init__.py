"""Column expressions used across jobs. All are built-in Spark expressions unless noted."""

from strata.functions.coordinates import (
    coordinate_is_valid,
    parse_coordinate,
    strict_coordinate,
    strip_space,
)
from strata.functions.text import (
    canonical_type,
    fill_state,
    normalize_text,
    phone_digits,
    website_host,
)

__all__ = [
    "canonical_type",
    "coordinate_is_valid",
    "fill_state",
    "normalize_text",
    "parse_coordinate",
    "phone_digits",
    "strict_coordinate",
    "strip_space",
    "website_host",
]
