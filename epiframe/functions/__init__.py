"""Column expressions built only from Spark's built-in functions, so they stay
inside whole-stage code generation."""

from epiframe.functions.text import normalize_key, null_tokens_to_null
from epiframe.functions.numeric import coerce_numeric, nan_to_null, is_missing, round_half_away
from epiframe.functions.dates import parse_day, parse_day_or_fail, is_valid_day_text, day_text
from epiframe.functions.geo import haversine_km
from epiframe.functions.labels import thousands_label, indicator_label

__all__ = [
    "normalize_key", "null_tokens_to_null", "coerce_numeric", "nan_to_null", "is_missing",
    "round_half_away", "parse_day", "parse_day_or_fail", "is_valid_day_text", "day_text",
    "haversine_km", "thousands_label", "indicator_label",
]
