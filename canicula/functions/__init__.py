"""Column expressions shared by the jobs (all built-in Spark functions)."""

from canicula.functions.columns import (
    CUBE_FILL_VALUE,
    FILL_VALUE_FLOOR,
    clean_value,
    day_number,
    in_period,
    parse_time_text,
    percentile_label,
    percentile_of,
    period_label,
    tidy_probability,
    zoneless,
)

__all__ = [
    "CUBE_FILL_VALUE", "FILL_VALUE_FLOOR", "clean_value", "day_number",
    "in_period", "parse_time_text", "percentile_label", "percentile_of", "period_label",
    "tidy_probability", "zoneless",
]
