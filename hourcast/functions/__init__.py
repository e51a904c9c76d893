"""Column expressions shared by the operators."""

from hourcast.functions.columns import (
    WHITE_SPACE,
    clean_symbol,
    direction_hit,
    direction_label,
    finite_or_zero,
    iso_utc_text,
    nan_to_null,
    normalize_text,
    sentiment_bucket,
    sentiment_index,
    signal_strength,
    simple_return,
    stable_id,
    utc_date,
    utc_hour,
    utc_week,
)
