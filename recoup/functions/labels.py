"""Name templates and parsers for the per-day columns of wide tables. ``{}`` is the placeholder for the day."""

DAY_LABEL = "day_{}"

# Maps each of the report's three measures to its column name template in the wide snapshot.
MEASURE_LABELS = {
    "actual_cumulative_revenue": DAY_LABEL,
    "predicted_cumulative_revenue": "day_{}_predicted_cumulative_revenue",
    "target_cumulative_revenue": "day_{}_target_cumulative_revenue",
}


def growth_label_template(horizon: int) -> str:
    """Return the name template for growth columns such as ``growth_7_to_270``."""
    return f"growth_{{}}_to_{horizon:d}"


def parse_label_day(label: str) -> str:
    """Extract the day from a label such as ``day_7_target_cumulative_revenue``; null if the label does not match."""
    return f"try_cast(regexp_extract({label}, '^day_([0-9]+)(_|$)', 1) AS INT)"


def parse_label_measure(label: str) -> str:
    """Extract the measure from a per-day label. One with no suffix, such as ``day_7``, is ``actual_cumulative_revenue``."""
    suffix = f"regexp_extract({label}, '^day_[0-9]+_(.+)$', 1)"
    return f"IF({label} RLIKE '^day_[0-9]+$', 'actual_cumulative_revenue', nullif({suffix}, ''))"
