"""Data quality checks for input errors that distort forecasts and for spend missing from the report."""
