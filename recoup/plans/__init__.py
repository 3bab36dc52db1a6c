"""The end-to-end forecasting pipeline: extracts, growth targets, the report and refreshes of stored tables."""
