"""Model-based alternatives to the ratio forecast: curve fitting, ML predictions and uncertainty estimates."""
