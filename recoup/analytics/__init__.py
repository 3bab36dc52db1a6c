"""Supplementary analytics: campaign optimisation, growth forecast validation and install-level revenue."""
