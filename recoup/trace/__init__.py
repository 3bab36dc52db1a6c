"""Standalone queries for the intermediate steps of the forecast.

Use these to debug an unexpected number in the report by inspecting the underlying rows at each stage. They call the
same operators as the report and add no logic.
"""
