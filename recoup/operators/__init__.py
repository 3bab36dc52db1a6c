"""Forecast steps, implemented as lazy DataFrame transformations.

Rows are aggregated in long format, one per key and ``day``. After that, each curve is a single row whose columns
hold the values for all its days (see ``recoup.functions.by_day``); long and wide outputs are projections of it.
"""
