"""Analyses of the stored readings and forecasts, implemented as DataFrame transformations.

Analyses with a lookback window take `as_of` instead of using the current time, so their results
are reproducible. Unless documented otherwise, readings are weighted equally, string comparisons
are exact, and "rounded" means rounded once to two decimals, with halves away from zero.
"""
