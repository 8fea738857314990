"""Lightweight models fitted by aggregating the stored tables."""
