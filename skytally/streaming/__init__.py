"""Structured Streaming jobs.

No job uses a watermark, so late readings and corrections are never dropped. Unbounded state is
therefore stored in tables, and each micro-batch reads only the dates that it affects.
"""
