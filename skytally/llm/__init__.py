"""Text preparation for language model training: extraction, filtering, deduplication and packing.

Each operator has its own module, and `queries` binds them to a directory of tables. Operators read
only the columns they specify, so extra input columns never cause name collisions. An empty input
produces an empty result with the usual schema.
"""
