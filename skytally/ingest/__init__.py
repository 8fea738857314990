"""Parse raw API responses into events, serialize them as messages, and decode to validated rows."""
