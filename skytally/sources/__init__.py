"""Data sources and sinks: landing files, tables, topics, databases and exports."""
