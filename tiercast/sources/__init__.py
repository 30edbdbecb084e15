"""Custom sources and sinks: text files, CSV files and keyed tables that support upserts."""
