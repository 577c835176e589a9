"""Stream tables: converters, lifecycle, drains, keyed merges and windowed counts."""
