"""Per-station operators over DataFrames: windows, fills, aggregates and statistics."""
