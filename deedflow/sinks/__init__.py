"""Writers: sharded JSON Lines timelines, staged CSV files, output checks."""
