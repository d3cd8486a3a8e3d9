"""DataFrame operators: watermarks, windows, ordered sequences, patterns,
timer alerts, routing and change-data merges."""
